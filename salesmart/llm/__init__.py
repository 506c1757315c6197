"""Preparation of text corpora for language-model training: licence scans,
de-duplication of documents, passages and lines, quality filtering, benchmark
decontamination, personal-data spans, chat formatting and sequence packing.
"""
