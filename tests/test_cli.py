"""The command-line runner."""

from __future__ import annotations

import pyarrow.parquet as pq

from salesmart.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "customer_rfm" in names and "end_to_end_run" in names and len(names) == len(job_names()) >= 85


def test_runs_a_job_and_writes_parquet(spark, small_dir, scratch):
    out = f"{scratch}/ref"
    assert main(["rfm_reference_date", small_dir, "--out", out]) == 0
    assert pq.read_table(out).num_rows == 1
