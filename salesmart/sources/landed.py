"""Parsing of landed JSON-lines order files.

Each landed row is one line of a file: ``file_name``, ``arrived_at``,
``line_no`` and the raw ``body``. The body is parsed against a declared
schema, never inferred. A line that is not one JSON object, or whose field
has the wrong JSON type (a quantity sent as a string), is quarantined with
its position and text; a missing field or a JSON null only gives NULL, and
unknown fields are ignored. Rows equal in (file_name, line_no) are copies of
one line and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_FIELDS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount")
BODY_SCHEMA = ("order_item_id long, order_id long, product_id long, quantity long, "
               "unit_price double, discount double, _malformed string")
LINE_KEY = ("file_name", "line_no")
GOOD_COLUMNS = ("file_name", "line_no", *LINE_FIELDS)
QUARANTINE_COLUMNS = ("file_name", "line_no", "arrived_at", "body")


def json_object(text: Column) -> Column:
    """The one JSON object that ``text`` consists of, else NULL.

    The parser stops after the first value, so the text is read as the first
    item of a list: anything after the object displaces the list's last item.
    """
    last = "end of text"
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{last}"]')))
    alone = text.rlike(r"^\s*\{") & (F.try_variant_get(items, "$[1]", "string") == last)
    return F.when(alone, F.try_variant_get(items, "$[0]", "variant"))


def parse_lines(landed: DataFrame) -> DataFrame:
    """Parse bodies; adds the six fields and a boolean ``_bad``."""
    parsed = landed.withColumn(
        "_j", F.from_json("body", BODY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}))
    bad = (F.col("_j").isNull() | F.col("_j._malformed").isNotNull() | json_object(F.col("body")).isNull()
           | F.col("body").rlike(r'"(?:unit_price|discount)"\s*:\s*"'))
    return parsed.select(*landed.columns, *[F.col(f"_j.{f}").alias(f) for f in LINE_FIELDS],
                         F.coalesce(bad, F.lit(True)).alias("_bad"))


def distinct_lines(landed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); copies of a line are identical."""
    return landed.dropDuplicates(list(LINE_KEY))


def good_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("_bad")).select(*GOOD_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_bad")).select(*QUARANTINE_COLUMNS)


def as_order_items(lines: DataFrame) -> DataFrame:
    """Parsed good lines in the raw order-line layout."""
    return lines.select(*LINE_FIELDS)
