"""Personal-data tags and masking.

Personal columns carry ``{"pii": true}`` in their schema metadata, which
Parquet keeps, so any reader can see which columns are personal. Masking is a
projection: the viewer's groups are passed in, and anyone outside the allowed
groups sees a fixed mask, also where the value is NULL. Masking does not
stop someone who can read the files; it shapes what a report or export shows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSONAL_COLUMNS = ("full_name", "email")
ALLOWED_GROUPS = ("admins", "analysts")
MASK = "****"


def tag_personal(df: DataFrame, cols: Iterable[str] = PERSONAL_COLUMNS) -> DataFrame:
    """Mark personal columns in the schema metadata."""
    for c in cols:
        if c in df.columns:
            df = df.withMetadata(c, {"pii": True, "comment": "personal data"})
    return df


def personal_columns(df: DataFrame) -> list[str]:
    """Columns tagged as personal in ``df``'s schema."""
    return [f.name for f in df.schema.fields if f.metadata.get("pii")]


def can_see_personal(viewer_groups: Iterable[str]) -> bool:
    return any(g in ALLOWED_GROUPS for g in viewer_groups)


def mask_personal(df: DataFrame, viewer_groups: Iterable[str] = (), cols: Iterable[str] | None = None) -> DataFrame:
    """Replace personal columns by the mask unless the viewer may see them."""
    cols = list(cols) if cols is not None else (personal_columns(df) or list(PERSONAL_COLUMNS))
    if can_see_personal(list(viewer_groups)):
        return df
    for c in cols:
        if c in df.columns:
            df = df.withColumn(c, F.lit(MASK))
    return tag_personal(df, [c for c in cols if c in df.columns])
