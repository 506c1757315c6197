"""Catalog views that mask personal columns by who is asking.

A function in the catalog looks the current user up in the table
``viewer_groups`` whenever a view is read, so one view serves everyone and a
change of membership takes effect at once. Viewers need the right to read the
view, not the table under it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from salesmart.operators.governance import ALLOWED_GROUPS, MASK, personal_columns
from salesmart.sources.lakehouse import Lakehouse

MEMBERS = "viewer_groups"


def set_members(lake: Lakehouse, members: Iterable[tuple[str, str]]) -> None:
    """Store who belongs to which group, as (user, group) pairs; earlier ones no longer hold."""
    lake.replace(lake.spark.createDataFrame(list(members), "member string, group_name string"), MEMBERS)


def create_masked_view(lake: Lakehouse, table: str, view: str) -> DataFrame:
    """Create or replace a view of ``table`` that shows its tagged text columns to allowed groups only.

    Everyone else sees the mask, also in place of NULL. Without stored members
    nobody is allowed.
    """
    if not lake.exists(MEMBERS):
        set_members(lake, [])
    allowed = ", ".join(f"'{group}'" for group in ALLOWED_GROUPS)
    function = lake.qualified("if_allowed")
    lake.spark.sql(f"""CREATE OR REPLACE FUNCTION {function}(value STRING) RETURNS STRING
        RETURN CASE WHEN EXISTS (SELECT 1 FROM {lake.qualified(MEMBERS)} WHERE member = current_user() AND group_name IN ({allowed}))
               THEN value ELSE '{MASK}' END""")
    rows = lake.read(table)
    personal = personal_columns(rows)
    columns = ", ".join(f"{function}(`{c}`) AS `{c}`" if c in personal else f"`{c}`" for c in rows.columns)
    lake.spark.sql(f"CREATE OR REPLACE VIEW {lake.qualified(view)} AS SELECT {columns} FROM {lake.qualified(table)}")
    return lake.read(view)
