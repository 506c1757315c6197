"""A masked view shows personal columns to members of allowed groups only."""

from __future__ import annotations

from salesmart.operators.governance import tag_personal
from salesmart.sources import views
from salesmart.sources.lakehouse import Lakehouse


def test_view_follows_the_viewers_groups(spark):
    """Customers made up for the test."""
    lake = Lakehouse.scratch(spark, "masked_views")
    rows = [(1, "Ada Example", "ada@example.org", 5.0), (2, None, None, None)]
    lake.replace(tag_personal(spark.createDataFrame(rows, "id long, full_name string, email string, spent double")), "buyers")
    masked = [(1, "****", "****", 5.0), (2, "****", "****", None)]

    def seen() -> list[tuple]:
        return sorted(map(tuple, lake.read("buyers_masked").collect()))

    views.create_masked_view(lake, "buyers", "buyers_masked")
    assert seen() == masked
    me = spark.sql("SELECT current_user()").first()[0]
    for members, expected in (([(me, "analysts")], rows), ([(me, "Analysts"), (f"not {me}", "admins")], masked)):
        views.set_members(lake, members)
        assert seen() == expected
    lake.replace(lake.read("buyers").where("id = 1"), "buyers")
    assert seen() == masked[:1]
