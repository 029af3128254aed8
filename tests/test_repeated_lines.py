"""Order lines delivered more than once: the surviving version, and versions that differ.

The feed rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tillroll.operators.clean import latest_order_lines
from tillroll.operators.profile import conflicting_duplicates
from tillroll.sources.schemas import ORDER_FEED, ORDER_LINE_COLUMNS


def feed(spark, rows: list[tuple], id_known: bool = False):
    """Feed rows of (order id, line number, product, day landed); other columns are empty."""
    fields = [T.StructField(f.name, f.dataType, not (id_known and f.name == "order_id")) for f in ORDER_FEED]
    full = []
    for order, line, product, day in rows:
        values = dict.fromkeys(ORDER_LINE_COLUMNS) | {"order_id": order, "item_seq": line, "product_id": product}
        full.append((*values.values(), f"file_{day}", dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(full, T.StructType(fields))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_delivery_survives_with_and_without_an_order_id(spark):
    rows = [("1", "1", "a", 1), ("1", "01", "b", 2), (None, "1", "c", 2), (None, "1", "d", 1), (None, None, "e", 1), ("2", "x", "f", 1)]
    kept = latest_order_lines(feed(spark, rows))
    assert sorted(r.product_id for r in kept.collect()) == ["b", "c", "e", "f"]


def test_lines_with_an_order_id_are_not_sorted_before_they_are_dealt_out(spark):
    kept = latest_order_lines(feed(spark, [("1", "1", "a", 1), ("1", "1", "b", 2)], id_known=True))
    assert [r.product_id for r in kept.collect()] == ["b"]
    assert "WindowGroupLimit" not in plan(kept)


def test_only_repeated_keys_have_their_versions_compared(spark):
    rows = [("1", "1", "a", 1), ("1", "01", "b", 2), (None, None, "c", 1), (None, "x", "c", 1), ("2", "1", "d", 1), ("3", "1", "e", 1), ("3", "1", "e", 2)]
    found = conflicting_duplicates(feed(spark, rows))
    assert sorted(map(tuple, found.collect()), key=repr) == [("1", 1, 2, 2, 2), (None, None, 2, 2, 1)]
    assert "LeftSemi" in plan(found)
