"""Distinct ids at every level of the sales cube, on made-up lines."""

from __future__ import annotations

from tillroll.operators import reports


def test_an_id_with_several_attribute_values_counts_once_per_subtotal(spark):
    schema = "month date, channel string, category_name string, region string, transaction_id string"
    lines = [(None, "web", "Toys", "East", "o1"), (None, "web", "Books", "East", "o1"), (None, "app", "Toys", None, "o2"), (None, "app", "Toys", None, None)]
    counted = reports.distinct_per_level(spark.createDataFrame(lines, schema), "transaction_id", "orders").collect()
    expected = {}
    for *values, order in lines:
        for level in range(16) if order else ():
            shown = tuple(None if level & bit else v for bit, v in zip((8, 4, 2, 1), values))
            expected.setdefault((level, *shown), set()).add(order)
    assert {tuple(r)[:-1]: r.orders for r in counted} == {k: len(v) for k, v in expected.items()}
    assert len(counted) == len(expected)
