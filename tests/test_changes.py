"""Changes between two refreshes and placeholders for missing members, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from frames import data_dir
from tillroll.operators.changes import add_missing_members, table_changes
from tillroll.plans.star import GOLD_TABLES, StarSchema
from tillroll.sources.tables import Layers

SCHEMA = "transaction_id string, seq_no int, channel string, quantity int"


def test_changes_turn_the_former_table_into_the_refreshed_one(spark):
    former = [("1", 1, "Website", 1), ("1", 2, None, 2), ("2", None, "App", 3), (None, None, None, None), ("3", 1, "App", 1)]
    refreshed = [("1", 1, "Website", 1), ("1", 2, "App", 2), ("2", None, "App", None), (None, None, None, None), ("4", 1, None, None), (None, 1, "App", 5)]
    load = lambda rows: spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in table_changes(load(former), load(refreshed)).collect()]
    assert sorted(got, key=repr) == sorted([
        ("update", "1", 2, "App", 2), ("update", "2", None, "App", None), ("delete", "3", 1, "App", 1),
        ("insert", "4", 1, None, None), ("insert", None, 1, "App", 5),
    ], key=repr)
    table = {row[:2]: row for row in former}
    for change, *row in got:
        table.pop(tuple(row[:2]), None)
        table |= {} if change == "delete" else {tuple(row[:2]): tuple(row)}
    assert sorted(table.values(), key=repr) == sorted(refreshed, key=repr)
    assert table_changes(load(former), load(former)).count() == 0
    assert table_changes(load([]), load([])).count() == 0


@pytest.fixture()
def star(spark, scratch):
    star = StarSchema(spark, data_dir("odd"), Layers(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch)))
    yield star
    for table in GOLD_TABLES.values():  # other tests use tables of these names
        star.layers.drop("gold", table)


def test_placeholders_keep_sales_in_the_view_until_the_real_member_arrives(spark, star):
    layers = star.layers
    for job in GOLD_TABLES:
        star.write_gold(job)
    fact = layers.read("gold", "fact_orders")
    # A made-up day far from the calendar, and made-up ids.
    odd = fact.limit(1).selectExpr(
        "20240229 AS date_id", "'P-new' AS product_id", "'c-new' AS customer_id", "5L AS net_amount_inr",
        *[c for c in fact.columns if c not in ("date_id", "product_id", "customer_id", "net_amount_inr")],
    )
    layers.overwrite(fact.unionByName(odd), "gold", "fact_orders")
    added = {(r.dimension, r.member): (r.lines, r.revenue_inr) for r in add_missing_members(layers).collect()}
    assert [added[key] for key in (("date", "20240229"), ("product", "P-new"), ("customer", "c-new"))] == [(1, 5)] * 3
    assert add_missing_members(layers).count() == 0

    day = layers.read("gold", "dim_date").filter("date_id = 20240229").first()
    assert (day.date, day.year, day.month_name, day.day_name, day.is_weekend, day.quarter, day.week) == (
        dt.date(2024, 2, 29), 2024, "February", "Thursday", 0, "Q1-2024", "Week9-2024",
    )
    product = layers.read("gold", "dim_products").filter("product_id = 'P-new'").first()
    assert (product.brand_name, product.category_code, product.rating_count) == (None, "Not Available", 0.0)
    customer = layers.read("gold", "dim_customers").filter("customer_id = 'c-new'").first()
    assert (customer.phone, customer.country, customer.region) == ("Not Available", None, "Other")

    known = layers.read("gold", "fact_orders").filter("date_id IS NOT NULL AND product_id IS NOT NULL")
    key = ["transaction_id", "seq_no", "date_id", "product_id"]
    assert known.select(key).subtract(star.publish_view().select(key)).count() == 0
    star.write_gold("build_dim_products")
    assert layers.read("gold", "dim_products").filter("product_id = 'P-new'").count() == 0
    assert add_missing_members(layers).filter("member = 'P-new'").count() == 1
