"""Invariants of the pipeline: independence from partitioning, unique keys, row-preserving lookups."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from tillroll.operators import clean, model
from tillroll.plans.star import StarSchema


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_clean_lines_do_not_depend_on_partitioning(spark, folder):
    raw = spark.read.parquet(f"{folder}/order_lines.parquet")
    base = _rows(clean.clean_order_lines(raw).drop("processed_time"))
    shuffled = raw.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = _rows(clean.clean_order_lines(shuffled).drop("processed_time"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert other == base


def test_keys_are_unique_after_cleaning(spark, folder):
    star = StarSchema(spark, folder)
    lines = star.clean_order_lines()
    assert lines.groupBy("order_id", "item_seq").count().filter("count > 1").count() == 0
    assert star.clean_categories().groupBy("category_code").count().filter("count > 1").count() == 0
    assert star.clean_calendar().groupBy("date").count().filter("count > 1").count() == 0


def test_lookups_keep_every_row(spark, folder):
    star = StarSchema(spark, folder)
    assert star.dim_customers().count() == star.clean_customers().count()
    assert star.fact_orders().count() == star.clean_order_lines().count()
    assert star.dim_date().count() == star.clean_calendar().count()


def test_each_fact_line_is_in_the_view_or_dropped(spark, folder):
    star = StarSchema(spark, folder)
    fact = star.fact_orders()
    keys = ["transaction_id", "seq_no"]
    view = {tuple(r) for r in star.fact_transactions().select(*keys).distinct().collect()}
    dropped = {tuple(r) for r in model.facts_dropped_from_view(fact, star.dim_date(), star.dim_products()).select(*keys).collect()}
    assert not view & dropped
    assert view | dropped == {tuple(r) for r in fact.select(*keys).collect()}
