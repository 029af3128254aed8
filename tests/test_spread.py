"""Work on many rows is dealt out over more tasks, each with a bounded share. The rows are made up for the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.test_repeated_lines import feed
from tillroll.operators.clean import latest_order_lines
from tillroll.sources.tables import Layers


def test_tasks_that_deduplicate_lines_grow_in_number_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr("tillroll.sources.spread.ROWS_PER_TASK", 10)
    lines = feed(spark, [(str(i % 150), "1", f"p{i}", 1 + i // 150) for i in range(300)], id_known=True)
    kept = latest_order_lines(lines)
    assert {r.product_id for r in kept.collect()} == {f"p{i}" for i in range(150, 300)}
    assert max(r[0] for r in kept.groupBy(F.spark_partition_id()).agg(F.count("*")).select("count(1)").collect()) < 30


def test_a_merge_splits_a_large_bucket_over_tasks_and_writes_it_once(spark, scratch, monkeypatch):
    monkeypatch.setattr("tillroll.sources.spread.ROWS_PER_TASK", 100)
    layers = Layers(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch))
    rows = spark.range(1000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("old").alias("v"))
    layers.merge_by_key(rows, "silver", "large_bucket", ["k"], bucket=F.lit(1))
    out = layers.merge_by_key(rows.filter("k IS NULL OR k < 400").withColumn("v", F.lit("new")), "silver", "large_bucket", ["k"], bucket=F.lit(1))
    assert {(r.v, r["count"]) for r in out.groupBy("v").count().collect()} == {("new", 400), ("old", 600)}
    assert out.select("k").distinct().count() == 1000
    assert len(out.inputFiles()) > 4
