"""Table storage, landing files and incremental loads, on small rows built here.

Feed rows below are made up for the tests, including values that stress CSV quoting.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.sources import landing
from tillroll.sources.schemas import ORDER_LINE_COLUMNS
from tillroll.sources.scratch import FREE_SHUFFLES, Scratch, checkpoint_dir
from tillroll.sources.tables import Layers


@pytest.fixture()
def layers(spark, scratch):
    return Layers(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch))


def test_overwrite_evolving_keeps_old_columns(spark, layers):
    layers.overwrite(spark.createDataFrame([(1, "x")], "a int, b string"), "bronze", "evolve_t")
    out = layers.overwrite_evolving(spark.createDataFrame([(2, 5)], "a int, c int"), "bronze", "evolve_t")
    assert out.columns == ["a", "b", "c"]
    assert [tuple(r) for r in out.collect()] == [(2, None, 5)]
    with pytest.raises(TypeError):
        layers.overwrite_evolving(spark.createDataFrame([("2",)], "a string"), "bronze", "evolve_t")


def test_merge_by_key_is_idempotent_and_null_safe(spark, layers):
    first = spark.createDataFrame([("k1", None, 1), ("k2", 1, 2)], "k string, s int, v int")
    layers.merge_by_key(first, "silver", "merge_t", ["k", "s"])
    update = spark.createDataFrame([("k1", None, 10), ("k3", 2, 3)], "k string, s int, v int")
    layers.merge_by_key(update, "silver", "merge_t", ["k", "s"])
    again = layers.merge_by_key(update, "silver", "merge_t", ["k", "s"])
    got = sorted((tuple(r) for r in again.select("k", "s", "v").collect()), key=repr)
    assert got == sorted([("k1", None, 10), ("k2", 1, 2), ("k3", 2, 3)], key=repr)


def test_merge_with_preference_keeps_newer_rows(spark, layers):
    newer = [F.col("t").desc()]
    layers.merge_by_key(spark.createDataFrame([("k", 5, "new")], "k string, t int, v string"), "silver", "pref_t", ["k"], newer)
    out = layers.merge_by_key(
        spark.createDataFrame([("k", 1, "old")], "k string, t int, v string"), "silver", "pref_t", ["k"], newer
    )
    assert [tuple(r) for r in out.collect()] == [("k", 5, "new")]


def test_replace_partitions_touches_only_chosen_dates(spark, layers):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    base = spark.createDataFrame([(d1, 1), (d2, 2), (None, 3)], "d date, v int")
    layers.overwrite(base, "gold", "parts_t", ["d"])
    out = layers.replace_partitions(spark.createDataFrame([(d2, 20)], "d date, v int"), "gold", "parts_t", ["d"])
    assert sorted((tuple(r) for r in out.select("d", "v").collect()), key=repr) == sorted(
        [(d1, 1), (d2, 20), (None, 3)], key=repr
    )


def test_publish_view_reads_stored_tables(spark, layers):
    layers.overwrite(spark.createDataFrame([(1,), (2,)], "x int"), "gold", "view_src")
    view = layers.publish_view("SELECT x * 2 AS y FROM gold.view_src", "gold", "view_t")
    assert sorted(r.y for r in view.collect()) == [2, 4]


ODD_ROWS = [
    # dt, order_ts, customer_id, order_id, item_seq, product_id, quantity, currency, price, pct, tax, channel, coupon
    ("2025-01-01", "  2025-01-01 10:00:00 ", "C1", "1", "1", "P1", "Two", " usd ", "$1,200.50", "10 %", "Rs. 2", "web", " "),
    (None, "01-01-2025 10:00:00", "C,2", "1", "01", "P\"2\"", "", "INR", "", None, "", "App ", ""),
    ("2025-02-30", None, "Ç3", "2", None, None, "n/a", None, "19.990", "10.5%", "2.20 tax", None, "ＳＡＶＥ１０"),
]


def write_csv(path: str, rows, mtime: int) -> None:
    def q(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(ORDER_LINE_COLUMNS) + "\n")
        for r in rows:
            fh.write(",".join(q(v) for v in r) + "\n")
    os.utime(path, (mtime, mtime))


def test_landing_csv_round_trip_with_lineage(spark, scratch):
    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    t = int(dt.datetime(2025, 1, 2, 3, tzinfo=dt.timezone.utc).timestamp())
    write_csv(f"{root}/landing/a.csv", ODD_ROWS, t)
    got = landing.read_landing_files(spark, f"{root}/landing").collect()
    assert sorted((tuple(r[c] for c in ORDER_LINE_COLUMNS) for r in got), key=repr) == sorted(ODD_ROWS, key=repr)
    assert {r.landing_file for r in got} == {"landing/a.csv"}
    assert {r.landed_at for r in got} == {dt.datetime(2025, 1, 2, 3)}


def test_incremental_ingest_loads_each_file_once(spark, scratch):
    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    bronze = tempfile.mkdtemp(prefix="bronze-", dir=scratch)
    write_csv(f"{root}/landing/a.csv", ODD_ROWS, 1_700_000_000)
    write_csv(f"{root}/landing/b.csv", ODD_ROWS[:1], 1_700_003_600)
    landing.ingest_new_files(spark, f"{root}/landing", bronze)
    # A run that stopped before committing leaves a folder without its _SUCCESS marker.
    spark.createDataFrame([("junk",)], "file_name string").write.parquet(f"{bronze}/run=stopped")
    os.remove(f"{bronze}/run=stopped/_SUCCESS")
    write_csv(f"{root}/landing/c.csv", ODD_ROWS[1:], 1_700_007_200)
    landing.ingest_new_files(spark, f"{root}/landing", bronze)
    out = landing.ingest_new_files(spark, f"{root}/landing", bronze)
    got = {r.landing_file: r.row_count for r in out.collect()}
    assert got == {"landing/a.csv": 3, "landing/b.csv": 1, "landing/c.csv": 2}
    assert landing.read_loaded(spark, bronze).count() == 6


def test_files_of_one_name_in_two_subfolders_both_load(spark, scratch):
    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    bronze = tempfile.mkdtemp(prefix="bronze-", dir=scratch)
    write_csv(f"{root}/landing/month=1/day=1/a.csv", ODD_ROWS, 1_700_000_000)
    landing.ingest_new_files(spark, f"{root}/landing", bronze)
    write_csv(f"{root}/landing/month=2/day=1/a.csv", ODD_ROWS[:1], 1_700_000_000)
    write_csv(f"{root}/landing/month=2/day=1/b [1].csv", ODD_ROWS[:2], 1_700_000_000)
    landing.ingest_new_files(spark, f"{root}/landing", bronze)
    runs = landing.committed_runs(spark, bronze)
    out = landing.ingest_new_files(spark, f"{root}/landing", bronze)
    assert {r.landing_file: r.row_count for r in out.collect()} == {
        "landing/month=1/day=1/a.csv": 3, "landing/month=2/day=1/a.csv": 1, "landing/month=2/day=1/b [1].csv": 2,
    }
    assert landing.committed_runs(spark, bronze) == runs and len(runs) == 2


def test_table_from_a_query_over_named_frames(spark, layers):
    sales = spark.createDataFrame([("a", 2), ("a", 3), ("b", 1)], "code string, units int")
    names = spark.createDataFrame([("a", "Apples"), ("b", "Beans")], "code string, name string")
    sql = """WITH totals AS (SELECT code, sum(units) AS units FROM sales GROUP BY code)
             SELECT name, units FROM totals JOIN names USING (code)"""
    layers.table_from_query(sql, "gold", "query_t", sales=sales, names=names)
    assert sorted(tuple(r) for r in layers.read("gold", "query_t").collect()) == [("Apples", 5), ("Beans", 1)]


def test_a_merge_reads_only_the_partitions_near_its_keys(spark, layers):
    rows = spark.createDataFrame([(i, "old") for i in range(-3, 40)], "k int, v string")
    layers.merge_by_key(rows, "silver", "near_t", ["k"], bucket=F.col("k"))
    batch = spark.createDataFrame([(-2, "new"), (38, "new"), (41, "new")], "k int, v string")
    near = layers.read_near(batch, F.col("k"), "silver", "near_t")
    assert sorted(r.k for r in near.collect()) == [-2, 38, 39]
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    out = layers.merge_by_key(batch, "silver", "near_t", ["k"], bucket=F.col("k"))
    assert sorted(r.k for r in out.filter("v = 'new'").collect()) == [-2, 38, 41] and out.count() == 44


def test_a_partitioned_write_gives_a_small_partition_one_file(spark, layers):
    rows = spark.range(0, 4000, numPartitions=8).selectExpr("id", "id % 5 AS part")
    layers.overwrite(rows, "gold", "files_t", ["part"])
    assert len(spark.table("gold.files_t").inputFiles()) == 5


def test_replace_fact_dates_empties_dates_without_new_rows(spark, layers):
    from tillroll.operators import merge, model

    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    cols = ", ".join(
        f"{c} {'date' if c == 'transaction_date' else 'string'}" for c in model.FACT_COLUMNS
    )
    def fact_row(d, tid):
        return tuple(d if c == "transaction_date" else (tid if c == "transaction_id" else None) for c in model.FACT_COLUMNS)
    stored = spark.createDataFrame([fact_row(d1, "a"), fact_row(d2, "b")], cols)
    layers.overwrite(stored, "gold", "backfill_t", ["transaction_date"])
    fresh = spark.createDataFrame([fact_row(d1, "a2")], cols)
    out = merge.replace_fact_dates(layers, fresh, [d1, d2], "gold", "backfill_t")
    assert sorted(r.transaction_id for r in out.collect()) == ["a2"]


def rows_in(table) -> list[tuple]:
    return sorted((tuple(r) for r in table.collect()), key=repr)


def test_a_refresh_that_fails_leaves_the_old_table(spark, layers):
    layers.overwrite(spark.createDataFrame([(1, "x")], "a int, b string"), "gold", "kept_t")
    for failing in ("SELECT raise_error('stop') AS a FROM gold.kept_t", "SELECT missing FROM gold.kept_t"):
        with pytest.raises(Exception, match="stop|missing"):
            layers.table_from_query(failing, "gold", "kept_t")
        assert rows_in(layers.read("gold", "kept_t")) == [(1, "x")]
    out = layers.table_from_query("SELECT a + 1 AS c FROM gold.kept_t UNION ALL SELECT a FROM more", "gold", "kept_t", more=layers.read("gold", "kept_t"))
    assert out.columns == ["c"] and rows_in(out) == [(1,), (2,)]
    assert not spark.catalog.tableExists("more")


def test_roll_back_restores_rows_and_columns(spark, layers):
    good = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    layers.overwrite(good, "gold", "back_t", ["b"])
    with pytest.raises(ValueError, match="no earlier state"):
        layers.roll_back("gold", "back_t")
    layers.overwrite(spark.createDataFrame([(5,)], "a int"), "gold", "back_t")
    layers.publish_view("SELECT count(*) AS n FROM gold.back_t", "gold", "back_v")
    restored = layers.roll_back("gold", "back_t")
    assert restored.columns == ["a", "b"] and rows_in(restored) == [(1, "x"), (1, "x")]
    assert spark.table("gold.back_v").first().n == 2
    assert rows_in(layers.roll_back("gold", "back_t")) == [(5,)]
    for n in range(3):
        layers.overwrite(spark.createDataFrame([(n,)], "a int"), "gold", "back_t")
    assert rows_in(layers.roll_back("gold", "back_t")) == [(1,)]


def test_a_refresh_that_fails_while_writing_does_not_leave_half_a_former_state(spark, layers):
    for n in range(2):
        layers.overwrite(spark.createDataFrame([(n,)], "a int"), "gold", "half_t")
    with pytest.raises(Exception, match="stop"):
        layers.overwrite(spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS a"), "gold", "half_t")
    assert rows_in(layers.read("gold", "half_t")) == [(1,)]
    with pytest.raises(ValueError, match="no earlier state"):
        layers.roll_back("gold", "half_t")


def test_merges_leave_no_intermediate_rows_on_disk(spark, layers):
    """Each merge deletes the rows it stored on the way, so merging again and again does not fill the disk."""
    kept = lambda: {str(p) for p in Path(checkpoint_dir(spark).removeprefix("file:")).rglob("*") if p.is_file()}
    rows = spark.range(100).select(F.col("id").cast("string").alias("k"), F.lit("old").alias("v"))
    layers.merge_by_key(rows, "silver", "merged_often", ["k"])
    before = kept()
    for _ in range(2):
        merged = layers.merge_by_key(rows.filter("k < 50").withColumn("v", F.lit("new")), "silver", "merged_often", ["k"])
    assert {(r.v, r["count"]) for r in merged.groupBy("v").count().collect()} == {("new", 50), ("old", 50)}
    assert kept() == before


def test_writes_leave_no_shuffle_files_behind(spark, layers):
    def shuffles() -> set[str]:
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffles()
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    layers.overwrite(rows.repartition(3, "k"), "silver", "freed_t", ["v"])
    layers.replace_partitions(rows.repartition(3, "k"), "silver", "freed_t", ["v"])
    Scratch(spark).store("rows", rows.repartition(3, "k"))
    end = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < end:  # files are deleted in the background
        time.sleep(0.1)
    assert not shuffles() - before
    assert spark.conf.get(FREE_SHUFFLES, "false") == "false"


def test_a_merge_rewrites_only_buckets_in_which_a_stored_row_loses(spark, tmp_path):
    layers, name = Layers(spark, str(tmp_path)), "merged_in_part"

    def merge(*rows):
        updates = spark.createDataFrame(rows, "id int, part string, age int")
        out = layers.merge_by_key(updates, "silver", name, ["id", "part"], [F.col("age").asc()], bucket=F.coalesce(F.col("id") / 10, F.lit(-1)))
        return sorted(map(tuple, out.collect()), key=str)

    def files(bucket):
        return {p.name for p in tmp_path.glob(f"silver.db/{name}__*/_bucket={bucket}/*.parquet")}

    merge((1, "a", 5), (2, None, 5), (11, "a", 5), (None, None, 5))
    first, second = files(0), files(1)
    # A new key, an older row that loses, one that wins, and a key of NULLs that loses.
    found = merge((3, "a", 9), (2, None, 7), (11, "a", 4), (None, None, 6))
    assert found == sorted([(1, "a", 5), (2, None, 5), (3, "a", 9), (11, "a", 4), (None, None, 5)], key=str)
    assert first < files(0) and not second & files(1)
    assert merge((3, "a", 9), (2, None, 7), (11, "a", 4), (None, None, 6)) == found
