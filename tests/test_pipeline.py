"""End to end from delivered CSV files, reruns, and the shape of the main physical plans."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest

from frames import data_dir
from tillroll.operators import reports
from tillroll.plans.star import StarSchema
from tillroll.sources.feeds import Feeds
from tillroll.sources.schemas import FEED_SCHEMAS, ORDER_LINE_COLUMNS
from tillroll.sources.tables import Layers

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _csv_value(v) -> str:
    return "" if v is None else '"' + str(v).replace('"', '""') + '"'


def deliver_as_csv(folder: str, target: str) -> None:
    """Write the stored feeds of `folder` as delivered CSV files under `target`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, stem in Feeds.CSV_FEEDS.items():
        cols = FEED_SCHEMAS[name].fieldNames()
        rows = con.execute(f"SELECT {', '.join(cols)} FROM read_parquet('{folder}/{name}.parquet')").fetchall()
        os.makedirs(f"{target}/{stem}", exist_ok=True)
        with open(f"{target}/{stem}/{stem}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write(",".join(cols) + "\n")
            fh.writelines(",".join(_csv_value(v) for v in r) + "\n" for r in rows)
    cols = ", ".join(ORDER_LINE_COLUMNS)
    lines = con.execute(
        f"SELECT landing_file, epoch(landed_at)::BIGINT, {cols} FROM read_parquet('{folder}/order_lines.parquet')"
    ).fetchall()
    files: dict[str, list] = {}
    for r in lines:
        files.setdefault(r[0], []).append(r)
    for name, rows in files.items():
        path = f"{target}/order_items/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(",".join(ORDER_LINE_COLUMNS) + "\n")
            fh.writelines(",".join(_csv_value(v) for v in r[2:]) + "\n" for r in rows)
        os.utime(path, (rows[0][1], rows[0][1]))


def snapshot(layers: Layers) -> dict[str, Counter]:
    out = {}
    for name in ("dim_products", "dim_customers", "dim_date", "fact_orders", "fact_transactions"):
        df = layers.read("gold", name)
        out[name] = Counter(tuple(r) for r in df.collect())
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_deliveries_match_tables_and_rerun_is_stable(spark, scratch, folder):
    root = data_dir(folder)
    csv_root = tempfile.mkdtemp(prefix="deliveries-", dir=scratch)
    deliver_as_csv(root, csv_root)
    layers = Layers(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch))
    star = StarSchema(spark, csv_root, layers, csv=True)
    counts = {(r.layer, r.name): r.row_count for r in star.refresh().collect()}
    first = snapshot(layers)
    StarSchema(spark, csv_root, layers, csv=True).refresh().collect()
    assert snapshot(layers) == first

    tables = StarSchema(spark, root)
    assert first["fact_orders"] == Counter(tuple(r) for r in tables.fact_orders().collect())
    assert first["fact_transactions"] == Counter(tuple(r) for r in tables.fact_transactions().collect())
    assert first["dim_customers"] == Counter(tuple(r) for r in tables.dim_customers().collect())
    assert counts[("bronze", "order_items")] == spark.read.parquet(f"{root}/order_lines.parquet").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_lines_shuffle_once_and_lookups_broadcast(spark):
    star = StarSchema(spark, data_dir("sf0.001"))
    fact_plan = _plan(star.fact_orders())
    assert fact_plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in fact_plan
    assert "BroadcastHashJoin" in _plan(star.dim_customers())


def test_core_jobs_stay_on_the_jvm(spark):
    star = StarSchema(spark, data_dir("sf0.001"))
    frames = [
        star.fact_transactions(),
        reports.revenue_analysis(star.fact_orders()),
        reports.customer_insights(star.fact_orders(), star.dim_customers()),
        reports.product_price_changes(star.fact_orders()),
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
