"""The star-schema pipeline: raw feeds -> bronze -> silver -> gold -> reporting view.

`StarSchema` gives every intermediate result as a lazy DataFrame computed from the raw feeds, so a
report can run as one Spark plan from the files, and it writes each layer's tables when asked.
Dimension and fact chains are independent until the reporting view joins them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clean, model
from tillroll.sources.feeds import Feeds, with_lineage
from tillroll.sources.schemas import DIMENSION_FEEDS, FEED_TABLES, ORDER_LINE_COLUMNS
from tillroll.sources.tables import Layers

# Silver and gold table names of each job's output.
SILVER_TABLES = {
    "clean_brands": "brands",
    "clean_categories": "category",
    "clean_products": "products",
    "clean_customers": "customers",
    "clean_calendar": "date",
    "clean_order_lines": "order_items",
}
GOLD_TABLES = {
    "build_dim_products": "dim_products",
    "build_dim_customers": "dim_customers",
    "build_dim_date": "dim_date",
    "build_fact_orders": "fact_orders",
}
VIEW_NAME = "fact_transactions"


def counts_frame(spark: SparkSession, frames: list[tuple[list[str], DataFrame]], names: list[str]) -> DataFrame:
    """One row per frame: its labels and its row count, computed in one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            *[F.lit(v).alias(n) for n, v in zip(names, labels)], "row_count"
        )
        for labels, df in frames
    ]
    return reduce(DataFrame.unionByName, parts)


class StarSchema:
    """Pipeline over the six raw feeds stored under `root`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layers: Layers | None = None,
        run_time: Column | None = None,
        csv: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.feeds = Feeds(spark, root, csv)
        self.layers = layers or Layers(spark)
        self.run_time = run_time
        # Silver frames read back from stored tables once they are written (see `refresh`).
        self._stored_silver: dict[str, DataFrame] = {}

    # -- silver frames ---------------------------------------------------------------------
    def _silver(self, job: str, build: Callable[[], DataFrame]) -> DataFrame:
        stored = self._stored_silver.get(job)
        return stored if stored is not None else build()

    def clean_brands(self) -> DataFrame:
        return self._silver("clean_brands", lambda: clean.clean_brands(self.feeds.brands))

    def clean_categories(self) -> DataFrame:
        return self._silver("clean_categories", lambda: clean.clean_categories(self.feeds.categories))

    def clean_products(self) -> DataFrame:
        return self._silver("clean_products", lambda: clean.clean_products(self.feeds.products))

    def clean_customers(self) -> DataFrame:
        return self._silver("clean_customers", lambda: clean.clean_customers(self.feeds.customers))

    def clean_calendar(self) -> DataFrame:
        return self._silver("clean_calendar", lambda: clean.clean_calendar(self.feeds.calendar))

    def clean_order_lines(self) -> DataFrame:
        return self._silver("clean_order_lines", lambda: clean.clean_order_lines(self.feeds.order_lines, self.run_time))

    # -- gold frames -----------------------------------------------------------------------
    def dim_products(self) -> DataFrame:
        return model.dim_products(self.clean_products(), self.clean_brands(), self.clean_categories())

    def dim_customers(self) -> DataFrame:
        return model.dim_customers(self.clean_customers())

    def dim_date(self) -> DataFrame:
        return model.dim_date(self.clean_calendar())

    def fact_orders(self) -> DataFrame:
        return model.fact_orders(self.clean_order_lines())

    def fact_transactions(self) -> DataFrame:
        return model.fact_transactions(self.fact_orders(), self.dim_date(), self.dim_products())

    # -- bronze writes ---------------------------------------------------------------------
    def ingest_dimension_feeds(self) -> DataFrame:
        """Load the five dimension feeds unchanged into bronze, with lineage; return row counts."""
        frames = []
        for table in DIMENSION_FEEDS:
            raw = self.feeds.by_name(FEED_TABLES[table])
            stored = self.layers.overwrite_evolving(with_lineage(raw, "_source_file", "ingested_at"), "bronze", table)
            frames.append(([table], stored))
        return counts_frame(self.spark, frames, ["table_name"])

    def bronze_order_lines(self) -> DataFrame:
        """Order feed rows as bronze rows: 13 text columns, file_name and ingested_timestamp."""
        raw = self.feeds.order_lines
        return with_lineage(
            raw.select(*ORDER_LINE_COLUMNS, "landing_file"), "file_name", "ingested_timestamp", F.col("landing_file")
        ).drop("landing_file")

    def ingest_order_lines(self) -> DataFrame:
        """Replace the bronze order table with every delivered row; return it."""
        return self.layers.overwrite_evolving(self.bronze_order_lines(), "bronze", "order_items")

    # -- silver and gold writes ------------------------------------------------------------
    def write_silver(self, job: str) -> DataFrame:
        frame = getattr(self, job)()
        name = SILVER_TABLES[job]
        if job in ("clean_order_lines", "clean_products", "clean_customers", "clean_calendar"):
            return self.layers.overwrite_evolving(frame, "silver", name)
        return self.layers.overwrite(frame, "silver", name)

    def write_gold(self, job: str) -> DataFrame:
        frame = {
            "build_dim_products": self.dim_products,
            "build_dim_customers": self.dim_customers,
            "build_dim_date": self.dim_date,
            "build_fact_orders": self.fact_orders,
        }[job]()
        name = GOLD_TABLES[job]
        if job == "build_dim_products":
            return self.layers.overwrite(frame, "gold", name)
        return self.layers.overwrite_evolving(frame, "gold", name)

    def publish_view(self) -> DataFrame:
        """Create or replace the persistent reporting view over the stored gold tables."""
        sql = model.fact_transactions_sql("gold.fact_orders", "gold.dim_date", "gold.dim_products")
        return self.layers.publish_view(sql, "gold", VIEW_NAME)

    def publish_fact_transactions(self) -> DataFrame:
        """Write the gold tables the view reads, then publish the view and return its rows."""
        for job in ("build_dim_date", "build_dim_products", "build_fact_orders"):
            self.write_gold(job)
        return self.publish_view()

    def refresh(self) -> DataFrame:
        """Run every layer in order, replacing each table, and return one row count per table.

        Tables of one layer do not depend on each other, so each layer's writes are submitted
        together as concurrent Spark jobs; the layers themselves run in order.
        """
        self.layers.setup()
        _together([self.ingest_dimension_feeds, self.ingest_order_lines])
        written: list[tuple[list[str], DataFrame]] = []
        for table in ("brands", "category", "products", "customers", "date", "order_items"):
            written.append((["bronze", table], self.layers.read("bronze", table)))
        silver = _together([lambda job=job: self.write_silver(job) for job in SILVER_TABLES])
        for (job, table), stored in zip(SILVER_TABLES.items(), silver):
            written.append((["silver", table], stored))
            # Gold reads the stored silver rows instead of cleaning the feeds again.
            self._stored_silver[job] = stored
        gold = _together([lambda job=job: self.write_gold(job) for job in GOLD_TABLES])
        for table, stored in zip(GOLD_TABLES.values(), gold):
            written.append((["gold", table], stored))
        written.append((["gold", VIEW_NAME], self.publish_view()))
        return counts_frame(self.spark, written, ["layer", "name"])


def _together(tasks: list[Callable[[], DataFrame]]) -> list[DataFrame]:
    """Run independent writes as concurrent Spark jobs; results in task order, errors re-raised."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
