"""Readers for the raw feeds, always under their declared schema (no inference pass).

Two physical forms are supported:

* CSV files with a header, as delivered by the source systems (`read_feed`, `read_landing`);
  lineage comes from the file each row was read from.
* Stored feed tables in Parquet (`read_feed_table`), where the order line feed already carries
  `landing_file` and `landed_at` for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.landing import LANDING_CSV_OPTIONS, read_landing_files
from tillroll.sources.schemas import FEED_SCHEMAS, ORDER_LINES


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV under an explicit schema.

    PERMISSIVE mode: a value that does not fit its type becomes NULL instead of failing the load,
    short rows are padded with NULLs, and surrounding spaces are kept. An unquoted empty field is
    NULL and a quoted one is empty text.
    """
    return spark.read.schema(schema).options(**LANDING_CSV_OPTIONS).csv(path)


def read_landing(spark: SparkSession, pattern: str, schema: T.StructType = ORDER_LINES) -> DataFrame:
    """Read many landing CSV files (a glob or a folder) as one all-text table."""
    return read_feed(spark, pattern, schema)


def with_lineage(df: DataFrame, file_col: str | None, time_col: str, file_expr: Column | None = None) -> DataFrame:
    """Add the source file path and one load time per query.

    `file_expr` overrides where the path comes from; by default it is the scanned file itself.
    Without `file_col`, only the time column is added.
    """
    cols: dict[str, Column] = {}
    if file_col is not None:
        cols[file_col] = file_expr if file_expr is not None else F.col("_metadata.file_path")
    cols[time_col] = F.current_timestamp()
    return df.withColumns(cols)


def feed_table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_feed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored feed table by name from `root`, under its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_table_path(root, name))


class Feeds:
    """The six raw feeds of one data root, read lazily on first use.

    By default the feeds are stored tables (`<root>/<name>.parquet`). With `csv=True` they are
    delivered files: `<root>/<feed>/<feed>.csv` for each dimension and the landing folder
    `<root>/order_items/landing/` for order lines, whose lineage comes from the files.
    """

    # Delivery folder and file stem of each dimension feed.
    CSV_FEEDS = {
        "brand_feed": "brands",
        "category_feed": "category",
        "calendar_feed": "date",
        "product_feed": "products",
        "customer_feed": "customers",
    }

    def __init__(self, spark: SparkSession, root: str, csv: bool = False):
        self.spark = spark
        self.root = root
        self.csv = csv

    def _read(self, name: str) -> DataFrame:
        if not self.csv:
            return read_feed_table(self.spark, self.root, name)
        if name == "order_lines":
            return read_landing_files(self.spark, os.path.join(self.root, "order_items", "landing"))
        stem = self.CSV_FEEDS[name]
        return read_feed(self.spark, os.path.join(self.root, stem, f"{stem}.csv"), FEED_SCHEMAS[name])

    @property
    def brands(self) -> DataFrame:
        return self._read("brand_feed")

    @property
    def categories(self) -> DataFrame:
        return self._read("category_feed")

    @property
    def calendar(self) -> DataFrame:
        return self._read("calendar_feed")

    @property
    def products(self) -> DataFrame:
        return self._read("product_feed")

    @property
    def customers(self) -> DataFrame:
        return self._read("customer_feed")

    @property
    def order_lines(self) -> DataFrame:
        return self._read("order_lines")

    def by_name(self, name: str) -> DataFrame:
        return self._read(name)
