"""Landing files of the order line feed: reading them with lineage, and loading new ones once.

Landing files are header CSVs of the 13 order line columns. A file's lineage name is its path from
the landing folder's own name on, such as `landing/order_items_2025010109_000.csv`, subfolders
included. Its arrival time is the file's modification time.

Incremental loads append each run's new files as one folder under the bronze location. Spark's
job commit writes the folder's `_SUCCESS` marker last, so a run stopped midway leaves a folder
without it; readers take only committed folders, and the next run loads those files again. The
record of loaded files is the bronze rows themselves, committed together with them. Each run's files
are listed once in a small table beside it, so later runs need not read the rows again.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import ORDER_LINE_COLUMNS, ORDER_LINES

# CSV dialect of landing files: quoted text with doubled quotes, an unquoted empty field is NULL
# and a quoted empty field is empty text; surrounding spaces are data. The parser reports an
# unquoted empty field as `nullValue`, so a marker that never occurs as data keeps the two apart.
LANDING_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RUN_PREFIX = "run="
FILE_LISTS = "_files"


def lineage_name(spark: SparkSession, path: Column, folder: str) -> Column:
    """The path of a file under `folder` from the folder's own name on."""
    hpath, fs = _fs(spark, folder)
    parts = F.split(F.regexp_replace(path, r"^([A-Za-z][\w+.-]*:)?(//[^/]*)?/+", ""), "/")
    return F.array_join(F.slice(parts, max(1, fs.makeQualified(hpath).depth()), F.size(parts)), "/")


def with_file_lineage(df: DataFrame, folder: str) -> DataFrame:
    """The 13 feed columns plus landing_file (path from `folder` on) and landed_at (modification time)."""
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return df.select(
        *ORDER_LINE_COLUMNS,
        lineage_name(df.sparkSession, F.url_decode(encoded), folder).alias("landing_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_landing_files(spark: SparkSession, folder: str, paths: list[str] | None = None) -> DataFrame:
    """Landing files under `folder`, all or those of `paths`, as feed rows with lineage."""
    raw = spark.read.schema(ORDER_LINES).options(**LANDING_CSV_OPTIONS).csv(paths or folder)
    return with_file_lineage(raw, folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_runs(spark: SparkSession, location: str) -> list[str]:
    """Run folders under `location` whose write committed (they hold a `_SUCCESS` marker)."""
    root, fs = _fs(spark, location)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    runs = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(RUN_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                runs.append(p.toString())
    return sorted(runs)


def run_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[1]


def read_loaded(spark: SparkSession, location: str) -> DataFrame | None:
    """Committed bronze rows of all runs, or None before the first committed run."""
    runs = committed_runs(spark, location)
    return spark.read.parquet(*runs) if runs else None


def new_files(spark: SparkSession, landing: str, loaded: DataFrame) -> list[str]:
    """Paths under `landing` that `loaded` does not name yet. Lists the files without opening them."""
    found = spark.read.format("binaryFile").load(landing).select("path")
    found = found.withColumn("_name", lineage_name(spark, F.col("path"), landing))
    found = found.join(loaded.select(F.col("landing_file").alias("_name")), "_name", "left_anti")
    # The reader takes paths as patterns, so characters with a meaning there are escaped.
    return [re.sub(r"([\[\]{}*?\\])", r"\\\1", r["path"]) for r in found.select("path").collect()]


def ingest_new_files(spark: SparkSession, landing: str, location: str) -> DataFrame:
    """Append every landing file not yet loaded to the bronze folder `location`, exactly once.

    Files loaded before are not read again, and a run without new files writes nothing.

    Returns one row per loaded file (this run's and earlier ones): landing_file, landed_at and
    row_count.
    """
    paths = new_files(spark, landing, loaded_files(spark, location))
    if not paths:
        return loaded_files(spark, location)
    rows = read_landing_files(spark, landing, paths).select(
        *ORDER_LINE_COLUMNS,
        F.col("landing_file").alias("file_name"),
        F.current_timestamp().alias("ingested_timestamp"),
        F.col("landed_at").alias("file_landed_at"),
    )
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    rows.write.mode("errorifexists").parquet(f"{location.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")
    return loaded_files(spark, location)


def loaded_files(spark: SparkSession, location: str) -> DataFrame:
    """One row per file committed to the bronze folder: landing_file, landed_at, row_count.

    Read from the runs' lists of files. A run without a list, also one stopped before it had written
    it, gets its list now.
    """
    lists = f"{location.rstrip('/')}/{FILE_LISTS}"
    listed = {run_name(path) for path in committed_runs(spark, lists)}
    runs = committed_runs(spark, location)
    for run in runs:
        if run_name(run) not in listed:
            files = spark.read.parquet(run).groupBy(F.col("file_name").alias("landing_file")).agg(
                F.min("file_landed_at").alias("landed_at"), F.count(F.lit(1)).alias("row_count")
            )
            files.write.mode("append").parquet(f"{lists}/{run_name(run)}")
    if not runs:
        return spark.createDataFrame([], "landing_file string, landed_at timestamp, row_count bigint")
    # A list that was stopped midway and written again can name a file twice.
    return spark.read.parquet(*committed_runs(spark, lists)).distinct()
