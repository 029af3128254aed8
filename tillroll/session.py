"""A local SparkSession configured the way the jobs expect: UTC time, adaptive execution on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    warehouse: str | None = None,
    checkpoint: str | None = None,
    app_name: str = "tillroll",
) -> SparkSession:
    """Build (or get) a session for running the jobs on one machine.

    On a cluster, configure the same settings in the cluster's session instead: UTC session time
    zone, adaptive execution with skew-join handling, and a shared `spark.checkpoint.dir`.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
