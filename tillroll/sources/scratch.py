"""Intermediate tables of multi-step jobs, kept in the cluster's shared checkpoint folder.

A step that several later steps read, or that an iteration replaces, is written once as Parquet and
read back. That cuts the lineage, and a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITING: dict[SparkSession, list] = {}
_LOCK = threading.Lock()


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a session without one gets a folder in its warehouse."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    target = conf or os.path.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


@contextmanager
def freeing_shuffles(df: DataFrame) -> Iterator[None]:
    """Delete the shuffle files of writes of `df` as soon as each write ends.

    Spark otherwise keeps them until its driver happens to collect garbage, so a job of many writes fills
    the disks with files that nothing reads again. Writes of one session may run at the same time; the
    session gets its own setting back after the last of them.
    """
    session = df.sparkSession
    with _LOCK:
        state = _WRITING.setdefault(session, [session.conf.get(FREE_SHUFFLES, "false"), 0])
        state[1] += 1
        session.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _LOCK:
            state[1] -= 1
            if not state[1]:
                session.conf.set(FREE_SHUFFLES, state[0])
                del _WRITING[session]


class Scratch:
    """A fresh folder for one run's intermediate tables, under the session's checkpoint folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` under `name` and return the stored rows."""
        path = f"{self.root}/{name}"
        with freeing_shuffles(df):
            df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and that nothing will read again."""
        for name in names:
            if name in self._written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._written.discard(name)
