"""Dealing rows out by key over as many tasks as their number needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A task sorts its rows by key in memory; so many wide rows take some hundred megabytes.
ROWS_PER_TASK = 250_000


def tasks_for(rows: int) -> int:
    """How many tasks share so many rows."""
    return -(-rows // ROWS_PER_TASK)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring the rows of each key together, in tasks of about ROWS_PER_TASK of the `rows` that `df` has.

    The session's number of shuffle partitions is fixed, so with it alone a task's rows would grow with
    the input. It stays the least number, which adaptive execution may lower for small inputs.
    """
    needed = tasks_for(rows)
    if needed <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(needed, *keys)
