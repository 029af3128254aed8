"""Table-level operators: projection, NULL handling, value correction, deduplication, preview."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Select and reorder columns, then rename some of them."""
    out = df.select(*columns)
    return out.withColumnsRenamed(dict(renames)) if renames else out


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where `column` is NULL."""
    return df.filter(F.col(column).isNull())


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    return df.dropna(subset=list(keys))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL in the given text columns by a default value."""
    return df.fillna(dict(defaults))


def replace_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value, case-sensitive correction of one column; other values, NULL included, stay."""
    c = F.col(column)
    expr: Column = c
    for src, dst in mapping.items():
        expr = F.when(c == F.lit(src), F.lit(dst)).otherwise(expr)
    return df.withColumn(column, expr)


def ascending_nulls_last(columns: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns]


def dedupe(
    df: DataFrame, keys: Sequence[str | Column], prefer: Sequence[Column], pre_shuffle_limit: bool = False
) -> DataFrame:
    """One row per key, NULL keys grouping together; the first row under `prefer` survives.

    `prefer` must make the choice total (end it with every column) so the survivor does not depend
    on partitioning. The data is shuffled once on the key and sorted within each key; the first
    row is the one with no predecessor. With `pre_shuffle_limit`, `row_number() == 1` is used
    instead, and Spark adds a per-partition top-1 before the shuffle: worth its extra sort only
    when many repeats of a key sit in the same input split.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*key_cols).orderBy(*prefer)
    if pre_shuffle_limit:
        return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    return df.withColumn("_prev", F.lag(F.lit(1)).over(w)).filter(F.col("_prev").isNull()).drop("_prev")


def preview(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """First `n` rows; with `order_by`, the first `n` in that order (a top-n sort, no full sort)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
