"""Order-dependent operators that stay distributed when one key is very large.

* `global_row_number` numbers all rows of a frame in a total order without a single-partition
  window: a range-partitioned sort, per-partition counts, and offsets from a table with one row
  per partition.
* `number_within` numbers the rows of every group without gaps, splitting large groups into cells.
* `ordered_lag` gives each row the previous row's value within its group, splitting every group
  into time buckets so that a hot group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import cut_lineage


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based row number over the whole frame in `order`, which must be total.

    The frame is range-partitioned and sorted on `order`; rows get a partition-local position,
    and each partition's offset is the number of rows in the partitions before it. The sorted
    frame is checkpointed so both uses see the same partitioning.
    """
    partitions = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    sorted_df = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(
        sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset", "_first")
    # One row per partition: a fixed, small broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)).drop(
        "_pid", "_mid", "_offset", "_first"
    )


def number_within(
    df: DataFrame, group: str, spread: Sequence[str], name: str = "number", rows_per_cell: int = 20_000
) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no particular order.

    `df` must give the same rows each time it is read (a stored table). A group is split by a hash of
    the `spread` columns into cells of about `rows_per_cell` rows, so a group holding most rows is
    numbered by many tasks; each cell starts where the cells before it end. NULL is a group too.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / rows_per_cell).alias("_cells"))
    sizes = sizes.withColumnRenamed(group, "_of")
    celled = df.join(sizes, F.col(group).eqNullSafe(F.col("_of"))).withColumn(
        "_cell", F.pmod(F.xxhash64(*spread), F.col("_cells"))
    )
    counts = celled.groupBy("_of", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_of").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("_of").alias("_start_of"), F.col("_cell").alias("_start_cell"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    within = F.row_number().over(Window.partitionBy("_of", "_cell").orderBy(*spread)) - 1
    numbered = celled.withColumn("_within", within).join(
        starts, F.col("_of").eqNullSafe(F.col("_start_of")) & (F.col("_cell") == F.col("_start_cell"))
    )
    return numbered.select(*df.columns, (F.col("_start") + F.col("_within")).cast("long").alias(name))


def ordered_lag(
    df: DataFrame,
    groups: Sequence[str],
    order_key: Column,
    value: str,
    bucket: Column,
    name: str = "prev_value",
) -> DataFrame:
    """Add `name`: `value` of the previous row of the same group in `order_key` order.

    `order_key` must be a total order within a group (a struct of sortable fields) and `bucket`
    a coarser, order-preserving part of it (such as the hour of a timestamp). The lag is taken
    within each (group, bucket) cell; one window pass also marks each cell's first and last row.
    The first row of a cell takes the last value of the group's previous non-empty cell, from a
    table with one row per cell. Groups are keyed as one struct, which is never NULL and treats
    NULL fields as equal, so the join back is a plain equi-join on the window's own partitioning.
    """
    keyed = df.withColumn("_g", F.struct(*[F.col(g) for g in groups])).withColumn("_ok", order_key).withColumn(
        "_bk", bucket
    )
    w = Window.partitionBy("_g", "_bk").orderBy("_ok")
    cells = keyed.withColumns(
        {
            "_lag": F.lag(value).over(w),
            "_first": F.lag(F.lit(1)).over(w).isNull(),
            "_last": F.lead(F.lit(1)).over(w).isNull(),
        }
    )
    last_values = cells.filter(F.col("_last")).select("_g", "_bk", F.col(value).alias("_last_value"))
    carried = last_values.select(
        "_g", "_bk", F.lag("_last_value").over(Window.partitionBy("_g").orderBy("_bk")).alias("_carry")
    )
    joined = cells.join(carried, ["_g", "_bk"], "left")
    out = joined.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
    return out.drop("_g", "_ok", "_bk", "_lag", "_first", "_last", "_carry")
