"""Layered table storage: bronze, silver and gold schemas in the session catalog.

A table is a view over one of two copies, stored as Parquet (or another file format passed in) at
fixed paths under a warehouse root. A refresh writes the copy that nobody reads and then switches the
view in one step. So readers find either the old or the new state in full, a refresh that fails leaves
the old one, a refresh may read the table it replaces, and the state before it can be restored. Fixed
paths make a rerun replace the same files, even in a fresh session whose catalog is empty.

Merges and backfills change partitions of the current copy in place. Spark writes the new partitions
beside the old ones and swaps them when all are complete, so a merge can read the partitions it replaces.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.scratch import Scratch, checkpoint_dir, freeing_shuffles, warehouse_root
from tillroll.sources.spread import spread

LAYERS = ("bronze", "silver", "gold")
BUCKET_COL = "_bucket"
COPIES = ("copy_a", "copy_b")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the reliable checkpoint folder and return a plan reading it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Layers:
    """Bronze, silver and gold schemas under one warehouse root.

    `fmt` is the storage format of every table; Parquet by default.
    """

    def __init__(self, spark: SparkSession, warehouse: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.warehouse = (warehouse or warehouse_root(spark)).rstrip("/")
        self.fmt = fmt

    # -- housekeeping --------------------------------------------------------------------
    def location(self, layer: str, name: str | None = None) -> str:
        base = f"{self.warehouse}/{layer}.db"
        return base if name is None else f"{base}/{name}"

    def setup(self, layers: Sequence[str] = LAYERS) -> DataFrame:
        """Create each layer's schema if missing; return the catalog's list of schemas."""
        for layer in layers:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{self.location(layer)}'")
        return self.spark.sql("SHOW DATABASES")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")

    def drop(self, layer: str, name: str) -> None:
        """Drop a stale table or view from the catalog; its files stay where they are."""
        if not self.exists(layer, name):
            return
        kind = self.spark.catalog.getTable(f"{layer}.{name}").tableType
        self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {layer}.{name}")

    def _copies(self, layer: str, name: str) -> tuple[str | None, str | None]:
        """The copies that hold the table's current state and the one before its last refresh."""
        if not self.exists(layer, name):
            return None, None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {layer}.{name}").collect()
        properties = {r["key"]: r["value"] for r in rows}
        return properties.get("current_copy"), properties.get("former_copy") or None

    def _switch(self, layer: str, name: str, current: str, former: str | None) -> None:
        """Let readers see the copy `current` from now on."""
        if self.exists(layer, name) and self.spark.catalog.getTable(f"{layer}.{name}").tableType != "VIEW":
            self.drop(layer, name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.{name} "
            f"TBLPROPERTIES ('current_copy' = '{current}', 'former_copy' = '{former or ''}') "
            f"AS SELECT * FROM {layer}.{name}__{current}"
        )

    def stored_name(self, layer: str, name: str) -> str:
        """The name under which a table's current copy can be written to."""
        return f"{name}__{self._copies(layer, name)[0]}"

    # -- reads -----------------------------------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame:
        df = self.spark.table(f"{layer}.{name}")
        return df.drop(BUCKET_COL) if BUCKET_COL in df.columns else df

    def read_near(self, rows: DataFrame, bucket: Column, layer: str, name: str) -> DataFrame:
        """Stored rows of a merged table in the range of buckets that `rows` fall into."""
        found = bucket_range(rows.select(bucket.cast("long").alias(BUCKET_COL)))
        return self.spark.table(f"{layer}.{name}").filter(found).drop(BUCKET_COL)

    def query(self, sql: str, **frames: DataFrame) -> DataFrame:
        """Run SQL over named DataFrames (as temp views) and stored tables."""
        for view, frame in frames.items():
            frame.createOrReplaceTempView(view)
        return self.spark.sql(sql)

    # -- writes ----------------------------------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace a table's rows (and schema) with `df`; return the stored table.

        Until all rows are written, and if that fails, the table stays as it was. Rows of one
        partition are brought together first, so that it gets a few large files instead of one from
        every task.
        """
        self.setup([layer])
        current, former = self._copies(layer, name)
        spare = COPIES[current == COPIES[0]]
        if former:
            self._switch(layer, name, current, None)  # its files are about to go
        self._write_copy(df, layer, name, spare, partition_by)
        self._switch(layer, name, spare, current)
        return self.read(layer, name)

    def _write_copy(self, df: DataFrame, layer: str, name: str, copy: str, partition_by: Sequence[str] = ()) -> None:
        stored = f"{name}__{copy}"
        self.drop(layer, stored)
        rows = df.hint("rebalance", *partition_by) if partition_by else df
        writer = rows.write.mode("overwrite").format(self.fmt).option("path", self.location(layer, stored))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with freeing_shuffles(df):
            writer.saveAsTable(f"{layer}.{stored}")

    def roll_back(self, layer: str, name: str) -> DataFrame:
        """Restore the rows and columns a table held before its last refresh.

        Merges into the table since then belong to the state that is left. Rolling back once more
        returns to that state.
        """
        current, former = self._copies(layer, name)
        if former is None:
            raise ValueError(f"{layer}.{name} has no earlier state to return to")
        self._switch(layer, name, former, current)
        return self.read(layer, name)

    def forget_former(self, layer: str, name: str) -> None:
        """Empty the copy that is not current, whatever it holds, so that only the current state exists."""
        current, _ = self._copies(layer, name)
        self._switch(layer, name, current, None)
        self._write_copy(self.read(layer, name).limit(0), layer, name, COPIES[current == COPIES[0]])

    def rewrite(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace a table's rows with `df` and keep its partitions."""
        columns = self.spark.catalog.listColumns(f"{layer}.{self.stored_name(layer, name)}")
        return self.overwrite(df, layer, name, [c.name for c in columns if c.isPartition])

    def evolved_frame(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """`df` widened to the stored table's schema: old columns first, in their order, then new ones.

        Old columns missing from `df` become NULL. A column on both sides with different types is
        an error, never a silent cast.
        """
        if not self.exists(layer, name):
            return df
        old = self.read(layer, name).schema
        new_types = {f.name: f.dataType for f in df.schema.fields}
        for field in old.fields:
            if field.name in new_types and new_types[field.name] != field.dataType:
                raise TypeError(
                    f"column {field.name} of {layer}.{name} is {field.dataType.simpleString()}, "
                    f"new rows have {new_types[field.name].simpleString()}"
                )
        old_names = [f.name for f in old.fields]
        cols: list[Column] = [
            F.col(f.name) if f.name in new_types else F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields
        ]
        cols += [F.col(c) for c in df.columns if c not in old_names]
        return df.select(*cols)

    def overwrite_evolving(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's rows while keeping its old columns and adding new ones."""
        return self.overwrite(self.evolved_frame(df, layer, name), layer, name, partition_by)

    def table_from_query(self, sql: str, layer: str, name: str, **frames: DataFrame) -> DataFrame:
        """Create or replace a table from a query over named frames and stored tables.

        The query may define named subqueries and read the table it replaces. If it fails, the old
        table stays. The names of the frames are free again afterwards.
        """
        try:
            return self.overwrite(self.query(sql, **frames), layer, name)
        finally:
            for view in frames:
                self.spark.catalog.dropTempView(view)

    def publish_view(self, sql: str, layer: str, name: str) -> DataFrame:
        """Store a query over catalog tables as a persistent, unmaterialised view."""
        self.setup([layer])
        if self.exists(layer, name) and self.spark.catalog.getTable(f"{layer}.{name}").tableType != "VIEW":
            self.drop(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {sql}")
        return self.spark.table(f"{layer}.{name}")

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str]) -> DataFrame:
        """Overwrite only the partitions that `df` has rows for; all others stay untouched."""
        if not self.exists(layer, name):
            return self.overwrite(df, layer, name, partition_by)
        copy = self.stored_name(layer, name)
        stored = self.spark.table(f"{layer}.{copy}")
        self._write_touched(df.select(*stored.columns).hint("rebalance", *partition_by), layer, copy, partition_by)
        return self.read(layer, name)

    def _write_touched(
        self, rows: DataFrame, layer: str, copy: str, partition_by: Sequence[str], mode: str = "overwrite"
    ) -> None:
        """Write `rows` over those partitions of a stored copy that they fall into, or append them there."""
        with freeing_shuffles(rows):
            (
                rows.write.mode(mode)
                .format(self.fmt)
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partition_by)
                .save(self.location(layer, copy))
            )
        self.spark.sql(f"MSCK REPAIR TABLE {layer}.{copy}")
        self.spark.catalog.refreshTable(f"{layer}.{copy}")

    def clear_partitions(self, layer: str, name: str, column: str, values: Sequence) -> None:
        """Empty the given partitions of a table partitioned by `column` (static overwrite)."""
        copy = self.stored_name(layer, name)
        stored = self.spark.table(f"{layer}.{copy}")
        data_cols = [c for c in stored.columns if c != column]
        empty = self.spark.createDataFrame([], stored.select(*data_cols).schema)
        view = scratch_name("_empty")
        empty.createOrReplaceTempView(view)
        for value in values:
            spec = f"{column} = '{value}'"
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {layer}.{copy} PARTITION ({spec}) SELECT {', '.join(data_cols)} FROM {view}"
            )
        self.spark.catalog.dropTempView(view)

    def merge_by_key(
        self,
        updates: DataFrame,
        layer: str,
        name: str,
        keys: Sequence[str],
        prefer: Sequence[Column] = (),
        buckets: int = 64,
        bucket: Column | None = None,
    ) -> DataFrame:
        """Upsert `updates` (one row per key) into a table keyed by `keys`, NULL equal to NULL.

        For a key both stored and incoming, the row first under `prefer` wins, and the incoming
        row wins ties; with no `prefer`, incoming rows always replace stored ones. Stored keys
        absent from `updates` stay, so merging the same rows again changes nothing.

        The table is partitioned by a bucket of the key. The updates are stored in a scratch table first,
        which goes at the end. Only their keys are compared with the stored ones of their buckets. A bucket
        is rewritten if an incoming row wins against a stored one in it; rows with new keys are appended.
        So a merge moves few rows that it doesn't change. If it is stopped between the two writes, merging
        the same rows again completes it.
        By default the bucket is a hash of the key into `buckets` parts; a caller whose keys arrive
        in order (rising ids) passes a range `bucket` expression of the key instead, so that a batch
        of new keys touches only the newest buckets.
        """
        if bucket is None:
            bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
        staged = updates.withColumn(BUCKET_COL, bucket.cast("long"))
        if not self.exists(layer, name):
            self.overwrite(staged, layer, name, [BUCKET_COL])
            return self.read(layer, name)
        scratch, copy = Scratch(self.spark), self.stored_name(layer, name)
        stored = self.spark.table(f"{layer}.{copy}")
        staged = scratch.store("updates", staged.select(*stored.columns))
        key = [BUCKET_COL, *keys]
        near = stored.filter(bucket_range(staged))
        again = scratch.store("again", matching(near.select(*key), staged, key))
        repeated = again.count()
        if repeated:
            rivals = matching(near, again, key).withColumn("_src", F.lit(1))
            both = rivals.unionByName(matching(staged, again, key).withColumn("_src", F.lit(0)))
            w = Window.partitionBy(*key).orderBy(*prefer, F.col("_src").asc())
            first = spread(both, 2 * repeated, *key).withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
            won = scratch.store("won", first.filter("_src = 0").select(*stored.columns))
            if not won.isEmpty():
                changed = stored.filter(bucket_range(won)).join(won.select(BUCKET_COL).distinct(), BUCKET_COL, "left_semi")
                kept = matching(changed.select(*stored.columns), won, key, "left_anti")
                self._write_touched(kept.unionByName(won), layer, copy, [BUCKET_COL])
            staged = matching(staged, again, key, "left_anti")
        self._write_touched(staged, layer, copy, [BUCKET_COL], "append")
        scratch.drop("updates", "again", "won")
        return self.read(layer, name)


def matching(rows: DataFrame, others: DataFrame, key: Sequence[str], how: str = "left_semi") -> DataFrame:
    """The `rows` whose key is among those of `others` (or is not: "left_anti"), NULL equal to NULL."""
    found = others.select(*[F.col(c).alias(f"_other_{i}") for i, c in enumerate(key)])
    return rows.join(found, [F.col(c).eqNullSafe(F.col(f"_other_{i}")) for i, c in enumerate(key)], how)


def bucket_range(rows: DataFrame) -> Column:
    """A condition on the stored bucket, in literals, that lets a scan skip partitions `rows` do not touch.

    Buckets below 0 (odd keys) and from 0 up are bounded apart, so that one odd key does not widen
    the range to the whole table.
    """
    bucket = F.col(BUCKET_COL)
    sides = [F.when(bucket < 0, bucket), F.when(bucket >= 0, bucket)]
    ends = rows.agg(*[end(side) for side in sides for end in (F.min, F.max)]).first()
    found = F.lit(False)
    for low, high in (ends[:2], ends[2:]):
        if low is not None:
            found = found | bucket.between(low, high)
    return found


def scratch_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
