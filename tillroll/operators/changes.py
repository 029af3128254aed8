"""Which rows a refresh changed, and placeholders for members that facts use but dimensions lack."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import clean, model
from tillroll.sources.schemas import BRANDS, CATEGORIES, CUSTOMERS, PRODUCTS
from tillroll.sources.tables import Layers, cut_lineage

FACT_KEY = ("transaction_id", "seq_no")
# The gold table and key column of each dimension that the order fact refers to.
DIMENSIONS = {"product": ("dim_products", "product_id"), "customer": ("dim_customers", "customer_id"), "date": ("dim_date", "date_id")}


def table_changes(former: DataFrame, refreshed: DataFrame, key: Sequence[str] = FACT_KEY) -> DataFrame:
    """The rows that turn `former` into `refreshed`, each with its `change`: insert, update or delete.

    Both tables have the same columns and one row per key, NULL equal to NULL. Inserts and updates hold the
    refreshed values, deletes the former ones. Rows without a difference are left out.
    """
    sides = [df.select(F.struct(*refreshed.columns).alias(side)) for side, df in (("old", former), ("new", refreshed))]
    same_key = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in key]
    both = sides[0].join(sides[1], same_key, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select(change.alias("change"), F.coalesce("new", "old").alias("row")).select("change", "row.*")


def missing_members(layers: Layers) -> DataFrame:
    """Ids in the stored order fact that its dimensions lack: dimension, member, lines and revenue_inr."""
    fact, found = layers.read("gold", "fact_orders"), None
    for dimension, (table, key) in DIMENSIONS.items():
        used = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("net_amount_inr", F.lit(0))).cast("bigint").alias("revenue_inr")
        )
        missing = used.join(layers.read("gold", table).select(key), key, "left_anti").select(
            F.lit(dimension).alias("dimension"), F.col(key).cast("string").alias("member"), "lines", "revenue_inr"
        )
        found = missing if found is None else found.unionByName(missing)
    return found


def _only(members: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """Feed rows that hold an id and nothing else."""
    return members.select(*[F.col("member").alias(f.name) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def _placeholders(members: DataFrame, dimension: str) -> DataFrame:
    spark = members.sparkSession
    if dimension == "product":
        products = clean.clean_products(_only(members, PRODUCTS, "product_id"))
        return model.dim_products(products, spark.createDataFrame([], BRANDS), spark.createDataFrame([], CATEGORIES))
    if dimension == "customer":
        return model.dim_customers(clean.clean_customers(_only(members, CUSTOMERS, "customer_id")))
    number = F.col("member").cast("int")
    day = F.make_date((number / 10000).cast("int"), (number / 100).cast("int") % 100, number % 100)
    calendar = members.select(day.alias("_day")).select(
        F.date_format("_day", "dd-MM-yyyy").alias("date"), F.year("_day").alias("year"), F.date_format("_day", "EEEE").alias("day_name"),
        F.quarter("_day").alias("quarter"), F.weekofyear("_day").alias("week_of_year"),
    )
    return model.dim_date(clean.clean_calendar(calendar))


def add_missing_members(layers: Layers) -> DataFrame:
    """Give every product, customer and day that the stored order fact uses a row in its dimension.

    Inner joins with the dimensions then lose no sales but those without an id. A placeholder is what the
    dimension would hold for a feed row with only the id; a day gets its true calendar values. A later
    refresh of the dimension brings the real member in its place. Returns the placeholders added:
    dimension, member, lines and revenue_inr; none when run again.
    """
    added = cut_lineage(missing_members(layers))
    for (dimension,) in added.select("dimension").distinct().collect():
        table, _ = DIMENSIONS[dimension]
        rows = _placeholders(added.filter(F.col("dimension") == dimension), dimension)
        layers.rewrite(layers.read("gold", table).unionByName(rows, allowMissingColumns=True), "gold", table)
    return added
