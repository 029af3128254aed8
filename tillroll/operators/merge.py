"""Incremental maintenance of silver and gold tables: keyed merges and partition backfills."""

from __future__ import annotations

from collections.abc import Iterable
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import clean, model
from tillroll.operators.tables import ascending_nulls_last, dedupe
from tillroll.sources.schemas import ORDER_LINE_COLUMNS
from tillroll.sources.tables import Layers, cut_lineage

CUSTOMER_COLUMNS = ["customer_id", "phone", "country_code", "country", "state", "region"]


def merge_dim_customers(layers: Layers, dim_customers: DataFrame, layer: str, name: str) -> DataFrame:
    """Merge customer dimension rows into a table keyed by customer_id (exact text).

    Per id, the row with the smallest phone, country_code, country, state and region (NULL last)
    is the winner; it replaces a stored row of that id. Ids absent from the input stay.
    """
    winners = dedupe(dim_customers.select(*CUSTOMER_COLUMNS), ["customer_id"], ascending_nulls_last(CUSTOMER_COLUMNS[1:]))
    return layers.merge_by_key(winners, layer, name, ["customer_id"])


def newest_delivery() -> list:
    """Between two versions of an order line, the later file wins (arrival time, then file name)."""
    return [F.col("landed_at").desc_nulls_last(), F.col("landing_file").desc_nulls_last()]


def order_line_updates(raw_batch: DataFrame) -> DataFrame:
    """One typed row per order line key of a batch of landing-file rows.

    Within the batch the newest file wins; within one file, the row with the smallest raw feed
    columns (NULL last).
    """
    order = newest_delivery() + ascending_nulls_last(ORDER_LINE_COLUMNS)
    return clean.typed_order_lines(clean.one_row_per_line(raw_batch, order))


# Orders per merge bucket: order ids rise with order time, so new lines land in the newest buckets.
# A bucket of this width holds some ten megabytes of lines, so a merge rewrites little beside its own
# orders, and a billion orders still make only a thousand partitions.
ORDERS_PER_BUCKET = 1_000_000


def order_bucket(order_col: str = "order_id", per_bucket: int = ORDERS_PER_BUCKET) -> Column:
    """Range bucket of a numeric order id; other ids go to one of 64 negative hash buckets."""
    numeric = F.col(order_col).try_cast("decimal(38,0)")
    by_range = F.floor(numeric / F.lit(per_bucket)).try_cast("long")
    by_hash = -1 - F.pmod(F.xxhash64(F.col(order_col)), F.lit(64))
    return F.coalesce(by_range, by_hash)


def merge_order_lines(layers: Layers, raw_batch: DataFrame, layer: str, name: str) -> DataFrame:
    """Merge a batch of landing-file rows into the silver order table keyed by (order_id, item_seq).

    A stored line is replaced only by a version from a newer file, so merging files in arrival
    order gives the latest version, and merging a file again changes nothing.
    """
    return layers.merge_by_key(
        order_line_updates(raw_batch), layer, name, ["order_id", "item_seq"], newest_delivery(), bucket=order_bucket()
    )


def merge_fact_orders(
    layers: Layers, raw_batch: DataFrame, silver: tuple[str, str], gold: tuple[str, str]
) -> DataFrame:
    """Apply a batch of landing files to silver, then recompute and merge the touched fact rows."""
    merge_order_lines(layers, raw_batch, *silver)
    touched = raw_batch.select(F.col("order_id").alias("_oid"), clean.line_seq().alias("_seq")).distinct()
    lines = layers.read_near(raw_batch, order_bucket(), *silver)
    current = lines.join(
        touched,
        lines["order_id"].eqNullSafe(touched["_oid"]) & lines["item_seq"].eqNullSafe(touched["_seq"]),
        "left_semi",
    )
    facts = model.fact_orders(current)
    return layers.merge_by_key(facts, *gold, ["transaction_id", "seq_no"], bucket=order_bucket("transaction_id"))


def replace_fact_dates(
    layers: Layers, fact: DataFrame, dates: Iterable[dt.date], layer: str, name: str
) -> DataFrame:
    """Recompute the stored fact for chosen transaction dates, replacing only those partitions.

    The stored fact is partitioned by transaction_date; rows of other dates (and of a NULL date)
    are not rewritten. A chosen date left without rows after recomputing is emptied.
    """
    chosen = sorted(set(dates))
    fresh = cut_lineage(fact.filter(F.col("transaction_date").isin(chosen)))
    layers.replace_partitions(fresh, layer, name, ["transaction_date"])
    # At most len(chosen) values come back to the driver.
    present = {r[0] for r in fresh.select("transaction_date").distinct().collect()}
    gone = [d for d in chosen if d not in present]
    if gone:
        layers.clear_partitions(layer, name, "transaction_date", [d.isoformat() for d in gone])
    return layers.read(layer, name).select(*model.FACT_COLUMNS)
