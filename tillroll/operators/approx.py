"""Approximate and sampled views of the order fact that stay cheap at full scale.

Distinct counts use Apache DataSketches HLL sketches, merged across tasks: they count exactly
while a group is small (list and set modes) and switch to a fixed-size HLL array (about 0.8%
relative error at lg_k 14) as it grows. Quantiles use Spark's Greenwald-Khanna summaries. Heavy hitters are counted exactly, because a grouped count with
map-side combining already costs one pass and a shuffle of one row per product and task.
Sampling hashes each line's key with the seed, so the kept rows do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the HLL sketch's register count: 2^14 registers, about 0.8% relative error.
SKETCH_LG_K = 14
# Accuracy of percentile summaries: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-NULL values of a text column.

    Values get a one-character prefix before sketching, because the sketch skips empty text;
    the prefix keeps distinct values distinct and NULL stays NULL.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("~"), c), lg_k)).cast("bigint")


def approx_daily_unique_customers(fact: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buying customers per transaction date."""
    rows = fact.filter(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy(F.col("transaction_date").alias("day")).agg(
        distinct_estimate(F.col("customer_id"), lg_k).alias("approx_customers")
    )


def approx_distinct_per_column(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct non-NULL values of every column, in one pass over the table.

    Each task fills one sketch per column and only the sketches are shuffled. Values are taken as text,
    which is distinct exactly when the typed values are.
    """
    estimates = df.agg(*[distinct_estimate(F.col(c).cast("string"), lg_k).alias(c) for c in df.columns])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct")) for c in df.columns]
    return estimates.select(F.inline(F.array(*pairs)))


def approx_order_value_quantiles(
    fact: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate order-value quantiles per channel over fully converted orders."""
    orders = fact.groupBy("transaction_id").agg(
        F.min("channel").alias("channel"),
        F.count_if(F.col("net_amount_inr").isNull()).alias("_unconverted"),
        F.sum(F.coalesce(F.col("net_amount_inr"), F.lit(0))).alias("_value"),
    )
    valued = orders.filter(F.col("_unconverted") == 0)
    agg = valued.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("_value", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("channel", "orders", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def top_products_by_lines(fact: DataFrame, n: int = 20) -> DataFrame:
    """The `n` products on the most fact lines (ties by product_id), with their line counts."""
    counts = fact.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("approx_lines")
    )
    return counts.orderBy(F.col("approx_lines").desc(), F.col("product_id").asc()).limit(n)


def keep_fraction(key: Sequence[Column], fraction: Column, seed: int) -> Column:
    """True for a pseudo-random `fraction` of keys, decided by a seeded 64-bit hash of the key."""
    h = F.xxhash64(F.lit(seed), *key)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return unit < fraction


def stratified_line_sample(
    fact: DataFrame, fractions: dict[str | None, float] | None = None, default: float = 0.01, seed: int = 7
) -> DataFrame:
    """Bernoulli sample of fact lines per channel: each line kept with its channel's fraction.

    A line's fate depends only on its key (transaction_id, seq_no) and the seed, so the same
    input and seed give the same rows whatever the partitioning.
    """
    fractions = fractions or {}
    frac: Column = F.lit(default)
    for channel, f in fractions.items():
        cond = F.col("channel").isNull() if channel is None else F.col("channel") == F.lit(channel)
        frac = F.when(cond, F.lit(f)).otherwise(frac)
    return fact.filter(keep_fraction([F.col("transaction_id"), F.col("seq_no")], frac, seed))
