"""Profiling and data-quality operators over raw feeds and clean order lines.

Each profile reads its table once: per-column statistics are computed in a single aggregation
and unpivoted afterwards, instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.functions.lookups import INR_RATES
from tillroll.operators.clean import failed_rules, latest_order_lines, order_line_rules, typed_order_lines
from tillroll.sources.schemas import ORDER_LINE_COLUMNS


def _count() -> Column:
    return F.count(F.lit(1))


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """Row and column count of a table: table_name, row_count, column_count."""
    return df.agg(_count().alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def _unpivot(row: DataFrame, name_col: str, pairs: Sequence[tuple[str, Column]], value_col: str) -> DataFrame:
    """Turn a one-row frame into one row per (name, value) pair."""
    arr = F.array(*[F.struct(F.lit(n).alias("k"), v.alias("v")) for n, v in pairs])
    return row.select(F.inline(arr)).withColumnsRenamed({"k": name_col, "v": value_col})


def null_counts(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """NULLs per column in one pass: table_name, column_name, null_count, row_count."""
    columns = list(columns or df.columns)
    stats = df.agg(
        _count().alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    pairs = [(c, F.struct(F.col(f"_n{i}").alias("null_count"), F.col("_rows").alias("row_count"))) for i, c in enumerate(columns)]
    return _unpivot(stats, "column_name", pairs, "_s").select(
        F.lit(name).alias("table_name"), "column_name", "_s.null_count", "_s.row_count"
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """A column's value domain."""
    return df.select(column).distinct()


def value_domains(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct value of each column, NULL a value: table_name, column_name, value, rows.

    The table is scanned once; each row fans out to one (column, value) pair per profiled column,
    aggregated with map-side combining.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    exploded = df.select(F.inline(pairs))
    return exploded.groupBy("column_name", "value").agg(_count().alias("rows")).select(
        F.lit(name).alias("table_name"), "column_name", "value", "rows"
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, NULL equal to NULL, with their counts."""
    return df.groupBy(*keys).agg(_count().alias("occurrences")).filter(F.col("occurrences") > 1)


def feed_duplicate_keys(feeds: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Repeated intended keys of several feeds: table_name, key1, key2, occurrences."""
    parts = []
    for name, (df, keys) in feeds.items():
        dup = duplicate_keys(df, keys)
        key2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
        parts.append(
            dup.select(
                F.lit(name).alias("table_name"),
                F.col(keys[0]).cast("string").alias("key1"),
                key2.alias("key2"),
                "occurrences",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def raw_row() -> Column:
    """The 13 delivered columns of an order line as one comparable value (NULL equal to NULL)."""
    return F.struct(*[F.col(c) for c in ORDER_LINE_COLUMNS])


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Order line keys delivered in two or more differing versions.

    Whole rows are only compared for keys that occur more than once; these are counted first, without
    the other columns.
    """
    keyed = raw.withColumn("_seq", C.to_int("item_seq"))
    repeated = keyed.groupBy(F.col("order_id").alias("_order"), F.col("_seq").alias("_line")).agg(_count().alias("_n")).filter("_n > 1")
    same = F.col("order_id").eqNullSafe(F.col("_order")) & F.col("_seq").eqNullSafe(F.col("_line"))
    agg = keyed.join(repeated, same, "left_semi").withColumn("_row", raw_row()).groupBy("order_id", F.col("_seq").alias("item_seq")).agg(
        _count().alias("copies"),
        F.countDistinct("_row").alias("versions"),
        F.countDistinct("landing_file").alias("files"),
    )
    return agg.filter(F.col("versions") >= 2)


def landing_file_quality(raw: DataFrame) -> DataFrame:
    """Per landing file: arrival time, rows, distinct rows and rows failing validation alone.

    Rows are first grouped by file and all 13 delivered columns (map-side combined), so each
    distinct row is typed and validated once; the second grouping per file is small.
    """
    per_row = raw.groupBy("landing_file", *ORDER_LINE_COLUMNS).agg(
        _count().alias("_n"), F.min("landed_at").alias("landed_at")
    )
    typed = typed_order_lines(per_row, keep=["_n"])
    return (
        typed.withColumn("_fails", F.size(failed_rules()) > 0)
        .groupBy("landing_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.sum("_n").alias("row_count"),
            _count().alias("distinct_rows"),
            F.sum(F.when(F.col("_fails"), F.col("_n")).otherwise(0)).alias("failing_rows"),
        )
    )


DELAY_BANDS = [
    ("under_1h", 1),
    ("1h_to_6h", 6),
    ("6h_to_24h", 24),
    ("1d_to_7d", 24 * 7),
]


def delay_band(delay_micros: Column) -> Column:
    """Half-open delay bands: negative, under_1h, ..., over_7d; unknown when the delay is NULL."""
    expr = F.when(delay_micros.isNull(), F.lit("unknown")).when(delay_micros < 0, F.lit("negative"))
    for band, hours in DELAY_BANDS:
        expr = expr.when(delay_micros < F.lit(hours * C.MICROS_PER_HOUR), F.lit(band))
    return expr.otherwise(F.lit("over_7d"))


def arrival_delay_profile(raw: DataFrame) -> DataFrame:
    """Feed rows per band of landed_at - order_ts, with each band's share of all rows."""
    order_ts = C.as_utc_timestamp("order_ts", ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm:ss"))
    delay = F.unix_micros("landed_at") - F.unix_micros(order_ts)
    agg = raw.select(delay_band(delay).alias("band")).groupBy("band").agg(_count().alias("rows"))
    # At most seven band rows: the total over them is a tiny single-partition window.
    total = F.sum("rows").over(Window.partitionBy())
    return agg.withColumn("share", (F.col("rows") / total).cast("double"))


def arrival_delay_by_channel(raw: DataFrame) -> DataFrame:
    """Feed rows per landing month, sales channel and delay band, with each band's share of the
    month and channel: which channels deliver late, and whether it is getting better.

    The channel is recoded as in the clean order lines (NULL a value); the month is the first day
    of landed_at's UTC month.
    """
    order_ts = C.as_utc_timestamp("order_ts", ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm:ss"))
    delay = F.unix_micros("landed_at") - F.unix_micros(order_ts)
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / F.lit(C.MICROS_PER_DAY)).cast("int"))
    month = F.trunc(utc_day, "month")
    rows = raw.select(
        month.alias("month"), C.recode("channel").alias("channel"), delay_band(delay).alias("band")
    )
    agg = rows.groupBy("month", "channel", "band").agg(_count().alias("rows"))
    # One row per band within a month and channel: the window input is bounded by seven bands.
    total = F.sum("rows").over(Window.partitionBy("month", "channel"))
    return agg.withColumn("share", (F.col("rows") / total).cast("double"))


RULE_ORDER = [
    "bad_date", "bad_time", "bad_quantity", "bad_price", "bad_discount", "bad_tax", "blank_coupon",
    "unknown_currency", "unknown_date", "unknown_product", "unknown_customer",
]


def rule_violations(raw: DataFrame, date_ids: DataFrame, product_ids: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Lines of the clean order table breaking each business rule; always all eleven rules.

    `date_ids`, `product_ids` and `customer_ids` are the known keys (one column each: date_id,
    product_id, customer_id); lookups use their distinct values, so repeats never multiply lines.
    """
    survivors = latest_order_lines(raw).select(
        *[F.col(c).alias(f"raw_{c}") for c in ("dt", "order_ts", "quantity", "unit_price", "discount_pct", "tax_amount")],
        *[F.col(c) for c in raw.columns],
    )
    typed = typed_order_lines(
        survivors,
        keep=[f"raw_{c}" for c in ("dt", "order_ts", "quantity", "unit_price", "discount_pct", "tax_amount")],
    ).withColumn("date_id", C.date_key("dt"))
    d = date_ids.select(F.col("date_id").alias("_did")).where(F.col("_did").isNotNull()).distinct().withColumn("_d", F.lit(1))
    p = product_ids.select(F.col("product_id").alias("_pid")).where(F.col("_pid").isNotNull()).distinct().withColumn("_p", F.lit(1))
    c = customer_ids.select(F.col("customer_id").alias("_cid")).where(F.col("_cid").isNotNull()).distinct().withColumn("_c", F.lit(1))

    def bad(name: str) -> Column:
        return F.col(f"raw_{name}").isNotNull() & F.col(name).isNull()

    currency = C.normalised_currency("unit_price_currency")
    own = {
        "bad_date": bad("dt"),
        "bad_time": bad("order_ts"),
        "bad_quantity": bad("quantity"),
        "bad_price": bad("unit_price"),
        "bad_discount": bad("discount_pct"),
        "bad_tax": bad("tax_amount"),
        "blank_coupon": F.col("coupon_code") == "",
        "unknown_currency": currency.isNull() | ~currency.isin(list(INR_RATES)),
    }
    # Rules on a line's own values are judged before the lookups, so that only their outcomes are shuffled.
    judged = typed.select("date_id", "product_id", "customer_id", *[F.coalesce(own[r], F.lit(False)).alias(r) for r in own])
    joined = (
        judged.join(d, judged["date_id"] == d["_did"], "left")
        .join(p, judged["product_id"] == p["_pid"], "left")
        .join(c, judged["customer_id"] == c["_cid"], "left")
    )
    checks = {r: F.col(r) for r in own} | {
        "unknown_date": F.col("_d").isNull(),
        "unknown_product": F.col("_p").isNull(),
        "unknown_customer": F.col("_c").isNull(),
    }
    stats = joined.agg(*[F.count_if(checks[r]).alias(r) for r in RULE_ORDER])
    return _unpivot(stats, "rule", [(r, F.col(r)) for r in RULE_ORDER], "lines")


BASELINE_DAYS = 28
ALERT_DEVIATIONS = 3


def daily_feed_measures(raw: DataFrame) -> DataFrame:
    """Per UTC landing day: feed rows, the share of exact repeats and the share failing each rule.

    Equal rows of a day are brought together first, so that each is typed and checked once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / F.lit(C.MICROS_PER_DAY)).cast("int"))
    distinct = raw.groupBy(day.alias("day"), *ORDER_LINE_COLUMNS).agg(
        _count().alias("_n"), F.min("landed_at").alias("landed_at"), F.min("landing_file").alias("landing_file")
    )
    rules = order_line_rules()
    total = F.sum("_n")
    measured = typed_order_lines(distinct, keep=["_n", "day"]).groupBy("day").agg(
        total.cast("double").alias("rows"), ((total - _count()) / total).alias("repeated"),
        *[(F.sum(F.when(fails, F.col("_n")).otherwise(0)) / total).alias(name) for name, fails in rules],
    )
    names = ["rows", "repeated", *[name for name, _ in rules]]
    return measured.unpivot("day", names, "measure", "value")


def watch_daily_measures(measures: DataFrame) -> DataFrame:
    """Add each value's baseline, the mean of the 28 days before, and an alert if it is far from it.

    Takes day, measure and value; days without any are filled in with 0 rows. Far is more than three
    standard deviations of those days. There is no baseline, and no alert, in the first 28 days.
    """
    span = measures.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    calendar = span.select("first", F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(measures.filter("measure = 'rows'"), "day", "left").select(
        "first", "day", F.lit("rows").alias("measure"), F.coalesce("value", F.lit(0.0)).alias("value")
    ).unionByName(calendar.join(measures.filter("measure != 'rows'"), "day").select("first", "day", "measure", "value"))
    # One value per day and measure, so a measure's whole history is small.
    before = Window.partitionBy("measure").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    seasoned = F.date_diff("day", "first") >= BASELINE_DAYS
    judged = filled.select(
        "day", "measure", "value", F.when(seasoned, F.avg("value").over(before)).alias("baseline"),
        F.stddev_pop("value").over(before).alias("_spread"),
    )
    far = F.abs(F.col("value") - F.col("baseline")) > ALERT_DEVIATIONS * F.col("_spread") + 0.000001
    return judged.select("day", "measure", "value", "baseline", F.coalesce(far, F.lit(False)).cast("int").alias("alert"))
