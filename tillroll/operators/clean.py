"""Silver-layer cleaning jobs: type, repair and deduplicate each raw feed.

All jobs are projections and at most one keyed deduplication, so each costs one scan and at most
one shuffle on its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.functions.lookups import (
    CATEGORY_ALIASES,
    CHANNEL_NAMES,
    INR_RATES,
    MATERIAL_FIXES,
    NOT_AVAILABLE,
)
from tillroll.operators.tables import ascending_nulls_last, dedupe, fill_defaults, replace_values
from tillroll.sources.schemas import CALENDAR, ORDER_LINE_COLUMNS
from tillroll.sources.spread import spread

ORDER_TS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm:ss")

# Columns of the silver order line table, in order.
CLEAN_ORDER_COLUMNS = ORDER_LINE_COLUMNS + ["landing_file", "landed_at"]


def clean_brands(brands: DataFrame) -> DataFrame:
    """Trim names, strip symbols from codes and correct category aliases, row for row."""
    out = brands.select(
        C.alphanumeric("brand_code").alias("brand_code"),
        C.trim_text("brand_name").alias("brand_name"),
        F.col("category_code"),
    )
    return replace_values(out, "category_code", CATEGORY_ALIASES)


def clean_categories(categories: DataFrame) -> DataFrame:
    """One row per upper-cased code (not trimmed); the smallest raw code, then name, survives."""
    keyed = categories.withColumn("_code", C.upper_code("category_code"))
    survivors = dedupe(keyed, ["_code"], ascending_nulls_last(["category_code", "category_name"]))
    return survivors.select(F.col("_code").alias("category_code"), "category_name")


def clean_products(products: DataFrame) -> DataFrame:
    """Type weight and length, upper-case codes, fix materials and repair rating counts."""
    out = products.select(
        "product_id",
        "sku",
        C.upper_code("category_code").alias("category_code"),
        C.upper_code("brand_code").alias("brand_code"),
        "color",
        "size",
        "material",
        C.strip_unit("weight_grams", "g").alias("weight_grams"),
        C.decimal_comma("length_cm").alias("length_cm"),
        "width_cm",
        "height_cm",
        C.magnitude_or_zero("rating_count").cast("float").alias("rating_count"),
    )
    return replace_values(out, "material", MATERIAL_FIXES)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Drop rows without an id; a NULL phone becomes 'Not Available'. Repeats are kept."""
    kept = customers.filter(F.col("customer_id").isNotNull())
    return fill_defaults(kept, {"phone": NOT_AVAILABLE}).select(
        "customer_id", "phone", "country_code", "country", "state"
    )


def calendar_agrees(date: Column, day_name: Column, quarter: Column) -> Column:
    """True when the row's day name (any case) and quarter agree with its parsed date."""
    return (F.lower(day_name) == F.lower(F.date_format(date, "EEEE"))) & (quarter == F.quarter(date))


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Parse and dedupe days, repair day names and week signs, and build labels."""
    raw_cols = [f.name for f in CALENDAR.fields]
    parsed = calendar.withColumn("_date", C.as_date("date", "dd-MM-yyyy"))
    agrees = F.coalesce(calendar_agrees(F.col("_date"), F.col("day_name"), F.col("quarter")), F.lit(False))
    prefer = [F.when(agrees, 0).otherwise(1).asc()] + ascending_nulls_last(raw_cols)
    survivors = dedupe(parsed, ["_date"], prefer)
    return survivors.select(
        F.col("_date").alias("date"),
        "year",
        C.title_case("day_name").alias("day_name"),
        C.quarter_label("quarter", "year").alias("quarter"),
        C.week_label(C.magnitude("week_of_year"), "year").alias("week"),
    )


def line_seq() -> Column:
    """The key part item_seq read as an integer; with order_id it keys an order line (NULL equal
    to NULL, so unreadable sequence numbers share one key per order)."""
    return C.to_int("item_seq")


def typed_order_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type every raw value of order line rows, row for row (no deduplication).

    `keep` names extra columns carried through unchanged after the typed ones.
    """
    return raw.select(
        C.as_date("dt", "yyyy-MM-dd").alias("dt"),
        C.as_utc_timestamp("order_ts", ORDER_TS_FORMATS).alias("order_ts"),
        "customer_id",
        "order_id",
        C.to_int("item_seq").alias("item_seq"),
        "product_id",
        C.word_quantity("quantity").alias("quantity"),
        "unit_price_currency",
        C.strip_currency("unit_price").alias("unit_price"),
        C.strip_percent("discount_pct").alias("discount_pct"),
        C.numeric_part("tax_amount").alias("tax_amount"),
        C.recode("channel", CHANNEL_NAMES).alias("channel"),
        C.lower_code("coupon_code").alias("coupon_code"),
        "landing_file",
        "landed_at",
        *keep,
    )


def latest_delivery_first() -> list[Column]:
    """Survivor order for a repeated key: latest arrival, then smallest raw columns, NULL last."""
    return [F.col("landed_at").desc_nulls_last()] + ascending_nulls_last(ORDER_LINE_COLUMNS)


def first_delivery_first() -> list[Column]:
    """Order of first arrival: earliest arrival, then smallest raw columns, NULL last."""
    return [F.col("landed_at").asc_nulls_last()] + ascending_nulls_last(ORDER_LINE_COLUMNS)


def one_row_per_line(raw: DataFrame, prefer: Sequence[Column]) -> DataFrame:
    """One raw row per order line key: the first under `prefer`.

    Lines without an order id share few keys, so every task reduces its own ones to one per key before
    the shuffle. Other keys seldom repeat: sorting a task's whole input for them would take memory by
    the size of the input split and remove next to nothing. They are dealt out over as many tasks as
    their number needs.
    """
    keyed, key, named = raw.withColumn("_seq", line_seq()), ["order_id", "_seq"], F.col("order_id").isNotNull()
    lines, with_id = raw.agg(F.count(F.lit(1)), F.count("order_id")).first()
    if lines == with_id:
        return dedupe(spread(keyed, lines, *key), key, prefer).drop("_seq")
    kept = dedupe(spread(keyed.filter(named), with_id, *key), key, prefer).unionByName(
        dedupe(keyed.filter(~named), key, prefer, pre_shuffle_limit=True)
    )
    return kept.drop("_seq")


def latest_order_lines(raw: DataFrame, with_first_landed: bool = False) -> DataFrame:
    """One raw row per order line key: the latest delivery.

    With `with_first_landed`, each survivor also carries `first_landed`, the earliest arrival of
    any delivery of its key.
    """
    latest = one_row_per_line(raw, latest_delivery_first())
    if with_first_landed:
        first = raw.groupBy(F.col("order_id").alias("_order"), line_seq().alias("_line")).agg(
            F.min("landed_at").alias("first_landed")
        )
        same = F.col("order_id").eqNullSafe(F.col("_order")) & line_seq().eqNullSafe(F.col("_line"))
        latest = latest.join(first, same).drop("_order", "_line")
    return latest


def clean_order_lines(raw: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Deduplicate by (order_id, item_seq as integer) and type every raw value.

    `run_time` is the processing time stamped on every row; the query's current time by default.
    """
    typed = typed_order_lines(latest_order_lines(raw))
    return typed.withColumn("processed_time", run_time if run_time is not None else F.current_timestamp())


# Validation rules of a typed order line, in report order: (name, failing condition).
def order_line_rules() -> list[tuple[str, Column]]:
    currency = C.normalised_currency("unit_price_currency")
    return [
        ("missing_date", F.col("dt").isNull()),
        ("missing_time", F.col("order_ts").isNull()),
        ("missing_seq", F.col("item_seq").isNull()),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("missing_price", F.col("unit_price").isNull()),
        ("missing_discount", F.col("discount_pct").isNull()),
        ("missing_tax", F.col("tax_amount").isNull()),
        ("missing_customer", F.col("customer_id").isNull()),
        ("missing_product", F.col("product_id").isNull()),
        ("unknown_currency", currency.isNull() | ~currency.isin(list(INR_RATES))),
    ]


def failed_rules(rules: list[tuple[str, Column]] | None = None) -> Column:
    """ARRAY<STRING> of the names of the rules a typed line fails, in rule order."""
    rules = rules if rules is not None else order_line_rules()
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def split_valid_lines(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed lines into (passing, failing with `reasons`); together they are all lines."""
    with_reasons = clean.withColumn("reasons", failed_rules())
    failing = with_reasons.filter(F.size("reasons") > 0)
    passing = with_reasons.filter(F.size("reasons") == 0).drop("reasons")
    return passing, failing
