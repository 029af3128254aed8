"""Sales reports over the order fact and the wide reporting view.

Amounts other than `net_amount_inr` are in each line's own currency, so reports that sum them
group by the normalised currency. All reports are hash aggregations with map-side partial
aggregation, so a customer or product holding a large share of the lines never lands whole in one
task. Windows run only over already-aggregated rows whose count is bounded by the calendar or by
the number of groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.functions.lookups import INR_RATES
from tillroll.operators.ranking import global_row_number, ordered_lag
from tillroll.sources.scratch import Scratch
from tillroll.sources.tables import cut_lineage


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _count() -> Column:
    return F.count(F.lit(1))


def _share(num: Column, den: Column) -> Column:
    """num / den as DOUBLE; NULL when either is NULL or den is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def with_currency(fact: DataFrame) -> DataFrame:
    return fact.withColumn("currency", C.normalised_currency("unit_price_currency"))


def gross_sales(fact: DataFrame, by: Sequence[str] = ("channel",)) -> DataFrame:
    """Lines, units and gross amount per currency and group."""
    return with_currency(fact).groupBy("currency", *by).agg(
        _count().alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross_amount").alias("gross_amount"),
    )


def net_sales(fact: DataFrame) -> DataFrame:
    """Discount, tax, net and rupee net amounts per currency and transaction month."""
    return (
        with_currency(fact)
        .withColumn("month", C.month_start("transaction_date"))
        .groupBy("currency", "month")
        .agg(
            F.sum("discount_amount").cast("bigint").alias("discount_amount"),
            F.sum("tax_amount").alias("tax_amount"),
            F.sum("net_amount").alias("net_amount"),
            F.sum("net_amount_inr").cast("bigint").alias("net_amount_inr"),
        )
    )


def revenue_analysis(fact: DataFrame, by: Sequence[str] = ("channel",)) -> DataFrame:
    """Rupee revenue, orders, average order value and unconverted lines per group."""
    agg = fact.groupBy(*by).agg(
        F.sum("net_amount_inr").cast("bigint").alias("revenue_inr"),
        F.countDistinct("transaction_id").alias("orders"),
        F.count_if(F.col("net_amount_inr").isNull()).alias("unconverted_lines"),
    )
    return agg.select(
        *by,
        "revenue_inr",
        "orders",
        F.try_divide(F.col("revenue_inr").cast("double"), F.col("orders").cast("double")).alias("avg_order_value"),
        "unconverted_lines",
    )


def discount_analysis(fact: DataFrame, by: Sequence[str] = ("coupon_flag",)) -> DataFrame:
    """Discounted lines and discount depth per currency and group."""
    agg = with_currency(fact).groupBy("currency", *by).agg(
        _count().alias("lines"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted_lines"),
        F.sum("discount_amount").cast("bigint").alias("discount_amount"),
        F.sum("gross_amount").alias("gross_amount"),
    )
    return agg.withColumn("discount_rate", _share(F.col("discount_amount"), F.col("gross_amount")))


def coupon_utilization(fact: DataFrame) -> DataFrame:
    """Share of lines with a coupon and their rupee revenue per transaction month."""
    coupon = F.col("coupon_flag") == 1
    agg = (
        fact.withColumn("month", C.month_start("transaction_date"))
        .groupBy("month")
        .agg(
            _count().alias("lines"),
            F.count_if(coupon).alias("coupon_lines"),
            F.sum(F.when(coupon, F.col("net_amount_inr"))).cast("bigint").alias("coupon_revenue_inr"),
            F.sum("net_amount_inr").cast("bigint").alias("revenue_inr"),
        )
    )
    return agg.select(
        "month",
        "lines",
        "coupon_lines",
        _share(F.col("coupon_lines"), F.col("lines")).alias("coupon_share"),
        "coupon_revenue_inr",
        "revenue_inr",
    )


def product_performance(fact: DataFrame, n: int = 10) -> DataFrame:
    """Top `n` products by rupee revenue (NULL last, ties by product_id), with units and lines."""
    per_product = (
        fact.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("net_amount_inr").cast("bigint").alias("revenue_inr"),
            F.sum("quantity").cast("bigint").alias("units"),
            _count().alias("lines"),
        )
    )
    order = [F.col("revenue_inr").desc_nulls_last(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(n)
    # At most n rows remain, so a window without partitioning is cheap here.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "product_id", "revenue_inr", "units", "lines")


def customer_regions(dim_customers: DataFrame) -> DataFrame:
    """One region per customer id: the smallest among its dimension rows."""
    return dim_customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("region").alias("region")
    )


def customer_insights(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, rupee spend, first and last purchase and region per customer."""
    per_customer = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.countDistinct("transaction_id").alias("orders"),
            F.sum("net_amount_inr").cast("bigint").alias("spend_inr"),
            F.min("transaction_ts").alias("first_purchase"),
            F.max("transaction_ts").alias("last_purchase"),
        )
    )
    return per_customer.join(customer_regions(dim_customers), "customer_id", "left")


def revenue_by_region(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Rupee revenue, customers and orders per customer region ('Unknown' when unmapped)."""
    regions = customer_regions(dim_customers).withColumnRenamed("customer_id", "_cid")
    joined = fact.join(regions, fact["customer_id"] == F.col("_cid"), "left")
    return (
        joined.withColumn("region", F.coalesce("region", F.lit("Unknown")))
        .groupBy("region")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("transaction_id").alias("orders"),
            F.sum("net_amount_inr").cast("bigint").alias("revenue_inr"),
        )
    )


def revenue_by_category_month(view: DataFrame) -> DataFrame:
    """Lines, units and rupee revenue per product category and month of the reporting view."""
    return (
        view.withColumn("month", C.month_start("transaction_date"))
        .groupBy("category_code", "month")
        .agg(
            _count().alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("net_amount_inr").cast("bigint").alias("revenue_inr"),
        )
    )


def weekend_revenue_share(view: DataFrame) -> DataFrame:
    """Weekend against weekday rupee revenue per channel."""
    agg = view.groupBy("channel", "is_weekend").agg(
        _count().alias("lines"), F.sum("net_amount_inr").cast("bigint").alias("revenue_inr")
    )
    total = F.sum("revenue_inr").over(Window.partitionBy("channel"))
    return agg.withColumn("share", _share(F.col("revenue_inr"), total))


def hourly_channel_revenue(fact: DataFrame) -> DataFrame:
    """Rupee revenue, lines and orders per UTC hour of day and channel."""
    return (
        fact.withColumn("hour_of_day", C.utc_hour("transaction_ts"))
        .groupBy("hour_of_day", "channel")
        .agg(
            _count().alias("lines"),
            F.countDistinct("transaction_id").alias("orders"),
            F.sum("net_amount_inr").cast("bigint").alias("revenue_inr"),
        )
    )


def brand_share_in_category(view: DataFrame) -> DataFrame:
    """Each brand's share of its category's rupee revenue and its rank within the category."""
    agg = view.groupBy("category_code", "brand_code").agg(
        F.sum(_zero("net_amount_inr")).cast("bigint").alias("revenue_inr")
    )
    cat = Window.partitionBy("category_code")
    rank_w = cat.orderBy(F.col("revenue_inr").desc(), F.col("brand_code").asc_nulls_last())
    return agg.select(
        "category_code",
        "brand_code",
        "revenue_inr",
        _share(F.col("revenue_inr"), F.sum("revenue_inr").over(cat)).alias("share"),
        F.row_number().over(rank_w).alias("rank_in_category"),
    )


def top_products_per_category(view: DataFrame, k: int = 3) -> DataFrame:
    """The `k` best-selling products by rupee revenue within each category."""
    agg = view.groupBy("category_code", "product_id").agg(
        F.sum(_zero("net_amount_inr")).cast("bigint").alias("revenue_inr"),
        F.sum(_zero("quantity")).cast("bigint").alias("units"),
    )
    w = Window.partitionBy("category_code").orderBy(F.col("revenue_inr").desc(), F.col("product_id").asc_nulls_last())
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("category_code", "rank", "product_id", "revenue_inr", "units")


def daily_revenue(fact: DataFrame, name: str = "transaction_date") -> DataFrame:
    """Rupee revenue per transaction date (NULL revenue counted as 0)."""
    return (
        fact.filter(F.col("transaction_date").isNotNull())
        .groupBy(F.col("transaction_date").alias(name))
        .agg(F.sum(_zero("net_amount_inr")).cast("bigint").alias("revenue_inr"))
    )


def daily_revenue_running_total(fact: DataFrame) -> DataFrame:
    """Daily rupee revenue and its running total over all returned days."""
    daily = daily_revenue(fact)
    # One row per calendar day with sales: the window input is bounded by the calendar.
    w = Window.orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue_inr", F.sum("revenue_inr").over(w).cast("bigint"))


def rolling_7day_revenue(fact: DataFrame) -> DataFrame:
    """Trailing seven-day rupee revenue for every calendar day between the first and last sale."""
    daily = daily_revenue(fact, "day")
    days = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    filled = days.join(daily, "day", "left").withColumn("revenue_inr", _zero("revenue_inr").cast("bigint"))
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.withColumn("rolling_7d_inr", F.sum("revenue_inr").over(w).cast("bigint"))


def monthly_growth_by_channel(fact: DataFrame) -> DataFrame:
    """Month-over-month change of rupee revenue per channel."""
    monthly = (
        fact.filter(F.col("transaction_date").isNotNull())
        .withColumn("month", C.month_start("transaction_date"))
        .groupBy("channel", "month")
        .agg(F.sum(_zero("net_amount_inr")).cast("bigint").alias("revenue_inr"))
    )
    w = Window.partitionBy("channel").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue_inr").over(w)
    out = monthly.withColumn(
        "prev_revenue_inr", F.when(prev_month == F.add_months("month", -1), prev_rev).cast("bigint")
    )
    growth = F.try_divide(
        (F.col("revenue_inr") - F.col("prev_revenue_inr")).cast("double"),
        F.when(F.col("prev_revenue_inr") != 0, F.col("prev_revenue_inr").cast("double")),
    )
    return out.select("channel", "month", "revenue_inr", "prev_revenue_inr", growth.alias("growth"))


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order: customer, first order time, lines, units, rupee value, unconverted lines."""
    return fact.groupBy("transaction_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("transaction_ts").alias("order_ts"),
        _count().alias("lines"),
        F.sum(_zero("quantity")).cast("bigint").alias("units"),
        F.sum(_zero("net_amount_inr")).cast("bigint").alias("revenue_inr"),
        F.count_if(F.col("net_amount_inr").isNull()).alias("unconverted_lines"),
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders, units and order share per number of lines in an order."""
    per_order = fact.groupBy("transaction_id").agg(
        _count().cast("int").alias("basket_lines"), F.sum(_zero("quantity")).alias("units")
    )
    agg = per_order.groupBy("basket_lines").agg(
        _count().alias("orders"), F.sum("units").cast("bigint").alias("units")
    )
    return agg.withColumn("share", _share(F.col("orders"), F.sum("orders").over(Window.partitionBy())))


def customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) with each customer's first month."""
    cm = (
        fact.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", C.month_start("transaction_date").alias("month"))
        .distinct()
    )
    return cm.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Per month, buying customers and those who had bought in an earlier month."""
    agg = customer_months(fact).groupBy("month").agg(
        _count().alias("customers"),
        F.count_if(F.col("first_month") < F.col("month")).alias("repeat_customers"),
    )
    return agg.withColumn("repeat_rate", _share(F.col("repeat_customers"), F.col("customers")))


def monthly_cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per first-purchase cohort and months since the cohort month."""
    cm = customer_months(fact).withColumn(
        "months_since", F.months_between("month", "first_month").cast("int")
    )
    active = cm.groupBy(F.col("first_month").alias("cohort_month"), "months_since").agg(
        _count().alias("active_customers")
    )
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    out = active.withColumn("cohort_size", size)
    return out.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        _share(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


RFM_REFERENCE_DATE = dt.date(2026, 1, 1)


def customer_rfm(fact: DataFrame, reference_date: dt.date = RFM_REFERENCE_DATE, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores (5 is best)."""
    per_customer = (
        fact.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(reference_date), F.max("transaction_date")).cast("int").alias("recency_days"),
            F.countDistinct("transaction_id").alias("frequency"),
            F.sum(_zero("net_amount_inr")).cast("bigint").alias("monetary_inr"),
        )
    )
    base = cut_lineage(per_customer)
    total = base.count()

    def score(df: DataFrame, order: list[Column], name: str) -> DataFrame:
        numbered = global_row_number(df, order, "_i")
        bucket = (F.floor(F.lit(buckets) * (F.col("_i") - 1) / F.lit(max(total, 1))) + 1).cast("int")
        return numbered.withColumn(name, bucket).drop("_i")

    cid = F.col("customer_id").asc()
    scored = score(base, [F.col("recency_days").desc(), cid], "r_score")
    scored = score(scored, [F.col("frequency").asc(), cid], "f_score")
    scored = score(scored, [F.col("monetary_inr").asc(), cid], "m_score")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary_inr", "r_score", "f_score", "m_score"
    )


def coupon_order_value_lift(fact: DataFrame) -> DataFrame:
    """Average rupee order value of orders with against without a coupon."""
    per_order = fact.groupBy("transaction_id").agg(
        F.max("coupon_flag").alias("has_coupon"),
        F.count_if(F.col("net_amount_inr").isNull()).alias("_unvalued"),
        F.sum("net_amount_inr").alias("_value"),
    )
    valued = F.col("_unvalued") == 0
    return per_order.groupBy("has_coupon").agg(
        _count().alias("orders"),
        F.count_if(valued).alias("valued_orders"),
        F.avg(F.when(valued, F.col("_value"))).cast("double").alias("avg_order_value"),
    )


def discount_band(pct: Column) -> Column:
    return (
        F.when(pct.isNull(), "unknown")
        .when(pct < 0, "negative")
        .when(pct == 0, "none")
        .when(pct <= 10, "0-10")
        .when(pct <= 20, "10-20")
        .when(pct <= 50, "20-50")
        .otherwise("over_50")
    )


def discount_depth_bands(fact: DataFrame) -> DataFrame:
    """Lines, units and rupee revenue by depth of line discount."""
    return (
        fact.withColumn("band", discount_band(F.col("discount_percent")))
        .groupBy("band")
        .agg(
            _count().alias("lines"),
            F.sum(_zero("quantity")).cast("bigint").alias("units"),
            F.sum(_zero("net_amount_inr")).cast("bigint").alias("revenue_inr"),
        )
    )


def currency_mix(fact: DataFrame) -> DataFrame:
    """Each currency's share of a month's lines and rupee revenue."""
    agg = (
        with_currency(fact.filter(F.col("transaction_date").isNotNull()))
        .withColumn("month", C.month_start("transaction_date"))
        .groupBy("month", "currency")
        .agg(_count().alias("lines"), F.sum(_zero("net_amount_inr")).cast("bigint").alias("revenue_inr"))
    )
    m = Window.partitionBy("month")
    return agg.select(
        "month",
        "currency",
        "lines",
        "revenue_inr",
        _share(F.col("lines"), F.sum("lines").over(m)).alias("line_share"),
        _share(F.col("revenue_inr"), F.sum("revenue_inr").over(m)).alias("revenue_share"),
    )


def product_price_changes(fact: DataFrame) -> DataFrame:
    """Every change of a product's unit price over time, per billing currency."""
    rows = with_currency(
        fact.filter(
            F.col("product_id").isNotNull() & F.col("unit_price").isNotNull() & F.col("transaction_ts").isNotNull()
        )
    ).select("product_id", "currency", "transaction_ts", "transaction_id", "seq_no", "unit_price")
    order_key = F.struct(
        F.col("transaction_ts"),
        F.col("transaction_id").isNull(),
        F.col("transaction_id"),
        F.col("seq_no").isNull(),
        F.col("seq_no"),
    )
    lagged = ordered_lag(
        rows,
        ["product_id", "currency"],
        order_key,
        "unit_price",
        C.utc_hour_start("transaction_ts"),
        "old_price",
    )
    changed = lagged.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("unit_price")))
    return changed.select(
        "product_id",
        "currency",
        F.col("transaction_ts").alias("changed_at"),
        "transaction_id",
        "seq_no",
        "old_price",
        F.col("unit_price").alias("new_price"),
    )


def new_vs_returning_revenue(fact: DataFrame) -> DataFrame:
    """Each month's rupee revenue split between first-month and returning customers."""
    rows = fact.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()).withColumn(
        "month", C.month_start("transaction_date")
    )
    first = rows.groupBy(F.col("customer_id").alias("_cid")).agg(F.min("month").alias("_first"))
    joined = rows.join(first, rows["customer_id"] == F.col("_cid"))
    kind = F.when(F.col("month") == F.col("_first"), "new").otherwise("returning")
    return (
        joined.withColumn("customer_type", kind)
        .groupBy("month", "customer_type")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.sum(_zero("net_amount_inr")).cast("bigint").alias("revenue_inr"),
        )
    )


def first_order_channel(fact: DataFrame) -> DataFrame:
    """Lifetime orders and rupee spend of customers grouped by the channel of their first order."""
    rows = fact.filter(F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull())
    first_key = F.struct(
        F.col("transaction_ts"),
        F.col("transaction_id").isNull(),
        F.col("transaction_id"),
        F.col("seq_no").isNull(),
        F.col("seq_no"),
    )
    firsts = rows.groupBy(F.col("customer_id").alias("_cid")).agg(
        F.min_by(F.col("channel"), first_key).alias("first_channel")
    )
    joined = rows.join(firsts, rows["customer_id"] == F.col("_cid"))
    agg = joined.groupBy("first_channel").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("transaction_id").alias("orders"),
        F.sum(_zero("net_amount_inr")).cast("bigint").alias("revenue_inr"),
    )
    return agg.withColumn("orders_per_customer", _share(F.col("orders"), F.col("customers")))


def channel_quarter_pivot(fact: DataFrame, year: int = 2025) -> DataFrame:
    """Rupee revenue per channel with one column per calendar quarter of `year`."""
    rows = fact.filter(F.year("transaction_date") == year).withColumn("_q", F.quarter("transaction_date"))
    pivoted = rows.groupBy("channel").pivot("_q", [1, 2, 3, 4]).agg(F.sum(_zero("net_amount_inr")))
    return pivoted.select(
        "channel", *[F.coalesce(F.col(str(q)), F.lit(0)).cast("bigint").alias(f"q{q}") for q in (1, 2, 3, 4)]
    )


def revenue_as_first_reported(fact: DataFrame) -> DataFrame:
    """Per order date, rupee revenue known by the end of that day (UTC) against the final figure.

    `fact` carries `first_landed`, the earliest arrival of any delivery of each line's key.
    """
    rows = fact.filter(F.col("transaction_date").isNotNull())
    next_day = C.utc_day_start_micros(F.date_add("transaction_date", 1))
    on_time = F.coalesce(F.unix_micros("first_landed") < next_day, F.lit(False))
    value = _zero("net_amount_inr")
    agg = rows.groupBy("transaction_date").agg(
        F.sum(value).cast("bigint").alias("final_inr"),
        F.sum(F.when(on_time, value).otherwise(0)).cast("bigint").alias("same_day_inr"),
        F.count_if(~on_time).alias("late_lines"),
    )
    return agg.select(
        "transaction_date",
        "final_inr",
        "same_day_inr",
        (F.col("final_inr") - F.col("same_day_inr")).alias("restated_inr"),
        "late_lines",
    )


CUBE_ATTRIBUTES = ["month", "channel", "category_name", "region"]
NO_CATEGORY = "Not Available"


def product_categories(dim_products: DataFrame) -> DataFrame:
    """One category name per product id: the smallest known one among its dimension rows."""
    known = dim_products.filter(F.col("product_id").isNotNull() & (F.col("category_name") != NO_CATEGORY))
    return known.groupBy("product_id").agg(F.min("category_name").alias("category_name"))


def cube_lines(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Fact lines with the attributes and measures of the sales cube."""
    regions = customer_regions(dim_customers)
    return fact.join(product_categories(dim_products), "product_id", "left").join(regions, "customer_id", "left").select(
        C.month_start("transaction_date").alias("month"), "channel",
        F.coalesce("category_name", F.lit(NO_CATEGORY)).alias("category_name"), F.coalesce("region", F.lit("Unknown")).alias("region"),
        "transaction_id", "customer_id", "quantity", "net_amount_inr",
    )


def distinct_per_level(lines: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct non-NULL values of `key` for every combination of the cube's attributes and subtotals.

    The attribute values that an id occurs with are brought together in one task. There they are multiplied
    by the 16 levels and repeats go, so only counts per combination are moved after that.
    """
    bits = {a: 1 << i for i, a in enumerate(reversed(CUBE_ATTRIBUTES))}
    types = {f.name: f.dataType for f in lines.schema}
    value = lambda level, a: F.lit(None).cast(types[a]) if level & bits[a] else F.col(a)
    levels = [F.struct(F.lit(n).alias("level"), *[value(n, a).alias(a) for a in CUBE_ATTRIBUTES]) for n in range(16)]
    ids = lines.filter(F.col(key).isNotNull()).select(*CUBE_ATTRIBUTES, key).distinct().repartition(key)
    return ids.select(key, F.inline(F.array(*levels))).distinct().groupBy("level", *CUBE_ATTRIBUTES).agg(_count().alias(name))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Lines, orders, customers, units and rupee revenue by month, channel, category and region, with
    every subtotal, from `cube_lines`. The lines are read three times, so store them first.

    `level` tells which attributes a row totals (8 month, 4 channel, 2 category, 1 region, added up), so
    a totalled attribute differs from an unknown one; both are NULL. Orders and customers are counted
    exactly at every level.
    """
    level, none = F.grouping_id().cast("int").alias("level"), F.lit(0).cast("long")
    summed = lines.groupBy(*CUBE_ATTRIBUTES).agg(
        _count().alias("lines"), F.sum(_zero("quantity")).alias("units"), F.sum(_zero("net_amount_inr")).alias("revenue_inr")
    ).cube(*CUBE_ATTRIBUTES).agg(level, *[F.sum(c).cast("long").alias(c) for c in ("lines", "units", "revenue_inr")])
    parts = summed.withColumns({"orders": none, "customers": none})
    for key, name in (("transaction_id", "orders"), ("customer_id", "customers")):
        counted = distinct_per_level(lines, key, name)
        parts = parts.unionByName(counted.withColumns({c: none for c in ("lines", "units", "revenue_inr", "orders", "customers") if c != name}))
    measures = ["lines", "orders", "customers", "units", "revenue_inr"]
    return parts.groupBy("level", *CUBE_ATTRIBUTES).agg(*[F.sum(m).alias(m) for m in measures])


def reporting_view_gaps(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Per month: fact lines and rupees that the reporting view drops or counts more than once.

    A line appears once for each pair of a matching calendar row and a matching product row. These are
    counted per key, so the view itself is never built.
    """
    days = dates.filter("date_id IS NOT NULL").groupBy("date_id").agg(_count().alias("_days"))
    items = products.filter("product_id IS NOT NULL").groupBy("product_id").agg(_count().alias("_items"))
    times = F.coalesce(F.col("_days") * F.col("_items"), F.lit(0))
    lines = fact.join(days, "date_id", "left").join(items, "product_id", "left").select(
        C.month_start("transaction_date").alias("month"), _zero("net_amount_inr").alias("inr"), times.alias("times")
    )
    counted = {"fact": F.lit(1), "dropped": (F.col("times") == 0).cast("int"), "extra": F.greatest(F.col("times") - 1, F.lit(0)), "view": F.col("times")}
    units = {"fact": "lines", "dropped": "lines", "extra": "rows", "view": "rows"}
    return lines.groupBy("month").agg(
        *[F.sum(n).cast("long").alias(f"{k}_{units[k]}") for k, n in counted.items()],
        *[F.sum(n * F.col("inr")).cast("long").alias(f"{k}_inr") for k, n in counted.items()],
    )


def customer_lifetime_value(fact: DataFrame, today: dt.date = RFM_REFERENCE_DATE, horizon: int = 12) -> DataFrame:
    """Expected rupee revenue of each customer in the `horizon` months from `today`, a month's first day.

    How often a customer is active follows from the cohort of their first purchase month: its mean
    retention over the months since. How much they spend in an active month is pooled over customers
    with equal recency, frequency and value scores. A cohort without later months takes the retention of
    the one before. Facts dated from `today` on have no influence.
    """
    columns = ["customer_id", "transaction_id", "transaction_date", "net_amount_inr"]
    known = Scratch(fact.sparkSession).store("known", fact.filter(F.col("transaction_date") < F.lit(today)).select(*columns))
    later = F.months_between(F.lit(today), "cohort_month").cast("int") - 1
    # One row per month, so one task orders them.
    cohorts = monthly_cohort_retention(known).groupBy("cohort_month").agg(
        F.sum(F.when(F.col("months_since") > 0, F.col("retention")).otherwise(0.0)).alias("active")
    ).withColumn("later", later).withColumn("own", F.when(F.col("later") > 0, F.col("active") / F.col("later")))
    keep = F.coalesce("own", F.lag("own").over(Window.orderBy("cohort_month")), F.lit(0.0))
    first = customer_months(known).select("customer_id", F.col("first_month").alias("cohort_month")).distinct()
    active = customer_rfm(known, today).join(first, "customer_id").join(
        cohorts.select("cohort_month", "later", keep.alias("keep")), "cohort_month"
    ).withColumn("past", 1 + F.col("keep") * F.col("later"))
    scores = ["r_score", "f_score", "m_score"]
    rates = active.groupBy(*scores).agg((F.sum("monetary_inr") / F.sum("past")).alias("rate"))
    return active.join(rates, scores).select(
        "customer_id", "cohort_month", *scores, (F.col("rate") * horizon * F.col("keep")).alias("expected_inr")
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Lines, orders, customers, units and rupee revenue per transaction date and channel."""
    return fact.groupBy("transaction_date", "channel").agg(
        _count().alias("lines"),
        F.countDistinct("transaction_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum(_zero("quantity")).cast("bigint").alias("units"),
        F.sum(_zero("net_amount_inr")).cast("bigint").alias("revenue_inr"),
    )


def price_elasticity(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """How strongly units sold react to price, per product category.

    A series is a product in one currency, with a point for each month of sales: its mean price, and its
    share of all units of the month, so that busy months do not count as a reaction. Both are taken as
    logarithms, and as distances from the series' own means, so that only changes within a series count.
    Their pooled slope is the elasticity: at -2, a price 1% higher goes with about 2% fewer units. Series
    with one month or an unchanged price say nothing and are left out, but their units count in the shares.
    """
    sold = with_currency(fact).filter(
        "product_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity > 0 AND unit_price > 0"
    ).filter(F.col("currency").isin(list(INR_RATES)))
    months = sold.groupBy("product_id", "currency", C.month_start("transaction_date").alias("month")).agg(
        F.sum("gross_amount").cast("double").alias("gross"), F.sum("quantity").cast("double").alias("units"),
        F.min("unit_price").alias("low"), F.max("unit_price").alias("high"),
    )
    totals = months.groupBy("month").agg(F.sum("units").alias("all_units"))
    own = Window.partitionBy("product_id", "currency")  # at most a row per month
    points = months.join(totals, "month").withColumns(
        {"price": F.log(F.col("gross") / F.col("units")), "share": F.log(F.col("units") / F.col("all_units"))}
    ).select(
        "product_id", "currency", (F.col("price") - F.avg("price").over(own)).alias("x"),
        (F.col("share") - F.avg("share").over(own)).alias("y"), _count().over(own).alias("points"),
        (F.min("low").over(own) < F.max("high").over(own)).alias("changed"),
    ).filter("points > 1 AND changed")
    series = points.groupBy("product_id", "currency").agg(
        _count().alias("points"), F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") * F.col("x")).alias("xx")
    )
    named = series.join(product_categories(dim_products), "product_id", "left")
    return named.groupBy(F.coalesce("category_name", F.lit(NO_CATEGORY)).alias("category_name")).agg(
        _count().alias("series"), F.sum("points").alias("points"), F.try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity")
    )
