"""Gold-layer star schema: product, customer and date dimensions, the order fact and its wide view.

Joins to the fixed lookups (rates, regions) broadcast a frame whose size is set by a literal list.
Joins between data-sized tables carry no hint: adaptive execution measures the real sides at run
time and picks a broadcast, a shuffled hash or a sort-merge join, splitting skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.functions.lookups import DEFAULT_REGION, INR_RATES, NOT_AVAILABLE, region_pairs

FACT_COLUMNS = [
    "date_id", "transaction_date", "transaction_ts", "transaction_id", "customer_id", "seq_no",
    "product_id", "channel", "coupon_code", "coupon_flag", "unit_price_currency", "quantity",
    "unit_price", "gross_amount", "discount_percent", "discount_amount", "tax_amount", "net_amount",
    "net_amount_inr",
]
DATE_VIEW_COLUMNS = ["year", "month_name", "day_name", "is_weekend", "quarter", "week"]
PRODUCT_VIEW_COLUMNS = ["sku", "category_code", "brand_code", "brand_name", "color", "size", "rating_count"]
VIEW_COLUMNS = FACT_COLUMNS + DATE_VIEW_COLUMNS + PRODUCT_VIEW_COLUMNS + ["hour_of_day"]


def rates_frame(spark: SparkSession, rates: dict[str, str] = INR_RATES) -> DataFrame:
    """The rupee rate lookup as a small frame: currency STRING, rate DECIMAL(12,6)."""
    rows = [(cur, rate) for cur, rate in rates.items()]
    return spark.createDataFrame(rows, "currency string, rate string").select(
        "currency", F.col("rate").cast("decimal(12,6)").alias("rate")
    )


def regions_frame(spark: SparkSession) -> DataFrame:
    """The sales region map as (country, state, region) rows."""
    return spark.createDataFrame(region_pairs(), "country string, state string, region string")


def join_brand_category(brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Brand hierarchy: each clean brand with every clean category of equal code (inner join)."""
    return brands.join(categories, "category_code", "inner").select(
        "brand_code", "brand_name", "category_code", "category_name"
    )


def join_product_brand(products: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Every product with each hierarchy row of its brand code; unmatched products keep one row."""
    h = hierarchy.select(
        F.col("brand_code").alias("h_brand_code"),
        F.col("brand_name").alias("h_brand_name"),
        F.col("category_code").alias("h_category_code"),
        F.col("category_name").alias("h_category_name"),
    )
    return products.join(h, products["brand_code"] == h["h_brand_code"], "left")


def dim_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: clean products with their brand and the brand's category."""
    joined = join_product_brand(products, join_brand_category(brands, categories))
    na = F.lit(NOT_AVAILABLE)
    return joined.select(
        "product_id",
        "sku",
        F.col("h_brand_name").alias("brand_name"),
        F.coalesce("h_category_name", na).alias("category_name"),
        F.coalesce("h_category_code", na).alias("category_code"),
        F.coalesce("h_brand_code", na).alias("brand_code"),
        "color",
        "size",
        "material",
        "weight_grams",
        "length_cm",
        "width_cm",
        "height_cm",
        "rating_count",
    )


def join_region(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Left lookup of the region on exact (country, state); no match gives NULL region."""
    return customers.join(F.broadcast(regions), ["country", "state"], "left")


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension: clean customers with their sales region, 'Other' when unmapped."""
    joined = join_region(customers, regions_frame(customers.sparkSession))
    return joined.select(
        "country",
        "state",
        "customer_id",
        "phone",
        "country_code",
        F.coalesce("region", F.lit(DEFAULT_REGION)).alias("region"),
    )


def dim_date(dates: DataFrame) -> DataFrame:
    """Date dimension: integer key, month name and weekend flag over the clean calendar."""
    return dates.select(
        C.date_key("date").alias("date_id"),
        "date",
        "year",
        C.month_name("date").alias("month_name"),
        "day_name",
        C.membership_flag("day_name").alias("is_weekend"),
        "quarter",
        "week",
    )


def join_rates(items: DataFrame, rates: DataFrame, currency_col: str = "unit_price_currency") -> DataFrame:
    """Left lookup of the rupee rate on the trimmed, upper-cased currency; unknown gives NULL."""
    r = F.broadcast(rates.select(F.col("currency").alias("_rate_currency"), "rate"))
    return items.join(r, C.normalised_currency(currency_col) == F.col("_rate_currency"), "left").drop(
        "_rate_currency"
    )


def fact_orders(items: DataFrame, rates: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Order fact: per-line gross, discount, net and rupee amounts, date key and coupon flag.

    `keep` names extra input columns carried through after the fact columns.
    """
    rates = rates if rates is not None else rates_frame(items.sparkSession)
    measured = items.withColumns(
        {
            "_gross": C.gross_amount("unit_price", "quantity"),
        }
    ).withColumns(
        {
            "_discount": C.discount_amount("_gross", "discount_pct"),
        }
    ).withColumns(
        {
            "_net": C.net_amount("_gross", "_discount", "tax_amount"),
        }
    )
    valued = join_rates(measured, rates)
    return valued.select(
        C.date_key("dt").alias("date_id"),
        F.col("dt").alias("transaction_date"),
        F.col("order_ts").alias("transaction_ts"),
        F.col("order_id").alias("transaction_id"),
        "customer_id",
        F.col("item_seq").alias("seq_no"),
        "product_id",
        "channel",
        "coupon_code",
        C.presence_flag("coupon_code").alias("coupon_flag"),
        "unit_price_currency",
        "quantity",
        "unit_price",
        F.col("_gross").alias("gross_amount"),
        F.col("discount_pct").alias("discount_percent"),
        F.col("_discount").alias("discount_amount"),
        "tax_amount",
        F.col("_net").alias("net_amount"),
        C.convert_amount("_net", "rate").alias("net_amount_inr"),
        *keep,
    )


def join_star(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Inner joins of facts to dates on date_id and to products on product_id."""
    d = dates.select("date_id", *DATE_VIEW_COLUMNS)
    p = products.select(F.col("product_id").alias("_product_id"), *PRODUCT_VIEW_COLUMNS)
    joined = orders.join(d, "date_id", "inner")
    return joined.join(p, joined["product_id"] == p["_product_id"], "inner").drop("_product_id")


def fact_transactions(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """The wide reporting rows: fact, date and product attributes and the UTC hour of day."""
    joined = join_star(orders.select(*FACT_COLUMNS), dates, products)
    return joined.withColumn("hour_of_day", C.utc_hour("transaction_ts")).select(*VIEW_COLUMNS)


def fact_transactions_sql(fact: str, dates: str, products: str) -> str:
    """SQL of the reporting view over stored gold tables (used for the persistent view)."""
    fact_cols = ", ".join(f"f.{c}" for c in FACT_COLUMNS)
    date_cols = ", ".join(f"d.{c}" for c in DATE_VIEW_COLUMNS)
    prod_cols = ", ".join(f"p.{c}" for c in PRODUCT_VIEW_COLUMNS)
    hour = (
        f"CAST(floor(pmod(unix_micros(f.transaction_ts), {C.MICROS_PER_DAY}) / {C.MICROS_PER_HOUR}) AS INT)"
    )
    return (
        f"SELECT {fact_cols}, {date_cols}, {prod_cols}, {hour} AS hour_of_day "
        f"FROM {fact} f JOIN {dates} d ON f.date_id = d.date_id "
        f"JOIN {products} p ON f.product_id = p.product_id"
    )


def facts_dropped_from_view(orders: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines with no matching calendar day or product, with a flag per missing side."""
    date_keys = dates.select("date_id").where(F.col("date_id").isNotNull()).distinct().withColumn("_d", F.lit(1))
    prod_keys = (
        products.select(F.col("product_id").alias("_pid"))
        .where(F.col("_pid").isNotNull())
        .distinct()
        .withColumn("_p", F.lit(1))
    )
    f = orders.select("transaction_id", "seq_no", "date_id", "product_id")
    flagged = f.join(date_keys, "date_id", "left").join(prod_keys, f["product_id"] == F.col("_pid"), "left")
    out = flagged.select(
        "transaction_id",
        "seq_no",
        "date_id",
        "product_id",
        F.col("_d").isNull().cast("int").alias("missing_date"),
        F.col("_p").isNull().cast("int").alias("missing_product"),
    )
    return out.filter((F.col("missing_date") == 1) | (F.col("missing_product") == 1))


def products_without_brand(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean products that match no brand hierarchy row, with why: null_code, no_brand or
    brand_without_category."""
    hierarchy_codes = join_brand_category(brands, categories).select("brand_code").distinct()
    brand_codes = brands.select(F.col("brand_code").alias("_bc")).where(F.col("_bc").isNotNull()).distinct()
    unmatched = products.join(hierarchy_codes, "brand_code", "left_anti")
    with_brand = unmatched.join(brand_codes, unmatched["brand_code"] == F.col("_bc"), "left")
    reason = (
        F.when(F.col("brand_code").isNull(), F.lit("null_code"))
        .when(F.col("_bc").isNull(), F.lit("no_brand"))
        .otherwise(F.lit("brand_without_category"))
    )
    return with_brand.select("product_id", "brand_code", reason.alias("reason"))


def customers_without_region(customers: DataFrame) -> DataFrame:
    """Clean customers outside the region map, counted per (country, state) pair."""
    regions = regions_frame(customers.sparkSession).select("country", "state")
    outside = customers.join(F.broadcast(regions), ["country", "state"], "left_anti")
    return outside.groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.countDistinct("customer_id").alias("distinct_ids"),
    )
