"""Declared schemas of the six raw feeds, bound by position when reading CSV."""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


BRANDS = T.StructType(_text("brand_code", "brand_name", "category_code"))

CATEGORIES = T.StructType(_text("category_code", "category_name"))

PRODUCTS = T.StructType(
    _text(
        "product_id", "sku", "category_code", "brand_code", "color", "size", "material",
        "weight_grams", "length_cm",
    )
    + [
        T.StructField("width_cm", T.FloatType(), True),
        T.StructField("height_cm", T.FloatType(), True),
        T.StructField("rating_count", T.FloatType(), True),
    ]
)

CUSTOMERS = T.StructType(_text("customer_id", "phone", "country_code", "country", "state"))

CALENDAR = T.StructType(
    [
        T.StructField("date", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("day_name", T.StringType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("week_of_year", T.IntegerType(), True),
    ]
)

# The 13 text columns of an order line as delivered in a landing file.
ORDER_LINE_COLUMNS = [
    "dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity",
    "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel", "coupon_code",
]
ORDER_LINES = T.StructType(_text(*ORDER_LINE_COLUMNS))

# The stored order line feed: the 13 columns plus the file each row arrived in and its arrival time.
ORDER_FEED = T.StructType(
    ORDER_LINES.fields
    + [
        T.StructField("landing_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

# Dimension feeds by bronze table name, in load order.
DIMENSION_FEEDS: dict[str, T.StructType] = {
    "brands": BRANDS,
    "category": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "date": CALENDAR,
}

# Stored feed table name of each bronze table.
FEED_TABLES: dict[str, str] = {
    "brands": "brand_feed",
    "category": "category_feed",
    "products": "product_feed",
    "customers": "customer_feed",
    "date": "calendar_feed",
    "order_items": "order_lines",
}

FEED_SCHEMAS: dict[str, T.StructType] = {
    "brand_feed": BRANDS,
    "category_feed": CATEGORIES,
    "product_feed": PRODUCTS,
    "customer_feed": CUSTOMERS,
    "calendar_feed": CALENDAR,
    "order_lines": ORDER_FEED,
}
