"""Runnable jobs: one function per published query, taking a session and the folder of the feeds.

Each job reads the stored feed tables under `root` (brand_feed, category_feed, calendar_feed,
product_feed, customer_feed, order_lines) and returns a DataFrame. Jobs whose purpose is to
maintain a table write it in the session's warehouse (bronze, silver or gold schema) and return
the stored rows; reports return their result without writing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx, changes, customers, graph, learn, model, profile, reports
from tillroll.operators.clean import latest_order_lines, split_valid_lines, typed_order_lines
from tillroll.operators.tables import null_rows, preview
from tillroll.plans.star import GOLD_TABLES, StarSchema, counts_frame
from tillroll.sources.feeds import Feeds, feed_table_path
from tillroll.sources.schemas import FEED_SCHEMAS
from tillroll.sources.scratch import Scratch
from tillroll.sources.tables import Layers

CHURN_AS_OF = dt.date(2025, 10, 1)
FEED_NAMES = ["brand_feed", "category_feed", "calendar_feed", "product_feed", "customer_feed", "order_lines"]


def _star(spark: SparkSession, root: str) -> StarSchema:
    return StarSchema(spark, root)


# -- bronze ---------------------------------------------------------------------------------
def setup_layers(spark: SparkSession, root: str) -> DataFrame:
    """Create the bronze, silver and gold schemas if missing; list the schemas."""
    return _star(spark, root).layers.setup()


def ingest_dimension_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Load the five dimension feeds unchanged into bronze with lineage; row count per table."""
    return _star(spark, root).ingest_dimension_feeds()


def ingest_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Replace the bronze order table with every delivered line as text, with its file."""
    return _star(spark, root).ingest_order_lines()


# -- silver ---------------------------------------------------------------------------------
def clean_brands(spark: SparkSession, root: str) -> DataFrame:
    """Silver brands: trimmed names, codes without symbols, category aliases corrected."""
    return _star(spark, root).write_silver("clean_brands")


def clean_categories(spark: SparkSession, root: str) -> DataFrame:
    """Silver categories: one row per upper-cased code."""
    return _star(spark, root).write_silver("clean_categories")


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Silver products: typed weight and length, upper-case codes, fixed materials, rating counts."""
    return _star(spark, root).write_silver("clean_products")


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers: rows with an id, missing phones marked 'Not Available'."""
    return _star(spark, root).write_silver("clean_customers")


def clean_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Silver calendar: one row per parsed date, repaired day names, quarter and week labels."""
    return _star(spark, root).write_silver("clean_calendar")


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Silver order lines: latest delivery per (order, line), every value typed."""
    return _star(spark, root).write_silver("clean_order_lines")


def quarantine_bad_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write passing clean lines to a silver table and failing ones, with reasons, to a quarantine table."""
    star = _star(spark, root)
    scratch = Scratch(spark)
    passing, failing = split_valid_lines(scratch.store("lines", star.clean_order_lines()))
    star.layers.overwrite_evolving(passing, "silver", "order_items_valid")
    stored = star.layers.overwrite(failing.drop("processed_time"), "silver", "order_items_quarantine")
    scratch.drop("lines")
    return stored


# -- gold -----------------------------------------------------------------------------------
def build_dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Gold product dimension: each clean product with its brand and the brand's category."""
    return _star(spark, root).write_gold("build_dim_products")


def build_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Gold customer dimension: each clean customer with its sales region."""
    return _star(spark, root).write_gold("build_dim_customers")


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Gold date dimension: integer date key, month name and weekend flag."""
    return _star(spark, root).write_gold("build_dim_date")


def build_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Gold order fact: gross, discount, net and rupee amounts per line."""
    return _star(spark, root).write_gold("build_fact_orders")


def publish_fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write the gold tables, publish the persistent reporting view and return its rows."""
    return _star(spark, root).publish_fact_transactions()


def refresh_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Run every layer from raw feeds to the reporting view; row count per table."""
    return _star(spark, root).refresh()


def facts_dropped_from_view(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines the reporting view leaves out, flagged by missing day or product."""
    star = _star(spark, root)
    return model.facts_dropped_from_view(star.fact_orders(), star.dim_date(), star.dim_products())


def products_without_brand(spark: SparkSession, root: str) -> DataFrame:
    """Clean products outside the brand hierarchy, with the reason."""
    star = _star(spark, root)
    return model.products_without_brand(star.clean_products(), star.clean_brands(), star.clean_categories())


def customers_without_region(spark: SparkSession, root: str) -> DataFrame:
    """Clean customers outside the region map, counted per (country, state)."""
    return model.customers_without_region(_star(spark, root).clean_customers())


# -- profiling ------------------------------------------------------------------------------
def feed_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of every raw feed."""
    parts = [profile.table_shape(spark.read.parquet(feed_table_path(root, name)), name) for name in FEED_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per column of every raw feed, one pass per feed."""
    feeds = Feeds(spark, root)
    parts = [profile.null_counts(feeds.by_name(name), name, FEED_SCHEMAS[name].fieldNames()) for name in FEED_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PROFILED_COLUMNS = {
    "brand_feed": ["category_code"],
    "category_feed": ["category_code"],
    "product_feed": ["category_code", "material", "size"],
    "customer_feed": ["country_code", "country", "state"],
    "order_lines": ["unit_price_currency", "channel", "discount_pct", "coupon_code"],
}


def column_value_domains(spark: SparkSession, root: str) -> DataFrame:
    """Rows per distinct value of the coded feed columns."""
    feeds = Feeds(spark, root)
    parts = [profile.value_domains(feeds.by_name(t), t, cols) for t, cols in PROFILED_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Intended keys that occur more than once in each raw feed."""
    feeds = Feeds(spark, root)
    return profile.feed_duplicate_keys(
        {
            "brand_feed": (feeds.brands, ["brand_code"]),
            "category_feed": (feeds.categories, ["category_code"]),
            "calendar_feed": (feeds.calendar, ["date"]),
            "product_feed": (feeds.products, ["product_id"]),
            "customer_feed": (feeds.customers, ["customer_id"]),
            "order_lines": (feeds.order_lines, ["order_id", "item_seq"]),
        }
    )


def preview_order_lines(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first clean order lines by order id and line number."""
    lines = _star(spark, root).clean_order_lines().drop("processed_time")
    return preview(lines, n, [F.col("order_id").asc_nulls_last(), F.col("item_seq").asc_nulls_last()])


def customers_with_null_id(spark: SparkSession, root: str) -> DataFrame:
    """Customer feed rows without an id."""
    return null_rows(Feeds(spark, root).customers, "customer_id")


def landing_delay_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows per landing month, channel and delay band, with the band's share."""
    return profile.arrival_delay_by_channel(Feeds(spark, root).order_lines)


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines breaking each business rule; all eleven rules."""
    star = _star(spark, root)
    return profile.rule_violations(
        star.feeds.order_lines,
        star.dim_date().select("date_id"),
        star.clean_products().select("product_id"),
        star.clean_customers().select("customer_id"),
    )


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Order line keys delivered in differing versions."""
    return profile.conflicting_duplicates(Feeds(spark, root).order_lines)


def landing_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: rows, distinct rows and rows failing validation."""
    return profile.landing_file_quality(Feeds(spark, root).order_lines)


def arrival_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows per band of landing delay after the order time."""
    return profile.arrival_delay_profile(Feeds(spark, root).order_lines)


# -- reports over the fact ------------------------------------------------------------------
def _fact(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_orders()


def gross_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and gross amount per currency and channel."""
    return reports.gross_sales(_fact(spark, root))


def net_sales(spark: SparkSession, root: str) -> DataFrame:
    """Discount, tax, net and rupee net amounts per currency and month."""
    return reports.net_sales(_fact(spark, root))


def revenue_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Rupee revenue, orders, average order value and unconverted lines per channel."""
    return reports.revenue_analysis(_fact(spark, root))


def discount_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Discounted lines and discount rate per currency and coupon use."""
    return reports.discount_analysis(_fact(spark, root))


def coupon_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Coupon share of lines and coupon rupee revenue per month."""
    return reports.coupon_utilization(_fact(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Top ten products by rupee revenue."""
    return reports.product_performance(_fact(spark, root), 10)


def customer_insights(spark: SparkSession, root: str) -> DataFrame:
    """Orders, rupee spend, first and last purchase and region per customer."""
    star = _star(spark, root)
    return reports.customer_insights(star.fact_orders(), star.dim_customers())


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Rupee revenue, customers and orders per customer region."""
    star = _star(spark, root)
    return reports.revenue_by_region(star.fact_orders(), star.dim_customers())


def hourly_channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Rupee revenue, lines and orders per UTC hour and channel."""
    return reports.hourly_channel_revenue(_fact(spark, root))


def daily_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily rupee revenue with its running total."""
    return reports.daily_revenue_running_total(_fact(spark, root))


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day rupee revenue for every calendar day."""
    return reports.rolling_7day_revenue(_fact(spark, root))


def monthly_growth_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month rupee revenue change per channel."""
    return reports.monthly_growth_by_channel(_fact(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and units per number of lines in an order."""
    return reports.basket_size_distribution(_fact(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the share of buying customers who bought in an earlier month."""
    return reports.repeat_purchase_rate(_fact(spark, root))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Active customers per first-purchase cohort and months since."""
    return reports.monthly_cohort_retention(_fact(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores."""
    return reports.customer_rfm(_fact(spark, root))


def coupon_order_value_lift(spark: SparkSession, root: str) -> DataFrame:
    """Average rupee order value with and without a coupon."""
    return reports.coupon_order_value_lift(_fact(spark, root))


def discount_depth_bands(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and rupee revenue per band of line discount."""
    return reports.discount_depth_bands(_fact(spark, root))


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each currency's share of a month's lines and rupee revenue."""
    return reports.currency_mix(_fact(spark, root))


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a product's unit price over time, per currency."""
    return reports.product_price_changes(_fact(spark, root))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: customer, time, size and rupee value."""
    return reports.order_totals(_fact(spark, root))


def new_vs_returning_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rupee revenue of first-month against returning customers."""
    return reports.new_vs_returning_revenue(_fact(spark, root))


def first_order_channel(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime orders and spend of customers by the channel of their first order."""
    return reports.first_order_channel(_fact(spark, root))


def channel_quarter_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Rupee revenue per channel with a column per quarter of 2025."""
    return reports.channel_quarter_pivot(_fact(spark, root))


def revenue_as_first_reported(spark: SparkSession, root: str) -> DataFrame:
    """Per order date, revenue known by the day's end against the final figure."""
    lines = latest_order_lines(Feeds(spark, root).order_lines, with_first_landed=True)
    fact = model.fact_orders(typed_order_lines(lines, keep=["first_landed"]), keep=["first_landed"])
    return reports.revenue_as_first_reported(fact)


# -- reports over the reporting view --------------------------------------------------------
def _view(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact_transactions()


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Rupee revenue and units per product category and month."""
    return reports.revenue_by_category_month(_view(spark, root))


def weekend_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Weekend against weekday rupee revenue per channel."""
    return reports.weekend_revenue_share(_view(spark, root))


def brand_share_in_category(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share and rank of its category's rupee revenue."""
    return reports.brand_share_in_category(_view(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products of each category."""
    return reports.top_products_per_category(_view(spark, root), 3)


# -- approximate and sampled views ------------------------------------------------------------
def approx_daily_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per day."""
    return approx.approx_daily_unique_customers(_fact(spark, root))


def approx_distinct_per_column(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values of every order feed column."""
    return approx.approx_distinct_per_column(Feeds(spark, root).order_lines)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per channel."""
    return approx.approx_order_value_quantiles(_fact(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty products on the most order lines."""
    return approx.top_products_by_lines(_fact(spark, root), 20)


def stratified_line_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable one-percent sample of fact lines per channel."""
    return approx.stratified_line_sample(_fact(spark, root), default=0.01, seed=7)


# -- graphs and learning ----------------------------------------------------------------------
def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least five orders."""
    return graph.product_pair_counts(_fact(spark, root), 5)


def product_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules between product pairs with confidence and lift."""
    return graph.association_rules(_fact(spark, root), 5, 0.05)


def product_copurchase_rank(spark: SparkSession, root: str) -> DataFrame:
    """Random-walk importance of products in the co-purchase graph."""
    return graph.co_purchase_rank(_fact(spark, root))


def link_customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Customers linked through shared phones, grouped into identities."""
    return graph.connected_identities(_star(spark, root).clean_customers())


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Four k-means behaviour segments on standardised RFM features."""
    features = learn.rfm_features(reports.customer_rfm(_fact(spark, root)))
    return learn.kmeans_segments(features, 4)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unbought products per customer from implicit-feedback ALS."""
    return learn.recommend_products(_fact(spark, root), 10)


def daily_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily units per category for the next fourteen days."""
    return learn.forecast_daily_units(_view(spark, root), horizon=14)


# -- KPI publication --------------------------------------------------------------------------
def refresh_kpi_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build the gold fact and customers from the feeds, then publish the KPI reports over them."""
    star = _star(spark, root)
    star.write_gold("build_fact_orders")
    star.write_gold("build_dim_customers")
    return publish_kpi_tables(star.layers)


def publish_kpi_tables(layers: Layers) -> DataFrame:
    """Publish the seven KPI reports as gold tables; row count per table.

    Only reads the stored gold fact and customers, so backfills and merges into them count.
    """
    fact, customers = layers.read("gold", "fact_orders"), layers.read("gold", "dim_customers")
    built = {
        "gross_sales": reports.gross_sales(fact),
        "net_sales": reports.net_sales(fact),
        "revenue_analysis": reports.revenue_analysis(fact),
        "discount_analysis": reports.discount_analysis(fact),
        "coupon_utilization": reports.coupon_utilization(fact),
        "product_performance": reports.product_performance(fact, 10),
        "customer_insights": reports.customer_insights(fact, customers),
    }
    written = [([name], layers.overwrite(df, "gold", f"kpi_{name}")) for name, df in built.items()]
    return counts_frame(layers.spark, written, ["name"])


def build_sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Publish sales by month, channel, category and region with every subtotal as a gold table."""
    star, scratch = _star(spark, root), Scratch(spark)
    lines = scratch.store("lines", reports.cube_lines(star.fact_orders(), star.dim_products(), star.dim_customers()))
    stored = star.layers.overwrite(reports.sales_cube(lines), "gold", "sales_cube")
    scratch.drop("lines")
    return stored


def reconcile_reporting_view(spark: SparkSession, root: str) -> DataFrame:
    """Lines and rupees per month that the reporting view drops or counts more than once."""
    star = _star(spark, root)
    return reports.reporting_view_gaps(star.fact_orders(), star.dim_date(), star.dim_products())


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Expected rupee revenue of each customer over the next twelve months."""
    return reports.customer_lifetime_value(_fact(spark, root))


def predict_customer_churn(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each customer buys nothing in the last quarter of 2025, from what was known before it."""
    return learn.predict_churn(_fact(spark, root), CHURN_AS_OF)


def build_customer_master(spark: SparkSession, root: str) -> DataFrame:
    """Gold customer master: one record per customer, merged from all its feed rows."""
    star = _star(spark, root)
    return star.layers.overwrite(customers.customer_master(star.clean_customers()), "gold", "customer_master")


def monitor_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, repeats and rule failures of the order feed, with alerts."""
    raw = Feeds(spark, root).order_lines
    return profile.watch_daily_measures(profile.daily_feed_measures(raw))


def basket_affinity_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together, counted per customer sales region."""
    star = _star(spark, root)
    return graph.basket_affinity_by_region(star.fact_orders(), star.dim_customers())


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly units sold react to price, per product category."""
    star = _star(spark, root)
    return reports.price_elasticity(star.fact_orders(), star.dim_products())


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per day and channel, counted from all order lines."""
    return reports.daily_sales(_fact(spark, root))


def add_missing_members(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the gold tables, then add placeholders for members that the fact uses but they lack."""
    star = _star(spark, root)
    for job in GOLD_TABLES:
        star.write_gold(job)
    return changes.add_missing_members(star.layers)


CATEGORY_SIZES_QUERY = """
WITH stocked AS (
  SELECT DISTINCT c.category_code, b.brand_code FROM categories c JOIN brands b ON b.category_code = c.category_code
  WHERE b.brand_code IS NOT NULL
), items AS (
  SELECT brand_code, count(*) AS products FROM products GROUP BY brand_code
), sizes AS (
  SELECT s.category_code, count(*) AS brands, sum(coalesce(i.products, 0)) AS products
  FROM stocked s LEFT JOIN items i ON i.brand_code = s.brand_code GROUP BY s.category_code
)
SELECT c.category_code, c.category_name, coalesce(s.brands, 0) AS brands, coalesce(s.products, 0) AS products
FROM categories c LEFT JOIN sizes s ON s.category_code = c.category_code
"""


def category_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Store a gold table from a query: how many brands and products each category has."""
    star = _star(spark, root)
    frames = {"categories": star.clean_categories(), "brands": star.clean_brands(), "products": star.clean_products()}
    return star.layers.table_from_query(CATEGORY_SIZES_QUERY, "gold", "category_sizes", **frames)
