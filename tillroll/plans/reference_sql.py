"""Reference SQL (DuckDB dialect) stating what each job returns, over the raw feed tables.

The feeds are registered as views under their table names (brand_feed, category_feed,
calendar_feed, product_feed, customer_feed, order_lines); timestamps are read in UTC. Tests run
each statement next to its Spark job and compare the results as multisets. The statements are
written independently of the Spark code: shared pieces below are common table expressions.
"""

from __future__ import annotations

INT_PATTERN = r"'^\s*[+-]?[0-9]+\s*$'"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {INT_PATTERN}) THEN TRY_CAST(trim({x}, ' ') AS INTEGER) END)"


def _ts(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"COALESCE("
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END, "
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime({t}, '%d-%m-%Y %H:%M:%S') END)"
    )


def _date(x: str, regex: str, fmt: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{regex}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END)"


RAW_ORDER = (
    "dt, order_ts, customer_id, order_id, item_seq, product_id, quantity, unit_price_currency, "
    "unit_price, discount_pct, tax_amount, channel, coupon_code"
)
RAW_ORDER_ASC = ", ".join(f"{c} ASC NULLS LAST" for c in RAW_ORDER.split(", "))


def _typed_select(src: str) -> str:
    """Typed order line columns of rows of `src` (raw feed columns)."""
    return f"""SELECT
      {_date('dt', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$', '%Y-%m-%d')} AS dt,
      {_ts('order_ts')} AS order_ts,
      customer_id, order_id, {_int('item_seq')} AS item_seq, product_id,
      CASE WHEN quantity = 'Two' THEN 2 ELSE {_int('quantity')} END AS quantity,
      unit_price_currency,
      TRY_CAST(trim(replace(unit_price, '$', ''), ' ') AS DECIMAL(18,4)) AS unit_price,
      TRY_CAST(trim(replace(discount_pct, '%', ''), ' ') AS DECIMAL(7,4)) AS discount_pct,
      TRY_CAST(regexp_replace(tax_amount, '[^0-9.\\-]', '', 'g') AS DECIMAL(18,4)) AS tax_amount,
      CASE WHEN channel = 'web' THEN 'Website' WHEN channel = 'app' THEN 'Mobile' ELSE channel END AS channel,
      lower(trim(coupon_code, ' ')) AS coupon_code,
      landing_file, CAST(landed_at AS TIMESTAMP) AS landed_at
    FROM {src}"""


SURVIVORS_CTE = f"""survivors AS (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (
        PARTITION BY order_id, {_int('item_seq')}
        ORDER BY landed_at DESC, {RAW_ORDER_ASC}) AS rn
      FROM order_lines) WHERE rn = 1)"""

CLEAN_LINES_CTE = f"""{SURVIVORS_CTE},
  clean_lines AS ({_typed_select('survivors')})"""

RATES_CTE = """rates(currency, rate) AS (VALUES
    ('INR', 1.00::DECIMAL(12,6)), ('AED', 24.18::DECIMAL(12,6)), ('AUD', 57.55::DECIMAL(12,6)),
    ('CAD', 62.93::DECIMAL(12,6)), ('GBP', 117.98::DECIMAL(12,6)), ('SGD', 68.18::DECIMAL(12,6)),
    ('USD', 88.29::DECIMAL(12,6)))"""

FACT_CTE = f"""{CLEAN_LINES_CTE},
  {RATES_CTE},
  g1 AS (SELECT *, TRY_CAST(unit_price * quantity AS DECIMAL(22,4)) AS gross FROM clean_lines),
  g2 AS (SELECT *, TRY_CAST(ceil(gross * discount_pct * 0.01) AS BIGINT) AS disc FROM g1),
  g3 AS (SELECT *, TRY_CAST(gross - disc + tax_amount AS DECIMAL(22,4)) AS net FROM g2),
  fact AS (
    SELECT CAST(year(dt) * 10000 + month(dt) * 100 + day(dt) AS INTEGER) AS date_id,
      dt AS transaction_date, order_ts AS transaction_ts, order_id AS transaction_id, customer_id,
      item_seq AS seq_no, product_id, channel, coupon_code,
      CASE WHEN coupon_code IS NOT NULL THEN 1 ELSE 0 END AS coupon_flag,
      unit_price_currency, quantity, unit_price, gross AS gross_amount, discount_pct AS discount_percent,
      disc AS discount_amount, tax_amount, net AS net_amount,
      TRY_CAST(ceil(net * r.rate) AS BIGINT) AS net_amount_inr
    FROM g3 LEFT JOIN rates r ON upper(trim(g3.unit_price_currency, ' ')) = r.currency)"""

CLEAN_BRANDS_CTE = """clean_brands AS (
    SELECT regexp_replace(brand_code, '[^A-Za-z0-9]', '', 'g') AS brand_code, trim(brand_name, ' ') AS brand_name,
      CASE category_code WHEN 'GROCERY' THEN 'GRCY' WHEN 'BOOKS' THEN 'BKS' WHEN 'TOYS' THEN 'TOY'
        ELSE category_code END AS category_code
    FROM brand_feed)"""

CLEAN_CATEGORIES_CTE = """clean_categories AS (
    SELECT code AS category_code, category_name FROM (
      SELECT upper(category_code) AS code, category_name, row_number() OVER (
        PARTITION BY upper(category_code) ORDER BY category_code ASC NULLS LAST, category_name ASC NULLS LAST) AS rn
      FROM category_feed) WHERE rn = 1)"""

CLEAN_PRODUCTS_CTE = f"""clean_products AS (
    SELECT product_id, sku, upper(category_code) AS category_code, upper(brand_code) AS brand_code, color, size,
      CASE material WHEN 'Coton' THEN 'Cotton' WHEN 'Ruber' THEN 'Rubber' ELSE material END AS material,
      {_int("replace(weight_grams, 'g', '')")} AS weight_grams,
      TRY_CAST(trim(replace(length_cm, ',', '.'), ' ') AS FLOAT) AS length_cm, width_cm, height_cm,
      CAST(coalesce(abs(rating_count), 0) AS FLOAT) AS rating_count
    FROM product_feed)"""

CLEAN_CUSTOMERS_CTE = """clean_customers AS (
    SELECT customer_id, coalesce(phone, 'Not Available') AS phone, country_code, country, state
    FROM customer_feed WHERE customer_id IS NOT NULL)"""

CLEAN_CALENDAR_CTE = f"""cal_parsed AS (
    SELECT *, {_date('date', '^[0-9]{2}-[0-9]{2}-[0-9]{4}$', '%d-%m-%Y')} AS d FROM calendar_feed),
  cal_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY d ORDER BY
      CASE WHEN lower(day_name) = lower(dayname(d)) AND quarter = quarter(d) THEN 0 ELSE 1 END,
      date ASC NULLS LAST, year ASC NULLS LAST, day_name ASC NULLS LAST, quarter ASC NULLS LAST,
      week_of_year ASC NULLS LAST) AS rn
    FROM cal_parsed),
  clean_calendar AS (
    SELECT d AS date, year, upper(substr(day_name, 1, 1)) || lower(substr(day_name, 2)) AS day_name,
      'Q' || quarter || '-' || year AS quarter, 'Week' || abs(week_of_year) || '-' || year AS week
    FROM cal_ranked WHERE rn = 1)"""

DIM_DATE_CTE = f"""{CLEAN_CALENDAR_CTE},
  dim_date AS (
    SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id, date, year,
      monthname(date) AS month_name, day_name,
      CASE WHEN day_name IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend, quarter, week
    FROM clean_calendar)"""

DIM_PRODUCTS_CTE = f"""{CLEAN_BRANDS_CTE},
  {CLEAN_CATEGORIES_CTE},
  {CLEAN_PRODUCTS_CTE},
  hierarchy AS (
    SELECT b.brand_code, b.brand_name, c.category_code, c.category_name
    FROM clean_brands b JOIN clean_categories c ON b.category_code = c.category_code),
  dim_products AS (
    SELECT p.product_id, p.sku, h.brand_name, coalesce(h.category_name, 'Not Available') AS category_name,
      coalesce(h.category_code, 'Not Available') AS category_code,
      coalesce(h.brand_code, 'Not Available') AS brand_code, p.color, p.size, p.material, p.weight_grams,
      p.length_cm, p.width_cm, p.height_cm, p.rating_count
    FROM clean_products p LEFT JOIN hierarchy h ON p.brand_code = h.brand_code)"""

REGIONS_CTE = """regions(country, state, region) AS (VALUES
    ('India', 'MH', 'West'), ('India', 'GJ', 'West'), ('India', 'RJ', 'West'),
    ('India', 'KA', 'South'), ('India', 'TN', 'South'), ('India', 'TS', 'South'), ('India', 'AP', 'South'),
    ('India', 'KL', 'South'), ('India', 'UP', 'North'), ('India', 'WB', 'North'), ('India', 'DL', 'North'),
    ('Australia', 'VIC', 'SouthEast'), ('Australia', 'WA', 'West'), ('Australia', 'NSW', 'East'),
    ('Australia', 'QLD', 'NorthEast'),
    ('United Kingdom', 'ENG', 'England'), ('United Kingdom', 'WLS', 'Wales'),
    ('United Kingdom', 'NIR', 'Northern Ireland'), ('United Kingdom', 'SCT', 'Scotland'),
    ('United States', 'MA', 'NorthEast'), ('United States', 'NJ', 'NorthEast'), ('United States', 'NY', 'NorthEast'),
    ('United States', 'FL', 'South'), ('United States', 'TX', 'South'), ('United States', 'CA', 'West'),
    ('United Arab Emirates', 'AUH', 'Abu Dhabi'), ('United Arab Emirates', 'DU', 'Dubai'),
    ('United Arab Emirates', 'SHJ', 'Sharjah'),
    ('Singapore', 'SG', 'Singapore'),
    ('Canada', 'BC', 'West'), ('Canada', 'AB', 'West'), ('Canada', 'ON', 'East'), ('Canada', 'QC', 'East'),
    ('Canada', 'NS', 'East'), ('Canada', 'IL', 'Other'))"""

DIM_CUSTOMERS_CTE = f"""{CLEAN_CUSTOMERS_CTE},
  {REGIONS_CTE},
  dim_customers AS (
    SELECT c.country, c.state, c.customer_id, c.phone, c.country_code, coalesce(r.region, 'Other') AS region
    FROM clean_customers c LEFT JOIN regions r ON c.country = r.country AND c.state = r.state)"""

CUSTOMER_MASTER_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE},
  {REGIONS_CTE},
  countries(code, name) AS (VALUES
    ('AE', 'United Arab Emirates'), ('AU', 'Australia'), ('CA', 'Canada'), ('GB', 'United Kingdom'),
    ('IN', 'India'), ('SG', 'Singapore'), ('US', 'United States')),
  typed AS (
    SELECT upper(trim(c.customer_id, ' ')) AS id, nullif(regexp_replace(c.phone, '[^0-9]', '', 'g'), '') AS phone,
      coalesce(k.name, n.name, nullif(trim(c.country, ' '), '')) AS country, nullif(upper(trim(c.state, ' ')), '') AS state
    FROM clean_customers c
    LEFT JOIN countries k ON upper(trim(c.country_code, ' ')) = k.code
    LEFT JOIN countries n ON upper(trim(c.country, ' ')) = upper(n.name)),
  ids AS (SELECT id, count(*) AS feed_rows FROM typed GROUP BY id),
  phones AS (SELECT id, phone FROM typed WHERE phone IS NOT NULL GROUP BY id, phone
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, phone) = 1),
  lands AS (SELECT id, country FROM typed WHERE country IS NOT NULL GROUP BY id, country
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, country) = 1),
  states AS (SELECT id, state FROM typed WHERE state IS NOT NULL GROUP BY id, state
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, state) = 1)
  SELECT id AS customer_id, phone, l.country, s.state, coalesce(r.region, 'Other') AS region, feed_rows
  FROM ids LEFT JOIN phones USING (id) LEFT JOIN lands l USING (id) LEFT JOIN states s USING (id)
  LEFT JOIN regions r ON r.country = l.country AND r.state = s.state"""

VIEW_CTE = f"""{FACT_CTE},
  {DIM_DATE_CTE},
  {DIM_PRODUCTS_CTE},
  fact_view AS (
    SELECT f.*, d.year, d.month_name, d.day_name, d.is_weekend, d.quarter, d.week, p.sku, p.category_code,
      p.brand_code, p.brand_name, p.color, p.size, p.rating_count,
      CAST(hour(f.transaction_ts) AS INTEGER) AS hour_of_day
    FROM fact f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_products p ON f.product_id = p.product_id)"""


# -- cleaning -------------------------------------------------------------------------------
CLEAN_BRANDS_SQL = f"WITH {CLEAN_BRANDS_CTE} SELECT * FROM clean_brands"
CLEAN_CATEGORIES_SQL = f"WITH {CLEAN_CATEGORIES_CTE} SELECT * FROM clean_categories"
CLEAN_PRODUCTS_SQL = f"WITH {CLEAN_PRODUCTS_CTE} SELECT * FROM clean_products"
CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE} SELECT * FROM clean_customers"
CLEAN_CALENDAR_SQL = f"WITH {CLEAN_CALENDAR_CTE} SELECT * FROM clean_calendar"
CLEAN_ORDER_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean_lines"
PREVIEW_ORDER_LINES_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean_lines ORDER BY order_id ASC NULLS LAST, item_seq ASC NULLS LAST LIMIT 20"
)

QUARANTINE_SQL = f"""WITH {CLEAN_LINES_CTE},
  flagged AS (
    SELECT *, list_filter([
      CASE WHEN dt IS NULL THEN 'missing_date' END,
      CASE WHEN order_ts IS NULL THEN 'missing_time' END,
      CASE WHEN item_seq IS NULL THEN 'missing_seq' END,
      CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
      CASE WHEN unit_price IS NULL THEN 'missing_price' END,
      CASE WHEN discount_pct IS NULL THEN 'missing_discount' END,
      CASE WHEN tax_amount IS NULL THEN 'missing_tax' END,
      CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
      CASE WHEN product_id IS NULL THEN 'missing_product' END,
      CASE WHEN upper(trim(unit_price_currency, ' ')) IS NULL OR upper(trim(unit_price_currency, ' '))
        NOT IN ('INR', 'AED', 'AUD', 'CAD', 'GBP', 'SGD', 'USD') THEN 'unknown_currency' END], lambda x: x IS NOT NULL)
      AS reasons
    FROM clean_lines)
  SELECT * FROM flagged WHERE len(reasons) > 0"""

# -- gold -----------------------------------------------------------------------------------
BUILD_DIM_PRODUCTS_SQL = f"WITH {DIM_PRODUCTS_CTE} SELECT * FROM dim_products"
BUILD_DIM_CUSTOMERS_SQL = f"WITH {DIM_CUSTOMERS_CTE} SELECT * FROM dim_customers"
BUILD_DIM_DATE_SQL = f"WITH {DIM_DATE_CTE} SELECT * FROM dim_date"
BUILD_FACT_ORDERS_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"
FACT_TRANSACTIONS_SQL = f"WITH {VIEW_CTE} SELECT * FROM fact_view"

FACTS_DROPPED_SQL = f"""WITH {FACT_CTE}, {DIM_DATE_CTE}, {DIM_PRODUCTS_CTE},
  flags AS (
    SELECT transaction_id, seq_no, date_id, product_id,
      CASE WHEN date_id IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) THEN 0 ELSE 1 END AS missing_date,
      CASE WHEN product_id IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL) THEN 0 ELSE 1 END
        AS missing_product
    FROM fact)
  SELECT * FROM flags WHERE missing_date = 1 OR missing_product = 1"""

PRODUCTS_WITHOUT_BRAND_SQL = f"""WITH {DIM_PRODUCTS_CTE}
  SELECT p.product_id, p.brand_code,
    CASE WHEN p.brand_code IS NULL THEN 'null_code'
      WHEN p.brand_code NOT IN (SELECT brand_code FROM clean_brands WHERE brand_code IS NOT NULL) THEN 'no_brand'
      ELSE 'brand_without_category' END AS reason
  FROM clean_products p
  WHERE NOT EXISTS (SELECT 1 FROM hierarchy h WHERE h.brand_code = p.brand_code)"""

CUSTOMERS_WITHOUT_REGION_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE}, {REGIONS_CTE}
  SELECT country, state, count(*) AS customer_rows, count(DISTINCT customer_id) AS distinct_ids
  FROM clean_customers c
  WHERE NOT EXISTS (SELECT 1 FROM regions r WHERE r.country = c.country AND r.state = c.state)
  GROUP BY country, state"""

# -- profiling ------------------------------------------------------------------------------
FEED_SHAPES_SQL = """
  SELECT 'brand_feed' AS table_name, count(*) AS row_count, 3 AS column_count FROM brand_feed
  UNION ALL SELECT 'category_feed', count(*), 2 FROM category_feed
  UNION ALL SELECT 'calendar_feed', count(*), 5 FROM calendar_feed
  UNION ALL SELECT 'product_feed', count(*), 12 FROM product_feed
  UNION ALL SELECT 'customer_feed', count(*), 5 FROM customer_feed
  UNION ALL SELECT 'order_lines', count(*), 15 FROM order_lines"""

_FEED_COLUMNS = {
    "brand_feed": ["brand_code", "brand_name", "category_code"],
    "category_feed": ["category_code", "category_name"],
    "calendar_feed": ["date", "year", "day_name", "quarter", "week_of_year"],
    "product_feed": [
        "product_id", "sku", "category_code", "brand_code", "color", "size", "material", "weight_grams",
        "length_cm", "width_cm", "height_cm", "rating_count",
    ],
    "customer_feed": ["customer_id", "phone", "country_code", "country", "state"],
    "order_lines": RAW_ORDER.split(", ") + ["landing_file", "landed_at"],
}

FEED_NULL_COUNTS_SQL = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(*) AS row_count FROM {t}"
    for t, cols in _FEED_COLUMNS.items()
    for c in cols
)

_DOMAINS = [
    ("brand_feed", "category_code"), ("category_feed", "category_code"), ("product_feed", "category_code"),
    ("product_feed", "material"), ("product_feed", "size"), ("customer_feed", "country_code"),
    ("customer_feed", "country"), ("customer_feed", "state"), ("order_lines", "unit_price_currency"),
    ("order_lines", "channel"), ("order_lines", "discount_pct"), ("order_lines", "coupon_code"),
]
COLUMN_VALUE_DOMAINS_SQL = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t} GROUP BY {c}"
    for t, c in _DOMAINS
)

DUPLICATE_KEYS_SQL = """
  SELECT 'brand_feed' AS table_name, brand_code AS key1, NULL::VARCHAR AS key2, count(*) AS occurrences
    FROM brand_feed GROUP BY brand_code HAVING count(*) > 1
  UNION ALL SELECT 'category_feed', category_code, NULL, count(*) FROM category_feed GROUP BY category_code HAVING count(*) > 1
  UNION ALL SELECT 'calendar_feed', date, NULL, count(*) FROM calendar_feed GROUP BY date HAVING count(*) > 1
  UNION ALL SELECT 'product_feed', product_id, NULL, count(*) FROM product_feed GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'customer_feed', customer_id, NULL, count(*) FROM customer_feed GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'order_lines', order_id, item_seq, count(*) FROM order_lines GROUP BY order_id, item_seq
    HAVING count(*) > 1"""

CUSTOMERS_WITH_NULL_ID_SQL = "SELECT * FROM customer_feed WHERE customer_id IS NULL"

CONFLICTING_DUPLICATES_SQL = f"""
  SELECT order_id, {_int('item_seq')} AS item_seq, count(*) AS copies,
    count(DISTINCT ({RAW_ORDER})) AS versions, count(DISTINCT landing_file) AS files
  FROM order_lines GROUP BY order_id, {_int('item_seq')}
  HAVING count(DISTINCT ({RAW_ORDER})) >= 2"""

LANDING_FILE_QUALITY_SQL = f"""WITH typed AS (
    SELECT t.*, r.raw_row FROM (SELECT *, ({RAW_ORDER}) AS raw_row, row_number() OVER () AS rid FROM order_lines) r
    JOIN ({_typed_select("(SELECT *, row_number() OVER () AS rid FROM order_lines)").replace(
        "landing_file, CAST(landed_at AS TIMESTAMP) AS landed_at", "landing_file, CAST(landed_at AS TIMESTAMP) AS landed_at, rid")}) t
    ON r.rid = t.rid)
  SELECT landing_file, min(landed_at) AS landed_at, count(*) AS row_count, count(DISTINCT raw_row) AS distinct_rows,
    count(*) FILTER (WHERE dt IS NULL OR order_ts IS NULL OR item_seq IS NULL OR quantity IS NULL OR quantity <= 0
      OR unit_price IS NULL OR discount_pct IS NULL OR tax_amount IS NULL OR customer_id IS NULL OR product_id IS NULL
      OR upper(trim(unit_price_currency, ' ')) IS NULL
      OR upper(trim(unit_price_currency, ' ')) NOT IN ('INR', 'AED', 'AUD', 'CAD', 'GBP', 'SGD', 'USD')) AS failing_rows
  FROM typed GROUP BY landing_file"""

ARRIVAL_DELAY_PROFILE_SQL = f"""WITH d AS (
    SELECT epoch_us(CAST(landed_at AS TIMESTAMP)) - epoch_us({_ts('order_ts')}) AS delay FROM order_lines),
  b AS (SELECT CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'negative'
      WHEN delay < 3600000000 THEN 'under_1h' WHEN delay < 6 * 3600000000 THEN '1h_to_6h'
      WHEN delay < 24 * 3600000000 THEN '6h_to_24h' WHEN delay < 168 * 3600000000 THEN '1d_to_7d'
      ELSE 'over_7d' END AS band FROM d)
  SELECT band, count(*) AS rows, count(*)::DOUBLE / (SELECT count(*) FROM order_lines) AS share FROM b GROUP BY band"""

LANDING_DELAY_BY_CHANNEL_SQL = f"""WITH d AS (
    SELECT date_trunc('month', CAST(landed_at AS TIMESTAMP))::DATE AS month,
      CASE WHEN channel = 'web' THEN 'Website' WHEN channel = 'app' THEN 'Mobile' ELSE channel END AS channel,
      epoch_us(CAST(landed_at AS TIMESTAMP)) - epoch_us({_ts('order_ts')}) AS delay FROM order_lines),
  b AS (SELECT month, channel, CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'negative'
      WHEN delay < 3600000000 THEN 'under_1h' WHEN delay < 6 * 3600000000 THEN '1h_to_6h'
      WHEN delay < 24 * 3600000000 THEN '6h_to_24h' WHEN delay < 168 * 3600000000 THEN '1d_to_7d'
      ELSE 'over_7d' END AS band FROM d),
  a AS (SELECT month, channel, band, count(*) AS rows FROM b GROUP BY 1, 2, 3)
  SELECT month, channel, band, rows, rows::DOUBLE / sum(rows) OVER (PARTITION BY month, channel) AS share FROM a"""

RULE_VIOLATIONS_SQL = f"""WITH {SURVIVORS_CTE},
  clean_lines AS (
    SELECT t.*, s.dt AS raw_dt, s.order_ts AS raw_ts, s.quantity AS raw_q, s.unit_price AS raw_p,
      s.discount_pct AS raw_d, s.tax_amount AS raw_t
    FROM (SELECT *, row_number() OVER () AS rid FROM survivors) s
    JOIN ({_typed_select("(SELECT *, row_number() OVER () AS rid FROM survivors)").replace(
        "landing_file, CAST(landed_at AS TIMESTAMP) AS landed_at", "landing_file, CAST(landed_at AS TIMESTAMP) AS landed_at, rid")}) t
    ON s.rid = t.rid),
  {DIM_DATE_CTE}, {CLEAN_PRODUCTS_CTE}, {CLEAN_CUSTOMERS_CTE},
  c AS (
    SELECT
      count(*) FILTER (WHERE raw_dt IS NOT NULL AND dt IS NULL) AS bad_date,
      count(*) FILTER (WHERE raw_ts IS NOT NULL AND order_ts IS NULL) AS bad_time,
      count(*) FILTER (WHERE raw_q IS NOT NULL AND quantity IS NULL) AS bad_quantity,
      count(*) FILTER (WHERE raw_p IS NOT NULL AND unit_price IS NULL) AS bad_price,
      count(*) FILTER (WHERE raw_d IS NOT NULL AND discount_pct IS NULL) AS bad_discount,
      count(*) FILTER (WHERE raw_t IS NOT NULL AND tax_amount IS NULL) AS bad_tax,
      count(*) FILTER (WHERE coupon_code = '') AS blank_coupon,
      count(*) FILTER (WHERE upper(trim(unit_price_currency, ' ')) IS NULL
        OR upper(trim(unit_price_currency, ' ')) NOT IN ('INR', 'AED', 'AUD', 'CAD', 'GBP', 'SGD', 'USD')) AS unknown_currency,
      count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_date d
        WHERE d.date_id = CAST(year(l.dt) * 10000 + month(l.dt) * 100 + day(l.dt) AS INTEGER))) AS unknown_date,
      count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = l.product_id))
        AS unknown_product,
      count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clean_customers k WHERE k.customer_id = l.customer_id))
        AS unknown_customer
    FROM clean_lines l)
  SELECT rule, lines FROM c UNPIVOT (lines FOR rule IN (bad_date, bad_time, bad_quantity, bad_price, bad_discount,
    bad_tax, blank_coupon, unknown_currency, unknown_date, unknown_product, unknown_customer))"""

# -- reports over the fact ------------------------------------------------------------------
GROSS_SALES_SQL = f"""WITH {FACT_CTE}
  SELECT upper(trim(unit_price_currency, ' ')) AS currency, channel, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(gross_amount) AS DECIMAL(32,4)) AS gross_amount
  FROM fact GROUP BY 1, 2"""

NET_SALES_SQL = f"""WITH {FACT_CTE}
  SELECT upper(trim(unit_price_currency, ' ')) AS currency, date_trunc('month', transaction_date)::DATE AS month,
    CAST(sum(discount_amount) AS BIGINT) AS discount_amount, CAST(sum(tax_amount) AS DECIMAL(28,4)) AS tax_amount,
    CAST(sum(net_amount) AS DECIMAL(32,4)) AS net_amount, CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr
  FROM fact GROUP BY 1, 2"""

REVENUE_ANALYSIS_SQL = f"""WITH {FACT_CTE}
  SELECT channel, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr, count(DISTINCT transaction_id) AS orders,
    CAST(sum(net_amount_inr) AS DOUBLE) / nullif(count(DISTINCT transaction_id), 0) AS avg_order_value,
    count(*) FILTER (WHERE net_amount_inr IS NULL) AS unconverted_lines
  FROM fact GROUP BY channel"""

DISCOUNT_ANALYSIS_SQL = f"""WITH {FACT_CTE}
  SELECT upper(trim(unit_price_currency, ' ')) AS currency, coupon_flag, count(*) AS lines,
    count(*) FILTER (WHERE discount_amount > 0) AS discounted_lines,
    CAST(sum(discount_amount) AS BIGINT) AS discount_amount, CAST(sum(gross_amount) AS DECIMAL(32,4)) AS gross_amount,
    CAST(sum(discount_amount) AS DOUBLE) / nullif(CAST(sum(gross_amount) AS DOUBLE), 0) AS discount_rate
  FROM fact GROUP BY 1, 2"""

COUPON_UTILIZATION_SQL = f"""WITH {FACT_CTE}
  SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS lines,
    count(*) FILTER (WHERE coupon_flag = 1) AS coupon_lines,
    (count(*) FILTER (WHERE coupon_flag = 1))::DOUBLE / count(*) AS coupon_share,
    CAST(sum(net_amount_inr) FILTER (WHERE coupon_flag = 1) AS BIGINT) AS coupon_revenue_inr,
    CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr
  FROM fact GROUP BY 1"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {FACT_CTE},
  p AS (SELECT product_id, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr, CAST(sum(quantity) AS BIGINT) AS units,
      count(*) AS lines FROM fact WHERE product_id IS NOT NULL GROUP BY product_id)
  SELECT CAST(row_number() OVER (ORDER BY revenue_inr DESC NULLS LAST, product_id) AS INTEGER) AS rank,
    product_id, revenue_inr, units, lines
  FROM p ORDER BY revenue_inr DESC NULLS LAST, product_id LIMIT 10"""

CUSTOMER_INSIGHTS_SQL = f"""WITH {FACT_CTE}, {DIM_CUSTOMERS_CTE}
  SELECT f.customer_id, count(DISTINCT transaction_id) AS orders, CAST(sum(net_amount_inr) AS BIGINT) AS spend_inr,
    min(transaction_ts) AS first_purchase, max(transaction_ts) AS last_purchase,
    (SELECT min(region) FROM dim_customers d WHERE d.customer_id = f.customer_id) AS region
  FROM fact f WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id"""

REVENUE_BY_REGION_SQL = f"""WITH {FACT_CTE}, {DIM_CUSTOMERS_CTE},
  cr AS (SELECT customer_id, min(region) AS region FROM dim_customers GROUP BY customer_id)
  SELECT coalesce(cr.region, 'Unknown') AS region, count(DISTINCT f.customer_id) AS customers,
    count(DISTINCT f.transaction_id) AS orders, CAST(sum(f.net_amount_inr) AS BIGINT) AS revenue_inr
  FROM fact f LEFT JOIN cr ON f.customer_id = cr.customer_id GROUP BY 1"""

HOURLY_CHANNEL_REVENUE_SQL = f"""WITH {FACT_CTE}
  SELECT CAST(hour(transaction_ts) AS INTEGER) AS hour_of_day, channel, count(*) AS lines,
    count(DISTINCT transaction_id) AS orders, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr
  FROM fact GROUP BY 1, 2"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""WITH {FACT_CTE},
  d AS (SELECT transaction_date, CAST(sum(coalesce(net_amount_inr, 0)) AS BIGINT) AS revenue_inr
    FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1)
  SELECT transaction_date, revenue_inr, CAST(sum(revenue_inr) OVER (ORDER BY transaction_date) AS BIGINT)
    AS running_revenue_inr FROM d"""

ROLLING_7DAY_REVENUE_SQL = f"""WITH {FACT_CTE},
  d AS (SELECT transaction_date AS day, sum(coalesce(net_amount_inr, 0)) AS revenue_inr
    FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1),
  days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
  filled AS (SELECT days.day, CAST(coalesce(d.revenue_inr, 0) AS BIGINT) AS revenue_inr
    FROM days LEFT JOIN d ON days.day = d.day)
  SELECT day, revenue_inr, CAST((SELECT sum(x.revenue_inr) FROM filled x WHERE x.day BETWEEN f.day - 6 AND f.day)
    AS BIGINT) AS rolling_7d_inr FROM filled f"""

MONTHLY_GROWTH_BY_CHANNEL_SQL = f"""WITH {FACT_CTE},
  m AS (SELECT channel, date_trunc('month', transaction_date)::DATE AS month,
      CAST(sum(coalesce(net_amount_inr, 0)) AS BIGINT) AS revenue_inr
    FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
  SELECT a.channel, a.month, a.revenue_inr, b.revenue_inr AS prev_revenue_inr,
    (a.revenue_inr - b.revenue_inr)::DOUBLE / nullif(b.revenue_inr, 0) AS growth
  FROM m a LEFT JOIN m b ON a.channel IS NOT DISTINCT FROM b.channel
    AND b.month = (a.month - INTERVAL 1 MONTH)::DATE"""

ORDER_TOTALS_SQL = f"""WITH {FACT_CTE}
  SELECT transaction_id, min(customer_id) AS customer_id, min(transaction_ts) AS order_ts, count(*) AS lines,
    CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units, CAST(sum(coalesce(net_amount_inr, 0)) AS BIGINT) AS revenue_inr,
    count(*) FILTER (WHERE net_amount_inr IS NULL) AS unconverted_lines
  FROM fact GROUP BY transaction_id"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {FACT_CTE},
  o AS (SELECT transaction_id, CAST(count(*) AS INTEGER) AS basket_lines, sum(coalesce(quantity, 0)) AS units
    FROM fact GROUP BY 1)
  SELECT basket_lines, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
    count(*)::DOUBLE / (SELECT count(*) FROM o) AS share FROM o GROUP BY 1"""

_CUSTOMER_MONTHS = """cm AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month
    FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
  firsts AS (SELECT customer_id, min(month) AS first_month FROM cm GROUP BY 1)"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {FACT_CTE}, {_CUSTOMER_MONTHS}
  SELECT month, count(*) AS customers, count(*) FILTER (WHERE first_month < month) AS repeat_customers,
    (count(*) FILTER (WHERE first_month < month))::DOUBLE / count(*) AS repeat_rate
  FROM cm JOIN firsts USING (customer_id) GROUP BY month"""

MONTHLY_COHORT_RETENTION_SQL = f"""WITH {FACT_CTE}, {_CUSTOMER_MONTHS},
  a AS (SELECT first_month AS cohort_month,
      CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since, count(*) AS active_customers
    FROM cm JOIN firsts USING (customer_id) GROUP BY 1, 2),
  s AS (SELECT first_month AS cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
  SELECT a.cohort_month, months_since, active_customers, cohort_size,
    active_customers::DOUBLE / cohort_size AS retention FROM a JOIN s USING (cohort_month)"""

CUSTOMER_RFM_SQL = f"""WITH {FACT_CTE},
  c AS (SELECT customer_id, CAST(DATE '2026-01-01' - max(transaction_date) AS INTEGER) AS recency_days,
      count(DISTINCT transaction_id) AS frequency, CAST(sum(coalesce(net_amount_inr, 0)) AS BIGINT) AS monetary_inr
    FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1),
  n AS (SELECT count(*) AS n FROM c)
  SELECT customer_id, recency_days, frequency, monetary_inr,
    CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) + 1 AS INTEGER) AS r_score,
    CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) + 1 AS INTEGER) AS f_score,
    CAST(floor(5 * (row_number() OVER (ORDER BY monetary_inr, customer_id) - 1) / n) + 1 AS INTEGER) AS m_score
  FROM c, n"""

COUPON_ORDER_VALUE_LIFT_SQL = f"""WITH {FACT_CTE},
  o AS (SELECT transaction_id, max(coupon_flag) AS has_coupon,
      count(*) FILTER (WHERE net_amount_inr IS NULL) = 0 AS valued, sum(net_amount_inr) AS value
    FROM fact GROUP BY 1)
  SELECT has_coupon, count(*) AS orders, count(*) FILTER (WHERE valued) AS valued_orders,
    avg(value) FILTER (WHERE valued)::DOUBLE AS avg_order_value FROM o GROUP BY 1"""

DISCOUNT_DEPTH_BANDS_SQL = f"""WITH {FACT_CTE}
  SELECT CASE WHEN discount_percent IS NULL THEN 'unknown' WHEN discount_percent < 0 THEN 'negative'
      WHEN discount_percent = 0 THEN 'none' WHEN discount_percent <= 10 THEN '0-10'
      WHEN discount_percent <= 20 THEN '10-20' WHEN discount_percent <= 50 THEN '20-50' ELSE 'over_50' END AS band,
    count(*) AS lines, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units,
    CAST(sum(coalesce(net_amount_inr, 0)) AS BIGINT) AS revenue_inr
  FROM fact GROUP BY 1"""

CURRENCY_MIX_SQL = f"""WITH {FACT_CTE},
  m AS (SELECT date_trunc('month', transaction_date)::DATE AS month, upper(trim(unit_price_currency, ' ')) AS currency,
      count(*) AS lines, CAST(sum(coalesce(net_amount_inr, 0)) AS BIGINT) AS revenue_inr
    FROM fact WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
  SELECT month, currency, lines, revenue_inr, lines::DOUBLE / sum(lines) OVER (PARTITION BY month) AS line_share,
    revenue_inr::DOUBLE / nullif(sum(revenue_inr) OVER (PARTITION BY month), 0) AS revenue_share FROM m"""

PRODUCT_PRICE_CHANGES_SQL = f"""WITH {FACT_CTE},
  l AS (SELECT product_id, upper(trim(unit_price_currency, ' ')) AS currency, transaction_ts, transaction_id, seq_no,
      unit_price, lag(unit_price) OVER (PARTITION BY product_id, upper(trim(unit_price_currency, ' '))
        ORDER BY transaction_ts, transaction_id NULLS LAST, seq_no NULLS LAST) AS old_price
    FROM fact WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND transaction_ts IS NOT NULL)
  SELECT product_id, currency, transaction_ts AS changed_at, transaction_id, seq_no, old_price, unit_price AS new_price
  FROM l WHERE old_price IS NOT NULL AND old_price <> unit_price"""

NEW_VS_RETURNING_REVENUE_SQL = f"""WITH {FACT_CTE},
  r AS (SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month, net_amount_inr
    FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
  firsts AS (SELECT customer_id, min(month) AS first_month FROM r GROUP BY 1)
  SELECT month, CASE WHEN month = first_month THEN 'new' ELSE 'returning' END AS customer_type,
    count(DISTINCT customer_id) AS customers, CAST(sum(coalesce(net_amount_inr, 0)) AS BIGINT) AS revenue_inr
  FROM r JOIN firsts USING (customer_id) GROUP BY 1, 2"""

FIRST_ORDER_CHANNEL_SQL = f"""WITH {FACT_CTE},
  r AS (SELECT * FROM fact WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL),
  firsts AS (SELECT customer_id, channel AS first_channel FROM (
      SELECT customer_id, channel, row_number() OVER (PARTITION BY customer_id
        ORDER BY transaction_ts, transaction_id NULLS LAST, seq_no NULLS LAST) AS rn FROM r) WHERE rn = 1)
  SELECT first_channel, count(DISTINCT customer_id) AS customers, count(DISTINCT transaction_id) AS orders,
    CAST(sum(coalesce(net_amount_inr, 0)) AS BIGINT) AS revenue_inr,
    count(DISTINCT transaction_id)::DOUBLE / count(DISTINCT customer_id) AS orders_per_customer
  FROM r JOIN firsts USING (customer_id) GROUP BY 1"""

CHANNEL_QUARTER_PIVOT_SQL = f"""WITH {FACT_CTE}
  SELECT channel,
    CAST(coalesce(sum(coalesce(net_amount_inr, 0)) FILTER (WHERE quarter(transaction_date) = 1), 0) AS BIGINT) AS q1,
    CAST(coalesce(sum(coalesce(net_amount_inr, 0)) FILTER (WHERE quarter(transaction_date) = 2), 0) AS BIGINT) AS q2,
    CAST(coalesce(sum(coalesce(net_amount_inr, 0)) FILTER (WHERE quarter(transaction_date) = 3), 0) AS BIGINT) AS q3,
    CAST(coalesce(sum(coalesce(net_amount_inr, 0)) FILTER (WHERE quarter(transaction_date) = 4), 0) AS BIGINT) AS q4
  FROM fact WHERE year(transaction_date) = 2025 GROUP BY channel"""

REVENUE_AS_FIRST_REPORTED_SQL = f"""WITH {FACT_CTE},
  firsts AS (SELECT order_id, {_int('item_seq')} AS item_seq, min(CAST(landed_at AS TIMESTAMP)) AS first_landed
    FROM order_lines GROUP BY 1, 2),
  j AS (SELECT f.transaction_date, coalesce(f.net_amount_inr, 0) AS v,
      coalesce(x.first_landed < CAST(f.transaction_date + 1 AS TIMESTAMP), false) AS on_time
    FROM fact f LEFT JOIN firsts x ON f.transaction_id IS NOT DISTINCT FROM x.order_id
      AND f.seq_no IS NOT DISTINCT FROM x.item_seq
    WHERE f.transaction_date IS NOT NULL)
  SELECT transaction_date, CAST(sum(v) AS BIGINT) AS final_inr, CAST(coalesce(sum(v) FILTER (WHERE on_time), 0) AS BIGINT)
    AS same_day_inr, CAST(sum(v) - coalesce(sum(v) FILTER (WHERE on_time), 0) AS BIGINT) AS restated_inr,
    count(*) FILTER (WHERE NOT on_time) AS late_lines
  FROM j GROUP BY 1"""

# -- reports over the reporting view --------------------------------------------------------
REVENUE_BY_CATEGORY_MONTH_SQL = f"""WITH {VIEW_CTE}
  SELECT category_code, date_trunc('month', transaction_date)::DATE AS month, count(*) AS lines,
    CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr
  FROM fact_view GROUP BY 1, 2"""

WEEKEND_REVENUE_SHARE_SQL = f"""WITH {VIEW_CTE},
  a AS (SELECT channel, is_weekend, count(*) AS lines, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr
    FROM fact_view GROUP BY 1, 2)
  SELECT channel, is_weekend, lines, revenue_inr,
    revenue_inr::DOUBLE / nullif(sum(revenue_inr) OVER (PARTITION BY channel), 0) AS share FROM a"""

BRAND_SHARE_IN_CATEGORY_SQL = f"""WITH {VIEW_CTE},
  a AS (SELECT category_code, brand_code, CAST(sum(coalesce(net_amount_inr, 0)) AS BIGINT) AS revenue_inr
    FROM fact_view GROUP BY 1, 2)
  SELECT category_code, brand_code, revenue_inr,
    revenue_inr::DOUBLE / nullif(sum(revenue_inr) OVER (PARTITION BY category_code), 0) AS share,
    CAST(row_number() OVER (PARTITION BY category_code ORDER BY revenue_inr DESC, brand_code) AS INTEGER)
      AS rank_in_category
  FROM a"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {VIEW_CTE},
  a AS (SELECT category_code, product_id, CAST(sum(coalesce(net_amount_inr, 0)) AS BIGINT) AS revenue_inr,
      CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units FROM fact_view GROUP BY 1, 2),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_code ORDER BY revenue_inr DESC, product_id)
      AS INTEGER) AS rank FROM a)
  SELECT category_code, rank, product_id, revenue_inr, units FROM r WHERE rank <= 3"""

# -- co-purchase ----------------------------------------------------------------------------
_ORDER_PRODUCTS = """op AS (
    SELECT DISTINCT transaction_id, product_id FROM fact
    WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
  pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM op a JOIN op b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 5)"""

PRODUCT_PAIR_COUNTS_SQL = f"WITH {FACT_CTE}, {_ORDER_PRODUCTS} SELECT * FROM pairs"

PRODUCT_ASSOCIATION_RULES_SQL = f"""WITH {FACT_CTE}, {_ORDER_PRODUCTS},
  n AS (SELECT product_id, count(*) AS n FROM op GROUP BY 1),
  m AS (SELECT count(DISTINCT transaction_id) AS m FROM fact),
  rules AS (SELECT product_a AS ante, product_b AS cons, orders FROM pairs
    UNION ALL SELECT product_b, product_a, orders FROM pairs)
  SELECT ante AS antecedent, cons AS consequent, orders AS pair_orders, orders::DOUBLE / na.n AS confidence,
    (orders::DOUBLE / na.n) / (nc.n::DOUBLE / m.m) AS lift
  FROM rules JOIN n na ON na.product_id = ante JOIN n nc ON nc.product_id = cons CROSS JOIN m
  WHERE orders::DOUBLE / na.n >= 0.05"""

APPROX_TOP_PRODUCTS_SQL = f"""WITH {FACT_CTE}
  SELECT product_id, count(*) AS approx_lines FROM fact WHERE product_id IS NOT NULL
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"""

BASKET_AFFINITY_BY_REGION_SQL = f"""WITH {FACT_CTE}, {DIM_CUSTOMERS_CTE}, {_ORDER_PRODUCTS},
  r AS (SELECT customer_id, min(region) AS region FROM dim_customers GROUP BY 1),
  o AS (SELECT transaction_id, min(customer_id) AS customer_id FROM fact GROUP BY 1)
  SELECT coalesce(r.region, 'Unknown') AS region, a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM op a JOIN op b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
    JOIN o ON o.transaction_id = a.transaction_id LEFT JOIN r ON r.customer_id = o.customer_id
  GROUP BY 1, 2, 3"""

DAILY_SALES_SQL = f"""WITH {FACT_CTE}
  SELECT transaction_date, channel, count(*) AS lines, count(DISTINCT transaction_id) AS orders,
    count(DISTINCT customer_id) AS customers, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(net_amount_inr), 0)::BIGINT AS revenue_inr
  FROM fact GROUP BY 1, 2"""

ADD_MISSING_MEMBERS_SQL = f"""WITH {FACT_CTE}, {DIM_PRODUCTS_CTE}, {DIM_CUSTOMERS_CTE}, {DIM_DATE_CTE},
  used AS (
    SELECT 'product' AS dimension, product_id AS member, net_amount_inr AS inr FROM fact
      WHERE product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'customer', customer_id, net_amount_inr FROM fact
      WHERE customer_id NOT IN (SELECT customer_id FROM dim_customers)
    UNION ALL SELECT 'date', date_id::VARCHAR, net_amount_inr FROM fact
      WHERE date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL))
  SELECT dimension, member, count(*) AS lines, coalesce(sum(inr), 0)::BIGINT AS revenue_inr FROM used GROUP BY 1, 2"""

PRICE_ELASTICITY_SQL = f"""WITH {FACT_CTE}, {DIM_PRODUCTS_CTE},
  sold AS (SELECT product_id, upper(trim(unit_price_currency, ' ')) AS cur, date_trunc('month', transaction_date) AS month,
      quantity, gross_amount, unit_price FROM fact
    WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity > 0 AND unit_price > 0
      AND upper(trim(unit_price_currency, ' ')) IN (SELECT currency FROM rates)),
  useful AS (SELECT product_id, cur FROM sold GROUP BY 1, 2
    HAVING count(DISTINCT month) > 1 AND count(DISTINCT unit_price) > 1),
  months AS (SELECT month, sum(quantity) AS total FROM sold GROUP BY 1),
  points AS (SELECT s.product_id, s.cur, ln(sum(gross_amount)::DOUBLE / sum(quantity)::DOUBLE) AS x,
      ln(sum(quantity)::DOUBLE / any_value(total)::DOUBLE) AS y
    FROM sold s JOIN useful USING (product_id, cur) JOIN months m ON m.month = s.month GROUP BY s.product_id, s.cur, s.month),
  means AS (SELECT product_id, cur, avg(x) AS mx, avg(y) AS my FROM points GROUP BY 1, 2),
  c AS (SELECT product_id, min(category_name) AS category_name FROM dim_products
    WHERE category_name <> 'Not Available' GROUP BY 1)
  SELECT coalesce(c.category_name, 'Not Available') AS category_name, count(DISTINCT (p.product_id, p.cur)) AS series,
    count(*) AS points, sum((x - mx) * (y - my)) / nullif(sum((x - mx) * (x - mx)), 0) AS elasticity
  FROM points p JOIN means m ON m.product_id = p.product_id AND m.cur = p.cur LEFT JOIN c ON c.product_id = p.product_id
  GROUP BY 1"""

BUILD_SALES_CUBE_SQL = f"""WITH {FACT_CTE}, {DIM_PRODUCTS_CTE}, {DIM_CUSTOMERS_CTE},
  p AS (SELECT product_id, min(category_name) AS category_name FROM dim_products
    WHERE category_name <> 'Not Available' GROUP BY 1),
  r AS (SELECT customer_id, min(region) AS region FROM dim_customers GROUP BY 1),
  f AS (SELECT date_trunc('month', transaction_date)::DATE AS month, channel,
      coalesce(p.category_name, 'Not Available') AS category_name, coalesce(r.region, 'Unknown') AS region,
      transaction_id, fact.customer_id, coalesce(quantity, 0) AS quantity, coalesce(net_amount_inr, 0) AS inr
    FROM fact LEFT JOIN p USING (product_id) LEFT JOIN r ON r.customer_id = fact.customer_id)
  SELECT CAST(GROUPING(month, channel, category_name, region) AS INTEGER) AS level, month, channel, category_name, region,
    count(*) AS lines, count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS customers,
    CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(inr) AS BIGINT) AS revenue_inr
  FROM f GROUP BY CUBE (month, channel, category_name, region)"""

RECONCILE_REPORTING_VIEW_SQL = f"""WITH {FACT_CTE}, {DIM_DATE_CTE}, {DIM_PRODUCTS_CTE},
  f AS (SELECT row_number() OVER () AS line, * FROM fact),
  v AS (SELECT line, count(*) AS n FROM f JOIN dim_date USING (date_id) JOIN dim_products USING (product_id) GROUP BY 1),
  t AS (SELECT date_trunc('month', transaction_date)::DATE AS month, coalesce(net_amount_inr, 0) AS inr, coalesce(n, 0) AS n
    FROM f LEFT JOIN v USING (line))
  SELECT month, count(*) AS fact_lines, count(*) FILTER (WHERE n = 0) AS dropped_lines,
    CAST(sum(greatest(n - 1, 0)) AS BIGINT) AS extra_rows, CAST(sum(n) AS BIGINT) AS view_rows,
    CAST(sum(inr) AS BIGINT) AS fact_inr, CAST(coalesce(sum(inr) FILTER (WHERE n = 0), 0) AS BIGINT) AS dropped_inr,
    CAST(sum(inr * greatest(n - 1, 0)) AS BIGINT) AS extra_inr, CAST(sum(inr * n) AS BIGINT) AS view_inr
  FROM t GROUP BY 1"""

_BEFORE_2026 = "known AS (SELECT * FROM fact WHERE transaction_date < DATE '2026-01-01')"
CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {FACT_CTE}, {_BEFORE_2026},
  {_CUSTOMER_MONTHS.replace("FROM fact", "FROM known")},
  rfm AS (WITH {CUSTOMER_RFM_SQL.split(FACT_CTE + ",")[1].replace("FROM fact", "FROM known")}),
  sizes AS (SELECT first_month AS cohort_month, count(*) AS n, date_diff('month', first_month, DATE '2025-12-01') AS later
    FROM firsts GROUP BY 1),
  active AS (SELECT first_month AS cohort_month, count(*) AS n FROM cm JOIN firsts USING (customer_id)
    WHERE month > first_month GROUP BY 1),
  own AS (SELECT cohort_month, later, coalesce(active.n, 0)::DOUBLE / sizes.n / nullif(later, 0) AS keep
    FROM sizes LEFT JOIN active USING (cohort_month)),
  kept AS (SELECT o.cohort_month, o.later, coalesce(o.keep, (SELECT arg_max(e.keep, e.cohort_month) FROM own e
    WHERE e.cohort_month < o.cohort_month), 0) AS keep FROM own o),
  c AS (SELECT rfm.*, first_month AS cohort_month, keep, 1 + keep * later AS past
    FROM rfm JOIN firsts USING (customer_id) JOIN kept ON kept.cohort_month = first_month)
  SELECT customer_id, cohort_month, r_score, f_score, m_score,
    sum(monetary_inr) OVER s / sum(past) OVER s * 12 * keep AS expected_inr
  FROM c WINDOW s AS (PARTITION BY r_score, f_score, m_score)"""

_FAILS = {
    "missing_date": "dt IS NULL",
    "missing_time": "order_ts IS NULL",
    "missing_seq": "item_seq IS NULL",
    "bad_quantity": "quantity IS NULL OR quantity <= 0",
    "missing_price": "unit_price IS NULL",
    "missing_discount": "discount_pct IS NULL",
    "missing_tax": "tax_amount IS NULL",
    "missing_customer": "customer_id IS NULL",
    "missing_product": "product_id IS NULL",
    "unknown_currency": "upper(trim(unit_price_currency, ' ')) IS NULL OR upper(trim(unit_price_currency, ' '))"
    " NOT IN ('INR', 'AED', 'AUD', 'CAD', 'GBP', 'SGD', 'USD')",
}
_RULE_SHARES = " UNION ALL ".join(
    f"SELECT day, '{name}', count(*) FILTER (WHERE {fails})::DOUBLE / count(*) FROM typed GROUP BY 1"
    for name, fails in _FAILS.items()
)
MONITOR_FEED_QUALITY_SQL = f"""WITH typed AS (SELECT *, CAST(landed_at AS DATE) AS day FROM ({_typed_select("order_lines")})),
  delivered AS (SELECT CAST(CAST(landed_at AS TIMESTAMP) AS DATE) AS day, ({RAW_ORDER}) AS raw_row FROM order_lines),
  span AS (SELECT min(day) AS a, max(day) AS b FROM delivered),
  days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
  m AS (SELECT days.day, 'rows' AS measure, count(raw_row)::DOUBLE AS value FROM days LEFT JOIN delivered USING (day) GROUP BY 1
    UNION ALL SELECT day, 'repeated', (count(*) - count(DISTINCT raw_row))::DOUBLE / count(*) FROM delivered GROUP BY 1
    UNION ALL {_RULE_SHARES}),
  b AS (SELECT *, CASE WHEN day >= a + 28 THEN avg(value) OVER w END AS baseline, stddev_pop(value) OVER w AS spread
    FROM m, span WINDOW w AS (PARTITION BY measure ORDER BY day
      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
  SELECT day, measure, value, baseline,
    CAST(coalesce(abs(value - baseline) > 3 * spread + 0.000001, false) AS INTEGER) AS alert FROM b"""

CATEGORY_SIZES_SQL = f"""WITH {CLEAN_CATEGORIES_CTE}, {CLEAN_BRANDS_CTE}, {CLEAN_PRODUCTS_CTE}
  SELECT category_code, category_name,
    (SELECT count(DISTINCT brand_code) FROM clean_brands b WHERE b.category_code = c.category_code) AS brands,
    (SELECT count(*) FROM clean_products p WHERE p.brand_code IN
      (SELECT brand_code FROM clean_brands b WHERE b.category_code = c.category_code AND brand_code IS NOT NULL)) AS products
  FROM clean_categories c"""

REFERENCE_SQL: dict[str, str] = {
    "build_sales_cube": BUILD_SALES_CUBE_SQL,
    "reconcile_reporting_view": RECONCILE_REPORTING_VIEW_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "monitor_feed_quality": MONITOR_FEED_QUALITY_SQL,
    "category_sizes": CATEGORY_SIZES_SQL,
    "basket_affinity_by_region": BASKET_AFFINITY_BY_REGION_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "add_missing_members": ADD_MISSING_MEMBERS_SQL,
    "price_elasticity": PRICE_ELASTICITY_SQL,
    "clean_brands": CLEAN_BRANDS_SQL,
    "clean_categories": CLEAN_CATEGORIES_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_calendar": CLEAN_CALENDAR_SQL,
    "clean_order_lines": CLEAN_ORDER_LINES_SQL,
    "preview_order_lines": PREVIEW_ORDER_LINES_SQL,
    "quarantine_bad_order_lines": QUARANTINE_SQL,
    "build_dim_products": BUILD_DIM_PRODUCTS_SQL,
    "build_customer_master": CUSTOMER_MASTER_SQL,
    "build_dim_customers": BUILD_DIM_CUSTOMERS_SQL,
    "build_dim_date": BUILD_DIM_DATE_SQL,
    "build_fact_orders": BUILD_FACT_ORDERS_SQL,
    "publish_fact_transactions": FACT_TRANSACTIONS_SQL,
    "facts_dropped_from_view": FACTS_DROPPED_SQL,
    "products_without_brand": PRODUCTS_WITHOUT_BRAND_SQL,
    "customers_without_region": CUSTOMERS_WITHOUT_REGION_SQL,
    "feed_shapes": FEED_SHAPES_SQL,
    "feed_null_counts": FEED_NULL_COUNTS_SQL,
    "column_value_domains": COLUMN_VALUE_DOMAINS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "customers_with_null_id": CUSTOMERS_WITH_NULL_ID_SQL,
    "conflicting_duplicates": CONFLICTING_DUPLICATES_SQL,
    "landing_file_quality": LANDING_FILE_QUALITY_SQL,
    "arrival_delay_profile": ARRIVAL_DELAY_PROFILE_SQL,
    "landing_delay_by_channel": LANDING_DELAY_BY_CHANNEL_SQL,
    "rule_violations": RULE_VIOLATIONS_SQL,
    "gross_sales": GROSS_SALES_SQL,
    "net_sales": NET_SALES_SQL,
    "revenue_analysis": REVENUE_ANALYSIS_SQL,
    "discount_analysis": DISCOUNT_ANALYSIS_SQL,
    "coupon_utilization": COUPON_UTILIZATION_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "customer_insights": CUSTOMER_INSIGHTS_SQL,
    "revenue_by_region": REVENUE_BY_REGION_SQL,
    "hourly_channel_revenue": HOURLY_CHANNEL_REVENUE_SQL,
    "daily_revenue_running_total": DAILY_REVENUE_RUNNING_TOTAL_SQL,
    "rolling_7day_revenue": ROLLING_7DAY_REVENUE_SQL,
    "monthly_growth_by_channel": MONTHLY_GROWTH_BY_CHANNEL_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "monthly_cohort_retention": MONTHLY_COHORT_RETENTION_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "coupon_order_value_lift": COUPON_ORDER_VALUE_LIFT_SQL,
    "discount_depth_bands": DISCOUNT_DEPTH_BANDS_SQL,
    "currency_mix": CURRENCY_MIX_SQL,
    "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
    "new_vs_returning_revenue": NEW_VS_RETURNING_REVENUE_SQL,
    "first_order_channel": FIRST_ORDER_CHANNEL_SQL,
    "channel_quarter_pivot": CHANNEL_QUARTER_PIVOT_SQL,
    "revenue_as_first_reported": REVENUE_AS_FIRST_REPORTED_SQL,
    "revenue_by_category_month": REVENUE_BY_CATEGORY_MONTH_SQL,
    "weekend_revenue_share": WEEKEND_REVENUE_SHARE_SQL,
    "brand_share_in_category": BRAND_SHARE_IN_CATEGORY_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "product_pair_counts": PRODUCT_PAIR_COUNTS_SQL,
    "product_association_rules": PRODUCT_ASSOCIATION_RULES_SQL,
    "approx_top_products": APPROX_TOP_PRODUCTS_SQL,
}
