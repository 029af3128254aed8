"""Edge cases of the column operators and cleaning jobs on small rows built here.

The rows are made up for the tests: dirty values of the kinds the feeds deliver.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import clean, model
from tillroll.sources import schemas


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_quantity_words_and_integers(spark):
    assert one_col(spark, ["Two", "3", "two", "3.0", " 4 ", "n/a", "-1", None], C.word_quantity) == [
        2, 3, None, None, 4, None, -1, None
    ]


def test_currency_and_tax_reads(spark):
    assert one_col(spark, ["$19.99", "$1,200.50", "19.990", "", None], C.strip_currency) == [
        Decimal("19.9900"), None, Decimal("19.9900"), None, None
    ]
    assert one_col(spark, ["INR 1,200.50", "-3", "n/a", "Rs. 12", "2.20 tax"], C.numeric_part) == [
        Decimal("1200.5000"), Decimal("-3.0000"), None, Decimal("0.1200"), Decimal("2.2000")
    ]
    assert one_col(spark, ["21%", "10 %", "10.5%", ""], C.strip_percent) == [
        Decimal("21.0000"), Decimal("10.0000"), Decimal("10.5000"), None
    ]


def test_strict_dates_and_two_timestamp_formats(spark):
    assert one_col(spark, ["31-02-2020", "1-2-2020", "05-03-2020"], lambda c: C.as_date(c, "dd-MM-yyyy")) == [
        None, None, dt.date(2020, 3, 5)
    ]
    got = one_col(
        spark,
        ["2020-03-05 10:11:12", "  05-03-2020 10:11:12 ", "05-03-2020 10:11", "2020-03-05T10:11:12Z"],
        lambda c: C.as_utc_timestamp(c, clean.ORDER_TS_FORMATS),
    )
    assert got[0] == got[1] == dt.datetime(2020, 3, 5, 10, 11, 12)
    assert got[2] is None and got[3] is None


def test_coupon_channel_and_flags(spark):
    assert one_col(spark, [" SAVE10 ", " ", None, "ＳＡＶＥ１０"], C.lower_code) == ["save10", "", None, "ｓａｖｅ１０"]
    assert one_col(spark, [" SAVE10 ", "", None], C.presence_flag) == [1, 1, 0]
    assert one_col(spark, ["web", "app", "WEB", None], C.recode) == ["Website", "Mobile", "WEB", None]
    assert one_col(spark, ["Saturday", "SUNDAY", None], C.membership_flag) == [1, 0, 0]


def test_brands_clean_row_for_row(spark):
    rows = [("ORBT#", "  Orbit ", "BOOKS"), ("ÄBC", "Tab\tName ", None), (None, None, "TOYS")]
    out = clean.clean_brands(spark.createDataFrame(rows, schemas.BRANDS)).collect()
    assert [tuple(r) for r in out] == [("ORBT", "Orbit", "BKS"), ("BC", "Tab\tName", None), (None, None, "TOY")]


def test_categories_one_row_per_upper_code(spark):
    rows = [("app", "Apparel"), ("app", "Apparel"), ("APP", "Clothes"), (" spt", "Sports"), (None, "x"), (None, None)]
    out = clean.clean_categories(spark.createDataFrame(rows, schemas.CATEGORIES)).collect()
    got = sorted((tuple(r) for r in out), key=repr)
    assert got == sorted([("APP", "Clothes"), (" SPT", "Sports"), (None, "x")], key=repr)


def test_products_measurements(spark):
    base = ("P1", "S", "ce", "b1", "red", "M")
    rows = [
        base + ("Coton", "250g", "12,5", 1.0, 2.0, -7.0),
        base + ("coton", "2kg", "12.5.0", None, None, None),
        base + ("Ruber", "250 g", "", None, None, 3.0),
    ]
    out = clean.clean_products(spark.createDataFrame(rows, schemas.PRODUCTS)).collect()
    assert [(r.material, r.weight_grams, r.length_cm, r.rating_count) for r in out] == [
        ("Cotton", 250, 12.5, 7.0), ("coton", None, None, 0.0), ("Rubber", 250, None, 3.0)
    ]
    assert out[0].category_code == "CE" and out[0].brand_code == "B1"


def test_calendar_prefers_the_row_that_agrees_with_its_date(spark):
    rows = [
        ("03-03-2025", 2025, "sunday", 4, -44),
        ("03-03-2025", 2025, "MONDAY", 1, -10),
        ("31-02-2025", 2025, "Friday", 1, -9),
        (None, 2025, None, None, None),
    ]
    out = clean.clean_calendar(spark.createDataFrame(rows, schemas.CALENDAR))
    dim = {r.date: r for r in model.dim_date(out).collect()}
    monday = dim[dt.date(2025, 3, 3)]
    assert (monday.date_id, monday.month_name, monday.day_name, monday.is_weekend, monday.quarter, monday.week) == (
        20250303, "March", "Monday", 0, "Q1-2025", "Week10-2025"
    )
    # The impossible date joins the NULL date group and wins it: its raw text sorts before NULL.
    assert dim[None].date_id is None and (dim[None].day_name, dim[None].quarter) == ("Friday", "Q1-2025")
    assert len(dim) == 2


def _line(**kw):
    row = dict.fromkeys(schemas.ORDER_LINE_COLUMNS)
    row.update(kw)
    return row


def test_fact_money_rules(spark):
    # Made-up order lines covering the conversion edge cases.
    landed = dt.datetime(2025, 1, 2, 0, 0)
    lines = [
        _line(dt="2025-01-01", order_ts="2025-01-01 10:00:00", order_id="1", item_seq="1", quantity="2",
              unit_price_currency="USD", unit_price="19.99", discount_pct="10%", tax_amount="3.50"),
        _line(dt="2025-01-01", order_ts="2025-01-01 10:00:00", order_id="2", item_seq="1", quantity="1",
              unit_price_currency=" sgd ", unit_price="50", discount_pct="0", tax_amount="0"),
        _line(dt="2025-01-01", order_ts="2025-01-01 10:00:00", order_id="3", item_seq="1", quantity="1",
              unit_price_currency="XXX", unit_price="5", discount_pct="0", tax_amount=None),
    ]
    rows = [tuple(l[c] for c in schemas.ORDER_LINE_COLUMNS) + ("landing/f.csv", landed) for l in lines]
    raw = spark.createDataFrame(rows, schemas.ORDER_FEED)
    fact = {r.transaction_id: r for r in model.fact_orders(clean.clean_order_lines(raw)).collect()}
    one = fact["1"]
    assert (one.gross_amount, one.discount_amount, one.net_amount, one.net_amount_inr) == (
        Decimal("39.9800"), 4, Decimal("39.4800"), 3486
    )
    assert fact["2"].net_amount_inr == 3409
    assert fact["3"].net_amount is None and fact["3"].net_amount_inr is None


def test_order_line_dedupe_keeps_latest_delivery(spark):
    # Made-up deliveries of the same key: '01' and '1' are one line; the later file wins.
    early, late = dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 1, 3, 1)
    def row(seq, qty, file, at):
        l = _line(order_id="9", item_seq=seq, quantity=qty, dt="2025-01-01")
        return tuple(l[c] for c in schemas.ORDER_LINE_COLUMNS) + (file, at)
    raw = spark.createDataFrame(
        [row("1", "1", "a.csv", early), row("01", "5", "b.csv", late), row(None, "2", "a.csv", early),
         row("x", "3", "a.csv", early)],
        schemas.ORDER_FEED,
    )
    out = sorted(((r.item_seq, r.quantity) for r in clean.clean_order_lines(raw).collect()), key=repr)
    # Unreadable sequence numbers share the NULL key of their order; 'x' sorts before NULL.
    assert out == sorted([(1, 5), (None, 3)], key=repr)
