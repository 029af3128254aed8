"""Queries without exact SQL, checked against brute-force results or the laws they promise."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import data_dir
from tillroll.plans import jobs
from tillroll.plans.star import StarSchema


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def fact_rows(spark, folder):
    return StarSchema(spark, folder).fact_orders().collect()


def test_daily_unique_customers_within_five_percent(spark, folder, fact_rows):
    exact = defaultdict(set)
    for r in fact_rows:
        if r.transaction_date is not None and r.customer_id is not None:
            exact[r.transaction_date].add(r.customer_id)
    got = {r.day: r.approx_customers for r in jobs.approx_daily_unique_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


def test_distinct_per_column_within_five_percent(spark, folder):
    raw = spark.read.parquet(f"{folder}/order_lines.parquet")
    exact = raw.agg(*[F.countDistinct(c).alias(c) for c in raw.columns]).first().asDict()
    got = {r.column_name: r.approx_distinct for r in jobs.approx_distinct_per_column(spark, folder).collect()}
    assert set(got) == set(raw.columns)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_order_value_quantiles_are_real_values_of_right_rank(spark, folder, fact_rows):
    orders = defaultdict(list)
    for r in fact_rows:
        orders[r.transaction_id].append(r)
    values = defaultdict(list)
    for lines in orders.values():
        if all(l.net_amount_inr is not None for l in lines):
            channels = [l.channel for l in lines if l.channel is not None]
            values[min(channels) if channels else None].append(sum(l.net_amount_inr for l in lines))
    for r in jobs.approx_order_value_quantiles(spark, folder).collect():
        vals = sorted(values[r.channel])
        assert r.orders == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - q * len(vals)) <= 0.01 * len(vals) + 1


def test_sample_is_repeatable_subset_of_fact(spark, folder, fact_rows):
    keys = Counter((r.transaction_id, r.seq_no) for r in fact_rows)
    first = jobs.stratified_line_sample(spark, folder).collect()
    second = jobs.stratified_line_sample(spark, folder).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    kept = Counter((r.transaction_id, r.seq_no) for r in first)
    assert all(n == 1 and keys[k] == 1 for k, n in kept.items())
    by_channel = Counter(r.channel for r in fact_rows)
    got = Counter(r.channel for r in first)
    for ch, n in by_channel.items():
        assert abs(got[ch] - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_identities_match_union_find(spark, folder):
    star = StarSchema(spark, folder)
    rows = star.clean_customers().collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = defaultdict(set)
    for r in rows:
        parent.setdefault(r.customer_id, r.customer_id)
        if r.phone not in ("Not Available", "N/A", ""):
            by_phone[r.phone].add(r.customer_id)
    for ids in by_phone.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.customer_id: (r.identity_id, r.members) for r in jobs.link_customer_identities(spark, folder).collect()}
    assert got == want


def test_segments_are_a_lloyd_fixed_point(spark, folder):
    rows = jobs.customer_segments(spark, folder).collect()
    segs = sorted({r.segment for r in rows})
    assert segs == [0, 1, 2, 3]
    pts = np.array([[r.f1, r.f2, r.f3] for r in rows])
    lab = np.array([r.segment for r in rows])
    cents = np.array([pts[lab == k].mean(axis=0) for k in segs])
    d = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(lab)), lab] <= d.min(axis=1) + 1e-9)
    for j in range(3):
        assert abs(pts[:, j].mean()) < 1e-9
        assert abs(pts[:, j].std() - 1) < 1e-9 or pts[:, j].std() == 0


def test_recommendations_are_unbought_and_ten_at_most(spark, folder, fact_rows):
    bought = defaultdict(set)
    for r in fact_rows:
        if r.customer_id is not None and r.product_id is not None:
            bought[r.customer_id].add(r.product_id)
    recs = jobs.product_recommendations(spark, folder).collect()
    per = defaultdict(list)
    for r in recs:
        assert r.product_id not in bought[r.customer_id]
        per[r.customer_id].append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in per.values())


def test_forecast_covers_fourteen_days_per_category(spark, folder):
    rows = jobs.daily_demand_forecast(spark, folder).collect()
    per = Counter(r.category_code for r in rows)
    assert per and all(n == 14 for n in per.values())
    assert all(r.forecast_units >= 0 for r in rows)
