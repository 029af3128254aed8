"""Alerts on daily feed measures, on values made up for the test."""

from __future__ import annotations

import datetime as dt

from tillroll.operators.profile import watch_daily_measures


def test_a_spike_alerts_and_the_days_around_it_do_not(spark):
    start = dt.date(2025, 1, 1)
    values = {start + dt.timedelta(days=i): 100.0 + i % 3 for i in range(60) if i != 10}
    spike = start + dt.timedelta(days=50)
    values[spike] = 110.0
    values[start + dt.timedelta(days=5)] = 500.0  # no baseline yet
    rows = [(d, "rows", v) for d, v in values.items()] + [(d, "repeated", 0.25) for d in values]
    judged = watch_daily_measures(spark.createDataFrame(rows, "day date, measure string, value double")).collect()
    alerts = {(r.day, r.measure) for r in judged if r.alert}
    assert (spike, "rows") in alerts
    assert not {(spike + dt.timedelta(days=d), "rows") for d in (-2, -1, 1, 2)} & alerts
    assert all(measure == "rows" for _, measure in alerts)
    by_day = {r.day: r for r in judged if r.measure == "rows"}
    assert len(by_day) == 60 and by_day[start + dt.timedelta(days=10)].value == 0.0
    assert all((r.baseline is None) == (r.day < start + dt.timedelta(days=28)) for r in judged)
    assert watch_daily_measures(spark.createDataFrame([], "day date, measure string, value double")).count() == 0
