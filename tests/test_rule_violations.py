"""Counting broken rules. The feed rows are made up for the test."""

from __future__ import annotations

from tests.test_repeated_lines import feed, plan
from tillroll.operators.profile import rule_violations


def test_only_outcomes_of_rules_take_part_in_the_lookups(spark):
    lines = feed(spark, [("1", "1", "a", 1), ("1", "2", "b", 1), ("2", "1", None, 1)])
    days, products, customers = (spark.createDataFrame([(v,)], t) for v, t in ((20250101, "date_id int"), ("a", "product_id string"), ("c", "customer_id string")))
    found = rule_violations(lines, days, products, customers)
    broken = {r.rule: r.lines for r in found.collect() if r.lines}
    assert broken == {"unknown_currency": 3, "unknown_date": 3, "unknown_product": 2, "unknown_customer": 3}
    steps = plan(found).splitlines()
    shuffled = [rows for step, rows in zip(steps, steps[1:]) if "Exchange hashpartitioning(customer_id" in step]
    assert shuffled and not any("raw_" in rows for rows in shuffled)
