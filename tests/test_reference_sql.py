"""Every job with reference SQL returns the same rows as that SQL, on the small and odd tables."""

from __future__ import annotations

import pytest

from frames import data_dir, diff, duck, duck_rows, spark_rows
from tillroll.plans import jobs
from tillroll.plans.reference_sql import REFERENCE_SQL

ORDERED = {"preview_order_lines"}
# Columns whose value is a load or processing time, not comparable across engines.
CLOCK_COLUMNS = {"processed_time"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    df = df.drop(*[c for c in df.columns if c in CLOCK_COLUMNS])
    got = spark_rows(df)
    want = duck_rows(duck(root), REFERENCE_SQL[name])
    problem = diff(got, want, ordered=name in ORDERED)
    assert not problem, f"{name} on {folder}: {problem}"
