"""Old-dated deliveries are streamed, long chains of shared phones give one identity, numbers are strict."""

from __future__ import annotations

import os
import time

import pytest

from tillroll.functions.columns import decimal_comma


def test_numbers_with_letters_are_not_numbers(spark):
    texts = ["12,5", " 7.25 ", "12f", "12.5d", "0x1p3", "", None, "1e2", "-3"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.n for r in frame.select("i", decimal_comma("t").alias("n")).orderBy("i").collect()]
    assert got == [12.5, 7.25, None, None, None, None, None, 100.0, -3.0]
