"""The classifier tells junk from prose on documents it has not seen, and scores any row."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.llm.quality import THRESHOLD, fit_quality, held_out, score_quality

SCHEMA = "doc_id long, text string, n_chars long, score string"


def made_up_texts(n: int):
    """Invented prose and three kinds of invented junk."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices(["an", "the", "re", "on", "ti", "es", "ou"], k=draw.randint(1, 3)))
    for i in range(n):
        words = [word() for _ in range(draw.randint(20, 120))]
        junk = i % 3 == 0
        if junk:
            words = [[w + "%%%" for w in words], [w.upper() + "!!" for w in words], words[:2] * 40][i // 3 % 3]
        yield i, " ".join(words), not junk


def test_held_out_accuracy_and_odd_rows(spark):
    made = list(made_up_texts(600))
    documents = spark.createDataFrame([(i, t, len(t), "own") for i, t, _ in made], SCHEMA)
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in made] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = fit_quality(documents, labels)
    scored = score_quality(documents, model).join(labels, "doc_id").filter(held_out(F.col("doc_id")))
    right = [(r.score >= THRESHOLD) == bool(r.quality) for r in scored.collect() if r.quality is not None]
    assert len(right) > 100 and sum(right) >= 0.97 * len(right)

    odd = [(1, None, None), (None, "", 0), (2, "é" * 100_000, -5), (2, "same", 4), (2, "same", 4)]
    got = score_quality(spark.createDataFrame(odd, "doc_id long, text string, n_chars long"), model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], SCHEMA).drop("score")
    assert fit_quality(none, spark.createDataFrame([], "doc_id long, quality int")) is None
    one = spark.createDataFrame([(1, "text", 4)], "doc_id long, text string, n_chars long")
    assert score_quality(one, None).first().score == 0.5
