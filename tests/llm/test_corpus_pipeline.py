"""Stages of the corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import cut_repeated_passages, keep_one_of_near_copies

SCHEMA = "doc_id long, text string"


def test_passages_of_over_50_short_words_are_cut(spark):
    over = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "klmnopq")[: 51 * 3 - 1]
    upto = " ".join(f"{a}{b}x" for a in "rstuvwyz" for b in "klmnopq")[: 50 * 4 - 1]
    single = " ".join("aeiou"[i * i % 5] if i % 3 else "bcdfghjklmnpqrstvw"[i // 3] for i in range(51))
    assert [len(t.split()) for t in (over, upto, single)] == [51, 50, 51]
    rows = [(1, f"1{over}2"), (2, f"3{over}4"), (3, f"1{upto}2"), (4, f"3{upto}4"), (5, f"5{single}6"), (6, f"7{single}8")]
    got = dict(cut_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert got == {1: "12", 2: "34", 3: rows[2][1], 4: rows[3][1], 5: "56", 6: "78"}


def test_repeated_rows_and_null_ids_leave_one_whole_text(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [
        (7, text("twice")), (7, text("twice")), (None, text("unnamed")), (None, text("unnamed") + " end"),
        (9, text("named")), (None, text("named")), (3, text("named") + " end"), (7, text("other")), (None, text("alone")),
        (1, None), (1, None), (2, None), (4, " "), (4, " "), (None, ""), (None, ""),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = keep_one_of_near_copies(spark, docs, "")
    got = [tuple(r) for r in cut_repeated_passages(spark, kept, "").collect()]
    unnamed = [r for r in got if r[1] and r[1].startswith("unnamed")]
    assert len(unnamed) == 1 and unnamed[0] in rows
    assert sorted(set(got) - set(unnamed), key=repr) == sorted(
        [rows[0], rows[6], rows[7], rows[8], (1, None), (2, None), (4, " "), (None, "")], key=repr
    ) and len(got) == 9


def test_all_stages_leave_tokens_of_the_clean_documents(spark, tmp_path):
    draw = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "nrstl"]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n)).capitalize() + "."
    good = {i: " ".join(text(draw.randint(6, 12)) for _ in range(10)) for i in range(60)}
    poor = {100 + i: "$$$ buy !!! " * draw.randint(5, 30) + text(3) for i in range(60)}  # made up: junk
    item = text(30)
    docs = {**good, **poor, 200: good[0] + " End.", 201: good[1][:200] + " " + item + " " + text(20)}
    rows = [(i, t, len(t), "own") for i, t in docs.items()]
    spark.createDataFrame(rows, SCHEMA + ", n_chars int, score string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in (*good, *poor)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id: np.frombuffer(r.ids, "<u2") for r in pieces}
    assert set(good) - {0, 1} <= set(ids) and not set(ids) & {*poor, 200, 201}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id in set(good) - {0, 1}:
        assert ids[doc_id].tolist() == [*plain.encode(good[doc_id], add_special_tokens=False).ids, 1]
    for r in pieces:
        assert len(r.ids) == 2 * r.length
