"""Window hits agree with a plain search."""

from __future__ import annotations

import random
import re

from tillroll.llm import decontamination
from tillroll.llm.decontamination import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for at in range(max(1, len(w) - 9)) if w else ():
            window = w[at : at + 10]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def made_up():
    draw = random.Random(5)
    some = lambda n: " ".join(draw.choices(["The", "of", "und", "été", "ÉTÉ", "Rare%d" % draw.randint(0, 50), "x1"], k=n))
    items = [(i, some(draw.choice([3, 9, 10, 11, 25]))) for i in range(25)] + [(90, ""), (91, None), (92, "of"), (3, "two of the same id")]
    docs = [(0, None, 1), (1, "", 1), (1, "", 1), (2, "...", 1)]
    for i in range(3, 120):
        item = draw.choice(items)[1] or ""
        docs.append((i, f"{some(draw.randint(0, 30))}, {item.upper() if i % 3 else item}! {some(draw.randint(0, 9))}", 1))
    return docs + [(500, "of " * 3000 + items[4][1], 1)], items


def check(spark):
    docs, items = made_up()
    got = decontaminate(
        spark.createDataFrame(docs, "doc_id long, text string, n_hit int"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_words, r.n_hit, sorted(r.item_ids)) == brute(r.text, items), r.doc_id


def test_agrees_with_plain_search(spark):
    check(spark)


def test_large_benchmarks_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    check(spark)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert decontaminate(none, one.toDF("item_id", "text")).count() == 0
    assert decontaminate(one, none.toDF("item_id", "text")).first().n_hit == 0
