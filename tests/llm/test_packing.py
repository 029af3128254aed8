"""Every piece has its own place, and the packing needs about as few sequences as best-fit decreasing."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import packing
from tillroll.llm.packing import FREE, WAITING, WordIds, exchanges, pack, pack_documents, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths, capacity):
    """One piece at a time, longest first, into the fullest sequence that holds it."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
            gaps.append(min(fits) - length)
        else:
            gaps.append(capacity - length)
    return sorted(gaps)


def filled(rows, capacity):
    """Gaps of the sequences, after checking that pieces lie end to end from 0."""
    by = defaultdict(list)
    for sequence, offset, length in rows:
        by[sequence].append((offset, length))
    gaps = []
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
        gaps.append(capacity - at)
    return sorted(gaps)


def test_one_range_is_packed_as_best_fit_decreasing(spark):
    draw = random.Random(1)
    for capacity, longest, many in [(7, 7, 50), (64, 64, 300), (64, 5, 300), (10, 10, 1)]:
        lengths = [draw.randint(1, longest) for _ in range(many)]
        got = pack(spark.createDataFrame([(n,) for n in lengths], "length long"), capacity).collect()
        assert Counter(r.length for r in got) == Counter(lengths)
        assert len(filled([(r.sequence_id, r.offset, r.length) for r in got], capacity)) == len(best_fit(lengths, capacity))


def test_many_ranges_need_few_sequences_more(spark):
    draw = random.Random(2)
    lengths = [64] * 200 + [33] * 100 + [draw.randint(1, 40) for _ in range(1500)]
    pieces = spark.createDataFrame([(n,) for n in lengths], "length long")
    got = pack(pieces, 64, rows_per_task=150).collect()
    assert Counter(r.length for r in got) == Counter(lengths)
    assert len(filled([(r.sequence_id, r.offset, r.length) for r in got], 64)) <= 1.02 * len(best_fit(lengths, 64))


def test_waiting_pieces_take_gaps_of_the_ranges_before():
    counts = {(0, FREE): 5, (1, WAITING): 2, (1, FREE): 1, (3, WAITING): 9, (4, FREE): 7}
    assert exchanges(counts) == [(1, 0, 0, 0, 2), (3, 0, 1, 0, 1), (3, 1, 0, 2, 3)]


def test_ids_are_the_tokenizers_own(spark):
    texts = [None, "", "  two  spaces\n\nÉtés isn't 42nd á ́x\tTab nb \x1c ok", "<|endoftext|> x", "Σας ΟΔΟΣ İ word's%%% " * 3000]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "same", "a"), (7, "same", "b"), (7, "same", "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length string")
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    want = []
    for i, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            want.append((i or -1, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    got = pack_documents(frame, TOKENIZER).collect()
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    assert filled([(r.sequence_id, r.offset, r.length) for r in got], 4096)
    kept = token_pieces(frame, TOKENIZER, with_ids=True).filter("doc_id = 1").first()
    assert kept.ids == b"\1\0"


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 6)
    ids, plain = WordIds(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for text in ["a b c d e f g", "h i j a b", "k a g l c d e f", "a"] * 2:
        want = plain.encode(text, add_special_tokens=False).ids
        assert ids.encode(text) == np.array(want, "<u4").tobytes()


def test_packing_of_many_equal_lengths(spark):
    pieces = spark.range(3000).selectExpr("id doc_id", "case when id % 3 > 0 then 5 else 1 + id % 60 end length").cache()
    got = [(r.sequence_id, r.offset, r.length) for r in pack(pieces, 64).collect()]
    assert len(got) == 3000 and len(filled(got, 64)) == len(best_fit([x[2] for x in got], 64))


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
