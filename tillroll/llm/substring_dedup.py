"""Passages that occur more than once, found and removed to the byte with suffix arrays.

A passage is a string of 400 bytes that starts at two places or more, in one text or in two. A suffix
array sorts equal beginnings next to each other, so a passage shows as neighbours with equal prefixes.
Sorting all suffixes of a corpus at once would move it several times over. Instead, strings that may be
equal are first brought together:

1. Each 400-byte string has an anchor in it, the place whose next bytes have the smallest hash. It also
   holds at least half a string's length on one side of the anchor. Equal strings have the same bytes
   there. Neighbouring strings mostly share their anchor and side, so these stand for a stretch of text.
2. Anchors are counted, and only stretches whose anchor occurs twice are kept. Those are counted by
   content: one that occurs twice is repeated as a whole.
3. The others are sorted together by anchor, in batches of bounded size, each with the difference-cover
   algorithm, and neighbours with equal 400-byte prefixes are marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.counters import is_marked, marked
from tillroll.llm.hashing import BLOCK_BYTES, BYTE_VALUES, mix, powers, text_blocks
from tillroll.llm.suffixes import suffix_array
from tillroll.sources.scratch import Scratch

LENGTH = 400
PART_STRETCHES = 800
BATCH_BYTES = 1_200_000
GROUP_STRETCHES = 8_000
PLACE_BITS = np.uint64(22)
SPANS = "array<struct<start:long,end:long>>"


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any stretch follows (see `stretch_hashes`)."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return sums, down


def stretch_hashes(sums: np.ndarray, down: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * down[starts])


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring keys, by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of the texts in `data`: text, start, end, anchor and content.

    Every string of `length` bytes within a text lies in exactly one stretch and begins at most
    `length` bytes after its start.
    """
    gram = max(2, length // 16)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in ("int64", "int64", "int64", "uint64", "uint64"))
    sums, down = running_sums(data)
    at = np.arange(len(data) - gram + 1)
    grams = stretch_hashes(sums, down, at, at + gram)
    # Below the hash stands the place, so that the first of equal grams is taken.
    keys = (grams >> PLACE_BITS << PLACE_BITS) | at.astype("uint64")
    anchor = (_smallest(keys, length - gram + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype("int64")
    starts = np.arange(len(anchor))
    text = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + length <= offsets[text + 1]
    starts, text, anchor = starts[inside], text[inside], anchor[inside]
    if not len(starts):
        return stretches(data[:0], offsets, length)
    half = (length - gram) // 2
    left = anchor - starts >= half  # the string holds the half before the anchor, else the half after it
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (left[1:] != left[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last] + length
    within = (anchor[first] - begin).astype("uint64")
    content = mix(stretch_hashes(sums, down, begin, end) + within * np.uint64(length + 1) + (end - begin).astype("uint64"))
    left, anchor = left[first], anchor[first]
    side = stretch_hashes(
        sums, down, np.where(left, anchor - half, anchor), np.where(left, anchor + gram, anchor + length - half)
    )
    return text[first], begin, end, side + left, content


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts; a very long text comes in pieces that overlap by `length` - 1 bytes.

    Gives the first row, the offset of the piece in its text, the bytes and the offsets of the texts.
    """
    for row, data, offsets in text_blocks(texts):
        if len(data) <= 2 * BLOCK_BYTES:
            yield row, 0, data, offsets
            continue
        for at in range(0, len(data) - length + 1, BLOCK_BYTES):
            piece = data[at : at + BLOCK_BYTES + length - 1]
            yield row, at, piece, np.array([0, len(piece)])


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in _pieces(batch.column("text"), length):
                yield pa.RecordBatch.from_arrays([pa.array(stretches(data, offsets, length)[3].view("int64"))], ["anchor"])

    return find


def _find_stretches(length: int, wanted):
    """The places of the stretches whose anchor may be wanted."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("text_id").to_numpy()
            for row, at, data, offsets in _pieces(batch.column("text"), length):
                found = stretches(data, offsets, length)
                text, start, end, anchor, content = (x[is_marked(wanted.value, found[3])] for x in found)
                begin = start - offsets[text] + at
                columns = [ids[row + text], begin, begin + end - start, anchor.view("int64"), content.view("int64")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_id", "start", "end", "anchor", "content"])

    return find


def _read_stretches(length: int, wanted):
    """The bytes of the stretches whose anchor may be wanted, once per task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, data, offsets in _pieces(batch.column("text"), length):
                _, start, end, anchor, content = stretches(data, offsets, length)
                keep = np.flatnonzero(is_marked(wanted.value, anchor))
                keep = [k for k in keep[np.unique(content[keep], return_index=True)[1]] if int(content[k]) not in seen]
                seen.update(content[keep].tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[keep].view("int64")), pa.array(content[keep].view("int64")),
                     pa.array([data[start[k] : end[k]].tobytes() for k in keep], pa.binary())],
                    ["anchor", "content", "bytes"],
                )

    return read


def repeated_starts(strings: list[bytes], length: int) -> np.ndarray:
    """Where in the joined strings a `length`-byte string starts that also starts elsewhere in them."""
    sizes = np.array([len(s) for s in strings])
    data = np.frombuffer(b"".join(strings), "uint8")
    # Each string ends with a symbol of its own, so no suffix runs on into the next string unnoticed.
    ends = np.cumsum(sizes)
    symbols = np.insert(data.astype("int64") + 1, ends, 257 + np.arange(len(sizes)))
    order = suffix_array(symbols)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)[order]
    place = order - owner  # without the end symbols before it
    whole = place + length <= ends[owner]
    place = place[whole]
    sums, down = running_sums(data)
    prefix = stretch_hashes(sums, down, place, place + length)
    equal = prefix[1:] == prefix[:-1]
    return np.sort(place[np.append(equal, False) | np.append(False, equal)])


def union(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The spans covered by strings of `length` bytes at sorted starts."""
    if not len(starts):
        return starts, starts
    gap = np.flatnonzero(starts[1:] > starts[:-1] + length)
    return starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + length


def _sort_batches(length: int):
    def sort(group: pd.DataFrame) -> pd.DataFrame:
        found = []

        def settle(cells: list[pd.DataFrame]) -> None:
            # Cells of one large group share stretches; each may only stand once.
            rows = pd.concat(cells).drop_duplicates(["anchor", "content"])
            strings = rows["bytes"].tolist()
            begins = np.cumsum([0, *map(len, strings)])
            starts = repeated_starts(strings, length)
            owner = np.searchsorted(begins, starts, side="right") - 1
            for k in np.unique(owner):
                a, b = union(starts[owner == k] - begins[k], length)
                found.append((rows["anchor"].iat[k], rows["content"].iat[k], [{"start": int(x), "end": int(y)} for x, y in zip(a, b)]))

        waiting, held = [], 0
        for _, cell in group.groupby(["anchor", "part", "other"], sort=False):
            if len(cell) < 2:
                continue
            size = int(cell["bytes"].map(len).sum())
            if waiting and held + size > BATCH_BYTES:
                settle(waiting)
                waiting, held = [], 0
            waiting.append(cell)
            held += size
        if waiting:
            settle(waiting)
        return pd.DataFrame(found, columns=["anchor", "content", "spans"])

    return sort


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """The repeated passages of each text: text_id and sorted, disjoint spans of bytes.

    `texts` has a row per text with text_id and text; equal texts have equal ids, and each row counts
    as an occurrence. Texts without a repeated passage are left out.
    """
    spark, scratch = texts.sparkSession, Scratch(texts.sparkSession)
    anchors = texts.select("text").mapInArrow(_find_anchors(length), "anchor long")
    twice = scratch.store("twice", anchors.groupBy("anchor").count().filter("count > 1").select("anchor"))
    found = scratch.store("stretches", texts.mapInArrow(
        _find_stretches(length, spark.sparkContext.broadcast(marked(twice))),
        "text_id long, start long, end long, anchor long, content long",
    ))
    contents = scratch.store("contents", found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies")))
    mixed = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).filter("contents > 1")
    mixed = scratch.store("mixed", mixed)
    wanted = spark.sparkContext.broadcast(marked(mixed.select("anchor")))
    read = texts.select("text").mapInArrow(_read_stretches(length, wanted), "anchor long, content long, bytes binary")
    split = F.ceil(F.col("contents") / PART_STRETCHES)
    own = F.pmod(F.xxhash64("content"), split)
    cells = read.groupBy("anchor", "content").agg(F.any_value("bytes").alias("bytes")).join(mixed, "anchor").withColumn(
        "own", own
    ).withColumn("with", F.explode(F.sequence(F.lit(0), split - 1))).select(
        "anchor", "content", "bytes", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other")
    )
    # A crowded anchor's stretches go to as many cells as it has parts.
    groups = 1 + (mixed.agg(F.sum(F.col("contents") * split)).first()[0] or 0) // GROUP_STRETCHES
    partly = cells.withColumn("group", F.pmod(F.xxhash64("anchor", "part", "other"), F.lit(groups))).groupBy(
        "group"
    ).applyInPandas(_sort_batches(length), f"anchor long, content long, spans {SPANS}")

    wholly = contents.filter("copies > 1").select("anchor", "content", F.lit(None).cast(SPANS).alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.col("end") - F.col("start")).alias("end")))
    spans = found.join(wholly.unionByName(partly), ["anchor", "content"]).select(
        "text_id", "start", F.explode(F.coalesce("spans", whole)).alias("span")
    )
    placed = spans.select("text_id", (F.col("start") + F.col("span.start")).alias("start"), (F.col("start") + F.col("span.end")).alias("end"))
    in_order = Window.partitionBy("text_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = placed.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    joined = apart.withColumn("span", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "text_id", "span"
    ).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    result = scratch.store("spans", joined.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    scratch.drop("twice", "stretches", "contents", "mixed")
    return result


def with_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add `repeats`, the byte spans of each text that are covered by repeated passages.

    A passage is `length` bytes of UTF-8 that also start anywhere else in the column. All its
    occurrences count, the first included, so a text that occurs twice is covered wholly unless it is
    shorter. NULL texts and texts without repeats have no spans. Texts are told apart by 64-bit hashes.
    """
    text_id = F.xxhash64("text")
    spans = repeated_spans(documents.filter(F.octet_length("text") >= length).select(text_id.alias("text_id"), "text"), length)
    own = documents.drop("repeats").withColumn("_text_id", F.when(F.octet_length("text") >= length, text_id))
    return own.join(spans.toDF("_found", "repeats"), F.col("_text_id") == F.col("_found"), "left").drop("_text_id", "_found")


def cut(text: bytes, spans) -> bytes:
    """`text` without the given sorted, disjoint spans."""
    ends = [0, *(s["end"] for s in spans)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(text)]))


def to_cut() -> Column:
    """The text where it has repeats, else NULL, so that only such texts go to Python."""
    return F.when(F.col("repeats").isNotNull(), F.col("text"))


def wordy(text: bytes, spans, words: int) -> list:
    """The spans of over `words` words, a word cut at the edge included, or of LENGTH bytes or more."""
    count = lambda s: len(text[s["start"] : s["end"]].decode("utf-8", "ignore").split())
    return [s for s in spans if s["end"] - s["start"] >= LENGTH or count(s) > words]


def remove_repeats(documents: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """`documents` with the repeated passages cut out of `text`; n_chars, if there, is counted anew.

    A character of which a passage covers only some bytes is removed whole. With `words`, a stretch
    covered by passages stays if it has no more words than that and is shorter than LENGTH.
    """

    def rest(text: bytes, spans) -> str:
        return cut(text, spans if words is None else wordy(text, spans, words)).decode("utf-8", "ignore")

    @F.pandas_udf("string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series((None if t is None else rest(t.encode(), s) for t, s in zip(texts, spans)), dtype="object")

    found = with_repeats(documents, length)
    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(kept(to_cut(), "repeats"))
    cleaned = found.withColumn("text", text)
    if "n_chars" in documents.columns:
        counted = F.when(F.col("repeats").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        cleaned = cleaned.withColumn("n_chars", counted.cast(documents.schema["n_chars"].dataType))
    return cleaned.select(*documents.columns)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Report what removing 400-byte repeats takes from every stored document, and what it leaves."""

    @F.pandas_udf("string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.Series:
        rest = (None if t is None else hashlib.sha256(cut(t.encode(), s)).hexdigest() for t, s in zip(texts, spans))
        return pd.Series(rest, dtype="object")

    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = with_repeats(documents).withColumn("text", F.coalesce("text", F.lit("")))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("repeats"), F.lit(0)).cast("long").alias("n_spans"),
        F.when(F.col("repeats").isNull(), F.sha2("text", 256)).otherwise(digest(to_cut(), "repeats")).alias("kept_sha256"),
    )
