"""Documents packed into training sequences, best fit first and in bulk-synchronous rounds.

A round sorts the pieces still without a place and the gaps of all sequences by size into ranges of a
bounded number of rows. One task sweeps each range from the longest piece down: a piece goes to its
successor, the smallest gap that holds it. Pieces left without one take gaps left in ranges of larger
sizes, the k-th piece the k-th gap, so that no two want the same. Then the gaps are updated and the next
round starts, until every piece has its place. New sequences are opened when nothing fits any more.

Input of one range is packed just as best-fit decreasing does it; many ranges need a few sequences more.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.scratch import Scratch

SEQUENCE_TOKENS = 4096
END_ID = 1
REMEMBERED_WORDS = 600_000
PUNCTUATION = string.punctuation.replace("'", "")  # an apostrophe can begin a token like 's
ROWS_PER_TASK = 500_000
PLACED, WAITING, FREE, SMALL = range(4)  # what a sweep leaves: pieces with and without a place, and gaps
SWEPT = "cell long, state int, rank long, id long, size long, sequence long, gap long"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of texts, as little-endian 32-bit numbers.

    For tokenizers that ignore case and never join what white space separates: each word is encoded once
    and its ids are remembered. Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > REMEMBERED_WORDS:  # the words met first are mostly the common ones
                self.known = dict(list(self.known.items())[: REMEMBERED_WORDS // 2])
            self._learn(list(set(words).difference(self.known)))
            return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        """Encode new words; letters and the punctuation after them are tokens apart, so each once."""
        parts = {word: self._parts(word) for word in words}
        new = list({part for both in parts.values() for part in both}.difference(self.known))
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[part] = array("I", found.ids).tobytes()
        for word, (letters, rest) in parts.items():
            self.known[word] = self.known[letters] + self.known[rest]

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        letters = word.rstrip(PUNCTUATION)
        if not letters.isalpha():
            return word, ""
        return letters.lower() if letters.isascii() else letters, word[len(letters) :]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One per Python worker, so that its words stay known from task to task."""
    return WordIds(path)


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Tokenize doc_id and text, end every document with `end_id` and cut those over `capacity`.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids as
    little-endian numbers, of 16 bits where the vocabulary allows and else of 32. A NULL text counts as
    empty. `tokenizer` is a file that every machine has.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_ids(tokenizer).encode
        small = word_ids(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 > end_id
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    kept = np.frombuffer(part, "<u4").astype("<u2").tobytes() if small else part
                    rows.append((*row, kept) if with_ids else row)
            out = pd.DataFrame(rows, columns=[*(c.split()[0] for c in PIECES.split(", ")), *["ids"] * with_ids])
            yield out.astype({"doc_id": "Int64"})

    schema = PIECES + ", ids binary" * with_ids
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def sweep(cell: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
    """Best fit within one range of sizes: longest piece first, each into the smallest gap that holds it.

    Returns the placed pieces, the pieces left waiting, and the gaps left. Gaps not below the range are
    free for every piece of the ranges after it; they and the waiting pieces are ranked.
    """
    free: dict[int, list[int]] = {}  # gap -> sequences that have it
    gaps: list[int] = []  # the gaps there are, in order
    placed, waiting = [], []

    def leave(gap: int, sequence: int) -> None:
        if gap not in free:
            free[gap] = []
            insort(gaps, gap)
        free[gap].append(sequence)

    rows = rows.sort_values(["size", "is_piece", "id"], ascending=[False, True, True])
    for number, is_piece, size in zip(rows["id"].tolist(), rows["is_piece"].tolist(), rows["size"].tolist()):
        at = bisect_left(gaps, size)
        if not is_piece:
            leave(size, number)
        elif at == len(gaps):
            waiting.append((WAITING, len(waiting), number, size, -1, 0))
        else:
            gap = gaps[at]
            sequence = free[gap].pop()
            if not free[gap]:
                del free[gap], gaps[at]
            placed.append((PLACED, 0, number, size, sequence, gap))
            if gap > size:
                leave(gap - size, sequence)
    left = [(gap, sequence) for gap in gaps for sequence in free[gap]]
    small = bisect_left(left, (rows["size"].iloc[-1], -1))
    left_rows = [(FREE if i >= small else SMALL, max(i - small, 0), -1, 0, q, gap) for i, (gap, q) in enumerate(left)]
    out = pd.DataFrame(placed + waiting + left_rows, columns=["state", "rank", "id", "size", "sequence", "gap"])
    return out.assign(cell=cell[0])


def exchanges(counts: dict[tuple[int, int], int]) -> list[tuple[int, int, int, int, int]]:
    """Which free gaps the waiting pieces of each range get, from the nearest range before it that has any.

    `counts` has the number of rows by (range, state). A row (to, first, of, start, many) gives the waiting
    pieces of range `to` from rank `first` on the free gaps of range `of` from rank `start` on.
    """
    stack, found = [], []
    for cell in sorted({cell for cell, _ in counts}):
        wanted, first = counts.get((cell, WAITING), 0), 0
        while first < wanted and stack:
            of, start, have = stack.pop()
            many = min(wanted - first, have)
            found.append((cell, first, of, start, many))
            first += many
            if have > many:
                stack.append((of, start + many, have - many))
        if (cell, FREE) in counts:
            stack.append((cell, 0, counts[cell, FREE]))
    return found


def place(pieces: DataFrame, capacity: int, scratch: Scratch, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Sequence and offset of every piece of a stored table (_row, length): _row, sequence_id, offset."""
    spark, opened, before, results = pieces.sparkSession, 0, 0, []
    state = pieces.select(F.col("_row").alias("id"), F.lit(True).alias("is_piece"), F.col("length").cast("long").alias("size"))
    for turn in count():
        # At most two rows for each size up to `capacity`.
        sizes = {(r["size"], r["is_piece"]): r["count"] for r in state.groupBy("size", "is_piece").count().collect()}
        lengths = {size: n for (size, is_piece), n in sizes.items() if is_piece}
        if not lengths:
            break
        left, widest = sum(lengths.values()), max((size for size, is_piece in sizes if not is_piece), default=0)
        if widest < min(lengths) or left > 0.9 * before > 0:
            # As many new sequences as the rest needs at the least.
            tokens, halves = sum(size * n for size, n in lengths.items()), sum(n for size, n in lengths.items() if 2 * size > capacity)
            more = max(-(-tokens // capacity), halves)
            new = spark.range(opened, opened + more).select("id", F.lit(False), F.lit(capacity).cast("long"))
            state, opened = state.union(new), opened + more
            sizes[capacity, False] = sizes.get((capacity, False), 0) + more
        before = left

        ordered = sorted(sizes, key=lambda key: (-key[0], key[1]))
        starts = accumulate((sizes[key] for key in ordered), initial=0)
        ranges = spark.createDataFrame(
            [(*key, start, sizes[key]) for key, start in zip(ordered, starts)], "size long, is_piece boolean, start long, many long"
        )
        position = F.col("start") + F.pmod(F.xxhash64("id"), F.col("many"))
        ranged = state.join(F.broadcast(ranges), ["size", "is_piece"]).select(
            "id", "is_piece", "size", F.floor(position / rows_per_task).alias("cell")
        )
        swept = scratch.store(f"swept{turn}", ranged.groupBy("cell").applyInPandas(sweep, SWEPT))
        results.append(swept.filter(F.col("state") == PLACED).select("id", "sequence", "gap"))
        ends = swept.filter(F.col("state").isin(WAITING, FREE)).groupBy("cell", "state").count().collect()  # two a range
        trades = spark.createDataFrame(
            exchanges({(r["cell"], r["state"]): r["count"] for r in ends}), "to long, first long, of long, start long, many long"
        )
        mine = (F.col("cell") == F.col("to")) & F.col("rank").between(F.col("first"), F.col("first") + F.col("many") - 1)
        gap_rank = F.coalesce(F.col("start") + F.col("rank") - F.col("first"), "id")  # pieces without a gap spread by id
        waiting = swept.filter(F.col("state") == WAITING).join(F.broadcast(trades), mine, "left").select(
            "id", "size", F.col("of").alias("cell"), gap_rank.alias("rank")
        )
        free = swept.filter(F.col("state") == FREE).select("cell", "rank", "sequence", "gap")
        met = scratch.store(f"met{turn}", waiting.join(free, ["cell", "rank"], "full").select("id", "size", "sequence", "gap"))
        results.append(met.filter("id IS NOT NULL AND sequence IS NOT NULL").select("id", "sequence", "gap"))

        remainder = F.col("gap") - F.coalesce("size", F.lit(0))
        gaps = met.filter("sequence IS NOT NULL").select(F.col("sequence").alias("id"), F.lit(False).alias("is_piece"), remainder.alias("size"))
        small = swept.filter(F.col("state") == SMALL).select("sequence", F.lit(False), "gap")
        state = met.filter("sequence IS NULL").select("id", F.lit(True).alias("is_piece"), "size").union(gaps.filter("size > 0")).union(small)
    if not results:
        return pieces.select("_row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return reduce(DataFrame.union, results).select(
        F.col("id").alias("_row"), F.col("sequence").alias("sequence_id"), (capacity - F.col("gap")).alias("offset")
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Add sequence_id and offset to pieces with lengths from 1 to `capacity`.

    Every piece gets a place, repeated rows too, and each sequence is filled from 0 without gaps.
    """
    scratch = Scratch(pieces.sparkSession)
    stored = scratch.store("pieces", pieces.withColumn("_row", F.monotonically_increasing_id()))
    return stored.join(place(stored, capacity, scratch, rows_per_task), "_row").drop("_row")


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its sequence and offset, and its ids if asked for."""
    return pack(token_pieces(documents, tokenizer, capacity, with_ids=with_ids), capacity)


def documents_packed(spark: SparkSession, root: str) -> DataFrame:
    """Pack the stored `documents` table with the tokenizer in the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
