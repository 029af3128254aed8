"""Documents that repeat benchmark items, found by a prefix-filtered join of word windows.

An item's windows are its runs of ten words, or the whole item if it is shorter. A document can only
hold a window if it holds each of the window's words, so one word is enough to find the candidates:
the one that is rarest over all documents (the window's necessary prefix). Where a document has that
word, its place in the window says where the window would begin and end. The words between are then
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.scratch import Scratch

WINDOW = 10
BROADCAST_ROWS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words in their own case: digits, letters and everything outside ASCII.

    The first and last entry are empty where the text begins or ends between words.
    """
    return F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)


def fold(text: Column) -> Column:
    """A to Z in lower case, all else as it is."""
    return F.translate(text, UPPER, LOWER)


def _small(df: DataFrame) -> DataFrame:
    """`df` marked for broadcast if it has at most BROADCAST_ROWS rows; a larger one is shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Every distinct window of every item: item_id, window (joined words) and its length in words."""
    words = F.filter(words_of(fold(F.col("text"))), lambda w: w != "")
    last = F.greatest(F.size("words") - size, F.lit(0))
    starts = items.select("item_id", words.alias("words")).filter(F.size("words") > 0).select(
        "item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start")
    )
    window = F.slice("words", F.col("start") + 1, F.lit(size))
    return starts.select("item_id", F.array_join(window, " ").alias("window"), F.size(window).alias("length")).distinct()


def rarest_words(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add `word`, the window's word on fewest document words, and `place`, where it stands."""
    placed = windows.select(
        "item_id", "window", "length", F.posexplode(F.split("window", " ")).alias("place", "own")
    ).withColumn("word", F.lower("own"))
    spoken = documents.select(F.explode(words_of(F.col("text"))).alias("w")).select(F.lower("w").alias("word"))
    counts = spoken.join(_small(placed.select("word").distinct()), "word").groupBy("word").count()
    first = F.min(F.struct("count", "word", "place")).alias("first")
    # Words that no document has are the rarest: their windows find nothing and are left out.
    known = placed.join(counts, "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    return known.groupBy("item_id", "window", "length").agg(first).filter("first.count > 0").select(
        "item_id", "window", "length", "first.word", "first.place"
    )


def text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def find_windows(documents: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Distinct occurrences of windows in texts: text_key, item_id, first word and end word."""
    texts = documents.select(text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    spoken = texts.select("text_key", "words", F.posexplode("words").alias("at", "own"))
    # Only the nearby words go along with a word, so a long text does not travel with each of its words.
    before = F.least("at", F.lit(size - 1))
    around = spoken.select(
        "text_key", "at", F.lower("own").alias("word"), before.alias("before"),
        F.slice("words", F.col("at") - before + 1, before + size).alias("nearby"),
    )
    begin = F.col("before") - F.col("place")
    same = (begin >= 0) & (
        fold(F.array_join(F.slice("nearby", F.greatest(begin, F.lit(0)) + 1, F.col("length")), " ")) == F.col("window")
    )
    found = around.join(_small(windows), "word").filter(same)
    start = F.col("at") - F.col("place")
    return found.select("text_key", "item_id", start.alias("start"), (start + F.col("length")).alias("end"))


def find_benchmark_text(documents: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Texts that hold windows of `items`: text_key, spans of words (start, end) and item_ids.

    `documents` has text, `items` has item_id and text. Texts without a window are left out. Equal texts
    share one row, so copies of a text are only counted once. An item without words has no windows, and
    a NULL item_id is an item too.
    """
    scratch = Scratch(documents.sparkSession)
    windows = scratch.store("windows", rarest_words(scratch.store("all_windows", item_windows(items, size)), documents))
    return find_windows(documents, windows, size).groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("item_ids"),
    )


def covered(spans: Column) -> Column:
    """Words under the union of sorted (start, end) spans."""
    begin = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    step = lambda s, x: F.struct(
        (s["words"] + F.greatest(x["end"] - F.greatest(x["start"], s["reach"]), F.lit(0))).alias("words"),
        F.greatest(s["reach"], x["end"]).alias("reach"),
    )
    return F.aggregate(spans, begin, step, lambda s: s["words"])


def decontaminate(documents: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Count, for every document, its words and those inside benchmark windows.

    All columns of `documents` stay; n_words, n_hit and item_ids are added (and replace columns so
    named). Repeated rows and NULL or empty texts give one row each; those have no words.
    """
    own = documents.drop("n_words", "n_hit", "item_ids")
    words = words_of(F.col("text"))
    edges = (F.element_at("_words", 1) == "").cast("int") + (
        (F.size("_words") > 1) & (F.element_at("_words", -1) == "")
    ).cast("int")
    counted = own.withColumn("_words", words).withColumn("n_words", (F.size("_words") - edges).cast("long"))
    hits = find_benchmark_text(documents, items, size).select(
        F.col("text_key").alias("_found"), covered(F.col("spans")).cast("long").alias("_hit"), "item_ids"
    )
    return counted.withColumn("_key", text_key(F.col("text"))).drop("_words").join(
        hits, F.col("_key") == F.col("_found"), "left"
    ).select(
        *own.columns, "n_words", F.coalesce("_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def documents_decontaminated(spark: SparkSession, root: str) -> DataFrame:
    """Look for the stored benchmark's items in every stored document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = decontaminate(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
