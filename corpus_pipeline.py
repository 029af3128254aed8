"""The documents table made ready for training: filtered, deduplicated, decontaminated and packed.

Each stage takes the documents that the stage before it kept. `run` writes every stage's result to the
cluster's shared checkpoint folder and reads it back, so that a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import decontaminate
from tillroll.llm.jaccard_join import join_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import THRESHOLD, fit_quality, score_quality
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.sources.scratch import Scratch

PASSAGE_WORDS = 50  # repeated passages with more words are cut
# The fewest bytes that more words can have in any language: a letter each and the spaces between them.
PASSAGE_BYTES = 2 * PASSAGE_WORDS + 1


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the stored labels finds poor."""
    stored = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_quality(stored, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text", "n_chars")
    good = score_quality(whole, model).filter((F.col("score") >= THRESHOLD) | F.lit(model is None))
    return good.select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest doc_id.

    Rows are told apart by a number of their own, since a doc_id may be NULL or delivered twice. Texts
    without words are no near copies; of these, only rows with equal doc_id and text are one group.
    """
    rows = Scratch(spark).store("rows", docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = join_near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("_group")
    )
    wordless = F.when(F.col("_group").isNull(), F.struct("doc_id", "_text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id", F.xxhash64("text").alias("_text")).join(groups, "_row").groupBy(
        "_group", wordless.alias("_wordless")
    ).agg(first.alias("_first")).select("_first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over PASSAGE_WORDS words that occur more than once; every document stays."""
    return remove_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate(docs, items).filter("n_hit = 0").select(*docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences.

    One row per piece of a document: its place (sequence_id, offset) and its token `ids`, as little-endian
    16-bit numbers. The pieces of a sequence, joined by offset, are what a model reads.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate join", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    scratch, docs, last = Scratch(spark), spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        docs = scratch.store(name.replace(" ", "_"), stage(spark, docs, sf_dir))
        if last:
            scratch.drop(last)
        last = name.replace(" ", "_")
    return docs
