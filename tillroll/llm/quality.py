"""A quality score for whole texts from a factorisation machine.

The features are the text's words, hashed; statistics of its structure; and its recorded length. The
machine weighs every feature and, through low-rank factors, every pair of features. A pair's weight is
the product of its features' factors, so all pairs are summed in linear time: half of the square of
the sum minus the sum of the squares, for each factor.

Training and scoring are Spark ML and run in the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.scratch import Scratch

WORD_FEATURES = 1 << 14
FACTORS = 8
TRAINING_ROWS = 12_000
BATCH_SHARE = 0.25  # of the training rows, for each of the steps
STEPS = 80
THRESHOLD = 0.7
SYMBOLS = r"[!-+\-/:-@\[-`{-~]+"
CAPITALS = r"[A-ZÀ-ÖØ-Þ]+"
STATISTICS = ("symbols", "capitals", "repetition", "word_length", "log_words", "log_chars")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, to measure the classifier on."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def with_features(documents: DataFrame) -> DataFrame:
    """Add the words and the structure statistics.

    The word vector has length 1. The statistics are scaled to a few units, so that the structure of a
    text outweighs rare words that training happens to have seen in one class only.
    """
    text = F.coalesce("text", F.lit(""))
    chars = F.greatest(F.length("_text"), F.lit(1))
    words = F.greatest(F.size("_words"), F.lit(1))
    share = lambda pattern: 1 - F.length(F.regexp_replace("_text", pattern, "")) / chars
    return documents.withColumn("_text", text).withColumn("_words", F.split("_text", r"\s+")).withColumns({
        "symbols": F.least(50 * share(SYMBOLS), F.lit(5.0)),
        "capitals": 5 * share(CAPITALS),
        "repetition": 8 * F.greatest(0.5 - F.size(F.array_distinct("_words")) / words, F.lit(0.0)),
        "word_length": F.least(chars / words / 20, F.lit(1.0)),
        "log_words": F.log1p(words) / 12,
        "log_chars": F.log1p(F.coalesce(F.greatest("n_chars", F.lit(0)), F.length("_text"))) / 14,
    })


def _vectors(frame: DataFrame) -> DataFrame:
    steps = [
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="_counts", outputCol="_weights"),
        VectorAssembler(inputCols=["_weights", *STATISTICS], outputCol="_features"),
    ]
    return PipelineModel(steps).transform(frame).drop("_text", "_words", "_counts", "_weights", *STATISTICS)


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS):
    """Train on labelled documents outside the held-out share; None unless both labels occur there.

    `labels` has doc_id and quality (0 or 1; other rows are left out). At most about `max_rows`
    labels are used, chosen by a hash of doc_id, so that training takes the same time at any size.
    """
    usable = labels.select("doc_id", F.col("quality").cast("double").alias("_label")).filter(
        F.col("doc_id").isNotNull() & F.col("_label").isin(0.0, 1.0) & ~held_out(F.col("doc_id"))
    )
    counts = {r["_label"]: r["count"] for r in usable.groupBy("_label").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, max_rows / sum(counts.values()))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # About max_rows small rows, whatever the size of the tables.
    rows = documents.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
    # Stored, so that no step reads texts again. A step is short: few tasks cost less than many.
    scratch = Scratch(documents.sparkSession)
    training = scratch.store("training", _vectors(with_features(rows)).select("_features", "_label").repartition(4))
    machine = FMClassifier(
        featuresCol="_features", labelCol="_label", probabilityCol="_probability", predictionCol="_prediction",
        rawPredictionCol="_raw", factorSize=FACTORS, stepSize=0.1, maxIter=STEPS, miniBatchFraction=BATCH_SHARE,
        regParam=1e-4, seed=7,
    )
    model = machine.fit(training)
    scratch.drop("training")
    return model


def score_quality(documents: DataFrame, model) -> DataFrame:
    """Add `score`, from 0 to 1: how likely the text is good.

    Takes text (NULL counts as empty) and n_chars (NULL: counted); all columns stay, but for an earlier
    `score`, which is replaced. Without a model every text scores 0.5. Columns starting with an
    underscore are reserved.
    """
    documents = documents.drop("score")
    if model is None:
        return documents.withColumn("score", F.lit(0.5))
    kept = documents.select(F.struct(*documents.columns).alias("_row"), "text", "n_chars")
    scored = model.transform(_vectors(with_features(kept)))
    score = vector_to_array("_probability")[1]
    return scored.select("_row", score.alias("_score")).select("_row.*", F.col("_score").alias("score"))


def documents_scored(spark: SparkSession, root: str) -> DataFrame:
    """Score every stored document with a classifier trained on the stored labels."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_quality(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(documents.select("doc_id", "text", "n_chars"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
