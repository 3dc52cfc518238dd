"""Quality classifier: gradient-boosted trees over statistics of the whole text."""

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.llm import boosting
from fleetlens.llm.statistics import text_statistics
from fleetlens.llm.words import slices

#: Most labelled documents that the trees are fitted on, picked by hash.
TRAINING_DOCUMENTS = 20_000
#: Documents with at least this score are predicted to be good.
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def features(texts: pa.Array) -> np.ndarray:
    """Sizes and shares of words, characters and lines; all 0 for NULL and empty texts."""
    s = text_statistics(texts)
    chars, words, lines = (np.maximum(s[k], 1) for k in ("n_chars", "n_words", "n_lines"))
    by_char = [s[k] / chars for k in ("n_space", "n_symbols", "n_upper", "n_digits", "n_marks", "n_stops", "n_feeds")]
    by_word = [s[k] / words for k in ("word_chars", "n_repeat_words", "n_distinct", "n_stutter", "n_symbols", "n_marks")]
    return np.stack([np.log1p(s["n_words"]), s["n_dup_lines"] / lines, s["n_words"] / lines, *by_char, *by_word], axis=1)


def train(documents: DataFrame, labels: DataFrame) -> boosting.Trees:
    """Fit trees to `labels` (doc_id, label: 0 or 1) on at most `TRAINING_DOCUMENTS` of them."""
    chosen = (
        labels.select(F.col("doc_id").alias("labelled"), F.col("label").cast("int")).dropna()
        .orderBy(F.xxhash64("labelled"), "labelled").limit(TRAINING_DOCUMENTS)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = pa.array(features(part.column("text")).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), rows], ["doc_id", "label", "features"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .select("doc_id", "text", "label")
        .mapInArrow(measure, f"doc_id {kind}, label int, features array<double>").collect()
    )
    rows.sort()  # the same trees whatever the order of tasks
    return boosting.fit(np.array([r["features"] for r in rows], float), np.array([r["label"] for r in rows], float))


def score(documents: DataFrame, trees: boosting.Trees) -> DataFrame:
    """doc_id and score (double, 0 to 1) of every row of `documents`."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(trees))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = boosting.Trees(*shared.value)
        for batch in batches:
            for part in slices(batch):
                found = trees.score(features(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of the `documents` table by what `labels` marks as good.

    Returns doc_id, held_out, score and predicted (1 from a score of `THRESHOLD` on).
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(F.col("doc_id")))
    scores = score(documents, train(documents, labels.select("doc_id", F.col("quality").alias("label"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
