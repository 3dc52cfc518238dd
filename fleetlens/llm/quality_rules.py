"""Quality rules: text that reads like a trusted corpus stays, text that does not goes.

Every text is seen as a bag of byte n-grams, hashed into a fixed number of buckets. Two
multinomials over the buckets are counted: one over documents known to be good (the trusted
target), one over the whole corpus. Languages weigh the same in both, so a language that is rare
among trusted documents does not count against its texts. A document's score is the log-likelihood ratio of the two,
per n-gram; a fixed threshold decides. Two plain rules reject documents that are too short or
mostly repeat themselves.
"""

from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetlens.llm.statistics import text_statistics
from fleetlens.llm.words import slices, string_parts

#: Length in bytes of an n-gram, and the number of hash buckets as a power of two.
NGRAM, BUCKET_BITS = 4, 14
#: N-grams of a language's whole corpus that are mixed into its trusted ones, so that a language with
#: few or no trusted documents is judged mildly or not at all.
PRIOR = 30_000
#: Trusted documents whose ids are sent to the tasks at once. More ids take several passes.
PASS_IDS = 4_000_000
#: Languages whose counts a task holds at once, about.
LANGUAGES = 100
#: Documents whose score per n-gram is below this are rejected.
THRESHOLD = -0.05
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _ngrams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of the n-gram at each byte, and whether that n-gram lies within one text."""
    padded = np.concatenate([data, np.zeros(NGRAM - 1, np.uint8)]).astype(np.uint32)
    key = np.zeros(len(data), np.uint32)
    for k in range(NGRAM):
        key = (key << np.uint32(8)) | padded[k : k + len(data)]
    inside = np.ones(len(data), bool)
    for k in range(1, NGRAM):
        late = offsets[1:] - k
        inside[late[late >= offsets[:-1]]] = False
    return (key * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), inside


def _mean_ratio(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    offsets, data = string_parts(texts)
    buckets, inside = _ngrams(offsets, data)
    sizes = np.diff(offsets)
    out = np.zeros(len(sizes))
    if len(data):
        out[sizes > 0] = np.add.reduceat(ratios[buckets] * inside, offsets[:-1][sizes > 0])
    return out / np.maximum(sizes - NGRAM + 1, 1)


def _passes(trusted_ids: DataFrame) -> Iterator[np.ndarray]:
    """Hashes of the ids in sorted runs of bounded size; the driver holds one run at a time."""
    run = []
    for row in trusted_ids.where("doc_id is not null").select(F.xxhash64("doc_id")).distinct().toLocalIterator():
        run.append(row[0])
        if len(run) >= PASS_IDS:
            yield np.sort(np.array(run, np.int64))
            run = []
    yield np.sort(np.array(run, np.int64))


def log_ratios(documents: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Log of target over corpus probability for each hash bucket, with one added to every count.

    The corpus side counts all documents, the target those that `trusted_ids` (doc_id) names. If
    `documents` has a column `lang`, each language gets the same share of the target as of the
    corpus. Without trusted documents, all ratios are 0.

    The ids go to the texts, in as many passes as it takes, so no text is shuffled.
    """
    spark = documents.sparkSession
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    key = F.col("doc_id").cast(trusted_ids.schema["doc_id"].dataType)  # only values of one type have equal hashes
    keyed = documents.select("text", lang.alias("lang"), F.when(key.isNotNull(), F.xxhash64(key)).alias("key"))

    def rows(totals: dict[str | None, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for name, (others, target) in totals.items():
            seen = np.flatnonzero(others + target)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                 pa.array((others + target)[seen]), pa.array(target[seen])],
                ["lang", "bucket", "corpus", "target"],
            )

    def counted(ids: np.ndarray) -> DataFrame:
        shared = spark.sparkContext.broadcast(ids)
        return keyed.mapInArrow(lambda batches: count(batches, shared.value), "lang string, bucket int, corpus long, target long")

    def count(batches: Iterator[pa.RecordBatch], ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            keys = pc.fill_null(batch.column("key"), 0).to_numpy()
            trusted = pa.array(np.isin(keys, ids) & batch.column("key").is_valid().to_numpy(zero_copy_only=False))
            for part in slices(batch.append_column("trusted", trusted)):
                offsets, data = string_parts(part.column("text"))
                buckets, inside = _ngrams(offsets, data)
                langs = part.column("lang").dictionary_encode(null_encoding="encode")
                group = 2 * langs.indices.to_numpy().astype(np.int64) + part.column("trusted").to_numpy(zero_copy_only=False)
                keys = (np.repeat(group, np.diff(offsets)) << BUCKET_BITS) + buckets
                found = np.bincount(keys[inside], minlength=len(langs.dictionary) << BUCKET_BITS + 1)
                for name, both in zip(langs.dictionary.to_pylist(), found.reshape(-1, 2, 1 << BUCKET_BITS)):
                    totals[name] = totals.get(name, 0) + both
                if len(totals) > LANGUAGES:
                    yield from rows(totals)
                    totals = {}
        yield from rows(totals)

    of_lang = Window.partitionBy("lang")
    # Rounded, so that the sums over languages do not depend on their order.
    weighted = F.round((F.col("target") + PRIOR * F.col("corpus") / F.col("all_corpus"))
                       * F.col("all_corpus") / (F.col("all_target") + PRIOR)).cast("long")
    counts = (
        reduce(DataFrame.union, [counted(ids) if not k else counted(ids).where("target > 0").withColumn("corpus", F.lit(0).cast("long"))
                                 for k, ids in enumerate(_passes(trusted_ids))])
        .groupBy("lang", "bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
        .withColumns({"all_corpus": F.sum("corpus").over(of_lang), "all_target": F.sum("target").over(of_lang)})
        .groupBy("bucket").agg(F.sum("corpus"), F.sum(weighted)).collect()
    )
    both = np.ones((2, 1 << BUCKET_BITS))
    for bucket, corpus, target in counts:
        both[:, bucket] += corpus, target
    return np.log(both[1] / both[1].sum()) - np.log(both[0] / both[0].sum())


def _judge(texts: pa.Array, ratios: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    stats = text_statistics(texts)
    out = {k: stats[k].astype(np.int64) for k in _COUNTS}
    score = _mean_ratio(texts, ratios)
    words = stats["n_words"]
    failed = (words < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * words)
    return out | {"base_failed": failed, "kept": ~failed & (score >= threshold), "score": score}


def assess(documents: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Each document's counts, score and verdict, one row per input row.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    base_failed, kept (boolean) and score (double, 0 for texts shorter than an n-gram). NULL
    and empty texts have no words, so they fail the base rules.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = _judge(part.column("text"), shared.value, threshold)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | found)

    kind = documents.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{k} long" for k in _COUNTS)
    return documents.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, {longs}, base_failed boolean, kept boolean, score double"
    )


def passing(documents: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `documents` that pass the rules, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(_judge(part.column("text"), shared.value, threshold)["kept"]))

    return documents.mapInArrow(rows, documents.schema)


def labelled_good(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of the documents that the `labels` table marks as good."""
    return spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").select("doc_id")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document of the `documents` table, trusting those labelled good."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return assess(documents, log_ratios(documents, labelled_good(spark, tables)))


def keep_good(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """The rows of `documents` that pass the rules, with all their columns."""
    return passing(documents, log_ratios(documents, labelled_good(spark, tables)))
