"""A hidden Markov language model over words, trained by Baum-Welch on the whole corpus.

A latent state emits a word class, and the class emits the word. Classes are hash buckets of a
word's last bytes, so that every word has one; one more class holds the end of the text. The
model's probability of a text is

    product over tokens of P(class | states so far) * (c + 1) / (C + V + 1)

with c the word's count, C its class's count and V the class's number of distinct words, all from
the training documents. The first factor is the scaled forward recursion's, over the whole text.

Counting, Baum-Welch and scoring run in tasks. What they return per task is bounded by the
numbers of states and classes. Word counts stay a table: frequent words (at most `FREQUENT`) are
sent to all tasks, and the others are joined.
"""

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.llm.words import LOWER, mix, slices, split_words, string_hashes, string_parts
from fleetlens.plans.storage import run_dir

STATES, CLASSES = 8, 1024
END = CLASSES - 1
END_WORD = 0
#: Words with at least this share of all tokens are sent to the tasks: there are at most FREQUENT.
FREQUENT = 1 << 16
#: Baum-Welch passes over all training documents, and over the starting sample before them.
PASSES, START_PASSES, START_DOCUMENTS = 3, 20, 1000
START_PARTS = 4
#: In training, longer texts are worked on in pieces of this many tokens, side by side. The pieces
#: exchange messages, so the counts are those of the whole text.
PIECE = 1024


class Model(NamedTuple):
    start: np.ndarray  # [states]
    move: np.ndarray  # [states, states]
    emit: np.ndarray  # [classes, states]


class Tokens(NamedTuple):
    """The tokens of a slice of texts, each text's end included."""

    bounds: np.ndarray
    classes: np.ndarray
    words: np.ndarray  # 64-bit hashes; END_WORD for the end


def tokens(texts: pa.Array) -> Tokens:
    split = split_words(texts, LOWER)
    offsets, data = string_parts(split.vocabulary)
    last = np.zeros(len(split.vocabulary), np.uint64)
    for k in range(1, 4):
        at = offsets[1:] - k
        last = last * np.uint64(257) + np.where(at >= offsets[:-1], data[np.maximum(at, 0)] if len(data) else 0, 0).astype(np.uint64)
    classes = (mix(last) % np.uint64(END)).astype(np.int64)
    ends = split.bounds[1:]
    return Tokens(
        split.bounds + np.arange(len(split.bounds)),
        np.insert(classes[split.codes], ends, END),
        np.insert(string_hashes(split.vocabulary)[split.codes], ends, np.uint64(END_WORD)).view(np.int64),
    )


def _columns(bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Texts in order of length, longest first: for each position, where the texts that reach it stand."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, falling = bounds[:-1][order], -sizes[order]
    for t in range(int(sizes.max()) if len(sizes) else 0):
        yield t, starts[: np.searchsorted(falling, -t)] + t


def log_likelihood(model: Model, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Log10 probability of each text's classes by the scaled forward recursion."""
    scale, now = np.ones(len(classes)), np.zeros(0)
    for t, at in _columns(bounds):
        now = (now[: len(at)] @ model.move if t else model.start) * model.emit[classes[at]]
        total = now.sum(axis=1)
        now /= total[:, None]
        scale[at] = total
    return np.add.reduceat(np.log10(scale), bounds[:-1]) if len(bounds) > 1 else np.zeros(0)


def _messages(model: Model, bounds: np.ndarray, texts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, what its text says about the state at the piece's first token and after its last.

    `bounds` holds the pieces' tokens and `texts` the texts' pieces. Both messages are known up to a
    factor. They pass through a piece as products with its matrix, which all pieces compute at once.
    """
    states = len(model.start)
    ahead, behind = np.tile(model.start, (len(bounds) - 1, 1)), np.ones((len(bounds) - 1, states))
    several = np.flatnonzero(np.repeat(np.diff(texts) > 1, np.diff(texts)))
    through = np.tile(np.eye(states), (len(several), 1, 1))
    first, sizes = bounds[:-1][several], np.diff(bounds)[several]
    for t in range(int(sizes.max()) if len(sizes) else 0):
        on = np.flatnonzero(sizes > t)
        now = (through[on] @ model.move if t else through[on]) * model.emit[classes[first[on] + t]][:, None]
        through[on] = now / now.sum(axis=(1, 2), keepdims=True)
    place = np.zeros(len(bounds) - 1, np.int64)
    place[several] = np.arange(len(several))
    steps = [(k, at) for k, at in _columns(texts) if len(several)]
    for k, at in steps[1:]:
        now = np.einsum("ps,pst->pt", ahead[at - 1], through[place[at - 1]]) @ model.move
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for k, at in reversed(steps[1:]):
        now = np.einsum("pst,pt->ps", through[place[at]], behind[at]) @ model.move.T
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    return ahead, behind


def expected_counts(model: Model, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Baum-Welch counts: rows for the start, the moves from each state, then each class's emissions."""
    states = len(model.start)
    out = np.zeros((1 + states + CLASSES, states))
    bounds, texts = _pieces(bounds)
    ahead, behind = _messages(model, bounds, texts, classes)
    # Pieces by length, as `_columns` orders them.
    order = np.argsort(-np.diff(bounds), kind="stable")
    begins = np.isin(order, texts[:-1])
    forward, scale = np.zeros((len(classes), states)), np.ones(len(classes))
    steps = list(_columns(bounds))
    for t, at in steps:
        now = (forward[at - 1] @ model.move if t else ahead[order]) * model.emit[classes[at]]
        scale[at] = now.sum(axis=1)
        forward[at] = now / scale[at][:, None]
    last = forward[bounds[1:] - 1]
    behind = (behind / (last * behind).sum(axis=1, keepdims=True))[order]
    after = np.ones((0, states))
    moves = np.zeros((states, states))
    for t, at in reversed(steps):
        after = np.concatenate([after, behind[len(after) : len(at)]])
        known = forward[at] * after
        next_after = after * model.emit[classes[at]] / scale[at][:, None]
        if t:
            moves += forward[at - 1].T @ next_after
            after = next_after @ model.move.T
        else:
            out[0] = known[begins].sum(axis=0)
            moves += last[order[~begins] - 1].T @ next_after[~begins]
        forward[at] = known
    out[1 : 1 + states] = moves * model.move
    for s in range(states):
        out[1 + states :, s] = np.bincount(classes, forward[:, s], CLASSES)
    return out


def _pieces(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of pieces of at most PIECE tokens, and which pieces each text has, as bounds too."""
    sizes = np.diff(bounds)
    parts = -(-sizes // PIECE)
    texts = np.append(0, np.cumsum(parts))
    place = np.arange(parts.sum()) - np.repeat(texts[:-1], parts)
    return np.append(np.repeat(bounds[:-1], parts) + place * PIECE, bounds[-1]), texts


def maximize(counts: np.ndarray) -> Model:
    """The model that Baum-Welch counts give, slightly smoothed so that nothing is impossible."""
    states = counts.shape[1]
    emit = counts[1 + states :]
    overall = (emit.sum(axis=1) + 1) / (emit.sum() + CLASSES)
    emit = emit + overall[:, None]
    start, move = counts[0] + 0.1, counts[1 : 1 + states] + 0.1
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def starting_model(class_counts: np.ndarray) -> Model:
    """A model in which each state leans to random classes, from how often each class occurs."""
    random = np.random.default_rng(3)
    counts = np.ones((1 + STATES + CLASSES, STATES))
    counts[1 : 1 + STATES] += 50 * np.eye(STATES)
    counts[1 + STATES :] = random.uniform(0.5, 1.5, (CLASSES, STATES)) * (1 + class_counts[:, None])
    return maximize(counts)


def improve(documents: DataFrame, model: Model) -> Model:
    """One Baum-Welch pass over `documents`; the expected counts are added up across partitions."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = Model(*shared.value), np.zeros((1 + STATES + CLASSES, STATES))
        for batch in batches:
            for part in slices(batch):
                own = tokens(part.column("text"))
                total += expected_counts(model, own.bounds, own.classes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), *(pa.array(c) for c in total.T)], ["row", *(f"s{k}" for k in range(STATES))])

    rows = documents.select("text").mapInArrow(
        count, "row long, " + ", ".join(f"s{k} double" for k in range(STATES))
    ).groupBy("row").agg(*(F.sum(f"s{k}") for k in range(STATES))).collect()
    total = np.zeros((1 + STATES + CLASSES, STATES))
    for row in rows:
        total[row[0]] = row[1:]
    return maximize(total)


def train(documents: DataFrame, class_counts: np.ndarray, root: str) -> Model:
    """Baum-Welch over all `documents`, whose classes occur `class_counts` times.

    Earlier passes over at most `START_DOCUMENTS` of them, picked by hash and kept under the folder
    `root`, give the starting values.
    """
    chosen = documents.select(F.col("doc_id").alias("chosen")).distinct().orderBy(
        F.xxhash64("chosen"), "chosen").limit(START_DOCUMENTS)
    documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select(
        "text").repartition(START_PARTS).write.parquet(f"{root}/start")
    start = documents.sparkSession.read.parquet(f"{root}/start")
    model = starting_model(class_counts)
    for _ in range(START_PASSES):
        model = improve(start, model)
    for _ in range(PASSES):
        model = improve(documents, model)
    return model


def word_counts(documents: DataFrame) -> DataFrame:
    """word (64-bit hash), class and n of every token in `documents`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                own = tokens(part.column("text"))
                words, first, n = np.unique(own.words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(own.classes[first]), pa.array(n)], ["word", "class", "n"])

    return documents.select("text").mapInArrow(count, "word long, class long, n long").groupBy("word").agg(
        F.first("class").alias("class"), F.sum("n").alias("n"))


def score(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score all `documents` by models learned from `training`, one row per input row.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in training),
    train_tokens (all long), base_score (log10 of the unigram probability, one added to each
    count) and score (log10 of the hidden Markov model's probability). NULL and empty texts
    consist of their end.
    """
    spark = documents.sparkSession
    root = run_dir(spark, "markov_model")
    word_counts(training).write.parquet(f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts")
    of_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    spread, class_counts = np.ones(CLASSES), np.zeros(CLASSES)
    for row in of_class:
        spread[row["class"]] += row["n"] + row["v"]
        class_counts[row["class"]] = row["n"]
    total, distinct = sum(r["n"] for r in of_class), sum(r["v"] for r in of_class)
    is_frequent = F.col("n") * FREQUENT >= total
    frequent = sorted(map(tuple, counts.where(is_frequent).select("word", "n").collect()))
    known = np.array(frequent, np.int64).reshape(-1, 2)
    shared = spark.sparkContext.broadcast((tuple(train(training, class_counts, root)), spread, known))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, spread, known = shared.value
        for batch in batches:
            for part in slices(batch):
                own = tokens(part.column("text"))
                place = np.minimum(np.searchsorted(known[:, 0], own.words), max(len(known) - 1, 0))
                found = known[place, 0] == own.words if len(known) else np.zeros(len(own.words), bool)
                value = np.where(found, np.log10(known[place, 1] + 1.0), 0) if len(known) else np.zeros(len(found))
                starts = own.bounds[:-1]
                rare = np.concatenate([[0], np.cumsum(~found)])[own.bounds]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_tokens": np.diff(own.bounds),
                    "n_frequent": np.add.reduceat(found, starts, dtype=np.int64),
                    "log_counts": np.add.reduceat(value, starts),
                    "states": log_likelihood(Model(*model), own.bounds, own.classes)
                    - np.add.reduceat(np.log10(spread)[own.classes], starts),
                    "rare": pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(own.words[~found])),
                })

    kind = documents.schema["doc_id"].dataType.simpleString()
    documents.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_tokens long, n_frequent long, log_counts double, states double, rare array<long>"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")

    rare = (
        scores.select("row", F.explode("rare").alias("word")).join(counts.where(~is_frequent), "word")
        .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counts"))
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_counts", F.lit(0.0))
    return scores.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (log_counts + F.col("states")).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a seventh of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def text_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of the `documents` table, learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    found = score(documents, documents.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
