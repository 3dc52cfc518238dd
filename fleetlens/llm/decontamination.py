"""Benchmark decontamination: find documents that hold runs of words from benchmark items.

All runs of `WINDOW` words of the items are hashed into a set that every task gets. Documents are
scanned with the same hashes, and each hit is confirmed on the words themselves.
"""

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.words import ALPHANUMERIC, slices, split_words, window_starts, windows
from fleetlens.plans.storage import run_dir

#: Length of a window in words. An item with fewer words is one window.
WINDOW = 10
#: Most characters of benchmark text that are sent to the tasks at once. A larger benchmark is
#: searched for in several passes.
PASS_CHARACTERS = 16_000_000


class Windows(NamedTuple):
    """Benchmark windows of one length, ordered by hash."""

    size: int
    hashes: np.ndarray
    words: list[str]
    items: list[frozenset]


def benchmark_windows(items: list[tuple]) -> list[Windows]:
    """The distinct windows of (item_id, text) pairs, for each length that occurs.

    Items without words have none. A NULL item_id names no item, but its words still count.
    """
    split = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    hashes, vocabulary = split.hashes(), split.vocabulary.to_pylist()
    found: dict[int, dict[str, tuple[int, set]]] = {}
    for (item, _), start, end in zip(items, split.bounds[:-1].tolist(), split.bounds[1:].tolist()):
        size = min(WINDOW, end - start)
        keys = windows(hashes[start:end], size).tolist() if size else []
        for i, key in enumerate(keys, start):
            words = " ".join(vocabulary[c] for c in split.codes[i : i + size])
            found.setdefault(size, {}).setdefault(words, (key, set()))[1].update([] if item is None else [item])
    out = []
    for size, of in sorted(found.items()):
        ordered = sorted((key, words, frozenset(ids)) for words, (key, ids) in of.items())
        out.append(Windows(size, np.array([o[0] for o in ordered], np.uint64), [o[1] for o in ordered],
                           [o[2] for o in ordered]))
    return out


def _search(texts: pa.Array, benchmark: list[Windows]) -> tuple[np.ndarray, np.ndarray, list[set]]:
    """For each text its word bounds; which words are hit; and the items found in it."""
    split = split_words(texts, ALPHANUMERIC)
    hashes, vocabulary = split.hashes(), split.vocabulary
    hit, items = np.zeros(len(hashes), bool), [set() for _ in range(len(texts))]
    for size, known, words, ids in benchmark:
        if len(hashes) < size:
            continue
        keys = windows(hashes, size)
        # Most windows are ruled out by a table of 16 bits of the hashes.
        likely = np.zeros(1 << 16, bool)
        likely[known >> np.uint64(48)] = True
        starts = np.flatnonzero(likely[keys >> np.uint64(48)])
        inside, _ = window_starts(split.bounds, size)
        starts = starts[np.isin(starts, inside, assume_unique=True)]
        places = np.searchsorted(known, keys[starts])
        same = known[np.minimum(places, len(known) - 1)] == keys[starts]
        owners = np.searchsorted(split.bounds, starts[same], side="right") - 1
        for start, place, owner in zip(starts[same].tolist(), places[same].tolist(), owners.tolist()):
            run = " ".join(vocabulary.take(pa.array(split.codes[start : start + size])).to_pylist())
            while place < len(known) and known[place] == keys[start]:
                if words[place] == run:
                    hit[start : start + size] = True
                    items[owner] |= ids[place]
                place += 1
    return split.bounds, hit, items


def _passes(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The items of the benchmark, in runs of bounded size; the driver holds one at a time."""
    run, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        run.append(tuple(row))
        size += len(row["text"])
        if size >= PASS_CHARACTERS:
            yield run
            run, size = [], 0
    yield run


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Search every document for benchmark windows; one row per input row.

    Returns `document` (struct of the input's columns), `n_words` (long), `hit_words`
    (array<long>: start and end of each run of hit words, in order) and `hit_items`
    (array<string>: ids of the items found, sorted). Clean, empty and NULL texts have no hits.
    """
    spark = documents.sparkSession
    out = documents.select(
        F.struct("*").alias("document"), F.lit(0).cast("long").alias("n_words"),
        F.lit([]).cast("array<bigint>").alias("hit_words"), F.lit([]).cast("array<string>").alias("hit_items"),
    )
    schema = out.schema

    def search(known: list[Windows]):
        shared = spark.sparkContext.broadcast(known)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, pc.struct_field(batch.column("document"), "text")):
                    texts = pc.struct_field(part.column("document"), "text")
                    bounds, hit, items = _search(texts, shared.value)
                    words, names = [], []
                    for i, (runs, found) in enumerate(zip(part.column("hit_words").to_pylist(),
                                                          part.column("hit_items").to_pylist())):
                        own = hit[bounds[i] : bounds[i + 1]]
                        for start, end in zip(runs[::2], runs[1::2]):
                            own[start:end] = True
                        words.append(np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist() if own.any() else [])
                        names.append(sorted({*found, *map(str, items[i])}))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("document"), pa.array(np.diff(bounds)), pa.array(words, pa.list_(pa.int64())),
                         pa.array(names, pa.list_(pa.string()))],
                        ["document", "n_words", "hit_words", "hit_items"],
                    )

        return rows

    for k, items in enumerate(_passes(benchmark)):
        if k:  # a pass ends before the next one starts, so that a task holds one set of windows
            path = f"{run_dir(spark, 'decontamination')}/pass"
            out.write.parquet(path)
            out = spark.read.parquet(path)
        out = out.mapInArrow(search(benchmark_windows(items)), schema)
    return out


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document comes from the `benchmark` table.

    Returns doc_id, n_words, n_hit, n_items (long), items_sha256 (of the sorted, comma-joined
    item ids) and contaminated (boolean).
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_contamination(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
    n_hit = F.expr("aggregate(hit_words, 0L, (n, x) -> x - n)")  # ends less starts, as both alternate
    return found.select(
        "document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """The rows of `documents` that share no window with the `benchmark` table."""
    found = find_contamination(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.where(F.size("hit_words") == 0).select("document.*")
