"""Ranked search: the best documents for each of a set of queries, exactly.

A document is a vector of term impacts over the terms of the queries. Tasks order the vectors by
length and cut them into buckets. For a query, a bucket is skipped if its longest vector times the
query's length cannot reach the worst of the best scores so far (Cauchy-Schwarz). Inside a bucket, a
document's coordinates on the query's heaviest terms, and what is left of its length, bound its
score. The documents that may still win are scored exactly, in integers.
"""

import math
from functools import reduce
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetlens.llm.words import ALPHANUMERIC, slices, split_words

#: Documents listed for each query.
BEST = 20
#: Most characters of queries that are sent to the tasks at once. More queries take several passes.
PASS_CHARACTERS = 4_000_000
#: Impacts that a task holds before it searches them, and documents in a bucket.
BLOCK, BUCKET = 2_000_000, 256
#: Share of a query's squared length that its heaviest terms hold; the rest is only bounded.
HEAVY = 0.8
#: Bounds are computed in doubles, so they are widened by this factor.
SLACK = 1 + 1e-9
_NO_ID = -(1 << 63)


class Query(NamedTuple):
    """A query's terms, heaviest first, and their weights; the first `heavy` ones are looked up to bound scores."""

    terms: np.ndarray
    weights: np.ndarray
    heavy: int
    length: float
    rest: float


def make_query(terms: np.ndarray, weights: np.ndarray) -> Query:
    order = np.argsort(-weights, kind="stable")
    terms, weights = terms[order], weights[order]
    squares = np.cumsum(weights.astype(float) ** 2)
    total = squares[-1] if len(squares) else 0.0
    heavy = int(np.searchsorted(squares, HEAVY * total)) + 1
    return Query(terms, weights, heavy, math.sqrt(total), math.sqrt((weights[heavy:].astype(float) ** 2).sum()))


def count_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and (text, term, occurrences) for those among `terms`."""
    split = split_words(texts, ALPHANUMERIC)
    known = pc.fill_null(pc.index_in(split.vocabulary, value_set=terms), -1).to_numpy()
    codes = known[split.codes].astype(np.int64)
    owners = np.repeat(np.arange(len(texts)), split.counts)
    found = codes >= 0
    keys, times = np.unique(owners[found] * len(terms) + codes[found], return_counts=True)
    return split.counts, keys // max(len(terms), 1), keys % max(len(terms), 1), times


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places in the ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Searcher:
    """Keeps the best documents of every query while blocks of documents pass."""

    def __init__(self, queries: list[Query], n_terms: int, best: int):
        self.queries, self.best = queries, best
        self.weights = np.zeros(n_terms, np.int64)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def least(self, query: int) -> int:
        """The score that a document must reach to be listed."""
        scores = self.found[query][0]
        return int(scores[-1]) if len(scores) == self.best else 1

    def search(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Take documents with the given ids; impact i is that of term `terms[i]` in document `docs[i]`."""
        squares = np.bincount(docs, impacts.astype(float) ** 2, len(ids))
        order = np.argsort(-squares, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        by_doc = np.argsort(place[docs], kind="stable")
        docs, terms, impacts = place[docs][by_doc], terms[by_doc], impacts[by_doc]
        ids, squares = ids[order], squares[order]
        rows = np.searchsorted(docs, np.arange(len(ids) + 1))
        for first in range(0, len(ids), BUCKET):
            last = min(first + BUCKET, len(ids))
            if squares[first] == 0:
                break
            a, b = rows[first], rows[last]
            self._search_bucket(ids[first:last], squares[first:last], rows[first : last + 1] - a, docs[a:b] - first, terms[a:b], impacts[a:b])

    def _search_bucket(self, ids, squares, rows, docs, terms, impacts) -> None:
        by_term = np.argsort(terms, kind="stable")
        sorted_terms, longest = terms[by_term], math.sqrt(squares[0])
        for k, query in enumerate(self.queries):
            least = self.least(k)
            if query.length * longest * SLACK < least:
                continue
            heavy = query.terms[: query.heavy]
            starts, ends = np.searchsorted(sorted_terms, heavy), np.searchsorted(sorted_terms, heavy, "right")
            hits = by_term[_ranges(starts, ends)]
            values = impacts[hits].astype(float)
            known = np.bincount(docs[hits], np.repeat(query.weights[: query.heavy], ends - starts) * values, len(ids))
            left = np.maximum(squares * SLACK - np.bincount(docs[hits], values**2, len(ids)), 0)
            rivals = np.flatnonzero((known + query.rest * np.sqrt(left)) * SLACK >= least)
            if len(rivals):
                self._score(k, ids[rivals], rows[rivals], rows[rivals + 1], terms, impacts)

    def _score(self, k, ids, starts, ends, terms, impacts) -> None:
        query = self.queries[k]
        self.weights[query.terms] = query.weights
        places = _ranges(starts, ends)
        sums = np.concatenate([[0], np.cumsum(self.weights[terms[places]] * impacts[places])])
        self.weights[query.terms] = 0
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        scores = sums[bounds[1:]] - sums[bounds[:-1]]
        good = scores >= self.least(k)
        scores, ids = (np.concatenate(x) for x in zip(self.found[k], (scores[good], ids[good])))
        order = np.lexsort((ids, -scores))[: self.best]
        self.found[k] = scores[order], ids[order]


def _passes(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries in runs of bounded size; the driver holds one run at a time."""
    run, size = [], 0
    for row in queries.select("item_id", "text").where("text is not null").toLocalIterator():
        run.append(tuple(row))
        size += len(row["text"])
        if size >= PASS_CHARACTERS:
            yield run
            run, size = [], 0
    if run:
        yield run


def _search_pass(documents: DataFrame, run: list[tuple], id_type: str, best: int) -> DataFrame:
    spark = documents.sparkSession
    split = split_words(pa.array([text for _, text in run], pa.string()), ALPHANUMERIC)
    vocabulary = split.vocabulary
    shared_terms = spark.sparkContext.broadcast(vocabulary)

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared_terms.value
        holding, filled, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch):
                counts, _, found, _ = count_terms(part.column("text"), terms)
                holding += np.bincount(found, minlength=len(terms))
                filled, total = filled + int((counts > 0).sum()), total + int(counts.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([-2, -1, *seen.tolist()], pa.int64()), "n": pa.array([filled, total, *holding[seen].tolist()], pa.int64())})

    # One row per term of the queries, so its size is bounded by theirs.
    counts = dict(map(tuple, documents.select("text").mapInArrow(statistics, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    n_docs, n_all = counts.get(-2, 0), counts.get(-1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    queries = []
    for start, end in zip(split.bounds[:-1], split.bounds[1:]):
        terms, times = np.unique(split.codes[start:end], return_counts=True)
        queries.append(make_query(terms, weights[terms] * times))
    shared = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(shared.value, len(shared_terms.value), best)
        waiting: list[tuple[np.ndarray, ...]] = []

        def flush() -> None:
            firsts = np.cumsum([0, *(len(w[0]) for w in waiting)])
            ids, docs, terms, impacts = (np.concatenate(x) for x in zip(*[
                (w[0], w[1] + first, w[2], w[3]) for w, first in zip(waiting, firsts)]))
            searcher.search(ids, docs, terms, impacts)
            waiting.clear()

        for batch in batches:
            for part in slices(batch):
                sizes, docs, terms, times = count_terms(part.column("text"), shared_terms.value)
                norm = 75 + 25 * sizes.astype(np.int64) * n_docs // max(n_all, 1)
                impacts = 1_000_000_000 * times // (1000 * times + 12 * norm[docs])
                waiting.append((pc.fill_null(part.column("doc_id"), _NO_ID).to_numpy(), docs, terms, impacts))
                if sum(len(w[1]) for w in waiting) >= BLOCK:
                    flush()
        if waiting:
            flush()
        for k, (scores, ids) in enumerate(searcher.found):
            if len(scores):
                yield pa.RecordBatch.from_pydict({
                    "query": pa.array([k] * len(scores), pa.int32()), "doc_id": pa.array(ids, mask=ids == _NO_ID), "score": scores})

    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "query int, doc_id long, score long")
    # Each task lists few documents of a query. Groups of tasks are ranked first, so that no ranking is long.
    found = found.withColumn("group", F.spark_partition_id() % 64)
    for keys in (["query", "group"], ["query"]):
        ranked = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", ranked).where(F.col("rank") <= best)
    ids = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(run)], f"query int, item_id {id_type}")
    return found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` documents (doc_id, text) for each row of `queries` (item_id, text).

    Returns item_id, rank (int, from 1), doc_id and score (long). Equal scores are ranked by doc_id;
    documents that share no weighty term with a query (score 0) are not listed, so a query has fewer
    rows if fewer documents match. Terms are runs of ASCII letters, digits and other characters beyond
    ASCII, with A-Z in lower case. NULL texts have none. Repeated rows count, and are listed, as often
    as they occur.
    """
    id_type = queries.schema["item_id"].dataType.simpleString()
    passes = [_search_pass(documents, run, id_type, best) for run in _passes(queries)]
    none = documents.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, passes) if passes else none


def benchmark_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of the `documents` table that rank highest for each text of `benchmark`."""
    return best_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
