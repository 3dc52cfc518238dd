"""Ranked search against a plain computation of all scores."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, queries, best):
    bags = [(i, Counter(terms(t))) for i, t in documents]
    n_docs, n_all = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in queries:
        scores = []
        for i, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n_docs // max(n_all, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if t in bag)
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1) if s < 0]
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(6)
    vocabulary = ["the", "of", "Ähre", "x1", *("".join(rng.choices("abcdefgh", k=rng.randint(2, 4))) for _ in range(500))]
    weights = [300, 200, 5, 5] + [1 + 50 // (k + 1) for k in range(500)]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    documents = [(i, text(rng.choice([3, 20, 80, 300]))) for i in range(1500)]
    documents += [(i, documents[7][1]) for i in range(1500, 1540)]  # ties
    documents += [(1540, None), (1541, ""), (1542, "!?"), (1543, "THE, the; The\x85Of")]
    queries = [(k, text(rng.randint(1, 30))) for k in range(25)]
    queries += [(25, documents[7][1]), (26, None), (27, "..."), (28, "unseen"), (29, "the the the"), (30, documents[9][1][:400])]
    return documents, queries


@pytest.mark.parametrize("characters", [4_000_000, 700])
def test_best_documents_are_exact(spark, tables, monkeypatch, characters):
    documents, queries = tables
    monkeypatch.setattr(ranked_search, "PASS_CHARACTERS", characters)  # several passes over the documents
    frames = [spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int").repartition(3),
              spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, doc_id int")]
    want = expected(documents, queries, 20)
    assert sorted(map(tuple, ranked_search.best_documents(*frames).collect())) == want
    assert ranked_search.best_documents(frames[0].limit(0), frames[1]).count() == 0
    assert ranked_search.best_documents(frames[0], frames[1].limit(0)).count() == 0


def test_few_documents_are_scored_in_full(tables):
    """Bounds rule out most documents, and small blocks give the same result as a large one."""
    documents, queries = tables
    split = ranked_search.split_words(pa.array([t for _, t in queries]), ranked_search.ALPHANUMERIC)
    _, docs, found, times = ranked_search.count_terms(pa.array([t for _, t in documents]), split.vocabulary)
    holding = np.bincount(found, minlength=len(split.vocabulary))
    weights = (1000 * np.log((2 * len(documents) + 2) / (2 * holding + 1))).astype(np.int64)
    made = [ranked_search.make_query(*(lambda t, n: (t, weights[t] * n))(*np.unique(split.codes[a:b], return_counts=True)))
            for a, b in zip(split.bounds, split.bounds[1:])]
    scored = []

    class Counting(ranked_search.Searcher):
        def _score(self, k, ids, *rest):
            scored.append(len(ids))
            super()._score(k, ids, *rest)

    impacts = 10**9 * times // (1000 * times + 1200)
    whole, blocks = Counting(made, len(weights), 5), ranked_search.Searcher(made, len(weights), 5)
    ids = np.arange(len(documents))
    whole.search(ids, docs, found, impacts)
    for first in range(0, len(ids), 100):
        own = (docs >= first) & (docs < first + 100)
        blocks.search(ids[first : first + 100], docs[own] - first, found[own], impacts[own])
    assert [(s.tolist(), i.tolist()) for s, i in whole.found] == [(s.tolist(), i.tolist()) for s, i in blocks.found]
    assert sum(scored) < 0.5 * len(documents) * len(queries)
