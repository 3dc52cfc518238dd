"""Fill-in-the-middle examples against a plain computation with regular expressions."""

import hashlib
import random
import re

import numpy as np
import pytest

from fleetlens.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or h[2] % 100 >= 50 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    alphabet = ["a", "b", "é", "中", "🙂", " ", "\n", "\t", " ", "\x85", "<", ">", "<P", "S>", "|"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", "\n\n", "one", " one", "one ", "a <M> b", "<P>", "word " * 200_000, "é" * 100_000]
    return [*enumerate(texts), (3, texts[3]), (None, "no id here, but some words"), (None, None)]


def test_examples_equal_a_plain_computation(spark, rows):
    documents = spark.createDataFrame([(i, t, "own", "own") for i, t in rows], "doc_id long, text string, output string, document string")
    found = fim.fill_in_middle(documents).withColumn("restored", fim.restored(fim.F.col("output"), fim.F.col("form"))).collect()
    got = [(r["document"]["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in found]
    assert sorted(got, key=str) == sorted([(i, *expected(i, t)) for i, t in rows], key=str)
    assert sorted(r["restored"] for r in found) == sorted(t or "" for _, t in rows)
    assert {r["document"]["output"] for r in found} == {"own"}
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(documents.limit(0)).count() == 0


def test_ranks_of_a_wavelet_matrix():
    codes = np.random.default_rng(5).integers(0, 8, 1000).astype(np.uint8)
    ends = np.arange(1001)
    matrix = fim.WaveletMatrix(codes, 3)
    for depth in (1, 2, 3):
        for code in range(1 << depth):
            counts = np.concatenate([[0], np.cumsum(codes >> (3 - depth) == code)])
            assert (matrix.rank(code, depth, ends) == counts).all()
