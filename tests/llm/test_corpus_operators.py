"""Corpus operators against plain Python on small texts, odd rows included.

All texts, addresses and numbers are made up for the tests.
"""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import (
    archive_audit, boosting, decontamination, markov_model, near_duplicates, passages, personal_data, quality_rules,
    source_mixing, token_table,
)

SCHEMA = "doc_id long, text string, source string, hit_words string, document string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 160))) for _ in range(40)]
    copy = out[0].split()
    copy[5] = "changed"
    return [*out, out[0], " ".join(copy), out[1] + " " + " ".join(out[2].split()[:55]), None, "", "  \n\t", "one", "é " * 3000]


@pytest.fixture
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_near_duplicates(documents, texts, empty):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(documents, 3, 85).collect()}
    assert {i: c for i, c in found.items() if i != c} == {40: 0, 41: 0}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_shared_passages(documents, empty):
    pairs = {tuple(sorted((r["doc_id"], r["other_doc_id"]))) for r in passages.shared_passages(documents).collect()}
    flagged = {i for pair in pairs for i in pair}
    assert flagged == {0, 40, 41, 1, 2, 42}
    assert passages.shared_passages(empty).count() == 0


@pytest.mark.parametrize("size", [50, 60, 70])
def test_short_passages_with_one_changed_word(size):
    for changed in range(size):
        own = np.arange(size, dtype=np.uint64)
        other = own.copy()
        other[changed] = 1000
        own, other = (passages.windows(x, passages.SHINGLE) for x in (own, other))
        (start, end, *_, similarity), = passages.common_passages(own, other, [(0, 0, len(own))])
        assert end - start >= passages.WIDTH and similarity >= passages.SIMILARITY


def test_all_passages_of_a_pair_are_found():
    random_words = lambda n: np.random.default_rng(n).integers(0, 1 << 60, n).astype(np.uint64)
    first, second = random_words(60), random_words(90)
    own = np.concatenate([first, random_words(41), second])
    other = np.concatenate([first, random_words(42)[:41], second])
    # One interval covers both passages, another only the first.
    for intervals in ([(0, 0, 191)], [(0, 0, 191), (0, 0, 60)], [(0, 0, 50), (5, 5, 55), (101, 101, 90)]):
        found = passages.common_passages(own, other, intervals)
        assert found == [(0, 60, 0, 60, 1.0), (101, 191, 101, 191, 1.0)]


def test_passages_around_a_phrase_that_all_texts_have(spark):
    # Made-up texts: all have the same 30 words, and each two of them the 25 words that follow.
    names = np.random.default_rng(5)
    some = lambda n: " ".join(f"w{x}" for x in names.integers(0, 1 << 40, n))
    phrase, endings = some(30), [some(25) for _ in range(60)]
    texts = [f"{some(40)} {phrase} {endings[k // 2]} {some(40)}" for k in range(120)] + [f"{some(40)} {phrase} {some(40)}" for _ in range(60)]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    whole = {(r["doc_id"], r["other_doc_id"]) for r in found if r["start_word"] <= 40 and r["end_word"] >= 95}
    assert whole == {(k, k ^ 1) for k in range(120)}
    assert {r["doc_id"] for r in found} == set(range(120))


@pytest.mark.parametrize("size", [20, 120])
def test_changed_passages_around_a_phrase_that_all_texts_have(spark, size):
    # Made-up texts: all have the same 30 words, and each two of them the 25 words that follow, but for one.
    names = np.random.default_rng(6)
    some = lambda n: [f"w{x}" for x in names.integers(0, 1 << 40, n)]
    phrase, endings = some(30), [some(25) for _ in range(size // 2)]
    rows = []
    for k in range(size):
        ending = list(endings[k // 2])
        ending[12] = f"only{k}"
        rows.append((k, " ".join([*some(40), *phrase, *ending, *some(40)])))
    rows += [(size + k, " ".join([*some(40), *phrase, *some(40)])) for k in range(size // 2)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["other_doc_id"], r["group_id"]) for r in found} == {(k, k ^ 1, k & ~1) for k in range(size)}


def test_the_search_around_a_phrase_stores_few_rows(spark, tmp_path, monkeypatch):
    # Made-up texts: all have the same 30 words, and each two of them the 25 words that follow.
    names = np.random.default_rng(7)
    some = lambda n: [f"w{x}" for x in names.integers(0, 1 << 40, n)]
    phrase, endings = some(30), [some(25) for _ in range(60)]
    rows = [(k, " ".join([*some(40), *phrase, *endings[k // 2], *some(40)])) for k in range(120)]
    monkeypatch.setattr(passages, "run_dir", lambda *_: str(tmp_path / "passages"))
    monkeypatch.setattr(passages, "BLOCK", 16, raising=False)
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["other_doc_id"], r["group_id"]) for r in found} == {(k, k ^ 1, k & ~1) for k in range(120)}
    stored = {path.name: spark.read.parquet(str(path)).count() for path in (tmp_path / "passages").iterdir()}
    assert max(stored.values()) < sum(len(text.split()) for _, text in rows)


def test_decontamination_in_one_and_several_passes(spark, documents, texts, empty, monkeypatch):
    items = spark.createDataFrame([(7, " ".join(texts[5].split()[10:25])), (None, texts[6][:90]), (9, "one"), (8, None)], "item_id long, text string")
    one = sorted((r["document"]["doc_id"], r["hit_words"], r["hit_items"]) for r in decontamination.find_contamination(documents, items).collect())
    hit = {i: (w, names) for i, w, names in one if w}
    assert hit[5] == ([10, 25], ["7"]) and hit[46] == ([0, 1], ["9"]) and set(hit) == {5, 6, 46}
    monkeypatch.setattr(decontamination, "PASS_CHARACTERS", 10)
    several = decontamination.find_contamination(documents, items).collect()
    assert sorted((r["document"]["doc_id"], r["hit_words"], r["hit_items"]) for r in several) == one
    assert decontamination.find_contamination(empty, items).count() == 0


def test_mix_keeps_limits_and_reruns_agree(documents, empty):
    runs = [sorted(map(str, source_mixing.mix(documents).select("document.doc_id", "size", "target", "copies").collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    rows = source_mixing.mix(documents).collect()
    assert len(rows) == documents.count() and all(0 <= r["copies"] <= source_mixing.MOST_COPIES for r in rows)
    assert source_mixing.mix(empty).count() == 0


def test_mix_with_a_source_without_words(spark):
    rows = [(1, "one two three", "a"), (2, "four five", "b"), (3, None, "none"), (4, "", "none"), (5, " \n", "none")]
    found = source_mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["document"]["doc_id"]: r["source_size"] for r in found} == {1: 3, 2: 2, 3: 0, 4: 0, 5: 0}
    assert all(r["copies"] == 0 for r in found if r["source_size"] == 0)


def test_token_table_round_trip(spark, documents, texts, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for row in token_table.encode_documents(spark, documents).orderBy("start").collect():
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], np.frombuffer(row["token_ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_table.encode_documents(spark, empty).count() == 0


def test_texts_with_an_end_marker_encode_like_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, mark = Tokenizer.from_file(path), "<|endoftext|>"
    texts = [f"one two{mark}three", f"one  {mark}  two", f"one\n{mark}\n two", f" {mark}", mark, "one  two", f"a \n {mark}{mark} b", None]
    with open(path, encoding="utf-8") as f:
        ids, counts = token_table.Encoder(f.read())(pa.array(texts))
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert 50256 in expected[0]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_single_tokens_by_address():
    ids = np.random.default_rng(0).integers(0, 1 << 20, 3000).astype(np.uint32)
    levels = token_table.encode_levels(ids)
    assert [token_table.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_language_model_forward_pass():
    rng = np.random.default_rng(1)
    model = markov_model.maximize(rng.uniform(0, 5, (1 + markov_model.STATES + markov_model.CLASSES, markov_model.STATES)))
    classes, bounds = rng.integers(0, 9, 12), np.array([0, 5, 12])
    for a, b, found in zip(bounds, bounds[1:], markov_model.log_likelihood(model, bounds, classes)):
        state = model.start * model.emit[classes[a]]
        for c in classes[a + 1 : b]:
            state = (state @ model.move) * model.emit[c]
        assert found == pytest.approx(np.log10(state.sum()))


def test_language_model_counts(monkeypatch):
    """Expected counts of whole texts equal the sum over all paths of states, however texts are cut."""
    rng = np.random.default_rng(2)
    states = 3
    model = markov_model.maximize(rng.uniform(0, 5, (1 + states + markov_model.CLASSES, states)))
    classes, bounds = rng.integers(0, 4, 16), np.array([0, 7, 8, 13, 16])
    expected = np.zeros((1 + states + markov_model.CLASSES, states))
    for a, b in zip(bounds, bounds[1:]):
        paths = list(itertools.product(range(states), repeat=b - a))
        weights = np.array([model.start[p[0]] * np.prod([model.move[x, y] for x, y in zip(p, p[1:])])
                            * np.prod([model.emit[c, x] for c, x in zip(classes[a:b], p)]) for p in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            expected[0, path[0]] += weight
            for x, y in zip(path, path[1:]):
                expected[1 + x, y] += weight
            for c, x in zip(classes[a:b], path):
                expected[1 + states + c, x] += weight
    for piece in (1, 2, 3, 5, 100):
        monkeypatch.setattr(markov_model, "PIECE", piece)
        assert markov_model.expected_counts(model, bounds, classes) == pytest.approx(expected)


def test_language_model_scores_every_row(documents, empty):
    rows = markov_model.score(documents, documents).collect()
    assert len(rows) == documents.count() and all(r["n_known"] == r["n_tokens"] for r in rows)
    assert markov_model.score(empty, empty).count() == 0


def test_personal_data_formats(spark, empty):
    text = "é x.y@mail.example.com, 10.0.0.1 and 300.1.1.1; 4111 1111 1111 1111 or +1 (017) 555-7713."
    found = personal_data.personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(personal_data.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in found[0]["confirmed"]] == [
        ("email", "x.y@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert found[1]["confirmed"] == []
    assert personal_data.personal_data(empty).count() == 0


def test_look_alikes_are_found_by_form_and_context(spark):
    """Numbers and addresses are made up. Order numbers have the form of cards, but stand beside other words."""
    rng = random.Random(8)

    def card(right=True):
        digits = [rng.randint(0, 9) for _ in range(15)]
        total = sum(sum(divmod(d * (2 - k % 2), 10)) for k, d in enumerate(digits))
        return "".join(map(str, digits)) + str((-total + (not right)) % 10)

    phone = lambda: f"1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = [t for _ in range(150) for t in (
        f"please call +{phone()} today", f"my card number {card()} expires soon", f"your order reference {card(False)} was sent")]
    number, mistyped, order = phone(), card(False), card(False)
    asked = [f"please call {number} today", f"my card number {mistyped} expires soon", f"your order reference {order} was sent"]
    rows = list(enumerate(texts + asked))
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(added) > 0").collect()
    assert {r["doc_id"]: [rows[r["doc_id"]][1][s["start"] : s["end"]] for s in r["added"]] for r in found} == {
        len(texts): [number], len(texts) + 1: [mistyped]}


def test_card_numbers_side_by_side_are_both_found(spark):
    """Two numbers in a row are too long for one card, and so are not confirmed. All numbers are made up."""
    rows = [(i, f"card 4111 1111 1111 1111 of order {i:08d} today") for i in range(300)]
    rows += [(i, f"card 4111 1111 1111 1112 of order {i:08d} today") for i in range(301, 500)]  # a wrong check digit
    text = "cards 4111 1111 1111 1111 5500 0000 0000 0004 today"
    found = personal_data.personal_data(spark.createDataFrame([*rows, (300, text)], "doc_id long, text string"))
    row = found.where("doc_id = 300").first()
    assert row["confirmed"] == []
    assert [text[s["start"] : s["end"]] for s in row["added"]] == ["4111 1111 1111 1111", "5500 0000 0000 0004"]


def test_quality_rules_keep_columns_and_order_sources(documents, empty):
    ratios = quality_rules.log_ratios(documents, documents.select("doc_id"))
    kept = quality_rules.passing(documents, ratios)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == set(range(43))
    assert quality_rules.assess(empty, ratios).count() == 0


def test_quality_rules_keep_good_texts_beside_a_hot_source(spark):
    rng = random.Random(3)
    vocabulary = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(150)]
                  for lang, letters in (("en", "abcdefghij"), ("de", "klmnopqrst"))}
    text = lambda lang: " ".join(rng.choices(vocabulary[lang], k=120))
    # Most of the corpus is one source of German texts, of which few are trusted.
    rows = [(i, text("en"), "en", "small") for i in range(60)] + [(i, text("de"), "de", "hot") for i in range(60, 400)]
    rows += [(i, " ".join(str(rng.random()) for _ in range(60)), "de", "junk") for i in range(400, 410)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    trusted = documents.where("doc_id < 70").select("doc_id")
    kept = quality_rules.passing(documents, quality_rules.log_ratios(documents, trusted))
    assert {r["doc_id"] for r in kept.collect()} == set(range(400))
    assert not quality_rules.log_ratios(documents, trusted.limit(0)).any()


def test_quality_rules_count_every_trusted_document(spark):
    documents = spark.range(20_100).selectExpr("id as doc_id", "concat('text ', id) as text")
    assert not quality_rules.log_ratios(documents, documents.select("doc_id")).any()


def test_boosted_trees_learn_an_interaction():
    rows = np.random.default_rng(2).uniform(size=(3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    trees = boosting.fit(rows[:2000], labels[:2000])
    assert ((trees.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    assert boosting.fit(rows[:0], labels[:0]).score(rows[:2]).tolist() == [0.5, 0.5]


def test_archive_audit_finds_damage(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "x" * 5000 * (i % 3)) for i in range(60)] + [(60, None, None)], "page_id long, url string, html string")
    records = archive_audit.warc_records(pages)
    changed = archive_audit.place_records(records.where("record_id != 11").selectExpr("file", "record_id", "if(record_id = 30, null, record) as record"))
    found = archive_audit.differing_records(records, changed).collect()
    assert {(r["record_id"], r["problem"]) for r in found} == {(11, "missing"), (30, "changed")}
    assert archive_audit.differing_records(records, records).count() == 0
