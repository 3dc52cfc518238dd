"""Corpus operators against direct computations of their definitions on made-up texts, odd rows included."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetlens.llm import decontamination, near_duplicates, passages, personal_data, quality_rules, source_mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, shared passages, repeated lines, personal data and odd texts."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijÄé", k=rng.randint(1, 6))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [text(rng.choice([2, 30, 60, 200])) for _ in range(120)]
    for i in range(30):
        words = texts[rng.randrange(120)].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [text(40) + " " + " ".join(texts[k].split()[:55]) for k in range(15)] + texts[:5]
    texts += [f"{text(8)}\n" * 3 + f"mail a.b@c.example or 10.0.0.{k * 60}, card 4111 1111 1111 111{k}; +44 20 7946 0{k}00" for k in range(8)]
    texts += [None, "", " \n", "a", "a b", "# $ % & | < >\n#", "x " * 3000]
    return [(i, t, ["s1", "s2", "Z", None][i % 4]) for i, t in enumerate(texts)]


@pytest.fixture
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, size):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def components(rows, size, percent):
    sets = {i: shingles(t, size) for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates(documents, rows, size, percent):
    found = near_duplicates.near_duplicates(documents, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(rows, size, percent)


def test_one_of_each_stays(spark, documents, rows):
    more = spark.createDataFrame([rows[3], rows[3], (None, rows[7][1], "s"), (None, "only here " * 9, "s"), (None, "only here " * 9, "s")], documents.schema)
    kept = near_duplicates.keep_one_of_each(spark, documents.unionByName(more), "")
    want = {i for i, (_, c) in components(rows, 5, 80).items() if i == c}
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids == Counter(want) + Counter({None: 1})


def test_every_shared_passage_is_found(documents, rows):
    runs = defaultdict(set)
    for i, t, _ in rows:
        words = WORD.findall(lower(t))
        for k in range(len(words) - 49):
            runs[tuple(words[k : k + 50])].add(i)
    sharing = {i for ids in runs.values() if len(ids) > 1 for i in ids}
    once = passages.shared_passages(documents).collect()
    assert sharing <= {r["doc_id"] for r in once}
    for r in once:
        a, b = (shingles(rows[r[c]][1], 5) for c in ("doc_id", "other_doc_id"))
        own = WORD.findall(lower(rows[r["doc_id"]][1]))[r["start_word"] : r["end_word"]]
        part = shingles(" ".join(own), 5)
        assert len(own) >= 50 and len(part & b) >= 0.8 * len(part) and part <= a
    twice = passages.shared_passages(documents.union(documents)).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


def test_contamination(spark, documents, rows):
    term = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(k, " ".join((rows[k][1] or "").split()[3:20])) for k in range(0, 40, 3)] + [(90, "changed"), (91, None), (92, ", .")]
    found = decontamination.find_contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = defaultdict(set)
    for item, t in items:
        words = term.findall(lower(t))
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[k : k + 10])].add(item)
    for r in found:
        words = term.findall(lower(r["document"]["text"]))
        hit, names = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[tuple(words[k : k + size])]
        runs = r["hit_words"]
        assert r["n_words"] == len(words) and {k for a, b in zip(runs[::2], runs[1::2]) for k in range(a, b)} == hit
        assert r["hit_items"] == sorted(map(str, names))


def test_quality_counts(documents, rows):
    ratios = quality_rules.log_ratios(documents, documents.select("doc_id").where("doc_id < 50"))
    for r in quality_rules.assess(documents, ratios).collect():
        text = rows[r["doc_id"]][1] or ""
        words = WORD.findall(text)
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_confirmed_personal_data(documents, rows):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    formats = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15)]
    found = personal_data.personal_data(documents).collect()
    assert sum(len(r["confirmed"]) for r in found) > 15
    for r in found:
        want = [(m.start(), kind, m.end()) for kind, (pattern, right) in enumerate(formats)
                for m in re.finditer(pattern, rows[r["doc_id"]][1] or "") if right(m[0], re.sub("[^0-9]", "", m[0]))]
        assert [(s["start"], s["kind"], s["end"]) for s in r["confirmed"]] == sorted(want)


def test_source_targets(documents, rows):
    sizes = Counter()
    for _, t, source in rows:
        sizes[source] += len(WORD.findall(t or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets, left = dict(zip(names, (5, 2, 1, 5))), {}, sum(sizes.values())
    while over := [s for s in names if s not in targets and
                   weights[s] * left / sum(weights[x] for x in names if x not in targets) > 3 * sizes[s]]:
        for s in over:
            targets[s] = 3 * sizes[s]
        left = sum(sizes.values()) - sum(targets.values())
    free = sum(weights[s] for s in names if s not in targets)
    targets |= {s: weights[s] * left / free for s in names if s not in targets}
    taken = Counter()
    mixed = source_mixing.mix(documents)
    for r in mixed.collect():
        source = r["document"]["source"]
        assert (r["size"], r["source_size"]) == (len(WORD.findall(r["document"]["text"] or "")), sizes[source])
        assert r["target"] == pytest.approx(targets[source]) and 0 <= r["copies"] <= 3
        taken[source] += r["copies"] * r["size"]
    for s in names:
        assert abs(taken[s] - targets[s]) <= max(len(WORD.findall(t or "")) for _, t, source in rows if source == s)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
