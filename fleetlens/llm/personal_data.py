"""Personal data in texts: confirmed formats, and look-alikes chosen by gradient-boosted trees.

Four kinds are found by their format and confirmed by their digits: e-mail addresses, IP
addresses, payment card numbers and phone numbers. Broad generators also propose anything with an
`@` and, within runs of digits, every number that starts and ends with a group, overlaps included.
Boosted trees learn from the format and context of the candidates which ones coincide with confirmed
data. What confirms a candidate is hidden from them: a phone number's plus sign, the check digit of a
card, the range of an IP address's parts, the dots of a mail domain. So candidates without it that
look alike and stand between the same words score as high. Those above their kind's threshold are
added, such as a phone number without a plus sign or a card number with a mistyped digit.

Everything is DataFrame operations; the trees become a SQL expression.
"""

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.plans.storage import run_dir

KINDS = ("email", "ip", "card", "phone")
#: Formats of each kind. Each is the leftmost longest match. The conditions before the first
#: character and the possessive quantifiers only keep long texts from being searched repeatedly.
FORMATS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
#: Numbers that touch letters are parts of codes and aren't proposed.
CANDIDATES = r"(?<![^\s@])[^\s@]++@[^\s@]++|(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![A-Za-z])"
#: Most digits of a proposed number.
MOST_DIGITS = 19
#: Most candidates that the trees are fitted on; all of them set the threshold.
TRAINING_CANDIDATES = 20_000
#: Share of a kind's candidates above its threshold that must be confirmed data.
PRECISION = 0.95
#: The words around a candidate are told apart by hash, in this many buckets for each kind.
BUCKETS = 512
#: Examples that a bucket's share of confirmed data is mixed with, at the share of the whole kind.
PRIOR = 10

_SPAN = "array<struct<start:int,end:int,value:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order: start and end (code points, exclusive) and value."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(end.alias("end"), F.when(part["value"].isNull(), state["out"]).otherwise(
            F.concat(state["out"], found)).cast(_SPAN).alias("out"))

    first = F.struct(F.lit(0).alias("end"), F.array().cast(_SPAN).alias("out"))
    found = F.aggregate(parts, first, step, lambda state: state["out"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _confirmed(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^(0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(\.|$)){4}$"),
        "card": size.between(12, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": size.between(9, 15),
    }[kind]


def _features(text: Column, span: Column, kind: Column) -> Column:
    """`format`, the form of a candidate as numbers, and `words`, the buckets of up to two words before and one after it."""
    value = span["value"]
    count = lambda allowed: F.length(F.regexp_replace(value, f"[^{allowed}]", ""))
    start = F.greatest(span["start"] - 40, F.lit(0))
    # The plus sign of a phone number is hidden.
    before = F.regexp_replace(F.substring(text, start + 1, span["start"] - start), r"\+$", "")
    after = F.substring(text, span["end"] + 1, F.lit(24))
    words = F.concat(F.slice(F.reverse(F.regexp_extract_all(before, F.lit(r"\p{L}+"), F.lit(0))), 1, 2),
                     F.slice(F.regexp_extract_all(after, F.lit(r"\p{L}+"), F.lit(0)), 1, 1))
    return F.struct(
        F.array(*(c.cast("double") for c in (
            kind, F.length(value), count("0-9"), F.when(kind == 0, 0).otherwise(count(".")), count(" "), count("-"), count("()"),
            count("A-Za-z"), before.rlike("[A-Za-z0-9]$"), after.rlike("^[A-Za-z0-9]")))).alias("format"),
        F.transform(words, lambda w: F.pmod(F.xxhash64(F.lower(w)), F.lit(BUCKETS)).cast("int")).alias("words"))


def _numbers(run: Column) -> Column:
    """All spans of a run of digit groups that start and end with a group and have 7 to 19 digits."""
    groups = _matches(run["value"], r"\(?[0-9]+")
    value = lambda first, last: F.substring(run["value"], first["start"] + 1, last["end"] - first["start"])
    spans = F.flatten(F.transform(groups, lambda first, i: F.transform(
        F.slice(groups, i + 1, F.lit(MOST_DIGITS)), lambda last: F.struct(
            (run["start"] + first["start"]).alias("start"), (run["start"] + last["end"]).alias("end"),
            value(first, last).alias("value")))))
    return F.filter(spans, lambda s: F.length(_digits(s["value"])).between(7, MOST_DIGITS))


def find_spans(documents: DataFrame) -> DataFrame:
    """doc_id, confirmed spans and candidates of each row; none for NULL and empty texts.

    A candidate is `known` if it coincides with confirmed data, and `free` if it overlaps none.
    """
    text = F.coalesce("text", F.lit(""))

    def of_kind(number: int) -> Column:
        matches = F.filter(_matches(text, FORMATS[number]), lambda s: _confirmed(KINDS[number], s["value"]))
        return F.transform(matches, lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    found = map(of_kind, range(len(KINDS)))
    runs = documents.select("doc_id", text.alias("text"), F.array_sort(F.concat(*found)).alias("confirmed"),
                            _matches(text, CANDIDATES).alias("runs"))
    spans = runs.select("doc_id", "text", "confirmed", F.flatten(F.transform("runs", lambda r: F.when(
        r["value"].contains("@"), F.array(r)).otherwise(_numbers(r)))).alias("proposed"))
    digits = lambda s: F.length(_digits(s["value"]))
    kind = lambda s: F.when(s["value"].contains("@"), 0).when(s["value"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1).when(
        digits(s) >= 12, 2).otherwise(3)
    overlap = lambda s: F.exists("confirmed", lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
    # A confirmed phone number starts with a plus sign, which candidates leave out.
    same = lambda s: F.exists("confirmed", lambda c: (c["end"] == s["end"]) & (s["start"] - c["start"]).between(0, 1))
    return spans.select("doc_id", "confirmed", F.transform("proposed", lambda s: F.struct(
        s["start"].alias("start"), kind(s).alias("kind"), s["end"].alias("end"), _features(F.col("text"), s, kind(s)).alias("features"),
        F.when(s["value"].contains("@"), overlap(s)).otherwise(same(s)).alias("known"), (~overlap(s)).alias("free"),
        ((kind(s) == 2) & _confirmed("card", s["value"])).alias("valid"),
    )).alias("proposed"))


def tree_sql(description: str, features: str) -> str:
    """A fitted tree, given as its debug string, as a SQL expression over an array of features."""
    lines = iter([line.strip() for line in description.splitlines() if line.strip().startswith(("If", "Else", "Predict"))])

    def node() -> str:
        line = next(lines)
        if line.startswith("Predict"):
            return f"{float(line.split(':')[1])!r}D"
        _, number, _, limit = line[line.index("(") + 1 : -1].split()
        left = node()
        next(lines)  # the matching Else
        return f"CASE WHEN {features}[{number}] <= {float(limit)!r}D THEN {left} ELSE {node()} END"

    return node()


def _word_shares(rows: DataFrame) -> list[float]:
    """For each kind and bucket of words, the share of confirmed data among candidates beside such words."""
    counts = rows.select("kind", "label", F.explode(F.concat(F.array(F.lit(-1)), "features.words")).alias("word")).groupBy(
        "kind", "word").agg(F.sum("label").alias("hits"), F.count("*").alias("n")).collect()
    whole = {r["kind"]: r["hits"] / r["n"] for r in counts if r["word"] < 0}
    shares = [whole.get(kind, 0.0) for kind in range(len(KINDS)) for _ in range(BUCKETS)]
    for r in counts:
        if r["word"] >= 0:
            shares[r["kind"] * BUCKETS + r["word"]] = (r["hits"] + PRIOR * whole[r["kind"]]) / (r["n"] + PRIOR)
    return shares


def _numbered(shares: list[float], candidate: str) -> str:
    """SQL of the trees' features: the form of a candidate and the mean share of the words around it."""
    known = f"array({', '.join(f'{x!r}D' for x in shares)})"
    return f"""concat({candidate}features.format, array(coalesce(aggregate({candidate}features.words, 0D,
        (total, w) -> total + {known}[{candidate}kind * {BUCKETS} + w]) / nullif(size({candidate}features.words), 0), -1D)))"""


def train(proposed: DataFrame) -> tuple[list[float], str, list[int]] | None:
    """The shares of words, the trees' SQL over the array `features`, as a whole number, and a threshold
    for each kind; None if all candidates are alike.

    `proposed` has doc_id, start, kind, features and known. Words are counted in one half of the
    documents and the trees are fitted on a sample of the other, so that no candidate's own label
    is among its features. A threshold is the lowest score from which on at least `PRECISION` of
    all candidates of the kind are confirmed data.
    """
    draw = F.xxhash64("doc_id")
    rows = proposed.select("kind", "features", F.col("known").cast("double").alias("label"), (draw % 2 == 0).alias("counted"),
                           F.xxhash64("doc_id", "start", "features").alias("draw"))
    shares = _word_shares(rows.where("counted"))
    rows = rows.withColumn("features", F.expr(_numbered(shares, "")))
    path = f"{run_dir(proposed.sparkSession, 'personal_data')}/training"
    rows.where("not counted").orderBy("draw").limit(TRAINING_CANDIDATES).write.parquet(path)
    fitted = proposed.sparkSession.read.parquet(path)
    if fitted.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", maxIter=8, maxDepth=4, seed=4).fit(
        fitted.select("label", array_to_vector("features").alias("vector")))
    total = " + ".join(f"{w!r}D * ({tree_sql(t.toDebugString, 'features')})" for w, t in zip(model.treeWeights, model.trees))
    score = f"CAST(FLOOR(10000 * ({total})) AS BIGINT)"
    scored = rows.select("kind", F.expr(score).alias("score"), "label").groupBy("kind", "score").agg(
        F.sum("label"), F.count("*")).orderBy(F.desc("score")).collect()
    thresholds, seen = [(1 << 63) - 1] * len(KINDS), [(0.0, 0)] * len(KINDS)
    for kind, value, hits, count in scored:
        confirmed, total = seen[kind] = seen[kind][0] + hits, seen[kind][1] + count
        if confirmed >= PRECISION * total:
            thresholds[kind] = value
    return shares, score, thresholds


def _apart(spans: Column) -> Column:
    """Of overlapping spans the best: valid card numbers first, then by score, then the first and longest."""
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        (~s["valid"]).alias("invalid"), (-s["score"]).alias("rank"), s["start"].alias("start"), (-s["end"]).alias("last"),
        s["kind"].alias("kind"))))
    span = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), (-s["last"]).alias("end"))
    kind = "array<struct<start:int,kind:int,end:int>>"
    return F.array_sort(F.aggregate(ranked, F.array().cast(kind), lambda kept, s: F.when(
        F.exists(kept, lambda k: (k["start"] < -s["last"]) & (s["start"] < k["end"])), kept).otherwise(
        F.concat(kept, F.array(span(s)))).cast(kind)))


def personal_data(documents: DataFrame) -> DataFrame:
    """All personal data of each row of `documents`: doc_id, `confirmed` and `added`.

    Both are arrays of start, kind (place in `KINDS`) and end in code points, in order. Added
    spans overlap neither confirmed ones nor each other.
    """
    spark = documents.sparkSession
    path = f"{run_dir(spark, 'personal_data')}/spans"
    find_spans(documents).write.parquet(path)
    found = spark.read.parquet(path)
    # A card number with the right check digit need only look more like confirmed data than not.
    # Parts of confirmed data, and what reaches into it, are no examples of either side.
    trained = train(found.select("doc_id", F.explode("proposed").alias("c")).select("doc_id", "c.*").where("known or free"))
    if trained is None:
        return found.select("doc_id", "confirmed", _apart(F.expr(
            "transform(filter(proposed, c -> false), c -> struct(c.start, c.kind, c.end, c.valid, 0L AS score))")).alias("added"))
    shares, score, thresholds = trained
    free = F.expr(f"""transform(filter(proposed, c -> c.free), c -> struct(c.start AS start, c.kind AS kind, c.end AS end,
        c.valid AS valid, {_numbered(shares, 'c.')} AS features))""")
    likely = F.expr(f"""filter(transform(free, c -> struct(c.start AS start, c.kind AS kind, c.end AS end, c.valid AS valid,
        {score.replace('features[', 'c.features[')} AS score)),
        c -> c.score >= array({', '.join(f'{t}L' for t in thresholds)})[c.kind] OR (c.valid AND c.score > 0))""")
    found = found.select("doc_id", "confirmed", free.alias("free"))
    return found.select("doc_id", "confirmed", likely.alias("likely")).select("doc_id", "confirmed", _apart(F.col("likely")).alias("added"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in the `documents` table.

    Returns doc_id, n_email, n_ip, n_card, n_phone (confirmed), base_sha256 (of the confirmed
    spans as text) and spans (all, as kind:start:end, comma-joined).
    """
    found = personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.col("confirmed.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("confirmed")).cast("binary"), 256).alias("base_sha256"),
                        as_text(F.array_sort(F.concat("confirmed", "added"))).alias("spans"))
