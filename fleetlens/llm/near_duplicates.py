"""Near-duplicate documents by MinHash bands and odd sketches.

1. Each text becomes a set of word shingles. Texts with equal sets form a class, and only the
   classes go on.
2. MinHash values, in bands, put similar sets into common buckets.
3. An odd sketch folds a set's smallest hashes into a bitmap of parities. The number of ones in
   the XOR of two sketches tells how many hashes differ, and so how similar the sets are.
4. Every member of a bucket is compared with the bucket's smallest and largest id. Pairs whose
   sketches are close enough are confirmed on the full sets, and links give components.
5. Where a bucket still spans several components, the members outside its largest one are
   compared with all others, sketch against sketch, in blocks of bounded size. New links are
   confirmed and join the components.

Comparing everyone with two members first makes step 5 small even if a bucket holds a large
group of copies. No step emits the pairs of a group.
"""

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.words import LOWER, mix, slices, split_words, windows
from fleetlens.plans.storage import run_dir

HASHES = 256
#: Hashes of a set that its sketch folds, and the sketch's bits.
SAMPLE, SKETCH_BITS = 1024, 2048
#: Allowance for a sampled set's similarity estimate; sets up to SAMPLE hashes need none.
MARGIN = 0.05
#: Chance to miss a pair exactly at the threshold, at most.
MISS = 1e-4
#: Members of a bucket that are compared with each other in one step, at most about.
BLOCK = 512

#: A document's number in `keep_one_of_each`, beside its own columns.
_NUMBER = "number of the document"

_RANDOM = np.random.default_rng(8)
_XOR = _RANDOM.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_TIMES = _RANDOM.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)


def band_rows(percent: int) -> int:
    """Most MinHash values per band that find similar pairs with a chance of 1 - MISS."""
    level = percent / 100
    return max(r for r in range(1, 17) if r == 1 or (1 - level**r) ** (HASHES // r) <= MISS)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of runs of `size` words, ascending; fewer words are one run."""
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


def _bands(shingles: np.ndarray, rows: int) -> np.ndarray:
    short = (shingles >> np.uint64(16)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 4096):
        np.minimum(least, ((short[start : start + 4096] ^ _XOR) * _TIMES).min(axis=1), out=least)
    count = HASHES // rows
    values = least[: count * rows].astype(np.uint64).reshape(count, rows)
    keys = np.arange(count, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(31) + values[:, k])
    return keys.view(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    bits = np.bincount((mix(shingles[:SAMPLE]) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((bits & 1).astype(np.uint8)).tobytes()


def _signatures(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    rows = band_rows(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), LOWER)
                hashes, out = words.hashes(), []
                for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                    found = shingle_set(hashes[start:end], shingle)
                    digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    out.append((len(found), digest, _sketch(found), _bands(found, rows)) if len(found) else (0, None, None, None))
                sizes, digests, sketches, bands = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "sketch", "bands"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, sketch binary, bands array<long>"
    )


def _similarity(size_a, size_b, ones, corrected: bool) -> np.ndarray:
    """Similarity of two sets from the ones in the XOR of their sketches.

    The ones are at most the number of differing hashes; `corrected` adds those that cancelled.
    Of the smaller set, only the hashes in the range of the larger one's sample can be common.
    """
    small, large = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    differ = ones.astype(float)
    if corrected:
        differ = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-9))
    sample = np.minimum(large, SAMPLE)
    common = (np.minimum(small, SAMPLE) + sample - differ) / 2
    return common / np.maximum(sample + small * (sample / large) - common, 1e-9)


def _close(size_a, size_b, ones, level: float) -> np.ndarray:
    """Which pairs may reach `level`."""
    allowance = np.where(np.maximum(size_a, size_b) > SAMPLE, MARGIN, 0)
    return _similarity(size_a, size_b, ones, corrected=False) >= level - allowance - 1e-9


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def _filter_pairs(pairs: DataFrame, classes: DataFrame, level: float) -> DataFrame:
    """The pairs (a, b) whose sketches are close."""
    side = lambda name: classes.select(
        F.col("doc_id").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = _sketches(batch.column("sketch_a")), _sketches(batch.column("sketch_b"))
                ones = np.bitwise_count(a ^ b).sum(axis=1)
                close = _close(batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy(), ones, level)
                yield batch.select(["a", "b"]).filter(pa.array(close))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(keep, "a long, b long")


def _confirm(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column("text_a")):
                both = pa.concat_arrays([part.column("text_a"), part.column("text_b")])
                words, n = split_words(both, LOWER), part.num_rows
                hashes = words.hashes()
                sets = [shingle_set(hashes[s:e], shingle) for s, e in zip(words.bounds[:-1], words.bounds[1:])]
                common = np.array([len(np.intersect1d(sets[i], sets[n + i], assume_unique=True)) for i in range(n)])
                total = np.array([len(sets[i]) + len(sets[n + i]) for i in range(n)]) - common
                yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * total))

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(keep, "a long, b long")


def _compare_blocks(members: DataFrame, level: float) -> DataFrame:
    """Close pairs of different components within each block of rows (key, left_block, right_block).

    Rows with `right` set are compared with those without. Of the pairs that are clearly similar,
    only the most similar one per row and component is returned; of those near the threshold, all.
    """

    def compare(group: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        right = group.column("right").to_numpy(zero_copy_only=False)
        ids, parts, sizes = (group.column(c).to_numpy() for c in ("id", "component", "n_shingles"))
        sketches = _sketches(group.column("sketch").combine_chunks())
        left = np.flatnonzero(~right)
        for i in np.flatnonzero(right):
            ones = np.bitwise_count(sketches[left] ^ sketches[i]).sum(axis=1)
            close = (parts[left] != parts[i]) & _close(sizes[left], sizes[i], ones, level)
            if close.any():
                found, ones = left[close], ones[close]
                similar = _similarity(sizes[found], sizes[i], ones, corrected=True)
                order = np.lexsort((-similar, parts[found]))
                best = np.zeros(len(found), bool)
                best[order[np.unique(parts[found][order], return_index=True)[1]]] = True
                found = found[best | (similar < level + MARGIN)]
                yield np.minimum(ids[found], ids[i]), np.maximum(ids[found], ids[i])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rest = ["key", "left_block", "right_block"], None
        for batch in _and_end(batches):
            table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([batch])])
            if table is None or not table.num_rows:
                continue
            keys = np.stack([table.column(c).to_numpy() for c in names])
            cuts = np.concatenate([[0], np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1, [table.num_rows]])
            last = len(cuts) - 1 if batch is None else len(cuts) - 2
            found = [pair for s, e in zip(cuts[:last], cuts[1 : last + 1]) for pair in compare(table.slice(s, e - s))]
            rest = table.slice(cuts[last]) if batch is not None else None
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return members.repartition("key", "left_block", "right_block").sortWithinPartitions(
        "key", "left_block", "right_block").mapInArrow(rows, "a long, b long")


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _rest_of_buckets(buckets: DataFrame, found: DataFrame, classes: DataFrame, level: float) -> DataFrame:
    """Close pairs between components that share a bucket."""
    placed = buckets.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("members"), F.count("*").alias("parts")
    ).where("parts > 1").select("key", F.col("largest.component").alias("largest"), "members",
                                (F.col("members") - F.col("largest.n")).alias("others"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    members = placed.join(mixed, "key")
    left = members.select("key", "id", "component", F.lit(False).alias("right"), own("members").alias("left_block"),
                          F.explode(every("others")).alias("right_block"))
    right = members.where("component != largest").select(
        "key", "id", "component", F.lit(True).alias("right"), F.explode(every("members")).alias("left_block"),
        own("others").alias("right_block"))
    sketches = classes.select(F.col("doc_id").alias("id"), "n_shingles", "sketch")
    return _compare_blocks(left.union(right).join(sketches, "id"), level)


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets are similar by at least `percent`.

    Words stand between ASCII spaces, with A-Z in lower case. Returns doc_id, n_shingles and
    component_id (long: the smallest doc_id that links reach), one row per input row. Texts
    without words are linked with nothing. Rows with equal doc_id count as one document.
    """
    spark, level = documents.sparkSession, percent / 100
    root = run_dir(spark, "near_duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    signed = stored(_signatures(documents, shingle, percent), "signatures")
    first = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    first = stored(first, "classes")
    classes = signed.join(first, (F.col("doc_id") == F.col("class_id")) & (signed.digest == first.digest), "left_semi")

    in_bands = classes.select(F.col("doc_id").alias("id"), F.explode("bands").alias("key"))
    shared = in_bands.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least != most")
    buckets = stored(in_bands.join(shared, "key"), "buckets")
    texts = stored(
        documents.select(F.col("doc_id").cast("long"), "text").join(
            buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")

    pivots = buckets.select("id", F.explode(F.array("least", "most")).alias("pivot")).where("id != pivot").select(
        F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    links = stored(_confirm(_filter_pairs(pivots, classes, level), texts, shingle, percent), "links")
    found = connected_components(links)
    more = _rest_of_buckets(buckets.select("key", "id"), found, classes, level).distinct()
    links = links.union(stored(_confirm(more, texts, shingle, percent), "more_links"))
    found = connected_components(links).withColumnRenamed("id", "class_id")

    return (
        signed.select("doc_id", "n_shingles", "digest").join(first, "digest", "left").join(found, "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
    )


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies in the `documents` table: three-word shingles, similarity of 85 % or more.

    Returns doc_id, n_shingles, component_id and kept (the component's smallest doc_id stays).
    """
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """The rows of `documents` without near copies: five-word shingles, similarity of 80 % or more.

    Of a group of copies the smallest doc_id stays, and of several rows with that doc_id the first by
    text. Texts without words are no copies of each other. Rows without a doc_id are documents of
    their own, and stay only if no document with one is a copy of theirs.
    """
    root = run_dir(spark, "keep_one")
    # The numbers must not change between the steps, so the rows without doc_id are written with them.
    lost = documents.where("doc_id is null").withColumn(_NUMBER, F.monotonically_increasing_id() + F.lit(1 << 62))
    lost.write.parquet(f"{root}/lost")
    numbered = documents.where("doc_id is not null").withColumn(_NUMBER, F.col("doc_id").cast("long")).unionByName(
        spark.read.schema(lost.schema).parquet(f"{root}/lost"))
    found = near_duplicates(numbered.select(F.col(_NUMBER).alias("doc_id"), "text"))
    found.groupBy("doc_id").agg(F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count("*").alias("rows")).where(
        "copy or rows > 1").write.parquet(f"{root}/found")
    found = spark.read.parquet(f"{root}/found").withColumnRenamed("doc_id", _NUMBER)
    kept = numbered.join(found.where("copy").select(_NUMBER), _NUMBER, "left_anti")
    again = found.where("not copy and rows > 1").select(_NUMBER)
    # Only rows whose doc_id occurs again are brought together to keep one.
    first = F.row_number().over(Window.partitionBy(_NUMBER).orderBy("text"))
    one = kept.join(again, _NUMBER, "left_semi").withColumn("place of the row", first).where("`place of the row` = 1")
    return kept.join(again, _NUMBER, "left_anti").select(*documents.columns).union(one.select(*documents.columns))
