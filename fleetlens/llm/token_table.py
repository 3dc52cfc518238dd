"""Token ids as directly addressable codes: any token can be read without decoding its block.

A segment holds the ids of consecutive documents. Each id is cut into chunks of `CHUNK_BITS`
bits, lowest first. Level 0 stores the lowest chunk of every id, level 1 the next chunk of the
ids that need one, and so on. A bitmap per level marks the ids that continue on the next level,
and a rank directory holds the number of marks before each block of `RANK_BLOCK` ids. Token i of
level 0 is therefore found on level 1 at the rank of i, with one directory entry and the bits of
one block.

Segments are the rows of a Parquet table (columns of `SEGMENT`), so writing is committed by
Spark and retried tasks leave nothing behind. A small second table, with one row per written
partition, holds the number of tokens before each partition.
"""

import os
import zlib
from functools import lru_cache
from typing import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from fleetlens.llm.words import slices, string_parts, strings
from fleetlens.plans.storage import run_dir

CHUNK_BITS = 8
LEVELS = 4
RANK_BLOCK = 512
#: A segment is closed once it holds this many tokens; one document is never split.
SEGMENT_TOKENS = 1 << 20
#: Distinct pieces of text whose ids a Python worker remembers.
REMEMBERED = 1_000_000
#: Pieces that are encoded as one text; the tokenizer is slower on longer ones.
LINES = 200

SEGMENT = (
    "part int, segment int, start_in_part long, tokens long, doc_ids array<long>, doc_tokens array<long>, "
    + ", ".join(f"chunks{k} binary, more{k} binary, rank{k} binary" for k in range(LEVELS))
)


def encode_levels(ids: np.ndarray) -> dict[str, bytes]:
    """The levels of a segment: chunks, continuation bitmaps and rank directories."""
    out, rest = {}, ids.astype(np.uint32)
    for k in range(LEVELS):
        above = rest >> np.uint32(CHUNK_BITS)
        more = above > 0
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.int64) if len(more) else []
        out[f"chunks{k}"] = (rest & np.uint32((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes()
        out[f"more{k}"] = np.packbits(more).tobytes()
        out[f"rank{k}"] = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4").tobytes() if len(more) else b""
        rest = above[more]
    return out


def decode_levels(levels: Mapping[str, bytes]) -> np.ndarray:
    """All ids of a segment, in order."""
    ids = np.zeros(0, np.uint32)
    for k in reversed(range(LEVELS)):
        level = np.frombuffer(levels[f"chunks{k}"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(levels[f"more{k}"], np.uint8), count=len(level)).astype(bool)
        level[more] |= ids << np.uint32(CHUNK_BITS)
        ids = level
    return ids


def token_at(levels: Mapping[str, bytes], i: int) -> int:
    """Token `i` of a segment, reading one chunk and one rank block per level."""
    value = 0
    for k in range(LEVELS):
        value |= levels[f"chunks{k}"][i] << (CHUNK_BITS * k)
        bits = levels[f"more{k}"]
        if not bits[i >> 3] >> (7 - (i & 7)) & 1:
            break
        block = i // RANK_BLOCK
        first = int.from_bytes(levels[f"rank{k}"][4 * block : 4 * block + 4], "little")
        start = block * RANK_BLOCK // 8
        before = int.from_bytes(bits[start : (i >> 3) + 1], "big") >> (8 - (i & 7))
        i = first + before.bit_count()
    return value


_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[[*b".,;:!?"]] = True


class Encoder:
    """Encodes whole texts with a byte-level BPE tokenizer, each distinct piece of text once.

    Such a tokenizer never joins a space to what stands before it, so a text may be cut before
    a space that has a visible ASCII character on either side, and around a line feed that has one on
    both. Nor does it join punctuation to a letter before it. Pieces recur, whole texts don't.

    The tokenizer's added tokens, such as an end-of-text marker, are found before the rest is split,
    and so change how spaces beside them are joined. A text that holds one is never cut.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.feed = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, most of them as lines of one text: a line feed between a visible
        character and a space is always a token of its own."""
        lines = [p for p in pieces if not (p[p[0] == " " :] or " ")[0].isspace() and not p[-1].isspace() and "\n" not in p]
        for token in self.added:
            lines = [p for p in lines if token not in p]
        if lines:
            texts = ["\n".join(lines[k : k + LINES]) for k in range(0, len(lines), LINES)]
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array([*f.ids, self.feed], np.uint32) for f in found])
            ends = np.flatnonzero(ids == self.feed)
            raw = ids.tobytes()
            for line, start, end in zip(lines, [0, *(4 * ends[:-1] + 4).tolist()], (4 * ends).tolist()):
                self.known[line] = raw[start:end]
        others = [p for p in pieces if p not in self.known]
        for piece, found in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, np.uint32).tobytes()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        offsets, data = string_parts(texts)
        visible = (data > 32) & (data < 127)
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            cut[1:-2] = (data[1:-1] == 32) & (visible[:-2] | visible[2:])
            feeds = np.flatnonzero((data[1:-1] == 10) & visible[:-2] & visible[2:]) + 1
            cut[feeds] = cut[feeds + 1] = True
            cut[1:-1] |= _STOP[data[1:]] & _LETTER[data[:-1]]
        for token in self.added:
            for i in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                cut[offsets[i] : offsets[i + 1]] = False
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        coded = strings(cuts, data.tobytes()).dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:  # frequent pieces are in this slice too
            self.known = {p: self.known[p] for p in pieces if p in self.known}
        self._learn([p for p in pieces if p not in self.known])
        found = [self.known[p] for p in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        starts = (np.cumsum(sizes) - sizes)[codes]
        ids = flat[np.arange(int(ends[-1])) + np.repeat(starts - ends + lengths, lengths)]
        return ids, np.diff(np.concatenate([[0], ends])[np.searchsorted(cuts, offsets)])


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> Encoder:
    """The encoder of this Python worker, which serves one task after another."""
    return Encoder(tokenizer)


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode all documents in ascending doc_id order and write them under the new folder `path`.

    `tokenizer` is the tokenizer's JSON. NULL texts are empty; `end_id` follows every document.
    Rows with equal doc_id are all written, in the order of their texts; rows without a doc_id
    come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment, written = worker_encoder(tokenizer), 0, 0, 0
        waiting: list[tuple[list, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate([w[2] for w in waiting])
            row = {
                "part": part, "segment": segment, "start_in_part": written, "tokens": len(ids),
                "doc_ids": [i for w in waiting for i in w[0]],
                "doc_tokens": np.concatenate([w[1] for w in waiting]),
            } | encode_levels(ids)
            types = {"part": pa.int32(), "segment": pa.int32(), "start_in_part": pa.int64(), "tokens": pa.int64(),
                     "doc_ids": pa.list_(pa.int64()), "doc_tokens": pa.list_(pa.int64())}
            return pa.RecordBatch.from_pydict({k: pa.array([v], types.get(k, pa.binary())) for k, v in row.items()})

        for batch in batches:
            for rows in slices(batch):
                ids, counts = encoder(rows.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                part = rows.column("part")[0].as_py()
                waiting.append((rows.column("doc_id").to_pylist(), counts + 1, ids))
                size = sum(len(w[2]) for w in waiting)
                if size >= SEGMENT_TOKENS:
                    yield close()
                    segment, written, waiting = segment + 1, written + size, []
        if waiting:
            yield close()

    spark = documents.sparkSession
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode, SEGMENT)
        .write.option("compression", "zstd").parquet(f"{path}/segments")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (
        spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("tokens").alias("tokens"))
        .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
        .write.parquet(f"{path}/parts")
    )


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments under `path`, each with the number of tokens before it as `start`."""
    parts = spark.read.parquet(f"{path}/parts")  # one row per written partition
    return (
        spark.read.schema(SEGMENT).parquet(f"{path}/segments").join(F.broadcast(parts), "part")
        .withColumn("start", F.col("part_start") + F.col("start_in_part"))
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, decoded from the segments.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (CRC-32 of
    its ids as little-endian 32-bit integers), all long, and its ids as `token_ids` (binary,
    the same bytes).
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = decode_levels(row).astype("<u4")
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                stored = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["start"] + ends - sizes,
                    "n_tokens": sizes, "ids_crc32": pa.array([zlib.crc32(b) for b in stored], pa.int64()),
                    "token_ids": pa.array(stored, pa.binary()),
                })

    return read_segments(spark, path).select(
        "start", "doc_ids", "doc_tokens", *(f"{name}{k}" for k in range(LEVELS) for name in ("chunks", "more"))
    ).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, token_ids binary")


def encode_documents(spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write `documents` as a new token table in the cluster's shared folder and read it back.

    The tokenizer is `byte_bpe_50k.json` in `tokenizer_dir`, which defaults to the folder that
    the environment variable TOKENIZER_DIR names. Documents end with id 2.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = run_dir(spark, "token_table")
    write_tokens(documents, tokenizer, 2, path)
    return read_documents(spark, path)


def token_table(spark: SparkSession, tables: str) -> DataFrame:
    """Position, length and checksum of every document's tokens, read back from the token table."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return encode_documents(spark, documents).drop("token_ids")


def tokenise(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """The tokens of `documents` and their positions, after writing them as a token table."""
    return encode_documents(spark, documents)
