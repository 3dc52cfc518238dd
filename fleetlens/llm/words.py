"""Splitting Arrow columns of text into words and hashing them, a batch at a time.

All functions work on whole texts. NULL texts count as empty. They run inside Spark tasks
(`mapInArrow`), where each distinct word of a slice is hashed once.
"""

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so that a task's memory stays small.
SLICE_BYTES = 4 << 20

_UPPER = bytes(range(65, 91))
#: Byte table that lower-cases A-Z.
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
#: Byte table that lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
ALPHANUMERIC = bytes(
    b if b >= 128 or chr(b).isdigit() or chr(b).isalpha() else 32 for b in LOWER
)

_RANDOM = np.random.default_rng(20240430)
_BYTE_CODES = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _RANDOM.integers(0, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64; one to one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, texts: pa.Array | None = None, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `limit` bytes; a longer text is alone.

    The texts are the column `text` unless given.
    """
    texts = batch.column("text") if texts is None else texts
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def string_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets (from 0) and the UTF-8 bytes of a string column; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def strings(offsets: np.ndarray, data) -> pa.Array:
    """A string column over existing bytes."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


class Words(NamedTuple):
    """The words of a slice of texts: text i has codes[bounds[i]:bounds[i + 1]] into the vocabulary."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return string_hashes(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, table: bytes | None = None) -> Words:
    """Words between the ASCII spaces 0x20 and 0x09 to 0x0D, after mapping bytes through `table`."""
    offsets, data = string_parts(texts)
    lists = pc.ascii_split_whitespace(strings(offsets, data.tobytes().translate(table)))
    flat = lists.flatten()
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(full)])
    bounds = before[lists.offsets.to_numpy()]
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return Words(bounds, coded.indices.to_numpy(), coded.dictionary)


def string_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit polynomial hash of each string's bytes; 64 random bits stand for each byte."""
    offsets, data = string_parts(values)
    sizes = np.diff(offsets)
    out = np.zeros(len(sizes), np.uint64)
    if len(data):
        powers = np.cumprod(np.full(int(sizes.max()), _BASE), dtype=np.uint64)
        place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        some = sizes > 0
        out[some] = np.add.reduceat(_BYTE_CODES[data] * powers[place], offsets[:-1][some])
    return mix(out + sizes.astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` hashes, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * _PLACES[k]
    return mix(total)


def window_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts with the given word bounds: which runs of `size` words lie within one text, and whose."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    return np.arange(len(owner)) - np.repeat(ends - counts, counts) + bounds[:-1][owner], owner
