"""Fill-in-the-middle examples: cut texts in three and move the middle to the end.

A text is cut at the ends of units (a word with the white space before it, or the white space that
ends the text). The bytes of many texts are coded by character class and indexed in a wavelet
matrix. Its rank queries count the characters and word ends before any byte, so the cut after the
k-th unit is found by bisection on ranks, for all texts at once.
"""

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.llm.words import slices, string_parts, strings

#: What stands before the prefix, the suffix and the middle. A text that holds one is left plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Percent of the texts that are cut, and percent of those with the suffix before the prefix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80

#: The class of a byte: it starts a character; it is part of a word; it ends a run of its kind.
STARTS, IN_WORD, ENDS = 4, 2, 1
CLASS_BITS = 3
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


class WaveletMatrix:
    """Counts how often codes occur before a place, in a fixed number of steps for each count."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            high = (codes >> bit & 1).astype(bool)
            marks = np.zeros(len(codes) // 64 + 1, np.uint64)
            packed = np.packbits(high, bitorder="little")
            marks.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])
            self.levels.append((marks, before, len(codes) - int(before[-1])))
            codes = np.concatenate([codes[~high], codes[high]])

    def rank(self, code: int, depth: int, ends: np.ndarray) -> np.ndarray:
        """For each end, how many codes before it have `code` as their first `depth` bits."""
        low, high = np.zeros_like(ends), ends
        for level, (marks, before, zeros) in enumerate(self.levels[:depth]):
            ones = [before[i >> 6] + np.bitwise_count(marks[i >> 6] & ((np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)))
                    for i in (low, high)]
            if code >> (depth - 1 - level) & 1:
                low, high = zeros + ones[0], zeros + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return high - low


class Units:
    """The units of a slice of texts, by the ranks of character classes."""

    def __init__(self, texts: pa.Array):
        self.offsets, data = string_parts(texts)
        visible = ~_SPACE[data]
        last = np.ones(len(data), bool)
        last[:-1] = visible[1:] != visible[:-1]
        full = np.diff(self.offsets) > 0
        last[self.offsets[1:][full] - 1] = True
        self.classes = WaveletMatrix((data & 0xC0 != 0x80) * np.uint8(STARTS) + visible * np.uint8(IN_WORD) + last * np.uint8(ENDS), CLASS_BITS)
        self.words = np.diff(self._word_ends(self.offsets))
        spaced = np.zeros(len(full), bool)
        spaced[full] = ~visible[self.offsets[1:][full] - 1]
        self.counts = self.words + spaced

    def characters(self, places: np.ndarray) -> np.ndarray:
        """How many characters start before each byte."""
        return self.classes.rank(STARTS >> 2, 1, places)

    def _word_ends(self, places: np.ndarray) -> np.ndarray:
        """How many words end before each byte: in a character of one byte, or in a longer one."""
        return sum(self.classes.rank(first | IN_WORD | ENDS, CLASS_BITS, places) for first in (STARTS, 0))

    def cut(self, units: np.ndarray) -> np.ndarray:
        """For each text, the byte after that many of its units."""
        low, high = self.offsets[:-1], self.offsets[1:]
        wanted = self._word_ends(low) + units
        ends = high
        while (low < high).any():
            half = (low + high) >> 1
            enough = self._word_ends(half) >= wanted
            low, high = np.where(enough | (low == high), low, half + 1), np.where(enough, half, high)
        return np.where(units > self.words, ends, low)


def _transform(part: pa.RecordBatch, cut_percent: int, suffix_first_percent: int) -> dict:
    texts = pc.fill_null(part.column("text"), "")
    units = Units(texts)
    h1, h2, h3, h4 = (part.column("draws").field(k).to_numpy() for k in range(4))
    first, second = h1 % (units.counts + 1), h2 % (units.counts + 1)
    a, b = units.cut(np.minimum(first, second)), units.cut(np.maximum(first, second))
    plain = (np.diff(units.offsets) == 0) | (h3 % 100 >= cut_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    suffix_first = h4 % 100 < suffix_first_percent

    data = memoryview(string_parts(texts)[1])
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    out, sizes = [], []
    for start, i, j, end, whole, turned in zip(units.offsets[:-1].tolist(), a.tolist(), b.tolist(), units.offsets[1:].tolist(),
                                               plain.tolist(), suffix_first.tolist()):
        if whole:
            out.append(data[start:end])
        else:
            before, after = (marks[0], data[start:i]), (marks[1], data[j:end])
            out += [*after, *before] if turned else [*before, *after]
            out += [marks[2], data[i:j]]
        sizes.append(end - start + (0 if whole else sum(map(len, marks))))
    chars = [units.characters(places) for places in (units.offsets[:-1], a, b)]
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    return {
        "n": units.counts.astype(np.int64), "form": pa.array(form.tolist(), pa.string()),
        "prefix_chars": pa.array(chars[1] - chars[0], pa.int64(), mask=plain),
        "middle_chars": pa.array(chars[2] - chars[1], pa.int64(), mask=plain),
        "output": strings(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), b"".join(out)),
    }


def fill_in_middle(
    documents: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Turn documents (doc_id, text and any other columns) into fill-in-the-middle examples.

    Returns one row per input row: `document` (struct of all columns but the text), `n` (units),
    `form`, `prefix_chars`, `middle_chars` (characters, NULL for plain texts) and `output`.
    Form 'psm' has the prefix first, 'spm' the suffix, and 'plain' is the text as it was.

    The cuts depend on the seed and doc_id only, so equal rows give equal results and reruns
    agree. NULL texts count as empty; empty texts stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    others = F.struct(*[c for c in documents.columns if c != "text"])
    rows = documents.select(others.alias("document"), "text", F.struct(*draws).alias("draws"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict(
                    {"document": part.column("document")} | _transform(part, cut_percent, suffix_first_percent))

    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(
        examples, f"document {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    # The parts are made once: the function runs over an array that holds them.
    return F.when(form == "plain", output).otherwise(F.get(F.transform(F.array(parts), lambda p: F.when(
        form == "psm", F.concat(p[1], p[3], p[2])).otherwise(F.concat(p[2], p[3], p[1]))), F.lit(0)))


def middle_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Make an example of every text of the `documents` table, and rebuild the text from it.

    Returns doc_id, n, form, prefix_chars, middle_chars, and the SHA-256 of the example
    (output_sha256) and of the rebuilt text (restored_sha256).
    """
    found = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "document.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
