"""Statistics of whole texts: counts of words, symbols, letters and repetitions, per document."""

import numpy as np
import pyarrow as pa

from fleetlens.llm.words import mix, split_words, string_parts, strings, window_starts, windows

_BYTES = np.arange(256)
_CLASSES = {
    "n_chars": (_BYTES & 0xC0) != 0x80,
    "n_space": np.isin(_BYTES, [32, *range(9, 14)]),
    "n_feeds": _BYTES == 10,
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "n_upper": (_BYTES >= 65) & (_BYTES <= 90),
    "n_digits": (_BYTES >= 48) & (_BYTES <= 57),
    "n_marks": np.isin(_BYTES, list(b"!?\"'()[]{}=_+@/\\~^:;")),
    "n_stops": np.isin(_BYTES, list(b".,")),
}


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many `flags` are set between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _repeats(owner: np.ndarray, codes: np.ndarray, texts: int) -> np.ndarray:
    """How many codes of each text equal an earlier one of the same text."""
    if not len(codes):
        return np.zeros(texts, np.int64)
    size = int(codes.max()) + 1
    pairs = np.sort(owner * size + codes)
    return np.bincount(pairs[1:][pairs[1:] == pairs[:-1]] // size, minlength=texts)


def _repeated_words(bounds: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of `size` words that occurs twice or more in their text."""
    starts, owner = window_starts(bounds, size)
    key = windows(hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    key = mix(key + owner.astype(np.uint64))
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    out = np.zeros(len(hashes), bool)
    if len(twice):
        hit = starts[twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key]
        for k in range(size):
            out[hit + k] = True
    return out


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text; all are 0 for a NULL or empty one.

    `n_dup_lines` counts lines that hold a word and equal an earlier line of the text;
    `n_repeat_words` counts words in three-word runs that occur twice or more in the text,
    first occurrence included; `n_stutter` counts words equal to the word before them.
    """
    offsets, data = string_parts(texts)
    n = len(texts)
    spectrum = np.zeros((n, 256), np.int64)
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        spectrum[i] = np.bincount(data[start:end], minlength=256)
    out = {name: spectrum[:, of].sum(axis=1) for name, of in _CLASSES.items()}
    out["word_chars"] = out["n_chars"] - out["n_space"]

    words = split_words(texts)
    owner = np.repeat(np.arange(n), words.counts)
    out["n_words"] = words.counts
    out["n_repeat_words"] = per_text(_repeated_words(words.bounds, words.hashes(), 3), words.bounds)
    out["n_distinct"] = words.counts - _repeats(owner, words.codes, n)
    stutter = np.zeros(len(owner), bool)
    stutter[1:] = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    out["n_stutter"] = per_text(stutter, words.bounds)

    # Lines end before a line feed or at the end of their text.
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([offsets[1:], feeds]))
    of_text = np.repeat(np.arange(n), out["n_feeds"] + 1)
    filled = np.flatnonzero(~_CLASSES["n_space"][data])
    full = np.searchsorted(filled, ends) > np.searchsorted(filled, starts)
    bodies = strings(np.concatenate([[0], np.cumsum(ends - starts)]), data[data != 10].tobytes())
    codes = bodies.dictionary_encode().indices.to_numpy()
    out["n_lines"] = np.bincount(of_text[full], minlength=n)
    out["n_dup_lines"] = _repeats(of_text[full], codes[full], n)
    return out
