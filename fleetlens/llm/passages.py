"""Passages that documents share, found by compact windows.

A text is a row of five-word shingles. Under a hash function, the Cartesian tree of the shingles'
hashes has a node for each position; the node's span is the longest stretch in which that position
holds the smallest hash. All stretches around the position within that span have the same min-hash,
so one compact window (position, span) stands for them.

Two passages of `MIN_WORDS` words or more that are similar enough have `RUN` shingles in a row in
common: a difference costs each of them at least four shingles, so there are few. The smallest hash of
that run is a node in both texts, its spans hold the run, and the `CONTEXT` shingles before or after
it are the same. So only spans of at least `RUN` shingles are kept (about 2 / RUN of all positions),
and texts with a passage in common always meet. Passages are then confirmed on the whole words of both.

A passage of many documents must not make a pair of each two of them. Equal texts count as one, and
each text is first compared with the smallest and largest text number among those it meets. Where a
text has no passage around the common run after that, or is linked with others than most of them,
the shingles around the run are held against those of all texts there, in blocks, and texts that have
enough of them in common are compared as a whole.
"""

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.words import LOWER, mix, slices, split_words, window_starts, windows
from fleetlens.plans.storage import run_dir

SHINGLE, MIN_WORDS, SIMILARITY = 5, 50, 0.8
WIDTH = MIN_WORDS - SHINGLE + 1
#: Shingles in a row that similar passages have in common at least, and those beside the smallest that
#: must be the same too: RUN has so many on one side of any place.
RUN, CONTEXT = 20, 10
#: So many places of a key are held against each other in one block; larger groups are cut into blocks.
BLOCK = 4096
#: Shingles on both sides of a place that are looked at: a passage holds one of fewer than 2 * `WIDTH` around some common run.
REACH = 2 * WIDTH
#: Stretches between two texts that are looked at in one step.
CELLS = 1 << 18
#: Spark's setting that deletes the shuffle files of a finished query at once.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PLACE_BITS = np.uint64(26)
#: Stands in place of a position in the row that tells which document has a text.
_WHOLE = -1


def compact_windows(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, and distance to the first and last shingle of its span, of each wide Cartesian tree node.

    `owner` tells which text a shingle belongs to; no span crosses texts. Of equal hashes the
    first counts as smaller.
    """
    n = len(hashes)
    if n < RUN:
        return (np.zeros(0, np.int64),) * 3
    # The smallest hash of every stretch of RUN shingles, with its position in the low bits.
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
    size = 1
    while size < RUN:
        step = min(size, RUN - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    least = least[owner[: n - RUN + 1] == owner[RUN - 1 :]]
    least = least[np.append(True, least[1:] != least[:-1])] if len(least) else least
    at = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    first = np.searchsorted(owner, owner[at])
    end = np.searchsorted(owner, owner[at], side="right")
    # The neighbours that bound a wide span are themselves nodes with wide spans.
    left, right, stack = first.tolist(), end.tolist(), []
    places, values, texts = at.tolist(), least.tolist(), first.tolist()
    for i, (place, value, text) in enumerate(zip(places, values, texts)):
        while stack and (texts[stack[-1]] != text or values[stack[-1]] > value):
            j = stack.pop()
            if texts[j] == text:
                right[j] = place
        if stack:
            left[i] = places[stack[-1]] + 1
        stack.append(i)
    return at, at - np.array(left, np.int64), np.array(right, np.int64) - 1 - at


def _outer(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the ascending positions to keep: where a key returns within `CONTEXT` again and again,
    the text between repeats itself, and the first and last position stand for all."""
    order = np.argsort(keys, kind="stable")
    near = (np.diff(keys[order]) == 0) & (np.diff(at[order]) <= CONTEXT)
    out = np.ones(len(at), bool)
    out[order[1:-1]] = ~(near[:-1] & near[1:])
    return out


def _windows(documents: DataFrame) -> DataFrame:
    """The compact windows of each text, with the text's hash as `id`, and one row for each document
    (`at` is `_WHOLE`): `key` is its doc_id and `after` its last shingle.

    Of a window, `before` and `after` count up to `RUN` - 1, which tells whether two have a run in common.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), LOWER)
                large = np.flatnonzero(words.counts >= MIN_WORDS)
                if not len(large):
                    continue
                starts, owner = window_starts(words.bounds, SHINGLE)
                long = words.counts[owner] >= MIN_WORDS
                starts, owner = starts[long], owner[long]
                shingles = windows(words.hashes(), SHINGLE)[starts]
                ids, none = part.column("id"), pa.array(np.zeros(len(large), np.int32))
                yield pa.RecordBatch.from_pydict({
                    "key": part.column("doc_id").take(pa.array(large)), "id": ids.take(pa.array(large)),
                    "at": pa.array(np.full(len(large), _WHOLE, np.int32)), "before": none,
                    "after": pa.array((words.counts[large] - SHINGLE).astype(np.int32))})
                near = windows(shingles, CONTEXT + 1)
                at, before, after = compact_windows(mix(shingles + np.uint64(1)), owner)
                before, after = np.minimum(before, RUN - 1), np.minimum(after, RUN - 1)
                for side, first in enumerate((at - CONTEXT, at)):
                    inside = np.flatnonzero((first >= 0) & (first + CONTEXT < len(owner)))
                    inside = inside[owner[first[inside]] == owner[first[inside] + CONTEXT]]
                    keys = mix(near[first[inside]] + np.uint64(side))
                    outer = _outer(keys, at[inside])
                    keys, pick = keys[outer], inside[outer]
                    place = at[pick]
                    yield pa.RecordBatch.from_pydict({
                        "key": keys.view(np.int64), "id": ids.take(pa.array(owner[place])),
                        "at": pa.array((starts[place] - words.bounds[owner[place]]).astype(np.int32)),
                        "before": pa.array(before[pick].astype(np.int32)), "after": pa.array(after[pick].astype(np.int32)),
                    })

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("id"), "text").where("doc_id is not null").mapInArrow(
        find, "key long, id long, at int, before int, after int")


def _previous(shingles: np.ndarray) -> np.ndarray:
    """Where each shingle stood last before, or -1."""
    order = np.argsort(shingles, kind="stable")
    same = np.flatnonzero(shingles[order[1:]] == shingles[order[:-1]])
    before = np.full(len(shingles), -1)
    before[order[same + 1]] = order[same]
    return before


def _new_in_stretch(shingles: np.ndarray) -> np.ndarray | None:
    """For every stretch of `WIDTH` shingles, which of them are the first of their kind there; None if no shingle returns."""
    before = _previous(shingles)
    if before.max(initial=-1) < 0:
        return None
    return np.lib.stride_tricks.sliding_window_view(before, WIDTH) < np.arange(len(shingles) - WIDTH + 1)[:, None]


def _surroundings(texts: DataFrame) -> DataFrame:
    """The `places` of each text with the shingles around them.

    `near` has 16 bits of each shingle from `REACH` before the place to `REACH` after it; 0 stands for
    none and for one that stood there before. `least` is how many distinct ones the stretches of `WIDTH` shingles
    over the place have at least, and `stretch` the hash of such a one: texts with the same have a passage in common.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), LOWER)
                hashes = words.hashes()
                lists = part.column("places")
                at = lists.flatten().field("at").to_numpy()
                near = np.zeros((len(at), 2 * REACH + 1), np.uint16)
                least, stretch = np.full(len(at), WIDTH, np.int32), np.zeros(len(at), np.uint64)
                bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    shingles = windows(hashes[words.bounds[i] : words.bounds[i + 1]], SHINGLE)
                    whole = windows(shingles, WIDTH)
                    short, before = (shingles % np.uint64(65535)).astype(np.uint16) + np.uint16(1), _previous(shingles)
                    for k in range(start, end):
                        low, high = max(0, at[k] - REACH), at[k] + REACH + 1
                        new = before[low:high] < low
                        row = near[k, low - at[k] + REACH :]
                        row[: len(new)] = short[low:high] * new
                        over = whole[max(0, at[k] - WIDTH + 1) : at[k] + 1]
                        if not new.all():
                            first = max(0, at[k] - WIDTH + 1) - low
                            distinct = _new_in_stretch(shingles[low:high])[first : first + len(over)].sum(axis=1)
                            least[k] = distinct.min()
                            over = over[distinct == least[k]]
                        stretch[k] = over.min()
                columns = lists.flatten()
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id").take(pa.array(np.repeat(np.arange(len(lists)), np.diff(bounds)))),
                    **{name: columns.field(name) for name in ("key", "component", "outside", "apart")},
                    "near": pa.array([row.tobytes() for row in near], pa.binary()), "least": pa.array(least),
                    "stretch": pa.array(stretch.view(np.int64))})

    return texts.mapInArrow(find, "id long, key long, component long, outside boolean, apart boolean, near binary, least int, stretch long")


def _without_gaps(near: np.ndarray) -> np.ndarray:
    """Which rows have no shingle that returns: they are 0 at their ends only."""
    some = near != 0
    return some.sum(axis=1) == near.shape[1] - np.argmax(some, axis=1) - np.argmax(some[:, ::-1], axis=1)


def _most_over_place(shared: np.ndarray, share: float) -> np.ndarray:
    """Which rows have a stretch of `WIDTH` or more over the place in the middle, of which at least `share` is true."""
    surplus = np.zeros((len(shared), shared.shape[1] + 1), np.float32)
    np.cumsum(shared - np.float32(share), axis=1, out=surplus[:, 1:])
    lowest = np.minimum.accumulate(surplus[:, : REACH + 1], axis=1)
    ends = np.arange(max(REACH + 1, WIDTH), surplus.shape[1])
    return (surplus[:, ends] - lowest[:, np.minimum(ends - WIDTH, REACH)]).max(axis=1) > -1e-3


def similar_places(own: np.ndarray, least: int, near: np.ndarray, others_least: np.ndarray) -> np.ndarray:
    """Which rows of `near` may have a passage over their place in common with `own`, as `_surroundings` gives them."""
    there = np.zeros(1 << 16, bool)
    there[own] = True
    there[0] = False
    shared = there[near]
    found = np.flatnonzero(shared.sum(axis=1, dtype=np.uint8) >= SIMILARITY / (1 + SIMILARITY) * (least + others_least))
    # Each of two similar stretches has at least SIMILARITY of its shingles in the other, and the smaller one `most`.
    # Where shingles return, their places do not tell, and the number of common ones decides alone.
    most, shared = 2 * SIMILARITY / (1 + SIMILARITY), shared[found]
    once = _without_gaps(near[found])
    keep = ~once | _most_over_place(shared, most)
    if _without_gaps(own[None])[0]:
        rest = np.flatnonzero(~keep)
        rest = rest[_most_over_place(shared[rest], SIMILARITY)]
        back = np.zeros((len(rest), len(own)), bool)
        for i, other in enumerate(near[found[rest]]):
            back[i] = _within(own, other) & (own != 0)
        keep[rest] = _most_over_place(back, most)
    else:
        keep |= _most_over_place(shared, SIMILARITY)
    return found[keep]


def _similar_surroundings(around: DataFrame) -> DataFrame:
    """Pairs of texts that may have a passage over the place of a key in common that is not known yet.

    Places outside all known passages are held against all others of the key, and those of texts `apart`
    against the ones of texts that they are not linked with. Of places with the same stretch, all meet the
    one of the smallest text, which makes them known and links them. Each block of a key meets each other one in a
    task of its own.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ["key", "low", "high"]):
            ids, block, component, outside, apart, least, stretch = (
                rows.column(c).to_numpy() for c in ("id", "block", "component", "outside", "apart", "least", "stretch"))
            near = np.frombuffer(b"".join(rows.column("near").to_pylist()), np.uint16).reshape(len(ids), -1)
            crossing = block.min() != block.max()
            order = np.lexsort((ids, stretch))
            smallest = ids[order][np.searchsorted(stretch[order], stretch)]
            pairs = []
            for i in np.flatnonzero(outside | apart):
                others = (ids != ids[i]) & (outside[i] | (component != component[i]))
                if crossing:
                    others &= block != block[i]
                if ids[i] != smallest[i]:
                    others &= (stretch != stretch[i]) | (ids == smallest[i])
                others = np.flatnonzero(others)
                if len(others):
                    other_ids = np.unique(ids[others[similar_places(near[i], least[i], near[others], least[others])]])
                    pairs.append(np.stack([np.full(len(other_ids), ids[i]), other_ids]))
            if pairs:
                found = np.unique(np.concatenate(pairs, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["id", "other_id"])

    blocks = around.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = around.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")
    return met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(compare, "id long, other_id long")


def _groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """The rows with equal values in the columns `names`, from batches that are sorted by them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in names])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if waiting and any(waiting[-1].column(name)[-1] != batch.column(name)[0] for name in names):
            yield pa.Table.from_batches(waiting)
            waiting = []
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _within(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the values are among the others (for short arrays much faster than numpy's own function)."""
    others = np.sort(others)
    return others[np.minimum(others.searchsorted(values), len(others) - 1)] == values


def _similarity(own: np.ndarray, other: np.ndarray) -> float:
    mine, theirs = _distinct(own), _distinct(other)
    common = int(np.count_nonzero(theirs[np.minimum(theirs.searchsorted(mine), len(theirs) - 1)] == mine))
    return common / (len(mine) + len(theirs) - common)


def _places(own: np.ndarray, other: np.ndarray, shift: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The positions in `own` of shingles that `other` has too, and where: the occurrence nearest to `shift` places on."""
    order = np.argsort(other, kind="stable")
    ranked, n = other[order], len(other)
    first, end = np.searchsorted(ranked, own), np.searchsorted(ranked, own, side="right")
    at = np.flatnonzero(first < end)
    first, last = first[at], end[at] - 1
    if (first == last).all():
        return at, order[first]
    want = at + shift
    near = np.searchsorted(np.searchsorted(ranked, ranked) * n + order, first * n + np.clip(want, 0, n - 1))
    below, above = order[np.clip(near - 1, first, last)], order[np.clip(near, first, last)]
    return at, np.where(np.abs(below - want) <= np.abs(above - want), below, above)


def _candidates(at: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Size, first and last piece of the stretches that may be similar enough, the longest first.

    Piece k is the shingles `first[k]` to `last[k]` of those that both texts have.
    """
    starts = int(np.searchsorted(first, last[-1] + 1 - SIMILARITY * WIDTH, side="right"))
    step, found = max(1, CELLS // len(first)), [np.zeros((3, 0), np.int64)]
    for top in range(0, starts, step):
        begin = first[top : min(top + step, starts), None]
        size, theirs, common = at[last] + 1 - at[begin], place[last] + 1 - place[begin], last + 1 - begin
        i, j = np.nonzero((theirs > 0) & (common >= SIMILARITY * (np.maximum(size, WIDTH) + np.maximum(theirs, WIDTH) - common)))
        found.append(np.stack([size[i, j], i + top, j]))
    out = np.concatenate(found, axis=1)
    return out[:, np.lexsort((out[2], out[1], -out[0]))]


def _without_repeats(found: np.ndarray, before: tuple, common: np.ndarray, starts: tuple, ends: tuple) -> np.ndarray:
    """The candidates that may be similar enough if each shingle counts once.

    `before` is where the shingles of each text stood last, `common` which of the first text's the other has, and
    `starts` and `ends` are the first and last shingle of each piece, in both texts.
    """
    if not found.shape[1]:
        return found
    keep = np.zeros(found.shape[1], bool)
    order = np.argsort(found[1], kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(found[1][order])) + 1):
        i, counts = found[1][group[0]], []
        for side, values in enumerate(before):
            start = starts[side][i]
            new = values[start:] < start
            last = np.minimum(np.maximum(ends[side][found[2][group]] - start, WIDTH - 1), len(new) - 1)
            counts.append(np.cumsum(new)[last])
            if side == 0:
                both = np.cumsum(new & common[start:])[last]
        both = np.minimum(both, counts[1])
        keep[group] = both >= SIMILARITY * (counts[0] + counts[1] - both)
    return found[:, keep]


def common_stretches(own: np.ndarray, other: np.ndarray, shift: int = 0) -> list[tuple[int, int, int, int]]:
    """Stretches of `own` and `other` (both shingle hashes) that are long and similar enough, as start and end in each.

    The longest comes first, then those beside it. A stretch starts and ends with shingles that
    both have; one of fewer than `WIDTH` is widened to that if it is still similar enough. Of shingles
    that `other` has several times, those about `shift` places on count.
    """
    if min(len(own), len(other)) < WIDTH:
        return []
    at, place = _places(own, other, shift)
    if len(at) < SIMILARITY * WIDTH:
        return []
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(place) != 1))
    first, last = np.append(0, breaks + 1), np.append(breaks, len(at) - 1)
    before, shared = (_previous(own), _previous(other)), np.zeros(len(own), bool)
    shared[at], repeats = True, max(x.max() for x in before) >= 0
    out, waiting = [], [(0, len(first))]
    while waiting:
        low, high = waiting.pop()
        if low >= high or last[high - 1] + 1 - first[low] < SIMILARITY * WIDTH:
            continue
        whole = [at[last[high - 1]] + 1 - at[first[low]], place[last[high - 1]] + 1 - place[first[low]]]
        common = last[high - 1] + 1 - first[low]
        if min(whole) >= WIDTH and common >= SIMILARITY * (sum(whole) - common) and _similarity(
                own[at[first[low]] : at[last[high - 1]] + 1], other[place[first[low]] : place[last[high - 1]] + 1]) >= SIMILARITY:
            found = np.array([[whole[0]], [low], [high - 1]])  # none is longer
        else:
            found = _candidates(at, place, first[low:high], last[low:high]) + np.array([[0], [low], [low]])
            if repeats:
                found = _without_repeats(found, before, shared, (at[first], place[first]), (at[last], place[last]))
        for _, i, j in found.T:
            start, end, other_start, other_end = (int(x) for x in (at[first[i]], at[last[j]] + 1, place[first[i]], place[last[j]] + 1))
            start, other_start = min(start, len(own) - WIDTH), min(other_start, len(other) - WIDTH)
            end, other_end = max(end, start + WIDTH), max(other_end, other_start + WIDTH)
            if _similarity(own[start:end], other[other_start:other_end]) >= SIMILARITY:
                out.append((start, end, other_start, other_end))
                waiting += [(low, i), (j + 1, high)]
                break
    return out


def _joined(intervals: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The intervals, with those that overlap at the same distance between the texts joined."""
    out: list[tuple[int, int, int]] = []
    for shift, start, size in sorted((other - start, start, size) for start, other, size in intervals):
        if out and out[-1][1] - out[-1][0] == shift and start <= out[-1][0] + out[-1][2]:
            out[-1] = (out[-1][0], out[-1][1], max(out[-1][2], start + size - out[-1][0]))
        else:
            out.append((start, start + shift, size))
    return out


def common_runs(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, start in `other` and size of the stretches that two texts have in common, of `RUN` shingles or more.

    Both are given by the hashes of their runs of `RUN` shingles.
    """
    at = np.flatnonzero(_within(own, other))
    if not len(at):
        return []
    place = np.flatnonzero(_within(other, own[at]))
    at, place = at[_outer(own[at], at)], place[_outer(other[place], place)]
    place = place[np.argsort(other[place], kind="stable")]
    first, end = np.searchsorted(other[place], own[at]), np.searchsorted(other[place], own[at], side="right")
    counts = end - first
    start = np.repeat(at, counts)
    shift = place[np.arange(len(start)) + np.repeat(first - np.cumsum(counts) + counts, counts)] - start
    order = np.lexsort((start, shift))
    start, shift = start[order], shift[order]
    cuts = np.flatnonzero((np.diff(shift) != 0) | (np.diff(start) > RUN)) + 1
    low, high = np.append(0, cuts), np.append(cuts, len(start)) - 1
    return list(zip(start[low].tolist(), (start + shift)[low].tolist(), (start[high] + RUN - start[low]).tolist()))


def _mostly_common(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The number of stretches of `WIDTH` shingles, up to each place, of which `other` has enough for a passage."""
    shared, new = _within(own, other), _new_in_stretch(own)
    if new is None:
        total = np.append(0, np.cumsum(shared))
        enough = total[WIDTH:] - total[:-WIDTH] >= SIMILARITY * WIDTH
    else:
        enough = (new & np.lib.stride_tricks.sliding_window_view(shared, WIDTH)).sum(axis=1) >= SIMILARITY * new.sum(axis=1)
    return np.append(0, np.cumsum(enough))


def _promising(own: np.ndarray, other: np.ndarray, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The common runs that lie in or beside stretches that are mostly common, in both texts."""
    if not runs:
        return []
    start, other_start, size = np.array(runs).T
    keep = np.ones(len(runs), bool)
    for x, y, first in ((own, other, start), (other, own, other_start)):
        enough = _mostly_common(x, y)
        if not enough[-1]:
            return []
        last = len(enough) - 1
        keep &= enough[np.minimum(first + size, last)] > enough[np.clip(first - WIDTH, 0, last)]
    kept = [run for run, kept in zip(runs, keep.tolist()) if kept]
    out: list[tuple[int, int, int]] = []
    for start, other_start, size in sorted(kept):
        if out:
            a, b, length = out[-1]
            # One after the other in both texts, with less than a passage between: they are looked at together.
            if a + length <= start + RUN and 0 <= start - a - length + WIDTH <= 2 * WIDTH and abs(other_start - b - start + a) <= WIDTH:
                out[-1] = (a, b, start + size - a)
                continue
        out.append((start, other_start, size))
    return out


def _finds(own: np.ndarray, other: np.ndarray, intervals: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Similar stretches around the intervals, the longest interval first; intervals within finds are left out.

    What is similar enough as a whole reaches at most twice the common size beyond it.
    """
    found: list[tuple[int, int, int, int]] = []
    known: dict[tuple, list] = {}  # a text that repeats itself has the same surroundings again and again
    for start, other_start, size in sorted(_joined(intervals), key=lambda x: -x[2]):
        if not any(a <= start and start + size <= b and c <= other_start and other_start + size <= d for a, b, c, d in found):
            reach = 2 * size + WIDTH
            low, other_low = max(0, start - reach), max(0, other_start - reach)
            x, y = own[low : start + size + reach], other[other_low : other_start + size + reach]
            shift = other_start - other_low - start + low
            key = x.tobytes(), y.tobytes(), shift
            if key not in known:
                known[key] = common_stretches(x, y, shift)
            found += [(low + a, low + b, other_low + c, other_low + d) for a, b, c, d in known[key]]
    return found


def _merged(own: np.ndarray, other: np.ndarray, found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int, float]]:
    """The finds in `own`, those joined that are similar enough together, without finds within others."""
    merged: list[tuple[int, int, int, int]] = []
    for x in sorted(set(found), key=lambda x: (x[0], -x[1])):
        if merged:
            y = merged[-1]
            if x[1] <= y[1]:
                continue
            both = (y[0], x[1], min(x[2], y[2]), max(x[3], y[3]))
            if _similarity(own[both[0] : both[1]], other[both[2] : both[3]]) >= SIMILARITY:
                merged[-1] = both
                continue
        merged.append(x)
    return [(a, b, c, d, _similarity(own[a:b], other[c:d])) for a, b, c, d in merged]


def common_passages(own: np.ndarray, other: np.ndarray, intervals: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, float]]:
    """Start and end in `own`, start and end in `other`, and similarity of their common passages, both given as shingle hashes.

    `intervals` (start, start in `other`, size) tell around what to look.
    """
    return _merged(own, other, _finds(own, other, intervals))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The passages of `id` that the words of two texts show, and (`reverse`) those of `other_id`."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                # A text may be the partner of many others; it is split into words once.
                known, first = np.unique(np.concatenate([part.column("id"), part.column("other_id")]), return_index=True)
                words = split_words(pa.concat_arrays([part.column("text"), part.column("other_text")]).take(pa.array(first)), LOWER)
                hashes, out = words.hashes(), []
                shingles = {text: windows(hashes[start:end], SHINGLE)
                            for text, start, end in zip(known.tolist(), words.bounds[:-1], words.bounds[1:])}
                runs = {text: windows(x, RUN) for text, x in shingles.items()}
                for id, other_id in zip(part.column("id").to_pylist(), part.column("other_id").to_pylist()):
                    own, other = shingles[id], shingles[other_id]
                    found = _finds(own, other, _promising(own, other, common_runs(runs[id], runs[other_id])))
                    for start, end, _, _, similarity in _merged(own, other, found):
                        out.append((id, start, end + SHINGLE - 1, other_id, similarity, False))
                    for start, end, _, _, similarity in _merged(other, own, [(c, d, a, b) for a, b, c, d in found]):
                        out.append((other_id, start, end + SHINGLE - 1, id, similarity, True))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.float64(), pa.bool_()])],
                        ["id", "start_word", "end_word", "other_id", "similarity", "reverse"])

    others = texts.select(F.col("id").alias("other_id"), F.col("text").alias("other_text"))
    return pairs.join(texts, "id").join(others, "other_id").mapInArrow(
        confirm, "id long, start_word long, end_word long, other_id long, similarity double, reverse boolean")


def _with_reverse(passages: DataFrame) -> DataFrame:
    """The passages of each text, and those that only the comparison of another text with it has shown.

    Of the latter, the longest for each first word: a text may be the partner of very many.
    """
    own = passages.where("not reverse").drop("reverse").distinct()
    longest = passages.where("reverse").groupBy("id", "start_word").agg(
        F.max(F.struct("end_word", "other_id", "similarity")).alias("found")).select("id", "start_word", "found.*")
    covers = (F.col("own.id") == F.col("new.id")) & (F.col("own.start_word") <= F.col("new.start_word")) & (
        F.col("own.end_word") >= F.col("new.end_word"))
    return own.unionByName(longest.alias("new").join(own.alias("own"), covers, "left_anti"))


def _once(pairs: DataFrame) -> DataFrame:
    """Each two texts once, whichever of them comes first."""
    return pairs.groupBy(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).agg(
        F.max("id").alias("id")).select("id", F.when(F.col("id") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("other_id"))


def _links(passages: DataFrame) -> DataFrame:
    return passages.select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()


def _open_places(shared: DataFrame, known: DataFrame, components: DataFrame) -> DataFrame:
    """The places (key, id, at) of texts that may have a passage there with others than the key's smallest and largest.

    They are those `outside` all `known` passages, and those of texts `apart`: not linked with most others of
    the key. The rest of the key's places stand beside them, to be compared with.
    """
    members = shared.where("id != least and id != most").select("key", "id", "at")
    outside = members.join(known, (members.id == known.id) & F.col("at").between(known.start_word, known.end_word - SHINGLE), "left_anti")
    placed = shared.select("key", "id").distinct().join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = placed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    apart = placed.join(largest, "key").where("component != largest.component").select("key", "id", F.lit(True).alias("apart"))
    found = members.join(outside.distinct().withColumn("outside", F.lit(True)), ["key", "id", "at"], "left").join(
        apart, ["key", "id"], "left").fillna(False, ["outside", "apart"])
    open_keys = found.groupBy("key").agg(F.max(F.col("outside") | F.col("apart")).alias("open"), F.min("id").alias("a"), F.max("id").alias("b"))
    return found.join(open_keys.where("open and a != b").select("key"), "key").join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))


def shared_passages(documents: DataFrame) -> DataFrame:
    """Passages of at least `MIN_WORDS` words that near-equally stand in another document too.

    Returns doc_id, start_word, end_word (exclusive), other_doc_id, similarity (of the five-word
    shingle sets, `SIMILARITY` or more) and group_id. The other document is one that holds the passage as
    well; it stands for all that do. The group is the smallest doc_id that shared passages reach, so any two
    documents with a passage in common have the same. A text that has copies is a passage as a whole. Short,
    empty and NULL texts and rows without doc_id have none, and repeated rows change nothing.
    """
    spark = documents.sparkSession
    root = run_dir(spark, "passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        # What a step has shuffled is of no use once its rows are written.
        before = spark.conf.get(FREE_SHUFFLES, None)
        spark.conf.set(FREE_SHUFFLES, "true")
        try:
            rows.write.option("compression", "zstd").parquet(f"{root}/{name}")
        finally:
            if before is None:
                spark.conf.unset(FREE_SHUFFLES)
            else:
                spark.conf.set(FREE_SHUFFLES, before)
        return spark.read.parquet(f"{root}/{name}")

    found = stored(_windows(documents), "windows")
    holders = found.where(F.col("at") == _WHOLE).select(F.col("key").alias("doc_id"), "id", "after").distinct()
    classes = stored(holders.groupBy("id").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("after").alias("after")), "classes")
    found = found.where(F.col("at") != _WHOLE)
    # Most keys occur once. They are told by their counts alone, which makes the smallest shuffle.
    again = stored(found.join(found.groupBy("key").count().where("count > 1").select("key"), "key").distinct(), "again")
    ends = again.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least != most")
    shared = stored(again.join(ends, "key"), "shared")
    pivots = shared.where("id = least or id = most").groupBy("key", F.col("id").alias("other_id")).agg(
        F.max("before").alias("other_before"), F.max("after").alias("other_after"))
    common = F.least("before", "other_before") + F.least("after", "other_after") + 1
    pairs = stored(_once(shared.where("id != least").join(pivots, "key").where("id != other_id").where(common >= RUN)), "pairs")
    members = shared.select("id").distinct().join(classes, "id").select("id", F.col("first").alias("doc_id"))
    texts = stored(documents.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id").where(
        F.xxhash64("text") == F.col("id")).select("id", "text").distinct(), "texts")
    passages = stored(_confirmed(pairs, texts), "passages")

    # Texts that are neither the smallest nor the largest of a key have not met each other yet.
    known = stored(_with_reverse(passages), "known").select("id", "start_word", "end_word")
    components = connected_components(_links(passages))
    places = stored(_open_places(shared, known, components), "places")
    listed = places.groupBy("id").agg(F.collect_list(F.struct("key", "at", "component", "outside", "apart")).alias("places"))
    around = stored(_surroundings(texts.join(listed, "id")), "around")
    more = _once(_similar_surroundings(around)).join(pairs.union(pairs.select("other_id", "id")), ["id", "other_id"], "left_anti")
    passages = passages.union(stored(_confirmed(stored(more, "more_pairs"), texts), "more_passages"))

    groups = classes.join(connected_components(_links(passages)), "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("group_id"))
    classes = stored(groups.join(smallest, "component").drop("component"), "groups")
    others = classes.select(F.col("id").alias("other_id"), F.col("first").alias("other_doc_id"), "group_id")
    parts = holders.join(_with_reverse(passages), "id").join(others, "other_id")
    whole = holders.drop("after").join(classes.where("first != last"), "id").select(
        "doc_id", F.lit(0).cast("long").alias("start_word"), (F.col("after") + SHINGLE).cast("long").alias("end_word"),
        F.when(F.col("doc_id") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("other_doc_id"),
        F.lit(1.0).alias("similarity"), "group_id")
    return parts.select(*whole.columns).union(whole)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of the `documents` table that occur in more than one document."""
    return shared_passages(spark.read.parquet(f"{tables}/documents.parquet"))
