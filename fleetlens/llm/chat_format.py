"""Chat training sequences in which conversations that begin alike share their first turns.

Conversations are sorted by their turns, which is the depth-first order of their prefix tree. Tasks
walk along it and write the tokens of each turn once per sequence. A conversation is then a branch:
its own tokens, which stand together, and the earlier ranges of the sequence that hold its first
turns. Position ids count along the branch, and those ranges are all that its tokens may attend
to besides themselves. So a model sees each conversation as if it stood alone.

The template marks turns with control strings. Texts cannot contain them: `escape` puts a backslash
into whatever looks like one, and `unescape` takes it out again.
"""

import os
import re
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from fleetlens.llm.token_table import Encoder, worker_encoder
from fleetlens.plans.storage import run_dir

START, SAYS, END = "<|start|>", "<|says|>", "<|end|>"
TRAINED_ROLE = "assistant"
#: A sequence is closed at this many tokens or branches. A longer conversation is a sequence of its own.
SEQUENCE_TOKENS, SEQUENCE_BRANCHES = 1 << 15, 1 << 10
#: Characters of turns that a task encodes at once.
ENCODED_CHARACTERS = 4_000_000

_RANGE = "struct<start: int, end: int>"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Turn:
    """A node of the prefix tree: a turn after certain others. `place` is where its tokens stand in
    the sequence `sequence`, and `text` the range of those that hold what was said."""

    __slots__ = ("key", "tokens", "text", "sequence", "place")

    def __init__(self, key: tuple[str, str]):
        self.key, self.sequence = key, None


def _encode(turns: list[Turn], encoder: Encoder) -> None:
    pieces = [piece for turn in turns for piece in (START + escape(turn.key[0]) + SAYS, escape(turn.key[1]), END)]
    ids, counts = encoder(pa.array(pieces, pa.string()))
    ends = np.cumsum(counts).reshape(-1, 3)
    start = 0
    for turn, (head, text, end) in zip(turns, ends.tolist()):
        turn.tokens, turn.text = ids[start:end].astype(np.int32), (head - start, text - start)
        start = end


def _join(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in ranges:
        if out and out[-1][1] == start:
            out[-1] = (out[-1][0], end)
        elif end > start:
            out.append((start, end))
    return out


class Sequence:
    """A sequence that is being filled with branches."""

    def __init__(self):
        self.tokens, self.positions, self.trained, self.branches, self.size = [], [], [], [], 0

    def missing(self, path: list[Turn]) -> int:
        return sum(len(turn.tokens) for turn in path if turn.sequence is not self)

    def add(self, conversation, path: list[Turn]) -> None:
        start, position, earlier = self.size, 0, []
        for turn in path:
            if turn.sequence is self:
                earlier.append(turn.place)
            else:
                turn.sequence, turn.place = self, (self.size, self.size + len(turn.tokens))
                self.tokens.append(turn.tokens)
                self.positions.append(np.arange(position, position + len(turn.tokens), dtype=np.int32))
                if turn.key[0] == TRAINED_ROLE:
                    self.trained.append((self.size + turn.text[0], self.size + turn.text[1]))
                self.size += len(turn.tokens)
            position += len(turn.tokens)
        self.branches.append((conversation, start, self.size, _join(earlier)))

    def row(self, schema: pa.Schema) -> pa.RecordBatch:
        ranges = lambda pairs: [{"start": a, "end": b} for a, b in pairs]
        branches = [{"conv_id": c, "start": a, "end": b, "earlier": ranges(e)} for c, a, b, e in self.branches]
        ids, positions = (np.concatenate([np.zeros(0, np.int32), *x]) for x in (self.tokens, self.positions))
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in (ids, positions)
        ] + [pa.array([x], schema.field(name).type) for name, x in (("trained", ranges(self.trained)), ("branches", branches))], schema=schema)


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Lay out conversations (conv_id, turn, role, text; one row per turn) as training sequences.

    `tokenizer` is the JSON of a byte-level BPE tokenizer. Returns one row per sequence:

    - `token_ids`, `position_ids` (array<int>);
    - `trained`: the token ranges that count for the loss, which are the texts of assistant turns;
    - `branches`: for each conversation its conv_id, the `start` and `end` of its own tokens, and
      `earlier`, the ranges that it shares with conversations before it, in order.

    Turns are ordered by `turn`, then role and text, so repeated rows are repeated turns. A NULL role
    or text is empty, and rows with a NULL conv_id are one conversation. A conversation must fit
    into a task's memory, like any row. Turns are shared where role and text are equal, and
    within a sequence, so however many conversations begin alike, no task has to hold them all.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))), lambda t: F.struct(t["role"], t["text"]))
    whole = conversations.select("conv_id", "turn", text("role"), text("text")).groupBy("conv_id").agg(turns.alias("turns"))
    # Equal hashes only bring conversations together; turns are compared by their texts.
    ordered = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t))).repartitionByRange(
        "path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")

    kind = conversations.schema["conv_id"].dataType.simpleString()
    layout = (f"token_ids array<int>, position_ids array<int>, trained array<{_RANGE}>, "
              f"branches array<struct<conv_id: {kind}, start: int, end: int, earlier: array<{_RANGE}>>>")
    ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, current, path = worker_encoder(tokenizer), Sequence(), []
        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("trained", ranges),
                ("branches", pa.list_(pa.struct([("conv_id", batch.schema.field("conv_id").type), ("start", pa.int32()),
                                                 ("end", pa.int32()), ("earlier", ranges)])))])
            for part in _parts(batch):
                paths, new = [], []
                for turns in part.column("turns"):
                    keys = [(t["role"], t["text"]) for t in turns.as_py()]
                    same = next((i for i, (turn, key) in enumerate(zip(path, keys)) if turn.key != key), min(len(path), len(keys)))
                    more = [Turn(key) for key in keys[same:]]
                    path = path[:same] + more
                    new += more
                    paths.append(path)
                _encode(new, encoder)
                for conversation, turns in zip(part.column("conv_id").to_pylist(), paths):
                    full = len(current.branches) >= SEQUENCE_BRANCHES or current.size + current.missing(turns) > SEQUENCE_TOKENS
                    if full and current.branches:
                        yield current.row(schema)
                        current = Sequence()
                    current.add(conversation, turns)
        if current.branches:
            yield current.row(schema)

    return ordered.mapInArrow(sequences, layout)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of conversations of about `ENCODED_CHARACTERS` bytes."""
    start = 0
    for i in range(1, batch.num_rows + 1):
        if i == batch.num_rows or batch.slice(start, i - start).column("turns").nbytes > ENCODED_CHARACTERS:
            yield batch.slice(start, i - start)
            start = i


def read_conversations(sequences: DataFrame, tokenizer: str) -> DataFrame:
    """Read the conversations back from the tokens of `format_conversations`.

    Returns for each conv_id: `formatted` (string, the template filled in), `turns`
    (array<struct<role, text>>) and `trained` (array<string>, the texts under the loss mask, as they
    were written).
    """
    kind = sequences.schema["branches"].dataType.elementType["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Tokenizer.from_str(tokenizer)
        for batch in batches:
            for k in range(batch.num_rows):
                ids = batch.column("token_ids")[k].values.to_numpy()
                mask = np.zeros(len(ids) + 1, np.int64)
                for r in batch.column("trained")[k].as_py():
                    mask[r["start"]] += 1
                    mask[r["end"]] -= 1
                mask = np.cumsum(mask[:-1])
                rows = []
                for branch in batch.column("branches")[k].as_py():
                    places = np.concatenate([np.arange(r["start"], r["end"]) for r in (*branch["earlier"], branch)])
                    own, under = ids[places], mask[places]
                    edges = np.flatnonzero(np.diff(under, prepend=0, append=0)).reshape(-1, 2).tolist()
                    formatted, *trained = decoder.decode_batch(
                        [own.tolist(), *(own[a:b].tolist() for a, b in edges)], skip_special_tokens=False)
                    turns = [{"role": unescape(role), "text": unescape(text)} for role, text in _TURN.findall(formatted)]
                    rows.append((branch["conv_id"], formatted, turns, [unescape(t) for t in trained]))
                turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
                types = [batch.schema.field("branches").type.value_type.field("conv_id").type, pa.string(), turn, pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["conv_id", "formatted", "turns", "trained"])

    return sequences.select("token_ids", "trained", "branches").mapInArrow(
        read, f"conv_id {kind}, formatted string, turns array<struct<role: string, text: string>>, trained array<string>")


def formatted_chats(spark: SparkSession, conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write conversations as training sequences into the cluster's shared folder and read them back.

    The tokenizer is `byte_bpe_50k.json` in `tokenizer_dir`, which defaults to the folder that the
    environment variable TOKENIZER_DIR names. Returns for each conv_id n_turns, turns_sha256 (of role
    and text, each followed by a line feed), loss_chars, loss_sha256 (of all text under the loss
    mask) and formatted_chars.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = f"{run_dir(spark, 'chat_format')}/sequences"
    format_conversations(conversations, tokenizer).write.option("compression", "zstd").parquet(path)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    trained = F.array_join("trained", "")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(spark.read.parquet(path), tokenizer).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), digest(trained).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
