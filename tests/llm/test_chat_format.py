"""Chat sequences are read back to the conversations they were made from. All turns are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest

from fleetlens.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, start int"


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(7)
    said = ["Hello there", "<|end|>", "<\\|end|> <\\\\|", "<", "|start|>", "", " two  spaces\n\n", "é中🙂", "<|endoftext|>", None, "\r\n", "x" * 3000]
    out = {}
    for i in range(120):
        earlier = out[rng.randrange(i)] if i and rng.random() < 0.7 else [("system", "Be kind.")]
        out[i] = earlier[: rng.randint(1, 6)] + [(rng.choice(["user", "assistant", None, "<|says|>"]), rng.choice(said)) for _ in range(rng.randint(0, 4))]
    out |= {i: out[5] for i in range(120, 180)}
    out[180] = [("user", "long " * 60_000), ("assistant", "short")]
    out[181] = [("assistant", "a"), ("assistant", "b")] * 300
    return out


def frame(spark, conversations):
    rows = [(i, k, role, text, 0) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(8).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_conversations_are_read_back(spark, conversations, tokenizer):
    sequences = chat_format.format_conversations(frame(spark, conversations), tokenizer)
    found = {r["conv_id"]: r for r in chat_format.read_conversations(sequences, tokenizer).collect()}
    assert found.keys() == conversations.keys()
    for i, turns in conversations.items():
        clean = [(role or "", text or "") for role, text in turns]
        assert [(t["role"], t["text"]) for t in found[i]["turns"]] == clean
        assert "".join(found[i]["trained"]) == "".join(text for role, text in clean if role == "assistant")
    assert chat_format.format_conversations(frame(spark, conversations).limit(0), tokenizer).count() == 0


def test_shared_turns_are_written_once(spark, conversations, tokenizer):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = chat_format.format_conversations(frame(spark, conversations).where("conv_id < 180"), tokenizer).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    nodes = {tuple((r or "", t or "") for r, t in turns[: k + 1]) for i, turns in conversations.items() if i < 180 for k in range(len(turns))}
    turns = [chat_format.Turn(node[-1]) for node in nodes]
    chat_format._encode(turns, chat_format.Encoder(tokenizer))
    assert [len(r["token_ids"]) for r in rows] == [sum(len(turn.tokens) for turn in turns)]
    for r in rows:
        positions = np.array(r["position_ids"])
        for b in r["branches"]:
            seen = [positions[p["start"] : p["end"]] for p in (*b["earlier"], b)]
            assert np.concatenate(seen).tolist() == list(range(sum(map(len, seen))))


def test_many_copies_fill_several_sequences(spark, tokenizer):
    copies = {i: [("user", "Hello"), ("assistant", "Good day")] for i in range(3000)}
    sequences = chat_format.format_conversations(frame(spark, copies), tokenizer)
    assert max(len(r["branches"]) for r in sequences.collect()) <= chat_format.SEQUENCE_BRANCHES
    found = chat_format.read_conversations(sequences, tokenizer)
    assert found.select("conv_id").distinct().count() == found.where("trained[0] = 'Good day'").count() == 3000


def test_digests(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (None, None, None, None, 0)]
    found = {r["conv_id"]: r for r in chat_format.formatted_chats(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1][1:5] == (2, sha("user\na\nassistant\nb\n"), 1, sha("b"))
    assert found[None][1:5] == (1, sha("\n\n"), 0, sha(""))
