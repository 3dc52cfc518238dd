"""The whole pipeline on made-up documents: what it removes, keeps and encodes."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n=90: " ".join(rng.choices(vocabulary, k=n))
    texts = {i: text() for i in range(200)}
    copies = {200: texts[3], 201: texts[4] + " more"}
    item = text(12)
    leaked = {202: f"{text()} {item} {text()}"}
    junk = {203: "too short", 204: "again and again " * 60, 205: None, 206: ""}
    rows = [(i, t, "en", f"s{i % 2}", 7) for i, t in (texts | copies | leaked | junk).items()]
    schema = "doc_id long, text string, lang string, source string, copies long"
    write = lambda name, data, columns: spark.createDataFrame(data, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    write("documents", rows, schema)
    write("labels", [(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, item)], "item_id long, text string")

    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "near duplicates", "decontamination", "source mixing", "token table"]
    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:3], (junk, copies, leaked)):
        kept = stage(spark, documents, str(tmp_path))
        assert kept.columns == documents.columns
        before, after = ({r["doc_id"] for r in d.select("doc_id").collect()} for d in (documents, kept))
        assert before - after == set(gone)
        documents = kept

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert found and {r["doc_id"] for r in found} <= set(texts)
    start = 0
    for r in found:
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert r["start"] == start and tokenizer.decode(ids[:-1]) == texts[r["doc_id"]]
        start += len(ids)
