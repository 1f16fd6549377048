"""The corpus pipeline from end to end on a few documents.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    leaked = " ".join(rng.choices(words, k=25))
    texts += [texts[3], "too short", f"{texts[5]} {leaked}", f"{texts[6][:200]} write to someone@example.com today", None, ""]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"),
        "labels": spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": spark.createDataFrame([(0, leaked)], "item_id BIGINT, text STRING"),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r.doc_id: bytes(r.decoded).decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Gone: a copy, a short text, a benchmark leak, and texts without words.
    assert set(found) == {*range(40), 43}
    assert all(found[i] == texts[i] for i in range(40))
    assert "someone@example.com" not in found[43] and "@" in found[43] and found[43].startswith(texts[6][:200])
