"""Benchmark texts copied into documents are found at every length.  All texts are made up."""

from __future__ import annotations

import random

from casepanel.llm import decontamination


def test_copies_of_any_length_are_found(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(3000)]
    asked = [rng.choices(words, k=3 + i % 20) for i in range(200)]
    asked += [["one"], ["two", "words"], asked[7] + ["more"], asked[7][:3]]
    rows = [(i, " ".join(rng.choices(words, k=120) + text + rng.choices(words, k=60)), text) for i, text in enumerate(asked)]
    rows.append((900, " ".join(asked[30][:-1]), None))  # cut short at the end of the text
    docs = spark.createDataFrame([(i, t.upper() if i % 2 else t) for i, t, _ in rows] + [(901, None), (902, "")], "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(asked)], "item_id BIGINT, text STRING")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_passages(docs, benchmark).where("shared = 1").collect()}
    plain = {
        (i, item)
        for i, text, _ in rows
        for item, own in enumerate(asked)
        if len(own) >= 3 and f" {' '.join(own)} " in f" {text} "
    }
    assert found >= plain and {item for _, item in found} == set(range(204)) - {200, 201}
    assert not {(i, item) for i, item in found - plain if len(asked[item]) < decontamination.LEAST_WORDS}


def test_reworded_texts_are_found_in_every_part_of_the_benchmark(spark, monkeypatch):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(3000)]
    asked = [rng.choices(words, k=12 + i % 30) for i in range(200)]
    rows = []
    for i, text in enumerate(asked):
        own = list(text)
        for at in rng.sample(range(len(own) - decontamination.ANSWER_WORDS), len(own) * 3 // 10):
            own[at] = rng.choice(words)
        rows.append((i, " ".join(rng.choices(words, k=rng.randint(0, 80)) + own + rng.choices(words, k=60))))
    clean = [(1000 + i, " ".join(rng.choices(words, k=150))) for i in range(100)]
    docs = spark.createDataFrame(rows + clean, "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(asked)] + [(900, None)], "item_id BIGINT, text STRING")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_passages(docs, benchmark).collect()}
    assert len(found) >= 190 and all(doc == item for doc, item in found)
    monkeypatch.setattr(decontamination, "PART_BYTES", 8_000)
    parted = decontamination.contaminated_passages(docs, benchmark.unionAll(benchmark)).collect()
    assert sorted((r.doc_id, r.item_id) for r in parted) == sorted(found)
