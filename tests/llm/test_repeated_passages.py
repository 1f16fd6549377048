"""Removal of repeated passages against a plain version.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from casepanel.llm import repeated_passages


def plain(rows, size):
    """What stays of each (id, text) row, by a set of all windows and the smallest id each starts in."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - size + 1) if i is not None else ():
            window = tuple(words[at : at + size])
            first[window] = min(first.get(window, i), i)
    found = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - size + 1) if i is not None else ():
            if first[tuple(words[at : at + size])] < i:
                gone.update(range(at, at + size))
        found.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return sorted(found, key=str)


def sample_rows(seed, n, letters="ab", length=60):
    rng = random.Random(seed)
    passages = [" ".join(rng.choices(letters, k=rng.randint(8, 40))) for _ in range(12)]
    rows = []
    for i in range(n):
        parts = rng.choices(passages, k=rng.randint(0, 3)) + [" ".join(rng.choices(letters + "cdefgh", k=rng.randint(0, length)))]
        rng.shuffle(parts)
        rows.append((i * 7 - 20, rng.choice([" ", "\n\n", " \t"]).join(parts)))
    return rows


def test_words_left_equal_a_plain_version(spark):
    rows = sample_rows(1, 300)
    rows += [(5000, rows[3][1]), (5000, rows[3][1]), (5001, rows[9][1]), (5001, "other text " * 20), (None, rows[3][1])]
    rows += [(6000, None), (6001, ""), (6002, " \n "), (6003, "漢字 é x " * 30), (6004, "y 漢字 é x " * 9), (6005, "z " * 40_000), (6006, "z " * 50)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id BIGINT, text STRING, start INT, id STRING")
    for size in (5, 13):
        found = repeated_passages.without_repeats(docs.repartition(7), size).collect()
        assert sorted((tuple(r) for r in found), key=str) == plain(rows, size)
    assert repeated_passages.without_repeats(docs.where("false")).count() == 0


def test_one_passage_in_every_document(spark):
    common = " ".join(f"line{i}" for i in range(30))
    rows = [(i, f"{i} own {i * 3} {common} then{i} {i * 5} words") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    removed = {r.doc_id: r.n_removed for r in repeated_passages.without_repeats(docs).collect()}
    assert removed == {i: 30 if i else 0 for i in range(2000)}


def test_buckets_carry_groups_over_batches(monkeypatch):
    """One minimiser's strings in many small batches give what they give at once."""
    rng = random.Random(4)
    strings = [" ".join(rng.choices("ab", k=rng.randint(5, 9))).encode() for _ in range(200)]
    columns = [[1] * 200, list(range(200)), [0] * 200, [s.count(b" ") + 1 for s in strings], strings]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["minimiser", "id", "start", "n", "words"])
    search = repeated_passages._repeated_in_buckets(5)
    whole = [r for b in search(iter([batch])) for r in b.to_pylist()]
    parts = [r for b in search(batch.slice(i, 3) for i in range(0, 200, 3)) for r in b.to_pylist()]
    assert whole == parts and whole


def test_equal_numbers_mean_equal_windows():
    words = random.Random(5).choices(["a", "b", "ab", ""], k=3000)
    numbers = repeated_passages.window_numbers(pa.array(words), 6)
    windows = [tuple(words[i : i + 6]) for i in range(len(numbers))]
    assert len(numbers) == 2995 and len(set(zip(numbers.tolist(), windows, strict=True))) == len(set(windows)) == len(np.unique(numbers))


def test_digest_is_of_the_words_that_stay(spark, tmp_path):
    rows = sample_rows(6, 50)
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(tuple(r) for r in repeated_passages.documents_without_repeats(spark, str(tmp_path)).collect())
    assert found == sorted((i, n, gone, hashlib.sha256(left.encode()).hexdigest()) for i, n, gone, left in plain(rows, 13))
