"""Ranked search against a plain version that scores every document.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from casepanel.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, queries, best):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    found = []
    for item, text in queries:
        scores = []
        for i, c, n in counted:
            m = 100 - 25 + (25 * n * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if c[t]
            )
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found)


def sample(seed, n, words):
    rng = random.Random(seed)
    names = ["the", "of", "The", "É1", "漢字", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(names))]
    return [" ".join(rng.choices(names, weights, k=rng.randint(0, words))) for _ in range(n)]


def test_best_documents_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 400)
    texts = [*sample(1, 400, 60), None, "", "---", "w1 w1 w1", "w1 w1 w1", "the " * 30_000]
    docs = [(i * 3 % 1001, t) for i, t in enumerate(texts)] + [(3, texts[1]), (3, "w9 w9")]
    queries = [*enumerate(sample(2, 25, 30)), (90, None), (91, "?"), (92, "unknown"), (93, "W1-w1.w1")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id BIGINT, text STRING, score INT")
    asked = spark.createDataFrame([(i, t, 5) for i, t in queries], "item_id BIGINT, text STRING, doc_id INT")
    for best in (1, 20):
        found = ranked_search.best_documents(table.repartition(3), asked.union(asked), best).collect()
        assert sorted(map(tuple, found)) == plain(docs, queries, best)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 300)
    found = ranked_search.best_documents(table, asked, 20).collect()
    assert sorted(map(tuple, found)) == plain(docs, queries, 20)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id BIGINT, text STRING")
    asked = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.best_documents(docs.where("false"), asked).count() == 0
    assert ranked_search.best_documents(docs, asked.where("false")).count() == 0
    assert [tuple(r)[:3] for r in ranked_search.best_documents(docs, asked).collect()] == [(1, 1, 1)]
