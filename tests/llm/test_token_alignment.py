"""Token alignment against a plain version with the tokenisers' own libraries.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from casepanel.llm import byte_bpe, token_alignment


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def byte_letters():
    """The letters by which byte-level BPE writes bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    return letters | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


def plain(folder, docs):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, found, links = byte_letters(), [], Counter()
    for i, text in docs:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(t)) for t in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode() for t in ids_b for p in [b.id_to_piece(t)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append((i, 0, 0, [], []))
            continue
        ends_a, ends_b = ({int(e): n for n, e in enumerate(np.cumsum([len(t) for t in x]))} for x in (bytes_a, bytes_b))
        groups, own, from_a, from_b = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, ids_a[from_a:to_a])) + "|" + ",".join(map(str, ids_b[from_b:to_b])))
            own.append((ids_a[to_a - 1], ids_b[to_b - 1]))
            from_a, from_b = to_a, to_b
        links.update(own)
        found.append((i, len(ids_a), len(ids_b), groups, own))
    best = {}
    for (_, b_id), n in links.items():
        best[b_id] = max(best.get(b_id, 0), n)
    return sorted(
        (i, n_a, n_b, len(groups), len(own), sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, n_a, n_b, groups, own in found
    )


def test_alignment_equals_a_plain_version(spark, folder):
    rng = random.Random(1)
    parts = ["the ", "lower", "case", "Ünï", "漢字", " ", "  ", "\n\n", "1234", "it's", "<|endoftext|>", "<s>", "🙂", "\t", "a" * 40, "ing "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(300)]
    texts += [None, "", " ", "▁", "a▁b", "x\u0000y", "the " * 9000, "<0x41>", "<unk>"]
    docs = [*enumerate(texts), (5, texts[5]), (5, "the end")]
    rows = spark.createDataFrame([(i, t, 3) for i, t in docs], "doc_id BIGINT, text STRING, row INT")
    ranks, pieces = byte_bpe.read_vocabulary(folder), token_alignment.read_pieces(folder)
    found = sorted(map(tuple, token_alignment.alignment(rows.repartition(3), ranks, pieces).collect()))
    assert found == plain(folder, docs)
    assert token_alignment.alignment(rows.where("false"), ranks, pieces).count() == 0


def test_bitmaps_hold_documents_and_counts(spark):
    rng = np.random.default_rng(3)
    entries = {(int(p), int(d)): int(n) for p, d, n in zip(rng.integers(0, 9, 9000) ** 2, rng.integers(0, 8192, 9000), rng.geometric(0.4, 9000), strict=True)}
    entries |= {(3, d): 1 + d % 5 for d in range(0, 8192, 2)}
    keys = sorted(entries)
    counts = np.array([entries[k] for k in keys])
    pair, planes = token_alignment.bitmaps(np.array([k[0] for k in keys]), np.array([k[1] for k in keys]), counts)
    found = Counter()
    for p, own in zip(pair.tolist(), planes, strict=True):
        bitmap, place = token_alignment.places(own.values)
        for j, d in zip(bitmap.tolist(), place.tolist(), strict=True):
            found[p, d] += 2 ** max(j - 1, 0)
    assert found == entries
    rows = [(int(p), 0, 0, [bytes(x) for x in own.as_py()]) for p, own in zip(pair, planes, strict=True)]
    table = spark.createDataFrame(rows, "a INT, b INT, container BIGINT, planes ARRAY<BINARY>")
    sums = {r.a: (r.n_docs, r.n_links) for r in token_alignment.pair_counts(table).collect()}
    assert sums == {p: (sum(k[0] == p for k in keys), sum(n for k, n in entries.items() if k[0] == p)) for p in pair.tolist()}
