"""Language of whole texts by error-correcting output codes over byte trigrams.

Each known language has a codeword of bits.  For every bit a binary classifier weighs trigrams: the
log ratio of how often they occur in the languages with a 1 and in those with a 0, each language
counting the same however many documents it has.  A text's bits are compared with every codeword by
logistic loss, weighted by how well each classifier separates its two sides; the nearest wins, and a
close second marks the text as ambiguous.

Defined results: a null text, or one without a letter, is ``und`` with score 0.  So is every text if
no labelled text was given.  With one known language, every text with a letter is of that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm.arrays import byte_blocks
from casepanel.llm.tables import table

BITS = 15
BUCKETS = 1 << BITS
#: Up to this many languages, every way to divide them is a bit; beyond, bits are drawn at random.
ALL_DIVISIONS = 5
EVIDENCE = 40  # trigrams after which more of the same no longer raise confidence
AMBIGUOUS = 0.8

_codes = np.arange(256)
#: Bytes with everything in ASCII but letters as a space.
_LETTERS = np.where((_codes >= 128) | ((_codes | 32) >= 97) & ((_codes | 32) <= 122), _codes, 32).astype(np.uint32)


def _trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Blocks of hashed trigrams: buckets, the bounds of each text in them, and the first text."""
    for data, offsets, first in byte_blocks(texts):
        x = _LETTERS[data]
        grams = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
        buckets = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int64)
        inside = np.ones(len(buckets), bool)
        for back in (1, 2):  # trigrams that reach into the next text
            across = offsets[1:-1] - back
            inside[across[(across >= 0) & (across < len(inside))]] = False
        kept = np.concatenate([[0], np.cumsum(inside)])
        yield buckets[inside], kept[np.minimum(offsets, len(inside))], first


def _prepared(docs: DataFrame, *more: str) -> DataFrame:
    """Lower-cased text between two spaces, so that a single letter has a trigram; null without letters."""
    text = F.when(F.col("text").rlike(r"\p{L}"), F.concat(F.lit(" "), F.lower("text"), F.lit(" ")))
    return docs.select(*more, text.alias("text"))


class Codes(NamedTuple):
    languages: list[str]
    words: np.ndarray  # [language, bit] of -1 and 1
    weights: np.ndarray  # [bit, bucket]
    trust: np.ndarray  # of each bit


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 for each of ``n`` languages; no column is constant or the reverse of another."""
    if n < 2:
        return np.zeros((n, 0), np.int64)
    if n <= ALL_DIVISIONS:
        divisions = np.arange(1, 2 ** (n - 1))
        return np.where((divisions >> np.arange(n)[:, None]) & 1, 1, -1)
    rng = np.random.default_rng(n)
    size = int(np.ceil(10 * np.log2(n)))
    drawn = [np.stack([rng.permutation(np.where(np.arange(n) < n // 2, 1, -1)) for _ in range(size)], 1) for _ in range(50)]
    apart = [(w @ w.T - 2 * size * np.eye(n)).max() for w in drawn]
    return drawn[int(np.argmin(apart))]


def learn_languages(labelled: DataFrame) -> Codes:
    """Classifiers from every row of ``labelled(text, lang)``; trigrams are counted where the rows are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for buckets, bounds, first in _trigrams(batch["text"]):
                own = langs[first : first + len(bounds) - 1]
                for lang in set(own):
                    part = np.repeat(own == lang, np.diff(bounds))
                    found = np.bincount(buckets[part], minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(found[some])], ["lang", "bucket", "n"]
            )

    rows = _prepared(labelled.where("lang IS NOT NULL"), "lang").where("text IS NOT NULL")
    counted = rows.mapInArrow(count, "lang STRING, bucket BIGINT, n BIGINT").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    names, which = np.unique(found["lang"].to_numpy().astype(str), return_inverse=True)
    counts = np.full((len(names), BUCKETS), 0.1)
    counts[which, found["bucket"].to_numpy()] += found["n"].to_numpy()
    shares = counts / counts.sum(1, keepdims=True)
    words = codewords(len(names))
    weights, trust = np.zeros((words.shape[1], BUCKETS)), np.zeros(words.shape[1])
    for k, side in enumerate(words.T):
        high, low = shares[side > 0].mean(0), shares[side < 0].mean(0)
        weights[k] = np.log(high) - np.log(low)
        trust[k] = min((shares[side > 0] @ weights[k]).min(), -(shares[side < 0] @ weights[k]).max())
    trust = np.maximum(trust, 1e-3)
    return Codes(names.tolist(), words, weights.astype(np.float32), trust / max(trust.sum(), 1e-9))


def _decode(texts: pa.Array, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest language for each text, and its share of the likelihood."""
    best, scores = [], []
    for buckets, bounds, _ in _trigrams(texts):
        n = np.diff(bounds)
        margins = np.zeros((len(n), len(codes.trust)))
        some = np.flatnonzero(n)
        for k, weights in enumerate(codes.weights if len(some) else ()):
            margins[some, k] = np.add.reduceat(weights[buckets], bounds[some]) / n[some]
        margins *= np.minimum(n, EVIDENCE)[:, None]
        loss = np.logaddexp(0, -margins[:, None, :] * codes.words) @ codes.trust
        nearness = np.exp(loss.min(1, keepdims=True) - loss)
        best.append(loss.argmin(1))
        scores.append(nearness.max(1) / nearness.sum(1))
    return (np.concatenate(best), np.concatenate(scores)) if best else (np.zeros(0, int), np.zeros(0))


def predict_languages(docs: DataFrame, codes: Codes) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for each document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*codes.languages, "und"], object)
        for batch in batches:
            unknown = batch["text"].is_null().to_numpy(zero_copy_only=False) | (not codes.languages)
            best, score = _decode(batch["text"], codes) if codes.languages else (np.zeros(len(unknown), int),) * 2
            best, score = np.where(unknown, -1, best), np.where(unknown, 0.0, score)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(score < AMBIGUOUS)],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    rows = _prepared(docs, "doc_id")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred STRING, score DOUBLE, ambiguous BOOLEAN")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled two thirds that are not held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = predict_languages(docs, learn_languages(docs.where(~held_out).select("text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
