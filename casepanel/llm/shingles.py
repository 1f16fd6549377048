"""Weighted five-word shingles of texts, and their consistent weighted samples.

A shingle weighs (1 + log10 of its count in the text) * 1 / (1 + share of documents that hold it).
The inverse document frequency is mild on purpose: in a class of thousands of copies the shared
shingles are frequent because of the copies themselves, and must still count as shared.  Document
frequencies are kept for ``BUCKETS`` hash buckets, so their table has one size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from casepanel.llm.arrays import TextBlock, text_blocks

SHINGLE_WORDS = 5
BUCKETS = 1 << 16
BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS

_DRAWS, _LEVELS = 13, 16  # bits of a draw; steps of ln w
_LOW, _STEP = np.log(0.5), 0.13


def _ranks() -> np.ndarray:
    """Order of ln a over every draw (r, c, beta) and weight step, in the upper half of 64 bits."""
    rng = np.random.default_rng(7)
    r, c = rng.gamma(2, 1, (2, 1 << _DRAWS, 1))
    beta = rng.random((1 << _DRAWS, 1))
    t = np.floor((_LOW + _STEP * np.arange(_LEVELS)) / r + beta)
    log_a = np.log(c) - r * (t - beta + 1)
    _, order = np.unique(log_a, return_inverse=True)
    return order.ravel().astype(np.int64) << 32


_RANKS = _ranks()
_SEEDS = np.random.default_rng(8).integers(1, 2**62, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bucket_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(BUCKETS - 1)).astype(np.int64)


def shingles_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ordered by text: owner, hash and count.

    A text of one to four words is a single shingle; one without words has none.
    """
    words, n_words = block.words(), np.diff(block.bounds)
    at, hashes = block.windows(words, SHINGLE_WORDS)
    owner = block.owner[at]
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    if len(short):
        first, last = block.bounds[short], block.bounds[short + 1] - 1
        owner = np.concatenate([owner, short])
        hashes = np.concatenate([hashes, block.hashes.of(block.starts[first], block.ends[last])])
        order = np.argsort(owner, kind="stable")
        owner, hashes = owner[order], hashes[order]
    cut = np.searchsorted(owner, np.arange(block.n + 1))
    hashes = hashes.copy()
    for a, b in zip(cut[:-1], cut[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes) + 1, bool)
    new[1:-1] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    firsts = np.flatnonzero(new)
    return owner[firsts[:-1]], hashes[firsts[:-1]], np.diff(firsts)


def document_counts(texts: pa.Array) -> np.ndarray:
    """For each hash bucket, how many shingles of these texts fall into it, once for each text."""
    total = np.zeros(BUCKETS, np.int64)
    for block in text_blocks(texts):
        total += np.bincount(bucket_of(shingles_of(block)[1]), minlength=BUCKETS)
    return total


def weigh(hashes: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = idf[bucket_of(hashes)]
    many = counts > 1
    weights[many] *= (1 + np.log10(counts[many])).astype(np.float32)
    return weights


def samples(texts: pa.Array, idf: np.ndarray) -> Iterator[np.ndarray]:
    """For blocks of texts, one row of ``SAMPLES`` values for each text.

    Improved consistent weighted sampling: for every sample, a shingle of weight w draws r, c and
    beta by its hash; t = floor(ln w / r + beta) fixes a = c / exp(r (t - beta + 1)), and the text
    keeps its smallest a.  Two texts agree in a sample with about the probability of their weighted
    Jaccard similarity.  Draws come from a table over steps of ln w; further bits of the hash part
    shingles with the same draw, so long texts do not meet by chance.  Texts without words have 0.
    """
    for block in text_blocks(texts):
        owner, hashes, counts = shingles_of(block)
        kept = np.zeros((block.n, SAMPLES), np.int64)
        if len(owner):
            level = np.rint((np.log(weigh(hashes, counts, idf)) - _LOW) / _STEP)
            level = np.clip(level, 0, _LEVELS - 1).astype(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            drawn, ranks = np.empty_like(hashes), np.empty(len(hashes), np.int64)
            for k, seed in enumerate(_SEEDS):
                np.multiply(hashes, seed, out=drawn)
                at = (drawn >> np.uint64(64 - _DRAWS)) * np.uint64(_LEVELS) + level
                np.take(_RANKS, at.view(np.int64), out=ranks, mode="clip")
                drawn >>= np.uint64(16)
                drawn &= np.uint64(0xFFFFFFFF)
                ranks |= drawn.view(np.int64)
                kept[owner[starts], k] = np.minimum.reduceat(ranks, starts)
        yield kept


def _bags(texts: pa.Array, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, in order, and their weights."""
    for block in text_blocks(texts):
        owner, hashes, counts = shingles_of(block)
        weights = weigh(hashes, counts, idf).astype(float)
        cut = np.searchsorted(owner, np.arange(block.n + 1))
        for a, b in zip(cut[:-1], cut[1:], strict=True):
            yield hashes[a:b], weights[a:b]


def similarity(left: pa.Array, right: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts; 0 if either has no words."""
    found = []
    for (a, v), (b, w) in zip(_bags(left, idf), _bags(right, idf), strict=True):
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        shared = np.minimum(v[i], w[j]).sum()
        found.append(shared / max(v.sum() + w.sum() - shared, 1e-9))
    return np.array(found)


def changes(texts: pa.Array, hubs: pa.Array, idf: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, ...]]:
    """What each text adds to its hub and what it leaves out, as far as similar texts must share it.

    For each text: hashes of its changes, ``rest``, ``near``, and for the whole text ``changed``, ``total``
    and ``far``.  With d(x, y) the summed difference of weights, two texts are ``least`` alike if d is at
    most g times their summed weight, g = (1 - least) / (1 + least).  Measured from one hub h,
    d(x, y) = d(x, h) + d(y, h) - 2 * (changes in common).  So if x is not alike to h (``far``), a text y
    alike to x shares at least (d(x, h) + d(y, h) - g * (x + y)) / 2 of its changes, which is above 0.

    Changes are put in one order for all texts, rare ones first, and ``rest`` is the weight of a change and all
    after it.  The first common change of two texts has at least the shared weight as its rest in both.  Those
    with a smaller rest than any partner allows are left out; ``near`` marks those that a far partner allows.
    """
    g = (1 - least) / (1 + least)
    for (a, v), (b, w) in zip(_bags(texts, idf), _bags(hubs, idf), strict=True):
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        more, only = v.copy(), np.ones(len(b), bool)
        more[i] -= w[j]
        only[j] = False
        hashes, more = np.concatenate([a, b[only]]), np.concatenate([more, -w[only]])
        hashes, more = hashes[more != 0], more[more != 0]
        # A hub's shingle that many texts hold is left out by few.
        rarity = np.where(more > 0, -1, 1) * idf[bucket_of(hashes)]
        order = np.lexsort((hashes, rarity))
        hashes, more = hashes[order], more[order]
        rest = np.cumsum(np.abs(more)[::-1])[::-1]
        changed, total, hub = np.abs(more).sum(), v.sum(), w.sum()
        slack = 1e-6 * (total + hub)
        far = changed > g * (total + hub) - slack
        own = changed - total * (1 - least) / least
        near = rest >= max(own, (changed - g * (total - hub)) / 2) - slack
        given = rest >= max(own, (changed - g * (total + hub)) / 2) - slack if far else near
        yield np.where(more > 0, hashes, ~hashes)[given], rest[given], near[given], changed, total, far
