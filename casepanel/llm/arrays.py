"""Texts of an Arrow batch as numpy arrays: words, lines, and hashes of any span.

A batch is cut into blocks of about ``BLOCK_BYTES``, so temporary arrays stay small however long
the texts are; only a single text longer than that makes a larger block.  Hashes are 64-bit and do
not depend on the block or the batch a text arrives in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: White space between words: space and the control characters 9 to 13.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        table = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table


class SpanHashes:
    """Hashes of any span of a sequence in constant time, from prefix sums."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _power_table(_BASE, n)[:n], out=self.sums[1:])
        self.back = _power_table(pow(_BASE, -1, 2**64), n)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def count_in(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many true items (or their sum) each range bounds[i]:bounds[i+1] holds."""
    sums = np.concatenate([[0], np.cumsum(mask)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


class TextBlock:
    """Some texts, one after the other: ``data`` bytes, text i at offsets[i]:offsets[i+1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self.n = len(offsets) - 1
        self.hashes = SpanHashes(_BYTE_VALUES[self.data])
        word = ~SPACE[self.data]
        self.in_word = word
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate([[False], word[:-1]])))
        self.ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate([word[1:], [False]]))) + 1
        #: Words of text i are bounds[i]:bounds[i+1].
        self.bounds = np.searchsorted(self.starts, offsets)
        self.owner = np.repeat(np.arange(self.n), np.diff(self.bounds))

    def words(self) -> np.ndarray:
        """A hash for each word."""
        return self.hashes.of(self.starts, self.ends)

    def windows(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        at = np.arange(len(words) - size + 1) if len(words) >= size else np.zeros(0, np.int64)
        at = at[self.owner[at] == self.owner[at + size - 1]] if len(at) else at
        return at, SpanHashes(words).of(at, at + size)


def byte_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The texts of an Arrow column in blocks: bytes, where each text ends, and the first text's index.

    Null counts as an empty text.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at
        at = to


def text_blocks(texts: pa.Array, lower: bool = False) -> Iterator[TextBlock]:
    """The same blocks with their words; ``lower`` turns A-Z into a-z first."""
    for data, offsets, first in byte_blocks(texts):
        yield TextBlock(LOWER[data] if lower else data, offsets, first)
