"""Byte-level BPE over whole texts: token ids out, and the bytes back from the ids.

Each text is split by ``SPLIT``; a piece that is a token is taken as it is, and the others are merged
together, many at a time: pieces of about one length form the rows of a padded matrix of ids.  Every
round merges the leftmost pair of lowest rank in each row, found by a hash table of pairs, and closes
the gap.  Rows without a pair left are done.  Pieces met before are remembered, up to a fixed number.

Defined results: null and empty texts have no ids.  Special tokens in a text are plain text.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm.tables import table

#: How a text is cut into pieces before merging; part of the vocabulary's definition.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Widths of the padded matrices; longer pieces are merged one by one with a heap.
WIDTHS = np.array([*range(1, 17), 20, 24, 32, 48, 64, 128, 256])
REMEMBERED_PIECES = 400_000
BLOCK_CHARS = 2_000_000
_NONE = np.int32(2**31 - 1)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs values[start : start + size], one after the other."""
    ends = np.cumsum(sizes)
    shift = np.repeat(starts - (ends - sizes), sizes)
    shift += np.arange(len(shift))
    return values[shift]


class ByteBpe:
    """A vocabulary given as token bytes by rank; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        ordered = sorted(ranks, key=ranks.get)
        ids = np.array([ranks[t] for t in ordered])
        sizes = np.array([len(t) for t in ordered])
        self.token_sizes, self.token_starts = np.zeros((2, ids.max() + 1), np.int64)
        self.token_sizes[ids], self.token_starts[ids] = sizes, np.cumsum(sizes) - sizes
        self.token_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        pairs = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: ranks[t]
            for t in ordered
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self._hash_pairs(np.array(list(pairs), np.uint64), np.array(list(pairs.values()), np.int32))
        self._forget()

    def _hash_pairs(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Open addressing: a pair lies in the first free place at or after its own."""
        bits = max(4, int(len(keys)).bit_length() + 2)
        self.shift, self.last = np.uint64(64 - bits), 2**bits - 1
        self.keys, self.values = np.full(2**bits, 2**64 - 1, np.uint64), np.full(2**bits, _NONE, np.int32)
        at = self._place(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[at] == 2**64 - 1)
            _, first = np.unique(at[free], return_index=True)
            put = free[first]
            self.keys[at[put]], self.values[at[put]] = keys[put], values[put]
            left = np.ones(len(keys), bool)
            left[put] = False
            keys, values, at = keys[left], values[left], (at[left] + 1) & self.last

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair of ids merges into, or ``_NONE``; ids below 0 are padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF))
        at = self._place(keys)
        found = self.keys[at]
        ranks = np.where(found == keys, self.values[at], _NONE)
        open_ = np.flatnonzero((found != keys) & (found != 2**64 - 1))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.last
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.values[at[open_[hit]]]
            open_ = open_[~hit & (found != 2**64 - 1)]
        return ranks

    def _merge_rows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row of a padded matrix to the end: the ids (padded again) and their number."""
        n, width = ids.shape
        done, sizes, rows = np.full((n, width), -1, np.int32), np.zeros(n, np.int64), np.arange(n)
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, width - 1)
        while len(ids):
            width = ids.shape[1]
            at = ranks.argmin(1) if width > 1 else np.zeros(len(ids), np.int64)
            each = np.arange(len(ids))
            merged = ranks[each, at] if width > 1 else np.full(len(ids), _NONE)
            over = merged == _NONE
            if over.any():
                done[rows[over], :width] = ids[over]
                live = ~over
                ids, ranks, rows, at, merged = ids[live], ranks[live], rows[live], at[live], merged[live]
                each = np.arange(len(ids))
                if not len(ids):
                    break
            ids[each, at] = merged
            keep = np.ones(ids.shape, bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(len(ids), width - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(ids), width - 2)
            for side in (at - 1, at):
                some = np.flatnonzero((side >= 0) & (side < width - 2))
                ranks[some, side[some]] = self.pair_ranks(ids[some, side[some]], ids[some, side[some] + 1])
        np.sum(done >= 0, 1, out=sizes)
        return done[done >= 0], sizes

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece: pairs wait in a heap by rank, then place."""
        ids = [int(i) for i in self.byte_ids[np.frombuffer(piece, np.uint8)]]
        size, tokens = len(ids), self.tokens
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < size:
                rank = self.ranks.get(tokens[ids[i]] + tokens[ids[after[i]]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

        for i in range(size):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            if ids[i] != left or after[i] >= size or ids[after[i]] != right:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[i] < size:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of a single piece."""
        return [self.ranks[piece]] if piece in self.ranks else self._merge_long(piece).tolist()

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in a row, and how many each piece has."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        found, order, counts = [whole[whole >= 0].astype(np.int32)], [np.flatnonzero(whole >= 0)], []
        counts.append(np.ones(len(order[0]), np.int64))
        width = np.where(whole >= 0, -1, np.searchsorted(WIDTHS, sizes))
        for w in np.unique(width[width >= 0]):
            rows = np.flatnonzero(width == w)
            if w == len(WIDTHS):
                for row in rows:
                    found.append(self._merge_long(pieces[row]))
                    order.append(np.array([row]))
                    counts.append(np.array([len(found[-1])]))
                continue
            place = np.arange(WIDTHS[w])
            inside = place < sizes[rows][:, None]
            ids = np.full(inside.shape, -1, np.int32)
            ids[inside] = self.byte_ids[data[(starts[rows][:, None] + place)[inside]]]
            merged, count = self._merge_rows(ids)
            found.append(merged)
            order.append(rows)
            counts.append(count)
        order, counts, found = np.concatenate(order), np.concatenate(counts), np.concatenate(found)
        back = np.argsort(order)
        return gather(found, (np.cumsum(counts) - counts)[back], counts[back]), counts[back]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        split = [_split(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        new = list(set().union(*split).difference(self.known))
        if new:
            ids, sizes = self.encode_pieces([p.encode() for p in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        n_pieces = np.array([len(pieces) for pieces in split])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, n_pieces.sum())
        sizes = self.sizes[at]
        ids = gather(self.ids, (np.cumsum(self.sizes) - self.sizes)[at], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(n_pieces)])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The bytes that each run of ids stands for, as an Arrow binary column."""
        lengths = self.token_sizes[ids]
        data = gather(self.token_bytes, self.token_starts[ids], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
        )


_split = regex.compile(SPLIT).findall


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def load(vocabulary: bytes) -> ByteBpe:
    """The encoder for a rank file: lines of a token in base 64 and its rank."""
    lines = (line.split() for line in vocabulary.splitlines() if line)
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in lines})


def tokenized(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``(doc_id, ids, decoded)`` for each document: its token ids, and the bytes they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(shared.value)
        for batch in batches:
            texts = batch["text"].fill_null("").to_pylist()
            at = 0
            while at < len(texts):
                to, chars = at, 0
                while to < len(texts) and (to == at or chars + len(texts[to]) <= BLOCK_CHARS):
                    chars, to = chars + len(texts[to]), to + 1
                ids, sizes = bpe.encode(texts[at:to])
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][at:to],
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(ids, pa.int32())),
                        bpe.decode(ids, sizes).cast(pa.binary()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )
                at = to

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids ARRAY<INT>, decoded BINARY")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    found = tokenized(table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
