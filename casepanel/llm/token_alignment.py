"""Alignment of two tokenisers: which of their tokens end together, and how often in the corpus.

Tokeniser A is byte-level BPE, B a sentence-piece model.  Both split the bytes of a space and the text.
Where a token of A and one of B end at the same byte, the tokens before form a group, and the two that
end there are linked.  A pair of ids counts as often as it is linked in all texts.

1. Each text is split once.  Its counts and groups are kept, and its links go into an inverted table:
   for each pair, bitmaps over ``CONTAINER`` documents.  The first bitmap has the documents with the
   pair; each further one, a plane, has those where that bit of the remaining count is set.
2. Setting bits merges the links of many texts.  Bits counted in the first bitmap give a pair's
   documents, and those of all planes, each by its weight, its links.  Only these sums are grouped.
3. The sums go back to the bitmaps, which return them to their documents.

A bitmap with few bits is a list of places of two bytes each, so a pair takes little room however rare
or common it is.

Defined results: null and empty texts, and texts whose bytes a tokeniser changes, have no tokens.
Special tokens in a text are plain text.  A repeated row counts again.  An empty table gives an empty
result; other columns are not read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm import byte_bpe
from casepanel.llm.byte_bpe import gather
from casepanel.llm.tables import table
from casepanel.session import materialize

PIECES_FILE = "piece_bpe_32k.model"
#: Documents that one bitmap covers, and its bytes if it is no list of places.
CONTAINER = 8192
BITMAP_BYTES = CONTAINER // 8
BLOCK_CHARS = 1_000_000


class TokenBytes:
    """The bytes of each token id, one after the other."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)


class Aligner:
    def __init__(self, ranks: bytes, pieces: bytes):
        a = byte_bpe.load(ranks).ranks
        self.split_a = tiktoken.Encoding("a", pat_str=byte_bpe.SPLIT, mergeable_ranks=a, special_tokens={}).encode_ordinary
        b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.split_b, self.n_b = b.encode, b.get_piece_size()
        known = {i: t for t, i in a.items()}
        self.a = TokenBytes([known.get(i, b"") for i in range(max(known) + 1)])
        names = [b.id_to_piece(i) for i in range(self.n_b)]
        self.b = TokenBytes(
            [bytes([int(t[3:5], 16)]) if b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(names)]
        )
        # Each id as text before a comma, and before the end of its side of a group.
        self.text = np.array(
            [f"{i}{end}" for n, ends in ((len(self.a.sizes), ",|"), (self.n_b, ",;")) for end in ends for i in range(n)], object
        )

    @staticmethod
    def _spelled(lists: list[list[int]], tokens: TokenBytes, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether each text's ids stand for its bytes."""
        ids = np.fromiter(chain.from_iterable(lists), np.int64)
        counts, lengths = np.array([len(x) for x in lists]), tokens.sizes[ids]
        right = np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]) == sizes
        keep = np.repeat(right, counts)
        same = gather(tokens.data, tokens.starts[ids[keep]], lengths[keep]) == data[np.repeat(right, sizes)]
        right[np.repeat(np.flatnonzero(right), sizes[right])[~same]] = False
        return right

    def align(self, texts: list[str]) -> dict[str, np.ndarray]:
        """For texts that are not empty: tokens and groups of each, its digest, and every link (text, a, b)."""
        spaced = [" " + text for text in texts]
        raw = [text.encode() for text in spaced]
        sizes = np.array([len(x) for x in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        all_a, all_b = [self.split_a(text) for text in spaced], self.split_b(texts, num_threads=1)
        kept = np.flatnonzero(self._spelled(all_a, self.a, data, sizes) & self._spelled(all_b, self.b, data, sizes))
        n_a, n_b = (np.array([len(x[i]) for i in kept], np.int64) for x in (all_a, all_b))
        a, b = (np.fromiter(chain.from_iterable(x[i] for i in kept), np.int64) for x in (all_a, all_b))
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        ends, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        # Tokens in groups: those of A before those of B, in page order.
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        line = np.empty(len(a) + len(b), np.int64)
        side_a, side_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        side_a[last_a], side_b[last_b] = len(self.a.sizes), self.n_b
        line[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + side_a
        line[np.arange(len(b)) + (last_a + 1)[group_b]] = b + side_b + 2 * len(self.a.sizes)
        parts, bounds = self.text[line].tolist(), np.concatenate([[0], np.cumsum(n_a + n_b)])
        digests = [
            hashlib.sha256("".join(parts[s:e])[:-1].encode()).hexdigest()
            for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
        ]
        owner = np.repeat(np.arange(len(kept)), n_a)[last_a]
        found = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner, minlength=len(kept))}
        return found | {"text": kept, "digest": digests, "links": (kept[owner], a[last_a], b[last_b])}


@lru_cache(maxsize=1)
def load(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def bitmaps(pairs: np.ndarray, docs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The distinct pairs and their bitmaps: the documents, then a plane for each bit of the counts less one.

    The entries are distinct and in order of pairs, then documents.
    """
    named, of_pair = np.unique(pairs, return_inverse=True)
    most = np.zeros(len(named), np.int64)
    np.maximum.at(most, of_pair, counts - 1)
    planes = 1 + np.where(most > 0, np.frexp(most.astype(np.float64))[1], 0)
    first = np.cumsum(planes) - planes
    slot, doc = [first[of_pair]], [docs]
    for plane in range(1, planes.max(initial=1)):
        some = np.flatnonzero((counts - 1) >> (plane - 1) & 1)
        slot.append(first[of_pair[some]] + plane)
        doc.append(docs[some])
    slot, doc = np.concatenate(slot), np.concatenate(doc)
    order = np.argsort(slot, kind="stable")
    slot, doc = slot[order], doc[order]
    n = np.bincount(slot, minlength=planes.sum())
    dense = 2 * n >= BITMAP_BYTES
    ends = np.concatenate([[0], np.cumsum(np.where(dense, BITMAP_BYTES, 2 * n))])
    data = np.zeros(ends[-1], np.uint8)
    listed = ~dense[slot]
    rank = np.arange(len(slot)) - (np.cumsum(n) - n)[slot]
    data.view(np.uint16)[(ends[slot] // 2 + rank)[listed]] = doc[listed]
    slot, doc = slot[~listed], doc[~listed]
    np.bitwise_or.at(data, ends[slot] + (doc >> 3), (1 << (doc & 7)).astype(np.uint8))
    values = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    return named, pa.ListArray.from_arrays(pa.array(np.append(first, len(n)).astype(np.int32)), values)


def places(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every set bit of some bitmaps: the bitmap's number and the document's place."""
    _, ends, data = values.buffers()
    ends = np.frombuffer(ends, np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    sizes = np.diff(ends)
    dense, listed = np.flatnonzero(sizes == BITMAP_BYTES), np.flatnonzero(sizes != BITMAP_BYTES)
    short = gather(data, ends[listed], sizes[listed]).view(np.uint16)
    bits = np.unpackbits(gather(data, ends[dense], sizes[dense]), bitorder="little").reshape(-1, CONTAINER)
    row, place = np.nonzero(bits)
    return np.concatenate([np.repeat(listed, sizes[listed] // 2), dense[row]]), np.concatenate([short.astype(np.int64), place])


_KEPT = "row BIGINT, doc_id {}, n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups_sha256 STRING"
_INVERTED = "a INT, b INT, container BIGINT, planes ARRAY<BINARY>"


def align(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Two kinds of rows: one for each text (with ``row``), and one for each pair and container."""
    context = docs.sparkSession.sparkContext
    files = context.broadcast((ranks, pieces))
    kind = docs.schema["doc_id"].dataType.simpleString()
    types = [pa.int64(), None, *[pa.int64()] * 3, pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.binary())]
    names = [part.split()[0] for part in f"{_KEPT}, {_INVERTED}".split(", ")]

    def full(columns: dict[str, pa.Array], id_type: pa.DataType) -> pa.RecordBatch:
        """A batch with nulls for the columns of the other kind of rows."""
        n = len(next(iter(columns.values())))
        arrays = [columns.get(c, pa.nulls(n, t or id_type)).cast(t or id_type) for c, t in zip(names, types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(*files.value)
        for batch in batches:
            id_type = batch["doc_id"].type
            number = batch["row"].to_numpy()
            for container in np.unique(number // CONTAINER):
                here = np.flatnonzero(number // CONTAINER == container)
                links = []
                for found, part in _blocks(batch, here, aligner):
                    yield full(found, id_type)
                    links.append(part)
                key, count = np.concatenate([x[0] for x in links]), np.concatenate([x[1] for x in links])
                order = np.argsort(key)
                pair, doc = np.divmod(key[order], CONTAINER)
                pair, planes = bitmaps(pair, doc, count[order])
                a, b = np.divmod(pair, aligner.n_b)
                for at in range(0, len(pair), 50_000):
                    some = slice(at, at + 50_000)
                    own = {"a": pa.array(a[some]), "b": pa.array(b[some]), "planes": planes[some]}
                    yield full(own | {"container": pa.array(np.full(len(a[some]), container))}, id_type)

    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    return rows.mapInArrow(split, f"{_KEPT.format(kind)}, {_INVERTED}")


def _blocks(batch: pa.RecordBatch, rows: np.ndarray, aligner: Aligner) -> Iterator[tuple[dict[str, pa.Array], tuple]]:
    """Some rows of a batch, a few texts at a time: their own columns, and how often each (pair, document) is linked."""
    chars = np.cumsum(pc.utf8_length(batch["text"]).fill_null(0).to_numpy()[rows])
    for part in np.split(rows, np.flatnonzero(np.diff(chars // BLOCK_CHARS)) + 1):
        own = batch.take(pa.array(part))
        texts = own["text"].to_pylist()
        some = np.array([i for i, text in enumerate(texts) if text], np.int64)
        columns = {c: np.zeros(len(part), np.int64) for c in ("n_a", "n_b", "n_groups")}
        digests, links = np.full(len(part), "", object), (np.zeros(0, np.int64),) * 2
        if len(some):
            found = aligner.align([texts[i] for i in some])
            for name, column in columns.items():
                column[some[found["text"]]] = found[name]
            digests[some[found["text"]]] = found["digest"]
            text, a, b = found["links"]
            place = own["row"].to_numpy()[some[text]] % CONTAINER
            links = np.unique((a * aligner.n_b + b) * CONTAINER + place, return_counts=True)
        yield {
            "row": own["row"], "doc_id": own["doc_id"], "groups_sha256": pa.array(digests, pa.string()),
            **{name: pa.array(column) for name, column in columns.items()},
        }, links


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, n_docs, n_links)``: documents and links of every pair of ids, by counting bits."""
    bits = f"IF(octet_length(p) = {BITMAP_BYTES}, bitmap_count(p), octet_length(p) DIV 2)"
    weighted = f"transform(planes, (p, i) -> {bits} * shiftleft(1L, greatest(i - 1, 0)))"
    pairs = aligned.where("a IS NOT NULL").select(
        "a", "b", F.expr(f"transform(slice(planes, 1, 1), p -> {bits})[0]").alias("docs"),
        F.expr(f"aggregate({weighted}, 0L, (x, y) -> x + y)").alias("links"),
    )
    return pairs.groupBy("a", "b").agg(F.sum("docs").alias("n_docs"), F.sum("links").alias("n_links"))


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up, for every document of a container, what its pairs count; containers arrive one after the other."""
    open_, sums = None, np.zeros((2, CONTAINER), np.int64)

    def done() -> pa.RecordBatch:
        some = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays(
            [pa.array(open_ * CONTAINER + some), pa.array(sums[0, some]), pa.array(sums[1, some])], ["row", "count_sum", "n_best"]
        )

    for batch in batches:
        container = batch["container"].to_numpy()
        for now in np.unique(container):
            if now != open_:
                if open_ is not None:
                    yield done()
                open_, sums = now, np.zeros((2, CONTAINER), np.int64)
            part = batch.filter(pa.array(container == now))
            planes = part["planes"]
            n = np.diff(planes.offsets.to_numpy())
            owner = np.repeat(np.arange(len(n)), n)
            plane = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            bitmap, place = places(planes.flatten())
            times = (1 << np.maximum(plane - 1, 0))[bitmap]
            np.add.at(sums[0], place, times * part["n_links"].to_numpy()[owner[bitmap]])
            np.add.at(sums[1], place, times * part["best"].to_numpy()[owner[bitmap]])
    if open_ is not None:
        yield done()


def alignment(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Tokens, groups and links of every text, with how common its links are in the whole table."""
    aligned = materialize(align(docs, ranks, pieces), "aligned-tokens")
    counts = pair_counts(aligned)
    most = counts.groupBy("b").agg(F.max("n_links").alias("most"))
    scores = counts.join(most, "b").select("a", "b", "n_links", (F.col("n_links") == F.col("most")).cast("long").alias("best"))
    postings = aligned.where("a IS NOT NULL").select("a", "b", "container", "planes").join(scores, ["a", "b"])
    postings = postings.select("container", "planes", "n_links", "best").repartition("container").sortWithinPartitions("container")
    sums = postings.mapInArrow(_returned, "row BIGINT, count_sum BIGINT, n_best BIGINT")
    texts = aligned.where("row IS NOT NULL").select("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    return texts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256",
    )


def read_pieces(folder: str | None = None) -> bytes:
    """The sentence-piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenisers line up in every document."""
    docs = table(spark, data_dir, "documents")
    return alignment(docs, byte_bpe.read_vocabulary(tokenizer_dir), read_pieces(tokenizer_dir))
