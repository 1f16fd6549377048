"""Benchmark passages in documents, found by latent semantic retrieval, also when reworded in part.

1. Documents are cut into passages of 16 words, as TF-IDF vectors over hashed words.
2. A randomised SVD gives their main directions: each passage is added with a random sign to one of
   512 rows (a sparse random projection that every task sums on its own), and the small matrix of
   row sums is decomposed.  Word weights are a column scale, so one reading yields both.
3. Benchmark texts, in pieces of up to 16 words, are compared by cosine with windows of the same length, one
   every four words.
4. Close windows are checked in full: the longest common subsequence of words between the benchmark
   text and the document around the window must cover 80 % of the text, or 60 % if the text's last
   words, where an answer stands, occur there in order.
5. Texts copied word for word are found at any length by the hash of their first words, then of all.

The benchmark is a stated set of queries, in parts of about ``PART_BYTES``: each task holds one part and reads
its documents once.

Defined results: null or empty texts match nothing, on either side.  Benchmark texts under
``LEAST_WORDS`` words match only word for word, and those under ``VERBATIM_WORDS`` match nothing, as
one or two words stand in any text.  Repeated documents give repeated
findings; a repeated row of the benchmark asks nothing new.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm.arrays import SpanHashes, TextBlock, text_blocks
from casepanel.llm.tables import table

TERM_BITS = 12
TERMS = 1 << TERM_BITS  # hashed words; one more stands for "no word"
PASSAGE_WORDS = 16
STEP_WORDS = 4
SKETCH_ROWS = 512
DIMENSIONS = 96
#: Of texts with three words in ten replaced, this finds 99 % at 16 words or more, 96 % at 12 and 97 % at 8.
LEAST_COSINE = 0.5
LEAST_SHARED_WORDS = 8  # of a piece's 16, before the full check
LEAST_WORDS = 8
VERBATIM_WORDS = 3
CERTAIN, LIKELY = 0.8, 0.6
ANSWER_WORDS = 3
PART_BYTES = 1 << 22  # of benchmark texts, sent to every task at a time
PAIRS = 1 << 16  # of windows and pieces compared word by word at a time


def _runs(block: TextBlock, terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words in runs of ``size``: the terms (padded with TERMS), the text, the first word."""
    counts = -(-np.diff(block.bounds) // size)
    firsts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(block.n), counts)
    start = block.bounds[:-1][owner] + (np.arange(len(owner)) - firsts[owner]) * size
    at = start[:, None] + np.arange(size)
    runs = np.append(terms, [TERMS] * size)[at]
    last = np.append(firsts[counts > 0][1:], len(owner))[: (counts > 0).sum()] - 1
    runs[last] = np.where(at[last] < block.bounds[1:][owner[last]][:, None], runs[last], TERMS)
    return runs, owner, start


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - TERM_BITS)).astype(np.int32)


class Directions(NamedTuple):
    """Latent coordinates of each term: the sum over a passage's words is its place."""

    places: np.ndarray


def latent_directions(docs: DataFrame) -> Directions:
    """Randomised SVD of the TF-IDF passages of all documents, scaled to equal spread."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((SKETCH_ROWS + 1, TERMS + 1))
        for batch in batches:
            for block in text_blocks(batch["text"], lower=True):
                words = block.words()
                runs, _, start = _runs(block, _terms(words), PASSAGE_WORDS)
                if not len(runs):
                    continue
                draw = words[start]  # by the passage's first word and place: the same in every attempt
                draw = (draw ^ np.arange(len(draw), dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                row, sign = (draw >> np.uint64(55)).astype(np.int64), np.where(draw & np.uint64(1 << 40), 1.0, -1.0)
                flat = (row[:, None] * (TERMS + 1) + runs).ravel()
                sums[:-1] += np.bincount(flat, np.repeat(sign, PASSAGE_WORDS), sums[:-1].size).reshape(sums[:-1].shape)
                runs = np.sort(runs, 1)
                new = np.ones(runs.shape, bool)
                new[:, 1:] = runs[:, 1:] != runs[:, :-1]
                sums[-1] += np.bincount(runs[new], minlength=TERMS + 1)
                sums[-1, -1] += len(runs) - (runs[:, -1] == TERMS).sum()  # the last term counts passages
        if sums[-1].any():
            yield _rows(np.arange(SKETCH_ROWS + 1), sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, data in zip(batch["row"].to_pylist(), batch["sums"].to_pylist(), strict=True):
                sums[row] = sums.get(row, 0) + np.frombuffer(data, np.float32)
        if sums:
            yield _rows(np.array(list(sums)), np.stack(list(sums.values())))

    schema = "row BIGINT, sums BINARY"
    found = docs.select("text").mapInArrow(sketch, schema).repartition("row").mapInArrow(add, schema).toArrow()
    sums = np.zeros((SKETCH_ROWS + 1, TERMS + 1))
    for row, data in zip(found["row"].to_pylist(), found["sums"].to_pylist(), strict=True):
        sums[row] = np.frombuffer(data, np.float32)
    passages = max(sums[-1, -1], 1)
    idf = np.log(passages / np.maximum(sums[-1], 1)).clip(0)
    idf[TERMS] = 0
    _, spread, directions = np.linalg.svd(sums[:-1] * idf, full_matrices=False)
    keep = min(DIMENSIONS, int((spread > 1e-6 * max(spread[0], 1e-9)).sum()))
    places = directions[:keep].T / np.maximum(spread[:keep], 1e-9) * np.sqrt(passages)
    return Directions((places * idf[:, None]).astype(np.float32))


def _rows(row: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    data = [r.astype(np.float32).tobytes() for r in sums]
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(data, pa.binary())], ["row", "sums"])


def _place(runs: np.ndarray, places: np.ndarray) -> np.ndarray:
    total = places[runs[:, 0]]
    for column in runs.T[1:]:
        total += places[column]
    return total


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None], 1e-9)


class Queries(NamedTuple):
    """Pieces of the benchmark texts and the words of each text."""

    ids: list
    words: list[np.ndarray]
    item: np.ndarray  # of each piece
    terms: np.ndarray
    vectors: np.ndarray
    steps: np.ndarray  # the length of each piece, in steps
    opening: np.ndarray  # hash of each text's first words, ascending
    whole: np.ndarray  # hash of all its words
    opened_by: np.ndarray  # the text


def benchmark_queries(ids: list, texts: pa.Array, directions: Directions) -> Queries:
    words, item, pieces = [], [], []
    for block in text_blocks(texts, lower=True):
        hashes = block.words()
        for i in range(block.n):
            own = hashes[block.bounds[i] : block.bounds[i + 1]]
            words.append(own)
            if len(own) < LEAST_WORDS:
                continue
            last = max(len(own) - PASSAGE_WORDS, 0)
            for at in sorted({*range(0, last + 1, PASSAGE_WORDS), last}):
                piece = np.full(PASSAGE_WORDS, TERMS, np.int32)
                part = _terms(own[at : at + PASSAGE_WORDS])
                piece[: len(part)] = part
                item.append(block.first + i)
                pieces.append(piece)
    terms = np.array(pieces, np.int32).reshape(-1, PASSAGE_WORDS)
    steps = (terms < TERMS).sum(1) // STEP_WORDS
    long = [i for i, own in enumerate(words) if len(own) >= VERBATIM_WORDS]
    opening, whole = (
        np.array([SpanHashes(words[i]).of(np.array([0]), np.array([n or len(words[i])]))[0] for i in long], np.uint64)
        for n in (VERBATIM_WORDS, None)
    )
    order = np.argsort(opening)
    by_opening = opening[order], whole[order], np.array(long, np.int64)[order]
    vectors = _unit(_place(terms, directions.places))
    return Queries(ids, words, np.array(item, np.int64), terms, vectors, steps, *by_opening)


def _copies(block: TextBlock, words: np.ndarray, queries: Queries) -> Iterator[tuple[int, int]]:
    """Text and benchmark text of every passage that repeats the latter word for word."""
    first, hashes = block.windows(words, VERBATIM_WORDS)
    low, high = (np.searchsorted(queries.opening, hashes, side) for side in ("left", "right"))
    found = np.flatnonzero(high > low)
    n = (high - low)[found]
    query = np.repeat(low[found] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    first, item = np.repeat(first[found], n), queries.opened_by[query]
    end = first + np.array([len(own) for own in queries.words], np.int64)[item]
    inside = np.flatnonzero(end <= block.bounds[1:][block.owner[first]])
    first, end, item, query = first[inside], end[inside], item[inside], query[inside]
    same = SpanHashes(words).of(first, end) == queries.whole[query]
    return zip(block.owner[first[same]].tolist(), item[same].tolist(), strict=True)


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``item``."""
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | (1 << i)
    full = (1 << len(item)) - 1
    open_ = full
    for word in text.tolist():
        hit = open_ & where.get(word, 0)
        if hit:
            open_ = ((open_ + hit) | (open_ - hit)) & full
    return len(item) - open_.bit_count()


def _close(steps: np.ndarray, owner: np.ndarray, queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First step, piece and cosine of all windows that lie close to a piece of their own length."""
    for length in np.unique(queries.steps).tolist():
        windows = steps.copy()
        for k in range(1, length):
            windows[:-k] += steps[k:] * (owner[k:] == owner[:-k])[:, None]
        windows = _unit(windows)
        pieces = np.flatnonzero(queries.steps == length)
        for some in np.split(pieces, range(1024, len(pieces), 1024)):
            for part in range(0, len(windows), 4096):
                cosines = (windows[part : part + 4096] @ queries.vectors[some].T).ravel()
                flat = np.flatnonzero(cosines >= LEAST_COSINE)
                for near in np.split(flat, range(PAIRS, len(flat), PAIRS)):
                    yield near // len(some) + part, some[near % len(some)], cosines[near]


def _matches(block: TextBlock, queries: Queries, places: np.ndarray) -> Iterator[tuple[int, int, float, float]]:
    """Text, benchmark text, cosine and shared part of every confirmed passage of a block."""
    words = block.words()
    terms = _terms(words)
    runs, owner, start = _runs(block, terms, STEP_WORDS)
    best = {pair: (1.0, 1.0) for pair in _copies(block, words, queries)}
    seen: set[tuple[int, int]] = set()
    for window, piece, cosine in _close(_place(runs, places), owner, queries):
        # A passage starts up to one step before its window, or ends up to one after it.
        at = start[window][:, None] + np.arange(-STEP_WORDS, PASSAGE_WORDS + STEP_WORDS)
        low, high = (edge[owner[window]][:, None] for edge in (block.bounds[:-1], block.bounds[1:]))
        near = np.where((at >= low) & (at < high), terms[at.clip(0, len(terms) - 1)], -1)
        wanted = queries.terms[piece]
        shared = np.zeros(len(piece), np.int64)
        for word in wanted.T:
            shared += (word[:, None] == near).any(1)
        enough = shared >= np.minimum(LEAST_SHARED_WORDS, (wanted < TERMS).sum(1) // 2)
        for w, p, c in zip(window[enough].tolist(), piece[enough].tolist(), cosine[enough].tolist(), strict=True):
            item, text = int(queries.item[p]), int(owner[w])
            if (w, item) in seen:
                continue
            seen.add((w, item))
            own = queries.words[item]
            low = max(int(block.bounds[text]), int(start[w]) - len(own))
            high = min(int(block.bounds[text + 1]), int(start[w]) + PASSAGE_WORDS + len(own))
            share = common_words(own, words[low:high]) / len(own)
            if share >= CERTAIN or (
                share >= LIKELY and common_words(own[-ANSWER_WORDS:], words[low:high]) == ANSWER_WORDS
            ):
                best[text, item] = max(best.get((text, item), (0.0, 0.0)), (share, c))
    for (text, item), (share, cosine) in best.items():
        yield text, item, cosine, share


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, cosine, shared)`` for each document that holds a benchmark text."""
    directions = latent_directions(docs)
    asked = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    parts = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.unionAll, (_search(docs, asked.where(part == i), directions) for i in range(parts)))


def _search(docs: DataFrame, benchmark: DataFrame, directions: Directions) -> DataFrame:
    """The findings for one part of the benchmark."""
    asked = benchmark.toArrow()
    queries = benchmark_queries(asked["item_id"].to_pylist(), asked["text"], directions)
    shared = docs.sparkSession.sparkContext.broadcast((queries, directions.places))
    rows = docs.select("doc_id", "text")
    kinds = [rows.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    item_type = asked["item_id"].type

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, places = shared.value
        for batch in batches:
            found = [
                (block.first + text, item, cosine, part)
                for block in text_blocks(batch["text"], lower=True)
                if len(block.starts) and len(queries.words)
                for text, item, cosine, part in _matches(block, queries, places)
            ]
            text, item, cosine, part = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(text, pa.int64())),
                    pa.array([queries.ids[i] for i in item], item_type),
                    pa.array(cosine, pa.float64()),
                    pa.array(part, pa.float64()),
                ],
                ["doc_id", "item_id", "cosine", "shared"],
            )

    return rows.mapInArrow(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine DOUBLE, shared DOUBLE")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text, with all their columns."""
    found = contaminated_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a text of ``benchmark``, with the text's id and how much of it they share."""
    return contaminated_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select(
        "doc_id", "item_id", F.round("cosine", 4).alias("cosine"), F.round("shared", 4).alias("shared")
    )
