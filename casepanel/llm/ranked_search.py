"""Ranked lexical search: the best documents for each query text, by integer scores of shared terms.

Terms are runs of letters and digits (every character above ASCII counts as a letter), A-Z in lower
case.  N documents have a term, L is the number of all their terms, n that of one document, ``df``
the documents that hold a term, ``tf`` its occurrences in one.  A term weighs
``floor(1000 * ln((2N + 2) / (2 df + 1)))`` and scores, with ``m = 75 + (25 n N) div L``, its weight
times ``(10^9 tf) div (1000 tf + 12 m)`` for every time the query holds it.

1. One pass over the texts keeps, for every document, its length and its counts of the query terms.
2. Each task turns blocks of them into posting lists of impacts, with a sparse table that gives the
   largest impact between any two places of a list at once.
3. A query starts with the interval of all documents.  The sum of its terms' largest impacts in an
   interval bounds every score in it.  Intervals with the highest bounds are opened first: the
   document with the largest impact is scored in full, and the parts on both sides become new
   intervals.  An interval whose bound is below the k-th best score so far stays closed.
4. The best documents of all blocks are ranked by query.

Defined results: null texts and texts without a term are no documents and find none.  A repeated row
is a document of its own.  Of rows that repeat a query's id, the smallest text counts.  Equal scores
rank by ascending id.  Empty tables give an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casepanel.llm.arrays import LOWER, TextBlock, byte_blocks
from casepanel.llm.byte_bpe import gather
from casepanel.llm.tables import table
from casepanel.session import materialize

BEST = 20
#: Query text that tasks get at a time; more queries are searched in several passes.
QUERY_BYTES = 16_000_000
#: Postings of one block, which bound its sparse table to about a hundred megabytes.
BLOCK_POSTINGS = 600_000
#: Intervals of one query that are opened together.
OPENED = 32

#: Bytes with A-Z in lower case and all that is no part of a term as a space.
_TERM_BYTES = np.where(np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)]), np.arange(256), 32)
TERM_BYTES = _TERM_BYTES.astype(np.uint8)[LOWER]


def term_blocks(texts: pa.Array) -> Iterator[tuple[TextBlock, np.ndarray]]:
    """Blocks of texts whose words are terms, with a hash for each term."""
    for data, offsets, first in byte_blocks(texts):
        block = TextBlock(TERM_BYTES[data], offsets, first)
        yield block, block.words()


class Queries:
    """Query terms as numbers: entry i says that query ``query[i]`` holds ``term[i]`` ``times[i]`` times."""

    def __init__(self, texts: pa.Array):
        found = [(block.owner + block.first, terms) for block, terms in term_blocks(texts)]
        owner = np.concatenate([np.zeros(0, np.int64), *(f[0] for f in found)])
        self.terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *(f[1] for f in found)]), return_inverse=True)
        each, self.times = np.unique(owner * max(len(self.terms), 1) + term, return_counts=True)
        self.query, self.term = np.divmod(each, max(len(self.terms), 1))

    def counts(self, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Number of terms of each text, and its query terms with their counts."""
        for block, terms in term_blocks(texts):
            place = np.searchsorted(self.terms, terms)
            known = np.flatnonzero(self.terms[np.minimum(place, len(self.terms) - 1)] == terms) if len(self.terms) else []
            pairs, counts = np.unique(block.owner[known] * len(self.terms) + place[known], return_counts=True)
            row, term = np.divmod(pairs, max(len(self.terms), 1))
            ends = pa.array(np.searchsorted(row, np.arange(block.n + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (term, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(block.bounds)), *lists], ["n", "terms", "counts"])


class Postings:
    """Posting lists of one block, one after the other: documents in a list ascend."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((doc, term))
        self.n_docs, self.doc, self.impact = n_docs, doc[order], impact[order]
        self.places = term[order] * n_docs + self.doc
        self.bounds = np.searchsorted(self.places, np.arange(n_terms + 1) * n_docs)
        # Row j of the table: the largest impact of 2**j postings from each place on, with its place.
        table = [self.impact << 32 | np.arange(len(self.doc))]
        while 2 ** len(table) <= np.diff(self.bounds).max(initial=0):
            half = 2 ** (len(table) - 1)
            table.append(table[-1].copy())
            np.maximum(table[-1][:-half], table[-2][half:], out=table[-1][:-half])
        self.table = np.stack(table)

    def largest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest impact in each range of one list that is not empty, and its place."""
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        both = np.maximum(self.table[level, start], self.table[level, end - (1 << level)])
        return both >> 32, both & 0xFFFFFFFF


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the runs of values between the given ends."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


class Search:
    """Best-first search of one block for all queries together."""

    def __init__(self, postings: Postings, queries: Queries, weights: np.ndarray, best: int):
        self.lists, self.best, self.opened = postings, best, 0
        n = int(queries.query.max(initial=-1)) + 1
        self.found_query, self.found_doc, self.found_score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.zeros(n, np.int64)
        # Open intervals: their query and bound; entries sizes[i] of interval i say where its terms' ranges are.
        start, end = postings.bounds[queries.term], postings.bounds[queries.term + 1]
        self.query, self.bound, self.sizes = (np.zeros(0, np.int64) for _ in range(3))
        self.entries = np.zeros((4, 0), np.int64)
        self._add(np.arange(n), queries.query, np.stack([start, end, queries.term, weights[queries.term] * queries.times]))

    def _add(self, query: np.ndarray, owner: np.ndarray, entries: np.ndarray) -> None:
        """New intervals of the given queries; entry i belongs to interval owner[i], in ascending order."""
        some = (entries[0] < entries[1]) & (entries[3] > 0)
        owner, entries = owner[some], entries[:, some]
        impact, _ = self.lists.largest(entries[0], entries[1])
        sizes = np.bincount(owner, minlength=len(query))
        bound = _sums(impact * entries[3], np.concatenate([[0], np.cumsum(sizes)]))
        self.query, self.bound = np.concatenate([self.query, query]), np.concatenate([self.bound, bound])
        self.sizes, self.entries = np.concatenate([self.sizes, sizes]), np.concatenate([self.entries, entries], 1)

    def _close(self) -> None:
        """Forget the intervals that cannot hold one of the best."""
        keep = self.bound > np.maximum(self.least[self.query] - 1, 0)
        self.entries = self.entries[:, np.repeat(keep, self.sizes)]
        self.query, self.bound, self.sizes = self.query[keep], self.bound[keep], self.sizes[keep]

    def _keep_best(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.concatenate(x) for x in zip((self.found_query, self.found_doc, self.found_score), (query, doc, score), strict=True))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.best - 1
        self.least[query[last]] = score[last]
        kept = rank < self.best
        self.found_query, self.found_doc, self.found_score = query[kept], doc[kept], score[kept]

    def run(self) -> None:
        self._close()
        while len(self.query):
            order = np.lexsort((-self.bound, self.query))
            rank = np.arange(len(order)) - np.searchsorted(self.query[order], self.query[order])
            chosen = np.zeros(len(order), bool)
            chosen[order[rank < OPENED]] = True
            self.opened += int(chosen.sum())
            query, sizes, mine = self.query[chosen], self.sizes[chosen], np.repeat(chosen, self.sizes)
            start, end, term, weight = entries = self.entries[:, mine]
            self.entries = self.entries[:, ~mine]
            self.query, self.bound, self.sizes = self.query[~chosen], self.bound[~chosen], self.sizes[~chosen]
            # The document with the largest impact of all terms splits its interval.
            ends = np.concatenate([[0], np.cumsum(sizes)])
            owner = np.repeat(np.arange(len(sizes)), sizes)
            impact, place = self.lists.largest(start, end)
            impact = impact * weight
            top = np.maximum.reduceat(impact, ends[:-1])
            at = np.flatnonzero(impact == top[owner])
            _, first = np.unique(owner[at], return_index=True)
            doc = self.lists.doc[place[at[first]]]
            middle = np.searchsorted(self.lists.places, term * self.lists.n_docs + doc[owner])
            inside = np.minimum(middle, len(self.lists.doc) - 1)
            held = (middle < end) & (self.lists.doc[inside] == doc[owner])
            self._keep_best(query, doc, _sums(np.where(held, self.lists.impact[inside] * weight, 0), ends))
            self._add(query, owner, np.stack([start, middle, term, weight]))
            self._add(query, owner, np.stack([middle + held, end, term, weight]))
            self._close()


def term_impacts(n: np.ndarray, counts: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What one unit of weight scores, for terms counted ``counts`` times in documents of ``n`` terms."""
    m = 75 + (25 * n * n_docs) // max(n_terms, 1)
    return (1_000_000_000 * counts) // (1000 * counts + 12 * m)


def _blocks(batches: Iterator[pa.RecordBatch], postings: int) -> Iterator[pa.Table]:
    """Rows put together until they hold about so many postings."""
    held, size = [], 0
    for batch in batches:
        ends = batch["terms"].offsets.to_numpy()
        at = 0
        while at < batch.num_rows:
            room = ends[at] + postings - size
            to = min(batch.num_rows, max(at + 1, int(np.searchsorted(ends, room, "right")) - 1))
            held.append(batch.slice(at, to - at))
            size, at = size + int(ends[to] - ends[at]), to
            if size >= postings or at < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search(docs: DataFrame, queries: pa.Table, best: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents for each of some queries, by the query's row."""
    context = docs.sparkSession.sparkContext
    asked = context.broadcast(Queries(queries["text"].combine_chunks()))
    n_query_terms = len(asked.value.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found in asked.value.counts(batch["text"]):
                ids = batch["doc_id"].slice(at, found.num_rows)
                at += found.num_rows
                yield pa.RecordBatch.from_arrays([ids, *found.columns], ["doc_id", *found.schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n BIGINT, terms ARRAY<INT>, counts ARRAY<INT>")
    counted = materialize(counted, "term-counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(n_query_terms, np.int64)
    df[held["term"].to_numpy()] = held["count"].to_numpy()
    weights = context.broadcast(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, BLOCK_POSTINGS):
            rows = rows.sort_by("doc_id").combine_chunks()
            terms = rows["terms"].combine_chunks()
            doc = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
            term = terms.flatten().to_numpy().astype(np.int64)
            counts = rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            impact = term_impacts(rows["n"].to_numpy()[doc], counts, n_docs, n_terms)
            found = Search(Postings(doc, term, impact, len(terms), n_query_terms), asked.value, weights.value, best)
            found.run()
            ids = rows["doc_id"].combine_chunks().take(pa.array(found.found_doc))
            columns = [pa.array(found.found_query), ids, pa.array(found.found_score)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return counted.where("size(terms) > 0").select("doc_id", "n", "terms", "counts").mapInArrow(
        search, f"query BIGINT, doc_id {kind}, score BIGINT"
    )


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents for each row of ``queries``."""
    queries = queries.groupBy("item_id").agg(F.min("text").alias("text")).where("text IS NOT NULL")
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // QUERY_BYTES
    found = []
    for part in range(parts):
        some = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        items = some.select(["item_id"]).append_column("query", pa.array(range(len(some)), pa.int64()))
        items = docs.sparkSession.createDataFrame(items)
        found.append(_search(docs, some, best).join(F.broadcast(items), "query").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that score best for each text of the ``benchmark`` table."""
    return best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
