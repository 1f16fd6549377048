"""Passages that repeat across documents, removed from all but the document with the smallest id.

A window is ``size`` consecutive words.  A word goes if a window that covers it also starts in a
document with a smaller id; windows are judged on the texts as given.

1. Every run of ``GRAM`` words has a hash, and a window's minimiser is the smallest hash in it.  Runs
   that are common in the corpus order last, so a phrase that many texts share rules no bucket.
2. Only minimisers that stand in several texts can have repeated windows.  They are found first, by
   their hashes alone, and the windows of all others stay at home.
3. Consecutive windows with one minimiser travel as one packed string to the minimiser's bucket.
   A task that holds the same string twice sends it once: the later documents are decided on the spot.
4. A bucket is read in order of document ids.  Its windows get exact numbers by sorting, and one
   whose number came before in another document is repeated.  A task keeps the distinct strings of
   one minimiser only, however often they repeat.

Defined results: null and empty texts have no words.  Rows without an id keep all their words and
are no reason for others to lose any.  Rows that repeat an id are judged each by its own text, and
never against each other.  An empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casepanel.llm.arrays import TextBlock, mix, text_blocks
from casepanel.llm.tables import table

WINDOW = 13
GRAM = 3
#: Counters for runs of ``GRAM`` words; their number is fixed, so what tasks share never grows.
COUNTERS = 1 << 16
#: Packed words that a task compares at a time before it sends them.
HELD_BYTES = 32_000_000
_LAST = np.uint64(2**64 - 1)


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often the runs of ``GRAM`` words of all texts fall on each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                _, grams = block.windows(block.words(), GRAM)
                total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["counter", "n"])

    rows = docs.select("text").mapInArrow(count, "counter BIGINT, n BIGINT")
    found = rows.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def commonness(counts: np.ndarray) -> np.ndarray:
    """Class of each counter, 0 to 15: how many times its count doubles four times the mean."""
    times = counts / (4 * max(counts.mean(), 1))
    return np.clip(np.ceil(np.log2(np.maximum(times, 1))), 0, 15).astype(np.uint64)


def minimisers(block: TextBlock, size: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and minimiser of every window of a block."""
    words = block.words()
    first, grams = block.windows(words, GRAM)
    least = np.full(len(words), _LAST)
    least[first] = (common[grams % np.uint64(COUNTERS)] << np.uint64(60)) | (grams >> np.uint64(4))
    covered, wanted = 1, size - GRAM + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least, covered = np.minimum(least[: len(least) - step], least[step:]), covered + step
    windows, _ = block.windows(words, size)
    return windows, least[windows]


def _of_text(minimisers: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix(minimisers + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def joined_words(block: TextBlock, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of a block's texts with one space between them: bytes, and where each text ends."""
    at, owner = np.flatnonzero(kept), block.owner[kept]
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[block.starts[at]] += 1
    inside[block.ends[at]] -= 1
    mask = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    spaces = block.ends[at[:-1]][owner[:-1] == owner[1:]]
    mask[spaces] = True
    data = block.data.copy()
    data[spaces] = 32
    return data[mask], np.concatenate([[0], np.cumsum(mask)])[block.offsets]


def _ranges(first: np.ndarray, size: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ascending windows of one group as (index of its first window, first word, number of words)."""
    if not len(first):
        return (np.zeros(0, np.int64),) * 3
    new = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (first[1:] > first[:-1] + size)]))
    last = np.append(new[1:], len(first)) - 1
    return new, first[new], first[last] - first[new] + size


def shared_minimisers(docs: DataFrame, size: int, common: np.ndarray) -> DataFrame:
    """``(id, minimisers)``: those of each document that another text may have too."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for block in text_blocks(batch["text"]):
                first, least = minimisers(block, size, common.value)
                row = block.owner[first]
                new = np.ones(len(first), bool)
                new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
                rows.append(row[new] + block.first)
                keys.append(least[new])
            row, key = np.concatenate(rows), np.concatenate(keys)
            _, one, place, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            # Met twice here: shared for certain.  One row still tells the other tasks.
            met = np.flatnonzero(n[place] > 1)
            spread = mix(key[met] + row[met].astype(np.uint64))
            bucket, row = np.concatenate([key[one], spread]), np.concatenate([row[one], row[met]])
            known = pa.concat_arrays([pa.nulls(len(one), pa.int64()), pa.array(key[met].view(np.int64))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.view(np.int64)), batch["doc_id"].take(pa.array(row)), known], ["bucket", "id", "known"]
            )

    rows = docs.where("doc_id IS NOT NULL").mapInArrow(collect, "bucket BIGINT, id BIGINT, known BIGINT")
    n = F.count("*").over(Window.partitionBy("bucket"))
    shared = rows.withColumn("n", n).where("n > 1 OR known IS NOT NULL")
    return shared.groupBy("id").agg(F.collect_list(F.coalesce("known", "bucket")).alias("minimisers"))


def packed_windows(batch: pa.RecordBatch, size: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for the buckets: packed strings of windows with shared minimisers, and ranges of words
    (without a string) that are decided already."""
    batch = batch.take(pc.sort_indices(batch["doc_id"]))
    ids, salt = batch["doc_id"].to_numpy(), batch["salt"].to_numpy()
    listed = pc.list_value_length(batch["minimisers"]).to_numpy()
    shared = _of_text(batch["minimisers"].flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(ids)), listed))
    held, held_bytes = [], 0

    def send() -> Iterator[pa.RecordBatch]:
        key, row, start, count = (np.concatenate([x[i] for x in held]) for i in range(4))
        strings = pa.chunked_array([x[4] for x in held]).combine_chunks()
        same = strings.dictionary_encode().indices.to_numpy()
        owner = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(owner, same, ids[row])
        known = owner[same] < ids[row]
        # Ranges of one text that touch or overlap become one.
        done = np.flatnonzero(known)
        new = np.ones(len(done), bool)
        new[1:] = (row[done[1:]] != row[done[:-1]]) | (start[done[1:]] > start[done[:-1]] + count[done[:-1]])
        head, last = done[new], done[np.append(np.flatnonzero(new)[1:], len(done)) - 1] if len(done) else done
        sent = np.flatnonzero(~known)
        take = np.concatenate([sent, head])
        count = np.concatenate([count[sent], start[last] + count[last] - start[head]])
        words = pa.chunked_array([strings.take(pa.array(sent)), pa.nulls(len(head), pa.binary())]).combine_chunks()
        # Decided ranges need no bucket and are spread by id.
        key = np.concatenate([key[sent], mix(ids[row[head]].view(np.uint64))]).view(np.int64)
        columns = [key, ids[row[take]], (salt[row[take]] << 32) | start[take], count.astype(np.int32)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), words], ["minimiser", "id", "start", "n", "words"])

    for block in text_blocks(batch["text"]):
        first, least = minimisers(block, size, common)
        if not len(first):
            continue
        new = np.ones(len(first), bool)
        new[1:] = (least[1:] != least[:-1]) | (first[1:] != first[:-1] + 1)
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(first)) - 1
        wanted = np.isin(_of_text(least[head], block.owner[first[head]] + block.first), shared)
        head, last = head[wanted], last[wanted]
        start, end = first[head], first[last] + size - 1
        data, _ = joined_words(block, np.ones(len(block.starts), bool))
        lengths = block.ends - block.starts
        # Words of one text have a space between them, texts have none.
        taken = lengths + np.append(block.owner[1:] == block.owner[:-1], False)
        place = np.cumsum(taken) - taken
        text, ends = data.tobytes(), place[end] + lengths[end]
        strings = pa.array([text[a:b] for a, b in zip(place[start].tolist(), ends.tolist(), strict=True)], pa.binary())
        row = block.owner[start]
        held.append((least[head], row + block.first, start - block.bounds[row], end - start + 1, strings))
        held_bytes += int((ends - place[start]).sum())
        if held_bytes > HELD_BYTES:
            yield from send()
            held, held_bytes = [], 0
    if held:
        yield from send()


def window_numbers(words: pa.Array, size: int) -> np.ndarray:
    """For every run of ``size`` words a number that equal runs, and only they, share."""
    found = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        pairs = found[:-step] * (found.max(initial=0) + 1) + found[step:]
        found, covered = np.unique(pairs, return_inverse=True)[1], covered + step
    return found


def _repeated_in_buckets(size: int):
    """Reads packed strings ordered by minimiser and id; gives the ranges of words that repeat."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            decided = batch.filter(pc.is_null(batch["words"])).select(["id", "start", "n"])
            if decided.num_rows:
                yield decided
            batch = batch.filter(pc.is_valid(batch["words"]))
            if not batch.num_rows:
                continue
            old = 0 if held is None else held.num_rows
            rows = batch if not old else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            key = rows["minimiser"].to_numpy()
            alone = np.ones(len(key), bool)
            alone[1:] &= key[1:] != key[:-1]
            alone[:-1] &= key[1:] != key[:-1]
            some = np.flatnonzero(~alone)
            if len(some):
                yield _later_windows(rows.take(pa.array(some)), int((some < old).sum()), size)
            held = rows.filter(pa.array(key == key[-1]))
            _, firsts = np.unique(held["words"].dictionary_encode().indices.to_numpy(), return_index=True)
            held = held.take(pa.array(np.sort(firsts)))

    return search


def _later_windows(rows: pa.RecordBatch, old: int, size: int) -> pa.RecordBatch:
    """Ranges of words in ``rows`` after the first ``old`` whose windows also start under a smaller id."""
    ids, start = rows["id"].to_numpy(), rows["start"].to_numpy()
    split = pc.split_pattern(rows["words"].cast(pa.large_string()), " ")
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    numbers = window_numbers(split.flatten(), size)
    owner = np.repeat(np.arange(len(ids)), np.diff(bounds))[: len(numbers)]
    at = np.flatnonzero(np.arange(len(numbers)) + size <= bounds[owner + 1])
    least = np.full(numbers.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, numbers[at], ids[owner[at]])
    at = at[(least[numbers[at]] < ids[owner[at]]) & (owner[at] >= old)]
    new, first, n = _ranges(at, size, owner[at])
    row = owner[at[new]]
    columns = [ids[row], start[row] + first - bounds[row], n.astype(np.int32)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "start", "n"])


def repeated_ranges(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(id, start, n)``: runs of ``n`` words to remove.  ``start`` holds the first word's place in its
    low 32 bits and the text's ``salt`` above them, as rows can repeat an id with another text."""
    common = docs.sparkSession.sparkContext.broadcast(commonness(gram_counts(docs)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Not a filter of the table: that would make this exchange of texts another than the last one's.
            yield from packed_windows(batch.filter(pc.is_valid(batch["minimisers"])), size, common.value)

    shared = shared_minimisers(docs, size, common)
    packed = _with(docs, shared).mapInArrow(pack, "minimiser BIGINT, id BIGINT, start BIGINT, n INT, words BINARY")
    buckets = packed.repartition("minimiser").sortWithinPartitions("minimiser", "id")
    return buckets.mapInArrow(_repeated_in_buckets(size), "id BIGINT, start BIGINT, n INT")


def _with(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The texts with what was ``found`` for their id.  Both uses read one and the same exchange of texts."""
    salt = F.shiftrightunsigned(F.xxhash64("text"), 33).alias("salt")
    joined = docs.join(found, F.col("doc_id") == F.col("id"), "left")
    return joined.select("doc_id", "text", salt, *(c for c in found.columns if c != "id"))


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each text's words that stay, joined by one space."""
    if size < GRAM:
        raise ValueError(f"a window has {GRAM} words at least")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = repeated_ranges(docs, size).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, salt = batch["starts"], batch["salt"].to_numpy()
            row = np.repeat(np.arange(len(salt)), pc.list_value_length(starts).fill_null(0).to_numpy())
            start, n = starts.flatten().to_numpy(), batch["sizes"].flatten().to_numpy()
            own = start >> 32 == salt[row]
            row, start, n = row[own], start[own] & 0xFFFFFFFF, n[own]
            for block in text_blocks(batch["text"]):
                here = slice(*np.searchsorted(row, [block.first, block.first + block.n]))
                first = block.bounds[row[here] - block.first] + start[here]
                edge = np.zeros(len(block.starts) + 1, np.int64)
                np.add.at(edge, first, 1)
                np.add.at(edge, first + n[here], -1)
                kept = np.cumsum(edge[:-1]) == 0
                data, ends = joined_words(block, kept)
                total, left = np.diff(block.bounds), np.bincount(block.owner[kept], minlength=block.n)
                text = pa.Array.from_buffers(
                    pa.large_string(), block.n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
                )
                own_ids = batch["doc_id"].slice(block.first, block.n)
                columns = [own_ids, pa.array(total), pa.array(total - left), text.cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return _with(docs, found).mapInArrow(remove, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, kept STRING")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the others."""
    found = without_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
