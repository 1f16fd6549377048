"""Quality rules: fixed limits on document statistics, then boosted trees trained on labelled documents.

Every text is measured whole (word counts, symbols, repeated lines and phrases, capitals).  Texts
under 20 words, or with over 30 % of their words in repeated phrases, fail at once.  The rest are
scored by gradient-boosted trees over the statistics (``boosting``); more symbols, repeats or
capitals can never raise a score.  A text is kept at a probability of one half or more.

Defined results: a null text counts as empty and fails (no words).  Repeated ids are judged row by
row.  Without labels, or with labels of one class, only the fixed limits decide.  Other columns are
passed through untouched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm import boosting
from casepanel.llm.arrays import SPACE, TextBlock, count_in, text_blocks
from casepanel.llm.tables import hashed_sample, table

#: Labelled documents the trees learn from, at most; they are fitted in one process.
TRAINING_ROWS = 20_000
PHRASE_WORDS = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics the trees see, and whether a higher value may only raise (1) or lower (-1) the score.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "duplicate_lines": -1,
    "repeated_phrases": -1,
    "repeated_neighbours": -1,
    "distinct_words": 0,
    "capitals": -1,
    "digits": 0,
    "punctuation": 0,
    "sentence_ends": 0,
    "words_per_line": 0,
    "short_words": 0,
}

_CODES = np.arange(256)
_SYMBOL = np.isin(_CODES, list(b"#*$%&|<>"))
_CHAR_START = (_CODES & 0xC0) != 0x80
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | (_CODES >= 97) & (_CODES <= 122)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_PUNCTUATION = (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~_DIGIT
_SENTENCE_END = np.isin(_CODES, list(b".!?"))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.isin(keys, twice) if len(twice) else np.zeros(len(keys), bool)


def _later_copies(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For each text, how many of its keys equal an earlier key of the same text."""
    again = np.flatnonzero(_repeated(keys))
    _, first = np.unique(keys[again], return_index=True)
    return np.bincount(owner[again], minlength=n) - np.bincount(owner[again][first], minlength=n)


def _measure(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    data, offsets, n = block.data, block.offsets, block.n
    salt = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)  # keeps texts apart
    words, n_words = block.words(), np.diff(block.bounds)

    at, phrases = block.windows(words, PHRASE_WORDS)
    at = at[_repeated(phrases ^ salt[block.owner[at]])]
    cover = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + PHRASE_WORDS, minlength=len(words) + 1)
    n_repeat = count_in(np.cumsum(cover)[:-1] > 0, block.bounds)

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    starts = starts[starts < len(data)]
    stop = np.append(starts[1:], len(data))[: len(starts)]
    stop = stop - (data[stop - 1] == 10)
    filled = count_in(block.in_word, np.append(starts, len(data))) > 0
    starts, stop = starts[filled], stop[filled]
    line_owner = np.searchsorted(offsets, starts, "right") - 1
    n_lines = np.bincount(line_owner, minlength=n)
    n_dup = _later_copies(block.hashes.of(starts, stop) ^ salt[line_owner], line_owner, n)

    def per_text(kind: np.ndarray) -> np.ndarray:
        return count_in(kind[data], offsets)

    symbols, letters = per_text(_SYMBOL), per_text(_LETTER)
    word_chars = count_in(block.in_word & _CHAR_START[data], offsets)
    counts = np.stack([n_words, word_chars, symbols, n_dup, n_repeat], 1)
    neighbours = np.zeros(len(words), bool)
    neighbours[1:] = (words[1:] == words[:-1]) & (block.owner[1:] == block.owner[:-1])
    some, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = np.stack(
        [
            np.log1p(n_words),
            word_chars / some,
            symbols / some,
            n_dup / np.maximum(n_lines, 1),
            n_repeat / some,
            count_in(neighbours, block.bounds) / some,
            1 - _later_copies(words ^ salt[block.owner], block.owner, n) / some,
            per_text(_UPPER) / np.maximum(letters, 1),
            per_text(_DIGIT) / chars,
            per_text(_PUNCTUATION) / chars,
            count_in(_SENTENCE_END[data[block.ends - 1]], block.bounds) / some,
            n_words / np.maximum(n_lines, 1),
            count_in(block.ends - block.starts <= 3, block.bounds) / some,
        ],
        1,
    )
    return counts, features


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts in ``COUNTS`` and the statistics in ``FEATURES``, one row for each text."""
    parts = [_measure(block) for block in text_blocks(texts)]
    if not parts:
        return np.zeros((0, len(COUNTS)), np.int64), np.zeros((0, len(FEATURES)))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def base_failed(counts: np.ndarray) -> np.ndarray:
    n_words, n_repeat = counts[:, 0], counts[:, 4]
    return (n_words < 20) | (100 * n_repeat > 30 * n_words)


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> boosting.Trees:
    """Trees trained on documents labelled 1 (good) or 0 in ``labels(doc_id, quality)``.

    At most about ``training_rows`` labelled documents are used, chosen by a hash of their id; only
    their statistics reach the driver, and their ids are small enough to broadcast.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = hashed_sample(known, "doc_id", training_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = measure(batch["text"])
            fair = ~base_failed(counts)  # the rest never reach the trees
            columns = [pa.array(features[fair, i]) for i in range(len(FEATURES))]
            quality = batch["quality"].cast(pa.float64()).filter(pa.array(fair))
            yield pa.RecordBatch.from_arrays([*columns, quality], [*FEATURES, "quality"])

    schema = ", ".join(f"{name} DOUBLE" for name in [*FEATURES, "quality"])
    found = rows.mapInArrow(measured, schema).toArrow()
    data = np.stack([column.to_numpy() for column in found.columns], 1)
    data = data[np.lexsort(data.T)]  # the same trees in whatever order rows arrive
    return boosting.fit(data[:, :-1], (data[:, -1] > 0).astype(float), np.array(list(FEATURES.values())))


def _judge(texts: pa.Array, trees: boosting.Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    counts, features = measure(texts)
    failed, score = base_failed(counts), boosting.predict(trees, features)
    return counts, failed, ~failed & (score >= 0.5), score


def quality_report(docs: DataFrame, trees: boosting.Trees) -> DataFrame:
    """For each document its counts, whether it fails the fixed limits, its score and the verdict."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, kept, score = _judge(batch["text"], trees)
            columns = [pa.array(counts[:, i], pa.int64()) for i in range(len(COUNTS))]
            columns = [batch["doc_id"], *columns, pa.array(failed), pa.array(kept), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    chosen = docs.select("doc_id", "text")
    kind = chosen.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} BIGINT" for name in COUNTS)
    schema = f"doc_id {kind}, {counts}, base_failed BOOLEAN, kept BOOLEAN, score DOUBLE"
    return chosen.mapInArrow(report, schema)


def keep_good(docs: DataFrame, trees: boosting.Trees) -> DataFrame:
    """The documents that pass, with all their columns."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judge(batch["text"], trees)[2]))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report over the whole ``documents`` table, learned from ``labels``."""
    docs = table(spark, data_dir, "documents")
    return quality_report(docs, fit_quality(docs, table(spark, data_dir, "labels")))
