"""Hidden Markov language model: exact log likelihood of whole texts, beside a unigram score.

Hidden states emit word classes: every frequent word is a class of its own, others share one by their
last letters, and a text ends with an end token.  A class then emits its word by its share of the
class.  Every turn of the training (Baum-Welch) reads all training texts under one model, and expected
counts are summed over all tasks.

Word counts cover the whole training corpus and can be of any size: words with over one in
``FREQUENT`` of all tokens are at most that many and known to every task; the counts of the others
are joined to the texts that use them.

Defined results: null and empty texts are an end token alone.  Repeated rows are scored one by one.
Without training texts every word is unknown and states are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm.arrays import TextBlock, text_blocks
from casepanel.llm.tables import table
from casepanel.session import materialize

STATES = 8
TURNS = 10
FREQUENT = 1 << 17  # words known to every task, at most
OWN_CLASS = 1 << 11  # words with a class of their own, at most
ENDINGS = 256  # classes of the other words
END = np.uint64(1)  # stands for the end of a text among word hashes
GROUP_TOKENS = 800_000
SMOOTH = 0.1


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending classes of all words, each text closed by END; and each text's bounds."""
    bounds = block.bounds + np.arange(block.n + 1)
    words, endings = np.full(bounds[-1], END), np.zeros(bounds[-1], np.int64)
    at = np.arange(len(block.starts)) + block.owner
    words[at] = block.words() | np.uint64(2)
    last, before = block.data[block.ends - 1], block.data[np.maximum(block.ends - 2, block.starts)]
    endings[at] = (last.astype(np.int64) * 31 + before) % ENDINGS
    return words, endings, bounds


class Vocabulary(NamedTuple):
    words: np.ndarray  # frequent words, sorted
    counts: np.ndarray
    classes: np.ndarray  # of each frequent word
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not frequent) and class of each word."""
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        if not len(self.words):
            return np.full(len(words), -1), endings
        known = self.words[at] == words
        return np.where(known, self.counts[at], -1), np.where(known, self.classes[at], endings)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, ending, n)`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_tokens(block)[:2] for block in text_blocks(batch["text"], lower=True)]
            if parts:
                words, endings = (np.concatenate(p) for p in zip(*parts, strict=True))
                words, first, n = np.unique(words, return_index=True, return_counts=True)
                columns = [pa.array(words.view(np.int64)), pa.array(endings[first]), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    counted = texts.select("text").mapInArrow(count, "word BIGINT, ending BIGINT, n BIGINT")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    tokens = tokens or 0
    frequent = counts.where(F.col("n") > tokens / FREQUENT).select("word", "ending", "n").toArrow()
    words, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(words)
    words, n, classes = words[order], n[order], frequent["ending"].to_numpy()[order].copy()
    own = np.flatnonzero((n > tokens / OWN_CLASS) | (words == END))
    classes[own] = ENDINGS + np.arange(len(own))
    rest = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    class_tokens, class_words = np.zeros((2, ENDINGS + max(len(own), 1)))
    class_tokens[rest["ending"].to_numpy()] = rest["n"].to_numpy()
    class_words[rest["ending"].to_numpy()] = rest["words"].to_numpy()
    ending = frequent["ending"].to_numpy()[order][own]
    np.subtract.at(class_tokens, ending, n[own])
    np.subtract.at(class_words, ending, 1)
    class_tokens[classes[own]], class_words[classes[own]] = n[own], 1
    return Vocabulary(words, n, classes, class_tokens, class_words, int(tokens), int(distinct))


class Model(NamedTuple):
    start: np.ndarray  # [state]
    move: np.ndarray  # [state, next state]
    emit: np.ndarray  # [class, state]


def _model(start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
    """Probabilities from expected counts."""
    start, move, emit = start + SMOOTH, move + SMOOTH, emit + SMOOTH / len(emit)
    return Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def first_model(words: Vocabulary) -> Model:
    """States that last, and differ by chance around the overall class shares."""
    rng = np.random.default_rng(11)
    emit = (words.class_tokens[:, None] + SMOOTH) * rng.uniform(0.5, 1.5, (len(words.class_tokens), STATES))
    return _model(np.ones(STATES), 100 * np.eye(STATES) + 1, emit)


def _groups(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts by falling length, in groups of about ``GROUP_TOKENS``: their numbers and sizes."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    part = np.cumsum(sizes[order]) // GROUP_TOKENS
    for rows in np.split(order, np.flatnonzero(np.diff(part)) + 1):
        yield rows, sizes[rows]


class Steps(NamedTuple):
    """Tokens of texts of falling size, step by step: the first token of every text, then the second."""

    tokens: np.ndarray  # where each token stands among those of the batch
    texts: np.ndarray  # the text of each token
    bounds: list[int]  # step t is bounds[t]:bounds[t + 1]


def _steps(first: np.ndarray, sizes: np.ndarray) -> Steps:
    live = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")
    bounds = np.concatenate([[0], np.cumsum(live)])
    step = np.repeat(np.arange(len(live)), live)
    texts = np.arange(bounds[-1]) - bounds[step]
    return Steps(first[texts] + step, texts, bounds.tolist())


def _forward(emitted: np.ndarray, steps: Steps, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward recursion: each token's state shares [state, token], and its scale."""
    states, scales = np.empty_like(emitted), np.empty(emitted.shape[1])
    state, move = model.start[:, None], model.move.T.copy()
    for at, end in pairwise(steps.bounds):
        state = (move @ state[:, : end - at] if at else state) * emitted[:, at:end]
        scale = np.add.reduce(state, 0, out=scales[at:end])
        state = np.divide(state, scale, out=states[:, at:end])
    return states, scales


def log_likelihoods(classes: np.ndarray, first: np.ndarray, sizes: np.ndarray, model: Model) -> np.ndarray:
    """Natural log likelihood of texts of falling size."""
    steps = _steps(first, sizes)
    _, scales = _forward(model.emit.T.take(classes[steps.tokens], 1), steps, model)
    return np.bincount(steps.texts, np.log(scales), len(first))


def _expected(classes: np.ndarray, first: np.ndarray, sizes: np.ndarray, model: Model) -> tuple[np.ndarray, ...]:
    """Expected starts, moves and emissions of a group of texts (forward and backward)."""
    steps = _steps(first, sizes)
    seen = classes[steps.tokens]
    emitted = model.emit.T.take(seen, 1)
    states, scales = _forward(emitted, steps, model)
    emitted /= scales
    moves = np.zeros_like(model.move)
    later = emitted[:, :0]  # of the next step: emission times all that follows
    for t in range(len(steps.bounds) - 2, -1, -1):
        at, end = steps.bounds[t : t + 2]
        go_on = states[:, at : at + later.shape[1]]  # texts that end at this step keep their shares
        follows = model.move @ later
        moves += go_on @ later.T
        go_on *= follows
        later = emitted[:, at:end]
        later[:, : follows.shape[1]] *= follows
    return states[:, : len(first)].sum(1), moves * model.move, np.stack([np.bincount(seen, w, len(model.emit)) for w in states], 1)


def _sequences(texts: pa.Array, words: Vocabulary) -> tuple[np.ndarray, ...]:
    """Word, count and class of every token of a batch, and the bounds of each text."""
    parts, ends = [], [np.zeros(1, np.int64)]
    for block in text_blocks(texts, lower=True):
        hashes, endings, bounds = _tokens(block)
        parts.append((hashes, *words.look_up(hashes, endings)))
        ends.append(bounds[1:] + ends[-1][-1])
    columns = zip(*parts, strict=True) if parts else ((np.zeros(0, np.uint64),), (np.zeros(0, int),), (np.zeros(0, int),))
    return *(np.concatenate(c) for c in columns), np.concatenate(ends)


def class_sequences(texts: DataFrame, words: Vocabulary) -> DataFrame:
    """``(classes)``: the class numbers of each text's tokens, two bytes each."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, classes, bounds = _sequences(batch["text"], shared.value)
            rows = [part.tobytes() for part in np.split(classes.astype(np.uint16), bounds[1:-1])] if len(bounds) > 1 else []
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["classes"])

    return texts.select("text").mapInArrow(number, "classes BINARY")


def train(texts: DataFrame, words: Vocabulary, turns: int = TURNS) -> Model:
    """Baum-Welch over all ``texts`` in every turn."""
    model = first_model(words)
    n_classes = len(words.class_tokens)
    sequences = materialize(class_sequences(texts, words))  # every turn reads these
    for _ in range(turns):

        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((1 + STATES + n_classes, STATES))
            for batch in batches:
                rows = batch["classes"].to_pylist()
                classes = np.frombuffer(b"".join(rows), np.uint16)
                bounds = np.cumsum([0, *map(len, rows)]) // 2
                for group, sizes in _groups(bounds) if rows else ():
                    sums += np.vstack(_expected(classes, bounds[group], sizes, model))
            some = np.flatnonzero(sums.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums.ravel()[some])], ["cell", "n"])

        found = sequences.mapInArrow(expect, "cell BIGINT, n DOUBLE")
        found = found.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        sums = np.zeros((1 + STATES + n_classes) * STATES)
        sums[found["cell"].to_numpy()] = found["n"].to_numpy()
        total = sums.reshape(-1, STATES)
        model = _model(total[0], total[1 : 1 + STATES], total[1 + STATES :])
    return model


def score_texts(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: Model) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for each row, in log10."""
    shared = docs.sparkSession.sparkContext.broadcast((words, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        spread = np.log10(words.class_tokens + SMOOTH * (words.class_words + 1))
        for batch in batches:
            hashes, counts, classes, bounds = _sequences(batch["text"], words)
            chain = np.zeros(batch.num_rows)
            for rows, sizes in _groups(bounds) if batch.num_rows else ():
                chain[rows] = log_likelihoods(classes, bounds[rows], sizes, model) / np.log(10)
            frequent = counts >= 0
            sums = [np.where(frequent, np.log10(np.maximum(counts, 0) + SMOOTH), 0), frequent, spread[classes]]
            sums = [np.add.reduceat(s.astype(float), bounds[:-1]) if batch.num_rows else np.zeros(0) for s in sums]
            row = batch["row"].to_numpy()
            rare = np.flatnonzero(~frequent)
            owner = np.searchsorted(bounds, rare, "right") - 1
            none = pa.nulls(len(rare), pa.float64())
            first = [pa.array(np.diff(bounds).astype(float)), *map(pa.array, (sums[0], sums[1], chain - sums[2]))]
            names = ["row", "doc_id", "word", "tokens", "logs", "known", "chain"]
            # One row for the text, under a key that is no word's, then one for each rarer word.
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(-1 - row), *first], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[owner]), pa.nulls(len(rare), batch["doc_id"].type), pa.array(hashes[rare].view(np.int64)), *[none] * 4],
                names,
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row BIGINT, doc_id {kind}, word BIGINT, tokens DOUBLE, logs DOUBLE, known DOUBLE, chain DOUBLE"
    rare = counts.where(F.col("n") <= words.tokens / FREQUENT).select("word", "n")
    parts = rows.mapInArrow(score, schema).join(rare, "word", "left")
    is_word = F.col("tokens").isNull()
    logs = F.when(is_word, F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).otherwise(F.col("logs"))
    known = F.when(is_word, F.col("n").isNotNull().cast("double")).otherwise(F.col("known"))
    summed = parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("tokens").alias("tokens"),
        F.sum(known).alias("known"),
        F.sum(logs).alias("logs"),
        F.sum("chain").alias("chain"),
    )
    whole = float(np.log10(words.tokens + SMOOTH * (words.distinct + 1)))
    return summed.select(
        "doc_id",
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        (F.col("logs") - F.col("tokens") * whole).alias("base_score"),
        (F.col("logs") + F.col("chain")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's scores by a model of the nine tenths that are not held out."""
    docs = table(spark, data_dir, "documents")
    draw = F.crc32(F.col("doc_id").cast("string"))
    training = docs.where(draw % 10 != 0)
    counts = materialize(count_words(training))
    words = vocabulary(counts)
    model = train(training, words)
    scores = score_texts(docs, counts, words, model)
    return scores.select(
        "doc_id",
        (draw % 10 == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
