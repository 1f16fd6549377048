"""Token counts that follow edits: only what an edit touches is encoded again.

A document's pieces (the units that are encoded separately) are cut into segments of about
``SEGMENT`` characters.  A binary tree over the segments holds characters and tokens of every subtree,
so an edit's place is found, and the sums above it are renewed, in a few steps.  An edit re-splits the
text from the segment before it, since its first characters can join the piece before them, up to the
first old segment border that is a border again; from there on nothing can have changed.

Defined results: a null text counts as empty.  Edits apply in the order of ``seq``, each to the result
of those before; places beyond the text mean its end, and null parts of an edit mean nothing there.
Documents without edits keep their count.  Edits of unknown documents are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm.byte_bpe import REMEMBERED_PIECES, SPLIT, ByteBpe, load

SEGMENT = 128
_PIECE = regex.compile(SPLIT)


class TokenTree:
    """A text in segments of whole pieces, with characters and tokens summed over a binary tree."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.text = text
        self._build(chars, tokens)

    def _build(self, chars: list[int], tokens: list[int]) -> None:
        self.n = len(chars)
        self.width = 1 << max(self.n - 1, 0).bit_length()
        pad = [0] * (self.width - self.n)
        self.chars = [0] * self.width + chars + pad
        self.tokens = [0] * self.width + tokens + pad
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, at: int) -> tuple[int, int]:
        """Segment that holds character ``at`` (the last one, beyond the end), and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def edit(self, at: int, removed: int, inserted: str, count: "PieceCounts") -> int:
        """Replace ``removed`` characters at ``at``; returns how many characters were encoded again."""
        at = min(max(at, 0), len(self.text))
        end = min(at + max(removed, 0), len(self.text))
        text = self.text[:at] + inserted + self.text[end:]
        first, start = self.find(max(at - 1, 0))
        if first:
            first -= 1
            start -= self.chars[self.width + first]
        shift, stop = len(inserted) - (end - at), at + len(inserted)
        last, border = self.find(end)
        border += shift  # where old segment ``last`` starts in the new text
        chars, tokens, size, new = [], [], 0, []
        place = start
        for piece in _PIECE.finditer(text, start):
            while last < self.n and (border < place or border < stop):
                border += self.chars[self.width + last]
                last += 1
            if place == border and place >= stop:
                break
            new.append(piece[0])
            size += len(piece[0])
            place = piece.end()
            if size >= SEGMENT:
                chars.append(size)
                tokens.append(count(new))
                size, new = 0, []
        else:
            last = self.n
        if new:
            chars.append(size)
            tokens.append(count(new))
        self.text = text
        if len(chars) == last - first:
            for i, (c, t) in enumerate(zip(chars, tokens, strict=True), self.width + first):
                self.chars[i], self.tokens[i] = c, t
            low, high = (self.width + first) // 2, (self.width + last - 1) // 2
            while low:
                for node in range(low, high + 1):
                    self._sum(node)
                low, high = low // 2, high // 2
        else:
            kept = slice(self.width, self.width + first), slice(self.width + last, self.width + self.n)
            self._build(self.chars[kept[0]] + chars + self.chars[kept[1]], self.tokens[kept[0]] + tokens + self.tokens[kept[1]])
        return place - start


class PieceCounts:
    """Number of tokens of some pieces together; pieces met before are remembered."""

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.known = bpe, {}

    def learn(self, pieces: set[str]) -> None:
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = [p for p in pieces if p not in self.known]
        if new:
            self.known.update(zip(new, self.bpe.encode_pieces([p.encode() for p in new])[1].tolist(), strict=True))

    def __call__(self, pieces: list[str]) -> int:
        total = 0
        for piece in pieces:
            n = self.known.get(piece)
            if n is None:
                n = self.known[piece] = len(self.bpe.encode_piece(piece.encode()))
            total += n
        return total


def segments(texts: list[str], count: PieceCounts) -> Iterator[tuple[list[int], list[int]]]:
    """Characters and tokens of every segment, for each text."""
    split = [_PIECE.findall(text) for text in texts]
    count.known = {} if len(count.known) > REMEMBERED_PIECES else count.known
    count.learn(set().union(*split))
    for pieces in split:
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        n = np.cumsum(np.fromiter(map(count.known.__getitem__, pieces), np.int64, len(pieces)))
        cut = np.flatnonzero(np.diff(ends // SEGMENT, append=-1)) if len(pieces) else np.zeros(0, int)
        yield np.diff(ends[cut], prepend=0).tolist(), np.diff(n[cut], prepend=0).tolist()


def token_trees(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``(doc_id, text, chars, tokens)``: each text with the leaves of its tree."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PieceCounts(load(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                leaves = list(segments(part["text"].fill_null("").to_pylist(), count))
                columns = [pa.array([leaf[i] for leaf in leaves], pa.list_(pa.int32())) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text"], *columns], ["doc_id", "text", "chars", "tokens"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(build, f"doc_id {kind}, text STRING, chars ARRAY<INT>, tokens ARRAY<INT>")


def count_after_edits(trees: DataFrame, edits: DataFrame, vocabulary: bytes) -> DataFrame:
    """Token counts before and after ``edits(doc_id, seq, at, removed, inserted)``, and the work it took."""
    shared = trees.sparkSession.sparkContext.broadcast(vocabulary)
    edit = F.struct("seq", "at", "removed", "inserted")
    lists = edits.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    names = ["n_before", "n_tokens", "n_chars", "n_reencoded"]

    def renew(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PieceCounts(load(shared.value))
        for batch in batches:
            around = [
                _PIECE.findall(text[max(at - 2 * SEGMENT, 0) : at + (e["removed"] or 0) + 2 * SEGMENT])
                for text, edits in zip(batch["text"].to_pylist(), batch["edits"].to_pylist(), strict=True)
                for e in edits or ()
                if text and (at := e["at"] or 0) >= 0
            ]
            count.learn(set().union(*around))  # many pieces at once are far cheaper than one by one
            found = []
            for row in zip(*(batch[c].to_pylist() for c in ("text", "chars", "tokens", "edits")), strict=True):
                tree = TokenTree(row[0] or "", row[1], row[2])
                before, again = tree.tokens[1], 0
                for e in row[3] or ():
                    again += tree.edit(e["at"] or 0, e["removed"] or 0, e["inserted"] or "", count)
                found.append((before, tree.tokens[1], len(tree.text), again))
            columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *names])

    kind = trees.schema["doc_id"].dataType.simpleString()
    rows = trees.join(lists, "doc_id", "left").select("doc_id", "text", "chars", "tokens", "edits")
    return rows.mapInArrow(renew, f"doc_id {kind}, " + ", ".join(f"{name} BIGINT" for name in names))
