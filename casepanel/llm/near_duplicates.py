"""Near-duplicate classes: weighted samples in bands find candidates, exact similarity confirms them.

1. Every text gets 64 consistent weighted samples over its TF-IDF shingles (``shingles``).
2. Exact copies are folded into the copy with the smallest id.
3. Samples are grouped into 16 bands of 4.  Texts that share a band meet in a bucket, where each is
   compared with one hub: the text that meets the most others over all its bands, which is the
   middle of its group.  A bucket of n texts thus gives n - 1 pairs, never n squared.
4. A pair links if the weighted Jaccard similarity of the two whole texts is 0.8 or more.
5. Classes are the connected components of the links, named by their smallest id.
6. Where a bucket still holds several classes, as with texts that share a long template, each text is
   described by its changes against the hub.  Two texts can only be alike without both being alike to the
   hub if they share a good part of these changes, so texts meet again by their rarest ones.  No similar
   pair that shares a bucket is left out; pairs within a class need no comparison.

Defined results: null texts and texts without words are like no other and stand alone.  A null id
has a null class.  Rows that repeat an id share its class.  Other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm import shingles
from casepanel.llm.arrays import mix
from casepanel.llm.components import connected_components
from casepanel.llm.tables import table
from casepanel.session import materialize

SIMILARITY = 0.8
COPY_PARTS = 32
#: Bits of the filter for ids: 4 MB for any corpus.  Ids that share a bit only cost a needless row in a join.
FILTER_BITS = 1 << 25


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """1 / (1 + share of documents) for each hash bucket of shingles, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(shingles.BUCKETS, np.int64), 0
        for batch in batches:
            total, n = total + shingles.document_counts(batch["text"]), n + batch.num_rows
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, -1)), pa.array(np.append(total[some], n))], ["bucket", "n"]
        )

    counts = docs.select("text").mapInArrow(count, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    bucket, n = found["bucket"].to_numpy(), found["n"].to_numpy()
    idf = np.ones(shingles.BUCKETS, np.float32)
    if n.size:
        idf[bucket[bucket >= 0]] = 1 / (1 + n[bucket >= 0] / max(n[bucket < 0].sum(), 1))
    return idf


def _sketch(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Id, digest and band hashes of every text with words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = np.concatenate(list(shingles.samples(batch["text"], idf)))
            bands = np.zeros((len(found), shingles.BANDS), np.uint64)
            for j in range(shingles.ROWS):
                bands = mix(bands * np.uint64(31) + found.view(np.uint64)[:, j :: shingles.ROWS])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), shingles.BANDS)
            rows = pa.RecordBatch.from_arrays(
                [batch["id"], batch["copy"], lists.cast(pa.list_(pa.int64()))], ["id", "copy", "bands"]
            )
            yield rows.filter(pa.array(found.any(1)))

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text", F.md5("text").alias("copy"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"id {kind}, copy STRING, bands ARRAY<BIGINT>")


def _members(texts: DataFrame) -> DataFrame:
    """``(band, key, id, n)`` of the texts that share a bucket; ``n`` is the bucket's size."""
    keys = texts.select("id", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    return materialize(keys.join(shared, ["band", "key"]))


def _with_hubs(members: DataFrame) -> DataFrame:
    """The members with the ``hub`` of their bucket."""
    central = members.groupBy("id").agg(F.sum("n").alias("central"))
    hubs = members.join(central, "id").groupBy("band", "key").agg(F.max(F.struct("central", "id"))["id"].alias("hub"))
    return materialize(members.join(hubs, ["band", "key"]).where("id <> hub"))


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``(id, text)`` of these ids.  A bit for each id drops most other texts before any is sent between tasks."""
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    parts = ids.select(bit.alias("bit")).groupBy(F.expr("bit div 32768").cast("int").alias("part"))
    found = parts.agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).toArrow()
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, part_bits in zip(found["part"].to_pylist(), found["bits"].to_pylist(), strict=True):
        bits[part] = np.frombuffer(part_bits, np.uint8)
    bits = bits.ravel()

    @F.arrow_udf("boolean")
    def may_be_one(at: pa.Array) -> pa.Array:
        at = at.to_numpy(zero_copy_only=False)
        return pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool))

    rows = docs.select(F.col("doc_id").alias("id"), "text")
    return materialize(rows.where(may_be_one(bit)).join(ids, "id", "left_semi"))


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (id, hub) with both texts, ``text`` and ``other``."""
    return pairs.join(texts, "id").join(texts.select(F.col("id").alias("hub"), F.col("text").alias("other")), "hub")


def _linked(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """The pairs whose whole texts are similar enough, as links (a, b)."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = shingles.similarity(batch["text"], batch["other"], idf) >= least
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    both = _with_texts(pairs, texts).select(F.col("id").alias("a"), F.col("hub").alias("b"), "text", "other")
    return materialize(both.mapInArrow(similar, both.select("a", "b").schema))


def _other_pairs(members: DataFrame, groups: DataFrame, texts: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """All pairs (id, hub) of texts in different classes that share a bucket and may be similar enough."""
    named = groups.select("id", "class_id")
    known = members.where("n > 2").join(named, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    hubs = named.select(F.col("id").alias("hub"), F.col("class_id").alias("hub_class"))
    known = known.join(hubs, "hub", "left").withColumn("hub_class", F.coalesce("hub_class", "hub"))
    # Only a bucket with a text outside the hub's class can hold a link that is not known yet.
    mixed = known.where("class_id <> hub_class").select("band", "key").distinct()
    open_ = materialize(known.join(mixed, ["band", "key"]).select("id", "hub", "class_id").distinct())

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingles.changes(batch["text"], batch["other"], idf, least))
            if not found:
                continue
            hashes, rest, near, changed, total, far = zip(*found, strict=True)
            owner = np.repeat(np.arange(len(found)), [len(h) for h in hashes])
            own = batch.select(["id", "hub", "class_id"]).take(pa.array(owner))
            columns = [np.concatenate(hashes).view(np.int64), np.concatenate(rest), np.concatenate(near)]
            columns += [np.array(c)[owner] for c in (changed, total, far)]
            yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, columns)], names)

    names = ["id", "hub", "class_id", "change", "rest", "near", "changed", "total", "far"]
    kind = open_.schema["id"].dataType.simpleString()
    schema = f"id {kind}, hub {kind}, class_id {kind}, change BIGINT, rest DOUBLE, near BOOLEAN, changed DOUBLE, total DOUBLE, far BOOLEAN"
    made = materialize(_with_texts(open_, texts).select("id", "hub", "class_id", "text", "other").mapInArrow(changes, schema))
    several = made.groupBy("hub", "change").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low <> high")
    made = materialize(made.join(several.select("hub", "change"), ["hub", "change"]))
    far = made.where("far").select("hub", "change", *(F.col(c).alias(f"other_{c}") for c in ("id", "class_id", "rest", "changed", "total")))
    shared = F.col("changed") + F.col("other_changed") - (1 - least) / (1 + least) * (F.col("total") + F.col("other_total"))
    met = made.where("near").join(far, ["hub", "change"]).where(
        (F.col("class_id") != F.col("other_class_id"))
        & (~F.col("far") | (F.col("id") < F.col("other_id")))
        & (F.least("rest", "other_rest") >= shared / 2 - 1e-6 * (F.col("total") + F.col("other_total")))
    )
    return materialize(met.select("id", F.col("other_id").alias("hub")).distinct())


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs``; documents alike have the same class."""
    idf = inverse_document_frequencies(docs)
    sketches = materialize(_sketch(docs, idf))
    firsts = sketches.groupBy("copy").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Copies of one text may be a third of all rows: a part number from the id spreads them over tasks.
    several = firsts.where("n > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))))
    parted = sketches.select("id", "copy", F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS)).cast("int").alias("part"))
    copies = parted.join(several, ["copy", "part"]).select("id", "first")
    later = copies.where("id <> first")
    texts = sketches.join(later.select("id"), "id", "left_anti")
    members = _with_hubs(_members(texts))
    # Few texts share a bucket: they are written once, and later steps read no others.
    texts = _texts_of(members.select("id").union(members.select("hub")).distinct(), docs)
    links = _linked(members.select("id", "hub").distinct(), texts, idf, least)
    groups = connected_components(links)
    more = _linked(_other_pairs(members, groups, texts, idf, least), texts, idf, least)
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    moved = later.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("class_id", "first").alias("class_id")
    )
    known = groups.union(moved).where("id <> class_id").distinct()
    return docs.select("doc_id").join(known, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def keep_one_of_each(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents without those whose class has a smaller id, with all their columns."""
    extra = near_duplicate_classes(docs, least).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))
