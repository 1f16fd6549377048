"""Structured Streaming jobs over arriving report rows and workbook files.

Every job reads a file stream (report rows as Parquet, or workbook files
as a binary table), and writes each micro-batch with ``foreachBatch``
into batch-keyed tables (:mod:`casepanel.sources.tables`): a batch
writes only its own ``batch_id=<n>`` folder, in overwrite mode.  Spark's
checkpoint records the offsets of each batch before it runs, so after a
stop or a crash the restarted query replays the unfinished batch with
the same rows and overwrites its partial output: no row is lost or
counted twice.

The dashboard figures keep their state as a roll-up of counts, sums and
maxima in two parts: one row for each day, and on the latest day one for
each district and risk level.  Each batch writes the roll-up of its own
rows; reading merges them (sums add, maxima take the maximum), which is
exact whatever the batch boundaries: a day that is not the latest of its
batch can never be the latest of all.  Late rows of any age simply add to
their own day, so no watermark is needed and no day is ever closed; the
state grows with days plus districts, not with their product or with
rows.  Every figure is derived from the same merged roll-up, so all of
them describe the same arrived rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casepanel.operators import clean, corrections
from casepanel.operators import overview as ov
from casepanel.session import materialize
from casepanel.sources.reports import LINEAGE, REPORT_SCHEMA, bind_columns
from casepanel.plans.workbooks import clean_workbook_rows
from casepanel.sources.tables import compact, read_batches, read_merged, write_batch
from casepanel.sources.workbooks import decode_workbooks, unreadable_files

ROLLUP_SCHEMA = (
    "report_date DATE, district STRING, risk_level STRING, rows BIGINT, daily_new BIGINT, "
    "cumulative BIGINT, max_cumulative BIGINT, max_active BIGINT"
)
SINK_COLUMNS = ["source_file", "sheet_row"] + clean.PANEL_COLUMNS
SINK_SCHEMA = (
    "source_file STRING, sheet_row BIGINT, report_date DATE, district STRING, daily_new BIGINT, "
    "cumulative BIGINT, active BIGINT, risk_level STRING"
)
WORKBOOK_SINK_SCHEMA = (
    "path STRING, sheet_row BIGINT, report_date DATE, district STRING, daily_new BIGINT, "
    "cumulative BIGINT, active BIGINT, risk_level STRING"
)


def report_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Report rows arriving as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def workbook_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Workbook files arriving in ``folder`` as a binary file table, oldest first.

    With ``fmt="binaryFile"`` the folder holds the ``.xlsx`` files
    themselves; with ``fmt="parquet"`` it holds Parquet files of a binary
    table (``file_id, path, modified_at, length, content``).
    """
    if fmt == "binaryFile":
        binary = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        reader = spark.readStream.format("binaryFile").schema(binary).option("pathGlobFilter", "*.xlsx")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        files = reader.load(folder)
        return files.select(F.xxhash64("path").alias("file_id"), "path", "content")
    schema = "file_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, length BIGINT, content BINARY"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# Default trigger: process everything available, then stop.  Pass for example
# {"processingTime": "1 minute"} to keep a query running.
CATCH_UP = {"availableNow": True}


def _run(stream: DataFrame, handler, checkpoint: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with the given trigger (catch up and stop by default)."""
    return (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed its input, and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


# Roll-up stream: the state behind every streamed dashboard figure.


# Every this many batches a stream folds its batch tables into a committed snapshot.
COMPACT_EVERY = 16


def merge_rollups(parts: DataFrame) -> DataFrame:
    """Merge roll-up rows of the same key: counts and sums add, maxima take the maximum."""
    return parts.groupBy(*ov.ROLLUP_KEYS).agg(
        F.sum("rows").alias("rows"),
        F.sum("daily_new").alias("daily_new"),
        F.sum("cumulative").alias("cumulative"),
        F.max("max_cumulative").alias("max_cumulative"),
        F.max("max_active").alias("max_active"),
    )


def merge_headlines(parts: DataFrame) -> DataFrame:
    """Merge roll-up rows, keeping districts and risk levels apart on the latest day only."""
    latest = F.col("report_date") == parts.agg(F.max("report_date")).scalar()
    return merge_rollups(parts.withColumns({c: F.when(latest, F.col(c)) for c in ("district", "risk_level")}))


def start_rollup(
    stream: DataFrame, store: str, checkpoint: str, compact_every: int = COMPACT_EVERY, trigger: dict | None = None
) -> StreamingQuery:
    """Clean arriving report rows and write each batch's roll-up to ``store/rollup``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        panel = clean.clean_panel(bind_columns(batch, keep=LINEAGE)).select(*clean.PANEL_COLUMNS)
        rollup = ov.panel_rollup(panel).persist()
        try:
            write_batch(merge_headlines(rollup), f"{store}/rollup", batch_id)
        finally:
            rollup.unpersist()
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact(batch.sparkSession, f"{store}/rollup", ROLLUP_SCHEMA, merge_headlines, batch_id)

    return _run(stream, handle, checkpoint, "panel_rollup", trigger)


def merged_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The roll-up of every arrived row, merged once for all figures that are read from it."""
    return materialize(read_merged(spark, f"{store}/rollup", ROLLUP_SCHEMA, merge_headlines), "stream_rollup")


# Stateful variant: Spark keeps the roll-up in its state store (in the checkpoint) and each
# micro-batch emits only the keys it changed, with their full current values (update mode).
# The stored table is the latest emitted version of each key.


def latest_rollup_versions(parts: DataFrame) -> DataFrame:
    """Per roll-up key, the values from the latest batch that emitted it."""
    values = ["rows", "daily_new", "cumulative", "max_cumulative", "max_active"]
    best = F.max_by(F.struct(*values), "batch_id")
    return parts.groupBy(*ov.ROLLUP_KEYS).agg(best.alias("v")).select(
        *ov.ROLLUP_KEYS, *[F.col(f"v.{c}").alias(c) for c in values]
    )


def start_rollup_stateful(
    stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """The roll-up as a built-in stateful aggregation; changed keys go to ``store/rollup_state``.

    No watermark: late rows of any age update their key, and the state is
    bounded by calendar x districts x labels.
    """
    panel = clean.clean_panel(bind_columns(stream, keep=LINEAGE)).select(*clean.PANEL_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("emitted", F.lit(batch_id).cast("long")), f"{store}/rollup_state", batch_id)

    return (
        ov.panel_rollup(panel)
        .writeStream.queryName("panel_rollup_state")
        .outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def stateful_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The current roll-up kept by :func:`start_rollup_stateful`."""
    parts = read_batches(spark, f"{store}/rollup_state", ROLLUP_SCHEMA + ", emitted BIGINT")
    return latest_rollup_versions(parts.drop("batch_id").withColumnRenamed("emitted", "batch_id"))


# Clean-panel sink: every arriving row appended once, to the panel or the quarantine.


def start_clean_sink(stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each arriving row, cleaned, to ``store/panel``; invalid dates go to ``store/quarantine``.

    Both writes read the batch's files: compressed, these are far smaller than the rows kept in memory.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = clean.clean_panel(bind_columns(batch, keep=LINEAGE), keep=["source_file", "sheet_row"])
        write_batch(rows.select(*SINK_COLUMNS), f"{store}/panel", batch_id)
        write_batch(clean.rejected_rows(batch), f"{store}/quarantine", batch_id)

    return _run(stream, handle, checkpoint, "clean_panel_sink", trigger)


def sink_panel(spark: SparkSession, store: str) -> DataFrame:
    """The stored panel written by :func:`start_clean_sink`."""
    return read_batches(spark, f"{store}/panel", SINK_SCHEMA).select(*SINK_COLUMNS)


def sink_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The quarantine written by :func:`start_clean_sink`."""
    return read_batches(spark, f"{store}/quarantine", REPORT_SCHEMA).drop("batch_id")


# Upsert stream: corrections merged on (report_date, district), latest load wins.

UPSERT_SCHEMA = (
    "report_date DATE, district STRING, daily_new BIGINT, cumulative BIGINT, active BIGINT, "
    "risk_level STRING, source_file STRING, sheet_row BIGINT, loaded_at TIMESTAMP_NTZ"
)


def start_upserts(
    stream: DataFrame, store: str, checkpoint: str, compact_every: int = COMPACT_EVERY, trigger: dict | None = None
) -> StreamingQuery:
    """Merge each batch's clean rows into ``store/upserts`` keyed on (report_date, district)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = clean.clean_panel(bind_columns(batch, keep=LINEAGE), keep=["source_file", "sheet_row", "loaded_at"])
        winners = corrections.latest_versions(rows.select(*corrections.VERSIONED_COLUMNS))
        write_batch(winners, f"{store}/upserts", batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact(batch.sparkSession, f"{store}/upserts", UPSERT_SCHEMA, corrections.latest_versions, batch_id)

    return _run(stream, handle, checkpoint, "upsert_panel", trigger)


def upserted_panel(spark: SparkSession, store: str) -> DataFrame:
    """The stored upsert table: per key, the latest loaded version over all batches."""
    return read_merged(spark, f"{store}/upserts", UPSERT_SCHEMA, corrections.latest_versions)


# Workbook folder stream.


def start_workbook_ingest(
    stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Decode and clean each arriving workbook; rows to ``store/rows``, unreadable files to ``store/unreadable``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_workbooks(batch).persist()
        try:
            write_batch(clean_workbook_rows(decoded), f"{store}/rows", batch_id)
            write_batch(unreadable_files(decoded), f"{store}/unreadable", batch_id)
        finally:
            decoded.unpersist()

    return _run(stream, handle, checkpoint, "workbook_ingest", trigger)


def ingested_workbooks(spark: SparkSession, store: str) -> DataFrame:
    """Rows appended by :func:`start_workbook_ingest`."""
    return read_batches(spark, f"{store}/rows", WORKBOOK_SINK_SCHEMA).drop("batch_id")


def unreadable_arrivals(spark: SparkSession, store: str) -> DataFrame:
    """Files the workbook stream could not decode."""
    return read_batches(spark, f"{store}/unreadable", "file_id BIGINT, path STRING").drop("batch_id")

