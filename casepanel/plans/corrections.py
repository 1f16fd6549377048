"""Correction queries: merged latest versions, duplicate keys, and the merged overview.

The stored upsert table is batch-keyed (see :mod:`casepanel.sources.tables`):
each merge writes the per-key winners of its batch, and the table is
read as the per-key winner over all batches.  Since the winner is a
maximum over a total order (load time, file, row, then figures), merging rows in any
number of batches, in any order, gives the same table as one merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casepanel.operators import clean, corrections
from casepanel.operators import overview as ov
from casepanel.plans.reports import bound_reports
from casepanel.session import materialize, run_folder
from casepanel.sources.tables import compact, read_merged, write_batch

UPSERT_SCHEMA = (
    "report_date DATE, district STRING, daily_new BIGINT, cumulative BIGINT, active BIGINT, "
    "risk_level STRING, source_file STRING, sheet_row BIGINT, loaded_at TIMESTAMP_NTZ"
)


def versioned_panel(bound: DataFrame) -> DataFrame:
    """Clean rows with their lineage: source_file, sheet_row and loaded_at."""
    return clean.clean_panel(bound, keep=["source_file", "sheet_row", "loaded_at"]).select(
        *corrections.VERSIONED_COLUMNS
    )


def merge_upserts(rows: DataFrame, table: str, batch_id: int) -> None:
    """Upsert clean versioned rows into the stored table keyed on (report_date, district)."""
    write_batch(corrections.latest_versions(rows), table, batch_id)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The stored upsert table: one row per key, its latest loaded version."""
    return read_merged(spark, table, UPSERT_SCHEMA, corrections.latest_versions)


def compact_upserts(spark: SparkSession, table: str, batch_id: int) -> None:
    """Fold batches up to ``batch_id`` into a committed snapshot, so reads stay bounded."""
    compact(spark, table, UPSERT_SCHEMA, corrections.latest_versions, batch_id)


def panel_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every report row into a fresh stored panel and read it back."""
    table = run_folder(spark, "upsert_panel")
    merge_upserts(versioned_panel(bound_reports(spark, data_dir)), table, 0)
    return read_upserted(spark, table)


def duplicate_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days and districts with more than one clean row."""
    return corrections.duplicate_report_keys(clean.clean_panel(bound_reports(spark, data_dir)))


def upserted_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI record after corrections are merged, one row per key."""
    merged = panel_upsert_latest(spark, data_dir).select(*clean.PANEL_COLUMNS)
    return ov.overview_from_rollup(materialize(ov.panel_rollup(merged)))


def trend_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each report day's totals changed as late rows and corrections were loaded."""
    return corrections.revision_history(versioned_panel(bound_reports(spark, data_dir)))
