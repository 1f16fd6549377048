"""Workbook-folder queries and jobs: decode, clean, store and summarise.

The binary file table is decoded once per job; jobs that need both the
rows and the unreadable-file list persist the decoded rows for the
duration of the job rather than decoding twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.operators import clean, corrections
from casepanel.operators import overview as ov
from casepanel.plans.reports import clean_panel
from casepanel.session import materialize, run_folder
from casepanel.sources.reports import table_path
from casepanel.sources.tables import read_table, write_day_partitioned
from casepanel.sources.versions import current_folder, publish
from casepanel.sources.workbooks import decode_workbooks, unreadable_files, workbook_rows

SHEETS = "sheet_files"
WORKBOOK_PANEL_COLUMNS = ["path", "sheet_row"] + clean.PANEL_COLUMNS
WORKBOOK_PANEL_SCHEMA = (
    "path STRING, sheet_row BIGINT, report_date DATE, district STRING, daily_new BIGINT, cumulative BIGINT, "
    "active BIGINT, risk_level STRING"
)


def sheet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, SHEETS))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    files = sheet_table(spark, data_dir)
    spread = spark.sparkContext.defaultParallelism
    return decode_workbooks(files, partitions=spread if files.rdd.getNumPartitions() < spread else None)


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text rows of every readable workbook's first sheet, by cell position."""
    return workbook_rows(_decoded(spark, data_dir))


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in the workbook table that cannot be decoded."""
    return unreadable_files(_decoded(spark, data_dir))


def clean_workbook_rows(decoded: DataFrame) -> DataFrame:
    """Decoded workbooks cleaned into the panel, optional columns following each file's width.

    A file narrower than four columns cannot be bound: it fails the job,
    which names the file, also when it has no rows under its header.
    """
    narrow = F.raise_error(F.concat(F.lit("workbook has fewer than 4 columns: "), "path")).cast("boolean")
    rows = decoded.where(F.when(F.col("width") < 4, narrow).otherwise(F.col("sheet_row").isNotNull()))
    return clean.clean_panel(rows, keep=["path", "sheet_row"], width_col="width").select(*WORKBOOK_PANEL_COLUMNS)


def ingest_workbooks_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every workbook, clean its rows and replace the stored clean table.

    Also writes the unreadable-file list next to it.  Both become readable
    together once complete; until then, readers get the old ones.  Returns the stored
    table as read back.
    """
    out = out_dir or run_folder(spark, "workbook_panel")
    decoded = _decoded(spark, data_dir).persist()
    try:
        def write(folder: str) -> None:
            write_day_partitioned(clean_workbook_rows(decoded), f"{folder}/panel")
            unreadable_files(decoded).write.parquet(f"{folder}/unreadable")

        publish(spark, out, write)
    finally:
        decoded.unpersist()
    return read_table(spark, f"{current_folder(spark, out)}/panel", WORKBOOK_PANEL_SCHEMA).select(*WORKBOOK_PANEL_COLUMNS)


def workbook_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPI record computed straight from the workbook folder."""
    panel = clean_workbook_rows(_decoded(spark, data_dir)).select(*clean.PANEL_COLUMNS)
    return ov.overview_from_rollup(materialize(ov.panel_rollup(panel)))


def panel_replacement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What would change if the workbook folder replaced the report table, before anything is stored."""
    new = clean_workbook_rows(_decoded(spark, data_dir))
    return corrections.panel_diff(clean_panel(spark, data_dir), new)
