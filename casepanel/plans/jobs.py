"""Batch jobs: full refresh, incremental refresh and the dashboard payload refresh.

Jobs write into folders they are given (or a fresh folder under the
session's checkpoint root) and return what they stored, read back.
Rows written and quarantined are counted from the stored tables' files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.functions.dates import recover_report_date
from casepanel.operators import clean, payloads, snapshot
from casepanel.operators import overview as ov
from casepanel.operators.trends import daily_trend, months_from_days
from casepanel.plans.reports import reports_path
from casepanel.session import materialize, run_folder
from casepanel.sources.reports import (
    LINEAGE,
    REPORT_SCHEMA,
    ROLE_POSITIONS,
    bind_columns,
    bind_roles,
    read_case_reports,
)
from casepanel.sources.tables import read_table, write_day_partitioned
from casepanel.sources.versions import current_folder, publish

PANEL_SCHEMA = (
    "report_date DATE, district STRING, daily_new BIGINT, cumulative BIGINT, active BIGINT, risk_level STRING"
)


def ingest_reports(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    positions: dict[str, int] | None = None,
    date_formats: Sequence[str] | None = None,
) -> dict[str, int]:
    """Clean raw report rows into ``out_dir/panel`` and quarantine bad dates in ``out_dir/quarantine``.

    Both tables are replaced entirely and together, as one version of the
    store, so a rerun gives the same tables and one that stops midway
    leaves the old ones.  The panel is partitioned by report day.  Sheets of another layout give
    the ``positions`` of their roles and their ``date_formats``.  Returns
    the rows read, written and quarantined, and checks that they add up.
    """
    bound = bind_roles(raw, positions) if positions else bind_columns(raw, keep=LINEAGE)
    panel = clean.clean_panel(bound, date_formats=date_formats).select(*clean.PANEL_COLUMNS)
    metrics = {}

    def write(folder: str) -> None:
        write_day_partitioned(panel, f"{folder}/panel")
        date_column = raw.columns[(positions or ROLE_POSITIONS)["report_date"]]
        clean.rejected_rows(raw, date_column, date_formats).write.parquet(f"{folder}/quarantine")
        metrics["rows_read"] = raw.count()
        metrics["rows_written"] = read_table(spark, f"{folder}/panel", PANEL_SCHEMA).count()
        metrics["rows_quarantined"] = read_table(spark, f"{folder}/quarantine", raw.schema).count()
        spark.createDataFrame([metrics]).coalesce(1).write.json(f"{folder}/metrics")
        if metrics["rows_read"] != metrics["rows_written"] + metrics["rows_quarantined"]:
            raise RuntimeError(f"ingest counts do not add up: {metrics}")

    publish(spark, out_dir, write)
    return metrics


def stored_panel(spark: SparkSession, store: str) -> DataFrame:
    """The clean panel of a store's current version."""
    return read_table(spark, f"{current_folder(spark, store)}/panel", PANEL_SCHEMA).select(*clean.PANEL_COLUMNS)


def ingest_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full refresh of the stored clean panel from the report table; returns the stored rows."""
    out = out_dir or run_folder(spark, "reports_panel")
    ingest_reports(spark, read_case_reports(spark, reports_path(data_dir)), out)
    return stored_panel(spark, out)


def stored_panel_overview(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The headline KPI record of the stored clean panel, refreshed first from the report table."""
    stored = ingest_reports_job(spark, data_dir, out_dir)
    return ov.stored_overview(stored)


# Sheets that are read for testing and hospital figures: tests, deaths and patients take the places of
# new, cumulative and active cases, and dates may also be written day first.
HOSPITAL_POSITIONS = {"report_date": 0, "district": 1, "daily_new": 7, "cumulative": 6, "active": 8, "risk_level": 11}
HOSPITAL_DATE_FORMATS = ["yyyy-M-d", "yyyy/M/d", "yyyy-M-d H:m:s", "d/M/yyyy"]


def ingest_custom_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    positions: dict[str, int] = HOSPITAL_POSITIONS,
    date_formats: Sequence[str] = HOSPITAL_DATE_FORMATS,
) -> DataFrame:
    """Store a panel from sheets of another layout; by default one of tests, deaths and hospital patients."""
    out = out_dir or run_folder(spark, "custom_panel")
    ingest_reports(spark, read_case_reports(spark, reports_path(data_dir)), out, positions, date_formats)
    return stored_panel(spark, out)


# Replay of quarantined rows.  Replay k writes the rows it recovered and those still waiting under
# quarantine/_replays, then its record under runs/, which is its commit.  Readers see committed replays
# only, and one that stopped early is redone under the same number.  Replays belong to the version of the
# store that they found: a full refresh starts without any.


def _last_replay(spark: SparkSession, folder: str) -> int | None:
    runs = read_table(spark, f"{folder}/quarantine/_replays/runs", "recovered BIGINT, run_id BIGINT")
    return runs.agg(F.max("run_id")).first()[0]


def waiting_rows(spark: SparkSession, store: str) -> DataFrame:
    """Quarantined report rows, unchanged, that no replay has recovered."""
    return _waiting(spark, current_folder(spark, store))


def _waiting(spark: SparkSession, folder: str) -> DataFrame:
    last = _last_replay(spark, folder)
    waiting = "" if last is None else f"/_replays/waiting/run_id={last}"
    return read_table(spark, f"{folder}/quarantine{waiting}", REPORT_SCHEMA)


def replay_quarantined(spark: SparkSession, store: str) -> int:
    """Move quarantined rows whose date can be recovered into the stored panel; return their number."""
    folder = current_folder(spark, store)
    last = _last_replay(spark, folder)
    run_id = 0 if last is None else last + 1
    replays = f"{folder}/quarantine/_replays"
    waiting = _waiting(spark, folder)
    date = recover_report_date("report_date")
    dated = waiting.where(date.isNotNull()).withColumn("report_date", date.cast("string"))
    rows = clean.clean_panel(bind_columns(dated, keep=LINEAGE)).select(*clean.PANEL_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{replays}/panel/run_id={run_id}")
    recovered = spark.read.schema(PANEL_SCHEMA).parquet(f"{replays}/panel/run_id={run_id}").count()
    if recovered:
        waiting.where(date.isNull()).write.mode("overwrite").parquet(f"{replays}/waiting/run_id={run_id}")
        record = spark.createDataFrame([(recovered,)], "recovered BIGINT")
        record.write.mode("overwrite").parquet(f"{replays}/runs/run_id={run_id}")
    return recovered


def replayed_panel(spark: SparkSession, store: str) -> DataFrame:
    """The stored panel with the rows that replays have moved into it, which have ``replayed`` true."""
    folder = current_folder(spark, store)
    last = _last_replay(spark, folder)
    moved = read_table(spark, f"{folder}/quarantine/_replays/panel", f"{PANEL_SCHEMA}, run_id BIGINT")
    moved = moved.where(F.col("run_id") <= F.lit(-1 if last is None else last))
    first = read_table(spark, f"{folder}/panel", PANEL_SCHEMA)
    parts = [t.select(*clean.PANEL_COLUMNS, F.lit(r).alias("replayed")) for t, r in ((first, False), (moved, True))]
    return parts[0].unionByName(parts[1])


def replay_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean panel, then recover quarantined rows into it; returns the panel afterwards."""
    out = out_dir or run_folder(spark, "replayed_panel")
    ingest_reports(spark, read_case_reports(spark, reports_path(data_dir)), out)
    replay_quarantined(spark, out)
    return replayed_panel(spark, out)


# Incremental refresh.  Store layout: panel/run_id=k, quarantine/run_id=k, days/run_id=k, plans/run_id=k
# and runs/run_id=k.  The days table has the totals of each feed file's report days: a refresh adds those
# of its new files and never reads older rows, and readers learn from it which runs hold a day.  A run's record under runs/ is written last and is its commit; readers only see
# committed runs.  A run that stops before its commit is redone under the same run id, which
# overwrites its partial output.

FILES_SCHEMA = "source_file STRING"
DAYS_SCHEMA = "source_file STRING, report_date DATE, rows BIGINT, daily_new BIGINT, cumulative BIGINT"
INCREMENTAL_COLUMNS = ["source_file"] + clean.PANEL_COLUMNS


def _committed(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, f"{store}/runs", f"{FILES_SCHEMA}, run_id BIGINT")


def refresh_panel(spark: SparkSession, raw: DataFrame, store: str) -> int | None:
    """Append the rows of feed files no committed run has processed; return the run id, or None.

    Files are taken whole: the run first fixes its list of new files, then
    writes their clean rows and quarantined rows, then commits the list.
    """
    committed = _committed(spark, store)
    last = committed.agg(F.max("run_id")).first()[0]
    run_id = 0 if last is None else int(last) + 1
    new_files = raw.select("source_file").distinct().join(committed.select("source_file"), "source_file", "left_anti")
    new_files.write.mode("overwrite").parquet(f"{store}/plans/run_id={run_id}")
    plan = spark.read.schema(FILES_SCHEMA).parquet(f"{store}/plans/run_id={run_id}")
    if plan.isEmpty():
        return None
    todo = raw.join(plan, "source_file", "left_semi").select(*raw.columns)
    rows = clean.clean_panel(bind_columns(todo, keep=LINEAGE), keep=["source_file"]).select(*INCREMENTAL_COLUMNS)
    write_day_partitioned(rows, f"{store}/panel/run_id={run_id}")
    stored = read_table(spark, f"{store}/panel/run_id={run_id}", f"source_file STRING, {PANEL_SCHEMA}")
    days = stored.groupBy("source_file", "report_date").agg(
        F.count("*").alias("rows"), F.sum("daily_new").alias("daily_new"), F.sum("cumulative").alias("cumulative")
    )
    days.write.mode("overwrite").parquet(f"{store}/days/run_id={run_id}")
    clean.rejected_rows(todo).write.mode("overwrite").parquet(f"{store}/quarantine/run_id={run_id}")
    plan.write.mode("overwrite").parquet(f"{store}/runs/run_id={run_id}")
    return run_id


def refreshed_panel(spark: SparkSession, store: str) -> DataFrame:
    """The incrementally refreshed panel: rows of committed runs only."""
    schema = "source_file STRING, " + PANEL_SCHEMA + ", run_id BIGINT"
    rows = read_table(spark, f"{store}/panel", schema)
    runs = _committed(spark, store).select("run_id").distinct()
    return rows.join(runs, "run_id", "left_semi").select(*INCREMENTAL_COLUMNS)


def refreshed_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Quarantined rows of committed runs only."""
    rows = read_table(spark, f"{store}/quarantine", REPORT_SCHEMA + ", run_id BIGINT")
    runs = _committed(spark, store).select("run_id").distinct()
    return rows.join(runs, "run_id", "left_semi").drop("run_id")


def file_days(spark: SparkSession, store: str) -> DataFrame:
    """Totals of each report day of each feed file, with the run that stored it."""
    days = read_table(spark, f"{store}/days", f"{DAYS_SCHEMA}, run_id BIGINT")
    return days.join(_committed(spark, store).select("run_id").distinct(), "run_id", "left_semi")


def refreshed_trend(spark: SparkSession, store: str) -> DataFrame:
    """The daily series of the refreshed panel, from stored day totals alone."""
    return daily_trend(file_days(spark, store))


def refreshed_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """The latest day's rows of the refreshed panel, read from the folders of the runs that have that day."""
    runs = file_days(spark, store).groupBy("report_date").agg(F.collect_set("run_id").alias("runs"))
    latest = runs.agg(F.max(F.struct("report_date", "runs")).alias("d")).first().d
    schema = f"source_file STRING, {PANEL_SCHEMA}, run_id BIGINT"
    rows = read_table(spark, f"{store}/panel", schema)
    held = F.lit(False) if latest is None else (F.col("report_date") == latest.report_date) & F.col("run_id").isin(latest.runs)
    return rows.where(held).select(*INCREMENTAL_COLUMNS)


def _refreshed_store(spark: SparkSession, data_dir: str, store: str | None) -> str:
    target = store or run_folder(spark, "incremental_panel")
    refresh_panel(spark, read_case_reports(spark, reports_path(data_dir)), target)
    return target


def incremental_daily_trend(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run one incremental refresh, then give the daily series from the stored day totals."""
    return refreshed_trend(spark, _refreshed_store(spark, data_dir, store))


def incremental_latest_snapshot(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run one incremental refresh, then give the latest day's rows without reading other days."""
    return refreshed_snapshot(spark, _refreshed_store(spark, data_dir, store)).select(*clean.PANEL_COLUMNS)


def incremental_panel_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run one incremental refresh over the report table and return the stored panel."""
    return refreshed_panel(spark, _refreshed_store(spark, data_dir, store))


# Dashboard refresh: every chart document from one materialised roll-up.

ROUTES = [
    "overview",
    "trend",
    "district_cumulative_top",
    "district_daily_latest",
    "monthly_new",
    "district_active_distribution",
    "risk_distribution",
]


def _document(route: str, payload: DataFrame) -> DataFrame:
    """One ``(route, payload)`` row: the payload row as JSON, or ``{}`` when it has none."""
    doc = payload.select(F.to_json(F.struct(*payload.columns)).alias("payload"))
    return doc.agg(F.coalesce(F.max("payload"), F.lit("{}")).alias("payload")).select(
        F.lit(route).alias("route"), "payload"
    )


def dashboard_documents(panel: DataFrame) -> DataFrame:
    """All seven dashboard documents ``(route, payload)`` from one consistent roll-up of ``panel``."""
    return documents_from_rollup(materialize(ov.headline_rollup(panel)))


def documents_from_rollup(rollup: DataFrame) -> DataFrame:
    """All seven dashboard documents from a panel roll-up (batch or streamed)."""
    daily = ov.rollup_daily(rollup)
    snap = ov.rollup_snapshot(rollup)
    figures = ov.rollup_district_figures(snap)
    dist = ov.rollup_risk_distribution(snap)
    latest = rollup.agg(F.max("report_date").alias("latest_date"))
    docs = {
        "overview": ov.overview_payload(ov.overview_from_rollup(rollup)),
        "trend": payloads.trend_payload(daily),
        "district_cumulative_top": payloads.ranked_payload(
            snapshot.top_districts(figures, "cumulative", 10), "cumulative"
        ),
        "district_daily_latest": payloads.ranked_payload(snapshot.top_districts(figures, "daily_new", 12), "daily_new"),
        "monthly_new": payloads.monthly_payload(months_from_days(daily, ordered=False)),
        "district_active_distribution": payloads.district_active_payload(latest, figures),
        "risk_distribution": payloads.risk_payload(dist),
    }
    out = None
    for route in ROUTES:
        one = _document(route, docs[route])
        out = one if out is None else out.unionByName(one)
    return out


def write_documents(docs: DataFrame, out_dir: str) -> None:
    """Write each document as a JSON file in a ``route=<route>`` folder, all as one version of ``out_dir``."""
    publish(docs.sparkSession, out_dir, lambda folder: docs.write.partitionBy("route").text(folder))


def read_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """Written dashboard documents as ``(route, payload)``."""
    return spark.read.text(current_folder(spark, out_dir)).select(F.col("route").cast("string"), F.col("value").alias("payload"))


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute every dashboard payload from one read of the reports and write each as JSON."""
    out = out_dir or run_folder(spark, "dashboard")
    raw = read_case_reports(spark, reports_path(data_dir))
    panel = clean.clean_panel(bind_columns(raw, keep=LINEAGE)).select(*clean.PANEL_COLUMNS)
    write_documents(dashboard_documents(panel), out)
    return read_documents(spark, out)


def unpack_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard documents, then decode the chart ones into records."""
    return payloads.unpack_payloads(dashboard_refresh(spark, data_dir))
