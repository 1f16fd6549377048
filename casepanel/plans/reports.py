"""Dashboard queries over a stored report table.

Each function takes a SparkSession and the folder that holds the
``case_reports`` table, and returns a lazy DataFrame: read with a
declared schema, bind by position, clean, then the operator.  Nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casepanel.operators import clean, geo, payloads, risk, snapshot, trends
from casepanel.operators import overview as ov
from casepanel.session import materialize
from casepanel.sources.reports import read_bound_reports, read_case_reports, table_path

REPORTS = "case_reports"


def reports_path(data_dir: str) -> str:
    return table_path(data_dir, REPORTS)


def bound_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with cells bound by position (``c0..c11``) and lineage."""
    return read_bound_reports(spark, reports_path(data_dir))


def panel(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    return clean.clean_panel(bound_reports(spark, data_dir), grain=grain)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed daily district panel; one row per report row with a valid date."""
    return panel(spark, data_dir)


def rejected_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows, unchanged, whose report date is missing or invalid."""
    return clean.rejected_rows(read_case_reports(spark, reports_path(data_dir)))


def cleaning_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: rows read, dropped and default-filled during cleaning."""
    return clean.cleaning_quality_report(bound_reports(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_trend(panel(spark, data_dir))


def daily_trend_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_trend(panel(spark, data_dir, grain="instant"), key="report_ts")


def monthly_new(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_new(panel(spark, data_dir))


def raw_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.raw_daily_trend(bound_reports(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.date_range(panel(spark, data_dir))


def latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.latest_totals(trends.daily_trend(panel(spark, data_dir), ordered=False))


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.latest_month(trends.monthly_new(panel(spark, data_dir), ordered=False))


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.latest_date(panel(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.latest_snapshot(panel(spark, data_dir))


def latest_snapshot_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.latest_snapshot(panel(spark, data_dir, grain="instant"), key="report_ts")


def _figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.district_figures(latest_snapshot(spark, data_dir))


def district_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.district_measure(latest_snapshot(spark, data_dir), "cumulative")


def district_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.district_measure(latest_snapshot(spark, data_dir), "daily_new")


def district_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.district_measure(latest_snapshot(spark, data_dir), "active")


def district_latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district on the latest day: cumulative, new and active in one pass."""
    return _figures(spark, data_dir).select("district", "cumulative", "daily_new", "active")


def top_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.top_districts(_figures(spark, data_dir), "cumulative", 10)


def top_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.top_districts(_figures(spark, data_dir), "daily_new", 12)


def active_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.active_total(_figures(spark, data_dir))


def active_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.leader(_figures(spark, data_dir), "active", "active_top_district", "active_top_value")


def cumulative_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot.leader(_figures(spark, data_dir), "cumulative", "cum_top_district", "cum_top_value")


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_distribution(latest_snapshot(spark, data_dir))


def risk_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk shares; the small distribution is materialised once, as both the shares and their total read it."""
    dist = materialize(risk.risk_distribution(latest_snapshot(spark, data_dir), ordered=False), "risk_distribution")
    return risk.risk_shares(dist)


def dominant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.dominant_risk(risk.risk_distribution(latest_snapshot(spark, data_dir), ordered=False))


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row headline KPI record (none when no row is valid).

    The panel roll-up is materialised once and every KPI reads it, so the
    reports are scanned once however many figures the record holds.
    """
    return ov.overview_from_rollup(materialize(ov.headline_rollup(panel(spark, data_dir))))


def overview_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.overview_payload(overview(spark, data_dir))


def kpi_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.kpi_captions(overview(spark, data_dir))


def trend_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.trend_payload(trends.daily_trend(panel(spark, data_dir), ordered=False))


def monthly_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.monthly_payload(trends.monthly_new(panel(spark, data_dir), ordered=False))


def risk_distribution_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.risk_payload(risk.risk_distribution(latest_snapshot(spark, data_dir), ordered=False))


def district_active_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    figures = snapshot.district_figures(snapshot.latest_snapshot(p))
    return payloads.district_active_payload(snapshot.latest_date(p), figures)


def district_cumulative_top_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.ranked_payload(top_cumulative(spark, data_dir), "cumulative")


def district_daily_latest_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.ranked_payload(top_daily(spark, data_dir), "daily_new")


def panel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, sums and maxima per (report_date, district, risk_level): the compact dashboard state."""
    return ov.panel_rollup(panel(spark, data_dir))


def districts_missing_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts that reported before but not on the global latest day."""
    return snapshot.districts_missing_latest(panel(spark, data_dir))


def latest_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day active count per district, materialised once for the map queries that reuse it."""
    return materialize(_figures(spark, data_dir).select("district", "active"), "latest_active")


def heat_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.heat_scale(latest_active(spark, data_dir))


def district_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases per district over the last seven days and their change on the week before, for every report day."""
    return trends.district_weekly_trend(panel(spark, data_dir))


def overview_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPI record as it stands on every report day."""
    return ov.overview_history(panel(spark, data_dir))
