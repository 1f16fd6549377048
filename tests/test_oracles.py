"""Queries over the given tables agree with their reference SQL run by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from casepanel.plans import boundaries, corrections, reports
from casepanel.plans import boundaries_sql as bsql
from casepanel.plans import reports_sql as rsql

CASES = {
    "clean_panel": (reports.clean_panel, rsql.CLEAN_PANEL_SQL),
    "rejected_report_rows": (reports.rejected_report_rows, rsql.REJECTED_REPORT_ROWS_SQL),
    "cleaning_quality_report": (reports.cleaning_quality_report, rsql.CLEANING_QUALITY_REPORT_SQL),
    "daily_trend": (reports.daily_trend, rsql.DAILY_TREND_SQL),
    "daily_trend_instant": (reports.daily_trend_instant, rsql.DAILY_TREND_INSTANT_SQL),
    "monthly_new": (reports.monthly_new, rsql.MONTHLY_NEW_SQL),
    "raw_daily_trend": (reports.raw_daily_trend, rsql.RAW_DAILY_TREND_SQL),
    "latest_snapshot_instant": (reports.latest_snapshot_instant, rsql.LATEST_SNAPSHOT_INSTANT_SQL),
    "district_latest_summary": (reports.district_latest_summary, rsql.DISTRICT_LATEST_SUMMARY_SQL),
    "top_cumulative": (reports.top_cumulative, rsql.TOP_CUMULATIVE_SQL),
    "top_daily": (reports.top_daily, rsql.TOP_DAILY_SQL),
    "risk_shares": (reports.risk_shares, rsql.RISK_SHARES_SQL),
    "overview": (reports.overview, rsql.OVERVIEW_SQL),
    "kpi_captions": (reports.kpi_captions, rsql.KPI_CAPTIONS_SQL),
    "district_active_payload": (reports.district_active_payload, rsql.DISTRICT_ACTIVE_PAYLOAD_SQL),
    "heat_scale": (reports.heat_scale, rsql.HEAT_SCALE_SQL),
    "panel_rollup": (reports.panel_rollup, rsql.PANEL_ROLLUP_SQL),
    "districts_missing_latest": (reports.districts_missing_latest, rsql.DISTRICTS_MISSING_LATEST_SQL),
    "district_weekly_trend": (reports.district_weekly_trend, rsql.DISTRICT_WEEKLY_TREND_SQL),
    "trend_revision_history": (corrections.trend_revision_history, rsql.TREND_REVISION_HISTORY_SQL),
    "conform_district_names": (boundaries.conform_district_names, bsql.CONFORM_DISTRICT_NAMES_SQL),
    "duplicate_report_keys": (corrections.duplicate_report_keys, rsql.DUPLICATE_REPORT_KEYS_SQL),
    "panel_upsert_latest": (corrections.panel_upsert_latest, rsql.PANEL_UPSERT_LATEST_SQL),
}


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else str(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    con = duckdb.connect()
    for p in glob.glob(f"{path}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    query, sql = CASES[name]
    got = sorted((norm(tuple(r[i] for i in range(len(r)))) for r in query(spark, path).collect()), key=repr)
    want = sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want
