"""Dashboard figures over a streamed roll-up.

Each view reads the merged roll-up of every row that has arrived so far
(:func:`casepanel.streaming.reports.merged_rollup`) and derives the same
figure the batch queries compute from the clean panel.  When a later
report day arrives, the latest-day views move to it: earlier days'
districts and risk counts drop out rather than being merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from casepanel.operators import overview as ov
from casepanel.operators.snapshot import top_districts
from casepanel.operators.trends import months_from_days
from casepanel.plans.jobs import documents_from_rollup


def daily_trend(rollup: DataFrame) -> DataFrame:
    return ov.rollup_daily(rollup).orderBy("report_date")


def monthly_new(rollup: DataFrame) -> DataFrame:
    return months_from_days(ov.rollup_daily(rollup))


def district_latest(rollup: DataFrame) -> DataFrame:
    figures = ov.rollup_district_figures(ov.rollup_snapshot(rollup))
    return figures.select("district", "cumulative", "daily_new", "active")


def risk_distribution(rollup: DataFrame) -> DataFrame:
    return ov.rollup_risk_distribution(ov.rollup_snapshot(rollup)).orderBy("level")


def overview(rollup: DataFrame) -> DataFrame:
    return ov.overview_from_rollup(rollup)


def dashboard_documents(rollup: DataFrame) -> DataFrame:
    """The seven dashboard JSON documents ``(route, payload)`` for the rows arrived so far."""
    return documents_from_rollup(rollup)


def top_cumulative(rollup: DataFrame, k: int = 10) -> DataFrame:
    return top_districts(ov.rollup_district_figures(ov.rollup_snapshot(rollup)), "cumulative", k)
