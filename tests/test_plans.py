"""Physical plans: pruned scans, no Python in the report path, top-k without a global sort."""

from __future__ import annotations

import os

import pytest

from helpers import plan_text

from casepanel.plans import reports


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(reports.daily_trend(spark, small))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "report_date" in read_schema and "new_cases" in read_schema
    assert "remarks" not in read_schema and "recovered" not in read_schema


@pytest.mark.parametrize("name", ["daily_trend", "overview", "district_cumulative", "risk_distribution"])
def test_no_python_in_report_queries(spark, small, name):
    text = plan_text(getattr(reports, name)(spark, small))
    assert "Python" not in text and "ArrowEval" not in text


def test_top_k_is_take_ordered(spark, small):
    text = plan_text(reports.top_cumulative(spark, small))
    assert "TakeOrderedAndProject" in text and "Arguments: 10," in text
    assert "TakeOrderedAndProject" in text


def test_rankings_are_partial_aggregates(spark, small):
    text = plan_text(reports.district_latest_summary(spark, small))
    assert "HashAggregate" in text and "partial_max" in text


def test_latest_day_prunes_stored_partitions(spark, scratch):
    from helpers import MONTH_EDGE

    from casepanel.operators import snapshot
    from casepanel.plans import jobs
    from casepanel.sources.reports import REPORT_SCHEMA

    rows = [(a, b, str(c), str(d), str(e), None, None, None, None, None, None, f, "f1", i, None)
            for i, (a, b, c, d, e, f) in enumerate(MONTH_EDGE)]
    jobs.ingest_reports(spark, spark.createDataFrame(rows, REPORT_SCHEMA), scratch)
    stored = jobs.stored_panel(spark, scratch)
    snap = snapshot.latest_snapshot(stored)
    assert snap.count() == 3
    text = plan_text(snap)
    assert "PartitionFilters: [isnotnull(report_date" in text and "subquery" in text.lower()
