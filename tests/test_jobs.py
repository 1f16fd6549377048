"""Batch jobs: full refresh, incremental refresh with a stopped run, payload documents."""

from __future__ import annotations

import json

from helpers import DIRTY, as_tuples, plan_text

from casepanel.operators import clean, payloads
from casepanel.plans import jobs
from casepanel.sources.reports import LINEAGE, REPORT_SCHEMA, bind_columns
from casepanel.sources.tables import write_day_partitioned
from casepanel.sources.versions import current_folder


def raw_reports(spark, files: dict[str, list[tuple]]):
    rows = []
    for f, rs in files.items():
        for i, (c0, c1, c2, c3, c4, c11) in enumerate(rs):
            rows.append((c0, c1, c2, c3, c4, None, None, None, None, None, None, c11, f, i + 2, None))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_ingest_counts_and_rerun(spark, scratch):
    raw = raw_reports(spark, {"f1.xlsx": DIRTY})
    m1 = jobs.ingest_reports(spark, raw, scratch)
    assert m1 == {"rows_read": 8, "rows_written": 6, "rows_quarantined": 2}
    m2 = jobs.ingest_reports(spark, raw, scratch)
    assert m2 == m1
    stored = jobs.stored_panel(spark, scratch)
    assert stored.count() == 6
    # Reading one day touches only that day's folder.
    plan = plan_text(stored.where("report_date = DATE'2022-03-30'"))
    assert "PartitionFilters: [isnotnull(report_date" in plan


def test_incremental_refresh_survives_a_stop(spark, scratch):
    first = {"f1.xlsx": DIRTY[:4], "f2.xlsx": DIRTY[4:6]}
    later = {**first, "f3.xlsx": DIRTY[6:]}
    assert jobs.refresh_panel(spark, raw_reports(spark, first), scratch) == 0
    # A run that stops after writing its rows but before its commit leaves nothing visible...
    raw = raw_reports(spark, later)
    todo = raw.where("source_file = 'f3.xlsx'")
    rows = clean.clean_panel(bind_columns(todo, keep=LINEAGE), keep=["source_file"]).select(*jobs.INCREMENTAL_COLUMNS)
    write_day_partitioned(rows, f"{scratch}/panel/run_id=1")
    assert jobs.refreshed_panel(spark, scratch).count() == 4
    # ...and the rerun redoes it once.
    assert jobs.refresh_panel(spark, raw, scratch) == 1
    assert jobs.refresh_panel(spark, raw, scratch) is None
    got = sorted(as_tuples(jobs.refreshed_panel(spark, scratch)), key=repr)
    want = sorted(
        as_tuples(clean.clean_panel(bind_columns(raw, keep=LINEAGE), keep=["source_file"]).select(*jobs.INCREMENTAL_COLUMNS)),
        key=repr,
    )
    assert got == want
    assert jobs.refreshed_quarantine(spark, scratch).count() == 2


def test_documents_round_trip(spark, scratch):
    raw = raw_reports(spark, {"f1.xlsx": DIRTY})
    panel = clean.clean_panel(bind_columns(raw, keep=LINEAGE)).select(*clean.PANEL_COLUMNS)
    jobs.write_documents(jobs.dashboard_documents(panel), scratch)
    docs = {r.route: json.loads(r.payload) for r in jobs.read_documents(spark, scratch).collect()}
    assert set(docs) == set(jobs.ROUTES)
    assert docs["overview"]["date_range"] == {"start": "2022-03-30", "end": "2022-03-31"}
    assert docs["overview"]["risk_main_pct"] == 40.0
    assert docs["district_active_distribution"] == {
        "stat_date": "2022-03-31",
        "districts": ["North", "West", "South"],
        "values": [21, 21, 0],
    }
    assert docs["risk_distribution"] == {"levels": ["high", "low", "nan"], "values": [2, 2, 1]}
    records = payloads.unpack_payloads(jobs.read_documents(spark, scratch))
    got = as_tuples(records.where("route = 'district_cumulative_top'").orderBy("position"))
    assert got == [
        ("district_cumulative_top", 0, "North", 105),
        ("district_cumulative_top", 1, "South", 105),
        ("district_cumulative_top", 2, "West", 0),
    ]


def test_empty_documents(spark, scratch):
    raw = raw_reports(spark, {"f1.xlsx": [("junk", "A", "1", "1", "1", "low")]})
    panel = clean.clean_panel(bind_columns(raw, keep=LINEAGE)).select(*clean.PANEL_COLUMNS)
    jobs.write_documents(jobs.dashboard_documents(panel), scratch)
    docs = {r.route: json.loads(r.payload) for r in jobs.read_documents(spark, scratch).collect()}
    assert docs["overview"] == {} and docs["district_active_distribution"] == {}
    assert docs["trend"] == {"dates": [], "daily_new": [], "cumulative": []}
    assert payloads.unpack_payloads(jobs.read_documents(spark, scratch)).count() == 0


def test_day_folders_hold_few_files(spark, scratch):
    import glob
    import os

    raw = raw_reports(spark, {"f1.xlsx": DIRTY, "f2.xlsx": DIRTY})
    jobs.ingest_reports(spark, raw, scratch)
    days = glob.glob(os.path.join(current_folder(spark, scratch), "panel", "report_date=*"))
    assert len(days) == 2
    for day in days:
        assert 1 <= len(glob.glob(os.path.join(day, "*.parquet"))) <= 2


def test_quality_report_and_quarantine(spark, scratch):
    raw = raw_reports(spark, {"f1.xlsx": DIRTY[:4], "f2.xlsx": DIRTY[4:]})
    report = {r.source_file: tuple(r)[1:] for r in clean.cleaning_quality_report(bind_columns(raw, keep=LINEAGE)).collect()}
    # rows_read, dropped_bad_date, null_district, filled_new, filled_cumulative, filled_active, negative_new, blank_risk
    assert report == {"f1.xlsx": (4, 2, 0, 0, 0, 0, 0, 0), "f2.xlsx": (4, 0, 1, 1, 1, 1, 1, 1)}
    jobs.ingest_reports(spark, raw, scratch)
    quarantined = sorted((tuple(r) for r in jobs.waiting_rows(spark, scratch).collect()), key=repr)
    assert quarantined == sorted((tuple(r) for r in clean.rejected_rows(raw).collect()), key=repr)
    assert sorted(r[1] for r in quarantined) == ["North", "South"]


def test_unpacked_documents_reproduce_their_queries(spark, data_root):
    import os

    from casepanel.plans import reports

    small = os.path.join(data_root, "sf0.001")
    records = jobs.unpack_payloads(spark, small).collect()

    def route(name):
        return [(r.label, r.value) for r in sorted((r for r in records if r.route == name), key=lambda r: r.position)]

    assert route("monthly_new") == as_tuples(reports.monthly_new(spark, small))
    assert route("district_cumulative_top") == [(r.district, r.cumulative) for r in reports.top_cumulative(spark, small).collect()]
    assert route("district_daily_latest") == [(r.district, r.daily_new) for r in reports.top_daily(spark, small).collect()]
    assert route("district_active_distribution") == as_tuples(reports.district_active(spark, small))
    assert route("risk_distribution") == as_tuples(reports.risk_distribution(spark, small))
