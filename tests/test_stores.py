"""Stored tables: versions, stopped refreshes, day totals, and inputs with single odd parts."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest
from helpers import DIRTY, MONTH_EDGE, as_tuples, plan_text, sheet
from test_jobs import raw_reports
from xlsx import header, workbook

from casepanel.functions.numbers import parse_count
from casepanel.operators import clean, geo, overview, trends
from casepanel.plans import corrections, jobs, workbooks
from casepanel.sources import versions
from casepanel.sources.tables import write_day_partitioned
from casepanel.sources.workbooks import UnreadableWorkbook, decode_workbook, decode_workbooks
from casepanel.streaming import reports as sr

DAY = dt.date(2022, 3, 31)


def test_a_stopped_refresh_leaves_the_old_tables(spark, scratch, monkeypatch):
    first = raw_reports(spark, {"f1.xlsx": DIRTY})
    jobs.ingest_reports(spark, first, scratch)
    before = [sorted(as_tuples(t), key=repr) for t in (jobs.stored_panel(spark, scratch), jobs.waiting_rows(spark, scratch))]

    def stop(*_):
        raise RuntimeError("stopped")

    # The panel of the second refresh is complete, its quarantine is not.
    second = raw_reports(spark, {"f1.xlsx": MONTH_EDGE})
    with monkeypatch.context() as patched:
        patched.setattr(clean, "rejected_rows", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.ingest_reports(spark, second, scratch)
    assert before == [sorted(as_tuples(t), key=repr) for t in (jobs.stored_panel(spark, scratch), jobs.waiting_rows(spark, scratch))]
    jobs.ingest_reports(spark, second, scratch)
    assert jobs.stored_panel(spark, scratch).count() == 9 and jobs.waiting_rows(spark, scratch).count() == 0
    assert [r.version for r in versions.published_versions(spark, scratch).orderBy("version").collect()] == [1, 2]
    # An earlier version can be read and published again.
    assert versions.restore(spark, scratch, 1) == 3
    assert sorted(as_tuples(jobs.stored_panel(spark, scratch)), key=repr) == before[0]
    with pytest.raises(ValueError, match="no version 9"):
        versions.current_folder(spark, scratch, 9)


def test_stopped_documents_leave_the_old_ones(spark, scratch):
    docs = spark.createDataFrame([("trend", "{}"), ("overview", "[1]")], "route STRING, payload STRING")
    jobs.write_documents(docs, scratch)
    broken = docs.selectExpr("route", "IF(route = 'trend', payload, CAST(raise_error('stopped') AS STRING)) AS payload")
    with pytest.raises(Exception, match="stopped"):
        jobs.write_documents(broken, scratch)
    assert sorted(as_tuples(jobs.read_documents(spark, scratch))) == [("overview", "[1]"), ("trend", "{}")]


def test_a_store_without_versions_is_read_where_it_lies(spark, scratch):
    write_day_partitioned(clean.clean_panel(sheet(spark, DIRTY)), f"{scratch}/panel")
    assert versions.current_folder(spark, scratch) == scratch and jobs.stored_panel(spark, scratch).count() == 6


def test_day_totals_follow_each_refresh(spark, scratch):
    files = {"a": MONTH_EDGE[:4], "b": DIRTY, "c": MONTH_EDGE[4:]}
    for n in range(1, 4):
        raw = raw_reports(spark, dict(itertools.islice(files.items(), n)))
        jobs.refresh_panel(spark, raw, scratch)
        panel = jobs.refreshed_panel(spark, scratch)
        assert as_tuples(jobs.refreshed_trend(spark, scratch)) == as_tuples(trends.daily_trend(panel))
        latest = panel.agg({"report_date": "max"}).first()[0]
        snap = jobs.refreshed_snapshot(spark, scratch)
        assert sorted(as_tuples(snap), key=repr) == sorted(as_tuples(panel.where(panel.report_date == latest)), key=repr)
    # The trend reads no panel rows, and the snapshot only the folders of one day and the run that has it.
    assert "/panel" not in plan_text(jobs.refreshed_trend(spark, scratch))
    assert "PartitionFilters: [" in plan_text(snap) and "run_id" in plan_text(snap).split("PartitionFilters: [")[1].split("]")[0]
    assert jobs.refreshed_snapshot(spark, f"{scratch}/none").count() == 0


def test_sums_do_not_depend_on_row_order(spark):
    cells = ["0.1", "0.2", "0.3", "1e16", "-1e16", "2.5", "1e-7", "x", None]
    sums = set()
    for order in ([0, 1, 2, 3, 4, 5, 6, 7, 8], [3, 0, 1, 2, 5, 6, 4, 7, 8], [8, 7, 6, 5, 4, 3, 2, 1, 0]):
        rows = [("2022-01-01", "A", cells[i], cells[i], None, None) for i in order]
        sums.add(as_tuples(trends.raw_daily_trend(sheet(spark, rows).coalesce(1)))[0][2:])
    assert sums == {(3.1000001, 3.1000001)}
    large = sheet(spark, [("2022-01-01", "A", "1e30", "9e19", None, None), ("2022-01-01", "A", "1", "9e19", None, None)])
    assert as_tuples(trends.raw_daily_trend(large))[0][2:] == (1e30, 1.8e20)


def test_plain_and_odd_counts_follow_one_rule(spark):
    cells = {"12": 12, "-3": -3, "+4": 4, "007": 7, " 5 ": 5, "12.9": 12, "1e2": 100, "9223372036854775807": 2**63 - 1, "-0": 0,
             "9223372036854775808": None, "12d": None, "1,000": None, "\x005": None, "": None, "١٢": None, None: None}
    rows = spark.createDataFrame([(c,) for c in cells], "c STRING")
    assert {r.c: r.n for r in rows.select("c", parse_count("c").alias("n")).collect()} == cells


def test_an_odd_feature_costs_only_itself(spark):
    shape = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    odd = [5, None, "text", [1], {"properties": [1], "geometry": shape}, {"properties": None}, {"geometry": 3}]
    features = [{"properties": {"name": "A"}, "geometry": shape}, *odd, {"properties": {"name": "B"}, "geometry": None}]
    bodies = [json.dumps({"features": features}), json.dumps({"features": {"name": "C"}}), json.dumps({"features": 3}), "[]"]
    files = spark.createDataFrame(
        [(i, f"{i}.geojson", dt.datetime(2022, 1, 1), b) for i, b in enumerate(bodies)],
        "file_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, body STRING",
    )
    found = {r.district: r.geometry and json.loads(r.geometry) for r in geo.read_boundaries(files).collect()}
    assert found == {"A": shape, "B": None}
    assert sorted(as_tuples(geo.boundary_file_errors(files))) == [(0, "0.geojson", len(odd)), *((i, f"{i}.geojson", None) for i in (1, 2, 3))]


def test_a_narrow_workbook_without_rows_is_an_error(spark):
    books = spark.createDataFrame([(1, "narrow.xlsx", workbook({1: header(3)}))], "file_id BIGINT, path STRING, content BINARY")
    with pytest.raises(Exception, match="fewer than 4 columns: narrow.xlsx"):
        workbooks.clean_workbook_rows(decode_workbooks(books)).collect()
    wide = spark.createDataFrame([(1, "wide.xlsx", workbook({1: header(5)}))], "file_id BIGINT, path STRING, content BINARY")
    assert workbooks.clean_workbook_rows(decode_workbooks(wide)).count() == 0


def test_a_fault_late_in_a_sheet_is_known_before_its_first_row():
    import io
    import zipfile

    good = workbook({1: header(5), **{i: {0: "2022-01-01", 1: "A", 2: i, 3: i} for i in range(2, 3000)}})
    assert sum(1 for _ in decode_workbook(good)) == 2998
    source, target = zipfile.ZipFile(io.BytesIO(good)), io.BytesIO()
    with zipfile.ZipFile(target, "w") as cut:
        for name in source.namelist():
            data = source.read(name)
            cut.writestr(name, data[: len(data) * 9 // 10] if "sheet" in name and b"sheetData" in data else data)
    with pytest.raises(UnreadableWorkbook):
        next(decode_workbook(target.getvalue()))


def write_reports(spark, folder, rows):
    raw_reports(spark, rows).write.parquet(f"{folder}/case_reports.parquet")


KPIS = (dt.date(2022, 3, 30), DAY, DAY, 9, 60, 5, "North", 4, "South", 40, "2022-03", 16, "low", 50.0)
TWO_DAYS = [
    ("2022-03-30", "North", "7", "15", "9", "high"),
    ("2022-03-31", "North", "5", "20", "4", "low"),
    ("2022-03-31", "South", "4", "40", "1", "high"),
]


def test_overview_of_workbooks(spark, scratch):
    days = {"2022-03-30": 44650, "2022-03-31": 44651}
    rows = {i: {0: ("date", days[d]), 1: place, 2: int(new), 3: int(total), 4: int(now), 11: risk} for i, (d, place, new, total, now, risk) in enumerate(TWO_DAYS, 2)}
    books = spark.createDataFrame([(1, "a.xlsx", workbook({1: header(12), **rows}))], "file_id BIGINT, path STRING, content BINARY")
    books.write.parquet(f"{scratch}/sheet_files.parquet")
    assert [tuple(r) for r in workbooks.workbook_overview(spark, scratch).collect()] == [(*KPIS[:12], "high", 50.0)]


def corrected(spark):
    """Two days of made-up reports, of which the first row is restated once by a later load."""
    rows = [(*TWO_DAYS[0], 1), (*TWO_DAYS[0][:2], "6", "16", "8", "low", 2), (*TWO_DAYS[1], 1), (*TWO_DAYS[2], 1)]
    table = [(a, b, c, d, e, *[None] * 6, f, "f", i, dt.datetime(2022, 4, day)) for i, (a, b, c, d, e, f, day) in enumerate(rows)]
    return spark.createDataFrame(table, jobs.REPORT_SCHEMA)


def test_overview_after_corrections(spark, scratch):
    corrected(spark).write.parquet(f"{scratch}/case_reports.parquet")
    found = corrections.upserted_overview(spark, scratch).first()
    assert (found.latest_month_new, found.latest_daily_new, found.latest_cumulative, found.active_total) == (15, 9, 60, 5)


def test_upsert_stream_keeps_the_latest_load(spark, scratch):
    landing, store, checkpoint = (f"{scratch}/{x}" for x in ("landing", "store", "checkpoint"))
    for when in ("loaded_at > '2022-04-01'", "loaded_at = '2022-04-01'"):  # the correction arrives first
        corrected(spark).where(when).coalesce(1).write.mode("append").parquet(landing)
        sr.run_to_end(sr.start_upserts(sr.report_stream(spark, landing, 1), store, checkpoint, compact_every=2))
    kept = {(str(r.report_date), r.district): r.daily_new for r in sr.upserted_panel(spark, store).collect()}
    assert kept == {("2022-03-30", "North"): 6, ("2022-03-31", "North"): 5, ("2022-03-31", "South"): 4}


def test_stream_state_grows_with_days_plus_districts(spark, scratch):
    landing, store, checkpoint = (f"{scratch}/{x}" for x in ("landing", "store", "checkpoint"))
    waves = [[(f"2022-01-{d:02}", f"D{i}", "1", "2", "3", "low") for d in days for i in range(20)] for days in ((1, 2, 3, 9), (4, 5, 9), (6, 7))]
    for n, wave in enumerate(waves):
        raw_reports(spark, {f"f{n}": wave}).coalesce(1).write.mode("append").parquet(landing)
        sr.run_to_end(sr.start_rollup(sr.report_stream(spark, landing, 1), store, checkpoint))
    merged = sr.merged_rollup(spark, store)
    assert merged.count() == 7 + 20
    panel = clean.clean_panel(sheet(spark, [r for wave in waves for r in wave]))
    assert as_tuples(overview.overview_from_rollup(merged)) == as_tuples(overview.overview(panel))
