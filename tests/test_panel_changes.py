"""Trends, revisions, replays and replacements of the panel over small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import DIRTY, as_tuples
from test_jobs import raw_reports

from casepanel.functions.dates import parse_report_date, recover_report_date
from casepanel.operators import clean, corrections, places, trends
from casepanel.operators import overview as ov
from casepanel.plans import jobs
from casepanel.plans.corrections import UPSERT_SCHEMA
from casepanel.sources.reports import LINEAGE, bind_columns
from casepanel.sources.versions import current_folder

SMALLEST, GREATEST = -(2**63), 2**63 - 1


def day(d: int, month: int = 3) -> dt.date:
    return dt.date(2022, month, d)


def panel_of(spark, rows):
    return spark.createDataFrame(rows, jobs.PANEL_SCHEMA)


def test_weekly_trend_counts_calendar_days(spark):
    new = {1: 4, 2: 6, 8: 3, 9: -1, 22: 5}
    rows = [(day(d), "North", n, 0, 0, "low") for d, n in new.items()]
    rows += [(day(8), "North", 2, 0, 0, "low"), (day(8), "north", 7, 0, 0, "low"), (day(8), None, 9, 0, 0, "low")]
    got = sorted(as_tuples(trends.district_weekly_trend(panel_of(spark, rows))), key=lambda r: (r[1], r[0]))
    assert got == [
        (day(1), "North", 4, 4, 0, None),
        (day(2), "North", 6, 10, 0, None),
        (day(8), "North", 5, 11, 4, 175.0),
        (day(9), "North", -1, 4, 10, -60.0),
        (day(22), "North", 5, 5, -1, None),
        (day(8), "north", 7, 7, 0, None),
    ]


def test_revisions_keep_the_latest_version_so_far(spark):
    def row(district, new, cumulative, load_day, hour=0, report=1):
        loaded = dt.datetime(2022, 4, load_day, hour)
        return (day(report), district, new, cumulative, 0, "low", "f", 2, loaded)

    rows = [
        row("North", 1, SMALLEST, 2),
        row("North", 5, 50, 2, 9),
        row("South", 2, 20, 3),
        row("North", 7, 40, 5),
        row("North", 7, 40, 6),
        row(None, 9, 90, 7),
        row("West", 1, SMALLEST, 2, report=2),
        row("West", 1, GREATEST, 3, report=2),
    ]
    got = sorted(as_tuples(corrections.revision_history(spark.createDataFrame(rows, UPSERT_SCHEMA))))
    assert got == [
        (day(1), day(2, 4), 1, 5, 50),
        (day(1), day(3, 4), 2, 7, 70),
        (day(1), day(5, 4), 2, 9, 60),
        (day(1), day(6, 4), 2, 9, 60),
        (day(2), day(2, 4), 1, 1, SMALLEST),
        (day(2), day(3, 4), 1, 1, GREATEST),
    ]


def test_history_is_the_overview_of_each_day(spark):
    rows = [
        (day(30), "East", 4, 500, 70, "low"),
        (day(31), "North", 2, 102, 21, "high"),
        (day(31), "South", 3, 105, 21, "low"),
        (day(31), None, 10, 50, 99, "low"),
        (day(1, 4), None, 1, 1, 1, ""),
        (day(2, 4), "West", 6, SMALLEST, SMALLEST, "nan"),
    ]
    panel = panel_of(spark, rows)
    history = {r.latest_date: tuple(r) for r in ov.overview_history(panel).collect()}
    assert len(history) == 4
    for latest, record in history.items():
        assert as_tuples(ov.overview(panel.where(panel.report_date <= latest))) == [record]
    assert history[day(1, 4)][5:] == (0, "", 0, "", 0, "2022-04", 1, "", 0.0)
    assert ov.overview_history(panel.limit(0)).count() == 0


def test_spellings_share_one_name(spark):
    names = ["Évora", "Évora ", "ÉVORA", "ÉVORA", "Lagos", "LAGOS", "Lagos ", "lagos", "lagos", None]
    shapes = spark.createDataFrame([("évora",), ("Évora ",), ("Outer Isle",)], "district STRING")
    panel = panel_of(spark, [(day(1), n, 0, 0, 0, "low") for n in names])
    got = {r.district: tuple(r)[1:] for r in places.conform_district_names(panel, shapes).collect()}
    assert got == {
        "Évora": ("Évora ", True, 1),
        "Évora ": ("Évora ", True, 1),
        "ÉVORA": ("Évora ", True, 2),
        "Lagos": ("lagos", False, 1),
        "LAGOS": ("lagos", False, 1),
        "Lagos ": ("lagos", False, 1),
        "lagos": ("lagos", False, 2),
    }


def test_replacement_diff_and_its_mirror(spark):
    old = [(day(1), "A", 1, 10, 5, ""), (day(1), "A", 2, 8, 6, ""), (day(1), "B", 1, 1, 1, ""), (day(1), None, 1, 1, 1, "")]
    new = [(day(1), "A", 3, 10, 6, "high"), (day(1), "B", 1, 2, 1, ""), (day(2), "A", 0, 0, 0, "")]
    old.append((day(3), "C", 4, 4, 4, ""))
    sides = panel_of(spark, old), panel_of(spark, new)
    got = sorted(as_tuples(corrections.panel_diff(*sides)))
    assert got == [
        (day(1), "B", "changed", 1, 1, 1, 2, 1, 1),
        (day(2), "A", "added", None, 0, None, 0, None, 0),
        (day(3), "C", "removed", 4, None, 4, None, 4, None),
    ]
    mirrored = corrections.panel_diff(*reversed(sides)).select("report_date", "change")
    assert sorted(as_tuples(mirrored)) == [(day(1), "changed"), (day(2), "removed"), (day(3), "added")]


@pytest.mark.parametrize(
    ("text", "custom", "recovered"),
    [
        ("2022-3-1", day(1), day(1)),
        ("1/3/2022", day(1), day(1)),
        ("2022-03-31 10:00:00", day(31), day(31)),
        (" 31/03/2022  ", None, day(31)),
        ("44651", None, day(31)),
        ("446510", None, None),
        ("30/2/2022", None, None),
        ("2022-003-01", None, None),
        ("+12022-03-01", None, None),
        ("2022-03-31\n", None, None),
        ("2022-03-31 24:00:00", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_other_date_forms(spark, text, custom, recovered):
    row = spark.createDataFrame([(text,)], "d STRING").select(
        parse_report_date("d", jobs.HOSPITAL_DATE_FORMATS), recover_report_date("d")
    )
    assert as_tuples(row) == [(custom, recovered)]


def test_optional_parts_and_names_in_date_patterns(spark):
    df = spark.createDataFrame([("1 Mar 2022",), ("2022-03-01T05",), ("2022-03-01",)], "d STRING")
    formats = ["d MMM yyyy", "yyyy-MM-dd['T'HH]"]
    assert as_tuples(df.select(parse_report_date("d", formats))) == [(day(1),)] * 3


def test_replay_moves_rows_once(spark, scratch):
    late = [("31/3/2022", "Late", "1", "2", "x", None), (" 44651", "Serial", "1", "2", "3", "low")]
    raw = raw_reports(spark, {"f1.xlsx": DIRTY + late})
    jobs.ingest_reports(spark, raw, scratch)
    assert jobs.waiting_rows(spark, scratch).count() == 4
    assert jobs.replayed_panel(spark, scratch).where("replayed").count() == 0
    # A replay that stopped before its commit shows nothing...
    left = spark.createDataFrame([(day(1), "Left", 1, 1, 1, "low")], jobs.PANEL_SCHEMA)
    left.write.parquet(f"{current_folder(spark, scratch)}/quarantine/_replays/panel/run_id=0")
    assert jobs.replayed_panel(spark, scratch).count() == 6
    # ...and is redone; later replays find nothing more.
    assert [jobs.replay_quarantined(spark, scratch) for _ in range(3)] == [2, 0, 0]
    panel = jobs.replayed_panel(spark, scratch)
    moved = sorted(as_tuples(panel.where("replayed").drop("replayed")))
    assert moved == [(day(31), "Late", 1, 2, 0, "nan"), (day(31), "Serial", 1, 2, 3, "low")]
    stored = panel.where("not replayed").drop("replayed")
    assert stored.exceptAll(clean.clean_panel(bind_columns(raw, keep=LINEAGE))).count() == 0 and stored.count() == 6
    waiting = jobs.waiting_rows(spark, scratch)
    assert sorted(as_tuples(waiting.select("district"))) == [("North",), ("South",)]
    # A full refresh starts over.
    jobs.ingest_reports(spark, raw, scratch)
    assert jobs.waiting_rows(spark, scratch).count() == 4 and jobs.replayed_panel(spark, scratch).count() == 6


def test_custom_layout(spark, scratch):
    raw = spark.createDataFrame(
        [("7", "x", "North", "31/3/2022"), ("1", "2.9", "South", "2022-03-30"), ("5", "5", "West", "3/31/2022")],
        "new STRING, total STRING, place STRING, `the.day` STRING",
    )
    positions = {"report_date": 3, "district": 2, "daily_new": 0, "cumulative": 1}
    counts = jobs.ingest_reports(spark, raw, scratch, positions, ["d/M/yyyy", "yyyy-M-d"])
    assert counts == {"rows_read": 3, "rows_written": 2, "rows_quarantined": 1}
    stored = jobs.stored_panel(spark, scratch)
    assert sorted(as_tuples(stored)) == [(day(30), "South", 1, 2, 0, ""), (day(31), "North", 7, 0, 0, "")]
    assert as_tuples(spark.read.parquet(f"{current_folder(spark, scratch)}/quarantine")) == [("5", "5", "West", "3/31/2022")]
