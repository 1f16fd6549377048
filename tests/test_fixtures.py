"""Golden results on the hand-made fixture panels, row order included."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import MONTH_EDGE, DIRTY, as_tuples, sheet

from casepanel.operators import clean, overview, payloads, risk, snapshot, trends


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def month_edge(spark):
    return clean.clean_panel(sheet(spark, MONTH_EDGE))


@pytest.fixture(scope="module")
def dirty(spark):
    return clean.clean_panel(sheet(spark, DIRTY))


def results(panel):
    snap = snapshot.latest_snapshot(panel)
    figures = snapshot.district_figures(snap)
    return {
        "daily_trend": trends.daily_trend(panel),
        "monthly_new": trends.monthly_new(panel),
        "district_cumulative": snapshot.district_measure(snap, "cumulative"),
        "district_daily": snapshot.district_measure(snap, "daily_new"),
        "district_active": snapshot.district_measure(snap, "active"),
        "risk_distribution": risk.risk_distribution(snap),
        "date_range": trends.date_range(panel),
        "latest_date": snapshot.latest_date(panel),
        "latest_totals": trends.latest_totals(trends.daily_trend(panel, ordered=False)),
        "active_total": overview.active_total(figures),
        "active_leader": snapshot.leader(figures, "active", "d", "v"),
        "cumulative_leader": snapshot.leader(figures, "cumulative", "d", "v"),
        "latest_month": trends.latest_month(trends.monthly_new(panel, ordered=False)),
        "dominant_risk": risk.dominant_risk(risk.risk_distribution(snap, ordered=False)),
    }


EXPECTED_MONTH_EDGE = {
    "daily_trend": [(D("2022-01-31"), 8, 8), (D("2022-02-01"), 16, 24), (D("2022-02-02"), 12, 36)],
    "monthly_new": [("2022-01", 8), ("2022-02", 28)],
    "district_cumulative": [("North", 16), ("South", 15), ("West", 5)],
    "district_daily": [("South", 8), ("West", 3), ("North", 1)],
    "district_active": [("South", 12), ("North", 9), ("West", 4)],
    "risk_distribution": [("low", 1), ("mid", 2)],
    "date_range": [(D("2022-01-31"), D("2022-02-02"))],
    "latest_date": [(D("2022-02-02"),)],
    "latest_totals": [(12, 36)],
    "active_total": [(25,)],
    "active_leader": [("South", 12)],
    "cumulative_leader": [("North", 16)],
    "latest_month": [("2022-02", 28)],
    "dominant_risk": [("mid", 66.7)],
}

EXPECTED_DIRTY = {
    "daily_trend": [(D("2022-03-30"), 4, 500), (D("2022-03-31"), 14, 362)],
    "monthly_new": [("2022-03", 18)],
    "district_cumulative": [("North", 105), ("South", 105), ("West", 0)],
    "district_daily": [("North", 5), ("South", 0), ("West", -1)],
    "district_active": [("North", 21), ("West", 21), ("South", 0)],
    "risk_distribution": [("high", 2), ("low", 2), ("nan", 1)],
    "date_range": [(D("2022-03-30"), D("2022-03-31"))],
    "latest_date": [(D("2022-03-31"),)],
    "latest_totals": [(14, 362)],
    "active_total": [(42,)],
    "active_leader": [("North", 21)],
    "cumulative_leader": [("North", 105)],
    "latest_month": [("2022-03", 18)],
    "dominant_risk": [("high", 40.0)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED_MONTH_EDGE))
def test_month_edge(month_edge, name):
    assert as_tuples(results(month_edge)[name]) == EXPECTED_MONTH_EDGE[name]


@pytest.mark.parametrize("name", sorted(EXPECTED_DIRTY))
def test_dirty(dirty, name):
    assert as_tuples(results(dirty)[name]) == EXPECTED_DIRTY[name]


def test_overview_matches_its_parts(month_edge, dirty):
    for panel, exp in ((month_edge, EXPECTED_MONTH_EDGE), (dirty, EXPECTED_DIRTY)):
        row = overview.overview(panel).collect()
        assert len(row) == 1
        r = row[0]
        assert (r.date_start, r.date_end) == exp["date_range"][0]
        assert (r.latest_daily_new, r.latest_cumulative) == exp["latest_totals"][0]
        assert (r.active_top_district, r.active_top_value) == exp["active_leader"][0]
        assert (r.cum_top_district, r.cum_top_value) == exp["cumulative_leader"][0]
        assert (r.latest_month, r.latest_month_new) == exp["latest_month"][0]
        assert (r.risk_main_level, r.risk_main_pct) == exp["dominant_risk"][0]
        assert r.active_total == exp["active_total"][0][0]


def test_narrow_sheets(spark):
    for width in (11, 5):
        panel = clean.clean_panel(sheet(spark, MONTH_EDGE, width))
        assert as_tuples(risk.risk_distribution(snapshot.latest_snapshot(panel))) == []
        ov = overview.overview(panel).collect()[0]
        assert (ov.risk_main_level, ov.risk_main_pct) == ("", 0.0)
        assert ov.cum_top_district == "North" and ov.active_total == 25
    panel = clean.clean_panel(sheet(spark, MONTH_EDGE, 4))
    ov = overview.overview(panel).collect()[0]
    assert ov.active_total == 0 and (ov.active_top_district, ov.active_top_value) == ("North", 0)
    with pytest.raises(ValueError):
        clean.clean_panel(sheet(spark, MONTH_EDGE, 3))


def test_empty_and_null_districts(spark):
    empty = clean.clean_panel(sheet(spark, [("junk", "North", 1, 1, 1, "low")]))
    assert overview.overview(empty).count() == 0
    assert trends.date_range(empty).count() == 0
    assert as_tuples(payloads.trend_payload(trends.daily_trend(empty, ordered=False))) == [([], [], [])]
    nulls = clean.clean_panel(sheet(spark, [(a, None, b, c, d, e) for a, _, b, c, d, e in MONTH_EDGE]))
    ov = overview.overview(nulls).collect()[0]
    assert (ov.active_top_district, ov.active_top_value, ov.active_total) == ("", 0, 0)
    assert (ov.cum_top_district, ov.cum_top_value) == ("", 0)
    assert (ov.latest_daily_new, ov.latest_cumulative) == (12, 36)
    assert (ov.risk_main_level, ov.risk_main_pct) == ("mid", 66.7)


def test_grain_instant(spark):
    rows = [("2022-05-01 08:00:00", "A", 1, 1, 1, "low"), ("2022-05-01 20:00:00", "B", 2, 2, 2, "low")]
    day = clean.clean_panel(sheet(spark, rows))
    assert trends.daily_trend(day).count() == 1
    assert snapshot.latest_snapshot(day).count() == 2
    inst = clean.clean_panel(sheet(spark, rows), grain="instant")
    assert trends.daily_trend(inst, key="report_ts").count() == 2
    assert snapshot.latest_snapshot(inst, key="report_ts").count() == 1


def test_top_k_ties(spark):
    rows = [("2022-01-01", f"D{i:02d}", i // 5, i // 3, 0, "low") for i in range(18)]
    figures = snapshot.district_figures(clean.clean_panel(sheet(spark, rows)))
    top_c = [r.district for r in snapshot.top_districts(figures, "cumulative", 10).collect()]
    top_d = [r.district for r in snapshot.top_districts(figures, "daily_new", 12).collect()]
    assert top_c == "D15 D16 D17 D12 D13 D14 D09 D10 D11 D06".split()
    assert top_d == "D15 D16 D17 D10 D11 D12 D13 D14 D05 D06 D07 D08".split()
    ranks = [r.rank for r in snapshot.top_districts(figures, "cumulative", 10).collect()]
    assert ranks == list(range(1, 11))


def test_raw_daily_trend(spark):
    # Measures are summed uncoerced, fractions kept, then dates parsed.
    rows = [
        ("2022-01-01", "North", "1.5", "10", None, None),
        ("2022-01-01", "South", "2.5", "20", None, None),
        ("2022-01-02", "North", None, "11", None, None),
        ("not-a-date", "North", "9", "9", None, None),
    ]
    bound = sheet(spark, rows, 4)
    got = [(r.report_ts.date(), r.daily_new, r.cumulative) for r in trends.raw_daily_trend(bound).collect()]
    assert got == [(D("2022-01-01"), 4.0, 30.0), (D("2022-01-02"), 0.0, 11.0)]
    assert as_tuples(trends.daily_trend(clean.clean_panel(bound))) == [
        (D("2022-01-01"), 3, 30),
        (D("2022-01-02"), 0, 11),
    ]


def test_payload_alignment(month_edge):
    snap = snapshot.latest_snapshot(month_edge)
    figures = snapshot.district_figures(snap)
    p = payloads.district_active_payload(snapshot.latest_date(month_edge), figures).collect()[0]
    assert p.stat_date == "2022-02-02"
    assert list(zip(p.districts, p.values)) == [("South", 12), ("North", 9), ("West", 4)]
    t = payloads.trend_payload(trends.daily_trend(month_edge, ordered=False)).collect()[0]
    assert t.dates == ["2022-01-31", "2022-02-01", "2022-02-02"] and t.cumulative == [8, 24, 36]


def test_districts_missing_latest(dirty, month_edge):
    assert as_tuples(snapshot.districts_missing_latest(dirty)) == [("East", D("2022-03-30"), 1)]
    assert as_tuples(snapshot.districts_missing_latest(month_edge)) == []


def test_kpi_captions(dirty):
    (c,) = overview.kpi_captions(overview.overview(dirty)).collect()
    assert c.risk_text == "high，40%"
    assert (c.latest_cumulative, c.latest_daily_new, c.active_total) == ("362", "14", "42")
    assert (c.cum_top_district, c.cum_top_value, c.latest_month) == ("North", "105", "2022-03")
    assert (c.latest_date, c.range_text) == ("2022-03-31", "2022-03-30 ~ 2022-03-31")


def test_instant_trend_equals_daily_on_dates(spark, month_edge):
    inst = clean.clean_panel(sheet(spark, MONTH_EDGE), grain="instant")
    got = [(r.report_ts.date(), r.daily_new, r.cumulative) for r in trends.daily_trend(inst, key="report_ts").collect()]
    assert got == as_tuples(trends.daily_trend(month_edge))
