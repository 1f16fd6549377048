"""Laws that hold for any panel: totals agree, KPIs equal their series, layout does not matter."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from helpers import sheet

from casepanel.operators import clean, overview, risk, snapshot, trends

DATES = st.sampled_from(["2022-01-30", "2022-01-31", "2022-2-1", "2022/02/02", "2022-02-30", "junk", None])
DISTRICTS = st.sampled_from(["North", "North ", "south", "Ōbay", "", None])
COUNTS = st.one_of(st.integers(-5, 50).map(str), st.sampled_from(["2.9", "1e1", "1,234", "N/A", "", None]))
LEVELS = st.sampled_from(["low", "Low", " low", "高", "", None])
ROWS = st.lists(st.tuples(DATES, DISTRICTS, COUNTS, COUNTS, COUNTS, LEVELS), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_panel_laws(spark, rows):
    panel = clean.clean_panel(sheet(spark, rows))
    daily = trends.daily_trend(panel).collect()
    monthly = trends.monthly_new(panel).collect()
    total = panel.agg({"daily_new": "sum"}).first()[0] or 0
    assert sum(r.daily_new for r in daily) == sum(r.new_cases for r in monthly) == total

    snap = snapshot.latest_snapshot(panel)
    counts = risk.risk_distribution(snap).collect()
    assert sum(r["count"] for r in counts) == snap.where("risk_level <> ''").count()

    ov = overview.overview(panel).collect()
    if not daily:
        assert ov == []
        return
    (o,) = ov
    assert (o.latest_daily_new, o.latest_cumulative) == (daily[-1].daily_new, daily[-1].cumulative)
    assert o.latest_date == o.date_end == daily[-1].report_date
    top = snapshot.top_districts(snapshot.district_figures(snap), "cumulative", 10).collect()
    assert o.cum_top_value == (top[0].cumulative if top else 0)

    shuffled = trends.daily_trend(panel.repartition(3)).collect()
    assert shuffled == daily
