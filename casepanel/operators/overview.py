"""The one-row KPI overview, each figure agreeing with the chart it summarises.

The panel is first rolled up once by (report_date, district, risk_level)
into row counts, sums and maxima.  That roll-up is bounded by calendar x
districts x labels, not by rows, and every KPI derives from it: the daily
series, the monthly series, the latest-day district figures and the risk
distribution.  Jobs materialise the roll-up once (it is small) so that
every branch reads it instead of rescanning the input; column pruning
would otherwise give each branch its own roll-up and defeat exchange
reuse.

The one-row parts are stacked with a union and folded by one global
aggregate, which avoids joins between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions.dates import iso_date, month_key
from casepanel.functions.text import format_count, label_or_mark, short_number
from casepanel.operators.risk import dominant_risk, risk_distribution
from casepanel.operators.snapshot import district_figures, latest_snapshot
from casepanel.operators.trends import daily_trend, latest_month, months_from_days
from casepanel.session import materialize

OVERVIEW_COLUMNS = [
    "date_start",
    "date_end",
    "latest_date",
    "latest_daily_new",
    "latest_cumulative",
    "active_total",
    "active_top_district",
    "active_top_value",
    "cum_top_district",
    "cum_top_value",
    "latest_month",
    "latest_month_new",
    "risk_main_level",
    "risk_main_pct",
]
ROLLUP_KEYS = ["report_date", "district", "risk_level"]


def panel_rollup(panel: DataFrame) -> DataFrame:
    """Counts, sums and maxima per (report_date, district, risk_level)."""
    return panel.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("daily_new").alias("daily_new"),
        F.sum("cumulative").alias("cumulative"),
        F.max("cumulative").alias("max_cumulative"),
        F.max("active").alias("max_active"),
    )


def headline_rollup(panel: DataFrame) -> DataFrame:
    """The roll-up behind the headline figures: daily sums, with districts and levels on the latest day only.

    Earlier days need neither, so its rows grow with days plus districts, not with their product.
    """
    latest = F.col("report_date") == panel.agg(F.max("report_date")).scalar()
    return panel_rollup(panel.withColumns({c: F.when(latest, F.col(c)) for c in ("district", "risk_level")}))


def rollup_daily(rollup: DataFrame) -> DataFrame:
    """The daily series from a roll-up."""
    return rollup.groupBy("report_date").agg(
        F.sum("daily_new").alias("daily_new"), F.sum("cumulative").alias("cumulative")
    )


def rollup_snapshot(rollup: DataFrame) -> DataFrame:
    """Roll-up rows of the global latest report day."""
    return rollup.where(F.col("report_date") == rollup.agg(F.max("report_date")).scalar())


def rollup_district_figures(snap: DataFrame, *by: str) -> DataFrame:
    """Per-district figures from latest-day roll-up rows, or from those of each ``by``."""
    return (
        snap.where(F.col("district").isNotNull())
        .groupBy(*by, "district")
        .agg(
            F.max("max_cumulative").alias("cumulative"),
            F.sum("daily_new").alias("daily_new"),
            F.max("max_active").alias("active"),
        )
    )


def rollup_risk_distribution(snap: DataFrame, *by: str) -> DataFrame:
    """Risk counts from latest-day roll-up rows, or from those of each ``by``."""
    return (
        snap.where(F.col("risk_level") != "")
        .groupBy(*by, F.col("risk_level").alias("level"))
        .agg(F.sum("rows").alias("count"))
    )


def active_total(figures: DataFrame) -> DataFrame:
    """One row: the sum of per-district maximum active counts; 0 when none."""
    return figures.agg(F.coalesce(F.sum("active"), F.lit(0).cast("long")).alias("active_total"))


def combine_rows(parts: list[DataFrame]) -> DataFrame:
    """Fold one-row frames with disjoint columns into one row, without joins."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cols = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def series_kpis(daily: DataFrame) -> DataFrame:
    """One row from the daily series: date bounds, latest day and its totals."""
    last = F.max_by(F.struct("daily_new", "cumulative"), "report_date")
    return daily.agg(
        F.min("report_date").alias("date_start"),
        F.max("report_date").alias("date_end"),
        F.max("report_date").alias("latest_date"),
        last["daily_new"].alias("latest_daily_new"),
        last["cumulative"].alias("latest_cumulative"),
    )


def district_kpis(figures: DataFrame, *by: str) -> DataFrame:
    """One row from latest-day district figures, or one of each ``by``: active total and both leaders."""
    zero = F.lit(0).cast("long")
    by_active = F.min_by(F.struct("district", "active"), F.struct(F.bitwise_not(F.col("active")), F.col("district")))
    by_cum = F.min_by(
        F.struct("district", "cumulative"), F.struct(F.bitwise_not(F.col("cumulative")), F.col("district"))
    )
    agg = figures.groupBy(*by).agg(F.sum("active").alias("t"), by_active.alias("a"), by_cum.alias("c"))
    return agg.select(
        *by,
        F.coalesce(F.col("t"), zero).alias("active_total"),
        F.coalesce(F.col("a.district"), F.lit("")).alias("active_top_district"),
        F.coalesce(F.col("a.active"), zero).alias("active_top_value"),
        F.coalesce(F.col("c.district"), F.lit("")).alias("cum_top_district"),
        F.coalesce(F.col("c.cumulative"), zero).alias("cum_top_value"),
    )


def overview_parts(daily: DataFrame, figures: DataFrame, dist: DataFrame) -> DataFrame:
    """Assemble the KPI record from the series it must agree with.

    ``latest_date`` is the last day of the daily series, which is the
    global maximum report day used by the snapshot.
    """
    parts = [
        series_kpis(daily),
        district_kpis(figures),
        latest_month(months_from_days(daily, ordered=False)),
        dominant_risk(dist),
    ]
    return combine_rows(parts).where(F.col("latest_date").isNotNull()).select(*OVERVIEW_COLUMNS)


def overview_from_rollup(rollup: DataFrame) -> DataFrame:
    """The KPI record from a panel roll-up: one row, or none for an empty panel."""
    daily = rollup_daily(rollup)
    snap = rollup_snapshot(rollup)
    return overview_parts(daily, rollup_district_figures(snap), rollup_risk_distribution(snap))


def overview(panel: DataFrame) -> DataFrame:
    """The KPI record of a clean panel: one row, or none when it has no rows."""
    return overview_from_rollup(panel_rollup(panel))


def overview_history(panel: DataFrame) -> DataFrame:
    """The KPI record as it stands on every report day, from that day's and earlier rows.

    District and risk figures are those of the day alone.  All parts come
    from one written roll-up and have one row per day when they are joined.
    """
    rollup = materialize(panel_rollup(panel))
    day = "report_date"
    month = Window.partitionBy(month_key(day)).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    series = rollup_daily(rollup).select(
        day,
        rollup.agg(F.min(day)).scalar().alias("date_start"),
        F.col(day).alias("date_end"),
        F.col(day).alias("latest_date"),
        F.col("daily_new").alias("latest_daily_new"),
        F.col("cumulative").alias("latest_cumulative"),
        month_key(day).alias("latest_month"),
        F.sum("daily_new").over(month).alias("latest_month_new"),
    )
    districts = district_kpis(rollup_district_figures(rollup, day), day)
    risks = dominant_risk(rollup_risk_distribution(rollup, day), day)
    # A day on which no row names a district, or none has a risk level, takes the empty defaults.
    numbers = ["active_total", "active_top_value", "cum_top_value", "risk_main_pct"]
    texts = ["active_top_district", "cum_top_district", "risk_main_level"]
    joined = series.join(districts, day, "left").join(risks, day, "left")
    return joined.fillna(0, numbers).fillna("", texts).select(*OVERVIEW_COLUMNS)


def stored_overview(panel: DataFrame) -> DataFrame:
    """The KPI record of a table partitioned by ``report_date``.

    Latest-day figures read only that day's partition; the series reads two number columns.
    """
    today = latest_snapshot(panel)
    return overview_parts(daily_trend(panel, ordered=False), district_figures(today), risk_distribution(today))


def overview_payload(ov: DataFrame) -> DataFrame:
    """The overview as served: dates as text, the bounds nested under ``date_range``."""
    rest = [c for c in OVERVIEW_COLUMNS if c not in ("date_start", "date_end", "latest_date")]
    return ov.select(
        F.struct(iso_date("date_start").alias("start"), iso_date("date_end").alias("end")).alias("date_range"),
        iso_date("latest_date").alias("latest_date"),
        *rest,
    )


def kpi_captions(ov: DataFrame) -> DataFrame:
    """Display texts of the headline cards."""
    counts = ["latest_cumulative", "latest_daily_new", "active_total"]
    risk = F.when(F.coalesce(F.col("risk_main_level"), F.lit("")) == "", F.lit("—")).otherwise(
        F.concat(F.col("risk_main_level"), F.lit("，"), short_number("risk_main_pct"), F.lit("%"))
    )
    return ov.select(
        *[format_count(c).alias(c) for c in counts],
        label_or_mark("active_top_district").alias("active_top_district"),
        format_count("active_top_value").alias("active_top_value"),
        label_or_mark("latest_month").alias("latest_month"),
        format_count("latest_month_new").alias("latest_month_new"),
        label_or_mark("cum_top_district").alias("cum_top_district"),
        format_count("cum_top_value").alias("cum_top_value"),
        label_or_mark(iso_date("latest_date")).alias("latest_date"),
        F.concat_ws(" ~ ", iso_date("date_start"), iso_date("date_end")).alias("range_text"),
        risk.alias("risk_text"),
    )
