"""Time-series roll-ups of the clean panel: daily and monthly series and their ends.

Days and months without rows are absent (no gap filling).  Cumulative
counts are summed as read, never derived from new cases, so the series
can fall from one day to the next.  Every roll-up groups on a date key
whose cardinality is bounded by the calendar, with map-side partial
aggregation, so a hot district or day never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions.dates import month_key, parse_report_ts
from casepanel.functions.numbers import parse_measure


def daily_trend(panel: DataFrame, key: str = "report_date", ordered: bool = True) -> DataFrame:
    """Per report day (or instant, with ``key="report_ts"``): summed new and cumulative cases."""
    out = panel.groupBy(key).agg(
        F.sum("daily_new").alias("daily_new"),
        F.sum("cumulative").alias("cumulative"),
    )
    return out.orderBy(key) if ordered else out


def monthly_new(panel: DataFrame, ordered: bool = True) -> DataFrame:
    """New cases per calendar month (``yyyy-MM``) over all districts and history."""
    out = panel.groupBy(month_key("report_date").alias("month")).agg(
        F.sum("daily_new").alias("new_cases")
    )
    return out.orderBy("month") if ordered else out


def months_from_days(daily: DataFrame, ordered: bool = True) -> DataFrame:
    """Monthly totals rolled up from a daily series rather than from panel rows."""
    out = daily.groupBy(month_key("report_date").alias("month")).agg(
        F.sum("daily_new").alias("new_cases")
    )
    return out.orderBy("month") if ordered else out


def date_range(panel: DataFrame) -> DataFrame:
    """First and last report day; no row when the panel is empty."""
    return (
        panel.agg(F.min("report_date").alias("date_start"), F.max("report_date").alias("date_end"))
        .where(F.col("date_end").isNotNull())
    )


def latest_totals(daily: DataFrame) -> DataFrame:
    """The last point of a daily series; no row when the series is empty."""
    last = F.max_by(F.struct("daily_new", "cumulative"), "report_date")
    return (
        daily.agg(last.alias("p"), F.max("report_date").alias("d"))
        .where(F.col("d").isNotNull())
        .select(
            F.col("p.daily_new").alias("latest_daily_new"),
            F.col("p.cumulative").alias("latest_cumulative"),
        )
    )


def latest_month(monthly: DataFrame) -> DataFrame:
    """The last month of a monthly series and its total; ``("", 0)`` when empty."""
    return monthly.agg(
        F.coalesce(F.max("month"), F.lit("")).alias("latest_month"),
        F.coalesce(F.max_by("new_cases", "month"), F.lit(0).cast("long")).alias("latest_month_new"),
    )


def steady_sum(measure: Column) -> Column:
    """Sum of a DOUBLE column that does not depend on the order of its rows; 0.0 without values.

    The values are added as decimals, exactly to 18 places.  Only a group
    with a value or sum of 1e20 or more falls back to adding doubles.
    """
    exact = measure.try_cast("decimal(38,18)")
    total = F.when(F.count(exact) == F.count(measure), F.try_sum(exact).cast("double"))
    return F.coalesce(total, F.sum(measure), F.lit(0.0))


def raw_daily_trend(bound: DataFrame) -> DataFrame:
    """The offline trend table: sum uncoerced measures per raw date text, then parse.

    Measures keep their fractions; cells that are not plain decimal
    numbers add nothing, and a group with no number sums to 0.0.  Each
    distinct raw text is its own row, so two spellings of one day give
    two rows with the same ``report_ts``.
    """
    grouped = bound.groupBy(F.col("c0").alias("raw_date")).agg(
        steady_sum(parse_measure("c2")).alias("daily_new"),
        steady_sum(parse_measure("c3")).alias("cumulative"),
    )
    return (
        grouped.select("raw_date", parse_report_ts("raw_date").alias("report_ts"), "daily_new", "cumulative")
        .where(F.col("report_ts").isNotNull())
        .orderBy("report_ts", "raw_date")
    )


def district_weekly_trend(panel: DataFrame) -> DataFrame:
    """Per district and report day: new cases of the last seven days, and their change on the week before.

    Weeks are calendar days, so days without reports add nothing.  The
    change is null when the week before had no new cases, or fewer than
    none after corrections.  Rows are summed per day before the window, so
    it orders at most one row per calendar day of a district.
    """
    days = (
        panel.where(F.col("district").isNotNull())
        .groupBy("report_date", "district")
        .agg(F.sum("daily_new").alias("daily_new"))
    )
    by_day = Window.partitionBy("district").orderBy(F.unix_date("report_date"))
    before = F.sum("daily_new").over(by_day.rangeBetween(-13, -7))
    weeks = days.withColumns(
        {
            "new_7d": F.sum("daily_new").over(by_day.rangeBetween(-6, 0)),
            "previous_7d": F.coalesce(before, F.lit(0).cast("long")),
        }
    )
    new, previous = F.col("new_7d").cast("double"), F.col("previous_7d").cast("double")
    return weeks.withColumn("change_pct", F.when(previous > 0, F.lit(100.0) * (new - previous) / previous))
