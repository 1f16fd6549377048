"""Latest-day snapshot and per-district figures.

"Latest" is one global maximum over all clean rows: a district that did
not report that day is absent, and nothing is carried forward.  The
maximum is a scalar subquery (a one-row global aggregate, partial per
task), so the snapshot filter never needs a window over all rows, and on
a table partitioned by report day it becomes a partition filter.

District text is exact (binary collation): case, spaces and Unicode form
all matter.  Rankings break ties by district ascending, which in Spark's
binary string order is ascending code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_date(panel: DataFrame, key: str = "report_date", alias: str = "latest_date") -> DataFrame:
    """One row: the greatest report day (null when the panel is empty)."""
    return panel.agg(F.max(key).alias(alias))


def latest_snapshot(panel: DataFrame, key: str = "report_date") -> DataFrame:
    """Every row at the global latest report day (or instant), repeats kept."""
    latest = panel.agg(F.max(key)).scalar()
    return panel.where(F.col(key) == latest)


def district_figures(snap: DataFrame) -> DataFrame:
    """Per district: max cumulative, summed new cases and max active, each on its own.

    Rows with a null district drop out.  One aggregation serves all three
    district charts; partial aggregation on the map side absorbs a hot
    district's many sub-reports before the shuffle.
    """
    return (
        snap.where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(
            F.max("cumulative").alias("cumulative"),
            F.sum("daily_new").alias("daily_new"),
            F.max("active").alias("active"),
        )
    )


def rank_order(measure: str) -> list:
    """Chart order: measure descending, then district ascending."""
    return [F.col(measure).desc(), F.col("district").asc()]


def district_measure(snap: DataFrame, measure: str, ordered: bool = True) -> DataFrame:
    """One of the per-district figures, sorted for its chart."""
    out = district_figures(snap).select("district", measure)
    return out.orderBy(*rank_order(measure)) if ordered else out


def top_districts(figures: DataFrame, measure: str, k: int) -> DataFrame:
    """The first ``k`` districts by ``measure``, ties at the cut decided by name.

    Plans as a top-k (``TakeOrderedAndProject``) with no global sort; the
    rank is numbered over at most ``k`` rows.
    """
    top = figures.select("district", measure).orderBy(*rank_order(measure)).limit(k)
    rank = F.row_number().over(Window.orderBy(*rank_order(measure))).cast("int")
    return top.select(rank.alias("rank"), "district", measure).orderBy("rank")


def leader(figures: DataFrame, measure: str, district_alias: str, value_alias: str) -> DataFrame:
    """One row: the district with the greatest ``measure`` and its value; ``("", 0)`` if none."""
    # Flipped bits reverse the order of every BIGINT; negation would overflow on the smallest.
    best = F.min_by(F.struct("district", measure), F.struct(F.bitwise_not(F.col(measure)), F.col("district")))
    return figures.agg(best.alias("b")).select(
        F.coalesce(F.col("b.district"), F.lit("")).alias(district_alias),
        F.coalesce(F.col(f"b.{measure}"), F.lit(0).cast("long")).alias(value_alias),
    )


def districts_missing_latest(panel: DataFrame) -> DataFrame:
    """Districts with rows on earlier days but none on the global latest day.

    These districts drop out of every snapshot figure (nothing is carried
    forward), so this lists them with their last report day and how many
    days behind the latest day it is.  One keyed aggregation with partial
    aggregation; the latest day is a scalar subquery.
    """
    latest = panel.agg(F.max("report_date")).scalar()
    last = panel.where(F.col("district").isNotNull()).groupBy("district").agg(
        F.max("report_date").alias("last_report_date")
    )
    return (
        last.where(F.col("last_report_date") < latest)
        .select(
            "district",
            "last_report_date",
            F.datediff(latest, F.col("last_report_date")).alias("days_behind"),
        )
        .orderBy(F.col("days_behind").desc(), "district")
    )
