"""Corrections: one version per report day and district, and what disagrees.

A correction restates an earlier row with new figures and a later load
time.  The winning version of a (report_date, district) key is the row
with the greatest ``(loaded_at, source_file, sheet_row)``, remaining ties
going to the greatest figures.  Because that rule is a maximum, it is
independent of the order and grouping in which rows arrive, which is what lets an upsert table be merged batch by batch
(see :mod:`casepanel.plans.corrections`) and give the same rows.

Both operators are keyed aggregations with map-side partial aggregation
(``max_by`` and counts), so a hot district's many sub-reports are reduced
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UPSERT_KEY = ["report_date", "district"]
# Latest load wins, then the greatest file and row; rows equal on all three but
# with different figures are ordered by the figures, so the winner is always the same.
VERSION_ORDER = ["loaded_at", "source_file", "sheet_row", "daily_new", "cumulative", "active", "risk_level"]
VERSIONED_COLUMNS = [
    "report_date",
    "district",
    "daily_new",
    "cumulative",
    "active",
    "risk_level",
    "source_file",
    "sheet_row",
    "loaded_at",
]


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per (report_date, district): the row that was loaded last.

    Rows with a null district have no key and are dropped.  Exact
    repeated rows collapse into one.
    """
    values = [c for c in VERSIONED_COLUMNS if c not in UPSERT_KEY]
    best = F.max_by(F.struct(*values), F.struct(*VERSION_ORDER))
    return (
        rows.where(F.col("district").isNotNull())
        .groupBy(*UPSERT_KEY)
        .agg(best.alias("v"))
        .select(*UPSERT_KEY, *[F.col(f"v.{c}").alias(c) for c in values])
    )


def duplicate_report_keys(panel: DataFrame) -> DataFrame:
    """Keys with two or more clean rows, and how far their figures disagree."""
    return (
        panel.where(F.col("district").isNotNull())
        .groupBy("report_date", "district")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("daily_new", "cumulative", "active", "risk_level")).alias("distinct_rows"),
            F.min("cumulative").alias("min_cumulative"),
            F.max("cumulative").alias("max_cumulative"),
            F.sum("daily_new").alias("sum_daily_new"),
        )
        .where(F.col("rows") >= 2)
    )


def revision_history(rows: DataFrame) -> DataFrame:
    """Each report day's totals as known at the end of every day on which rows of it were loaded.

    A district counts once, in its latest version so far.  Each version
    is turned into its difference from the one before, and the differences
    are summed over load days, so no version is repeated for later days.
    Windows order at most one row per load day.  Differences are decimals,
    as those of two BIGINTs may not fit one.
    """
    figures = ["daily_new", "cumulative"]
    key = [*UPSERT_KEY, "loaded_on"]
    best = F.max_by(F.struct(*figures), F.struct(*VERSION_ORDER))
    versions = (
        rows.where(F.col("district").isNotNull())
        .withColumn("loaded_on", F.to_date("loaded_at"))
        .groupBy(*key)
        .agg(best.alias("v"))
        .select(*key, F.lit(1).alias("districts"), "v.*")
    )
    measures = ["districts", *figures]
    district = Window.partitionBy(*UPSERT_KEY).orderBy("loaded_on")
    amounts = {c: F.col(c).cast("decimal(20,0)") for c in measures}
    steps = versions.select(*key, *[(v - F.lag(v, 1, 0).over(district)).alias(c) for c, v in amounts.items()])
    loads = steps.groupBy("report_date", "loaded_on").agg(*[F.sum(c).alias(c) for c in measures])
    day = Window.partitionBy("report_date").orderBy("loaded_on").rowsBetween(Window.unboundedPreceding, 0)
    return loads.select("report_date", "loaded_on", *[F.sum(c).over(day).cast("long").alias(c) for c in measures])


def panel_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report days and districts that appear, vanish or change when ``new`` replaces ``old``.

    Repeated rows are combined: new cases summed, stocks at their maximum.
    Both sides go through one aggregation instead of a join, so a hot
    district's rows are reduced before the shuffle.
    """
    sides = {"old": old, "new": new}
    measures = {"daily_new": F.sum, "cumulative": F.max, "active": F.max}
    tagged = [df.select(*UPSERT_KEY, *measures, F.lit(side).alias("side")) for side, df in sides.items()]
    figures = [
        combine(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}")
        for c, combine in measures.items()
        for side in sides
    ]
    both = tagged[0].unionByName(tagged[1]).where(F.col("district").isNotNull()).groupBy(*UPSERT_KEY).agg(*figures)
    change = (
        F.when(F.col("old_cumulative").isNull(), "added")
        .when(F.col("new_cumulative").isNull(), "removed")
        .otherwise("changed")
    )
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in measures]
    return both.where(~(same[0] & same[1] & same[2])).select(
        *UPSERT_KEY, change.alias("change"), *[f"{side}_{c}" for c in measures for side in sides]
    )
