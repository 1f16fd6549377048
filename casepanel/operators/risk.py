"""Risk-level distribution of the latest day.

Rows are counted, not districts, and null districts count.  Labels are
exact text: ``low``, ``Low``, `` low`` and ``低`` are four levels, and
``nan`` (a blank cell) is a level like any other.  The empty label means
the sheet had no risk column, so such rows are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.functions.numbers import percent_1dp


def risk_distribution(snap: DataFrame, ordered: bool = True) -> DataFrame:
    """Rows per risk level on the snapshot, level ascending by code point."""
    out = (
        snap.where(F.col("risk_level") != "")
        .groupBy(F.col("risk_level").alias("level"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return out.orderBy("level") if ordered else out


def risk_shares(dist: DataFrame) -> DataFrame:
    """Each level's share of all counted rows, in percent, unrounded.

    The total is a scalar subquery, so no window moves the levels into
    one partition.
    """
    total = dist.agg(F.sum("count")).scalar()
    return dist.select(
        "level",
        "count",
        (F.lit(100.0) * F.col("count") / total).alias("pct"),
    ).orderBy("level")


def dominant_risk(dist: DataFrame, *by: str) -> DataFrame:
    """One row, or one of each ``by``: the commonest level and its rounded share; ``("", 0.0)`` if none.

    A tie goes to the level first in code point order.
    """
    best = F.min_by(F.struct("level", "count"), F.struct(F.negative(F.col("count")), F.col("level")))
    agg = dist.groupBy(*by).agg(best.alias("b"), F.sum("count").alias("total"))
    return agg.select(
        *by,
        F.coalesce(F.col("b.level"), F.lit("")).alias("risk_main_level"),
        F.when(F.col("b.level").isNull(), F.lit(0.0))
        .otherwise(percent_1dp(F.col("b.count"), F.col("total")))
        .alias("risk_main_pct"),
    )
