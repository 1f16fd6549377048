"""Cleaning: raw positional sheet cells into the typed daily district panel.

The clean panel has one row per raw row whose report date is valid:

    report_date DATE, district STRING, daily_new BIGINT,
    cumulative BIGINT, active BIGINT, risk_level STRING

Nothing is de-duplicated: repeated rows stay, and downstream aggregates
decide how repeats count (summed for flows, max for stocks).  All of it
is a narrow projection plus one filter, so it pipelines inside the scan
stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepanel.functions.dates import parse_report_date, parse_report_ts
from casepanel.functions.numbers import coerce_count, parse_count
from casepanel.functions.text import blank_to_null, coerce_label

PANEL_COLUMNS = ["report_date", "district", "daily_new", "cumulative", "active", "risk_level"]
# Positions of the panel's roles in a bound sheet.
DATE_CELL, DISTRICT_CELL, NEW_CELL, CUMULATIVE_CELL, ACTIVE_CELL, RISK_CELL = 0, 1, 2, 3, 4, 11


def _cell(df: DataFrame, i: int) -> Column | None:
    name = f"c{i}"
    return F.col(name) if name in df.columns else None


def _active(df: DataFrame, width: Column | None) -> Column:
    cell = _cell(df, ACTIVE_CELL)
    if cell is None:
        return F.lit(0).cast("long")
    value = coerce_count(cell)
    return value if width is None else F.when(width >= ACTIVE_CELL + 1, value).otherwise(F.lit(0).cast("long"))


def _risk(df: DataFrame, width: Column | None, blank: str) -> Column:
    cell = _cell(df, RISK_CELL)
    if cell is None:
        return F.lit("")
    value = coerce_label(cell, blank)
    return value if width is None else F.when(width >= RISK_CELL + 1, value).otherwise(F.lit(""))


def clean_cells(
    bound: DataFrame,
    grain: str = "day",
    keep: list[str] | None = None,
    width_col: str | None = None,
    blank_risk: str = "nan",
    date_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Coerce bound cells into panel columns, keeping rows with invalid dates.

    ``grain="day"`` gives ``report_date DATE``; ``grain="instant"`` gives
    ``report_ts TIMESTAMP_NTZ`` with the time of day kept.  Optional
    columns follow the sheet: without ``c4`` active is 0, without ``c11``
    risk is the empty text (no risk column at all, as opposed to a blank
    cell, which becomes ``blank_risk``).  With ``width_col`` the same
    rule is applied per row, for inputs that mix sheets of several widths.
    ``date_formats`` replaces the usual date spellings by the sheet's own.
    """
    missing = [f"c{i}" for i in range(CUMULATIVE_CELL + 1) if f"c{i}" not in bound.columns]
    if missing:
        raise ValueError(f"a report sheet needs columns c0..c3; missing {missing}")
    width = F.col(width_col) if width_col else None
    if grain == "day":
        date = parse_report_date(F.col("c0"), date_formats).alias("report_date")
    elif grain == "instant":
        date = parse_report_ts(F.col("c0"), date_formats).alias("report_ts")
    else:
        raise ValueError(f"grain must be 'day' or 'instant', not {grain!r}")
    return bound.select(
        *[F.col(k) for k in (keep or [])],
        date,
        blank_to_null(F.col("c1")).alias("district"),
        coerce_count(F.col("c2")).alias("daily_new"),
        coerce_count(F.col("c3")).alias("cumulative"),
        _active(bound, width).alias("active"),
        _risk(bound, width, blank_risk).alias("risk_level"),
    )


def clean_panel(
    bound: DataFrame,
    grain: str = "day",
    keep: list[str] | None = None,
    width_col: str | None = None,
    date_formats: Sequence[str] | None = None,
) -> DataFrame:
    """The clean panel: coerced rows whose report date is valid."""
    cleaned = clean_cells(bound, grain=grain, keep=keep, width_col=width_col, date_formats=date_formats)
    key = "report_date" if grain == "day" else "report_ts"
    return cleaned.where(F.col(key).isNotNull())


def invalid_date(col: Column | str, date_formats: Sequence[str] | None = None) -> Column:
    """True when a report-date cell fails the date rule (null included)."""
    return parse_report_ts(col, date_formats).isNull()


def rejected_rows(
    raw: DataFrame, date_col: str | None = None, date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Raw rows, all columns unchanged, that cleaning drops for a bad date."""
    name = date_col or raw.columns[0]
    return raw.where(invalid_date(F.col(f"`{name}`"), date_formats))


def cleaning_quality_report(
    bound: DataFrame, file_col: str = "source_file", date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Per feed file: rows read, rows dropped for bad dates and cells filled with defaults.

    One aggregation with conditional counts, partially aggregated on the
    map side, so a file with millions of rows costs one partial row per
    task before the shuffle.
    """
    ok = parse_report_ts(F.col("c0"), date_formats).isNotNull()

    def count_if(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    def filled(i: int) -> Column:
        if f"c{i}" not in bound.columns:
            return F.lit(0).cast("long")
        return count_if(ok & parse_count(F.col(f"c{i}")).isNull())

    return bound.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows_read"),
        count_if(~ok).alias("dropped_bad_date"),
        count_if(ok & blank_to_null(F.col("c1")).isNull()).alias("null_district"),
        filled(NEW_CELL).alias("filled_new"),
        filled(CUMULATIVE_CELL).alias("filled_cumulative"),
        filled(ACTIVE_CELL).alias("filled_active"),
        count_if(ok & (coerce_count(F.col("c2")) < 0)).alias("negative_new"),
        (
            count_if(ok & blank_to_null(F.col("c11")).isNull())
            if "c11" in bound.columns
            else F.lit(0).cast("long")
        ).alias("blank_risk"),
    )
