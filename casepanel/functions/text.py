"""Text helpers: labels, blanks and display captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder shown for an empty label or a missing count.
EMPTY_MARK = "—"
# Level given to a blank risk cell: a missing value written out as text.
BLANK_LABEL = "nan"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """Empty text becomes null; anything else is kept unchanged."""
    return F.nullif(_col(col).cast("string"), F.lit(""))


def coerce_label(col: Column | str, blank: str = BLANK_LABEL) -> Column:
    """A label cell as text, unchanged; null or empty becomes ``blank``."""
    return F.coalesce(blank_to_null(col), F.lit(blank))


def format_count(col: Column | str) -> Column:
    """Integer text with a comma every three digits; null gives the empty mark."""
    return F.coalesce(F.format_number(_col(col).cast("long"), 0), F.lit(EMPTY_MARK))


def label_or_mark(col: Column | str) -> Column:
    """A label, or the empty mark when it is null or empty."""
    return F.coalesce(blank_to_null(col), F.lit(EMPTY_MARK))


def short_number(col: Column | str) -> Column:
    """A double as text without a trailing ``.0`` (40.0 gives 40, 66.7 stays)."""
    return F.regexp_replace(_col(col).cast("string"), r"\.0$", "")
