"""Numeric coercion of sheet cells as Spark column expressions.

A cell counts as a number when its text, ignoring surrounding white
space, is a plain decimal number: optional sign, digits with an optional
fraction, optional exponent, and no thousands separators.  Counts are
truncated toward zero; anything that is not such a number, is not finite
or does not fit a BIGINT becomes 0.  Negatives (corrections) stay.

Numbers are cut at the point as text, after an exponent has moved it, so a
fraction of any length truncates.  A cast to ``double`` would accept
suffixes such as ``12d`` and lose integers above 2^53.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent.
DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a plain decimal number (see module doc)."""
    return F.coalesce(_col(col).cast("string").rlike(DECIMAL_NUMBER_PATTERN), F.lit(False))


def _whole_digits(text: Column) -> Column:
    """Digits before the point of a number with an exponent.

    Twenty zeros after the written digits already exceed a BIGINT, so no
    more are added however large the exponent.
    """
    before, after = (F.regexp_extract(text, r"^[+-]?([0-9]*)\.?([0-9]*)", i) for i in (1, 2))
    exponent = F.regexp_extract(text, "[eE]([+-]?[0-9]+)$", 1)
    farthest = F.when(exponent.startswith("-"), F.lit(-(10**9))).otherwise(F.lit(10**9))
    shift = F.greatest(F.least(F.coalesce(exponent.try_cast("int"), farthest), F.lit(10**9)), F.lit(-(10**9)))
    digits = F.concat(before, after)
    point = F.least(F.length(before) + shift, F.length(digits) + 20)
    return F.rpad(digits, F.greatest(point, F.lit(0)), F.lit("0"))


def parse_count(col: Column | str) -> Column:
    """The truncated BIGINT value of a number cell, or null when it is not one."""
    # Nearly all cells are integers written plainly; only the others need the rules for text.
    plain = _col(col).try_cast("long")
    return F.when(plain.cast("string") == _col(col).cast("string"), plain).otherwise(_parse_count_text(col))


def _parse_count_text(col: Column | str) -> Column:
    text = F.trim(_col(col).cast("string"), F.lit(" \t\n\r\f\u000b"))
    digits = F.when(text.rlike("[eE]"), _whole_digits(text)).otherwise(F.regexp_extract(text, r"^[+-]?([0-9]*)", 1))
    whole = F.concat(F.regexp_extract(text, "^[+-]?", 0), F.lit("0"), digits)
    return F.when(is_decimal_text(col), whole.try_cast("long"))


def coerce_count(col: Column | str) -> Column:
    """Truncated BIGINT value of a cell, 0 when it is not a usable number."""
    return F.coalesce(parse_count(col), F.lit(0).cast("long"))


def parse_measure(col: Column | str) -> Column:
    """The DOUBLE value of a number cell, fraction kept; null when it is not one."""
    text = F.trim(_col(col).cast("string"), F.lit(" \t\n\r\f\u000b"))
    return F.when(is_decimal_text(col), text.try_cast("double"))


def floor_count(col: Column | str) -> Column:
    """A numeric column rounded down to BIGINT; 0 when null, non-finite or out of range."""
    c = _col(col).cast("double")
    ok = c.isNotNull() & ~F.isnan(c) & (c >= F.lit(-9.223372036854776e18)) & (c < F.lit(9.223372036854776e18))
    return F.coalesce(F.when(ok, F.floor(c).try_cast("long")), F.lit(0).cast("long"))


def percent_1dp(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` rounded to one decimal, ties to even; 0.0 for a zero total.

    The double is rounded the way correct decimal printing rounds it
    (``format_number`` works on the exact binary value), so 1/16 gives
    6.2 and 3/2000 gives 0.1.
    """
    pct = F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(total).cast("double"))
    text = F.regexp_replace(F.format_number(pct, 1), ",", "")
    return F.coalesce(text.cast("double"), F.lit(0.0))
