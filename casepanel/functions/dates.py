"""Date coercion and date formatting as Spark column expressions.

Report dates arrive as text in several spellings.  A value is accepted
only when the whole text, with no trimming, has one of these shapes and
names a real calendar instant:

* ``yyyy-M-d``          e.g. ``2022-03-31`` or ``2022-3-1``
* ``yyyy/M/d``          e.g. ``2022/3/31``
* ``yyyy-M-d H:m:s``    e.g. ``2022-05-23 00:00:00``

Month, day, hour, minute and second take one or two digits.  Anything
else (padded text, spreadsheet serial numbers, ``d/M/yyyy``, impossible
days such as ``2022-02-30``, junk, empty text, null) becomes null.  The
result is a ``TIMESTAMP_NTZ``, so it never depends on the session time
zone or on daylight-saving gaps.  Parsing is an explicit rule rather than
a format guessed from the first value, so results never depend on row
order.

Sheets that spell dates otherwise name their own ``formats``, as Spark
datetime patterns such as ``dd/MM/yyyy``, which then replace the shapes
above.  The first pattern that fits the whole text wins.  As above,
``yyyy`` takes four digits and a single letter one or two.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted report-date shapes, with hour 0-23, minute and second 0-59 in the timed form.
DATE_SHAPE = r"^\d{4}(-\d{1,2}-\d{1,2}( ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?|/\d{1,2}/\d{1,2})\z"


# Digits that a pattern's number fields take; Spark alone would accept more.
FIELD_DIGITS = {"yyyy": r"\d{4}", **dict.fromkeys("MdHms", r"\d{1,2}")}


def _text(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def _pattern_shape(pattern: str) -> str:
    """A regular expression for the texts of a datetime pattern; fields other than plain numbers fit any text."""
    optional = {"[": "(", "]": ")?"}
    parts = [m[0] for m in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", pattern)]
    other = [".+" if p[0].isalpha() or p[0] == "'" else optional.get(p, re.escape(p)) for p in parts]
    return "^" + "".join(FIELD_DIGITS.get(p, o) for p, o in zip(parts, other)) + r"\z"


def _parse_with(text: Column, formats: Sequence[str]) -> Column:
    """The instant of the first fitting pattern, read as UTC so that no local clock change moves it."""
    zoned = F.concat(text, F.lit(" +0000"))
    tried = [F.when(text.rlike(_pattern_shape(f)), F.try_to_timestamp(zoned, F.lit(f"{f} xx"))) for f in formats]
    seconds = (F.unix_micros(F.coalesce(*tried)) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def parse_report_date(col: Column | str, formats: Sequence[str] | None = None) -> Column:
    """Parse report-date text into a ``DATE`` (time of day dropped); null when invalid.

    One regular expression checks the shape (and the time's ranges); the
    calendar check is ``try_to_date``, which rejects days such as
    ``2022-02-30``.
    """
    text = _text(col)
    if formats:
        return _parse_with(text, formats).cast("date")
    day_text = F.substring_index(F.translate(text, "/", "-"), " ", 1)
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(day_text, "yyyy-M-d"))


def parse_report_ts(col: Column | str, formats: Sequence[str] | None = None) -> Column:
    """Parse report-date text into ``TIMESTAMP_NTZ``, time of day kept; null when invalid.

    Date-only text gives midnight.  The instant is the day plus a
    day-time interval, so it never depends on the session time zone or
    on daylight-saving gaps.
    """
    text = _text(col)
    if formats:
        return _parse_with(text, formats)
    day = parse_report_date(text)
    clock = F.split(F.substring_index(text, " ", -1), ":")
    timed = F.size(clock) == 3

    def part(i: int) -> Column:
        return F.when(timed, F.try_element_at(clock, F.lit(i)).cast("int")).otherwise(F.lit(0))

    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), part(1), part(2), part(3))


def recover_report_date(col: Column | str) -> Column:
    """A date that the usual rule rejects but whose meaning is plain, as a ``DATE``; null otherwise.

    Spaces around the text are ignored, ``d/M/yyyy`` is read day first,
    and five digits are a spreadsheet's day number, counted from 1899-12-30.
    """
    text = F.trim(_text(col))
    serial = F.when(text.rlike(r"^[0-9]{5}\z"), text.try_cast("int"))
    return F.coalesce(
        parse_report_date(text),
        parse_report_date(text, ["d/M/yyyy"]),
        F.date_add(F.lit("1899-12-30").cast("date"), serial),
    )


def month_key(col: Column | str) -> Column:
    """Calendar month of a date or timestamp as ``yyyy-MM`` text."""
    return F.date_format(col, "yyyy-MM")


def iso_date(col: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(col, "yyyy-MM-dd")
