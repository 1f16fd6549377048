"""Small builders for hand-made sheet rows used across tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = ", ".join(f"c{i} STRING" for i in range(12))


def sheet(spark: SparkSession, rows: list[tuple], width: int = 12) -> DataFrame:
    """Rows given as (c0, c1, c2, c3, c4, c11) become a sheet of ``width`` text columns."""
    full = []
    for r in rows:
        c0, c1, c2, c3, c4, c11 = (None if v is None else str(v) for v in r)
        full.append((c0, c1, c2, c3, c4, None, None, None, None, None, None, c11))
    df = spark.createDataFrame(full, CELL_SCHEMA)
    return df.select(*df.columns[:width])


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def as_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


# A clean panel across a month boundary.
MONTH_EDGE = [
    ("2022-01-31", "North", 5, 5, 5, "low"),
    ("2022-01-31", "South", 3, 3, 3, "low"),
    ("2022-01-31", "West", 0, 0, 0, "low"),
    ("2022-02-01", "North", 10, 15, 14, "mid"),
    ("2022-02-01", "South", 4, 7, 6, "low"),
    ("2022-02-01", "West", 2, 2, 2, "low"),
    ("2022-02-02", "North", 1, 16, 9, "mid"),
    ("2022-02-02", "South", 8, 15, 12, "mid"),
    ("2022-02-02", "West", 3, 5, 4, "low"),
]

# A dirty panel (bad dates, fractions, repeats, blanks, a null district).
DIRTY = [
    ("2022-03-30", "East", "4", "500", "70", "low"),
    ("not-a-date", "North", "999", "999", "999", "high"),
    (None, "South", "999", "999", "999", "high"),
    ("2022-03-31", "North", "2.9", "102", "21", "high"),
    ("2022-03-31", "North", "3", "105", "18", "high"),
    ("2022-03-31", "South", "abc", "105", None, "low"),
    ("2022-03-31", "West", "-1.7", "1,234", "21", None),
    ("2022-03-31", None, "1e1", "50", "99", "low"),
]
