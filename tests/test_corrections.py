"""Corrections: the latest version per key, merged in any batches, and duplicate keys."""

from __future__ import annotations

import datetime as dt

from helpers import as_tuples

from casepanel.operators import corrections
from casepanel.plans.corrections import UPSERT_SCHEMA, compact_upserts, merge_upserts, read_upserted

D = dt.date(2022, 3, 31)


def T(h: int) -> dt.datetime:
    return dt.datetime(2022, 4, 1, h)


ROWS = [
    (D, "North", 1, 100, 5, "low", "f1", 2, T(1)),
    (D, "North", 2, 105, 6, "high", "f2", 3, T(5)),
    (D, "North", 2, 105, 6, "high", "f2", 3, T(5)),
    (D, "North", 9, 999, 9, "low", "f0", 9, T(3)),
    (D, "South", 4, 40, 4, "low", "f1", 4, T(2)),
    (D, "South", 7, 70, 7, "low", "f3", 1, T(2)),
    (D, None, 5, 50, 5, "low", "f1", 5, T(9)),
]


def test_latest_version_per_key(spark):
    df = spark.createDataFrame(ROWS, UPSERT_SCHEMA)
    got = sorted(as_tuples(corrections.latest_versions(df)))
    assert got == [ROWS[1], ROWS[5]]


def test_batched_merge_equals_one_merge(spark, scratch):
    df = spark.createDataFrame(ROWS, UPSERT_SCHEMA)
    whole = sorted(as_tuples(corrections.latest_versions(df)))
    # Merge in load-time order, one load time per batch, and in reverse order: same rows.
    times = sorted({r[-1] for r in ROWS})
    for name, order in (("fwd", times), ("rev", list(reversed(times)))):
        table = f"{scratch}/{name}"
        for i, t in enumerate(order):
            merge_upserts(df.where(df.loaded_at == t), table, i)
            if i == 1:
                compact_upserts(spark, table, i)
        assert sorted(as_tuples(read_upserted(spark, table))) == whole


def test_duplicate_keys(spark):
    df = spark.createDataFrame(ROWS, UPSERT_SCHEMA).drop("source_file", "sheet_row", "loaded_at")
    got = sorted(as_tuples(corrections.duplicate_report_keys(df)))
    assert got == [(D, "North", 4, 3, 100, 999, 14), (D, "South", 2, 2, 40, 70, 11)]
