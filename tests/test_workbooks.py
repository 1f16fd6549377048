"""Workbook decoding: cell placement, types, date systems, widths and unreadable files."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import MONTH_EDGE, as_tuples
from xlsx import header, workbook

from casepanel.operators import overview, trends
from casepanel.plans.workbooks import clean_workbook_rows
from casepanel.sources.workbooks import decode_workbooks, serial_to_text, unreadable_files, workbook_rows

SCHEMA = "file_id BIGINT, path STRING, content BINARY"


def files_df(spark, files: dict[str, bytes]):
    return spark.createDataFrame([(i, p, c) for i, (p, c) in enumerate(sorted(files.items()))], SCHEMA)


def test_serials_in_both_date_systems():
    assert serial_to_text(44651, False) == "2022-03-31 00:00:00"
    assert serial_to_text(43189, True) == "2022-03-31 00:00:00"
    assert serial_to_text(44651.5, False) == "2022-03-31 12:00:00"
    assert serial_to_text(1, False) == "1900-01-01 00:00:00"


def test_cell_kinds(spark):
    rows = {
        1: header(12),
        2: {
            0: ("date", 44651),
            1: ("rich", ["Nor", "th"]),
            2: ("formula", "1+1", 2),
            3: 12.0,
            4: 2.5,
            5: ("error", "#N/A"),
            7: "NA",
            11: ("inline", "高"),
        },
        3: {0: ("inline", "2022-3-1"), 1: "旺角", 3: "12,345", 11: "n/a"},
        5: {},
        6: {1: ("inline", "East"), 13: ("inline", "beyond")},
    }
    got = workbook_rows(decode_workbooks(files_df(spark, {"a.xlsx": workbook(rows)}))).orderBy("sheet_row")
    out = [(r.sheet_row, r.width, [r[f"c{i}"] for i in range(12)]) for r in got.collect()]
    assert out[0] == (2, 12, ["2022-03-31 00:00:00", "North", "2", "12", "2.5", None, None, None, None, None, None, "高"])
    assert out[1] == (3, 12, ["2022-3-1", "旺角", None, "12,345", None, None, None, None, None, None, None, None])
    assert out[2][0] == 6 and out[2][2][1] == "East"
    assert len(out) == 3


def test_1904_other_part_name_and_ignored_sheet(spark):
    rows = {1: header(5), 2: {0: ("date", 43189), 1: "South", 2: 3, 3: 7, 4: 6}}
    content = workbook(rows, date1904=True, sheet_part="worksheets/data.xml", extra_sheet=True)
    got = as_tuples(workbook_rows(decode_workbooks(files_df(spark, {"b.xlsx": content}))).select("width", "c0", "c1"))
    assert got == [(5, "2022-03-31 00:00:00", "South")]


def test_unreadable_files_are_listed(spark):
    good = workbook({1: header(4), 2: {0: ("date", 44651), 1: "A", 2: 1, 3: 1}})
    files = {"good.xlsx": good, "cut.xlsx": good[: len(good) // 2], "junk.xlsx": b"not a zip"}
    decoded = decode_workbooks(files_df(spark, files))
    assert sorted(r.path for r in unreadable_files(decoded).collect()) == ["cut.xlsx", "junk.xlsx"]
    assert [r.path for r in workbook_rows(decoded).collect()] == ["good.xlsx"]


def test_split_workbooks_give_month_edge_results(spark):
    # MONTH_EDGE split into one workbook per report day, with dates as serials.
    by_day: dict[str, dict] = {}
    base = dt.date(1899, 12, 30)
    for d, district, new, cum, act, risk in MONTH_EDGE:
        rows = by_day.setdefault(d, {1: header(12)})
        serial = (dt.date.fromisoformat(d) - base).days
        rows[len(rows) + 1] = {0: ("date", serial), 1: district, 2: new, 3: cum, 4: act, 11: risk}
    files = {f"{d}.xlsx": workbook(rows) for d, rows in by_day.items()}
    rows = workbook_rows(decode_workbooks(files_df(spark, files)))
    panel = clean_workbook_rows(rows)
    assert as_tuples(trends.daily_trend(panel.select("report_date", "daily_new", "cumulative"))) == [
        (dt.date(2022, 1, 31), 8, 8),
        (dt.date(2022, 2, 1), 16, 24),
        (dt.date(2022, 2, 2), 12, 36),
    ]
    ov = overview.overview(panel.drop("path", "sheet_row")).collect()[0]
    assert (ov.cum_top_district, ov.cum_top_value, ov.risk_main_level, ov.risk_main_pct) == ("North", 16, "mid", 66.7)


def test_width_defaults_and_narrow_error(spark):
    four = workbook({1: header(4), 2: {0: ("date", 44651), 1: "A", 2: 1, 3: 5, 4: 9, 11: "low"}})
    rows = workbook_rows(decode_workbooks(files_df(spark, {"four.xlsx": four})))
    got = as_tuples(clean_workbook_rows(rows).select("active", "risk_level"))
    assert got == [(0, "")]
    three = workbook({1: header(3), 2: {0: ("date", 44651), 1: "A", 2: 1}})
    with pytest.raises(Exception, match="fewer than 4 columns.*three.xlsx"):
        clean_workbook_rows(workbook_rows(decode_workbooks(files_df(spark, {"three.xlsx": three})))).collect()


def test_faulty_cells_do_not_lose_the_workbook(spark):
    cells = {2: {0: ("date", 44651), 1: "A", 2: 1, 3: 5}, 3: {0: ("date", 99999999), 1: "B", 2: 2, 3: 6}}
    decoded = decode_workbooks(files_df(spark, {"far.xlsx": workbook({1: header(12), **cells})}))
    got = as_tuples(decoded.select("error", "c0", "c1").orderBy("sheet_row"))
    assert got == [(None, "2022-03-31 00:00:00", "A"), (None, None, "B")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_distributed_decode_matches_plain_decode(spark, data_root, folder):
    import os

    import pyarrow.parquet as pq

    from casepanel.plans.workbooks import read_workbooks, unreadable_workbooks
    from casepanel.sources.workbooks import UnreadableWorkbook, decode_workbook

    path = os.path.join(data_root, folder, "sheet_files.parquet")
    if not os.path.exists(path):
        pytest.skip(f"{path} not present")
    table = pq.read_table(path, columns=["file_id", "path", "content"]).to_pylist()
    want_rows, want_bad = [], []
    for f in table:
        try:
            for r, w, cells in decode_workbook(f["content"]):
                want_rows.append((f["path"], r, w, *cells))
        except UnreadableWorkbook:
            want_bad.append((f["file_id"], f["path"]))
    got_rows = [tuple(r) for r in read_workbooks(spark, os.path.join(data_root, folder)).collect()]
    got_bad = [tuple(r) for r in unreadable_workbooks(spark, os.path.join(data_root, folder)).collect()]
    assert sorted(got_rows, key=repr) == sorted(want_rows, key=repr)
    assert sorted(got_bad) == sorted(want_bad)
