"""Folder sources: workbooks through the binary file source, GeoJSON through whole-text files."""

from __future__ import annotations

import json
import os

from xlsx import header, workbook

from casepanel.operators import geo
from casepanel.sources.boundaries import read_geojson_folder
from casepanel.sources.reports import bind_columns
from casepanel.sources.workbooks import decode_workbooks, read_workbook_folder, unreadable_files, workbook_rows


def test_workbook_folder(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    for name, rows in {
        "r1.xlsx": {1: header(12), 2: {0: ("date", 44651), 1: "North", 2: 1, 3: 2, 4: 3, 11: "low"}},
        "r2.xlsx": {1: header(12), 2: {0: ("date", 44652), 1: "South", 2: 4, 3: 5, 4: 6, 11: "high"}},
    }.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(workbook(rows))
    with open(os.path.join(folder, "broken.xlsx"), "wb") as fh:
        fh.write(b"PK\x03\x04 not really a zip")
    files = read_workbook_folder(spark, folder)
    decoded = decode_workbooks(files)
    got = sorted((os.path.basename(r.path), r.c0, r.c1) for r in workbook_rows(decoded).collect())
    assert got == [("r1.xlsx", "2022-03-31 00:00:00", "North"), ("r2.xlsx", "2022-04-01 00:00:00", "South")]
    assert [os.path.basename(r.path) for r in unreadable_files(decoded).collect()] == ["broken.xlsx"]


def test_geojson_folder(spark, scratch):
    folder = os.path.join(scratch, "shapes")
    os.makedirs(folder)
    body = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"name": "North"}, "geometry": {"type": "Point", "coordinates": [1, 2]}}
    ]}
    with open(os.path.join(folder, "a.geojson"), "w") as fh:
        json.dump(body, fh, indent=2)
    shapes = geo.read_boundaries(read_geojson_folder(spark, folder)).collect()
    assert [(r.district, json.loads(r.geometry)) for r in shapes] == [("North", {"type": "Point", "coordinates": [1, 2]})]


def test_bind_by_position_ignores_headers(spark):
    # Made-up headers: dotted, repeated and CJK, as delivered sheets have.
    df = spark.createDataFrame([("2022-03-31", "North", "1", "2", "x")], "`日期` string, `a.b` string, `c` string, `c2` string, `e` string")
    df = df.toDF("日期", "a.b", "c", "c", "e")
    bound = bind_columns(df)
    assert bound.columns == ["c0", "c1", "c2", "c3", "c4"]
    assert tuple(bound.first()) == ("2022-03-31", "North", "1", "2", "x")


def test_missing_folders_name_the_path(spark, scratch):
    import pytest

    missing = os.path.join(scratch, "no-such-folder")
    for reader in (read_workbook_folder, read_geojson_folder):
        with pytest.raises(Exception, match="no-such-folder"):
            reader(spark, missing).count()


def test_report_csv_binds_by_position(spark, scratch):
    from casepanel.operators import clean
    from casepanel.sources.reports import read_report_csv

    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    # Made-up export with CJK, dotted and repeated headers.
    with open(os.path.join(folder, "day.csv"), "w", encoding="utf-8") as fh:
        fh.write("日期,district,cases.new,cases.new,x,x,x,x,x,x,note,风险\n")
        fh.write("2022-03-31,North,2.9,102,21,,,,,,,high\n")
        fh.write("not-a-date,South,1,1,1,,,,,,,low\n")
    raw = read_report_csv(spark, folder)
    panel = clean.clean_panel(raw, keep=["source_file"]).collect()
    assert [(r.district, r.daily_new, r.cumulative, r.active, r.risk_level) for r in panel] == [
        ("North", 2, 102, 21, "high")
    ]
    assert panel[0].source_file.endswith("day.csv")
