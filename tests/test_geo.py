"""Boundary files, the heat scale and the map table ."""

from __future__ import annotations

import json

from helpers import MONTH_EDGE, as_tuples, sheet

from casepanel.operators import clean, geo, snapshot

SCHEMA = "file_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, body STRING"


def poly(x: float) -> dict:
    return {"type": "Polygon", "coordinates": [[[x, 0], [x + 1, 0], [x + 1, 1], [x, 0]]]}


def collection(features: list[tuple]) -> str:
    feats = [{"type": "Feature", "properties": props, "geometry": geom} for props, geom in features]
    return json.dumps({"type": "FeatureCollection", "features": feats})


def files(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [(i, p, dt.datetime(2020, 1, 1 + i), b) for i, (p, b) in enumerate(rows)], SCHEMA
    )


def active_fx1(spark):
    snap = snapshot.latest_snapshot(clean.clean_panel(sheet(spark, MONTH_EDGE)))
    return snapshot.district_figures(snap).select("district", "active")


def test_boundary_map_shapes(spark):
    multi = {"type": "MultiPolygon", "coordinates": [poly(5)["coordinates"]]}
    body = collection([({"name": "North"}, poly(0)), ({"name": "West"}, multi), ({"name": "Island"}, poly(9))])
    shapes = geo.read_boundaries(files(spark, [("a.geojson", body)]))
    out = geo.boundary_map(shapes, geo.heat_scale(active_fx1(spark))).orderBy("district")
    got = [(r.district, r.active, r.has_data, r.scale_max, r.intensity) for r in out.collect()]
    assert got == [("Island", None, False, None, None), ("North", 9, True, 12, 0.75), ("West", 4, True, 12, 4 / 12)]
    geom = json.loads(out.where("district = 'West'").first().geometry)
    assert geom == multi


def test_all_zero_scale(spark):
    zeros = spark.createDataFrame([("A", 0), ("B", 0)], "district string, active long")
    assert as_tuples(geo.heat_scale(zeros).orderBy("district")) == [("A", 0, 1, 0.0), ("B", 0, 1, 0.0)]


def test_latest_file_wins_and_errors(spark):
    old = collection([({"name": "North"}, poly(0)), ({"NAME": "Lost"}, poly(1)), ({"name": None}, poly(2))])
    new = collection([({"name": "North"}, poly(7)), ({"name": "North "}, None)])
    bad = '{"type":"FeatureCollection","features":[{"type":"Feature"'
    table = files(spark, [("old.geojson", old), ("revision.geojson", new), ("bad.geojson", bad)])
    shapes = {r.district: r for r in geo.read_boundaries(table).collect()}
    assert set(shapes) == {"North", "North "}
    assert shapes["North"].path == "revision.geojson" and shapes["North "].geometry is None
    errors = {r.path: r.unnamed_features for r in geo.boundary_file_errors(table).collect()}
    assert errors == {"old.geojson": 2, "bad.geojson": None}


def test_unmatched_districts(spark):
    body = collection([({"name": "North"}, poly(0)), ({"name": "Outer Isle"}, poly(3))])
    shapes = geo.read_boundaries(files(spark, [("a.geojson", body)]))
    got = sorted(as_tuples(geo.unmatched_districts(active_fx1(spark), shapes)))
    assert got == [("Outer Isle", "no_data"), ("South", "no_shape"), ("West", "no_shape")]
