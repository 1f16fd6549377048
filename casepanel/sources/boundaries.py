"""District boundary files (GeoJSON FeatureCollections) as a dimension table.

A boundary table has one row per file: ``file_id, path, modified_at,
body``.  :func:`read_geojson_folder` builds that table from a folder of
files; :func:`boundary_features` parses the bodies on the executors with
Spark's JSON reader.  Geometry is kept as JSON text, which fits Polygon
and MultiPolygon alike, and is never decoded by Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A FeatureCollection's features as JSON text, so that an odd one cannot spoil the others.
FEATURES_SCHEMA = "features array<string>"
# Only the parts of a feature the map needs.
FEATURE_SCHEMA = "properties map<string,string>, geometry string"


def read_geojson_folder(spark: SparkSession, path: str) -> DataFrame:
    """A folder of GeoJSON files as ``(file_id, path, modified_at, body)``, one row per file."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("body"),
    )


def parse_boundary_files(files: DataFrame) -> DataFrame:
    """Each file with its parsed feature list; ``features`` is null for unreadable bodies.

    A body is unreadable when it is not valid JSON, or is not an object
    with a ``features`` list (a truncated file, for instance).
    """
    # As the one item of a list, a body with anything after its object is not valid JSON.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<{FEATURES_SCHEMA.replace(' ', ':', 1)}>>", strict)
    features = F.when(F.size(whole) == 1, whole[0]["features"])
    return files.select(
        "file_id",
        "path",
        "modified_at",
        F.transform(features, lambda f: F.from_json(f, FEATURE_SCHEMA)).alias("features"),
    )


def boundary_features(parsed: DataFrame) -> DataFrame:
    """One row per feature of a readable file: position, name (may be null) and geometry."""
    return parsed.where(F.col("features").isNotNull()).select(
        "file_id",
        "path",
        "modified_at",
        F.posexplode("features").alias("pos", "f"),
    ).select(
        "file_id",
        "path",
        "modified_at",
        "pos",
        F.col("f.properties")["name"].alias("district"),
        F.col("f.geometry").alias("geometry"),
    )
