"""Map operators: boundary shapes per district, the heat scale and the map table.

Districts are matched to shapes by exact name (no trimming, case or
Unicode normalisation), as the map does.  Joins are plain equi-joins on
the district name without hints: Spark's size estimates and adaptive
execution pick a broadcast only when the materialised side is small,
and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.sources.boundaries import boundary_features, parse_boundary_files


def read_boundaries(files: DataFrame) -> DataFrame:
    """One shape per district name from a table of boundary files.

    Unreadable files are skipped (see :func:`boundary_file_errors`), and
    features without a usable ``properties.name`` are dropped.  When a
    name occurs more than once, the feature from the most recently
    modified file wins, then the greatest path, then the later feature in
    the file.
    """
    feats = boundary_features(parse_boundary_files(files)).where(F.col("district").isNotNull())
    best = F.max_by(
        F.struct("geometry", "path"),
        F.struct("modified_at", "path", "pos"),
    )
    return feats.groupBy("district").agg(best.alias("b")).select(
        "district", F.col("b.geometry").alias("geometry"), F.col("b.path").alias("path")
    )


def boundary_file_errors(files: DataFrame) -> DataFrame:
    """Unreadable boundary files, and readable ones with unnamed features.

    ``unnamed_features`` is null for an unreadable file, else the number
    of features whose name is missing, null or held under another key.
    """
    parsed = parse_boundary_files(files)
    unnamed = F.size(F.filter("features", lambda f: f["properties"]["name"].isNull()))
    return (
        parsed.select(
            "file_id",
            "path",
            F.when(F.col("features").isNotNull(), unnamed).cast("long").alias("unnamed_features"),
        )
        .where(F.col("unnamed_features").isNull() | (F.col("unnamed_features") > 0))
    )


def heat_scale(active: DataFrame) -> DataFrame:
    """Colour scale of the active-cases map: scale maximum and each district's position.

    The maximum covers every district with data, shape or not; it is 1
    when that maximum is 0 or below.  It is a scalar subquery, so no
    window gathers the districts into one partition.
    """
    top = active.agg(F.max("active")).scalar()
    scale = F.when(top > 0, top).otherwise(F.lit(1).cast("long"))
    return active.select(
        "district",
        "active",
        scale.cast("long").alias("scale_max"),
        (F.greatest(F.col("active"), F.lit(0)).cast("double") / scale).alias("intensity"),
    )


def boundary_map(shapes: DataFrame, scale: DataFrame) -> DataFrame:
    """Each shape with its district's active count; unmatched shapes have nulls and ``has_data`` false."""
    joined = shapes.select("district", "geometry").join(
        scale.select("district", "active", "scale_max", "intensity", F.lit(True).alias("has_data")),
        on="district",
        how="left",
    )
    return joined.select(
        "district",
        "geometry",
        "active",
        F.coalesce(F.col("has_data"), F.lit(False)).alias("has_data"),
        "scale_max",
        "intensity",
    )


def unmatched_districts(active: DataFrame, shapes: DataFrame) -> DataFrame:
    """Latest-day districts without a shape (``no_shape``) and shapes without data (``no_data``)."""
    a = active.select("district")
    s = shapes.select("district")
    no_shape = a.join(s, on="district", how="left_anti").select("district", F.lit("no_shape").alias("side"))
    no_data = s.join(a, on="district", how="left_anti").select("district", F.lit("no_data").alias("side"))
    return no_shape.unionByName(no_data)
