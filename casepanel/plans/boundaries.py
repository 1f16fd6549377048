"""Map queries: boundary files joined to the latest-day district figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casepanel.operators import geo, places
from casepanel.plans.reports import clean_panel, latest_active
from casepanel.sources.reports import table_path

BOUNDARIES = "boundary_files"


def boundary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, BOUNDARIES))


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shape per district name from the boundary files."""
    return geo.read_boundaries(boundary_table(spark, data_dir))


def boundary_file_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable boundary files and files with unnamed features."""
    return geo.boundary_file_errors(boundary_table(spark, data_dir))


def boundary_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-ready table: each shape with its district's latest active count."""
    return geo.boundary_map(read_boundaries(spark, data_dir), geo.heat_scale(latest_active(spark, data_dir)))


def unmatched_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day districts without shapes and shapes without latest-day data."""
    return geo.unmatched_districts(latest_active(spark, data_dir), read_boundaries(spark, data_dir))


def conform_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a district with one name for the place: its shape's, where there is one."""
    return places.conform_district_names(clean_panel(spark, data_dir), read_boundaries(spark, data_dir))
