"""Stores that are replaced as a whole, with the old one readable until the new one is complete.

A store is a folder.  Each refresh writes a folder of its own under ``_versions`` and then adds one
line to ``_published``, which makes it the version that readers get.  A refresh that stops midway has
added no line, so readers keep the version before, and no table is ever missing or mixed.  Earlier
versions stay on disk: a running query can finish on the one it began with, and an old one can be
published again.  A store written without versions is read where it lies.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.sources.tables import missing_as_empty

VERSIONS_SCHEMA = "version BIGINT, folder STRING, published_at TIMESTAMP"


def published_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every published version of a store: its number, folder and time."""
    return missing_as_empty(spark, VERSIONS_SCHEMA, lambda: spark.read.schema(VERSIONS_SCHEMA).json(f"{store}/_published"))


def _latest(marks: DataFrame) -> tuple[int, str | None]:
    """Number and folder of the last version.  Of two published at once under one number, one is taken by all."""
    last = marks.agg(F.max(F.struct("version", "folder")).alias("v")).first().v
    return (0, None) if last is None else (last.version, last.folder)


def current_folder(spark: SparkSession, store: str, version: int | None = None) -> str:
    """The folder that holds the store's tables now, or in an earlier ``version``."""
    marks = published_versions(spark, store)
    _, folder = _latest(marks if version is None else marks.where(F.col("version") == version))
    if folder is None and version is not None:
        raise ValueError(f"{store} has no version {version}")
    return store if folder is None else f"{store}/{folder}"


def _publish_folder(spark: SparkSession, store: str, folder: str) -> int:
    version = _latest(published_versions(spark, store))[0] + 1
    mark = spark.range(1).select(
        F.lit(version).alias("version"), F.lit(folder).alias("folder"), F.current_timestamp().alias("published_at")
    )
    mark.write.mode("append").json(f"{store}/_published")
    return version


def publish(spark: SparkSession, store: str, write: Callable[[str], None]) -> int:
    """Let ``write`` fill a new folder, then make it the store's current version; returns its number."""
    folder = f"_versions/{uuid.uuid4().hex[:12]}"
    write(f"{store}/{folder}")
    return _publish_folder(spark, store, folder)


def restore(spark: SparkSession, store: str, version: int) -> int:
    """Publish an earlier version again, under a new number."""
    return _publish_folder(spark, store, current_folder(spark, store, version).removeprefix(f"{store}/"))
