"""Stored tables: day-partitioned panels and batch-keyed tables.

A batch-keyed table is a folder with one sub-folder per batch,
``batch_id=<n>``.  Writing a batch overwrites only its own sub-folder, so
replaying a batch after a failure (as a restarted stream or job does)
rewrites the same rows instead of adding them twice.  Readers see the
union of the batches; tables with keys reduce them on read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_day_partitioned(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a panel table partitioned by ``report_date``.

    Rows are brought together by day first, so a task does not write a
    small file into every day's folder.  Adaptive execution then sizes the
    tasks: it joins small days and splits a day that holds a large share
    of the rows.  The input is read once, with no sampling pass.
    """
    clustered = df.hint("rebalance", F.col("report_date"))
    clustered.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("report_date").parquet(path)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch of a batch-keyed table, replacing any earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet table with a declared schema; empty when nothing was written yet."""
    return missing_as_empty(spark, schema, lambda: spark.read.schema(schema).parquet(path))


def missing_as_empty(spark: SparkSession, schema: str, read: Callable[[], DataFrame]) -> DataFrame:
    """What ``read`` gives, or no rows when its path does not exist."""
    try:
        return read()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches of a batch-keyed table, with their ``batch_id``."""
    return read_table(spark, table, f"{schema}, batch_id BIGINT").withColumn("batch_id", F.col("batch_id").cast("long"))


# Compaction of batch-keyed tables whose rows merge by key (sums, maxima, latest versions).
# A snapshot folder holds the merged rows of batches 0..n.  Every attempt writes a folder of its own, and
# the snapshot counts once its marker ``_commits/upto=<n>`` names that folder: a stop or a replay never
# touches a folder that readers, or the merge itself, are using.  Readers merge the latest committed
# snapshot with the batches after it, so a read touches a bounded number of folders.


def _latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Last batch and folder of the latest committed snapshot."""
    marks = read_table(spark, f"{table}/_commits", "folder STRING, upto BIGINT")
    upto, folder = marks.agg(F.max("upto"), F.max_by("folder", "upto")).first()
    return None if upto is None else (int(upto), folder)


def read_merged(spark: SparkSession, table: str, schema: str, merge, upto: int | None = None) -> DataFrame:
    """A batch-keyed table reduced by ``merge``: latest committed snapshot plus later batches.

    With ``upto``, batches after that one are left out (unless a snapshot already covers them).
    """
    base = _latest_snapshot(spark, table)
    batches = read_batches(spark, table, schema)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    if base is None:
        return merge(batches.drop("batch_id"))
    later = batches.where(F.col("batch_id") > base[0]).drop("batch_id")
    return merge(spark.read.schema(schema).parquet(f"{table}/_snapshots/{base[1]}").unionByName(later))


def compact(spark: SparkSession, table: str, schema: str, merge, batch_id: int) -> None:
    """Write the merged rows of batches up to ``batch_id`` as a snapshot, then commit it.

    Does nothing when a committed snapshot covers the batch, as after a restart that replays it.
    """
    base = _latest_snapshot(spark, table)
    if base is not None and base[0] >= batch_id:
        return
    folder = f"upto-{batch_id}-{uuid.uuid4().hex[:12]}"
    read_merged(spark, table, schema, merge, upto=batch_id).write.parquet(f"{table}/_snapshots/{folder}")
    mark = spark.createDataFrame([(folder,)], "folder STRING")
    mark.write.mode("overwrite").parquet(f"{table}/_commits/upto={batch_id}")
