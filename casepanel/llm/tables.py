"""The corpus tables in a data folder, and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def hashed_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """All ``rows``, or about ``bound`` of them chosen by a hash of ``key`` when there are more.

    The choice depends on the keys alone, so a recomputed task picks the same rows.
    """
    share = bound / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
