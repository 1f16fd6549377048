"""Where jobs keep their intermediate and output tables.

Jobs that cut lineage or write tables use the shared folder named by the
session's ``spark.checkpoint.dir`` (or the checkpoint folder already set
on the SparkContext), so every executor can read what another wrote and
a lost executor's work is recomputed or reread, never lost.  Only when a
session has neither is a fresh local folder set, and only in local mode;
on a cluster it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="casepanel-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/casepanel/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint root and read it back.

    Used for reused intermediates (such as the panel roll-up) that several
    branches of one result read: the input is scanned once, every branch
    reads the compact columnar table, and the lineage is cut, so a lost
    executor never forces a rescan of the raw input.  Parquet rather than
    an RDD checkpoint: it is written in a single pass and read back
    vectorised.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
