"""Connected components of a table of links, by smallest-label spreading with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, class_id)`` for every id in ``links(a, b)``; a class is named by its smallest id.

    Each turn takes the smallest label among neighbours, then the label of that label, so long
    chains shrink quickly.  Labels are written to the shared checkpoint folder each turn; nothing is
    collected but the count of changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("class_id")))
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("class_id").alias("near"))
        lower = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("class_id").alias("before"), F.least("class_id", "near").alias("label")
        )
        parents = labels.select(F.col("id").alias("parent"), F.col("class_id").alias("above"))
        moved = materialize(
            lower.join(parents, F.col("label") == F.col("parent"), "left").select(
                "id", F.least("label", "above").alias("class_id"), "before"
            )
        )
        labels = moved.select("id", "class_id")
        if moved.where("class_id <> before").isEmpty():
            return labels
