"""Chart payloads: ordered rows packed into one row of position-aligned lists.

Packing uses one ``collect_list`` of structs whose first field is the
sort key, then ``sort_array``; separate ``collect_list`` calls would not
keep the lists aligned.  A payload is one row by definition, so its
lists hold one entry per day, month, level or district; the inputs are
already aggregated and partially collected per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casepanel.functions.dates import iso_date


def pack(df: DataFrame, order: list[Column], fields: dict[str, Column]) -> DataFrame:
    """One row of aligned arrays, one array per entry of ``fields``, sorted by ``order``."""
    items = F.struct(
        *[o.alias(f"_k{i}") for i, o in enumerate(order)],
        *[c.alias(name) for name, c in fields.items()],
    )
    packed = df.agg(F.sort_array(F.collect_list(items)).alias("_items"))
    return packed.select(*[F.col("_items")[name].alias(name) for name in fields])


def trend_payload(daily: DataFrame) -> DataFrame:
    """Dates (``yyyy-MM-dd``), new and cumulative cases as aligned lists."""
    return pack(
        daily,
        [F.col("report_date")],
        {
            "dates": iso_date("report_date"),
            "daily_new": F.col("daily_new").cast("long"),
            "cumulative": F.col("cumulative").cast("long"),
        },
    )


def monthly_payload(monthly: DataFrame) -> DataFrame:
    """Months and their new cases as aligned lists."""
    return pack(monthly, [F.col("month")], {"months": F.col("month"), "values": F.col("new_cases").cast("long")})


def risk_payload(dist: DataFrame) -> DataFrame:
    """Risk levels and their row counts as aligned lists, level ascending."""
    return pack(dist, [F.col("level")], {"levels": F.col("level"), "values": F.col("count").cast("long")})


def ranked_payload(top: DataFrame, measure: str) -> DataFrame:
    """Districts and values of a ranked top-k, in rank order."""
    return pack(top, [F.col("rank")], {"districts": F.col("district"), "values": F.col(measure).cast("long")})


def district_active_payload(latest: DataFrame, figures: DataFrame) -> DataFrame:
    """The map payload: statistics day and every district's active count, no limit.

    One row when there is a latest day, otherwise none.
    """
    packed = pack(
        figures,
        [F.bitwise_not(F.col("active")), F.col("district")],
        {"districts": F.col("district"), "values": F.col("active").cast("long")},
    )
    # Two one-row frames (the day, the lists) are stacked and folded by one aggregate,
    # each column taken from the row that carries it, instead of joining them.
    stat = latest.select(
        iso_date("latest_date").alias("stat_date"),
        F.lit(None).cast("array<string>").alias("districts"),
        F.lit(None).cast("array<bigint>").alias("values"),
    )
    lists = packed.select(F.lit(None).cast("string").alias("stat_date"), "districts", "values")
    folded = stat.unionByName(lists).agg(
        F.max("stat_date").alias("stat_date"),
        F.max_by("districts", F.col("districts").isNotNull()).alias("districts"),
        F.max_by("values", F.col("values").isNotNull()).alias("values"),
    )
    return folded.where(F.col("stat_date").isNotNull())


# Document shape of each chart route: (label list, value list).
ROUTE_LISTS = {
    "district_cumulative_top": ("districts", "values"),
    "district_daily_latest": ("districts", "values"),
    "monthly_new": ("months", "values"),
    "district_active_distribution": ("districts", "values"),
    "risk_distribution": ("levels", "values"),
}


def unpack_payloads(docs: DataFrame) -> DataFrame:
    """Chart documents ``(route, payload)`` back into ``(route, position, label, value)`` records.

    Each document is parsed with the schema of its lists and zipped
    position by position; empty lists and empty documents give no rows.
    """
    schema = T.StructType(
        [
            T.StructField("districts", T.ArrayType(T.StringType())),
            T.StructField("months", T.ArrayType(T.StringType())),
            T.StructField("levels", T.ArrayType(T.StringType())),
            T.StructField("values", T.ArrayType(T.LongType())),
        ]
    )
    parsed = docs.where(F.col("route").isin(list(ROUTE_LISTS))).select(
        "route", F.from_json("payload", schema).alias("d")
    )
    labels = F.coalesce(F.col("d.districts"), F.col("d.months"), F.col("d.levels"), F.array().cast("array<string>"))
    values = F.coalesce(F.col("d.values"), F.array().cast("array<bigint>"))
    zipped = parsed.select("route", F.arrays_zip(labels.alias("label"), values.alias("value")).alias("z"))
    return zipped.select("route", F.posexplode("z").alias("position", "item")).select(
        "route",
        F.col("position").cast("int").alias("position"),
        F.col("item.label").alias("label"),
        F.col("item.value").alias("value"),
    )
