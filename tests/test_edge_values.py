"""Values at the edge of what the tables may hold."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from casepanel import session
from casepanel.functions.dates import parse_report_date, parse_report_ts
from casepanel.functions.numbers import coerce_count
from casepanel.operators import clean, geo, overview, payloads, snapshot
from casepanel.plans import jobs
from casepanel.sources import tables
from casepanel.sources.reports import bind_roles
from pyspark.sql import functions as F
from helpers import as_tuples, plan_text

PANEL = "report_date DATE, district STRING, daily_new BIGINT, cumulative BIGINT, active BIGINT, risk_level STRING"
DAY, BEFORE = dt.date(2022, 3, 31), dt.date(2022, 3, 30)
SMALLEST = -(2**63)


def test_dates_with_a_line_break_are_rejected(spark):
    rows = spark.createDataFrame([("2022-03-31 10:00:00\n",), ("2022-03-31\n",), ("2022-03-31",)], "t STRING")
    assert as_tuples(rows.select(parse_report_date("t"))) == [(None,), (None,), (DAY,)]


@pytest.mark.parametrize(
    ("text", "count"),
    [
        ("2.9999999999999999999", 2),
        ("9223372036854775807.99999999999999999999", 2**63 - 1),
        ("-9223372036854775808", SMALLEST),
        ("9223372036854775808", 0),
        (".5", 0),
        ("-1.7", -1),
        ("1.29e1", 12),
        ("2.9999999999999999999e0", 2),
        ("29999999999999999999e-19", 2),
        ("-.00000000000000000000199e22", -19),
        ("92233720368547758079e-1", 2**63 - 1),
        ("1e-99999999999", 0),
        ("7e99999999999", 0),
        ("0e99999999999", 0),
    ],
)
def test_counts_truncate_whatever_the_fraction(spark, text, count):
    assert as_tuples(spark.createDataFrame([(text,)], "t STRING").select(coerce_count("t"))) == [(count,)]


def test_sheets_with_their_own_date_formats_and_column_order(spark):
    raw = spark.createDataFrame(
        [("x", "4", "31/03/2022", "A", "9"), ("x", "5", "30.03.2022 02:30", "B", "8"), ("x", "6", "2022-03-31", "C", "7")],
        ["note", "new.cases", "date", "file", "total"],
    )
    bound = bind_roles(raw, {"report_date": 2, "district": 3, "daily_new": 1, "cumulative": 4}, keep=["file"])
    formats = ["dd/MM/yyyy", "dd.MM.yyyy HH:mm"]
    panel = clean.clean_panel(bound, keep=["file"], date_formats=formats)
    assert as_tuples(panel.orderBy("district")) == [("A", DAY, "A", 4, 9, 0, ""), ("B", BEFORE, "B", 5, 8, 0, "")]
    assert as_tuples(clean.rejected_rows(raw, "date", formats).select("file")) == [("C",)]
    with pytest.raises(ValueError, match="missing"):
        bind_roles(raw, {"report_date": 2})


def test_own_date_formats_ignore_clock_changes_and_reject_padding(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = spark.createDataFrame([("27/03/2022 02:30",), ("27/03/2022 02:30 ",), (None,), ("31/12/1969 23:00",)], "t STRING")
        found = as_tuples(rows.select(parse_report_ts("t", ["dd/MM/yyyy HH:mm"])))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [(dt.datetime(2022, 3, 27, 2, 30),), (None,), (None,), (dt.datetime(1969, 12, 31, 23),)]


def test_smallest_count_can_be_ranked(spark):
    rows = [(DAY, "A", 1, SMALLEST, SMALLEST, "low"), (DAY, "B", 1, 3, -2, "low")]
    panel = spark.createDataFrame(rows, PANEL)
    figures = snapshot.district_figures(panel)
    assert as_tuples(snapshot.leader(figures.where("district = 'A'"), "active", "d", "v")) == [("A", SMALLEST)]
    assert as_tuples(snapshot.leader(figures, "cumulative", "d", "v")) == [("B", 3)]
    packed = payloads.district_active_payload(snapshot.latest_date(panel), figures).first()
    assert packed.districts == ["B", "A"]
    low = overview.overview(panel.where("district = 'A'")).first()
    assert (low.active_top_district, low.active_top_value) == ("A", SMALLEST)


def test_headline_rollup_keeps_districts_of_the_latest_day_only(spark):
    rows = [(BEFORE, f"D{i}", 1, 1, 1, "low") for i in range(50)] + [(DAY, "A", 2, 9, 4, "low"), (DAY, "B", 3, 8, 5, "mid")]
    panel = spark.createDataFrame(rows, PANEL)
    assert overview.headline_rollup(panel).count() == 3
    assert as_tuples(overview.overview_from_rollup(overview.headline_rollup(panel))) == as_tuples(overview.overview(panel))


def test_stored_overview_reads_one_day_for_latest_figures(spark, scratch):
    rows = [(BEFORE, "A", 1, 1, 1, "low"), (DAY, "A", 2, 9, 4, "low"), (DAY, "B", 3, 8, 5, "mid")]
    panel = spark.createDataFrame(rows, PANEL)
    tables.write_day_partitioned(panel, f"{scratch}/panel")
    stored = tables.read_table(spark, f"{scratch}/panel", jobs.PANEL_SCHEMA)
    assert as_tuples(overview.stored_overview(stored)) == as_tuples(overview.overview(panel))
    plan = plan_text(snapshot.latest_snapshot(stored))
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert any("report_date" in line and "ubquery" in line for line in filters)


# Made-up file bodies: all but the first are deliberately not valid JSON of one object.
BODY = '{"features":[{"properties":{"name":"A"},"geometry":{"type":"Polygon","coordinates":[]}}]}'


@pytest.mark.parametrize("body", [BODY + " junk", BODY + BODY, BODY + "," + BODY, BODY.replace('"', "'"), BODY[:-3], ""])
def test_boundary_bodies_must_be_one_object(spark, body):
    rows = [(1, "good", dt.datetime(2022, 1, 1), BODY), (2, "bad", dt.datetime(2022, 1, 2), body)]
    files = spark.createDataFrame(rows, "file_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, body STRING")
    assert as_tuples(geo.boundary_file_errors(files)) == [(2, "bad", None)]
    assert as_tuples(geo.read_boundaries(files).select("district", "path")) == [("A", "good")]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_compaction_can_be_replayed(spark, scratch, adaptive):
    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def total():
        return as_tuples(tables.read_merged(spark, table, "k STRING, n BIGINT", merge))

    table, before = f"{scratch}/t", spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        for batch, n in enumerate((1, 2, 4)):
            tables.write_batch(spark.createDataFrame([("a", n)], "k STRING, n BIGINT"), table, batch)
        for _ in range(2):  # the second call stands for a restart that replays the batch
            tables.compact(spark, table, "k STRING, n BIGINT", merge, 1)
            assert total() == [("a", 7)]
        tables.compact(spark, table, "k STRING, n BIGINT", merge, 2)
        tables.compact(spark, table, "k STRING, n BIGINT", merge, 1)
        assert total() == [("a", 7)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_cluster_without_shared_folder_is_an_error():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf = {}
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())


def test_workbook_job_without_valid_rows_gives_an_empty_table(spark, scratch):
    from casepanel.plans.workbooks import ingest_workbooks_job

    schema = "file_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, length BIGINT, content BINARY"
    spark.createDataFrame([(1, "bad.xlsx", None, 3, b"bad")], schema).write.parquet(os.path.join(scratch, "sheet_files.parquet"))
    assert ingest_workbooks_job(spark, scratch, f"{scratch}/out").count() == 0
