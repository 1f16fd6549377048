"""Streams: results after stops and restarts equal the batch results."""

from __future__ import annotations

from helpers import MONTH_EDGE, DIRTY, as_tuples, sheet

from casepanel.operators import clean, overview, trends
from casepanel.sources.reports import REPORT_SCHEMA, LINEAGE, bind_columns
from casepanel.streaming import reports as sr
from casepanel.streaming import views


def raw_rows(spark, rows, source):
    data = [
        (c0, c1, None if c2 is None else str(c2), None if c3 is None else str(c3), None if c4 is None else str(c4),
         None, None, None, None, None, None, c11, source, i + 2, None)
        for i, (c0, c1, c2, c3, c4, c11) in enumerate(rows)
    ]
    return spark.createDataFrame(data, REPORT_SCHEMA)


def test_rollup_stream_with_restart(spark, scratch):
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    waves = [raw_rows(spark, MONTH_EDGE[:3], "a"), raw_rows(spark, DIRTY, "b"), raw_rows(spark, MONTH_EDGE[3:], "c")]
    waves[0].coalesce(1).write.mode("append").parquet(landing)
    sr.run_to_end(sr.start_rollup(sr.report_stream(spark, landing, 1), store, ckpt))
    for w in waves[1:]:
        w.coalesce(1).write.mode("append").parquet(landing)
    sr.run_to_end(sr.start_rollup(sr.report_stream(spark, landing, 1), store, ckpt))
    # Running again with nothing new changes nothing.
    sr.run_to_end(sr.start_rollup(sr.report_stream(spark, landing, 1), store, ckpt))
    batch = waves[0].unionByName(waves[1]).unionByName(waves[2])
    panel = clean.clean_panel(bind_columns(batch, keep=LINEAGE)).select(*clean.PANEL_COLUMNS)
    rollup = sr.merged_rollup(spark, store)
    assert as_tuples(views.daily_trend(rollup)) == as_tuples(trends.daily_trend(panel))
    assert as_tuples(views.monthly_new(rollup)) == as_tuples(trends.monthly_new(panel))
    ov = views.overview(rollup).collect()[0]
    assert ov.latest_date.isoformat() == "2022-03-31" and ov.cum_top_district == "North"


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    raw_rows(spark, DIRTY, "b").coalesce(1).write.mode("append").parquet(landing)
    sr.run_to_end(sr.start_clean_sink(sr.report_stream(spark, landing), store, ckpt))
    # A replay of batch 0 (as after a crash before its commit) overwrites its own output.
    batch = spark.read.schema(REPORT_SCHEMA).parquet(landing)
    rows = clean.clean_panel(bind_columns(batch, keep=LINEAGE), keep=["source_file", "sheet_row"])
    from casepanel.sources.tables import write_batch

    write_batch(rows.select(*sr.SINK_COLUMNS), f"{store}/panel", 0)
    assert sr.sink_panel(spark, store).count() == 6
    assert sr.sink_quarantine(spark, store).count() == 2


def test_clean_sink_keeps_no_batch_in_memory(spark, scratch, monkeypatch):
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    batch = raw_rows(spark, DIRTY, "a")
    batch.write.parquet(landing)
    kept = []
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: kept.append(df) or df)
    sr.run_to_end(sr.start_clean_sink(sr.report_stream(spark, landing), store, ckpt))
    assert not kept
    assert sr.sink_panel(spark, store).count() + sr.sink_quarantine(spark, store).count() == len(DIRTY)


def test_sheet_helper_is_consistent(spark):
    assert sheet(spark, MONTH_EDGE).count() == 9


def test_compaction_keeps_results(spark, scratch):
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    for i, rows in enumerate([MONTH_EDGE[:3], DIRTY[:4], DIRTY[4:], MONTH_EDGE[3:]]):
        raw_rows(spark, rows, f"w{i}").coalesce(1).write.mode("append").parquet(landing)
    sr.run_to_end(sr.start_rollup(sr.report_stream(spark, landing, 1), store, ckpt, compact_every=2))
    batch = spark.read.schema(REPORT_SCHEMA).parquet(landing)
    panel = clean.clean_panel(bind_columns(batch, keep=LINEAGE)).select(*clean.PANEL_COLUMNS)
    assert as_tuples(views.daily_trend(sr.merged_rollup(spark, store))) == as_tuples(trends.daily_trend(panel))
    import os

    assert sorted(os.listdir(f"{store}/rollup/_commits")) == ["upto=1", "upto=3"]


def test_workbook_stream_equals_batch_ingest(spark, scratch):
    import datetime as dt

    from xlsx import header, workbook

    from casepanel.plans.workbooks import clean_workbook_rows
    from casepanel.sources.workbooks import decode_workbooks, unreadable_files, workbook_rows

    good = workbook({1: header(12), 2: {0: ("date", 44651), 1: "North", 2: 3, 3: 9, 4: 2, 11: "low"}})
    narrow = workbook({1: header(5), 2: {0: ("inline", "2022-3-30"), 1: "South", 2: "2.5", 3: 4, 4: 1}})
    files = [("a.xlsx", good), ("b.xlsx", b"truncated"), ("c.xlsx", narrow)]
    schema = "file_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, length BIGINT, content BINARY"
    table = spark.createDataFrame(
        [(i, p, dt.datetime(2022, 4, 1 + i), len(c), c) for i, (p, c) in enumerate(files)], schema
    )
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    for i in range(len(files)):
        table.where(table.file_id == i).coalesce(1).write.mode("append").parquet(landing)
    sr.run_to_end(sr.start_workbook_ingest(sr.workbook_stream(spark, landing, 1), store, ckpt))
    decoded = decode_workbooks(table)
    want = sorted(as_tuples(clean_workbook_rows(workbook_rows(decoded))))
    assert sorted(as_tuples(sr.ingested_workbooks(spark, store))) == want
    assert as_tuples(sr.unreadable_arrivals(spark, store)) == as_tuples(unreadable_files(decoded))
    assert [r.risk_level for r in sr.ingested_workbooks(spark, store).orderBy("path").collect()] == ["low", ""]


def test_workbook_stream_over_a_folder_of_files(spark, scratch):
    import os

    from xlsx import header, workbook

    folder, store, ckpt = f"{scratch}/books", f"{scratch}/store", f"{scratch}/ckpt"
    os.makedirs(folder)
    books = {
        "d1.xlsx": {1: header(12), 2: {0: ("date", 44651), 1: "North", 2: 1, 3: 9, 4: 2, 11: "low"}},
        "d2.xlsx": {1: header(4), 2: {0: ("date", 44652), 1: "South", 2: 2, 3: 5}},
    }
    for name, rows in books.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(workbook(rows))
    sr.run_to_end(sr.start_workbook_ingest(sr.workbook_stream(spark, folder, 1, fmt="binaryFile"), store, ckpt))
    got = sorted((os.path.basename(r.path), r.district, r.active, r.risk_level) for r in sr.ingested_workbooks(spark, store).collect())
    assert got == [("d1.xlsx", "North", 2, "low"), ("d2.xlsx", "South", 0, "")]


def test_stateful_rollup_with_restart(spark, scratch):
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    waves = [raw_rows(spark, DIRTY[:4], "a"), raw_rows(spark, MONTH_EDGE, "b"), raw_rows(spark, DIRTY[4:], "c")]
    waves[0].coalesce(1).write.mode("append").parquet(landing)
    sr.run_to_end(sr.start_rollup_stateful(sr.report_stream(spark, landing, 1), store, ckpt))
    for w in waves[1:]:
        w.coalesce(1).write.mode("append").parquet(landing)
    sr.run_to_end(sr.start_rollup_stateful(sr.report_stream(spark, landing, 1), store, ckpt))
    batch = waves[0].unionByName(waves[1]).unionByName(waves[2])
    panel = clean.clean_panel(bind_columns(batch, keep=LINEAGE)).select(*clean.PANEL_COLUMNS)
    rollup = sr.stateful_rollup(spark, store)
    assert as_tuples(views.daily_trend(rollup)) == as_tuples(trends.daily_trend(panel))
    assert sorted(as_tuples(views.district_latest(rollup))) == sorted(
        as_tuples(views.district_latest(overview.panel_rollup(panel)))
    )
