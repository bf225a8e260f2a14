"""Windows, batch vs stream, lateness, restarts and full refresh."""

import datetime as dt
import os
import tempfile

from sleighstream.operators.enrich import refine
from sleighstream.operators.rollups import (
    GOLD_TABLES,
    OVERALL_PROGRESS,
    SUMMARY_REALTIME,
    gold,
    gold_batch,
)
from sleighstream.sources.log import append_events, read_table
from sleighstream.streaming import pipeline

from .conftest import assert_same_rows, folder
from .rows import event, frame


def _scratch():
    return tempfile.mkdtemp(prefix="run-")


def _ts(minute, second=0, micro=0):
    return (dt.datetime(2026, 12, 24, 10, 0) + dt.timedelta(minutes=minute, seconds=second, microseconds=micro)).strftime(
        "%Y-%m-%dT%H:%M:%S.%f"
    )


def test_window_edges_are_half_open(spark):
    rows = [event(timestamp=_ts(0, 59, 999999)), event(timestamp=_ts(1)), event(timestamp=_ts(30))]
    g = gold(refine(frame(spark, rows)), SUMMARY_REALTIME).orderBy("window_start").collect()
    assert [r["total_deliveries"] for r in g] == [1, 1, 1]
    assert g[0]["window_end"] == g[1]["window_start"]


def test_batch_gold_keeps_only_closed_windows(spark):
    rows = [event(timestamp=_ts(m)) for m in (0, 1, 2, 10)]
    g = gold_batch(refine(frame(spark, rows)), SUMMARY_REALTIME)
    # Newest event at minute 10: windows ending at or before minute 5 are closed.
    assert sorted(r["window_start"].minute for r in g.collect()) == [0, 1, 2]
    empty = gold_batch(refine(frame(spark, rows)).limit(0), SUMMARY_REALTIME)
    assert empty.count() == 0


def test_same_id_twice_counts_twice(spark):
    rows = [event(), event(), event(timestamp=_ts(20))]
    g = gold_batch(refine(frame(spark, rows)), SUMMARY_REALTIME).collect()
    assert g[0]["total_deliveries"] == 2 and g[0]["unique_cities_visited"] == 1


def test_stream_equals_batch_on_the_event_log(spark):
    path = folder("sf0.01")
    layout = pipeline.new_layout(spark, "t-stream")
    pipeline.run_all_layers(spark, path, layout, name_pattern="delivery_events.parquet")
    silver = refine(read_table(spark, path, "delivery_events"))
    for table in GOLD_TABLES:
        streamed = spark.table(layout.table(table.name)).drop("calculated_at")
        batch = gold_batch(silver, table).drop("calculated_at")
        assert_same_rows(streamed.toPandas(), batch.toPandas())
    bronze = spark.table(layout.table(pipeline.BRONZE))
    assert bronze.count() == read_table(spark, path, "delivery_events").count()
    props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {layout.table(pipeline.BRONZE)}").collect()}
    assert props.get("quality") == "bronze"


def test_late_rows_drop_only_after_their_window_closed(spark):
    """Arrivals in separate runs; each run ends by applying the newest watermark."""
    log = os.path.join(_scratch(), "log")
    layout = pipeline.new_layout(spark, "t-late")
    batches = [
        [event(timestamp=_ts(0, 10)), event(timestamp=_ts(0, 20))],
        [event(timestamp=_ts(5, 30))],  # watermark 10:00:30, window 10:00 still open
        [event(timestamp=_ts(0, 40), delivery_id="late-accepted")],
        [event(timestamp=_ts(10, 30))],  # watermark 10:05:30 closes window 10:00
        [event(timestamp=_ts(0, 50), delivery_id="late-dropped"), event(timestamp=_ts(5, 10))],
        [event(timestamp=_ts(30))],  # watermark 10:25 closes 10:05 and 10:10
    ]
    for rows in batches:
        append_events(frame(spark, rows), log)
        q = pipeline.start_gold_from_source(spark, log, layout, SUMMARY_REALTIME)
        pipeline.run_to_completion([q])
    table = spark.table(layout.table(SUMMARY_REALTIME.name))
    out = {r["window_start"].minute: r["total_deliveries"] for r in table.collect()}
    assert out == {0: 3, 5: 2, 10: 1}


def test_restart_writes_every_source_row_once(spark):
    log = os.path.join(_scratch(), "log")
    layout = pipeline.new_layout(spark, "t-restart")
    first = [event(stop_index=i, timestamp=_ts(i)) for i in range(5)] + [event(stop_index=0, timestamp=_ts(0))]
    append_events(frame(spark, first), log)
    pipeline.run_bronze_silver(spark, log, layout)
    pipeline.run_bronze_silver(spark, log, layout)
    assert spark.table(layout.table(pipeline.BRONZE)).count() == 6
    append_events(frame(spark, [event(stop_index=9, timestamp=_ts(9)), event(status="lost")]), log)
    pipeline.run_bronze_silver(spark, log, layout)
    assert spark.table(layout.table(pipeline.BRONZE)).count() == 8
    assert spark.table(layout.table(pipeline.SILVER)).count() == 7


def test_rebuild_replaces_earlier_contents(spark):
    log_a = os.path.join(_scratch(), "a")
    log_b = os.path.join(_scratch(), "b")
    append_events(frame(spark, [event(timestamp=_ts(m)) for m in range(3)]), log_a)
    append_events(frame(spark, [event(timestamp=_ts(m)) for m in range(20)]), log_b)
    layout = pipeline.new_layout(spark, "t-rebuild")
    pipeline.run_all_layers(spark, log_a, layout)
    _, counts = pipeline.rebuild_all_layers(spark, log_b, layout.schema)
    got = {r["table_name"]: r["row_count"] for r in counts.collect()}
    assert got["bronze_deliveries"] == 20 and got["silver_deliveries"] == 20
    assert got["gold_delivery_summary_realtime"] == 14
    assert got[OVERALL_PROGRESS.name] == 1
    assert spark.table(f"`{layout.schema}`.`bronze_deliveries`").count() == 20


def test_complete_mode_rewrites_open_windows_and_late_rows_are_reported(spark):
    from sleighstream.streaming.monitor import late_rows

    log = os.path.join(_scratch(), "log")
    append_events(frame(spark, [event(timestamp=_ts(0)), event(timestamp=_ts(3))]), log)
    layout = pipeline.new_layout(spark, "t-complete")
    silver = refine(spark.readStream.schema(read_table(spark, folder("sf0.001"), "delivery_events").schema).parquet(log))
    q = pipeline.start_gold(spark, layout, SUMMARY_REALTIME, silver=silver, output_mode="complete")
    pipeline.run_to_completion([q])
    # Complete mode writes open windows too.
    assert spark.table(layout.table(SUMMARY_REALTIME.name)).count() == 2

    late_log = os.path.join(_scratch(), "late")
    late_layout = pipeline.new_layout(spark, "t-late-count")
    for rows in ([event(timestamp=_ts(10))], [event(timestamp=_ts(0))]):
        append_events(frame(spark, rows), late_log)
        q = pipeline.start_gold_from_source(spark, late_log, late_layout, SUMMARY_REALTIME)
        pipeline.run_to_completion([q])
    assert late_rows(q) == 1
