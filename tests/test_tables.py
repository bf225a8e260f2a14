"""Catalog tables, checked appends and clustered rewrites."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sleighstream.plans.health import layer_sample, schema_table_counts
from sleighstream.sources.log import append_events, check_schema
from sleighstream.sources.tables import cluster_table, drop_schema, ensure_schema, use_schema, write_table

from .rows import event, frame


def test_append_checks_schema_and_leaves_log_unchanged(spark):
    log = os.path.join(tempfile.mkdtemp(prefix="run-"), "log")
    good = frame(spark, [event(), event()])
    append_events(good, log)
    with pytest.raises(ValueError):
        append_events(good.drop("committed_at"), log)
    with pytest.raises(ValueError):
        append_events(good.withColumn("num_gifts", F.col("num_gifts").cast("long")), log)
    with pytest.raises(ValueError):
        check_schema(good.withColumn("extra", F.lit(1)))
    append_events(good, log)
    assert spark.read.parquet(log).count() == 4


def test_tables_carry_comment_and_properties_and_are_counted(spark):
    ensure_schema(spark, "t_tables", "made-up schema for the test")
    use_schema(spark, "t_tables")
    base = tempfile.mkdtemp(prefix="run-")
    write_table(frame(spark, [event()] * 3), "`t_tables`.`a`", os.path.join(base, "a"),
                comment="three rows", properties={"quality": "test"})
    write_table(frame(spark, [event()]), "`t_tables`.`b`", os.path.join(base, "b"))
    props = {r[0]: r[1] for r in spark.sql("SHOW TBLPROPERTIES `t_tables`.`a`").collect()}
    assert props["quality"] == "test"
    counts = {r["table_name"]: r["row_count"] for r in schema_table_counts(spark, "t_tables").collect()}
    assert counts == {"a": 3, "b": 1}
    use_schema(spark, "default")
    drop_schema(spark, "t_tables")


def test_cluster_table_orders_files_by_time(spark):
    base = tempfile.mkdtemp(prefix="run-")
    rows = [event(timestamp=f"2026-12-24T{h:02d}:00:00", region=r) for h in range(24) for r in ("Asia", "Europe")]
    df = frame(spark, rows).select(
        F.col("timestamp").cast("timestamp").alias("delivery_timestamp"), "region", "city"
    )
    target = os.path.join(base, "clustered")
    cluster_table(df, ["delivery_timestamp", "region"], target, partitions=4)
    back = spark.read.parquet(target)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    spans = back.groupBy(F.input_file_name().alias("f")).agg(
        F.min("delivery_timestamp").alias("lo"), F.max("delivery_timestamp").alias("hi")
    ).orderBy("lo").collect()
    for a, b in zip(spans, spans[1:]):
        assert a["hi"] <= b["lo"]


def test_layer_sample_takes_newest(spark):
    rows = [event(timestamp=f"2026-12-24T{h:02d}:00:00") for h in range(10)]
    got = [r["timestamp"] for r in layer_sample(frame(spark, rows), "timestamp", 3).collect()]
    assert got == ["2026-12-24T09:00:00", "2026-12-24T08:00:00", "2026-12-24T07:00:00"]


def test_scans_and_preview(spark):
    from sleighstream.plans.health import preview
    from sleighstream.sources.log import scan_path, scan_table, stream_table

    base = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(base, "t")
    frame(spark, [event()] * 5).write.parquet(path)
    assert scan_path(spark, path).count() == 5
    assert preview(scan_path(spark, path), 2).count() == 2
    spark.sql(f"CREATE TABLE IF NOT EXISTS t_scan USING parquet LOCATION '{path}'")
    assert scan_table(spark, "t_scan").count() == 5
    assert stream_table(spark, "t_scan").isStreaming
    spark.sql("DROP TABLE t_scan")


def test_closed_windows_given_the_newest_event(spark):
    import datetime as dt

    from sleighstream.functions.timecols import to_micros
    from sleighstream.operators.enrich import refine
    from sleighstream.operators.rollups import SUMMARY_REALTIME, closed_windows, gold

    rows = [event(timestamp=f"2026-12-24T10:{m:02d}:00") for m in range(10)]
    rolled = gold(refine(frame(spark, rows)), SUMMARY_REALTIME)
    newest = to_micros(dt.datetime(2026, 12, 24, 10, 9))
    assert closed_windows(rolled, newest).count() == 4
    assert closed_windows(rolled, None).count() == 0


def test_replacing_refuses_managed_tables(spark):
    from sleighstream.sources.tables import define_table

    ensure_schema(spark, "t_managed")
    frame(spark, [event()]).write.saveAsTable("`t_managed`.`kept`")
    with pytest.raises(ValueError):
        define_table(spark, "`t_managed`.`kept`", frame(spark, [event()]).schema,
                     os.path.join(tempfile.mkdtemp(prefix="run-"), "x"), replace=True)
    assert spark.table("`t_managed`.`kept`").count() == 1
    ext = os.path.join(tempfile.mkdtemp(prefix="run-"), "ext")
    write_table(frame(spark, [event()] * 2), "`t_managed`.`ext`", ext)
    write_table(frame(spark, [event()] * 3), "`t_managed`.`ext`", ext + "2")
    assert spark.table("`t_managed`.`ext`").count() == 3


def test_layer_health_reports_unreadable_layers_and_continues(spark):
    from sleighstream.streaming.monitor import layer_health

    ok = frame(spark, [event()])
    layers = {
        "Full": lambda: ok,
        "Empty": lambda: ok.limit(0),
        "Missing": lambda: spark.read.parquet(os.path.join(tempfile.mkdtemp(prefix="run-"), "absent")),
        "After": lambda: ok,
    }
    got = [(r["layer"], r["row_count"], r["state"]) for r in layer_health(spark, layers).collect()]
    assert got == [("Full", 1, "ok"), ("Empty", 0, "warning"), ("Missing", None, "error"), ("After", 1, "ok")]


def test_stream_progress_lists_running_streams(spark):
    from sleighstream.sources.log import stream_path
    from sleighstream.streaming import pipeline
    from sleighstream.streaming.monitor import stream_progress

    log = os.path.join(tempfile.mkdtemp(prefix="run-"), "log")
    append_events(frame(spark, [event(), event(stop_index=1)]), log)
    layout = pipeline.new_layout(spark, "t-progress")
    queries = pipeline.start_all_layers(spark, log, layout, trigger="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        report = {r["name"]: r for r in stream_progress(spark, name_prefix=layout.schema).collect()}
    finally:
        for q in queries:
            q.stop()
    assert len(report) == 7
    assert report[layout.query_name("bronze_deliveries")]["recent_input_rows"] == 2
    assert all(r["is_active"] for r in report.values())
    assert stream_path(spark, log).isStreaming
