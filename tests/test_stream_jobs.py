"""Streams that are cut into batches, stopped and resumed, and the dashboard refreshed from stored tables."""

import random

import pytest
from pyspark.sql import functions as F

from sleighstream.operators.enrich import validated
from sleighstream.operators.quality import delivery_rules, quality_report
from sleighstream.plans import panels
from sleighstream.plans.layers import EVENTS_FILE
from sleighstream.session import run_dir
from sleighstream.sources.log import append_events, stream_path
from sleighstream.streaming import dedup, pipeline, quality_watch, sessions, stalls

from .conftest import assert_same_rows, folder
from .rows import event, frame
from .test_tracking import report


def in_runs(spark, runs, start):
    """Appends each list of rows to a new log and runs the stream to completion after it."""
    log = run_dir(spark, "t-log")
    for rows in runs:
        append_events(frame(spark, rows).coalesce(1), log)
        pipeline.run_to_completion([start(stream_path(spark, log))])


def test_quality_counts_do_not_depend_on_batches(spark):
    rows = [event(delivery_id=None), event(status="lost", num_gifts=0), event(timestamp="nonsense"), event(latitude=None), *[event()] * 6]
    rows = [r | {"committed_at": r["committed_at"].replace(hour=12 + i % 2)} for i, r in enumerate(rows)]
    log, layout = run_dir(spark, "t-quality"), pipeline.new_layout(spark, "t-quality")
    frame(spark, rows).repartition(5).write.parquet(log)
    raw = stream_path(spark, log, max_files_per_trigger=1)
    pipeline.run_to_completion([quality_watch.start_quality_watch(spark, raw, layout)])
    metrics = spark.table(layout.table(quality_watch.METRICS))
    assert metrics.select("batch_id").distinct().count() > 1
    assert spark.table(layout.table(quality_watch.CHECKED)).count() == len(rows)
    found = quality_watch.hourly_quality(metrics)
    assert found.count() == 10  # two hours, five rules
    totals = {r["rule"]: (r["p"], r["f"]) for r in found.groupBy("rule").agg(F.sum("passed").alias("p"), F.sum("failed").alias("f")).collect()}
    whole = {r["rule"]: (r["passed"], r["failed"]) for r in quality_report(frame(spark, rows), delivery_rules()).collect()}
    assert totals == {rule: counts for rule, counts in whole.items() if rule != "all_rules"}


def test_repeated_batches_leave_tables_as_they_were(spark):
    from sleighstream.streaming.batches import define_batch_table, write_batch

    layout = pipeline.new_layout(spark, "t-batches")
    define_batch_table(spark, layout, "t", "x bigint", "numbers", "test")
    for batch_id in (0, 1, 1, 0):
        assert write_batch(spark.range(3).select(F.col("id").alias("x")), layout, "t", batch_id).count() == 3
    assert spark.table(layout.table("t")).count() == 6


def test_every_report_is_kept_once(spark):
    one, resent = report(1, 0, 0, 0, weather_condition=None), report(1, 0, 9, 20, status="delayed")
    first = [one, one, report(1, 1, 0, 0), report(1, 2, 0, 0, num_gifts=0)]
    again = [report(1, 0, 0, 500, weather_condition=None), resent, report(1, 3, -1000, 500), report(1, 1, 0, 500, city="testville")]
    layout = pipeline.new_layout(spark, "t-reports")
    in_runs(spark, [first, again, first + again], lambda raw: dedup.start_distinct_reports(spark, raw, layout))
    found = sorted((r["stop_index"], r["status"], r["city"]) for r in spark.table(layout.table(dedup.REPORTS)).collect())
    assert found == [(0, "delayed", "Testville"), (0, "delivered", "Testville"), (1, "delivered", "Testville"), (1, "delivered", "testville"), (3, "delivered", "Testville")]


def silent_routes(rows, minutes=15):
    """Looks at every route's messages one after another."""
    routes = {}
    for r in rows:
        message = routes.setdefault(r["route_id"], {}).setdefault(r["committed_at"], [])
        message.append((r["timestamp"], r["stop_index"], r["status"]))
    newest, out = max(r["committed_at"] for r in rows), []
    for route, sent in routes.items():
        times = sorted(sent)
        for time, following in zip(times, [*times[1:], newest]):
            _, stop, status = max(sent[time])
            if status == "en_route" and (following - time).total_seconds() >= minutes * 60:
                out.append((route, time, stop))
    return sorted(out)


@pytest.mark.parametrize("stops", [[], [40], [10, 41, 42, 90]])
def test_silence_is_reported_once_wherever_the_stream_stops(spark, stops):
    random.seed(3)
    rows = []
    for route in range(12):
        for commit in sorted(random.sample(range(0, 120, 5), 6)):
            rows += [report(route, i, commit + random.random(), commit, status=random.choice(["en_route", "delivered"])) for i in range(2)]
    cuts = [-1, *stops, 1000]
    minute = {id(r): (r["committed_at"] - min(o["committed_at"] for o in rows)).total_seconds() / 60 for r in rows}
    runs = [[r for r in rows if a < minute[id(r)] <= b] for a, b in zip(cuts, cuts[1:])]
    layout = pipeline.new_layout(spark, "t-stalls")
    in_runs(spark, runs, lambda raw: stalls.start_stall_alerts(spark, raw, layout))
    found = spark.table(layout.table(stalls.ALERTS)).collect()
    assert sorted((r["route_id"], r["silent_since"], r["stop_index"]) for r in found) == silent_routes(rows)
    assert all((r["alert_at"] - r["silent_since"]).total_seconds() == 900 for r in found)


def test_a_late_report_joins_two_sessions(spark):
    early = [report(1, 0, 0, 0), report(1, 1, 8, 0), report(2, 0, 0, 0)]
    late, end = [report(1, 2, 4, 1, status="delayed")], [report(3, 0, 18, 2)]
    layout = pipeline.new_layout(spark, "t-sessions")
    in_runs(spark, [early, late, end], lambda raw: sessions.start_work_sessions(validated(raw), layout))
    written = spark.table(layout.table(sessions.SESSIONS))
    assert {(r["route_id"], r["reports"], r["delayed"]) for r in written.collect()} == {(1, 3, 1), (2, 1, 0)}
    batch = sessions.work_sessions(validated(frame(spark, early + late + end))).where("route_id < 3")
    assert_same_rows(written.toPandas(), batch.toPandas())


def test_panels_come_from_stored_tables_and_equal_their_queries(spark):
    path = folder("sf0.001")
    layers = pipeline.new_layout(spark, "t-layers", catalog="spark_catalog")
    target = pipeline.new_layout(spark, "t-panels")
    pipeline.run_all_layers(spark, path, layers, name_pattern=EVENTS_FILE)
    first = panels.refresh_dashboard(spark, layers, target).collect()
    assert len(first) == 14 and panels.refresh_dashboard(spark, layers, target).collect() == first
    for panel, row in zip(panels.PANELS, first):
        written = spark.table(target.table(panel.name))
        expected = getattr(panels.dashboard, f"{panel.name}_job")(spark, path)
        assert_same_rows(written.toPandas(), expected.toPandas())
        assert (row["panel"], row["source_table"], row["row_count"]) == (panel.name, panel.source, written.count())
        read = panels.panel_rows(panel, pipeline.read_layer(spark, layers, panel.source), 0).inputFiles()
        assert read and all(layers.path(panel.source) in file for file in read)


def test_panels_of_empty_tables_are_empty(spark):
    layers = pipeline.new_layout(spark, "t-empty")
    log = run_dir(spark, "t-empty-log")
    append_events(frame(spark, []), log)
    pipeline.run_all_layers(spark, log, layers)
    report = panels.refresh_dashboard(spark, layers, layers).collect()
    assert [(r["row_count"], r["data_as_of"]) for r in report] == [(0, None)] * 14


def test_regions_have_tables_of_their_own(spark):
    from sleighstream.streaming.regions import region_layout, run_regional_pipelines

    base, log = pipeline.new_layout(spark, "t-regions"), run_dir(spark, "t-region-log")
    regions = ["Asia", "asia "]
    assert region_layout(base, regions[0]) != region_layout(base, regions[1])
    rows = [event(region="Asia", timestamp=f"2026-12-24T10:{m:02d}:00") for m in (0, 0, 30)] + [event(region="asia ", num_gifts=0)]
    append_events(frame(spark, rows), log)
    first = {(r["region"], r["table_name"]): r["row_count"] for r in run_regional_pipelines(spark, log, base, regions).collect()}
    assert len(first) == 14
    assert [first["Asia", t] for t in pipeline.LAYER_TABLES] == [3, 3, 1, 1, 1, 1, 1]
    assert [first["asia ", t] for t in pipeline.LAYER_TABLES] == [1, 0, 0, 0, 0, 0, 0]
    append_events(frame(spark, [event(region="asia ")]), log)
    again = {(r["region"], r["table_name"]): r["row_count"] for r in run_regional_pipelines(spark, log, base, regions).collect()}
    assert {k: n for k, n in again.items() if first[k] != n} == {("asia ", "bronze_deliveries"): 2, ("asia ", "silver_deliveries"): 1}


def test_repairs_touch_only_windows_with_late_rows(spark):
    from sleighstream.operators.enrich import refine
    from sleighstream.operators.repair import repaired_windows
    from sleighstream.operators.rollups import SUMMARY_REALTIME, gold_batch

    early = [report(1, i, i, 0) for i in (0, 1, 1, 2, 20)]
    late = [report(1, 50, 1, 60, num_gifts=9, city="Rom"), report(1, 51, 10, 60), report(1, 52, 30, 60)]
    stored = gold_batch(refine(frame(spark, early)), SUMMARY_REALTIME)
    everything = refine(frame(spark, early + late))
    repaired = repaired_windows(stored, everything, SUMMARY_REALTIME)
    found = {r["window_start"].minute: (r["stored_deliveries"], r["total_deliveries"], r["change"]) for r in repaired.collect()}
    assert found == {0: (1, 1, "unchanged"), 1: (2, 3, "corrected"), 2: (1, 1, "unchanged"), 10: (0, 1, "added"), 20: (0, 1, "added")}
    right = gold_batch(everything, SUMMARY_REALTIME).drop("calculated_at")
    assert_same_rows(repaired.select(*right.columns).toPandas(), right.toPandas())
    again = repaired_windows(repaired.select(*stored.columns), everything, SUMMARY_REALTIME)
    assert {r["change"] for r in again.collect()} == {"unchanged"}
    kept = repaired.where("change = 'unchanged'").select("window_start", "calculated_at")
    assert kept.exceptAll(stored.select("window_start", "calculated_at")).count() == 0


def test_gold_tables_need_few_state_stores(spark):
    from sleighstream.streaming.regions import region_layout, run_regional_pipelines

    base, log, before = pipeline.new_layout(spark, "t-stores"), run_dir(spark, "t-store-log"), spark.conf.get("spark.sql.shuffle.partitions")
    append_events(frame(spark, [event(region="Asia")]), log)
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        run_regional_pipelines(spark, log, base, ["Asia"]).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "12"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = spark.read.format("state-metadata").load(region_layout(base, "Asia").checkpoint("gold_top_cities"))
    assert [r["numPartitions"] for r in state.collect()] == [2]


def test_stored_reports_have_short_digests(spark):
    found = frame(spark, [report(1, 0, 0, 0)]).select(F.octet_length(dedup.report_key()).alias("n")).first()
    assert found["n"] == 16


def test_rows_are_not_sorted_to_write_a_table_of_few_dates(spark):
    layout = pipeline.new_layout(spark, "t-dates")
    pipeline.ensure_schema(spark, layout.schema)
    pipeline.define_table(spark, layout.table("t"), spark.sql("SELECT 1L AS id, current_date() AS day").schema, layout.path("t"), partition_by=["day"])
    plan = spark.sql(f"EXPLAIN INSERT INTO {layout.table('t')} SELECT id, date_add(current_date(), CAST(id % 2 AS INT)) FROM range(9)").first()[0]
    assert "InsertInto" in plan and "Sort" not in plan


def test_tasks_read_small_pieces_of_shuffles(spark):
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"


def test_repairs_leave_silver_rows_where_they_are(spark):
    from sleighstream.operators.enrich import refine
    from sleighstream.operators.repair import repaired_windows
    from sleighstream.operators.rollups import SUMMARY_REALTIME, gold_batch

    rows = refine(frame(spark, [report(1, i, i, 0) for i in (0, 20)]))
    plan = repaired_windows(gold_batch(rows, SUMMARY_REALTIME), rows, SUMMARY_REALTIME)._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi, BuildRight" in plan


def test_clustering_sorts_few_rows_in_a_task_however_many_there_are(spark, monkeypatch):
    from sleighstream.sources import tables

    monkeypatch.setattr(tables, "ROWS_PER_RANGE", 50)
    path = run_dir(spark, "t-ranges")
    tables.cluster_table(spark.range(2000).select((-F.col("id")).alias("id")), ["id"], path)
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.count("id").alias("n"), F.min("id").alias("first"), F.max("id").alias("last")).collect()
    assert sum(f["n"] for f in files) == 2000 and max(f["n"] for f in files) < 200
    ordered = sorted(files, key=lambda f: f["first"])
    assert all(a["last"] < b["first"] for a, b in zip(ordered, ordered[1:]))
