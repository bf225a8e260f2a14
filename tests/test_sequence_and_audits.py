"""Ordered-sequence operators (including the hot-key split) and source-log audits."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sleighstream.operators.audits import (
    approx_unique_per_window,
    city_reference_mismatches,
    late_arrival_audit,
    status_transitions,
)
from sleighstream.operators.enrich import refine, validated
from sleighstream.operators.sequence import previous_values, row_positions
from sleighstream.sources.log import read_table

from .conftest import assert_same_rows, folder
from .rows import COMMIT, event, frame


def _sequence_rows(spark):
    # One hot key with most rows, a few ordinary keys, NULL order values and ties.
    rows = [("hot", i % 37, i) for i in range(300)]
    rows += [("a", 3, 1), ("a", 1, 2), ("a", None, 3), ("b", 5, 4), ("c", 2, 5), ("c", 2, 6)]
    return spark.createDataFrame(rows, "k string, t int, v int")


def test_previous_values_split_matches_plain_window(spark):
    df = _sequence_rows(spark)
    plain = df.withColumn("prev_t", F.lag("t").over(Window.partitionBy("k").orderBy("t", "v")))
    plain = plain.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t", "v")))
    split = previous_values(df, "k", ["t", "v"], ["t", "v"], max_rows_per_group=20)
    cols = ["k", "t", "v", "prev_t", "prev_v"]
    assert_same_rows(split.select(*cols).toPandas(), plain.select(*cols).toPandas())


def test_row_positions_split_matches_row_number(spark):
    df = _sequence_rows(spark)
    plain = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy("t", "v")).cast("long"))
    split = row_positions(df, "k", ["t", "v"], max_rows_per_group=20)
    cols = ["k", "t", "v", "position"]
    assert_same_rows(split.select(*cols).toPandas(), plain.select(*cols).toPandas())


def test_status_transitions_on_reports(spark):
    t = lambda m: (dt.datetime(2026, 12, 24, 10, 0) + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S")
    rows = [
        event(delivery_id="x", status="en_route", timestamp=t(0)),
        event(delivery_id="x", status="en_route", timestamp=t(0)),
        event(delivery_id="x", status="delivered", timestamp=t(5)),
        event(delivery_id="y", status="en_route", timestamp=t(1)),
        event(delivery_id="z", status="delayed", timestamp=t(2)),
        event(delivery_id="z", status="en_route", timestamp=t(2)),
    ]
    got = sorted((r["delivery_id"], r["from_status"], r["to_status"]) for r in status_transitions(refine(frame(spark, rows))).collect())
    assert got == [("x", "en_route", "delivered"), ("z", "delayed", "en_route")]


@pytest.mark.parametrize("name,buckets", [("sf0.001", 2048), ("sf0.01", 3)])
def test_late_arrival_audit_matches_brute_force(spark, name, buckets):
    raw = read_table(spark, folder(name), "delivery_events")
    rows = validated(raw).select("committed_at", "delivery_timestamp").toPandas()
    commits = rows.groupby("committed_at")["delivery_timestamp"].max().sort_index()
    marks, newest = {}, None
    for c, m in commits.items():
        marks[c] = None if newest is None else newest - pd.Timedelta(minutes=5)
        newest = m if newest is None else max(newest, m)
    rows["window_start"] = rows["delivery_timestamp"].dt.floor("min")
    rows["late"] = [
        marks[c] is not None and w + pd.Timedelta(minutes=1) <= marks[c]
        for c, w in zip(rows["committed_at"], rows["window_start"])
    ]
    expected = rows.groupby("window_start").agg(total_rows=("late", "size"), late_rows=("late", "sum")).reset_index()
    expected["late_rows"] = expected["late_rows"].astype("int64")
    actual = late_arrival_audit(validated(raw), commit_buckets=buckets).toPandas()
    assert_same_rows(actual, expected)
    assert (actual["late_rows"] > 0).any()


def test_approx_unique_is_exact_on_small_windows_and_counts_empty_ids(spark):
    rows = [event(delivery_id=str(i % 7)) for i in range(40)] + [event(delivery_id=""), event(delivery_id="")]
    out = approx_unique_per_window(refine(frame(spark, rows))).first()
    assert out["total_deliveries"] == 42 and out["distinct_ids_estimate"] == 8.0


def test_approx_unique_within_bounds_on_log(spark):
    silver = refine(read_table(spark, folder("sf0.01"), "delivery_events"))
    est = approx_unique_per_window(silver)
    exact = silver.groupBy(F.window("delivery_timestamp", "1 minute").start.alias("window_start")).agg(
        F.count_distinct("delivery_id").alias("exact")
    )
    joined = est.join(exact, "window_start").collect()
    assert len(joined) == est.count()
    errors = [abs(r["distinct_ids_estimate"] - r["exact"]) / r["exact"] for r in joined]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_city_reference_mismatches(spark):
    directory = spark.createDataFrame(
        [("Testville", "Testland", "Europe", 10.0, 20.0, "UTC+01:00", 1000)],
        "city string, country string, region string, latitude double, longitude double, timezone string, population long",
    )
    rows = [
        event(),
        event(city="Testville ", stop_index=1),
        event(city="TESTVILLE", stop_index=2),
        event(latitude=11.0, stop_index=3),
        event(longitude=None, stop_index=4),
        event(timezone="UTC", stop_index=5),
        event(region="Asia", latitude=11.0, stop_index=6),
    ]
    got = {r["stop_index"]: r["problem"] for r in city_reference_mismatches(frame(spark, rows), directory).collect()}
    assert got == {
        1: "unknown_city",
        2: "unknown_city",
        3: "coordinates_differ",
        4: "coordinates_differ",
        5: "attributes_differ",
        6: "coordinates_differ",
    }
    assert all(r["committed_at"] == COMMIT for r in city_reference_mismatches(frame(spark, rows), directory).collect())


def test_rate_out_of_range_bounds(spark):
    from sleighstream.operators.rollups import SUMMARY_REALTIME, gold_batch
    from sleighstream.plans.insights import rate_out_of_range

    g1 = gold_batch(refine(read_table(spark, folder("sf0.01"), "delivery_events")), SUMMARY_REALTIME)
    assert rate_out_of_range(g1).count() == 0
    narrow = rate_out_of_range(g1, 10.0, 90.0)
    expected = g1.filter(
        (F.col("completion_percentage") < 10) | (F.col("completion_percentage") > 90)
        | (F.col("delay_rate_percentage") < 10) | (F.col("delay_rate_percentage") > 90)
    )
    assert narrow.count() == expected.count() > 0


def test_hot_keys_found_on_a_probe_frame(spark):
    from sleighstream.operators.sequence import hot_key_stats

    rows = [("hot", i % 37, i) for i in range(300)] + [("cold", 1, 1)]
    raw = spark.createDataFrame(rows + rows, "k string, t int, v int")
    grouped = raw.groupBy("k", "t").agg(F.max("v").alias("v"))
    stats = hot_key_stats(grouped, "k", "t", 20, probe=raw).collect()
    assert [(r["k"], r["_rows"]) for r in stats] == [("hot", 37)]
    split = previous_values(grouped, "k", ["t"], ["t"], max_rows_per_group=20, probe=raw)
    plain = grouped.withColumn("prev_t", F.lag("t").over(Window.partitionBy("k").orderBy("t")))
    assert_same_rows(split.select("k", "t", "v", "prev_t").toPandas(), plain.select("k", "t", "v", "prev_t").toPandas())


def test_late_arrival_audit_on_empty_and_single_commit(spark):
    empty = validated(read_table(spark, folder("sf0.001"), "delivery_events")).limit(0)
    assert late_arrival_audit(empty).count() == 0
    rows = [event(timestamp=f"2026-12-24T10:0{m}:00") for m in range(3)]
    one = late_arrival_audit(validated(frame(spark, rows))).collect()
    assert sorted((r["total_rows"], r["late_rows"]) for r in one) == [(1, 0), (1, 0), (1, 0)]


def test_filtered_events_slice_presets_lists_and_reset(spark):
    from sleighstream.plans.insights import filtered_events_slice

    silver = refine(read_table(spark, folder("sf0.01"), "delivery_events"))
    assert filtered_events_slice(silver).count() == silver.count()
    newest = silver.agg(F.max("delivery_timestamp")).first()[0]
    hour = filtered_events_slice(silver, "1 hour")
    assert hour.count() == silver.filter(F.col("delivery_timestamp") >= F.lit(newest) - F.expr("INTERVAL 1 HOUR")).count()
    assert filtered_events_slice(silver, "4 hours", regions=[]).count() == 0
    asia = filtered_events_slice(silver, "4 hours", regions=["Asia"], statuses=["delayed"])
    assert asia.filter((F.col("region") != "Asia") | (F.col("status") != "delayed")).count() == 0
    start, end = "2026-12-24T10:00:00", "2026-12-24T11:00:00"
    custom = filtered_events_slice(silver, (start, end))
    assert custom.agg(F.min("delivery_timestamp"), F.max("delivery_timestamp")).first()[1].hour == 10


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_one_pass_gold_freshness_matches_per_table(spark, name):
    from sleighstream.operators.rollups import GOLD_TABLES, gold_batch
    from sleighstream.plans.health import gold_freshness, gold_freshness_one_pass

    silver = refine(read_table(spark, folder(name), "delivery_events"))
    per_table = gold_freshness({t.name: gold_batch(silver, t) for t in GOLD_TABLES})
    assert_same_rows(gold_freshness_one_pass(silver).toPandas(), per_table.toPandas())
    empty = gold_freshness_one_pass(silver.limit(0)).collect()
    assert len(empty) == 5 and all(r["record_count"] == 0 and r["latest_window"] is None for r in empty)


def test_hot_keys_split_evenly_despite_stray_values(spark):
    from sleighstream.operators.sequence import _split, hot_key_stats

    rows = [("hot", i) for i in range(1000)] + [("hot", -(10**12)), ("hot", 10**12), ("hot", None), ("cold", 5)]
    df = spark.createDataFrame(rows, "k string, t long")
    pieces = _split(df, "k", "t", hot_key_stats(df, "k", "t", 100)).where("k = 'hot'").groupBy("_piece").agg(F.count("t").alias("n"), F.min("t").alias("t"))
    sizes = {r["_piece"]: r for r in pieces.collect()}
    assert len(sizes) >= 10 and max(r["n"] for r in sizes.values()) <= 120
    ordered = [sizes[p]["t"] for p in sorted(sizes) if sizes[p]["t"] is not None]
    assert ordered == sorted(ordered)


def test_split_routes_are_reordered_like_whole_ones(spark, monkeypatch):
    from functools import partial

    from sleighstream.operators import routes

    raw, directory = (read_table(spark, folder("sf0.001"), t) for t in ("delivery_events", "city_directory"))
    whole = routes.optimize_route_order(raw, directory).toPandas()
    monkeypatch.setattr(routes, "find_hot_keys", partial(routes.find_hot_keys, max_rows_per_group=25))
    assert_same_rows(routes.optimize_route_order(raw, directory).toPandas(), whole)
