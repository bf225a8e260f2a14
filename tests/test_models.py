"""Delay-risk model, demand forecast, delay anomalies and route re-ordering."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sleighstream.operators.enrich import refine, validated
from sleighstream.operators.models import (
    area_under_roc,
    delay_anomalies,
    forecast_gift_demand,
)
from sleighstream.operators.routes import optimize_route_order
from sleighstream.functions.timecols import to_micros
from sleighstream.plans import models
from sleighstream.sources.log import read_table

from .conftest import folder


def test_area_under_roc_brute_force(spark):
    rng = np.random.default_rng(7)
    scores = rng.random(300).round(3)
    labels = (rng.random(300) < scores).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"delay_score": scores, "label": labels}))
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert abs(area_under_roc(df) - brute) < 1e-12


def test_delay_scores_shape_and_range(spark):
    path = folder("sf0.01")
    scores = models.delay_risk_scores_job(spark, path)
    later = validated(read_table(spark, path, "delivery_backlog")).dropDuplicates(models.STOP_KEYS)
    assert scores.count() == later.count()
    assert scores.select(*models.STOP_KEYS).distinct().count() == scores.count()
    r = scores.agg(F.min("delay_score"), F.max("delay_score")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0


def test_delay_scores_rank_held_out_delays(spark):
    path = folder("sf0.1")
    scores = models.delay_risk_scores_job(spark, path)
    labels = (
        validated(read_table(spark, path, "delivery_backlog"))
        .dropDuplicates(models.STOP_KEYS)
        .select(*models.STOP_KEYS, (F.col("status") == "delayed").cast("int").alias("label"))
    )
    joined = scores.join(labels, models.STOP_KEYS)
    assert joined.agg(F.sum("label")).first()[0] >= 500
    assert area_under_roc(joined) >= 0.66


def test_forecast_matches_least_squares(spark):
    silver = refine(read_table(spark, folder("sf0.01"), "delivery_events"))
    got = forecast_gift_demand(silver, "region", "15 minutes", half_life=8, horizon=4).toPandas()
    rows = silver.select("region", "delivery_timestamp", "num_gifts").toPandas()
    newest = rows["delivery_timestamp"].max()
    rows["w"] = rows["delivery_timestamp"].dt.floor("15min")
    totals = rows.groupby(["region", "w"])["num_gifts"].sum().reset_index()
    totals = totals[totals["w"] + pd.Timedelta(minutes=15) <= newest - pd.Timedelta(minutes=30)]
    first = newest.floor("15min") + pd.Timedelta(minutes=15)
    last = (newest - pd.Timedelta(minutes=30)).floor("15min") - pd.Timedelta(minutes=15)
    every = pd.date_range(rows["w"].min(), last, freq="15min")
    for region, hist in totals.groupby("region"):
        hist = hist.set_index("w")["num_gifts"].reindex(every, fill_value=0)
        x = np.arange(len(every)) + (every[0] - pd.Timestamp("1970-01-01")).total_seconds() / 900
        weight = 0.5 ** ((len(every) - 1 - np.arange(len(every))) / 8)
        slope, intercept = np.polyfit(x - x[0], hist, 1, w=np.sqrt(weight))
        intercept -= slope * x[0]
        mine = got[got["region"] == region].sort_values("steps_ahead")
        for k, value in enumerate(mine["forecast_gifts"]):
            t = ((first - pd.Timestamp("1970-01-01")).total_seconds() / 900) + k
            assert abs(value - max(0.0, intercept + slope * t)) <= 1e-6 * max(1.0, abs(value))
        assert len(mine) == 4


def test_forecast_held_out_error_is_moderate(spark):
    """Forecast the last settled hour from the data before it and compare with what happened."""
    silver = refine(read_table(spark, folder("sf0.1"), "delivery_events"))
    newest = silver.agg(F.max("delivery_timestamp")).first()[0]
    cut = pd.Timestamp(newest).floor("15min") - pd.Timedelta(hours=2)
    past = silver.filter(F.col("delivery_timestamp") < F.timestamp_micros(F.lit(to_micros(cut.to_pydatetime()))))
    got = forecast_gift_demand(past, "region", "15 minutes", half_life=8, horizon=4, settle="0 minutes").toPandas()
    actual = (
        silver.groupBy("region", F.window("delivery_timestamp", "15 minutes").start.alias("window_start"))
        .agg(F.sum("num_gifts").alias("actual"))
        .toPandas()
    )
    merged = got.merge(actual, on=["region", "window_start"])
    assert len(merged) == len(got)
    mape = (abs(merged["forecast_gifts"] - merged["actual"]) / merged["actual"]).mean()
    assert mape < 0.5


def test_delay_anomalies_match_brute_force(spark):
    silver = refine(read_table(spark, folder("sf0.01"), "delivery_events"))
    got = delay_anomalies(silver, "region", "5 minutes", 3.0, 3, 50.0).toPandas()
    rows = silver.select("region", "delivery_timestamp", "is_delayed").toPandas()
    overall = rows["is_delayed"].mean()
    rows["w"] = rows["delivery_timestamp"].dt.floor("5min")
    counts = rows.groupby(["region", "w"]).agg(n=("is_delayed", "size"), d=("is_delayed", "sum")).reset_index()
    flagged = set()
    for region, g in counts.groupby("region"):
        g = g.sort_values("w")
        prev_d, prev_n = g["d"].cumsum() - g["d"], g["n"].cumsum() - g["n"]
        p = (prev_d + overall * 50) / (prev_n + 50)
        z = (g["d"] - g["n"] * p) / np.sqrt(g["n"] * p * (1 - p))
        for w, zz, d in zip(g["w"], z, g["d"]):
            if zz > 3 and d >= 3:
                flagged.add((region, w))
    assert set(zip(got["region"], got["window_start"])) == flagged


def test_route_order_is_a_permutation_and_never_longer(spark):
    path = folder("sf0.01")
    raw = read_table(spark, path, "delivery_events")
    out = optimize_route_order(raw, read_table(spark, path, "city_directory"))
    stops = raw.select("route_id", "stop_index").distinct().count()
    assert out.count() == stops
    per_route = out.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("new_position").alias("positions"),
        F.min("new_position").alias("lo"),
        F.max("new_position").alias("hi"),
        F.first("original_km").alias("orig"),
        F.first("optimized_km").alias("best"),
    )
    bad = per_route.filter(
        (F.col("positions") != F.col("n")) | (F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1)
        | (F.col("best") > F.col("orig"))
    )
    assert bad.count() == 0
    totals = per_route.agg(F.sum("orig"), F.sum("best")).first()
    assert totals[1] < 0.6 * totals[0]


def test_streamed_delay_alerts_match_batch_across_micro_batches(spark):
    import os
    import tempfile

    from sleighstream.operators.enrich import bronze
    from sleighstream.sources.log import append_events, stream_path
    from sleighstream.streaming import pipeline
    from sleighstream.streaming.alerts import ALERTS, HISTORY, start_delay_alerts

    from .rows import event, frame

    def ts(minute):
        return f"2026-12-24T{10 + minute // 60:02d}:{minute % 60:02d}:00"

    # Made-up stops: steady 1-in-10 delays, then a burst of delays at minute 60.
    batches = []
    for start in (0, 30, 60, 90):
        rows = []
        for m in range(start, start + 30):
            for i in range(10):
                delayed = (i == 0) or (60 <= m < 65 and i < 6)
                rows.append(event(timestamp=ts(m), status="delayed" if delayed else "delivered", stop_index=i))
        batches.append(rows)
    log = os.path.join(tempfile.mkdtemp(prefix="run-"), "log")
    layout = pipeline.new_layout(spark, "t-alerts")
    for rows in batches:
        append_events(frame(spark, rows), log)
        silver = refine(bronze(stream_path(spark, log)))
        pipeline.run_to_completion([start_delay_alerts(spark, layout, silver, prior_rate=0.1)])
    streamed = spark.table(layout.table(ALERTS)).drop("batch_id")
    closed = spark.table(layout.table(HISTORY)).select("region", "window_start")
    assert spark.table(layout.table(HISTORY)).select("batch_id").distinct().count() >= 3
    every = refine(frame(spark, [r for b in batches for r in b]))
    batch = delay_anomalies(every, prior_rate=0.1).join(closed, ["region", "window_start"], "left_semi")
    got = sorted((r["window_start"], r["z_score"]) for r in streamed.collect())
    want = sorted((r["window_start"], r["z_score"]) for r in batch.collect())
    assert len(got) == len(want) >= 1
    for (a, za), (b, zb) in zip(got, want):
        assert a == b and abs(za - zb) < 1e-9


def test_logistic_method_also_ranks_delays(spark):
    path = folder("sf0.01")
    train = validated(read_table(spark, path, "delivery_events"))
    later = validated(read_table(spark, path, "delivery_backlog")).dropDuplicates(models.STOP_KEYS)
    from sleighstream.operators.models import delay_risk_model, score_delay_risk

    model = delay_risk_model(train, method="logistic", max_iter=20)
    scored = score_delay_risk(model, later, models.STOP_KEYS).join(
        later.select(*models.STOP_KEYS, (F.col("status") == "delayed").cast("int").alias("label")),
        models.STOP_KEYS,
    )
    assert 0.5 < area_under_roc(scored) <= 1.0


def test_replayed_alert_batch_writes_nothing_twice(spark):
    from sleighstream.operators.models import window_delay_counts
    from sleighstream.streaming import pipeline
    from sleighstream.streaming.alerts import ALERTS, HISTORY, alert_batch_writer, define_alert_tables

    from .rows import event, frame

    # Made-up stops with a burst of delays at 10:30.
    rows = [
        event(timestamp=f"2026-12-24T10:{m:02d}:00", status="delayed" if (m >= 30 and i < 6) or i == 0 else "delivered", stop_index=i)
        for m in range(0, 45)
        for i in range(10)
    ]
    closed = window_delay_counts(refine(frame(spark, rows)))
    layout = pipeline.new_layout(spark, "t-replay")
    define_alert_tables(spark, layout)
    handle = alert_batch_writer(layout, prior_rate=0.1)
    handle(closed, 7)
    first = (spark.table(layout.table(ALERTS)).count(), spark.table(layout.table(HISTORY)).count())
    assert first[0] >= 1 and first[1] == closed.count()
    # A restarted stream hands the same batch again: nothing is added.
    handle(closed, 7)
    assert (spark.table(layout.table(ALERTS)).count(), spark.table(layout.table(HISTORY)).count()) == first
