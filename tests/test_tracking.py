"""Current state, tracks, hubs, predictions and weather, against plain loops over small made-up logs."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sleighstream.operators.audits import late_drops_by_window
from sleighstream.operators.current_state import merge_deliveries
from sleighstream.operators.durations import duration_medians, predict_durations
from sleighstream.operators.enrich import validated
from sleighstream.operators.network import hub_scores, route_network_hubs
from sleighstream.operators.stops import current_reports, delay_runs, gift_coverage, longest_run, route_tracks
from sleighstream.operators.weather import fill_missing_weather
from sleighstream.plans import common, tracking
from sleighstream.sources.tables import ensure_schema
from sleighstream.streaming import pipeline

from .conftest import folder
from .rows import COMMIT, event, frame

START = dt.datetime(2026, 12, 24, 10)


def report(route, stop, minute, commit, **changes):
    """A report of a stop, with event and commit time in minutes."""
    return event(
        route_id=route, stop_index=stop, timestamp=(START + dt.timedelta(minutes=minute)).isoformat(),
        committed_at=COMMIT + dt.timedelta(minutes=commit), **changes,
    )


def test_merging_keeps_the_newest_report_and_can_be_repeated(spark):
    layout = pipeline.new_layout(spark, "t-state")
    ensure_schema(spark, layout.schema)
    first = [report(1, 0, 5, 0, status="en_route"), report(1, 1, 5, 0), report(1, 1, 5, 0), report(2, 0, 5, 0, num_gifts=0)]
    later = [
        report(1, 0, 9, 10, status="delayed"),  # newer
        report(1, 1, 1, 10, status="en_route"),  # older, though it comes later
        report(1, 1, 5, 12, status="delayed"),  # as old, but committed later
        report(2, 0, 5, 10),  # the first valid report of its stop
    ]

    def merge(rows, version):
        state = merge_deliveries(spark, validated(frame(spark, rows)), layout.table("state"), f"{layout.path('state')}/{version}", buckets=3 + version)
        return {(r["route_id"], r["stop_index"]): (r["status"], len(r["commits"]), r["change"]) for r in state.collect()}

    assert merge(first, 0) == {(1, 0): ("en_route", 1, "inserted"), (1, 1): ("delivered", 1, "inserted")}
    merged = merge(later, 1)
    assert merged == {(1, 0): ("delayed", 2, "updated"), (1, 1): ("delivered", 3, "unchanged"), (2, 0): ("delivered", 1, "inserted")}
    assert merge(later, 2) == {key: (*value[:2], "unchanged") for key, value in merged.items()}


def test_merging_leaves_the_stored_state_in_its_buckets(spark):
    """Only the changes are exchanged; the state, which may be far larger, is read where it lies."""
    from sleighstream.operators.current_state import STATE_VALUES, merged

    layout = pipeline.new_layout(spark, "t-buckets")
    ensure_schema(spark, layout.schema)
    rows = validated(frame(spark, [report(1, i, i, 0) for i in range(20)]))
    state = merge_deliveries(spark, rows, layout.table("state"), f"{layout.path('state')}/0", buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = merged(state, current_reports(rows, STATE_VALUES))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = plan.count("SortMergeJoin")
    assert joins == 2 and plan.count("Exchange hashpartitioning") == joins and "Bucketed: true" in plan


@pytest.mark.parametrize("piece", [1, 3, 4096])
def test_tracks_match_a_loop_also_when_routes_are_split(spark, piece):
    random.seed(piece)
    rows, expected = [], {}
    for route in range(6):
        longest = run = 0
        stops = sorted(random.sample(range(40), 25))
        flags = [random.random() < 0.6 for _ in stops]
        for stop, late in zip(stops, flags):
            run = run + 1 if late else 0
            longest = max(longest, run)
            rows += [report(route, stop, stop, 0, status="delayed" if late else "delivered", city=f"c{stop}", num_gifts=2)] * random.choice([1, 2])
            rows.append(report(route, stop, -5, 30, status="en_route"))  # an older report that comes late
        expected[route] = (25, 50, 2500.0, f"c{stops[-1]}", sum(flags), longest)
    found = route_tracks(validated(frame(spark, rows)), piece).collect()
    columns = ["stops", "gifts", "distance_km", "last_city", "delayed_stops", "longest_delay_run"]
    assert {r["route_id"]: tuple(r[c] for c in columns) for r in found} == expected


def test_runs_join_across_pieces(spark):
    rows = [(["110", "11", "1", "011"], 3), (["011", "11", "10"], 5), (["0", "0"], 0), (["111"], 3), (["01", "10"], 2), (["1011", "0"], 2)]
    for texts, longest in rows:
        assert spark.range(1).select(longest_run(F.array(*[delay_runs(F.lit(t)) for t in texts]))).first()[0] == longest


def solved(cities, legs, damping=0.85):
    """Scores from the linear equations themselves."""
    n, at = len(cities), {c: i for i, c in enumerate(cities)}
    moves = np.zeros((n, n))
    for a, b, w in legs:
        moves[at[b], at[a]] += w
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(cities, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("legs", [
    [("a", "b", 3), ("b", "a", 1), ("b", "c", 2), ("c", "d", 1)],  # d has no way out, e no legs
    [("a", "b", 1), ("b", "a", 1), ("c", "d", 5), ("d", "c", 5)],  # slow to settle
    [],
])
def test_hub_scores_solve_their_equations(spark, legs):
    cities = list("abcde")
    nodes = spark.createDataFrame([(c,) for c in cities], "city string")
    found = {r["city"]: r["score"] for r in hub_scores(nodes, spark.createDataFrame(legs, "origin string, target string, legs long")).collect()}
    for city, score in solved(cities, legs).items():
        assert abs(found[city] - score) <= 1e-4 * score


def test_hubs_of_the_route_network(spark):
    raw, directory = (common.source(spark, folder("sf0.001"), t) for t in ("delivery_events", "city_directory"))
    names = [r["city"] for r in directory.collect()]
    plain = {n.lower(): n for n in names}
    stops = {}
    for r in raw.select("route_id", "stop_index", "committed_at", "city").collect():
        key = r["route_id"], r["stop_index"]
        stops[key] = min(stops.get(key, (r["committed_at"], r["city"])), (r["committed_at"], r["city"]))
    legs, last = {}, None
    for (route, _), (_, city) in sorted(stops.items()):
        place = city if city in names else plain.get(city.strip().lower())
        if place is None:
            continue
        if last and last[0] == route and last[1] != place:
            legs[last[1], place] = legs.get((last[1], place), 0) + 1
        last = route, place
    expected = solved(names, [(a, b, w) for (a, b), w in legs.items()])
    found = route_network_hubs(raw, directory).collect()
    assert len(found) == len(names) and abs(sum(r["score"] for r in found) - 1) < 1e-9
    for r in found:
        assert abs(r["score"] - expected[r["city"]]) <= 1e-4 * expected[r["city"]]
        assert r["legs_out"] == sum(w for (a, _), w in legs.items() if a == r["city"])
        assert r["legs_in"] == sum(w for (_, b), w in legs.items() if b == r["city"])


def test_durations_back_off_to_coarser_groups(spark):
    rows = [event(gift_type="Books", weather_condition="Snowy", delivery_time_seconds=s) for s in (80, 90, 90, 0, 900_000)]
    rows += [event(gift_type="Books", weather_condition="Foggy", delivery_time_seconds=10)]
    rows += [event(gift_type="Trains", delivery_time_seconds=s) for s in (30, None)]
    medians = duration_medians(frame(spark, rows), enough=3)
    asked = frame(spark, [event(gift_type="Books", weather_condition="Snowy"), event(gift_type="Books", weather_condition=None), event(gift_type="Trains")])
    assert [r["predicted_seconds"] for r in predict_durations(asked, medians).collect()] == [90.0, 85.0, 80.0]
    nothing = duration_medians(frame(spark, rows).limit(0))
    assert [r["predicted_seconds"] for r in predict_durations(asked, nothing).collect()] == [None] * 3


def test_predicted_durations_are_close_on_later_arrivals(spark):
    path = folder("sf0.1")
    keys = ["route_id", "stop_index", "committed_at"]
    found = tracking.predict_delivery_times_job(spark, path)
    real = validated(common.source(spark, path, "delivery_backlog")).dropDuplicates(keys)
    joined = found.join(real.select(*keys, "delivery_time_seconds"), keys)
    assert joined.count() == found.count() == real.count()
    error = joined.agg(F.median(F.abs(F.col("predicted_seconds") - F.col("delivery_time_seconds")))).first()[0]
    assert error <= 10.5


@pytest.mark.parametrize("slot", ["1 minute", "10 minutes", "1 day"])
def test_missing_weather_comes_from_the_latest_earlier_report(spark, slot):
    random.seed(7)
    rows = [
        report(i, 0, random.randrange(60) * 0.5, 0, city=random.choice(["Oslo", " oslo", "Rom"]), weather_condition=random.choice(["Snowy", "Foggy", "Clear", None, " ", ""]))
        for i in range(150)
    ]
    expected = {}
    for r in rows:
        text, time, city = r["weather_condition"], r["timestamp"], r["city"].strip().lower()
        at = time
        if not (text or "").strip():
            earlier = [(o["timestamp"], o["weather_condition"]) for o in rows
                       if o["city"].strip().lower() == city and o["timestamp"] < time and (o["weather_condition"] or "").strip()]
            at = max((t for t, _ in earlier), default=None)
            text = min((w for t, w in earlier if t == at), default=None)
        expected[r["route_id"]] = text, at and dt.datetime.fromisoformat(at), 60 / {"Foggy": 0.85, "Snowy": 0.75}.get(text, 1.0)
    found = fill_missing_weather(validated(frame(spark, rows)), slot).toPandas()
    assert len(found) == len(rows)
    for r in found.itertuples():
        text, at, seconds = expected[r.route_id]
        assert (r.weather_condition or None, r.adjusted_delivery_time_seconds) == (text, pytest.approx(seconds))
        assert (None if at is None else at) == (None if r.weather_as_of != r.weather_as_of else r.weather_as_of.to_pydatetime())


def test_rows_dropped_by_an_hourly_stream(spark):
    rows = [report(1, i, m, c) for i, (m, c) in enumerate([(0, 0), (30, 0), (29, 65), (24, 65), (31, 65), (1, 130)])]
    found = {r["window_start"].minute: (r["total_rows"], r["dropped_rows"]) for r in late_drops_by_window(validated(frame(spark, rows))).collect()}
    # The second hour begins with the mark at minute 25, the third at minute 26.
    assert found == {0: (1, 0), 30: (1, 0), 29: (1, 0), 24: (1, 1), 31: (1, 0), 1: (1, 1)}


def test_gifts_count_for_the_city_that_is_meant(spark):
    directory = spark.createDataFrame([("Rom", 2000), ("ROM", 10), ("Oslo", 500), ("Nowhere", 0)], "city string, population long")
    rows = [report(1, i, i, 0, city=c, num_gifts=5, status=s) for i, (c, s) in enumerate([
        ("Rom", "delivered"), ("ROM", "delayed"), ("rom", "delivered"), (" OSLO\t", "delivered"), ("Oslo", "en_route"), ("Paris", "delivered"),
    ])]
    current = current_reports(validated(frame(spark, rows)), ["city", "status", "num_gifts"])
    found = {r["city"]: tuple(r)[2:] for r in gift_coverage(current, directory).collect()}
    assert found == {"Rom": (1, 0, 0, 5, 2.5), "ROM": (0, 1, 0, 0, 0.0), "Oslo": (1, 0, 1, 5, 10.0), "Nowhere": (0, 0, 0, 0, None)}
