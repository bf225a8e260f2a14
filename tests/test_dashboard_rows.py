"""Dashboard and audit results worked out by hand for a few made-up deliveries."""

import datetime as dt

import pytest

from sleighstream.operators.audits import duplicate_id_report
from sleighstream.operators.enrich import refine
from sleighstream.operators.rollups import BY_GIFT_TYPE, BY_REGION, TOP_CITIES, gold_batch
from sleighstream.operators.routes import route_distance_mismatches
from sleighstream.plans import dashboard, health, insights, widgets

from .rows import COMMIT, event, frame

OSLO = {"city": "Oslo", "country": "Norland", "region": "Europe", "latitude": 60.0, "longitude": 10.0}
ROM = {"city": "Rom", "country": "Italand", "region": "Europe", "latitude": 42.0, "longitude": 12.0}
LIMA = {"city": "Lima", "country": "Peruland", "region": "Asia", "latitude": -12.0, "longitude": -77.0}


def at(clock):
    return f"2026-12-24T{clock}"


EVENTS = [
    event(**OSLO, timestamp=at("10:00:10"), gift_type="Books", num_gifts=2, delivery_time_seconds=20, distance_from_previous_km=10.004),
    event(**OSLO, timestamp=at("10:01:00"), gift_type="Trains", num_gifts=3, delivery_time_seconds=50, status="delayed", weather_condition="Snowy"),
    event(**ROM, timestamp=at("10:02:00"), gift_type="Books", num_gifts=1, delivery_time_seconds=40),
    event(**LIMA, timestamp=at("10:03:00"), gift_type="Books", num_gifts=4, delivery_time_seconds=100, status="en_route", weather_condition=None),
    # The newest event; windows that end by 10:54 are closed.
    event(**ROM, timestamp=at("10:59:00"), gift_type="Trains", num_gifts=5, delivery_time_seconds=130, weather_condition="Foggy", magic_level=0.755),
]

FROM_GOLD = [
    (BY_REGION, dashboard.regions_latest, [("Europe", 3, 6, 2, 66.67, 2, 2, 36.67), ("Asia", 1, 4, 0, 0.0, 1, 1, 100.0)]),
    (BY_REGION, widgets.region_bars, [("Europe", 3, 6, 66.7), ("Asia", 1, 4, 0.0)]),
    (BY_GIFT_TYPE, dashboard.gift_types_latest, [("Books", 3, 7, 53.33, 53.33, 66.67), ("Trains", 1, 3, 50.0, 66.67, 0.0)]),
    (BY_GIFT_TYPE, widgets.gift_type_bars, [("Books", 3, 53.3), ("Trains", 1, 50.0)]),
    (TOP_CITIES, dashboard.top_cities, [
        ("Oslo", "Norland", "Europe", 2, 5, 1, 35.0), ("Lima", "Peruland", "Asia", 1, 4, 0, 100.0), ("Rom", "Italand", "Europe", 1, 1, 1, 40.0),
    ]),
    (TOP_CITIES, widgets.city_leaderboard, [
        (1, "Oslo", "Norland", "Europe", 2, 5, 35.0), (2, "Lima", "Peruland", "Asia", 1, 4, 100.0), (3, "Rom", "Italand", "Europe", 1, 1, 40.0),
    ]),
]

FROM_SILVER = [
    (dashboard.activity_feed, [
        (dt.datetime(2026, 12, 24, 10, 59), "Rom", "Italand", "Europe", "Trains", 5, "delivered", 130, 100.0, "Foggy", 900.0, 75.5),
        (dt.datetime(2026, 12, 24, 10, 3), "Lima", "Peruland", "Asia", "Books", 4, "en_route", 100, 100.0, None, 900.0, 90.0),
    ]),
    (widgets.live_feed, [("10:59:00", "Rom", "Italand", "Trains", 5, "delivered", 130, "Foggy"), ("10:03:00", "Lima", "Peruland", "Books", 4, "en_route", 100, None)]),
    (dashboard.weather_impact, [("Clear", 2, 30.0, 100.0), ("Foggy", 1, 130.0, 100.0), ("Snowy", 1, 50.0, 0.0), (None, 1, 100.0, 0.0)]),
    (widgets.weather_pie, [("Clear", 2, 30.0), ("Foggy", 1, 130.0), ("Snowy", 1, 50.0), (None, 1, 100.0)]),
    (dashboard.geo_heatmap, [("Rom", "Italand", "Europe", 42.0, 12.0, 1, 5, 130.0)]),
    (widgets.map_points, [("Rom", 42.0, 12.0, 1, 5)]),
    (dashboard.status_breakdown, [("delivered", 1, 100.0)]),
    (health.ingest_rate, [("2026-12-24 10:59", 1, 5)]),
    (health.overall_stats, [(5, 15, 68.0, 410.0, 2, 3, 3, 60.0)]),
    (insights.gift_type_duration_extremes, [("Books", pytest.approx(160 / 3), "Trains", 90.0)]),
]


@pytest.mark.parametrize("table, query, expected", FROM_GOLD, ids=lambda x: getattr(x, "__name__", ""))
def test_newest_closed_window(spark, table, query, expected):
    assert [tuple(r) for r in query(gold_batch(refine(frame(spark, EVENTS)), table)).collect()] == expected


@pytest.mark.parametrize("query, expected", FROM_SILVER, ids=lambda x: getattr(x, "__name__", ""))
def test_recent_and_all_time_rows(spark, query, expected):
    found = [tuple(r) for r in query(refine(frame(spark, EVENTS))).collect()]
    assert found[: len(expected)] == expected
    assert len(found) == len(expected) or query in (dashboard.activity_feed, widgets.live_feed)


def test_statuses_since_a_given_time(spark):
    found = dashboard.status_breakdown(refine(frame(spark, EVENTS)), now=at("10:03:00")).collect()
    assert sorted(tuple(r) for r in found) == [("delayed", 1, 20.0), ("delivered", 3, 60.0), ("en_route", 1, 20.0)]


def test_newest_raw_rows_by_their_text(spark):
    rows = [event(timestamp=t, delivery_id=i) for t, i in [("not-a-time", "a"), (None, "b"), ("2026-12-24T10:00:00", "d"), ("2026-12-24T10:00:00", "c"), ("", "e")]]
    assert [r["delivery_id"] for r in health.latest_layer_rows(frame(spark, rows), 3).collect()] == ["a", "c", "d"]


def test_repeated_ids(spark):
    later = COMMIT + dt.timedelta(minutes=5)
    rows = [event(delivery_id="x")] * 2 + [event(delivery_id="x", status=None, committed_at=later), event(delivery_id="y"), event(delivery_id=None)]
    rows += [event(delivery_id="", stop_index=i) for i in range(2)]
    found = {r["delivery_id"]: tuple(r)[1:] for r in duplicate_id_report(frame(spark, rows)).collect()}
    assert found == {"x": (3, 2, 1, COMMIT, later), "": (2, 2, 1, COMMIT, COMMIT)}


def test_reported_distances_that_do_not_fit(spark):
    """A degree of longitude on the equator is 111.19 km."""
    stops = [(0, 0.0, 0.0), (1, 1.0, 111.19), (2, 2.0, 111.25), (3, 3.0, None), (4, None, 5.0), (5, 5.0, None), (6, 6.0, 111.2)]
    rows = [event(stop_index=i, latitude=0.0, longitude=lon, distance_from_previous_km=km) for i, lon, km in stops]
    found = {r["stop_index"]: (r["reported_km"], r["leg_km"]) for r in route_distance_mismatches(frame(spark, rows)).collect()}
    assert found == {2: (111.25, 111.19), 3: (None, 111.19), 4: (5.0, None)}
