"""Small hand-built delivery events for unit tests (made up for the tests)."""

import datetime as dt

from sleighstream.schema import SOURCE_SCHEMA

COMMIT = dt.datetime(2026, 12, 24, 12, 0, 0)


def event(**changes):
    """A valid base event (delivered, Clear, 60 s, 100 km, 1 gift) with ``changes`` applied."""
    row = {
        "delivery_id": "DLV-1-00000",
        "timestamp": "2026-12-24T10:00:00.000000",
        "city": "Testville",
        "country": "Testland",
        "region": "Europe",
        "latitude": 10.0,
        "longitude": 20.0,
        "timezone": "UTC+01:00",
        "gift_type": "Books",
        "num_gifts": 1,
        "status": "delivered",
        "delivery_time_seconds": 60,
        "distance_from_previous_km": 100.0,
        "weather_condition": "Clear",
        "reindeer_speed_kmh": 900.0,
        "magic_level": 0.9,
        "route_id": 1,
        "stop_index": 0,
        "committed_at": COMMIT,
    }
    row.update(changes)
    return row


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in SOURCE_SCHEMA.fields) for r in rows], SOURCE_SCHEMA)
