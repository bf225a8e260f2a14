"""Laws that hold for any input: random made-up events, including broken ones."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sleighstream.operators.enrich import refine
from sleighstream.operators.quality import RULE_NAMES, delivery_rules, quality_report, quarantine
from sleighstream.operators.rollups import GOLD_TABLES, gold

from .rows import event, frame

TIMES = st.one_of(
    st.none(),
    st.sampled_from(["not-a-time", "", "2026-12-24T25:00:00", "24-12-2026T10:00:00"]),
    st.builds(
        lambda s, us: (dt.datetime(2026, 12, 24) + dt.timedelta(seconds=s, microseconds=us)).strftime(
            "%Y-%m-%dT%H:%M:%S.%f"
        ),
        st.integers(0, 86399),
        st.integers(0, 999999),
    ),
)

EVENTS = st.builds(
    lambda did, ts, status, lat, lon, gifts, secs, dist, weather, city: event(
        delivery_id=did,
        timestamp=ts,
        status=status,
        latitude=lat,
        longitude=lon,
        num_gifts=gifts,
        delivery_time_seconds=secs,
        distance_from_previous_km=dist,
        weather_condition=weather,
        city=city,
    ),
    st.one_of(st.none(), st.just(""), st.text("abc", min_size=1, max_size=3)),
    TIMES,
    st.sampled_from(["delivered", "en_route", "delayed", "Delivered", "lost", None]),
    st.one_of(st.none(), st.floats(-95, 95, allow_nan=False)),
    st.one_of(st.none(), st.floats(-185, 185, allow_nan=False)),
    st.one_of(st.none(), st.integers(-2, 50)),
    st.one_of(st.none(), st.integers(0, 200)),
    st.one_of(st.none(), st.floats(-10, 20000, allow_nan=False)),
    st.sampled_from(["Clear", "Cloudy", "Foggy", "Snowy", "Windy", " Snowy", None]),
    st.sampled_from(["A", "B", "B ", "Ü"]),
)

LAWS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@LAWS
@given(rows=st.lists(EVENTS, min_size=0, max_size=40))
def test_silver_and_quarantine_partition_the_input(spark, rows):
    raw = frame(spark, rows)
    kept = refine(raw).count()
    rejected = quarantine(raw, delivery_rules())
    assert kept + rejected.count() == len(rows)
    assert rejected.filter(F.size("failed_rules") == 0).count() == 0
    report = {r["rule"]: r for r in quality_report(raw, delivery_rules()).collect()}
    assert report["all_rules"]["passed"] == kept
    for name in RULE_NAMES + ["all_rules"]:
        assert report[name]["passed"] + report[name]["failed"] == len(rows)


@LAWS
@given(rows=st.lists(EVENTS, min_size=1, max_size=40), parts=st.integers(1, 5))
def test_gold_counts_add_up_and_ignore_partitioning(spark, rows, parts):
    silver = refine(frame(spark, rows))
    n = silver.count()
    for table in GOLD_TABLES:
        rolled = gold(silver, table).drop("calculated_at")
        count_col = rolled.columns[len(table.keys) + 2]
        total = rolled.agg(F.sum(count_col)).first()[0] or 0
        assert total == n
        spread = gold(silver.repartition(parts), table).drop("calculated_at")
        assert rolled.exceptAll(spread).count() == 0 and spread.exceptAll(rolled).count() == 0
    statuses = silver.groupBy("status").count().agg(F.sum("count")).first()[0] or 0
    assert statuses == n
