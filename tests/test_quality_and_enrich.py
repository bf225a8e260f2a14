"""Rules, reports, quarantine and enrichment on hand-built edge rows."""

from pyspark.sql import functions as F

from sleighstream.operators.enrich import enrich, refine, refine_warn_only
from sleighstream.operators.quality import (
    RULE_NAMES,
    delivery_rules,
    quality_report,
    quarantine,
    source_audit,
)

from .rows import event, frame

EDGE_ROWS = [
    event(),
    event(delivery_id=None),
    event(delivery_id=""),
    event(timestamp=None),
    event(timestamp="not-a-time"),
    event(timestamp="2026-12-24T10:00:00"),
    event(status="lost"),
    event(status="Delivered"),
    event(status=None),
    event(latitude=90.0, longitude=-180.0),
    event(latitude=90.0001, longitude=0.0),
    event(latitude=0.0, longitude=None),
    event(num_gifts=0),
    event(num_gifts=-1),
    event(num_gifts=None),
    event(delivery_id=None, num_gifts=0),
]
# Which of EDGE_ROWS survive all five rules.
KEPT = [True, False, True, False, False, True, False, False, False, True, False, False, False, False, False, False]


def test_rules_keep_exactly_the_valid_rows(spark):
    silver = refine(frame(spark, EDGE_ROWS)).collect()
    assert len(silver) == sum(KEPT)


def test_quarantine_lists_every_failed_rule_in_order(spark):
    rejected = quarantine(frame(spark, EDGE_ROWS), delivery_rules()).collect()
    assert len(rejected) == len(EDGE_ROWS) - sum(KEPT)
    by_rules = sorted(tuple(r["failed_rules"]) for r in rejected)
    assert ("valid_delivery_id", "positive_gifts") in by_rules
    for names in by_rules:
        assert list(names) == [n for n in RULE_NAMES if n in names] and names


def test_quality_report_counts_and_all_rules(spark):
    report = {r["rule"]: r for r in quality_report(frame(spark, EDGE_ROWS), delivery_rules()).collect()}
    assert set(report) == set(RULE_NAMES) | {"all_rules"}
    total = len(EDGE_ROWS)
    for r in report.values():
        assert r["passed"] + r["failed"] == total
    assert report["all_rules"]["passed"] == sum(KEPT)
    assert report["valid_delivery_id"]["failed"] == 2
    assert report["valid_status"]["failed"] == 3
    assert report["positive_gifts"]["failed"] == 4


def test_quality_report_on_empty_input(spark):
    empty = frame(spark, [event()]).limit(0)
    rows = quality_report(empty, delivery_rules()).collect()
    assert len(rows) == 6
    assert all(r["passed"] == 0 and r["failed"] == 0 and r["pass_rate_pct"] is None for r in rows)


def test_source_audit_counts_null_ids_and_bad_status_only(spark):
    r = source_audit(frame(spark, EDGE_ROWS)).first()
    assert (r["total_rows"], r["null_delivery_ids"], r["invalid_status"]) == (len(EDGE_ROWS), 2, 2)
    empty = source_audit(frame(spark, [event()]).limit(0)).first()
    assert tuple(empty) == (0, 0, 0)


def test_warn_mode_keeps_rows_and_observes_failures(spark):
    df, observation = refine_warn_only(frame(spark, EDGE_ROWS))
    rows = df.collect()
    assert len(rows) == len(EDGE_ROWS)
    metrics = observation.get
    report = {r["rule"]: r["failed"] for r in quality_report(frame(spark, EDGE_ROWS), delivery_rules()).collect()}
    for name in RULE_NAMES:
        assert metrics[name] == report[name]
    bad_time = [r for r, src in zip(rows, EDGE_ROWS) if src["timestamp"] in (None, "not-a-time")]
    assert all(r["delivery_timestamp"] is None and r["delivery_hour"] is None for r in bad_time)
    # Filtering warn-mode output to passing rows gives silver.
    assert df.filter(F.col("delivery_id").isNotNull() & F.col("delivery_timestamp").isNotNull()
                     & F.col("status").isin("delivered", "en_route", "delayed")
                     & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
                     & (F.col("num_gifts") > 0)).count() == sum(KEPT)


def test_enrichment_formulas(spark):
    rows = [
        event(),
        event(distance_from_previous_km=0.0),
        event(distance_from_previous_km=-5.0),
        event(distance_from_previous_km=None),
        event(delivery_time_seconds=0),
        event(weather_condition="Snowy", delivery_time_seconds=45),
        event(weather_condition="Windy"),
        event(weather_condition=None),
        event(weather_condition=" Snowy"),
        event(status="en_route"),
    ]
    out = enrich(frame(spark, rows)).collect()
    base = out[0]
    assert base["effective_speed_kmh"] == 6000.0
    assert base["weather_impact_factor"] == 1.0 and base["adjusted_delivery_time_seconds"] == 60.0
    assert (base["is_delivered"], base["is_delayed"], base["is_en_route"]) == (1, 0, 0)
    assert [r["effective_speed_kmh"] for r in out[1:4]] == [0.0, 0.0, 0.0]
    assert out[4]["effective_speed_kmh"] is None
    assert out[5]["adjusted_delivery_time_seconds"] == 60.0
    assert [r["weather_impact_factor"] for r in out[6:9]] == [1.0, 1.0, 1.0]
    assert (out[9]["is_delivered"], out[9]["is_en_route"]) == (0, 1)
    assert base["delivery_hour"] == 10 and base["delivery_minute"] == 0
