"""KPI grades and alerts on made-up gold rows at their boundaries."""

import datetime as dt

from sleighstream.plans.insights import delay_alerts, kpi_status_grades

G4_SCHEMA = (
    "window_start timestamp, success_rate_percentage double, avg_time_to_delivery_minutes double, "
    "avg_reindeer_speed double, avg_magic_level double"
)


def _g4(spark, rows):
    return spark.createDataFrame(rows, G4_SCHEMA)


def _at(minutes):
    return dt.datetime(2026, 12, 24, 10, 0) + dt.timedelta(minutes=minutes)


def test_grades_at_band_edges(spark):
    cases = [
        (80.0001, "green", False),
        (80.0, "yellow", False),
        (70.0, "yellow", False),
        (69.99, "red", False),
        (85.0, "green", True),
        (None, None, None),
    ]
    for rate, color, meets in cases:
        row = kpi_status_grades(_g4(spark, [(_at(0), rate, 0.75, 800.0, 0.85)])).first()
        assert (row["success_color"], row["success_meets_target"]) == (color, meets)
        assert row["minutes_meets_target"] is True and row["speed_in_range"] is True
        assert row["magic_meets_target"] is True
    late = kpi_status_grades(_g4(spark, [(_at(0), 90.0, 0.7501, 1200.01, 0.8499), (_at(-10), 10.0, 0.1, 900.0, 0.9)])).first()
    assert late["window_start"] == _at(0)
    assert (late["minutes_meets_target"], late["speed_in_range"], late["magic_meets_target"]) == (False, False, False)


def test_alerts_thresholds_and_nulls(spark):
    g2 = spark.createDataFrame(
        [
            (_at(0), "Asia", 100, 9),
            (_at(0), "Europe", 100, 8),
            (_at(5), "Asia", 0, 0),
        ],
        "window_start timestamp, region string, total_deliveries long, delayed_deliveries long",
    )
    g4 = _g4(
        spark,
        [
            (_at(0), 90.0, 1.0, 900.0, 0.90),
            (_at(10), 90.0, 1.0, 900.0, 0.885),
            (_at(20), 90.0, 1.0, 900.0, 0.87),
            (_at(30), 90.0, 1.0, 900.0, None),
            (_at(40), 90.0, 1.0, 900.0, 0.80),
        ],
    )
    got = sorted((r["alert_type"], r["window_start"], r["subject"]) for r in delay_alerts(g2, g4).collect())
    # 9% > 8% alerts, exactly 8% does not, an empty window raises nothing; magic drops of
    # 1.5 points alert, a NULL level raises nothing and breaks the comparison after it.
    assert got == [
        ("high_delay_rate", _at(0), "Asia"),
        ("magic_level_drop", _at(10), "overall"),
        ("magic_level_drop", _at(20), "overall"),
    ]


def test_running_totals_skip_nulls(spark):
    from sleighstream.plans.insights import cumulative_totals

    g1 = spark.createDataFrame(
        [(_at(2), 3, None, 1.5), (_at(0), 1, 10, None), (_at(1), 2, 5, 2.25)],
        "window_start timestamp, total_deliveries long, total_gifts_delivered long, total_distance_traveled_km double",
    )
    got = [tuple(r)[1:] for r in cumulative_totals(g1).collect()]
    assert got == [(1, 1, 10, 0.0), (2, 3, 15, 2.25), (3, 6, 15, 3.75)]


def test_kpi_changes_are_null_where_either_side_is(spark):
    from sleighstream.plans.insights import kpi_deltas

    g4 = spark.createDataFrame(
        [
            (_at(0), 10, 50.0, 5.0, 1.0, 100.0, 900.0, 0.9),
            (_at(20), 12, None, 6.0, 1.5, 90.0, 950.0, 0.8),
        ],
        "window_start timestamp, period_deliveries long, success_rate_percentage double, "
        "delay_rate_percentage double, avg_time_to_delivery_minutes double, period_distance_km double, "
        "avg_reindeer_speed double, avg_magic_level double",
    )
    first, second = kpi_deltas(g4).collect()
    assert all(v is None for v in tuple(first)[1:])
    assert second["deliveries_change"] == 2 and second["success_rate_change"] is None
    assert abs(second["magic_pct_change"] + 10.0) < 1e-9 and second["distance_change"] == -10.0


def test_summary_card_and_tiles_on_large_and_null_values(spark):
    from sleighstream.plans.dashboard import summary_card
    from sleighstream.plans.widgets import kpi_tiles

    g4 = spark.createDataFrame(
        [
            (_at(0), 7, 85.25, 0.745, 52431234.56, 1003.4, 0.8543),
            (_at(-10), 3, None, None, None, None, None),
        ],
        "window_start timestamp, period_deliveries long, success_rate_percentage double, "
        "avg_time_to_delivery_minutes double, period_distance_km double, avg_reindeer_speed double, "
        "avg_magic_level double",
    )
    card = summary_card(g4).first()
    assert tuple(card) == ("Overall Performance", "7", "85.3%", "0.7 min", "52431235.0 km", "1003.0 km/h")
    tiles = kpi_tiles(g4).first()
    assert tuple(tiles) == (85.3, 7, 0.7, 52431235.0, 1003.0, 85.4)
    older = summary_card(g4.filter("period_deliveries = 3")).first()
    assert tuple(older) == ("Overall Performance", "3", None, None, None, None)
