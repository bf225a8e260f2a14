"""Every query with a DuckDB statement of its result returns the same rows."""

import pytest

from sleighstream.plans import audits, dashboard, health, insights, quality, tracking, widgets

from .conftest import assert_same_rows, duck, folder

PAIRS = [
    (quality, "quality_report_job", "QUALITY_REPORT_SQL"),
    (quality, "source_audit_job", "SOURCE_AUDIT_SQL"),
    (dashboard, "progress_kpis_job", "PROGRESS_KPIS_SQL"),
    (dashboard, "completion_trend_job", "COMPLETION_TREND_SQL"),
    (dashboard, "regions_latest_job", "REGIONS_LATEST_SQL"),
    (dashboard, "gift_types_latest_job", "GIFT_TYPES_LATEST_SQL"),
    (dashboard, "top_cities_job", "TOP_CITIES_SQL_QUERY"),
    (dashboard, "activity_feed_job", "ACTIVITY_FEED_SQL"),
    (dashboard, "duration_histogram_job", "DURATION_HISTOGRAM_SQL"),
    (dashboard, "weather_impact_job", "WEATHER_IMPACT_SQL"),
    (dashboard, "distance_trend_job", "DISTANCE_TREND_SQL"),
    (dashboard, "fleet_performance_job", "FLEET_PERFORMANCE_SQL"),
    (dashboard, "success_delay_trend_job", "SUCCESS_DELAY_TREND_SQL"),
    (dashboard, "geo_heatmap_job", "GEO_HEATMAP_SQL"),
    (dashboard, "status_breakdown_job", "STATUS_BREAKDOWN_SQL"),
    (dashboard, "summary_card_job", "SUMMARY_CARD_SQL"),
    (widgets, "kpi_tiles_job", "KPI_TILES_SQL"),
    (widgets, "rate_trend_job", "RATE_TREND_SQL"),
    (widgets, "region_bars_job", "REGION_BARS_SQL"),
    (widgets, "gift_type_bars_job", "GIFT_TYPE_BARS_SQL"),
    (widgets, "city_leaderboard_job", "CITY_LEADERBOARD_SQL"),
    (widgets, "live_feed_job", "LIVE_FEED_SQL"),
    (widgets, "duration_columns_job", "DURATION_COLUMNS_SQL"),
    (widgets, "weather_pie_job", "WEATHER_PIE_SQL"),
    (widgets, "distance_area_job", "DISTANCE_AREA_SQL"),
    (widgets, "map_points_job", "MAP_POINTS_SQL"),
    (insights, "cumulative_totals_job", "CUMULATIVE_TOTALS_SQL"),
    (insights, "kpi_deltas_job", "KPI_DELTAS_SQL"),
    (insights, "kpi_status_grades_job", "KPI_STATUS_GRADES_SQL"),
    (insights, "delay_alerts_job", "DELAY_ALERTS_SQL"),
    (insights, "gift_type_duration_extremes_job", "GIFT_TYPE_DURATION_EXTREMES_SQL"),
    (insights, "delay_drivers_job", "DELAY_DRIVERS_SQL"),
    (health, "table_row_counts_job", "TABLE_ROW_COUNTS_SQL"),
    (health, "latest_layer_rows_job", "LATEST_LAYER_ROWS_SQL"),
    (health, "status_counts_job", "STATUS_COUNTS_SQL"),
    (health, "overall_stats_job", "OVERALL_STATS_SQL"),
    (health, "ingest_rate_job", "INGEST_RATE_SQL"),
    (audits, "duplicate_id_report_job", "DUPLICATE_ID_REPORT_SQL"),
    (audits, "city_reference_mismatches_job", "CITY_REFERENCE_MISMATCHES_SQL"),
    (audits, "route_leg_distances_job", "ROUTE_LEG_DISTANCES_SQL"),
    (audits, "route_distance_mismatches_job", "ROUTE_DISTANCE_MISMATCHES_SQL"),
    (audits, "late_arrival_audit_job", "LATE_ARRIVAL_AUDIT_SQL"),
    (audits, "status_transitions_job", "STATUS_TRANSITIONS_SQL"),
    (tracking, "apply_delivery_changes_job", "APPLY_DELIVERY_CHANGES_SQL"),
    (tracking, "track_sleighs_job", "TRACK_SLEIGHS_SQL"),
    (tracking, "city_gift_coverage_job", "CITY_GIFT_COVERAGE_SQL"),
    (tracking, "late_drops_by_window_job", "LATE_DROPS_BY_WINDOW_SQL"),
    (tracking, "fill_missing_weather_job", "FILL_MISSING_WEATHER_SQL"),
    (tracking, "stream_quality_metrics_job", "STREAM_QUALITY_METRICS_SQL"),
    (tracking, "sleigh_work_sessions_job", "SLEIGH_WORK_SESSIONS_SQL"),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    path = folder(request.param)
    return path, duck(path)


@pytest.mark.parametrize("module,job,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_query_matches_sql(spark, tables, module, job, sql):
    path, con = tables
    actual = getattr(module, job)(spark, path).toPandas()
    expected = con.execute(getattr(module, sql)).df()
    assert_same_rows(actual, expected)


ORDERED = [
    (dashboard, "completion_trend_job", "COMPLETION_TREND_SQL"),
    (dashboard, "activity_feed_job", "ACTIVITY_FEED_SQL"),
    (dashboard, "duration_histogram_job", "DURATION_HISTOGRAM_SQL"),
    (dashboard, "regions_latest_job", "REGIONS_LATEST_SQL"),
    (widgets, "city_leaderboard_job", "CITY_LEADERBOARD_SQL"),
    (widgets, "rate_trend_job", "RATE_TREND_SQL"),
    (health, "ingest_rate_job", "INGEST_RATE_SQL"),
]


@pytest.mark.parametrize("module,job,sql", ORDERED, ids=[p[1] for p in ORDERED])
def test_ordered_queries_keep_order(spark, module, job, sql):
    path = folder("sf0.01")
    actual = getattr(module, job)(spark, path).toPandas()
    expected = duck(path).execute(getattr(module, sql)).df()
    first = actual.columns[0]
    assert [str(v) for v in actual[first]] == [str(v) for v in expected[first]]
