"""Physical plans: broadcasts where the side is bounded, no Python evaluation,
filters and pruning reaching the scan."""

from sleighstream.operators.enrich import refine
from sleighstream.operators.relational import latest_window
from sleighstream.operators.rollups import BY_REGION, gold_batch
from sleighstream.plans import dashboard, health, widgets
from sleighstream.sources.log import read_table
from sleighstream.streaming import pipeline

from .conftest import folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_window_join_broadcasts_the_one_row_side(spark):
    g2 = gold_batch(refine(read_table(spark, folder("sf0.001"), "delivery_events")), BY_REGION)
    plan = _plan(latest_window(g2))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_queries_stay_in_the_jvm(spark):
    path = folder("sf0.001")
    for job in [
        dashboard.progress_kpis_job,
        dashboard.weather_impact_job,
        widgets.city_leaderboard_job,
        health.overall_stats_job,
    ]:
        plan = _plan(job(spark, path))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(dashboard.weather_impact_job(spark, folder("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "reindeer_speed_kmh" not in scan and "magic_level" not in scan


def test_trailing_filter_prunes_stored_silver(spark):
    layout = pipeline.new_layout(spark, "t-plan")
    pipeline.run_bronze_silver(spark, folder("sf0.001"), layout, name_pattern="delivery_events.parquet")
    silver = pipeline.read_layer(spark, layout, pipeline.SILVER)
    plan = _plan(dashboard.weather_impact(silver, "2026-12-24T20:00:00"))
    assert "PartitionFilters: [isnotnull(delivery_date" in plan
    assert "GreaterThanOrEqual(delivery_timestamp" in plan


def test_newest_window_queries_scan_the_log_once(spark):
    for job in [dashboard.regions_latest_job, dashboard.top_cities_job, widgets.gift_type_bars_job, health.gold_freshness_job]:
        plan = _plan(job(spark, folder("sf0.001")))
        assert "FileScan parquet" not in plan  # the roll-up was written before, from one scan
