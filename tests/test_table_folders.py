"""Jobs over tables that are folders of part files, as large tables are."""

import pytest
from pyspark.sql import functions as F

from sleighstream.functions.timecols import parse_event_time
from sleighstream.operators.enrich import bronze, refine_warn_only, validated
from sleighstream.operators.models import delay_risk_model, score_delay_risk
from sleighstream.plans import layers, models, quality
from sleighstream.sources.log import append_events, read_table, stream_path

from .conftest import folder


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("parts"))
    for table in ["delivery_events", "delivery_backlog"]:
        read_table(spark, folder("sf0.001"), table).repartition(3).write.parquet(f"{base}/{table}.parquet")
    return base


@pytest.mark.parametrize("job", [layers.ingest_bronze_job, layers.refine_silver_job, layers.gold_summary_realtime_job, models.delay_anomaly_detection_job])
def test_streams_read_table_folders_in_full(spark, parts, job):
    expected, found = (job(spark, path) for path in (folder("sf0.001"), parts))
    columns = [c for c in expected.columns if not c.startswith(("ingestion_", "calculated_"))]
    assert found.count() == expected.count()
    assert found.select(columns).exceptAll(expected.select(columns)).isEmpty()


def test_rebuild_reads_both_tables(spark, parts):
    counts = {tuple(r) for r in layers.rebuild_all_layers_job(spark, parts).collect()}
    assert counts == {tuple(r) for r in layers.rebuild_all_layers_job(spark, folder("sf0.001")).collect()}
    assert all(n > 0 for _, n in counts)


def test_a_batch_with_other_columns_is_refused(spark, parts, tmp_path):
    log, good = f"{tmp_path}/log", read_table(spark, parts, "delivery_events")
    append_events(good, log)
    broken = [good.drop("magic_level"), good.withColumn("extra", F.lit(1)), good.withColumn("num_gifts", F.col("num_gifts").cast("long"))]
    for n, batch in enumerate(broken):
        batch.write.parquet(f"{tmp_path}/{n}/delivery_backlog.parquet")
        with pytest.raises(ValueError):
            append_events(read_table(spark, f"{tmp_path}/{n}", "delivery_backlog", declared=False), log)
    assert spark.read.parquet(log).count() == good.count()


def test_times_with_a_line_end_are_invalid(spark):
    rows = spark.createDataFrame([("2026-12-24T10:00:00",), ("2026-12-24T10:00:00\n",), ("2026-12-24T10:00:00.5\r\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time("t")).collect()] == [False, True, True]


def test_rule_counts_of_a_stream_and_of_a_batch(spark, parts, tmp_path):
    raw = stream_path(spark, parts, name_pattern="delivery_events.parquet")
    kept, none = refine_warn_only(bronze(raw), "rules")
    assert none is None
    query = kept.writeStream.option("checkpointLocation", f"{tmp_path}/c").trigger(availableNow=True).format("noop").start()
    query.awaitTermination()
    streamed = query.lastProgress["observedMetrics"]["rules"]
    batch, counts = quality.refine_silver_counted(spark, parts)
    batch.write.format("noop").mode("overwrite").save()
    assert {k: streamed[k] for k in counts.get} == counts.get and counts.get["positive_gifts"] > 0


def test_delay_scores_without_anything_to_learn_from(spark, parts):
    rows = validated(read_table(spark, parts, "delivery_events"))
    for train, rate in [(rows.limit(0), 0.5), (rows.where("status = 'delivered'").limit(8), 0.1)]:
        scores = score_delay_risk(delay_risk_model(train), rows, ["route_id"])
        assert [r[0] for r in scores.select("delay_score").distinct().collect()] == [rate]
