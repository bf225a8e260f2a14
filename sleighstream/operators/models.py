"""Learning and forecasting on delivery events, all as distributed Spark jobs.

* ``delay_risk_model`` / ``score_delay_risk``: a Spark ML classifier (Bernoulli
  naive Bayes by default, one pass over the data; or logistic regression) on
  facts known when a stop is reported (place, weather, hour, and for the
  regression load, magic level and speed) predicting whether the stop ends
  delayed.
* ``forecast_gift_demand``: per-group linear trend over the most recent
  settled windows (``regr_slope`` / ``regr_intercept`` aggregates),
  projected over the coming windows.
* ``delay_anomalies``: windows whose delay count is improbably high against
  the group's own earlier delay rate (binomial z-score, causal baseline).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import as_timedelta
from .rollups import EVENT_TIME, tumble

# Facts known when a stop is reported.  Status, the status flags and the
# duration-derived columns reveal the outcome and are never features.
CATEGORICAL_FEATURES = ["city", "region", "weather_condition", "gift_type", "hour_of_day"]
NUMERIC_FEATURES = ["num_gifts", "magic_level", "reindeer_speed_kmh"]
LABEL = "is_delayed_label"


def _features(df: DataFrame) -> DataFrame:
    out = df.withColumn("hour_of_day", F.hour(EVENT_TIME).cast("string"))
    for c in ("city", "region", "weather_condition", "gift_type"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("(none)")))
    for c in NUMERIC_FEATURES:
        out = out.withColumn(c + "_known", F.col(c).isNotNull().cast("double")).withColumn(
            c + "_value", F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        )
    return out


def delay_risk_model(
    train: DataFrame,
    method: str = "naive_bayes",
    reg_param: float = 0.01,
    max_iter: int = 50,
) -> PipelineModel | float:
    """Fit the delay-risk pipeline on validated rows (label: status is 'delayed').

    Without delayed and other rows to tell apart there is nothing to fit; the
    result is then the delay rate, smoothed by one row of each kind.

    ``naive_bayes`` (the default) is a Bernoulli naive Bayes over one-hot
    place, weather, gift type and hour: fitting it is one pass to index the
    categories and one aggregation pass over the data, whatever its size.
    ``logistic`` fits a logistic regression on the same categories plus load,
    magic level and speed; it iterates over the data up to ``max_iter`` times.
    Categories unseen in training fall into an extra index at scoring time.
    """
    labelled = _features(train).withColumn(LABEL, (F.col("status") == "delayed").cast("double"))
    seen = labelled.agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("delayed")).first()
    if not 0 < (seen["delayed"] or 0) < seen["rows"]:
        return ((seen["delayed"] or 0) + 1) / (seen["rows"] + 2)
    indexed = [c + "_idx" for c in CATEGORICAL_FEATURES]
    vectors = [c + "_vec" for c in CATEGORICAL_FEATURES]
    indexer = StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep")
    if method == "naive_bayes":
        encoder = OneHotEncoder(inputCols=indexed, outputCols=vectors, handleInvalid="keep", dropLast=False)
        assembler = VectorAssembler(inputCols=vectors, outputCol="features")
        learner = NaiveBayes(featuresCol="features", labelCol=LABEL, modelType="bernoulli", smoothing=1.0)
    elif method == "logistic":
        encoder = OneHotEncoder(inputCols=indexed, outputCols=vectors, handleInvalid="keep")
        numeric = [c + "_value" for c in NUMERIC_FEATURES] + [c + "_known" for c in NUMERIC_FEATURES]
        assembler = VectorAssembler(inputCols=vectors + numeric, outputCol="features")
        learner = LogisticRegression(
            featuresCol="features", labelCol=LABEL, regParam=reg_param, maxIter=max_iter
        )
    else:
        raise ValueError(f"unknown method {method!r}; use 'naive_bayes' or 'logistic'")
    return Pipeline(stages=[indexer, encoder, assembler, learner]).fit(labelled)


def score_delay_risk(model: PipelineModel | float, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` plus ``delay_score``, the modelled probability that the stop ends delayed."""
    if isinstance(model, float):
        return rows.select(*keys, F.lit(model).alias("delay_score"))
    scored = model.transform(_features(rows))
    return scored.select(
        *keys, vector_to_array("probability").getItem(1).cast("double").alias("delay_score")
    )


def area_under_roc(scored: DataFrame, score: str = "delay_score", label: str = "label") -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label`` (ties count half).

    Computed from rank sums over scores rounded to 6 decimals: one grouping by
    score bucket, a running count over the buckets, and a global sum.
    """
    bucket = F.round(F.col(score), 6).alias("_bucket")
    by_score = scored.groupBy(bucket).agg(
        F.sum(F.col(label)).alias("pos"), F.sum(1 - F.col(label)).alias("neg")
    )
    # At most a million score buckets, so one ordered pass over them is small.
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    row = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("u"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    ).first()
    if not row["p"] or not row["n"]:
        return float("nan")
    return float(row["u"]) / (float(row["p"]) * float(row["n"]))


def forecast_gift_demand(
    silver: DataFrame,
    group: str = "region",
    window: str = "15 minutes",
    half_life: int = 8,
    horizon: int = 4,
    settle: str = "30 minutes",
) -> DataFrame:
    """Forecast gifts per ``group`` for the ``horizon`` windows after the newest event.

    History is the gift total of every window that ended at least ``settle``
    before the newest event time (later ones still receive late rows), 0 where
    a group had no delivery.  Each group's forecast extends a least-squares
    line through its whole history, in which a window counts half as much as one
    ``half_life`` windows later; forecasts are floored at 0.  With a single
    history window the forecast is flat.
    """
    step = int(as_timedelta(window).total_seconds())
    seconds = F.unix_seconds("delivery_timestamp")
    span = silver.agg(F.min(seconds).alias("oldest"), F.max(seconds).alias("newest")).first()
    newest = span["newest"] or 0
    last = (newest - int(as_timedelta(settle).total_seconds())) // step - 1
    windows = max(last - (span["oldest"] or 0) // step + 1, 0)

    # Sums over all windows, by age: empty windows add to these alone.
    ages = np.arange(min(windows, 64 * half_life))  # older ones weigh less than a double resolves
    weights = 0.5 ** (ages / half_life)
    s0, s1, s2 = (float((weights * ages**i).sum()) for i in range(3))
    totals = tumble(silver, window, (group,), [F.sum("num_gifts").cast("long").alias("gifts")])
    age = F.lit(last) - F.floor(F.col("window_start").cast("long") / step)
    history = totals.withColumn("_age", age).filter("_age >= 0")
    weighted = F.pow(F.lit(0.5), F.col("_age") / half_life) * F.col("gifts")
    fits = history.groupBy(group).agg(
        F.sum(weighted).alias("_y"),
        F.sum(weighted * F.col("_age")).alias("_ay"),
        F.coalesce(F.max(F.when(F.col("_age") == 0, F.col("gifts"))), F.lit(0)).alias("last_settled_gifts"),
    )
    spread = s0 * s2 - s1 * s1
    slope = (F.col("_ay") * s0 - F.col("_y") * s1) / spread if spread > 0 else F.lit(0.0)
    line = (F.col("_y") - slope * s1) / (s0 or 1.0) + slope * (F.lit(last) - F.col("_start") / step)
    start = F.lit((newest // step + 1) * step) + (F.col("_ahead") - 1) * step
    future = fits.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("_start", start)
    return future.select(
        group,
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + step).alias("window_end"),
        F.col("_ahead").cast("int").alias("steps_ahead"),
        F.greatest(line, F.lit(0.0)).cast("double").alias("forecast_gifts"),
        F.lit(windows).cast("long").alias("basis_windows"),
        "last_settled_gifts",
    )


def window_delay_counts(silver: DataFrame, group: str = "region", window: str = "5 minutes") -> DataFrame:
    """Deliveries and delayed deliveries per window and group (batch or streaming)."""
    return tumble(
        silver,
        window,
        (group,),
        [
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("is_delayed").cast("long").alias("delayed"),
        ],
    )


def score_delay_windows(
    counts: DataFrame,
    group: str,
    prior_delayed: Column,
    prior_deliveries: Column,
    prior_rate: Column | float,
    z_threshold: float = 3.0,
    min_delayed: int = 3,
    prior_rows: float = 50.0,
) -> DataFrame:
    """Flag windows whose delays are improbably many given the delays seen before them.

    The expected rate is the group's earlier delays over its earlier
    deliveries, shrunk toward ``prior_rate`` by ``prior_rows`` pseudo-rows.
    A window is flagged when its binomial z-score exceeds ``z_threshold`` and
    it has at least ``min_delayed`` delays.
    """
    expected = (F.coalesce(prior_delayed, F.lit(0)) + prior_rate * F.lit(prior_rows)) / (
        F.coalesce(prior_deliveries, F.lit(0)) + F.lit(prior_rows)
    )
    scored = counts.withColumn("expected_rate", expected)
    n, p = F.col("deliveries"), F.col("expected_rate")
    spread = F.sqrt(n * p * (1 - p))
    z = F.when(spread > 0, (F.col("delayed") - n * p) / spread)
    return (
        scored.withColumn("z_score", z)
        .filter((F.col("z_score") > z_threshold) & (F.col("delayed") >= min_delayed))
        .select(
            group,
            "window_start",
            "window_end",
            "deliveries",
            "delayed",
            (F.col("delayed") * 100.0 / n).alias("delay_rate_pct"),
            (p * 100.0).alias("expected_rate_pct"),
            F.col("z_score").cast("double").alias("z_score"),
        )
    )


def earlier_totals(counts: DataFrame, group: str) -> tuple[Column, Column]:
    """Running delayed and delivery totals of a group's earlier windows (window expressions)."""
    earlier = Window.partitionBy(group).orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.sum("delayed").over(earlier), F.sum("deliveries").over(earlier)


def with_earlier_rate(counts: DataFrame, delayed: int = 0, deliveries: int = 0) -> DataFrame:
    """``counts`` with ``_rate``: the delay rate of all groups' windows before each window.

    ``delayed`` and ``deliveries`` are the totals of still earlier windows.
    One row per window is ordered, whatever the number of groups; 0 where
    nothing came before.
    """
    each = counts.groupBy("window_start").agg(F.sum("delayed").alias("_d"), F.sum("deliveries").alias("_n"))
    earlier = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    d = F.coalesce(F.sum("_d").over(earlier), F.lit(0)) + delayed
    n = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + deliveries
    return counts.join(each.select("window_start", F.coalesce(F.try_divide(d, n), F.lit(0.0)).alias("_rate")), "window_start")


def delay_anomalies(
    silver: DataFrame,
    group: str = "region",
    window: str = "5 minutes",
    z_threshold: float = 3.0,
    min_delayed: int = 3,
    prior_rows: float = 50.0,
    prior_rate: float | None = None,
) -> DataFrame:
    """Windows whose delays are improbably many against the group's earlier delay rate.

    The expected rate of a window uses only earlier windows of its group
    (running sums over the per-window counts, one row per window and group),
    shrunk toward ``prior_rate`` (by default the rate of all earlier windows) by
    ``prior_rows`` pseudo-rows, so a window is judged on what was known
    before it.
    """
    counts = window_delay_counts(silver, group, window)
    if prior_rate is None:
        counts, prior_rate = with_earlier_rate(counts), F.col("_rate")
    before_delayed, before_deliveries = earlier_totals(counts, group)
    counts = counts.withColumns({"_pd": before_delayed, "_pn": before_deliveries})
    return score_delay_windows(
        counts, group, F.col("_pd"), F.col("_pn"), prior_rate, z_threshold, min_delayed, prior_rows
    )
