"""Named data-quality rules and the ways to apply them.

A rule is a boolean column.  A row passes a rule only when it evaluates to
TRUE; NULL counts as a failure everywhere (drop filter, warn counts, reports
and quarantine), so all of them agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.numeric import percent_of
from ..functions.timecols import parse_event_time
from ..schema import VALID_STATUSES

# Rule names in their reporting order.
RULE_NAMES = [
    "valid_delivery_id",
    "valid_timestamp",
    "valid_status",
    "valid_coordinates",
    "positive_gifts",
]


def delivery_rules(event_time: Column | None = None) -> dict[str, Column]:
    """The five drop rules of the silver layer, in reporting order.

    ``event_time`` may pass an already parsed event time; by default the raw
    ``timestamp`` text is parsed.
    """
    parsed = parse_event_time("timestamp") if event_time is None else event_time
    return {
        "valid_delivery_id": F.col("delivery_id").isNotNull(),
        "valid_timestamp": parsed.isNotNull(),
        "valid_status": F.col("status").isin(VALID_STATUSES),
        "valid_coordinates": F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0),
        "positive_gifts": F.col("num_gifts") > 0,
    }


def passes(rule: Column) -> Column:
    """TRUE only where the rule is TRUE (NULL becomes FALSE)."""
    return F.coalesce(rule, F.lit(False))


def all_pass(rules: dict[str, Column]) -> Column:
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & passes(rule)
    return cond


def expect_or_drop(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Keep only rows that satisfy every rule."""
    return df.filter(all_pass(rules))


def expect(
    df: DataFrame, rules: dict[str, Column], name: str = "quality"
) -> tuple[DataFrame, Observation | None]:
    """Warn mode: keep every row and count, per rule, the rows that break it.

    The counts are recorded as observed job metrics; read them from the
    returned ``Observation`` after an action on the returned DataFrame.  On a
    stream there is none: each batch's counts stand in the query's progress,
    under ``observedMetrics`` and ``name``.
    """
    metrics = [
        F.count_if(~passes(rule)).alias(rule_name) for rule_name, rule in rules.items()
    ]
    metrics.append(F.count(F.lit(1)).alias("rows"))
    if df.isStreaming:
        return df.observe(name, *metrics), None
    observation = Observation(name)
    return df.observe(observation, *metrics), observation


def quality_report(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Passed, failed and pass rate per rule, plus ``all_rules`` for rows passing every rule.

    One aggregation pass; a row failing several rules counts under each.
    """
    aggs = [F.count_if(passes(rule)).alias(name) for name, rule in rules.items()]
    aggs.append(F.count_if(all_pass(rules)).alias("all_rules"))
    aggs.append(F.count(F.lit(1)).alias("_total"))
    wide = df.agg(*aggs)
    names = list(rules) + ["all_rules"]
    long = wide.unpivot(["_total"], names, "rule", "passed")
    return long.select(
        F.col("rule"),
        F.col("passed").cast("long").alias("passed"),
        (F.col("_total") - F.col("passed")).cast("long").alias("failed"),
        percent_of(F.col("passed"), F.col("_total")).alias("pass_rate_pct"),
    )


def failed_rule_names(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    return F.array_compact(
        F.array(*[F.when(~passes(rule), F.lit(name)) for name, rule in rules.items()])
    )


def quarantine(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows failing at least one rule, with the names of all the rules they fail."""
    tagged = df.withColumn("failed_rules", failed_rule_names(rules))
    return tagged.filter(F.size("failed_rules") > 0)


def source_audit(raw: DataFrame) -> DataFrame:
    """Row count, NULL ids, and statuses present but outside the allowed set (one row)."""
    return raw.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if(F.col("delivery_id").isNull()).cast("long").alias("null_delivery_ids"),
        F.count_if(
            F.col("status").isNotNull() & ~F.col("status").isin(VALID_STATUSES)
        )
        .cast("long")
        .alias("invalid_status"),
    )
