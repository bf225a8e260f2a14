"""Bronze stamping and silver enrichment of delivery events.

All functions are stateless projections, so they apply unchanged to batch
and streaming DataFrames and fuse into a single codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import parse_event_time
from ..schema import SILVER_COLUMNS
from .quality import delivery_rules, expect, expect_or_drop

# Weather impact factors: a stop's duration is divided by its factor.
# Any other text, and NULL, counts as 1.0.
WEATHER_FACTORS = {"Clear": 1.0, "Cloudy": 0.95, "Foggy": 0.85, "Snowy": 0.75}
DEFAULT_WEATHER_FACTOR = 1.0


def bronze(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Every raw row unchanged, stamped with ingestion time and its UTC date."""
    stamp = F.current_timestamp() if ingested_at is None else ingested_at
    return raw.withColumns({"ingestion_timestamp": stamp, "ingestion_date": F.to_date(stamp)})


def weather_factor(
    col: Column, factors: dict[str, float] = WEATHER_FACTORS, default: float = DEFAULT_WEATHER_FACTOR
) -> Column:
    """Factor for the exact weather text (case and spaces matter); ``default`` otherwise."""
    expr = None
    for condition, factor in factors.items():
        expr = (F.when if expr is None else expr.when)(col == condition, F.lit(factor))
    return expr.otherwise(F.lit(default))


def enrich(df: DataFrame) -> DataFrame:
    """Parse event time and add status flags, effective speed and weather adjustment.

    effective_speed_kmh is distance / seconds * 3600 where distance > 0
    (NULL when seconds is 0 or NULL) and 0 otherwise.
    """
    ts = parse_event_time("timestamp")
    status = F.col("status")
    distance = F.col("distance_from_previous_km")
    seconds = F.col("delivery_time_seconds")
    factor = weather_factor(F.col("weather_condition"))
    columns = {
        "delivery_timestamp": ts,
        "delivery_date": F.to_date(ts),
        "delivery_hour": F.hour(ts),
        "delivery_minute": F.minute(ts),
        "weather_impact_factor": factor,
        "adjusted_delivery_time_seconds": seconds.cast("double") / factor,
        "is_delivered": F.when(status == "delivered", 1).otherwise(0),
        "is_delayed": F.when(status == "delayed", 1).otherwise(0),
        "is_en_route": F.when(status == "en_route", 1).otherwise(0),
        "effective_speed_kmh": F.when(
            distance > 0, F.try_divide(distance, seconds) * F.lit(3600.0)
        ).otherwise(F.lit(0.0)),
    }
    if "ingestion_timestamp" not in df.columns:
        columns["ingestion_timestamp"] = F.current_timestamp()
    # One projection; the repeated parse is shared by subexpression elimination.
    return df.withColumns(columns)


def validated(raw: DataFrame) -> DataFrame:
    """Enriched rows passing all five rules, keeping every input column as well."""
    enriched = enrich(raw)
    return expect_or_drop(enriched, delivery_rules(F.col("delivery_timestamp")))


def refine(raw: DataFrame) -> DataFrame:
    """Silver: rows passing all five rules, enriched, in silver column order."""
    return validated(raw).select(*SILVER_COLUMNS)


def refine_warn_only(raw: DataFrame, name: str = "silver_rules"):
    """Warn-mode silver: every row enriched and kept; per-rule failures observed.

    Returns ``(df, observation)``; the observation holds one count per rule
    once an action has run on ``df``.
    """
    enriched = enrich(raw)
    rules = delivery_rules(F.col("delivery_timestamp"))
    observed, observation = expect(enriched, rules, name)
    return observed.select(*SILVER_COLUMNS), observation
