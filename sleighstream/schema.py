"""Column layouts of the source log and of the bronze and silver layers."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fixed source-log schema: one row per reported stop, as the producer writes it.
SOURCE_SCHEMA = StructType(
    [
        StructField("delivery_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("region", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("timezone", StringType()),
        StructField("gift_type", StringType()),
        StructField("num_gifts", IntegerType()),
        StructField("status", StringType()),
        StructField("delivery_time_seconds", IntegerType()),
        StructField("distance_from_previous_km", DoubleType()),
        StructField("weather_condition", StringType()),
        StructField("reindeer_speed_kmh", DoubleType()),
        StructField("magic_level", DoubleType()),
        StructField("route_id", LongType()),
        StructField("stop_index", IntegerType()),
        StructField("committed_at", TimestampType()),
    ]
)

SOURCE_COLUMNS = [f.name for f in SOURCE_SCHEMA.fields]

BRONZE_COLUMNS = SOURCE_COLUMNS + ["ingestion_timestamp", "ingestion_date"]

# Silver keeps the validated raw values, the parsed event time and the
# enrichment columns, in this order.
SILVER_COLUMNS = [
    "delivery_id",
    "delivery_timestamp",
    "delivery_date",
    "delivery_hour",
    "delivery_minute",
    "city",
    "country",
    "region",
    "latitude",
    "longitude",
    "timezone",
    "gift_type",
    "num_gifts",
    "status",
    "delivery_time_seconds",
    "adjusted_delivery_time_seconds",
    "distance_from_previous_km",
    "weather_condition",
    "weather_impact_factor",
    "reindeer_speed_kmh",
    "magic_level",
    "is_delivered",
    "is_delayed",
    "is_en_route",
    "effective_speed_kmh",
    "ingestion_timestamp",
]

# Statuses a validated event may carry (exact, case-sensitive text).
VALID_STATUSES = ["en_route", "delivered", "delayed"]
