"""The append-only source log: batch and streaming reads, and checked appends."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schema import SOURCE_SCHEMA


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


# Tables of a delivery folder whose schema is fixed; declaring it skips schema
# inference from file footers on the driver.
DECLARED_SCHEMAS = {"delivery_events": SOURCE_SCHEMA, "delivery_backlog": SOURCE_SCHEMA}


def read_table(spark: SparkSession, folder: str, table: str, declared: bool = True) -> DataFrame:
    """Snapshot scan of ``<folder>/<table>.parquet`` under its declared schema, if it has one.

    With ``declared=False`` the columns are those that the files really have.
    """
    reader = spark.read
    if declared and table in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[table])
    return reader.parquet(table_path(folder, table))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Snapshot scan of a catalog table by qualified or bare name."""
    return spark.table(name)


def stream_table(spark: SparkSession, name: str) -> DataFrame:
    """Stream the rows appended to a catalog table."""
    return spark.readStream.table(name)


def scan_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Snapshot scan of a file or folder in any Spark file format."""
    return spark.read.format(fmt).load(path)


def stream_path(
    spark: SparkSession,
    path: str,
    schema: StructType = SOURCE_SCHEMA,
    fmt: str = "parquet",
    name_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files appended to a folder, under a declared schema.

    ``name_pattern`` restricts the stream to matching names in the folder, each
    a file or a table folder of part files; with
    ``max_files_per_trigger`` each micro-batch takes at most that many new files.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if name_pattern:
        if not re.search(r"[*?\[{]", name_pattern):
            # A stream takes a pattern, not a plain name, for either kind of entry.
            name_pattern = f"{name_pattern[:-1]}[{name_pattern[-1]}]"
        path = f"{path.rstrip('/')}/{name_pattern}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def check_schema(df: DataFrame, schema: StructType = SOURCE_SCHEMA) -> None:
    """Raise ``ValueError`` unless ``df`` has exactly the schema's columns, by name and type."""
    expected = {f.name: f.dataType for f in schema.fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    if len(df.schema.fields) != len(actual):
        raise ValueError("batch has repeated column names")
    missing = sorted(set(expected) - set(actual))
    extra = sorted(set(actual) - set(expected))
    wrong = sorted(n for n in expected if n in actual and actual[n] != expected[n])
    if missing or extra or wrong:
        raise ValueError(
            f"batch does not match the source schema: missing={missing} "
            f"extra={extra} wrong_type={wrong}"
        )


def append_events(df: DataFrame, log_path: str, schema: StructType = SOURCE_SCHEMA) -> None:
    """Append a batch of events to the source log after checking its schema.

    Values are not validated: NULLs, bad text and copies are appended as they
    are.  The write is one Spark job whose output becomes visible at job
    commit, so a failed append leaves the log as it was.
    """
    check_schema(df, schema)
    df.select(*schema.fieldNames()).write.mode("append").parquet(log_path)
