"""Catalog tables: schemas, table definitions, batch writes and clustered rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Rows that a task sorts at most, about, when a table is clustered.
ROWS_PER_RANGE = 250_000


def ensure_schema(spark: SparkSession, name: str, comment: str | None = None, catalog: str | None = None) -> None:
    """Create the schema (database) if it is missing, in the current catalog unless one is named."""
    text = f" COMMENT '{_quote(comment)}'" if comment else ""
    place = f"`{catalog}`." if catalog else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {place}`{name}`{text}")


def use_schema(spark: SparkSession, name: str) -> None:
    """Make ``name`` the current schema for bare table names."""
    spark.sql(f"USE `{name}`")


def drop_schema(spark: SparkSession, name: str) -> None:
    """Drop a schema and its table definitions (external data stays where it is)."""
    spark.sql(f"DROP SCHEMA IF EXISTS `{name}` CASCADE")


def _drop_external(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name.replace("`", "")):
        return
    kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Type'").first()
    if kind is None or kind["data_type"].strip().upper() != "EXTERNAL":
        raise ValueError(f"{name} is not an external table; it will not be replaced")
    spark.sql(f"DROP TABLE {name}")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def ddl_columns(schema: StructType) -> str:
    """Names and types of a schema as they stand in table definitions."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def define_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
    replace: bool = False,
) -> None:
    """Register an external Parquet table at ``path`` with a comment and properties.

    With ``replace`` an existing definition of ``name`` is dropped first.  Only
    external tables are replaced: dropping their definition leaves their files
    where they are, while dropping a managed table would delete its data.
    """
    if replace:
        _drop_external(spark, name)
    parts = [f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns(schema)}) USING parquet"]
    if partition_by:
        parts.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")")
    parts.append(f"LOCATION '{_quote(path)}'")
    if comment:
        parts.append(f"COMMENT '{_quote(comment)}'")
    if properties:
        props = ", ".join(f"'{_quote(k)}' = '{_quote(v)}'" for k, v in properties.items())
        parts.append(f"TBLPROPERTIES ({props})")
    spark.sql(" ".join(parts))


def write_table(
    df: DataFrame,
    name: str,
    path: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write a batch DataFrame as an external Parquet table and return the table.

    The table is defined first, then filled in one job, so readers either
    see the committed files or none.
    """
    spark = df.sparkSession
    define_table(spark, name, df.schema, path, comment, properties, partition_by, replace=True)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.insertInto(name)
    return spark.table(name)


def overwrite_table(
    df: DataFrame, name: str, path: str, comment: str | None = None, properties: dict[str, str] | None = None
) -> DataFrame:
    """Replace the rows of an external Parquet table, which is defined at ``path`` if it is missing.

    The table's definition and place stay, so readers by name are not disturbed.
    """
    define_table(df.sparkSession, name, df.schema, path, comment, properties)
    df.write.insertInto(name, overwrite=True)
    return df.sparkSession.table(name)


def write_version(
    df: DataFrame, name: str, path: str, keys: list[str], buckets: int, comment: str | None = None
) -> DataFrame:
    """Write a new version of an external table to ``path``, then point ``name`` at it.

    Rows are bucketed and sorted by ``keys``, so that a later join on them leaves
    the table where it is and moves only the other side.  Until the last step readers
    see the old version, whose files stay where they are; a run that fails before it
    changes nothing.  A table keeps the number of buckets that it was made with.
    """
    spark, staging = df.sparkSession, f"{name}__next" if not name.endswith("`") else f"{name[:-1]}__next`"
    exists = spark.catalog.tableExists(name.replace("`", ""))
    if exists:
        made_with = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Num Buckets'").first()
        buckets = int(made_with["data_type"])
    _drop_external(spark, staging)
    writer = df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).option("path", path)
    writer.saveAsTable(staging.replace("`", ""))
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote(path)}'")
        spark.catalog.refreshTable(name)
        _drop_external(spark, staging)
    else:
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
        if comment:
            spark.sql(f"COMMENT ON TABLE {name} IS '{_quote(comment)}'")
    return spark.table(name)


def cluster_table(
    df: DataFrame,
    order_by: list[str],
    path: str,
    partitions: int | None = None,
    max_records_per_file: int = 5_000_000,
) -> None:
    """Rewrite rows into a new location, range-partitioned and sorted by ``order_by``.

    Each output file then covers a narrow, non-overlapping range of the
    leading columns, so Parquet min/max statistics let filters on them skip
    whole files and row groups.  Without ``partitions`` the number of ranges
    follows the session's shuffle-partition setting, coalesced by adaptive
    execution to its advisory partition size, or the number of rows, if they
    are too many for that setting; files are capped at
    ``max_records_per_file`` rows.  The source table is not touched.
    """
    if partitions is None:
        ranges = -(-df.count() // ROWS_PER_RANGE)
        partitions = ranges if ranges > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    (
        ranged.sortWithinPartitions(*order_by)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .parquet(path)
    )
