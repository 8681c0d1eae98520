"""Catalog: views, managed tables and lake folders registered by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return it queried by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_table_as(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace a table stored at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def register_table(
    spark: SparkSession,
    db: str,
    name: str,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    db_location: str | None = None,
) -> str:
    """Make a lake folder queryable as ``db.name``.

    The database is created if missing; the table is external (dropping it
    never touches the files). Registering again keeps the existing entry
    and only refreshes it. For a partitioned folder the existing partitions
    are discovered, otherwise the table would read as empty.
    """
    loc = f" LOCATION '{db_location}'" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)}{loc}")
    full = f"{db}.{name}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(full)} ({cols}) USING {fmt}{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(full)
    spark.catalog.refreshTable(full)
    return full
