"""Profiles of raw text tables before cleaning: how much is missing, how varied a column is, what dominates it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.operators.relational import union_conformed
from lagoon.session import read_table

RAW_DUMPS = ["film_credits", "series_credits", "apps_raw", "concert_tours", "actors_raw"]


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per text column: rows, missing ones, distinct values, the most common value and the longest length.

    Null, blank, ``\\N`` and ``NaN`` are missing. Equal values are counted
    before they are shuffled, so a dominant value is a row per task from then
    on. A table without rows still has a row per column.
    """
    missing = F.col("value").isNull() | F.col("value").rlike(r"(?U)^\s*$") | F.col("value").isin("\\N", "NaN")
    cells = df.unpivot([], df.columns, "column_name", "value").select("column_name", F.when(~missing, F.col("value")).alias("value"))
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    top = F.min(F.when(present, F.struct((-F.col("n")).alias("n"), "value")))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("total"), F.sum(F.when(~present, F.col("n"))).alias("missing"), F.count_if(present).alias("distinct"),
        top.alias("top"), F.max(F.length("value")).alias("longest"),
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return columns.join(found, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", count(F.col("total")).alias("total_rows"), count(F.col("missing")).alias("missing_rows"),
        count(F.col("distinct")).alias("distinct_values"), F.col("top.value").alias("most_common"),
        count(-F.col("top.n")).alias("most_common_rows"), "longest",
    )


def profile_raw_dumps_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of the raw text dumps."""
    return union_conformed([profile_columns(read_table(spark, root, name), name) for name in RAW_DUMPS])


def profile_sql(table: str, columns: list[str]) -> str:
    """DuckDB statement of the profile of one table."""
    each = f"""
SELECT '{table}' AS table_name, '{{c}}' AS column_name, (SELECT count(*) FROM {table}) AS total_rows,
       (SELECT count(*) FROM {table}) - coalesce(sum(n), 0)::BIGINT AS missing_rows, count(*) AS distinct_values,
       (list(v ORDER BY n DESC, v))[1] AS most_common, coalesce(max(n), 0) AS most_common_rows, CAST(max(length(v)) AS INTEGER) AS longest
FROM (SELECT "{{c}}" AS v, count(*) AS n FROM {table}
      WHERE NOT regexp_full_match("{{c}}", '[\\s\\p{{{{Z}}}}\\x85]*') AND "{{c}}" NOT IN ('\\N', 'NaN') GROUP BY 1)
"""
    return " UNION ALL ".join(each.format(c=c) for c in columns)
