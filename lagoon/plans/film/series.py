"""The series CSV dump: landed and trusted unchanged, then one typed row per series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lagoon.plans.film.refined import csv_titles
from lagoon.plans.film.schemas import SERIES_CSV_COLUMNS
from lagoon.session import read_table, work_folder
from lagoon.sources.lake import raw_folder
from lagoon.sources.readers import scan_csv_recursive
from lagoon.sources.writers import write_csv, write_parquet


def csv_series(credits: DataFrame) -> DataFrame:
    """One typed row per series of the CSV dump."""
    return csv_titles(credits, "series_id", {"start_year": "anoLancamento", "end_year": "anoTermino"})


def ingest_series_csv(credits: DataFrame, lake: str, day: dt.date) -> DataFrame:
    """Land the series dump for ``day``, trust it unchanged, and return one typed row per series.

    A rerun replaces the day's folder and the trusted table ``trusted/series_csv``.
    """
    spark, root = credits.sparkSession, lake.rstrip("/")
    folder = raw_folder(root, "local", "csv", "series", day)
    write_csv(credits.select(*SERIES_CSV_COLUMNS), folder, sep="|")
    write_parquet(scan_csv_recursive(spark, folder, SERIES_CSV_COLUMNS, sep="|"), f"{root}/trusted/series_csv")
    return csv_series(spark.read.parquet(f"{root}/trusted/series_csv"))


def ingest_series_csv_job(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 1, 6)) -> DataFrame:
    return ingest_series_csv(read_table(spark, root, "series_credits"), work_folder(spark, "ingest_series_csv"), day)


# ------------------------------------------------------ DuckDB statements

def _whole(c: str, t: str) -> str:
    return f"max(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {t}) END)"


_CLEAN = ", ".join(f"nullif({c}, '\\N') AS {c}" for c in SERIES_CSV_COLUMNS)

INGEST_SERIES_CSV_SQL = f"""
WITH c AS (SELECT {_CLEAN} FROM series_credits), s AS (
  SELECT CAST(substr(id, 3) AS BIGINT) AS series_id, max(tituloPincipal) AS title, max(tituloOriginal) AS original_title,
         {_whole('anoLancamento', 'INTEGER')} AS start_year, {_whole('anoTermino', 'INTEGER')} AS end_year,
         {_whole('tempoMinutos', 'INTEGER')} AS runtime_minutes, max(TRY_CAST(notaMedia AS DOUBLE)) AS rating,
         {_whole('numeroVotos', 'BIGINT')} AS votes, max(genero) AS genero
  FROM c WHERE regexp_full_match(id, 'tt[0-9]+') GROUP BY 1
)
SELECT * EXCLUDE (genero), list_filter(list_transform(string_split(genero, ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS genres
FROM s
"""
