"""Latest snapshot per API film: an idempotent upsert keyed by movie_id.

A film can be landed on several days (with changed popularity and votes)
and even twice in one file. The current table keeps, per film, the row of
the latest ingestion day; among rows of that day the one whose file path
sorts last. Merging new days into an existing result gives the same table
as recomputing from all days, and merging the same data twice changes
nothing, because the choice depends only on the rows, not on their order.

Scale: the choice is a ``row_number`` per movie_id which Spark plans with a
partial group limit before the shuffle, so a film repeated in many files
moves one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.operators.relational import best_per_group
from lagoon.plans.film.schemas import MOVIE_FIELDS
from lagoon.sources.writers import write_parquet

SNAPSHOT_COLUMNS = MOVIE_FIELDS + ["file_path", "ingest_day"]


def with_ingest_day(trusted: DataFrame) -> DataFrame:
    """Add the ingestion date named by the ano, mes and dia folders."""
    day = F.try_to_date(F.concat_ws("-", "ano", "mes", "dia"), "yyyy-MM-dd")
    return trusted.withColumn("ingest_day", day)


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per movie_id: latest ingest_day, then last file_path.

    Rows of the same film in the same file may differ only in keywords; the
    rest of the row breaks that tie so the pick is still deterministic.
    """
    valid = rows.filter(F.col("movie_id").isNotNull() & (F.col("movie_id") != 0))
    order = [
        F.col("ingest_day").desc_nulls_last(),
        F.col("file_path").desc_nulls_last(),
        F.to_json(F.col("keywords")).asc_nulls_first(),
    ]
    return best_per_group(valid.select(*SNAPSHOT_COLUMNS), ["movie_id"], order).select(*SNAPSHOT_COLUMNS)


def latest_movie_snapshot(trusted: DataFrame) -> DataFrame:
    """Current row per film from the trusted API rows (all days)."""
    return latest_rows(with_ingest_day(trusted))


def merge_snapshot(current: DataFrame | None, new_trusted: DataFrame) -> DataFrame:
    """Upsert newly trusted rows into an existing snapshot table."""
    incoming = with_ingest_day(new_trusted).select(*SNAPSHOT_COLUMNS)
    if current is None:
        return latest_rows(incoming)
    return latest_rows(current.select(*SNAPSHOT_COLUMNS).unionByName(incoming))


def upsert_snapshot(spark: SparkSession, current_path: str | None, new_trusted: DataFrame, out_path: str) -> DataFrame:
    """Merge into the table at ``current_path`` and write the result to ``out_path``.

    Each version is a new folder, so a reader of the current version is
    never disturbed and a failed run leaves the previous version intact.
    """
    current = spark.read.parquet(current_path) if current_path else None
    write_parquet(merge_snapshot(current, new_trusted), out_path)
    return spark.read.parquet(out_path)


# ------------------------------------------------------------------ jobs

def latest_movie_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the days in two steps (first half, then the rest) and return the result."""
    from lagoon.plans.film.zones import parse_movie_files
    from lagoon.session import read_table, work_folder

    trusted = parse_movie_files(read_table(spark, root, "movie_files"))
    base = work_folder(spark, "latest_movie_snapshot")
    early = trusted.filter(F.concat_ws("-", "ano", "mes", "dia") < F.lit("2025-04-01"))
    late = trusted.filter(~(F.concat_ws("-", "ano", "mes", "dia") < F.lit("2025-04-01")))
    upsert_snapshot(spark, None, early, f"{base}/v1")
    return upsert_snapshot(spark, f"{base}/v1", late, f"{base}/v2")


# ------------------------------------------------------ DuckDB statements

def snapshot_sql(trusted_sql: str) -> str:
    """DuckDB statement of the latest snapshot over a trusted-rows statement."""
    return f"""
SELECT movie_id, title, overview, release_date, popularity, vote_average, vote_count, id_collection, collection,
       id_genres, genres, keywords, file_path, ingest_day
FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id
                               ORDER BY ingest_day DESC NULLS LAST, file_path DESC NULLS LAST, to_json(keywords) NULLS FIRST) AS k
  FROM (SELECT *, CAST(try_strptime(ano || '-' || mes || '-' || dia, '%Y-%m-%d') AS DATE) AS ingest_day
        FROM ({trusted_sql}) WHERE movie_id IS NOT NULL AND movie_id <> 0)
) WHERE k = 1
"""


def _latest_snapshot_sql() -> str:
    from lagoon.plans.film.zones import TRUSTED_MOVIES_SQL

    return snapshot_sql(TRUSTED_MOVIES_SQL)


LATEST_MOVIE_SNAPSHOT_SQL = _latest_snapshot_sql()
