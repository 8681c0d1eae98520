"""The film lake end to end: landed raw files -> trusted -> refined -> catalog.

Given a raw root that holds the landed CSV dump (``raw/local/csv/movies``)
and landed API film files (``raw/api/json/movies``), one call trusts both
sources, builds and checks the unified star, writes it, and registers every
table by name so analysts can query the lake with SQL.

Layout under ``lake_root``: ``trusted/films_csv``, ``trusted/films_api``
(partitioned by ano, mes, dia), ``trusted/films_api_rejected`` and
``refined/<table>`` for the six star tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.plans.film import api, refined, snapshot, zones
from lagoon.plans.film.schemas import TRUSTED_MOVIE
from lagoon.sources.catalog import register_table
from lagoon.sources.versions import publish_tables
from lagoon.sources.writers import write_parquet

STAR_TABLES = ["rating_fact", "film_dim", "genre_dim", "franchise_dim", "release_date_dim", "film_keyword_bridge"]


def register_lake_tables(spark: SparkSession, lake_root: str, database: str) -> DataFrame:
    """Register the trusted and refined folders of ``lake_root`` in ``database``.

    One row per table: its name, its row count queried by name, and for the
    partitioned API table the number of day partitions (0 for the others).
    Registering again keeps the existing entries and refreshes them.
    """
    root = lake_root.rstrip("/")
    tables = {
        "films_csv": (f"{root}/trusted/films_csv", spark.read.parquet(f"{root}/trusted/films_csv").schema, []),
        "films_api": (f"{root}/trusted/films_api", TRUSTED_MOVIE, ["ano", "mes", "dia"]),
    }
    for name in STAR_TABLES:
        path = f"{root}/refined/{name}"
        tables[name] = (path, spark.read.parquet(path).schema, [])
    counts = []
    for name, (path, schema, parts) in tables.items():
        full = register_table(spark, database, name, path, schema, partition_by=parts, db_location=f"{root}/{database}.db")
        table = spark.table(full)
        n_parts = F.count_distinct(*parts) if parts else F.lit(0)
        counts.append(
            table.agg(F.count(F.lit(1)).alias("row_count"), n_parts.cast("bigint").alias("partitions")).select(
                F.lit(name).alias("table_name"), "row_count", "partitions"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_film_lake(
    spark: SparkSession, raw_root: str, lake_root: str, database: str, snapshot_root: str | None = None
) -> DataFrame:
    """Trust both landed sources, refine the unified star and register everything.

    With ``snapshot_root`` (kept current by the snapshot stream) the star is
    refined from the newest snapshot version instead of recomputing the
    latest row of every film from all trusted days.
    """
    from lagoon.streaming.snapshot_stream import current_snapshot

    root = lake_root.rstrip("/")
    films_csv = zones.trust_film_csv(spark, f"{raw_root.rstrip('/')}/raw/local/csv/movies", f"{root}/trusted/films_csv")
    films_api = zones.trust_movie_files(spark, raw_root, f"{root}/trusted/films_api", f"{root}/trusted/films_api_rejected")
    latest = current_snapshot(spark, snapshot_root) if snapshot_root else None
    if latest is not None:
        refined.refine_from_snapshot(spark, latest, films_csv, f"{root}/refined")
    else:
        refined.refine_unified(spark, films_api, films_csv, f"{root}/refined")
    return register_lake_tables(spark, root, database)


def build_film_lake(spark: SparkSession, responses: DataFrame, credits: DataFrame, lake_root: str) -> DataFrame:
    """Run every zone of the film lake in ``lake_root`` and return the flat films that the dashboard reads.

    ``lake_root`` holds the landed API film files (``raw/api/json/movies``).
    Films curated from the API ``responses`` land beside them, in a dataset of
    their own whose name sorts last, so that they count where both have a film
    on the same day. Each zone reads what the one before it wrote. The refined
    tables and the flat films are published together as one version. A rerun
    replaces what it wrote before and keeps one copy of every table.
    """
    root = lake_root.rstrip("/")
    latest = responses.agg(F.max("fetched_at")).first()[0]
    if latest is not None:
        films = api.curate_api_films(responses, cap=None)
        api.land_curated_films(films, root, latest.date(), dataset="movies_curated", buckets=64)
    zones.land_film_csv(credits, root, latest.date() if latest else dt.date(1970, 1, 1))
    films_csv = zones.trust_film_csv(spark, f"{root}/raw/local/csv/movies", f"{root}/trusted/films_csv")
    films_api = zones.trust_movie_files(spark, root, f"{root}/trusted/films_api", f"{root}/trusted/films_api_rejected")
    star = refined.sound_star(snapshot.latest_movie_snapshot(films_api), refined.csv_films(films_csv))
    paths = publish_tables(spark, star, f"{root}/refined")
    flat = refined.flat_films({name: spark.read.parquet(path) for name, path in paths.items()})
    write_parquet(flat, f"{root}/dashboard/films")
    return spark.read.parquet(f"{root}/dashboard/films")


def film_lake_sql() -> str:
    """DuckDB statement of :func:`build_film_lake` over the source tables."""
    landed = f"""
SELECT * FROM ({zones.TRUSTED_MOVIES_SQL}) UNION ALL
SELECT f.*, 'raw/api/json/movies_curated/' AS file_path, strftime(day, '%Y'), strftime(day, '%m'), strftime(day, '%d')
FROM ({api.ALL_API_FILMS_SQL}) f, (SELECT max(fetched_at) AS day FROM api_responses)
"""
    return refined.flat_films_sql(refined.star_sql(snapshot.snapshot_sql(landed)))


FILM_LAKE_SQL = film_lake_sql()
