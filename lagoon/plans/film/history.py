"""Dated versions of API films, so that the catalogue can be queried as of any ingestion day.

A film's state on a day is its row in the day's last file. Equal states of
consecutive days on which the film was landed make up one version. The stored
history also keeps the days and files that each version was seen in. With them,
days can be added in any order: a late day may split a version or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoon.operators.relational import best_per_group
from lagoon.plans.film.schemas import MOVIE_FIELDS
from lagoon.plans.film.snapshot import with_ingest_day
from lagoon.plans.film.zones import TRUSTED_MOVIES_SQL, parse_movie_files
from lagoon.session import read_table, work_folder
from lagoon.sources.writers import write_parquet

STATE = [c for c in MOVIE_FIELDS if c not in ("movie_id", "keywords")]


def film_history(trusted: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per film version, with the ``seen`` days and files behind it.

    ``trusted`` are trusted API rows; ``stored`` is an earlier result to add
    them to. ``valid_to`` is the first day of the next version, null for the
    latest. A film's days meet in one task, one row for each.
    """
    rows = with_ingest_day(trusted).where("movie_id <> 0 and ingest_day is not null")
    states = rows.select("movie_id", F.struct(F.col("ingest_day").alias("day"), "file_path").alias("at"), *STATE)
    if stored is not None:
        states = states.unionByName(stored.select("movie_id", F.explode("seen").alias("at"), *STATE))
    # of two rows in one file either counts; the text of all columns makes the choice the same each time
    states = best_per_group(
        states.withColumn("day", F.col("at.day")), ["movie_id", "day"], [F.col("at.file_path").desc(), F.to_json(F.struct(*STATE)).asc()]
    )
    by_day = Window.partitionBy("movie_id").orderBy("day")
    state, before = F.struct(*STATE), F.lag(F.struct(*STATE)).over(by_day)
    runs = states.withColumn("_new", (~state.eqNullSafe(before)).cast("int")).withColumn("_run", F.sum("_new").over(by_day))
    versions = runs.groupBy("movie_id", "_run").agg(
        F.min("day").alias("valid_from"), F.min_by(F.struct(*STATE), "day").alias("_state"), F.array_sort(F.collect_list("at")).alias("seen")
    )
    until = F.lead("valid_from").over(Window.partitionBy("movie_id").orderBy("valid_from"))
    return versions.select("movie_id", "valid_from", until.alias("valid_to"), "_state.*", "seen")


def as_of(history: DataFrame, day) -> DataFrame:
    """The versions that were current on a day."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


def film_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of the even ingestion days, then add the odd ones to it as late arrivals."""
    trusted, lake = parse_movie_files(read_table(spark, root, "movie_files")), work_folder(spark, "film_history")
    even = F.coalesce(F.col("dia").try_cast("int") % 2 == 0, F.lit(False))
    write_parquet(film_history(trusted.where(even)), f"{lake}/1")
    write_parquet(film_history(trusted.where(~even), spark.read.parquet(f"{lake}/1")), f"{lake}/2")
    return spark.read.parquet(f"{lake}/2").drop("seen")


FILM_HISTORY_SQL = f"""
WITH s AS (
  SELECT movie_id, CAST(ano || '-' || mes || '-' || dia AS DATE) AS day, struct_pack({', '.join(f'{c} := {c}' for c in STATE)}) AS state
  FROM ({TRUSTED_MOVIES_SQL}) WHERE movie_id <> 0
  QUALIFY row_number() OVER (PARTITION BY movie_id, day ORDER BY file_path DESC) = 1
), r AS (SELECT *, lag(state) OVER (PARTITION BY movie_id ORDER BY day) IS DISTINCT FROM state AS new FROM s),
v AS (SELECT movie_id, day AS valid_from, lead(day) OVER (PARTITION BY movie_id ORDER BY day) AS valid_to, state FROM r WHERE new)
SELECT movie_id, valid_from, valid_to, {', '.join(f'state.{c}' for c in STATE)} FROM v
"""
