"""Box-office actors: rankings and report lines.

Input ``actors_raw`` is all text with padded numbers (' 9'); numbers are read
after trimming, and counts are compared as numbers so 79 beats 9.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.cleaning import exact_mean
from lagoon.operators.relational import arg_extreme, global_rank
from lagoon.session import cut_lineage, read_table, work_folder
from lagoon.sources.lake import raw_folder
from lagoon.sources.readers import scan_csv_recursive
from lagoon.sources.writers import write_csv, write_parquet, write_text_lines

NUMBER = "decimal(38,10)"
ACTOR_COLUMNS = ["actor", "total_gross", "number_of_movies", "average_per_movie", "top_movie", "gross"]


def _num(c: str, t: str = NUMBER) -> F.Column:
    return F.trim(F.col(c)).try_cast(t)


def ingest_actors_csv(actors: DataFrame, lake: str, day: dt.date) -> DataFrame:
    """Land the actor list as delivered, comma CSV with bare carriage returns, and return it typed.

    Money is in millions, rounded half up to two places. A text that is no
    number gives null, as does an empty name. A rerun replaces the day's
    folder and the table ``trusted/actors``.
    """
    spark, root = actors.sparkSession, lake.rstrip("/")
    folder = raw_folder(root, "local", "csv", "actors", day)
    write_csv(actors.select(*ACTOR_COLUMNS), folder, lineSep="\r", quoteAll="true")
    landed = scan_csv_recursive(spark, folder, ACTOR_COLUMNS, sep=",", lineSep="\r")
    text = {c: F.regexp_replace(c, r"(?U)^\s+|\s+$", "") for c in ACTOR_COLUMNS}
    money = lambda c: F.round(F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), c.try_cast(NUMBER)), 2).try_cast("decimal(18,2)")
    whole = F.when(text["number_of_movies"].rlike("^[+-]?[0-9]+$"), text["number_of_movies"].try_cast("int"))
    typed = {c: F.nullif(text[c], F.lit("")) if c in ("actor", "top_movie") else money(text[c]) for c in ACTOR_COLUMNS}
    write_parquet(landed.select(*((typed | {"number_of_movies": whole})[c].alias(c) for c in ACTOR_COLUMNS)), f"{root}/trusted/actors")
    return spark.read.parquet(f"{root}/trusted/actors")


def actor_with_most_films(actors: DataFrame) -> DataFrame:
    """The actor with the most films; ties to the smaller name."""
    rows = actors.select("actor", _num("number_of_movies", "int").alias("movies")).filter(F.col("movies").isNotNull())
    return arg_extreme(rows, [F.col("movies").desc(), F.col("actor").asc()])


def mean_top_film_gross(actors: DataFrame) -> DataFrame:
    """Exact mean gross of the number-one films over actor rows, 2 places."""
    g = _num("gross")
    return actors.agg(exact_mean(F.sum(g), F.count(g), 2).alias("mean_gross"))


def actor_with_best_average(actors: DataFrame) -> DataFrame:
    """The actor with the highest average gross per film; ties to the smaller name."""
    rows = actors.select("actor", _num("average_per_movie").alias("_v")).filter(F.col("_v").isNotNull())
    best = arg_extreme(rows, [F.col("_v").desc(), F.col("actor").asc()])
    return best.select("actor", F.col("_v").cast("decimal(18,1)").alias("average_per_movie"))


def top_film_frequency(actors: DataFrame) -> DataFrame:
    """How many actors name each film as their number one, with a report line."""
    counts = actors.filter(F.col("top_movie").isNotNull()).groupBy("top_movie").agg(
        F.count(F.lit(1)).alias("actors")
    )
    lined = counts.withColumn(
        "line", F.format_string("O filme %s aparece %d vez(es) no dataset.", F.col("top_movie"), F.col("actors"))
    )
    return global_rank(lined, [F.col("actors").desc(), F.col("top_movie").asc()]).select(
        "rank", "top_movie", "actors", "line"
    )


def actors_by_total_gross(actors: DataFrame) -> DataFrame:
    """Every actor row by total gross (one decimal), with a report line."""
    rows = actors.select("actor", F.round(_num("total_gross"), 1).cast("decimal(18,1)").alias("total_gross"))
    lined = rows.withColumn(
        "line",
        F.concat(F.col("actor"), F.lit(" - "), F.coalesce(F.col("total_gross").cast("string"), F.lit("null")), F.lit(" milhões de dólares.")),
    )
    return global_rank(lined, [F.col("total_gross").desc_nulls_last(), F.col("actor").asc()]).select(
        "rank", "actor", "total_gross", "line"
    )


# ------------------------------------------------------------------ jobs

def _actors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "actors_raw")


def actor_with_most_films_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_with_most_films(_actors(spark, root))


def ingest_actors_csv_job(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 1, 6)) -> DataFrame:
    return ingest_actors_csv(_actors(spark, root), work_folder(spark, "ingest_actors_csv"), day)


def mean_top_film_gross_job(spark: SparkSession, root: str) -> DataFrame:
    return mean_top_film_gross(_actors(spark, root))


def actor_with_best_average_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_with_best_average(_actors(spark, root))


def top_film_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    """Also writes the report lines, in rank order, as UTF-8 text."""
    out = cut_lineage(top_film_frequency(_actors(spark, root)))
    write_text_lines(out, "line", ["rank"], work_folder(spark, "top_film_frequency"))
    return out


def actors_by_total_gross_job(spark: SparkSession, root: str) -> DataFrame:
    """Also writes the report lines, in rank order, as UTF-8 text."""
    out = cut_lineage(actors_by_total_gross(_actors(spark, root)))
    write_text_lines(out, "line", ["rank"], work_folder(spark, "actors_by_total_gross"))
    return out


# ------------------------------------------------------ DuckDB statements

ACTOR_WITH_MOST_FILMS_SQL = """
SELECT actor, TRY_CAST(trim(number_of_movies) AS INTEGER) AS movies FROM actors_raw
WHERE TRY_CAST(trim(number_of_movies) AS INTEGER) IS NOT NULL
ORDER BY movies DESC, actor LIMIT 1
"""

MEAN_TOP_FILM_GROSS_SQL = """
WITH a AS (
  SELECT CAST(sum(TRY_CAST(trim(gross) AS DECIMAL(38,10))) * 100 AS HUGEINT) AS s,
         count(TRY_CAST(trim(gross) AS DECIMAL(38,10))) AS n FROM actors_raw
)
SELECT CASE WHEN n > 0 THEN CAST(CAST(((2 * abs(s) + n) // (2 * n)) * sign(s) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS mean_gross
FROM a
"""

ACTOR_WITH_BEST_AVERAGE_SQL = """
SELECT actor, CAST(TRY_CAST(trim(average_per_movie) AS DECIMAL(38,10)) AS DECIMAL(18,1)) AS average_per_movie
FROM actors_raw WHERE TRY_CAST(trim(average_per_movie) AS DECIMAL(38,10)) IS NOT NULL
ORDER BY TRY_CAST(trim(average_per_movie) AS DECIMAL(38,10)) DESC, actor LIMIT 1
"""

TOP_FILM_FREQUENCY_SQL = """
WITH c AS (SELECT top_movie, count(*) AS actors FROM actors_raw WHERE top_movie IS NOT NULL GROUP BY top_movie)
SELECT CAST(row_number() OVER (ORDER BY actors DESC, top_movie) AS INTEGER) AS rank, top_movie, actors,
       'O filme ' || top_movie || ' aparece ' || actors || ' vez(es) no dataset.' AS line
FROM c
"""

ACTORS_BY_TOTAL_GROSS_SQL = """
WITH r AS (
  SELECT actor, CAST(round(TRY_CAST(trim(total_gross) AS DECIMAL(38,10)), 1) AS DECIMAL(18,1)) AS total_gross
  FROM actors_raw
)
SELECT CAST(row_number() OVER (ORDER BY total_gross DESC NULLS LAST, actor) AS INTEGER) AS rank, actor, total_gross,
       actor || ' - ' || coalesce(CAST(total_gross AS VARCHAR), 'null') || ' milhões de dólares.' AS line
FROM r
"""


def _typed_sql(c: str) -> str:
    bare = f"regexp_replace({c}, '^[\\s\\p{{Z}}\\x85]+|[\\s\\p{{Z}}\\x85]+$', '', 'g')"
    if c in ("actor", "top_movie"):
        return f"nullif({bare}, '') AS {c}"
    if c == "number_of_movies":
        return f"CASE WHEN regexp_full_match({bare}, '[+-]?[0-9]+') THEN TRY_CAST({bare} AS INTEGER) END AS {c}"
    number = f"CASE WHEN regexp_full_match({bare}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({bare} AS DECIMAL(38,10)) END"
    return f"TRY_CAST(round({number}, 2) AS DECIMAL(18,2)) AS {c}"


INGEST_ACTORS_CSV_SQL = f"SELECT {', '.join(map(_typed_sql, ACTOR_COLUMNS))} FROM actors_raw"
