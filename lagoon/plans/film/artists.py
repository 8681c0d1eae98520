"""Profiles of the artists credited in the film and series dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.cleaning import sentinel_to_null
from lagoon.functions.nested import split_list
from lagoon.session import read_table

ARTIST = ["name", "birth_year"]


def _credit_lines(credits: DataFrame, dump: str) -> DataFrame:
    """The credit lines of one dump, reduced to what a profile needs."""
    fields = ["id", "tituloPincipal", "anoLancamento", "notaMedia", "nomeArtista", "anoNascimento", "titulosMaisConhecidos"]
    lines = sentinel_to_null(credits.select(*fields))
    return lines.select(
        F.lit(dump).alias("dump"),
        "id",
        F.col("tituloPincipal").alias("title"),
        F.col("anoLancamento").try_cast("int").alias("year"),
        F.col("notaMedia").try_cast("double").alias("rating"),
        F.col("nomeArtista").alias("name"),
        F.col("anoNascimento").try_cast("int").alias("birth_year"),
        F.col("titulosMaisConhecidos").alias("best_known"),
    )


def artist_filmographies(films: DataFrame, series: DataFrame) -> DataFrame:
    """Titles, active years, mean rating and best-known titles of every credited artist.

    An artist is a name with a birth year, which may be missing. Each title
    counts once per artist, however many credit lines it has. Best-known ids
    are looked up among the films, then among the series.
    """
    lines = _credit_lines(films, "film").union(_credit_lines(series, "series"))
    in_dump = lambda dump, c: F.when(F.col("dump") == dump, F.col(c))
    best_title = lambda dump: F.max_by(in_dump(dump, "title"), in_dump(dump, "title"))
    versions = lines.select("dump", "id", "title", "year", "rating").distinct()
    titles = versions.groupBy("id").agg(
        F.coalesce(best_title("film"), best_title("series")).alias("title"),
        *[F.max(in_dump(dump, c)).alias(f"{dump}_{c}") for dump in ("film", "series") for c in ("year", "rating")],
    )
    # an artist's own titles and best-known ones (those without a dump) are looked up together, so each name is shuffled once per id
    known_ids = F.transform(split_list(F.coalesce("best_known", F.lit(""))), lambda i: F.struct(F.lit(None).cast("string").alias("dump"), i.alias("id")))
    named = lines.filter(F.col("name").isNotNull())
    wanted = named.select(*ARTIST, F.inline(F.concat(F.array(F.struct("dump", "id")), known_ids))).distinct()
    found = wanted.join(titles, "id").filter(F.col("dump").isNotNull() | F.col("title").isNotNull())
    rows = found.select(
        *ARTIST,
        "dump",
        *[F.coalesce(in_dump("film", f"film_{c}"), in_dump("series", f"series_{c}")).alias(c) for c in ("year", "rating")],
        F.when(F.col("dump").isNull(), F.col("title")).alias("known"),
    )
    return rows.groupBy(*ARTIST).agg(
        F.count_if(F.col("dump") == "film").alias("films"),
        F.count_if(F.col("dump") == "series").alias("series"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("rating").alias("mean_rating"),
        F.array_sort(F.collect_list("known")).alias("known_for"),
    )


def artist_filmographies_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_filmographies(read_table(spark, root, "film_credits"), read_table(spark, root, "series_credits"))


# ------------------------------------------------------ DuckDB statements

def _lines_sql(table: str, dump: str) -> str:
    return f"""
SELECT '{dump}' AS dump, id, nullif(tituloPincipal, '\\N') AS title, TRY_CAST(anoLancamento AS INTEGER) AS year,
       TRY_CAST(notaMedia AS DOUBLE) AS rating, nullif(nomeArtista, '\\N') AS name, TRY_CAST(anoNascimento AS INTEGER) AS birth_year,
       nullif(titulosMaisConhecidos, '\\N') AS best_known
FROM {table} WHERE id <> '\\N'
"""


ARTIST_FILMOGRAPHIES_SQL = f"""
WITH l AS ({_lines_sql('film_credits', 'film')} UNION ALL {_lines_sql('series_credits', 'series')}),
t AS (SELECT dump, id, max(title) AS title, max(year) AS year, max(rating) AS rating FROM l GROUP BY dump, id),
c AS (SELECT DISTINCT name, birth_year, dump, id FROM l WHERE name IS NOT NULL),
a AS (
  SELECT name, birth_year, count(*) FILTER (WHERE dump = 'film') AS films, count(*) FILTER (WHERE dump = 'series') AS series,
         min(year) AS first_year, max(year) AS last_year, avg(rating) AS mean_rating
  FROM c JOIN t USING (dump, id) GROUP BY name, birth_year
),
k AS (SELECT DISTINCT name, birth_year, trim(unnest(string_split(best_known, ',')), ' ') AS id FROM l WHERE name IS NOT NULL),
f AS (
  SELECT name, birth_year, list_sort(list(coalesce(m.title, s.title))) AS known_for
  FROM k LEFT JOIN (FROM t WHERE dump = 'film') m ON m.id = k.id LEFT JOIN (FROM t WHERE dump = 'series') s ON s.id = k.id
  WHERE coalesce(m.title, s.title) IS NOT NULL GROUP BY name, birth_year
)
SELECT a.*, coalesce(f.known_for, []) AS known_for
FROM a LEFT JOIN f ON a.name = f.name AND a.birth_year IS NOT DISTINCT FROM f.birth_year
"""
