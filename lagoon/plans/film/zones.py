"""Raw and trusted zones of the film lake.

Raw zone layout: ``<root>/raw/<origin>/<format>/<dataset>/yyyy/MM/dd/``
dated by ingestion day (an argument, never the clock). The trusted zone
holds Parquet: the CSV source unpartitioned with its text unchanged, the API
source typed and partitioned by ingestion year, month and day.

Landed API files are read whole, one row per file, and parsed with an
explicit schema. A file that is not a valid JSON array goes to a quarantine
list instead of silently vanishing; every other file contributes all its
elements.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.nested import json_array
from lagoon.plans.film.schemas import FILM_CSV_COLUMNS, MOVIE, MOVIE_FIELDS, TRUSTED_MOVIE, TRUSTED_MOVIE_COLUMNS
from lagoon.sources.lake import raw_folder
from lagoon.sources.readers import add_file_lineage, scan_csv_recursive, scan_files
from lagoon.sources.writers import write_csv, write_parquet, write_parquet_partitioned


# ------------------------------------------------------------ CSV source

def land_film_csv(credits: DataFrame, root: str, day: dt.date) -> str:
    """Write the dump unchanged as pipe CSV with a header for ``day``.

    Rerunning the same day replaces that day's folder.
    """
    folder = raw_folder(root, "local", "csv", "movies", day)
    write_csv(credits.select(*FILM_CSV_COLUMNS), folder, sep="|")
    return folder


def read_raw_film_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every pipe CSV file below ``folder`` at any depth, all text."""
    return scan_csv_recursive(spark, folder, FILM_CSV_COLUMNS, sep="|")


def trust_film_csv(spark: SparkSession, raw_root: str, trusted_path: str) -> DataFrame:
    """Copy all landed CSV days into one unpartitioned Parquet table, values unchanged."""
    write_parquet(read_raw_film_csv(spark, raw_root), trusted_path)
    return spark.read.parquet(trusted_path)


# ------------------------------------------------------------ API source

# landed by a crawler as .json, by Spark's text writer as .txt
LANDED_JSON = "*.{json,txt}"
LANDED_MOVIES = f"raw/api/json/movies*/*/*/*/{LANDED_JSON}"


def _parsed(body: Column) -> Column:
    """The films of a body, or NULL if the body is not a JSON array; an element that is no object is a NULL film."""
    return F.transform(json_array(body), lambda film: F.from_json(film, MOVIE))


def parse_movie_files(files: DataFrame) -> DataFrame:
    """Landed files (file_path, body) -> one typed row per film element.

    ``ano``, ``mes`` and ``dia`` come from the yyyy/MM/dd folders that
    directly contain the file.
    """
    parsed = files.select("file_path", _parsed(F.col("body")).alias("_films"))
    # the outer form keeps Spark from adding a filter that parses every body again
    rows = parsed.select("file_path", F.posexplode_outer("_films").alias("_pos", "_m")).filter(F.col("_pos").isNotNull())
    rows = rows.select(*[F.col("_m").getField(c).alias(c) for c in MOVIE_FIELDS], "file_path")
    return add_file_lineage(rows).select(*TRUSTED_MOVIE_COLUMNS)


def quarantine_movie_files(files: DataFrame) -> DataFrame:
    """Files whose body is not a valid JSON array, with their day and size."""
    bad = files.filter(json_array(F.col("body")).isNull())
    dated = add_file_lineage(bad)
    day = F.try_to_date(F.concat_ws("-", "ano", "mes", "dia"), "yyyy-MM-dd")
    return dated.select("file_path", day.alias("ingest_day"), F.length("body").cast("bigint").alias("body_chars"))


def read_landed_movie_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """All landed JSON film files below ``raw_root`` as (file_path, body), empty ones included."""
    return scan_files(spark, raw_root, LANDED_JSON, keep_empty=True)


def read_trusted_movies(
    spark: SparkSession, path: str, since: dt.date | None = None, until: dt.date | None = None
) -> DataFrame:
    """The trusted API table with ano, mes and dia kept as zero-padded text.

    ``since`` and ``until`` (inclusive) select ingestion days. The filter is
    on the partition columns only, so Spark prunes the folders of other days
    instead of reading them.
    """
    df = spark.read.schema(TRUSTED_MOVIE).parquet(path)
    day = F.concat_ws("-", "ano", "mes", "dia")
    if since is not None:
        df = df.filter(day >= F.lit(since.isoformat()))
    if until is not None:
        df = df.filter(day <= F.lit(until.isoformat()))
    return df


def trust_movie_files(spark: SparkSession, raw_root: str, trusted_path: str, quarantine_path: str) -> DataFrame:
    """Parse landed JSON arrays into the partitioned trusted table.

    Only the day partitions present in this run are replaced; unparseable
    files are written to ``quarantine_path`` beside the table.
    """
    files = read_landed_movie_files(spark, raw_root)
    write_parquet_partitioned(parse_movie_files(files), trusted_path, ["ano", "mes", "dia"])
    write_parquet(quarantine_movie_files(files), quarantine_path)
    return read_trusted_movies(spark, trusted_path)


# ------------------------------------------------------------------ jobs

def land_film_csv_job(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 1, 6)) -> DataFrame:
    """Land film_credits for ``day`` and read the day's folder back."""
    from lagoon.session import read_table, work_folder

    lake = work_folder(spark, "land_film_csv")
    folder = land_film_csv(read_table(spark, root, "film_credits"), lake, day)
    return read_raw_film_csv(spark, folder)


def trust_film_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the dump on one day, then trust every landed day."""
    from lagoon.session import read_table, work_folder

    lake = work_folder(spark, "trust_film_csv")
    land_film_csv(read_table(spark, root, "film_credits"), lake, dt.date(2025, 1, 6))
    return trust_film_csv(spark, f"{lake}/raw/local/csv/movies", f"{lake}/trusted/films_csv")


def quarantine_movie_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the list of rejected files where a trusted table would have it, and read it back."""
    from lagoon.session import read_table, work_folder

    rejected = f"{work_folder(spark, 'quarantine_movie_files')}/trusted/films_api_rejected"
    write_parquet(quarantine_movie_files(read_table(spark, root, "movie_files")), rejected)
    return spark.read.parquet(rejected)


# ------------------------------------------------------ DuckDB statements

_MOVIE_JSON = (
    '[{"movie_id":"BIGINT","title":"VARCHAR","overview":"VARCHAR","release_date":"VARCHAR",'
    '"popularity":"DOUBLE","vote_average":"DOUBLE","vote_count":"BIGINT","id_collection":"BIGINT",'
    '"collection":"VARCHAR","id_genres":["BIGINT"],"genres":["VARCHAR"],"keywords":["VARCHAR"]}]'
)

_VALID = "(CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END::JSON) = 'ARRAY' ELSE false END)"

TRUSTED_MOVIES_SQL = f"""
WITH f AS (SELECT file_path, unnest(from_json(body, '{_MOVIE_JSON}')) AS m FROM movie_files WHERE {_VALID})
SELECT m.movie_id, m.title, m.overview, m.release_date, m.popularity, m.vote_average, m.vote_count, m.id_collection,
       m.collection, m.id_genres, m.genres, m.keywords, file_path,
       regexp_extract(file_path, '(\\d{{4}})/(\\d{{2}})/(\\d{{2}})/[^/]*$', 1) AS ano,
       regexp_extract(file_path, '(\\d{{4}})/(\\d{{2}})/(\\d{{2}})/[^/]*$', 2) AS mes,
       regexp_extract(file_path, '(\\d{{4}})/(\\d{{2}})/(\\d{{2}})/[^/]*$', 3) AS dia
FROM f
"""

QUARANTINE_MOVIE_FILES_SQL = f"""
SELECT file_path,
       CAST(try_strptime(regexp_extract(file_path, '(\\d{{4}}/\\d{{2}}/\\d{{2}})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS ingest_day,
       CAST(length(body) AS BIGINT) AS body_chars
FROM movie_files WHERE NOT {_VALID}
"""

LAND_FILM_CSV_SQL = "SELECT " + ", ".join(FILM_CSV_COLUMNS) + " FROM film_credits"

TRUST_FILM_CSV_SQL = LAND_FILM_CSV_SQL
