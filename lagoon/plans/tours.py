"""Concert tours: clean a scraped ranking, then answer five questions.

Money arrives as text like '$1,200,000[b]' and titles carry footnote marks.
:func:`clean_tours` is a single projection; the questions read its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from lagoon.functions.cleaning import exact_mean, parse_money, strip_annotations
from lagoon.operators.relational import arg_extreme, top_k
from lagoon.session import read_table, work_folder
from lagoon.sources.writers import write_csv

CLEAN_SCHEMA = StructType(
    [
        StructField("rank", IntegerType()),
        StructField("actual_gross", DecimalType(18, 2)),
        StructField("adjusted_gross", DecimalType(18, 2)),
        StructField("artist", StringType()),
        StructField("tour_title", StringType()),
        StructField("shows", IntegerType()),
        StructField("average_gross", DecimalType(18, 2)),
        StructField("start_year", IntegerType()),
        StructField("end_year", IntegerType()),
    ]
)


def clean_tours(raw: DataFrame) -> DataFrame:
    """Drop peak, all-time peak and ref; parse money; strip title marks; split years."""
    start = F.nullif(F.regexp_extract("years", r"(\d{4})", 1), F.lit("")).try_cast("int")
    end = F.nullif(F.regexp_extract("years", r"[-–]\s*(\d{4})", 1), F.lit("")).try_cast("int")
    return raw.select(
        F.col("rank").try_cast("int").alias("rank"),
        parse_money("actual_gross").alias("actual_gross"),
        parse_money("adjusted_gross").alias("adjusted_gross"),
        "artist",
        strip_annotations("tour_title").alias("tour_title"),
        F.col("shows").try_cast("int").alias("shows"),
        parse_money("average_gross").alias("average_gross"),
        start.alias("start_year"),
        F.coalesce(end, start).alias("end_year"),
    )


def most_frequent_artist(tours: DataFrame) -> DataFrame:
    """Artist with most tours; ties to the higher mean actual gross, then name."""
    per = tours.groupBy("artist").agg(
        F.count(F.lit(1)).alias("tours"),
        exact_mean(F.sum("actual_gross"), F.count("actual_gross"), 2).alias("mean_actual_gross"),
    )
    return arg_extreme(per, [F.col("tours").desc(), F.col("mean_actual_gross").desc_nulls_last(), F.col("artist").asc()])


def best_single_year_tour(tours: DataFrame) -> DataFrame:
    """Highest average gross among tours that start and end in the same year."""
    rows = tours.filter((F.col("start_year") == F.col("end_year")) & F.col("average_gross").isNotNull())
    best = arg_extreme(rows, [F.col("average_gross").desc(), F.col("tour_title").asc(), F.col("artist").asc()])
    return best.select("tour_title", "artist", "average_gross")


def best_gross_per_show(tours: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` tours with the highest adjusted gross per show (2 places)."""
    rows = tours.filter(F.col("adjusted_gross").isNotNull() & F.col("shows").isNotNull() & (F.col("shows") != 0))
    gps = rows.select(
        "tour_title", "artist", exact_mean(F.col("adjusted_gross"), F.col("shows"), 2).alias("gross_per_show")
    )
    return top_k(gps, [F.col("gross_per_show").desc(), F.col("tour_title").asc(), F.col("artist").asc()], k)


def leader_gross_by_year(tours: DataFrame) -> DataFrame:
    """Actual gross per start year of the artist with the largest total."""
    totals = tours.groupBy("artist").agg(F.sum("actual_gross").alias("_t"))
    leader = arg_extreme(totals, [F.col("_t").desc_nulls_last(), F.col("artist").asc()]).select("artist")
    mine = tours.join(F.broadcast(leader), "artist", "left_semi")
    return mine.groupBy("artist", "start_year").agg(F.sum("actual_gross").cast("decimal(38,2)").alias("actual_gross"))


def artists_by_shows(tours: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` artists with the most shows."""
    per = tours.groupBy("artist").agg(F.sum("shows").cast("bigint").alias("shows"))
    return top_k(per, [F.col("shows").desc_nulls_last(), F.col("artist").asc()], k).select("rank", "artist", "shows")


# ------------------------------------------------------------------ jobs

def _tours(spark: SparkSession, root: str) -> DataFrame:
    return clean_tours(read_table(spark, root, "concert_tours"))


def clean_tours_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean, write as UTF-8 CSV with a header, and return what reads back."""
    path = work_folder(spark, "clean_tours")
    write_csv(_tours(spark, root), path)
    return (
        spark.read.schema(CLEAN_SCHEMA)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def most_frequent_artist_job(spark: SparkSession, root: str) -> DataFrame:
    return most_frequent_artist(_tours(spark, root))


def best_single_year_tour_job(spark: SparkSession, root: str) -> DataFrame:
    return best_single_year_tour(_tours(spark, root))


def best_gross_per_show_job(spark: SparkSession, root: str) -> DataFrame:
    return best_gross_per_show(_tours(spark, root))


def leader_gross_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return leader_gross_by_year(_tours(spark, root))


def artists_by_shows_job(spark: SparkSession, root: str) -> DataFrame:
    return artists_by_shows(_tours(spark, root))


# ------------------------------------------------------ DuckDB statements

CLEAN_TOURS_SQL = """
SELECT TRY_CAST("rank" AS INTEGER) AS rank,
       TRY_CAST(regexp_replace(actual_gross, '\\[[^\\]]*\\]|[$,+\\s]', '', 'g') AS DECIMAL(18,2)) AS actual_gross,
       TRY_CAST(regexp_replace(adjusted_gross, '\\[[^\\]]*\\]|[$,+\\s]', '', 'g') AS DECIMAL(18,2)) AS adjusted_gross,
       artist,
       regexp_replace(tour_title, '\\[[a-z0-9]+\\]|[*‡†.:]', '', 'g') AS tour_title,
       TRY_CAST(shows AS INTEGER) AS shows,
       TRY_CAST(regexp_replace(average_gross, '\\[[^\\]]*\\]|[$,+\\s]', '', 'g') AS DECIMAL(18,2)) AS average_gross,
       TRY_CAST(nullif(regexp_extract(years, '(\\d{4})', 1), '') AS INTEGER) AS start_year,
       coalesce(TRY_CAST(nullif(regexp_extract(years, '[-–]\\s*(\\d{4})', 1), '') AS INTEGER),
                TRY_CAST(nullif(regexp_extract(years, '(\\d{4})', 1), '') AS INTEGER)) AS end_year
FROM concert_tours
"""

_CLEAN = "(" + CLEAN_TOURS_SQL + ")"

MOST_FREQUENT_ARTIST_SQL = f"""
WITH t AS {_CLEAN}, p AS (
  SELECT artist, count(*) AS tours, CAST(sum(actual_gross) * 100 AS HUGEINT) AS s, count(actual_gross) AS n
  FROM t GROUP BY artist
)
SELECT artist, tours,
       CASE WHEN n > 0 THEN CAST(CAST(((2 * abs(s) + n) // (2 * n)) * sign(s) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END
         AS mean_actual_gross
FROM p ORDER BY tours DESC, mean_actual_gross DESC NULLS LAST, artist LIMIT 1
"""

BEST_SINGLE_YEAR_TOUR_SQL = f"""
WITH t AS {_CLEAN}
SELECT tour_title, artist, average_gross FROM t
WHERE start_year = end_year AND average_gross IS NOT NULL
ORDER BY average_gross DESC, tour_title, artist LIMIT 1
"""

BEST_GROSS_PER_SHOW_SQL = f"""
WITH t AS {_CLEAN}, g AS (
  SELECT tour_title, artist, CAST(adjusted_gross * 100 AS HUGEINT) AS u, shows AS n FROM t
  WHERE adjusted_gross IS NOT NULL AND shows IS NOT NULL AND shows <> 0
), r AS (
  SELECT tour_title, artist,
         CAST(CAST(((2 * abs(u) + abs(n)) // (2 * abs(n))) * sign(u) * sign(n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS gross_per_show
  FROM g
)
SELECT CAST(row_number() OVER (ORDER BY gross_per_show DESC, tour_title, artist) AS INTEGER) AS rank,
       tour_title, artist, gross_per_show
FROM r ORDER BY gross_per_show DESC, tour_title, artist LIMIT 3
"""

LEADER_GROSS_BY_YEAR_SQL = f"""
WITH t AS {_CLEAN}, l AS (
  SELECT artist FROM t GROUP BY artist ORDER BY sum(actual_gross) DESC NULLS LAST, artist LIMIT 1
)
SELECT artist, start_year, CAST(sum(actual_gross) AS DECIMAL(38,2)) AS actual_gross
FROM t WHERE artist IN (SELECT artist FROM l) GROUP BY artist, start_year
"""

ARTISTS_BY_SHOWS_SQL = f"""
WITH t AS {_CLEAN}, p AS (SELECT artist, CAST(sum(shows) AS BIGINT) AS shows FROM t GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY shows DESC NULLS LAST, artist) AS INTEGER) AS rank, artist, shows
FROM p ORDER BY shows DESC NULLS LAST, artist LIMIT 5
"""
