"""First names and synthetic people.

``nomes`` holds (name, sex, total, year) counts. The people jobs draw a large
table of persons from the pool of known names and enrich it with drawn
attributes. Draws come from MD5 of '<seed>:<column>:<person_id>' (see
:mod:`lagoon.functions.draws`), so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from lagoon.functions.cleaning import label_ranges
from lagoon.functions.draws import assign_random_category, assign_random_int
from lagoon.operators.relational import best_per_group, global_rank, top_k, top_n_per_group
from lagoon.operators.sampling import sample_from_pool
from lagoon.session import read_table, work_folder
from lagoon.sources.writers import write_json_partitioned, write_parquet

# Education levels drawn for each person.
EDUCATION_LEVELS = ["Fundamental", "Médio", "Superior"]

# The thirteen South American countries drawn for each person.
COUNTRIES = [
    "Brasil", "Argentina", "Colômbia", "Chile", "Uruguai", "Paraguai", "Bolívia",
    "Peru", "Venezuela", "Equador", "Suriname", "Guiana", "Guiana Francesa",
]

# Generations by birth year, closed ranges, first match wins.
GENERATIONS = [
    (1945, 1964, "Baby Boomers"),
    (1965, 1979, "Geração X"),
    (1980, 1994, "Millenials - Y"),
    (1995, 2015, "Geração Z"),
]
OTHER_GENERATION = "Outras"

NAMES_SCHEMA = StructType(
    [
        StructField("nome", StringType()),
        StructField("total", LongType()),
        StructField("sexo", StringType()),
        StructField("ano", IntegerType()),
    ]
)


# --------------------------------------------------------------- names

def upper_names(names: DataFrame) -> DataFrame:
    """Names upper-cased with full Unicode case mapping ('joão' -> 'JOÃO')."""
    return names.withColumn("nome", F.upper("nome"))


def publish_names(spark: SparkSession, names: DataFrame, path: str) -> DataFrame:
    """Write upper-cased names as JSON partitioned by sex then year; read back."""
    write_json_partitioned(upper_names(names).select("nome", "total", "sexo", "ano"), path, ["sexo", "ano"])
    return spark.read.schema(NAMES_SCHEMA).json(path).select("nome", "sexo", "total", "ano")


def name_rows_by_year_sex(names: DataFrame) -> DataFrame:
    """Non-null name rows (not people) per year and sex, latest year first."""
    counts = names.groupBy("ano", "sexo").agg(F.count("nome").alias("name_rows"))
    return global_rank(counts, [F.col("ano").desc(), F.col("sexo").asc()])


def peak_name_per_sex(names: DataFrame) -> DataFrame:
    """Per sex, the (name, year) with the largest total; ties to name, then year."""
    sums = (
        upper_names(names)
        .filter(F.col("nome").isNotNull())
        .groupBy("sexo", "nome", "ano")
        .agg(F.sum("total").alias("total"))
    )
    best = best_per_group(sums, ["sexo"], [F.col("total").desc(), F.col("nome").asc(), F.col("ano").asc()])
    return best.select("sexo", "nome", "ano", "total")


def name_totals_by_year(names: DataFrame, k: int = 10) -> DataFrame:
    """Total registrations of each of the ``k`` earliest years, null names included."""
    sums = names.groupBy("ano").agg(F.sum("total").alias("total"))
    return top_k(sums, [F.col("ano").asc()], k, name=None)


def top_names_per_decade(names: DataFrame, since: int = 1950, n: int = 3) -> DataFrame:
    """The ``n`` most registered upper-cased names of each decade from ``since`` on, both sexes together."""
    decade = (F.floor(F.col("ano") / 10) * 10).cast("int")
    sums = (
        upper_names(names)
        .filter(F.col("nome").isNotNull())
        .withColumn("decade", decade)
        .filter(F.col("decade") >= since)
        .groupBy("decade", "nome")
        .agg(F.sum("total").alias("total"))
    )
    top = top_n_per_group(sums, ["decade"], [F.col("total").desc(), F.col("nome").asc()], n)
    return top.select("decade", "rank", "nome", "total")


# -------------------------------------------------------------- people

def sample_people(spark: SparkSession, names: DataFrame, n: int = 10_000_000, seed: int = 40) -> DataFrame:
    """``n`` persons, each with a first name drawn with replacement from the known names."""
    return sample_from_pool(spark, names, "nome", n, seed, key="person_id")


def enrich_people(people: DataFrame, seed: int = 40) -> DataFrame:
    """Add drawn education level, country and birth year (1945-2010)."""
    out = assign_random_category(people, "escolaridade", "person_id", EDUCATION_LEVELS, seed)
    out = assign_random_category(out, "pais", "person_id", COUNTRIES, seed)
    out = assign_random_int(out, "ano_nascimento", "person_id", 1945, 2010, seed)
    return out.select("person_id", "nome", "escolaridade", "pais", "ano_nascimento")


def people_born_after(people: DataFrame, year: int = 2000, inclusive: bool = False) -> DataFrame:
    """People born after ``year`` (or in it too, with ``inclusive``)."""
    c = F.col("ano_nascimento")
    return people.filter(c >= year if inclusive else c > year)


def count_cohort(people: DataFrame, lo: int = 1980, hi: int = 1994) -> DataFrame:
    """Number of people born from ``lo`` to ``hi``, both included (the millennial cohort by default)."""
    return people.agg(F.count_if(F.col("ano_nascimento").between(lo, hi)).alias("people"))


def generations_by_country(people: DataFrame) -> DataFrame:
    """People per country and generation (closed birth-year ranges), ranked by country and generation."""
    gen = label_ranges("ano_nascimento", GENERATIONS, OTHER_GENERATION)
    counts = people.groupBy("pais", gen.alias("generation")).agg(F.count(F.lit(1)).alias("people"))
    return global_rank(counts, [F.col("pais").asc(), F.col("generation").asc(), F.col("people").asc()])


# ------------------------------------------------------------------ jobs

def _names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "nomes")


def _people(spark: SparkSession, root: str) -> DataFrame:
    return enrich_people(sample_people(spark, _names(spark, root)))


def publish_names_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_names(spark, _names(spark, root), work_folder(spark, "publish_names"))


def name_rows_by_year_sex_job(spark: SparkSession, root: str) -> DataFrame:
    return name_rows_by_year_sex(_names(spark, root))


def peak_name_per_sex_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_name_per_sex(_names(spark, root))


def name_totals_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return name_totals_by_year(_names(spark, root))


def top_names_per_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return top_names_per_decade(_names(spark, root))


def sample_people_job(spark: SparkSession, root: str) -> DataFrame:
    """Draw the people table, write it for the enrichment job, read it back."""
    path = work_folder(spark, "sample_people")
    write_parquet(sample_people(spark, _names(spark, root)), path)
    return spark.read.parquet(path)


def enrich_people_job(spark: SparkSession, root: str) -> DataFrame:
    return _people(spark, root)


def people_born_after_job(spark: SparkSession, root: str) -> DataFrame:
    return people_born_after(_people(spark, root))


def count_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    return count_cohort(_people(spark, root))


def generations_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return generations_by_country(_people(spark, root))


# ------------------------------------------------------ DuckDB statements

PUBLISH_NAMES_SQL = "SELECT upper(nome) AS nome, sexo, total, ano FROM nomes"

NAME_ROWS_BY_YEAR_SEX_SQL = """
WITH c AS (SELECT ano, sexo, count(nome) AS name_rows FROM nomes GROUP BY ano, sexo)
SELECT CAST(row_number() OVER (ORDER BY ano DESC, sexo) AS INTEGER) AS rank, ano, sexo, name_rows FROM c
"""

PEAK_NAME_PER_SEX_SQL = """
WITH s AS (SELECT sexo, upper(nome) AS nome, ano, sum(total) AS total FROM nomes WHERE nome IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY sexo ORDER BY total DESC, nome, ano) AS k FROM s)
SELECT sexo, nome, ano, CAST(total AS BIGINT) AS total FROM r WHERE k = 1
"""

NAME_TOTALS_BY_YEAR_SQL = """
SELECT ano, CAST(sum(total) AS BIGINT) AS total FROM nomes GROUP BY ano ORDER BY ano LIMIT 10
"""

TOP_NAMES_PER_DECADE_SQL = """
WITH s AS (
  SELECT CAST(floor(ano / 10) * 10 AS INTEGER) AS decade, upper(nome) AS nome, sum(total) AS total
  FROM nomes WHERE nome IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY total DESC, nome) AS rank FROM s WHERE decade >= 1950)
SELECT decade, CAST(rank AS INTEGER) AS rank, nome, CAST(total AS BIGINT) AS total FROM r WHERE rank <= 3
"""

_H = "CAST(('0x' || substring(md5('40:{c}:' || CAST(person_id AS VARCHAR)), 1, 8)) AS BIGINT)"

SAMPLE_PEOPLE_SQL = f"""
WITH pool AS (
  SELECT row_number() OVER (ORDER BY nome) - 1 AS idx, nome FROM (SELECT DISTINCT nome FROM nomes WHERE nome IS NOT NULL)
), p AS (
  SELECT range AS person_id, {_H.format(c='nome')} % (SELECT count(*) FROM pool) AS idx FROM range(10000000)
)
SELECT p.person_id, pool.nome FROM p JOIN pool USING (idx)
"""

ENRICH_PEOPLE_SQL = f"""
WITH s AS ({SAMPLE_PEOPLE_SQL})
SELECT person_id, nome,
       ['Fundamental', 'Médio', 'Superior'][{_H.format(c='escolaridade')} % 3 + 1] AS escolaridade,
       ['Brasil', 'Argentina', 'Colômbia', 'Chile', 'Uruguai', 'Paraguai', 'Bolívia', 'Peru', 'Venezuela', 'Equador',
        'Suriname', 'Guiana', 'Guiana Francesa'][{_H.format(c='pais')} % 13 + 1] AS pais,
       CAST(1945 + {_H.format(c='ano_nascimento')} % 66 AS INTEGER) AS ano_nascimento
FROM s
"""

PEOPLE_BORN_AFTER_SQL = f"SELECT * FROM ({ENRICH_PEOPLE_SQL}) WHERE ano_nascimento > 2000"

COUNT_COHORT_SQL = f"SELECT count(*) AS people FROM ({ENRICH_PEOPLE_SQL}) WHERE ano_nascimento BETWEEN 1980 AND 1994"

GENERATIONS_BY_COUNTRY_SQL = f"""
WITH e AS ({ENRICH_PEOPLE_SQL}), g AS (
  SELECT pais, CASE WHEN ano_nascimento BETWEEN 1945 AND 1964 THEN 'Baby Boomers'
                    WHEN ano_nascimento BETWEEN 1965 AND 1979 THEN 'Geração X'
                    WHEN ano_nascimento BETWEEN 1980 AND 1994 THEN 'Millenials - Y'
                    WHEN ano_nascimento BETWEEN 1995 AND 2015 THEN 'Geração Z' ELSE 'Outras' END AS generation
  FROM e
), c AS (SELECT pais, generation, count(*) AS people FROM g GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY pais, generation, people) AS INTEGER) AS rank, pais, generation, people FROM c
"""
