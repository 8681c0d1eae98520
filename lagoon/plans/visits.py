"""Outpatient visits: cleaning and counts per band, specialty, sex and city.

Visits, not patients, are counted, so repeated rows stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.cleaning import bucket_by_threshold, recode, title_case
from lagoon.operators.relational import global_rank, top_k, top_n_per_group
from lagoon.session import read_table, work_folder
from lagoon.sources.lake import raw_folder
from lagoon.sources.readers import scan_csv_recursive
from lagoon.sources.writers import write_csv, write_parquet

VISIT_COLUMNS = ["idade", "sexo", "municipio", "especialidade", "data_consulta"]

NOT_INFORMED = "Não informado"

# Age bands by inclusive upper bound: child, teenager, adult, then senior.
AGE_BOUNDS = [12, 17, 59]
AGE_LABELS = ["Criança", "Adolescente", "Adulto", "Idoso"]

# Sex codes spelled out; 'I' (indeterminate), NULL and anything else are not informed.
SEX_LABELS = {"M": "Masculino", "F": "Feminino"}


def clean_visits(raw: DataFrame) -> DataFrame:
    """Age and band, spelled-out sex, title-cased city and specialty, date and time."""
    age = F.coalesce(F.col("idade").cast("int"), F.lit(0))
    date_text = F.substring_index(F.col("data_consulta"), " ", 1)
    time_text = F.when(
        F.instr(F.col("data_consulta"), " ") > 0,
        F.expr("substring(data_consulta, instr(data_consulta, ' ') + 1)"),
    )
    return raw.select(
        age.alias("age"),
        bucket_by_threshold(age, AGE_BOUNDS, AGE_LABELS).alias("age_band"),
        recode("sexo", SEX_LABELS, NOT_INFORMED).alias("sex"),
        F.coalesce(title_case("municipio"), F.lit(NOT_INFORMED)).alias("city"),
        title_case("especialidade").alias("specialty"),
        F.try_to_date(date_text, "d/M/yyyy").alias("visit_date"),
        time_text.alias("visit_time"),
    )


def ingest_visits_csv(raw: DataFrame, lake: str, day: dt.date) -> DataFrame:
    """Land the visits as delivered, semicolon CSV in ISO-8859-1, and trust them unchanged.

    Rows with a character that the encoding lacks can't be landed; they are
    written to ``quarantine/visits``. A rerun replaces the day's folder and
    both tables.
    """
    spark, root, texts = raw.sparkSession, lake.rstrip("/"), VISIT_COLUMNS[1:]
    foreign = F.coalesce(F.exists(F.array(*texts), lambda text: text.rlike(r"[^\x{00}-\x{FF}]")), F.lit(False))
    rows = raw.select(*VISIT_COLUMNS, foreign.alias("_foreign"))
    write_parquet(rows.where("_foreign").drop("_foreign"), f"{root}/quarantine/visits")
    folder = raw_folder(root, "local", "csv", "visits", day)
    write_csv(rows.where("not _foreign").drop("_foreign"), folder, sep=";", encoding="ISO-8859-1")
    landed = scan_csv_recursive(spark, folder, VISIT_COLUMNS, sep=";", encoding="ISO-8859-1")
    write_parquet(landed.withColumn("idade", F.col("idade").cast("double")), f"{root}/trusted/visits")
    return spark.read.parquet(f"{root}/trusted/visits")


def surgeries_by_age_band(visits: DataFrame, month: int = 1, text: str = "Cirurgia") -> DataFrame:
    """Visits in ``month`` to a specialty containing ``text``, counted per age band, most first."""
    rows = visits.filter((F.month("visit_date") == month) & F.col("specialty").contains(text))
    counts = rows.groupBy("age_band").agg(F.count(F.lit(1)).alias("visits"))
    return global_rank(counts, [F.col("visits").desc(), F.col("age_band").asc()])


def visits_by_specialty_sex(visits: DataFrame) -> DataFrame:
    """Visits (not patients) per specialty and spelled-out sex."""
    return visits.groupBy("specialty", "sex").agg(F.count(F.lit(1)).alias("visits"))


def top_specialties_per_sex(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` specialties with most visits, separately for male and female patients."""
    rows = visits.filter(F.col("sex").isin("Masculino", "Feminino"))
    counts = rows.groupBy("sex", "specialty").agg(F.count(F.lit(1)).alias("visits"))
    top = top_n_per_group(counts, ["sex"], [F.col("visits").desc(), F.col("specialty").asc()], n)
    return top.select("sex", "rank", "specialty", "visits")


def top_cities_for_specialty(visits: DataFrame, specialty: str = "Psiquiatria", k: int = 10) -> DataFrame:
    """The ``k`` cities with most visits to ``specialty`` (missing cities count as one city)."""
    counts = visits.filter(F.col("specialty") == F.lit(specialty)).groupBy("city").agg(
        F.count(F.lit(1)).alias("visits")
    )
    return top_k(counts, [F.col("visits").desc(), F.col("city").asc()], k).select("rank", "city", "visits")


# ------------------------------------------------------------------ jobs

def _visits(spark: SparkSession, root: str) -> DataFrame:
    return clean_visits(read_table(spark, root, "consultas"))


def ingest_visits_csv_job(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 1, 6)) -> DataFrame:
    return ingest_visits_csv(read_table(spark, root, "consultas"), work_folder(spark, "ingest_visits_csv"), day)


def clean_visits_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean, write UTF-8 CSV with a header (no index column), return it."""
    out = _visits(spark, root)
    write_csv(out, work_folder(spark, "clean_visits"))
    return out


def surgeries_by_age_band_job(spark: SparkSession, root: str) -> DataFrame:
    return surgeries_by_age_band(_visits(spark, root))


def visits_by_specialty_sex_job(spark: SparkSession, root: str) -> DataFrame:
    return visits_by_specialty_sex(_visits(spark, root))


def top_specialties_per_sex_job(spark: SparkSession, root: str) -> DataFrame:
    return top_specialties_per_sex(_visits(spark, root))


def top_cities_for_specialty_job(spark: SparkSession, root: str) -> DataFrame:
    return top_cities_for_specialty(_visits(spark, root))


# ------------------------------------------------------ DuckDB statements
# Title case in SQL: each character is upper-cased when it starts the text
# or follows a non-letter, lower-cased otherwise.

def _title_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({c}) + 1), lambda i: "
        f"CASE WHEN i = 1 OR NOT regexp_matches(substring({c}, i - 1, 1), '\\p{{L}}') "
        f"THEN upper(substring({c}, i, 1)) ELSE lower(substring({c}, i, 1)) END), '') END"
    )


CLEAN_VISITS_SQL = f"""
SELECT CAST(coalesce(trunc(idade), 0) AS INTEGER) AS age,
       CASE WHEN coalesce(trunc(idade), 0) <= 12 THEN 'Criança' WHEN coalesce(trunc(idade), 0) <= 17 THEN 'Adolescente'
            WHEN coalesce(trunc(idade), 0) <= 59 THEN 'Adulto' ELSE 'Idoso' END AS age_band,
       CASE sexo WHEN 'M' THEN 'Masculino' WHEN 'F' THEN 'Feminino' ELSE 'Não informado' END AS sex,
       coalesce({_title_sql('municipio')}, 'Não informado') AS city,
       {_title_sql('especialidade')} AS specialty,
       CAST(try_strptime(split_part(data_consulta, ' ', 1), '%-d/%-m/%Y') AS DATE) AS visit_date,
       CASE WHEN strpos(data_consulta, ' ') > 0 THEN substring(data_consulta, strpos(data_consulta, ' ') + 1) END AS visit_time
FROM consultas
"""

_CLEAN = "(" + CLEAN_VISITS_SQL + ")"

SURGERIES_BY_AGE_BAND_SQL = f"""
WITH v AS {_CLEAN}, c AS (
  SELECT age_band, count(*) AS visits FROM v WHERE month(visit_date) = 1 AND contains(specialty, 'Cirurgia') GROUP BY age_band
)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, age_band) AS INTEGER) AS rank, age_band, visits FROM c
"""

VISITS_BY_SPECIALTY_SEX_SQL = f"""
WITH v AS {_CLEAN} SELECT specialty, sex, count(*) AS visits FROM v GROUP BY specialty, sex
"""

TOP_SPECIALTIES_PER_SEX_SQL = f"""
WITH v AS {_CLEAN}, c AS (
  SELECT sex, specialty, count(*) AS visits FROM v WHERE sex IN ('Masculino', 'Feminino') GROUP BY sex, specialty
), r AS (
  SELECT sex, CAST(row_number() OVER (PARTITION BY sex ORDER BY visits DESC, specialty) AS INTEGER) AS rank, specialty, visits FROM c
)
SELECT * FROM r WHERE rank <= 10
"""

TOP_CITIES_FOR_SPECIALTY_SQL = f"""
WITH v AS {_CLEAN}, c AS (SELECT city, count(*) AS visits FROM v WHERE specialty = 'Psiquiatria' GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, city) AS INTEGER) AS rank, city, visits
FROM c ORDER BY visits DESC, city LIMIT 10
"""


INGEST_VISITS_CSV_SQL = r"""
SELECT idade, sexo, municipio, especialidade, data_consulta FROM consultas
WHERE NOT regexp_matches(concat_ws('', sexo, municipio, especialidade, data_consulta), '[^\x{00}-\x{FF}]')
"""
