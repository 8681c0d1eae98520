"""Car rentals: normalise one wide table, then model it as a snowflake.

``tb_locacao`` repeats customer, car, fuel and seller attributes on every
rental. Normalising splits it into entity tables (mileage apart from the
car, because the odometer changes per rental); the snowflake adds a date
dimension over repaired dates (text in ``yyyyMMdd`` or ``yyyy-MM-dd``) and
spells the seller's sex code out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.cleaning import recode, repair_compact_date
from lagoon.operators.relational import key_violations, union_conformed
from lagoon.session import read_table, work_folder
from lagoon.sources.writers import write_parquet

# Entity tables of the normalised model: name -> columns (key first).
ENTITIES = {
    "customer": ["idCliente", "nomeCliente", "cidadeCliente", "estadoCliente", "paisCliente"],
    "car": ["idCarro", "classiCarro", "marcaCarro", "modeloCarro", "anoCarro"],
    "mileage": ["idCarro", "kmCarro"],
    "fuel": ["idCombustivel", "tipoCombustivel"],
    "seller": ["idVendedor", "nomeVendedor", "sexoVendedor", "estadoVendedor"],
    "rental": [
        "idLocacao", "qtdDiaria", "vlrDiaria", "dataLocacao", "horaLocacao", "dataEntrega", "horaEntrega",
        "idCliente", "idCarro", "idCombustivel", "idVendedor",
    ],
}

# Seller sex codes: 1 is female, 0 is male; any other code is unknown.
SEX_CODES = {1: "F", 0: "M"}


def normalize_rentals(wide: DataFrame) -> dict[str, DataFrame]:
    """Six entity tables, each the distinct rows of a projection."""
    return {name: wide.select(*cols).distinct() for name, cols in ENTITIES.items()}


def rental_key_violations(wide: DataFrame) -> DataFrame:
    """Keys of the entity tables (mileage aside) with more than one attribute tuple."""
    parts = []
    for name, cols in ENTITIES.items():
        if name == "mileage":
            continue
        v = key_violations(wide, cols[0], cols[1:])
        parts.append(v.select(F.lit(name).alias("entity"), F.col(cols[0]).cast("bigint").alias("key_value"), "tuples"))
    return union_conformed(parts)


def rental_fact(wide: DataFrame) -> DataFrame:
    """One row per distinct rental with repaired dates and dimension keys."""
    return wide.select(
        "idLocacao", "qtdDiaria", "vlrDiaria",
        repair_compact_date("dataLocacao").alias("rental_date"), "horaLocacao",
        repair_compact_date("dataEntrega").alias("return_date"), "horaEntrega",
        "idCliente", "idCarro", "idCombustivel", "idVendedor",
    ).distinct()


def rental_date_dim(wide: DataFrame) -> DataFrame:
    """One row per (rental date, return date) pair with padded day, month, year text."""
    pairs = wide.select(
        repair_compact_date("dataLocacao").alias("rental_date"), repair_compact_date("dataEntrega").alias("return_date")
    ).distinct()
    return pairs.select(
        "rental_date",
        F.date_format("rental_date", "dd").alias("rental_day"),
        F.date_format("rental_date", "MM").alias("rental_month"),
        F.date_format("rental_date", "yyyy").alias("rental_year"),
        "return_date",
        F.date_format("return_date", "dd").alias("return_day"),
        F.date_format("return_date", "MM").alias("return_month"),
        F.date_format("return_date", "yyyy").alias("return_year"),
    )


def rental_seller_dim(wide: DataFrame) -> DataFrame:
    """Distinct sellers with the sex code spelled out: 1 is 'F', 0 is 'M', anything else NULL."""
    sellers = wide.select(*ENTITIES["seller"]).distinct()
    return sellers.select("idVendedor", "nomeVendedor", recode("sexoVendedor", SEX_CODES).alias("seller_sex"), "estadoVendedor")


def car_mileage_history(wide: DataFrame) -> DataFrame:
    """Per car: distinct odometer readings and their range."""
    return wide.groupBy("idCarro").agg(
        F.count_distinct("kmCarro").alias("readings"), F.min("kmCarro").alias("min_km"), F.max("kmCarro").alias("max_km")
    )


def rental_revenue_by_month(wide: DataFrame) -> DataFrame:
    """Rentals, rented days and revenue (days x daily rate) per rental month and seller.

    Reads the distinct rentals of the fact, so repeated input rows count
    once; rentals without a readable rental date are left out.
    """
    fact = rental_fact(wide).filter(F.col("rental_date").isNotNull())
    return fact.groupBy(F.trunc("rental_date", "month").alias("month"), "idVendedor").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum("qtdDiaria").cast("bigint").alias("days"),
        F.sum(F.col("qtdDiaria") * F.col("vlrDiaria")).cast("decimal(38,2)").alias("revenue"),
    )


def rental_snowflake(wide: DataFrame) -> dict[str, DataFrame]:
    """The seven snowflake tables."""
    entities = normalize_rentals(wide)
    return {
        "rental_fact": rental_fact(wide),
        "rental_date_dim": rental_date_dim(wide),
        "rental_seller_dim": rental_seller_dim(wide),
        "car_dim": entities["car"],
        "mileage_dim": entities["mileage"],
        "customer_dim": entities["customer"],
        "fuel_dim": entities["fuel"],
    }


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table (replacing earlier versions) and count it read back."""
    counts = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        write_parquet(df, path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return union_conformed(counts)


# ------------------------------------------------------------------ jobs

def _wide(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tb_locacao")


def normalize_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the six entity tables and their key-violation report; return row counts."""
    wide = _wide(spark, root)
    base = work_folder(spark, "normalize_rentals")
    write_parquet(rental_key_violations(wide), f"{base}/_key_violations")
    return write_tables(spark, normalize_rentals(wide), base)


def rental_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_key_violations(_wide(spark, root))


def rental_snowflake_job(spark: SparkSession, root: str) -> DataFrame:
    return write_tables(spark, rental_snowflake(_wide(spark, root)), work_folder(spark, "rental_snowflake"))


def rental_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_fact(_wide(spark, root))


def rental_date_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_date_dim(_wide(spark, root))


def rental_seller_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_seller_dim(_wide(spark, root))


def car_mileage_history_job(spark: SparkSession, root: str) -> DataFrame:
    return car_mileage_history(_wide(spark, root))


def rental_revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_revenue_by_month(_wide(spark, root))


# ------------------------------------------------------ DuckDB statements

def _repair(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _distinct_count(cols: list[str]) -> str:
    return f"SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM tb_locacao)"


NORMALIZE_RENTALS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, ({_distinct_count(cols)}) AS row_count" for name, cols in ENTITIES.items()
)

RENTAL_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS entity, CAST({cols[0]} AS BIGINT) AS key_value, count(*) AS tuples "
    f"FROM (SELECT DISTINCT {', '.join(cols)} FROM tb_locacao) GROUP BY {cols[0]} HAVING count(*) > 1"
    for name, cols in ENTITIES.items() if name != "mileage"
)

RENTAL_FACT_SQL = f"""
SELECT DISTINCT idLocacao, qtdDiaria, vlrDiaria, {_repair('dataLocacao')} AS rental_date, horaLocacao,
       {_repair('dataEntrega')} AS return_date, horaEntrega, idCliente, idCarro, idCombustivel, idVendedor
FROM tb_locacao
"""

RENTAL_DATE_DIM_SQL = f"""
WITH p AS (SELECT DISTINCT {_repair('dataLocacao')} AS rental_date, {_repair('dataEntrega')} AS return_date FROM tb_locacao)
SELECT rental_date, strftime(rental_date, '%d') AS rental_day, strftime(rental_date, '%m') AS rental_month,
       strftime(rental_date, '%Y') AS rental_year, return_date, strftime(return_date, '%d') AS return_day,
       strftime(return_date, '%m') AS return_month, strftime(return_date, '%Y') AS return_year
FROM p
"""

RENTAL_SELLER_DIM_SQL = """
SELECT idVendedor, nomeVendedor, CASE sexoVendedor WHEN 1 THEN 'F' WHEN 0 THEN 'M' END AS seller_sex, estadoVendedor
FROM (SELECT DISTINCT idVendedor, nomeVendedor, sexoVendedor, estadoVendedor FROM tb_locacao)
"""

CAR_MILEAGE_HISTORY_SQL = """
SELECT idCarro, count(DISTINCT kmCarro) AS readings, min(kmCarro) AS min_km, max(kmCarro) AS max_km
FROM tb_locacao GROUP BY idCarro
"""

RENTAL_REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, idVendedor, count(*) AS rentals,
       CAST(sum(qtdDiaria) AS BIGINT) AS days, CAST(sum(qtdDiaria * vlrDiaria) AS DECIMAL(38,2)) AS revenue
FROM ({RENTAL_FACT_SQL}) WHERE rental_date IS NOT NULL GROUP BY 1, 2
"""

RENTAL_SNOWFLAKE_SQL = f"""
SELECT 'rental_fact' AS table_name, (SELECT count(*) FROM ({RENTAL_FACT_SQL})) AS row_count
UNION ALL SELECT 'rental_date_dim', (SELECT count(*) FROM ({RENTAL_DATE_DIM_SQL}))
UNION ALL SELECT 'rental_seller_dim', (SELECT count(*) FROM ({RENTAL_SELLER_DIM_SQL}))
UNION ALL SELECT 'car_dim', ({_distinct_count(ENTITIES['car'])})
UNION ALL SELECT 'mileage_dim', ({_distinct_count(ENTITIES['mileage'])})
UNION ALL SELECT 'customer_dim', ({_distinct_count(ENTITIES['customer'])})
UNION ALL SELECT 'fuel_dim', ({_distinct_count(ENTITIES['fuel'])})
"""
