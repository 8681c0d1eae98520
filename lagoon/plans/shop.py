"""Shop sales: sellers, products, customers and commission.

Tables: ``tbvendas`` (one row per sale), ``tbvendedor`` (sellers with a
commission percent) and ``tbdependente`` (sellers' dependents). Most
questions look at completed sales only (status exactly 'Concluído'); a sale's
amount is quantity x unit price, kept as an exact decimal.

Scale: every job aggregates the sale table first (map-side partial
aggregation) and only then joins the small seller and dependent tables, so
the large table is never shuffled row by row for a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.cleaning import exact_mean, mask_sha1
from lagoon.operators.relational import arg_extreme, global_rank
from lagoon.session import read_table

COMPLETED = "Concluído"


def completed(sales: DataFrame) -> DataFrame:
    """Completed sales only: status exactly 'Concluído' (case and accents matter)."""
    return sales.filter(F.col("status") == F.lit(COMPLETED))


def amount() -> F.Column:
    """Exact sale amount: qtd x vrunt."""
    return F.col("qtd") * F.col("vrunt")


def seller_commission(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Total completed amount and commission per seller, highest commission first.

    Commission = total x percent / 100, exact, rounded half up to cents.
    Since the percent is constant per seller, sales are summed per seller
    before the (small) seller table is joined. Sales of unknown sellers stay,
    with NULL name and commission.
    """
    totals = completed(sales).groupBy("cdvdd").agg(F.sum(amount()).alias("total"))
    joined = totals.join(sellers.select("cdvdd", "nmvdd", "perccomissao"), "cdvdd", "left")
    out = joined.select(
        "cdvdd",
        "nmvdd",
        F.col("total").cast("decimal(38,2)").alias("total"),
        F.round(F.col("total") * F.col("perccomissao") / F.lit(100), 2).cast("decimal(38,2)").alias("commission"),
    )
    return global_rank(out, [F.col("commission").desc_nulls_last(), F.col("cdvdd").asc()])


def top_seller_by_count(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """The known seller with most completed sales; ties to the smaller code."""
    counts = completed(sales).groupBy("cdvdd").agg(F.count(F.lit(1)).alias("sales"))
    known = counts.join(sellers.select("cdvdd", "nmvdd"), "cdvdd", "inner")
    return arg_extreme(known, [F.col("sales").desc(), F.col("cdvdd").asc()]).select("cdvdd", "nmvdd", "sales")


def top_product_in_period(
    sales: DataFrame, lo: dt.date = dt.date(2014, 2, 3), hi: dt.date = dt.date(2018, 2, 2)
) -> DataFrame:
    """Product with the most completed sale rows (not units) in [lo, hi]."""
    rows = completed(sales).filter(F.col("dtven").between(F.lit(lo), F.lit(hi)))
    counts = rows.groupBy("cdpro", "nmpro").agg(F.count(F.lit(1)).alias("sales"))
    return arg_extreme(counts, [F.col("sales").desc(), F.col("cdpro").asc(), F.col("nmpro").asc()])


def top_customer_by_spend(sales: DataFrame) -> DataFrame:
    """Customer (code and name) with the largest completed total."""
    totals = completed(sales).groupBy("cdcli", "nmcli").agg(F.sum(amount()).cast("decimal(38,2)").alias("total"))
    return arg_extreme(totals, [F.col("total").desc(), F.col("cdcli").asc()])


def dependent_of_lowest_seller(sales: DataFrame, sellers: DataFrame, dependents: DataFrame) -> DataFrame:
    """One dependent of the lowest-selling seller among sellers with dependents.

    Counted sales are completed with quantity above 0. The winning seller is
    the one with the smallest total (ties to the smaller code); the dependent
    returned is the one with the smallest code.
    """
    counted = completed(sales).filter(F.col("qtd") > 0)
    totals = counted.groupBy("cdvdd").agg(F.sum(amount()).cast("decimal(38,2)").alias("total"))
    with_deps = dependents.select("cdvdd").distinct()
    candidates = totals.join(sellers.select("cdvdd", "nmvdd"), "cdvdd").join(with_deps, "cdvdd", "left_semi")
    lowest = arg_extreme(candidates, [F.col("total").asc(), F.col("cdvdd").asc()])
    dep = dependents.join(F.broadcast(lowest), "cdvdd")
    return arg_extreme(dep, [F.col("cddep").asc()]).select("cddep", "nmdep", "dtnasc", "cdvdd", "nmvdd", "total")


def least_sold_by_channel(sales: DataFrame) -> DataFrame:
    """Units per channel and product over completed sales, least sold first."""
    units = completed(sales).groupBy("nmcanalvendas", "cdpro", "nmpro").agg(
        F.sum("qtd").cast("bigint").alias("units")
    )
    return global_rank(
        units,
        [F.col("units").asc(), F.col("nmcanalvendas").asc(), F.col("cdpro").asc(), F.col("nmpro").asc()],
    )


def average_spend_by_state(sales: DataFrame) -> DataFrame:
    """Exact mean completed amount per state, rounded half up to cents."""
    agg = completed(sales).groupBy("estado").agg(F.sum(amount()).alias("_s"), F.count(F.lit(1)).alias("_n"))
    means = agg.select("estado", exact_mean(F.col("_s"), F.col("_n"), 2).alias("mean_amount"))
    return global_rank(means, [F.col("mean_amount").desc(), F.col("estado").asc_nulls_last()])


def deleted_sales(sales: DataFrame) -> DataFrame:
    """Codes of soft-deleted sales, ascending."""
    return sales.filter(F.col("deletado") == 1).select("cdven").orderBy("cdven")


def average_units_by_state_product(sales: DataFrame) -> DataFrame:
    """Exact mean quantity per completed sale, per state and product, 4 places."""
    agg = completed(sales).groupBy("estado", "cdpro", "nmpro").agg(
        F.sum(F.col("qtd").cast("bigint")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select("estado", "cdpro", "nmpro", exact_mean(F.col("_s"), F.col("_n"), 4).alias("mean_units"))


def mask_customer_names(sales: DataFrame) -> DataFrame:
    """The sale table with customer names replaced by their hex SHA-1."""
    return sales.withColumn("nmcli", mask_sha1("nmcli"))


def monthly_completed_sales(sales: DataFrame) -> DataFrame:
    """Completed sales per calendar month: count, units and exact amount."""
    return (
        completed(sales)
        .groupBy(F.trunc("dtven", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("qtd").cast("bigint").alias("units"),
            F.sum(amount()).cast("decimal(38,2)").alias("amount"),
        )
    )


# ------------------------------------------------------------------ jobs

def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tbvendas")


def seller_commission_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_commission(_sales(spark, root), read_table(spark, root, "tbvendedor"))


def top_seller_by_count_job(spark: SparkSession, root: str) -> DataFrame:
    return top_seller_by_count(_sales(spark, root), read_table(spark, root, "tbvendedor"))


def top_product_in_period_job(spark: SparkSession, root: str) -> DataFrame:
    return top_product_in_period(_sales(spark, root))


def top_customer_by_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customer_by_spend(_sales(spark, root))


def dependent_of_lowest_seller_job(spark: SparkSession, root: str) -> DataFrame:
    return dependent_of_lowest_seller(
        _sales(spark, root), read_table(spark, root, "tbvendedor"), read_table(spark, root, "tbdependente")
    )


def least_sold_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return least_sold_by_channel(_sales(spark, root))


def average_spend_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return average_spend_by_state(_sales(spark, root))


def deleted_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return deleted_sales(_sales(spark, root))


def average_units_by_state_product_job(spark: SparkSession, root: str) -> DataFrame:
    return average_units_by_state_product(_sales(spark, root))


def mask_customer_names_job(spark: SparkSession, root: str) -> DataFrame:
    return mask_customer_names(_sales(spark, root))


def monthly_completed_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_completed_sales(_sales(spark, root))


# ------------------------------------------------------ DuckDB statements
# DuckDB statements over the same tables that state what each job returns.
# Exact decimal means are written in integer arithmetic:
# round_half_up(S / n, 2) = ((2 * |100 S| + n) // (2 n)) * sign(S) / 100.

SELLER_COMMISSION_SQL = """
WITH t AS (
  SELECT cdvdd, sum(qtd * vrunt) AS total FROM tbvendas WHERE status = 'Concluído' GROUP BY cdvdd
), j AS (
  SELECT t.cdvdd, s.nmvdd, CAST(t.total AS DECIMAL(38,2)) AS total,
         CAST(round(t.total * s.perccomissao, 0) * 0.01 AS DECIMAL(38,2)) AS commission
  FROM t LEFT JOIN tbvendedor s USING (cdvdd)
)
SELECT CAST(row_number() OVER (ORDER BY commission DESC NULLS LAST, cdvdd) AS INTEGER) AS rank,
       cdvdd, nmvdd, total, commission
FROM j
"""

TOP_SELLER_BY_COUNT_SQL = """
SELECT v.cdvdd, s.nmvdd, count(*) AS sales
FROM tbvendas v JOIN tbvendedor s USING (cdvdd)
WHERE v.status = 'Concluído'
GROUP BY v.cdvdd, s.nmvdd
ORDER BY sales DESC, v.cdvdd LIMIT 1
"""

TOP_PRODUCT_IN_PERIOD_SQL = """
SELECT cdpro, nmpro, count(*) AS sales FROM tbvendas
WHERE status = 'Concluído' AND dtven BETWEEN DATE '2014-02-03' AND DATE '2018-02-02'
GROUP BY cdpro, nmpro ORDER BY sales DESC, cdpro, nmpro LIMIT 1
"""

TOP_CUSTOMER_BY_SPEND_SQL = """
SELECT cdcli, nmcli, CAST(sum(qtd * vrunt) AS DECIMAL(38,2)) AS total FROM tbvendas
WHERE status = 'Concluído' GROUP BY cdcli, nmcli ORDER BY total DESC, cdcli LIMIT 1
"""

DEPENDENT_OF_LOWEST_SELLER_SQL = """
WITH t AS (
  SELECT cdvdd, CAST(sum(qtd * vrunt) AS DECIMAL(38,2)) AS total FROM tbvendas
  WHERE status = 'Concluído' AND qtd > 0 GROUP BY cdvdd
), c AS (
  SELECT t.cdvdd, s.nmvdd, t.total FROM t JOIN tbvendedor s USING (cdvdd)
  WHERE t.cdvdd IN (SELECT cdvdd FROM tbdependente)
  ORDER BY t.total, t.cdvdd LIMIT 1
)
SELECT d.cddep, d.nmdep, d.dtnasc, c.cdvdd, c.nmvdd, c.total
FROM tbdependente d JOIN c USING (cdvdd) ORDER BY d.cddep LIMIT 1
"""

LEAST_SOLD_BY_CHANNEL_SQL = """
WITH u AS (
  SELECT nmcanalvendas, cdpro, nmpro, CAST(sum(qtd) AS BIGINT) AS units FROM tbvendas
  WHERE status = 'Concluído' GROUP BY nmcanalvendas, cdpro, nmpro
)
SELECT CAST(row_number() OVER (ORDER BY units, nmcanalvendas, cdpro, nmpro) AS INTEGER) AS rank,
       nmcanalvendas, cdpro, nmpro, units FROM u
"""

AVERAGE_SPEND_BY_STATE_SQL = """
WITH a AS (
  SELECT estado, CAST(sum(qtd * vrunt) * 100 AS HUGEINT) AS u, count(*) AS n FROM tbvendas
  WHERE status = 'Concluído' GROUP BY estado
), m AS (
  SELECT estado, CAST(CAST(((2 * abs(u) + n) // (2 * n)) * sign(u) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS mean_amount
  FROM a
)
SELECT CAST(row_number() OVER (ORDER BY mean_amount DESC, estado NULLS LAST) AS INTEGER) AS rank,
       estado, mean_amount FROM m
"""

DELETED_SALES_SQL = "SELECT cdven FROM tbvendas WHERE deletado = 1 ORDER BY cdven"

AVERAGE_UNITS_BY_STATE_PRODUCT_SQL = """
WITH a AS (
  SELECT estado, cdpro, nmpro, CAST(sum(qtd) AS HUGEINT) * 10000 AS u, count(*) AS n FROM tbvendas
  WHERE status = 'Concluído' GROUP BY estado, cdpro, nmpro
)
SELECT estado, cdpro, nmpro,
       CAST(CAST(((2 * abs(u) + n) // (2 * n)) * sign(u) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) AS mean_units
FROM a
"""

MASK_CUSTOMER_NAMES_SQL = """
SELECT cdven, dtven, cdvdd, cdcli, sha1(nmcli) AS nmcli, cdpro, nmpro, nmcanalvendas, estado, qtd, vrunt,
       status, deletado
FROM tbvendas
"""

MONTHLY_COMPLETED_SALES_SQL = """
SELECT CAST(date_trunc('month', dtven) AS DATE) AS month, count(*) AS sales, CAST(sum(qtd) AS BIGINT) AS units,
       CAST(sum(qtd * vrunt) AS DECIMAL(38,2)) AS amount
FROM tbvendas WHERE status = 'Concluído' GROUP BY 1
"""
