import pytest

from lagoon.plans import shop
from tests.oracle import assert_same, spark_rows

CASES = [
    ("seller_commission", shop.seller_commission_job, shop.SELLER_COMMISSION_SQL),
    ("top_seller_by_count", shop.top_seller_by_count_job, shop.TOP_SELLER_BY_COUNT_SQL),
    ("top_product_in_period", shop.top_product_in_period_job, shop.TOP_PRODUCT_IN_PERIOD_SQL),
    ("top_customer_by_spend", shop.top_customer_by_spend_job, shop.TOP_CUSTOMER_BY_SPEND_SQL),
    ("dependent_of_lowest_seller", shop.dependent_of_lowest_seller_job, shop.DEPENDENT_OF_LOWEST_SELLER_SQL),
    ("least_sold_by_channel", shop.least_sold_by_channel_job, shop.LEAST_SOLD_BY_CHANNEL_SQL),
    ("average_spend_by_state", shop.average_spend_by_state_job, shop.AVERAGE_SPEND_BY_STATE_SQL),
    ("deleted_sales", shop.deleted_sales_job, shop.DELETED_SALES_SQL),
    ("average_units_by_state_product", shop.average_units_by_state_product_job, shop.AVERAGE_UNITS_BY_STATE_PRODUCT_SQL),
    ("mask_customer_names", shop.mask_customer_names_job, shop.MASK_CUSTOMER_NAMES_SQL),
    ("monthly_completed_sales", shop.monthly_completed_sales_job, shop.MONTHLY_COMPLETED_SALES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shop_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_commission_rank_order(spark, sf001):
    rows = spark_rows(shop.seller_commission_job(spark, sf001).orderBy("rank"))
    ranks = [r[0] for r in rows]
    assert ranks == list(range(1, len(rows) + 1))
    comm = [r[4] for r in rows if r[4] is not None]
    assert comm == sorted(comm, reverse=True)


def test_exact_mean_half_up(spark):
    from pyspark.sql import functions as F

    from lagoon.functions.cleaning import exact_mean

    df = spark.createDataFrame([(1, "1.00"), (1, "1.01"), (2, "-2.50"), (2, "-2.51"), (3, "0.015")], "g int, v string")
    df = df.withColumn("v", F.col("v").cast("decimal(18,3)"))
    out = df.groupBy("g").agg(exact_mean(F.sum("v"), F.count("v"), 2).alias("m")).orderBy("g").collect()
    assert [str(r.m) for r in out] == ["1.01", "-2.51", "0.02"]
