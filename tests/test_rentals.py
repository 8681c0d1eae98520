import pytest

from lagoon.plans import rentals
from lagoon.session import read_table
from tests.oracle import assert_same

CASES = [
    ("normalize_rentals", rentals.normalize_rentals_job, rentals.NORMALIZE_RENTALS_SQL),
    ("rental_key_violations", rentals.rental_key_violations_job, rentals.RENTAL_KEY_VIOLATIONS_SQL),
    ("rental_snowflake", rentals.rental_snowflake_job, rentals.RENTAL_SNOWFLAKE_SQL),
    ("rental_fact", rentals.rental_fact_job, rentals.RENTAL_FACT_SQL),
    ("rental_date_dim", rentals.rental_date_dim_job, rentals.RENTAL_DATE_DIM_SQL),
    ("rental_seller_dim", rentals.rental_seller_dim_job, rentals.RENTAL_SELLER_DIM_SQL),
    ("car_mileage_history", rentals.car_mileage_history_job, rentals.CAR_MILEAGE_HISTORY_SQL),
    ("rental_revenue_by_month", rentals.rental_revenue_by_month_job, rentals.RENTAL_REVENUE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_snowflake_keys_are_covered(spark, sf001):
    tables = rentals.rental_snowflake(read_table(spark, sf001, "tb_locacao"))
    fact = tables["rental_fact"]
    for dim, keys in [("customer_dim", ["idCliente"]), ("car_dim", ["idCarro"]), ("fuel_dim", ["idCombustivel"]),
                      ("rental_seller_dim", ["idVendedor"])]:
        assert fact.select(*keys).join(tables[dim], keys, "left_anti").count() == 0, dim
    dates = tables["rental_date_dim"]
    cond = fact.rental_date.eqNullSafe(dates.rental_date) & fact.return_date.eqNullSafe(dates.return_date)
    assert fact.join(dates, cond, "left_anti").count() == 0
    assert tables["mileage_dim"].join(tables["car_dim"], "idCarro", "left_anti").count() == 0


def test_compact_and_iso_dates_agree(spark):
    from lagoon.functions.cleaning import repair_compact_date

    df = spark.createDataFrame([("20240131",), ("2024-01-31",), ("20240230",), ("31/01/2024",), (None,)], "d string")
    got = [r[0] for r in df.select(repair_compact_date("d").cast("string")).collect()]
    assert got == ["2024-01-31", "2024-01-31", None, None, None]
