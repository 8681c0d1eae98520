import pytest

from lagoon.plans import names
from tests.oracle import assert_same

CASES = [
    ("publish_names", names.publish_names_job, names.PUBLISH_NAMES_SQL),
    ("name_rows_by_year_sex", names.name_rows_by_year_sex_job, names.NAME_ROWS_BY_YEAR_SEX_SQL),
    ("peak_name_per_sex", names.peak_name_per_sex_job, names.PEAK_NAME_PER_SEX_SQL),
    ("name_totals_by_year", names.name_totals_by_year_job, names.NAME_TOTALS_BY_YEAR_SQL),
    ("top_names_per_decade", names.top_names_per_decade_job, names.TOP_NAMES_PER_DECADE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_people_match_sql_on_smaller_draw(spark, sf001):
    from lagoon.session import read_table
    from tests.oracle import duck_rows, spark_rows

    pool = read_table(spark, sf001, "nomes")
    people = names.enrich_people(names.sample_people(spark, pool, n=20000))
    sql = names.ENRICH_PEOPLE_SQL.replace("range(10000000)", "range(20000)")
    cols, expected = duck_rows(sf001, sql)
    assert sorted(spark_rows(people)) == sorted(expected)
    gens = names.generations_by_country(people)
    _, exp_g = duck_rows(sf001, names.GENERATIONS_BY_COUNTRY_SQL.replace("range(10000000)", "range(20000)"))
    assert sorted(spark_rows(gens)) == sorted(exp_g)


def test_people_do_not_depend_on_partitioning(spark, sf001):
    from lagoon.session import read_table

    pool = read_table(spark, sf001, "nomes")
    a = names.enrich_people(names.sample_people(spark, pool, n=5000)).collect()
    b = names.enrich_people(names.sample_people(spark, pool.repartition(3), n=5000).repartition(7)).collect()
    assert sorted(a) == sorted(b)
    assert all(1945 <= r.ano_nascimento <= 2010 for r in a)
