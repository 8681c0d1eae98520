import pytest

from lagoon.functions.cleaning import title_case
from lagoon.plans import visits
from tests.oracle import assert_same

CASES = [
    ("clean_visits", visits.clean_visits_job, visits.CLEAN_VISITS_SQL),
    ("surgeries_by_age_band", visits.surgeries_by_age_band_job, visits.SURGERIES_BY_AGE_BAND_SQL),
    ("visits_by_specialty_sex", visits.visits_by_specialty_sex_job, visits.VISITS_BY_SPECIALTY_SEX_SQL),
    ("top_specialties_per_sex", visits.top_specialties_per_sex_job, visits.TOP_SPECIALTIES_PER_SEX_SQL),
    ("top_cities_for_specialty", visits.top_cities_for_specialty_job, visits.TOP_CITIES_FOR_SPECIALTY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_title_case_examples(spark):
    df = spark.createDataFrame([("VALE-ALEGRE",), ("D'OESTE",), ("são joão",), ("3RD street",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Vale-Alegre", "D'Oeste", "São João", "3Rd Street", None]


def test_age_band_boundaries(spark):
    rows = [(a, "M", "X", "CIRURGIA GERAL", "5/1/2024 10:00") for a in (None, 12.0, 13.0, 17.0, 18.0, 59.0, 60.0, 34.9)]
    raw = spark.createDataFrame(rows, "idade double, sexo string, municipio string, especialidade string, data_consulta string")
    got = [(r.age, r.age_band) for r in visits.clean_visits(raw).collect()]
    assert got == [(0, "Criança"), (12, "Criança"), (13, "Adolescente"), (17, "Adolescente"), (18, "Adulto"),
                   (59, "Adulto"), (60, "Idoso"), (34, "Adulto")]
