"""Small made-up rows for the semantic choices the jobs make."""

import datetime as dt

from lagoon.plans import actors, names, visits


def test_movie_counts_compare_as_numbers(spark):
    raw = spark.createDataFrame(
        [("A", " 9"), ("B", "79"), ("C", "x"), ("D, Jr.", "79")],
        "actor string, number_of_movies string",
    ).selectExpr("actor", "'0' AS total_gross", "number_of_movies", "'0' AS average_per_movie", "'f' AS top_movie", "'0' AS gross")
    best = actors.actor_with_most_films(raw).collect()
    assert [(r.actor, r.movies) for r in best] == [("B", 79)]


def test_born_after_is_strict_unless_inclusive(spark):
    people = spark.createDataFrame([(1, "A", "x", "y", 2000), (2, "B", "x", "y", 2001)],
                                   "person_id long, nome string, escolaridade string, pais string, ano_nascimento int")
    assert [r.person_id for r in names.people_born_after(people).collect()] == [2]
    assert names.people_born_after(people, inclusive=True).count() == 2


def test_january_filter_does_not_admit_march(spark):
    rows = [(30.0, "F", "X", "CIRURGIA GERAL", f"10/{m}/2024 08:00") for m in (1, 2, 3)]
    raw = spark.createDataFrame(rows, "idade double, sexo string, municipio string, especialidade string, data_consulta string")
    out = visits.surgeries_by_age_band(visits.clean_visits(raw)).collect()
    assert [(r.age_band, r.visits) for r in out] == [("Adulto", 1)]
    dated = visits.clean_visits(raw).collect()
    assert dated[0].visit_date == dt.date(2024, 1, 10) and dated[0].visit_time == "08:00"
