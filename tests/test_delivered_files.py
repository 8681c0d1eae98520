"""Visits and actors keep every value on the way through their delivered formats."""

import datetime as dt
from decimal import Decimal

import pytest

from lagoon.plans import actors, visits
from tests.oracle import assert_same

DAY = dt.date(2025, 1, 6)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delivered_tables_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(visits.ingest_visits_csv_job(spark, root), root, visits.INGEST_VISITS_CSV_SQL)
    assert_same(actors.ingest_actors_csv_job(spark, root), root, actors.INGEST_ACTORS_CSV_SQL)


def test_visits_survive_the_legacy_encoding(spark, scratch_dir):
    # made-up rows with accents, separators, quotes, line breaks, outer spaces and blanks; the last two don't fit the encoding
    fits = [
        (34.0, "F", "SÃO JOSÉ", "CIRURGIA; GERAL", "1/1/2024 08:00"), (34.0, "F", "SÃO JOSÉ", "CIRURGIA; GERAL", "1/1/2024 08:00"),
        (None, None, "", ' "x" ', "a\nb\r\nc"), (0.5, "", None, "ÿ", " "), (None, "M", None, "#", '"'), (1e-5, "I", "\\", '\\"', "\\N"),
    ]
    foreign = [(1.0, "F", "Łódź", "X", "d"), (None, None, None, "€", "d")]
    table = spark.createDataFrame(fits + foreign, "idade double, sexo string, municipio string, especialidade string, data_consulta string")
    for _ in range(2):
        rows = visits.ingest_visits_csv(table, scratch_dir, DAY).collect()
        assert sorted(map(tuple, rows), key=str) == sorted(fits, key=str)
        assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/quarantine/visits").collect()), key=str) == sorted(foreign, key=str)


def test_actors_survive_padding_and_old_line_ends(spark, scratch_dir):
    rows = [
        ('Robert "Bob" Doe, Jr.', " 4871.405", " 79", "61.7 ", "The, End\nof it", " 936.7"),
        ("  ", "1.2.3", "7.0", "x", "", "-.5"), (None, None, None, "+3", " a\rb ", "5."),
    ]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in actors.ACTOR_COLUMNS))
    money = lambda x: Decimal(x).quantize(Decimal("0.01"))
    found = sorted(map(tuple, actors.ingest_actors_csv(table, scratch_dir, DAY).collect()), key=str)
    assert found == sorted([
        ('Robert "Bob" Doe, Jr.', money("4871.41"), 79, money("61.7"), "The, End\nof it", money("936.7")),
        (None, None, None, None, None, money("-0.5")), (None, None, None, money(3), "a\rb", money(5)),
    ], key=str)
    landed = b"".join(row.content for row in spark.read.format("binaryFile").load(f"{scratch_dir}/raw/local/csv/actors/2025/01/06").collect())
    assert landed.startswith(b'actor,total_gross') or landed.startswith(b'"actor","total_gross"')
    assert b"\r" in landed
