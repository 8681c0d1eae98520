"""Hot keys: one key holding a third of all rows must not change any result.

Rows are made up for the tests; each result is checked against a plain
Python computation over the same rows.
"""

import random
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from lagoon.operators.relational import best_per_group, exact_median_by, global_rank
from lagoon.plans.film.refined import csv_films
from lagoon.plans.film.schemas import FILM_CSV_COLUMNS


def test_hot_film_collapses_to_one_row(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        film = 54321 if i % 3 == 0 else rng.randint(1, 200)
        title = None if rng.random() < 0.05 else f"Film {film}"
        rows.append((f"tt{film:07d}", title, f"Orig {film}", str(1950 + film % 60), "\\N", "Crime,War", "7.5", "301",
                     "M", "\\N", f"Person {i}", "1900", "\\N", "actor", "tt0000001"))
    credits = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in FILM_CSV_COLUMNS)).repartition(6)
    got = {r.film_id: r for r in csv_films(credits).collect()}
    films = {int(r[0][2:]) for r in rows}
    assert set(got) == films
    hot = got[54321]
    assert hot.title == "Film 54321" and hot.release_year == 1950 + 54321 % 60 and hot.runtime_minutes is None
    assert hot.genres == ["Crime", "War"] and hot.votes == 301


def test_best_per_group_and_rank_under_skew(spark):
    rng = random.Random(3)
    rows = [(0 if i % 3 == 0 else rng.randint(1, 50), rng.randint(0, 10_000), i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k int, v int, id int").repartition(7)
    best = {r.k: (r.v, r.id) for r in best_per_group(df, ["k"], [F.col("v").desc(), F.col("id").asc()]).collect()}
    expect = {}
    for k, v, i in rows:
        if k not in expect or (v, -i) > (expect[k][0], -expect[k][1]):
            expect[k] = (v, i)
    assert best == expect
    ranked = sorted((r.rank, r.id) for r in global_rank(df, [F.col("v").desc(), F.col("id").asc()]).collect())
    order = [i for _, _, i in sorted(rows, key=lambda t: (-t[1], t[2]))]
    assert [i for _, i in ranked] == order and [r for r, _ in ranked] == list(range(1, len(rows) + 1))


def test_exact_median_under_skew(spark):
    rng = random.Random(5)
    rows = [("hot" if i % 3 == 0 else f"g{i % 11}", float(rng.randint(0, 1000))) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.median for r in exact_median_by(df, ["g"], "v").collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g] == (vals[(n - 1) // 2] + vals[n // 2]) / 2


def test_exact_median_counts_a_frequent_value_before_sorting(spark):
    values = [5.0] * 400 + [float(i % 97) for i in range(800)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(6)
    assert exact_median_by(df, [], "v").first().median == statistics.median(values)
    plan = exact_median_by(df, [], "v")._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().apply(0).rdd().count() == len(set(values))


def test_global_rank_is_exact_under_many_coalesced_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rng = random.Random(11)
        rows = [(rng.randint(0, 30), i) for i in range(3000)]
        df = spark.createDataFrame(rows, "v int, id int").repartition(9)
        got = sorted((r.rank, r.id) for r in global_rank(df, [F.col("v").asc(), F.col("id").desc()]).collect())
        order = [i for _, i in sorted(rows, key=lambda t: (t[0], -t[1]))]
        assert [i for _, i in got] == order and [r for r, _ in got] == list(range(1, len(rows) + 1))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
