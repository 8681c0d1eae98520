"""Unit checks of the building blocks on small rows made up for each test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lagoon.functions import cleaning as C
from lagoon.functions import nested as N
from lagoon.functions.draws import assign_random_int, draw_hash
from lagoon.operators import relational as R
from lagoon.operators.sampling import sample_from_pool


def test_filters_and_casts(spark):
    df = spark.createDataFrame([(1, "5", None), (2, "x", "a"), (3, None, "b"), (None, "7", "a")], "k int, v string, c string")
    assert C.filter_in(df, "c", ["a"]).count() == 2
    assert C.filter_in(df, "c", ["a"], negate=True).count() == 1  # NULL passes neither
    assert C.filter_between(df, "k", 2, 3).count() == 2
    assert C.filter_compare(df, "k", ">=", 2).count() == 2
    good, bad = C.quarantine_uncastable(df, {"v": "int"})
    assert [r.k for r in bad.collect()] == [2] and good.count() == 3
    assert [r.v for r in C.cast_columns(df, {"v": "int"}).orderBy("k").collect()] == [7, 5, None, None]
    assert C.drop_nulls(df).count() == 1
    filled = C.fill_nulls(df, {"c": "z", "v": F.col("c")}).orderBy(F.col("k").asc_nulls_last()).collect()
    assert [r.c for r in filled] == ["z", "a", "b", "a"] and filled[2].v == "b"


def test_sentinel_recode_and_bands(spark):
    df = spark.createDataFrame([("\\N", 1), ("x", 0), ("\\N ", 2)], "s string, code int")
    assert [r.s for r in C.sentinel_to_null(df).collect()] == [None, "x", "\\N "]
    assert [r[0] for r in df.select(C.recode("code", {1: "F", 0: "M"})).collect()] == ["F", "M", None]
    ages = spark.createDataFrame([(v,) for v in (12, 13, 59, 60)], "a int")
    assert [r[0] for r in ages.select(C.bucket_by_threshold("a", [12, 17, 59], ["c", "t", "a", "s"])).collect()] == ["c", "t", "a", "s"]
    assert [r[0] for r in ages.select(C.label_ranges("a", [(10, 12, "x"), (12, 60, "y")], "z")).collect()] == ["x", "y", "y", "y"]


def test_money_titles_ids_and_split(spark):
    df = spark.createDataFrame([("$1,200,000[b]", "Tour[4][a] †", "tt0012", "2019–2021")], "m string, t string, i string, y string")
    r = df.select(
        C.parse_money("m").alias("m"), C.strip_annotations("t").alias("t"), C.parse_prefixed_id("i").alias("i"),
        C.split_part("y", "–", 1).alias("end"), C.split_part("y", "–", 5).alias("missing"),
    ).first()
    assert r.m == Decimal("1200000.00") and r.t == "Tour " and r.i == 12 and r.end == "2021" and r.missing is None
    bad = spark.createDataFrame([("ttx1",), ("0012",)], "i string").select(C.parse_prefixed_id("i")).collect()
    assert [x[0] for x in bad] == [None, None]


def test_dates_and_calendar(spark):
    df = spark.createDataFrame([("5/1/2025",), ("31/02/2025",)], "d string")
    assert [r[0] for r in df.select(C.parse_dates("d", "d/M/yyyy")).collect()] == [dt.date(2025, 1, 5), None]
    cal = C.add_calendar_columns(spark.createDataFrame([(dt.date(1999, 7, 1),), (None,)], "d date"), "d").collect()
    assert (cal[0].year, cal[0].month, cal[0].day, cal[0].semester, cal[0].decade) == (1999, 7, 1, 2, 1990)
    assert cal[1].semester is None


def test_mask_and_format(spark):
    import hashlib

    df = spark.createDataFrame([("João",), (None,)], "n string")
    got = [r[0] for r in C.mask_columns(df, ["n"]).collect()]
    assert got == [hashlib.sha1("João".encode()).hexdigest(), None]
    line = df.select(C.format_report("name=%s", "n")).first()[0]
    assert line == "name=João"


def test_nested_arrays(spark):
    df = spark.createDataFrame([([3, 1, 2, 3, 5, 4, 7],), ([],), (None,)], "a array<int>")
    r = df.select(
        N.transform_arrays("a", lambda x: x % 2 != 0, lambda x: x * x).alias("odd_sq"),
        N.order_arrays("a", ascending=False, distinct=True).alias("dd"),
        N.split_arrays("a", 3).alias("thirds"),
        N.best_k_mean("a", 3, 2).alias("b3"),
        N.sum_delimited(F.array_join("a", ","), ",").alias("s"),
    ).collect()
    assert r[0].odd_sq == [9, 1, 9, 25, 49] and r[0].dd == [7, 5, 4, 3, 2, 1]
    assert r[0].thirds == [[3, 1], [2, 3], [5, 4]] and r[0].b3 == Decimal("5.33") and r[0].s == 25
    assert r[1].thirds == [[], [], []] and r[1].b3 is None and r[1].s == 0


def test_zip_explode_and_maps(spark):
    df = spark.createDataFrame(
        [(1, [80, 10752], ["Crime"], "a, b,,c"), (2, None, ["War"], None), (3, [], [], "")],
        "id int, ids array<bigint>, names array<string>, tags string",
    )
    z = N.explode_zipped(df.select("id", "ids", "names"), ["ids", "names"], ["gid", "gname"]).collect()
    assert [(r.id, r.gid, r.gname) for r in z] == [(1, 80, "Crime")]
    assert N.explode_keep_empty(df.select("id", "ids"), "ids").count() == 4
    items = N.explode_delimited(df.select("id", "tags"), "tags", ",").collect()
    assert [(r.id, r.tags) for r in items] == [(1, "a"), (1, "b"), (1, "c"), (2, None), (3, None)]
    m = spark.createDataFrame([({"a": 2, "b": 1, "c": 2},)], "m map<string,int>").select(N.distinct_map_values("m")).first()[0]
    assert m == [1, 2]


def test_nested_filter_and_json(spark):
    df = spark.createDataFrame([('{"g": [{"id": 80}, {"id": 12}], "c": null}',), ('{"g": [{"id": 12}]}',)], "j string")
    parsed = df.select(F.from_json("j", "g array<struct<id:bigint>>, c struct<id:bigint>").alias("p"))
    got = parsed.select(N.has_nested("p.g", "id", [80]).alias("h"), N.filter_nested("p.g", "id", [80]).alias("f")).collect()
    assert [r.h for r in got] == [True, False] and [len(r.f) for r in got] == [1, 0]
    flat = df.select(*N.flatten_json("j", "g array<struct<id:bigint>>, c struct<id:bigint>", ["c.id"])).collect()
    assert [r.c_id for r in flat] == [None, None]


def test_joins_and_sets(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k int, v string")
    b = spark.createDataFrame([(1, "p"), (1, "q"), (4, "r")], "k int, w string")
    assert R.join_semi(a, b, "k").count() == 1 and R.join_anti(a, b, "k").count() == 2
    assert R.join_inner(a, b, "k").count() == 2 and R.join_left(a, b, "k").count() == 4
    assert R.union_conformed([a, b]).columns == ["k", "v", "w"]
    assert R.union_distinct([a.select("k"), b.select("k")]).count() == 4
    dim = spark.createDataFrame([(1, "one")], "k int, name string")
    assert R.join_star(a, [(dim, ["k"])]).count() == 3


def test_aggregates(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "C"), ("a", 2.0, "D"), ("b", 5.0, "C"), ("a", 1.0, "C"), (None, 3.0, "D")], "k string, v double, t string"
    )
    assert {r.k: r["count"] for r in R.value_counts(df, ["k"]).collect()} == {"a": 3, "b": 1}
    assert R.duplicate_rows(df).count() == 1 and R.distinct_rows(df).count() == 4
    bal = {r.k: r.balance for r in R.signed_balance(df, ["k"], "v", "t").collect()}
    assert bal == {"a": 0.0, "b": 5.0, None: -3.0}
    stats = R.summary_stats(df, "v").first()
    assert (stats.n, stats.median, stats.min, stats.max) == (5, 2.0, 1.0, 5.0)
    viol = R.key_violations(spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (2, "z")], "k int, a string"), "k", ["a"])
    assert [(r.k, r.tuples) for r in viol.collect()] == [(1, 2)]
    per = R.aggregate_by_period(
        spark.createDataFrame([(dt.date(2024, 1, 5), 1), (dt.date(2024, 1, 9), 2), (dt.date(2024, 2, 1), 4)], "d date, x int"),
        "d", "month", [F.sum("x").alias("x")],
    ).orderBy("period").collect()
    assert [(r.period, r.x) for r in per] == [(dt.date(2024, 1, 1), 3), (dt.date(2024, 2, 1), 4)]
    nested = R.nest_by_key(spark.createDataFrame([(1, 2, "b"), (1, 1, "a")], "p int, c int, n string"), ["p"], ["c", "n"], "kids").first()
    assert [tuple(x) for x in nested.kids] == [(1, "a"), (2, "b")]


def test_rankings(spark):
    df = spark.createDataFrame([(i % 7, float(i)) for i in range(200)], "g int, v double").repartition(5)
    ranked = R.global_rank(df, [F.col("v").desc()]).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 201)) and ranked[0].v == 199.0
    top = R.top_n_per_group(df, ["g"], [F.col("v").desc()], 2).collect()
    assert len(top) == 14 and all(r.rank in (1, 2) for r in top)
    best = {r.g: r.v for r in R.best_per_group(df, ["g"], [F.col("v").asc()]).collect()}
    assert best == {g: float(g) for g in range(7)}
    assert [r.v for r in R.top_k(df, [F.col("v").asc()], 3).collect()] == [0.0, 1.0, 2.0]
    assert R.arg_extreme(df, [F.col("v").desc()]).first().v == 199.0
    assert R.above_mean(df, "v").count() == 100
    lead = R.leader_rows(df, "g", "v")
    assert {r.g for r in lead.collect()} == {3}
    ent = R.top_k_entities(df, "g", "v", 2).collect()
    assert [(r.rank, r.g) for r in ent] == [(1, 3), (2, 2)]
    share = R.top_n_with_other(R.value_counts(df, ["g"]), "g", "count", 2, None).collect()
    assert sorted((r.g, r["count"]) for r in share if r.g is not None) == [(0, 29), (1, 29)]
    med = R.exact_median_by(df, ["g"], "v").orderBy("g").first()
    assert med.median == 98.0


def test_draws_and_sampling(spark):
    pool = spark.createDataFrame([("b",), ("a",), (None,), ("a",)], "n string")
    s = sample_from_pool(spark, pool, "n", 1000, seed=7).collect()
    assert len(s) == 1000 and {r.n for r in s} <= {"a", "b"}
    import hashlib

    h = spark.range(3).select(draw_hash(40, "nome", "id").alias("h")).collect()
    assert [r.h for r in h] == [int(hashlib.md5(f"40:nome:{i}".encode()).hexdigest()[:8], 16) for i in range(3)]
    ys = assign_random_int(spark.range(500), "y", "id", 1945, 2010, 40).agg(F.min("y"), F.max("y")).first()
    assert 1945 <= ys[0] and ys[1] <= 2010


def test_sampling_from_an_empty_pool_makes_no_rows(spark):
    pool = spark.createDataFrame([(None,)], "n string")
    assert sample_from_pool(spark, pool, "n", 100, seed=1).count() == 0
