import pytest

from lagoon.plans.film import refined, snapshot, zones
from tests.oracle import assert_same

CASES = [
    ("quarantine_movie_files", zones.quarantine_movie_files_job, zones.QUARANTINE_MOVIE_FILES_SQL),
    ("land_film_csv", zones.land_film_csv_job, zones.LAND_FILM_CSV_SQL),
    ("trust_film_csv", zones.trust_film_csv_job, zones.TRUST_FILM_CSV_SQL),
    ("latest_movie_snapshot", snapshot.latest_movie_snapshot_job, snapshot.LATEST_MOVIE_SNAPSHOT_SQL),
    ("csv_films", refined.csv_films_job, refined.CSV_FILMS_SQL),
    ("rating_fact", refined.rating_fact_job, refined.RATING_FACT_SQL),
    ("film_dim", refined.film_dim_job, refined.FILM_DIM_SQL),
    ("genre_dim", refined.genre_dim_job, refined.GENRE_DIM_SQL),
    ("franchise_dim", refined.franchise_dim_job, refined.FRANCHISE_DIM_SQL),
    ("release_date_dim", refined.release_date_dim_job, refined.RELEASE_DATE_DIM_SQL),
    ("film_keyword_bridge", refined.film_keyword_bridge_job, refined.FILM_KEYWORD_BRIDGE_SQL),
    ("refine_unified", refined.refine_unified_job, refined.REFINE_UNIFIED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_snapshot_merge_equals_recompute_and_is_idempotent(spark, sf001):
    from pyspark.sql import functions as F

    from lagoon.session import read_table

    trusted = zones.parse_movie_files(read_table(spark, sf001, "movie_files"))
    day = F.concat_ws("-", "ano", "mes", "dia")
    early, late = trusted.filter(day < "2025-04-01"), trusted.filter(day >= "2025-04-01")
    full = snapshot.latest_movie_snapshot(trusted)
    merged = snapshot.merge_snapshot(snapshot.merge_snapshot(None, early), late)
    twice = snapshot.merge_snapshot(merged, late)
    assert full.exceptAll(merged).count() == 0 and merged.exceptAll(full).count() == 0
    assert twice.exceptAll(merged).count() == 0 and merged.count() == twice.count()
    assert merged.groupBy("movie_id").count().filter("count > 1").count() == 0


def test_trust_rerun_replaces_only_its_days(spark, sf001, scratch_dir):
    import os

    from lagoon.session import read_table

    files = read_table(spark, sf001, "movie_files").select("file_path", "body")
    first_day = files.orderBy("file_path").first().file_path.rsplit("/", 1)[0]
    target = scratch_dir + "/trusted"
    from lagoon.sources.writers import write_parquet_partitioned

    write_parquet_partitioned(zones.parse_movie_files(files), target, ["ano", "mes", "dia"])
    before = zones.read_trusted_movies(spark, target).count()
    one_day = files.filter(files.file_path.startswith(first_day))
    write_parquet_partitioned(zones.parse_movie_files(one_day), target, ["ano", "mes", "dia"])
    assert zones.read_trusted_movies(spark, target).count() == before
    assert os.path.isdir(target)


def test_refine_twice_writes_identical_tables(spark, sf001, scratch_dir):
    from lagoon.session import read_table

    api = zones.parse_movie_files(read_table(spark, sf001, "movie_files"))
    credits = read_table(spark, sf001, "film_credits")
    first = {r.table_name: r.row_count for r in refined.refine_unified(spark, api, credits, scratch_dir + "/a").collect()}
    second = {r.table_name: r.row_count for r in refined.refine_unified(spark, api, credits, scratch_dir + "/b").collect()}
    assert first == second and len(first) == 6
    for name in first:
        a = spark.read.parquet(f"{scratch_dir}/a/{name}")
        b = spark.read.parquet(f"{scratch_dir}/b/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_star_laws_hold_and_a_broken_star_is_caught(spark, sf001):
    from lagoon.plans.film.refined import star_problems, star_tables

    tables = star_tables(spark, sf001)
    assert star_problems(tables).count() == 0
    fact = tables["rating_fact"]
    joined = fact.join(tables["film_dim"], ["source", "film_id"], "left")
    assert joined.count() == fact.count()
    broken = dict(tables)
    broken["film_dim"] = tables["film_dim"].unionByName(tables["film_dim"].limit(1))
    broken["genre_dim"] = tables["genre_dim"].limit(0)
    checks = {r.check for r in star_problems(broken).collect()}
    assert checks == {"film_dim duplicate keys", "fact genres missing from genre_dim"}


def test_trusted_day_filter_prunes_partitions(spark, sf001, scratch_dir):
    import datetime as dt

    from lagoon.session import read_table
    from lagoon.sources.writers import write_parquet_partitioned

    files = read_table(spark, sf001, "movie_files")
    write_parquet_partitioned(zones.parse_movie_files(files), scratch_dir + "/t", ["ano", "mes", "dia"])
    some = zones.read_trusted_movies(spark, scratch_dir + "/t", since=dt.date(2025, 3, 1), until=dt.date(2025, 3, 31))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    days = {(r.ano, r.mes) for r in some.select("ano", "mes").distinct().collect()}
    assert days == {("2025", "03")}
