"""Film versions, film details, linked keywords and raw profiles."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from lagoon.plans import profile
from lagoon.plans.film import dashboard, history, refined, snapshot, zones
from lagoon.session import read_table
from lagoon.sources.catalog import create_table_as
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    for name in profile.RAW_DUMPS:
        table = read_table(spark, root, name)
        assert_same(profile.profile_columns(table, name), root, profile.profile_sql(name, table.columns))


def test_profile_of_odd_values(spark):
    rows = [("b", None), ("a", " "), ("a ", "\\N"), ("b", "NaN"), ("a", ""), (" ", " ")]
    table = spark.createDataFrame(rows, "x string, y string")
    found = {r.column_name: tuple(r)[2:] for r in profile.profile_columns(table, "t").collect()}
    assert found == {"x": (6, 1, 3, "a", 2, 2), "y": (6, 6, 0, None, 0, None)}
    assert [tuple(r)[2:] for r in profile.profile_columns(table.limit(0), "t").collect()] == [(0, 0, 0, None, 0, None)] * 2


def test_days_added_in_any_order_give_the_same_history(spark, sf0001):
    trusted = zones.parse_movie_files(read_table(spark, sf0001, "movie_files")).cache()
    whole = history.film_history(trusted)
    expected = sorted(map(str, whole.drop("seen").collect()))
    days = [r.day for r in trusted.select(F.concat_ws("-", "ano", "mes", "dia").alias("day")).distinct().collect()]
    random.Random(2).shuffle(days)
    stored = None
    for some in (days[::3], days[1::3], days[2::3]):
        stored = history.film_history(trusted.where(F.concat_ws("-", "ano", "mes", "dia").isin(some)), stored).cache()
    assert sorted(map(str, stored.drop("seen").collect())) == expected
    latest = snapshot.latest_movie_snapshot(trusted).select("movie_id", "popularity", "vote_count")
    current = whole.where("valid_to is null").select("movie_id", "popularity", "vote_count")
    assert sorted(latest.collect()) == sorted(current.collect())
    first = dt.date.fromisoformat(min(days))
    assert history.as_of(whole, first).count() == whole.where(F.col("valid_from") == first).count() > 0


def test_refreshed_dashboard_keeps_nothing_of_earlier_results(spark, sf0001, scratch_dir):
    star = refined.star_tables(spark, sf0001)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS dashboard_test LOCATION '{scratch_dir}/db'")

    def stored(rows):
        for name, df in rows.items():
            create_table_as(df, f"dashboard_test.{name}", f"{scratch_dir}/star/{name}")
        return {r.table_name: r.row_count for r in dashboard.refresh_dashboard(spark, "dashboard_test", f"{scratch_dir}/results").collect()}

    first = stored(star)
    assert set(first) == set(dashboard.RESULTS) and first["genre_share"] == 2 and stored(star) == first
    assert stored({name: df.limit(0) for name, df in star.items()}) == dict.fromkeys(first, 0) | {"film_count": 1}
    assert spark.table("dashboard_test.crime_themes").columns == ["rank", "keyword", "films"]
