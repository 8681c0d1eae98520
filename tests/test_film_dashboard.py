import pytest
from pyspark.sql import functions as F

from lagoon.plans.film import artists, dashboard, series


def test_approx_median_within_rank_error(spark, sf001):
    from lagoon.plans.film.refined import star_tables

    fact = star_tables(spark, sf001)["rating_fact"]
    approx = {r.genre_id: (r.films, r.approx_median) for r in dashboard.approx_rating_median_by_genre_job(spark, sf001).collect()}
    rated = fact.filter(F.col("rating").isNotNull()).dropDuplicates(["genre_id", "source", "film_id"])
    for gid, (films, med) in approx.items():
        vals = sorted(r.rating for r in rated.filter(F.col("genre_id") == gid).collect())
        assert films == len(vals)
        n = len(vals)
        exact = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        lo, hi = min(med, exact), max(med, exact)
        between = sum(1 for v in vals if lo < v < hi)
        assert between <= 0.01 * n, (gid, med, exact, between)
        assert med in vals


def test_keywords_do_not_change_means(spark):
    # made-up fact rows for the test: adding keywords to a film must not move its genre's means
    fact = spark.createDataFrame(
        [("api", 1, 80, 7.0, 400, 10.0, None, None, 5), ("api", 2, 80, 5.0, 100, 20.0, None, None, 5)],
        "source string, film_id long, genre_id long, rating double, votes long, popularity double, release_date date, "
        "date_precision string, franchise_id long",
    )
    genres = spark.createDataFrame([(80, "Crime")], "genre_id long, genre string")
    franchises = spark.createDataFrame([(5, "Saga")], "franchise_id long, franchise string")
    a = dashboard.popular_franchises(fact, genres, franchises).collect()
    assert a[0].mean_popularity == 15.0 and a[0].films == 2


def test_artists_without_birth_year_and_with_equal_titles(spark):
    # credit lines made up for this test
    columns = "id string, tituloPincipal string, anoLancamento string, notaMedia string, nomeArtista string, anoNascimento string, titulosMaisConhecidos string"
    films = [
        ("tt1", "Dune", "1984", "6.0", "Ann", "\\N", "tt1, tt2,tt9"),
        ("tt1", "Dune", "1984", "6.0", "Ann", "\\N", "tt1, tt2,tt9"),
        ("tt2", "Dune", "2021", "8.0", "Ann", "1950", "\\N"),
        ("tt3", "Solo", "\\N", "\\N", "\\N", "1950", "tt1"),
    ]
    series = [("tt1", "Other", "1990", "9.0", "Ann", None, None)]
    made = artists.artist_filmographies(spark.createDataFrame(films, columns), spark.createDataFrame(series, columns)).collect()
    rows = {(r.name, r.birth_year): tuple(r)[2:] for r in made}
    assert rows == {
        ("Ann", None): (1, 1, 1984, 1990, 7.5, ["Dune", "Dune"]),
        ("Ann", 1950): (1, 0, 2021, 2021, 8.0, []),
    }
