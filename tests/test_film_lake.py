"""Requests to repeat, films held twice, published versions and the per-source model."""

import datetime as dt
import json

import pytest

from lagoon.plans.film import refined
from lagoon.plans.film.schemas import MOVIE
from lagoon.session import read_table


def test_films_are_matched_by_title_and_year(spark):
    day = dt.date(1999, 5, 1)
    films = [("api", 1, " The  War "), ("api", 2, "the war"), ("csv", 9, "THE WAR"), ("csv", 8, "The War"), ("api", 3, "Other"), ("csv", 3, " "), ("api", 4, None)]
    dates = {8: dt.date(2001, 1, 1)}
    fact = spark.createDataFrame([(s, i, g, dates.get(i, day)) for s, i, _ in films for g in (80, 10752)], "source string, film_id long, genre_id long, release_date date")
    film = spark.createDataFrame(films, "source string, film_id long, title string")
    assert [tuple(r) for r in refined.films_in_both_sources(fact, film).collect()] == [("the war", 1999, [1, 2], [9])]


def test_per_source_model_keeps_every_keyword_and_credit_line(spark, sf0001):
    # made-up films and credit lines: one film with two kept genres and two keywords, one without keywords, one of another genre
    film = lambda i, genres, words: (i, "T", "", "1999-05-01", 1.5, 6.5, 10, 7, "Saga", genres, [str(g) for g in genres], words)
    snapshot = spark.createDataFrame([film(1, [80, 10752], ["a", "b"]), film(2, [80], []), film(3, [35], ["c"])], MOVIE)
    credits = read_table(spark, sf0001, "film_credits").limit(0)
    line = {"id": "tt0000005", "tituloPincipal": "Five", "genero": "Crime,Drama", "notaMedia": "7.3", "numeroVotos": "301", "anoLancamento": "1987"}
    lines = [line | {"nomeArtista": "A"}, line | {"nomeArtista": "A"}, line | {"nomeArtista": "B", "notaMedia": "\\N"}, line | {"id": "x5"}]
    credits = spark.createDataFrame([tuple(x.get(c) for c in credits.columns) for x in lines], credits.schema)
    tables = {name: sorted(map(tuple, df.collect()), key=str) for name, df in refined.refine_per_source(snapshot, credits).items()}
    day = dt.date(1999, 5, 1)
    fact = lambda i, g, word: (i, g, word, 6.5, 10, 1.5, day, 7)
    assert tables == {
        "api_rating_fact": sorted([fact(1, g, w) for g in (80, 10752) for w in "ab"] + [fact(2, 80, None)], key=str),
        "api_genre_dim": [(10752, "10752"), (80, "80")],
        "api_franchise_dim": [(7, "Saga")],
        "api_date_dim": [(day, 1999, 5, 1, 1, 1990)],
        "csv_rating_fact": sorted([(5, "Five", "Crime,Drama", r, 301, 1987, a) for r, a in ((7.3, "A"), (7.3, "A"), (None, "B"))], key=str),
        "csv_genre_dim": [("Crime,Drama",)],
        "csv_year_dim": [(1987, 1980)],
    }
