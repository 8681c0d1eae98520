"""The film lake end to end over a small landed raw zone made for the test."""

import datetime as dt
import json
import os

from lagoon.plans.film import pipeline, zones
from lagoon.session import read_table


def test_run_film_lake_registers_every_table(spark, sf0001, scratch_dir):
    zones.land_film_csv(read_table(spark, sf0001, "film_credits"), scratch_dir, dt.date(2025, 1, 6))
    # made-up landed API files: two valid days and one cut-off file
    films = [
        {"movie_id": 7, "title": "T", "release_date": "1999-05-01", "popularity": 1.5, "vote_average": 6.1,
         "vote_count": 400, "id_collection": 3, "collection": "Saga", "id_genres": [80], "genres": ["Crime"],
         "keywords": ["world war ii"]},
        {"movie_id": 8, "title": "U", "release_date": "", "popularity": 2.5, "vote_average": 7.0,
         "vote_count": 10, "id_genres": [10752, 80], "genres": ["War"]},
    ]
    for day, body in [("2025/01/06", json.dumps(films[:1])), ("2025/01/09", json.dumps(films)), ("2025/01/12", '[{"movie_id": 9, "ti')]:
        folder = os.path.join(scratch_dir, "raw/api/json/movies", day)
        os.makedirs(folder)
        with open(os.path.join(folder, "movies_000001.json"), "w") as fh:
            fh.write(body)
    out = {r.table_name: (r.row_count, r.partitions) for r in
           pipeline.run_film_lake(spark, scratch_dir, scratch_dir + "/lake", "lake_pipeline_test").collect()}
    assert set(out) == {"films_csv", "films_api", *pipeline.STAR_TABLES}
    assert out["films_api"] == (3, 2)
    assert out["films_csv"][0] == read_table(spark, sf0001, "film_credits").count()
    api_fact = spark.table("lake_pipeline_test.rating_fact").filter("source = 'api'").collect()
    assert sorted((r.film_id, r.genre_id) for r in api_fact) == [(7, 80), (8, 10752)]
    rejected = spark.read.parquet(scratch_dir + "/lake/trusted/films_api_rejected").collect()
    assert [r.file_path for r in rejected] == ["raw/api/json/movies/2025/01/12/movies_000001.json"]
