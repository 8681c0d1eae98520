"""Round trips of every reader and writer, each in a fresh folder."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lagoon.plans.film import zones
from lagoon.session import read_table
from lagoon.sources import catalog, readers, writers


def test_csv_round_trip_keeps_spaces_nulls_and_quotes(spark, scratch_dir):
    rows = [("a ", " b", 'say "hi", ok'), (None, "z", "x|y"), ("\\N", "ção", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    writers.write_csv(df, scratch_dir + "/c", sep="|")
    back = readers.scan_csv_recursive(spark, scratch_dir + "/c", ["a", "b", "c"], sep="|")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_padded_and_encoded_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "actors.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('actor,total\r"Smith, Jr.", 79\rDoe, 9.5\r')  # made-up rows with CR line ends and padding
    schema = StructType([StructField("actor", StringType()), StructField("total", StringType())])
    got = readers.scan_csv_padded(spark, path, schema).collect()
    assert [(r.actor, r.total) for r in got] == [("Smith, Jr.", "79"), ("Doe", "9.5")]
    latin = os.path.join(scratch_dir, "visits.csv")
    with open(latin, "w", encoding="iso-8859-1") as fh:
        fh.write("municipio;idade\nSÃO JOSÉ;34\n")
    s2 = StructType([StructField("municipio", StringType()), StructField("idade", StringType())])
    assert readers.scan_csv_encoded(spark, latin, s2).first().municipio == "SÃO JOSÉ"


def test_land_film_csv_twice_keeps_one_copy(spark, sf0001, scratch_dir):
    credits = read_table(spark, sf0001, "film_credits")
    day = dt.date(2025, 1, 6)
    zones.land_film_csv(credits, scratch_dir, day)
    folder = zones.land_film_csv(credits, scratch_dir, day)
    assert folder.endswith("raw/local/csv/movies/2025/01/06")
    back = zones.read_raw_film_csv(spark, folder)
    assert back.count() == credits.count()
    assert back.exceptAll(credits).count() == 0 and credits.exceptAll(back).count() == 0
    zones.land_film_csv(credits, scratch_dir, dt.date(2025, 1, 9))
    first = zones.trust_film_csv(spark, scratch_dir + "/raw/local/csv/movies", scratch_dir + "/trusted").count()
    again = zones.trust_film_csv(spark, scratch_dir + "/raw/local/csv/movies", scratch_dir + "/trusted").count()
    assert first == again == 2 * credits.count()


def test_partitioned_parquet_replaces_only_present_days(spark, scratch_dir):
    df = spark.createDataFrame([(1, "01"), (2, "02")], "x long, dia string")
    writers.write_parquet_partitioned(df, scratch_dir + "/t", ["dia"])
    writers.write_parquet_partitioned(spark.createDataFrame([(3, "02")], "x long, dia string"), scratch_dir + "/t", ["dia"])
    schema = StructType([StructField("x", LongType()), StructField("dia", StringType())])
    got = sorted((r.x, r.dia) for r in spark.read.schema(schema).parquet(scratch_dir + "/t").collect())
    assert got == [(1, "01"), (3, "02")]


def test_json_partitioned_and_documents(spark, scratch_dir):
    df = spark.createDataFrame([("A", "F", 1), ("B", None, 2)], "nome string, sexo string, total long")
    writers.write_json_partitioned(df, scratch_dir + "/j", ["sexo"])
    back = spark.read.schema("nome string, total long, sexo string").json(scratch_dir + "/j")
    assert sorted((r.nome, r.sexo) for r in back.collect()) == [("A", "F"), ("B", None)]
    doc = os.path.join(scratch_dir, "person.json")
    with open(doc, "w") as fh:
        json.dump({"name": "x", "siteId": "0042"}, fh, indent=2)  # made-up document
    got = readers.scan_json_documents(spark, doc, StructType([StructField("name", StringType()), StructField("siteId", StringType())]))
    assert got.first().siteId == "0042"


def test_json_batches_hold_each_record_once(spark, scratch_dir):
    films = spark.range(1, 251).select(F.col("id").alias("movie_id"), F.concat(F.lit("t"), F.col("id")).alias("title"))
    writers.write_json_batches(films, scratch_dir + "/b", "movie_id", size=100)
    files = [f for f in glob.glob(scratch_dir + "/b/part-*")]
    sizes = []
    seen = []
    for f in files:
        with open(f) as fh:
            arr = json.loads(fh.read())
        sizes.append(len(arr))
        seen += [r["movie_id"] for r in arr]
    assert max(sizes) <= 100 and sorted(seen) == list(range(1, 251))


def test_json_arrays_reader_reports_corrupt_files(spark, scratch_dir):
    day = os.path.join(scratch_dir, "2025", "01", "06")
    os.makedirs(day)
    with open(os.path.join(day, "a.json"), "w") as fh:
        fh.write('[{"movie_id": 1}, {"movie_id": 2}]')
    with open(os.path.join(day, "b.json"), "w") as fh:
        fh.write('[{"movie_id": 3}, {"movie_i')  # made-up cut-off file
    schema = StructType([StructField("movie_id", LongType())])
    rows = readers.scan_json_arrays(spark, scratch_dir, schema).collect()
    assert sorted(r.movie_id for r in rows if r.movie_id is not None) == [1, 2]
    assert any(r._corrupt_record for r in rows)
    files = readers.scan_files(spark, scratch_dir, "*.json")
    assert zones.quarantine_movie_files(files).first().file_path == "2025/01/06/b.json"
    assert sorted(r.movie_id for r in zones.parse_movie_files(files).collect()) == [1, 2]


def test_register_table_twice(spark, scratch_dir):
    df = spark.createDataFrame([(1, "2025", "01", "06"), (2, "2025", "01", "09")], "x long, ano string, mes string, dia string")
    df.write.partitionBy("ano", "mes", "dia").parquet(scratch_dir + "/films_api")
    for _ in range(2):
        name = catalog.register_table(spark, "lake_test", "films_api", scratch_dir + "/films_api", df.schema,
                                      partition_by=["ano", "mes", "dia"], db_location=scratch_dir + "/db")
        assert spark.table(name).count() == 2
        assert spark.table(name).select("mes").first().mes == "01"


def test_text_lines_come_back_in_order(spark, scratch_dir):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("rank")).repartition(5)
    writers.write_text_lines(df, F.format_string("line %d", "rank"), ["rank"], scratch_dir + "/lines")
    lines = []
    for part in sorted(glob.glob(scratch_dir + "/lines/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert lines == [f"line {i}" for i in range(500)]
