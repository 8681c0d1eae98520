"""Landed files keep their content, whatever wrote them."""

import os

from lagoon.plans import drills
from lagoon.plans.film import zones
from lagoon.sources import readers, writers
from lagoon.streaming.snapshot_stream import current_snapshot, start_snapshot_upserts
from lagoon.streaming.trust_files import landed_file_stream


def test_json_arrays_over_several_lines_and_broken_files(spark, scratch_dir):
    day = os.path.join(scratch_dir, "2025", "01", "06")
    os.makedirs(day)
    # made-up files: the first three are valid arrays, the others are not
    bodies = {
        "a.json": '[{"movie_id": 1},\n {"movie_id": 2}]',
        "b.json": '[{"movie_id": 3}]\n',
        "c.txt": "[]",
        "d.json": '[{"movie_id": 4}',
        "e.json": '[{"movie_id": 5}][{"movie_id": 6}]',
        "f.json": '[{"movie_id": 7}],[{"movie_id": 8}]',
        "g.json": '{"movie_id": 9}',
        "h.json": "[{'movie_id': 10}] and more",
    }
    for name, body in bodies.items():
        with open(os.path.join(day, name), "w") as file:
            file.write(body)
    files = zones.read_landed_movie_files(spark, scratch_dir)
    assert sorted(r.movie_id for r in zones.parse_movie_files(files).collect()) == [1, 2, 3]
    bad = sorted(r.file_path[-6:] for r in zones.quarantine_movie_files(files).collect())
    assert bad == ["d.json", "e.json", "f.json", "g.json", "h.json"]


def test_valid_arrays_give_every_element_and_empty_files_are_rejected(spark, scratch_dir):
    day = os.path.join(scratch_dir, "raw/api/json/movies/2025/01/06")
    os.makedirs(day)
    # made-up files: elements that are no film, a repeated key, nothing at all, and white space
    bodies = {"a.json": '[{"movie_id": 1, "keywords": ["x"]}, 5, null]', "b.txt": '[{"movie_id": 2, "movie_id": 3}]', "c.json": "", "d.json": " \n"}
    for name, body in bodies.items():
        with open(os.path.join(day, name), "w") as file:
            file.write(body)
    trusted = zones.trust_movie_files(spark, scratch_dir, f"{scratch_dir}/trusted", f"{scratch_dir}/rejected")
    rows = sorted(((r.file_path[-6:], r.movie_id, r.dia) for r in trusted.collect()), key=str)
    assert len(rows) == 4
    assert sorted(str(r[1]) for r in rows if "a.json" in r[0]) == ["1", "None", "None"] and {r[2] for r in rows} == {"06"}
    rejected = {r.file_path[-6:]: r.body_chars for r in spark.read.parquet(f"{scratch_dir}/rejected").collect()}
    assert rejected == {"c.json": 0, "d.json": 2}

    # the streams read the same files, those written by Spark included
    start_snapshot_upserts(spark, scratch_dir, f"{scratch_dir}/snapshot", f"{scratch_dir}/progress").awaitTermination()
    assert {r.movie_id for r in current_snapshot(spark, f"{scratch_dir}/snapshot").collect()} == {r[1] for r in rows} - {None}


def test_csv_cells_come_back_unchanged(spark, scratch_dir):
    rows = [("a\nb", ""), (None, ' "x" '), ("", None), ("p|q", "é")]
    writers.write_csv(spark.createDataFrame(rows, "x string, y string"), scratch_dir + "/t", sep="|")
    back = readers.scan_csv_recursive(spark, scratch_dir + "/t", ["x", "y"], sep="|")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_orders_without_quantities_stay(spark):
    lines = spark.createDataFrame([(1, 1, 5.0), (1, 2, None), (2, 1, None)], "l_orderkey long, l_linenumber int, l_quantity double")
    rows = {r.l_orderkey: r for r in drills.order_quantity_arrays(lines).collect()}
    assert rows[1].quantities == [5] and rows[2].quantities == [] and rows[2].best3_mean is None


def test_a_stream_lists_folders_instead_of_single_files(spark, scratch_dir):
    day = os.path.join(scratch_dir, "raw/api/json/movies/2025/01/06")
    os.makedirs(day)
    for n in range(40):
        with open(f"{day}/{n}.json", "w") as file:
            file.write("[]")
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    landed_file_stream(spark, scratch_dir, zones.LANDED_MOVIES)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert not context.statusTracker().getJobIdsForGroup("listing")


def test_listing_empty_files_starts_no_process_per_file(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/a/_hidden")
    for name in ["a/_hidden/x.json", "a/.y.json", "a/empty.json", "a/empty.csv"]:
        open(f"{scratch_dir}/{name}", "w").close()
    for n in range(400):
        with open(f"{scratch_dir}/a/{n}.json", "w") as file:
            file.write("[]")

    def started() -> int:
        with open("/proc/stat") as file:
            return next(int(line.split()[1]) for line in file if line.startswith("processes"))

    before = started()
    assert readers.empty_files(spark, scratch_dir, "*.json") == ["a/empty.json"]
    assert started() - before < 400
