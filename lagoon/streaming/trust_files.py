"""Trust landed film files as they arrive.

The raw folder is read as a file stream (one row per whole file). Two
streaming queries share the source, each with its own checkpoint:

- the trusted query parses every valid JSON array and appends its elements
  to the day-partitioned Parquet table through Spark's file sink, whose
  commit log makes each file's rows appear exactly once even when a batch
  is retried after a crash;
- the quarantine query appends the files that are not valid JSON arrays.

Progress lives in the checkpoints, so stopping and starting again resumes
with the files not yet committed. The partition of a row comes from the
folders of its file, so a file landed late still lands in its own day.
Reading the trusted folder back through the file sink's log returns only
committed files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lagoon.plans.film.zones import LANDED_MOVIES, parse_movie_files, quarantine_movie_files
from lagoon.sources.readers import relative_path


def landed_file_stream(spark: SparkSession, raw_root: str, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of (file_path relative to ``raw_root``, body) for files matching ``pattern``.

    Spark lists the folders that match and filters their files by name; with
    every file as a path of its own, each listing would run one task per file.
    """
    folders, _, names = pattern.rpartition("/")
    reader = spark.readStream.format("text").option("wholetext", True).option("maxFileAge", "36500d").option("pathGlobFilter", names)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{raw_root.rstrip('/')}/{folders}")
    return files.select(relative_path(F.col("_metadata.file_path"), raw_root.rstrip("/") + "/").alias("file_path"), F.col("value").alias("body"))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams that run in here look up the files of a batch in a few tasks per core, not in one task per file."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_trusting(
    spark: SparkSession,
    raw_root: str,
    trusted_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    pattern: str = LANDED_MOVIES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start (or resume) the trusted and quarantine streams.

    With ``available_now`` each query processes every file present at start
    in one or more batches and then stops; without it the queries keep
    running and pick up new files every few seconds. Each batch has a fixed
    cost, so ``max_files_per_trigger`` should grow with the number of files
    that wait.
    """
    files = landed_file_stream(spark, raw_root, pattern, max_files_per_trigger)

    def sink(df: DataFrame, path: str, name: str, partitions: list[str]):
        w = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}"
        )
        if partitions:
            w = w.partitionBy(*partitions)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    return [
        sink(parse_movie_files(files), trusted_path, "trusted", ["ano", "mes", "dia"]),
        sink(quarantine_movie_files(files), quarantine_path, "quarantine", []),
    ]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
