"""Keep the latest snapshot of every API film current as landed files arrive.

Each micro-batch of newly landed files is parsed and merged into the
previous snapshot version with :func:`lagoon.plans.film.snapshot.upsert_snapshot`;
the result is written as a new version folder ``v=<batch id>``. The merge
depends only on the rows, never on their order, and merging the same rows
twice changes nothing, so a batch that is retried after a failure writes
the same version again: the at-least-once ``foreachBatch`` sink becomes
exactly-once in effect. Versions are never rewritten in place, so readers
of the current version are not disturbed.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lagoon.plans.film.snapshot import upsert_snapshot
from lagoon.plans.film.zones import LANDED_MOVIES, parse_movie_files
from lagoon.streaming.trust_files import landed_file_stream


def _version(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v={batch_id:012d}"


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed snapshot versions under ``root``, oldest first.

    A version counts once its files are committed; a write that failed
    leaves no visible data files, so it is never picked.
    """
    try:
        files = spark.read.parquet(root).inputFiles()
    except AnalysisException:
        return []
    return sorted({int(m.group(1)) for f in files if (m := re.search(r"/v=(\d+)/", f))})


def current_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed snapshot version under ``root`` (None before the first)."""
    versions = snapshot_versions(spark, root)
    return spark.read.parquet(_version(root, versions[-1])) if versions else None


def start_snapshot_upserts(
    spark: SparkSession,
    raw_root: str,
    snapshot_root: str,
    checkpoint: str,
    pattern: str = LANDED_MOVIES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the stream that folds new files into the snapshot."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # merge into the newest version written by an earlier batch; a retried
        # batch therefore rebuilds its own version from the same inputs
        earlier = [v for v in snapshot_versions(spark, snapshot_root) if v < batch_id]
        current_path = _version(snapshot_root, earlier[-1]) if earlier else None
        upsert_snapshot(spark, current_path, batch, _version(snapshot_root, batch_id))

    rows = parse_movie_files(landed_file_stream(spark, raw_root, pattern, max_files_per_trigger))
    writer = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
