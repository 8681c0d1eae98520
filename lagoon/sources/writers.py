"""Sinks: CSV, Parquet, JSON and text, plain or partitioned.

Writers never delete anything themselves: they write with Spark's save
modes into the folder they are given. ``overwrite`` replaces the folder's
contents through Spark's own commit protocol; partitioned tables can
replace only the partitions present in the new data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_csv(
    df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite", header: bool = True, encoding: str = "UTF-8", **options: str
) -> None:
    """CSV with a header; leading and trailing spaces are kept."""
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .options(**options)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Unpartitioned Parquet table."""
    df.write.mode(mode).parquet(path)


def rebalanced(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition keys before a partitioned write.

    The ``rebalance`` hint lets adaptive execution split a hot partition
    value over several tasks and merge small ones, so every folder gets a
    few files of a sensible size instead of one file per task and value,
    and no single task writes a whole hot partition.
    """
    return df.hint("rebalance", *keys)


def write_parquet_partitioned(df: DataFrame, path: str, keys: Sequence[str], dynamic: bool = True) -> None:
    """Parquet in ``key=value`` folders.

    With ``dynamic`` only the partitions present in ``df`` are replaced;
    others stay untouched, so a rerun of one day rewrites only that day.
    """
    w = rebalanced(df, keys).write.mode("overwrite").partitionBy(*keys)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def write_json_partitioned(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> None:
    """JSON lines in ``key=value`` folders."""
    rebalanced(df, keys).write.mode(mode).partitionBy(*keys).json(path)


def write_text_lines(df: DataFrame, line: str | Column, order: Sequence[Column | str], path: str) -> None:
    """Write one UTF-8 line per row in ``order``.

    The rows are range-sorted, so part files read in name order give the
    lines in order without funnelling them through one task.
    """
    c = F.col(line) if isinstance(line, str) else line
    df.orderBy(*order).select(c.alias("value")).write.mode("overwrite").text(path)


def write_json_batches(df: DataFrame, path: str, key: str, size: int = 100, buckets: int = 16) -> None:
    """JSON array files of at most ``size`` records, each record in one file.

    Records are spread over hash buckets of the key; inside a bucket they
    are numbered in key order and cut into batches of ``size``. Each batch is
    one row holding its JSON array, written one row per file. A batch holds
    at most ``size`` records, so no group grows with the data. Choose
    ``buckets`` so that one task can sort a bucket.
    """
    from pyspark.sql import Window

    cols = df.columns
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    numbered = df.withColumn("_b", bucket).withColumn(
        "_i", F.row_number().over(Window.partitionBy("_b").orderBy(F.col(key)))
    )
    batches = numbered.withColumn("_batch", F.floor((F.col("_i") - 1) / size)).groupBy("_b", "_batch").agg(
        F.to_json(F.sort_array(F.collect_list(F.struct(F.col(key).alias("_k"), F.struct(*cols).alias("_r")))).getField("_r")).alias("value")
    )
    batches.select("value").write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
