"""Drawing rows from a pool with replacement, reproducibly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.draws import draw_hash
from lagoon.operators.relational import global_rank


def sample_from_pool(spark: SparkSession, pool: DataFrame, value: str, n: int, seed: int, key: str = "row_id") -> DataFrame:
    """An ``n``-row table whose ``value`` is drawn with replacement from ``pool``.

    The pool's distinct non-null values are numbered in ascending order
    (a distributed global rank over the checkpointed pool); row ``i`` takes
    the entry numbered MD5('<seed>:<value>:<i>') mod pool size. The pool
    size is one number counted over the checkpointed pool; rows meet the
    pool through an equi-join on the drawn number, so neither side is ever
    collected. An empty pool gives an empty table. The result does not
    depend on partitioning.
    """
    entries = pool.select(value).filter(F.col(value).isNotNull()).distinct()
    numbered = global_rank(entries, [F.col(value).asc()], "_idx", "bigint").select((F.col("_idx") - 1).alias("_idx"), value)
    size = numbered.count()
    if size == 0:
        return numbered.select(F.lit(None).cast("bigint").alias(key), value).limit(0)
    rows = spark.range(n).withColumnRenamed("id", key)
    rows = rows.select(key, F.pmod(draw_hash(seed, value, key), F.lit(size)).alias("_idx"))
    return rows.join(numbered, "_idx").select(key, value)
