"""Reproducible pseudo-random draws that do not depend on partitioning.

A draw for column ``c`` of row ``key`` is the first eight hex digits of
MD5('<seed>:<c>:<key>') read as an unsigned 32-bit integer. The same seed,
column and key always give the same number, on any cluster layout, and any
SQL engine with MD5 can recompute it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw_hash(seed: int | str, column: str, key: str | Column) -> Column:
    """Unsigned 32-bit integer from MD5 of '<seed>:<column>:<key>'."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{column}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8), 16, 10).cast("bigint")


def assign_random_category(df: DataFrame, name: str, key: str, values: Sequence[Any], seed: int) -> DataFrame:
    """Add column ``name`` drawn uniformly from ``values`` (zero-indexed)."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = F.pmod(draw_hash(seed, name, key), F.lit(len(values))) + 1
    return df.withColumn(name, F.element_at(arr, idx.cast("int")))


def assign_random_int(df: DataFrame, name: str, key: str, lo: int, hi: int, seed: int) -> DataFrame:
    """Add column ``name`` drawn uniformly from lo..hi, both included."""
    span = hi - lo + 1
    return df.withColumn(name, (F.lit(lo) + F.pmod(draw_hash(seed, name, key), F.lit(span))).cast("int"))
