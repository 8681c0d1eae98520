"""Joins and row functions shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_totals(rows: DataFrame, totals: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join each row with the one row of its key in an aggregated table.

    The aggregate is already partitioned by ``key``. A second key column that
    follows from the first makes Spark deal out both sides anew, and only then
    can adaptive execution split a key that holds a large part of the rows.
    """
    twin = F.xxhash64(key)
    joined = rows.withColumn("_twin", twin).join(totals.withColumn("_twin", twin), [key, "_twin"], how)
    return joined.drop("_twin")


def map_rows(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply a function of column lists to every Arrow batch of ``df``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):  # few texts are Python objects at a time
                made = function(batch.slice(at, 1000).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


MOST_BITS = 1 << 30


def filter_bits(keys: int) -> int:
    """Size of a filter for so many keys: a power of two with 16 to 32 bits a key, and 128 MB at most."""
    return min(MOST_BITS, 1 << max(16, (16 * keys).bit_length()))


def key_slot(key: str, bits: int) -> Column:
    """The bit of a key in a filter of ``bits`` bits."""
    return F.pmod(F.xxhash64(key), F.lit(bits)).cast("long")


def key_filter(rows: DataFrame, key: str) -> np.ndarray:
    """Bits of the keys in a column: no key of ``rows`` lacks its bit, and few others have theirs.

    The filter grows with the number of rows up to a fixed bound. Rows that
    pass it still need an exact join, but the others need not be shuffled for
    that. ``rows`` are read twice.
    """
    bits = filter_bits(rows.count())
    return slot_filter(rows, key_slot(key, bits), bits)


def slot_filter(rows: DataFrame, slot: Column, bits: int) -> np.ndarray:
    """The filter with the bits of a column of numbers below ``bits`` set."""
    bit = slot + 1  # Spark's bitmaps count from 1
    buckets = rows.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((bits // 32768, 4096), np.uint8)
    for bucket, part in buckets.collect():  # at most one row of 4 KB per 32,768 bits
        table[bucket - 1] = np.frombuffer(part, np.uint8)
    return table.ravel()


def has_bits(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set in a filter."""
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
