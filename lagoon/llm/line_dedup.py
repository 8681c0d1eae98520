"""Removal of lines that many documents share.

Two Bloom filters find the suspects: one holds the lines seen once, one those
seen again. Only lines that pass the second filter are shuffled, counted
exactly and, if wanted, traced to their first occurrence. The filters have a
fixed size. When a corpus fills them, more lines are counted exactly, and the
result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagoon.llm.tables import join_totals, map_rows

SPACE = b" \t\n\r\x0b\x0c"
SLICES = 32


def line_keys(text: str | None) -> list[bytes]:
    """One key per line: ASCII white space stripped at both ends, A-Z lower-cased."""
    return [line.strip(SPACE).lower() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]


class SeenTwice:
    """A pair of Bloom filters for the hashes seen once and those seen at least twice."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def _places(self, hashed: np.ndarray) -> list[np.ndarray]:
        mask = np.uint64(self.bits - 1)
        return [hashed & mask, (hashed >> np.uint64(32)) & mask]

    def _has(self, table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
        found = [table[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8) & 1 for p in self._places(hashed)]
        return (found[0] & found[1]).astype(bool)

    def _put(self, table: np.ndarray, hashed: np.ndarray) -> None:
        for p in self._places(hashed):
            np.bitwise_or.at(table, p >> np.uint64(3), np.uint8(1) << (p & np.uint64(7)).astype(np.uint8))

    def add(self, hashed: np.ndarray) -> None:
        """Note one occurrence for each entry; equal entries are repeats."""
        distinct, n = np.unique(hashed, return_counts=True)
        self._put(self.twice, distinct[(n > 1) | self._has(self.once, distinct)])
        self._put(self.once, distinct)

    def repeated(self, hashed: np.ndarray) -> np.ndarray:
        """Whether each hash may have been seen twice; never false for one that was."""
        return self._has(self.twice, hashed)


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _repeat_filter(texts: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The merged filter of the lines that occur in two documents or more.

    Each task fills one pair of filters. They are merged slice by slice: a
    line is repeated if a task saw it twice or two tasks saw it once.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(bits)
        for batch in batches:
            keys = [k for text in batch["text"].to_pylist() for k in set(line_keys(text)) if _long(k, min_chars)]
            seen.add(_hashes(keys))
        packer = zstandard.ZstdCompressor(level=1)
        for i, (once, twice) in enumerate(zip(np.split(seen.once, SLICES), np.split(seen.twice, SLICES))):
            row = {"slice": [i], "once": [packer.compress(once.tobytes())], "twice": [packer.compress(twice.tobytes())]}
            yield pa.RecordBatch.from_pydict(row)

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(bits // 8 // SLICES, np.uint8), np.zeros(bits // 8 // SLICES, np.uint8)
        unpack = zstandard.ZstdDecompressor().decompress
        for part in parts:
            for a, b in zip(part["once"], part["twice"]):
                other = np.frombuffer(unpack(a), np.uint8)
                twice |= np.frombuffer(unpack(b), np.uint8) | (once & other)
                once |= other
        yield pd.DataFrame({"slice": [key[0]], "twice": [twice.tobytes()]})

    tasks = texts.sparkSession.sparkContext.defaultParallelism
    filled = texts.select("text").coalesce(tasks).mapInArrow(fill, "slice long, once binary, twice binary")
    merged = filled.groupBy("slice").applyInPandas(merge, "slice long, twice binary")
    slices = dict(merged.collect())  # SLICES rows of a fixed size
    return np.concatenate([np.frombuffer(slices[i], np.uint8) for i in range(SLICES)] if slices else [np.zeros(bits // 8, np.uint8)])


def _long(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars < 2 or len(key.decode("utf-8", "surrogatepass")) >= min_chars)


def repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    filter_bits: int = 1 << 26,
    passage_words: int | None = None,
    copy_share: float | None = None,
) -> DataFrame:
    """The lines that each document has to lose: ``doc_id`` and ``keys``, hashes of line keys.

    A line is lost if documents in number ``min_documents`` or more hold its
    key and the key has at least ``min_chars`` characters. With
    ``keep_first``, the document with the smallest ``doc_id`` keeps it.
    ``filter_bits``, a power of two, is the size of each Bloom filter.
    Lines of ``passage_words`` words or more are lost if only two documents
    hold them; by default there is no such rule.
    With ``copy_share``, a document is a copy of an earlier one if several of
    its lost lines go back to that one and make up this share of its words, or
    a single line half of them. It keeps these lines, so that a search for
    near-copies can find it.
    Rows without ``doc_id`` are not counted.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    shared = texts.sparkSession.sparkContext.broadcast(_repeat_filter(texts, min_chars, filter_bits))

    def suspects(rows: dict[str, list]) -> dict[str, list]:
        seen = SeenTwice(8)
        seen.bits, seen.twice = filter_bits, shared.value
        ids, keys, passages, shares = [], [], [], []
        for id, text in zip(rows["doc_id"], rows["text"]):
            own = [k for k in set(line_keys(text)) if _long(k, min_chars)]
            for i in np.flatnonzero(seen.repeated(_hashes(own))):
                ids.append(id)
                keys.append(xxhash.xxh3_128_digest(own[i]))
                if passage_words or copy_share:
                    n_words = len(own[i].split())
                    passages.append(n_words >= (passage_words or 1 << 62))
                    shares.append(n_words / max(1, len(text.split())))
        return {"doc_id": ids, "line": keys, "passage": passages, "share": shares}

    schema, totals, shared_by_enough = "line binary", [F.count("*").alias("n"), F.min("doc_id").alias("first")], f"n >= {min_documents}"
    if passage_words or copy_share:
        schema, shared_by_enough = f"{schema}, passage boolean, share double", f"{shared_by_enough} or (n > 1 and long)"
        totals.append(F.bool_or("passage").alias("long"))
    found = map_rows(texts, suspects, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {schema}")
    lost = join_totals(found, found.groupBy("line").agg(*totals).where(shared_by_enough), "line")
    if keep_first:
        lost = lost.where("doc_id > first")
    if copy_share:
        lost = lost.groupBy("doc_id", "first").agg(F.collect_set("line").alias("lines"), F.sum("share").alias("share"))
        lost = lost.where(f"share < if(size(lines) > 1, {copy_share}, 0.5)").select("doc_id", F.explode("lines").alias("line"))
    return lost.groupBy("doc_id").agg(F.collect_set("line").alias("keys"))


@F.pandas_udf(StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def without_lines(text: pd.Series, keys: pd.Series) -> pd.DataFrame:
    """A text without the lines whose key hashes are listed, with the line counts."""
    rows = []
    for whole, lost in zip(text, keys):
        lines = (whole or "").split("\n")
        gone = {bytes(k) for k in lost} if lost is not None else ()
        kept = [x for x, k in zip(lines, line_keys(whole)) if xxhash.xxh3_128_digest(k) not in gone] if gone else lines
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, **rules) -> DataFrame:
    """Remove lines that many documents share (rules: see :func:`repeated_lines`).

    Returns the columns of ``docs`` with the shortened ``text``, and a struct
    column ``lines`` with ``n_lines`` (before) and ``n_dropped``; a column of
    that name in ``docs`` is replaced. A null or empty text is one empty line
    and comes back empty. Rows without ``doc_id`` keep all lines. An empty
    table gives an empty table.
    """
    lost = repeated_lines(docs, **rules).select(F.col("doc_id").alias("_lost_id"), F.col("keys").alias("_lost_keys"))
    joined = docs.join(lost, docs["doc_id"] == lost["_lost_id"], "left")
    cleaned = joined.withColumn("lines", without_lines(F.col("text").cast("string"), F.col("_lost_keys")))
    others = [c for c in docs.columns if c != "lines"]
    return cleaned.select(*(F.col("lines.text").alias(c) if c == "text" else c for c in others), "lines")


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines found in ten documents or more, as line counts and a digest of the kept text."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))
