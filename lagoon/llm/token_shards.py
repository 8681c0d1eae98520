"""Token sequences in training order, written as shards of fixed stride.

Every sequence gets a ticket by a keyed permutation of all ticket numbers: a
Feistel network scrambles the smallest power of four that holds them, and walks
on until it lands inside. Equal ranges of tickets make up the shards. Sorted by
ticket, the sequences take the slots 0, 1, 2 and so on; a shard's first slot
follows from the sizes of the shards before it, so a reader can resume at any
step. Another key gives another order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.session import work_folder

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HEAD = np.dtype([("ticket", "<i8"), ("doc_id", "<i8"), ("part", "<i4"), ("n_tokens", "<i4")])


def permute(numbers: np.ndarray, total: int, key: int, rounds: int = 4) -> np.ndarray:
    """Map the numbers below ``total`` one-to-one onto themselves, in an order set by ``key``."""
    half = np.uint64(max(1, -(-(max(total, 2) - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 2**63, rounds, dtype=np.uint64)
    out = np.asarray(numbers, np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


class Encoder:
    """Token ids of texts as little-endian 16-bit numbers."""

    def __init__(self, ranks: bytes):
        self.ranks, self.encoding = ranks, None

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if self.encoding is None:
            import tiktoken

            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines())}
            self.encoding = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        return [np.array(self.encoding.encode_ordinary(text or ""), "<u2").tobytes() for text in texts]


def write_shards(docs: DataFrame, path: str, ranks: bytes, length: int = 512, key: int = 1, shard_tickets: int = 32768) -> None:
    """Write all texts as token sequences in training order.

    ``docs`` has ``doc_id`` and ``text`` and must come in the same partitions
    each time it is computed, as a table read from files does: each partition
    first gets as many tickets as its texts can need by their bytes, then its
    texts are encoded, once. ``ranks`` is the content of a rank file of fewer
    than 65,536 tokens. Each text is cut into sequences of ``length`` tokens,
    the last one padded with 0. A null or empty text has none.

    ``path`` must not exist yet. Each shard is one file, in the folder
    ``shard=n``. A record is a :data:`HEAD`, the tokens and two zero bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encode = Encoder(ranks)
    most = F.expr(f"coalesce(octet_length(text), 0) div {length} + 1")  # a token has a byte or more
    needs = texts.groupBy(F.spark_partition_id().alias("task")).agg(F.sum(most).alias("n"))
    starts, total = {}, 0
    for task, n in sorted(needs.collect()):  # one row per partition
        starts[task], total = total, total + n

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = starts.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                ids = batch["doc_id"].slice(begin, 500).to_pylist()
                texts = batch["text"].slice(begin, 500).to_pylist()
                rows, numbers = [], []
                for id, text, tokens in zip(ids, texts, encode(texts)):
                    for part, i in enumerate(range(0, len(tokens), 2 * length)):
                        rows.append((-1 if id is None else id, part, tokens[i : i + 2 * length]))
                        numbers.append(at + part)
                    at += len((text or "").encode("utf-8", "surrogatepass")) // length + 1
                tickets = permute(np.array(numbers, np.uint64), total, key)
                heads = np.array([(s, d, p, len(t) // 2) for s, (d, p, t) in zip(tickets.tolist(), rows)], HEAD)
                records = [h.tobytes() + t.ljust(2 * length, b"\0") for h, (_, _, t) in zip(heads, rows)]
                yield pa.RecordBatch.from_pydict({"ticket": tickets, "record": pa.array(records, pa.binary())})

    records = texts.mapInArrow(number, "ticket long, record binary")
    records = records.withColumn("shard", F.expr(f"cast(ticket div {shard_tickets} as int)"))
    ordered = records.repartitionById(max(1, -(-total // shard_tickets)), F.col("shard")).sortWithinPartitions("shard", "ticket")
    # the text writer puts bytes down as they are and ends each record with the separator
    ordered.select(F.col("record").cast("string"), "shard").write.partitionBy("shard").option("lineSep", "\0\0").text(path)


def read_shards(spark: SparkSession, path: str, length: int = 512) -> DataFrame:
    """The sequences of all shards: ``slot``, ``shard``, ``doc_id``, ``part``, ``n_tokens`` and ``tokens``.

    ``tokens`` holds 16-bit little-endian ids without padding. A text without
    ``doc_id`` has -1.
    """
    record = np.dtype([*HEAD.descr, ("tokens", f"V{2 * length}"), ("end", "V2")])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").option("recursiveFileLookup", "true").load(path)
    files = files.select(F.regexp_extract("path", r"shard=(\d+)", 1).cast("long").alias("shard"), "length", "content")
    firsts, slot = {}, 0
    for shard, size in sorted(files.select("shard", "length").collect()):  # one row per shard
        firsts[shard], slot = slot, slot + size // record.itemsize

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                whole = np.frombuffer(content.as_buffer(), record)
                for at in range(0, len(whole), 4096):
                    rows = whole[at : at + 4096]
                    columns = {name: np.ascontiguousarray(rows[name]) for name in ("doc_id", "part", "n_tokens")}
                    tokens = [t.tobytes()[: 2 * n] for t, n in zip(rows["tokens"], rows["n_tokens"])]
                    slots = firsts[shard] + at + np.arange(len(rows))
                    own = {"slot": slots, "shard": np.full(len(rows), shard)}
                    yield pa.RecordBatch.from_pydict({**own, **columns, "tokens": pa.array(tokens, pa.binary())})

    return files.select("shard", "content").mapInArrow(
        parse, "slot long, shard long, doc_id long, part int, n_tokens int, tokens binary"
    )


def sharded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The documents table as shards in training order, in a new folder of the shared work area, and read back."""
    ranks = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    path = work_folder(spark, "token_shards")
    write_shards(spark.read.parquet(f"{root}/documents.parquet"), path, ranks)
    return read_shards(spark, path)
