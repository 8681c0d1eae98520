"""Fingerprints of texts that stay alike under edits.

A random walk reads a text and repeats or leaves each character by a coin that
depends on the step and the character. All texts share the coins, so two walks
that an insertion has set apart soon meet again: texts at a small edit distance
give character strings at a small Hamming distance. The fingerprint samples
these strings at places that are the same for all texts, equally many for each
doubling of the text's length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from lagoon.llm.components import components
from lagoon.llm.near_duplicates import candidate_pairs
from lagoon.llm.tables import map_rows
from lagoon.session import cut_lineage

COINS = 4096  # steps whose coins are drawn at once
SAMPLES = 16  # per doubling
OCTAVES = 40
TOP_BIT = np.uint32(31)
BATCH = 1 << 24  # characters walked side by side


def _places() -> np.ndarray:
    """Sampled places in a text, ``SAMPLES`` for each of 0-1, 2-3, 4-7, 8-15 and so on."""
    random = np.random.default_rng(11)
    low = np.array([0] + [2**k for k in range(1, OCTAVES)])
    high = 2 ** np.arange(1, OCTAVES + 1)
    return np.sort(random.integers(low[:, None], high[:, None], (OCTAVES, SAMPLES)), axis=1).ravel()


def _coins(block: int) -> np.ndarray:
    """Odd multipliers of ``COINS`` steps; the top bit of a character's product is its coin."""
    random = np.random.default_rng((12, block))
    return random.integers(0, 2**31, COINS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def fingerprints(texts: list[str | None]) -> list[str]:
    """Fingerprints (hex) of several texts; that of a null or empty text is empty.

    Each byte stands for one sampled character; 0 means that the walk had
    reached the end of the text.
    """
    texts = [text or "" for text in texts]
    places = _places()
    lengths = np.array([len(text) for text in texts], np.int64)
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = [SAMPLES * n.bit_length() for n in lengths.tolist()]
    order = np.argsort(-lengths, kind="stable")  # walks that are over are the last ones
    at = (np.cumsum(lengths + 1) - lengths - 1)[order]
    seen = np.zeros((max(counts, default=0), len(texts)), np.uint8)
    step, coins = 0, []
    for row, place in enumerate(places[: len(seen)].tolist()):
        at = at[: np.count_nonzero(lengths > place)]
        if not len(at):
            break
        while step < 2 * place:
            if step % COINS == 0:
                coins = _coins(step // COINS)
            now = coins[step % COINS : step % COINS + 2 * place - step]
            for coin in now:
                at += codes.take(at) * coin >> TOP_BIT  # the 0 after a text holds its walk
            step += len(now)
        char = codes[at]
        seen[row, order[: len(at)]] = np.where(char == 0, 0, (char * np.uint32(2654435761) >> np.uint32(24)) | 1)
    out = np.concatenate([seen[:n, i] for i, n in enumerate(counts)] or [np.zeros(0, np.uint8)])
    packed, stops = out.tobytes(), np.cumsum(counts).tolist()
    return [packed[stop - n : stop].hex() for stop, n in zip(stops, counts)]


def likeness(a: str, b: str) -> float:
    """Estimated share of equal places in the walks of two texts, from 0 to 1; two empty texts are equal."""
    if a == b:
        return 1.0
    size = max(len(a), len(b)) // 2
    x, y = (np.frombuffer(bytes.fromhex(s).ljust(size, b"\0"), np.uint8) for s in (a, b))
    weight = np.repeat(2.0 ** np.maximum(np.arange(size // SAMPLES), 1), SAMPLES) * ((x > 0) | (y > 0))
    return float(weight[x == y].sum() / max(weight.sum(), 1e-9))


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Column of fingerprints of a text column."""
    rows = text.tolist()
    batch = np.cumsum([len(row or "") for row in rows], dtype=np.int64) // BATCH
    cuts = [0, *(np.flatnonzero(np.diff(batch)) + 1).tolist(), len(rows)]
    return pd.Series([f for low, high in zip(cuts, cuts[1:]) for f in fingerprints(rows[low:high])], dtype=object)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column of the likeness of two fingerprint columns."""
    return pd.Series([likeness(x or "", y or "") for x, y in zip(a, b)], dtype=float)


def edited_copies(docs: DataFrame, most_edits: int = 20) -> DataFrame:
    """Group texts that differ in few characters.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    Fingerprints are cut into bands of four places. Texts that share a band
    are compared by edit distance, in bounded chunks and with the hub of a
    crowded band. Returns ``doc_id`` and ``component_id``, the smallest
    ``doc_id`` reachable over steps of at most ``most_edits`` edits. Null and
    empty texts are linked with nothing; rows without ``doc_id`` are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    marked = map_rows(texts, lambda rows: {"id": rows["id"], "mark": fingerprints(rows["text"])}, "id long, mark string")
    marked = cut_lineage(marked)
    bands = F.expr("transform(sequence(0, length(mark) div 8 - 1), i -> xxhash64(i, substring(mark, i * 8 + 1, 8)))")
    pairs = candidate_pairs(marked.where("mark != ''").select("id", F.explode(bands).alias("value")))
    left, right = texts.select(F.col("id").alias("a"), F.col("text").alias("x")), texts.select(F.col("id").alias("b"), F.col("text").alias("y"))
    near = pairs.join(left, "a").join(right, "b").where(F.levenshtein("x", "y", most_edits) >= 0).select("a", "b")
    found = components(near).select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return marked.join(found, "id", "left").select(F.col("id").alias("doc_id"), F.coalesce("component_id", "id").alias("component_id"))
