"""A factorisation machine that scores the quality of texts.

Features are hashed words, binned statistics of a text's structure, and its
length. Besides a weight, every feature has a short vector; the product of two
vectors is the weight of the two features together. The sum over all pairs is
half of (square of the sum - sum of the squares), so scoring takes time linear
in the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.llm import sketches
from lagoon.llm.tables import map_rows

WORD_SLOTS = 1 << 16
BINS = 12
# byte classes: A-Z, a-z, digits, white space, sentence marks, other ASCII, beyond ASCII
CLASSES = np.full(256, 5, np.uint8)
for _class, _bytes in enumerate(
    (range(65, 91), range(97, 123), range(48, 58), b" \t\n\r\x0b\x0c", b".,;:!?'\"()-", (), range(128, 256))
):
    CLASSES[list(_bytes)] = _class
N_CLASSES = 7
SLOTS = WORD_SLOTS + BINS * (N_CLASSES + 5)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; a null or empty one has only its statistics."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    each, lines = sketches.word_hashes(text), text.split("\n")
    n_words, found = len(each), sketches.run_hashes(each, 1)
    shares = list(np.bincount(CLASSES[raw], minlength=N_CLASSES) / max(1, len(raw)))
    shares.append(1 - len(found) / max(1, n_words))
    shares.append(1 - len(sketches.run_hashes(each, 3)) / max(1, n_words - 2))
    shares.append(1 - len(set(lines)) / len(lines))
    shares.append(min(1.0, len(raw) / max(1, n_words) / 20))
    shares.append(min(1.0, np.log1p(n_words) / 12))
    bins = np.clip(np.sqrt(np.clip(shares, 0, 1)) * BINS, 0, BINS - 1).astype(np.int64)
    words = np.unique(found.astype(np.int64) & (WORD_SLOTS - 1))
    slots = np.concatenate([words, WORD_SLOTS + np.arange(len(bins)) * BINS + bins])
    values = np.concatenate([np.full(len(words), max(1, len(words)) ** -0.5), np.full(len(bins), len(bins) ** -0.5)])
    return slots, values.astype(np.float32)


@dataclass
class FactorisationMachine:
    """Bias, one weight and one short vector per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of texts whose features lie end to end, and the sums of their vectors."""
        scaled = self.vectors[slots] * values[:, None]
        total = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (total**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[slots] * values, starts) + pairs, total

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each text."""
        if not len(texts):
            return np.zeros(0)
        each = [features(text) for text in texts]
        starts = np.cumsum([0] + [len(s) for s, _ in each[:-1]])
        odds, _ = self.sums(np.concatenate([s for s, _ in each]), np.concatenate([v for _, v in each]), starts)
        return 1 / (1 + np.exp(-np.clip(odds.astype(float), -30, 30)))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, steps: int = 1500, size: int = 32) -> FactorisationMachine:
    """Fit the machine by adaptive gradient steps; the same examples give the same machine."""
    random = np.random.default_rng(3)
    model = FactorisationMachine(0.0, np.zeros(SLOTS, np.float32), random.normal(0, 0.05, (SLOTS, rank)).astype(np.float32))
    if not len(examples):
        return model
    seen = [np.full(SLOTS, 1e-3, np.float32), np.full((SLOTS, rank), 1e-3, np.float32)]
    for _ in range(steps):
        batch = random.integers(0, len(examples), size)
        sizes = [len(examples[i][0]) for i in batch]
        starts = np.cumsum([0] + sizes[:-1])
        slots, values = (np.concatenate([examples[i][k] for i in batch]) for k in (0, 1))
        odds, total = model.sums(slots, values, starts)
        error = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[batch]) / len(batch)).astype(np.float32)
        each = np.repeat(error, sizes) * values
        model.bias -= 0.5 * float(error.sum())
        own, place = np.unique(slots, return_inverse=True)
        pull = each[:, None] * (np.repeat(total, sizes, axis=0) - model.vectors[slots] * values[:, None])
        for table, past, pulls in ((model.weights, seen[0], each), (model.vectors, seen[1], pull)):
            slope = np.zeros((len(own), *pulls.shape[1:]), np.float32)
            np.add.at(slope, place, pulls)
            slope += 1e-5 * table[own]
            past[own] += slope**2
            table[own] -= 0.1 * slope / np.sqrt(past[own])
    return model


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 5000) -> FactorisationMachine:
    """Fit on at most ``max_examples`` labelled documents, spread evenly by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    left out). Features are made on the executors; the driver gets those of
    the bounded sample.
    """
    chosen = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_examples)

    def prepare(rows: dict[str, list]) -> dict[str, list]:
        each = [features(text) for text in rows["text"]]
        return {"id": rows["id"], "slots": [s.tolist() for s, _ in each], "values": [v.tolist() for _, v in each], "quality": rows["quality"]}

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    texts = texts.select(F.xxhash64("doc_id").alias("id"), "text", "quality")
    rows = map_rows(texts, prepare, "id long, slots array<long>, values array<float>, quality int").collect()
    rows.sort(key=lambda row: (row["id"], row["quality"], row["slots"]))
    return fit(
        [(np.array(row["slots"]), np.array(row["values"], np.float32)) for row in rows],
        np.array([row["quality"] for row in rows], np.float32),
    )


def scorer(spark: SparkSession, model: FactorisationMachine):
    """A column function that gives the quality score of a text column."""
    shared = spark.sparkContext.broadcast((model.bias, model.weights, model.vectors))

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(FactorisationMachine(*shared.value).scores(text.tolist()))

    return score


def held_out():
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Train on labelled documents that are not held out, and score all of them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher
    is better) and ``predicted`` (1 from ``threshold``). Null and empty texts
    are scored by their structure. Without labels every score is near one
    half. An empty table gives an empty table.
    """
    score = scorer(docs.sparkSession, train(docs, labels.where(~held_out())))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels table."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
