"""Toxicity of texts, judged by their words after disguises are undone.

Every text becomes its set of different words, disguised ones restored (see
:mod:`.plain_letters`). Labelled texts tell how strongly a word, or its
beginning, speaks for toxicity. Few words decide: a logistic model weighs a
text's strongest words, their sum and its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lagoon.llm.dictionaries import Dictionary
from lagoon.llm.plain_letters import Restorer, corpus_runs, plain, tokens
from lagoon.llm.tables import map_rows

STEM = 6  # letters of a word's beginning
DOUBT = 3.0  # texts with the usual share of toxic ones that are imagined for each word


def word_marks(word: str) -> tuple[int, int]:
    """Hashes of a word and of its beginning, 0 if the word is no longer than that."""
    stem = xxhash.xxh3_64_intdigest("-" + word[:STEM]) >> 32 if len(word) > STEM else 0
    return xxhash.xxh3_64_intdigest(word) >> 32, stem


def readings(token: str, restorer: Restorer) -> list[str]:
    """The words of a token."""
    whole = plain(token)
    return restorer.restore(token).split() if whole is None else [whole] if whole else []


def evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How much words speak for toxicity, in nats, by the labelled texts that hold them; never against it."""
    odds = np.log((toxic + DOUBT * share) / (clean + DOUBT * (1 - share))) - np.log(share / (1 - share))
    return np.where(toxic > 0, np.maximum(odds, 0), 0)


def measures(found: np.ndarray, n_tokens: int) -> list[float]:
    """What the logistic model sees of a text: sum and strongest of its words' evidence, and its length."""
    top = np.sort(found)[::-1]
    return [top.sum(), top[:1].sum(), top[:3].sum(), top[:8].sum(), np.log1p(n_tokens)]


@dataclass
class ToxicWords:
    """Evidence by hash, and the weights of the logistic model: a constant, then one per measure."""

    words: dict[int, float]
    weights: np.ndarray

    def score(self, found: list[float], n_tokens: int) -> float:
        odds = self.weights @ [1.0, *measures(np.array(found), n_tokens)]
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit(texts: list[np.ndarray], n_tokens: list[int], labels: np.ndarray) -> ToxicWords:
    """Learn from texts given as rows of :func:`word_marks`, their numbers of different tokens and their labels.

    A text's own label does not count in the evidence that it is measured by,
    so rare words are not overrated.
    """
    if not 0 < labels.sum() < len(labels):  # nothing to tell apart
        return ToxicWords({}, np.array([np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)), 0, 0, 0, 0, 0]))
    share = labels.mean()
    own = [np.unique(text) for text in texts]
    marks, place = np.unique(np.concatenate(own), return_inverse=True)
    of_toxic = np.repeat(labels, [len(o) for o in own]) == 1
    toxic, clean = (np.bincount(place[which], minlength=len(marks)) for which in (of_toxic, ~of_toxic))
    toxic[marks == 0] = 0

    rows = []
    for text, n, label in zip(texts, n_tokens, labels):
        at = np.searchsorted(marks, text)
        found = evidence(toxic[at] - label * (text > 0), clean[at] - (1 - label), share).max(axis=1)
        rows.append(measures(found[found > 0], n))
    seen = np.array(rows)
    middle, scale = seen.mean(axis=0), seen.std(axis=0) + 1e-9
    seen = np.hstack([np.ones((len(seen), 1)), (seen - middle) / scale])
    weights = np.zeros(seen.shape[1])
    for _ in range(50):  # Newton steps
        guess = 1 / (1 + np.exp(-np.clip(seen @ weights, -30, 30)))
        curve = (seen * (guess * (1 - guess))[:, None]).T @ seen + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, seen.T @ (guess - labels) + 0.1 * weights)
    weights[1:] /= scale
    weights[0] -= weights[1:] @ middle
    told = evidence(toxic, clean, share)
    return ToxicWords(dict(zip(marks[told > 0].tolist(), told[told > 0].tolist())), weights)


def train(docs: DataFrame, labels: DataFrame, runs: np.ndarray, max_examples: int = 8000) -> ToxicWords:
    """Fit on at most ``max_examples`` labelled documents, spread evenly by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null rows are left out).
    Words are restored on the executors; the driver gets hashes of the
    different words of the bounded sample.
    """
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples)
    shared = docs.sparkSession.sparkContext.broadcast(runs)

    def prepare(rows: dict[str, list]) -> dict[str, list]:
        restorer, marks, counts = Restorer(shared.value), [], []
        for found in map(tokens, rows["text"]):
            words = {word for token in found for word in readings(token, restorer)}
            marks.append(np.array(sorted(map(word_marks, words)), np.uint32).tobytes())
            counts.append(len(found))
        return {"id": rows["id"], "marks": marks, "n": counts, "toxic": rows["toxic"]}

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    texts = texts.select(F.xxhash64("doc_id").alias("id"), "text", "toxic")
    rows = sorted(map(tuple, map_rows(texts, prepare, "id long, marks binary, n long, toxic int").collect()))
    sets = [np.frombuffer(marks, np.uint32).reshape(-1, 2) for _, marks, _, _ in rows]
    return fit(sets, [n for _, _, n, _ in rows], np.array([toxic for *_, toxic in rows], int))


def scorer(spark: SparkSession, model: ToxicWords, runs: np.ndarray) -> Callable[[Column], Column]:
    """A column function that gives the toxicity of a text column."""
    shared, state = spark.sparkContext.broadcast((model.words, model.weights, runs)), []

    def told(token: str) -> dict[str, float] | None:
        """Words of a token that speak for toxicity."""
        words = {word: max(state[0].get(mark, 0) for mark in word_marks(word)) for word in readings(token, state[1])}
        return {word: told for word, told in words.items() if told} or None

    known = Dictionary(lambda new: map(told, new))

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        if not state:
            state.extend([shared.value[0], Restorer(shared.value[2])])
        machine, scores = ToxicWords(*shared.value[:2]), []
        for found in map(tokens, texts):
            words = {}
            for some in filter(None, map(known.learn(found), found)):
                words.update(some)
            scores.append(machine.score(list(words.values()), len(found)))
        return pd.Series(scores, dtype=float)

    return score


def held_out() -> Column:
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Train on labelled documents that are not held out, and score all of them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher
    is more toxic) and ``predicted`` (1 from ``threshold``). Null and empty
    texts are scored as texts without words, repeated rows alike. Without both
    kinds of labels every text has the same score. An empty table gives an
    empty table.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    runs = corpus_runs(texts)
    score = scorer(docs.sparkSession, train(texts, labels.where(~held_out()), runs), runs)
    scored = texts.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of the documents table, learned from the labels table."""
    return score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
