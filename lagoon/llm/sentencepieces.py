"""SentencePiece encoding over a relational lattice of words and pieces.

The most frequent words are cut into all substrings, which an equality join
with the piece table turns into the edges of a lattice per word. A fold over
the edges picks the word's pieces: merges in order of score for byte-pair
models, the best path for unigram models. The resulting dictionary has a fixed
bound and goes to every task. The words it lacks are encoded once per task.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.llm.dictionaries import Dictionary
from lagoon.llm.tables import map_rows

SPACE = "▁"

# cuts: positions between the current symbols; each step joins the two symbols with the best common piece
MERGES = """transform(array(aggregate(sequence(1, length(word)), sequence(0, length(word)), (cuts, _) -> array_except(cuts,
    array(array_max(transform(
        filter(edges, e -> e.until - e.start > 1 and array_contains(cuts, e.start) and array_contains(cuts, e.until)
            and size(filter(cuts, c -> c > e.start and c < e.until)) = 1),
        e -> struct(e.score, -e.start, filter(cuts, c -> c > e.start and c < e.until)[0] as cut))).cut)))),
    cuts -> transform(filter(edges, e -> array_position(cuts, e.start) > 0
        and array_position(cuts, e.until) = array_position(cuts, e.start) + 1), e -> e.id))[0]"""

# best: for every position reached so far, the best score and the pieces that lead there
BEST_PATH = """element_at(aggregate(sequence(1, length(word)), cast(array(struct(0D as score, array() as ids)) as array<struct<score:double,ids:array<int>>>),
    (best, i) -> cast(concat(best, array(coalesce(array_max(transform(
        filter(edges, e -> e.until = i and best[e.start].score is not null),
        e -> struct(best[e.start].score + e.score as score, concat(best[e.start].ids, array(e.id)) as ids))),
        struct(cast(null as double) as score, cast(array() as array<int>) as ids)))) as array<struct<score:double,ids:array<int>>>)), -1).ids"""


def encode_words(words: DataFrame, pieces: DataFrame, merges: bool = True) -> DataFrame:
    """Split words into pieces: ``word`` and ``ids``.

    ``words`` has a column ``word``; ``pieces`` has ``piece``, ``id`` and
    ``score``. With ``merges`` the pair of neighbours with the highest-scored
    common piece is merged until none is left (the leftmost of equals), else
    the path with the highest total score wins. Words with a character that is
    no piece are left out, as are null and empty words. Repeated words come
    back once.
    """
    longest = pieces.agg(F.coalesce(F.max(F.length("piece")), F.lit(1))).first()[0]
    starts = words.where("word != ''").select("word", F.explode(F.expr("sequence(0, length(word) - 1)")).alias("start"))
    spans = starts.select("*", F.explode(F.expr(f"sequence(start + 1, least(start + {longest}, length(word)))")).alias("until"))
    spans = spans.withColumn("piece", F.expr("substring(word, start + 1, until - start)"))
    edges = spans.join(pieces, "piece").groupBy("word").agg(
        F.array_sort(F.collect_set(F.struct("start", "until", F.col("score").cast("double").alias("score"), "id"))).alias("edges")
    )
    if merges:
        edges = edges.where("size(filter(edges, e -> e.until = e.start + 1)) = length(word)")
    return edges.select("word", F.expr(MERGES if merges else BEST_PATH).alias("ids")).where("size(ids) > 0")


def piece_table(spark: SparkSession, model: bytes) -> DataFrame:
    """The ordinary pieces of a model: ``piece``, ``id`` and ``score``."""
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_proto=model)
    ordinary = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_byte(i) or m.is_unknown(i) or m.is_unused(i))]
    rows = pd.DataFrame({"piece": [m.id_to_piece(i) for i in ordinary], "id": ordinary, "score": [m.get_score(i) for i in ordinary]})
    return spark.createDataFrame(rows, "piece string, id int, score double")


def frequent_words(texts: DataFrame, most: int) -> DataFrame:
    """Words that make up at least one part in ``most`` of all words, so at most ``most`` of them."""
    words = texts.select(F.explode(F.split("text", " ")).alias("word")).where(f"word != '' and not contains(word, '{SPACE}')")
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1 and length(word) < 40")
    total = texts.agg(F.sum(F.length("text") - F.length(F.translate("text", " ", "")) + 1)).first()[0] or 0
    return counted.where(F.col("n") * most >= total)


def chunks(text: str) -> list[str]:
    """Parts of a text that encode on their own; each stands for a space and what follows it."""
    if "  " in text or SPACE in text or text[-1:] == " " or text[:1] == " ":
        return [part[1:].replace(SPACE, " ") for part in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
    return text.split(" ") if text else []


class Decoder:
    """Turns piece ids back into text."""

    def __init__(self, model):
        name = lambda i: model.id_to_piece(i)
        self.pieces = [
            bytes([int(name(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else name(i).replace(SPACE, " ").encode()
            for i in range(model.get_piece_size())
        ]

    def __call__(self, ids) -> str:
        return b"".join(map(self.pieces.__getitem__, ids))[1:].decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model: bytes, dictionary_words: int = 100_000) -> DataFrame:
    """Encode every text with a byte-pair SentencePiece model, and decode it again.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``model``
    is the content of the model's file. ``dictionary_words`` bounds the words
    that the lattice encodes once for all tasks. Returns one row per input
    row: ``doc_id``, ``n_pieces``, ``ids`` and ``lossless``, whether the ids
    decode to the very text. A null or empty text has no pieces. A text that
    holds the model's own space mark comes back with a space in its place. An
    empty table gives an empty table.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    words = frequent_words(texts, dictionary_words).select(F.concat(F.lit(SPACE), "word").alias("word"))
    known = encode_words(words, piece_table(spark, model)).collect()  # at most dictionary_words rows
    shared = spark.sparkContext.broadcast((model, {row["word"][1:]: np.array(row["ids"], np.int32).tobytes() for row in known}))
    state = []

    def encode(parts: list[str]) -> list[bytes]:
        return [np.array(ids, np.int32).tobytes() for ids in state[0].encode(parts, num_threads=1)]

    rare = Dictionary(encode, 200_000)

    def run(rows: dict[str, list]) -> dict[str, list]:
        if not state:
            import sentencepiece

            state.append(sentencepiece.SentencePieceProcessor(model_proto=shared.value[0]))
            state.append(Decoder(state[0]))
            state.append(np.array([state[0].piece_to_id(SPACE)], np.int32).tobytes())
        frequent = shared.value[1]
        parts = [chunks(text or "") for text in rows["text"]]
        look = rare.learn(set().union(*parts) - frequent.keys())
        rare.known[""] = state[2]
        ids = [np.frombuffer(b"".join([frequent.get(p) or look(p) for p in each]), np.int32) for each in parts]
        same = [state[1](i.tolist()) == (text or "") for i, text in zip(ids, rows["text"])]
        return {"doc_id": rows["doc_id"], "n_pieces": list(map(len, ids)), "ids": ids, "lossless": same}

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_rows(texts, run, f"doc_id {kind}, n_pieces long, ids array<int>, lossless boolean")


def model_file(tokenizers: str | None = None) -> bytes:
    """The model ``piece_bpe_32k.model`` from the folder ``tokenizers`` (default: TOKENIZER_DIR)."""
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document in the documents table."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), model_file(tokenizers))
