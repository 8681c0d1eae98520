"""Token counts of documents without their token ids.

Tokens never cross white space, so a text has as many as its words have
together. Each task counts the pieces of every distinct word once and joins
them to the word frequencies of each document.
"""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.llm.dictionaries import Dictionary
from lagoon.llm.tables import map_rows


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every text with a tokenizer that splits at white space.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the JSON definition of the tokenizer. No begin, end or
    other special tokens are added; their strings in a text count as the
    tokenizer reads them. Returns one row per input row: ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens). A null or empty text has none. An empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    state = []

    def pieces(words: list[bytes]) -> list[int]:
        texts = [word.decode("utf-8", "replace") for word in words]
        return [len(encoded) for encoded in state[0].encode_batch_fast(texts, add_special_tokens=False)]

    dictionary = Dictionary(pieces)

    def count(rows: dict[str, list]) -> dict[str, list]:
        if not state:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state.append(Tokenizer.from_str(shared.value))
        raw = [(text or "").encode("utf-8", "surrogatepass") for text in rows["text"]]
        frequencies = [Counter(text.split()) for text in raw]
        look = dictionary.learn(set().union(*frequencies))
        totals = [sum(n * look(word) for word, n in each.items()) for each in frequencies]
        return {"doc_id": rows["doc_id"], "n_bytes": list(map(len, raw)), "n_tokens": totals, "over_limit": [n > limit for n in totals]}

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_rows(texts, count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of the documents table with ``word_bpe_49k.json`` from the folder ``tokenizers`` (default: TOKENIZER_DIR)."""
    definition = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), definition)
