"""From raw documents to token ids: quality, shared lines, near-copies, mixing, encoding.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. It is written
as Parquet and read again as the next stage's documents, so a lost executor
never costs more than the current stage. All stages but the last keep the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.llm.line_dedup import drop_repeated_lines
from lagoon.llm.mixing import mixed_rows
from lagoon.llm.near_duplicates import near_duplicate_groups
from lagoon.llm.quality_model import held_out, scorer, train
from lagoon.llm.sentencepieces import encode_documents, model_file
from lagoon.session import cut_lineage, work_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Drop the documents that the quality model scores below ``threshold``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return docs.where(scorer(spark, train(docs, labels))(F.col("text").cast("string")) >= threshold)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that ten or more documents share, and those of 50 words that two share, only in the first of them.

    A document that shares a good part of its lines with one earlier document
    keeps them. It may be an edited copy, which the next stage finds only while
    it is whole.
    """
    cleaned = drop_repeated_lines(docs, keep_first=True, passage_words=50, copy_share=0.3)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-copies."""
    groups = near_duplicate_groups(docs)
    copies = cut_lineage(groups.where("component_id < doc_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight: documents leave or repeat."""
    return mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document left."""
    return encode_documents(docs, model_file())


STAGES = [
    ("quality model", keep_good_texts),
    ("shared lines", drop_shared_lines),
    ("near-copies", keep_one_of_near_copies),
    ("source mix", mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results lie in a new folder of the shared work area."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
