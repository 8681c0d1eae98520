"""Small tables for the training-data operators."""

import os

import pytest

# made-up texts: copies, near-copies, repeated lines, blanks, other scripts and a very long one
BASE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, BASE, "a"),
    (2, BASE.upper(), "a"),
    (3, BASE.replace("word59", "other"), "b"),
    (4, "", None),
    (5, None, "b"),
    (6, " \n\t ", None),
    (7, "short", "c"),
    (8, "Σίγμας 日本語 🎉 don't\n\nDon't  stop ", "c"),
    (9, "long " * 30_000, "c"),
    (9, "long " * 30_000, "c"),
    (None, BASE, "a"),
]
# columns that operators use inside, to show that they may clash
EXTRA = "'x' AS size, 'x' AS n, 'x' AS keys, 'x' AS lines, 'x' AS component_id, 'x' AS value, 'x' AS slot, 'x' AS id"


@pytest.fixture(scope="session")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    return rows.selectExpr("*", *EXTRA.split(", "))


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
