"""Ledgers: debit entries subtract, every other entry adds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagoon.operators.relational import signed_balance


def ledger_balance(entries: DataFrame, keys: Sequence[str] = ("account",), amount: str = "amount", kind: str = "kind") -> DataFrame:
    """Balance and entry count per account; kind 'D' is a debit."""
    out = signed_balance(entries, list(keys), amount, kind, "D")
    return out.withColumn("balance", F.col("balance").cast("decimal(38,2)"))
