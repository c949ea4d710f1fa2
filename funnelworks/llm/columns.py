"""Keeping a table's own columns apart from the working columns of an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with all columns but those ``used`` under neutral names, and the columns that give it back as it was.

    Whatever the table's other columns are called, they can't clash with names an operator works with.
    """
    names = [(c, c if c in used else f"_own{i}") for i, c in enumerate(df.columns)]
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in names]), [F.col(n).alias(c) for c, n in names]
