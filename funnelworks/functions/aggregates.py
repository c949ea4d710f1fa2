"""Aggregate expressions of the gold tables and quality reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_true(c: Column) -> Column:
    """Count of true values; NULL when every value is NULL."""
    return F.sum(c.cast("int"))
