"""Erase users from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelworks.operators.joins import bounded_broadcast


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """All rows but those of the listed ``user_id``s; rows without user_id stay."""
    return rows.join(bounded_broadcast(users.select("user_id")), "user_id", "left_anti").select(*rows.columns)
