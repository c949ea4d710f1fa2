"""Joins of session facts to the page dimension.

The page dimension does not grow with traffic, but a join only broadcasts it
after checking its size; beyond ``Rules.broadcast_rows`` the join is left to
the planner (a shuffled join, which adaptive execution may still turn into a
broadcast at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_RULES


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_RULES.broadcast_rows) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def page_steps(pages: DataFrame) -> DataFrame:
    """One row per clean page path with the largest non-NULL step among its rows (NULL if none)."""
    return (pages.where(F.col("page").isNotNull())
            .groupBy("page").agg(F.max("funnel_step").alias("funnel_step")))


def with_step(silver: DataFrame, pages: DataFrame,
              max_rows: int = DEFAULT_RULES.broadcast_rows) -> DataFrame:
    """Add each silver row's funnel step: the largest step of the clean pages with exactly its path."""
    return silver.join(bounded_broadcast(page_steps(pages), max_rows), on="page", how="left")
