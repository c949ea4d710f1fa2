"""Column profiling and distinct-count estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions import percent, round_half_away


def column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, exact NULL count and share, and estimated distinct non-NULL values of every column.

    One aggregate over the table computes every column's figures in one scan.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}"))
    one = df.agg(*aggs)
    stacked = one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").alias("distinct_estimate"))
        for i, c in enumerate(cols)])))
    return stacked.select("column_name", "rows", "nulls",
                          round_half_away(percent(F.col("nulls"), F.col("rows")), 2).alias("null_pct"),
                          "distinct_estimate")


def approx_users_per_step(stepped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct users per funnel step (visited in any order)."""
    return stepped.where(F.col("funnel_step").isNotNull()).groupBy("funnel_step").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"))
