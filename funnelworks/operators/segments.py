"""Conversion by segment: device ranking, country metrics, the device x step x
country cube, CTA lift and Wilson intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions import percent, round_half_away, sum_true
from funnelworks.operators.gold import device_metrics_from_partials, partials

Z95 = 1.96


def device_ranking(silver: DataFrame) -> DataFrame:
    """Devices ranked by unrounded conversion rate, NULL rates last, ties share a rank."""
    p = partials(silver, "device")
    rate = F.try_divide(F.col("conversions").cast("double"), F.col("session_count"))
    m = device_metrics_from_partials(p.withColumn("_rate", rate), "device", "_rate")
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("_rate")))
    return m.select("device", "session_count", "cvr_pct", rank.cast("int").alias("conversion_rank"))


def country_metrics(silver: DataFrame) -> DataFrame:
    """Sessions, distinct users, mean duration and conversion rate per silver country."""
    return silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        round_half_away(F.avg("duration_sec"), 1).alias("avg_duration_sec"),
        round_half_away(percent(sum_true(F.col("converted")), F.count(F.lit(1))), 1).alias("cvr_pct"),
    )


def metrics_cube(stepped: DataFrame) -> DataFrame:
    """Sessions and conversions for every subset of (device, step, country).

    ``rollup_mask`` marks rolled-up columns (4 device, 2 step, 1 country), so
    a real NULL stays distinct from a subtotal.
    """
    counts = stepped.groupBy("device", "funnel_step", "country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("converted")).alias("sales"))
    return counts.cube("device", "funnel_step", "country").agg(
        F.grouping_id().cast("int").alias("rollup_mask"),
        F.sum("rows").alias("sessions"), F.sum("sales").alias("conversions"),
    ).select("device", "funnel_step", "country", "rollup_mask", F.coalesce("sessions", F.lit(0)).alias("sessions"),
             F.coalesce("conversions", F.lit(0)).alias("conversions"),
             round_half_away(percent(F.col("conversions"), F.col("sessions")), 2).alias("cvr_pct"))


def cta_conversion_lift(silver: DataFrame) -> DataFrame:
    """Conversion share with and without a CTA click per device, and their ratio."""
    s = silver.where(F.col("clicked_cta").isNotNull() & F.col("converted").isNotNull())
    clicked, conv = F.col("clicked_cta"), F.col("converted")
    agg = s.groupBy("device").agg(
        F.count_if(clicked).alias("clicked_sessions"),
        F.count_if(~clicked).alias("unclicked_sessions"),
        F.count_if(clicked & conv).alias("_cc"),
        F.count_if(~clicked & conv).alias("_uc"),
    )
    ccvr = F.try_divide(F.col("_cc").cast("double"), F.col("clicked_sessions"))
    ucvr = F.try_divide(F.col("_uc").cast("double"), F.col("unclicked_sessions"))
    return agg.select("device", "clicked_sessions", "unclicked_sessions",
                      ccvr.alias("clicked_cvr"), ucvr.alias("unclicked_cvr"),
                      F.try_divide(ccvr, ucvr).alias("lift"))


def device_conversion_interval(silver: DataFrame, z: float = Z95) -> DataFrame:
    """Conversion rate per device with its Wilson score interval."""
    agg = silver.where(F.col("converted").isNotNull()).groupBy("device").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("converted")).alias("conversions"))
    n = F.col("n").cast("double")
    p = F.col("conversions") / n
    z2 = z * z
    denom = 1.0 + z2 / n
    centre = (p + z2 / (2.0 * n)) / denom
    half = z * F.sqrt(p * (1.0 - p) / n + z2 / (4.0 * n * n)) / denom
    return agg.select("device", "n", "conversions", p.alias("cvr"),
                      (centre - half).alias("lower"), (centre + half).alias("upper"))
