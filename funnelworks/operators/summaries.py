"""Audience and duration summaries per day and funnel step, merged to answer any date range.

A day's users of a step are kept as a theta sketch, its session durations as a KLL
sketch. Both have a bounded size whatever the traffic, and merge without loss of
accuracy, so a question about a range of dates reads one small row per day and
step and no session.

A theta sketch of 2^14 entries is exact up to that many users and beyond it has a
standard error of 0.8%. Users in both of two steps, or in one only, are estimated
from the same entries; their error is at most 0.8% of the users in either step, not of
their own number, so small overlaps of large audiences are less certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.joins import bounded_broadcast

SKETCH_BITS = 14  # a theta sketch keeps up to 2^14 users
SKETCH_SIZE = 2000  # of a KLL sketch; ranks are off by about 0.15%


def daily_audiences(stepped: DataFrame, last_step: int = 4) -> DataFrame:
    """The users of each day and funnel step: day, funnel_step, users (a theta sketch)."""
    return stepped.where(F.col("event_ts").isNotNull() & F.col("funnel_step").between(1, last_step)) \
        .groupBy(F.to_date("event_ts").alias("day"), "funnel_step").agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def daily_durations(stepped: DataFrame) -> DataFrame:
    """The session durations of each day and funnel step: day, funnel_step, durations (a KLL sketch)."""
    return stepped.where("event_ts IS NOT NULL AND duration_sec IS NOT NULL") \
        .groupBy(F.to_date("event_ts").alias("day"), "funnel_step").agg(F.kll_sketch_agg_bigint("duration_sec", F.lit(SKETCH_SIZE)).alias("durations"))


def trailing_ranges(daily: DataFrame, days: int) -> DataFrame:
    """Each daily summary once for every range that it is in. Ranges have ``days`` dates and end on those with a summary."""
    ends = daily.select(F.col("day").alias("range_end")).distinct()
    return daily.withColumn("range_end", F.explode(F.sequence("day", F.date_add("day", days - 1)))) \
        .join(bounded_broadcast(ends), "range_end", "left_semi")


def audience_overlap(ranged: DataFrame, last_step: int = 4) -> DataFrame:
    """Estimated users of every two steps in each range: in either, in both, and in one but not the other.

    ``ranged`` has daily audiences with the range_end of the range they count for.
    """
    merged = ranged.groupBy("range_end").agg(*[
        F.theta_union_agg(F.when(F.col("funnel_step") == k, F.col("users")), SKETCH_BITS).alias(f"users{k}") for k in range(1, last_step + 1)])

    def pair(a: int, b: int) -> Column:
        one, other = f"users{a}", f"users{b}"
        found = {"either_users": F.theta_union(one, other, SKETCH_BITS), "both_users": F.theta_intersection(one, other),
                 "a_only_users": F.theta_difference(one, other), "b_only_users": F.theta_difference(other, one)}
        return F.struct(F.lit(a).alias("step_a"), F.lit(b).alias("step_b"), *[F.theta_sketch_estimate(v).alias(k) for k, v in found.items()])

    return merged.select("range_end", F.inline(F.array(*[pair(a, b) for b in range(2, last_step + 1) for a in range(1, b)])))


def duration_quantiles(ranged: DataFrame) -> DataFrame:
    """Number of sessions and estimated percentiles of their durations, per range and step.

    ``ranged`` has daily durations with the range_end of the range they count for.
    """
    merged = ranged.groupBy("range_end", "funnel_step").agg(F.kll_merge_agg_bigint("durations", F.lit(SKETCH_SIZE)).alias("durations"))
    return merged.select("range_end", "funnel_step", F.kll_sketch_get_n_bigint("durations").alias("n"),
                         *[F.kll_sketch_get_quantile_bigint("durations", F.lit(q / 100)).alias(f"p{q}") for q in (50, 90, 99)])
