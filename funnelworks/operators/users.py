"""Per-user analyses: bot-like users, user profiles, first-touch credit and time to convert.

Each one reduces rows to one row per user with an aggregate (partial
aggregation collapses a hot user map-side) and joins per-user rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.functions import percent, round_half_away
from funnelworks.operators.funnel import by_hour, first_after


def suspicious_users(silver: DataFrame, min_flagged: int = 20, min_pct: float = 80.0) -> DataFrame:
    """Users with at least ``min_flagged`` flagged rows of which at least ``min_pct`` percent are suspicious."""
    g = silver.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("is_suspicious").alias("flagged"),
        F.count_if(F.col("is_suspicious")).alias("suspicious"))
    return g.where((F.col("flagged") >= min_flagged) & (F.col("suspicious") * 100.0 >= F.col("flagged") * min_pct)) \
        .withColumn("suspicious_pct", round_half_away(percent(F.col("suspicious"), F.col("flagged")), 1))


def user_summary(stepped: DataFrame) -> DataFrame:
    """One profile row per user: activity span, conversions, devices and furthest funnel step."""
    return stepped.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("session_id").alias("distinct_sessions"),
        F.count_if(F.col("converted")).alias("conversions"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("device").alias("devices"),
        F.max("funnel_step").cast("int").alias("furthest_step"),
    )


def first_touch_conversions(silver: DataFrame) -> DataFrame:
    """Conversions credited to the page where each user was first seen.

    The first touch is the earliest row; ties go to the smallest path, NULL last.
    """
    timed = silver.where(F.col("event_ts").isNotNull())
    first = F.min_by("page", F.struct("event_ts", F.col("page").isNull(), "page"))
    per_user = timed.groupBy("user_id").agg(first.alias("page"),
                                            F.count_if(F.col("converted")).alias("_conv"))
    return per_user.where(F.col("_conv") > 0).groupBy("page").agg(
        F.sum("_conv").alias("conversions"), F.count(F.lit(1)).alias("users"))


def time_to_convert(stepped: DataFrame) -> DataFrame:
    """Per converting user: first step-1 time, first conversion at or after it, and whole seconds between."""
    timed = stepped.where(F.col("event_ts").isNotNull())
    entry = timed.where(F.col("funnel_step") == 1).groupBy("user_id").agg(F.min("event_ts").alias("entry_ts"))
    conv = timed.where(F.col("converted")).select("user_id", "event_ts")
    first = first_after(conv, by_hour(conv), entry.withColumnRenamed("entry_ts", "after"), inclusive=True)
    first_conv = entry.join(first.withColumnRenamed("event_ts", "conversion_ts"), "user_id")
    return first_conv.select("user_id", "entry_ts", "conversion_ts",
                             F.expr("timestampdiff(SECOND, entry_ts, conversion_ts)").cast("bigint").alias("seconds"))


def periodic_visitors(silver: DataFrame, least_visits: int = 20, least_days: int = 28, even: float = 0.5) -> DataFrame:
    """Users judged by how evenly their visits fall on the days: variance over mean of the visits per day.

    Visits at random times give a spread near 1, people come in bursts and give more, a
    clock gives nearly 0 and counts as periodic below ``even``. Only users with
    enough visits over enough days are judged. Visits are counted per user and day
    first, so a user with very many of them is spread over the days.
    """
    daily = silver.where("event_ts IS NOT NULL").select("user_id", "event_ts").distinct() \
        .groupBy("user_id", F.to_date("event_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    users = daily.groupBy("user_id").agg(F.sum("n").alias("visits"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                                         (F.date_diff(F.max("day"), F.min("day")) + 1).cast("bigint").alias("days"))
    judged = users.where((F.col("visits") >= least_visits) & (F.col("days") >= least_days))
    # With sums over the days, variance / mean = (days * squares - visits^2) / (days * visits).
    visits, days = F.col("visits").cast("double"), F.col("days").cast("double")
    spread = (days * F.col("squares") - visits * visits) / (days * visits)
    return judged.select("user_id", "visits", "days", spread.alias("spread"), (spread < even).alias("periodic"))
