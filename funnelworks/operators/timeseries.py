"""Metrics over event days and hours: daily gold tables, bot share, hourly
profile, rolling and anomaly rates, active users and weekly retention.

Per-day series are first reduced to one row per day (or per user and day);
windows then run over those small tables, so no window ever holds raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions import event_date, monday_of, percent, round_half_away
from funnelworks.operators.gold import (
    device_metrics_from_partials, funnel_metrics_from_partials, partials,
)


def with_date(silver: DataFrame) -> DataFrame:
    return silver.withColumn("event_date", event_date(F.col("event_ts")))


def funnel_metrics_daily(silver: DataFrame, pages: DataFrame) -> DataFrame:
    """Gold funnel metrics per event day (NULL day for rows without a time)."""
    return funnel_metrics_from_partials(partials(with_date(silver), "event_date", "page"), pages, "event_date")


def device_metrics_daily(silver: DataFrame) -> DataFrame:
    """Gold device metrics per (event day, device)."""
    return device_metrics_from_partials(partials(with_date(silver), "event_date", "device"),
                                        "event_date", "device")


def bot_share_daily(silver: DataFrame) -> DataFrame:
    """Sessions, suspicious and unknown-flag sessions per event day, with the suspicious share."""
    flag = F.col("is_suspicious")
    return with_date(silver).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(flag).alias("suspicious"),
        F.count_if(flag.isNull()).alias("unknown"),
    ).withColumn("suspicious_pct", round_half_away(percent(F.col("suspicious"), F.col("sessions")), 2))


def hourly_traffic_profile(silver: DataFrame) -> DataFrame:
    """Sessions, conversions and suspicious sessions per ISO weekday (1 = Monday) and hour."""
    ts = F.col("event_ts")
    return silver.where(ts.isNotNull()).groupBy(
        (F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("sessions"),
          F.count_if(F.col("converted")).alias("conversions"),
          F.count_if(F.col("is_suspicious")).alias("suspicious"))


def daily_counts(silver: DataFrame) -> DataFrame:
    """Rows and converted rows per event day, over rows with a time."""
    return with_date(silver.where(F.col("event_ts").isNotNull())).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("converted")).alias("conversions"))


def _day_number(d: Column) -> Column:
    return F.unix_date(d)


def rolling_7day_conversion(silver: DataFrame) -> DataFrame:
    """Trailing seven-day (d-6..d) sessions, conversions and rate per day with rows."""
    w = Window.orderBy(_day_number(F.col("event_date"))).rangeBetween(-6, 0)
    d = daily_counts(silver)
    s7, c7 = F.sum("sessions").over(w), F.sum("conversions").over(w)
    return d.select("event_date", s7.alias("sessions_7d"), c7.alias("conversions_7d")).withColumn(
        "cvr_7d_pct", round_half_away(percent(F.col("conversions_7d"), F.col("sessions_7d")), 2))


def conversion_anomaly_days(silver: DataFrame, baseline_days: int = 28, min_days: int = 7,
                            threshold: float = 3.0) -> DataFrame:
    """Days whose conversion rate lies ``threshold`` population deviations from the previous weeks."""
    d = daily_counts(silver).select("event_date", (F.col("conversions") / F.col("sessions")).alias("rate"))
    w = Window.orderBy(_day_number(F.col("event_date"))).rangeBetween(-baseline_days, -1)
    enough = F.count("rate").over(w) >= min_days
    b = d.select("event_date", "rate",
                 F.when(enough, F.avg("rate").over(w)).alias("baseline_mean"),
                 F.when(enough, F.stddev_pop("rate").over(w)).alias("baseline_std"))
    z = F.when(F.col("baseline_std") != 0, (F.col("rate") - F.col("baseline_mean")) / F.col("baseline_std"))
    return b.withColumn("z", z).withColumn("anomaly", F.coalesce(F.abs(F.col("z")) >= threshold, F.lit(False)))


def user_days(silver: DataFrame) -> DataFrame:
    """One row per (user, event day) with the day's rows, over rows with a time."""
    return with_date(silver.where(F.col("event_ts").isNotNull())).groupBy("user_id", "event_date") \
        .agg(F.count(F.lit(1)).alias("rows"))


def daily_active_users(silver: DataFrame) -> DataFrame:
    """Sessions, active, new and returning users per event day."""
    ud = user_days(silver)
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    flagged = ud.withColumn("_new", F.col("event_date") == first)
    return flagged.groupBy("event_date").agg(
        F.sum("rows").alias("sessions"),
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("_new").alias("new_users"),
    ).withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def weekly_cohort_retention(silver: DataFrame) -> DataFrame:
    """Active users per (first-visit week cohort, weeks since), with the cohort size and retention."""
    uw = user_days(silver).select("user_id", monday_of(F.col("event_date")).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    tagged = uw.select("user_id", "week", cohort.alias("cohort_week"))
    active = tagged.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")) \
        .agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", size).withColumn(
        "retention_pct", round_half_away(percent(F.col("active_users"), F.col("cohort_users")), 1))


def approx_daily_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct users per event day (HyperLogLog++)."""
    return with_date(silver.where(F.col("event_ts").isNotNull())).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", rsd).alias("users_estimate"))
