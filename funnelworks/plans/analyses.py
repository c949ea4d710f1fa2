"""Jobs of the segment, time-series, distribution, delivery, user and profile analyses.

Each job reads the input folder through ``plans.inputs`` and hands the typed
frames to one operator; nothing here touches rows itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators import (
    causes, delivery, distribution, gold, profile, repairs, segments, shrinkage, summaries, templates, timeseries, users,
)
from funnelworks.plans import inputs
from funnelworks.sources.storage import Workspace, list_folder, new_workspace, upsert, write_parquet
from funnelworks.sources.tables import read_raw_pages


# Segments

def device_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.device_ranking(inputs.silver(spark, data_dir))


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.country_metrics(inputs.silver(spark, data_dir))


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.metrics_cube(inputs.stepped(spark, data_dir))


def cta_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.cta_conversion_lift(inputs.silver(spark, data_dir))


def device_conversion_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.device_conversion_interval(inputs.silver(spark, data_dir))


def gold_funnel_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold funnel metrics over silver rows not flagged suspicious (unknown flags kept)."""
    humans = inputs.silver(spark, data_dir).where(~F.coalesce(F.col("is_suspicious"), F.lit(False)))
    return gold.funnel_metrics(humans, inputs.pages(spark, data_dir))


# Time series

def funnel_metrics_daily(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         first: str | None = None, last: str | None = None) -> DataFrame:
    """Gold funnel metrics per event day, stored by day; a run from ``first`` to ``last`` replaces only those days.

    A stored day of that range that has no session any more is replaced by one row that counts 0 sessions and names no page.
    """
    path = f"{warehouse or new_workspace(spark, 'funnel_metrics_daily')}/funnel_metrics_daily"
    pages, silver, rerun = inputs.pages(spark, data_dir), inputs.silver(spark, data_dir), bool(first or last)
    if rerun:
        chosen = F.col("event_date").between(first or "0001-01-01", last or "9999-12-31")
        daily = timeseries.funnel_metrics_daily(silver.withColumn("event_date", F.to_date("event_ts")).where(chosen).drop("event_date"), pages)
        if list_folder(spark, path):
            known = spark.read.schema(daily.schema).parquet(path).where(chosen).select("event_date").distinct()
            gone = known.join(daily.select("event_date"), "event_date", "left_anti").withColumn("session_count", F.lit(0).cast("bigint"))
            daily = daily.unionByName(gone, allowMissingColumns=True)
    else:
        daily = timeseries.funnel_metrics_daily(silver, pages)
    write_parquet(daily, path, partition_by=("event_date",), dynamic=rerun)
    return spark.read.schema(daily.schema).parquet(path).where("session_count > 0").select(*daily.columns)


def device_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.device_metrics_daily(inputs.silver(spark, data_dir))


def bot_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.bot_share_daily(inputs.silver(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.hourly_traffic_profile(inputs.silver(spark, data_dir))


def rolling_7day_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_7day_conversion(inputs.silver(spark, data_dir))


def conversion_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.conversion_anomaly_days(inputs.silver(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_active_users(inputs.silver(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.weekly_cohort_retention(inputs.silver(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.approx_daily_users(inputs.silver(spark, data_dir))


# Distributions

def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.duration_percentiles(inputs.silver(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_duration_quantiles(inputs.silver(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.duration_histogram(inputs.silver(spark, data_dir))


def step_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.step_time_gaps(inputs.stepped(spark, data_dir))


# Delivery and dimension diagnostics

def replayed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.replayed_sessions(inputs.export(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.late_arrival_profile(inputs.export(spark, data_dir))


def session_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.session_conflicts(inputs.silver_content(spark, data_dir))


def dedupe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.enforce_key(inputs.silver_content(spark, data_dir))


def device_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.device_variants(inputs.bronze(spark, data_dir))


def country_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.country_variants(inputs.bronze(spark, data_dir))


def orphan_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.orphan_paths(inputs.silver(spark, data_dir), read_raw_pages(spark, data_dir),
                                 inputs.pages(spark, data_dir))


def page_dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.page_dimension_conflicts(read_raw_pages(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.top_pages(inputs.silver(spark, data_dir), 20)


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.heavy_pages(inputs.silver(spark, data_dir))


# Users

def suspicious_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.suspicious_users(inputs.silver(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One profile per user, put into the stored profile table: known users are replaced, others stay."""
    path = f"{warehouse or new_workspace(spark, 'user_summary')}/user_profiles"
    return upsert(users.user_summary(inputs.stepped(spark, data_dir)), path, "user_id", Workspace(spark, "user_summary"))


def first_touch_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.first_touch_conversions(inputs.silver(spark, data_dir))


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.time_to_convert(inputs.stepped(spark, data_dir))


# Profiles

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(inputs.export(spark, data_dir))


def approx_users_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_users_per_step(inputs.stepped(spark, data_dir))


# Causes and repairs

def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.conversion_change_drivers(inputs.stepped(spark, data_dir))


def page_dwell_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.page_dwell_outliers(inputs.stepped(spark, data_dir))


def orphan_page_repair(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """What each orphaned path can be repaired to; gold over the repaired paths is stored as gold_funnel_repaired."""
    silver, pages = inputs.silver(spark, data_dir), inputs.pages(spark, data_dir)
    repairs = causes.page_repairs(silver, pages)
    path = f"{warehouse or new_workspace(spark, 'orphan_page_repair')}/gold_funnel_repaired"
    gold.funnel_metrics(causes.with_repaired_pages(silver, repairs), pages).write.mode("overwrite").parquet(path)
    return repairs


def abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.abandoned_checkouts(inputs.stepped(spark, data_dir), inputs.last_receipt(spark, data_dir))


# Summaries that answer any date range

RANGE_DAYS = 28


def _stored_summary(daily: DataFrame, name: str, warehouse: str | None) -> DataFrame:
    path = f"{warehouse or new_workspace(daily.sparkSession, name)}/{name}"
    daily.write.mode("overwrite").parquet(path)
    return daily.sparkSession.read.parquet(path)


def step_audience_overlap(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store each day's audiences as daily_audiences, and compare every two steps over the 28 days up to each day."""
    daily = _stored_summary(summaries.daily_audiences(inputs.stepped(spark, data_dir)), "daily_audiences", warehouse)
    return summaries.audience_overlap(summaries.trailing_ranges(daily, RANGE_DAYS))


def duration_quantiles_by_range(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store each day's durations as daily_durations, and report their percentiles over the 28 days up to each day."""
    daily = _stored_summary(summaries.daily_durations(inputs.stepped(spark, data_dir)), "daily_durations", warehouse)
    return summaries.duration_quantiles(summaries.trailing_ranges(daily, RANGE_DAYS))


# Rhythm, templates, shrunk rates and repairs

def periodic_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.periodic_visitors(inputs.silver(spark, data_dir))


def orphan_path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return templates.orphan_path_templates(inputs.silver(spark, data_dir), inputs.pages(spark, data_dir))


def device_ranking_shrunk(spark: SparkSession, data_dir: str) -> DataFrame:
    return shrinkage.device_ranking_shrunk(inputs.silver(spark, data_dir))


def daily_metrics_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return repairs.daily_metrics_as_known(inputs.export(spark, data_dir))


def event_time_repair(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store silver sessions with repaired times as repaired_sessions, and report what the repair changes per day."""
    stored = _stored_summary(repairs.repaired_sessions(inputs.bronze(spark, data_dir)), "repaired_sessions", warehouse)
    return repairs.event_time_repair(stored)


def trusted_funnel(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The funnel after each correction. The sessions left at the end are stored as trusted_sessions."""
    pages, out = inputs.pages(spark, data_dir), None
    stages = repairs.trusted_stages(inputs.bronze(spark, data_dir), pages, Workspace(spark, "trusted_funnel"))
    stages["trusted"] = _stored_summary(stages["trusted"], "trusted_sessions", warehouse)
    for name, sessions in stages.items():
        found = repairs.stage_funnel(sessions, pages, name)
        out = found if out is None else out.union(found)
    return out
