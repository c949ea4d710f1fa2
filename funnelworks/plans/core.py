"""Jobs of the bronze, silver and gold tables and the data-quality reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators import gold, quality
from funnelworks.operators.silver import clean_pages, clean_sessions
from funnelworks.plans import inputs
from funnelworks.sources.storage import ensure_namespace, new_workspace, replace_table
from funnelworks.sources.tables import read_raw_pages, read_raw_sessions

NAMESPACE = "funnelworks"


def store_layer(df: DataFrame, table: str, warehouse: str) -> DataFrame:
    """Replace one of the layer tables under ``warehouse``."""
    ensure_namespace(df.sparkSession, NAMESPACE)
    return replace_table(df, f"{NAMESPACE}.{table}", f"{warehouse}/{table}")


def _store(df: DataFrame, table: str, warehouse: str | None, job: str) -> DataFrame:
    return store_layer(df, table, warehouse or new_workspace(df.sparkSession, job))


def bronze_pages(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed bronze copy of the page dimension, every row kept, stored as raw_pages."""
    return _store(read_raw_pages(spark, data_dir), "raw_pages", warehouse, "bronze_pages")


def silver_sessions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Silver sessions stored as clean_sessions, with one load time for the run."""
    loaded_at = _dt.datetime.now(_dt.timezone.utc)
    return _store(inputs.silver(spark, data_dir, loaded_at=loaded_at), "clean_sessions", warehouse,
                  "silver_sessions")


def silver_pages(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean page dimension stored as clean_pages."""
    return _store(clean_pages(read_raw_pages(spark, data_dir)), "clean_pages", warehouse, "silver_pages")


def gold_funnel_metrics(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Funnel metrics per visited page, stored as gold_funnel_metrics and read back in funnel order."""
    df = gold.funnel_metrics(inputs.silver(spark, data_dir), inputs.pages(spark, data_dir))
    return gold.in_funnel_order(_store(df, "gold_funnel_metrics", warehouse, "gold_funnel_metrics"))


def gold_device_metrics(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Device metrics stored as gold_device_metrics and read back largest first."""
    df = gold.device_metrics(inputs.silver(spark, data_dir))
    return gold.by_volume(_store(df, "gold_device_metrics", warehouse, "gold_device_metrics"))


def dq_null_session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_key_rate(inputs.bronze(spark, data_dir))


def dq_invalid_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_duration_rate(inputs.bronze(spark, data_dir))


def dq_bad_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bad_timestamp_rate(inputs.bronze(spark, data_dir))


def dq_orphan_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_rate(inputs.bronze(spark, data_dir), inputs.pages(spark, data_dir))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(inputs.bronze(spark, data_dir), inputs.pages(spark, data_dir))


def dq_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_by_batch(inputs.export(spark, data_dir), inputs.pages(spark, data_dir))


def dq_extended_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.extended_quality_report(inputs.bronze(spark, data_dir), read_raw_pages(spark, data_dir))


def traffic_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.traffic_quality(inputs.bronze(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the six layer tables, derived from one pass over the sessions.

    Sessions are reduced once to counts per (page, device); bronze and silver
    totals, the gold page groups and the device groups all come from that small
    aggregate, which the plan computes once and reuses.
    """
    raw = inputs.bronze(spark, data_dir)
    raw_pages = read_raw_pages(spark, data_dir)
    pages = clean_pages(raw_pages)
    return row_counts_from(raw, raw_pages, pages)


def row_counts_from(raw: DataFrame, raw_pages: DataFrame, pages: DataFrame) -> DataFrame:
    from funnelworks.functions import normalize_device
    from funnelworks.operators.silver import require_keys

    per_pd = raw.groupBy("page", normalize_device(F.col("device")).alias("device")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(require_keys("session_id", "user_id")).alias("silver_rows"))
    totals = per_pd.agg(F.sum("rows").alias("raw_sessions"), F.sum("silver_rows").alias("clean_sessions"))
    visited = per_pd.where(F.col("silver_rows") > 0)
    gold_groups = (visited.select("page").distinct()
                   .join(pages.select("page", "funnel_step", "step_name"), "page", "left")
                   .select("page", "funnel_step", "step_name").distinct()
                   .agg(F.count(F.lit(1)).alias("n")))
    device_groups = visited.select("device").distinct().agg(F.count(F.lit(1)).alias("n"))
    parts = [
        totals.select(F.lit("raw_sessions").alias("table_name"), F.coalesce(F.col("raw_sessions"), F.lit(0)).alias("rows")),
        raw_pages.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw_pages").alias("table_name"), "rows"),
        totals.select(F.lit("clean_sessions").alias("table_name"), F.coalesce(F.col("clean_sessions"), F.lit(0)).alias("rows")),
        pages.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("clean_pages").alias("table_name"), "rows"),
        gold_groups.select(F.lit("gold_funnel_metrics").alias("table_name"), F.col("n").alias("rows")),
        device_groups.select(F.lit("gold_device_metrics").alias("table_name"), F.col("n").alias("rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows").cast("bigint").alias("rows"))


def rebuild_layers(sessions: DataFrame, raw_pages: DataFrame, warehouse: str) -> None:
    """Replace the six layer tables, each layer read from the stored one below it, and print the quality report.

    Every table has its own location under ``warehouse``, so a second run, from
    this session or a new one, never appends. One load time serves the run.
    """
    loaded_at = _dt.datetime.now(_dt.timezone.utc)
    raw = _store(sessions, "raw_sessions", warehouse, "elt")
    raw_pages = _store(raw_pages, "raw_pages", warehouse, "elt")
    silver = _store(clean_sessions(raw, loaded_at=loaded_at), "clean_sessions", warehouse, "elt")
    pages = _store(clean_pages(raw_pages), "clean_pages", warehouse, "elt")
    _store(gold.funnel_metrics(silver, pages), "gold_funnel_metrics", warehouse, "elt")
    _store(gold.device_metrics(silver), "gold_device_metrics", warehouse, "elt")
    quality.quality_report(raw, pages).show(truncate=False)


def elt_full_rebuild(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the six layer tables from the session export and page dimension; returns their row counts."""
    warehouse = warehouse or new_workspace(spark, "elt_full_rebuild")
    rebuild_layers(read_raw_sessions(spark, data_dir), read_raw_pages(spark, data_dir), warehouse)
    return stored_row_counts(spark)


LAYER_TABLES = ("raw_sessions", "raw_pages", "clean_sessions", "clean_pages",
                "gold_funnel_metrics", "gold_device_metrics")


def stored_row_counts(spark: SparkSession) -> DataFrame:
    """Row count of each stored layer table, one row per table."""
    counts = [spark.table(f"{NAMESPACE}.{t}").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(t).alias("table_name"), "rows") for t in LAYER_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
