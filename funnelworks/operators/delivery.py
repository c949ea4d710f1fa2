"""Delivery and dimension diagnostics: replays, lateness, conflicting session
ids, key enforcement, spelling variants, orphan paths, dimension conflicts and
page traffic rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_RULES
from funnelworks.functions import normalize_country, normalize_device, parse_event_ts, trim_spaces, utc_instant
from funnelworks.operators.joins import bounded_broadcast
from funnelworks.operators.quality import clean_page_paths
from funnelworks.operators.silver import SILVER_CONTENT_COLUMNS
from funnelworks.functions import event_date


def replayed_sessions(export: DataFrame) -> DataFrame:
    """Session ids delivered in two or more batches, with their delivery span."""
    return export.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    ).where(F.col("batches") >= 2)


LATENESS_BANDS = (("<1h", 3600), ("1h-24h", 86400), ("1d-7d", 7 * 86400))


def late_arrival_profile(export: DataFrame) -> DataFrame:
    """Rows per (event day, lateness band), lateness = received_at minus the event time read as UTC."""
    ts = parse_event_ts(F.col("ts"))
    parsed = export.select(ts.alias("event_ts"), "received_at").where(F.col("event_ts").isNotNull())
    secs = (F.unix_micros("received_at") - F.unix_micros(utc_instant(F.col("event_ts")))) / 1e6
    band = F.when(secs < 0, F.lit("ahead"))
    for label, hi in LATENESS_BANDS:
        band = band.when(secs < hi, F.lit(label))
    band = band.otherwise(F.lit(">=7d"))
    return parsed.groupBy(event_date(F.col("event_ts")).alias("event_date"), band.alias("band")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def session_conflicts(content: DataFrame) -> DataFrame:
    """Session ids whose silver rows differ in content (NULL equal to NULL)."""
    versions = content.groupBy(*SILVER_CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    return versions.groupBy("session_id").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("user_id").alias("users"),
    ).where(F.col("versions") >= 2)


def enforce_key(content: DataFrame, key: str = "session_id") -> DataFrame:
    """One row per key: the latest event_ts wins (NULL counts as earliest).

    An aggregate, not a window: each key's rows reduce map-side, so a key
    repeated millions of times never lands whole in one task. The other
    columns break ties, which makes the kept row deterministic.
    """
    others = [c for c in content.columns if c not in (key, "event_ts")]
    kept = content.groupBy(key).agg(F.max(F.struct("event_ts", *others)).alias("_row"))
    return kept.select(*[F.col(c if c == key else f"_row.{c}").alias(c) for c in content.columns])


def device_variants(raw: DataFrame) -> DataFrame:
    """Every raw device spelling with its normalised form and frequency."""
    dev = F.col("device")
    return raw.where(dev.isNotNull()).groupBy(dev.alias("raw_device")).agg(F.count(F.lit(1)).alias("rows")) \
        .select("raw_device", normalize_device(F.col("raw_device")).alias("device"), "rows",
                (F.col("raw_device") != normalize_device(F.col("raw_device"))).alias("changed"))


def country_variants(raw: DataFrame) -> DataFrame:
    """Every raw country spelling (NULL included) with its silver form, frequency and validity."""
    g = raw.groupBy(F.col("country").alias("raw_country")).agg(F.count(F.lit(1)).alias("rows"))
    clean = normalize_country(F.col("raw_country"))
    return g.select("raw_country", clean.alias("country"), "rows",
                    clean.rlike(r"\A[A-Z]{2}\z").alias("valid_code"))


def orphan_paths(silver: DataFrame, raw_pages: DataFrame, pages: DataFrame,
                 max_rows: int = DEFAULT_RULES.broadcast_rows) -> DataFrame:
    """Orphaned silver sessions per path, with traffic, time span and whether the path is retired."""
    known = bounded_broadcast(clean_page_paths(pages).drop("_known"), max_rows)
    orphans = silver.join(known, on="page", how="left_anti")
    g = orphans.groupBy("page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"),
        F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"))
    retired = raw_pages.where(F.col("page_id").isNull() & F.col("page").isNotNull()) \
        .select("page").distinct().withColumn("_retired", F.lit(True))
    return g.join(bounded_broadcast(retired, max_rows), "page", "left").select(
        "page", "sessions", "users", "first_event_ts", "last_event_ts",
        F.coalesce(F.col("_retired"), F.lit(False)).alias("in_dimension"))


def page_dimension_conflicts(raw_pages: DataFrame) -> DataFrame:
    """Dimension paths on two or more rows, with what differs between them."""
    row = F.struct("page_id", "page", "funnel_step", "step_name")
    return raw_pages.where(F.col("page").isNotNull()).groupBy("page").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("page_id").alias("page_ids"),
        F.count_distinct("funnel_step").alias("steps"),
        F.count_distinct(trim_spaces(F.col("step_name"))).alias("labels"),
        (F.size(F.collect_set(row)) == 1).alias("exact_repeat"),
    ).where(F.col("rows") >= 2)


def page_traffic(silver: DataFrame) -> DataFrame:
    """Sessions and distinct users per exact page path (non-NULL paths)."""
    return silver.where(F.col("page").isNotNull()).groupBy("page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"))


def top_pages(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most visited paths, ties by path in code-point order, ranked 1..n."""
    order = [F.desc("sessions"), F.asc("page")]
    top = page_traffic(silver).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "page", "sessions", "users")


def heavy_pages(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Paths holding about ``min_share`` of the sessions with a path or more, and their estimated session counts.

    One pass with one frequent-items sketch a task, of a size that does not grow
    with the number of paths. Its counts are off by a small part of a thousandth of all
    sessions, so the bar is set at three quarters of the share: no path with the whole share is missed.
    """
    bar = 0.75 * min_share
    most = int(1 / bar) + 1  # paths that can reach the bar
    found = silver.where(F.col("page").isNotNull()).agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(page, {2 * most}, 10000)").alias("top"))
    return found.select("total", F.inline("top")).where(F.col("count") >= bar * F.col("total")) \
        .select(F.col("item").alias("page"), F.col("count").alias("sessions_estimate"))
