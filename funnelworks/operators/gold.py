"""Gold layer: funnel metrics per visited page and device metrics.

Both tables are formed from additive partials (counts and sums), so the same
code serves a full rebuild, a batch-by-batch refresh and a stream: partials
are merged by summing, and means and rates are divided only at the end.
Aggregating sessions per page *before* joining the page dimension keeps the
join on a few thousand rows instead of every session, whatever the join
strategy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_RULES
from funnelworks.functions import percent, round_half_away
from funnelworks.operators.joins import bounded_broadcast

FUNNEL_COLUMNS = (
    "page", "funnel_step", "step_name", "session_count", "avg_duration_sec",
    "cta_clicks", "conversions", "conversion_rate_pct",
)
DEVICE_COLUMNS = ("device", "session_count", "avg_duration_sec", "cta_ctr_pct", "cvr_pct")

PARTIAL_MEASURES = ("session_count", "duration_sum", "duration_n", "cta_clicks", "conversions")


def partial_measures() -> list[Column]:
    """Additive measures per group: id count, duration sum and count, true-flag sums."""
    return [
        F.count("session_id").alias("session_count"),
        F.sum("duration_sec").alias("duration_sum"),
        F.count("duration_sec").alias("duration_n"),
        F.sum(F.col("clicked_cta").cast("int")).alias("cta_clicks"),
        F.sum(F.col("converted").cast("int")).alias("conversions"),
    ]


def partials(silver: DataFrame, *keys: str) -> DataFrame:
    """Additive measures of silver rows per key (a partial + final hash aggregate)."""
    return silver.groupBy(*keys).agg(*partial_measures())


def merge_partials(parts: DataFrame, *keys: str) -> DataFrame:
    """Sum stored partials per key. A flag sum stays NULL only when all partials are NULL."""
    return parts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in PARTIAL_MEASURES])


def _mean(sum_col: str, n_col: str) -> Column:
    return round_half_away(F.try_divide(F.col(sum_col).cast("double"), F.col(n_col)), 1)


def _rate(num: str) -> Column:
    return round_half_away(percent(F.col(num), F.col("session_count")), 1)


def funnel_metrics_from_partials(page_parts: DataFrame, pages: DataFrame, *keys: str,
                                 max_rows: int = DEFAULT_RULES.broadcast_rows) -> DataFrame:
    """Funnel metrics from per-page partials and the clean pages.

    ``keys`` are extra leading group columns of the partials (an event day,
    say). A page matching k clean rows counts k times, as a row-level join
    would; unmatched and NULL pages form groups with NULL step and label.
    """
    dim = bounded_broadcast(pages.select("page", "funnel_step", "step_name"), max_rows)
    joined = page_parts.join(dim, on="page", how="left")
    merged = merge_partials(joined, *keys, "page", "funnel_step", "step_name")
    return merged.select(
        *keys, "page", "funnel_step", "step_name",
        F.col("session_count").cast("bigint").alias("session_count"),
        _mean("duration_sum", "duration_n").alias("avg_duration_sec"),
        F.col("cta_clicks").cast("bigint").alias("cta_clicks"),
        F.col("conversions").cast("bigint").alias("conversions"),
        _rate("conversions").alias("conversion_rate_pct"),
    )


def in_funnel_order(df: DataFrame) -> DataFrame:
    """Order by step with NULL steps last; page then label break ties."""
    return df.orderBy(F.asc_nulls_last("funnel_step"), F.asc_nulls_last("page"), F.asc_nulls_last("step_name"))


def funnel_metrics(silver: DataFrame, pages: DataFrame,
                   max_rows: int = DEFAULT_RULES.broadcast_rows) -> DataFrame:
    """Sessions, mean duration, CTA clicks, conversions and conversion rate per visited page."""
    return in_funnel_order(funnel_metrics_from_partials(partials(silver, "page"), pages, max_rows=max_rows))


def device_metrics_from_partials(device_parts: DataFrame, *keys: str) -> DataFrame:
    """Device metrics from partials grouped by ``keys`` (device, optionally with a date)."""
    keys = keys or ("device",)
    return device_parts.select(
        *keys,
        F.col("session_count").cast("bigint").alias("session_count"),
        _mean("duration_sum", "duration_n").alias("avg_duration_sec"),
        _rate("cta_clicks").alias("cta_ctr_pct"),
        _rate("conversions").alias("cvr_pct"),
    )


def by_volume(df: DataFrame) -> DataFrame:
    """Largest session_count first; device breaks ties."""
    return df.orderBy(F.desc("session_count"), F.asc_nulls_last("device"))


def device_metrics(silver: DataFrame) -> DataFrame:
    """Sessions, mean duration, click-through and conversion rate per normalised device."""
    return by_volume(device_metrics_from_partials(partials(silver, "device"), "device"))
