"""Silver layer: row-wise cleaning of bronze sessions and pages. No shuffle."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_RULES, Rules
from funnelworks.functions import (
    flag_below, load_stamp, normalize_country, normalize_device, null_outside,
    parse_event_ts, trim_spaces,
)

SILVER_CONTENT_COLUMNS = (
    "session_id", "user_id", "page", "device", "duration_sec", "clicked_cta",
    "converted", "event_ts", "country", "is_suspicious",
)


def require_keys(*keys: str) -> Column:
    """Keep a row only when every key is non-NULL (empty strings pass).

    Written as ``isNotNull`` so the filter reaches the Parquet scan.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def clean_sessions(raw: DataFrame, rules: Rules = DEFAULT_RULES,
                   loaded_at: _dt.datetime | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Silver sessions from bronze sessions.

    Drops rows missing session_id or user_id, normalises device and country,
    masks out-of-range durations, parses the time text, flags suspiciously
    short sessions from the *raw* duration and stamps the load time. Built as
    one select so every expression reads the raw columns. ``carry`` names
    extra input columns (a delivery batch, say) passed through unchanged
    after the silver columns.
    """
    dur = F.col("duration_sec")
    return raw.where(require_keys("session_id", "user_id")).select(
        "session_id", "user_id", "page",
        normalize_device(F.col("device")).alias("device"),
        null_outside(dur, rules.duration_min, rules.duration_max).alias("duration_sec"),
        "clicked_cta", "converted",
        parse_event_ts(F.col("ts")).alias("event_ts"),
        normalize_country(F.col("country"), rules.unknown_country).alias("country"),
        flag_below(dur, rules.bot_threshold).alias("is_suspicious"),
        load_stamp(loaded_at).alias("_loaded_at"),
        *carry,
    )


def clean_pages(raw_pages: DataFrame) -> DataFrame:
    """Silver pages: rows with a page_id, step label trimmed of spaces (case kept)."""
    return raw_pages.where(F.col("page_id").isNotNull()).select(
        "page_id", "page", "funnel_step", trim_spaces(F.col("step_name")).alias("step_name"),
    )


def content(silver: DataFrame) -> DataFrame:
    """Silver rows without the load stamp."""
    return silver.select(*SILVER_CONTENT_COLUMNS)
