"""Data-quality checks and reports.

The three bronze checks, the silver row count and the orphan check all come
from one scan of the sessions: rows are first reduced to counts per page path
(a partial aggregate, so hot paths collapse before the shuffle), the few
thousand path rows are then matched against the clean page paths, and one
final aggregate forms every percentage. Reports never fail a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.config import DEFAULT_RULES, Rules
from funnelworks.functions import (
    normalize_device, out_of_range, parse_event_ts, percent, round_half_away,
)
from funnelworks.operators.joins import bounded_broadcast
from funnelworks.operators.silver import require_keys

NULL_SESSION_ID = "null session_id rate"
INVALID_DURATION = "invalid duration_sec rate"
BAD_TIMESTAMP = "unparseable timestamp rate"
ORPHANED = "orphaned sessions (no page match)"
DQ_CHECKS = (NULL_SESSION_ID, INVALID_DURATION, BAD_TIMESTAMP, ORPHANED)


def labelled_rows(one_row: DataFrame, items: list[tuple[str, Column]],
                  label_col: str, value_col: str) -> DataFrame:
    """Turn named values of a one-row frame into (label, value) rows, in the given order."""
    structs = [F.struct(F.lit(label).alias(label_col), value.alias(value_col)) for label, value in items]
    return one_row.select(F.inline(F.array(*structs)))


def indicator_counts(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Per-group counts behind the four report lines."""
    keyed = require_keys("session_id", "user_id")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("session_id").isNull()).alias("null_session_id"),
        F.count_if(F.coalesce(out_of_range(F.col("duration_sec"), rules.duration_min, rules.duration_max),
                              F.lit(False))).alias("invalid_duration"),
        F.count_if(parse_event_ts(F.col("ts")).isNull()).alias("bad_timestamp"),
        F.count_if(keyed).alias("silver_rows"),
    ]


def clean_page_paths(pages: DataFrame) -> DataFrame:
    """Distinct non-NULL paths of clean pages, flagged as known."""
    return pages.where(F.col("page").isNotNull()).select("page").distinct().withColumn("_known", F.lit(True))


def path_counts(raw: DataFrame, pages: DataFrame, *keys: str, rules: Rules = DEFAULT_RULES,
                max_rows: int = DEFAULT_RULES.broadcast_rows) -> DataFrame:
    """Indicator counts per (keys, page), with the orphaned silver rows of each path."""
    per_path = raw.groupBy(*keys, "page").agg(*indicator_counts(raw, rules))
    return orphan_counts(per_path, pages, max_rows)


def orphan_counts(per_path: DataFrame, pages: DataFrame,
                  max_rows: int = DEFAULT_RULES.broadcast_rows) -> DataFrame:
    """Add the orphaned silver rows of each path to indicator counts per path."""
    known = bounded_broadcast(clean_page_paths(pages), max_rows)
    return (per_path.join(known, on="page", how="left")
            .withColumn("orphans", F.when(F.col("_known").isNull(), F.col("silver_rows")).otherwise(F.lit(0)))
            .drop("_known"))


def _pct(num: str, den: str) -> Column:
    return round_half_away(percent(F.coalesce(F.sum(num), F.lit(0)), F.sum(den)), 2)


def _rates(*keys: str) -> list[Column]:
    return [
        _pct("null_session_id", "rows").alias("null_session_id_pct"),
        _pct("invalid_duration", "rows").alias("invalid_duration_pct"),
        _pct("bad_timestamp", "rows").alias("bad_timestamp_pct"),
        _pct("orphans", "silver_rows").alias("orphan_pct"),
    ]


def quality_report(raw: DataFrame, pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The four-line report: three bronze checks and the silver orphan rate, as (dq_check, pct)."""
    return report_from_counts(path_counts(raw, pages, rules=rules))


def report_from_counts(counts: DataFrame) -> DataFrame:
    """The four-line report from indicator and orphan counts (per path or any finer grain)."""
    totals = counts.agg(*_rates())
    return labelled_rows(totals, [
        (NULL_SESSION_ID, F.col("null_session_id_pct")),
        (INVALID_DURATION, F.col("invalid_duration_pct")),
        (BAD_TIMESTAMP, F.col("bad_timestamp_pct")),
        (ORPHANED, F.col("orphan_pct")),
    ], "dq_check", "pct")


def _one_check(raw: DataFrame, label: str, pred: Column) -> DataFrame:
    one = raw.agg(round_half_away(percent(F.count_if(F.coalesce(pred, F.lit(False))),
                                          F.count(F.lit(1))), 2).alias("pct"))
    return one.select(F.lit(label).alias("dq_check"), "pct")


def null_key_rate(raw: DataFrame) -> DataFrame:
    """Percent of bronze rows with no session_id (user_id is ignored)."""
    return _one_check(raw, NULL_SESSION_ID, F.col("session_id").isNull())


def invalid_duration_rate(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Percent of bronze rows whose duration is outside the valid range (NULL is valid)."""
    return _one_check(raw, INVALID_DURATION,
                      out_of_range(F.col("duration_sec"), rules.duration_min, rules.duration_max))


def bad_timestamp_rate(raw: DataFrame) -> DataFrame:
    """Percent of bronze rows whose time text does not parse (NULL text included)."""
    return _one_check(raw, BAD_TIMESTAMP, parse_event_ts(F.col("ts")).isNull())


def orphan_rate(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Percent of silver rows whose page matches no clean page path (NULL pages included)."""
    totals = path_counts(raw, pages).agg(_pct("orphans", "silver_rows").alias("pct"))
    return totals.select(F.lit(ORPHANED).alias("dq_check"), "pct")


def quality_by_batch(raw: DataFrame, pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The four percentages per delivery batch, with the batch's bronze row count."""
    return (path_counts(raw, pages, "batch_id", rules=rules)
            .groupBy("batch_id")
            .agg(F.sum("rows").cast("bigint").alias("rows"), *_rates()))


def extended_quality_report(raw: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Risks the four-line report does not measure, as (dq_check, value).

    NULL user ids, dimension rows without page_id, un-normalised device text
    (as percents), and surplus rows per session_id and per dimension path
    (as exact counts).
    """
    dev = F.col("device")
    s = raw.agg(
        round_half_away(percent(F.count_if(F.col("user_id").isNull()), F.count(F.lit(1))), 2).alias("null_user"),
        round_half_away(percent(F.count_if(dev.isNotNull() & (dev != normalize_device(dev))),
                                F.count(F.lit(1))), 2).alias("unnormalised"),
        (F.count("session_id") - F.count_distinct("session_id")).cast("double").alias("surplus_sessions"),
    )
    p = raw_pages.agg(
        round_half_away(percent(F.count_if(F.col("page_id").isNull()), F.count(F.lit(1))), 2).alias("null_page_id"),
        (F.count("page") - F.count_distinct("page")).cast("double").alias("surplus_pages"),
    )
    rows_s = labelled_rows(s, [("null user_id rate", F.col("null_user")),
                               ("unnormalised device rate", F.col("unnormalised")),
                               ("surplus session_id rows", F.col("surplus_sessions"))], "dq_check", "value")
    rows_p = labelled_rows(p, [("null page_id rate", F.col("null_page_id")),
                               ("surplus page rows", F.col("surplus_pages"))], "dq_check", "value")
    return rows_s.unionByName(rows_p)


TRAFFIC_CLASSES = ("measurement_error", "bot", "unknown", "ok")


def traffic_class(rules: Rules = DEFAULT_RULES) -> Column:
    """First matching class of a bronze row: measurement_error, bot, unknown or ok."""
    dur = F.col("duration_sec")
    bad = out_of_range(dur, rules.duration_min, rules.duration_max) | parse_event_ts(F.col("ts")).isNull()
    return (F.when(bad, F.lit("measurement_error"))
            .when(dur.between(rules.duration_min, rules.bot_threshold - 1), F.lit("bot"))
            .when(dur.isNull(), F.lit("unknown"))
            .otherwise(F.lit("ok")))


def traffic_quality(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count and share of keyed bronze rows per traffic class, all four classes listed.

    Reads bronze because silver's masking loses the cause of a missing duration.
    """
    keyed = raw.where(require_keys("session_id", "user_id"))
    cls = traffic_class(rules)
    counts = keyed.agg(F.count(F.lit(1)).alias("_all"),
                       *[F.count_if(cls == c).alias(c) for c in TRAFFIC_CLASSES])
    rows = labelled_rows(counts, [(c, F.struct(F.col(c).alias("n"), F.col("_all").alias("all")))
                                  for c in TRAFFIC_CLASSES], "traffic_class", "v")
    return rows.select(
        "traffic_class",
        F.col("v.n").cast("bigint").alias("sessions"),
        round_half_away(percent(F.col("v.n"), F.col("v.all")), 2).alias("share_pct"),
    )
