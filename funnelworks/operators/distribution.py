"""Duration and timing distributions: exact and approximate percentiles,
duration bands and the time between funnel steps.

Exact percentiles never sort raw rows per group. Values are first counted per
(group, value): durations are whole seconds within the valid range, so a group
has at most that many distinct values whatever the traffic. A cumulative count
over those rows then picks the smallest value whose rank reaches q * n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.operators.funnel import funnel_rows, reach_times

QUANTILES = (("p50", 50), ("p90", 90), ("p99", 99))


def _value_ranks(df: DataFrame, group: str, value: str) -> DataFrame:
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(group).orderBy(value)
    return counts.select(group, value, F.sum("_k").over(w).alias("_cum"),
                         F.sum("_k").over(Window.partitionBy(group)).alias("_n"))


def _at_rank(pct: int) -> Column:
    """Smallest value with at least pct% of the group's values at or below it (exact integers)."""
    return F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * pct, F.col("_v")))


def duration_percentiles(silver: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of masked duration per device."""
    d = silver.where(F.col("duration_sec").isNotNull()).select("device", F.col("duration_sec").alias("_v"))
    r = _value_ranks(d, "device", "_v")
    return r.groupBy("device").agg(
        F.max("_n").cast("bigint").alias("n"),
        *[_at_rank(p).cast("bigint").alias(name) for name, p in QUANTILES])


def approx_duration_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile per device from a mergeable quantile sketch."""
    d = silver.where(F.col("duration_sec").isNotNull())
    q = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("device").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "device", "n", *[F.col("_q")[i].cast("bigint").alias(name) for i, (name, _) in enumerate(QUANTILES)])


BANDS = (("0-4", 0, 4), ("5-29", 5, 29), ("30-119", 30, 119), ("120-599", 120, 599),
         ("600-1799", 600, 1799), ("1800-7200", 1800, 7200))


def duration_band(c: Column) -> Column:
    """Fixed duration band with inclusive bounds, or 'none' when NULL."""
    out = F.when(c.isNull(), F.lit("none"))
    for label, lo, hi in BANDS:
        out = out.when(c.between(lo, hi), F.lit(label))
    return out


def duration_histogram(silver: DataFrame) -> DataFrame:
    """Sessions per (device, duration band)."""
    return silver.groupBy("device", duration_band(F.col("duration_sec")).alias("band")) \
        .agg(F.count(F.lit(1)).alias("sessions"))


def step_time_gaps(stepped: DataFrame, last_step: int = 4) -> DataFrame:
    """Users, median and 90th-percentile seconds between reaching step k and k+1.

    Gaps are counted per distinct value before the cumulative ranks, so the
    window holds one row per distinct gap, not one per user. The median is
    the mean of the values at ranks floor((n+1)/2) and floor(n/2)+1, which is
    the middle value for odd n and the mean of the two middle values for even n.
    """
    r = reach_times(funnel_rows(stepped), last_step)
    gaps = None
    for k in range(1, last_step):
        g = r.where(F.col(f"t{k + 1}").isNotNull()).select(
            F.lit(k).alias("from_step"),
            (F.expr(f"timestampdiff(MICROSECOND, t{k}, t{k + 1})") / 1e6).alias("_v"))
        gaps = g if gaps is None else gaps.unionByName(g)
    ranks = _value_ranks(gaps, "from_step", "_v")
    n = F.col("_n")
    lo = F.min(F.when(F.col("_cum") >= F.floor((n + 1) / 2), F.col("_v")))
    hi = F.min(F.when(F.col("_cum") >= F.floor(n / 2) + 1, F.col("_v")))
    stats = ranks.groupBy("from_step").agg(
        F.max(n).alias("users"), ((lo + hi) / 2).alias("median_seconds"),
        _at_rank(90).cast("double").alias("p90_seconds"))
    steps = stepped.sparkSession.range(1, last_step).select(F.col("id").cast("int").alias("from_step"))
    return steps.join(stats, "from_step", "left").select(
        "from_step", F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
        "median_seconds", "p90_seconds")
