"""What late deliveries, odd time texts and cleaning change: figures as known at the time, repaired times, and the funnel stage by stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions import parse_event_ts, percent, round_half_away, wall_clock
from funnelworks.operators.causes import page_repairs, with_repaired_pages
from funnelworks.operators.joins import with_step
from funnelworks.operators.quality import traffic_class
from funnelworks.operators.silver import clean_sessions
from funnelworks.sources.storage import Workspace
from funnelworks.sources.tables import SESSION_FIELDS

DAY_FIRST = r"\A(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{1,2}(?::\d{1,2})?)\z"


def daily_metrics_as_known(delivered: DataFrame) -> DataFrame:
    """Sessions and conversions of each event day as they stood after every day on which more of them arrived.

    Days count in UTC. Rows are counted per event day and day of receipt; the figures of a date are running totals of these counts.
    """
    silver = clean_sessions(delivered, carry=("received_at",)).where("event_ts IS NOT NULL")
    counts = silver.groupBy(F.to_date("event_ts").alias("event_date"), F.to_date(wall_clock(F.unix_micros("received_at"))).alias("known_on")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("converted").alias("c"))
    so_far = Window.partitionBy("event_date").orderBy("known_on")
    known = counts.select("event_date", "known_on", F.sum("n").over(so_far).alias("sessions"), F.sum("c").over(so_far).alias("conversions"),
                          F.lead("known_on").over(so_far).isNull().alias("latest"))
    return known.select("event_date", "known_on", "sessions", "conversions",
                        round_half_away(percent(F.col("conversions"), F.col("sessions")), 2).alias("cvr_pct"), "latest")


def repaired_ts(ts: Column) -> Column:
    """Event time with two more readings: ten digits are seconds since 1970 (UTC), and D/M/YYYY H:M[:S] is a day-first date."""
    seconds = F.when(ts.rlike(r"\A\d{10}\z"), wall_clock(ts.try_cast("bigint") * 1_000_000))
    day_first = F.when(ts.rlike(DAY_FIRST), parse_event_ts(F.regexp_replace(ts, DAY_FIRST, "$3-$2-$1 $4")))
    return F.coalesce(parse_event_ts(ts), seconds, day_first)


def repaired_sessions(raw: DataFrame) -> DataFrame:
    """Silver rows with the repaired time beside the one that the usual reading gives."""
    return clean_sessions(raw, carry=("ts",)).withColumn("repaired_ts", repaired_ts(F.col("ts"))).drop("ts")


def event_time_repair(repaired: DataFrame) -> DataFrame:
    """Sessions and conversions per day before and after the repair; rows without a time have a NULL day."""
    counts = repaired.groupBy(F.to_date("event_ts").alias("before"), F.to_date("repaired_ts").alias("after")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("converted").alias("c"))
    zero = F.lit(0).cast("bigint")
    names = ("sessions_before", "sessions_after", "conversions_before", "conversions_after")

    def side(day: str, values: tuple[Column, ...]) -> Column:
        return F.struct(F.col(day).alias("event_date"), *[v.alias(n) for v, n in zip(values, names)])

    sides = F.array(side("before", (F.col("n"), zero, F.col("c"), zero)), side("after", (zero, F.col("n"), zero, F.col("c"))))
    return counts.select(F.inline(sides)).groupBy("event_date").agg(*[F.sum(n).alias(n) for n in names])


def trusted_stages(raw: DataFrame, pages: DataFrame, space: Workspace) -> dict[str, DataFrame]:
    """The sessions after each correction, by stage: reported, deduplicated, repaired and trusted.

    Every stage has the nine bronze columns and works on what the one before it left:
    equal rows count once, orphaned paths are repaired, measurement errors and bots go.
    """
    reported = raw.where("session_id IS NOT NULL AND user_id IS NOT NULL").select(*SESSION_FIELDS)
    deduplicated = space.store(reported.distinct(), "deduplicated")
    repaired = space.store(with_repaired_pages(deduplicated, page_repairs(deduplicated, pages)).select(*SESSION_FIELDS), "repaired")
    trusted = repaired.where(~traffic_class().isin("measurement_error", "bot"))
    return {"reported": reported, "deduplicated": deduplicated, "repaired": repaired, "trusted": trusted}


def stage_funnel(sessions: DataFrame, pages: DataFrame, stage: str) -> DataFrame:
    """Sessions and conversions per funnel step at one stage."""
    counts = with_step(sessions.groupBy("page").agg(F.count(F.lit(1)).alias("n"), F.count_if("converted").alias("c")), pages) \
        .groupBy("funnel_step").agg(F.sum("n").alias("sessions"), F.sum("c").alias("conversions"))
    return counts.select(F.lit(stage).alias("stage"), "funnel_step", "sessions", "conversions",
                         round_half_away(percent(F.col("conversions"), F.col("sessions")), 1).alias("conversion_rate_pct"))
