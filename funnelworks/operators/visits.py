"""Page sessions joined into visits, and how users move on from step to step over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions import wall_clock
from funnelworks.operators.funnel import funnel_rows, reach_times

def visit_sessions(stepped: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a user's rows with no pause longer than ``gap_minutes`` between them.

    Rows are first reduced to one per user and slot of ``gap_minutes``: within a slot no
    pause is long enough to end a visit. So a user with very many rows leaves a bounded
    number a day, and only these go through the session window.
    """
    epoch = wall_clock(F.lit(0))
    since = F.col("event_ts") - epoch
    # Least first: time from or back to the fixed date, then rows with a page, then the page.
    entry = F.min(F.struct(since.alias("at"), F.col("page").isNull(), "page")).alias("entry")
    leave = F.min(F.struct((-since).alias("at"), F.col("page").isNull(), "page")).alias("leave")
    slots = stepped.where("event_ts IS NOT NULL").groupBy("user_id", F.window("event_ts", f"{gap_minutes} minutes").alias("slot")).agg(
        entry, leave, F.count(F.lit(1)).alias("sessions"), F.max("funnel_step").alias("furthest_step"),
        F.bool_or(F.coalesce("converted", F.lit(False))).alias("converted"))
    # A slot's rows last from its first to its last time, so the visit stays open for that long and the gap.
    lasting = F.make_interval(mins=F.lit(gap_minutes), secs=F.expr("extract(SECOND FROM length) + 60 * extract(MINUTE FROM length) + 3600 * extract(HOUR FROM length)"))
    timed = slots.withColumns({"start": epoch + F.col("entry.at"), "length": -F.col("leave.at") - F.col("entry.at")})
    visits = timed.groupBy("user_id", F.session_window("start", lasting).alias("visit")).agg(
        F.min("entry").alias("entry"), F.min("leave").alias("leave"), F.sum("sessions").alias("sessions"),
        F.max("furthest_step").alias("furthest_step"), F.bool_or("converted").alias("converted"))
    return visits.select("user_id", (epoch + F.col("entry.at")).alias("visit_start"), (epoch - F.col("leave.at")).alias("visit_end"),
                         "sessions", F.col("entry.page").alias("entry_page"), F.col("leave.page").alias("exit_page"), "furthest_step", "converted")


def _whole_days(later: Column, earlier: Column) -> Column:
    """Complete 24-hour days from one wall-clock time to a later one; none if it is earlier."""
    return F.greatest(F.extract(F.lit("DAY"), later - earlier), F.lit(0)).cast("int")


def step_survival(stepped: DataFrame, latest_micros: int, last_step: int = 4) -> DataFrame:
    """Kaplan-Meier curves of the days that users wait at each step before they reach the next.

    Users who have not moved on by ``latest_micros``, the last time of receipt, count as
    at risk up to then. Waiting times are counted per step and day first, so the
    curves come from one small row per day.
    """
    reached = reach_times(funnel_rows(stepped), last_step)
    latest = wall_clock(F.lit(latest_micros))
    waits = F.array(*[F.struct(F.lit(k).alias("from_step"), F.col(f"t{k}").alias("since"), F.col(f"t{k + 1}").alias("until")) for k in range(1, last_step)])
    counts = reached.select(F.inline(waits)).where("since IS NOT NULL") \
        .groupBy("from_step", _whole_days(F.coalesce("until", latest), F.col("since")).alias("days")) \
        .agg(F.count(F.lit(1)).alias("users"), F.count("until").alias("moved"))
    curve = Window.partitionBy("from_step")
    at_risk = counts.withColumn("at_risk", F.sum("users").over(curve.orderBy(F.desc("days")))).where("moved > 0")
    still = F.product(1 - F.col("moved") / F.col("at_risk")).over(curve.orderBy("days"))
    return at_risk.select("from_step", "days", "at_risk", "moved", still.alias("waiting_share"))
