"""Why conversion moves and where traffic is lost: change drivers, odd pages, repairable paths, abandoned checkouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.functions import percent, round_half_away, utc_instant, wall_clock
from funnelworks.operators import sequence
from funnelworks.operators.joins import bounded_broadcast, page_steps
from funnelworks.sources.storage import Workspace


def conversion_change_drivers(stepped: DataFrame) -> DataFrame:
    """Each month's change of the conversion rate, split by device and step into traffic mix and own rate.

    Rows are first counted per month and segment. Every count then stands once as
    the later and once as the earlier month, so a sum per month and segment brings
    both together, with a segment missing in one of them.
    """
    cells = stepped.where("event_ts IS NOT NULL").groupBy(F.trunc("event_ts", "month").alias("month"), "device", "funnel_step") \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("converted").alias("c"))
    nothing = F.lit(0).cast("bigint")
    both = cells.select("month", "device", "funnel_step", nothing.alias("n0"), nothing.alias("c0"), F.col("n").alias("n1"), F.col("c").alias("c1")).unionByName(
        cells.select(F.add_months("month", 1).alias("month"), "device", "funnel_step", F.col("n").alias("n0"), F.col("c").alias("c0"), nothing.alias("n1"), nothing.alias("c1")))
    counts = ("n0", "c0", "n1", "c1")
    month = Window.partitionBy("month")
    s = both.groupBy("month", "device", "funnel_step").agg(*[F.sum(x).alias(x) for x in counts]) \
        .select("*", *[F.sum(x).over(month).alias(f"all_{x}") for x in counts]).where("all_n0 > 0 AND all_n1 > 0")
    r0, r1 = F.try_divide("c0", "n0"), F.try_divide("c1", "n1")
    r0, r1 = F.coalesce(r0, r1), F.coalesce(r1, r0)
    w0, w1 = F.col("n0") / F.col("all_n0"), F.col("n1") / F.col("all_n1")
    overall = (F.col("all_c0") / F.col("all_n0") + F.col("all_c1") / F.col("all_n1")) / 2
    return s.select("month", "device", "funnel_step", F.col("n0").alias("sessions0"), F.col("n1").alias("sessions1"),
                    ((w1 - w0) * ((r0 + r1) / 2 - overall)).alias("mix_effect"), ((r1 - r0) * (w0 + w1) / 2).alias("rate_effect"))


def _quantile(percent_of_rows: int, by: list[str]) -> Column:
    """Smallest duration with at least that share of a group's rows at or below it, from counts per duration."""
    group = Window.partitionBy(*by)
    reached = F.sum("n").over(group.orderBy("d")) * 100 >= F.sum("n").over(group) * percent_of_rows
    return F.when(reached, F.col("d"))


def page_dwell_outliers(stepped: DataFrame) -> DataFrame:
    """Every funnel page with its median duration against the middle half of its step's durations."""
    counts = stepped.where("duration_sec IS NOT NULL AND funnel_step IS NOT NULL") \
        .groupBy("funnel_step", "page", F.col("duration_sec").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    of_step = counts.groupBy("funnel_step", "d").agg(F.sum("n").alias("n"))
    ranges = of_step.select("funnel_step", _quantile(25, ["funnel_step"]).alias("low"), _quantile(75, ["funnel_step"]).alias("high")) \
        .groupBy("funnel_step").agg(F.min("low").alias("range_low"), F.min("high").alias("range_high"))
    pages = counts.withColumn("middle", _quantile(50, ["funnel_step", "page"])).join(ranges, "funnel_step") \
        .groupBy("page", "funnel_step", "range_low", "range_high").agg(
            F.sum("n").alias("sessions"), F.min("middle").alias("median_sec"),
            F.sum(F.when(F.col("d") < F.col("range_low"), F.col("n")).otherwise(0)).alias("below"),
            F.sum(F.when(F.col("d") > F.col("range_high"), F.col("n")).otherwise(0)).alias("above"))
    return pages.select("page", "funnel_step", "sessions", "median_sec", "range_low", "range_high",
                        round_half_away(percent(F.col("below"), F.col("sessions")), 1).alias("below_pct"),
                        round_half_away(percent(F.col("above"), F.col("sessions")), 1).alias("above_pct"),
                        (~F.col("median_sec").between(F.col("range_low"), F.col("range_high"))).alias("outlier"))


def plain_path(page: Column) -> Column:
    """A path in lower case without query, fragment and trailing slashes; ``/`` if only slashes are left."""
    path = F.regexp_extract(page, r"\A[^?#]*", 0)
    bare = F.rtrim(path, F.lit("/"))
    return F.when((bare == "") & (path != ""), F.lit("/")).otherwise(F.lower(bare))


def page_repairs(silver: DataFrame, pages: DataFrame) -> DataFrame:
    """Each orphaned path with its traffic and the one known page that has the same plain form, if any."""
    known = pages.select("page").where("page IS NOT NULL").distinct()
    targets = known.groupBy(plain_path(F.col("page")).alias("plain")).agg(F.min("page").alias("repaired_page"), F.count("*").alias("n")).where("n = 1").drop("n")
    orphans = silver.where("page IS NOT NULL").groupBy("page").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("conversions")) \
        .join(known, "page", "left_anti").withColumn("plain", plain_path(F.col("page")))
    steps = page_steps(pages).withColumnRenamed("page", "repaired_page")
    return orphans.join(targets, "plain", "left").join(steps, "repaired_page", "left") \
        .select("page", "repaired_page", "funnel_step", "sessions", "conversions")


def with_repaired_pages(silver: DataFrame, repairs: DataFrame) -> DataFrame:
    """Silver rows with every repairable path replaced.

    Rows are matched by plain form. Only one known page has it, which so stays as it is, and there are no
    more such forms than known pages, however many paths are orphaned. So the rows need not be dealt
    out by path, which would bring all rows of a popular page to one task.
    """
    forms = repairs.where("repaired_page IS NOT NULL").select(plain_path(F.col("page")).alias("_plain"), "repaired_page").distinct()
    forms = bounded_broadcast(Workspace(silver.sparkSession, "page-repairs").store(forms, "forms"))
    return silver.withColumn("_plain", plain_path(F.col("page"))).join(forms, "_plain", "left") \
        .withColumn("page", F.coalesce("repaired_page", "page")).drop("_plain", "repaired_page")


def abandoned_checkouts(stepped: DataFrame, latest_micros: int) -> DataFrame:
    """Visits to the last step without a sale within 24 hours before or after, and without a later attempt in that time.

    ``latest_micros`` is the last time of receipt; attempts of the 24 hours
    before it are still open. Sales are reduced to the first and last of each
    user and day, which is all that a day's distance needs, and the next visit is
    found with ordered chunks, so no task holds a user's whole history.
    """
    visits = stepped.where("event_ts IS NOT NULL").groupBy("user_id", "event_ts").agg(
        F.min(F.when(F.col("funnel_step") == 4, F.col("page"))).alias("page"), F.max("converted").alias("converted"))
    # In order of falling time, the row before is the next visit.
    falling = visits.withColumn("order", -F.unix_micros(utc_instant(F.col("event_ts"))))
    followed = sequence.with_previous(falling, "user_id", ["order"], ["event_ts"]).withColumnRenamed("prev_event_ts", "next_visit_ts")
    attempts = sequence.with_previous(followed.where("page IS NOT NULL").drop("_first", "_chunk", "_pos"), "user_id", ["order"], ["event_ts"])
    day = F.to_date("event_ts")
    sales = visits.where("converted").groupBy("user_id", day.alias("day")).agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    near = sales.select("user_id", F.inline(F.array(*[F.struct(F.date_add("day", n).alias("day"), F.lit(n).alias("n")) for n in (-1, 0, 1)])), "first", "last") \
        .groupBy("user_id", "day").agg(F.max(F.when(F.col("n") == 1, F.col("last"))).alias("before"), F.max(F.col("n") == 0).alias("same"),
                                       F.min(F.when(F.col("n") == -1, F.col("first"))).alias("after"))
    within = F.expr("same OR before >= event_ts - INTERVAL 24 HOURS OR after <= event_ts + INTERVAL 24 HOURS")
    closed = F.col("event_ts") <= wall_clock(F.lit(latest_micros)) - F.expr("INTERVAL 24 HOURS")
    again = F.coalesce(F.expr("prev_event_ts <= event_ts + INTERVAL 24 HOURS"), F.lit(False))
    return attempts.where(closed & ~again).withColumn("day", day).join(near, ["user_id", "day"], "left") \
        .where(~F.coalesce(within, F.lit(False))).select("user_id", F.col("event_ts").alias("abandoned_ts"), "page", "next_visit_ts")
