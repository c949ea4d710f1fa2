"""Each user's progress through the funnel, kept current while records arrive in any order.

When a user reaches a step depends on all of their rows, however late these come.
Most rows change nothing, though: once step k is known to be reached at some time,
later rows of that step never matter. So the live state is only the earliest known
time of each step, one row per user. Rows that can still matter go to a log, and
progress is formed from the log, which holds a few rows per user.

The live state is a table that every micro-batch joins and merges as a whole, so no
user costs a call of their own. It leaves out users who have been idle. Their log
stays, so a late row of theirs still counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.functions import parse_event_ts, utc_instant, wall_clock
from funnelworks.operators.funnel import reach_times
from funnelworks.operators.joins import bounded_broadcast, page_steps
from funnelworks.operators.silver import require_keys
from funnelworks.streaming.jobs import StreamFolders, drain

STEPS = 4
NEVER = 2**63 - 1
DAY_MICROS = 86_400_000_000
TIMES = [f"t{k}" for k in range(1, STEPS + 1)]
NEWS = "user_id string, funnel_step int, micros long, seen long, reached boolean"


def news(rows: list[tuple[int, int]], times: list[int]) -> list[tuple[int, int]]:
    """The (step, time) pairs that can still change when a user reaches a step.

    ``times`` has the earliest known time of each step and is brought up to date. A known time is
    never too early, as a step's row counts only after the time known for the step before.
    """
    found = []
    for k in range(STEPS):
        of_step, before = {at for step, at in rows if step == k + 1}, times[k]
        times[k] = min([before, *(at for at in of_step if k == 0 or at > times[k - 1])])
        found += [(k + 1, at) for at in of_step if at <= times[k] and at != before]
    return found


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The news within each batch, before the shuffle: a user with very many rows sends few of them on.

    ``reached`` marks the rows at which a step is reached going by the batch alone, ``seen`` is the user's latest receipt.
    """
    for batch in batches:
        repeated = batch.user_id.duplicated(keep=False)
        yield batch[~repeated].assign(reached=batch.funnel_step == 1)
        several, users, rows = batch[repeated], defaultdict(list), []
        for user, step, at in zip(several.user_id, several.funnel_step, several.micros):
            users[user].append((step, at))
        seen = several.groupby("user_id").seen.max().to_dict()
        for user, of_user in users.items():
            times = [NEVER] * STEPS
            rows += [(user, step, at, seen[user], at == times[step - 1]) for step, at in news(of_user, times)]
        yield pd.DataFrame(rows, columns=[*batch.columns, "reached"])


def merged(known: DataFrame | None, found: DataFrame) -> DataFrame:
    """The earliest known time of each step and the latest receipt per user, after a micro-batch's news."""
    reached = [F.when(F.col("reached") & (F.col("funnel_step") == k), F.col("micros")).alias(t) for k, t in enumerate(TIMES, 1)]
    rows = found.select("user_id", "seen", *reached)
    rows = rows if known is None else known.unionByName(rows)
    return rows.groupBy("user_id").agg(F.max("seen").alias("seen"), *[F.min(t).alias(t) for t in TIMES])


def progress_from_log(spark: SparkSession, log: str) -> DataFrame:
    """One row per user who entered the funnel: user_id, entered_ts, furthest_step and when it was reached."""
    rows = spark.read.parquet(log).select("user_id", wall_clock(F.col("micros")).alias("event_ts"), "funnel_step")
    reached = reach_times(rows, STEPS)
    times = [F.col(t) for t in TIMES]
    return reached.select("user_id", F.col("t1").alias("entered_ts"), sum(t.isNotNull().cast("int") for t in times).alias("furthest_step"),
                          F.coalesce(*reversed(times)).alias("reached_ts"))


def run_funnel_progress(sessions: DataFrame, pages: DataFrame, folders: StreamFolders, idle_days: int = 14) -> DataFrame:
    """Process what has landed and return each user's progress.

    Records may land and be timed as late as they like. Every micro-batch writes its part of the
    log to a folder named after it, and the live state to one of two folders in turn, reading the other.
    So one repeated after a restart starts from the same state and replaces its own rows.
    """
    spark, log, live = sessions.sparkSession, folders.table("funnel_progress_log"), folders.table("funnel_progress_live")
    steps = bounded_broadcast(page_steps(pages).where(F.col("funnel_step").between(1, STEPS)))
    event_ts = parse_event_ts(F.col("ts"))
    rows = sessions.where(require_keys("session_id", "user_id") & event_ts.isNotNull()).join(steps, "page") \
        .select("user_id", "funnel_step", F.unix_micros(utc_instant(event_ts)).alias("micros"), F.unix_micros("received_at").alias("seen"))

    def advance(found: DataFrame, epoch: int) -> None:
        found = found.persist()
        try:
            known = found.sparkSession.read.parquet(f"{live}/{(epoch - 1) % 2}") if epoch else None
            latest = found.agg(F.max("seen")).first()[0] or 0
            path = f"{live}/{epoch % 2}"
            merged(known, found).where(F.col("seen") >= latest - idle_days * DAY_MICROS).write.mode("overwrite").parquet(path)
            state = found.sparkSession.read.parquet(path).drop("seen")
            time = F.element_at(F.array(*TIMES), F.col("funnel_step"))
            found.join(state, "user_id", "left").where(time.isNull() | (F.col("micros") <= time)) \
                .select("user_id", "funnel_step", "micros").write.mode("overwrite").parquet(f"{log}/epoch={epoch}")
        finally:
            found.unpersist()

    drain(rows.mapInPandas(_combined, NEWS).writeStream.foreachBatch(advance), folders.checkpoint("funnel_progress"), "stream_funnel_progress")
    return progress_from_log(spark, log)
