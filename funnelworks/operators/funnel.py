"""Funnel analyses: per-step volumes and drop-off, ordered reach, step transitions,
user step paths and a Markov-chain attribution.

A silver row's step is the largest non-NULL step among the clean pages with
exactly its path (``joins.with_step``). Volumes per step are counted per page
first and then mapped to steps, so the join touches one row per path.
Per-user ordering never partitions raw rows by user alone: reach times are
per-user aggregates joined back (the join's skewed side is split at run time
by adaptive execution), and consecutive pairs come from ``sequence``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelworks.config import DEFAULT_RULES
from funnelworks.functions import percent, round_half_away
from funnelworks.operators import sequence
from funnelworks.operators.gold import merge_partials, partials
from funnelworks.operators.joins import bounded_broadcast, page_steps
from funnelworks.sources.storage import Workspace

ORDER = ["event_ts", "session_id", "funnel_step"]


def funnel_steps(pages: DataFrame) -> DataFrame:
    """The distinct non-NULL steps of the clean pages."""
    return pages.where(F.col("funnel_step").isNotNull()).select("funnel_step").distinct()


def step_partials(silver: DataFrame, pages: DataFrame, *keys: str,
                  max_rows: int = DEFAULT_RULES.broadcast_rows) -> DataFrame:
    """Additive measures per (keys, step): counted per page, then mapped to steps."""
    per_page = partials(silver, *keys, "page")
    mapped = per_page.join(bounded_broadcast(page_steps(pages), max_rows), on="page", how="left")
    return merge_partials(mapped, *keys, "funnel_step")


def _dropoff(counts: DataFrame, *keys: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("funnel_step")
    nxt = F.lead("sessions").over(w)
    lost = F.col("sessions") - nxt
    return counts.select(
        *keys, "funnel_step", "sessions",
        lost.alias("lost_to_next"),
        F.when(F.col("sessions") > 0, round_half_away(percent(lost, F.col("sessions")), 1)).alias("loss_pct"),
    )


def funnel_dropoff(silver: DataFrame, pages: DataFrame) -> DataFrame:
    """Sessions per funnel step with the loss to the next step, ranked worst first."""
    counts = step_partials(silver, pages).select("funnel_step", F.col("session_count").alias("sessions"))
    steps = funnel_steps(pages).join(counts, "funnel_step", "left").select(
        "funnel_step", F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"))
    d = _dropoff(steps)
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("loss_pct")))
    return d.select("*", F.when(F.col("loss_pct").isNotNull(), rank).cast("int").alias("loss_rank")) \
        .orderBy("funnel_step")


def dimension_steps(pages: DataFrame) -> list[int]:
    """The step numbers of the page dimension (a handful; the dimension does not grow with traffic)."""
    return sorted(int(r.funnel_step) for r in funnel_steps(pages).collect())


def funnel_dropoff_by_device(silver: DataFrame, pages: DataFrame) -> DataFrame:
    """funnel_dropoff within each normalised device group, every (device, step) listed.

    Counts are pivoted to one row per device with a column per dimension step,
    so unvisited steps appear as 0 without pairing every device with every step
    by a cross join.
    """
    steps = dimension_steps(pages)
    counts = step_partials(silver, pages, "device")
    wide = counts.groupBy("device").pivot("funnel_step", steps).agg(F.sum("session_count"))
    items = F.array(*[F.struct(F.lit(k).cast("int").alias("funnel_step"),
                               F.coalesce(F.col(f"`{k}`"), F.lit(0)).cast("bigint").alias("sessions"))
                      for k in steps])
    full = wide.select("device", F.inline(items))
    return _dropoff(full, "device")


def funnel_metrics_by_step(silver: DataFrame, pages: DataFrame) -> DataFrame:
    """Conversion metrics per step (each silver row once); NULL step is one group."""
    p = step_partials(silver, pages)
    return p.select(
        "funnel_step",
        F.col("session_count").cast("bigint").alias("sessions"),
        round_half_away(F.try_divide(F.col("duration_sum").cast("double"), F.col("duration_n")), 1)
        .alias("avg_duration_sec"),
        F.col("cta_clicks").cast("bigint").alias("cta_clicks"),
        F.col("conversions").cast("bigint").alias("conversions"),
        round_half_away(percent(F.col("conversions"), F.col("session_count")), 1).alias("conversion_rate_pct"),
    )


def funnel_rows(stepped: DataFrame) -> DataFrame:
    """Rows the ordered analyses use: a time and a step."""
    return stepped.where(F.col("event_ts").isNotNull() & F.col("funnel_step").isNotNull()) \
        .select("user_id", "session_id", "event_ts", "funnel_step")


def by_hour(rows: DataFrame, *keys: str) -> DataFrame:
    """The earliest time of each user and hour: what a search over a user's whole history needs to read."""
    return rows.groupBy("user_id", *keys, F.date_trunc("hour", "event_ts").alias("hour")).agg(F.min("event_ts").alias("event_ts"))


def first_after(rows: DataFrame, hours: DataFrame, since: DataFrame, inclusive: bool = False) -> DataFrame:
    """Per user, the earliest row after ``since`` (user_id, after), as user_id, event_ts.

    Later hours are answered from ``hours``, one row per user and hour; only the
    hour of ``after`` itself needs the rows. So a user with very many rows is
    spread over their hours.
    """
    since = since.select("user_id", "after", F.date_trunc("hour", "after").alias("hour"))
    later = hours.join(since.withColumnRenamed("hour", "after_hour"), "user_id").where("hour > after_hour").select("user_id", "event_ts")
    same = rows.withColumn("hour", F.date_trunc("hour", "event_ts")).join(since, ["user_id", "hour"]) \
        .where("event_ts >= after" if inclusive else "event_ts > after").select("user_id", "event_ts")
    return later.unionByName(same).groupBy("user_id").agg(F.min("event_ts").alias("event_ts"))


def reach_times(rows: DataFrame, last_step: int = 4) -> DataFrame:
    """Per user, when each step is reached in order: ``t1`` .. ``t<last_step>``.

    Step 1 is reached at the earliest step-1 row; step k at the earliest
    step-k row strictly after step k-1 was reached.
    """
    space = Workspace(rows.sparkSession, "reach-times")
    rows = space.store(rows.select("user_id", "event_ts", "funnel_step").where(F.col("funnel_step").between(1, last_step)).distinct(), "rows")
    hours = space.store(by_hour(rows, "funnel_step"), "hours")
    prev = hours.where("funnel_step = 1").groupBy("user_id").agg(F.min("event_ts").alias("t1"))
    out = prev
    for k in range(2, last_step + 1):
        of_step = F.col("funnel_step") == k
        prev = first_after(rows.where(of_step), hours.where(of_step), prev.withColumnRenamed(f"t{k - 1}", "after")) \
            .withColumnRenamed("event_ts", f"t{k}")
        out = out.join(prev, "user_id", "left")
    return out


def funnel_users(stepped: DataFrame, last_step: int = 4) -> DataFrame:
    """Distinct users reaching each step 1..last_step in order (0 when none)."""
    r = reach_times(funnel_rows(stepped), last_step)
    counts = r.agg(*[F.count(f"t{k}").alias(f"s{k}") for k in range(1, last_step + 1)])
    items = F.array(*[F.struct(F.lit(k).alias("funnel_step"), F.col(f"s{k}").alias("users"))
                      for k in range(1, last_step + 1)])
    return counts.select(F.inline(items)).select(
        F.col("funnel_step").cast("int"), F.col("users").cast("bigint"))


def funnel_transitions(stepped: DataFrame, chunks: int | None = None) -> DataFrame:
    """Counts of (from_step, to_step) over each user's consecutive funnel rows."""
    pc = sequence.pair_counts(funnel_rows(stepped), "user_id", ORDER, "funnel_step", chunks)
    return pc.select(F.col("from_funnel_step").cast("int").alias("from_step"),
                     F.col("to_funnel_step").cast("int").alias("to_step"),
                     F.col("n").cast("bigint").alias("transitions"))


def path_steps(stepped: DataFrame, chunks: int | None = None) -> DataFrame:
    """Every user's step path, one row per entry: user_id, position (from 1) and funnel_step.

    Consecutive equal steps are one entry. Entries are numbered within the chunks
    of ``sequence``, and one row per chunk and user says where its numbers start.
    """
    prev = sequence.with_previous(funnel_rows(stepped), "user_id", ORDER, ["funnel_step"], chunks)
    starts = prev.where(F.col("_first") | (F.col("prev_funnel_step") != F.col("funnel_step")))
    within = F.row_number().over(Window.partitionBy("_chunk", "user_id").orderBy(*ORDER))
    earlier = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.groupBy("_chunk", "user_id").agg(F.count("*").alias("n")) \
        .select("_chunk", "user_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return starts.select("_chunk", "user_id", "funnel_step", within.alias("_within")).join(offsets, ["_chunk", "user_id"]) \
        .select("user_id", (F.col("_before") + F.col("_within")).alias("position"), "funnel_step")


def _by_path(steps: DataFrame) -> DataFrame:
    """Each user's path as a 128-bit hash and a length.

    The hash is over (position, step) and combined before the shuffle, so no task holds a user's history.
    """
    return steps.groupBy("user_id").agg(*[F.bit_xor(F.xxhash64("position", "funnel_step", F.lit(k))).alias(f"h{k}") for k in (1, 2)],
                                        F.count("*").alias("steps"))


def _written_out(steps: DataFrame, users: DataFrame) -> DataFrame:
    """The paths of some users as text, e.g. ``1>2>1>4``, with the other columns of ``users``."""
    entries = F.sort_array(F.collect_list(F.struct("position", "funnel_step")))
    return steps.join(users, "user_id").groupBy(*users.columns).agg(entries.alias("entries")) \
        .withColumn("path", F.array_join(F.col("entries.funnel_step").cast("array<string>"), ">")).drop("entries")


MANY_PATHS = 1000  # equally common paths that are written out in full


def _first_by_text(steps: DataFrame, paths: DataFrame, n: int, space: Workspace) -> DataFrame:
    """Those of ``paths`` (one user each) whose text can be among the ``n`` first.

    Ever longer beginnings are compared, so long paths are only written out while they can still win.
    """
    reach = 16
    while paths.count() > max(MANY_PATHS, n):
        begins = _written_out(steps.where(F.col("position") <= reach + 1), paths)
        # A longer path keeps the sign that follows, so that beginnings compare as the whole texts do.
        text = F.substring_index("path", ">", reach)
        begins = begins.withColumn("path", F.when(text != F.col("path"), F.concat(text, F.lit(">"))).otherwise(text))
        begins = space.store(begins, f"begins{reach}")
        last = begins.orderBy("path").limit(n).agg(F.max("path")).first()[0]
        paths, reach = begins.where(F.col("path") <= last).drop("path"), 2 * reach
    return paths


def top_paths(stepped: DataFrame, n: int = 20, chunks: int | None = None) -> DataFrame:
    """The ``n`` step paths with most users; ties by path text ascending.

    Users with equal paths are found by hash. Only paths with at least as many users as
    the ``n``-th are then written out, each from one of its users, and of those with just as many only the first ones.
    """
    space = Workspace(stepped.sparkSession, "step-paths")
    steps = space.store(path_steps(stepped, chunks), "steps")
    counts = space.store(_by_path(steps).groupBy("h1", "h2").agg(F.count("*").alias("users"), F.min("user_id").alias("user_id")), "counts")
    least = counts.orderBy(F.desc("users")).limit(n).agg(F.min("users")).first()[0]
    tied = _first_by_text(steps, counts.where(F.col("users") == (least or 0)).select("user_id", "users"), n, space)
    leading = counts.where(F.col("users") > (least or 0)).select("user_id", "users").union(tied)
    top = _written_out(steps, leading).select("path", "users").orderBy(F.desc("users"), F.asc("path")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("users"), F.asc("path"))).cast("int").alias("rank"),
                      "path", F.col("users").cast("bigint"))


def path_lift(stepped: DataFrame, chunks: int | None = None) -> DataFrame:
    """Every step path with the conversion rate of its users, against all users whose path has the same length."""
    space = Workspace(stepped.sparkSession, "path-lift")
    steps = space.store(path_steps(stepped, chunks), "steps")
    buyers = stepped.where("converted").select("user_id").distinct().withColumn("buys", F.lit(True))
    paths = space.store(_by_path(steps).join(buyers, "user_id", "left").groupBy("h1", "h2", "steps").agg(
        F.count("*").alias("users"), F.count("buys").alias("converted_users"), F.min("user_id").alias("user_id")), "paths")
    lengths = paths.groupBy("steps").agg(F.sum("users").alias("length_users"), (F.sum("converted_users") / F.sum("users")).alias("length_rate"))
    rated = _written_out(steps.drop("steps"), paths.drop("h1", "h2")).join(lengths, "steps") \
        .withColumn("conversion_rate", F.col("converted_users") / F.col("users"))
    return rated.select("path", F.col("steps").cast("int"), "users", "converted_users", "conversion_rate", "length_users", "length_rate",
                        F.try_divide("conversion_rate", "length_rate").alias("lift"))


# --- Markov chain over user step paths -------------------------------------------------

START, CONVERSION, NULL_STATE = "start", "conversion", "null"


def markov_moves(stepped: DataFrame, chunks: int | None = None) -> DataFrame:
    """Move counts (from_state, to_state) over all user paths.

    A path is ``start``, the user's steps in order (repeats kept), then
    ``conversion`` if any of the user's silver rows converted, else ``null``.
    """
    rows = funnel_rows(stepped)
    inner = sequence.pair_counts(rows, "user_id", ORDER, "funnel_step", chunks).select(
        F.col("from_funnel_step").cast("string").alias("from_state"),
        F.col("to_funnel_step").cast("string").alias("to_state"), "n")
    # One aggregate over all silver rows gives each user's first and last
    # funnel row (non-funnel rows carry a NULL ordering, which min_by and
    # max_by skip) and whether any row converted; users without funnel rows
    # are dropped afterwards.
    in_funnel = F.col("event_ts").isNotNull() & F.col("funnel_step").isNotNull()
    order = F.when(in_funnel, F.struct(*ORDER))
    ends = stepped.groupBy("user_id").agg(
        F.min_by("funnel_step", order).alias("first_step"),
        F.max_by("funnel_step", order).alias("last_step"),
        F.bool_or(F.coalesce("converted", F.lit(False))).alias("conv"),
    ).where(F.col("first_step").isNotNull())
    starts = ends.groupBy(F.lit(START).alias("from_state"),
                          F.col("first_step").cast("string").alias("to_state")).agg(F.count(F.lit(1)).alias("n"))
    exits = ends.groupBy(F.col("last_step").cast("string").alias("from_state"),
                         F.when(F.col("conv"), F.lit(CONVERSION)).otherwise(F.lit(NULL_STATE)).alias("to_state")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return inner.unionByName(starts).unionByName(exits) \
        .groupBy("from_state", "to_state").agg(F.sum("n").alias("n"))


def _absorption(moves: list[tuple[str, str, int]], removed: str | None = None) -> dict[str, float]:
    """Probability of absorption in ``conversion`` from each transient state.

    ``removed``: a state whose incoming moves are redirected to ``null``.
    """
    transient = sorted({a for a, _, _ in moves} - {CONVERSION, NULL_STATE},
                       key=lambda s: (s != START, s))
    idx = {s: i for i, s in enumerate(transient)}
    q = np.zeros((len(transient), len(transient)))
    r = np.zeros(len(transient))
    out_total = np.zeros(len(transient))
    for a, b, n in moves:
        if a in idx:
            out_total[idx[a]] += n
    for a, b, n in moves:
        if a not in idx:
            continue
        if removed is not None and b == removed:
            b = NULL_STATE
        p = n / out_total[idx[a]]
        if b == CONVERSION:
            r[idx[a]] += p
        elif b in idx:
            q[idx[a], idx[b]] += p
    x = np.linalg.lstsq(np.eye(len(transient)) - q, r, rcond=None)[0]
    return {s: float(x[idx[s]]) for s in transient}


def _collect_moves(moves: DataFrame) -> list[tuple[str, str, int]]:
    # At most (steps + 1) x (steps + 2) rows: one per pair of chain states.
    return [(r.from_state, r.to_state, int(r.n)) for r in moves.collect()]


def markov_step_conversion(spark: SparkSession, stepped: DataFrame, chunks: int | None = None) -> DataFrame:
    """Probability of eventually converting from each transient state of the chain."""
    probs = _absorption(_collect_moves(markov_moves(stepped, chunks)))
    schema = T.StructType([T.StructField("state", T.StringType()),
                           T.StructField("conversion_probability", T.DoubleType())])
    return spark.createDataFrame(sorted(probs.items()), schema)


def markov_removal_effect(spark: SparkSession, stepped: DataFrame, chunks: int | None = None) -> DataFrame:
    """Share of conversions credited to each step by the drop in conversion when it is removed."""
    moves = _collect_moves(markov_moves(stepped, chunks))
    base = _absorption(moves).get(START, 0.0)
    steps = sorted({a for a, _, _ in moves} - {START, CONVERSION, NULL_STATE}, key=int)
    rows = []
    for s in steps:
        removed = _absorption(moves, removed=s).get(START, 0.0)
        effect = None if base == 0 else 1.0 - removed / base
        rows.append((int(s), removed, effect))
    total = sum(e for _, _, e in rows if e is not None)
    out = [(s, rem, eff, None if (eff is None or total == 0) else eff / total) for s, rem, eff in rows]
    schema = T.StructType([T.StructField("funnel_step", T.IntegerType()),
                           T.StructField("removed_probability", T.DoubleType()),
                           T.StructField("removal_effect", T.DoubleType()),
                           T.StructField("share", T.DoubleType())])
    return spark.createDataFrame(out, schema)
