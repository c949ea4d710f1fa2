"""Range summaries, forecasts, templates and shrunk rates against brute force, and funnel progress row by row. Hand-made rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelworks.operators import causes, forecast, shrinkage, summaries, templates, visits
from funnelworks.operators import funnel as operators_funnel
from funnelworks.plans import funnel
from funnelworks.sources.storage import new_workspace
from funnelworks.sources.tables import RAW_PAGES_SCHEMA, WEB_SESSIONS_SCHEMA
from funnelworks.streaming import jobs, progress

DAY = dt.timedelta(days=1)


def test_large_audiences_stay_within_the_bound(spark):
    day = "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_interval(0, 0, 0, id % 9)"
    rows = spark.range(400_000).selectExpr("string(id % 90000) AS user_id", f"{day} AS event_ts", "int(if(id % 90000 < 60000 AND id < 200000, 1, 2)) AS funnel_step")
    exact = rows.groupBy("user_id").agg(F.max(F.col("funnel_step") == 1).alias("a"), F.max(F.col("funnel_step") == 2).alias("b")) \
        .selectExpr("count(*) AS either_users", "count_if(a AND b) AS both_users", "count_if(NOT b) AS a_only_users", "count_if(NOT a) AS b_only_users").first()
    found = [summaries.audience_overlap(summaries.daily_audiences(rows.repartition(n)).withColumn("range_end", F.lit("all"))).where("step_a = 1 AND step_b = 2").first() for n in (3, 7)]
    assert found[0] == found[1]
    assert all(abs(found[0][k] - exact[k]) <= 0.05 * exact.either_users for k in exact.asDict())


def test_history_across_chunks(spark):
    rng = random.Random(1)
    rows = [(f"u{rng.choice([0, 0, 0, 1, 2])}", dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(900)), f"s{rng.randrange(3)}", rng.randint(1, 4)) for _ in range(600)]
    expected, before = [], defaultdict(list)
    for user, at, _, step in sorted(rows):
        if before[user]:
            expected.append((user, at, step, before[user][-5:]))
        before[user].append(step)
    table = spark.createDataFrame(rows, "user_id string, event_ts timestamp_ntz, session_id string, funnel_step int")
    found = forecast.moves(table, depth=5, chunks=40).collect()
    assert sorted((r.user_id, r.event_ts, r.next_step, list(r.history)) for r in found) == sorted(expected)


def test_common_paths_where_all_are_equally_common(spark, monkeypatch):
    monkeypatch.setattr(operators_funnel, "MANY_PATHS", 5)
    rng = random.Random(4)
    paths = {n: [rng.choice([1, 2, 12, 20]) for _ in range(rng.choice([1, 3, 17, 18, 40]))] for n in range(80)}
    paths |= {100 + n: [1, 2] * 20 + [n + 3] for n in range(12)}
    rows = [(f"u{n}", dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i), "s", step) for n, path in paths.items() for i, step in enumerate(path)]
    texts = sorted(">".join(str(s) for i, s in enumerate(p) if not i or p[i - 1] != s) for p in paths.values())
    count = {t: texts.count(t) for t in texts}
    found = operators_funnel.top_paths(spark.createDataFrame(rows, "user_id string, event_ts timestamp_ntz, session_id string, funnel_step int"), 15).collect()
    assert [(r.path, r.users) for r in found] == sorted(count.items(), key=lambda x: (-x[1], x[0]))[:15]


def brute_templates(pages, most):
    parts = {p: p.replace("#", "?").split("?")[0].split("/") for p in pages}
    for depth in range(2, max(map(len, parts.values()))):
        following = defaultdict(set)
        for x in parts.values():
            if len(x) > depth:
                following[tuple(x[:depth])].add(x[depth])
        parts = {p: x[:depth] + ["*"] + x[depth + 1:] if len(x) > depth and len(following[tuple(x[:depth])]) > most else x for p, x in parts.items()}
    opened = {p: next((c for c in p if c in "?#"), "") for p in pages}
    return {p: "/".join(x) + (opened[p] and opened[p] + "*") for p, x in parts.items()}


def test_templates_match_a_walk_of_the_prefix_tree(spark):
    pages = [f"/item/{n}" for n in range(30)] + [f"/item/{n}/{part}" for n in range(8) for part in ("a", "b")] + [f"/blog/{n % 4}/{n}?x={n}" for n in range(90)] \
        + [f"/{n}" for n in range(25)] + ["", "/", "//", "a#b?c", "/item/*/a", "/item", "x/" * 30, " /Item/1"] + [f"/few/{n}//{'y' * n}" for n in range(3)]
    found = templates.page_templates(spark.createDataFrame([(p,) for p in [*pages, "/", None]], "page string"), most=3).collect()
    assert {r.page: r.template for r in found} == brute_templates(pages, 3) and len(found) == len(pages)


def _log_likelihood(n, x, a, b):
    g = math.lgamma
    return sum(g(v + a) - g(a) + g(m - v + b) - g(b) - g(m + a + b) + g(a + b) for m, v in zip(n, x))


def test_shrunk_rates_match_a_search_of_the_likelihood():
    n, x = np.array([1000, 800, 30, 5, 2, 400.0]), np.array([50, 12, 6, 0, 1, 70.0])
    mean, spread = shrinkage.fit_beta(n, x, np.ones(6))
    a, b = mean / spread, (1 - mean) / spread
    best = _log_likelihood(n, x, a, b)
    assert all(_log_likelihood(n, x, a * f, b * g) <= best + 1e-9 for f in (0.98, 1, 1.02) for g in (0.98, 1, 1.02))


@pytest.mark.parametrize("n, x, expected", [
    ([1000, 100, 10], [100, 10, 1], (111 / 1110, 0.0)), ([5, 9], [0, 0], (0.0, 0.0)), ([5, 9], [5, 9], (1.0, 0.0)), ([5, 9], [5, 0], (5 / 14, np.inf)), ([], [], (0.0, 0.0)),
    ([10**9, 10**9], [10**6, 10**6 + 500], (0.00100025, 0.0)),
])
def test_limits_of_the_shrinkage(n, x, expected):
    found = shrinkage.fit_beta(np.array(n, float), np.array(x, float), np.ones(len(n)))
    assert found == (pytest.approx(expected[0]), expected[1])


def test_pauses_and_ties_of_visits(spark):
    at = dt.datetime(2024, 3, 31, 1, 0)  # the night on which many clocks change
    half = dt.timedelta(minutes=30)
    rows = [("a", at, "/y", 1, None), ("a", at, "/x", None, None), ("a", at + half, None, 2, False), ("a", at + 2 * half + dt.timedelta(microseconds=1), "/z", None, True), ("b", at, None, None, None)]
    table = spark.createDataFrame(rows, "user_id string, event_ts timestamp_ntz, page string, funnel_step int, converted boolean")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = sorted(map(tuple, visits.visit_sessions(table).collect()))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    last = rows[3][1]
    assert found == [("a", at, at + half, 3, "/x", None, 2, False), ("a", last, last, 1, "/z", "/z", None, True), ("b", at, at, 1, None, None, None, False)]


def test_abandoned_checkouts_do_not_depend_on_the_time_zone(spark):
    at = dt.datetime(2024, 1, 15, 12)
    table = spark.createDataFrame([("a", at, "/buy", 4, False)], "user_id string, event_ts timestamp_ntz, page string, funnel_step int, converted boolean")
    latest = int((at - dt.datetime(1970, 1, 1) + DAY).total_seconds()) * 1_000_000
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert [causes.abandoned_checkouts(table, latest - late).count() for late in (0, 1)] == [1, 0]
        finally:
            spark.conf.unset("spark.sql.session.timeZone")


def test_news_keeps_every_row_that_can_matter():
    """Rows in any order, with the state lost now and then, give the same progress as all rows at once."""

    def reached(rows):
        times, after = [], -1
        for k in range(1, 5):
            after = min((at for step, at in rows if step == k and at > after), default=None)
            if after is None:
                break
            times.append(after)
        return times

    for seed in range(300):
        rng = random.Random(seed)
        rows, log, times = [(rng.randint(1, 4), rng.randrange(12)) for _ in range(rng.randrange(25))], [], [progress.NEVER] * 4
        for a in range(0, len(rows), 3):
            if rng.random() < 0.3:
                times = [progress.NEVER] * 4
            log += progress.news(rows[a: a + 3], times)
        assert reached(log) == reached(rows)


def test_progress_drops_idle_users_and_counts_their_late_rows(spark):
    """The live state is one table without idle users; a user's late row still moves their progress after a restart."""
    root, pages = new_workspace(spark, "progress-test"), spark.createDataFrame([(k, f"/{k}", k, "s") for k in range(1, 5)], RAW_PAGES_SCHEMA)
    folders, start = jobs.StreamFolders(f"{root}/job"), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def land(*rows):
        """Rows (user, step, hour of the event, day of receipt), made up for the test."""
        spark.createDataFrame([(f"s{r}", user, f"/{step}", None, 9, False, False, f"2024-01-01 {hour:02}:00:00", None, 1, start + day * DAY)
                               for r, (user, step, hour, day) in enumerate(rows)], WEB_SESSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        out = progress.run_funnel_progress(jobs.session_stream(spark, f"{root}/landing"), pages, folders)
        return {r.user_id: (r.entered_ts.hour, r.furthest_step, r.reached_ts.hour) for r in out.collect()}

    def live(epoch):
        return {r.user_id: (r.t1, r.t2) for r in spark.read.parquet(f"{folders.table('funnel_progress_live')}/{epoch % 2}").collect()}

    assert land(("idle", 1, 5, 0), ("idle", 2, 4, 0), ("idle", 2, 9, 0), ("busy", 1, 3, 0)) == {"idle": (5, 2, 9), "busy": (3, 1, 3)}
    assert set(live(0)) == {"idle", "busy"}
    assert land(("busy", 2, 2, 30), ("busy", 1, 8, 30)) == {"idle": (5, 2, 9), "busy": (3, 1, 3)}
    assert set(live(1)) == {"busy"}
    assert land(("idle", 1, 3, 31), ("busy", 1, 1, 31)) == {"idle": (3, 2, 4), "busy": (1, 2, 2)}
    assert set(live(2)) == {"idle", "busy"}
