"""Estimates stay within their error bounds of exact answers on the sf0.01 tables, and a dominant user does not change the paths."""

from collections import Counter

from pyspark.sql import functions as F

from funnelworks.operators import delivery, funnel
from funnelworks.plans import analyses, inputs


def test_heavy_pages(spark, sf01):
    silver = inputs.silver(spark, sf01)
    exact = {r.page: r.sessions for r in delivery.page_traffic(silver).collect()}
    total = sum(exact.values())
    found = {r.page: r.sessions_estimate for r in analyses.approx_top_pages(spark, sf01).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(found)
    assert all(exact[p] >= 0.005 * total and abs(n - exact[p]) <= 0.005 * total for p, n in found.items())
    assert delivery.heavy_pages(silver.limit(0)).count() == 0


def test_daily_users(spark, sf01):
    exact = {r[0]: r[1] for r in inputs.silver(spark, sf01).where("event_ts IS NOT NULL").groupBy(F.to_date("event_ts")).agg(F.count_distinct("user_id")).collect()}
    found = {r[0]: r.users_estimate for r in analyses.approx_daily_users(spark, sf01).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - n) <= 0.05 * n for d, n in exact.items())


def test_users_per_step(spark, sf01):
    exact = {r[0]: r[1] for r in inputs.stepped(spark, sf01).where("funnel_step IS NOT NULL").groupBy("funnel_step").agg(F.count_distinct("user_id")).collect()}
    found = {r[0]: r.users_estimate for r in analyses.approx_users_per_step(spark, sf01).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[s] - n) <= 0.05 * n for s, n in exact.items())


def test_duration_quantiles(spark, sf01):
    values: dict = {}
    for r in inputs.silver(spark, sf01).where("duration_sec IS NOT NULL").select("device", "duration_sec").collect():
        values.setdefault(r.device, []).append(r.duration_sec)
    found = {r.device: r for r in analyses.approx_duration_quantiles(spark, sf01).collect()}
    assert {d: r.n for d, r in found.items()} == {d: len(v) for d, v in values.items()}
    for device, v in values.items():
        for q, got in zip((0.5, 0.9, 0.99), found[device][2:]):
            assert got in v
            assert sum(x < got for x in v) <= (q + 0.01) * len(v) and sum(x <= got for x in v) >= (q - 0.01) * len(v)


def test_top_paths_with_a_dominant_user(spark):
    # Made-up visits: user 0 holds most rows; the others share few paths.
    steps = {f"u{u}": [1 + (i * i + u % 3) % 4 for i in range(3000 if u == 0 else 1 + u % 5)] for u in range(60)}
    rows = [(u, f"{i:05}", step, i) for u, path in steps.items() for i, step in enumerate(path)]
    stepped = spark.createDataFrame(rows, "user_id string, session_id string, funnel_step int, at long") \
        .withColumn("event_ts", F.timestamp_seconds("at").cast("timestamp_ntz"))
    counts = Counter(">".join(str(s) for i, s in enumerate(path) if i == 0 or path[i - 1] != s) for path in steps.values())
    expected = sorted(counts.items(), key=lambda c: (-c[1], c[0]))
    for n in (3, 50):
        found = funnel.top_paths(stepped, n, chunks=7).collect()
        assert [tuple(r) for r in found] == [(i + 1, *c) for i, c in enumerate(expected[:n])]
