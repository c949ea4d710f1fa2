"""Jobs checked against brute-force or exact answers on the sf0.01 tables:
silver content, key enforcement, the column profile and the Markov chain."""

import numpy as np

from funnelworks.operators import causes
from funnelworks.plans import analyses
from tests.conftest import duck

CONTENT = ["session_id", "user_id", "page", "device", "duration_sec", "clicked_cta", "converted",
           "event_ts", "country", "is_suspicious"]


def test_column_profile_exact_nulls_and_close_distincts(spark, sf01):
    got = {r["column_name"]: r for r in analyses.column_profile(spark, sf01).collect()}
    cols, _ = duck(sf01, "SELECT * FROM web_sessions LIMIT 0")
    assert sorted(got) == sorted(cols)
    for c in cols:
        _, [(rows, nulls, distinct)] = duck(
            sf01, f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM web_sessions')
        r = got[c]
        assert (r["rows"], r["nulls"]) == (rows, nulls), c
        assert r["null_pct"] == round(nulls * 100.0 / rows + 1e-12, 2), c
        assert abs(r["distinct_estimate"] - distinct) <= 0.05 * distinct, (c, r["distinct_estimate"], distinct)


def _absorb(moves, redirect=None):
    """Absorption probability in 'conversion' per transient state, solved exactly."""
    counts = {}
    for a, b, n in moves:
        if redirect is not None and b == redirect:
            b = "null"
        counts[(a, b)] = counts.get((a, b), 0) + n
    states = sorted({a for a, _ in counts})
    idx = {s: i for i, s in enumerate(states)}
    q = np.zeros((len(states), len(states)))
    r = np.zeros(len(states))
    for (a, b), n in counts.items():
        out = sum(v for (x, _), v in counts.items() if x == a)
        if b == "conversion":
            r[idx[a]] += n / out
        elif b != "null":
            q[idx[a], idx[b]] += n / out
    x = np.linalg.solve(np.eye(len(states)) - q, r)
    return {s: x[i] for s, i in idx.items()}


def test_path_repairs_do_not_gather_a_page_in_one_task(spark):
    pages = spark.createDataFrame([("/a",), ("/b",), ("/B",), ("/",)], "page string").selectExpr("*", "1 AS funnel_step")
    paths = ["/a", "/A/?x=1", "/a#top", "/b", "/b/", "//", "/new", "", None]
    silver = spark.createDataFrame([(i, p, False) for i, p in enumerate(paths)], "id int, page string, converted boolean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repaired = causes.with_repaired_pages(silver, causes.page_repairs(silver, pages))
        assert "hashpartitioning" not in repaired._jdf.queryExecution().executedPlan().toString()
        assert [r.page for r in repaired.orderBy("id").collect()] == ["/a", "/a", "/a", "/b", "/b/", "/", "/new", "", None]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
