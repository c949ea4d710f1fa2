"""Small hand-made inputs with literal answers: JSON files to gold, line and time forms, replays and stored tables.

All sessions, pages and broken lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from funnelworks.functions import parse_event_ts
from funnelworks.operators import gold, incremental, quality
from funnelworks.operators.silver import clean_pages, clean_sessions
from funnelworks.plans import analyses, core
from funnelworks.plans.erasure import erase_users
from funnelworks.sources.storage import Workspace, upsert
from funnelworks.sources.tables import RAW_PAGES_SCHEMA, RAW_SESSIONS_SCHEMA, WEB_SESSIONS_SCHEMA


def session(n, page="/", device="Mobile", seconds=10, click=True, sale=False, ts="2024-01-15 10:00:00", **more):
    return {"session_id": f"s{n}", "user_id": f"u{n}", "page": page, "device": device, "duration_sec": seconds,
            "clicked_cta": click, "converted": sale, "ts": ts, "country": "us"} | more


SESSIONS = [session(1), session(2, seconds=15, sale=True), session(3, "/buy", " mobile ", 9000, click=False), session(4, "/lost", "desktop", -1, ts="never"), session(5, seconds=2, click=None)]
PAGES = [{"page_id": 1, "page": "/", "funnel_step": 1, "step_name": " Arrive "}, {"page_id": 2, "page": "/buy", "funnel_step": 4, "step_name": "Checkout"}, {"page_id": None, "page": "/lost", "funnel_step": 2, "step_name": "Old"}]


def test_gold_and_quality_answers(spark):
    raw = spark.createDataFrame([tuple(s[f.name] for f in RAW_SESSIONS_SCHEMA) for s in [*SESSIONS, session(7, session_id=None)]], RAW_SESSIONS_SCHEMA)
    pages = clean_pages(spark.createDataFrame([tuple(p.values()) for p in PAGES], RAW_PAGES_SCHEMA))
    report = {r.dq_check: r.pct for r in quality.quality_report(raw, pages).collect()}
    assert report == {"null session_id rate": 16.67, "invalid duration_sec rate": 33.33, "unparseable timestamp rate": 16.67, "orphaned sessions (no page match)": 20.0}
    devices = [tuple(r) for r in gold.by_volume(gold.device_metrics(clean_sessions(raw))).collect()]
    assert devices == [("mobile", 4, 9.0, 50.0, 25.0), ("desktop", 1, None, 100.0, 0.0)]


def test_time_forms(spark):
    at = dt.datetime
    forms = {
        "2024-01-15 10:02:03": at(2024, 1, 15, 10, 2, 3), "2024-1-5T1:2": at(2024, 1, 5, 1, 2), "2024/01/15": at(2024, 1, 15), "2024-01-15": at(2024, 1, 15),
        "2024-01-15T10:02:03Z": at(2024, 1, 15, 10, 2, 3), "2024-01-15 10:02:03.25+19:00": at(2024, 1, 15, 10, 2, 3, 250000), "2024-01-15 10:02-05:30": at(2024, 1, 15, 10, 2),
        "2024-02-30 10:00:00": None, "2024-01-15 24:00:00": None, "2024-01-15 10:60": None, "2024-01": None, "15/01/2024": None, "1705312800": None, "": None, "null": None,
        "2024-01-15\n": None, " 2024-01-15": None, "2024-01-15Z": None, "2024-01-15 10:02:03 UTC": None, "24-01-15": None, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in forms], "ts string").select("ts", parse_event_ts(F.col("ts")).alias("at")).collect()
    assert {r.ts: r["at"] for r in rows} == forms


def delivered(spark, rows):
    return spark.createDataFrame([tuple(s[f.name] for f in RAW_SESSIONS_SCHEMA) + (batch, dt.datetime(2024, 1, 15)) for batch, s in rows], WEB_SESSIONS_SCHEMA)


def test_replayed_batches_replace_their_earlier_load(spark, tmp_path):
    store, pages = str(tmp_path), clean_pages(spark.createDataFrame([tuple(p.values()) for p in PAGES], RAW_PAGES_SCHEMA))

    def counts():
        return {r.page: r.session_count for r in incremental.gold_from_store(store, pages).collect()}

    incremental.load_batches(delivered(spark, [(2, session(3, "/buy")), (2, session(4))]), store)
    incremental.load_batches(delivered(spark, [(1, session(1)), (1, session(2))]), store)
    assert counts() == {"/": 3, "/buy": 1}
    incremental.load_batches(delivered(spark, [(2, session(3, "/lost"))]), store)
    assert counts() == {"/": 2, "/lost": 1}
    incremental.load_batches(delivered(spark, [(1, session(1, user_id=None))]), store)
    assert counts() == {"/lost": 1}
    assert len(incremental.current_loads(spark, store)) == 4
    assert len(incremental.compact(spark, store)) == 8
    assert counts() == {"/lost": 1} and len(incremental.current_loads(spark, store)) == 1
    incremental.load_batches(delivered(spark, [(1, session(1)), (3, session(5))]), store)
    assert counts() == {"/": 2, "/lost": 1}
    assert sorted((r.batch_id, r.session_id) for r in incremental.silver_from_store(spark, store).collect()) == [(1, "s1"), (2, "s3"), (3, "s5")]


def test_daily_rerun_replaces_only_its_days(spark, sf001, tmp_path):
    first = analyses.funnel_metrics_daily(spark, sf001, str(tmp_path)).collect()
    again = analyses.funnel_metrics_daily(spark, sf001, str(tmp_path), "2024-02-01", "2024-02-10").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_daily_rerun_clears_a_day_without_sessions(spark, tmp_path):
    def run(rows, *days):
        spark.createDataFrame([tuple(s[f.name] for f in RAW_SESSIONS_SCHEMA) for s in rows], RAW_SESSIONS_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/web_sessions.parquet")
        return {(str(r.event_date), r.page): r.session_count for r in analyses.funnel_metrics_daily(spark, str(tmp_path), f"{tmp_path}/w", *days).collect()}

    spark.createDataFrame([tuple(p.values()) for p in PAGES], RAW_PAGES_SCHEMA).write.parquet(f"{tmp_path}/funnel_pages.parquet")
    early, late = session(1, ts="2024-01-15 10:00:00"), session(2, ts="2024-01-17 10:00:00")
    assert run([early, late]) == {("2024-01-15", "/"): 1, ("2024-01-17", "/"): 1}
    assert run([late, late], "2024-01-15", "2024-01-16") == {("2024-01-17", "/"): 1}


def test_upsert_keeps_other_keys(spark, tmp_path):
    for rows in ([("a", 1), ("b", 1)], [("b", 2), ("c", 2)]):
        found = upsert(spark.createDataFrame(rows, "k string, n int"), f"{tmp_path}/t", "k", Workspace(spark, "test"))
    assert sorted(map(tuple, found.collect())) == [("a", 1), ("b", 2), ("c", 2)]


def test_erased_users_leave_every_layer(spark, tmp_path):
    sessions = [session(1), session(1, "/buy"), session(2), session(2), session(3, user_id=None)]
    raw = spark.createDataFrame([tuple(s[f.name] for f in RAW_SESSIONS_SCHEMA) for s in sessions], RAW_SESSIONS_SCHEMA)
    core.rebuild_layers(raw, spark.createDataFrame([tuple(p.values()) for p in PAGES], RAW_PAGES_SCHEMA), str(tmp_path))
    requests = spark.createDataFrame([("u1",), ("u1",), ("nobody",), (None,)], "user_id string")
    for _ in range(2):
        assert [(r.page, r.session_count) for r in erase_users(requests, str(tmp_path)).collect()] == [("/", 2)]
        for table, users in (("raw_sessions", ["None", "u2", "u2"]), ("clean_sessions", ["u2", "u2"])):
            assert sorted(str(r.user_id) for r in spark.read.parquet(f"{tmp_path}/{table}").collect()) == users
            assert spark.table(f"{core.NAMESPACE}.{table}").count() == len(users)
    deleted = spark.read.parquet(f"{tmp_path}/erasures").groupBy("table_name").agg(F.sum("rows_deleted"), F.count("*")).collect()
    assert sorted(map(tuple, deleted)) == [("clean_sessions", 2, 2), ("raw_sessions", 2, 2)]
