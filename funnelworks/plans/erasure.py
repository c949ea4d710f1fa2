"""Erasing users who asked for deletion from the stored layers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from funnelworks.operators import gold
from funnelworks.operators.erasure import without_users
from funnelworks.plans.core import store_layer
from funnelworks.sources.storage import Workspace


def erase_users(requests: DataFrame, warehouse: str) -> DataFrame:
    """Delete users from bronze and silver sessions under ``warehouse`` and restate both gold tables.

    ``requests`` has a column user_id; repeats, NULLs and unknown users do no harm.
    A table's remaining rows are written aside first and then replace all of its
    files, so no file with erased rows stays; a table without such rows is left as it is. How many rows
    went from which table, and when, is added to ``erasures`` beside the tables.
    Rejected lines kept in quarantine are not searched. Returns the restated funnel metrics.
    """
    spark, space, counts = requests.sparkSession, Workspace(requests.sparkSession, "erasure"), []
    users = space.store(requests.select("user_id").dropna().distinct(), "users")
    for name in ("raw_sessions", "clean_sessions"):
        stored = spark.read.parquet(f"{warehouse}/{name}")
        kept = space.store(without_users(stored, users), name)
        counts.append((name, stored.count() - kept.count()))
        if counts[-1][1]:
            store_layer(kept, name, warehouse)
    silver, pages = (spark.read.parquet(f"{warehouse}/{name}") for name in ("clean_sessions", "clean_pages"))
    metrics = store_layer(gold.funnel_metrics(silver, pages), "gold_funnel_metrics", warehouse)
    store_layer(gold.device_metrics(silver), "gold_device_metrics", warehouse)
    now = _dt.datetime.now(_dt.timezone.utc)
    spark.createDataFrame([(now, *c) for c in counts], "erased_at timestamp, table_name string, rows_deleted long") \
        .coalesce(1).write.mode("append").parquet(f"{warehouse}/erasures")
    space.drop("users", "raw_sessions", "clean_sessions")
    return gold.in_funnel_order(metrics)
