"""Load-by-load refresh of gold funnel metrics.

Each load takes the delivered rows of one or more batches and appends them as a
load of its own: their silver rows, and per batch and page their additive
partials (counts and sums). A batch delivered again thus stands in several
loads, and its newest one counts, so a replay replaces its batch without
touching any other file. Gold is rebuilt from the partials of the newest loads,
joined to the current clean pages; means and rates are divided only at that last
step, so the result equals a one-run rebuild to the last digit.

Files grow with loads, whatever number of batches these hold. ``compact`` writes
the newest state as one load, after which readers leave all earlier ones alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators import gold
from funnelworks.operators.joins import bounded_broadcast
from funnelworks.operators.silver import clean_sessions
from funnelworks.sources.storage import list_folder
from funnelworks.sources.tables import WEB_SESSIONS_SCHEMA, conform

SILVER, PARTIALS = "silver_loads", "page_partial_loads"
MERGED = "merged"  # marks a load that holds the state of all loads before it


def _loads(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    """Number and folder name of every complete load, ascending. A load is complete once its partials are."""
    names = [n for n in list_folder(spark, f"{store}/{PARTIALS}") if list_folder(spark, f"{store}/{PARTIALS}/{n}", "_SUCCESS")]
    return sorted((int(n.split("-")[1]), n) for n in names)


def current_loads(spark: SparkSession, store: str) -> list[str]:
    """The folders that hold the current state: the last merged load and all that came after it."""
    names = [n for _, n in _loads(spark, store)]
    merged = [i for i, n in enumerate(names) if n.endswith(MERGED)]
    return names[merged[-1]:] if merged else names


def _newest(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Rows of one stored table whose batch was not delivered again in a later load."""

    def read(table: str) -> DataFrame:
        paths = [f"{store}/{table}/{n}" for n in current_loads(spark, store)]
        number = F.regexp_extract("_metadata.file_path", rf"/{table}/load-(\d+)", 1).cast("long")
        return spark.read.parquet(*paths).withColumn("load", number)

    newest = read(PARTIALS).groupBy("batch_id").agg(F.max("load").alias("load"))
    return read(table).join(bounded_broadcast(newest), ["batch_id", "load"], "left_semi").drop("load")


def _append(silver: DataFrame, batches: DataFrame, store: str, mark: str = "delivered") -> None:
    """Store silver rows and then their partials as the next load. A half-written load is never read."""
    spark = silver.sparkSession
    known = _loads(spark, store)
    name = f"load-{(known[-1][0] if known else 0) + 1:09d}-{mark}"
    silver.write.mode("overwrite").parquet(f"{store}/{SILVER}/{name}")
    stored = spark.read.schema(silver.schema).parquet(f"{store}/{SILVER}/{name}")
    # Each batch has at least this one row, so that it replaces its earlier load even where it brings no session.
    parts = gold.partials(stored.unionByName(batches, allowMissingColumns=True), "batch_id", "page")
    parts.coalesce(1 + len(silver.inputFiles()) // 64).write.mode("overwrite").parquet(f"{store}/{PARTIALS}/{name}")


def load_batches(delivered: DataFrame, store: str, loaded_at: _dt.datetime | None = None) -> None:
    """Clean the delivered rows and let them replace whatever their batches held before.

    One load time serves the load. A delivered batch without any keyed row replaces
    its earlier load with nothing. One load at a time may write to a store.
    """
    loaded_at = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    silver = clean_sessions(conform(delivered, WEB_SESSIONS_SCHEMA), loaded_at=loaded_at, carry=("batch_id",))
    _append(silver, delivered.select(F.col("batch_id").cast("bigint").alias("batch_id")).distinct(), store)


def compact(spark: SparkSession, store: str) -> list[str]:
    """Write the newest state of every batch as one load. Returns the folders no longer read, for the storage to expire."""
    before = current_loads(spark, store)
    _append(silver_from_store(spark, store), _newest(spark, store, PARTIALS).select("batch_id").distinct(), store, MERGED)
    return [f"{store}/{table}/{n}" for n in before for table in (SILVER, PARTIALS)]


def silver_from_store(spark: SparkSession, store: str) -> DataFrame:
    """The silver rows of every batch's newest load."""
    return _newest(spark, store, SILVER)


def gold_from_store(store: str, pages: DataFrame) -> DataFrame:
    """Gold funnel metrics from every batch's newest partials and the current clean pages."""
    parts = gold.merge_partials(_newest(pages.sparkSession, store, PARTIALS).where("session_count > 0"), "page")
    return gold.in_funnel_order(gold.funnel_metrics_from_partials(parts, pages))
