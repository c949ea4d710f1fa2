"""Ordered neighbours within a key, without putting a whole key in one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to a
single task; one visitor (an uptime monitor) can hold a large share of all
rows. Here rows are first range-partitioned on (key, order columns), so a hot
key's rows are cut into several contiguous chunks of bounded size. ``lag``
then runs within (chunk, key), and the first row of each chunk takes its
predecessor from the last row of the key's previous chunk, found in a small
table with one row per (chunk, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_chunks(df: DataFrame, key: str, order: list[str], chunks: int | None = None) -> DataFrame:
    """Range-partition on (key, *order) and tag each row with its chunk number.

    Chunk numbers follow the range order, so a key's chunks are consecutive.
    The tagged rows are written as Parquet to a fresh folder under the shared
    folder and read back: later branches of a plan would otherwise re-run the
    range sampling and could cut the rows at different bounds. The stored
    copy also survives the loss of executors, and columnar files read back
    faster than a row checkpoint.
    """
    from funnelworks.sources.storage import new_workspace

    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_workspace(spark, "ordered-chunks")
    df.repartitionByRange(n, key, *order).withColumn("_chunk", F.spark_partition_id()) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str],
                  chunks: int | None = None) -> DataFrame:
    """Every row with its predecessor's ``values`` as ``prev_<name>`` within ``key``.

    Rows are ordered by ``order``; rows equal on ``order`` are ordered
    arbitrarily. The first row of a key has NULL predecessors; ``_first`` is
    true on it. Row count and values are unchanged.
    """
    c = ordered_chunks(df, key, order, chunks)
    w = Window.partitionBy("_chunk", key).orderBy(*order)
    local = c.select(
        *df.columns, "_chunk",
        F.row_number().over(w).alias("_pos"),
        *[F.lag(v).over(w).alias(f"prev_{v}") for v in values],
    )
    ordering = F.struct(*order)
    ends = c.groupBy("_chunk", key).agg(F.max_by(F.struct(*values), ordering).alias("_last"))
    wk = Window.partitionBy(key).orderBy("_chunk")
    boundary = ends.select("_chunk", key, F.lag("_last").over(wk).alias("_before"))
    firsts = (local.where(F.col("_pos") == 1).drop(*[f"prev_{v}" for v in values])
              .join(boundary, on=["_chunk", key], how="left")
              .select(*df.columns, "_chunk",
                      *[F.col(f"_before.{v}").alias(f"prev_{v}") for v in values],
                      F.col("_before").isNull().alias("_first")))
    rest = (local.where(F.col("_pos") > 1).drop("_pos")
            .withColumn("_first", F.lit(False)))
    return rest.unionByName(firsts)


def pair_counts(df: DataFrame, key: str, order: list[str], value: str,
                chunks: int | None = None) -> DataFrame:
    """Counts of (previous value, value) over consecutive rows of each key.

    Pairs inside a chunk are counted where they are; the pair across a chunk's
    start comes from one row per (chunk, key) with its first and last value.
    ``value`` must be among the order columns, so that ties do not matter.
    """
    c = ordered_chunks(df, key, order, chunks)
    w = Window.partitionBy("_chunk", key).orderBy(*order)
    inside = c.select(F.row_number().over(w).alias("_pos"), F.lag(value).over(w).alias("_from"), F.col(value).alias("_to")) \
        .where("_pos > 1").select("_from", "_to")
    ordering = F.struct(*order)
    ends = c.groupBy("_chunk", key).agg(F.min(ordering).alias("_first"), F.max(ordering).alias("_last"))
    wk = Window.partitionBy(key).orderBy("_chunk")
    across = ends.select(F.lag("_last").over(wk).alias("_before"), "_first").where("_before IS NOT NULL") \
        .select(F.col(f"_before.{value}").alias("_from"), F.col(f"_first.{value}").alias("_to"))
    return inside.unionByName(across).groupBy(F.col("_from").alias(f"from_{value}"), F.col("_to").alias(f"to_{value}")) \
        .agg(F.count(F.lit(1)).alias("n"))


def with_history(df: DataFrame, key: str, order: list[str], value: str, depth: int,
                 chunks: int | None = None) -> DataFrame:
    """Every row with its ``depth`` preceding values within ``key``, oldest first, as ``history``.

    The first rows of a key have shorter histories. ``value`` must never be NULL, and
    be among the order columns, so that ties do not matter. Only the first ``depth`` rows of a chunk look
    beyond it, into the last values of the key's chunks before.
    """
    c = ordered_chunks(df, key, order, chunks)
    w = Window.partitionBy("_chunk", key).orderBy(*order)
    local = c.select("*", F.row_number().over(w).alias("_pos"), F.collect_list(value).over(w.rowsBetween(-depth, -1)).alias("_own"))
    tails = local.groupBy("_chunk", key).agg(F.max_by(F.concat("_own", F.array(value)), "_pos").alias("_tail"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(-depth, -1)
    before = tails.select("_chunk", key, F.flatten(F.collect_list("_tail").over(earlier)).alias("_before"))
    whole = F.when(F.col("_pos") > depth, F.col("_own")).otherwise(F.concat("_before", "_own"))
    return local.join(before, ["_chunk", key]).withColumn("history", F.slice(whole, F.greatest(F.size(whole) - depth, F.lit(0)) + 1, depth)) \
        .select(*df.columns, "history")
