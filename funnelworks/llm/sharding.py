"""A uniform shuffle of a table larger than memory, written as equal shards.

First pass: records are scattered into buckets by a seeded hash, each small
enough for one task's memory. Second pass: every bucket is put into random order
by a Fisher-Yates shuffle. The buckets one after the other are one random order
of the whole table, which is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20
RUN = 1000  # copies of one record that a task deals out at a time


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for NULL) and 16 for the rest of the record."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def numbered_copies(rows: DataFrame, tasks: int) -> DataFrame:
    """Every record with its number among equal ones. They are counted and dealt out again in runs, so no task holds them all."""
    counted = rows.groupBy("record").agg(F.count("*").alias("copies"))
    runs = counted.select("record", "copies", F.explode(F.expr(f"sequence(0L, copies - 1, {RUN}L)")).alias("first"))
    return runs.repartition(tasks, "first", F.col("record").cast("string")) \
        .select("record", F.explode(F.expr(f"sequence(first, least(copies, first + {RUN}) - 1)")).alias("copy"))


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 29, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row in a random shard at a random place, with row counts at most one apart.

    Needs ``doc_id`` and ``text``. Returns all columns and shard (from 0) and slot
    (from 0 in each shard, without gaps); input columns of these names are
    replaced. The same table and seed give the same shuffle. Rows that share an id,
    NULL included, are spread by their texts, and many copies of one text by their number. With fewer rows than shards, some shards
    stay empty; an empty table returns no rows.
    """
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    sizes = docs.groupBy(key.alias("key")).agg(F.count("*").alias("n"), F.sum(record_size(F.col("text"))).alias("size"))
    # Keys whose rows alone overfill a bucket are fewer than the buckets.
    heavy = F.collect_list(F.when((F.col("n") > 1) & (F.col("size") > bucket_bytes), F.col("key")))
    rows, size, heavy = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0)), heavy).first()
    buckets = size // bucket_bytes + 1

    def bucket(hashed: Column) -> Column:
        return F.pmod(hashed, F.lit(buckets)).cast("int").alias("bucket")

    keyed = docs.select(key.alias("key"), F.struct(*own).alias("record"))
    scattered = keyed.where(~F.col("key").isin(heavy)).select(bucket(F.col("key")), "record") if heavy else keyed.select(bucket(F.col("key")), "record")
    if heavy:
        copies = numbered_copies(keyed.where(F.col("key").isin(heavy)), buckets)
        scattered = scattered.union(copies.select(bucket(F.xxhash64(F.col("record").cast("string"), "copy", F.lit(seed))), "record"))
    # One row per bucket: a few bytes for every bucket_bytes of input.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("bucket").agg(F.count("*").alias("n")).select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    # Sorted input makes the list, and so its shuffle, the same when a task is run again.
    gathered = scattered.repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "record.doc_id", "record.text") \
        .groupBy("bucket").agg(F.collect_list("record").alias("records"))
    shuffled = gathered.select("bucket", F.posexplode(F.shuffle("records", seed)).alias("nth", "record"))
    # A row's place in the whole order is start + nth. Shard s begins at the first place p with p * shards div rows = s.
    total = max(rows, 1)
    return shuffled.join(F.broadcast(starts) if buckets <= 1_000_000 else starts, "bucket") \
        .withColumn("place", F.col("start") + F.col("nth")) \
        .withColumn("shard", F.expr(f"int(place * {shards}L div {total}L)")) \
        .select("record.*", "shard", F.expr(f"place - (shard * {total}L + {shards - 1}L) div {shards}L").alias("slot"))
