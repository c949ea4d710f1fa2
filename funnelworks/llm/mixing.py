"""Mix sources to target weights that change over the course of training.

Every source has a weight schedule, a straight line from its weight at the start
to its weight at the end. The schedule's integral is the source's share of all
words; a source that would be repeated too often is held at its limit and the
rest goes to the others. Documents stand on their source's line of words, pass
after pass, and the inverse of the source's cumulative demand tells at what time
of the training each pass of each document is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.llm.columns import set_aside
from funnelworks.llm.sharding import numbered_copies

# Weight at the start and at the end of training, for the first, second and third source, then again.
SCHEDULES = ((7.0, 3.0), (2.0, 2.0), (0.5, 1.5))
BUCKET_ROWS = 20_000
RESULTS = ("mix_size", "mix_source_size", "mix_target", "mix_passes", "mix_times")


def word_count(text: Column) -> Column:
    """Number of words, which are runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _by_source(values: list[float]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col("nth") % len(values) + 1).cast("int"))


def targets(sources: DataFrame, schedules: tuple[tuple[float, float], ...] = SCHEDULES, most: float = 3.0) -> DataFrame:
    """Words to take from each source: its share of all words, at most ``most`` times its size.

    ``sources`` has one row each: source, mix_source_size. Sources take their
    schedules in code-point order, NULL last, starting over after the last one.
    What a full source cannot take is shared by weight among the others until
    none is above its limit: all others then get the same words per unit of weight,
    found here from running totals in the order in which sources fill up.
    """
    everything = Window.partitionBy()
    named = sources.withColumn("nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) \
        .withColumn("first_weight", _by_source([a for a, _ in schedules])).withColumn("last_weight", _by_source([b for _, b in schedules])) \
        .withColumn("weight", (F.col("first_weight") + F.col("last_weight")) / 2) \
        .withColumn("limit", F.col("mix_source_size") * most).withColumn("full_at", F.col("limit") / F.col("weight"))
    filling = Window.orderBy("full_at", "nth")
    fuller, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("mix_source_size").over(everything) - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))) / F.sum("weight").over(rest)
    return named.withColumn("level", level) \
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)) \
        .withColumn("mix_target", F.least("limit", F.col("weight") * F.coalesce("level", F.lit(float("inf"))))) \
        .select("source", "mix_source_size", "mix_target", "first_weight", "last_weight")


def _ordered(docs: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Every row with a random but repeatable place, ``mix_order``, and the number of buckets for them.

    Many rows of one id and text get different places by their number.
    """
    order = F.xxhash64("doc_id", "text", F.lit(seed))
    # Keys that alone overfill a bucket are fewer than the buckets.
    rows, many = docs.groupBy(order.alias("key")).agg(F.count("*").alias("n")) \
        .agg(F.coalesce(F.sum("n"), F.lit(0)), F.collect_list(F.when(F.col("n") > BUCKET_ROWS, F.col("key")))).first()
    buckets = rows // BUCKET_ROWS + 1
    if not many:
        return docs.withColumn("mix_order", order), buckets
    copies = numbered_copies(docs.where(order.isin(many)).select(F.struct(*docs.columns).alias("record")), buckets)
    return docs.where(~order.isin(many)).withColumn("mix_order", order) \
        .union(copies.select("record.*", F.xxhash64("record.doc_id", "record.text", "copy", F.lit(seed)))), buckets


def mix(docs: DataFrame, schedules: tuple[tuple[float, float], ...] = SCHEDULES, most: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document is taken, and when.

    Needs ``doc_id``, ``text`` and ``source``. Returns every row with all its
    columns and mix_size (words), mix_source_size, mix_target (words wanted of its
    source), mix_passes (how often it is taken, 0 to ``most`` rounded up) and
    mix_times (when, from 0 to 1). Input columns of these names are replaced. A
    source's words taken differ from its target by less than its longest
    document. Documents of a source come in the order of a seeded hash of their
    id and text, so reruns agree, also where ids are NULL or repeated. A source without words is not taken. Repeated rows count
    and are taken each by itself. An empty table returns no rows.
    """
    # A source's words before each document: totals of hashed buckets first, then a running sum within the bucket,
    # so that no task holds a whole source.
    docs, back = set_aside(docs.select(*[c for c in docs.columns if c.lower() not in RESULTS]), "doc_id", "text", "source")
    ordered, buckets = _ordered(docs, seed)
    placed = ordered.withColumns({
        "mix_size": word_count(F.col("text")),
        "mix_bucket": F.floor((F.col("mix_order").cast("double") / F.lit(2.0**64) + 0.5) * buckets),
        "mix_key": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
    })
    totals = placed.groupBy("mix_key", "source", "mix_bucket").agg(F.sum("mix_size").alias("words"))
    before = Window.partitionBy("mix_key").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("mix_key", "mix_bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("mix_start"))
    wanted = targets(totals.groupBy("mix_key", "source").agg(F.sum("words").alias("mix_source_size")), schedules, most) \
        .withColumn("mix_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    starts = starts.join(wanted, "mix_key")

    running = F.sum("mix_size").over(Window.partitionBy("mix_key", "mix_bucket").orderBy("mix_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    lined = placed.join(starts, ["mix_key", "mix_bucket"]).withColumn("middle", F.col("mix_start") + running - F.col("mix_size") / 2)
    passes = F.when(F.col("mix_source_size") > 0, F.greatest(F.lit(0), F.ceil((F.col("mix_target") - F.col("middle")) / F.col("mix_source_size")))).otherwise(0).cast("int")

    def due(nth: Column) -> Column:
        """The time by which the schedule has asked for the words before this pass: the root of a quadratic."""
        first, last = F.col("first_weight"), F.col("last_weight")
        share = F.least(F.lit(1.0), (nth * F.col("mix_source_size") + F.col("middle")) / F.col("mix_target"))
        return share * (first + last) / (first + F.sqrt(first * first + (last - first) * (first + last) * share))

    times = F.when(F.col("mix_passes") > 0, F.transform(F.sequence(F.lit(0), F.col("mix_passes") - 1), due)).otherwise(F.array().cast("array<double>"))
    return lined.withColumn("mix_passes", passes).withColumn("mix_times", times).select(*back, *RESULTS)


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is taken, sorted by that time over all partitions, with the document's own columns."""
    docs, back = set_aside(mixed.select(*[c for c in mixed.columns if c not in RESULTS[:-1]]), "doc_id", "mix_times")
    taken = docs.withColumn("mix_times", F.explode("mix_times"))
    return taken.repartitionByRange("mix_times", "doc_id").sortWithinPartitions("mix_times", "doc_id").select(*back).drop("mix_times")
