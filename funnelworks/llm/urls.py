"""Judge URLs by a list of rules for hosts and paths.

A blocked Bloom filter of all listed prefixes sorts out URLs that no rule can
fit. What passes meets the list in an exact hash join, which removes the filter's
false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BITS = 16
MOST_BYTES = 64 << 20  # of the filter; a longer list only passes more false positives on to the join
WORDS = 8  # 64-bit words of a block; a key sets one bit in each


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"\A[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _bit(key: Column, word: int) -> Column:
    """The bit of a key in one word of its block."""
    return F.pmod(F.xxhash64(key, F.lit(word)), F.lit(64)).cast("int")


def bloom_words(keys: DataFrame, blocks: int) -> np.ndarray:
    """The filter of a column ``key`` of hashes, combined in Spark; its size is set beforehand."""
    bits = F.array(*[F.struct(F.lit(w).alias("word"), _bit(F.col("key"), w).alias("bit")) for w in range(WORDS)])
    words = keys.select(F.pmod("key", F.lit(blocks)).alias("block"), F.inline(bits)) \
        .groupBy((F.col("block") * WORDS + F.col("word")).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    out = np.zeros(blocks * WORDS, np.int64)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Verdict of the longest rule that fits each page's URL.

    Needs ``url``, and of the rules ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains, if the URL's path starts with the rule's. Returns all columns of
    ``pages`` and host, path, rule (host and path of the rule, or NULL) and verdict
    (``otherwise`` if no rule fits); input columns of these names are replaced. Of
    one rule listed with several verdicts, the last by name counts. Rules with NULLs
    are ignored. Repeated pages each return a row.
    """
    rules = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    # Only prefixes of the listed shapes can fit: so many labels of the host, so many characters of the path.
    shapes = rules.groupBy(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).count().collect()
    longest = max((s["length"] for s in shapes), default=0)
    keyed = F.xxhash64("host", "path").alias("key")
    blocks = min(MOST_BYTES // (8 * WORDS), sum(s["count"] for s in shapes) * KEY_BITS // (64 * WORDS) + 1)
    shared = pages.sparkSession.sparkContext.broadcast(bloom_words(rules.select(keyed), blocks))

    host, path = host_and_path(F.col("url"))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*own, host.alias("host"), path.alias("path")).withColumn("_head", F.left("path", F.lit(longest)))
    heads = split.select(F.col("host").alias("url_host"), "_head").distinct()
    fitting = [F.when((F.size("names") >= s["labels"]) & (F.length("_head") >= s["length"]),
                      F.struct(F.array_join(F.slice("names", -s["labels"], s["labels"]), ".").alias("host"), F.left("_head", F.lit(s["length"])).alias("path")))
               for s in shapes]
    prefixes = heads.withColumn("names", F.split("url_host", r"\.")) \
        .select("url_host", "_head", F.inline(F.array_compact(F.array(*fitting)) if fitting else F.expr("CAST(array() AS array<struct<host:string,path:string>>)")))
    tested = prefixes.select("*", keyed).select("*", F.pmod("key", F.lit(blocks)).alias("block"), F.array(*[_bit(F.col("key"), w) for w in range(WORDS)]).alias("bits"))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").flatten().to_numpy().reshape(-1, WORDS).astype(np.uint64)
            block = shared.value[batch.column("block").to_numpy()[:, None] * WORDS + np.arange(WORDS)]
            hits = pa.array(((block >> bits) & np.uint64(1)).all(axis=1))
            yield batch.select(["url_host", "_head", "host", "path"]).filter(hits)

    hits = tested.mapInArrow(possible, "url_host string, _head string, host string, path string").join(rules, ["host", "path"])
    rule = F.concat("host", "path")
    best = hits.groupBy("url_host", "_head").agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best"))
    judged = split.join(best.withColumnRenamed("url_host", "host"), ["host", "_head"], "left")
    return judged.select(*own, "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
