"""Near-duplicate texts by SimHash, with pigeonring filtering of the candidates.

Two 64-bit fingerprints that differ in at most K bits, cut into K + 1 equal
segments laid on a ring, always have a segment from which every chain of
consecutive segments stays within its share of the differences: the first l
segments differ in at most l * K / (K + 1) bits. So the first segment of the
chain is equal and the second differs in one bit at most. Fingerprints meet only
when they share such a pair of segments (with one bit masked out), the third
segment prunes further, and the full distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.components import components
from funnelworks.sources.storage import Workspace

SEED = 42
BITS = 64


def shingle_hashes(text: str, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words, A-Z lower-cased, joined by one space; of all words if there are fewer."""
    words = text.encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a: b - 1], SEED) for a, b in zip(starts, ends[min(size, len(words)) - 1:])]


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the 64-bit fingerprint of its text: a bit is set if it is in over half the shingle hashes.

    Repeated shingles count each time. A NULL text or one without words has fingerprint 0.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows, np.uint64)
            for row, text in enumerate(batch.column("text")):
                hashes = np.array(shingle_hashes(text.as_py() or "", shingle), np.uint64)
                if len(hashes):
                    votes = np.zeros(BITS, np.int64)
                    for at in range(0, len(hashes), 1 << 16):
                        votes += np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                    out[row] = np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, fingerprint long")


def _segments(distance: int) -> tuple[int, list[int], list[int]]:
    """Number of segments, and the first bit and width of each."""
    count = distance + 1
    starts = [BITS * i // count for i in range(count + 1)]
    return count, starts[:-1], [b - a for a, b in zip(starts, starts[1:])]


def _mask(start: int, width: int) -> int:
    return ((1 << width) - 1) << start


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def chain_keys(prints: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint under every key that a partner within ``distance`` bits may share.

    A key is the chain's start, and its first two segments with one bit of the second masked out.
    """
    count, starts, widths = _segments(distance)
    if count == 1:
        return prints.select(F.lit(0).alias("chain"), F.col("fingerprint").alias("key"), "fingerprint")
    # One pair of equal segments is enough where two share less than one difference.
    keys = []
    for i in range(count):
        j = (i + 1) % count
        pair = _mask(starts[i], widths[i]) | _mask(starts[j], widths[j])
        drops = [1 << b for b in range(starts[j], starts[j] + widths[j])] if 2 * distance >= count else [0]
        keys += [F.struct(F.lit(i * BITS + n).alias("chain"), F.col("fingerprint").bitwiseAND(F.lit(_signed(pair & ~drop))).alias("key"))
                 for n, drop in enumerate(drops)]
    return prints.select("fingerprint", F.inline(F.array(*keys))).select("chain", "key", "fingerprint")


def link_run(prints: np.ndarray, chain: int, distance: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one key: a spanning forest, not all pairs.

    Reached fingerprints leave the search, so a dense group costs few passes over it.
    """
    count, starts, widths = _segments(distance)
    ring = [(chain // BITS + k) % count for k in range(min(3, count))]
    third = np.uint64(sum(_mask(starts[s], widths[s]) for s in ring))
    budget = 3 * distance // count
    left, links = prints, []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            one = frontier.pop()
            differ = left ^ one
            near = np.bitwise_count(differ & third) <= budget
            near[near] = np.bitwise_count(differ[near]) <= distance
            links += [(int(one), int(other)) for other in left[near]]
            frontier += list(left[near])
            left = left[~near]
    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``distance`` bits of each other."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, t) for t in (np.int32, np.int64, np.int64)]

        def linked(chain: np.ndarray, key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            edge = np.flatnonzero((np.diff(key) != 0) | (np.diff(chain) != 0)) + 1
            starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(key)]])
            several = np.flatnonzero(ends - starts > 1)
            links = [x for a, b in zip(starts[several], ends[several]) for x in link_run(prints[a:b].view(np.uint64), int(chain[a]), distance)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            # The last key may go on in the next batch.
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            held = [r[cut:] for r in rows]
            if cut:
                yield linked(*[r[:cut] for r in rows])
        if len(held[0]):
            yield linked(*held)

    keyed = chain_keys(prints, distance).repartition("chain", "key").sortWithinPartitions("chain", "key")
    return keyed.mapInArrow(runs, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, space: Workspace, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Needs ``doc_id`` and ``text``. Returns every input row's doc_id, its
    fingerprint (long) and component_id, the least doc_id of its group. Texts
    without words share fingerprint 0 and link like any other. Repeated rows each
    return a row; a NULL doc_id takes part, and is never a component_id while its
    group has another. Copies share a fingerprint and are counted once before any
    comparison. An empty table returns no rows.
    """
    prints = space.store(fingerprints(docs, shingle), "prints")
    distinct = space.store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    groups = components(near_links(distinct.select("fingerprint"), distance), space)
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    roots = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(roots, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
