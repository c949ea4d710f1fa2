"""Approximate nearest neighbours: a hierarchical navigable small-world graph per shard.

Near vectors share a shard: each goes to the nearest of some pivots, which are vectors
drawn from the table. Each shard's graph has layers of ever
fewer vectors; every vector keeps links to a few near and mutually distant ones.
A search walks from the top layer down, always towards the query. All layers are
stored as flat arrays, a fixed number of neighbours per vector. A query asks the shards of
its nearest pivots, all of them in a small table, and their results are merged by exact distance. So
a query costs the same whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINKS = 16  # neighbours per vector; twice as many on the lowest layer
BEAM, QUERY_BEAM = 64, 128  # candidates kept while building and while searching
SHARD_VECTORS = 8192
VISITS = 48  # pivots whose shards a query asks
MOST_PIVOTS = 1 << 16
QUERY_BLOCK = 20_000
BATCH = 512


@dataclass
class Layer:
    """Vectors on one layer, and for each a row of neighbours (-1 where there are fewer)."""

    nodes: np.ndarray
    links: np.ndarray


def _distances(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance of each query to the vectors in its row of ids."""
    difference = vectors[ids] - queries[:, None, :]
    return np.einsum("qnd,qnd->qn", difference, difference)


def _walk(vectors: np.ndarray, layer: Layer, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that each query reaches from its entry, nearest first; -1 where there are fewer."""
    row_of = np.full(len(vectors), -1)
    row_of[layer.nodes] = np.arange(len(layer.nodes))
    ids, far = np.full((len(queries), beam), -1), np.full((len(queries), beam), np.inf, vectors.dtype)
    ids[:, 0], far[:, 0] = entry, _distances(vectors, entry[:, None], queries)[:, 0]
    fresh, seen = ids >= 0, np.zeros((len(queries), len(vectors)), bool)
    seen[np.arange(len(queries)), entry] = True
    width = min(4, beam)
    live = np.arange(len(queries))
    while len(live):
        waiting = np.where(fresh[live], far[live], np.inf)
        pick = np.argpartition(waiting, width - 1, axis=1)[:, :width]
        ready = np.isfinite(np.take_along_axis(waiting, pick, 1))
        some = ready.any(axis=1)
        live, pick, ready = live[some], pick[some], ready[some]
        if not len(live):
            break
        fresh[live[:, None], pick] = False
        near = layer.links[row_of[ids[live[:, None], pick]]]
        near = np.sort(np.where(ready[:, :, None], near, -1).reshape(len(live), -1), axis=1)
        new = (near >= 0) & ~seen[live[:, None], near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[live[:, None], np.where(new, near, ids[live, :1])] = True
        far_new = np.where(new, _distances(vectors, np.where(new, near, 0), queries[live]), np.inf)
        all_ids, all_far = np.concatenate([ids[live], near], axis=1), np.concatenate([far[live], far_new], axis=1)
        all_fresh = np.concatenate([fresh[live], new], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[live], fresh[live] = np.take_along_axis(all_far, best, 1), np.take_along_axis(all_fresh, best, 1)
        ids[live] = np.where(np.isfinite(far[live]), np.take_along_axis(all_ids, best, 1), -1)
    return ids, far


def _choose(vectors: np.ndarray, ids: np.ndarray, far: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of each row's candidates (nearest first), skipping those nearer to one already chosen."""
    chosen, taken = np.full((len(ids), count), -1), np.zeros(len(ids), np.int64)
    nearest = np.full(ids.shape, np.inf, vectors.dtype)
    for c in range(ids.shape[1]):
        good = np.flatnonzero((ids[:, c] >= 0) & (taken < count) & (far[:, c] < nearest[:, c]))
        chosen[good, taken[good]] = ids[good, c]
        taken[good] += 1
        if c + 1 < ids.shape[1] and len(good):
            rest = np.maximum(ids[good, c + 1:], 0)
            nearest[good, c + 1:] = np.minimum(nearest[good, c + 1:], _distances(vectors, rest, vectors[ids[good, c]]))
    return chosen


def _ranked(vectors: np.ndarray, nodes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates of each node without itself, gaps and repeats, nearest first."""
    ids = np.sort(ids, axis=1)
    usable = (ids >= 0) & (ids != nodes[:, None])
    usable[:, 1:] &= ids[:, 1:] != ids[:, :-1]
    far = np.where(usable, _distances(vectors, np.maximum(ids, 0), vectors[nodes]), np.inf)
    order = np.argsort(far, axis=1)
    far = np.take_along_axis(far, order, 1)
    return np.where(np.isfinite(far), np.take_along_axis(ids, order, 1), -1), far


def _link(vectors: np.ndarray, layer: Layer, start: int, stop: int, found: np.ndarray) -> None:
    """Link the nodes of rows start to stop with the best of their candidates, in both directions."""
    nodes, count = layer.nodes[start:stop], layer.links.shape[1]
    layer.links[start:stop] = _choose(vectors, *_ranked(vectors, nodes, found), count)
    row_of = np.full(len(vectors), -1)
    row_of[layer.nodes] = np.arange(len(layer.nodes))
    source, target = np.repeat(nodes, count), layer.links[start:stop].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    hosts, first, many = np.unique(target, return_index=True, return_counts=True)
    back = np.full((len(hosts), many.max(initial=0)), -1)
    back[np.repeat(np.arange(len(hosts)), many), np.arange(len(target)) - np.repeat(first, many)] = source
    for a in range(0, len(hosts), BATCH):
        some = hosts[a: a + BATCH]
        ids, far = _ranked(vectors, some, np.concatenate([layer.links[row_of[some]], back[a: a + BATCH]], axis=1))
        layer.links[row_of[some]] = _choose(vectors, ids[:, : 2 * count], far[:, : 2 * count], count)


def _for_walking(vectors: np.ndarray) -> np.ndarray:
    """Vectors in single precision, where their squared distances neither overflow nor vanish in it."""
    sizes = np.abs(vectors[vectors != 0])
    fits = not len(sizes) or sizes.max() < 1e15 and sizes.min() > 1e-15
    return vectors.astype(np.float32) if fits else vectors


def build_graph(vectors: np.ndarray, seed: int = 5) -> list[Layer]:
    """Layers from the highest to the lowest, which holds every vector."""
    rng = np.random.default_rng(seed)
    height = (-np.log(1 - rng.random(len(vectors))) / np.log(LINKS)).astype(int)
    layers: list[Layer] = []
    for level in range(height.max(initial=0), -1, -1):
        nodes = np.flatnonzero(height >= level)
        layer = Layer(nodes, np.full((len(nodes), LINKS * (1 if level else 2)), -1))
        start = 0
        while start < len(nodes):
            stop = min(len(nodes), start + min(BATCH, max(start, 64)))
            own = nodes[start:stop]
            found = np.broadcast_to(own, (len(own), len(own)))
            if start:
                known = Layer(nodes[:start], layer.links[:start])
                entry = descend(vectors, layers, vectors[own])
                entry = np.where(np.isin(entry, known.nodes), entry, nodes[0])
                nearby = np.argsort(((vectors[own][:, None] - vectors[own][None]) ** 2).sum(axis=2), axis=1)[:, : LINKS + 1]
                found = np.concatenate([_walk(vectors, known, vectors[own], entry, BEAM)[0], own[nearby]], axis=1)
            _link(vectors, layer, start, stop, found)
            start = stop
        layers.append(layer)
    return layers


def descend(vectors: np.ndarray, layers: list[Layer], queries: np.ndarray) -> np.ndarray:
    """Where the walk through the upper layers ends for each query."""
    entry = np.full(len(queries), layers[0].nodes[0] if layers else 0)
    for layer in layers:
        entry = _walk(vectors, layer, queries, entry, 4)[0][:, 0]
    return entry


def usable(vector: str) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


INDEX_SCHEMA = "size int, pivot int, shard int, vectors binary, ids array<array<long>>, nodes array<array<int>>, links array<array<int>>"


def _matrix(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)


def draw_pivots(rows: DataFrame, shard_vectors: int) -> dict[int, np.ndarray]:
    """For each vector length, one vector in ``shard_vectors``, at least one and at most MOST_PIVOTS, chosen by hash."""
    drawn = F.row_number().over(Window.partitionBy("size").orderBy("hash", "vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.least(F.count("*") / shard_vectors + 1, F.lit(MOST_PIVOTS)).cast("int").alias("pivots"), F.count("*").alias("n"))
    # A few times as many hashes as pivots are looked at, so that copies leave enough different vectors.
    hashed = rows.select("vector", F.size("vector").alias("size"), F.xxhash64("vector").alias("hash")).join(F.broadcast(sizes), "size") \
        .where((F.col("hash").cast("double") / F.lit(2.0**64) + 0.5) * F.col("n") <= 4 * F.col("pivots") + 100).distinct()
    chosen = hashed.withColumn("nth", drawn).where("nth <= pivots").select("size", "vector").toArrow()
    found: dict[int, list] = {}
    for size, vector in zip(chosen.column("size").to_pylist(), chosen.column("vector").to_pylist()):
        found.setdefault(size, []).append(vector)
    return {size: np.array(vectors) for size, vectors in found.items()}


def nearest_pivots(rows: DataFrame, pivots: dict[int, np.ndarray], count: int) -> DataFrame:
    """Each row once for each of the ``count`` pivots nearest to its vector: its columns, size and pivot. Lengths without a pivot have pivot 0."""
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(pc.list_value_length(batch.column("vector")))
            for size in np.unique(lengths).tolist():
                found = shared.value.get(size, np.zeros((1, size)))
                scale = max(np.abs(found).max(initial=0), 1e-300)
                same = np.flatnonzero(lengths == size)
                for a in range(0, len(same), BATCH):
                    some = batch.take(pa.array(same[a: a + BATCH]))
                    vectors = np.clip(_matrix(some.column("vector")) / scale, -1e100, 1e100)
                    far = ((found / scale) ** 2).sum(axis=1) - 2 * vectors @ (found / scale).T
                    near = np.argsort(far, axis=1, kind="stable")[:, :count]
                    rows = some.take(pa.array(np.repeat(np.arange(len(some)), near.shape[1])))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(near.size, size, np.int32)), pa.array(near.ravel().astype(np.int32))], [*rows.schema.names, "size", "pivot"])

    return rows.mapInArrow(place, rows.select("*").schema.add("size", "integer").add("pivot", "integer"))


def build_index(rows: DataFrame, pivots: dict[int, np.ndarray], most: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: its vectors, their ids and the flat neighbour arrays of its layers.

    ``rows`` has id and vector (array of double, never NULL). Equal vectors stand in the graph
    once, with their ``most`` least ids; further copies can never be among the
    ``most`` nearest. Vectors of different length never share a shard, and a pivot with many
    vectors has several shards. An empty table has no shard.
    """
    least = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = rows.dropDuplicates(["id", "vector"]).withColumn("nth", least).where(F.col("nth") <= most) \
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    placed = nearest_pivots(distinct, pivots, 1)
    sizes = placed.groupBy("size", "pivot").agg((F.count("*") / (2 * shard_vectors) + 1).cast("int").alias("shards"))
    dealt = placed.join(F.broadcast(sizes), ["size", "pivot"]) \
        .select("size", "pivot", F.pmod(F.xxhash64("vector"), "shards").cast("int").alias("shard"), "vector", "ids", F.xxhash64("vector").alias("vector_order"))

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("vector_order", "ascending")])
        exact = _matrix(table.column("vector").combine_chunks())
        layers = build_graph(_for_walking(exact))
        row = {"size": key[0].as_py(), "pivot": key[1].as_py(), "shard": key[2].as_py(), "vectors": exact.tobytes(), "ids": table.column("ids").to_pylist(),
               "nodes": [x.nodes.tolist() for x in layers], "links": [x.links.ravel().tolist() for x in layers]}
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.list_(pa.int32())), pa.list_(pa.list_(pa.int32()))]
        return pa.Table.from_pylist([row], pa.schema(list(zip(row, kinds))))

    return dealt.groupBy("size", "pivot", "shard").applyInArrow(build, INDEX_SCHEMA)


def search(index: DataFrame, queries: DataFrame, pivots: dict[int, np.ndarray], k: int, visits: int = VISITS) -> DataFrame:
    """The ``k`` nearest ids to each query by Euclidean distance: query_id, rank (from 1), id, score.

    ``queries`` has query_id and vector. A query never finds its own id. Ties go to
    the smaller id. Every query asks the shards of its ``visits`` nearest pivots; queries go
    in blocks, so that a task holds one shard and one block. A query without any vector of its length finds nothing.
    """
    routed = nearest_pivots(queries.dropDuplicates(["query_id", "vector"]).select("query_id", "vector"), pivots, visits)
    shards = index.groupBy("size", "pivot").agg((F.max("shard") + 1).alias("shards"))
    fewest = max(1, min((len(p) for p in pivots.values()), default=1))
    blocks = queries.count() * min(visits, fewest) // (fewest * QUERY_BLOCK) + 1
    asked = routed.join(shards, ["size", "pivot"]).select("query_id", "vector", "size", "pivot", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                                                          F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def ask(asked: pa.Table, offered: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if len(asked) and len(offered):
            shard = offered.to_pylist()[0]
            exact = np.frombuffer(shard["vectors"]).reshape(-1, shard["size"])
            vectors, ids = _for_walking(exact), shard["ids"]
            layers = [Layer(np.array(n), np.array(x).reshape(len(n), -1)) for n, x in zip(shard["nodes"], shard["links"])]
            wanted = _matrix(asked.column("vector").combine_chunks())
            names = asked.column("query_id").to_pylist()
            for a in range(0, len(wanted), BATCH):
                some = wanted[a: a + BATCH]
                sought = some.astype(vectors.dtype)
                near, _ = _walk(vectors, layers[-1], sought, descend(vectors, layers[:-1], sought), max(QUERY_BEAM, 2 * k))
                score = np.sqrt(((exact[near] - some[:, None]) ** 2).sum(axis=2))
                for name, row, far in zip(names[a: a + BATCH], near, score):
                    hits = sorted((s, i) for s, n in zip(far.tolist(), row.tolist()) if n >= 0 for i in ids[n] if i != name)[:k]
                    out["query_id"] += [name] * len(hits)
                    out["id"] += [i for _, i in hits]
                    out["score"] += [s for s, _ in hits]
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    keys = ["size", "pivot", "shard", "block"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(ask, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
