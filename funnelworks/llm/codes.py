"""Vector compression by product codes: each part of a vector becomes the number of its nearest codebook entry.

Parts are integers, so equal ones are common and all sums are exact. The distinct parts,
sorted by their components, form a trie: parts that begin alike share a path. A
depth-first walk carries the distances of that shared beginning to all entries along,
so they are added up once per path and not once per part. At a leaf the nearest entry
is known, and the part, times how often it occurs, goes into that entry's next mean.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.sources.storage import Workspace

SCALE = 1024
LARGEST = 2**27  # scaled components are held within this, so that squared distances fit in 64 bits
BLOCK = 4096  # parts walked at once


def usable(vector: str) -> Column:
    """True for vectors with finite components only, zero vectors included."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def scaled(vector: str) -> Column:
    """Components as integers: floor(1024 * x), which goes down also below zero."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each part's nearest entry; ties go to the lower number.

    ``parts`` must be sorted by their components. Sums stay exact: in 64-bit integers, or in
    doubles where these hold them, as they multiply faster.
    """
    reach = float(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * reach * reach * parts.shape[1] < 2**53 else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    best, far = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    squares = np.cumsum((entries * entries)[:, ::-1], axis=1)[:, ::-1]  # of each entry from a dimension on
    waiting = [(0, len(parts), 0, np.zeros(len(entries), kind))] if len(parts) else []
    while waiting:
        low, high, depth, shared = waiting.pop()
        if depth == parts.shape[1]:
            best[low:high], far[low:high] = shared.argmin(), shared.min()
            continue
        column = parts[low:high, depth]
        starts = low + np.concatenate([[0], np.flatnonzero(column[1:] != column[:-1]) + 1])
        ends = np.append(starts[1:], high)
        reached = shared + (parts[starts, depth][:, None] - entries[:, depth]) ** 2
        alone = np.flatnonzero(ends - starts == 1)
        if len(alone):  # nothing left to share: the rest of these parts at once, as |x|^2 - 2xy + |y|^2
            rest = parts[starts[alone], depth + 1:]
            total = reached[alone] + (rest * rest).sum(axis=1)[:, None] - 2 * rest @ entries[:, depth + 1:].T
            if depth + 1 < parts.shape[1]:
                total += squares[:, depth + 1]
            best[starts[alone]], far[starts[alone]] = total.argmin(axis=1), total.min(axis=1)
        waiting += [(int(starts[i]), int(ends[i]), depth + 1, reached[i]) for i in np.flatnonzero(ends - starts > 1)[::-1]]
    return best, far


@dataclass
class Codebooks:
    """Entries by part position, number and dimension."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in that order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(lists: pa.Array) -> np.ndarray:
    values = np.asarray(lists.flatten(), np.int64)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def train(vectors: DataFrame, space: Workspace, parts: int = 4, size: int = 256, rounds: int = 4) -> Codebooks:
    """Fit one codebook per part position to all vectors.

    ``vectors`` has ``id`` and ``vector`` (integers). The vector of the least id sets the length, which ``parts`` must
    divide; vectors of other lengths take no part. The ``size`` least ids
    give the first entries; with fewer vectors there are fewer entries. In every round each
    part goes to its nearest entry, which then becomes the mean of its parts, rounded
    down; an entry without parts stays. Distinct parts are counted once and stored sorted,
    so a round reads them without a shuffle. Only sums per entry come to the driver.
    """
    least = vectors.select(F.min_by(F.size("vector"), F.struct("id", "vector"))).first()[0]
    if not least:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    if least % parts:
        raise ValueError(f"vectors of {least} components cannot be cut into {parts} equal parts")
    vectors, width = vectors.where(F.size("vector") == least), least // parts
    first = _matrix(vectors.orderBy("id", "vector").limit(size).select("vector").toArrow().column("vector").combine_chunks())
    entries = first.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    cut = F.explode(F.array(*[F.struct(F.lit(p).alias("position"), F.slice("vector", p * width + 1, width).alias("part")) for p in range(parts)]))
    distinct = vectors.select(cut.alias("cut")).groupBy("cut.position", "cut.part").agg(F.count("*").alias("n"))
    stored = space.store(distinct.repartitionByRange("position", "part").sortWithinPartitions("position", "part"), "parts")

    for _ in range(rounds):
        sums, counts = _sums_by_entry(stored, entries)
        used = counts > 0
        entries[used] = sums[used] // counts[used][:, None]
    return Codebooks(entries)


def _sums_by_entry(stored: DataFrame, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts nearest to each entry. Every task adds up its own parts first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros(entries.shape[:2], np.int64)
        for batch in batches:
            positions, times = np.asarray(batch.column("position")), np.asarray(batch.column("n"))
            for p in np.unique(positions):
                rows = np.flatnonzero(positions == p)
                for some in np.array_split(rows, len(rows) // BLOCK + 1):
                    found = _matrix(batch.column("part").take(pa.array(some)))
                    best, _ = nearest_entries(found, entries[p])
                    np.add.at(sums[p], best, found * times[some][:, None])
                    np.add.at(counts[p], best, times[some])
        where = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(where), pa.array(counts.ravel()[where]), pa.array(list(sums.reshape(-1, sums.shape[2])[where]), pa.list_(pa.int64()))], ["entry", "n", "sums"])

    totals = stored.mapInArrow(add, "entry long, n long, sums array<long>").select("entry", "n", F.posexplode("sums").alias("dimension", "total")) \
        .groupBy("entry", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
    sums, counts = np.zeros((entries.shape[0] * entries.shape[1], entries.shape[2]), np.int64), np.zeros(entries.shape[0] * entries.shape[1], np.int64)
    entry = np.asarray(totals.column("entry"))
    sums[entry, np.asarray(totals.column("dimension"))] = np.asarray(totals.column("total"))
    counts[entry] = np.asarray(totals.column("n"))
    return sums.reshape(entries.shape), counts.reshape(entries.shape[:2])


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Every row of ``vectors`` with its ``code`` (one byte per part) and ``error``, the squared distance to what the code stands for.

    Columns of these names are replaced. Repeated vectors have equal codes. Both are NULL for vectors of another length than the codebooks'.
    """
    width = books.entries.shape[0] * books.entries.shape[2]
    keep = [c for c in vectors.columns if c.lower() not in ("code", "error")]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(low, BLOCK)
                fits = np.asarray(pc.equal(pc.list_value_length(rows.column("vector")), width if width else -1))
                whole = _matrix(rows.column("vector").filter(pa.array(fits)))
                numbers, error = np.zeros((len(whole), len(books.entries)), np.uint8), np.zeros(len(whole), np.int64)
                for p, part in enumerate(np.split(whole, len(books.entries), axis=1) if len(whole) else []):
                    order = np.lexsort(part.T[::-1])
                    best, far = nearest_entries(part[order], books.entries[p])
                    numbers[order, p] = best
                    error[order] += far
                place = pa.array(np.cumsum(fits) - 1, mask=~fits)
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in keep], pa.array([n.tobytes() for n in numbers], pa.binary()).take(place), pa.array(error).take(place)],
                                                 [*keep, "code", "error"])

    return vectors.select(*keep).mapInArrow(code, vectors.select(*keep).schema.add("code", "binary").add("error", "long"))
