"""Text quality from document statistics, by a kernel ridge fit on random Fourier features.

Each text is described by about twenty numbers on its words, characters and lines. A
Gaussian kernel on these is approximated by the cosines of random projections, so a
linear fit on the cosines learns curved borders. The fit needs only sums over all
documents (the normal equations), which every task adds up by itself. Isotonic
regression on documents not used in the fit turns its scores into shares of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelworks.llm import words as W

FEATURES = 512  # random projections
PARTS = 16  # tasks, and so matrices, of the normal equations
MARKS = np.zeros(256, bool)
MARKS[[i for i in range(0x21, 0x7F) if not chr(i).isalnum()]] = True
ENDS = np.zeros(256, bool)
ENDS[[ord(c) for c in ".,:;?"]] = True
KINDS = {
    "upper": np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1)), "digit": np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1)),
    "mark": MARKS & ~ENDS, "end": ENDS, "other": np.arange(256) >= 0x80, "line": np.arange(256) == 0x0A,
}


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _sum_by(text: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(text, values, texts)


def describe(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; NULL and empty texts have zeros throughout."""
    words = W.split(texts)
    n, text, length = len(words.counts()), words.text_of(), words.end - words.start
    counts, bytes_ = words.counts(), np.diff(words.bounds)
    byte_text = np.repeat(np.arange(n), bytes_)
    columns = [np.log1p(counts), np.log1p(bytes_) - np.log1p(counts)]
    columns += [_share(_sum_by(byte_text, kind[words.data], n), bytes_) for kind in KINDS.values()]

    keys = words.hashes()
    inner = text[1:] == text[:-1]
    repeats = inner & (keys[1:] == keys[:-1])
    _, first, which = W.distinct(W.mix(keys ^ (text.astype(np.uint64) + W.GOLDEN)))  # words told apart by text
    often = np.bincount(which)
    most = np.zeros(n)
    np.maximum.at(most, text[first], often)
    lead, tail = words.data[words.start], words.data[words.end - 1]
    mean = _share(_sum_by(text, length, n), counts)
    columns += [
        _share(_sum_by(text[1:], repeats, n), counts), _share(_sum_by(text[first], np.ones(len(first)), n), counts), _share(most, counts),
        _share(_sum_by(text, length == 1, n), counts), _share(_sum_by(text, length > 20, n), counts), np.sqrt(_share(_sum_by(text, (length - mean[text]) ** 2.0, n), counts)),
        _share(_sum_by(text, KINDS["upper"][lead], n), counts), _share(_sum_by(text, KINDS["upper"][tail], n), counts),
        _share(_sum_by(text, KINDS["mark"][tail], n), counts), _share(_sum_by(text, ENDS[tail], n), counts), _share(_sum_by(text, ~W.LETTER[lead] & (lead < 0x80), n), counts),
    ]
    return np.stack(columns, axis=1)


def statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and ``statistics``, an array of numbers on each whole text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text"):
                found = describe(rows.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in keep], lists], [*keep, "statistics"])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(read, docs.select(*keep).schema.add("statistics", T.ArrayType(T.DoubleType())))


def _rows(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)


@dataclass
class Model:
    """Scaling of the statistics, random projections, ridge weights, and the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, found: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate the Gaussian kernel, and a constant."""
        waves = np.cos((found - self.mean) / self.scale @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.concatenate([waves, np.ones((len(found), 1))], axis=1)

    def score(self, found: np.ndarray) -> np.ndarray:
        """The share of good texts among those that score alike, from 0 to 1."""
        return np.interp(self.features(found) @ self.weights, self.raw, self.chance)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the labels: neighbouring groups out of order are pooled until none is left."""
    levels, which = np.unique(scores, return_inverse=True)
    pools: list[list[float]] = []  # sum of scores, sum of labels, rows
    for level, good, n in zip(levels, np.bincount(which, labels), np.bincount(which)):
        pools.append([level * n, good, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total, good, n = np.array(pools).T
    # Half a good and half a bad text are added to each pool, so that a small one never claims to be certain.
    return total / n, np.maximum.accumulate((good + 0.5) / (n + 1))


def train(labelled: DataFrame, most: int = 400_000, width: float = 5.0, ridge: float = 1e-3, seed: int = 11) -> Model | None:
    """Fit to rows with ``statistics``, ``label`` (1 good, 0 not) and ``doc_id``; None without such rows.

    At most about ``most`` rows are used, chosen by a hash of their id; a quarter of them is
    kept for the calibration. ``width`` is that of the kernel, in standard deviations per
    root of the number of statistics.
    """
    chosen = labelled.where("label IS NOT NULL AND statistics IS NOT NULL").select("statistics", F.col("label").cast("double"), F.xxhash64("doc_id", F.lit(seed)).alias("order"))
    size = F.size("statistics")
    totals = chosen.agg(F.count("*"), F.max(size)).first()
    if not totals[0]:
        return None
    share = F.col("order").cast("double") / F.lit(2.0**64) + 0.5
    chosen = chosen.where(share * totals[0] < most)
    scale = chosen.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("scale")).orderBy("pos").toArrow()
    rng = np.random.default_rng(seed)
    spread = np.asarray(scale.column("scale"))
    model = Model(np.asarray(scale.column("mean")), np.where(spread > 1e-9, spread, 1.0), rng.normal(size=(totals[1], FEATURES)) / (width * np.sqrt(totals[1] / 4)),
                  rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(2), np.zeros(2))
    held = F.pmod("order", F.lit(4)) == 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves = model.features(_rows(batch.column("statistics")))
            total += waves.T @ np.column_stack([waves, np.asarray(batch.column("label"))])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    sums = chosen.where(~held).select("statistics", "label").repartition(PARTS).mapInArrow(add, "total binary")
    total = sum(np.frombuffer(r.total).reshape(FEATURES + 1, FEATURES + 2) for r in sums.toLocalIterator())
    rows = max(total[-1, -2], 1.0)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * rows / FEATURES * np.eye(FEATURES + 1), total[:, -1])
    tested = chosen.where(held | F.lit(rows < 8)).select("statistics", "label").toArrow().combine_chunks()
    if len(tested):
        model.raw, model.chance = isotonic(model.features(_rows(tested.column("statistics").combine_chunks())) @ model.weights, np.asarray(tested.column("label")))
    return model


def score(described: DataFrame, model: Model | None) -> DataFrame:
    """Replace ``statistics`` by ``score``, from 0 (surely bad) to 1 (surely good). Without a model all score 0.5."""
    keep = [c for c in described.columns if c != "statistics"]
    if model is None:
        return described.select(*keep, F.lit(0.5).alias("score"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(model.score(_rows(batch.column("statistics"))))], [*keep, "score"])

    return described.mapInArrow(judge, described.select(*keep).schema.add("score", "double"))
