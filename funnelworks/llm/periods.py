"""Periodic runs: stretches of words that repeat a shorter stretch over and over.

In a run of period q, words q apart are identical, so its longest part that matches
itself q words on has a guaranteed length. Some run of that many words (a gram) must
therefore occur twice, q words apart, and such pairs are the seeds. Every gram is at least as long
as the periods it serves for, so in a run its next occurrence is exactly one period on: each
occurrence is paired with the next one only, and no others are needed.

A seed is extended along its diagonal, the words that match those q further on. A table
of how far each lag has been covered keeps later seeds of the same run from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm import words as W


def lag_classes(longest: int, least: int, times: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of periods (lowest, highest) with the gram size that serves them, for texts of up to ``longest`` words.

    A run has at least ``least`` words and ``times`` periods, so at least max(least, times * q) - q words match those a period on.
    """
    turn, low = -(-least // times), 1
    while low * times <= longest:
        size = min(max(least, times * q) - q for q in range(low, max(low, turn) + 1))
        yield low, size, size
        low = size + 1


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal, looking at ever longer stretches."""
    done, step = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done: done + step] != b[done: done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return len(a)


def seeds(keys: np.ndarray, text: np.ndarray, low: int, high: int, size: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram occurrences with the next one in the same text low to high words on: first words and lags. Also all that have another occurrence.

    Only grams starting at the words ``among`` are looked at.
    """
    grams = W.run_hashes(keys, size)
    among = among[among < len(grams)]
    among = among[text[among] == text[among + size - 1]]
    order = among[np.argsort(grams[among], kind="stable")]
    same = (grams[order[1:]] == grams[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    at, lag = order[:-1][same], (order[1:] - order[:-1])[same]
    near = (lag >= low) & (lag <= high)
    return at[near], lag[near], np.union1d(at, order[1:][same])


def find_runs(keys: np.ndarray, first: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """All maximal runs as rows (text, start, length, period), by text, start and period.

    ``keys`` has a number per word, equal for equal words; text i has the words first[i] to first[i + 1].
    """
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    among, found = np.arange(len(keys)), []
    for low, high, size in lag_classes(int(sizes.max(initial=0)), least, times):
        at, lag, among = seeds(keys, text, low, high, size, among)
        covered: dict[tuple[int, int], int] = {}  # by text and lag, the word up to which matches are known
        order = np.argsort(at, kind="stable")
        for t, i, q in zip(text[at[order]].tolist(), at[order].tolist(), lag[order].tolist()):
            if i < covered.get((t, q), -1):
                continue
            begin, end = int(first[t]), int(first[t + 1])
            start = i - _agreeing(keys[begin:i][::-1], keys[begin + q: i + q][::-1])
            stop = i + _agreeing(keys[i: end - q], keys[i + q: end])
            covered[t, q] = stop
            if stop - start + q >= max(least, times * q):
                found.append((t, start - begin, stop - start + q, q))
        if not len(among):
            break  # longer grams repeat only where shorter ones do
    return np.array(sorted(found), np.int64).reshape(-1, 4)


RUNS = "array<struct<start:long,length:long,period:long>>"


def collapse_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Find every periodic run of each text and keep one period of it.

    Needs ``doc_id`` and ``text``; words are runs of anything but ASCII white space. A run
    has at least ``least`` words and ``times`` repeats of its smallest period, and no
    neighbouring word continues it. Returns doc_id, runs (start and length in words, and
    period, by start and then period) and collapsed: the words outside of runs and the first period of each run,
    joined by one space. A word goes if any run drops it. NULL and empty texts
    have no runs and collapse to an empty text. Each row is judged by itself, repeated or not.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in W.slices(batch, "text"):
                split = W.split(rows.column("text"))
                runs = find_runs(split.hashes(), split.first, least, times)
                texts = [b" ".join((t or "").encode().split()) for t in rows.column("text").to_pylist()]
                for t in np.unique(runs[:, 0]).tolist():
                    kept = np.ones(split.first[t + 1] - split.first[t], bool)
                    for _, start, length, period in runs[runs[:, 0] == t].tolist():
                        kept[start + period: start + length] = False
                    parts = texts[t].split(b" ")
                    texts[t] = b" ".join([parts[i] for i in np.flatnonzero(kept).tolist()])
                values = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], ["start", "length", "period"])
                offsets = np.searchsorted(runs[:, 0], np.arange(rows.num_rows + 1))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), pa.array([t.decode() for t in texts], pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repeats of its period, and digests of all runs and of the collapsed text.

    Repeats are compared exactly; ties go to the earlier start and then to the shorter period.
    """

    def by_repeats(a, b):
        order = [b["length"] * a["period"] - a["length"] * b["period"], a["start"] - b["start"], a["period"] - b["period"]]
        return F.coalesce(*[F.when(o != 0, F.signum(o).cast("int")) for o in order], F.lit(0))

    best = F.try_element_at(F.array_sort("runs", by_repeats), F.lit(1))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
