"""Words of many texts at once, as numpy arrays over the Arrow buffers Spark hands to a task.

A word is a run of bytes other than the six ASCII white-space characters, so
splitting never depends on case or script.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
MARK = np.zeros(256, bool)
MARK[[ord(c) for c in ".,:;!?"]] = True
FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Odd constants of the 64-bit finaliser that spreads every input bit (SplitMix64).
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal inputs stay equal, different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose text holds about ``limit`` bytes; a longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def release_memory() -> None:
    """Give memory that Arrow keeps for later back to the system, as a Python worker outlives its task."""
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """Words of a run of texts: byte range of each in ``data``, and the first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    bounds: np.ndarray  # first byte of each text, and the end of the last

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        lanes = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
        length = self.end - self.start
        out = mix(length.astype(np.uint64) + GOLDEN * np.uint64(seed + 1))
        at, rows = 0, np.arange(len(length))
        while len(rows):
            left = np.minimum(length[rows] - at, 8)
            value = lanes[self.start[rows] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left.astype(np.uint64)))
            out[rows] = mix(out[rows] ^ value) + GOLDEN
            at += 8
            rows = rows[length[rows] > at]
        return out

    def strings(self, which: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode() for a, b in zip(self.start[which].tolist(), self.end[which].tolist())]

    def holding(self, marked: np.ndarray) -> np.ndarray:
        """Which words hold any byte marked in a table of 256, white space excepted."""
        found = np.zeros(len(self.start), bool)
        found[np.searchsorted(self.start, np.flatnonzero(marked[self.data]), "right") - 1] = True
        return found

    def folded(self, whole: np.ndarray | None = None) -> Words:
        """The same words with A-Z in lower case, cut where an ASCII letter meets one of . , : ; ! ?

        Words marked in ``whole`` stay as they are.
        """
        data = FOLD[self.data]
        letter, mark = LETTER[data], MARK[data]
        cut = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1 if len(data) else self.start[:0]
        cut = cut[~np.isin(cut, self.first_bytes(), assume_unique=True)]
        if whole is not None and whole.any():
            size = self.end[whole] - self.start[whole]
            kept = np.repeat(self.start[whole] - np.cumsum(size) + size, size) + np.arange(size.sum())
            data[kept] = self.data[kept]
            cut = cut[~whole[np.searchsorted(self.start, cut, "right") - 1]]
        start = np.sort(np.concatenate([self.start, cut]), kind="stable")
        end = np.sort(np.concatenate([self.end, cut]), kind="stable")
        return Words(data, start, end, np.searchsorted(start, self.bounds), self.bounds)

    def first_bytes(self) -> np.ndarray:
        return np.unique(self.bounds)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 64-bit keys in order of appearance, where each first appears, and each key's index among them."""
    coded = pa.array(keys).dictionary_encode()
    which = coded.indices.to_numpy()
    first = np.zeros(len(coded.dictionary), np.int64)
    first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
    return coded.dictionary.to_numpy(), first, which


class KeyIndex:
    """Numbers 64-bit keys in order of arrival, in two sorted arrays of 8 bytes a key."""

    def __init__(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 if it has none."""
        at = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[at] == keys
        return np.where(known & (at < len(self.keys)), np.append(self.slots, -1)[at], -1)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Number distinct new keys."""
        slots, order = np.arange(len(self.keys), len(self.keys) + len(keys)), np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.slots = np.insert(self.keys, at, keys[order]), np.insert(self.slots, at, slots[order])
        return slots


def split(texts: pa.Array) -> Words:
    """Find every word of every text; NULL holds none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8)[offsets[0]: offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    ink = ~SPACE[data]
    before = np.concatenate([[False], ink[:-1]]) if len(ink) else ink.copy()
    after = np.concatenate([ink[1:], [False]]) if len(ink) else ink.copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    after[inner - 1] = False
    start = np.flatnonzero(ink & ~before)
    end = np.flatnonzero(ink & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` neighbouring words, by the index of the first; equal runs hash alike."""
    if len(hashes) < size:
        return hashes[:0]
    power = np.cumprod(np.full(len(hashes), GOLDEN))
    inverse = np.cumprod(np.full(len(hashes), np.uint64(pow(int(GOLDEN), -1, 1 << 64))))
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * power)])
    return mix((total[size:] - total[:-size]) * inverse[: len(hashes) - size + 1])


def sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``size`` neighbours, by the index of the first."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = choose(values[: len(values) - step], values[step:])
        reach += step
    return values
