"""Find benchmark items inside documents, allowing for edits.

Items and windows of documents are compared by edit distance over words. The CGK
random walk turns edit distance into Hamming distance: it reads a sequence of
words with a pointer that each step either stays or moves on, as a random bit of
the word under it says, and writes down the word it reads. Two sequences a few
edits apart fall back into step after each edit, so most of what they write is
equal. Locality-sensitive hashing by bit sampling then compares a few written
positions at a time, in enough tables to reach the wanted recall, and the exact
edit distance decides.

Windows are as long as the item sought. Only places that share a short run of
words with the item are embedded: an item within E edits keeps at least one of
E + 1 equal parts whole, so this drops no match.

Items of few words, which are whole sentences in scripts without spaces between
words, are sought as exact runs of characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm import words as W

SIMILARITY = 0.8
LEAST_WORDS = 5
WALKS, SAMPLED = 6, 3
ITEM_BYTES = 32 << 20
KEY_BYTES = (24, 12, 6, 3, 1)  # lengths of the beginnings by which items under LEAST_WORDS are found
PIECE_BYTES = 1 << 20
BETWEEN = "[\t-\r \u3000.,:;!?，。、：；！？]+"
# Thai to Burmese, Khmer, kana, and Chinese characters: scripts that put no space between words.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts without the marks around them, and the first word of each text."""
    words = W.split(pc.utf8_lower(texts)).folded()
    kept = ~W.MARK[words.data[words.start]]
    return words.hashes()[kept], np.concatenate([[0], np.cumsum(kept)])[words.first]


def embed(sequences: np.ndarray, walk: int) -> np.ndarray:
    """CGK embedding of equally long word sequences (one per row) into three times their length."""
    rows, size = sequences.shape
    padded = np.concatenate([sequences, np.zeros((rows, 1), np.uint64)], axis=1)
    out, at, line = np.empty((rows, 3 * size), np.uint64), np.zeros(rows, np.int64), np.arange(rows)
    for step in range(3 * size):
        out[:, step] = read = padded[line, at]
        bit = W.mix(read + np.uint64((int(W.GOLDEN) * (1 + step + walk * 100_003)) % (1 << 64))) >> np.uint64(63)
        at = np.minimum(at + bit.astype(np.int64), size)
    return out


def table_count(recall: float, agreement: float = 0.5) -> int:
    """Tables needed so that a pair agreeing on this share of written positions meets with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement**SAMPLED))


def meets(windows: np.ndarray, items: np.ndarray, recall: float) -> np.ndarray:
    """Whether each window and the item in the same row share a key of the LSH in any table."""
    tables, size = table_count(recall), windows.shape[1]
    found = np.zeros(len(windows), bool)
    for walk in range(WALKS):
        left = np.flatnonzero(~found)
        equal = embed(windows[left], walk) == embed(items[left], walk)
        for table in range(walk, tables, WALKS):
            sampled = np.random.default_rng(table).choice(3 * size, SAMPLED, replace=False)
            found[left] |= equal[:, sampled].all(axis=1)
    return found


def edit_distances(items: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Least number of word edits that turn each item into some part of the span in the same row.

    A span value of 0 matches no word.
    """
    width = spans.shape[1]
    steps = np.arange(width + 1)
    cost = np.zeros((len(items), width + 1), np.int64)  # a match may begin anywhere in the span
    for i in range(items.shape[1]):
        changed = cost[:, :-1] + (spans != items[:, i: i + 1])
        cost = np.concatenate([cost[:, :1] + 1, np.minimum(changed, cost[:, 1:] + 1)], axis=1)
        cost = np.minimum.accumulate(cost - steps, axis=1) + steps
    return cost.min(axis=1)


def plain(texts: pa.Array) -> list[bytes]:
    """Lower-case texts with one space for each run of white space and marks."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), BETWEEN, " ")
    return [t.encode() for t in pc.ascii_trim(spaced, " ").to_pylist()]


def cuts_word(before: bytes, after: bytes) -> bool:
    """Whether a word goes on from the last character of one text to the first of the other."""
    edge = before[-4:].decode(errors="ignore")[-1:], after[:4].decode(errors="ignore")[:1]
    return all(c.isalnum() and not UNSPACED.match(c) for c in edge)


class ShortItems:
    """Items sought by exact match: found by a hash of their first bytes, then compared whole."""

    def __init__(self, items: dict[int, bytes]) -> None:
        self.items: dict[bytes, list[int]] = {}
        for item, text in items.items():
            self.items.setdefault(text, []).append(item)
        self.sizes: dict[int, dict[bytes, set[int]]] = {}  # by length of the beginning
        for text in self.items:
            key = next(k for k in KEY_BYTES if k <= len(text))
            self.sizes.setdefault(key, {}).setdefault(text[:key], set()).add(len(text))
        self.keys = {key: np.unique(np.array([self._hashes(start, key)[0] for start in starts], np.uint64)) for key, starts in self.sizes.items()}

    @staticmethod
    def _hashes(text: bytes, key: int) -> np.ndarray:
        return W.run_hashes(np.frombuffer(text, np.uint8).astype(np.uint64), key)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, 0) for each item in each text, at its first place."""
        for nth, text in enumerate(plain(texts) if self.items else ()):
            for key, starts in self.sizes.items():
                missing = {whole for whole in self.items if next(k for k in KEY_BYTES if k <= len(whole)) == key}
                for begin in range(0, len(text), PIECE_BYTES):
                    hashes = self._hashes(text[begin: begin + PIECE_BYTES + key - 1], key)
                    for at in (begin + np.flatnonzero(np.isin(hashes, self.keys[key]))).tolist() if missing else ():
                        for size in starts.get(text[at: at + key], ()):
                            whole = text[at: at + size]
                            if whole in missing and not cuts_word(text[max(0, at - 4): at], whole) and not cuts_word(whole, text[at + size: at + size + 4]):
                                missing.remove(whole)
                                first = text.count(b" ", 0, at)
                                yield from ((nth, i, first, 0) for i in self.items[whole])
                        if not missing:
                            break


@dataclass
class Items:
    """Benchmark items ready for the search: their words, allowed edits, and the parts that lead to them."""

    ids: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    parts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length: hashes (ascending), item and offset
    short: ShortItems

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Items:
        hashes, first = word_hashes(texts)
        found: dict[int, list[tuple[int, int, int]]] = {}
        for item, (a, b) in enumerate(zip(first, first[1:])):
            if b - a >= LEAST_WORDS:
                size = int(b - a) // (cls.edits(int(b - a)) + 1)
                runs = W.run_hashes(hashes[a:b], size)
                found.setdefault(size, []).extend((int(runs[at]), item, at) for at in range(0, len(runs), size))
        parts = {size: tuple(np.array(column, kind) for column, kind in zip(zip(*sorted(rows)), (np.uint64, np.int64, np.int64))) for size, rows in found.items()}
        few = np.flatnonzero(np.diff(first) < LEAST_WORDS)
        short = {int(i): text for i, text in zip(few, plain(texts.take(pa.array(few)))) if text}
        return cls(np.array(ids.to_pylist(), np.int64), hashes, first, parts, ShortItems(short))

    @staticmethod
    def edits(size: int) -> int:
        return int(size * (1 - SIMILARITY) + 1e-9)

    def find(self, texts: pa.Array, recall: float) -> list[tuple[int, int, int, int]]:
        """(text, item, first word, edits) for each item in each text, at its closest place."""
        hashes, first = word_hashes(texts)
        hits = []
        for size, (keys, item, offset) in self.parts.items():
            runs = W.run_hashes(hashes, size)
            seen = np.zeros(1 << 16, bool)
            seen[keys >> np.uint64(48)] = True
            at = np.flatnonzero(seen[runs >> np.uint64(48)])
            low, high = np.searchsorted(keys, runs[at], "left"), np.searchsorted(keys, runs[at], "right")
            many = high - low
            which = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            hits.append(np.stack([np.repeat(at, many), np.repeat(at, many) - offset[which], item[which]], axis=1))
        hits = np.concatenate(hits) if hits else np.zeros((0, 3), np.int64)
        text = np.searchsorted(first, hits[:, 0], "right") - 1
        places = np.unique(np.stack([text, hits[:, 2], hits[:, 1]], axis=1), axis=0)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        sizes = np.diff(self.first)[places[:, 1]]
        for size in np.unique(sizes):
            same = places[sizes == size]
            for a in range(0, len(same), 4096):
                for t, i, at, cost in self._compare(same[a: a + 4096], int(size), hashes, first, recall):
                    best[t, i] = min(best.get((t, i), (cost, at)), (cost, at))
        return [*((t, i, at, cost) for (t, i), (cost, at) in best.items()), *self.short.find(texts)]

    def _compare(self, places: np.ndarray, size: int, hashes: np.ndarray, first: np.ndarray, recall: float) -> Iterator[tuple[int, int, int, int]]:
        text, item, start = places.T
        edits = self.edits(size)

        def window(shift: int, width: int) -> np.ndarray:
            at = start[:, None] + shift + np.arange(width)
            inside = (at >= first[text][:, None]) & (at < first[text + 1][:, None])
            return np.where(inside, hashes[np.where(inside, at, 0)], 0)

        wanted = self.hashes[self.first[item][:, None] + np.arange(size)]
        near = np.zeros(len(places), bool)
        for shift in sorted(range(-edits, edits + 1), key=abs):
            left = np.flatnonzero(~near)
            if len(left):
                near[left] = meets(window(shift, size)[left], wanted[left], recall)
        cost = edit_distances(wanted[near], window(-edits, size + 2 * edits)[near])
        for t, i, at, c in zip(text[near], item[near], start[near], cost):
            if c <= edits:
                yield int(t), int(i), max(0, int(at - first[t])), int(c)


def _item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items in blocks of about ITEM_BYTES, so that each can be sent to every task whatever the benchmark's size."""
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text").distinct()
    blocks = int(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // ITEM_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield Items.of(rows.column("item_id"), rows.column("text").combine_chunks())


def leaks(docs: DataFrame, benchmark: DataFrame, recall: float = 0.99) -> DataFrame:
    """Every benchmark item found in every document: doc_id, item_id, start_word, edits.

    Needs ``doc_id`` and ``text``, and ``item_id`` and ``text``. An item is found
    where a document holds its words with at most a fifth as many word edits as it
    has words; case and the marks . , : ; ! ? do not count. start_word is about
    where its closest match begins. Items under five words are found only without
    edits, so take those out of the benchmark that any text may hold. Items without
    id take no part, nor do texts that are NULL or hold only marks. Repeated documents
    each return their rows, repeated items one. Empty tables return no rows.
    """
    spark, found = docs.sparkSession, None
    for items in _item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in W.slices(batch, "text"):
                    hits = np.array(shared.value.find(rows.column("text"), recall), np.int64).reshape(-1, 4)
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(hits[:, 0])), pa.array(shared.value.ids[hits[:, 1]]), pa.array(hits[:, 2]), pa.array(hits[:, 3])],
                                                     ["doc_id", "item_id", "start_word", "edits"])

        part = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, start_word long, edits long")
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, recall: float = 0.99) -> DataFrame:
    """The documents, with all their columns, in which ``leaks`` finds no item."""
    for items in _item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in W.slices(batch, "text"):
                    keep = np.ones(rows.num_rows, bool)
                    keep[[hit[0] for hit in shared.value.find(rows.column("text"), recall)]] = False
                    yield rows.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
