"""Token ids as wavelet matrices: one compressed, searchable file image per shard.

A wavelet matrix keeps a sequence as bit-planes, highest bit first; each plane
stably sorts the zeros before the ones. Rank on the planes reads single tokens
and counts a token, select finds where it occurs, all without unpacking the
shard. A shard is one row of a Parquet table, which gives it Spark's commit
protocol on any file system; ``data`` is a complete file in the format below.

File format, little-endian: magic ``WVM1``; u64 tokens, u32 documents, u8
planes; then zstd frames, each after its u32 length: document ids (i64, the
lowest i64 for NULL), document lengths in tokens (u32), and one frame per plane
(packed bits, first bit highest).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelworks.llm import words as W

MAGIC, HEADER = b"WVM1", struct.Struct("<4sQIB")
NO_ID = np.iinfo(np.int64).min
BLOCK = 64  # bytes of a plane per entry of its rank directory
SHARD_TOKENS = 1 << 22
SHARD_SCHEMA = "part int, seq int, n_docs int, n_tokens long, data binary"


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that ignore case, drop white space and never join letters to
    . , : ; ! or ?; others are refused. Up to ``memo`` words are remembered, by a
    64-bit hash; then the memory starts afresh. Words are lower-cased first, so
    that fewer forms are encoded, except where that could change their ids: before combining
    marks, which some small letters join and capitals don't, and in special tokens.
    """

    def __init__(self, path: str, memo: int = 1_500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.memo = memo
        self.exact = np.arange(256) >= 0xCC  # in UTF-8, characters from U+0300 on, where combining marks begin
        for token in self.tokenizer.get_added_tokens_decoder().values():
            first = token.content[:1]
            self.exact[[first.lower().encode()[0], first.upper().encode()[0]]] = True
        self.forget()
        if [i for ids in self._encode(["ab", ".", "c"]) for i in ids] != self._whole([" Ab.C "])[0]:
            raise ValueError(f"{path} depends on case or on how words and marks are joined")

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. Lower-case ASCII letters need no normalising, so they go straight to the merges."""
        plain = [w.isascii() and w.isalpha() and w.islower() for w in words]
        others = iter(self._whole([w for w, p in zip(words, plain) if not p]))
        merge = self.tokenizer.model.tokenize
        return [[t.id for t in merge(w)] if p else next(others) for w, p in zip(words, plain)]

    def forget(self) -> None:
        self.known = W.KeyIndex()
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _slots(self, words: W.Words, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where each distinct word's ids stand in the pool, encoding those not met before."""
        if len(self.known) > self.memo:
            self.forget()
        slot = self.known.find(keys)
        new = np.flatnonzero(slot < 0)
        if len(new):
            found = self._encode(words.strings(first[new]))
            slot[new] = self.known.add(keys[new])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64))])
        return slot

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text closed by ``end_id``, and the number of ids per text."""
        words = W.split(texts)
        words = words.folded(words.holding(self.exact))
        keys, first, which = W.distinct(words.hashes())
        slot = self._slots(words, keys, first)
        start, size = self.ends[slot][which], (self.ends[slot + 1] - self.ends[slot])[which]
        # Each text's closing id stands as one more word of length 1, taken from the end of the pool.
        pool = np.append(self.ids, np.uint32(end_id))
        start, size = np.insert(start, words.first[1:], len(pool) - 1), np.insert(size, words.first[1:], 1)
        ends = np.cumsum(size)
        ids = pool[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        closing = words.first[1:] + np.arange(len(texts))
        return ids, np.diff(ends[closing], prepend=0)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(path)


def pack(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """Build the file of one shard."""
    width = max(1, int(ids.max(initial=0)).bit_length())
    press = zstandard.ZstdCompressor(level=1).compress
    frames = [press(doc_ids.astype("<i8").tobytes()), press(lengths.astype("<u4").tobytes())]
    ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
    for bit in reversed(range(width)):
        one = (ids >> bit) & 1 == 1
        frames.append(press(np.packbits(one).tobytes()))
        ids = np.concatenate([ids[~one], ids[one]])
    return HEADER.pack(MAGIC, len(ids), len(doc_ids), width) + b"".join(struct.pack("<I", len(f)) + f for f in frames)


class Shard:
    """One shard opened from its file: access, count and positions of tokens, or all of them."""

    def __init__(self, data: bytes):
        magic, self.n, self.n_docs, self.width = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet shard file")
        frames, at, view = [], HEADER.size, memoryview(data)
        while at < len(data):
            size = struct.unpack_from("<I", data, at)[0]
            frames.append(view[at + 4: at + 4 + size])
            at += 4 + size
        unpress = zstandard.ZstdDecompressor().decompress
        self.doc_ids = np.frombuffer(unpress(frames[0]), "<i8")
        self.lengths = np.frombuffer(unpress(frames[1]), "<u4")
        self.planes = [np.frombuffer(unpress(f), np.uint8) for f in frames[2:]]
        self._ranks: dict[int, np.ndarray] = {}

    def ranks(self, level: int) -> np.ndarray:
        """Ones before each block of a plane, and their total last."""
        if level not in self._ranks:
            ones = np.bitwise_count(self.planes[level])
            self._ranks[level] = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), BLOCK), dtype=np.int64))]) if len(ones) else np.zeros(1, np.int64)
        return self._ranks[level]

    def rank(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block, plane = at // (8 * BLOCK), self.planes[level]
        part = np.unpackbits(plane[block * BLOCK: at // 8 + 1])[: at - block * 8 * BLOCK]
        return int(self.ranks(level)[block]) + int(part.sum())

    def select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Position of the nth (from 0) zeros or ones of a plane."""
        ones = self.ranks(level)
        before = ones if bit else np.minimum(np.arange(len(ones)) * 8 * BLOCK, self.n) - ones
        block = np.searchsorted(before, nth, "right") - 1
        plane = np.concatenate([self.planes[level], np.zeros(BLOCK, np.uint8)])
        bits = np.unpackbits(plane[block[:, None] * BLOCK + np.arange(BLOCK)], axis=1) == bit
        return block * 8 * BLOCK + (np.cumsum(bits, axis=1) > (nth - before[block])[:, None]).argmax(axis=1)

    def zeros(self, level: int) -> int:
        return self.n - int(self.ranks(level)[-1])

    def access(self, at: int) -> int:
        """The token at one position."""
        token = 0
        for level in range(self.width):
            bit = self.planes[level][at // 8] >> (7 - at % 8) & 1
            ones = self.rank(level, at)
            at = self.zeros(level) + ones if bit else at - ones
            token = token << 1 | int(bit)
        return token

    def interval(self, token: int) -> tuple[int, int]:
        """Where a token's occurrences stand after the last plane."""
        low, high = 0, self.n if token.bit_length() <= self.width else 0
        for level in range(self.width):
            a, b = self.rank(level, low), self.rank(level, high)
            low, high = (self.zeros(level) + a, self.zeros(level) + b) if token >> (self.width - 1 - level) & 1 else (low - a, high - b)
        return low, high

    def count(self, token: int) -> int:
        low, high = self.interval(token)
        return high - low

    def positions(self, token: int) -> np.ndarray:
        """Every position of a token, ascending."""
        at = np.arange(*self.interval(token))
        for level in reversed(range(self.width)):
            bit = token >> (self.width - 1 - level) & 1
            at = self.select(level, bit, at - self.zeros(level) if bit else at) if len(at) else at
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing one plane after the other."""
        ids = np.zeros(self.n, np.uint16 if self.width <= 16 else np.uint32)
        for level in reversed(range(self.width)):
            one = np.unpackbits(self.planes[level], count=self.n).view(bool)
            zeros, before = self.n - int(np.count_nonzero(one)), np.empty_like(ids)
            before[~one] = ids[:zeros]
            before[one] = ids[zeros:] | ids.dtype.type(1 << (self.width - 1 - level))
            ids = before
        return ids.astype(np.uint32)


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, order: tuple[str, ...] = ("doc_id",),
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text and store the ids in the order of ``order``, one row per shard.

    Needs ``doc_id`` and ``text``; other columns are ignored. A NULL or empty
    text is its end id alone; NULL ids sort first; repeated rows are all kept,
    in no set order among ties. A document is never cut, so a shard holds at
    least one and passes ``shard_tokens`` by less than one. An empty table
    stores no shard.
    """
    keys = [f"_order{i}" for i in range(len(order))]
    ranged = docs.select("doc_id", "text", *[F.col(c).alias(k) for c, k in zip(order, keys)]).repartitionByRange(*keys).sortWithinPartitions(*keys)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, held, tokens = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            ids, names, lengths = (np.concatenate(x) for x in zip(*held))
            row = {"part": part, "seq": seq, "n_docs": len(names), "n_tokens": len(ids), "data": pack(ids, names, lengths)}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("n_docs", pa.int32()), ("n_tokens", pa.int64()), ("data", pa.binary())]))

        for batch in batches:
            for rows in W.slices(batch, "text"):
                ids, lengths = encoder(tokenizer).encode(rows.column("text"), end_id)
                held.append((ids, rows.column("doc_id").fill_null(int(NO_ID)).to_numpy(), lengths))
                tokens += len(ids)
                if tokens >= shard_tokens:
                    yield close()
                    seq, held, tokens = seq + 1, [], 0
        if held:
            yield close()
        held = []
        W.release_memory()

    ranged.select("doc_id", "text").mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """Each document as the stored files hold it: its place in the whole token stream, length and checksum.

    Columns: doc_id, part, seq (its shard), start (ids of all documents before
    it), n_tokens, ids_crc32 (of the ids as little-endian u32).
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["data"])
                raw, ends = memoryview(shard.tokens().astype("<u4").tobytes()), np.cumsum(shard.lengths, dtype=np.int64)
                starts = ends - shard.lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard.doc_ids, mask=shard.doc_ids == NO_ID), pa.array(np.full(shard.n_docs, row["part"], np.int32)),
                    pa.array(np.full(shard.n_docs, row["seq"], np.int32)), pa.array(starts), pa.array(shard.lengths.astype(np.int64)),
                    pa.array([zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64()),
                ], ["doc_id", "part", "seq", "local", "n_tokens", "ids_crc32"])

    # One row per shard of millions of tokens, so this running total stays small.
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "seq", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    found = shards.select("part", "seq", "data").mapInArrow(digests, "doc_id long, part int, seq int, local long, n_tokens long, ids_crc32 long")
    return found.join(offsets, ["part", "seq"]).select("doc_id", "part", "seq", (F.col("offset") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every occurrence of a token id: doc_id and position within the document."""

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data").to_pylist():
                shard = Shard(data)
                at, ends = shard.positions(token), np.cumsum(shard.lengths, dtype=np.int64)
                doc = np.searchsorted(ends, at, "right")
                names = shard.doc_ids[doc]
                yield pa.RecordBatch.from_arrays([pa.array(names, mask=names == NO_ID), pa.array(at - (ends - shard.lengths)[doc])], ["doc_id", "position"])

    return shards.select("data").mapInArrow(hits, "doc_id long, position long")
