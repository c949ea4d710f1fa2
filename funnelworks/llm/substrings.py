"""Remove long passages that occur more than once, by counting fingerprints of their windows.

Every window of W words has a fingerprint. Windows whose fingerprint occurs at
two or more places of the table repeat, and the words they cover are removed.

Few windows need to travel: each holds an anchor, the least hash of its runs of
eight words, and equal windows have equal anchors, so only windows whose anchor
occurs twice can repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.llm import words as W
from funnelworks.sources.storage import Workspace

ANCHOR_WORDS = 8


def _anchors(words: W.Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of every window that lies in one text, its anchor, and the positions where anchors stand."""
    size = min(ANCHOR_WORDS, window)
    runs = W.run_hashes(hashes, size)
    if len(hashes) < window:
        return np.zeros(0, np.int64), runs[:0], np.zeros(0, np.int64)
    ends = np.repeat(words.first[1:], words.counts())
    whole = np.arange(len(hashes) - window + 1) + window <= ends[: len(hashes) - window + 1]
    spread = window - size + 1
    least = W.sliding(runs, spread, np.minimum)
    # A run is an anchor if one of the windows around it has its hash as the least.
    open_ends = np.zeros(spread - 1, np.uint64)
    highest = W.sliding(np.concatenate([open_ends, np.where(whole, least, 0), open_ends]), spread, np.maximum)
    return np.flatnonzero(whole), least[whole], np.flatnonzero(highest == runs)


def _kept_hash(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def sketches(docs: DataFrame, window: int) -> DataFrame:
    """Per row: number and hash of its words, a fingerprint of the whole text, its anchors, and the text packed for later steps."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for rows in W.slices(batch, "text"):
                words = W.split(rows.column("text"))
                _, _, at = _anchors(words, words.hashes(), window)
                anchors = W.run_hashes(words.hashes(), min(ANCHOR_WORDS, window))[at].view(np.int64)
                offsets = np.searchsorted(at, words.first).astype(np.int32)
                texts = [b" ".join((t or "").encode().split()) for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    rows.column("row"), rows.column("doc_id"), pa.array(words.counts()), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(anchors)), pa.array([press(t) for t in texts], pa.binary()),
                ], ["row", "doc_id", "n_words", "sha256", "anchors", "packed"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text") \
        .mapInArrow(read, "row long, doc_id long, n_words long, sha256 string, anchors array<long>, packed binary")


def _unpacked(packed: pa.Array) -> pa.Array:
    unpress = zstandard.ZstdDecompressor().decompress
    return pa.array([unpress(p).decode() for p in packed.to_pylist()], pa.large_string())


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Rows (row, start, length): runs of windows, by first word, that occur more than once in all of ``texts``.

    ``texts`` has row, packed and repeated (the anchors that occur twice somewhere).
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pa.RecordBatch.from_arrays([*batch.columns, _unpacked(batch.column("packed"))], [*batch.schema.names, "text"])
            for rows in W.slices(batch, "text"):
                words = W.split(rows.column("text"))
                hashes = words.hashes()
                at, anchor, _ = _anchors(words, hashes, window)
                text = words.text_of()[at]
                tag = W.mix(np.arange(len(rows), dtype=np.uint64) + W.GOLDEN)
                lists = rows.column("repeated")
                wanted = np.asarray(lists.flatten(), np.int64).view(np.uint64) ^ np.repeat(tag, pc.list_value_length(lists).to_numpy())
                some = np.isin(anchor ^ tag[text], wanted)
                at, text = at[some], text[some]
                low = W.run_hashes(hashes, window)[at]
                high = W.run_hashes(W.mix(hashes + W.GOLDEN), window)[at]
                _, first, which = W.distinct(low ^ W.mix(high))
                often = np.bincount(which, minlength=len(first)) > 1
                row, start = rows.column("row").to_numpy()[text], at - words.first[text]
                # Windows met twice in this block are settled; one of each still goes out for the other blocks.
                sent = np.zeros(len(at), bool)
                sent[first] = True
                settled = np.flatnonzero(often[which])
                new = np.flatnonzero(np.diff(start[settled], prepend=-2) != 1) if len(settled) else settled
                new = np.union1d(new, np.flatnonzero(np.diff(row[settled]) != 0) + 1) if len(settled) else new
                runs, lengths = settled[new], np.diff(np.append(new, len(settled)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([low[sent].view(np.int64), row[runs]])), pa.array(np.concatenate([high[sent].view(np.int64), start[runs]])),
                    pa.array(np.concatenate([row[sent], row[runs]])), pa.array(np.concatenate([start[sent], start[runs]]).astype(np.int32)),
                    pa.array(np.concatenate([np.zeros(sent.sum(), np.int32), lengths.astype(np.int32)])),
                ], ["low", "high", "row", "start", "settled"])

    sent = texts.select("row", "packed", "repeated").mapInArrow(look_up, "low long, high long, row long, start int, settled int")
    # A window comes at most once from each block, so even the commonest one makes a small group here.
    blocks = F.count("*").over(Window.partitionBy("low", "high"))
    return sent.withColumn("blocks", blocks).where("settled > 0 OR blocks > 1").select("row", "start", F.greatest("settled", F.lit(1)).alias("length"))


def remove_repeated(docs: DataFrame, space: Workspace, window: int = 35) -> DataFrame:
    """Texts without the words of any ``window``-word passage that starts at two or more places of the table.

    Needs ``doc_id`` and ``text``. Words are split at ASCII white space and
    otherwise unchanged. Returns for each input row doc_id, n_words, n_removed,
    kept_sha256 (of the words kept, joined by one space) and kept, that text
    itself. All copies of a passage go, the first one too. A text shorter than
    the window stays whole; NULL counts as empty. Repeated rows are copies of each
    other; NULL ids stay NULL. An empty table returns no rows.
    """
    texts = space.store(sketches(docs, window), "texts")
    # Copies of a whole text need no parsing; one of them stands for all in the index.
    copies = texts.groupBy("sha256").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    lone = space.store(copies, "copies")
    anchors = texts.join(lone.select("row"), "row", "left_semi").select("row", F.explode("anchors").alias("anchor"))
    twice = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    hopeful = anchors.join(twice, "anchor", "left_semi").groupBy("row").agg(F.collect_set("anchor").alias("repeated"))
    found = repeated_windows(texts.select("row", "packed").join(hopeful, "row"), window)
    spans = found.groupBy("row").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                words = zstandard.ZstdDecompressor().decompress(row.pop("packed")).split()
                gone = np.zeros(len(words) + 1, np.int64)
                if row["copies"] > 1 and len(words) >= window:
                    gone[0] = 1
                for span in row["spans"] or ():
                    gone[span["start"]] += 1
                    gone[min(len(words), span["start"] + span["length"] + window - 1)] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                out.append({"doc_id": row["doc_id"], "n_words": len(words), "n_removed": len(words) - len(kept), "kept_sha256": _kept_hash(kept), "kept": b" ".join(kept).decode()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.string())]))

    about = texts.select("row", "doc_id", "sha256").join(lone.select("sha256", "copies"), "sha256").join(spans, "row", "left")
    # The same projection as in the search for windows, so that the texts are shuffled once for both.
    judged = texts.select("row", "packed").join(about.select("row", "doc_id", "copies", "spans"), "row").drop("row")
    return judged.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
