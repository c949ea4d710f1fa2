"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A
word's probability is the sum over all ways to cut it into pieces, found by a
forward pass; a text's is the product over its words. The language under which
the whole text is most likely wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from funnelworks.llm import words as W
from funnelworks.operators.joins import bounded_broadcast

UNKNOWN = "und"
WORD_START = "▁"  # the vocabulary's mark for the start of a word
SHORT = 32  # letters up to which no probability underflows; longer words are scaled up on the way
MEMO_WORDS = 200_000  # whose scores a task remembers
CELLS = 1 << 17  # letters looked at together
UNSEEN_CHAR = 1e-7  # probability of a character that no piece covers
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd base of the rolling hash of characters


@lru_cache(maxsize=2)
def vocabulary(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all strings in a row, and each one's length."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), np.fromiter(map(len, texts), np.int64, len(texts))


def _rolling(codes: np.ndarray) -> np.ndarray:
    """Hash of every prefix; a substring's hash follows from two of them."""
    spread = W.mix(codes.astype(np.uint64) + np.uint64(1))
    out = np.zeros(spread.shape[:-1] + (spread.shape[-1] + 1,), np.uint64)
    for i in range(spread.shape[-1]):
        out[..., i + 1] = out[..., i] * BASE + spread[..., i]
    return out


@dataclass
class Model:
    """Languages, and the probability of each piece (by hash, ascending) in each of them."""

    languages: list[str]
    keys: np.ndarray
    chances: np.ndarray
    longest: int

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all its segmentations."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order, scores, done = np.argsort(sizes, kind="stable"), np.zeros((len(words), len(self.languages))), 0
        while done < len(words):  # words of like length together, to pad little
            low = int(sizes[order[done]])
            most = max(1, CELLS // (low + low // 4 + 4))
            some = order[done: done + most]
            some = some[sizes[some] <= low + low // 4 + 3]
            codes, _ = _codes([WORD_START + words[i] for i in some])
            begins = np.cumsum(sizes[some]) - sizes[some]
            width = int(sizes[some[-1]])
            at = np.minimum(begins[:, None] + np.arange(width), len(codes) - 1)
            scores[some] = (self._forward if width <= SHORT else self._forward_long)(codes[at], sizes[some])
            done += len(some)
        return scores

    def _forward(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        hashes, width = _rolling(codes), codes.shape[1]
        reach = np.zeros((width + 1, len(codes), len(self.languages)))
        reach[0] = 1.0
        power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(width, BASE)]))
        for end in range(1, width + 1):
            reach[end] = reach[end - 1] * UNSEEN_CHAR
            for size in range(1, min(end, self.longest) + 1):
                piece = hashes[:, end] - hashes[:, end - size] * power[size]
                slot = np.minimum(np.searchsorted(self.keys, piece), len(self.keys) - 1)
                known = np.flatnonzero(self.keys[slot] == piece)
                reach[end, known] += reach[end - size, known] * self.chances[slot[known]]
        return np.log(reach[sizes, np.arange(len(codes))])

    def _forward_long(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The same for words of any length. Only the latest probabilities are kept, and scaled up every few letters."""
        out = np.zeros((len(codes), len(self.languages)))
        for low in range(0, len(codes), 256):
            out[low: low + 256] = self._scaled_forward(codes[low: low + 256], sizes[low: low + 256])
        return out

    def _scaled_forward(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        hashes, back = _rolling(codes), np.arange(self.longest, 0, -1)
        power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.longest, BASE)]))[back]
        reach, scale, out = np.zeros((len(codes), self.longest, len(self.languages))), np.zeros((len(codes), len(self.languages))), np.zeros((len(codes), len(self.languages)))
        reach[:, -1] = 1.0
        for start in range(0, codes.shape[1], 16):
            ends = np.arange(start + 1, min(start + 16, codes.shape[1]) + 1)
            begins = ends[:, None] - back
            piece = hashes[:, ends, None] - hashes[:, np.maximum(begins, 0)] * power
            slot = np.minimum(np.searchsorted(self.keys, piece), len(self.keys) - 1)
            chance = np.where(((self.keys[slot] == piece) & (begins >= 0))[..., None], self.chances[slot], 0.0)
            for nth, end in enumerate(ends):
                new = (reach * chance[:, nth]).sum(axis=1) + reach[:, -1] * UNSEEN_CHAR
                reach = np.concatenate([reach[:, 1:], new[:, None]], axis=1)
                over = sizes == end
                out[over] = np.log(new[over]) + scale[over]
            most = reach.max(axis=1)
            reach, scale = reach / most[:, None], scale + np.log(most)
        return out


def legible(text: Column) -> Column:
    """Whether a text has a letter; NULL has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def sample_labelled(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled texts of each language, chosen by a hash of their id; all, where there are fewer."""
    labelled = docs.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    share = (F.xxhash64("doc_id", F.lit("language")).cast("double") / F.lit(2.0**64) + 0.5)
    return labelled.join(bounded_broadcast(sizes), "lang").where(share * F.col("n") < per_language).select("lang", "text")


def train(docs: DataFrame, vocabulary_file: str, per_language: int = 1500, smoothing: float = 0.5) -> Model:
    """Learn piece probabilities from the rows of ``docs`` that carry text and lang.

    The sample is bounded by ``per_language`` texts, and the model by languages
    times pieces; both are small whatever the table holds. Without labelled rows
    the model knows no language.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = vocabulary(vocabulary_file)
        for batch in batches:
            seen: Counter[tuple[str, int]] = Counter()
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                seen.update((lang, i) for i in cut.encode(text.lower(), num_threads=1))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int32()), pa.array(list(seen.values()), pa.int64())], ["lang", "piece", "n"])

    counts = sample_labelled(docs, per_language).mapInArrow(pieces, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()
    cut = vocabulary(vocabulary_file)
    usable = np.array([i for i in range(cut.get_piece_size()) if not (cut.is_control(i) or cut.is_unknown(i) or cut.is_byte(i) or cut.is_unused(i))])
    languages = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((cut.get_piece_size(), len(languages)), smoothing)
    column = {lang: i for i, lang in enumerate(languages)}
    np.add.at(table, (counts.column("piece").to_numpy(), np.array([column[x] for x in counts.column("lang").to_pylist()], np.int64)), counts.column("n").to_numpy())
    table = table[usable] / table[usable].sum(axis=0) if languages else table[usable]
    names = [cut.id_to_piece(int(i)) for i in usable]
    keys = np.zeros(len(names), np.uint64)
    sizes = np.fromiter(map(len, names), np.int64)
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        keys[same] = _rolling(_codes([names[i] for i in same])[0].reshape(len(same), size))[:, -1]
    order = np.argsort(keys)
    return Model(languages, keys[order], table[order], int(sizes.max()))


def identify(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The most likely language of each whole text.

    Needs ``text`` and the columns in ``keep``. Returns those, lang_pred and score, the
    probability of that language among those learned. A text that is NULL or has
    no letter, and every text if no language was learned, gets ``und`` and score
    0. Equally likely languages go by name. Repeated rows each return a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by languages times pieces

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, memo = shared.value, W.KeyIndex(), []
        for batch in batches:
            for rows in W.slices(batch, "text"):
                words = W.split(pc.utf8_lower(rows.column("text"))).folded()
                keys, first, which = W.distinct(words.hashes())
                if len(known) > MEMO_WORDS:
                    known, memo = W.KeyIndex(), []
                slot = known.find(keys)
                new = np.flatnonzero(slot < 0)
                slot[new] = known.add(keys[new])
                memo = [np.concatenate([*memo, model.word_scores(words.strings(first[new])).astype(np.float32)])]
                scores = memo[0][slot].astype(np.float64)
                text = words.text_of()
                total = np.stack([np.bincount(text, scores[which, i], rows.num_rows) for i in range(len(model.languages))], axis=1)
                best = total.argmax(axis=1)
                score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                legible = rows.column("legible").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([
                    *[rows.column(c) for c in keep], pa.array([model.languages[b] if ok else UNKNOWN for b, ok in zip(best, legible)], pa.string()), pa.array(np.where(legible, score, 0.0)),
                ], [*keep, "lang_pred", "score"])
        W.release_memory()

    if not model.languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*keep, "text"]), legible(F.col("text")).alias("legible")).mapInArrow(judged, schema)
