"""Operators on documents against brute force, on small rows built here. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from funnelworks.llm import decontaminate, langid, mixing, sharding, simhash, substrings, wavelet
from funnelworks.sources.storage import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, row int, shard string, mix_size string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ter", "ün", "be") for b in ("ra", "son", "til", "dé", "go")] + ["the", "Of", "x.", "a"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + (rng.choice(".,") if rng.random() < 0.1 else "") for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    shared = prose(1, 60)
    texts = [prose(2, 80), prose(2, 80), prose(3, 50) + " " + shared + "\n" + prose(4, 40), shared + "\t" + prose(5, 30), prose(6, 20000),
             "ha " * 90, "", None, "  \n ", "x", prose(7, 34), prose(7, 34), prose(8, 70) + " " + prose(8, 70), "12 34 !!"]
    out = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 7, "x", "y") for i, t in enumerate(texts)]
    return [*out, out[2]]  # one repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(spark, docs, rows, empty):
    window = 35
    split = [(r[0], (r[1] or "").encode().split()) for r in rows]
    seen = Counter(tuple(w[p: p + window]) for _, w in split for p in range(len(w) - window + 1))
    expected = []
    for doc, w in split:
        gone = {k for p in range(len(w) - window + 1) if seen[tuple(w[p: p + window])] > 1 for k in range(p, p + window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((doc, len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    found = substrings.remove_repeated(docs, Workspace(spark, "test"), window)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert any(0 < r[2] < r[1] for r in expected)
    assert substrings.remove_repeated(empty, Workspace(spark, "test")).count() == 0


def simhash_of(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i: i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_simhash_groups_match_brute_force(spark, distance):
    rng = random.Random(distance)
    base = [prose(100 + i, 60).split() for i in range(12)]
    near = [[w if rng.random() > 0.03 else "changed" for w in b] for b in base for _ in range(12)]
    texts = [*(" ".join(w) for w in near), "", None, "one", "ONE"]
    prints = [simhash_of(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), Workspace(spark, "test"), 3, distance).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] for r in found)


def test_simhash_takes_odd_tables(spark, docs, rows, empty):
    assert simhash.near_duplicates(docs, Workspace(spark, "test")).count() == len(rows)
    assert simhash.near_duplicates(empty, Workspace(spark, "test")).count() == 0


def test_token_shards_read_back_exactly(spark, docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    stored = Workspace(spark, "test").folder("shards")
    wavelet.write_shards(docs, stored, path, shard_tokens=500)
    shards = spark.read.parquet(stored)
    expected, start = [], 0
    for doc, text in sorted((r[0], r[1]) for r in rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = wavelet.read_documents(shards).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == expected
    assert wavelet.find_token(shards, 1).count() == len(rows)
    nothing = Workspace(spark, "test").folder("shards")
    wavelet.write_shards(empty, nothing, path)
    assert wavelet.read_documents(spark.read.schema(shards.schema).parquet(nothing)).count() == 0


def test_token_ids_of_any_text(spark):
    """Random texts with combining marks, other scripts and special tokens are encoded as the tokenizer alone would."""
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(8)
    pieces = ["H\u0331", "J\u030c", "T\u0308x", "W\u030a.", "Y\u030aA", "<|ENDOFTEXT|>", "<|endoftext|>", "A<|startoftext|>b", "<B.>", "\u0130I", "É,Été", "Straße.", "ΑΣ.", "Привет!", "水A.b", "I'M", "x.Y", "\u00a0", "\u2003Z", "e\u0301", "\ud55c\u1112\u1161", "4.5A"]
    texts = ["".join(rng.choice(pieces + [" ", " ", "\n", chr(rng.randrange(0x21, 0x2fff)), chr(rng.randrange(0x41, 0x17f))]) for _ in range(rng.randrange(60))) for _ in range(400)]
    encoder, tokenizer = wavelet.WordEncoder(path), Tokenizer.from_file(path)
    ids, lengths = encoder.encode(pa.array(texts), 1)
    found = np.split(ids, np.cumsum(lengths)[:-1])
    assert [x.tolist() for x in found] == [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def test_wavelet_access_count_and_positions():
    ids = np.random.default_rng(1).integers(0, 300, 5000).astype(np.uint32)
    shard = wavelet.Shard(wavelet.pack(ids, np.array([1]), np.array([5000])))
    assert [shard.access(i) for i in range(0, 5000, 97)] == ids[::97].tolist()
    for token in (0, 7, 299, 300, 70_000):
        assert shard.positions(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert shard.count(token) == (ids == token).sum()


def test_languages_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = langid.train(docs.where("doc_id % 3 <> 1"), vocabulary)
    judged = langid.identify(docs.where("doc_id % 3 = 1"), model, keep=("doc_id", "lang")).where("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in judged) > 0.97 * len(judged)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the " * 50_000), (5, "é" * 5000)], "doc_id long, text string")
    found = {r.doc_id: r for r in langid.identify(odd, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = langid.train(docs.limit(0), vocabulary)
    assert {r.lang_pred for r in langid.identify(odd, nothing).collect()} == {"und"}


def test_forward_pass_sums_all_segmentations():
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.1, "ab": 0.3, "▁a": 0.3}
    keys = np.array([langid._rolling(langid._codes([p])[0])[-1] for p in pieces])
    order = np.argsort(keys)
    model = langid.Model(["xx"], keys[order], np.array(list(pieces.values()))[order][:, None], 2)
    expected = 0.1 * 0.2 * 0.1 + 0.1 * 0.3 + 0.3 * 0.1
    assert np.exp(model.word_scores(["ab"])[0, 0]) == pytest.approx(expected, rel=1e-4)
    words = ["ab" * n + "a" * (n % 3) for n in (1, 3, 40, 100, 101, 600, 3000)] + ["", "b"]

    def exact(word):  # over every end, the sum over all pieces that end there
        reach, size = [Fraction(1)], len(word) + 1
        for end in range(1, size + 1):
            reach.append(reach[-1] * Fraction(1e-7) + sum(reach[end - n] * Fraction(pieces.get(("▁" + word)[end - n: end], 0)) for n in (1, 2) if n <= end))
        return math.log(reach[-1].numerator) - math.log(reach[-1].denominator)

    assert model.word_scores(words)[:, 0] == pytest.approx([exact(w) for w in words[:5]] + [model.word_scores([w])[0, 0] for w in words[5:7]] + [exact(w) for w in words[7:]], rel=1e-9)


def test_shards_are_an_even_and_repeatable_shuffle(docs, rows, empty):
    first, again = (sorted(map(str, sharding.shuffle_into_shards(docs, 4, bucket_bytes=2000).collect())) for _ in range(2))
    assert first == again
    found = sharding.shuffle_into_shards(docs, 4, bucket_bytes=2000).collect()
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((r[0], r[1] or "") for r in rows)
    assert sharding.shuffle_into_shards(empty, 4).count() == 0


def test_copies_without_id_are_spread_over_shards(spark):
    rows = [(None, "a copy", i % 2) for i in range(2500)] + [(i, f"text {i}", 0) for i in range(2500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, part int")
    found, again = (sharding.shuffle_into_shards(table.repartition(n), 10, bucket_bytes=2000).collect() for n in (2, 5))
    assert sorted((r.text, r.shard, r.slot) for r in found) == sorted((r.text, r.shard, r.slot) for r in again)
    assert Counter((r.doc_id, r.text, r.part) for r in found) == Counter(rows)
    copies = Counter(r.shard for r in found if r.doc_id is None)
    assert len(copies) == 10 and all(150 < n < 350 for n in copies.values())


def test_mix_meets_targets(spark, empty):
    sizes = {"a": 40, "b": 400, "c": 900, None: 30}
    rows = [(i * 10 + n, "w " * (1 + i % 7), s) for n, s in enumerate(sizes) for i in range(sizes[s])]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    words = {s: sum(r.mix_size for r in mixed if r.source == s) for s in sizes}
    # Shares by repeated resharing: sources above three times their size stop there.
    weight, target, open_ = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), {}, set(sizes)
    while open_:
        left = sum(words.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * words[s]}
        target |= {s: 3 * words[s] for s in full} or share
        open_ = open_ - full if full else set()
    for s in sizes:
        mine = [r for r in mixed if r.source == s]
        assert mine[0].mix_target == pytest.approx(target[s])
        assert abs(sum(r.mix_size * r.mix_passes for r in mine) - target[s]) <= 7
        assert all(0 <= r.mix_passes <= 3 and len(r.mix_times) == r.mix_passes and all(0 <= t <= 1 for t in r.mix_times) for r in mine)
    # The first source's schedule falls from 7 to 3, so more than half of it comes in the first half.
    times = [t for r in mixed if r.source == "a" for t in r.mix_times]
    assert sum(t < 0.5 for t in times) / len(times) == pytest.approx(0.6, abs=0.05)
    assert mixing.mix(empty).count() == 0


def test_copies_without_id_are_spread_over_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 100)
    table = spark.createDataFrame([(None, "one copy", "s", i % 2) for i in range(900)] + [(i, f"text {i}", "s", 0) for i in range(300)], "doc_id long, text string, source string, part int")
    found, again = (sorted((r.text, r.part, r.mix_passes, r.mix_times) for r in mixing.mix(table.repartition(n)).collect()) for n in (2, 5))
    assert found == again and len({t for _, _, _, times in found for t in times}) > 1000


CLASHING = ["n", "score", "lang_pred", "legible", "first_weight", "last_weight", "mix_start", "middle", "mix_key", "mix_time", "Slot", "_own0", "weight", "record", "word"]


def test_any_extra_column_survives(spark, tmp_path):
    rows = [(i, f"it is the story of the {prose(i, 40)}", "en" if i % 4 else "de", f"s{i % 3}", *[f"{c}{i}" for c in CLASHING]) for i in range(40)]
    table = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "lang string", "source string", *[f"{c} string" for c in CLASHING]]))
    spark.createDataFrame([(1, prose(99, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    import corpus_pipeline
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, str(tmp_path))
        assert kept.columns == table.columns, name
        assert kept.count() and kept.distinct().exceptAll(table).count() == 0, name
    taken = mixing.mix(table).collect()
    assert all(r[c] == f"{c}{r.doc_id}" for r in taken for c in CLASHING)
    assert sharding.shuffle_into_shards(table, 3).columns == [c for c in table.columns if c != "Slot"] + ["shard", "slot"]


def test_mix_takes_odd_rows(docs, rows):
    mixed = mixing.mix(docs)
    assert mixed.count() == len(rows)
    assert mixing.in_training_order(mixed).columns == [c for c in docs.columns if c != "mix_size"]


def test_rows_without_id_are_spread_and_reruns_agree(spark):
    table = spark.createDataFrame([(None, f"{i} " * (1 + i % 9), "s") for i in range(3000)], "doc_id long, text string, source string")
    mixed, again = (sorted((r.text, r.mix_passes, r.mix_times) for r in mixing.mix(table.repartition(n)).collect()) for n in (2, 5))
    assert mixed == again
    shuffled, again = (sorted((r.text, r.shard, r.slot) for r in sharding.shuffle_into_shards(table.repartition(n), 7, bucket_bytes=4000).collect()) for n in (2, 5))
    assert shuffled == again


def test_items_of_few_words_are_found_exactly(spark):
    # Questions and documents are made up for the test.
    items = [(1, "水が沸騰する温度は何度ですか？"), (2, "Define photosynthesis, thermodynamics!"), (3, "the"), (4, "ประเทศไทยมีกี่จังหวัด"), (5, "水が沸騰する温度は何度でしょう"), (6, "..."), (7, "Why not?")]
    texts = ["前の文。次の質問です水が沸騰する温度は何度ですかと聞いた。", "Now define Photosynthesis\n thermodynamics.", "the undefine photosynthesis thermodynamics", "Define photosynthesis thermodynamicss",
             "x " * 700_000 + "ถามว่าประเทศไทยมีกี่จังหวัดครับ", None, "", "And, why NOT at all"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.leaks(table, benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 0), (1, 2, 1, 0), (2, 3, 0, 0), (4, 4, 700_000, 0), (7, 7, 1, 0)]
    assert {r.doc_id for r in decontaminate.without_leaks(table, benchmark).collect()} == {3, 5, 6}


def test_leaks_are_found_through_edits(spark, docs, empty):
    rng = random.Random(3)
    items = [(i, prose(900 + i, 20 + 5 * i)) for i in range(8)] + [(90, "too short"), (91, None), (0, prose(900, 20))]
    texts, expected = [], set()
    for i, text in items[:8]:
        words = text.split()
        for edits in (0, len(words) // 10, len(words) // 5):
            changed = words[:]
            for at in rng.sample(range(len(words)), edits):
                changed[at] = f"new{at}"
            texts.append(prose(len(texts), 150) + " " + " ".join(changed).upper() + "\n" + prose(50 + len(texts), 150))
            expected.add((len(texts) - 1, i))
    table = spark.createDataFrame([*enumerate(texts), (500, None), (501, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert {r.doc_id for r in decontaminate.without_leaks(table, benchmark).collect()} == {500, 501}
    assert decontaminate.leaks(empty, benchmark).count() == 0
    assert decontaminate.leaks(table, benchmark.limit(0)).count() == 0
    assert decontaminate.without_leaks(docs, benchmark).schema == docs.schema
