"""Vector codes and periodic runs against brute force, and text quality on held-out labels. All texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from funnelworks.llm import codes, periods, quality
from funnelworks.sources.storage import Workspace
from tests.llm.test_text_operators import prose


def brute_codes(vectors, parts, size, rounds):
    """Codes, errors and entries with plain integers, one vector after the other."""
    whole = [[[math.floor(1024 * x) for x in part] for part in np.split(np.array(v), parts)] for v in vectors]
    books = [[v[p] for v in whole[:size]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in whole:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else entry for m, entry in zip(members, book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in whole]
    return [(bytes(i for _, i in f), sum(e for e, _ in f)) for f in found], books


@pytest.mark.parametrize("largest, steps", [(1.0, 4), (1.0, 10**6), (90_000.0, 10**6)])
def test_codes_match_brute_force(spark, largest, steps):
    rng = np.random.default_rng(steps)
    vectors = np.round(rng.uniform(-1, 1, (300, 8)) * steps) / steps * largest
    vectors[50:90] = vectors[3]  # one common vector
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>").repartition(3)
    rows = table.where(codes.usable("vector")).select("id", codes.scaled("vector").alias("vector"))
    books = codes.train(rows, Workspace(spark, "test"), parts=2, size=20, rounds=3)
    expected, entries = brute_codes(vectors, 2, 20, 3)
    assert books.entries.tolist() == entries
    found = codes.encode(rows, books).orderBy("id").collect()
    assert [(bytes(r.code), r.error) for r in found] == expected


def test_codes_of_odd_tables(spark):
    rows = [(1, [0.5, float("nan")]), (2, None), (3, [None, 1.0]), (4, [float("inf"), 0.0]), (5, [0.0, 0.0]), (6, [-0.0001, 1e30]), (6, [-0.0001, 1e30]), (7, []), (8, [1.0] * 4)]
    table = spark.createDataFrame([(i, v, 7, b"x") for i, v in rows], "id long, vector array<double>, error int, Code binary").where(codes.usable("vector"))
    scaled = table.withColumn("vector", codes.scaled("vector"))
    assert sorted((r.id, list(r.vector)) for r in scaled.collect()) == [(5, [0, 0]), (6, [-1, codes.LARGEST]), (6, [-1, codes.LARGEST]), (7, []), (8, [1024] * 4)]
    books = codes.train(scaled, Workspace(spark, "test"), parts=2)
    assert {(r.id, r.error) for r in codes.encode(scaled, books).collect()} == {(5, 0), (6, 0), (7, None), (8, None)}
    empty = codes.train(scaled.limit(0), Workspace(spark, "test"), parts=2)
    assert codes.encode(scaled.limit(0), empty).count() == 0


def brute_runs(words, least, times):
    """Every maximal run, by trying all periods on all stretches of matches."""
    found = []
    for q in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + q
                run = words[start: start + length]
                if length >= max(least, times * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                    found.append((start, length, q))
                start = None
    return sorted(found)


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("least, times", [(6, 4), (4, 2), (20, 4), (2, 3)])
def test_runs_match_brute_force(spark, least, times):
    rng = random.Random(least)
    texts = []
    for n in range(400):
        words = [rng.choice("ab" if n % 3 else "abcdefgh") for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 25))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 8)[: rng.randrange(1, 7 * len(unit) + 1)]
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = periods.collapse_runs(docs, least, times).collect()
    assert len(found) == len(texts)
    for r in found:
        words = texts[r.doc_id]
        runs = brute_runs(words, least, times)
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == collapsed(words, runs)


def test_runs_of_odd_rows(spark):
    texts = [None, "", " \n ", "ha " * 200_000, "a b " * 4 + "a", "HA ha " * 3, "x x " * 6, "one\ttwo\n" * 5 + prose(1, 50), prose(2, 9000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id int, text string, runs int")
    report = periods.run_report(periods.collapse_runs(docs)).collect()
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in report}
    assert len(report) == 2 * len(texts)
    none = (0, None, None, None, None)
    assert best == {0: none, 1: none, 2: none, 3: (1, 0, 200_000, 1, 200_000_000), 4: (1, 0, 9, 2, 4500), 5: none, 6: (1, 0, 6, 1, 6000), 7: (1, 0, 10, 2, 5000), 8: none}
    assert periods.collapse_runs(docs.limit(0)).count() == 0


def test_best_run_is_exact_and_ties_go_to_the_earlier(spark):
    runs = [(0, 9, 2), (20, 18, 4), (50, 13, 3), (5, 8, 2)]
    table = spark.createDataFrame([(1, runs, "x"), (2, runs[1:2] + runs[:1], "y")], f"doc_id long, runs {periods.RUNS}, collapsed string")
    assert [(r.start, r.length) for r in periods.run_report(table).orderBy("doc_id").collect()] == [(0, 9), (0, 9)]


def spoilt(text, kind):
    words = text.split()
    return " ".join([[w + "%%%" for w in words], [w.upper() + "!!" for w in words], [f"{w} |" for w in words], [w for w in words[:9] for _ in range(9)]][kind])


def test_quality_of_held_out_texts(spark):
    rows = [(i, prose(i, 10 + i % 90), 1) if i % 3 else (i, spoilt(prose(i, 10 + i % 90), i % 4), 0) for i in range(1500)]
    odd = [(9000, None, None), (9001, "", None), (9002, "x", None), (9003, "word " * 300_000, None), (9004, None, 1), (9004, None, 1)]
    described = quality.statistics(spark.createDataFrame(rows + odd, "doc_id long, text string, label int"), keep=("doc_id", "label"))
    model = quality.train(described.where("doc_id % 5 <> 0"))
    found = quality.score(described, model).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    tested = [r for r in found if r.doc_id < 9000 and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == r.label for r in tested) >= 0.97 * len(tested)
    assert quality.train(described.where("label IS NULL")) is None
    assert {r.score for r in quality.score(described, None).collect()} == {0.5}
    one = quality.train(described.where("doc_id = 1"))
    assert {round(r.score, 3) for r in quality.score(described, one).collect()} == {0.75}


def test_isotonic_curve_rises_and_keeps_the_mean():
    rng = np.random.default_rng(1)
    scores = np.round(rng.random(5000), 2)
    labels = (rng.random(5000) < scores**2).astype(float)
    at, chance = quality.isotonic(scores, labels)
    assert np.all(np.diff(at) >= 0) and np.all(np.diff(chance) >= 0)
    assert np.abs(np.interp([0.2, 0.5, 0.9], at, chance) - [0.04, 0.25, 0.81]).max() < 0.06
