"""The corpus pipeline on small tables built here, with NULLs, repeated rows and extra columns. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_text_operators import SCHEMA, prose


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    item = prose(70, 30)
    rows = [(i, f"it is the story of the {prose(i, 120)}", "en", f"s{i % 3}", i, "x", "y") for i in range(30)]
    copy, leak = (100, rows[3][1], "en", "s0", 1, "x", "y"), (101, prose(71, 60) + " " + item + " " + prose(72, 60), "en", None, 1, "x", "y")
    odd = [(102, None, None, None, None, None, None), (103, "", "en", "s1", 1, "x", "y"), (104, "12 34", None, "s1", 1, "x", "y"), (None, prose(73, 90), None, "s2", 1, "x", "y"), rows[5]]
    spark.createDataFrame([*rows, copy, leak, *odd], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for nth, (name, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, str(tmp_path))
        if name not in ("mixing", "tokens"):
            assert kept.columns == docs.columns
        kept.write.parquet(f"{tmp_path}/{nth}")
        docs = spark.read.parquet(f"{tmp_path}/{nth}")
        ids[name] = [r.doc_id for r in docs.collect()]
    clean = set(range(30)) | {None}
    assert set(ids["language"]) == clean | {100, 101}
    assert sorted(ids["near_duplicates"], key=str) == sorted(clean | {101}, key=str)
    assert set(ids["benchmark"]) == clean
    assert sorted(ids["tokens"], key=str) == sorted(ids["mixing"], key=str)


def test_texts_stay_where_no_language_is_known(spark, tmp_path):
    rows = [(i, prose(i, 50), None, "s", 1, "x", "y") for i in range(9)] + [(20, "12 34", None, "s", 1, "x", "y"), (21, None, None, "s", 1, "x", "y")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(9))


def test_near_duplicates_without_or_with_shared_ids(spark, tmp_path):
    rows = [(i, prose(n, 60), None, "s", 1, "x", "y") for i, n in ((None, 1), (None, 1), (None, 2), (5, 3), (5, 4), (7, 4), (None, 4), (5, 3))]
    kept = corpus_pipeline.one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, prose(1, 60)), (0, prose(2, 60)), (5, prose(3, 60)), (5, prose(4, 60))])


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
