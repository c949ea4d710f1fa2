"""From raw documents to training tokens: each stage reads what the one before it kept.

A stage is a function of (spark, docs, sf_dir). Its result is written as Parquet
and read again as the documents of the next stage; all but the last return the
columns of ``documents``. ``sf_dir`` is the folder of the tables.

Documents that have no doc_id, or share one, are judged by their texts like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm import decontaminate, langid, mixing, simhash, wavelet
from funnelworks.llm.columns import set_aside
from funnelworks.llm.queries import held_out, table, tokenizer_file
from funnelworks.sources.storage import Workspace

LEAST_LANGUAGE_SCORE = 0.5
BATCH_ROWS = 1000  # whole documents sent to a Python worker at a time; Spark's default suits shorter rows


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and those that no learned language explains better than all others together.

    Where no document teaches a language, every text with a letter stays.
    """
    _small_batches(spark)
    model = langid.train(docs.where(~held_out()), tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(langid.legible(F.col("text")))
    docs, back = set_aside(docs, "text")
    judged = langid.identify(docs, model, keep=tuple(docs.columns))
    return judged.where(f"lang_pred <> '{langid.UNKNOWN}' AND score >= {LEAST_LANGUAGE_SCORE}").select(*back)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the least doc_id, or any if none has one."""
    _small_batches(spark)
    space = Workspace(spark, "near-duplicates")
    # Ids may be missing or shared, so rows go by a number. It is stored, as it could differ each time it is given.
    rows = space.store(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("record")), "rows")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "record.text"), space, shingle=3, distance=3)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "record.doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least")).select("least.row")
    return rows.join(first, "row", "left_semi").select("record.*")


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    _small_batches(spark)
    return decontaminate.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, in training order."""
    docs, back = set_aside(docs, "doc_id", "text", "source")
    return mixing.in_training_order(mixing.mix(docs)).select(*back)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store token ids in training order, and report every document as stored.

    The order is that of the written files. Documents that come from no file are taken by doc_id.
    """
    _small_batches(spark)
    path = Workspace(spark, "training-tokens").folder("shards")
    order: tuple[str, ...] = ("doc_id",)
    if docs.inputFiles():
        part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
        docs = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.row_index").alias("row"))
        order = ("part", "row")
    wavelet.write_shards(docs, path, tokenizer_file("word_bpe_49k.json"), order=order)
    return wavelet.read_documents(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", "ids_crc32")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmark", not_in_benchmark),
    ("mixing", mixed_by_source),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    space = Workspace(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for nth, (name, stage) in enumerate(STAGES):
        docs = space.store(stage(spark, docs, sf_dir), name)
        if nth:
            space.drop(STAGES[nth - 1][0])
    return docs
