"""Jobs over a folder of tables: each reads whole tables, applies one operator and reports its result.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url, html) and ``benchmark`` (item_id,
text), one Parquet table each under ``data_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm import codes, decontaminate, extraction, langid, mixing, neighbours, quality, sharding, simhash, substrings, urls, wavelet
from funnelworks.operators.joins import bounded_broadcast
from funnelworks.sources.storage import Workspace


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into wavelet shards and report every document as the shards hold it."""
    path = Workspace(spark, "tokens").folder("shards")
    wavelet.write_shards(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return wavelet.read_documents(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are linked at up to 3 bits."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"), Workspace(spark, "simhash"), shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> Column:
    """True for the third of documents that language models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = langid.train(docs.where(~held_out()), tokenizer_file("piece_bpe_32k.model"))
    return langid.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 stored shards and report where each one lies."""
    path = Workspace(spark, "shards").folder("shards")
    shuffled = sharding.shuffle_into_shards(table(spark, data_dir, "documents"), shards=40)
    shuffled.write.partitionBy("shard").parquet(path)
    return spark.read.parquet(path).select(
        "doc_id", sharding.record_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes from each document, with sources weighing 5, 2 and 1 in turn."""
    return mixing.mix(table(spark, data_dir, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_passes")).alias("taken"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word passage that occurs twice in the documents, and report what each one keeps."""
    return substrings.remove_repeated(table(spark, data_dir, "documents"), Workspace(spark, "substrings"), window=35) \
        .select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or slightly edited."""
    return decontaminate.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest other vectors to every hundredth one."""
    rows = table(spark, data_dir, "embeddings").where(neighbours.usable("embedding")) \
        .select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    pivots = neighbours.draw_pivots(rows, neighbours.SHARD_VECTORS)
    index = Workspace(spark, "neighbours").store(neighbours.build_index(rows, pivots, most=11), "index")
    queries = rows.where("id % 100 = 0").withColumnRenamed("id", "query_id")
    return neighbours.search(index, queries, pivots, k=10).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", extraction.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every vector to four bytes, with the squared error of each one and of all vectors of its label."""
    space = Workspace(spark, "vector-codes")
    rows = table(spark, data_dir, "embeddings").where(codes.usable("embedding")) \
        .select(F.col("vec_id").alias("id"), "label", codes.scaled("embedding").alias("vector"))
    books = codes.train(rows, space, parts=4, size=256, rounds=4)
    coded = space.store(codes.encode(rows, books).drop("vector"), "codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of_label"))) \
        .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


GOOD_FROM = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model learned from four fifths of the labelled ones."""
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    described = Workspace(spark, "quality").store(quality.statistics(table(spark, data_dir, "documents")), "statistics")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(described.where(~held).join(labels, "doc_id"))
    return quality.score(described, model).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
