"""The operators applied to the tables of a folder: functions of (spark, root).

The folder holds ``documents``, ``labels`` and ``embeddings`` as Parquet. Every query covers its
whole table and returns a digest of the operator's result: ids, sizes and checksums, not texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.language import fit_languages, identify_languages
from civitas.llm.line_dedup import similar_lines
from civitas.llm.mixing import mix_documents
from civitas.llm.near_duplicates import near_duplicates
from civitas.llm.nearest import nearest_neighbours
from civitas.llm.packing import pack_documents
from civitas.llm.quality_rules import fit_rules, score_quality
from civitas.llm.repeated_spans import remove_repeated_spans
from civitas.llm.sharding import number_within_shards, rendezvous_shard
from civitas.llm.shared import labelled_sample, word_count
from civitas.llm.target_likelihood import judge_documents, likelihood_ratios
from civitas.llm.toxicity import fit_toxicity, score_toxicity


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that models must not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes, and into which shards."""
    documents = read(spark, root, "documents").withColumn("size", word_count(F.col("text")))
    return mix_documents(documents).select("doc_id", "size", "source_size", "target", "taken", "draws")


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Each document's shard and slot, and the shard it would have if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = read(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1] * (shards + 1)).alias("grown_shard"),
    )
    return number_within_shards(digest, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(read(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read(spark, root, "documents")
    model = fit_languages(documents.where(~held_out(5, 0)))
    named = identify_languages(documents, model)
    return named.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    documents = read(spark, root, "documents")
    labels = read(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_rules(labelled_sample(documents, labels.where(~held_out(3, 1))))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learned from two thirds of the labelled ones."""
    documents = read(spark, root, "documents")
    labels = read(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(documents, labels.where(~held_out(3, 1)))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near-duplicates, named after the smallest doc_id."""
    return near_duplicates(read(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of every document resemble an earlier line of the corpus, and which."""
    documents = read(spark, root, "documents")
    found = similar_lines(documents).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    every = documents.select("doc_id").join(found, "doc_id", "left")
    lines = F.coalesce("lines", F.array().cast("array<int>"))
    return every.select("doc_id", F.size(lines).cast("long").alias("n_removed"), lines.alias("removed_lines"))


def target_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Counts, rules and verdict for every document; documents labelled good are the trusted ones."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    good = read(spark, root, "labels").where("quality = 1").select("doc_id")
    return judge_documents(documents, likelihood_ratios(good, documents)).drop("ratio")


def repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the passages of 100 bytes that occurred earlier."""
    left = remove_repeated_spans(read(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
