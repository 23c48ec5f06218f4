"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, folder of tables) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.line_dedup import drop_similar_lines
from civitas.llm.mixing import draw_documents, mix_documents, text_version
from civitas.llm.near_duplicates import drop_near_duplicates
from civitas.llm.packing import pack_documents
from civitas.llm.quality_rules import fit_rules
from civitas.llm.shared import checkpoint_folder, labelled_sample, word_count


def keep_good_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier, learned from ``labels``, rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_rules(labelled_sample(documents, labels))
    return documents.where(model.score(F.col("text")) >= 0.5)


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop every line that resembles an earlier one."""
    return drop_similar_lines(documents)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return drop_near_duplicates(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Draw whole documents so that sources have their target weights; some are drawn repeatedly."""
    text = F.col("text")
    sized = documents.select("doc_id", "source", word_count(text).alias("size"), text_version(text).alias("version"))
    return draw_documents(documents, mix_documents(sized, cut_last=False))


def pack_sequences(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Place every token in a training sequence. Repeated documents are packed as often as drawn."""
    return pack_documents(documents)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; intermediate tables go to the checkpoint folder."""
    folder = f"{checkpoint_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, root).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
