"""Helpers that several operators share: words, checkpoints and distributed running totals."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Rows of a group are dealt by their order hash to this many blocks, each summed on its own.
BLOCK_BITS = 12


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, which all executors share.

    Only a single-machine session may go without that setting; it gets a new temporary folder. A
    cluster without one is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the checkpoint folder, without its lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, as a compressed table: a fraction of the disk for wide or long tables.

    The result is read when it is used, so its files stay in the checkpoint folder after the session.
    """
    folder = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once even where body uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def labelled_sample(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most_rows`` documents, for fitting a model.

    Those with the smallest hashed ids are chosen among the labels, before any text is read, and texts are
    picked out where they lie. Null ids and labels are left out; of several labels for one id the smallest counts.
    """
    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def running_totals(
    rows: DataFrame, group: str, order: list[str], totals: dict[str, Column]
) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its column over the rows before in the group.

    ``order`` starts with a 64-bit hash; further columns break its ties. No task sees a whole
    group: its rows are dealt to blocks by the hash's leading bits, the blocks' sums are added up,
    and rows are summed within their block. ``rows`` is read twice, so pass a checkpointed table
    whose ``group`` column has no nulls.
    """
    block = F.shiftrightunsigned(F.col(order[0]), 64 - BLOCK_BITS)
    # Signed order: the blocks of negative hashes come first, as their rows do.
    half = 1 << (BLOCK_BITS - 1)
    keyed = rows.withColumn("_block", (block + half) % (2 * half))
    sums = keyed.groupBy(group, "_block").agg(*(F.sum(v).alias(f"_{n}") for n, v in totals.items()))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        group, "_block", *(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in totals)
    )
    within = Window.partitionBy(group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.join(starts, [group, "_block"])
        .withColumns({n: F.coalesce(F.sum(v).over(within), F.lit(0)) + F.col(f"_{n}") for n, v in totals.items()})
        .drop("_block", *(f"_{n}" for n in totals))
    )
