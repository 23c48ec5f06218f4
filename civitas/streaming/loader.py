"""Continuous load of raw payment files with the rules of the monthly batch load."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civitas.plans.loading import append_payment_batch
from civitas.schemas import STAGING
from civitas.sources.staging import staging_csv_options


def stream_load_id(checkpoint: str, batch_id: int) -> str:
    """Name of one micro-batch's load: stable for a given checkpoint, so a replay reuses it."""
    return f"stream-{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:16]}-{batch_id}"


def stream_load_payment_files(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    header: bool = True,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every raw file landing in ``source`` to the curated tables under ``root``.

    Each micro-batch is an :func:`append_payment_batch` with a load id derived from the
    batch id. A batch replayed after a restart gets the same load id and rewrites its own
    partitions, so no row is appended twice; the checkpoint makes sure none is skipped.
    There is no lateness cutoff: a row for an old month loads like any other.
    """
    reader = spark.readStream.schema(STAGING).options(**staging_csv_options(sep, encoding, header))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(source)

    def load(batch: DataFrame, batch_id: int) -> None:
        append_payment_batch(batch.sparkSession, batch, root, load_id=stream_load_id(checkpoint, batch_id))

    writer = raw.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
