"""Always-current aggregates over a stream of payment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civitas.schemas import PAYMENTS, TOTAL
from civitas.session import use_rocksdb_state_store


def read_payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment files (Parquet, curated schema) as they land in ``source``."""
    reader = spark.readStream.schema(PAYMENTS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _overwrite_sink(path: str):
    """foreachBatch writer that replaces the sink with the batch's complete result.

    The complete result is bounded by the number of keys (codes, or states and months), and
    rewriting it is idempotent, so a batch replayed after a restart leaves the same table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(result: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    use_rocksdb_state_store(result.sparkSession)
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_sink(sink_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def beneficiary_counts_stream(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Distinct persons per registered code over a payment stream.

    Each (code, person) pair passes the deduplication once, ever; the count per code then
    only rises. The registry is the static side of a semi-join, broadcast by the planner.
    """
    codes = municipalities.select("municipality_id")
    pairs = payments.select("municipality_id", "person_id").join(codes, "municipality_id", "left_semi")
    return (
        pairs.dropDuplicates(["municipality_id", "person_id"])
        .groupBy("municipality_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("beneficiary_count"))
    )


def stream_beneficiary_counts(
    spark: SparkSession,
    source: str,
    municipalities: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``sink_path`` holding the distinct beneficiaries of every paid code.

    Late payments always count (no watermark). The default trigger processes what is
    available and stops; pass e.g. ``{"processingTime": "1 minute"}`` to run continuously.
    """
    counts = beneficiary_counts_stream(read_payment_stream(spark, source), municipalities)
    return _start(counts, sink_path, checkpoint, trigger)


def state_month_totals_stream(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Payments and spending per state and reference month over a payment stream."""
    registry = municipalities.select("municipality_id", "state")
    return (
        payments.join(registry, "municipality_id")
        .groupBy("state", "reference_month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("payments"), F.sum("amount").cast(TOTAL).alias("total_amount"))
    )


def stream_state_month_totals(
    spark: SparkSession,
    source: str,
    municipalities: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``sink_path`` holding totals per state and reference month, however late a payment is."""
    totals = state_month_totals_stream(read_payment_stream(spark, source), municipalities)
    return _start(totals, sink_path, checkpoint, trigger)
