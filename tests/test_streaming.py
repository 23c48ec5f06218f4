"""Streaming counters and the streaming load survive stops and restarts."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from civitas.operators import counters, monthly
from civitas.plans import storage
from civitas.plans.loading import rebuild_curated_tables
from civitas.schemas import STAGING_COLUMNS
from civitas.sources.tables import read_table, scan_tables
from civitas.streaming import stream_beneficiary_counts, stream_load_payment_files, stream_state_month_totals
from tests.staging_rows import HAND_WORKED, staging_frame


def _split(payments, folder, parts):
    ordered = payments.orderBy("payment_id").collect()
    size = -(-len(ordered) // parts)
    chunks = [ordered[i : i + size] for i in range(0, len(ordered), size)]
    return chunks


def test_counts_stream_equals_batch_across_restarts(spark, data_dir, tmp_path):
    t = scan_tables(spark, f"{data_dir}/sf0.001")
    source, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    # Late payments (old reference months) arrive in the last chunk.
    late = t.payments.where(F.col("reference_month") < F.col("competence_month"))
    on_time = t.payments.where(F.col("reference_month") >= F.col("competence_month"))
    on_time.repartition(2).write.mode("append").parquet(source)
    stream_beneficiary_counts(spark, source, t.municipalities, sink, ck).awaitTermination()
    stream_beneficiary_counts(spark, source, t.municipalities, sink, ck).awaitTermination()
    late.write.mode("append").parquet(source)
    on_time.limit(50).write.mode("append").parquet(source)  # replayed payments change nothing
    stream_beneficiary_counts(spark, source, t.municipalities, sink, ck).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(sink).collect()))
    exact = counters.beneficiary_counts(t.municipalities, t.payments).where("beneficiary_count > 0")
    assert got == sorted(map(tuple, exact.select("municipality_id", "beneficiary_count").collect()))


def test_totals_stream_counts_late_payments(spark, data_dir, tmp_path):
    t = scan_tables(spark, f"{data_dir}/sf0.001")
    source, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    t.payments.where("reference_month >= '2024-01-01'").write.mode("append").parquet(source)
    stream_state_month_totals(spark, source, t.municipalities, sink, ck).awaitTermination()
    t.payments.where("reference_month < '2024-01-01'").write.mode("append").parquet(source)
    stream_state_month_totals(spark, source, t.municipalities, sink, ck).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(sink).collect()))
    exact = monthly.state_month_totals(t.payments, t.municipalities).select("state", "reference_month", "payments", "total_amount")
    assert got == sorted(map(tuple, exact.collect()))


def _write_csv(folder, name, rows):
    with open(folder / name, "w", encoding="latin-1", newline="") as handle:
        writer = csv.writer(handle, delimiter=";")
        writer.writerow(STAGING_COLUMNS)
        for row in rows:
            writer.writerow(["" if v is None else v for v in row])


def test_stream_load_appends_each_row_once(spark, tmp_path):
    root = str(tmp_path / "tables")
    rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED), root)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    ck = str(tmp_path / "ck")
    _write_csv(incoming, "a.csv", HAND_WORKED[:4])
    _write_csv(incoming, "b.csv", HAND_WORKED[4:])
    stream_load_payment_files(spark, str(incoming), root, ck, max_files_per_trigger=1).awaitTermination()
    stream_load_payment_files(spark, str(incoming), root, ck).awaitTermination()
    _write_csv(incoming, "c.csv", [("2024-07-01", "2022-03-01", "AA", "13", "EPSILON", None, "9", "P NINE", "10,00")])
    stream_load_payment_files(spark, str(incoming), root, ck).awaitTermination()
    payments = read_table(spark, root, "payments")
    assert payments.count() == 8 + 8 + 1
    assert payments.select("payment_id").distinct().count() == 17
    t = scan_tables(spark, root)
    assert t.payments.join(t.persons, "person_id", "left_anti").count() == 0
    assert t.payments.join(t.municipalities, "municipality_id", "left_anti").count() == 0
    assert storage.read_loads(spark, root).count() == 4
