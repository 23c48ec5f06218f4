"""Rule checks on raw rows, typed extraction, merges, id assignment and the two loads."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civitas.operators import load
from civitas.operators.validation import check_staging_columns, good_rows
from civitas.plans import storage
from civitas.plans.loading import BadBatchError, append_payment_batch, rebuild_curated_tables
from civitas.plans.table_function import register_profile_function
from civitas.schemas import STAGING_COLUMNS
from civitas.sources.staging import read_staging
from civitas.sources.tables import read_table, scan_tables
from civitas.streaming.loader import stream_load_payment_files
from tests.staging_rows import HAND_WORKED, staging_frame

# Made-up rows, each breaking one rule (or none, for the last two).
ODD_ROWS = [
    ("2024-07-01", "2024-07-01", "AA", "10", "ALFA", "T1", "5", "P FIVE", "1.234,56"),
    ("2024-07-01", "2024-07-01", "AA", "10", "ALFA", "T1", "6", "P SIX", "100000000,00"),
    ("2024-07-01", "2024-02-30", "AA", "10", "ALFA", "T1", "7", "P SEVEN", "600,00"),
    ("2024-07-01", "2024-07-01", "AA", "10", "ALFA", "T1", " ", "P SPACE", "600,00"),
    ("2024-07-01", "2024-07-01", "AA", "10", "ALFA", "T1", "8", None, "600,00"),
    ("2024-07-01", "2024-07-01", "AAA", "10", "ALFA", "T1", "9", "P NINE", "600,00"),
    ("2024-07-01", "2024-07-01", "AA", "1O", "ALFA", None, None, "P LETTER O", "600,00"),
    ("2024-7-1", "2024-7-1", "AA", "0010", "ALFA", "", "000000000011", "P ELEVEN", "99999999,99"),
    ("2024-07-01", "2024-07-01", "AA", "10", "ALFA", None, "", None, None),
]


def violations(spark, rows):
    found = check_staging_columns(staging_frame(spark, rows)).collect()
    return sorted(((r["person_id"] or ""), r["column_name"], r["rule"]) for r in found)


def test_a_trailing_line_break_breaks_a_number(spark):
    row = ("2024-07-01", "2024-07-01", "AA", "10\n", "ALFA", "T1", "1\n", "P ONE", "600,00\n")
    assert {column for _, column, _ in violations(spark, [row])} == {"municipality_id", "person_id", "amount"}


def test_each_broken_rule_is_listed(spark):
    assert violations(spark, ODD_ROWS) == sorted(
        [
            ("5", "amount", "bad_value"),
            ("6", "amount", "bad_value"),
            ("7", "reference_month", "bad_value"),
            (" ", "person_id", "bad_value"),
            ("8", "person_name", "missing"),
            ("9", "state", "too_long"),
            ("", "municipality_id", "bad_value"),
        ]
    )


def test_clean_rows_have_no_violations(spark):
    assert violations(spark, HAND_WORKED) == []


def test_typed_extraction(spark):
    good = good_rows(staging_frame(spark, ODD_ROWS))
    payments = [tuple(r) for r in load.extract_payments(good).collect()]
    assert payments == [(dt.date(2024, 7, 1), dt.date(2024, 7, 1), 10, 11, Decimal("99999999.99"))]
    persons = [tuple(r) for r in load.extract_persons(good).collect()]
    assert persons == [(11, "P ELEVEN", "")]
    assert [tuple(r) for r in load.extract_municipalities(good).collect()] == [(10, "ALFA", "AA")]


def test_smallest_spelling_wins(spark):
    rows = [
        ("2024-07-01", "2024-07-01", "AA", "0043", "SÃO X", None, "1", "ANA X ", "1,00"),
        ("2024-07-01", "2024-07-01", "AA", "43", "SAO X", "T", "01", "ANA X", "1,00"),
        ("2024-07-01", "2024-07-01", "AA", "43", "Sao X", None, "1", "ANA X", "1,00"),
        ("2024-07-01", "2024-07-01", "AA", "43", "SAO X ", "", "1", "ana x", "1,00"),
    ]
    good = good_rows(staging_frame(spark, rows))
    assert [tuple(r) for r in load.extract_municipalities(good).collect()] == [(43, "SAO X", "AA")]
    assert [tuple(r) for r in load.extract_persons(good).collect()] == [(1, "ANA X", None)]


def test_merge_keeps_stored_rows(spark):
    stored = spark.createDataFrame([(10, "ALFA", "AA")], "municipality_id int, municipality_name string, state string")
    incoming = spark.createDataFrame(
        [(10, "ALFA NOVA", "AA"), (12, "DELTA", "AA")], "municipality_id int, municipality_name string, state string"
    )
    once = load.merge_new_municipalities(stored, incoming)
    twice = load.merge_new_municipalities(once, incoming)
    assert sorted(map(tuple, once.collect())) == [(10, "ALFA", "AA"), (12, "DELTA", "AA")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_assigned_ids_are_unique_and_above_stored(spark):
    payments = load.extract_payments(good_rows(staging_frame(spark, HAND_WORKED))).repartition(3)
    ided = load.assign_payment_ids(payments, after=1_000)
    ids = [r[0] for r in ided.select("payment_id").collect()]
    assert len(ids) == len(set(ids)) == 8 and min(ids) > 1_000


def test_rebuild_refuses_bad_batch_and_writes_nothing(spark, tmp_path):
    root = str(tmp_path / "tables")
    with pytest.raises(BadBatchError):
        rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED + ODD_ROWS), root)
    assert not (tmp_path / "tables").exists()


def test_rebuild_quarantines_bad_rows(spark, tmp_path):
    root = str(tmp_path / "tables")
    written = rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED + ODD_ROWS), root, quarantine=True)
    assert written.count() == 9
    quarantined = storage.read_quarantine(spark, root).select(*STAGING_COLUMNS)
    assert quarantined.count() == 7
    t = scan_tables(spark, root)
    assert t.persons.where("person_id = 11").count() == 1
    assert t.payments.join(t.persons, "person_id", "left_anti").count() == 0
    assert t.payments.join(t.municipalities, "municipality_id", "left_anti").count() == 0


def test_append_keeps_dimensions_and_appends_payments_again(spark, tmp_path):
    root = str(tmp_path / "tables")
    rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED), root)
    batch = [
        ("2024-07-01", "2024-07-01", "AA", "10", "ALFA RENAMED", "T1", "1", "P RENAMED", "600,00"),
        ("2024-07-01", "2024-07-01", "AA", "12", "DELTA", None, "4", "P FOUR", "650,00"),
        ("2024-07-01", "2024-07-01", "AA", "12", "DELTA", None, "4", "P FOUR", "650,00"),
    ]
    first = append_payment_batch(spark, staging_frame(spark, batch), root, load_id="2024-07")
    assert first.count() == 3
    assert first.agg(F.min("payment_id")).first()[0] > storage.loaded_payments(spark, root, ["initial"]).agg(F.max("payment_id")).first()[0]
    t = scan_tables(spark, root)
    assert t.municipalities.where("municipality_id = 10").first()["municipality_name"] == "ALFA"
    assert t.persons.where("person_id = 1").first()["person_name"] == "P ONE"
    assert (t.municipalities.count(), t.persons.count(), t.payments.count()) == (5, 4, 11)
    second = append_payment_batch(spark, staging_frame(spark, batch), root, load_id="2024-08")
    t = scan_tables(spark, root)
    assert second.count() == 3
    assert (t.municipalities.count(), t.persons.count(), t.payments.count()) == (5, 4, 14)
    assert t.payments.select("payment_id").distinct().count() == 14


def test_replaying_a_load_replaces_its_own_rows(spark, tmp_path):
    root = str(tmp_path / "tables")
    rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED), root)
    batch = staging_frame(spark, HAND_WORKED[:3])
    append_payment_batch(spark, batch, root, load_id="2024-07")
    append_payment_batch(spark, batch, root, load_id="2024-07")
    assert read_table(spark, root, "payments").count() == 11


def test_replaying_a_load_with_fewer_rows_leaves_nothing_of_the_first_run(spark, tmp_path):
    root = str(tmp_path / "tables")
    rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED), root)
    bad = tuple("x" if name == "amount" else value for name, value in zip(STAGING_COLUMNS, HAND_WORKED[0], strict=True))
    append_payment_batch(spark, staging_frame(spark, [*HAND_WORKED, bad]), root, load_id="2024-07")
    append_payment_batch(spark, staging_frame(spark, HAND_WORKED[:1]), root, load_id="2024-07")
    assert storage.loaded_payments(spark, root, ["2024-07"]).count() == 1
    assert storage.read_quarantine(spark, root).where("load_id = '2024-07'").count() == 0


def test_a_load_between_two_runs_of_a_stream_keeps_its_payments(spark, tmp_path):
    root, source = str(tmp_path / "tables"), tmp_path / "incoming"
    source.mkdir()
    rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED), root)

    def stream(name, rows):
        with open(source / name, "w", encoding="latin-1", newline="") as handle:
            csv.writer(handle, delimiter=";").writerows([STAGING_COLUMNS, *rows])
        stream_load_payment_files(spark, str(source), root, str(tmp_path / "state")).awaitTermination()

    before = read_table(spark, root, "payments").count()
    stream("1.csv", HAND_WORKED[:1])
    append_payment_batch(spark, staging_frame(spark, HAND_WORKED[:3]), root, load_id="2024-07")
    stream("2.csv", HAND_WORKED[:1])
    assert read_table(spark, root, "payments").count() == before + 5


def test_a_line_with_surplus_fields_stops_the_read(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(";".join(STAGING_COLUMNS) + "\n" + ";".join("abcdefghijk") + "\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_staging(spark, str(tmp_path / "raw.csv")).collect()


def test_profile_function_sees_payments_appended_after_it_was_made(spark, tmp_path):
    root = str(tmp_path / "tables")
    rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED), root)
    name = register_profile_function(spark, root)
    total = lambda: spark.sql(f"SELECT sum(total_amount) FROM {name}({int(HAND_WORKED[0][3])}, 2024)").first()[0]
    before = total()
    append_payment_batch(spark, staging_frame(spark, HAND_WORKED), root, load_id="2024-07")
    assert total() == 2 * before


def test_staging_files_round_trip(spark, tmp_path):
    # Made-up raw rows with accents, a single-space value, leading zeros and a value that needs quotes.
    rows = [
        ("2024-07-01", "2024-7-1", "AA", "0043", "SÃO JOSÉ", None, " ", "ANA; X", "600,00"),
        ("2024-07-01", "2024-07-01", "AA", "43", "SAO JOSE ", "", "000000000012", 'BIA "B"', "1.234,56"),
    ]
    folder = tmp_path / "raw"
    folder.mkdir()
    for i, row in enumerate(rows):
        with open(folder / f"part-{i}.csv", "w", encoding="latin-1", newline="") as handle:
            writer = csv.writer(handle, delimiter=";", quoting=csv.QUOTE_MINIMAL)
            writer.writerow(STAGING_COLUMNS)
            writer.writerow(["" if v is None else v for v in row])
    got = sorted(tuple(r) for r in read_staging(spark, str(folder)).collect())
    expected = sorted(tuple(None if v in (None, "") else v for v in row) for row in rows)
    assert got == expected


def test_append_to_tables_without_a_load_log_starts_above_stored_ids(spark, tmp_path):
    root = str(tmp_path / "tables")
    stored = rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED), root)
    plain = str(tmp_path / "plain")
    t = scan_tables(spark, root)
    t.municipalities.write.parquet(f"{plain}/municipalities")
    t.persons.write.parquet(f"{plain}/persons")
    shifted = stored.withColumn("payment_id", F.col("payment_id") + 1_000_000)
    shifted.write.parquet(f"{plain}/payments")
    appended = append_payment_batch(spark, staging_frame(spark, HAND_WORKED[:2]), plain, load_id="2024-07")
    assert appended.agg(F.min("payment_id")).first()[0] > shifted.agg(F.max("payment_id")).first()[0]


def test_name_mismatches_normalise_accents_case_and_spaces(spark):
    from civitas.operators.staging_audit import staging_name_mismatches

    registry = spark.createDataFrame(
        [(43, "SAO JOSE DO NORTE", "AA")], "municipality_id int, municipality_name string, state string"
    )
    base = ("2024-07-01", "2024-07-01")
    spellings = ["SAO JOSE DO NORTE", "SÃO JOSÉ DO NORTE", "Sao Jose  do norte ", "SAO JOSE DO SUL"]
    rows = [base + ("AA", "0043", name, None, "1", "P ONE", "1,00") for name in spellings]
    rows.append(base + ("BB", "43", "SAO JOSE DO NORTE", None, "1", "P ONE", "1,00"))
    got = {
        (r["staging_name"], r["staging_state"]): (r["rows"], r["same_when_normalized"])
        for r in staging_name_mismatches(good_rows(staging_frame(spark, rows)), registry).collect()
    }
    assert got == {
        ("SÃO JOSÉ DO NORTE", "AA"): (1, True),
        ("Sao Jose  do norte ", "AA"): (1, True),
        ("SAO JOSE DO SUL", "AA"): (1, False),
        ("SAO JOSE DO NORTE", "BB"): (1, False),
    }
