"""Tables change together, keep their history apart by load, and the stored counter follows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civitas.operators import deliveries
from civitas.operators.counters import beneficiary_counts
from civitas.plans import jobs, loading, maintenance, report_run, storage
from civitas.schemas import PAYMENTS, PERSONS, STAGING
from civitas.session import checkpoint_root
from civitas.sources.tables import read_table, scan_tables
from tests.staging_rows import HAND_WORKED, staging_frame
from tests.test_approx_and_plans import _plan


def row(person, code, amount="100,00", name="ALFA", month="2024-07-01"):
    """A made-up raw row."""
    return (month, month, "AA", str(code), name, None, str(person), f"P {person}", amount)


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def recounted(spark, root):
    t = scan_tables(spark, root)
    return rows_of(beneficiary_counts(t.municipalities, t.payments), "municipality_id", "beneficiary_count")


def stored(spark, root):
    return rows_of(maintenance.stored_beneficiary_counts(spark, root), "municipality_id", "beneficiary_count")


@pytest.fixture
def root(spark, tmp_path):
    root = str(tmp_path / "tables")
    loading.rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED), root)
    return root


def test_a_failure_between_two_tables_leaves_the_old_state(spark, root, monkeypatch):
    before = {name: rows_of(read_table(spark, root, name), "*") for name in ("municipalities", "persons", "payments")}
    extract = loading.extract_payments

    def fail(good):
        raise RuntimeError("lost")

    monkeypatch.setattr(loading, "extract_payments", fail)
    with pytest.raises(RuntimeError, match="lost"):
        loading.rebuild_curated_tables(spark, staging_frame(spark, [row(9, 90)]), root)
    assert {name: rows_of(read_table(spark, root, name), "*") for name in before} == before
    monkeypatch.setattr(loading, "extract_payments", extract)
    loading.rebuild_curated_tables(spark, staging_frame(spark, [row(9, 90)]), root)
    assert rows_of(read_table(spark, root, "payments"), "person_id", "municipality_id") == [(9, 90)]
    assert not [f for f in os.listdir(checkpoint_root(spark)) if f.startswith("batch-")]


def test_rebuilding_a_root_of_single_files_replaces_them_for_readers(spark, root, tmp_path):
    plain = tmp_path / "plain"
    for name in ("municipalities", "persons", "payments"):
        read_table(spark, root, name).coalesce(1).write.parquet(str(tmp_path / name))
        plain.mkdir(exist_ok=True)
        (file,) = (tmp_path / name).glob("part-*.parquet")
        (plain / f"{name}.parquet").write_bytes(file.read_bytes())
    appended = loading.append_payment_batch(spark, staging_frame(spark, [row(1, 12)]), str(plain), "2024-07")
    assert appended.count() == 1 and read_table(spark, str(plain), "payments").count() == 9
    assert stored(spark, str(plain)) == recounted(spark, str(plain))
    loading.rebuild_curated_tables(spark, staging_frame(spark, [row(9, 90)]), str(plain))
    assert read_table(spark, str(plain), "payments").count() == read_table(spark, str(plain), "persons").count() == 1


def test_the_stored_counter_equals_a_recount_after_loads_and_replays(spark, root):
    july = [row(1, 10), row(1, 11), row(5, 10), row(6, 20)]
    august = [row(5, 10), row(6, 30, name="GAMA"), row(7, 30, name="GAMA"), row(7, 30, name="GAMA")]
    loading.append_payment_batch(spark, staging_frame(spark, july), root, "2024-07")
    assert stored(spark, root) == recounted(spark, root)
    loading.append_payment_batch(spark, staging_frame(spark, august), root, "2024-08")
    assert stored(spark, root) == recounted(spark, root) == [(10, 3), (11, 2), (20, 2), (30, 2)]
    # July again, without person 5 (whom August also paid) and person 6 (whom only July paid there).
    loading.append_payment_batch(spark, staging_frame(spark, [row(1, 11), row(8, 11)]), root, "2024-07")
    assert stored(spark, root) == recounted(spark, root) == [(10, 3), (11, 3), (20, 1), (30, 2)]
    loading.append_payment_batch(spark, staging_frame(spark, august), root, "2024-08")
    assert stored(spark, root) == recounted(spark, root)


def test_counter_readers_leave_the_payments_alone(spark, root):
    assert jobs.counter_lookup(spark, root, 10).collect() == [("ALFA", 2)]
    for df in (jobs.counter_lookup(spark, root, 10), jobs.median_from_counter(spark, root)):
        assert "data/payments" not in _plan(df)


def test_small_batches_do_not_shuffle_stored_persons(spark, root):
    change = storage.Change(spark, root)
    incoming = spark.createDataFrame([(1, "P ONE", None), (77, "P NEW", None)], PERSONS)
    reach = loading.reach_of(incoming)
    assert reach.small and len(reach.buckets) <= 2
    added = loading.not_stored(incoming, change.now.read("persons", buckets=reach.buckets), ["person_id"], True)
    assert rows_of(added, "person_id") == [(77,)]
    plan = _plan(added)
    assert "BroadcastHashJoin LeftSemi" in plan and "bucket" in plan


def test_deliveries_are_loaded_in_turn(spark, root):
    batches = {
        "2024-08": [row(5, 40, "10,00", "NOVA"), row(1, 10, "20,00")],
        "2024-07": [row(5, 40, "1,00", "NOVA"), row(5, 40, "1,00", "NOVA"), row("", 41, name="SO NOME"), row(6, 40, "x")],
    }
    given = None
    for load, rows in batches.items():
        frame = staging_frame(spark, rows).withColumn("load_id", F.lit(load))
        given = frame if given is None else given.unionByName(frame)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in loading.load_monthly_deliveries(spark, given, root).collect()}
    assert got[("2024-07", 40)] == (2, Decimal("2.00"), 1, 1)
    assert got[("2024-07", 41)] == (0, Decimal("0.00"), 0, 0)
    assert got[("2024-08", 40)] == (1, Decimal("10.00"), 0, 1)
    assert got[("2024-08", 10)] == (1, Decimal("20.00"), 0, 2)
    assert len(got) == 12
    assert rows_of(jobs.quarantine_summary(spark, root), "*") == [("2024-07", "amount", "bad_value", 1)]


def test_typed_payments_without_parents_leave_no_trace(spark, root):
    day = dt.date(2024, 7, 1)
    # Made-up payments: stored parents, a new person, unknown person, unknown code, a null amount, a repeat.
    cases = [(1, 10), (50, 10), (99, 10), (1, 77), (50, 10)]
    given = [(None, day, day, code, person, Decimal("5.00")) for person, code in cases] + [(None, day, day, 10, 1, None)]
    schema = "payment_id bigint, competence_month date, reference_month date, municipality_id int, person_id bigint, amount decimal(10,2)"
    payments = spark.createDataFrame(given, schema).drop("payment_id")
    persons = spark.createDataFrame([(50, "P NEW", None), (1, "P OTHER", "T")], PERSONS)
    largest = read_table(spark, root, "payments").agg(F.max("payment_id")).first()[0]
    result = loading.append_typed_payments(spark, persons, payments, root, "typed")
    assert result.columns == [*PAYMENTS.names, "outcome"]
    got = result.collect()
    assert sorted((r["person_id"], r["municipality_id"], r["outcome"]) for r in got) == [
        (1, 10, "appended"), (1, 10, "refused"), (1, 77, "refused"), (50, 10, "appended"), (50, 10, "appended"), (99, 10, "refused"),
    ]
    assert all((r["payment_id"] is None) == (r["outcome"] == "refused") for r in got)
    ids = [r["payment_id"] for r in got if r["payment_id"] is not None]
    assert min(ids) > largest and len(set(ids)) == 3
    t = scan_tables(spark, root)
    assert (t.payments.count(), t.municipalities.count()) == (11, 4)
    assert rows_of(t.persons.where("person_id IN (1, 50, 99)"), "person_id", "person_name") == [(1, "P ONE"), (50, "P NEW")]
    assert stored(spark, root) == recounted(spark, root)
    with pytest.raises(ValueError, match="loaded before"):
        loading.append_typed_payments(spark, persons, payments, root, "typed")


def test_a_replay_after_renumbering_replaces_its_own_payments(spark, root):
    batch = staging_frame(spark, [row(1, 10), row(2, 11), row(3, 11)])
    loading.append_payment_batch(spark, batch, root, "2024-07")
    before = read_table(spark, root, "payments").count()
    changes = spark.createDataFrame([(10, 12, dt.date(2024, 7, 1))], "municipality_id int, new_municipality_id int, requested_on date")
    maintenance.rekey_municipalities(spark, root, changes)
    assert stored(spark, root) == recounted(spark, root)
    loading.append_payment_batch(spark, batch, root, "2024-07")
    assert read_table(spark, root, "payments").count() == before
    assert stored(spark, root) == recounted(spark, root)


def test_a_branch_leaves_its_source_alone(spark, root, tmp_path):
    branch = storage.branch_tables(spark, root, str(tmp_path / "branch"))
    loading.append_payment_batch(spark, staging_frame(spark, [row(1, 10)]), branch, "2024-07")
    assert read_table(spark, root, "payments").count() == 8 and read_table(spark, branch, "payments").count() == 9


def test_code_requests_are_decided_in_order(spark):
    requests = [
        (1, 10, 60, 1),  # chain: 10 becomes 60, then 61
        (2, 60, 61, 2),
        (3, 10, 70, 2),  # nobody has 10 now
        (4, 11, 10, 3),  # the freed code goes to another municipality
        (5, 20, 99, 4),  # swap of 20 and 21 through 99
        (6, 21, 20, 4),
        (7, 99, 21, 5),
        (8, 30, None, 5),  # unpaid, so removed
        (9, 30, 31, 6),
        (10, 61, None, 6),  # still paid
        (11, 21, 20, 7),  # taken
    ]
    schema = "request_id bigint, municipality_id int, new_municipality_id int, requested_on date"
    log = spark.createDataFrame([(i, a, b, dt.date(2024, 7, day)) for i, a, b, day in reversed(requests)], schema)
    registry = spark.createDataFrame([(c,) for c in (10, 11, 20, 21, 30)], "municipality_id int")
    payments = spark.createDataFrame([(c,) for c in (10, 10, 61, 20, 21, 21)], "municipality_id int")
    history = jobs.code_history.code_change_history(log, registry, payments)
    got = [tuple(r) for r in history.orderBy("request_id").select("outcome", "payments", "current_municipality_id").collect()]
    assert got == [
        ("applied", 2, 61), ("applied", 2, 61), ("absent", 0, None), ("applied", 0, 10), ("applied", 1, 21),
        ("applied", 2, 20), ("applied", 1, 21), ("deleted", 0, None), ("absent", 0, None), ("refused", 3, 61), ("refused", 1, 21),
    ]


def test_reports_of_one_run_share_a_version(spark, root, tmp_path, monkeypatch):
    out = str(tmp_path / "reports")
    arguments = {"person_id": 1, "municipality_id": 10, "city": "ALFA", "state": "AA"}
    first = dict(map(tuple, report_run.run_all_reports(spark, root, out, **arguments).collect()))
    expected = rows_of(spark.read.parquet(f"{out}/state_payment_stats"), "*")
    plain = jobs.state_concentration

    def with_a_load_meanwhile(spark, tables, **options):
        loading.append_payment_batch(spark, staging_frame(spark, [row(1, 10)]), root, "2024-07")
        return plain(spark, tables, **options)

    monkeypatch.setattr(jobs, "state_concentration", with_a_load_meanwhile)
    assert dict(map(tuple, report_run.run_all_reports(spark, root, out, **arguments).collect())) == first
    assert len(first) == 12 and first["high_spend_municipalities"] == 0
    assert rows_of(spark.read.parquet(f"{out}/state_payment_stats"), "*") == expected
    assert spark.read.parquet(f"{out}/high_spend_municipalities").count() == 0


def test_moves_and_cohorts_by_hand(spark):
    def paid(person, month, code, booked=None, amount="10.00"):
        return (0, dt.date(2024, booked or month, 1), dt.date(2024, month, 9), code, person, Decimal(amount))

    rows = [paid(1, 1, 10), paid(1, 2, 11), paid(1, 4, 10), paid(2, 1, 10), paid(2, 2, 20, booked=3), paid(2, 2, 10)]
    payments = spark.createDataFrame(rows, PAYMENTS)
    registry = spark.createDataFrame([(10, "A", "AA"), (11, "B", "AA"), (20, "C", "BB")], "municipality_id int, municipality_name string, state string")
    day = lambda month: dt.date(2024, month, 1)
    moves = jobs.beneficiaries.person_municipality_moves(payments)
    assert rows_of(moves, "*") == [(1, day(2), day(1), 10, 11), (1, day(4), day(2), 11, 10)]
    cohorts = jobs.beneficiaries.cohort_retention_by_state(payments, registry)
    assert rows_of(cohorts, "*") == [
        ("AA", day(1), day(1), 2, 2, 100.0), ("AA", day(1), day(2), 2, 2, 100.0), ("AA", day(1), day(4), 2, 1, 50.0),
        ("BB", day(2), day(2), 1, 1, 100.0),
    ]


def test_merged_persons_keep_one_id_and_all_payments(spark, root):
    loading.append_payment_batch(spark, staging_frame(spark, [row(7, 10), row(8, 10), row(8, 11), row(9, 11)]), root, "2024-07")
    # 9 and 8 are one person, 8 and 1 as well; nobody is stored under 55.
    requests = spark.createDataFrame([(9, 8), (8, 1), (1, 8), (55, 7)], "person_id bigint, same_person_id bigint")
    before = read_table(spark, root, "payments").count()
    merged = maintenance.merge_person_ids(spark, root, requests)
    assert rows_of(merged, "person_id", "surviving_person_id", "moved_payments") == [(8, 1, 2), (9, 1, 1)]
    t = scan_tables(spark, root)
    assert rows_of(t.persons, "person_id") == [(1,), (2,), (3,), (7,)]
    assert t.payments.count() == before and t.payments.where("person_id IN (8, 9)").count() == 0
    assert stored(spark, root) == recounted(spark, root)
    assert maintenance.merge_person_ids(spark, root, requests).count() == 0


def test_versions_and_missing_ids_of_persons(spark):
    def named(load, person, name, tax):
        return ("2024-07-01", "2024-07-01", "AA", "10", "ALFA", tax, person, name, "1,00", load)

    # Made-up deliveries.
    rows = [
        named("a", "1", "ANA", "T1"), named("a", "2", "BIA", None), named("b", "1", "Aná", "T1"), named("c", "1", "ANA", "T1"),
        named("c", "2", "BIA", None), named("b", "", " ana ", "T1"), named("b", None, "BIA", None), named("c", None, "CAIO", "T9"),
        named("a", "4", "EVA", "T4"), named("a", "5", "EVA", "T4"), named("b", None, "eva", "T4"),
    ]
    given = spark.createDataFrame(rows, StructType([*STAGING.fields, StructField("load_id", StringType())]))
    persons = spark.createDataFrame([(1, "ANA", "T1"), (3, "CID", None)], PERSONS)
    history = deliveries.person_version_history(persons, given).where("person_id < 4")
    assert rows_of(history, "*") == [
        (1, 1, "ANA", "T1", None, "b"), (1, 2, "Aná", "T1", "b", "c"), (1, 3, "ANA", "T1", "c", None),
        (2, 1, "BIA", None, "a", None), (3, 1, "CID", None, None, None),
    ]
    found = deliveries.recover_missing_person_ids(persons, given)
    assert rows_of(found, "load_id", "person_name", "candidates", "matched_person_id") == [
        ("b", " ana ", 1, 1), ("b", "BIA", 0, None), ("b", "eva", 2, None), ("c", "CAIO", 0, None),
    ]
