"""Key checks, restricted deletes and cascaded renumbering."""

from __future__ import annotations

import datetime as dt

from civitas.operators import integrity
from civitas.plans import maintenance
from civitas.plans.loading import rebuild_curated_tables
from civitas.sources.tables import read_table
from tests.staging_rows import HAND_WORKED, staging_frame

CHANGES = "municipality_id int, new_municipality_id int, requested_on date"


def _tables(spark, tmp_path):
    root = str(tmp_path / "tables")
    rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED), root)
    return root


def test_primary_and_foreign_keys(spark):
    m = spark.createDataFrame([(1, "A", "AA"), (1, "B", "AA")], "municipality_id int, municipality_name string, state string")
    pe = spark.createDataFrame([(5, "P", None)], "person_id bigint, person_name string, tax_id string")
    pa = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 1), 1, 6, 1), (1, dt.date(2024, 1, 1), dt.date(2024, 1, 1), 2, 5, 1)],
        "payment_id bigint, competence_month date, reference_month date, municipality_id int, person_id bigint, amount int",
    )
    keys = sorted(map(tuple, integrity.check_primary_keys(m, pe, pa).collect()))
    assert keys == [("municipalities", "1", 2), ("payments", "1", 2)]
    missing = sorted(map(tuple, integrity.check_foreign_keys(pa, pe, m).collect()))
    assert missing == [(1, 1, 6, "person"), (1, 2, 5, "municipality")]


def test_restricted_delete(spark, tmp_path):
    root = _tables(spark, tmp_path)
    changes = spark.createDataFrame([(10, None, dt.date(2024, 7, 1)), (30, None, dt.date(2024, 7, 1)), (99, None, dt.date(2024, 7, 1))], CHANGES)
    outcomes = {r[0]: (r[1], r[2]) for r in maintenance.delete_restricted_municipalities(spark, root, changes).collect()}
    assert outcomes == {10: (5, "refused"), 30: (0, "deleted"), 99: (0, "absent")}
    kept = {r[0] for r in read_table(spark, root, "municipalities").collect()}
    assert kept == {10, 11, 20}


def test_rekey_cascade(spark, tmp_path):
    root = _tables(spark, tmp_path)
    changes = spark.createDataFrame(
        [(11, 12, dt.date(2024, 7, 1)), (20, 10, dt.date(2024, 7, 1)), (77, 78, dt.date(2024, 7, 1)), (30, 40, dt.date(2024, 7, 1)), (10, 40, dt.date(2024, 7, 1))],
        CHANGES,
    )
    outcomes = {r[0]: (r[1], r[2], r[3]) for r in maintenance.rekey_municipalities(spark, root, changes).collect()}
    assert outcomes == {
        11: (12, "applied", 2),
        20: (10, "refused", 0),
        77: (78, "absent", 0),
        30: (40, "refused", 0),
        10: (40, "refused", 0),
    }
    registry, payments = read_table(spark, root, "municipalities"), read_table(spark, root, "payments")
    assert sorted(r[0] for r in registry.collect()) == [10, 12, 20, 30]
    assert payments.where("municipality_id = 12").count() == 2
    assert payments.count() == 8
    assert payments.join(registry, "municipality_id", "left_anti").count() == 0
