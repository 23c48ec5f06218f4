"""Reports, loads and counters on nine hand-worked raw rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from civitas.operators import counters, monthly, reports
from civitas.plans.loading import rebuild_curated_tables
from civitas.sources.tables import scan_tables
from tests.staging_rows import HAND_WORKED, staging_frame

D = dt.date


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hand-worked"))
    rebuild_curated_tables(spark, staging_frame(spark, HAND_WORKED), root)
    return scan_tables(spark, root)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_load_counts(tables):
    assert tables.municipalities.count() == 4
    assert tables.persons.count() == 3
    assert tables.payments.count() == 8
    assert tables.persons.where("person_id = 1").first()["person_name"] == "P ONE"
    assert tables.payments.select("payment_id").distinct().count() == 8


def test_payment_history_flags_only_last_years_month(tables):
    got = rows(reports.payment_history(tables.payments, tables.persons, tables.municipalities, 1, 10, 2024))
    assert [r[3] for r in got] == ["12-2023", "01-2024", "02-2024", "06-2024"]
    assert [r[4] for r in got] == [True, False, False, False]
    assert [r[5] for r in got] == ["12-2023", None, None, None]
    assert [r[2] for r in got] == [False, True, True, True]


def test_state_concentration(tables):
    got = rows(reports.state_concentration(tables.payments, tables.municipalities, 2024))
    assert [r[0] for r in got] == ["AA", "BB"]
    aa, bb = got
    assert aa[1] == Decimal("5000.00") and bb[1] == Decimal("1000.00")
    assert aa[2] == pytest.approx(83.333333, abs=1e-6) and aa[3] == pytest.approx(83.333333, abs=1e-6)
    assert bb[2] == pytest.approx(16.666667, abs=1e-6) and bb[3] == pytest.approx(100.0)
    assert (aa[4], aa[5], bb[4], bb[5]) == (2500.0, 2500.0, 1000.0, 1000.0)


def test_monthly_change_vs_state(tables):
    got = rows(reports.monthly_change_vs_state(tables.payments, tables.municipalities, "ALFA", "AA", 2024))
    assert got == [
        ("2024-01", 2, Decimal("2"), Decimal("0.00"), Decimal("0.00")),
        ("2024-02", 1, Decimal("1"), Decimal("-50.00"), Decimal("-50.00")),
        ("2024-06", 1, Decimal("1"), Decimal("0.00"), Decimal("0.00")),
    ]


@pytest.mark.parametrize("months,expected", [(3, (2, 1, Decimal("50.00"))), (2, (2, 0, Decimal("0.00")))])
def test_continuous_dependency_is_exact(tables, months, expected):
    got = rows(reports.continuous_dependency(tables.payments, tables.municipalities, "ALFA", "AA", 2024, months))
    assert got == [expected]


def test_continuous_dependency_of_unknown_city(tables):
    got = rows(reports.continuous_dependency(tables.payments, tables.municipalities, "NOWHERE", "AA", 2024))
    assert got == [(0, 0, None)]


def test_payment_outliers(tables):
    got = rows(reports.payment_outliers(tables.payments, tables.persons, tables.municipalities, 2024, 2))
    assert got == [("P ONE", "ALFA", "AA", Decimal("2100.00"), 1000.0)]


def test_high_spend_is_strict(tables):
    got = rows(reports.high_spend_municipalities(tables.payments, tables.municipalities, 1000))
    assert got == [("ALFA", "AA", Decimal("4600.00"), 2)]


def test_capital_vs_interior(tables):
    got = sorted(rows(reports.capital_vs_interior(tables.payments, tables.municipalities, "AA", "ALFA", 2024)))
    assert got == [("capital", Decimal("4000.00"), 2), ("interior", Decimal("1000.00"), 1)]


def test_beneficiary_change(tables):
    got = rows(reports.beneficiary_change(tables.payments, tables.municipalities, D(2024, 1, 1), D(2024, 6, 1)))
    assert got == [("AA", 2, 2, 0), ("BB", 1, 0, -1)]


def test_median_beneficiaries(tables):
    got = rows(reports.median_beneficiaries(tables.payments, tables.municipalities, ["BB"]))
    assert got == [("AA", 1.5)]


def test_top_municipalities(tables):
    got = rows(reports.top_municipalities(tables.payments, tables.municipalities, 2024, ["AA"], 10))
    assert got == [
        ("focus", 1, "ALFA", "AA", 1000.0),
        ("national", 1, "ALFA", "AA", 1000.0),
        ("national", 1, "ALFA", "BB", 1000.0),
        ("focus", 2, "BETA", "AA", 500.0),
        ("national", 3, "BETA", "AA", 500.0),
    ]
    top_one = rows(reports.top_municipalities(tables.payments, tables.municipalities, 2024, ["AA"], 1))
    assert top_one == [("focus", 1, "ALFA", "AA", 1000.0), ("national", 1, "ALFA", "AA", 1000.0)]


def test_payment_bands(tables):
    got = sorted(rows(reports.payment_bands(tables.payments, tables.municipalities, 2024, ["AA"], 700)))
    assert got[0][:4] == ("focus", 6, 5, 1) and got[0][4] == pytest.approx(16.666667, abs=1e-6)
    assert got[1] == ("other", 1, 0, 1, 100.0)


def test_state_payment_stats_puts_null_deviation_first(tables):
    got = rows(reports.state_payment_stats(tables.payments, tables.municipalities, 2024))
    assert got[0] == ("BB", Decimal("1000.00"), Decimal("1000.00"), 1000.0, None)
    assert got[1][:3] == ("AA", Decimal("500.00"), Decimal("2100.00"))
    assert got[1][3] == pytest.approx(833.333333, abs=1e-6)
    assert got[1][4] == pytest.approx(625.033332, abs=1e-6)


def test_municipality_profile(tables):
    got = rows(reports.municipality_profile(tables.payments, tables.municipalities, 10, 2024))
    assert got == [("ALFA", "AA", Decimal("4000.00"), 2, 1000.0, D(2024, 1, 1), D(2024, 6, 1))]
    assert rows(reports.municipality_profile(tables.payments, tables.municipalities, 30, 2024)) == []
    assert rows(reports.municipality_profile(tables.payments, tables.municipalities, 99, 2024)) == []


def test_profiles_all_equal_single_profiles(tables):
    every = {r[0]: r[1:] for r in rows(reports.municipality_profiles_all(tables.payments, tables.municipalities, 2024))}
    for code, profile in every.items():
        single = rows(reports.municipality_profile(tables.payments, tables.municipalities, code, 2024))
        assert single == [profile]


def test_counters(tables):
    backfill = {r[0]: r[3] for r in rows(counters.beneficiary_counts(tables.municipalities, tables.payments))}
    assert backfill == {10: 2, 11: 1, 20: 1, 30: 0}
    first = {r[0]: r[3] for r in rows(counters.first_payment_counts(tables.payments, tables.municipalities))}
    assert first == {10: 2, 11: 0, 20: 1, 30: 0}
    counts = counters.beneficiary_counts(tables.municipalities, tables.payments)
    medians = rows(counters.median_from_counter(counts, ["BB"]))
    assert medians == [("AA", 1.5), ("CC", 0.0)]
    assert rows(counters.counter_lookup(counts, 10)) == [("ALFA", 2)]
    assert rows(counters.counter_lookup(counts, 99)) == []


def test_update_is_idempotent_and_matches_backfill(tables):
    m, p = tables.municipalities, tables.payments
    for cut in [D(2024, 1, 1), D(2024, 3, 1), D(2024, 6, 1)]:
        prior = p.where(p.competence_month < cut)
        batch = p.where(p.competence_month == cut)
        state = counters.update_beneficiary_counts(
            counters.beneficiary_counts(m, prior), counters.seen_pairs(prior, m), batch, m
        )
        again = counters.update_beneficiary_counts(state.counts, state.pairs, batch, m)
        expected = rows(counters.beneficiary_counts(m, p.where(p.competence_month <= cut)))
        assert sorted(rows(state.counts)) == sorted(expected)
        assert sorted(rows(again.counts)) == sorted(expected)


def test_replay_ends_at_backfill_and_never_falls(tables):
    replay = rows(monthly_sorted(counters.replay_monthly_counter_updates(tables.payments, tables.municipalities)))
    by_code = {}
    for month, code, count in replay:
        by_code.setdefault(code, []).append(count)
    assert all(a <= b for series in by_code.values() for a, b in zip(series, series[1:]))
    assert {c: s[-1] for c, s in by_code.items()} == {10: 2, 11: 1, 20: 1, 30: 0}
    assert {r[0] for r in replay} == {D(2024, 1, 1), D(2024, 3, 1), D(2024, 6, 1)}


def monthly_sorted(df):
    return df.orderBy("municipality_id", "competence_month")


def test_new_and_lost(tables):
    got = {(r[0], r[1]): r[2:] for r in rows(monthly.new_and_lost_beneficiaries(tables.payments, tables.municipalities, 2024))}
    assert got[(10, D(2024, 1, 1))] == (2, 1, 0)
    assert got[(10, D(2024, 2, 1))] == (1, 0, 1)
    assert got[(10, D(2024, 3, 1))] == (0, 0, 1)
    assert got[(10, D(2024, 6, 1))] == (1, 0, 0)
    assert got[(10, D(2024, 7, 1))] == (0, 0, 1)
    assert got[(11, D(2024, 6, 1))] == (1, 1, 0)
    assert (10, D(2024, 4, 1)) not in got


def test_benefit_changes_compare_consecutive_months_only(tables):
    got = {(r[0], r[1]): r[2:] for r in rows(monthly.benefit_changes_by_state(tables.payments, tables.municipalities, 2024))}
    assert got == {
        ("AA", D(2024, 1, 1)): (1, 0, 0, 1, Decimal("0.00")),
        ("AA", D(2024, 2, 1)): (1, 0, 0, 1, Decimal("0.00")),
    }


def test_rank_within_state(tables):
    got = sorted(rows(reports.municipality_rank_within_state(tables.payments, tables.municipalities, 2024)))
    assert [(r[0], r[1], r[3], r[5]) for r in got] == [("AA", 10, 2, 1), ("AA", 11, 1, 2), ("BB", 20, 1, 1)]
    assert got[0][6] == pytest.approx(80.0) and got[2][6] == pytest.approx(100.0)


def test_two_payment_dates_in_one_month_count_as_one_month(spark, tables):
    paid = tables.payments.where("person_id = 1 AND municipality_id = 10").limit(1)
    dates = spark.createDataFrame([(D(2024, 3, 1),), (D(2024, 3, 15),)], "day date")
    twice = paid.crossJoin(dates).drop("reference_month").withColumnRenamed("day", "reference_month")
    assert rows(reports.continuous_dependency(twice, tables.municipalities, "ALFA", "AA", 2024, 1))[0][:2] == (1, 1)
    every = monthly.continuous_dependency_all_municipalities(twice, tables.municipalities, 2024, 1)
    assert every.where("municipality_id = 10").first()["continuous_beneficiaries"] == 1
