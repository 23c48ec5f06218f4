"""Approximate aggregates stay inside their error bounds; plans prune, push down and broadcast."""

from __future__ import annotations

import contextlib
import io
import math
import re

import pytest

from civitas.functions import groups
from civitas.operators import approx, audit, counters, monthly, reports
from civitas.plans import jobs
from civitas.sources.tables import scan_tables


def test_distinct_estimates_within_five_percent(spark, data_dir):
    t = scan_tables(spark, f"{data_dir}/sf0.01")
    est = approx.approx_beneficiaries_by_municipality(t.payments, t.municipalities)
    exact = counters.beneficiary_counts(t.municipalities, t.payments)
    joined = est.join(exact, "municipality_id").collect()
    assert len(joined) == t.municipalities.count()
    for r in joined:
        if r["beneficiary_count"] == 0:
            assert r["beneficiaries_estimate"] == 0
        else:
            assert abs(r["beneficiaries_estimate"] - r["beneficiary_count"]) <= 0.05 * r["beneficiary_count"]
    by_month = approx.approx_beneficiaries_by_state_month(t.payments, t.municipalities)
    exact_month = monthly.state_month_totals(t.payments, t.municipalities)
    pairs = by_month.join(exact_month, ["state", "reference_month"], "full").collect()
    assert len(pairs) == exact_month.count()
    for r in pairs:
        assert r["beneficiaries_estimate"] >= 1
        assert abs(r["beneficiaries_estimate"] - r["beneficiaries"]) <= 0.05 * r["beneficiaries"]


def test_quantiles_within_rank_error(spark, data_dir):
    t = scan_tables(spark, f"{data_dir}/sf0.01")
    got = approx.approx_amount_quantiles_by_state(t.payments, t.municipalities, 2024).collect()
    paid = t.payments.where("reference_month >= '2024-01-01' AND reference_month < '2025-01-01'").join(
        t.municipalities, "municipality_id"
    )
    amounts = {}
    for r in paid.select("state", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    assert len(got) == 5 * len(amounts)
    for r in got:
        values = sorted(amounts[r["state"]])
        n = len(values)
        target = math.ceil(r["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["amount"]]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_year_filter_reaches_the_scan_and_registry_is_broadcast(spark, data_dir):
    t = scan_tables(spark, f"{data_dir}/sf0.001")
    plan = _plan(reports.state_concentration(t.payments, t.municipalities, 2024))
    assert "GreaterThanOrEqual(reference_month,2024-01-01)" in plan
    assert "LessThan(reference_month,2025-01-01)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.beneficiary_tenure,
        jobs.multi_municipality_persons,
        jobs.same_month_repeat_payments,
        jobs.continuous_dependency_all_municipalities,
        jobs.municipality_profiles_all,
        jobs.state_concentration,
        jobs.high_spend_municipalities,
        jobs.beneficiary_change,
        jobs.median_beneficiaries,
    ],
)
def test_persons_are_counted_in_tasks_of_bounded_size(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    # Only a fixed number of tasks is never joined into fewer by adaptive execution.
    assert re.search(r"hashpartitioning\(person_id#\d+L?, \d+\), REPARTITION_BY_NUM", plan)


def test_more_payments_are_dealt_to_more_tasks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(groups, "DEALT_ROWS", 50)
    payments = scan_tables(spark, f"{data_dir}/sf0.001").payments
    plan = _plan(audit.same_month_repeat_payments(payments))
    # Counted where they were dealt to: copies for a second distinct count would be shuffled again.
    assert f", {payments.count() // 50 + 1}), REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_movers_are_found_in_as_many_tasks_as_were_dealt(spark, data_dir, monkeypatch):
    monkeypatch.setattr(groups, "DEALT_ROWS", 50)
    payments = scan_tables(spark, f"{data_dir}/sf0.001").payments
    of_year = payments.where("year(reference_month) = 2024").count()
    assert audit.multi_municipality_persons(payments, 2024).rdd.getNumPartitions() == of_year // 50 + 1


def test_scans_read_only_needed_columns(spark, data_dir):
    t = scan_tables(spark, f"{data_dir}/sf0.001")
    plan = _plan(reports.payment_bands(t.payments, t.municipalities, 2024))
    assert "ReadSchema: struct<reference_month:date,municipality_id:int,amount:decimal(10,2)>" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    t = scan_tables(spark, f"{data_dir}/sf0.001")
    a = sorted(map(tuple, monthly.municipality_month_totals(t.payments, t.municipalities).collect()))
    b = sorted(map(tuple, monthly.municipality_month_totals(t.payments.repartition(7), t.municipalities).collect()))
    assert a == b
    top = reports.top_municipalities(t.payments.repartition(5), t.municipalities)
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in reports.top_municipalities(t.payments, t.municipalities).collect()]


def test_only_the_spelling_audit_runs_python(spark, data_dir):
    import inspect

    from civitas.plans import jobs

    params = dict(person_id=1, municipality_id=1, city="X", state="AA", capital="X")
    # The first runs a job to find its winners; the others need a root with loads (see test_versions).
    elsewhere = {"top_beneficiaries_by_total", "counter_lookup", "median_from_counter"}
    with_python = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in elsewhere:
            continue
        kwargs = {k: v for k, v in params.items() if k in inspect.signature(fn).parameters}
        if "EvalPython" in _plan(fn(spark, f"{data_dir}/sf0.001", **kwargs)):
            with_python.append(name)
    assert with_python == ["staging_name_mismatches"]
