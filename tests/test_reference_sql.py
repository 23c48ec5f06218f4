"""Each report equals its reference SQL (run in DuckDB) on the small and the odd tables."""

from __future__ import annotations

from functools import partial

import pytest

from civitas.operators import counters
from civitas.operators.sql import reference_sql
from civitas.plans import jobs

CITY, STATE, CODE, PERSON = "VALE SERENO DO CERRADO", "MG", 4123, 10000012345

READ_ONLY = {
    "state_concentration": jobs.state_concentration,
    "state_concentration_by_month": jobs.state_concentration_by_month,
    "payment_history": partial(jobs.payment_history, person_id=PERSON, municipality_id=CODE),
    "monthly_change_vs_state": partial(jobs.monthly_change_vs_state, city=CITY, state=STATE),
    "continuous_dependency": partial(jobs.continuous_dependency, city=CITY, state=STATE),
    "payment_outliers": jobs.payment_outliers,
    "high_spend_municipalities": jobs.high_spend_municipalities,
    "capital_vs_interior": partial(jobs.capital_vs_interior, state=STATE, capital=CITY),
    "beneficiary_change": jobs.beneficiary_change,
    "median_beneficiaries": jobs.median_beneficiaries,
    "top_municipalities": jobs.top_municipalities,
    "payment_bands": jobs.payment_bands,
    "state_payment_stats": jobs.state_payment_stats,
    "municipality_profile": partial(jobs.municipality_profile, municipality_id=CODE),
    "profile_table_function": partial(jobs.profile_table_function, municipality_id=CODE),
    "municipality_profiles_all": jobs.municipality_profiles_all,
    "state_month_totals": jobs.state_month_totals,
    "municipality_month_totals": jobs.municipality_month_totals,
    "monthly_change_all_municipalities": jobs.monthly_change_all_municipalities,
    "continuous_dependency_all_municipalities": jobs.continuous_dependency_all_municipalities,
    "new_and_lost_beneficiaries": jobs.new_and_lost_beneficiaries,
    "beneficiary_change_by_month": jobs.beneficiary_change_by_month,
    "payment_bands_by_state": jobs.payment_bands_by_state,
    "state_payment_stats_by_month": jobs.state_payment_stats_by_month,
    "late_payment_summary": jobs.late_payment_summary,
    "retroactive_payments": jobs.retroactive_payments,
    "payment_lag_distribution": jobs.payment_lag_distribution,
    "unpaid_municipalities": jobs.unpaid_municipalities,
    "duplicate_payments": jobs.duplicate_payments,
    "multi_municipality_persons": jobs.multi_municipality_persons,
    "same_month_repeat_payments": jobs.same_month_repeat_payments,
    "beneficiary_tenure": jobs.beneficiary_tenure,
    "shared_tax_ids": jobs.shared_tax_ids,
    "top_beneficiaries_by_total": jobs.top_beneficiaries_by_total,
    "first_payment_counts": jobs.first_payment_counts,
    "backfill_beneficiary_counts": jobs.beneficiary_counts,
    "stream_beneficiary_counts": lambda spark, root: jobs.beneficiary_counts(spark, root)
    .where("beneficiary_count > 0")
    .select("municipality_id", "beneficiary_count"),
    "stream_state_month_totals": lambda spark, root: jobs.state_month_totals(spark, root).select(
        "state", "reference_month", "payments", "total_amount"
    ),
    "counter_lookup": lambda spark, root: counters.counter_lookup(jobs.beneficiary_counts(spark, root), CODE),
    "median_from_counter": lambda spark, root: counters.median_from_counter(jobs.beneficiary_counts(spark, root)),
    "spending_inequality_by_state": jobs.spending_inequality_by_state,
    "cohort_retention_by_state": jobs.cohort_retention_by_state,
    "person_municipality_moves": jobs.person_municipality_moves,
    "replay_monthly_counter_updates": jobs.replay_monthly_counter_updates,
    "check_primary_keys": jobs.check_primary_keys,
    "check_foreign_keys": jobs.check_foreign_keys,
    "check_staging_columns": jobs.check_staging_columns,
    "extract_municipalities": jobs.extract_municipalities,
    "extract_persons": jobs.extract_persons,
    "extract_payments": jobs.extract_payments,
    "staging_person_conflicts": jobs.staging_person_conflicts,
    "staging_municipality_conflicts": jobs.staging_municipality_conflicts,
    "staging_duplicate_rows": jobs.staging_duplicate_rows,
    "staging_name_mismatches": jobs.staging_name_mismatches,
    "benefit_changes_by_state": jobs.benefit_changes_by_state,
    "municipality_rank_within_state": jobs.municipality_rank_within_state,
}

SQL = reference_sql(city=CITY, state=STATE, code=CODE, person=PERSON)
# Sort keys of the reports whose row order is part of the result.
ORDERED = {
    "state_concentration": ("share_pct",),
    "payment_outliers": ("amount",),
    "high_spend_municipalities": ("total_amount",),
    "beneficiary_change": ("change",),
    "median_beneficiaries": ("median_beneficiaries",),
    "median_from_counter": ("median_beneficiaries",),
    "monthly_change_vs_state": ("month",),
    "state_payment_stats": ("stddev_amount",),
    "top_municipalities": ("rank", "category"),
    "top_beneficiaries_by_total": ("rank", "person_id"),
}


def test_every_sql_file_has_a_check():
    written_elsewhere = {
        "read_staging_files",
        "rebuild_curated_tables",
        "update_beneficiary_counts",
        "merge_new_municipalities",
        "merge_new_persons",
        "delete_restricted_municipalities",
        "rekey_municipalities",
    }
    assert set(SQL) - set(READ_ONLY) <= written_elsewhere
