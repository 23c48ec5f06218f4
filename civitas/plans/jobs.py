"""Read-only jobs over a table root: each reads the curated tables and returns a DataFrame.

``root`` is a folder holding ``municipalities``, ``persons`` and ``payments`` (folders, or
single ``.parquet`` files), plus ``payment_rows`` and ``code_changes`` where a job needs the
raw batch or the registry keeper's requests. Parameters default to the programme's usual
values; places and persons have no default.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from civitas.operators import approx, audit, beneficiaries, code_history, counters, integrity, load, monthly, reports, staging_audit
from civitas.operators.reports import DEFAULT_YEAR, EXCLUDED_STATES, FOCUS_STATES
from civitas.operators.validation import check_staging_columns as _check_staging_columns
from civitas.operators.validation import good_rows, violation_counts
from civitas.plans.maintenance import stored_beneficiary_counts
from civitas.plans.table_function import register_profile_function
from civitas.sources.tables import TableRoot, read_table, scan_tables


def _t(spark: SparkSession, root: str | TableRoot) -> TableRoot:
    """The tables under ``root``, or those already opened, so that several jobs can share one version."""
    return root if isinstance(root, TableRoot) else scan_tables(spark, root)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_rows")


# Reports -------------------------------------------------------------------------------


def payment_history(spark, root, person_id: int, municipality_id: int, year: int = DEFAULT_YEAR) -> DataFrame:
    """One person's payments in one municipality, over all periods, flagged when retroactive."""
    t = _t(spark, root)
    return reports.payment_history(t.payments, t.persons, t.municipalities, person_id, municipality_id, year)


def state_concentration(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Pareto table of the year's spending by state."""
    t = _t(spark, root)
    return reports.state_concentration(t.payments, t.municipalities, year)


def monthly_change_vs_state(spark, root, city: str, state: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Month-on-month change in a city's beneficiaries against its state's mean municipality."""
    t = _t(spark, root)
    return reports.monthly_change_vs_state(t.payments, t.municipalities, city, state, year)


def continuous_dependency(spark, root, city: str, state: str, year: int = DEFAULT_YEAR, months: int = 6) -> DataFrame:
    """Share of a city's beneficiaries paid in exactly ``months`` distinct months of a year."""
    t = _t(spark, root)
    return reports.continuous_dependency(t.payments, t.municipalities, city, state, year, months)


def payment_outliers(spark, root, year: int = DEFAULT_YEAR, factor: int = 2) -> DataFrame:
    """Payments of a year above ``factor`` times their municipality's mean payment that year."""
    t = _t(spark, root)
    return reports.payment_outliers(t.payments, t.persons, t.municipalities, year, factor)


def high_spend_municipalities(spark, root, threshold: Decimal = Decimal("50000000.00")) -> DataFrame:
    """Codes whose total over all periods is strictly above ``threshold``."""
    t = _t(spark, root)
    return reports.high_spend_municipalities(t.payments, t.municipalities, threshold)


def capital_vs_interior(spark, root, state: str, capital: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Spending and beneficiaries in a state's capital (by exact name) against the rest."""
    t = _t(spark, root)
    return reports.capital_vs_interior(t.payments, t.municipalities, state, capital, year)


def beneficiary_change(
    spark, root, from_month: dt.date = dt.date(2024, 1, 1), to_month: dt.date = dt.date(2024, 6, 1)
) -> DataFrame:
    """Per state, distinct beneficiaries in two months and the net change between them."""
    t = _t(spark, root)
    return reports.beneficiary_change(t.payments, t.municipalities, from_month, to_month)


def median_beneficiaries(spark, root, exclude_states: Sequence[str] = EXCLUDED_STATES) -> DataFrame:
    """Per state, the exact median of distinct beneficiaries per (state, name) group."""
    t = _t(spark, root)
    return reports.median_beneficiaries(t.payments, t.municipalities, exclude_states)


def top_municipalities(
    spark, root, year: int = DEFAULT_YEAR, focus_states: Sequence[str] = FOCUS_STATES, k: int = 10
) -> DataFrame:
    """Top k (name, state) groups by mean payment, among the focus states and nationally."""
    t = _t(spark, root)
    return reports.top_municipalities(t.payments, t.municipalities, year, focus_states, k)


def payment_bands(
    spark, root, year: int = DEFAULT_YEAR, focus_states: Sequence[str] = FOCUS_STATES, cut: Decimal = Decimal("700.00")
) -> DataFrame:
    """Low (at most ``cut``) and high payment counts for the focus states and the rest."""
    t = _t(spark, root)
    return reports.payment_bands(t.payments, t.municipalities, year, focus_states, cut)


def state_payment_stats(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state minimum, maximum, mean and sample deviation of the year's amounts."""
    t = _t(spark, root)
    return reports.state_payment_stats(t.payments, t.municipalities, year)


def municipality_profile(spark, root, municipality_id: int, year: int = DEFAULT_YEAR) -> DataFrame:
    """One-row summary of a municipality's year; no row for an unknown code or empty year."""
    t = _t(spark, root)
    return reports.municipality_profile(t.payments, t.municipalities, municipality_id, year)


def profile_table_function(spark, root, municipality_id: int, year: int = DEFAULT_YEAR) -> DataFrame:
    """Register the profile table function over the curated tables, then call it."""
    name = register_profile_function(spark, root)
    return spark.sql(f"SELECT * FROM {name}({int(municipality_id)}, {int(year)})")


# Monthly and all-municipality views ----------------------------------------------------


def state_concentration_by_month(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """The Pareto table of spending by state, separately for each reference month of a year."""
    t = _t(spark, root)
    return monthly.state_concentration_by_month(t.payments, t.municipalities, year)


def state_month_totals(spark, root) -> DataFrame:
    """Spending, payments, beneficiaries and paid codes per state and reference month."""
    t = _t(spark, root)
    return monthly.state_month_totals(t.payments, t.municipalities)


def municipality_month_totals(spark, root) -> DataFrame:
    """Spending, payments and beneficiaries per code and reference month."""
    t = _t(spark, root)
    return monthly.municipality_month_totals(t.payments, t.municipalities)


def monthly_change_all_municipalities(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Month-on-month change in every code's beneficiaries against its state's mean code."""
    t = _t(spark, root)
    return monthly.monthly_change_all_municipalities(t.payments, t.municipalities, year)


def continuous_dependency_all_municipalities(spark, root, year: int = DEFAULT_YEAR, months: int = 6) -> DataFrame:
    """For every code, the share of its beneficiaries paid in exactly ``months`` months."""
    t = _t(spark, root)
    return monthly.continuous_dependency_all_municipalities(t.payments, t.municipalities, year, months)


def new_and_lost_beneficiaries(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per code and calendar month of a year: beneficiaries, first-timers and those lost."""
    t = _t(spark, root)
    return monthly.new_and_lost_beneficiaries(t.payments, t.municipalities, year)


def beneficiary_change_by_month(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state and month from February to December: distinct beneficiaries against the month before."""
    t = _t(spark, root)
    return monthly.beneficiary_change_by_month(t.payments, t.municipalities, year)


def payment_bands_by_state(spark, root, year: int = DEFAULT_YEAR, cut: Decimal = Decimal("700.00")) -> DataFrame:
    """Low and high payment counts in every state for a year."""
    t = _t(spark, root)
    return monthly.payment_bands_by_state(t.payments, t.municipalities, year, cut)


def state_payment_stats_by_month(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state and reference month: payments, minimum, maximum, mean and sample deviation."""
    t = _t(spark, root)
    return monthly.state_payment_stats_by_month(t.payments, t.municipalities, year)


def late_payment_summary(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state and booking month of a year: late and retroactive payments and amounts."""
    t = _t(spark, root)
    return monthly.late_payment_summary(t.payments, t.municipalities, year)


def retroactive_payments(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Payments booked in ``year`` for a month of ``year - 1``; both ranges reach the scan."""
    return monthly.retroactive_payments(_t(spark, root).payments, year)


def payment_lag_distribution(spark, root) -> DataFrame:
    """Payments and amounts per state by months between reference and competence month."""
    t = _t(spark, root)
    return monthly.payment_lag_distribution(t.payments, t.municipalities)


def unpaid_municipalities(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Registered codes with no payment for any month of a year."""
    t = _t(spark, root)
    return monthly.unpaid_municipalities(t.municipalities, t.payments, year)


def municipality_profiles_all(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """The one-row profile of a year for every code with payments that year."""
    t = _t(spark, root)
    return reports.municipality_profiles_all(t.payments, t.municipalities, year)


# Audits --------------------------------------------------------------------------------


def duplicate_payments(spark, root) -> DataFrame:
    """Payments repeated in every field but the id: copies, excess paid, first id."""
    return audit.duplicate_payments(_t(spark, root).payments)


def multi_municipality_persons(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Persons paid with at least two distinct codes in a year."""
    return audit.multi_municipality_persons(_t(spark, root).payments, year)


def same_month_repeat_payments(spark, root) -> DataFrame:
    """Person-months with more than one payment, whatever the booking month or code."""
    return audit.same_month_repeat_payments(_t(spark, root).payments)


def beneficiary_tenure(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per person: first and last month, months paid, payments, total, codes, and gap-free flag."""
    return audit.beneficiary_tenure(_t(spark, root).payments, year)


def shared_tax_ids(spark, root) -> DataFrame:
    """Tax numbers (not null or empty) held by at least two persons."""
    return audit.shared_tax_ids(_t(spark, root).persons)


def top_beneficiaries_by_total(spark, root, year: int = DEFAULT_YEAR, k: int = 100) -> DataFrame:
    """The k persons with the largest total in a year; ties at the cut go to the smaller id."""
    t = _t(spark, root)
    return audit.top_beneficiaries_by_total(t.payments, t.persons, year, k)


# Counters ------------------------------------------------------------------------------


def beneficiary_counts(spark, root) -> DataFrame:
    """Every registered code with its distinct beneficiaries over all payments, 0 if none."""
    t = _t(spark, root)
    return counters.beneficiary_counts(t.municipalities, t.payments)


def first_payment_counts(spark, root) -> DataFrame:
    """Credit each person once, to the code of their first payment, and count per code."""
    t = _t(spark, root)
    return counters.first_payment_counts(t.payments, t.municipalities)


def counter_lookup(spark, root, municipality_id: int) -> DataFrame:
    """One code's name and stored counter; no row for an unknown code."""
    return counters.counter_lookup(stored_beneficiary_counts(spark, root), municipality_id)


def median_from_counter(spark, root, exclude_states: Sequence[str] = EXCLUDED_STATES) -> DataFrame:
    """Per state, the exact median of stored counters over all its codes (zeros included)."""
    return counters.median_from_counter(stored_beneficiary_counts(spark, root), exclude_states)


def replay_monthly_counter_updates(spark, root) -> DataFrame:
    """The counters after each competence month's batch, applied in month order."""
    t = _t(spark, root)
    return counters.replay_monthly_counter_updates(t.payments, t.municipalities)


def approx_beneficiaries_by_state_month(spark, root) -> DataFrame:
    """Estimated distinct beneficiaries per state and reference month, over all periods."""
    t = _t(spark, root)
    return approx.approx_beneficiaries_by_state_month(t.payments, t.municipalities)


def approx_beneficiaries_by_municipality(spark, root) -> DataFrame:
    """Estimated distinct beneficiaries of every registered code (exactly 0 where unpaid)."""
    t = _t(spark, root)
    return approx.approx_beneficiaries_by_municipality(t.payments, t.municipalities)


def approx_amount_quantiles_by_state(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Approximate quantiles of a year's payment amounts per state, one row per quantile."""
    t = _t(spark, root)
    return approx.approx_amount_quantiles_by_state(t.payments, t.municipalities, year)


# Integrity and raw batch ---------------------------------------------------------------


def check_primary_keys(spark, root) -> DataFrame:
    """Null or repeated keys in the three curated tables; empty when all are clean."""
    t = _t(spark, root)
    return integrity.check_primary_keys(t.municipalities, t.persons, t.payments)


def check_foreign_keys(spark, root) -> DataFrame:
    """One row per payment and missing parent ('person' or 'municipality')."""
    t = _t(spark, root)
    return integrity.check_foreign_keys(t.payments, t.persons, t.municipalities)


def check_staging_columns(spark, root) -> DataFrame:
    """One row per raw row occurrence, column and broken rule, carrying the nine raw values."""
    return _check_staging_columns(_raw(spark, root))


def extract_municipalities(spark, root) -> DataFrame:
    """One registry row per integer code; the smallest (name, state) pair wins."""
    return load.extract_municipalities(good_rows(_raw(spark, root)))


def extract_persons(spark, root) -> DataFrame:
    """One person row per integer social id; the smallest (name, tax id) pair wins."""
    return load.extract_persons(good_rows(_raw(spark, root)))


def extract_payments(spark, root) -> DataFrame:
    """Typed payments, one per raw row with a person, repeated rows kept; no shuffle."""
    return load.extract_payments(good_rows(_raw(spark, root)))


def assign_payment_ids(spark, root) -> DataFrame:
    """Ids for the raw batch's payments, above the largest stored id."""
    after = load.max_payment_id(_t(spark, root).payments)
    return load.assign_payment_ids(load.extract_payments(good_rows(_raw(spark, root))), after)


def staging_person_conflicts(spark, root) -> DataFrame:
    """Social ids arriving with several (name, tax id) pairs, and the pair the load keeps."""
    return staging_audit.staging_person_conflicts(good_rows(_raw(spark, root)))


def staging_municipality_conflicts(spark, root) -> DataFrame:
    """Codes arriving with several (name, state) pairs, and the pair the load keeps."""
    return staging_audit.staging_municipality_conflicts(good_rows(_raw(spark, root)))


def staging_duplicate_rows(spark, root) -> DataFrame:
    """Raw rows delivered more than once (all nine values equal as written)."""
    return staging_audit.staging_duplicate_rows(_raw(spark, root))


def staging_name_mismatches(spark, root) -> DataFrame:
    """Raw spellings of registered codes that differ from the registry."""
    return staging_audit.staging_name_mismatches(good_rows(_raw(spark, root)), _t(spark, root).municipalities)


# Further views -------------------------------------------------------------------------


def benefit_changes_by_state(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state and month of a year: how many beneficiaries received more, less or the same."""
    t = _t(spark, root)
    return monthly.benefit_changes_by_state(t.payments, t.municipalities, year)


def municipality_rank_within_state(spark, root, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every paid code ranked inside its state by distinct beneficiaries in a year."""
    t = _t(spark, root)
    return reports.municipality_rank_within_state(t.payments, t.municipalities, year)


def spending_inequality_by_state(spark, root) -> DataFrame:
    """Per state and year: the shares of the best paid 1% and 10% of persons, and a Gini coefficient."""
    t = _t(spark, root)
    return beneficiaries.spending_inequality_by_state(t.payments, t.municipalities)


def cohort_retention_by_state(spark, root) -> DataFrame:
    """Per state, how many of those first paid in a month are paid in each later month."""
    t = _t(spark, root)
    return beneficiaries.cohort_retention_by_state(t.payments, t.municipalities)


def person_municipality_moves(spark, root) -> DataFrame:
    """Each change of a person's paying municipality from one paid month to the next."""
    return beneficiaries.person_municipality_moves(_t(spark, root).payments)


def code_change_history(spark, root) -> DataFrame:
    """The outcome of every request in ``code_requests``, and the code each municipality ends up with."""
    t = _t(spark, root)
    return code_history.code_change_history(read_table(spark, root, "code_requests"), t.municipalities, t.payments)


def quarantine_summary(spark, root) -> DataFrame:
    """Per load, column and rule, the number of raw rows that loads left out."""
    return violation_counts(_t(spark, root).snapshot.read("quarantine"))
