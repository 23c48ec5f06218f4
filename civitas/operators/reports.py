"""The programme's reports over the curated tables.

Conventions shared by every report:

- Periods filter the *reference* month (the month a payment is for), written as a
  half-open date range so that Parquet statistics and partition pruning apply.
- The grain is one payment: repeated payments count each time in sums and counts, once in
  distinct counts. The municipality belongs to the payment, not to the person.
- Money stays decimal; ratios are doubles; rounded percentages are computed on exact
  integers (see :func:`civitas.functions.columns.exact_ratio_round`).
- The registry is joined by broadcast; the fact table is aggregated before any join that
  the aggregate allows, so shuffles carry partial aggregates rather than raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.aggregates import mean_amount, pareto_shares, payment_band_counts, total_amount, with_high_pct
from civitas.functions.columns import exact_ratio_round, in_year, month_label
from civitas.functions.groups import dealt_by_person
from civitas.functions.joins import registered_only, registry_is_small, with_registry

DEFAULT_YEAR = 2024
FOCUS_STATES = ("BA", "PI", "MA", "PA", "SE")
EXCLUDED_STATES = ("DF",)


def payment_history(
    payments: DataFrame,
    persons: DataFrame,
    municipalities: DataFrame,
    person_id: int,
    municipality_id: int,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """One person's payments in one municipality, over all periods, flagged when retroactive.

    Retroactive means booked in ``year`` for a month of ``year - 1``; a payment late within
    one year, or two years late, is not flagged. Both key filters reach the Parquet scans.
    """
    mine = payments.where((F.col("person_id") == person_id) & (F.col("municipality_id") == municipality_id))
    person = persons.where(F.col("person_id") == person_id).select("person_id", "person_name")
    rows = registered_only(mine, municipalities).join(person, "person_id")
    retro = (F.year("reference_month") == year - 1) & (F.year("competence_month") == year)
    label = month_label("reference_month")
    return rows.orderBy("reference_month").select(
        "person_name",
        "amount",
        (F.year("reference_month") == year).alias("in_year"),
        label.alias("reference_label"),
        retro.alias("is_retroactive"),
        F.when(retro, label).alias("retroactive_label"),
    )


def state_concentration(payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Pareto table of the year's spending by state.

    One row per state: total, share of the grand total, cumulative share (ties share one
    value), spending per distinct beneficiary and per distinct paid municipality.
    """
    paid = with_registry(payments.where(in_year("reference_month", year)), municipalities, ("state",))
    # Persons are counted apart from codes: two distinct counts at once would copy every payment.
    sums = paid.groupBy("state").agg(total_amount().alias("total_amount"), F.count_distinct("municipality_id").alias("paid_municipalities"))
    persons = dealt_by_person(paid.select(F.col("state").alias("of_state"), "person_id"))
    beneficiaries = persons.groupBy("of_state").agg(F.count_distinct("person_id").alias("beneficiaries"))
    totals = sums.join(beneficiaries, F.col("state").eqNullSafe(F.col("of_state")))
    share, cumulative = pareto_shares()
    return totals.select(
        "state",
        "total_amount",
        share.alias("share_pct"),
        cumulative.alias("cumulative_pct"),
        (F.col("total_amount").cast("double") / F.col("beneficiaries")).alias("amount_per_beneficiary"),
        (F.col("total_amount").cast("double") / F.col("paid_municipalities")).alias("amount_per_municipality"),
    ).orderBy(F.col("share_pct").desc(), "state")


def monthly_change_vs_state(
    payments: DataFrame,
    municipalities: DataFrame,
    city: str,
    state: str,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Month-on-month change in a city's beneficiaries against its state's mean municipality.

    The city is every code with exactly that name in that state. The state series is, per
    month, the mean over the state's paid codes of their distinct persons. Months missing
    from either series drop out before the change is taken, so "previous" is the previous
    output row. Percentages are rounded on exact integers: for the state series the ratio
    of means is cross-multiplied into sums and code counts.
    """
    registry = municipalities.where(F.col("state") == state).select("municipality_id", "municipality_name")
    paid = payments.where(in_year("reference_month", year)).join(registry, "municipality_id")
    # Each person's codes of a month, gathered once, serve both series; a person in several codes of the city's
    # name counts once for the city, at the first of their codes.
    per_person = paid.groupBy("reference_month", "person_id").agg(
        F.collect_set("municipality_id").alias("codes"), F.max(F.col("municipality_name") == city).alias("in_city")
    )
    per_code = per_person.select("reference_month", "in_city", F.posexplode("codes").alias("place", "code")).groupBy(
        "reference_month", "code"
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("in_city") & (F.col("place") == 0)).alias("of_city"))
    joined = per_code.groupBy("reference_month").agg(
        F.sum("n").alias("persons_sum"), F.count(F.lit(1)).alias("codes"), F.sum("of_city").alias("city_beneficiaries")
    ).where("city_beneficiaries > 0")
    w = Window.orderBy("reference_month")

    def prev(c: str) -> F.Column:
        return F.coalesce(F.lag(c).over(w), F.col(c))

    cur_b, prev_b = F.col("city_beneficiaries"), prev("city_beneficiaries")
    s, c, prev_s, prev_c = F.col("persons_sum"), F.col("codes"), prev("persons_sum"), prev("codes")
    return joined.select(
        "reference_month",
        month_label("reference_month", "yyyy-MM").alias("month"),
        F.col("city_beneficiaries").cast("bigint").alias("city_beneficiaries"),
        exact_ratio_round(s, c, 0).alias("state_mean_beneficiaries"),
        exact_ratio_round((cur_b - prev_b) * 100, prev_b, 2).alias("city_change_pct"),
        exact_ratio_round((s * prev_c - prev_s * c) * 100, c * prev_s, 2).alias("state_change_pct"),
    ).orderBy("reference_month").drop("reference_month")


def continuous_dependency(
    payments: DataFrame,
    municipalities: DataFrame,
    city: str,
    state: str,
    year: int = DEFAULT_YEAR,
    months: int = 6,
) -> DataFrame:
    """Share of a city's beneficiaries paid in exactly ``months`` distinct months of a year.

    Always one row; the percentage is null when the city has no beneficiaries.
    """
    codes = municipalities.where((F.col("municipality_name") == city) & (F.col("state") == state)).select(
        "municipality_id"
    )
    paid = payments.where(in_year("reference_month", year)).join(codes, "municipality_id", "left_semi")
    month = F.trunc("reference_month", "month")
    per_person = paid.groupBy("person_id").agg(F.count_distinct(month).alias("months_paid"))
    totals = per_person.agg(
        F.count(F.lit(1)).alias("total_beneficiaries"),
        F.count_if(F.col("months_paid") == months).alias("continuous_beneficiaries"),
    )
    return totals.select(
        F.col("total_beneficiaries").cast("bigint").alias("total_beneficiaries"),
        F.col("continuous_beneficiaries").cast("bigint").alias("continuous_beneficiaries"),
        exact_ratio_round(F.col("continuous_beneficiaries") * 100, F.col("total_beneficiaries"), 2).alias(
            "continuous_pct"
        ),
    )


def payment_outliers(
    payments: DataFrame,
    persons: DataFrame,
    municipalities: DataFrame,
    year: int = DEFAULT_YEAR,
    factor: int | Decimal = 2,
) -> DataFrame:
    """Payments of a year above ``factor`` times their municipality's mean payment that year.

    The mean includes the payment itself and payments of unknown persons. The test is exact:
    ``amount * count > factor * sum``. Only registered codes can appear in the result, so
    the per-code aggregate holds at most one row per registry row; once the registry's
    size is checked that aggregate is broadcast back to the payments, which are never
    shuffled by code (one code holds a tenth of them). The person lookup happens last, on
    the few outliers only.
    """
    year_payments = registered_only(payments.where(in_year("reference_month", year)), municipalities)
    stats = year_payments.groupBy("municipality_id").agg(
        F.sum("amount").alias("code_sum"), F.count(F.lit(1)).alias("code_payments")
    )
    if registry_is_small(municipalities):
        stats = F.broadcast(stats)
    factor_lit = F.lit(Decimal(str(factor)))
    flagged = year_payments.join(stats, "municipality_id").where(
        F.col("amount") * F.col("code_payments") > factor_lit * F.col("code_sum")
    )
    named = with_registry(flagged, municipalities).join(persons.select("person_id", "person_name"), "person_id")
    return named.select(
        "person_name",
        "municipality_name",
        "state",
        "amount",
        (F.col("code_sum").cast("double") / F.col("code_payments")).alias("municipality_mean"),
    ).orderBy(F.col("amount").desc())


def high_spend_municipalities(
    payments: DataFrame,
    municipalities: DataFrame,
    threshold: Decimal | int | float = Decimal("50000000.00"),
) -> DataFrame:
    """Codes whose total over all periods is strictly above ``threshold``.

    The payments are aggregated per code first, in tasks that each hold some persons, and only
    the per-code rows meet the registry.
    """
    per_code = dealt_by_person(payments).groupBy("municipality_id").agg(
        total_amount().alias("total_amount"), F.count_distinct("person_id").alias("beneficiaries")
    )
    above = per_code.where(F.col("total_amount") > F.lit(Decimal(str(threshold))))
    return with_registry(above, municipalities).select(
        "municipality_name",
        "state",
        "total_amount",
        F.col("beneficiaries").cast("bigint").alias("beneficiaries"),
    ).orderBy(F.col("total_amount").desc())


def capital_vs_interior(
    payments: DataFrame,
    municipalities: DataFrame,
    state: str,
    capital: str,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Spending and beneficiaries in a state's capital (by exact name) against the rest."""
    registry = municipalities.where(F.col("state") == state).select("municipality_id", "municipality_name")
    paid = payments.where(in_year("reference_month", year)).join(registry, "municipality_id")
    location = F.when(F.col("municipality_name") == capital, F.lit("capital")).otherwise(F.lit("interior"))
    return dealt_by_person(paid).groupBy(location.alias("location")).agg(
        total_amount().alias("total_amount"),
        F.count_distinct("person_id").cast("bigint").alias("beneficiaries"),
    )


def beneficiary_change(
    payments: DataFrame,
    municipalities: DataFrame,
    from_month: dt.date = dt.date(2024, 1, 1),
    to_month: dt.date = dt.date(2024, 6, 1),
) -> DataFrame:
    """Per state, distinct beneficiaries in two months and the net change between them.

    Distinct persons are counted per (state, month) with a single distinct aggregate, then
    pivoted into the two columns; no Expand of the fact rows is needed.
    """
    months = [from_month, to_month]
    paid = with_registry(payments.where(F.col("reference_month").isin(months)), municipalities, ("state",))
    per_month = dealt_by_person(paid).groupBy("state", "reference_month").agg(F.count_distinct("person_id").alias("n"))

    def pick(month: dt.date) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("reference_month") == F.lit(month), F.col("n"))), F.lit(0)).cast("bigint")

    pivoted = per_month.groupBy("state").agg(
        pick(from_month).alias("beneficiaries_from"), pick(to_month).alias("beneficiaries_to")
    )
    return pivoted.withColumn("change", F.col("beneficiaries_to") - F.col("beneficiaries_from")).orderBy(
        F.col("change").desc(), "state"
    )


def median_beneficiaries(
    payments: DataFrame,
    municipalities: DataFrame,
    exclude_states: Sequence[str] = EXCLUDED_STATES,
) -> DataFrame:
    """Per state, the exact median of distinct beneficiaries per (state, name) group.

    Namesake codes within a state merge; unpaid municipalities take no part. The median
    aggregate holds one value per group, and groups are bounded by the registry.
    """
    registry = municipalities.where(~F.col("state").isin(list(exclude_states)))
    paid = with_registry(payments, registry)
    groups = dealt_by_person(paid).groupBy("state", "municipality_name").agg(F.count_distinct("person_id").alias("n"))
    return groups.groupBy("state").agg(F.median("n").cast("double").alias("median_beneficiaries")).orderBy(
        F.col("median_beneficiaries").desc(), "state"
    )


def top_municipalities(
    payments: DataFrame,
    municipalities: DataFrame,
    year: int = DEFAULT_YEAR,
    focus_states: Sequence[str] = FOCUS_STATES,
    k: int = 10,
) -> DataFrame:
    """Top k (name, state) groups by mean payment, among the focus states and nationally.

    Both lists come from one aggregate, whose groups are bounded by the registry: a group of a
    focus state enters both. Means are compared as exact decimal quotients.
    """
    paid = with_registry(payments.where(in_year("reference_month", year)), municipalities)
    groups = paid.groupBy("municipality_name", "state").agg(
        (F.sum("amount") / F.count(F.lit(1)).cast("decimal(20,0)")).alias("mean_exact")
    )
    national = F.array(F.lit("national"))
    categories = F.when(F.col("state").isin(list(focus_states)), F.array(F.lit("focus"), F.lit("national"))).otherwise(national)
    best_first = F.col("mean_exact").desc()
    lists = Window.partitionBy("category")
    return (
        groups.withColumn("category", F.explode(categories))
        .withColumn("rank", F.rank().over(lists.orderBy(best_first)).cast("int"))
        .withColumn("place", F.row_number().over(lists.orderBy(best_first, "state", "municipality_name")))
        .where(F.col("place") <= k)
        .select("category", "rank", "municipality_name", "state", F.col("mean_exact").cast("double").alias("mean_amount"))
        .orderBy("rank", "category", "state", "municipality_name")
    )


def payment_bands(
    payments: DataFrame,
    municipalities: DataFrame,
    year: int = DEFAULT_YEAR,
    focus_states: Sequence[str] = FOCUS_STATES,
    cut: Decimal | int | float = Decimal("700.00"),
) -> DataFrame:
    """Low (at most ``cut``) and high payment counts for the focus states and the rest."""
    paid = with_registry(payments.where(in_year("reference_month", year)), municipalities, ("state",))
    group = F.when(F.col("state").isin(list(focus_states)), F.lit("focus")).otherwise(F.lit("other"))
    counted = paid.groupBy(group.alias("state_group")).agg(*payment_band_counts(Decimal(str(cut))))
    return with_high_pct(counted)


def state_payment_stats(payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state minimum, maximum, mean and sample deviation of the year's amounts.

    The deviation is null for a single payment, and nulls sort first.
    """
    paid = with_registry(payments.where(in_year("reference_month", year)), municipalities, ("state",))
    stats = paid.groupBy("state").agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        mean_amount().alias("mean_amount"),
        F.stddev_samp("amount").alias("stddev_amount"),
    )
    return stats.orderBy(F.col("stddev_amount").desc_nulls_first(), "state")


def _profile_aggregates() -> list:
    return [
        total_amount().alias("total_amount"),
        F.count_distinct("person_id").cast("bigint").alias("beneficiaries"),
        mean_amount().alias("mean_amount"),
        F.min("reference_month").alias("first_month"),
        F.max("reference_month").alias("last_month"),
    ]


PROFILE_COLUMNS = (
    "municipality_name",
    "state",
    "total_amount",
    "beneficiaries",
    "mean_amount",
    "first_month",
    "last_month",
)


def municipality_profile(
    payments: DataFrame, municipalities: DataFrame, municipality_id: int, year: int = DEFAULT_YEAR
) -> DataFrame:
    """One-row summary of a municipality's year; no row for an unknown code or empty year."""
    mine = payments.where((F.col("municipality_id") == municipality_id) & in_year("reference_month", year))
    registry = municipalities.where(F.col("municipality_id") == municipality_id)
    profiled = mine.join(registry, "municipality_id").groupBy("municipality_id", "municipality_name", "state")
    return profiled.agg(*_profile_aggregates()).select(*PROFILE_COLUMNS)


def municipality_profiles_all(payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The one-row profile of a year for every code with payments that year.

    Aggregated per code before the registry join, so the join sees one row per code.
    """
    paid = dealt_by_person(payments.where(in_year("reference_month", year)))
    per_code = paid.groupBy("municipality_id").agg(*_profile_aggregates())
    return with_registry(per_code, municipalities).select("municipality_id", *PROFILE_COLUMNS)


def municipality_rank_within_state(payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every paid code ranked inside its state by distinct beneficiaries in a year.

    rank counts the codes of the state with strictly more beneficiaries (ties share a rank);
    spending_share_pct is the code's share of the state's spending that year. The window
    partitions one row per code by state, so no partition exceeds a state's codes.
    """
    per_code = payments.where(in_year("reference_month", year)).groupBy("municipality_id").agg(
        F.count_distinct("person_id").cast("bigint").alias("beneficiaries"), total_amount().alias("total_amount")
    )
    named = with_registry(per_code, municipalities)
    by_state = Window.partitionBy("state")
    return named.select(
        "state",
        "municipality_id",
        "municipality_name",
        "beneficiaries",
        "total_amount",
        F.rank().over(by_state.orderBy(F.col("beneficiaries").desc())).cast("int").alias("rank"),
        (F.col("total_amount").cast("double") * 100.0 / F.sum("total_amount").over(by_state).cast("double")).alias(
            "spending_share_pct"
        ),
    )
