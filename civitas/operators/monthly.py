"""Monthly series and all-municipality versions of the reports.

These run over every code or state at once. Where a window is needed it runs over
aggregated rows (one per code and month), never over the raw fact partitioned by code:
one municipality holds about a tenth of all payments and would skew such a window.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.columns import exact_ratio_round, in_year, month_label, months_between_index
from civitas.functions.groups import dealt_by_person
from civitas.functions.joins import registered_only, with_registry
from civitas.functions.aggregates import mean_amount, pareto_shares, payment_band_counts, total_amount, with_high_pct
from civitas.operators.reports import DEFAULT_YEAR
from civitas.schemas import TOTAL


def state_concentration_by_month(payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The Pareto table of spending by state, separately for each reference month of a year."""
    paid = with_registry(payments.where(in_year("reference_month", year)), municipalities, ("state",))
    totals = paid.groupBy("reference_month", "state").agg(
        total_amount().alias("total_amount"), F.count_distinct("person_id").alias("beneficiaries")
    )
    share, cumulative = pareto_shares(["reference_month"])
    return totals.select(
        "reference_month",
        "state",
        "total_amount",
        share.alias("share_pct"),
        cumulative.alias("cumulative_pct"),
        (F.col("total_amount").cast("double") / F.col("beneficiaries")).alias("amount_per_beneficiary"),
    )


def state_month_totals(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Spending, payments, beneficiaries and paid codes per state and reference month."""
    paid = with_registry(payments, municipalities, ("state",))
    return paid.groupBy("state", "reference_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        total_amount().alias("total_amount"),
        F.count_distinct("person_id").cast("bigint").alias("beneficiaries"),
        F.count_distinct("municipality_id").cast("bigint").alias("municipalities"),
    )


def municipality_month_totals(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Spending, payments and beneficiaries per code and reference month.

    One distinct aggregate: Spark first groups by (code, month, person), which spreads the
    busiest municipality over many tasks, then sums the partial counts per (code, month).
    """
    paid = registered_only(payments, municipalities)
    return paid.groupBy("municipality_id", "reference_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        total_amount().alias("total_amount"),
        F.count_distinct("person_id").cast("bigint").alias("beneficiaries"),
    )


def _code_month_beneficiaries(payments: DataFrame, municipalities: DataFrame, year: int) -> DataFrame:
    paid = with_registry(payments.where(in_year("reference_month", year)), municipalities, ("state",))
    return paid.groupBy("state", "municipality_id", "reference_month").agg(
        F.count_distinct("person_id").alias("beneficiaries")
    )


def monthly_change_all_municipalities(
    payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Month-on-month change in every code's beneficiaries against its state's mean code.

    "Previous" is the code's previous month with payments. The state mean at a month is the
    sum of its codes' counts over the number of paid codes; both changes are rounded on exact
    integers, the state one by cross-multiplying sums and code counts.
    """
    per_code = _code_month_beneficiaries(payments, municipalities, year)
    per_state = per_code.groupBy("state", "reference_month").agg(
        F.sum("beneficiaries").alias("persons_sum"), F.count(F.lit(1)).alias("codes")
    )
    joined = per_code.join(per_state, ["state", "reference_month"])
    w = Window.partitionBy("municipality_id").orderBy("reference_month")

    def prev(c: str) -> F.Column:
        return F.coalesce(F.lag(c).over(w), F.col(c))

    b, pb = F.col("beneficiaries"), prev("beneficiaries")
    s, c, ps, pc = F.col("persons_sum"), F.col("codes"), prev("persons_sum"), prev("codes")
    return joined.select(
        "municipality_id",
        F.col("reference_month").alias("month"),
        F.col("beneficiaries").cast("bigint").alias("beneficiaries"),
        (s.cast("double") / c).alias("state_mean_beneficiaries"),
        exact_ratio_round((b - pb) * 100, pb, 2).alias("change_pct"),
        exact_ratio_round((s * pc - ps * c) * 100, c * ps, 2).alias("state_change_pct"),
    )


def continuous_dependency_all_municipalities(
    payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR, months: int = 6
) -> DataFrame:
    """For every code, the share of its beneficiaries paid in exactly ``months`` months.

    Distinct months are counted per (code, person), a key that spreads the busiest
    municipality over many tasks; only per-code partial counts cross the final shuffle.
    """
    paid = registered_only(payments.where(in_year("reference_month", year)), municipalities)
    per_person = dealt_by_person(paid).groupBy("municipality_id", "person_id").agg(
        F.count_distinct(F.trunc("reference_month", "month")).alias("months_paid")
    )
    totals = per_person.groupBy("municipality_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_beneficiaries"),
        F.count_if(F.col("months_paid") == months).cast("bigint").alias("continuous_beneficiaries"),
    )
    return totals.withColumn(
        "continuous_pct", exact_ratio_round(F.col("continuous_beneficiaries") * 100, F.col("total_beneficiaries"), 2)
    )


def new_and_lost_beneficiaries(payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per code and calendar month of a year: beneficiaries, first-timers and those lost.

    Distinct (code, person, month) triples come from a grouped aggregate (combined map-side,
    so repeated payments never pile up in one task). A window over each (code, person),
    which holds at most one row per month, gives each triple the person's first month at
    that code and their next paid month. Each triple then votes once for its own month
    (paid, and new if it is the first) and once for the following month when the person is
    not paid then (lost). History from any earlier period counts; later months are unused.
    """
    history = payments.where(F.col("reference_month") < F.lit(dt.date(year + 1, 1, 1)))
    paid = registered_only(history, municipalities).withColumn("reference_month", F.trunc("reference_month", "month"))
    triples = paid.select("municipality_id", "person_id", "reference_month").distinct()
    by_person = Window.partitionBy("municipality_id", "person_id")
    ordered = by_person.orderBy("reference_month")
    marked = triples.select(
        "municipality_id",
        "reference_month",
        (F.col("reference_month") == F.min("reference_month").over(by_person)).alias("is_first"),
        F.lead("reference_month").over(ordered).alias("next_month"),
    )
    following = F.add_months("reference_month", 1)
    votes = marked.select(
        "municipality_id",
        F.explode(
            F.array(
                F.struct(
                    F.col("reference_month").alias("month"),
                    F.lit(1).alias("paid"),
                    F.col("is_first").cast("int").alias("new"),
                    F.lit(0).alias("lost"),
                ),
                F.when(
                    F.col("next_month").isNull() | (F.col("next_month") != following),
                    F.struct(following.alias("month"), F.lit(0).alias("paid"), F.lit(0).alias("new"), F.lit(1).alias("lost")),
                ),
            )
        ).alias("v"),
    ).where(F.col("v").isNotNull())
    in_scope = votes.where(in_year("v.month", year))
    return in_scope.groupBy("municipality_id", F.col("v.month").alias("month")).agg(
        F.sum("v.paid").cast("bigint").alias("beneficiaries"),
        F.sum("v.new").cast("bigint").alias("new_beneficiaries"),
        F.sum("v.lost").cast("bigint").alias("lost_beneficiaries"),
    )


def beneficiary_change_by_month(payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state and month from February to December: distinct beneficiaries against the month before.

    Distinct persons are counted once per (state, month); each count is then used for its
    own month and, shifted by one month, as the previous value of the next month.
    """
    paid = with_registry(payments.where(in_year("reference_month", year)), municipalities, ("state",))
    paid = paid.withColumn("reference_month", F.trunc("reference_month", "month"))
    per_month = paid.groupBy("state", "reference_month").agg(F.count_distinct("person_id").alias("n"))
    votes = per_month.select(
        "state",
        F.explode(
            F.array(
                F.struct(F.col("reference_month").alias("month"), F.col("n").alias("cur"), F.lit(0).cast("bigint").alias("prev")),
                F.struct(
                    F.add_months("reference_month", 1).alias("month"),
                    F.lit(0).cast("bigint").alias("cur"),
                    F.col("n").alias("prev"),
                ),
            )
        ).alias("v"),
    )
    scoped = votes.where(in_year("v.month", year) & (F.month("v.month") >= 2))
    counted = scoped.groupBy("state", F.col("v.month").alias("month")).agg(
        F.sum("v.prev").cast("bigint").alias("beneficiaries_prev"), F.sum("v.cur").cast("bigint").alias("beneficiaries")
    )
    return counted.withColumn("change", F.col("beneficiaries") - F.col("beneficiaries_prev"))


def payment_bands_by_state(
    payments: DataFrame,
    municipalities: DataFrame,
    year: int = DEFAULT_YEAR,
    cut: Decimal | int | float = Decimal("700.00"),
) -> DataFrame:
    """Low and high payment counts in every state for a year."""
    paid = with_registry(payments.where(in_year("reference_month", year)), municipalities, ("state",))
    return with_high_pct(paid.groupBy("state").agg(*payment_band_counts(Decimal(str(cut)))))


def state_payment_stats_by_month(payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state and reference month: payments, minimum, maximum, mean and sample deviation."""
    paid = with_registry(payments.where(in_year("reference_month", year)), municipalities, ("state",))
    return paid.groupBy("state", "reference_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        mean_amount().alias("mean_amount"),
        F.stddev_samp("amount").alias("stddev_amount"),
    )


def late_payment_summary(payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state and booking month of a year: late and retroactive payments and amounts."""
    paid = with_registry(payments.where(in_year("competence_month", year)), municipalities, ("state",))
    late = F.col("reference_month") < F.col("competence_month")
    counted = paid.groupBy("state", "competence_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_if(late).cast("bigint").alias("late_payments"),
        F.count_if(in_year("reference_month", year - 1)).cast("bigint").alias("retroactive_payments"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(Decimal("0.00"))).cast(TOTAL).alias("late_amount"),
    )
    return counted.withColumn("late_pct", F.col("late_payments").cast("double") * 100.0 / F.col("payments"))


def retroactive_payments(payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Payments booked in ``year`` for a month of ``year - 1``; both ranges reach the scan."""
    retro = payments.where(in_year("competence_month", year) & in_year("reference_month", year - 1))
    return retro.select(
        "payment_id",
        "person_id",
        "municipality_id",
        "competence_month",
        "reference_month",
        "amount",
        month_label("reference_month").alias("reference_label"),
    )


def payment_lag_distribution(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Payments and amounts per state by months between reference and competence month."""
    paid = with_registry(payments, municipalities, ("state",))
    lag = (months_between_index("competence_month") - months_between_index("reference_month")).cast("int")
    return paid.groupBy("state", lag.alias("lag_months")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"), total_amount().alias("total_amount")
    )


def unpaid_municipalities(municipalities: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Registered codes with no payment for any month of a year.

    The paid codes are reduced to one row per code before the anti-join, so the join never
    sees the fact table's rows.
    """
    paid_codes = payments.where(in_year("reference_month", year)).select("municipality_id").distinct()
    return municipalities.join(paid_codes, "municipality_id", "left_anti").select(
        "municipality_id", "municipality_name", "state"
    )




def benefit_changes_by_state(payments: DataFrame, municipalities: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state and month of a year: how many beneficiaries received more, less or the same.

    A person's amount for a month is the sum of their payments for that reference month in
    the state (repeats included). It is compared with their amount for the previous
    calendar month in the same state; persons paid in only one of the two months are not
    compared. The window runs over each (state, person), which holds at most one row per
    month, after a grouped aggregate that combines repeated payments map-side.
    """
    history = payments.where(
        (F.col("reference_month") >= F.lit(dt.date(year - 1, 12, 1))) & (F.col("reference_month") < F.lit(dt.date(year + 1, 1, 1)))
    )
    paid = with_registry(history, municipalities, ("state",))
    paid = paid.withColumn("reference_month", F.trunc("reference_month", "month"))
    per_month = paid.groupBy("state", "person_id", "reference_month").agg(F.sum("amount").alias("month_amount"))
    w = Window.partitionBy("state", "person_id").orderBy("reference_month")
    compared = (
        per_month.select(
            "state",
            "reference_month",
            "month_amount",
            F.lag("reference_month").over(w).alias("previous_month"),
            F.lag("month_amount").over(w).alias("previous_amount"),
        )
        .where(F.col("previous_month") == F.add_months("reference_month", -1))
        .where(in_year("reference_month", year))
    )
    delta = F.col("month_amount") - F.col("previous_amount")
    return compared.groupBy("state", F.col("reference_month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("persons_compared"),
        F.count_if(delta > 0).cast("bigint").alias("increased"),
        F.count_if(delta < 0).cast("bigint").alias("decreased"),
        F.count_if(delta == 0).cast("bigint").alias("unchanged"),
        F.sum(delta).cast(TOTAL).alias("net_change"),
    )
