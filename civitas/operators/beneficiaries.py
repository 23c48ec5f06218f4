"""Views that follow beneficiaries: how unequally they are paid, whether they stay, where they move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.joins import with_registry

# Running sums are taken inside ranges of totals this wide (in currency units), then over the ranges.
TOTALS_RANGE = 1_000


def _earlier(value: str, order: str, *group: str) -> Column:
    """Sum of ``value`` over the rows before this one in its group."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(before), F.lit(0))


def spending_inequality_by_state(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per state and year of the reference month, how unequally spending is spread over persons.

    Shares of the top 1% and 10% of persons, in percent, and the Gini coefficient of persons' totals; null
    where all totals sum to 0. Persons with equal totals are one row before anything is ranked, and
    ranks are running counts inside ranges of totals, so no task holds the persons of a large state.
    """
    paid = with_registry(payments, municipalities, ["state"]).withColumn("year", F.year("reference_month"))
    totals = paid.groupBy("state", "year", "person_id").agg(F.sum("amount").alias("total"))
    levels = totals.groupBy("state", "year", "total").agg(F.count(F.lit(1)).alias("persons"))
    levels = levels.withColumn("money", (F.col("total") * F.col("persons")).cast("decimal(38,2)"))
    place = ["state", "year"]
    levels = levels.withColumn("range", F.floor(F.col("total") / TOTALS_RANGE))
    ranges = levels.groupBy(*place, "range").agg(F.sum("persons").alias("r_persons"), F.sum("money").alias("r_money"))
    whole = Window.partitionBy(*place)
    ranges = ranges.select(
        *place,
        "range",
        _earlier("r_persons", "range", *place).alias("persons_below"),
        _earlier("r_money", "range", *place).alias("money_below"),
        F.sum("r_persons").over(whole).alias("beneficiaries"),
        F.sum("r_money").over(whole).alias("spent"),
    )
    ranked = levels.join(ranges, [*place, "range"]).select(
        *place, "total", "persons", "beneficiaries", "spent",
        (F.col("persons_below") + _earlier("persons", "total", *place, "range")).alias("below"),
        (F.col("money_below") + _earlier("money", "total", *place, "range")).cast("decimal(38,2)").alias("money_below"),
    )
    above = F.col("beneficiaries") - F.col("below") - F.col("persons")

    def of_top(share: int) -> Column:
        """Money of this level's persons among the largest 1/share of all, rounded up."""
        cut = F.ceil(F.col("beneficiaries") / share)
        return F.sum(F.greatest(F.least(cut - above, F.col("persons")), F.lit(0)) * F.col("total"))

    # Differences to all smaller totals; each pair counts in both orders, which the 2 below the line cancels.
    gaps = F.sum((F.col("total") * F.col("below") - F.col("money_below")) * F.col("persons"))
    summed = ranked.groupBy(*place, "beneficiaries", "spent").agg(
        of_top(100).alias("top_1"), of_top(10).alias("top_10"), gaps.alias("gaps")
    )
    spent = F.when(F.col("spent") != 0, F.col("spent").cast("double"))
    return summed.select(
        *place,
        "beneficiaries",
        (F.col("top_1").cast("double") * 100 / spent).alias("top_1_pct_share"),
        (F.col("top_10").cast("double") * 100 / spent).alias("top_10_pct_share"),
        (F.col("gaps").cast("double") / (F.col("beneficiaries") * spent)).alias("gini"),
    )


def cohort_retention_by_state(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per state, how many of those first paid in a month are paid in each later month.

    A person's months in a state, few by nature, are gathered once; their smallest is the cohort.
    """
    month = F.trunc("reference_month", "month")
    paid = with_registry(payments, municipalities, ["state"])
    months = paid.groupBy("state", "person_id").agg(F.collect_set(month).alias("months"))
    each = months.select("state", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counted = each.groupBy("state", "cohort_month", "month").agg(F.count(F.lit(1)).alias("beneficiaries"))
    entered = F.when(F.col("month") == F.col("cohort_month"), F.col("beneficiaries"))
    size = F.max(entered).over(Window.partitionBy("state", "cohort_month"))
    sized = counted.withColumn("cohort_size", size)
    return sized.select(
        "state", "cohort_month", "month", "cohort_size", "beneficiaries",
        (F.col("beneficiaries") * 100.0 / F.col("cohort_size")).cast("double").alias("retained_pct"),
    )


def person_municipality_moves(payments: DataFrame) -> DataFrame:
    """Each change of a person's paying municipality from one paid month to the next.

    A month with several payments counts for the one booked first, then the smallest code. Both are packed
    into one number, so its minimum is a hash aggregate rather than a sort of all payments.
    """
    booked_first = F.shiftleft(F.unix_date("competence_month").cast("bigint"), 32) + F.col("municipality_id")
    monthly = payments.groupBy("person_id", F.trunc("reference_month", "month").alias("month")).agg(F.min(booked_first).alias("first"))
    code = F.col("first").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    in_order = Window.partitionBy("person_id").orderBy("month")
    followed = monthly.select("person_id", "month", code.alias("to_municipality_id")).select(
        "person_id",
        "month",
        F.lag("month").over(in_order).alias("previous_month"),
        F.lag("to_municipality_id").over(in_order).alias("from_municipality_id"),
        "to_municipality_id",
    )
    return followed.where("from_municipality_id != to_municipality_id")
