"""Audit views of beneficiaries and payments: repeats, movers, tenure, largest totals.

Every per-person view is a grouped aggregate with map-side partial aggregation, so even a
single id holding a large share of the rows (a data error such as a placeholder id) is
combined inside each task before the shuffle rather than sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.columns import in_year, months_between_index
from civitas.functions.aggregates import total_amount
from civitas.functions.groups import dealt_by_person
from civitas.operators.reports import DEFAULT_YEAR
from civitas.schemas import TOTAL

PAYMENT_KEY = ("competence_month", "reference_month", "municipality_id", "person_id", "amount")


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payments repeated in every field but the id: copies, excess paid, first id."""
    grouped = payments.groupBy(*PAYMENT_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"), F.min("payment_id").alias("first_payment_id")
    )
    repeated = grouped.where(F.col("copies") > 1)
    excess = (F.col("amount") * (F.col("copies") - 1)).cast(TOTAL)
    return repeated.select(*PAYMENT_KEY, "copies", excess.alias("excess_amount"), "first_payment_id")


def _by_person(payments: DataFrame, year: int | None) -> DataFrame:
    return dealt_by_person(payments if year is None else payments.where(in_year("reference_month", year)))


def multi_municipality_persons(payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Persons paid with at least two distinct codes in a year."""
    per_person = _by_person(payments, year).groupBy("person_id").agg(
        F.count_distinct("municipality_id").cast("bigint").alias("municipalities"),
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        total_amount().alias("total_amount"),
        F.min("reference_month").alias("first_month"),
        F.max("reference_month").alias("last_month"),
    )
    return per_person.where(F.col("municipalities") >= 2)


def same_month_repeat_payments(payments: DataFrame) -> DataFrame:
    """Person-months with more than one payment, whatever the booking month or code."""
    grouped = _by_person(payments, None).groupBy("person_id", "reference_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        # Sets, few by nature: two distinct counts would copy every payment and shuffle the copies.
        F.size(F.collect_set("municipality_id")).cast("bigint").alias("municipalities"),
        F.size(F.collect_set("competence_month")).cast("bigint").alias("competence_months"),
        total_amount().alias("total_amount"),
    )
    return grouped.where(F.col("payments") > 1)


def beneficiary_tenure(payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per person: first and last month, months paid, payments, total, codes, and gap-free flag."""
    per_person = _by_person(payments, year).groupBy("person_id").agg(
        F.min("reference_month").alias("first_month"),
        F.max("reference_month").alias("last_month"),
        F.count_distinct("reference_month").cast("bigint").alias("months_paid"),
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        total_amount().alias("total_amount"),
        F.count_distinct("municipality_id").cast("bigint").alias("municipalities"),
    )
    span = months_between_index("last_month") - months_between_index("first_month") + 1
    return per_person.withColumn("without_gap", F.col("months_paid") == span)


def shared_tax_ids(persons: DataFrame) -> DataFrame:
    """Tax numbers (not null or empty) held by at least two persons."""
    held = persons.where(F.col("tax_id").isNotNull() & (F.col("tax_id") != ""))
    grouped = held.groupBy("tax_id").agg(F.count_distinct("person_id").cast("bigint").alias("persons"))
    return grouped.where(F.col("persons") >= 2)


def top_beneficiaries_by_total(
    payments: DataFrame, persons: DataFrame, year: int = DEFAULT_YEAR, k: int = 100
) -> DataFrame:
    """The k persons with the largest total in a year; ties at the cut go to the smaller id.

    Totals are one partial aggregate per person; ``orderBy().limit(k)`` keeps k rows per task
    and merges them once. The names are then joined to those k rows.
    """
    totals = payments.where(in_year("reference_month", year)).groupBy("person_id").agg(
        total_amount().alias("total_amount"), F.count(F.lit(1)).cast("bigint").alias("payments")
    )
    top = totals.orderBy(F.col("total_amount").desc(), "person_id").limit(k)
    names = persons.select("person_id", "person_name")
    ranked = top.select(
        F.rank().over(Window.orderBy(F.col("total_amount").desc())).cast("int").alias("rank"),
        "person_id",
        "total_amount",
        "payments",
    )
    return ranked.join(names, "person_id", "left").select(
        "rank", "person_id", "person_name", "total_amount", "payments"
    ).orderBy("rank", "person_id")
