"""Per-municipality beneficiary counters: backfill, idempotent batch update, replay.

A counter is the number of distinct persons with at least one payment at a code. Distinct
counts cannot be added across batches, so the incremental update keeps the set of
(code, person) pairs already seen and adds only unseen pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.joins import broadcast_if_small, registered_only
from civitas.operators.reports import EXCLUDED_STATES
from civitas.schemas import MUNICIPALITY_COLUMNS

PAIR = ("municipality_id", "person_id")
# Distinct competence months are bounded by the calendar; more than this is a data error.
MAX_MONTHS = 1200


def seen_pairs(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Distinct (code, person) pairs of registered codes."""
    return registered_only(payments.select(*PAIR), municipalities).distinct()


def _with_counts(municipalities: DataFrame, counts: DataFrame) -> DataFrame:
    return (
        municipalities.select(*MUNICIPALITY_COLUMNS)
        .join(counts, "municipality_id", "left")
        .withColumn("beneficiary_count", F.coalesce(F.col("beneficiary_count"), F.lit(0)).cast("bigint"))
    )


def beneficiary_counts(municipalities: DataFrame, payments: DataFrame) -> DataFrame:
    """Every registered code with its distinct beneficiaries over all payments, 0 if none."""
    counts = registered_only(payments, municipalities).groupBy("municipality_id").agg(
        F.count_distinct("person_id").alias("beneficiary_count")
    )
    return _with_counts(municipalities, counts)


class CounterState(NamedTuple):
    counts: DataFrame
    pairs: DataFrame


def update_beneficiary_counts(
    counts: DataFrame, pairs: DataFrame, batch: DataFrame, municipalities: DataFrame
) -> CounterState:
    """Add one batch of payments to stored counters; replaying a batch changes nothing.

    Only (code, person) pairs of the batch that are not in ``pairs`` raise a counter. The
    returned pairs are the stored ones plus the new ones, so the update is idempotent.
    """
    incoming = seen_pairs(batch, municipalities)
    new_pairs = incoming.join(pairs.select(*PAIR), list(PAIR), "left_anti")
    raised = new_pairs.groupBy("municipality_id").agg(F.count(F.lit(1)).alias("added"))
    updated = (
        counts.join(raised, "municipality_id", "left")
        .withColumn("beneficiary_count", (F.col("beneficiary_count") + F.coalesce("added", F.lit(0))).cast("bigint"))
        .drop("added")
    )
    return CounterState(updated, pairs.select(*PAIR).unionByName(new_pairs))


def first_payment_counts(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Credit each person once, to the code of their first payment, and count per code.

    The first payment is the smallest (competence month, reference month, code); a partial
    ``min`` of that struct per person needs one shuffle of one row per person and task.
    """
    firsts = payments.groupBy("person_id").agg(
        F.min(F.struct("competence_month", "reference_month", "municipality_id")).alias("first")
    )
    credited = firsts.groupBy(F.col("first.municipality_id").alias("municipality_id")).agg(
        F.count(F.lit(1)).alias("beneficiary_count")
    )
    return _with_counts(municipalities, credited)


def counter_lookup(counts: DataFrame, municipality_id: int) -> DataFrame:
    """One code's name and stored counter; no row for an unknown code."""
    return counts.where(F.col("municipality_id") == municipality_id).select("municipality_name", "beneficiary_count")


def median_from_counter(counts: DataFrame, exclude_states: Sequence[str] = EXCLUDED_STATES) -> DataFrame:
    """Per state, the exact median of stored counters over all its codes (zeros included)."""
    kept = counts.where(~F.col("state").isin(list(exclude_states)))
    return kept.groupBy("state").agg(F.median("beneficiary_count").cast("double").alias("median_beneficiaries")).orderBy(
        F.col("median_beneficiaries").desc(), "state"
    )


def replay_monthly_counter_updates(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """The counters after each competence month's batch, applied in month order.

    Applying batches in order means a pair first raises its counter in the month of its
    first payment. So one pass suffices: find each pair's first competence month, count new
    pairs per (code, month), and take a running sum per code over the month list. The
    result is, by definition, one row per registered code and competence month present in
    the payments, so the registry is crossed with the (calendar-bounded, size-checked)
    list of months.
    """
    months = payments.select("competence_month").distinct()
    firsts = registered_only(payments, municipalities).groupBy(*PAIR).agg(F.min("competence_month").alias("competence_month"))
    added = firsts.groupBy("municipality_id", "competence_month").agg(F.count(F.lit(1)).alias("added"))
    grid = municipalities.select("municipality_id").crossJoin(broadcast_if_small(months, MAX_MONTHS))
    running = Window.partitionBy("municipality_id").orderBy("competence_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        grid.join(added, ["municipality_id", "competence_month"], "left")
        .select(
            "competence_month",
            "municipality_id",
            F.sum(F.coalesce("added", F.lit(0))).over(running).cast("bigint").alias("beneficiary_count"),
        )
    )
