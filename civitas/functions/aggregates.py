"""Aggregate and window expressions shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.schemas import TOTAL


def total_amount(amount: str = "amount") -> Column:
    """Exact sum of amounts, kept at two places (decimal(20,2))."""
    return F.sum(amount).cast(TOTAL)


def mean_amount(amount: str = "amount") -> Column:
    """Mean per payment as a double, from the exact decimal sum."""
    return F.sum(amount).cast("double") / F.count(F.lit(1))


def pareto_shares(partition: Sequence[str] = ()) -> tuple[Column, Column]:
    """Share and cumulative share (in percent) of ``total_amount`` within each partition.

    The running sum uses the default RANGE frame, so tied totals share one cumulative value.
    """
    whole = Window.partitionBy(*partition)
    running = Window.partitionBy(*partition).orderBy(F.col("total_amount").desc())
    grand = F.sum("total_amount").over(whole).cast("double")
    share = F.col("total_amount").cast("double") * 100.0 / grand
    cumulative = F.sum("total_amount").over(running).cast("double") * 100.0 / grand
    return share, cumulative


def payment_band_counts(cut: Decimal) -> list[Column]:
    """Payments, those at most ``cut`` (low) and those above it (high)."""
    cut_lit = F.lit(cut)
    return [
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_if(F.col("amount") <= cut_lit).cast("bigint").alias("low_payments"),
        F.count_if(F.col("amount") > cut_lit).cast("bigint").alias("high_payments"),
    ]


def with_high_pct(df: DataFrame) -> DataFrame:
    """Adds ``high_pct``: high payments as a percentage of all payments, unrounded."""
    return df.withColumn("high_pct", F.col("high_payments").cast("double") * 100.0 / F.col("payments"))
