"""Approximate distinct counts and quantiles for dashboards over long histories.

Theta and Greenwald-Khanna sketches are fixed-size aggregation buffers, so each group costs
the same whatever its number of payments, and partial sketches merge across tasks; no
group's values are ever collected in one place. A theta sketch keeps the smallest hashed
values themselves, so a group with fewer values than it has room for is counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions.columns import in_year
from civitas.functions.joins import registered_only, with_registry
from civitas.operators.reports import DEFAULT_YEAR

# A sketch has room for 2^13 values; beyond that its relative standard error is about 1.1%.
LOG_SKETCH_ENTRIES = 13
# Greenwald-Khanna accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def estimate_distinct(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group of ``keys``: the estimated number of distinct ``value``s, as the double ``estimate``."""
    sketch = F.theta_sketch_agg(value, LOG_SKETCH_ENTRIES)
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("double").alias("estimate"))


def approx_beneficiaries_by_state_month(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Estimated distinct beneficiaries per state and reference month, over all periods."""
    paid = with_registry(payments, municipalities, ("state",)).select("state", "reference_month", "person_id")
    estimated = estimate_distinct(paid, ["state", "reference_month"], "person_id")
    return estimated.withColumnRenamed("estimate", "beneficiaries_estimate")


def approx_beneficiaries_by_municipality(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Estimated distinct beneficiaries of every registered code (exactly 0 where unpaid)."""
    paid = registered_only(payments, municipalities).select("municipality_id", "person_id")
    estimates = estimate_distinct(paid, ["municipality_id"], "person_id")
    return (
        municipalities.select("municipality_id")
        .join(estimates, "municipality_id", "left")
        .select("municipality_id", F.coalesce("estimate", F.lit(0)).cast("double").alias("beneficiaries_estimate"))
    )


def approx_amount_quantiles_by_state(
    payments: DataFrame,
    municipalities: DataFrame,
    year: int = DEFAULT_YEAR,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
) -> DataFrame:
    """Approximate quantiles of a year's payment amounts per state, one row per quantile.

    Each returned amount is one of the state's amounts, within 1/``QUANTILE_ACCURACY`` of
    the requested rank, and amounts never decrease as the quantile grows.
    """
    qs = [float(q) for q in quantiles]
    paid = with_registry(payments.where(in_year("reference_month", year)), municipalities, ("state",))
    sketched = paid.groupBy("state").agg(
        F.percentile_approx("amount", qs, QUANTILE_ACCURACY).alias("amounts")
    )
    requested = F.array(*[F.lit(q) for q in qs])
    exploded = sketched.select("state", F.posexplode("amounts").alias("i", "amount"))
    return exploded.select("state", F.element_at(requested, F.col("i") + 1).alias("quantile"), "amount")
