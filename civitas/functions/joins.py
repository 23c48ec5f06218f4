"""Joins to the municipality registry, and broadcasts of sides with a known bound.

The registry holds one row per municipality code (a few thousand rows) and does not grow
with the payments. Its joins carry no hint: the planner broadcasts a side whose estimated
size is under ``spark.sql.autoBroadcastJoinThreshold`` (the registry's Parquet file is a
few tens of kilobytes), and adaptive execution re-checks the real size at run time. Should
the registry ever outgrow the threshold, the same plan falls back to a sort-merge join
rather than broadcasting an unbounded table.

Explicit broadcasts are kept for sides whose size is bounded by a parameter (the k rows of a
top-k list) or checked by :func:`broadcast_if_small`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTRY_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = REGISTRY_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check costs one small job (a count of at most ``max_rows + 1`` rows).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def registry_is_small(municipalities: DataFrame, max_rows: int = REGISTRY_BROADCAST_ROWS) -> bool:
    """True when the registry has at most ``max_rows`` rows, which bounds any per-code table."""
    return municipalities.select("municipality_id").limit(max_rows + 1).count() <= max_rows


def with_registry(payments: DataFrame, municipalities: DataFrame, columns=("municipality_name", "state")) -> DataFrame:
    """Payments whose code is registered, with the registry's name and state added."""
    registry = municipalities.select("municipality_id", *columns)
    return payments.join(registry, "municipality_id", "inner")


def registered_only(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Payments whose code is registered, without adding columns (a semi-join on the registry)."""
    return payments.join(municipalities.select("municipality_id"), "municipality_id", "left_semi")
