"""Audits of one raw batch before it is loaded: conflicting spellings, copies, name drift."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.operators.load import with_person
from civitas.operators.validation import typed_staging
from civitas.schemas import STAGING_COLUMNS

_SPACES = re.compile(r"\s+")


def normalize_text(value: str | None) -> str | None:
    """Accents removed (canonical decomposition, combining marks dropped), upper case,
    trimmed, and runs of white space collapsed to one space."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", stripped.upper().strip())


@F.pandas_udf(T.StringType())
def normalized(values: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_text`; applied to distinct spellings, never to raw rows."""
    return values.map(normalize_text, na_action="ignore")


def _conflicts(keyed: DataFrame, key: str, first: str, second: str) -> DataFrame:
    """Keys seen with at least two distinct (first, second) pairs, with the smallest pair."""
    grouped = keyed.groupBy(key).agg(
        F.count_distinct(F.struct(first, second)).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct(first, second)).alias("chosen"),
    )
    return grouped.where(F.col("variants") >= 2)


def staging_person_conflicts(good: DataFrame) -> DataFrame:
    """Social ids arriving with several (name, tax id) pairs, and the pair the load keeps.

    A null tax id is one value of its own, distinct from the empty string.
    """
    keyed = with_person(typed_staging(good)).select(
        F.col("parsed_person_id").alias("person_id"), "person_name", "tax_id"
    )
    found = _conflicts(keyed, "person_id", "person_name", "tax_id")
    return found.select(
        "person_id",
        F.col("variants").cast("bigint").alias("variants"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("chosen.person_name").alias("chosen_name"),
        F.col("chosen.tax_id").alias("chosen_tax_id"),
    )


def staging_municipality_conflicts(good: DataFrame) -> DataFrame:
    """Codes arriving with several (name, state) pairs, and the pair the load keeps."""
    keyed = typed_staging(good).select(
        F.col("parsed_municipality_id").alias("municipality_id"), "municipality_name", "state"
    )
    found = _conflicts(keyed, "municipality_id", "municipality_name", "state")
    return found.select(
        "municipality_id",
        F.col("variants").cast("bigint").alias("variants"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("chosen.municipality_name").alias("chosen_name"),
        F.col("chosen.state").alias("chosen_state"),
    )


def staging_duplicate_rows(staging: DataFrame) -> DataFrame:
    """Raw rows delivered more than once (all nine values equal as written)."""
    grouped = staging.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return grouped.where(F.col("copies") >= 2)


def staging_name_mismatches(good: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Raw spellings of registered codes that differ from the registry.

    Spellings are first reduced to distinct (code, name, state) with their counts, so the
    normalising function runs once per spelling rather than once per raw row.
    """
    spellings = typed_staging(good).groupBy(
        F.col("parsed_municipality_id").alias("municipality_id"),
        F.col("municipality_name").alias("staging_name"),
        F.col("state").alias("staging_state"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    registry = municipalities.select(
        "municipality_id",
        F.col("municipality_name").alias("registry_name"),
        F.col("state").alias("registry_state"),
    )
    joined = spellings.join(registry, "municipality_id")
    differing = joined.where(
        (F.col("staging_name") != F.col("registry_name")) | (F.col("staging_state") != F.col("registry_state"))
    )
    same = (normalized("staging_name") == normalized("registry_name")) & (
        normalized("staging_state") == normalized("registry_state")
    )
    return differing.select(
        "municipality_id",
        "staging_name",
        "staging_state",
        "registry_name",
        "registry_state",
        "rows",
        F.coalesce(same, F.lit(False)).alias("same_when_normalized"),
    )
