"""From raw staging rows to typed registry, person and payment rows.

Each job expects *good* rows (see :mod:`civitas.operators.validation`): their text has
already been checked, and their values parsed once, so nothing here can fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions.columns import is_blank
from civitas.operators.validation import typed_staging
from civitas.schemas import MUNICIPALITY_COLUMNS, PAYMENT_COLUMNS, PERSON_COLUMNS


def with_person(staging: DataFrame) -> DataFrame:
    """Rows that name a person: ``person_id`` neither null nor empty."""
    return staging.where(~is_blank("person_id"))


def extract_municipalities(good: DataFrame) -> DataFrame:
    """One registry row per integer code; the smallest (name, state) pair wins.

    Rows without a person still name a municipality, so they contribute. The pair is
    compared by code points, exactly as written: the aggregate is a partial ``min`` per
    code, so at most one row per code and task crosses the shuffle.
    """
    typed = typed_staging(good).select(
        F.col("parsed_municipality_id").alias("municipality_id"),
        F.struct("municipality_name", "state").alias("spelling"),
    )
    chosen = typed.groupBy("municipality_id").agg(F.min("spelling").alias("spelling"))
    return chosen.select("municipality_id", "spelling.municipality_name", "spelling.state")


def extract_persons(good: DataFrame) -> DataFrame:
    """One person row per integer social id; the smallest (name, tax id) pair wins.

    A null tax id sorts before every value and the empty string before every other value.
    """
    typed = with_person(typed_staging(good)).select(
        F.col("parsed_person_id").alias("person_id"),
        F.struct("person_name", "tax_id").alias("spelling"),
    )
    chosen = typed.groupBy("person_id").agg(F.min("spelling").alias("spelling"))
    return chosen.select("person_id", "spelling.person_name", "spelling.tax_id")


def extract_payments(good: DataFrame) -> DataFrame:
    """Typed payments, one per raw row with a person, repeated rows kept; no shuffle."""
    return with_person(typed_staging(good)).select(
        F.col("parsed_competence_month").alias("competence_month"),
        F.col("parsed_reference_month").alias("reference_month"),
        F.col("parsed_municipality_id").alias("municipality_id"),
        F.col("parsed_person_id").alias("person_id"),
        F.col("parsed_amount").alias("amount"),
    )


def insert_if_absent(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Stored rows win; only incoming keys not yet stored are added."""
    added = incoming.join(stored.select(key), key, "left_anti")
    return stored.unionByName(added.select(*stored.columns))


def new_keys(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key is not stored yet: what an append adds to a dimension."""
    return incoming.join(stored.select(key), key, "left_anti")


def merge_new_municipalities(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The stored registry unchanged, plus incoming codes it lacks."""
    return insert_if_absent(stored.select(*MUNICIPALITY_COLUMNS), incoming.select(*MUNICIPALITY_COLUMNS), "municipality_id")


def merge_new_persons(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The stored persons unchanged, plus incoming social ids they lack."""
    return insert_if_absent(stored.select(*PERSON_COLUMNS), incoming.select(*PERSON_COLUMNS), "person_id")


def max_payment_id(payments: DataFrame) -> int:
    """Largest stored payment id, or 0 for an empty table (one scalar reaches the driver)."""
    value = payments.agg(F.max("payment_id")).first()[0]
    return int(value or 0)


def assign_payment_ids(payments: DataFrame, after: int) -> DataFrame:
    """Give each payment a unique 64-bit id greater than ``after``.

    ``monotonically_increasing_id`` packs the partition index and the row's position in its
    partition, so ids are unique without any shuffle or global sort. Apply it straight after
    the scan, where partitions are deterministic, so a recomputed task gives its rows the
    same ids; write the result once and read it back.
    """
    ided = payments.withColumn("payment_id", F.monotonically_increasing_id() + F.lit(int(after) + 1))
    return ided.select(*PAYMENT_COLUMNS)
