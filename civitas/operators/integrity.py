"""Integrity rules of the curated tables, run as jobs.

Parquet tables enforce no key or reference, so each declared rule becomes a job that lists
violations or returns the new tables. Deletes and renumbering are applied by writing new
tables, never by changing files in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions.joins import broadcast_if_small


def duplicate_keys(table: DataFrame, key: str, table_name: str) -> DataFrame:
    """Null or repeated values of ``key``: one row per offending value with its count.

    ``groupBy(key).count()`` combines map-side, so a hot key costs one row per task.
    """
    counted = table.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counted.where(F.col(key).isNull() | (F.col("occurrences") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def check_primary_keys(municipalities: DataFrame, persons: DataFrame, payments: DataFrame) -> DataFrame:
    """Null or repeated keys in the three curated tables; empty when all are clean."""
    return (
        duplicate_keys(municipalities, "municipality_id", "municipalities")
        .unionByName(duplicate_keys(persons, "person_id", "persons"))
        .unionByName(duplicate_keys(payments, "payment_id", "payments"))
    )


def check_foreign_keys(payments: DataFrame, persons: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One row per payment and missing parent ('person' or 'municipality').

    Both checks are anti-joins. The registry is small and is broadcast by the planner; the
    person table grows with the data, so that anti-join is a sort-merge on person_id.
    """
    cols = ["payment_id", "municipality_id", "person_id"]
    no_person = payments.select(*cols).join(persons.select("person_id"), "person_id", "left_anti")
    no_code = payments.select(*cols).join(municipalities.select("municipality_id"), "municipality_id", "left_anti")
    return no_person.select(*cols, F.lit("person").alias("missing")).unionByName(
        no_code.select(*cols, F.lit("municipality").alias("missing"))
    )


def delete_restricted(municipalities: DataFrame, payments: DataFrame, codes: DataFrame) -> DataFrame:
    """Decide requests to delete codes, each alone: one that payments still use is refused (ON DELETE RESTRICT).

    ``codes`` holds one ``municipality_id`` per request. The payments are restricted to the requested
    codes before they are counted.
    """
    requests = codes.select("municipality_id").distinct()
    known = municipalities.select("municipality_id", F.lit(True).alias("known"))
    return (
        requests.join(payments_per_code(payments, requests), "municipality_id", "left")
        .join(known, "municipality_id", "left")
        .select(
            "municipality_id",
            F.coalesce("payments", F.lit(0)).alias("referencing_payments"),
            F.when(F.col("known").isNull(), F.lit("absent"))
            .when(F.col("payments") > 0, F.lit("refused"))
            .otherwise(F.lit("deleted"))
            .alias("outcome"),
        )
    )


def payments_per_code(payments: DataFrame, codes: DataFrame) -> DataFrame:
    """Number of payments of each given code that has any."""
    wanted = payments.select("municipality_id").join(codes.select("municipality_id"), "municipality_id", "left_semi")
    return wanted.groupBy("municipality_id").agg(F.count(F.lit(1)).alias("payments"))


def rekey_cascade(municipalities: DataFrame, payments: DataFrame, mapping: DataFrame) -> DataFrame:
    """Decide requests to renumber codes, all at once.

    ``mapping`` holds ``municipality_id`` (old) and ``new_municipality_id``. A request is
    'absent' when the old code is not registered, 'refused' when its new code is already
    registered or is also the target of another request, else 'applied'.
    """
    requests = mapping.select("municipality_id", "new_municipality_id")
    registered = municipalities.select("municipality_id")
    target_taken = registered.select(F.col("municipality_id").alias("new_municipality_id"), F.lit(True).alias("taken"))
    target_shared = requests.groupBy("new_municipality_id").agg(F.count(F.lit(1)).alias("requests_for_target"))
    old_known = registered.select("municipality_id", F.lit(True).alias("known"))
    moved = F.when(F.col("outcome") == "applied", F.coalesce("payments", F.lit(0))).otherwise(F.lit(0))
    return (
        requests.join(old_known, "municipality_id", "left")
        .join(target_taken, "new_municipality_id", "left")
        .join(target_shared, "new_municipality_id", "left")
        .join(payments_per_code(payments, requests), "municipality_id", "left")
        .withColumn(
            "outcome",
            F.when(F.col("known").isNull(), F.lit("absent"))
            .when(F.col("taken").isNotNull() | (F.col("requests_for_target") > 1), F.lit("refused"))
            .otherwise(F.lit("applied")),
        )
        .select("municipality_id", "new_municipality_id", "outcome", moved.alias("moved_payments"))
    )


def renumbered(rows: DataFrame, applied: DataFrame) -> DataFrame:
    """Rows with the new code wherever ``applied`` renumbers theirs (ON UPDATE CASCADE).

    The applied requests are at most as many as registered codes, so the rows need no shuffle.
    """
    new_codes = broadcast_if_small(applied.select("municipality_id", F.col("new_municipality_id").alias("_new")))
    joined = rows.join(new_codes, "municipality_id", "left")
    return joined.withColumn("municipality_id", F.coalesce("_new", "municipality_id")).select(*rows.columns)
