"""What several monthly deliveries say about persons: changing spellings and rows without an id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.columns import is_blank
from civitas.operators.load import with_person
from civitas.operators.staging_audit import normalized
from civitas.operators.validation import good_rows
from civitas.schemas import STAGING_COLUMNS


def person_version_history(persons: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every name and tax id a person was delivered under, load by load.

    Version 1 is the stored spelling, if any. Each load (``load_id``, in ascending order) delivers the spelling that a load
    would store for the person, and starts a new version if it differs from the latest one, as written.
    """
    named = with_person(good_rows(deliveries)).groupBy("load_id", F.col("parsed_person_id").alias("person_id")).agg(
        F.min(F.struct("person_name", "tax_id")).alias("spelling")
    )
    stored = persons.select(F.lit(None).cast("string").alias("load_id"), "person_id", F.struct("person_name", "tax_id").alias("spelling"))
    in_order = Window.partitionBy("person_id").orderBy(F.asc_nulls_first("load_id"))
    known = stored.unionByName(named).withColumn("previous", F.lag("spelling").over(in_order))
    started = known.where(F.col("previous").isNull() | ~F.col("spelling").eqNullSafe(F.col("previous")))
    return started.select(
        "person_id",
        F.row_number().over(in_order).alias("version"),
        "spelling.person_name",
        "spelling.tax_id",
        F.col("load_id").alias("from_load"),
        F.lead("load_id").over(in_order).alias("to_load"),
    )


def recover_missing_person_ids(persons: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Who was meant in good raw rows without a social id.

    A row matches persons known, from storage or any delivery, under the same tax id and the same name apart from
    accents, case and spaces. ``candidates`` counts them; ``matched_person_id`` is set when there is just one.
    Spellings are made distinct before names are normalised and again before they are counted.
    """
    good = good_rows(deliveries)
    spelled = with_person(good).select(F.col("parsed_person_id").alias("person_id"), "person_name", "tax_id")
    known = persons.select("person_id", "person_name", "tax_id").union(spelled).where(~is_blank("tax_id")).distinct()
    named = known.select("person_id", "tax_id", normalized("person_name").alias("name")).distinct()
    meant = named.groupBy("tax_id", "name").agg(F.count(F.lit(1)).alias("candidates"), F.min("person_id").alias("only"))
    missing = good.where(is_blank("person_id")).withColumn("name", normalized("person_name"))
    return missing.join(meant, ["tax_id", "name"], "left").select(
        "load_id",
        *(c for c in STAGING_COLUMNS if c != "person_id"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only")).alias("matched_person_id"),
    )
