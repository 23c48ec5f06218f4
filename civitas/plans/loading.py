"""Loads of payments into the curated tables: raw batches, several deliveries in turn, typed rows.

Each load is one published version of the tables: payments, persons, municipalities, quarantined rows
and the beneficiary counter change together or not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.aggregates import total_amount
from civitas.operators.load import assign_payment_ids, extract_municipalities, extract_payments, extract_persons, new_keys
from civitas.operators.validation import bad_rows, check_staging_columns, checked_staging, good_rows
from civitas.plans import storage
from civitas.plans.storage import INITIAL_LOAD, Change, change_tables
from civitas.plans.stored_counter import Reach, count_load, not_stored, reach_of, recount
from civitas.schemas import PAYMENT_COLUMNS, PAYMENTS, STAGING_COLUMNS, TOTAL
from civitas.session import kept_meanwhile
from civitas.sources.tables import Tables, scan_tables


class BadBatchError(ValueError):
    """A raw batch broke declared rules and the load ran without quarantine."""


def _refuse_bad_rows(checked: DataFrame) -> None:
    sample = check_staging_columns(checked).limit(5).collect()
    if sample:
        listed = "; ".join(f"{r['column_name']}: {r['rule']}" for r in sample)
        raise BadBatchError(f"the batch has rows that break declared rules (first ones: {listed})")


def write_tables(spark: SparkSession, tables: Tables, root: str, load_id: str = INITIAL_LOAD) -> None:
    """Create or fully replace the curated tables under ``root``, and count their beneficiaries."""
    with change_tables(spark, root) as change:
        for table in ("municipalities", "persons", "payments"):
            change.put(table, getattr(tables, table), load_id)
        change.drop("quarantine")
        recount(change)


def rebuild_curated_tables(
    spark: SparkSession, staging: DataFrame, root: str, quarantine: bool = False, load_id: str = INITIAL_LOAD
) -> DataFrame:
    """Replace all tables under ``root`` with the content of one raw batch.

    Every row is validated before anything is written. Without ``quarantine`` a single bad
    row fails the job and nothing is written; with it, bad rows go unchanged to the
    quarantine table and take no part in the load. Payment ids are assigned while reading the
    stored batch, before any shuffle, so a retried task reproduces them. Returns the
    written payments.
    """
    with kept_meanwhile(checked_staging(staging)) as checked:
        if not quarantine:
            _refuse_bad_rows(checked)
        good = good_rows(checked)
        with change_tables(spark, root) as change:
            change.put("quarantine", bad_rows(checked), load_id)
            change.put("municipalities", extract_municipalities(good), load_id)
            change.put("persons", extract_persons(good), load_id)
            change.put("payments", assign_payment_ids(extract_payments(good), after=0), load_id)
            recount(change)
    return storage.loaded_payments(spark, root, [load_id])


def add_persons(change: Change, persons: DataFrame, load_id: str, reach: Reach) -> None:
    """Store the persons not stored yet; a small batch only reads the buckets its ids fall into."""
    stored = change.now.read("persons", buckets=reach.buckets)
    change.add("persons", not_stored(persons, stored, ["person_id"], reach.small), load_id)


def append_payment_batch(spark: SparkSession, staging: DataFrame, root: str, load_id: str) -> DataFrame:
    """Add one raw batch to the curated tables under ``root``; returns the appended payments.

    Bad rows are quarantined. Municipalities and persons gain only keys they lack (stored
    rows win). Payment ids start above every id of other loads, and the stored beneficiary counter
    follows. ``load_id`` names the load, such as ``2024-07``. Passing the same ``load_id``
    again replays the load: its payments and quarantined rows are replaced, and the
    dimensions find nothing new. A new ``load_id`` appends the batch's payments again.
    """
    with kept_meanwhile(checked_staging(staging)) as checked:
        good = good_rows(checked)
        with change_tables(spark, root) as change:
            change.drop("quarantine", [load_id])
            change.add("quarantine", bad_rows(checked), load_id)
            stored = change.now.read("municipalities")
            change.add("municipalities", new_keys(stored, extract_municipalities(good), "municipality_id"), load_id)
            reach = reach_of(extract_payments(good))
            add_persons(change, extract_persons(good), load_id, reach)
            after = storage.ids_start_after(change.now, load_id)
            change.drop("payments", [load_id])
            change.add("payments", assign_payment_ids(extract_payments(good), after), load_id)
            count_load(change, load_id, reach)
    return storage.loaded_payments(spark, root, [load_id])


def load_monthly_deliveries(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame:
    """Load several raw batches, named by their ``load_id`` column, one after another in that order.

    Returns one row per load and municipality registered after it: the payments the load appended
    there and their sum, persons first paid there by it, and the stored counter after it. Each load's
    rows are read from the version it published, so later loads don't alter them.
    """
    loads = sorted(r[0] for r in deliveries.select("load_id").distinct().collect())
    if not loads:
        raise ValueError("there is no delivery to load")
    if not scan_tables(spark, root).snapshot.of("counters"):
        with change_tables(spark, root) as change:
            recount(change)
    summaries = []
    for load_id in loads:
        before = scan_tables(spark, root).snapshot
        append_payment_batch(spark, deliveries.where(F.col("load_id") == load_id).select(*STAGING_COLUMNS), root, load_id)
        after = scan_tables(spark, root).snapshot
        summaries.append(_load_summary(before, after, load_id))
    return reduce(DataFrame.unionByName, summaries)


def _load_summary(before, after, load_id: str) -> DataFrame:
    appended = after.read("payments", [load_id]).groupBy("municipality_id").agg(
        F.count(F.lit(1)).alias("appended_payments"), total_amount().alias("appended_amount")
    )
    counted = after.read("counters").select("municipality_id", "beneficiary_count")
    counted_before = before.read("counters").select("municipality_id", F.col("beneficiary_count").alias("earlier"))
    whole = after.read("municipalities").select("municipality_id")
    for side in (appended, counted, counted_before):
        whole = whole.join(side, "municipality_id", "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return whole.select(
        F.lit(load_id).alias("load_id"),
        "municipality_id",
        number("appended_payments").alias("appended_payments"),
        F.coalesce("appended_amount", F.lit(0)).cast(TOTAL).alias("appended_amount"),
        (number("beneficiary_count") - number("earlier")).alias("new_beneficiaries"),
        number("beneficiary_count").alias("beneficiary_count"),
    )


def append_typed_payments(spark: SparkSession, persons: DataFrame, payments: DataFrame, root: str, load_id: str) -> DataFrame:
    """Add typed persons and payments directly; a payment without a stored person or municipality is refused.

    Persons come first: ids not stored yet are inserted, with the smallest (name, tax id) if given
    several times. Each payment then stands alone. Returns the given payments with ``outcome`` 'appended' or
    'refused' and the new ``payment_id``, null where refused; refused payments are stored nowhere.
    A payment with a null value is refused. A ``load_id`` can be used once.
    """
    given = payments.select(*(c for c in PAYMENT_COLUMNS if c != "payment_id"))
    with change_tables(spark, root) as change:
        if change.now.of("payments", [load_id]):
            raise ValueError(f"{load_id} has been loaded before")
        # Ids are fixed before any shuffle, so that a retried task can't deal them out differently.
        after = storage.ids_start_after(change.now, load_id)
        with kept_meanwhile(assign_payment_ids(given, after)) as numbered:
            chosen = persons.where(F.col("person_id").isNotNull() & F.col("person_name").isNotNull()).groupBy("person_id").agg(
                F.min(F.struct("person_name", "tax_id")).alias("spelling")
            )
            add_persons(change, chosen.select("person_id", "spelling.person_name", "spelling.tax_id"), load_id, reach_of(persons))
            change.add("payments", _judged(numbered, change.now).where("accepted").select(*PAYMENT_COLUMNS), load_id)
        count_load(change, load_id, reach_of(change.now.read("payments", [load_id])))
        now = change.now
    stored = now.read("payments", [load_id]).select(*PAYMENT_COLUMNS, F.lit("appended").alias("outcome"))
    refused = _judged(given.withColumn("payment_id", F.lit(None).cast("bigint")), now).where("NOT accepted")
    return stored.unionByName(refused.select(*PAYMENT_COLUMNS, F.lit("refused").alias("outcome")))


def _judged(payments: DataFrame, tables) -> DataFrame:
    """Payments with ``accepted``: whether every value is there and both parents are stored."""
    persons = tables.read("persons").select("person_id", F.lit(True).alias("_person"))
    municipalities = tables.read("municipalities").select("municipality_id", F.lit(True).alias("_municipality"))
    filled = reduce(lambda a, b: a & b, (F.col(f.name).isNotNull() for f in PAYMENTS.fields if f.name != "payment_id"))
    joined = payments.join(persons, "person_id", "left").join(municipalities, "municipality_id", "left")
    return joined.withColumn("accepted", filled & F.col("_person").isNotNull() & F.col("_municipality").isNotNull())


def count_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Payments per load, from the log."""
    return storage.read_loads(spark, root).select("load_id", "payments", "max_payment_id").orderBy("load_id")
