"""Jobs that change stored tables between loads: deletes, renumbering, merges, counter backfill.

Each publishes one new version of the tables under ``root``. To try a job without touching them, run
it on a branch (:func:`civitas.plans.storage.branch_tables`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.groups import linked_groups
from civitas.operators import integrity, load
from civitas.operators.validation import good_rows
from civitas.plans.loading import add_persons
from civitas.plans.storage import INITIAL_LOAD, Change, change_tables
from civitas.plans.stored_counter import PAIR, pairs_per_code, reach_of, recount
from civitas.schemas import MUNICIPALITY_COLUMNS
from civitas.sources.tables import read_table, scan_tables


def _rewrite(change: Change, table: str, rows: DataFrame, loads: list[str]) -> None:
    """Replace some loads' rows of a table; every row stays with the load that wrote it."""
    change.drop(table, loads)
    change.add_loads(table, rows, loads)


def _decided(change: Change, outcomes: DataFrame, action: str) -> DataFrame:
    """Decide once: keep the outcomes as a table, from which all later steps and the caller read them."""
    name = f"{action}-{uuid.uuid4().hex[:12]}"
    change.add("request_outcomes", outcomes, name)
    return change.now.read("request_outcomes", [name])


def delete_restricted_municipalities(spark: SparkSession, root: str, code_changes: DataFrame) -> DataFrame:
    """Apply the removal requests (rows with a null new code) unless payments still use the code.

    Payments are never changed. Returns one outcome row per request.
    """
    with change_tables(spark, root) as change:
        requests = code_changes.where(F.col("new_municipality_id").isNull()).select("municipality_id")
        registry = change.now.read("municipalities")
        judged = integrity.delete_restricted(registry, change.now.read("payments"), requests)
        outcomes = _decided(
            change, judged.withColumnRenamed("referencing_payments", "payments").withColumn("new_municipality_id", F.lit(None)), "removal"
        )
        kept = registry.join(outcomes.where("outcome = 'deleted'").select("municipality_id"), "municipality_id", "left_anti")
        _rewrite(change, "municipalities", kept, [p.load_id for p in change.now.of("municipalities")])
    return outcomes.select("municipality_id", F.col("payments").alias("referencing_payments"), "outcome")


def rekey_municipalities(spark: SparkSession, root: str, code_changes: DataFrame) -> DataFrame:
    """Apply the renumbering requests (rows with a new code) to the registry, the payments and the counter.

    Only loads with payments of a renumbered code are rewritten, and each payment stays with the load that
    wrote it, so a later replay still replaces the right ones. Checks that codes are still unique, and returns
    one outcome row per request.
    """
    with change_tables(spark, root) as change:
        mapping = code_changes.where(F.col("new_municipality_id").isNotNull())
        registry, payments = change.now.read("municipalities"), change.now.read("payments")
        judged = integrity.rekey_cascade(registry, payments, mapping)
        outcomes = _decided(change, judged.withColumnRenamed("moved_payments", "payments"), "renumbering")
        applied = outcomes.where("outcome = 'applied'").select("municipality_id", "new_municipality_id")
        _rewrite(change, "municipalities", integrity.renumbered(registry, applied), [p.load_id for p in change.now.of("municipalities")])
        if not integrity.duplicate_keys(change.now.read("municipalities"), "municipality_id", "municipalities").isEmpty():
            raise RuntimeError("renumbering left repeated municipality codes")
        touched = payments.join(F.broadcast(applied), "municipality_id", "left_semi").select("load_id").distinct()
        loads = sorted(r[0] for r in touched.collect())
        if loads:
            _rewrite(change, "payments", integrity.renumbered(change.now.read("payments", loads), applied), loads)
        if change.now.of("counters"):
            # A new code may have had payments before it was registered, so its persons are told apart again.
            pairs = integrity.renumbered(change.now.read("pairs"), applied).groupBy(*PAIR).agg(F.min("load_id").alias("load_id"))
            _rewrite(change, "pairs", pairs, sorted({p.load_id for p in change.now.of("pairs")}))
            change.put("counters", pairs_per_code(change.now.read("pairs"), "beneficiary_count"), INITIAL_LOAD)
    return outcomes.select("municipality_id", "new_municipality_id", "outcome", F.col("payments").alias("moved_payments"))


def merge_person_ids(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Merge persons registered under several ids into the smallest of them.

    ``requests`` has ``person_id`` and ``same_person_id``; ids linked through others are one person too. Payments
    follow, each in the load that wrote it, and so does the counter; only loads with such payments are
    rewritten. Requests that name an id not stored (any more) are left out, so applying them again changes nothing.
    Returns one row per id given up: the surviving id and the number of payments moved.
    """
    with change_tables(spark, root) as change:
        persons, payments = change.now.read("persons"), change.now.read("payments")
        links = requests.select(F.col("person_id").alias("a"), F.col("same_person_id").alias("b"))
        for end in ("a", "b"):
            links = links.join(persons.select(F.col("person_id").alias(end)), end, "left_semi")
        groups = linked_groups(links).where("node != first").select(F.col("node").alias("person_id"), F.col("first").alias("surviving_person_id"))
        moved = payments.join(groups, "person_id", "left_semi").groupBy("person_id").agg(F.count(F.lit(1)).alias("moved_payments"))
        name = f"merge-{uuid.uuid4().hex[:12]}"
        change.add("merged_persons", groups.join(moved, "person_id", "left").fillna(0, ["moved_payments"]), name)
        merged = change.now.read("merged_persons", [name]).drop("load_id")
        survivor = merged.select("person_id", "surviving_person_id")

        def follow(rows: DataFrame) -> DataFrame:
            joined = rows.join(survivor, "person_id", "left")
            return joined.withColumn("person_id", F.coalesce("surviving_person_id", "person_id")).select(*rows.columns)

        def loads_with(rows: DataFrame) -> list[str]:
            return sorted(r[0] for r in rows.join(survivor, "person_id", "left_semi").select("load_id").distinct().collect())

        if loads := loads_with(persons):
            _rewrite(change, "persons", change.now.read("persons", loads).join(survivor, "person_id", "left_anti"), loads)
        if loads := loads_with(payments):
            _rewrite(change, "payments", follow(change.now.read("payments", loads)), loads)
            if change.now.of("counters"):
                pairs = follow(change.now.read("pairs")).groupBy(*PAIR).agg(F.min("load_id").alias("load_id"))
                _rewrite(change, "pairs", pairs, sorted({p.load_id for p in change.now.of("pairs")}))
                change.put("counters", pairs_per_code(change.now.read("pairs"), "beneficiary_count"), INITIAL_LOAD)
    return merged


def merge_new_municipalities(spark: SparkSession, root: str, staging: DataFrame, load_id: str) -> DataFrame:
    """Add the codes that only the batch has to the stored registry, and return it."""
    with change_tables(spark, root) as change:
        incoming = load.extract_municipalities(good_rows(staging))
        change.add("municipalities", load.new_keys(change.now.read("municipalities"), incoming, "municipality_id"), load_id)
    return read_table(spark, root, "municipalities")


def merge_new_persons(spark: SparkSession, root: str, staging: DataFrame, load_id: str) -> DataFrame:
    """Add the social ids that only the batch has to the stored persons, and return them."""
    with change_tables(spark, root) as change:
        good = good_rows(staging)
        add_persons(change, load.extract_persons(good), load_id, reach_of(load.extract_payments(good)))
    return read_table(spark, root, "persons")


def backfill_beneficiary_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count every municipality's beneficiaries over all payments, store the counter and return it."""
    with change_tables(spark, root) as change:
        recount(change)
    return stored_beneficiary_counts(spark, root)


def stored_beneficiary_counts(spark: SparkSession, root: str) -> DataFrame:
    """The registry with its stored ``beneficiary_count``, 0 where unpaid. Reads no payments."""
    tables = scan_tables(spark, root).snapshot
    if not tables.of("counters"):
        raise LookupError(f"{root} has no stored counter yet; run backfill_beneficiary_counts once")
    counts = tables.read("counters").select("municipality_id", "beneficiary_count")
    counted = tables.read("municipalities").select(*MUNICIPALITY_COLUMNS).join(counts, "municipality_id", "left")
    return counted.fillna(0, ["beneficiary_count"])
