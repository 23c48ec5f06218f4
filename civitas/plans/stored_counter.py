"""The stored beneficiary counter: distinct persons ever paid with each municipality code.

Distinct counts of two loads cannot be added, so the tables also hold every (code, person) pair
seen so far, each under one load whose payments contain it. A load adds only pairs that no other
load holds, and the counter rises by their number. Nothing here scans the payments of other loads,
except when a load is replayed with fewer payments than before.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.plans.storage import INITIAL_LOAD, Change
from civitas.sources.versions import BUCKETS, bucket_of

PAIR = ["municipality_id", "person_id"]
# Keys of a batch up to this many rows are sent to where the stored rows are; those need no shuffle then.
SMALL_BATCH = 500_000


class Reach(NamedTuple):
    """How much of the stored tables a batch can concern."""

    small: bool
    buckets: list[int] | None


def reach_of(batch: DataFrame) -> Reach:
    """Count a batch's rows and find the buckets its ``person_id`` values fall into (None: all of them)."""
    found = batch.agg(F.count(F.lit(1)), F.collect_set(bucket_of(F.col("person_id")))).first()
    return Reach(found[0] <= SMALL_BATCH, sorted(found[1]) if len(found[1]) < BUCKETS else None)


def not_stored(incoming: DataFrame, stored: DataFrame, keys: list[str], small: bool) -> DataFrame:
    """Incoming rows whose keys are not stored yet.

    For a small batch the stored rows are filtered where they lie by the batch's keys, and only those
    found are compared with the batch. A large one is joined by key with the stored rows.
    """
    stored = stored.select(*keys)
    if small:
        stored = stored.join(F.broadcast(incoming.select(*keys)), keys, "left_semi")
    return incoming.join(stored, keys, "left_anti")


def pairs_per_code(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.groupBy("municipality_id").agg(F.count(F.lit(1)).alias(name))


def recount(change: Change) -> None:
    """Build the pairs and the counter anew from all payments."""
    first = change.now.read("payments").groupBy(*PAIR).agg(F.min("load_id").alias("load_id"))
    change.drop("pairs")
    change.add_loads("pairs", first, sorted({p.load_id for p in change.now.of("payments")}))
    change.put("counters", pairs_per_code(change.now.read("pairs"), "beneficiary_count"), INITIAL_LOAD)


def count_load(change: Change, load_id: str, reach: Reach) -> None:
    """Bring the counter up to date after the change has written (or rewritten) one load's payments."""
    if not change.now.of("counters"):
        recount(change)
        return
    batch = change.now.read("payments", [load_id]).select(*PAIR)
    others = [p.load_id for p in change.now.of("pairs") if p.load_id != load_id]
    before = change.now.read("pairs", [load_id])
    replayed = bool(change.now.of("pairs", [load_id]))
    change.drop("pairs", [load_id])
    stored = change.now.read("pairs", others, reach.buckets)
    change.add("pairs", not_stored(batch.distinct(), stored, PAIR, reach.small), load_id)
    counts = change.now.read("counters").select("municipality_id", "beneficiary_count")
    delta = pairs_per_code(change.now.read("pairs", [load_id]), "delta")
    if replayed:
        # Pairs that this load no longer has may still occur in payments of others, which take them over.
        lost = before.select(*PAIR).join(change.now.read("pairs", [load_id]).select(*PAIR), PAIR, "left_anti")
        loads = sorted({p.load_id for p in change.now.of("payments") if p.load_id != load_id})
        kept = change.now.read("payments", loads).join(lost, PAIR, "left_semi").groupBy(*PAIR).agg(F.min("load_id").alias("load_id"))
        known = change.now.of("pairs")
        change.add_loads("pairs", kept, loads)
        taken_over = change.now.only([p for p in change.now.of("pairs") if p not in known]).read("pairs")
        changes = delta.unionByName(pairs_per_code(taken_over, "delta")).unionByName(
            pairs_per_code(before, "n").select("municipality_id", (-F.col("n")).alias("delta"))
        )
        delta = changes.groupBy("municipality_id").agg(F.sum("delta").alias("delta"))
    total = F.coalesce("beneficiary_count", F.lit(0)) + F.coalesce("delta", F.lit(0))
    updated = counts.join(delta, "municipality_id", "full").select("municipality_id", total.alias("beneficiary_count"))
    change.put("counters", updated.where("beneficiary_count > 0"), INITIAL_LOAD)
