"""Sharding by weighted rendezvous hashing: a record's key and the shard list decide its place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.shared import checkpointed, running_totals


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """The shard, from 0, that wins ``key`` when each shard draws a number from it.

    Shard ``i`` draws an exponential waiting time with rate ``weights[i]`` from a hash of the
    key and its own number; the shortest wait wins. A shard therefore receives a share of keys
    in proportion to its weight, and a shard that is added, removed or given another weight
    only wins or loses keys itself. A null key is a key like any other. Shards of weight 0 stay
    empty.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    text = key.cast("string")
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            bits = F.shiftrightunsigned(F.xxhash64(text, F.lit(seed), F.lit(shard)), 11)
            wait = -F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(weight))
            draws.append(F.struct(wait.alias("wait"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within_shards(records: DataFrame, shard: str, key: str) -> DataFrame:
    """Add ``slot``: each record's place in its shard, from 0 without gaps, in a hashed order.

    ``records`` should hold narrow rows: they are written to the checkpoint folder and shuffled.
    Records with equal keys get neighbouring slots.
    """
    ordered = checkpointed(records.withColumn("_order", F.xxhash64(F.lit("slot"), F.col(key).cast("string"))))
    return running_totals(ordered, shard, ["_order", key], {"slot": F.lit(1)}).drop("_order")


def write_shards(records: DataFrame, key: str, weights: Sequence[float], folder: str) -> None:
    """Write each record to the ``shard=<n>`` folder that wins its key, as Parquet.

    Large shards are written by several tasks, so none has to hold a whole shard. An existing
    folder is an error.
    """
    placed = records.withColumn("shard", rendezvous_shard(F.col(key), weights))
    placed.write.partitionBy("shard").parquet(folder)
