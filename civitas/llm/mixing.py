"""Mixing sources to target weights with exact quotas, dealt to shards by a splitting tree."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.shared import checkpointed, running_totals

# A mix names each of its sources, so their table is small; more than this is a wrong column.
MAX_SOURCES = 100_000


def share_out(total: float, sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Split ``total`` by weight, holding each share to ``max_repeats`` times its source's size.

    What a source can't take is shared again by weight among the others until none is above.
    """
    shares = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    left = float(total)
    while free:
        weight = sum(weights[i] for i in free)
        shares = [left * weights[i] / weight if i in free else shares[i] for i in range(len(sizes))]
        full = {i for i in free if shares[i] > max_repeats * sizes[i]}
        if not full:
            break
        for i in full:
            shares[i] = float(max_repeats * sizes[i])
            left -= shares[i]
        free -= full
    return shares


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Deal each source's blocks to shards: an array of shape (shards, sources) of exact counts.

    The tree halves the shards again and again. At each node a multivariate hypergeometric draw
    says how many blocks of each source go left, as if all blocks had been shuffled and cut;
    its seed depends on the node alone, so a rerun or another machine draws the same.
    """
    dealt = np.zeros((shards, len(quotas)), dtype=np.int64)
    nodes = [(0, shards, np.asarray(quotas, dtype=np.int64))]
    while nodes:
        low, high, blocks = nodes.pop()
        if high - low == 1:
            dealt[low] = blocks
            continue
        middle = (low + high) // 2
        to_left = int(blocks.sum()) * (middle - low) // (high - low)
        random = np.random.Generator(np.random.PCG64([seed, low, high]))
        left = random.multivariate_hypergeometric(blocks, to_left, method="marginals")
        nodes += [(low, middle, left), (middle, high, blocks - left)]
    return dealt


def mix_documents(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    shards: int = 64,
    block_words: int = 4096,
    cut_last: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Decide how often, and into which output shard, each document goes.

    ``documents`` has doc_id, source and size (words). Sources ordered by code point, null last,
    take the weights in turn; together they get as many words as the documents have, but none
    more than ``max_repeats`` times its own. Each source's documents stand in a hashed order,
    repeated as often as its target needs, and are cut into blocks of ``block_words``. The
    splitting tree gives every shard exact numbers of blocks, disjoint runs of that order.

    Returns one row per input row: doc_id, size, source_size, target, taken (words drawn) and
    ``draws``, an array of (copy, words, shard, place) ordered by copy. ``place`` is a hash:
    sorted by it, a shard is shuffled. ``cut_last`` cuts the last document drawn from a source so
    that it ends on target; otherwise that document is drawn whole if at least half of it fits.
    Documents without words are drawn like others and take 0 words. Rows that repeat a doc_id
    are documents of their own. A column ``version``, if there is one, tells them apart and is kept.
    A table of more than MAX_SOURCES sources is an error.
    """
    key = [name for name in ("doc_id", "version") if name in documents.columns]
    keyed = documents.select(
        *key, "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), *key).alias("_order"),
    )
    keyed = checkpointed(keyed)
    found = keyed.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources")
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = share_out(sum(sizes), sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)
    # The draw counts at most a thousand million blocks; larger mixes get larger blocks.
    block = max(block_words, sum(sizes) // 500_000_000)
    dealt = split_quotas([-(-round(t) // block) for t in targets], shards, seed) if found else np.zeros((shards, 0))
    ends = np.cumsum(dealt, axis=0)
    plan = documents.sparkSession.createDataFrame(
        [(i, r["source"], r["size"], t, ends[:, i].tolist()) for i, (r, t) in enumerate(zip(found, targets, strict=True))],
        "_group int, _source string, source_size long, target double, _ends array<long>",
    )
    joined = keyed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
    placed = running_totals(joined, "_group", ["_order", *key], {"_before": F.col("size")})
    quota = F.round("target").cast("long")

    def draw(copy: int):
        start = F.col("_before") + copy * F.col("source_size")
        if cut_last:
            words = F.greatest(F.lit(0), F.least(F.col("size"), quota - start))
            drawn = start < quota
        else:
            words = F.col("size")
            drawn = start + F.col("size") / 2 <= quota
        number = F.floor(start / block)
        shard = F.size(F.filter("_ends", lambda end: end <= number))
        return F.when(
            drawn & (F.col("source_size") > 0) | (F.lit(copy == 0) & (F.col("source_size") == 0)),
            F.struct(
                F.lit(copy).alias("copy"), words.cast("long").alias("words"), F.least(shard, F.lit(shards - 1)).alias("shard"),
                F.xxhash64(F.lit(seed), F.lit(copy), *key).alias("place"),
            ),
        )

    draws = F.array_compact(F.array(*(draw(copy) for copy in range(max_repeats))))
    return placed.withColumn("draws", draws).select(
        *key, "size", "source_size", "target",
        F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"]).alias("taken"), "draws",
    )


def text_version(text: Column) -> Column:
    """Tells documents apart that share a doc_id or have none."""
    return F.xxhash64(text)


def draw_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: one row of ``documents`` per draw, shuffled within its output shard.

    Repeated draws repeat the row. Null and repeated ids keep their own draws: rows are matched by doc_id
    and, if ``mix`` has it, by ``version`` (the text's ``text_version``); rows alike in both are numbered.
    """
    key = ["_doc_id", "_version"]
    # No part of the key is null, so that rows without an id are joined as well.
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_doc_id")
    versions = "version" in mix.columns
    version = lambda column: (column if versions else F.lit(0)).alias("_version")
    alike = Window.partitionBy(*key)
    rows = documents.select(doc_id, version(text_version(F.col("text"))), F.struct("*").alias("_row"))
    rows = rows.withColumn("_number", F.row_number().over(alike.orderBy(F.xxhash64("_row"))))
    drawn = mix.select(doc_id, version(F.col("version") if versions else F.lit(0)), "draws")
    drawn = drawn.withColumn("_number", F.row_number().over(alike.orderBy(F.xxhash64("draws"))))
    rows = rows.join(drawn, [*key, "_number"]).select("_row", F.explode("draws").alias("_draw"))
    return rows.repartition("_draw.shard").sortWithinPartitions("_draw.shard", "_draw.place").select("_row.*")
