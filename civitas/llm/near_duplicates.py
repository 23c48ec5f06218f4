"""Near-duplicate documents by ProbMinHash signatures, banding and an exact check.

A document is a set of five-word shingles. Its signature estimates the Jaccard similarity to another
one's; documents that agree in a band of it are compared shingle by shingle. Documents that repeat
shingles have a second signature, in which these weigh more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.components import connected_components
from civitas.llm.shared import checkpointed

# At a similarity of 0.8, 25 bands of 5 registers miss a pair once in 20,000 times.
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
# Buckets above this size are compared inside tasks, in blocks of as many, not as a table of pairs.
LARGE = 50
# Shingles whose arrivals are drawn together.
CHUNK = 300_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """SplitMix64's output function: turns any 64-bit number into a random-looking one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run, one without words has none."""
    words = (text or "").encode("utf-8", "replace").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.zeros(max(0, len(words) - width + 1) if words else 0, dtype=np.uint64)
    for place in range(width):
        total = total * GOLDEN + hashes[place : place + len(total)]
    return scramble(total)


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, owners: int) -> np.ndarray:
    """ProbMinHash: in each register, the shingle that arrives first.

    Every shingle arrives again and again, at random times whose rate is its weight, each time in a
    random register. It stops once its next arrival would be later than the document's last
    empty or latest register. Two documents agree in a register with a probability of their
    probability Jaccard similarity.
    """
    first = np.full(owners * REGISTERS, np.inf)
    winner = np.zeros(owners * REGISTERS, dtype=np.uint64)
    state, time = shingle.copy(), np.zeros(len(shingle))
    while len(shingle):
        state = state + GOLDEN
        bits = scramble(state)
        time = time - np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        cell = owner * REGISTERS + (scramble(bits) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, cell, time)
        won = first[cell] == time
        winner[cell[won]] = shingle[won]
        alive = time < first.reshape(owners, REGISTERS).max(axis=1)[owner]
        owner, shingle, weight, state, time = (x[alive] for x in (owner, shingle, weight, state, time))
    return winner.reshape(owners, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for row in range(ROWS):
        keys = scramble(keys * GOLDEN + parts[:, :, row])
    return keys.view(np.int64)


def weighted_bands(sets: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """The band keys of each set of shingles under the given weights."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    return band_keys(signatures(owner, np.concatenate(sets), np.concatenate(weights), len(sets)))


def sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, a digest of the set of shingles, and the band keys, of each text that has words."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, digests, sets, counts, held = [], [], [], [], 0

            def flush() -> pd.DataFrame:
                # Equal weights find every pair of similar sets, however often either text repeats a shingle.
                keys = list(weighted_bands(sets, [np.ones(len(s)) for s in sets]))
                # Without repeats, the weighted signature is the same.
                repeating = [i for i, count in enumerate(counts) if count.max() > 1]
                if repeating:
                    weighted = weighted_bands([sets[i] for i in repeating], [1 + np.log(counts[i]) for i in repeating])
                    for i, more in zip(repeating, weighted, strict=True):
                        keys[i] = np.union1d(keys[i], more)
                return pd.DataFrame({"doc_id": ids, "digest": digests, "bands": keys})

            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles, count = np.unique(shingle_hashes(text, width), return_counts=True)
                if len(shingles):
                    ids.append(doc_id)
                    digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    sets.append(shingles)
                    counts.append(count)
                    held += len(shingles)
                if held > CHUNK:
                    yield flush()
                    ids, digests, sets, counts, held = [], [], [], [], 0
            if ids:
                yield flush()

    return documents.select("doc_id", "text").mapInPandas(sketch, "doc_id bigint, digest binary, bands array<bigint>")


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """doc_id and its distinct shingles, sorted, as packed 64-bit numbers."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(text, width)).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    return documents.select("doc_id", "text").mapInPandas(pack, "doc_id bigint, shingles binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those pairs (a, b) whose shingle sets have at least the given Jaccard similarity."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                common = len(np.intersect1d(left, right, assume_unique=True))
                similar.append(common >= threshold * (len(left) + len(right) - common))
            yield batch.loc[similar, ["a", "b"]]

    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInPandas(verify, "a bigint, b bigint")


def links_in_blocks(apart: DataFrame, members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between documents x that stand apart in a large bucket and its other members.

    Members are dealt to blocks, and every x goes to each block of its bucket. Tasks return one
    link per x and class found, so neither the tables nor the result hold all pairs of a group.
    """
    blocks = F.ceil(F.col("n") / LARGE).cast("int")
    stored = members.select("band", F.pmod(F.hash("doc_id"), blocks).alias("block"), "doc_id", "root", F.lit(1).alias("stored"))
    asking = apart.select("band", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "doc_id", "root", F.lit(0).alias("stored"))
    rows = stored.union(asking).join(sets, "doc_id").repartition("band", "block").sortWithinPartitions("band", "block", "stored")

    def compare(group: pd.DataFrame) -> list[tuple[int, int]]:
        there, found = group[group["stored"] == 1], []
        shingles = [np.frombuffer(x, np.uint64) for x in there["shingles"]]
        lengths = np.array([len(x) for x in shingles])
        if not len(there):
            return found
        owner, every = np.repeat(np.arange(len(there)), lengths), np.concatenate(shingles)
        order = np.argsort(every, kind="stable")
        owner, every, roots, ids = owner[order], every[order], there["root"].to_numpy(), there["doc_id"].to_numpy()
        for x in group[group["stored"] == 0].itertuples():
            own = np.frombuffer(x.shingles, np.uint64)
            low, high = np.searchsorted(every, own, "left"), np.searchsorted(every, own, "right")
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owner[at], minlength=len(there))
            near = np.flatnonzero((common >= threshold * (lengths + len(own) - common)) & (roots != x.root))
            found += [(x.doc_id, ids[near[i]]) for i in np.unique(roots[near], return_index=True)[1]]
        return found

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True) if len(held) else batch
            if len(held):
                # The last block may go on in the next batch.
                done = (held["band"] != held["band"].iat[-1]) | (held["block"] != held["block"].iat[-1])
                found = [link for _, group in held[done].groupby(["band", "block"]) for link in compare(group)]
                yield pd.DataFrame(found, columns=["a", "b"])
                held = held[~done]
        if len(held):
            yield pd.DataFrame(compare(held), columns=["a", "b"])

    return rows.mapInPandas(search, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id and class_id of every document: the smallest doc_id among its near-duplicates.

    Two documents are linked if the sets of their ``width``-word shingles have a Jaccard similarity
    of ``threshold`` or more, and a class holds all that links connect. A document without
    near-duplicates is its own class, as is one whose text is null or has no words. Rows that
    repeat a doc_id share one class.

    Documents with equal sets are represented by one of them. In each band, members are first
    compared with two heads, the smallest id and a random one. That connects a group of any size
    without comparing all pairs; members still apart after that are compared with all others.
    """
    narrow = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = checkpointed(sketch_documents(narrow, width))
    alike = sketches.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("head"))
    rows = alike.select(F.col("head.doc_id").alias("doc_id"), F.explode("head.bands").alias("band"))
    shared = rows.groupBy("band").agg(
        F.min("doc_id").alias("head"), F.max("doc_id").alias("last"), F.count("*").alias("n"), F.min(F.struct(F.xxhash64("band", "doc_id"), "doc_id")).alias("other")
    )
    shared = shared.where("head < last").select("band", "head", "n", F.col("other.doc_id").alias("other"))
    crowded = checkpointed(rows.join(shared, "band"))

    members = crowded.select("doc_id").distinct()
    sets = checkpointed(shingle_sets(narrow.join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"]), width))
    pair = lambda x, y: F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    pairs = crowded.select(F.explode(F.array(pair("doc_id", "head"), pair("doc_id", "other"))).alias("pair"))
    pairs = checkpointed(pairs.select("pair.*").where("a < b").distinct())
    links = checkpointed(similar_pairs(pairs, sets, threshold))
    roots = connected_components(links)

    def with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
        return rows.join(roots.toDF("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))

    placed = checkpointed(with_root(crowded.select("band", "doc_id", "head", "n"), roots))
    heads = placed.where("doc_id = head").select("band", F.col("root").alias("main"))
    apart = placed.join(heads, "band").where("root <> main")
    few = apart.where(F.col("n") <= LARGE).select("band", F.col("doc_id").alias("x"), F.col("root").alias("of"))
    rest = few.join(placed, "band").where("root <> of").select(pair("x", "doc_id").alias("pair")).select("pair.*").distinct()
    late = similar_pairs(rest.join(pairs, ["a", "b"], "left_anti"), sets, threshold)
    large = placed.where(F.col("n") > LARGE)
    late = late.union(links_in_blocks(apart.where(F.col("n") > LARGE), large, sets, threshold))
    roots = connected_components(links.union(late))

    classes = sketches.select("doc_id", "digest").join(alike.select("digest", F.col("head.doc_id").alias("same")), "digest")
    classes = classes.join(roots.toDF("same", "root"), "same", "left")
    classes = classes.groupBy("doc_id").agg(F.min(F.coalesce("root", "same")).alias("class_id"))
    every = narrow.select("doc_id").distinct().join(classes, "doc_id", "left")
    return every.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(documents: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents that are the first of their class, with all their columns."""
    later = near_duplicates(documents, width, threshold).where("class_id <> doc_id").select("doc_id")
    rows = documents.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("doc_id"))
    return rows.join(later, "doc_id", "left_anti").select("_row.*")
