"""Approximate nearest neighbours by largest inner product, over a hierarchical k-means tree.

A query walks the tree best bin first, through a priority queue, and visits as many leaves as a
calibration against exact answers found necessary for the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.shared import checkpointed

# Scores this close (relative to the vectors' lengths) are computed again in a fixed order.
ROUNDING = 1e-12
HIT = "array<struct<loss:double,vec_id:bigint>>"


@dataclass(frozen=True)
class Tree:
    """Nodes in breadth-first order. A node's children are consecutive; leaves have none."""

    centres: np.ndarray
    first_child: np.ndarray
    children: np.ndarray
    longest: float

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.children == 0)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that gives all the same length.

        Among vectors of one length, the nearest to a query is the one with the largest inner
        product, so the tree can use plain distances.
        """
        room = np.maximum(self.longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.hstack([vectors, np.sqrt(room)[:, None]])

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        points = self.lifted(vectors)
        at = np.zeros(len(points), dtype=np.int64)
        moving = np.arange(len(points)) if self.children[0] else np.empty(0, dtype=np.int64)
        while len(moving):
            for node in np.unique(at[moving]):
                rows = moving[at[moving] == node]
                kids = slice(self.first_child[node], self.first_child[node] + self.children[node])
                at[rows] = kids.start + closest(points[rows], self.centres[kids])
            moving = moving[self.children[at[moving]] > 0]
        return at

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves in best-bin-first order: always the open node nearest to the query."""
        near = self.centres[:, :-1] @ (query / max(np.linalg.norm(query), 1e-300)) * 2 * self.longest
        distance = np.einsum("ij,ij->i", self.centres, self.centres) - near
        queue, found = [(distance[0], 0)], []
        while queue and len(found) < leaves:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(node)
            for child in range(self.first_child[node], self.first_child[node] + self.children[node]):
                heapq.heappush(queue, (distance[child], child))
        return found


def closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.einsum("ij,ij->i", centres, centres) - 2 * points @ centres.T).argmin(axis=1)


def grow_tree(sample: np.ndarray, longest: float, branches: int, leaf_rows: int, seed: int = 0) -> Tree:
    """Split the sample by k-means into ``branches``, and each part again, down to ``leaf_rows``."""
    random = np.random.default_rng(seed)
    empty = Tree(np.zeros((1, sample.shape[1] + 1)), np.zeros(1, int), np.zeros(1, int), longest)
    points = empty.lifted(sample)
    centres, first, count, queue = [points.mean(axis=0) if len(points) else empty.centres[0]], [0], [0], [(0, points)]
    while queue:
        node, rows = queue.pop(0)
        if len(rows) <= leaf_rows:
            continue
        means = rows[random.choice(len(rows), branches, replace=False)]
        for _ in range(12):
            part = closest(rows, means)
            means = np.array([rows[part == k].mean(axis=0) if (part == k).any() else means[k] for k in range(branches)])
        part = closest(rows, means)
        used = np.unique(part)
        if len(used) < 2:  # nothing but copies of one vector
            continue
        first[node], count[node] = len(centres), len(used)
        for k in used:
            queue.append((len(centres), rows[part == k]))
            centres.append(means[k])
            first.append(0)
            count.append(0)
    return Tree(np.array(centres), np.array(first), np.array(count), longest)


def best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """Each query's ``k`` best of ``vectors`` as (-score, id), without the query itself; ties by id.

    A matrix product finds the candidates; their scores are then summed in one fixed order, so that
    equal vectors score exactly alike wherever they are stored.
    """
    scores = queries @ vectors.T
    scores[own[:, None] == ids[None, :]] = -np.inf
    slack = ROUNDING * np.linalg.norm(queries, axis=1) * (np.linalg.norm(vectors, axis=1).max() if len(vectors) else 0)
    floor = np.partition(scores, -k, axis=1)[:, -k] - slack if len(ids) > k else np.full(len(queries), -np.finfo(float).max)
    found = []
    for query, row, least in zip(queries, scores, floor, strict=True):
        near = np.flatnonzero((row >= least) & (row > -np.inf))
        exact = np.add.reduce(vectors[near] * query, axis=1)
        order = np.lexsort((ids[near], -exact))[:k]
        found.append([(-float(exact[i]), int(ids[near[i]])) for i in order])
    return found


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: it has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def merged(hits: Column, k: int) -> Column:
    """The ``k`` best of several sorted lists of hits."""
    return F.slice(F.array_sort(F.flatten(F.collect_list(hits))), 1, k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_rows: int = 20_000,
    branches: int = 8,
    leaf_rows: int = 400,
    calibration_queries: int = 200,
    block_rows: int = 4096,
) -> DataFrame:
    """Each query's ``k`` nearest vectors by inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query never finds the row with its own id. All
    vectors must have one length. The tree is fitted on the ``sample_rows`` vectors with the
    smallest hashed ids; every vector is then indexed. ``calibration_queries`` queries are also
    answered exactly, and all queries visit as many leaves as those need for ``recall``.

    Vectors that are null, zero or not finite take no part. Of equal vectors only the ``k`` + 1
    smallest ids can be among the nearest, so no more are searched. Large leaves are searched in
    blocks of about ``block_rows``. Repeated ids count as rows of their own.
    """
    spark = vectors.sparkSession
    wide = F.col("embedding").cast("array<double>")
    clean = vectors.select("vec_id", wide.alias("embedding")).where(usable(F.col("embedding")))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    clean = clean.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    clean = checkpointed(clean)
    asked = queries.select(F.col("vec_id").alias("query_id"), wide.alias("query")).where(usable(F.col("query")))
    by_hash = lambda df, key, n: df.orderBy(F.xxhash64(key), key).limit(n).toPandas()

    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    longest = clean.agg(F.max(norm)).first()[0]
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if longest is None:
        return spark.createDataFrame([], empty)
    tree = grow_tree(matrix(by_hash(clean, "vec_id", sample_rows)["embedding"]), longest, branches, leaf_rows)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.place(matrix(batch["embedding"])) if len(batch) else 0)

    indexed = checkpointed(clean.mapInPandas(index, "vec_id bigint, embedding array<double>, leaf bigint"))
    sizes = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}
    blocks = {leaf: -(-count // block_rows) for leaf, count in sizes.items()}
    visits = calibrate(indexed, by_hash(asked, "query_id", calibration_queries), tree, k, recall)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = [
                [leaf * 2**32 + part for leaf in tree.visit(query, visits) for part in range(blocks.get(leaf, 0))]
                for query in matrix(batch["query"])
            ]
            yield batch.assign(cell=cells).explode("cell").dropna(subset=["cell"]).astype({"cell": "int64"})

    parts = F.create_map(*(F.lit(x) for leaf, n in blocks.items() for x in (leaf, n)))
    cell = F.col("leaf") * 2**32 + F.pmod(F.xxhash64("vec_id"), parts[F.col("leaf")])

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(stored):
            return pd.DataFrame({"query_id": np.empty(0, int), "hits": np.empty(0, object)})
        ids, points, found = stored["vec_id"].to_numpy(), matrix(stored["embedding"]), []
        for start in range(0, len(asked), 256):
            some = asked.iloc[start : start + 256]
            found += best(matrix(some["query"]), some["query_id"].to_numpy(), points, ids, k)
        return pd.DataFrame({"query_id": asked["query_id"], "hits": found})

    routed = asked.mapInPandas(route, "query_id bigint, query array<double>, cell bigint")
    hits = (
        routed.groupBy("cell")
        .cogroup(indexed.withColumn("cell", cell).groupBy("cell"))
        .applyInPandas(search, f"query_id bigint, hits {HIT}")
    )
    ranked = hits.groupBy("query_id").agg(merged(F.col("hits"), k).alias("hits"))
    return ranked.select("query_id", F.posexplode("hits").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.loss")).alias("score")
    )


def calibrate(indexed: DataFrame, asked: pd.DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that the given queries find ``recall`` of their exact neighbours."""
    if not len(asked):
        return 1
    queries, own = matrix(asked["query"]), asked["query_id"].to_numpy()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaf = dict(zip(batch["vec_id"], batch["leaf"], strict=True))
                found = best(queries, own, matrix(batch["embedding"]), batch["vec_id"].to_numpy(), k)
                hits = [[(*hit, leaf[hit[1]]) for hit in hits] for hits in found]
                yield pd.DataFrame({"query": range(len(own)), "hits": hits})

    lists = indexed.mapInPandas(scan, "query int, hits array<struct<loss:double,vec_id:bigint,leaf:bigint>>")
    truth = lists.groupBy("query").agg(merged(F.col("hits"), k).alias("hits")).collect()
    needed = []
    for row in truth:
        order = {leaf: i for i, leaf in enumerate(tree.visit(queries[row["query"]], len(tree.leaves)))}
        needed += [order[hit["leaf"]] + 1 for hit in row["hits"]]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1
