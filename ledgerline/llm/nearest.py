"""Approximate nearest neighbours with a hierarchical k-means tree, searched best bin first.

A tree of cluster centres is fitted to a sample of the vectors, and every vector is put in the
leaf that it falls to. A query goes down the tree by a priority queue: always on from the centre
nearest to it that hasn't been opened yet. How many leaves queries visit is calibrated: exact
neighbours of some queries are found by brute force, and visits are widened until the wanted part
of them lies in visited leaves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

#: Vectors that the tree is fitted to, children of a node, and sampled vectors in a leaf, at most.
SAMPLE, BRANCHES, LEAF = 20_000, 8, 100
#: Queries whose exact neighbours calibrate the search, and the part of them to be found there.
PROBES, RECALL = 200, 0.97
#: Vectors, and queries, that one task compares at a time.
BLOCK = 4096


@dataclass
class Tree:
    """Centres of the clusters of each node; a child is a node number, or ~leaf for a leaf."""

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 3) -> Tree:
        tree, random = cls([], [], 0), np.random.default_rng(seed)

        def grow(points: np.ndarray) -> int:
            centres, member = kmeans(points, random) if len(points) > LEAF else (None, None)
            if centres is None or len(centres) < 2:
                tree.leaves += 1
                return ~(tree.leaves - 1)
            node = len(tree.centres)
            tree.centres.append(centres)
            tree.children.append([])
            tree.children[node] = [grow(points[member == i]) for i in range(len(centres))]
            return node

        if grow(sample) != 0 or not tree.centres:  # few vectors: one leaf
            tree.centres, tree.children, tree.leaves = [np.zeros((1, sample.shape[1]))], [[~0]], 1
        return tree

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        out, todo = np.empty(len(vectors), dtype=np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            nearest = squared(vectors[rows], self.centres[node]).argmin(axis=1)
            for i, child in enumerate(self.children[node]):
                mine = rows[nearest == i]
                if child < 0:
                    out[mine] = ~child
                elif len(mine):
                    todo.append((child, mine))
        return out

    def best_leaves(self, query: np.ndarray, visits: int, sizes: dict[int, int] | None = None, enough: int = 0) -> list[int]:
        """The first ``visits`` leaves that the search opens, and more until they hold ``enough``
        vectors by ``sizes``."""
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or held < enough):
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(~node)
                held += sizes.get(~node, 0) if sizes else 0
                continue
            for distance, child in zip(squared(query[None], self.centres[node])[0].tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))
        return found


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a and b, up to rounding."""
    return np.maximum((a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1), 0)


def kmeans(points: np.ndarray, random: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    centres = np.unique(points[random.choice(len(points), BRANCHES, replace=False)], axis=0)
    for _ in range(rounds):
        member = squared(points, centres).argmin(axis=1)
        centres = np.stack([points[member == i].mean(axis=0) for i in np.unique(member)])
    member = squared(points, centres).argmin(axis=1)
    used, member = np.unique(member, return_inverse=True)
    return centres[used], member


def nearest_in(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Exact k nearest of each query among ``vectors`` with another id, ties to the smaller id."""
    out = []
    for at in range(0, len(queries), 256):
        rough = squared(queries[at:at + 256], vectors)
        rough[query_ids[at:at + 256, None] == ids] = np.inf
        limit = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        slack = 1e-9 * (1 + (queries[at:at + 256] ** 2).sum(axis=1) + limit)
        row, column = np.nonzero((rough <= (limit + np.nan_to_num(slack, posinf=0))[:, None]) & np.isfinite(rough))
        exact = np.sqrt(((queries[at + row] - vectors[column]) ** 2).sum(axis=1))
        order = np.lexsort((ids[column], exact, row))
        row, column, exact = row[order], column[order], exact[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top = rank < k
        out.append(pd.DataFrame({"query_id": query_ids[at + row[top]], "vec_id": ids[column[top]], "score": exact[top]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of the vectors that can be compared: not null, not all zero, all parts finite."""
    v = F.col("v")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
            .where(v.isNotNull() & F.col("vec_id").isNotNull()).where(~odd & F.exists(v, lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds, the ``k`` nearest.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision;
    ties go to the smaller vec_id. Candidates are all rows with another vec_id; fewer than ``k``
    give fewer rows. Vectors that are null, zero or have parts that aren't finite take no part.
    Neighbours are exact among the leaves visited, which hold ``recall`` of the true neighbours
    of the calibration queries.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(SAMPLE).select("v").toPandas()["v"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = spark.sparkContext.broadcast(Tree.fit(np.stack(sample.to_list())))

    @F.pandas_udf("long")
    def leaf(v: pd.Series) -> pd.Series:
        return pd.Series(tree.value.leaf_of(np.stack(v.to_list())) if len(v) else [], dtype="int64")

    index = saved(rows.withColumn("leaf", leaf("v")), "index")
    queries = index.where(is_query)
    visits = calibrated_visits(index, queries, tree.value, k, recall)
    size = saved(index.groupBy("leaf").agg(F.count("*").alias("n")), "leaf-counts")
    held = dict(size.toPandas().itertuples(index=False))  # a row per leaf of the fitted tree

    @F.pandas_udf("array<long>")
    def visited(v: pd.Series) -> pd.Series:
        return pd.Series([tree.value.best_leaves(np.asarray(q), visits, held, k + 1) for q in v])

    # A leaf with many vectors or queries is dealt out as blocks of both, each pair of blocks once.
    size = size.select("leaf", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    asked = saved(queries.select("vec_id", "v", F.explode(visited("v")).alias("leaf")), "asked")
    load = asked.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("shares"))
    both = saved(size.join(load, "leaf"), "leaf-sizes")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(both, "leaf").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("leaf", "parts", "shares", "vec_id", "v"))

    def compare(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if not len(mine) or not len(theirs):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in(np.stack(theirs["v"].to_list()), theirs["vec_id"].to_numpy(), np.stack(mine["v"].to_list()), mine["vec_id"].to_numpy(), k)

    keys = ["leaf", "parts", "shares"]
    found = (dealt(index, "parts", "shares").groupBy(*keys).cogroup(dealt(asked, "shares", "parts").groupBy(*keys))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    return ranked(found, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def calibrated_visits(index: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours of some queries are in them."""
    probes = queries.orderBy(F.xxhash64("vec_id", F.lit(2)), "vec_id").limit(PROBES).select("vec_id", "v").toPandas()
    if not len(probes):
        return 1
    probe_ids, points = probes["vec_id"].to_numpy(), np.stack(probes["v"].to_list())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                yield nearest_in(points, probe_ids, np.stack(part["v"].to_list()), part["vec_id"].to_numpy(), k)

    true = ranked(index.select("vec_id", "v").mapInPandas(search, "query_id long, vec_id long, score double"), k)
    places = true.join(index.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    order = {q: {leaf: i for i, leaf in enumerate(tree.best_leaves(v, tree.leaves))} for q, v in zip(probe_ids.tolist(), points)}
    needed = sorted(order[q][leaf] + 1 for q, leaf in places.itertuples(index=False))
    return needed[math.ceil(recall * len(needed)) - 1] if needed else 1
