"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree splits space by one random direction a level, at the median of a sample. A query
walks all trees through one priority queue: the leaf whose dividing planes lie closest, in
any tree, comes next, until a set share of the space is covered. Rows of the visited leaves
are then ranked by their exact inner product, leaf by leaf with matrix products.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mixwright.llm.tables import read
from mixwright.session import cut_lineage


@dataclass(frozen=True)
class Tree:
    """One direction a level and a threshold a node; nodes are numbered level by level."""

    directions: np.ndarray
    thresholds: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.directions)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        for direction in self.directions:
            node = 2 * node + 1 + (vectors @ direction > self.thresholds[node])
        return node - (2 ** self.depth - 1)


def grow(sample: np.ndarray, depth: int, seed: int) -> Tree:
    """A tree whose leaves hold about equal shares of ``sample``."""
    rng = np.random.default_rng(seed)
    size = sample.shape[1]
    # Directions of one path at right angles, as far as there are dimensions.
    turns = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-depth // size) or 1)]
    directions = np.concatenate(turns)[:depth]
    thresholds, node = np.zeros(2 ** depth - 1), np.zeros(len(sample), np.int64)
    for level, direction in enumerate(directions):
        along = sample @ direction
        order = np.lexsort((along, node))
        edges = np.searchsorted(node[order], np.arange(2 ** level - 1, 2 ** (level + 1)))
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True), 2 ** level - 1):
            thresholds[k] = np.median(along[order[a:b]]) if b > a else 0.0
        node = 2 * node + 1 + (along > thresholds[node])
    return Tree(directions, thresholds)


def search(query: np.ndarray, forest: list[Tree], share: float) -> list[tuple[int, int]]:
    """(tree, leaf) pairs in the order of the shared queue until ``share`` is covered.

    A leaf's priority is the sum of squared distances to the planes on whose other side it
    lies. Trees are independent, so what they cover together follows from each one's share.
    """
    sides = [query @ tree.directions.T for tree in forest]
    queue, visited, covered = [(0.0, t, 0, 0) for t in range(len(forest))], [], [0] * len(forest)
    while queue:
        cost, t, node, level = heapq.heappop(queue)
        tree = forest[t]
        while level < tree.depth:
            gap = sides[t][level] - tree.thresholds[node]
            near = int(gap > 0)
            heapq.heappush(queue, (cost + gap * gap, t, 2 * node + 2 - near, level + 1))
            node, level = 2 * node + 1 + near, level + 1
        visited.append((t, node - (2 ** tree.depth - 1)))
        covered[t] += 1
        if 1 - math.prod(1 - c / 2 ** tree.depth for c in covered) >= share:
            break
    return visited


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = 4, share: float = 0.7, sample_rows: int = 20_000, leaf_rows: int = 1_000, least_depth: int = 5,
            largest_leaf: int = 50_000, query_block: int = 20_000) -> DataFrame:
    """For each query its ``k`` nearest rows: query_id, rank, the row's id and ``score``.

    Nearness is the inner product in double precision, ties go to the smaller id, and a
    query is no neighbour of its own. Vectors that are null or zero, hold null or non-finite
    components, or have another length than most take no part. Equal vectors are searched
    once; each stands for the ``k + 1`` smallest ids that have it, which is all that can be
    among ``k`` neighbours. A table of at most ``leaf_rows`` vectors is one leaf, so its result
    is exact. Trees are grown on ``sample_rows`` vectors; every row is indexed.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("_v")).filter(usable(F.col("_v")))
    rows, asked = pick(vectors), pick(queries)
    sizes = rows.groupBy(F.size("_v").alias("n")).count().orderBy(F.desc("count"), "n").take(1)
    size = sizes[0]["n"] if sizes else 0
    rows, asked = rows.filter(F.size("_v") == size), asked.filter(F.size("_v") == size)
    # The rank limit is applied before the shuffle, so copies of a common vector stay at home.
    first = F.row_number().over(Window.partitionBy("_v").orderBy("_id"))
    points = cut_lineage(rows.dropDuplicates(["_id", "_v"]).withColumn("_n", first).filter(F.col("_n") <= k + 1)
                         .groupBy("_v").agg(F.sort_array(F.collect_list("_id")).alias("_ids")))
    targets = cut_lineage(asked.groupBy("_v").agg(F.min("_id").alias("_query")))
    count, blocks = points.count(), -(-targets.count() // query_block) or 1
    sample = points.select("_v").orderBy(F.xxhash64("_v")).limit(sample_rows).toPandas()["_v"]
    depth = max(least_depth, math.ceil(math.log2(count / largest_leaf))) if count > leaf_rows else 0
    grown = np.stack(sample.to_list()) if len(sample) else np.zeros((0, max(size, 1)))
    forest = [grow(grown, depth, seed) for seed in range(trees if depth else 1)]

    def index(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                matrix = np.stack(part["_v"].to_list())
                for t, tree in enumerate(forest):
                    yield part.assign(_tree=t, _leaf=tree.leaves(matrix))

    def visit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [search(np.asarray(v), forest, share) for v in part["_v"]]
            if found:
                part = part.loc[part.index.repeat([len(f) for f in found])]
                yield part.assign(**{c: [place[i] for f in found for place in f] for i, c in enumerate(("_tree", "_leaf"))})

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            matrix, ids = np.stack(held["_v"].to_list()), held["_ids"].to_list()
            for at in range(0, len(asked), 256):
                part = asked.iloc[at:at + 256]
                scores = np.stack(part["_v"].to_list()) @ matrix.T
                keep = min(k + 1, scores.shape[1])
                bounds = np.partition(scores, -keep, axis=1)[:, -keep]
                for query, line, bound in zip(part["_query"], scores, bounds, strict=True):
                    near = sorted((-line[i], j) for i in np.flatnonzero(line >= bound) for j in ids[i])[:k + 1]
                    out.append((query, [s for s, _ in near], [j for _, j in near]))
        return pd.DataFrame(out, columns=["_query", "_far", "_id"])

    kind = dict(rows.dtypes)["_id"]
    place = "_tree int, _leaf long"
    held = points.mapInPandas(index, f"_v array<double>, _ids array<{kind}>, {place}")
    held = held.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("_tree", "_leaf", "_block")
    wanted = targets.mapInPandas(visit, f"_v array<double>, _query {kind}, {place}")
    wanted = wanted.withColumn("_block", F.pmod(F.xxhash64("_query"), F.lit(blocks)).cast("int")).groupBy("_tree", "_leaf", "_block")
    found = wanted.cogroup(held).applyInPandas(rank, f"_query {kind}, _far array<double>, _id array<{kind}>")
    # A row can be found once a tree, so the nearest k + 1 are among so many times as many.
    lists = F.flatten(F.collect_list(F.arrays_zip("_far", "_id")))
    found = found.groupBy("_query").agg(F.slice(F.sort_array(lists), 1, (k + 1) * len(forest)).alias("_found"))
    found = found.select("_query", F.inline("_found")).groupBy("_query", "_id").agg((-F.min("_far")).alias("score"))
    by_score = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "_id")
    found = found.withColumn("_n", F.row_number().over(by_score("_query"))).filter(F.col("_n") <= k + 1).drop("_n")
    askers = asked.dropDuplicates(["_id", "_v"]).join(targets, "_v").select(F.col("_id").alias("query_id"), "_query")
    return (askers.join(found, "_query").filter("query_id != _id")
            .withColumn("rank", F.row_number().over(by_score("query_id"))).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("_id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
