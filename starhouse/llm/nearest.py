"""Approximate nearest neighbours by inner product, from a forest of random-projection trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starhouse.llm.scratch import Scratch


@dataclass
class Forest:
    """Trees of equal depth: node k of a level has the children 2k and 2k + 1 on the next."""

    planes: np.ndarray  # tree, inner node in level order, dimension
    cuts: np.ndarray  # tree, inner node
    depth: int
    longest: float  # norm of the longest vector

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, longest: float, seed: int) -> Forest:
        """Random planes, each cut at the median of the sample that reaches its node."""
        forest = cls(np.random.default_rng(seed).normal(size=(trees, (1 << depth) - 1, sample.shape[1] + 1)),
                     np.zeros((trees, (1 << depth) - 1)), depth, longest)
        forest.planes /= np.linalg.norm(forest.planes, axis=2, keepdims=True)
        points = forest.level(sample)
        for tree in range(trees):
            reached = [np.arange(len(points))]
            for node in range((1 << depth) - 1):
                here = reached[node]
                along = points[here] @ forest.planes[tree, node]
                forest.cuts[tree, node] = np.median(along) if len(here) else 0.0
                reached += [here[along <= forest.cuts[tree, node]], here[along > forest.cuts[tree, node]]]
        return forest

    def level(self, vectors: np.ndarray) -> np.ndarray:
        """One more component that gives all vectors one length, so the largest product is the smallest distance."""
        missing = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.concatenate([vectors, missing[:, None]], axis=1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree."""
        points, found = self.level(vectors), np.zeros((len(vectors), len(self.planes)), np.int64)
        for tree in range(len(self.planes)):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", points, self.planes[tree][node])
                node = 2 * node + 1 + (along > self.cuts[tree][node])
            found[:, tree] = node - (1 << self.depth) + 1
        return found

    def search(self, query: np.ndarray, shares: np.ndarray, wanted: float, least: float) -> list[tuple[int, int]]:
        """Leaves to look into, nearest first over all trees, until they hold ``wanted`` of all vectors.

        Leaves of one tree share no vector, so the search goes on until those of some
        tree hold ``least`` of all, or no leaf is left.

        One queue serves all trees.  A node's priority is the squared distance to
        the planes that the query would have to cross to reach it.
        """
        margins = np.append(query, 0.0) @ self.planes.reshape(-1, self.planes.shape[2]).T - self.cuts.ravel()
        margins = margins.reshape(self.cuts.shape)
        queue = [(0.0, tree, 0) for tree in range(len(self.planes))]
        inner, found, outside = (1 << self.depth) - 1, [], np.ones(len(self.planes))
        while queue and (1 - outside.prod() < wanted or outside.min() > 1 - least + 1e-12):
            cost, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append((tree, node - inner))
                outside[tree] = max(0.0, outside[tree] - shares[tree, node - inner])
                continue
            margin = margins[tree, node]
            near = 2 * node + 1 + int(margin > 0)
            heapq.heappush(queue, (cost, tree, near))
            heapq.heappush(queue, (cost + margin ** 2, tree, 4 * node + 3 - near))
        return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, is_query: Column, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector, query`` of rows with an id and a finite vector other than zero, of the most common dimension."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select(F.col(id_column).alias("id"), vector.alias("vector"), is_query.alias("query")).where(
        F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    size = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("vector") == (size[0] if size else 0))


def search_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                      vector_column: str = "embedding", trees: int = 8, share: float = 0.7, leaf_rows: int = 1_500,
                      sample_rows: int = 20_000, block: int = 4_096, seed: int = 11) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each row that ``is_query`` selects.

    Trees are fitted on ``sample_rows`` vectors at most; every vector is indexed.
    A query looks into leaves until they hold ``share`` of all vectors and at least
    ``k`` candidates, or all there are, and their
    vectors are ranked by the exact product in double precision.  Vectors without
    any structure need the default share for a recall above 0.9; clustered ones
    reach it with far less.  Crowded leaves are split into blocks, so neither
    copies nor popular leaves gather in one task.

    Returns ``query_id, rank, id_column, score``, ties to the smaller id.  Ids are
    integers.  Rows with a null id, or a vector that is null, zero, not finite or
    of an unusual dimension, take no part.  Rows that share an id count as
    candidates once, with their best score.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession)
    good = scratch.save(usable_vectors(vectors, is_query, id_column, vector_column), "vectors")
    total, longest = good.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x * x)))).first()
    schema = f"query_id long, rank int, {id_column} long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    copies, extra = good.groupBy("id").count().agg(F.max("count"), F.sum(F.col("count") - 1)).first()
    least = min((k + 1) * copies, k + 1 + extra) / total  # rows sure to have k ids besides the query's own
    sample = good.orderBy(F.xxhash64(F.lit(seed), "id")).limit(sample_rows).select("vector").toPandas()["vector"]
    depth = min(10, max(5, round(math.log2(total / leaf_rows))))
    forest = spark.sparkContext.broadcast(Forest.fit(np.stack(sample.to_list()), trees, depth, longest, seed))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.value.leaves(_matrix(batch.column(1))) + (np.arange(trees) << depth)
            at = pa.array(np.repeat(np.arange(batch.num_rows), trees))
            yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), batch.column(0).take(at), batch.column(1).take(at)], ["leaf", "id", "vector"])

    layout = "leaf long, id long, vector array<double>"
    placed = scratch.save(good.select("id", "vector").mapInArrow(place, layout), "placed")
    sizes = dict(placed.groupBy("leaf").count().collect())  # trees times leaves of a tree
    shares = np.array([sizes.get(leaf, 0) / total for leaf in range(trees << depth)]).reshape(trees, -1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = [forest.value.search(v, shares, share, least) for v in _matrix(batch.column(1))]
            at = pa.array(np.repeat(np.arange(batch.num_rows), [len(v) for v in visits]))
            yield pa.RecordBatch.from_arrays([pa.array([(tree << depth) + leaf for v in visits for tree, leaf in v], pa.int64()),
                                              batch.column(0).take(at), batch.column(1).take(at)], ["leaf", "id", "vector"])

    asked = scratch.save(good.where("query").select("id", "vector").mapInArrow(route, layout), "asked")
    visitors = dict(asked.groupBy("leaf").count().collect())
    blocks = spark.createDataFrame([(leaf, -(-n // block), -(-visitors[leaf] // block)) for leaf, n in sizes.items() if leaf in visitors],
                                   "leaf long, rows int, queries int")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = (placed.join(F.broadcast(blocks), "leaf").select("leaf", own("rows").alias("r"), every("queries").alias("q"), "id", "vector", F.lit(False).alias("query"))
            .union(asked.join(F.broadcast(blocks), "leaf").select("leaf", every("rows").alias("r"), own("queries").alias("q"), "id", "vector", F.lit(True))))

    def rank(table: pa.Table) -> pa.Table:
        query, ids, points = table["query"].to_numpy(), table["id"].to_numpy(), _matrix(table["vector"])
        ids, queries, names, points = ids[~query], points[query], ids[query], points[~query]
        found = []
        for at in range(0, len(queries), 256):
            for name, vector, rough in zip(names[at:], queries[at:at + 256], queries[at:at + 256] @ points.T, strict=False):
                least = np.partition(rough, -k - 1)[-k - 1] if len(rough) > k + 1 else -np.inf
                near = np.flatnonzero(rough >= least - 1e-9 * max(1.0, abs(least)))  # with all that may tie
                near = near[ids[near] != name]
                score = (points[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found += zip([name] * len(best), ids[near][best].tolist(), score[best].tolist(), strict=True)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    ranked = rows.groupBy("leaf", "r", "q").applyInArrow(rank, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (ranked.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score"))


def build_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for one embedding in twenty."""
    return search_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
