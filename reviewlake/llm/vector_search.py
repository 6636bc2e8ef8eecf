"""Nearest neighbours by a forest of random-projection trees.

1. Equal vectors are one point, which carries the smallest ids of its rows.
2. Trees are fitted on a bounded sample of points: each node splits its part of
   the sample at the median along a random direction.  All points are then sent
   down all trees, so the index holds every row.
3. One priority queue serves all trees of a query.  It orders nodes by the
   squared distance to the split planes passed on the wrong side, and leaves are
   opened until they hold the needed share of all points.  That share is measured
   on the sample: so many points had to be looked at to find the stated part of
   the true neighbours there.
4. Each opened leaf's points are compared with the query exactly; the nearest of
   all leaves remain.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import stored
from reviewlake.session import work_dir

BLOCK = 100_000  # points, and queries, of a leaf that a task compares at once
CELLS = 4_000_000  # distances held at once


@dataclass(frozen=True)
class ForestSettings:
    """``sample`` bounds the points that trees are fitted on; ``leaf`` is how many
    of them a leaf holds at least.  ``recall`` is the part of true neighbours to
    be found, as measured with ``probes`` queries on the sample."""

    trees: int = 3
    sample: int = 16_384
    leaf: int = 96
    recall: float = 0.97
    probes: int = 256
    seed: int = 11


@dataclass
class Forest:
    """Complete binary trees: node i has the children 2i + 1 and 2i + 2; leaves
    are numbered through all trees.  ``points`` counts the points of each leaf."""

    depth: int
    normals: np.ndarray  # tree, node, dimension
    cuts: np.ndarray  # tree, node
    share: float = 1.0
    points: np.ndarray | None = None

    @property
    def leaves(self) -> int:
        return 2**self.depth

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, its leaf in every tree."""
        found = np.empty((len(vectors), len(self.normals)), np.int32)
        for tree, (normals, cuts) in enumerate(zip(self.normals, self.cuts, strict=True)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", vectors, normals[node])
                node = 2 * node + 1 + (along > cuts[node])
            found[:, tree] = node - (self.leaves - 1) + tree * self.leaves
        return found

    def opened(self, vector: np.ndarray, wanted: float, least: int) -> list[int]:
        """Leaves in the order of the shared queue, until they hold ``wanted``
        points, and those of one tree at least ``least`` different ones."""
        sides = self.normals @ vector - self.cuts if self.depth else None
        queue = [(0.0, tree, 0) for tree in range(len(self.normals))]
        held, total, order = [0] * len(self.normals), 0, []
        while queue and (total < wanted or max(held) < least):
            far, tree, node = heapq.heappop(queue)
            while node < self.leaves - 1:
                side = sides[tree, node]
                near = 2 * node + 1 + (side > 0)
                heapq.heappush(queue, (far + side * side, tree, 4 * node + 3 - near))
                node = near
            leaf = node - (self.leaves - 1) + tree * self.leaves
            order.append(int(leaf))
            held[tree] += self.points[leaf]
            total += self.points[leaf]
        return order


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances by products: fast, and exact to about 1e-15 of the
    squared lengths."""
    return (queries**2).sum(1)[:, None] - 2 * queries @ points.T + (points**2).sum(1)


def fit_forest(sample: np.ndarray, k: int, settings: ForestSettings) -> Forest:
    """Trees over the sample, and the share of points to look at."""
    rng = np.random.default_rng(settings.seed)
    depth = max(0, int(np.log2(max(len(sample), 1) / settings.leaf)))
    nodes = 2**depth - 1
    normals = rng.standard_normal((settings.trees, nodes, sample.shape[1]))
    normals /= np.linalg.norm(normals, axis=2, keepdims=True)
    cuts = np.zeros((settings.trees, nodes))
    for tree in range(settings.trees):
        parts = {0: np.arange(len(sample))}
        for node in range(nodes):
            part = parts.pop(node)
            along = sample[part] @ normals[tree, node]
            cuts[tree, node] = np.median(along) if len(part) else 0.0
            right = along > cuts[tree, node]
            parts[2 * node + 1], parts[2 * node + 2] = part[~right], part[right]
    forest = Forest(depth, normals, cuts)
    if not depth:
        return forest
    leaves = forest.leaves_of(sample)
    forest.points = np.bincount(leaves.ravel(), minlength=settings.trees * forest.leaves)
    probes = rng.choice(len(sample), min(settings.probes, len(sample)), replace=False)
    apart = distances(sample[probes], sample)
    apart[np.arange(len(probes)), probes] = np.inf
    needed = []
    for probe, row in zip(probes, apart, strict=True):
        order = forest.opened(sample[probe], np.inf, 0)
        seen = np.zeros(len(forest.points))
        seen[order] = np.cumsum(forest.points[order])
        needed.append(seen[leaves[np.argpartition(row, k)[:k]]].min(axis=1))
    forest.share = float(np.quantile(needed, settings.recall)) / len(sample)
    return forest


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest_of(queries: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, point, distance) of the ``k`` nearest points of each query, and of
    all others that rounding can't tell from the last of them."""
    found = []
    step = max(1, CELLS // len(points))
    slack = 1e-13 * (points**2).sum(1).max()
    for start in range(0, len(queries), step):
        part = queries[start : start + step]
        rough = distances(part, points)
        last = np.partition(rough, k - 1, axis=1)[:, k - 1] if k < len(points) else np.full(len(part), np.inf)
        q, p = np.nonzero(rough <= (last + slack + 1e-13 * (part**2).sum(1))[:, None])
        found.append((q + start, p, np.sqrt(((part[q] - points[p]) ** 2).sum(1))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """vec_id and v of the rows that take part."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    rows = rows.select(F.col("vec_id").cast("long"), v.alias("v"))
    lengths = rows.groupBy(F.size("v").alias("n")).count()
    common = lengths.agg(F.max(F.struct("count", -F.col("n")))["col2"].alias("n")).first()["n"]
    return rows.filter(F.size("v") == -(common or 0))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding", settings: ForestSettings | None = None
) -> DataFrame:
    """For each query its ``k`` nearest rows of ``vectors`` but itself: query_id,
    rank (from 1), vec_id, score (the Euclidean distance).  Ties go to the smaller
    vec_id; where there are fewer rows, all are returned.

    Both tables have vec_id and the vector column; other columns are ignored.
    Null vectors, those of zeros only or with a null or non-finite component, and
    rows without vec_id take no part; nor do vectors of another length than most.
    Repeated ids of equal vectors count once.  Empty tables give an empty result.
    """
    settings = settings or ForestSettings()
    path = work_dir(vectors.sparkSession, "vector-search")
    rows = usable(vectors, vector)
    place = Window.partitionBy("v").orderBy("vec_id")
    points = stored(
        rows.dropDuplicates(["vec_id", "v"]).withColumn("place", F.row_number().over(place)).filter(F.col("place") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        f"{path}/points",
    )
    sample = points.select("v").orderBy(F.xxhash64("v"), "v").limit(settings.sample).toArrow()
    asked = usable(queries, vector).dropDuplicates(["vec_id", "v"]).withColumnRenamed("vec_id", "query_id")
    if not sample.num_rows:
        return asked.limit(0).selectExpr("query_id", "0 as rank", "query_id as vec_id", "0D as score")
    forest = fit_forest(matrix(sample["v"]), k, settings)
    dimensions = forest.normals.shape[2]

    @F.pandas_udf("array<int>")
    def leaves_of(v: pd.Series) -> pd.Series:
        return pd.Series(list(forest.leaves_of(np.stack(v).astype(np.float64))))

    indexed = stored(points.select("v", "ids", F.explode(leaves_of("v")).alias("leaf")), f"{path}/index")
    # One number per leaf, and the forest's size is bounded by the sample's.
    counts = {r.leaf: r.n for r in indexed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}
    forest.points = np.array([counts.get(leaf, 0) for leaf in range(settings.trees * forest.leaves)])
    wanted = forest.share * forest.points.sum() / settings.trees

    @F.pandas_udf("array<int>")
    def opened(v: pd.Series) -> pd.Series:
        return pd.Series([forest.opened(x.astype(np.float64), wanted, k + 1) for x in v])

    visits = stored(
        asked.filter(F.size("v") == dimensions).select("query_id", "v", F.explode(opened("v")).alias("leaf")), f"{path}/visits"
    )
    near = compared(indexed, visits, k)
    # A point comes up once per tree at most.
    best = Window.partitionBy("query_id").orderBy("score", F.col("ids")[0])
    last = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= (k + 1) * settings.trees)
        .select("query_id", "score", F.explode("ids").alias("vec_id")).filter("vec_id <> query_id")
        .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(last)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def compared(indexed: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """query_id, ids and score: the nearest points of each visited leaf.  A leaf
    with many points or many queries is dealt to several tasks."""
    parts = visits.groupBy("leaf").agg(F.expr(f"int(count(*) div {BLOCK} + 1)").alias("parts"))
    blocks = indexed.groupBy("leaf").agg(F.expr(f"int(count(*) div {BLOCK} + 1)").alias("blocks"))
    grid = parts.join(blocks, "leaf")
    deal = "int(pmod(xxhash64({}), {}))"
    points = indexed.join(grid, "leaf").select(
        "leaf", F.expr(deal.format("ids[0]", "blocks")).alias("block"),
        F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "v", "ids",
    )
    queries = visits.join(grid, "leaf").select(
        "leaf", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
        F.expr(deal.format("query_id", "parts")).alias("part"), "v", "query_id",
    )

    def compare(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not held.num_rows or not asked.num_rows:
            q = p = np.empty(0, np.int64)
            score = np.empty(0)
        else:
            q, p, score = nearest_of(matrix(asked["v"]), matrix(held["v"]), k + 1)
        return pa.table({"query_id": asked["query_id"].take(pa.array(q)), "ids": held["ids"].take(pa.array(p)), "score": score})

    keys = ["leaf", "block", "part"]
    return points.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        compare, "query_id long, ids array<long>, score double"
    )
