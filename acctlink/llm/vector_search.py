"""Find the vectors with the largest inner products, through a few projected dimensions.

Vectors get one more component that gives all the same length; then the largest inner
product is the smallest distance. Gaussian projections, which are stable, turn a
squared distance D into about D times a chi-square value, so a kd-tree over the few
projected dimensions yields neighbours roughly in order. Each is verified on the
original vectors, until the test says that a closer one is unlikely among the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctlink.llm.tables import stored
from acctlink.sources.tables import read_table

#: Vectors of one cell that a task holds, and searches for them at a time.
CELL_ROWS = 20_000
SEARCHES = 20_000
#: Most vectors whose projections set the borders of the cells.
SAMPLE_ROWS = 50_000
LEAF_ROWS = 128


def chi_square(p: float, degrees: int) -> float:
    """Value that a chi-square variable stays under with probability ``p`` (Wilson-Hilferty)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(p) * spread**0.5) ** 3


class KdTree:
    """Points cut at medians of their widest dimension, down to leaves of few."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.leaves: list[np.ndarray] = []
        self.cuts: list[tuple] = []  # (dimension, value, left, right); a leaf is ~number
        self.root = self._grow(points, np.arange(len(points)), leaf_rows)

    def _grow(self, points: np.ndarray, own: np.ndarray, leaf_rows: int) -> int:
        spread = np.ptp(points[own], axis=0) if len(own) else np.zeros(1)
        k = int(spread.argmax())
        if len(own) <= leaf_rows or not spread[k]:
            self.leaves.append(own)
            return ~(len(self.leaves) - 1)
        cut = np.median(points[own, k])
        low = points[own, k] < cut
        if not low.any():
            low = points[own, k] <= cut
        at = len(self.cuts)
        self.cuts.append(())
        self.cuts[at] = (k, cut, self._grow(points, own[low], leaf_rows), self._grow(points, own[~low], leaf_rows))
        return at

    def place(self, points: np.ndarray) -> np.ndarray:
        """Leaf of each point."""
        out, todo = np.zeros(len(points), np.int32), [(self.root, np.arange(len(points)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                out[own] = ~node
                continue
            k, cut, left, right = self.cuts[node]
            low = points[own, k] < cut
            todo += [(left, own[low]), (right, own[~low])]
        return out


def far_squared(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(1)


class Cell:
    """Vectors of one cell, searched leaf by leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray):
        tree = KdTree(projected, LEAF_ROWS)
        self.leaves = [(ids[own], vectors[own].astype(np.float64)) for own in tree.leaves]
        self.low = np.array([projected[own].min(0) for own in tree.leaves])
        self.high = np.array([projected[own].max(0) for own in tree.leaves])

    def search(self, query_id: int, query: np.ndarray, point: np.ndarray, k: int, length: float, limit: float, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best, at least those above ``bound``."""
        away = far_squared(point, self.low, self.high)
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        size = np.sqrt((query * query).sum())
        for leaf in np.argsort(away, kind="stable"):
            kth = max(bound, scores[-1] if len(scores) == k else -np.inf)
            # Squared distance of the k-th best, with the query drawn to the common length.
            if away[leaf] > limit * 2 * length * (length - kth / size):
                break
            some, vectors = self.leaves[leaf]
            ids = np.concatenate((ids, some[some != query_id]))
            scores = np.concatenate((scores, (vectors * query).sum(1)[some != query_id]))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def nearest(vectors: DataFrame, is_query: str, k: int = 20, dimensions: int = 8, confidence: float = 0.98, seed: int = 3) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query.

    ``vectors``: vec_id, embedding. Rows where ``is_query`` holds are searched for among
    all others. Returns query_id, rank, vec_id and score (in double precision), ties to
    the smaller vec_id, and fewer than ``k`` where there are no more. Null ids, and
    vectors that are null, empty, zero or hold a null or non-finite component, take no
    part. Vectors of different length are searched apart. A neighbour is missed with about
    the probability ``1 - confidence``.
    """
    spark = vectors.sparkSession
    finite = "vec_id is not null and forall(embedding, x -> x is not null and x = x and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(finite)
    clean = clean.withColumn("is_query", F.coalesce(F.expr(is_query), F.lit(False)))
    widths = clean.groupBy(F.size("embedding").alias("n")).agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"), F.max(F.expr("aggregate(embedding, 0D, (s, x) -> s + x * x)")).alias("square"))
    found = [
        nearest_of_width(clean.where(F.size("embedding") == w["n"]), w["n"], float(w["square"]) ** 0.5, k, dimensions, confidence, seed)
        for w in widths.where("rows > 1 and queries > 0").orderBy("n").collect()
    ]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")


def nearest_of_width(rows: DataFrame, width: int, length: float, k: int, dimensions: int, confidence: float, seed: int) -> DataFrame:
    """``nearest`` among vectors of ``width`` components, the longest of which has the norm ``length``."""
    stable = np.random.default_rng(seed).standard_normal((width + 1, dimensions))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["embedding"].flatten().to_numpy().reshape(-1, width)
            query = batch["is_query"].to_numpy(zero_copy_only=False)
            square = (x * x).sum(1)
            rest = np.sqrt(np.maximum(0, length**2 - square))
            drawn = x * (length / np.sqrt(square))[:, None]
            points = np.where(query[:, None], drawn @ stable[:-1], 0.0)
            own = x @ stable[:-1] + rest[:, None] * stable[-1]
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(p.ravel()), dimensions).cast(pa.list_(pa.float64())) for p in (own, points)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], batch["is_query"], *lists], ["vec_id", "embedding", "is_query", "point", "search_point"])

    placed = stored(rows.mapInArrow(project, "vec_id long, embedding array<double>, is_query boolean, point array<double>, search_point array<double>"), "vectors")
    total = placed.count()
    sample = placed.select("point").orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(SAMPLE_ROWS).toArrow()["point"]
    sample = sample.combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    borders = KdTree(sample, max(8, int(CELL_ROWS * len(sample) / total / 2)))

    @F.pandas_udf("int")
    def cell_of(points: pd.Series) -> pd.Series:
        return pd.Series(borders.place(np.stack(points.to_numpy())) if len(points) else np.zeros(0, np.int32))

    # A cell may hold more equal vectors than one task takes; it is then dealt in parts.
    celled = placed.withColumn("cell", cell_of("point"))
    cells = celled.groupBy("cell").agg(
        F.count("*").alias("rows"), *[f(F.col("point")[k]).alias(f"{n}{k}") for k in range(dimensions) for n, f in (("low", F.min), ("high", F.max))]
    ).orderBy("cell").toPandas()
    parts = -(-cells["rows"].to_numpy() // CELL_ROWS)
    low, high = (cells[[f"{n}{k}" for k in range(dimensions)]].to_numpy() for n in ("low", "high"))
    numbers, limit = cells["cell"].to_numpy(), chi_square(confidence, dimensions)

    def visits(first: bool):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = batch["search_point"].flatten().to_numpy().reshape(-1, dimensions)
                x = batch["embedding"].flatten().to_numpy().reshape(-1, width)
                bound = np.full(len(x), -np.inf) if first else batch["bound"].to_numpy(zero_copy_only=False)
                size, who, where = np.sqrt((x * x).sum(1)), [], []
                for i, point in enumerate(points):
                    away = far_squared(point, low, high)
                    home = int(away.argmin())
                    near = [home] if first else [c for c in np.flatnonzero(away <= limit * 2 * length * (length - bound[i] / size[i])) if c != home]
                    for c in near:
                        who += [i] * parts[c]
                        where += [(int(numbers[c]), p) for p in range(parts[c])]
                cell, part = zip(*where, strict=True) if where else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [*(batch[k].take(pa.array(who, pa.int64())) for k in ("vec_id", "embedding", "search_point")), pa.array(bound[who], pa.float64()), pa.array(cell, pa.int32()), pa.array(part, pa.int32())],
                    ["vec_id", "embedding", "search_point", "bound", "cell", "part"],
                )

        return each

    held = celled.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.element_at(F.create_map(*[F.lit(int(v)) for pair in zip(numbers, parts, strict=True) for v in pair]), F.col("cell"))).cast("int"))
    held = stored(held.select("vec_id", "embedding", "point", "cell", "part"), "cells")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        matrix = lambda t, c, n: t[c].combine_chunks().flatten().to_numpy().reshape(-1, n)
        cell = Cell(right["vec_id"].to_numpy(), matrix(right, "embedding", width), matrix(right, "point", dimensions))
        who, ids, scores = [], [], []
        for query_id, query, point, bound in zip(left["vec_id"].to_pylist(), matrix(left, "embedding", width), matrix(left, "search_point", dimensions), left["bound"].to_pylist(), strict=True):
            found, score = cell.search(query_id, query, point, k, length, limit, bound)
            who.append(np.full(len(found), query_id))
            ids.append(found)
            scores.append(score)
        return pa.table([np.concatenate(who), np.concatenate(ids), np.concatenate(scores)], schema=schema)

    def searched(asked: DataFrame) -> DataFrame:
        """Best rows of each (query, cell), many queries of a cell in several turns."""
        asked = stored(asked, "searches")
        turns = asked.groupBy("cell", "part").agg(F.ceil(F.count("*") / SEARCHES).alias("turns"))
        asked = asked.join(turns, ["cell", "part"]).withColumn("turn", F.pmod(F.xxhash64("vec_id"), "turns")).drop("turns")
        against = held.join(turns, ["cell", "part"]).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).drop("turns")
        keys = ["cell", "part", "turn"]
        return stored(asked.groupBy(*keys).cogroup(against.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double"), "found")

    schema = "vec_id long, embedding array<double>, search_point array<double>, bound double, cell int, part int"
    queries = placed.where("is_query").select("vec_id", "embedding", "search_point")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    home = searched(queries.mapInArrow(visits(True), schema))
    bounds = ranked(home).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    wider = queries.join(bounds, "vec_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    away = searched(wider.mapInArrow(visits(False), schema))
    return ranked(home.union(away)).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth one."""
    return nearest(read_table(spark, tables, "embeddings"), "vec_id % 20 = 0")
