"""Exact search for the largest inner products with a pivot-distance index.

Every vector gets one more coordinate that gives all of them the same length;
the largest inner product then belongs to the nearest vector, and distances
obey the triangle inequality.  The index keys each vector by its nearest pivot
and its distance to it, and cuts each pivot's distances into annuli.  A query
first searches the annulus it falls into.  The score of its k-th find bounds
how far off a better vector can be, and only annuli that reach within that
distance are searched, each in blocks of a few thousand vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsmith.session import stored

MAX_SAMPLE = 4_000
MAX_PIVOTS = 256
MAX_ANNULI = 64
BLOCK_ROWS = 4_096
QUERIES_AT_ONCE = 256
LEAST = -(1 << 63)


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of whole numbers as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of all rows; those beyond 64 bits stay at the limit."""
    largest = float(np.abs(left.astype(float)).max(initial=0)) * float(np.abs(right.astype(float)).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, LEAST, -LEAST - 1).astype(np.int64)


class Pivots:
    """Pivots in the lengthened space, and distances to them."""

    def __init__(self, sample: np.ndarray, longest: float, count: int):
        self.longest = longest
        points, self.points = self.lengthened(sample.astype(float)), np.zeros((0, sample.shape[1] + 1))
        nearest = np.full(len(points), np.inf)
        while len(self.points) < min(count, len(points)) and nearest.max() > 0:  # each next one far from all before
            self.points = np.vstack([self.points, points[nearest.argmax()]])
            nearest = np.minimum(nearest, ((points - self.points[-1]) ** 2).sum(1))

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(1)[:, None] + (self.points**2).sum(1) - 2 * points @ self.points.T
        return np.sqrt(np.maximum(squares, 0))


def _keyed(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    def key(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            if batch.num_rows:
                far = pivots.distances(pivots.lengthened(matrix(batch.column("vector")).astype(float)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far.argmin(1)), pa.array(far.min(1))], ["vec_id", "vector", "pivot", "distance"])

    return vectors.mapInArrow(key, "vec_id long, vector array<long>, pivot long, distance double")


def _visits(queries: DataFrame, pivots: Pivots, cells: list, home: bool) -> DataFrame:
    """A row for each query and block that it must search: its own annulus, or all others in reach."""
    pivot, low, high, blocks, first = (np.array([cell[i] for cell in cells]) for i in range(5))

    def visit(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for at in range(0, whole.num_rows, QUERIES_AT_ONCE):
                batch = whole.slice(at, QUERIES_AT_ONCE)
                points = matrix(batch.column("vector")).astype(float)
                lengths = (points**2).sum(1)
                distance = pivots.distances(np.column_stack([points, np.zeros(len(points))]))[:, pivot]
                gap = np.maximum(np.maximum(distance - high, low - distance), 0)
                own = gap.argmin(1)
                if home:
                    wanted = np.arange(len(cells)) == own[:, None]
                else:
                    most = (lengths[:, None] + pivots.longest - gap**2) / 2 + 1e-9 * (lengths[:, None] + pivots.longest) + 1
                    wanted = (most >= batch.column("least").to_numpy()[:, None]) & (np.arange(len(cells)) != own[:, None])
                query, cell = np.nonzero(wanted)
                times = blocks[cell]
                block = np.repeat(first[cell] - np.cumsum(times) + times, times) + np.arange(times.sum())
                rows = batch.take(pa.array(np.repeat(query, times)))
                yield pa.RecordBatch.from_arrays([pa.array(block), *(rows.column(c) for c in ("vec_id", "vector", "least"))], ["block", "vec_id", "vector", "least"])

    return queries.mapInArrow(visit, "block long, vec_id long, vector array<long>, least long")


def _search(index: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Each visiting query's best k of the block, none below its bound."""

    def search(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors = None, [], []
        for whole in parts:
            kinds = whole.column("block").to_numpy() * 2 + whole.column("is_query").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1), len(kinds)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if start == end:
                    continue
                if kinds[start] // 2 != block:
                    block, ids, vectors = kinds[start] // 2, [], []
                for at in range(start, end, QUERIES_AT_ONCE if kinds[start] % 2 else end - start):
                    batch = whole.slice(at, min(QUERIES_AT_ONCE, end - at) if kinds[start] % 2 else end - start)
                    if not kinds[start] % 2:
                        ids.append(batch.column("vec_id").to_numpy())
                        vectors.append(matrix(batch.column("vector")))
                    elif ids:
                        ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                        yield best(batch, ids[0], vectors[0])

    def best(batch: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        scores, found = inner_products(matrix(batch.column("vector")), vectors), []
        for query, least, row in zip(batch.column("vec_id").to_numpy(), batch.column("least").to_numpy(), scores, strict=True):
            if len(row) > k + 1:  # one more, as the query itself may be among them
                least = max(least, np.partition(row, len(row) - k - 1)[len(row) - k - 1])
            near = np.flatnonzero((row >= least) & (ids != query))
            near = near[np.lexsort((ids[near], ~row[near]))[:k]]
            found.append((np.full(len(near), query), ids[near], row[near]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    both = index.select("block", F.lit(False).alias("is_query"), "vec_id", "vector", F.lit(0).cast("long").alias("least")).union(
        visits.select("block", F.lit(True), "vec_id", "vector", "least"))
    return both.repartition("block").sortWithinPartitions("block", "is_query").mapInArrow(search, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors of largest inner product.

    vectors, queries: (vec_id, vector array<long>).  Vectors that are null or
    hold a null take no part, nor does a query's own vec_id; shorter vectors
    count as filled up with zeros; of a repeated vec_id only the smallest
    vector counts.  Ties go to the smaller vec_id.
    """
    whole = [rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
             .groupBy("vec_id").agg(F.min("vector").alias("vector")) for rows in (vectors, queries)]
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, longest, width = whole[0].agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    width = max(width or 0, whole[1].agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    vectors, queries = (rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))) for rows in whole)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    sample = vectors.where(part < int(1_000_000 * min(1.0, MAX_SAMPLE / max(n, 1)))).orderBy("vec_id").select("vector").toPandas()["vector"]
    if not len(sample):
        sample = [np.zeros(width, np.int64)]
    cells = n // BLOCK_ROWS + 1
    pivots = Pivots(np.stack(sample), longest or 0.0, min(MAX_PIVOTS, int(np.ceil(cells**0.5))))
    keyed = stored(_keyed(vectors, pivots), "vector-keys")

    annuli = min(MAX_ANNULI, -(-cells // len(pivots.points)))
    shares = [i / annuli for i in range(1, annuli)] or [0.5]
    bounds = {r.pivot: r.bounds for r in keyed.groupBy("pivot").agg(F.percentile_approx("distance", shares).alias("bounds")).collect()}
    if not bounds:
        return keyed.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score"))
    cut = F.create_map(*(F.lit(x) if i % 2 == 0 else F.array(*map(F.lit, x)) for pivot, cuts in sorted(bounds.items()) for i, x in enumerate((pivot, cuts))))
    keyed = keyed.withColumn("annulus", F.size(F.filter(cut[F.col("pivot")], lambda bound: bound < F.col("distance"))))
    directory, first = [], 0
    for row in keyed.groupBy("pivot", "annulus").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("*").alias("n")).orderBy("pivot", "annulus").collect():
        directory.append((row.pivot, row.low, row.high, -(-row.n // BLOCK_ROWS), first, row.annulus))
        first += directory[-1][3]
    blocks = keyed.sparkSession.createDataFrame([(int(c[0]), int(c[5]), int(c[3]), int(c[4])) for c in directory], "pivot long, annulus int, blocks long, first long")
    index = keyed.join(F.broadcast(blocks), ["pivot", "annulus"]).withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("blocks")))

    start = queries.withColumn("least", F.lit(LEAST))
    home = stored(_search(index, _visits(start, pivots, directory, True), k), "vector-finds")
    reached = _ranked(home, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    bounded = queries.join(reached, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(LEAST)))
    others = _search(index, _visits(bounded, pivots, directory, False), k)
    return _ranked(home.union(others), k).select("query_id", "rank", "vec_id", "score")
