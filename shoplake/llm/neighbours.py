"""Approximate nearest neighbours with balanced posting lists.

Vectors are filed under centroids. A vector near a boundary stands in several
lists, so that a search need not open all lists around it. Each task finds the
centroids of its vectors through a neighbour graph in memory, and a query opens
all lists whose centroids are not much farther away than the nearest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplake.config import materialize

SAMPLE = 40_000  # vectors that centroids are fitted on; all vectors are indexed
MOST_LISTS = 4096  # bound of what every task holds in memory
LIST_SIZE = 500  # vectors in a list, until MOST_LISTS is reached
BLOCK = 4096  # vectors and queries of a list that one task compares at a time


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1))


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(points[i : i + 1024], centroids).argmin(1) for i in range(0, len(points), 1024)])


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """k-means, then lists of more than twice the mean size are halved again and again unless their vectors are equal."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    lists = min(lists, len(sample))
    centroids = sample[rng.choice(len(sample), lists, replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(sample, centroids)
        sums, sizes = np.zeros_like(centroids), np.bincount(own, minlength=lists)
        np.add.at(sums, own, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    own = _nearest(sample, centroids)
    groups, done = [sample[own == i] for i in range(lists)], []
    while groups:
        group = groups.pop()
        if len(group) > max(2, 2 * len(sample) / lists):
            axis = group.var(axis=0).argmax()
            order = np.argsort(group[:, axis], kind="stable")
            groups += [group[order[: len(order) // 2]], group[order[len(order) // 2 :]]]
        elif len(group):
            done.append(group.mean(axis=0))
    return np.array(done)


@dataclass
class CentroidGraph:
    """Best-first search over centroids, each linked to its nearest ones; hubs spread over all of them are the way in."""

    centroids: np.ndarray
    links: np.ndarray
    hubs: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 24) -> "CentroidGraph":
        near = _distances(centroids, centroids).argsort(1)[:, 1 : degree + 1]
        return cls(centroids, near, np.linspace(0, len(centroids) - 1, max(1, int(len(centroids) ** 0.5) * 2), dtype=int))

    def search(self, vectors: np.ndarray, width: int = 32, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
        """For each vector about `width` of its nearest centroids: numbers and distances, nearest first."""
        rows, width = np.arange(len(vectors))[:, None], min(width, len(self.centroids))
        known = np.full((len(vectors), len(self.centroids)), np.inf)
        known[:, self.hubs] = _distances(vectors, self.centroids[self.hubs])
        opened = np.zeros(known.shape, bool)
        for _ in range(steps):
            best = np.where(opened, np.inf, known).argsort(1)[:, :4] if known.shape[1] > 4 else np.tile(np.arange(known.shape[1]), (len(vectors), 1))
            opened[rows, best] = True
            next_to = self.links[best].reshape(len(vectors), -1)
            gaps = ((vectors[:, None, :] - self.centroids[next_to]) ** 2).sum(2)
            known[rows, next_to] = gaps
        order = known.argsort(1)[:, :width]
        return order, np.sqrt(known[rows, order])

    def within(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """For each vector, which centroids are at most `ratio` times as far as the second nearest, however many.

        In many dimensions that can be most of them, so all are compared. The
        nearest is no measure: where lists are small, it may lie close only
        because it was fitted on the vector itself.
        """
        gaps = np.sqrt(_distances(vectors, self.centroids))
        second = min(1, len(self.centroids) - 1)
        return gaps <= ratio * np.partition(gaps, second, axis=1)[:, second, None]


def _usable(vector: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _file_under(rows: DataFrame, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Add `lists`, the centroids that `choose` gives for each vector, as (row, centroid) in order of the rows."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                row, lists = choose(_matrix(part.column("vector")))
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=part.num_rows)))
                yield pa.record_batch({
                    "lists": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lists, pa.int64())),
                    "id": part.column("id"), "vector": part.column("vector"),
                })

    return rows.select("id", "vector").mapInArrow(file, "lists array<long>, id long, vector array<double>")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, boundary_ratio: float = 1.15, copies: int = 4, search_ratio: float = 1.25,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The `k` nearest vectors found for each query, by Euclidean distance in double precision.

    Both tables have an id and an array column. Returns query_id, rank (from
    1), the id column and score (the distance); ties go to the smaller id. A
    vector is no neighbour of a query with its id. With k or fewer candidates
    each query gets all that its lists hold.

    Centroids are fitted on at most SAMPLE vectors, chosen by hash; every
    vector is filed, under up to `copies` of the centroids within
    `boundary_ratio` of its nearest. A query opens all lists within
    `search_ratio` of its second nearest. Lists beyond BLOCK rows are split
    among tasks.

    Vectors that are null, zero, or hold null, NaN or infinity take no part, nor
    do those of another length than most others, nor null ids. Of repeated
    rows one counts. Without candidates or queries the result is empty.
    """
    spark = vectors.sparkSession
    shape = lambda rows: rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null")
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    vectors, queries = (shape(rows).where(_usable(F.col("vector"))) for rows in (vectors, queries))
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return empty
    vectors, queries = (rows.where(F.size("vector") == usual["size"]) for rows in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    if not len(sample):
        return empty
    total = vectors.count() if len(sample) == SAMPLE else len(sample)
    graph = CentroidGraph.build(fit_centroids(_matrix(sample), max(1, min(MOST_LISTS, total // LIST_SIZE))))

    def places(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, gaps = graph.search(points)
        row, place = np.nonzero(gaps[:, :copies] <= boundary_ratio * gaps[:, :1])
        return row, lists[row, place]

    each = lambda rows: rows.select(F.explode("lists").alias("list"), "id", "vector")
    filed = each(materialize(_file_under(vectors, places), "posting_lists"))
    asked = each(materialize(_file_under(queries, lambda points: np.nonzero(graph.within(points, search_ratio))), "opened_lists"))
    # Lists in blocks of bounded size: each block of queries meets each block of vectors.
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    plan = F.broadcast(blocks(filed, "vector_blocks").join(blocks(asked, "query_blocks"), "list"))  # at most 2 * MOST_LISTS rows
    block = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    filed = filed.join(plan, "list").withColumn("v", block("vector_blocks", 1)).withColumn("q", every("query_blocks"))
    asked = asked.join(plan, "list").withColumn("q", block("query_blocks", 2)).withColumn("v", every("vector_blocks"))

    def compare(held: pa.Table, wanted: pa.Table) -> pa.Table:
        out = {"query_id": [np.zeros(0, np.int64)], "id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        if held.num_rows and wanted.num_rows:
            ids, points = held.column("id").to_numpy(), _matrix(held.column("vector").combine_chunks())
            asking, wishes = wanted.column("id").to_numpy(), _matrix(wanted.column("vector").combine_chunks())
            last, largest = min(k, len(ids)) - 1, (points * points).sum(1).max()
            for start in range(0, len(asking), 256):
                part = slice(start, start + 256)
                rough = _distances(wishes[part], points)
                rough[asking[part, None] == ids] = np.inf
                # Products round otherwise than differences: all that may be among the k nearest are measured again.
                bounds = np.partition(rough, last, axis=1)[:, last] + 1e-12 * (largest + (wishes[part] ** 2).sum(1))
                for query, point, gaps, bound in zip(asking[part], wishes[part], rough, bounds):
                    near = np.flatnonzero((gaps <= bound) & np.isfinite(gaps))
                    exact = np.sqrt(((points[near] - point) ** 2).sum(1))
                    best = np.lexsort((ids[near], exact))[:k]
                    for name, values in (("query_id", np.full(len(best), query)), ("id", ids[near][best]), ("score", exact[best])):
                        out[name].append(values)
        return pa.table({name: np.concatenate(parts) for name, parts in out.items()})

    key = ["list", "v", "q"]
    slim = lambda rows: rows.select(*key, "id", "vector").groupBy(*key)
    found = slim(filed).cogroup(slim(asked)).applyInArrow(compare, "query_id long, id long, score double")
    found = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))  # a vector may stand in several lists
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest embeddings of each whose id is divisible by 100, among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
