"""Approximate nearest neighbours by inner product, with an adaptive scan of the dimensions.

Vectors are dealt to lists by their nearest centre, and a query probes the lists
nearest to it. One more dimension makes all vectors equally long, so that the
largest inner product is the least distance, and a random rotation spreads each
distance evenly over the dimensions. A list is then scanned in blocks of columns:
after each, candidates are abandoned whose distance so far would, but for a small
chance, not come from a neighbour near enough. What survives is scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.session import stage

NEIGHBOURS = 20
# Share of the lists that a query probes. Text embeddings have many weak directions: neighbours are spread widely.
PROBED = 0.6
MIN_PROBES = 16
# Vectors that the centres are fitted on, at most: a bounded sample that one machine holds.
TRAINING_ROWS = 20_000
MAX_LISTS = 4096
COLUMNS = 16
# Width of the hypothesis test, in standard deviations of a rotated partial distance.
CONFIDENCE = 2.1
# A list's candidates, and the queries that probe it, are dealt out in tiles of about this size.
TILE = 8192


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` of the vectors with a direction: not null, zero, or with null or non-finite components.

    Of vectors of different lengths, those of the most frequent length (ties: the longest) are kept.
    """
    v = F.col(vector).cast("array<double>")
    rows = table.select(F.col(vec_id).alias("vec_id"), v.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (width["n"] if width else 0))


class Space:
    """The lengthened and rotated space, and the lists' centres in it."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
        x = self.place(sample)
        self.centres = x[rng.choice(len(x), min(lists, len(x)), replace=False)]
        for _ in range(8):  # Lloyd's steps
            near = self.nearest(x, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, near, x)
            counts = np.bincount(near, minlength=len(sums))[:, None]
            self.centres = np.where(counts > 0, sums / np.maximum(counts, 1), self.centres)

    def place(self, x: np.ndarray) -> np.ndarray:
        """Candidates: the added component takes each to the same length."""
        rest = np.sqrt(np.maximum(self.longest ** 2 - (x * x).sum(axis=1), 0))
        return np.column_stack([x, rest]) @ self.rotation

    def aim(self, q: np.ndarray) -> np.ndarray:
        """Queries: only their direction matters, so they are made as long as the candidates."""
        q = q * (self.longest / np.sqrt((q * q).sum(axis=1, keepdims=True)))
        return np.column_stack([q, np.zeros(len(q))]) @ self.rotation

    def nearest(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest centres of each row, nearest first."""
        far = (self.centres ** 2).sum(axis=1) - 2 * x @ self.centres.T
        n = min(n, far.shape[1])
        some = np.argpartition(far, n - 1, axis=1)[:, :n]
        return np.take_along_axis(some, np.take_along_axis(far, some, axis=1).argsort(axis=1, kind="stable"), axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def scan(query: np.ndarray, columns: list[np.ndarray], wanted: int) -> np.ndarray:
    """The candidates that may be among the ``wanted`` nearest to ``query``; ``columns`` are blocks of theirs."""
    n, width = len(columns[0]), len(query)
    sure = max(2 * wanted, n // 4)  # measured in full, for a limit
    if n <= sure:
        return np.arange(n)
    parts = np.split(query, np.cumsum([c.shape[1] for c in columns])[:-1])
    first = sum(((c[:sure] - q) ** 2).sum(axis=1) for c, q in zip(columns, parts, strict=True))
    limit = np.partition(first, wanted - 1)[wanted - 1] * (1 + 1e-9) + 1e-12
    alive, far, seen = np.arange(sure, n), 0.0, 0
    for c, q in zip(columns, parts, strict=True):
        far = far + ((c[alive] - q) ** 2).sum(axis=1)
        seen += len(q)
        share = 1.0 if seen == width else min(1.0, seen / width * (1 + CONFIDENCE / np.sqrt(seen)) ** 2)
        near = far <= limit * share
        alive, far = alive[near], far[near]
    return np.concatenate([np.flatnonzero(first <= limit), alive])


def _searched(space: Space, wanted: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest candidates of each query in each tile; a tile's candidates come before its queries."""
    tile, held, block = None, [], None
    for batch in batches:
        tiles, asks = batch.column("tile").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
        cuts = [0, *(np.flatnonzero((np.diff(tiles) != 0) | (np.diff(asks.astype(int)) != 0)) + 1).tolist(), len(tiles)]
        found = []
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            if tiles[begin] != tile:
                tile, held, block = tiles[begin], [], None
            if not asks[begin]:
                held.append((ids[begin:end], vectors[begin:end]))
                continue
            if not held:
                continue
            if block is None:
                own, x = (np.concatenate(part) for part in zip(*held, strict=True))
                placed = space.place(x)
                block = own, x, [np.ascontiguousarray(placed[:, k:k + COLUMNS]) for k in range(0, placed.shape[1], COLUMNS)]
            own, x, columns = block
            for query_id, q, aimed in zip(ids[begin:end], vectors[begin:end], space.aim(vectors[begin:end]), strict=True):
                near = scan(aimed, columns, wanted + 1)
                near = near[own[near] != query_id]
                score = (x[near] * q).sum(axis=1)
                best = np.lexsort((own[near], -score))[:wanted]
                found.append((np.full(len(best), query_id), own[near][best], score[best]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                             names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, wanted: int = NEIGHBOURS, probed: float = PROBED,
                       tile: int = TILE) -> DataFrame:
    """The ``wanted`` largest inner products of each query: ``(query_id, rank, vec_id, score)``.

    Both tables are ``(vec_id, vector)``, of ``usable_vectors``; a query is no
    neighbour of its own id. Ties go to the smaller id. The index holds every vector;
    only its centres are fitted on a sample.
    """
    kind = "query_id long, rank int, vec_id long, score double"
    stats = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("far")).first()
    if not stats["n"]:
        return vectors.sparkSession.createDataFrame([], kind)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).select("vector").toPandas()["vector"]
    space = Space(np.stack([np.asarray(v, float) for v in sample]), float(stats["far"]) ** 0.5,
                  min(MAX_LISTS, max(1, round(stats["n"] ** 0.5 / 2))))
    probes = max(MIN_PROBES, math.ceil(probed * len(space.centres)))

    def listed(queries: bool):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch.column("vector"))
                if not len(x):
                    continue
                near = space.nearest(space.aim(x), probes) if queries else space.nearest(space.place(x), 1)
                rows = np.repeat(np.arange(len(x)), near.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(near.ravel(), pa.int32()), *(c.take(pa.array(rows)) for c in batch.columns)],
                                                 names=["list", "vec_id", "vector"])
        return found

    rows = "list int, vec_id long, vector array<double>"
    own = stage(vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(listed(False), rows), "listed-vectors")
    asked = stage(queries.select(F.col("vec_id").cast("long"), "vector").mapInArrow(listed(True), rows), "listed-queries")
    both = own.withColumn("asks", F.lit(False)).union(asked.withColumn("asks", F.lit(True)))
    sizes = both.groupBy("list").agg(F.ceil(F.count_if(~F.col("asks")) / tile).cast("int").alias("across"),
                                     F.ceil(F.count_if(F.col("asks")) / tile).cast("int").alias("down"))
    # In a list of several tiles, each candidate meets each query in one of them.
    place = F.pmod(F.xxhash64("vec_id"), F.when(F.col("asks"), F.col("down")).otherwise(F.col("across"))).cast("int")
    others = F.when(F.col("asks"), F.col("across")).otherwise(F.col("down"))
    tiled = (both.join(sizes.where("across > 0 AND down > 0"), "list").withColumn("place", place)
             .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
             .select(F.xxhash64("list", F.when(F.col("asks"), F.col("other")).otherwise(F.col("place")),
                                F.when(F.col("asks"), F.col("place")).otherwise(F.col("other"))).alias("tile"),
                     "asks", "vec_id", "vector"))
    found = (tiled.repartition("tile").sortWithinPartitions("tile", "asks")
             .mapInArrow(lambda b: _searched(space, wanted, b), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select(
        "query_id", "rank", "vec_id", "score")
