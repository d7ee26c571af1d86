"""Centroid clustering of 64-component vectors with progressive search in the Walsh-Hadamard domain.

Components become integers, so every distance is exact.  The transform keeps
distances up to a factor of 64, and the sum over its first coefficients never
exceeds the whole.  A search therefore adds up coefficient differences from
coarse to fine and gives up a centroid as soon as its partial sum is larger
than a whole distance already known; what is left has all 64 added.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pista.llm.text import run_folder, stored

WIDTH = 64
#: Integers that a component of 1 is cut into.
STEPS = 64
#: Vectors with an integer component beyond this take no part: squared sums must fit 64 bits.
LARGEST = 1 << 24
CENTROIDS = 16
ROUNDS = 3
SEED = 1
#: Coefficients after which the search drops centroids.
LEVELS = (4, 8, 16, 32, 64)


def hadamard() -> np.ndarray:
    """The Walsh-Hadamard matrix, its columns ordered by their number of sign changes."""
    h = np.ones((1, 1))
    while len(h) < WIDTH:
        h = np.block([[h, h], [h, -h]])
    return h[:, np.argsort((np.diff(h, axis=0) != 0).sum(0), kind="stable")]


def transformed(x: np.ndarray) -> np.ndarray:
    """Exact coefficients of integer vectors; doubles hold all sums, as components are at most ``LARGEST``."""
    return (x.astype(float) @ hadamard()).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each coefficient row, ties to the smaller number, and the squared distance."""
    sums = np.zeros((len(vectors), len(centroids)), np.int64)
    alive = np.ones(sums.shape, bool)
    each = np.arange(len(vectors))
    start = 0
    for stop in LEVELS:
        row, at = np.nonzero(alive)
        sums[row, at] += ((vectors[row, start:stop] - centroids[at, start:stop]) ** 2).sum(1)
        if start == 0:
            # The centroid that looks best so far gives each vector a whole distance to beat.
            leader = sums.argmin(1)
            known = ((vectors - centroids[leader]) ** 2).sum(1)
        alive &= sums <= known[:, None]
        start = stop
    best = np.where(alive, sums, np.iinfo(np.int64).max).argmin(1)
    return best, sums[each, best] // WIDTH


def usable(vector: Column) -> Column:
    """Whether a vector has 64 components, none null, non-finite or too large."""
    return F.coalesce((F.size(vector) == WIDTH) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST // STEPS), F.lit(False))), F.lit(False))


def _integers(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("steps").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH).astype(np.int64)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster, n, s0 ... s63``: size and component sums of every cluster that has a vector."""
    known = transformed(centroids)

    def add(batches):
        total, n = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            x = _integers(batch)
            cluster, _ = nearest(transformed(x), known)
            np.add.at(total, cluster, x)
            n += np.bincount(cluster, minlength=len(n))
        full = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(n[full]), pa.array(total[full].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    parts = vectors.select("steps").mapInArrow(add, "cluster bigint, n bigint, total array<bigint>")
    # Beyond 64 bits only a table of more than 2 ** 39 vectors could reach, hence the wider type.
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(WIDTH)))


def fit(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """Integer centroids of ``vectors`` (``vec_id, steps``) after the given number of rounds.

    The first centroids are the vectors whose ids hash lowest; each round puts
    a centroid at the rounded-down mean of its vectors, or leaves it where it
    is if it has none.  Only one row per centroid comes to the driver.
    """
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(start.asc_nulls_last(), "steps").select("steps").limit(count).collect()
    centroids = np.array([r.steps for r in first], np.int64).reshape(-1, WIDTH)
    for _ in range(rounds if len(centroids) else 0):
        for row in _sums(vectors, centroids).collect():
            centroids[row.cluster] = [int(row[f"s{i}"]) // row.n for i in range(WIDTH)]
    return centroids


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    ``vectors`` has ``vec_id, embedding``.  Vectors of another length, or with
    a null, non-finite or very large component (see ``LARGEST``), are left out.
    Rows that repeat an id are vectors of their own; rows without an id are
    clustered too but start no centroid while others can.  Fewer vectors than
    ``count`` give fewer clusters.
    """
    folder = run_folder(vectors.sparkSession, "centroids")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    kept = stored(vectors.filter(usable(F.col("embedding"))).select("vec_id", steps.alias("steps")), f"{folder}/steps")
    centroids = fit(kept, count, rounds, seed)
    known = transformed(centroids)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches):
        for batch in batches:
            cluster, distance = nearest(transformed(_integers(batch)), known)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance),
                                              pa.array(digests).take(pa.array(cluster))],
                                             ["vec_id", "cluster", "distance", "centroid_sha256"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    found = stored(kept.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint, centroid_sha256 string"), f"{folder}/clusters")
    # One row per centroid.
    inertia = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
               .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())))
    return (found.join(F.broadcast(inertia), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
