"""Nearest neighbours by cross-polytope hashing.

Unit vectors are turned by fast pseudo-rotations (random signs, then a
Hadamard transform, three times over) and belong to the signed axis nearest
to them.  A query looks into the buckets of its nearest axes in several such
tables; the vectors found there are ranked by their exact cosine.  A bucket
is met in blocks of bounded size, so one that holds most vectors is spread
over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pista.llm.text import run_folder, stored

TABLES = 4
#: Share of a table's axes that a query probes.
PROBED = 0.25
#: Most vectors and most queries that meet in one task.
BLOCK = 16_384
TURNS = 3


def rotated(units: np.ndarray, table: int) -> np.ndarray:
    """The vectors after the table's pseudo-rotation; rows are padded to a power of two."""
    size = 1 << max(1, (units.shape[1] - 1).bit_length())
    signs = np.random.default_rng(1000 + table).choice([-1.0, 1.0], (TURNS, size))
    x = np.zeros((len(units), size))
    x[:, :units.shape[1]] = units
    for turn in range(TURNS):
        x *= signs[turn]
        half = 1
        while half < size:
            x = x.reshape(len(units), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(len(units), size)
            half *= 2
        x /= math.sqrt(size)
    return x


def _hash_vectors(batches, tables: int, share: float):
    for batch in batches:
        ids, asked, vectors = (batch.column(i).to_pylist() for i in range(3))
        by_width: dict[int, list[int]] = {}
        for i, v in enumerate(vectors):
            if ids[i] is not None and v and None not in v and all(map(math.isfinite, v)) and any(v):
                by_width.setdefault(len(v), []).append(i)
        for width, rows in by_width.items():
            x = np.array([vectors[i] for i in rows], float)
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            axes = [np.concatenate([y := rotated(x, t), -y], 1) for t in range(tables)]
            width_axes = axes[0].shape[1]
            buckets = np.stack([a.argmax(1) + t * width_axes for t, a in enumerate(axes)], 1)
            wanted = [k for k, i in enumerate(rows) if asked[i]]
            near = np.concatenate([np.argsort(-a[wanted], 1, kind="stable")[:, :math.ceil(share * width_axes)] + t * width_axes
                                   for t, a in enumerate(axes)], 1)
            probes: list = [None] * len(rows)
            for k, p in zip(wanted, near.tolist()):
                probes[k] = p
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in rows], pa.int64()), pa.array([width] * len(rows), pa.int32()),
                 pa.array([vectors[i] for i in rows], pa.list_(pa.float64())),
                 pa.array(buckets.tolist(), pa.list_(pa.int32())), pa.array(probes, pa.list_(pa.int32()))],
                ["id", "width", "vector", "buckets", "probes"])


def _rank_block(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest vectors of each query of a block, by exact cosine, ties to the smaller id."""
    asks = np.array(table.column("asks").to_pylist())
    ids = table.column("id").to_numpy()
    x = np.array(table.column("vector").to_pylist(), float)
    norms = np.linalg.norm(x, axis=1)
    data, queries, out = np.flatnonzero(~asks), np.flatnonzero(asks), []
    units = x / norms[:, None]
    for a in range(0, len(queries) if len(data) else 0, 256):
        part = queries[a:a + 256]
        scores = units[part] @ units[data].T
        scores[ids[part][:, None] == ids[data][None, :]] = -np.inf
        least = np.partition(scores, -min(k, len(data)), axis=1)[:, -min(k, len(data))]
        for q, row, low in zip(part, scores, least):
            near = data[(row >= low - 1e-9) & (row > -np.inf)]
            # Summed row by row, equal vectors get equal scores wherever they stand.
            exact = (x[near] * x[q]).sum(1) / (norms[near] * norms[q])
            for j in np.lexsort((ids[near], -exact))[:k]:
                out.append((ids[q], ids[near[j]], exact[j]))
    columns = list(zip(*out)) or [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def _meet(hashed: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Let each query meet the buckets it probes; ``query_id, vec_id, score``, best ``k`` of each query."""
    placed = hashed.select("id", "width", "vector", F.explode("buckets").alias("bucket"))
    probing = probes.select("id", "width", "vector", F.explode("probes").alias("bucket"))
    sizes = (placed.groupBy("width", "bucket").agg(F.count("*").alias("n"))
             .join(probing.groupBy("width", "bucket").agg(F.count("*").alias("m")), ["width", "bucket"])
             .select("width", "bucket", F.ceil(F.col("n") / BLOCK).alias("parts"), F.ceil(F.col("m") / BLOCK).alias("turns")))

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return (rows.join(sizes, ["width", "bucket"])
                .withColumn(own[:-1], F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0), (F.col(other) - 1).cast("int"))))
                .select("width", "bucket", "part", "turn", F.lit(asks).alias("asks"), "id", "vector"))

    both = dealt(placed, "parts", "turns", False).unionByName(dealt(probing, "turns", "parts", True))
    found = (both.groupBy("width", "bucket", "part", "turn")
             .applyInArrow(lambda t: _rank_block(t, k), "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = TABLES, probed: float = PROBED) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, nearest first.

    ``vectors`` has ``vec_id, embedding``.  Null and zero vectors, vectors with
    a null or non-finite component and rows without an id take no part; only
    vectors of one length are compared.  Rows that share the query's id are
    not its neighbours, and rows that repeat an id count once.  A query whose
    buckets hold fewer than ``k`` others is compared with every vector.
    """
    folder = run_folder(vectors.sparkSession, "neighbours")
    hashed = stored(vectors.select("vec_id", is_query.alias("asks"), "embedding").mapInArrow(
        lambda batches: _hash_vectors(batches, tables, probed),
        "id bigint, width int, vector array<double>, buckets array<int>, probes array<int>"), f"{folder}/hashed")
    queries = hashed.filter("probes is not null")
    found = stored(_meet(hashed, queries, k), f"{folder}/found")
    counts = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"))
    others = hashed.groupBy("width").agg((F.countDistinct("id") - 1).alias("others"))
    short = (queries.join(counts, "id", "left").join(others, "width")
             .filter(F.coalesce("n", F.lit(0)) < F.least(F.lit(k), "others")))
    if short.isEmpty():
        return found
    one_bucket = hashed.withColumn("buckets", F.array(F.lit(0)))
    everywhere = _meet(one_bucket, short.select("id", "width", "vector").withColumn("probes", F.array(F.lit(0))), k)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(everywhere)
