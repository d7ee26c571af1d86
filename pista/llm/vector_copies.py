"""Near-duplicate vectors, exactly: tiles of 8-bit vectors are multiplied, and only doubtful pairs looked at again.

A unit vector is rounded to 8-bit steps of its largest component.  What the
rounding takes off has a known length, and two such lengths bound how far the
product of two rounded vectors can lie from their cosine.  So most pairs are
settled by the small product alone, as linked or not; the others are computed
from the vectors themselves.  Equal vectors are one vector with a weight.
Each two tiles meet in one task, which counts links and returns the groups it
finds as edges to their first vector, never as pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pista.llm.components import connected
from pista.llm.text import run_folder, stored

#: Cosine from which two vectors link.
LEAST = 0.95
#: Most vectors that a tile should hold, and the fewest tiles into which vectors are dealt.
TILE, TILES = 32_768, 8
#: Rows multiplied with the other tile at a time.
ROWS = 256
#: Products of 8-bit vectors no longer than this are exact in single precision.
EXACT_WIDTH = 1_000
#: More than single precision can lose when products are scaled.
SLACK = 1e-5
#: Shares into which the copies of one vector are split while they are counted.
SHARES = 64


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps of unit vectors, the size of a step, and the length of what rounding took off each vector."""
    step = np.abs(units).max(1) / 127
    steps = np.rint(units / step[:, None]).astype(np.int8)
    return steps, step, np.linalg.norm(units - steps * step[:, None], axis=1)


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    at = parent[nodes]
    while (parent[at] != at).any():
        at = parent[at]
    return np.unique(at)


def link_tiles(a: np.ndarray, b: np.ndarray | None, weights_a: np.ndarray, weights_b: np.ndarray,
               least: float = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Weight of what each vector links with, and the first vector of its group, for the vectors of ``a``, then ``b``.

    Without ``b`` the vectors of ``a`` are compared with each other.
    """
    alone = b is None
    b = a if alone else b
    unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    (q_a, step_a, lost_a), (q_b, step_b, lost_b) = quantised(unit_a), quantised(unit_b)
    kind = np.float32 if a.shape[1] <= EXACT_WIDTH else np.float64
    q_a, columns = q_a.astype(kind), q_b.astype(kind).T * step_b.astype(kind)
    # |cosine - product| <= lost_a + lost_b + lost_a * lost_b
    most = lost_b.max()
    doubt = lost_a + most + lost_a * most + SLACK
    shift = 0 if alone else len(a)
    parent = np.arange(len(a) + (0 if alone else len(b)))
    links = np.zeros(len(parent), np.int64)
    for start in range(0, len(a), ROWS):
        part = slice(start, start + ROWS)
        products = q_a[part] @ columns
        linked = products >= ((least + doubt[part]) / step_a[part]).astype(kind)[:, None]
        row, at = np.nonzero((products >= ((least - doubt[part]) / step_a[part]).astype(kind)[:, None]) & ~linked)
        for i in range(0, len(row), 1 << 16):
            r, c = row[i:i + (1 << 16)], at[i:i + (1 << 16)]
            x, y = a[start + r], b[c]
            linked[r, c] = (x * y).sum(1) >= least * np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
        if alone:
            own = np.arange(len(linked))
            linked[own, start + own] = False
        hits = np.flatnonzero(linked.any(1))
        links[start + hits] += linked[hits] @ weights_b
        if not alone:
            links[shift:] += weights_a[start + hits] @ linked[hits]
        for r in hits:
            roots = _roots(parent, np.append(np.flatnonzero(linked[r]) + shift, start + r))
            parent[roots] = roots[0]
    while (parent[parent] != parent).any():
        parent = parent[parent]
    return links, parent


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


FOUND = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("first", pa.int64())])


def _link_group(table: pa.Table) -> pa.Table:
    """``id, links, first`` of the vectors that link with another in the group's two tiles."""
    table = table.sort_by("id")
    tiles = table.column("tile").to_numpy()
    ids, weights = table.column("id").to_numpy(), table.column("weight").to_numpy()
    here = [np.flatnonzero(tiles == t) for t in np.unique(tiles)]
    same = table.column("alone")[0].as_py()
    if len(here) < 2 and not same:
        return FOUND.empty_table()
    x = [_vectors(table.column("vector").take(pa.array(rows))) for rows in here]
    links, first = link_tiles(x[0], None if same else x[1], weights[here[0]], weights[here[-1]])
    ids = ids[np.concatenate(here)]
    found = np.flatnonzero(links)
    return pa.table([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[first[found]])], FOUND)


def _distinct(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each vector once, as ``vector, id, weight``, and for every row (``vec_id``) the ``id`` and weight of its vector.

    Copies are counted in shares first, so that no task holds all rows of a frequent vector.
    """
    share = F.pmod(F.xxhash64("vec_id"), F.lit(SHARES)).alias("share")
    parts = rows.groupBy("vector", share).agg(F.min("vec_id").alias("least"), F.count("*").alias("n"))
    whole = parts.groupBy("vector").agg(F.min("least").alias("id"), F.sum("n").alias("weight"))
    named = parts.select("vector", "share").join(whole, "vector")
    return whole, rows.withColumn("share", share).join(named, ["vector", "share"]).select("vec_id", "id", "weight")


def near_copies(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Vectors link from a cosine of ``LEAST``, computed in double precision.
    Null, empty and zero vectors, vectors with a null or non-finite component
    and rows without an id link with nothing; so do vectors of different
    lengths.  Rows that repeat an id count as vectors of their own but share
    one place in the components.  The work grows with the square of the
    number of different vectors: no link is missed, whatever their directions.
    """
    folder = run_folder(vectors.sparkSession, "vector-copies")
    usable = F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.filter(usable).select("vec_id", F.col("embedding").alias("vector"))
    whole, named = _distinct(rows)
    whole = stored(whole.withColumn("width", F.size("vector")), f"{folder}/distinct")
    sizes = stored(whole.groupBy("width").agg(F.greatest(F.lit(TILES), F.ceil(F.count("*") / TILE)).cast("int").alias("tiles")), f"{folder}/tiles")
    tile, other = F.col("tile"), F.col("other")
    dealt = (whole.join(sizes, "width").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("width", F.least(tile, other).alias("a"), F.greatest(tile, other).alias("b"), (tile == other).alias("alone"),
                     "tile", "id", "weight", "vector"))
    found = stored(dealt.groupBy("width", "a", "b").applyInArrow(_link_group, "id bigint, links bigint, first bigint"), f"{folder}/links")
    groups = connected(found.select(F.col("id").alias("a"), F.col("first").alias("b")), folder)
    placed = stored(found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, F.col("id") == F.col("node"), "left")
                    .select("id", "links", F.coalesce("component", "id").alias("component")), f"{folder}/placed")
    members = named.join(placed, "id", "left").select(
        "vec_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    rest = vectors.filter(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(rest).select("*", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
