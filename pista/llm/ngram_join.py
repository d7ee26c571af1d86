"""Exact Jaccard join of documents on word 5-grams, by blocked sparse products.

The document by n-gram matrix is cut into column blocks.  A block counts in
how many documents each of its n-grams stands and sends the shared ones back
to their documents.  An n-gram that no other document has can't add to an
overlap, so a document needs a partner only if its shared n-grams reach the
least overlap that its size allows; most documents end there.  For the others,
two linked documents must meet in the rarest n-grams of both (the prefix that
the size bound leaves), which splits them into small groups.  Within a group,
products of rows with the remaining matrix give the overlap counts.  A row
that links takes its partners out of the matrix, so a large group of near
copies costs a few products, not one for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pista.llm.components import connected
from pista.llm.text import run_folder, stored

SHINGLE = 5
#: Two documents link when 100 times their overlap is at least this many times their union.
PERCENT = 75
#: Bytes of text whose n-grams are sent off together.
SLAB = 1_000_000
#: Bytes of text whose n-grams one column block should hold at most, and the fewest blocks (as a power of 2).
COLUMN_TEXT, LEAST_BITS = 1 << 27, 9
#: N-grams of the documents that one task compares.
BLOCK = 1_500_000

WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, SHINGLE, np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


#: A value for each byte, the same for a letter A-Z and its small form; 0 for ASCII white space.
LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
LETTERS[65:91] = LETTERS[97:123]
LETTERS[[9, 10, 11, 12, 13, 32]] = 0
BASE = 0x5851F42D4C957F2D


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2 to the 64."""
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


def _mixed(x: np.ndarray, shift: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(shift))) * MIX
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, ends: np.ndarray, rise: np.ndarray, fall: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of several texts, and where each text's words end.

    ``data`` holds the texts' bytes end to end, ``ends`` the texts' bounds from
    0 on.  A word is a polynomial in its letters; ``rise`` and ``fall`` are the
    powers of its base and of the base's inverse.
    """
    values = LETTERS[data]
    inside = np.concatenate([[False], values != 0, [False]])
    bounds = np.zeros(len(inside), bool)
    bounds[ends] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | bounds[:-1]))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | bounds[:-1]))
    total = np.concatenate([[np.uint64(0)], np.cumsum(values * rise[:len(values)], dtype=np.uint64)])
    return _mixed((total[stops] - total[starts]) * fall[starts], 31), np.searchsorted(starts, ends)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of the 5-word runs of a text; of the whole text if it has fewer words."""
    n = len(words)
    if n < SHINGLE:
        return _mixed((words * WEIGHTS[:n]).sum(keepdims=True) + np.uint64(n), 29) if n else words
    total = np.zeros(n - SHINGLE + 1, np.uint64)
    for j in range(SHINGLE):
        total += words[j:n - SHINGLE + 1 + j] * WEIGHTS[j]
    return np.unique(_mixed(total, 29))


def _send(batches, parts: int):
    """Rows ``part, batch, ids, sizes, keys, counts, ngrams``: a slab's documents, and its n-grams by column block."""
    made = 0
    shift = np.uint64(64 - (parts.bit_length() - 1))
    rise, fall = (_powers(b, 2 * SLAB) for b in (BASE, pow(BASE, -1, 1 << 64)))
    for rows in batches:
        ids, texts = rows.column(0), rows.column(1).cast(pa.large_binary())
        limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(ids):
            stop = max(at + 1, int(np.searchsorted(limits, limits[at] + SLAB, "right")) - 1)
            if limits[stop] - limits[at] > len(rise):
                rise, fall = (_powers(b, int(limits[stop] - limits[at])) for b in (BASE, pow(BASE, -1, 1 << 64)))
            flat, ends = word_hashes(data[limits[at]:limits[stop]], limits[at:stop + 1] - limits[at], rise, fall)
            sets = [shingle_set(flat[a:b]) for a, b in zip(ends, ends[1:])]
            batch = (TaskContext.get().partitionId() << 24) + made
            made += 1
            sizes = np.array(list(map(len, sets)), np.int64)
            keys = np.array([[_mixed(s, k).sum(dtype=np.uint64) for k in (27, 31)] for s in sets], np.uint64)
            all_grams = np.concatenate(sets)
            part = (all_grams >> shift).astype(np.int64)
            owner = np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            full = np.flatnonzero(np.diff(bounds))
            low, owner = (all_grams & np.uint64(0xFFFFFFFF)).astype(np.uint32)[order], owner[order].astype(np.uint32)
            cuts = [(bounds[p], bounds[p + 1]) for p in full]
            whose = [np.unique(owner[a:b], return_counts=True) for a, b in cuts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1 - batch % parts, *full.tolist()], pa.int32()), pa.array([batch] * (len(full) + 1), pa.int64()),
                 pa.array([ids.slice(at, len(sets)).to_pylist(), *[None] * len(full)], pa.list_(pa.int64())),
                 pa.array([sizes.tobytes(), *(o.astype(np.uint32).tobytes() for o, _ in whose)], pa.binary()),
                 pa.array([keys.tobytes(), *(c.astype(np.uint32).tobytes() for _, c in whose)], pa.binary()),
                 pa.array([b"", *(low[a:b].tobytes() for a, b in cuts)], pa.binary()),
                 pa.array([b""] * (len(full) + 1), pa.binary())],
                ["part", "batch", "ids", "owners", "counts", "ngrams", "levels"])
            at += len(sets)


SENT = "part int, batch bigint, ids array<bigint>, owners binary, counts binary, ngrams binary, levels binary"


def _keep_shared(table: pa.Table) -> pa.Table:
    """Of a column block, the n-grams that stand in several documents, each with the size class of its count."""
    part = table.column("part")[0].as_py()
    if part < 0:
        return table
    grams = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("ngrams")]
    _, which, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    level = np.minimum(255, 8 * np.log2(times)).astype(np.uint8)[which]
    shared, at, out = times[which] > 1, 0, []
    for i, own in enumerate(grams):
        here, levels = shared[at:at + len(own)], level[at:at + len(own)]
        at += len(own)
        if here.any():
            counts = np.frombuffer(table.column("counts")[i].as_py(), np.uint32)
            kept = np.add.reduceat(here, (np.cumsum(counts) - counts).astype(np.int64), dtype=np.uint32)
            out.append((part, table.column("batch")[i].as_py(), None, table.column("owners")[i].as_py(), kept.tobytes(),
                        own[here].tobytes(), levels[here].tobytes()))
    return pa.Table.from_arrays([pa.array([r[k] for r in out], table.schema.field(k).type) for k in range(7)], table.column_names)


ROWS = pa.schema([("row_id", pa.int64()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key_a", pa.int64()),
                  ("key_b", pa.int64()), ("lead", pa.int32()), ("ngrams", pa.list_(pa.int64()))])
ROWS_DDL = "row_id bigint, doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, lead int, ngrams array<bigint>"


def _gather(table: pa.Table) -> pa.Table:
    """A slab's documents with their shared n-grams, rarest first, if these can make up a link."""
    own = np.array(table.column("part").to_pylist())
    head = int(np.flatnonzero(own < 0)[0])
    ids = table.column("ids")[head].as_py()
    sizes = np.frombuffer(table.column("owners")[head].as_py(), np.int64)
    keys = np.frombuffer(table.column("counts")[head].as_py(), np.int64).reshape(-1, 2)
    read = lambda name, kind: [np.frombuffer(table.column(name)[int(i)].as_py(), kind) for i in np.flatnonzero(own >= 0)]
    grams, levels = read("ngrams", np.uint32), read("levels", np.uint8)
    owners = [np.repeat(o, c) for o, c in zip(read("owners", np.uint32), read("counts", np.uint32))]
    lists: list = [None] * len(ids)
    lead = np.zeros(len(ids), np.int64)
    if grams:
        full = np.concatenate([(np.int64(p) << 32) | g.astype(np.int64) for p, g in zip(own[own >= 0], grams)])
        owner, level = np.concatenate(owners), np.concatenate(levels)
        shared = np.bincount(owner, minlength=len(ids))
        least = -(-PERCENT * sizes // 100)
        # Of a set's n-grams, rarest first, all but (least overlap - 1) hold one of any partner's.
        lead = sizes - least + 1 - (sizes - shared)
        order = np.lexsort((full, level, owner))
        ends = np.cumsum(shared)
        full = full[order]
        for i in np.flatnonzero((lead > 0) & (shared > 0)):
            lists[i] = full[ends[i] - shared[i]:ends[i]]
    base = table.column("batch")[0].as_py() << 20
    return pa.Table.from_arrays(
        [pa.array(base + np.arange(len(ids))), pa.array(ids, pa.int64()), pa.array(sizes), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
         pa.array(np.maximum(lead, 0).astype(np.int32)), pa.array(lists, pa.list_(pa.int64()))], schema=ROWS)


def link_rows(sizes: np.ndarray, grams: list[np.ndarray]) -> np.ndarray:
    """For each row the first row of its component under links; rows are ordered by size.

    Takes a row, multiplies it with the rows not yet placed whose sizes allow a
    link, and goes on from those that link.
    """
    _, flat = np.unique(np.concatenate(grams), return_inverse=True)
    lengths = np.array(list(map(len, grams)))
    ends = np.cumsum(lengths)
    own = [flat[e - n:e] for e, n in zip(ends, lengths)]
    marked = np.zeros(flat.max() + 1, np.int32)
    label = np.full(len(sizes), -1)
    rest, columns, starts, n_rest, free = np.arange(len(sizes)), flat, ends - lengths, sizes, np.ones(len(sizes), bool)
    for seed in range(len(sizes)):
        if label[seed] >= 0:
            continue
        label[seed], queue = seed, [seed]
        free[seed] = False
        while queue:
            i = queue.pop()
            alive = free[rest]
            if 2 * alive.sum() < len(rest):
                rest = rest[alive]
                if not len(rest):
                    break
                columns = np.concatenate([own[r] for r in rest])
                n_rest = sizes[rest]
                starts = np.cumsum(lengths[rest]) - lengths[rest]
            a = np.searchsorted(n_rest, -(-PERCENT * sizes[i] // 100))
            b = np.searchsorted(n_rest, 100 * sizes[i] // PERCENT, "right")
            if a >= b:
                continue
            marked[own[i]] = 1
            stop = starts[b] if b < len(starts) else len(columns)
            overlap = np.add.reduceat(marked[columns[starts[a]:stop]], starts[a:b] - starts[a])
            marked[own[i]] = 0
            linked = rest[a:b][(100 * overlap >= PERCENT * (sizes[i] + n_rest[a:b] - overlap)) & free[rest[a:b]]]
            label[linked], free[linked] = seed, False
            queue += linked.tolist()
    return label


def _link_block(table: pa.Table) -> pa.Table:
    """``a, b``: each document of the block's groups and the one that stands for its component."""
    groups, nodes, sizes = (table.column(c).to_numpy() for c in ("group", "node", "n_shingles"))
    order = np.lexsort((nodes, sizes, groups))
    cuts = np.flatnonzero(np.diff(groups[order])) + 1
    grams = table.column("ngrams").combine_chunks()
    ends, flat = grams.offsets.to_numpy(), grams.values.to_numpy()
    a, b = [], []
    for rows in np.split(order, cuts):
        label = link_rows(sizes[rows], [flat[ends[r]:ends[r + 1]] for r in rows])
        a.append(nodes[rows])
        b.append(nodes[rows][label])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document of ``doc_id, text``.

    A document's component holds what it reaches by links; its id is the
    smallest ``doc_id`` in it.  A text without words has no shingles and no
    links.  Rows that repeat a ``doc_id`` are documents of their own.  ``docs``
    should be a table as read from files, whose rows come in the same order
    each time.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ngram-join")
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts = 1 << max(LEAST_BITS, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length(), (size // COLUMN_TEXT).bit_length())
    sent = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(lambda b: _send(b, parts), SENT)
    shared = sent.groupBy("part").applyInArrow(_keep_shared, SENT)
    rows = stored(shared.groupBy("batch").applyInArrow(_gather, ROWS_DDL), f"{folder}/rows")

    # Documents with equal sets are one node from here on.
    nodes = stored(rows.filter("ngrams is not null").groupBy("key_a", "key_b")
                   .agg(F.min("row_id").alias("node"), F.min("doc_id").alias("least_id")), f"{folder}/nodes")
    sets = stored(rows.filter("ngrams is not null").join(nodes.select("node"), F.col("row_id") == F.col("node"))
                  .select("node", "n_shingles", "lead", "ngrams"), f"{folder}/sets")
    leads = sets.select("node", F.explode(F.slice("ngrams", 1, F.col("lead"))).alias("ngram"))
    meeting = (leads.groupBy("ngram").agg(F.min("node").alias("b"), F.max("node").alias("last")).filter("b <> last")
               .join(leads, "ngram").select(F.col("node").alias("a"), "b"))
    groups = connected(meeting, f"{folder}/groups")
    linked = connected(_links(sets.join(groups, "node"), folder), f"{folder}/links")

    least = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = stored(least.join(least.groupBy("component").agg(F.min("least_id").alias("component_id")), "component")
                   .select("key_a", "key_b", "component_id"), f"{folder}/named")
    return (rows.drop("ngrams").join(named, ["key_a", "key_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _links(members: DataFrame, folder: str) -> DataFrame:
    """Links within each group, as pairs of a document and its component's first.

    Groups above ``BLOCK`` n-grams are cut in pieces and every two pieces meet
    in a task; small groups share one.
    """
    weights = stored(members.groupBy("component").agg(F.sum(F.size("ngrams")).alias("weight")), f"{folder}/weights")
    tasks = int((weights.agg(F.sum("weight")).first()[0] or 0) // BLOCK) + 1
    cut = F.ceil(2 * F.col("weight") / BLOCK)
    pieces = weights.select("component", F.when(F.col("weight") > BLOCK, cut).otherwise(1).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("node"), F.col("pieces"))
    dealt = (members.join(pieces, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .withColumn("group", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))))
    task = F.when(F.col("pieces") > 1, F.col("group")).otherwise(F.pmod("group", F.lit(4 * tasks)))
    return (dealt.select(task.alias("task"), "group", "node", "n_shingles", "ngrams")
            .groupBy("task").applyInArrow(_link_block, "a bigint, b bigint"))


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``; all columns stay."""
    extra = stored(similar_documents(docs).filter("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")),
                   f"{run_folder(docs.sparkSession, 'ngram-join')}/dropped")
    return docs.join(extra, docs["doc_id"] == F.col("_dropped"), "left_anti")
