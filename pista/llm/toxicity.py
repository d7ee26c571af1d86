"""Toxicity by class-conditional Kneser-Ney models of words and word pairs.

Each class, toxic and ordinary, has a model of its own.  As Kneser-Ney does,
it counts the surroundings in which a word or a pair of neighbouring words was
seen and not its occurrences, so a passage copied many times counts once.  A
fixed discount comes off every count.  What it frees in a class is shared out:
for a word by counts that both classes share, for a pair by what its class
makes of the second word.  So a rare expression says no more than its parts.

Texts are compared word by word, each after the one before it: the difference
of its two log-likelihoods doesn't depend on how long the text is.  A text is
as toxic as its most toxic word.  Both models learn from every labelled
document outside the held-out fold.  Tasks hold only the expressions that can
raise a score, so texts are scored where they are read.  In scripts without
spaces every character is a word.
"""

from __future__ import annotations

import functools
import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pista.llm.text import fold, run_folder, stored

#: Surroundings taken off each class's count of an expression; so many say nothing.
DISCOUNT = 2.0
#: Weight of a missed toxic document against an ordinary one taken as toxic when the threshold is chosen.
MISSED = 0.25

#: Code points of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
            (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
#: Labels up to this number are sent to every task; more meet their texts in a shuffle.
HELD_LABELS = 10_000_000
#: Expressions that a task gathers before it sends them on, and bytes of text whose expressions are counted together.
GATHERED, COUNTED_TEXT = 1 << 20, 4 << 20
BASE, MIX = np.uint64(0x5851F42D4C957F2D), np.uint64(0x9E3779B97F4A7C15)
#: Bits that the hash of a pair's second word goes without.
LAST_CUT = np.uint64(24)
#: Stand for the words before a text's first and after its last.
EDGES = np.array([1, 2], np.uint64)


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """A value for each code point, 0 if it is no letter or mark, and whether it is a word of its own."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 0x110000, np.uint64)
    values[[unicodedata.category(chr(c))[0] not in "LM" for c in range(0x110000)]] = 0
    alone = np.zeros(0x110000, bool)
    for a, b in UNSPACED:
        alone[a:b + 1] = True
    return values, alone


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words in order, whatever their case."""
    letters, single = _letters()
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    values = letters[points]
    kept = np.flatnonzero(values)
    if not len(kept):
        return np.zeros(0, np.uint64)
    alone = single[points[kept]]
    first = np.ones(len(kept), bool)
    first[1:] = (np.diff(kept) > 1) | alone[1:] | alone[:-1]
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(kept))
    powers = np.multiply.accumulate(np.full(lengths.max(), BASE))
    return _mixed(np.add.reduceat(values[kept] * powers[np.arange(len(kept)) - np.repeat(starts, lengths)], starts))


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of every two neighbouring words."""
    return _mixed(words[:-1] * BASE + words[1:])


def expressions(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's words and then of its pairs, hashes of the two words around each, and the second words of pairs, 0 for words.

    Second words are given by the highest bits of their hashes, enough to find them again.
    """
    words = word_hashes(text)
    padded = np.concatenate([EDGES[:1], words, EDGES[1:]])
    pairs = pair_hashes(words)
    around = [_mixed(padded[:len(k)] * BASE + padded[len(padded) - len(k):]) for k in (words, pairs)]
    return np.append(words, pairs), np.concatenate(around), np.append(np.zeros_like(words), words[1:] >> LAST_CUT)


class Model(NamedTuple):
    """Sorted expressions that tell the classes apart, and their differences of log-likelihoods, toxic less ordinary.

    The columns of ``ratios`` are the difference from all counts, with one
    ordinary document less, and with one toxic document less.  The last two
    judge a labelled document by the others alone.
    """

    keys: np.ndarray
    ratios: np.ndarray

    def _differences(self, hashes: np.ndarray, column: int, unknown: np.ndarray | float) -> np.ndarray:
        found = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        return np.where(self.keys[at] == found, self.ratios[at, column], unknown)

    def score(self, text: str | None, column: int = 0) -> float:
        """The largest difference of a text's words, each by the pair it ends if that is known; 0 if none speaks for the toxic class."""
        words = word_hashes(text)
        if not len(words) or not len(self.keys):
            return 0.0
        each = self._differences(words, column, 0.0)
        each[1:] = self._differences(pair_hashes(words), column, each[1:])
        return max(0.0, float(each.max()))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of every labelled document outside the held-out fold.

    A document with several labels is toxic if one of them says so.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id")) != 0)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Ids that every task can hold spare the texts a shuffle.
    return docs.join(F.broadcast(known) if labels.count() <= HELD_LABELS else known, "doc_id").select("text", "toxic")


def _packed(x: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all their second ones and so on: what small numbers leave at 0 compresses well."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _unpacked(data: pa.BinaryScalar, dtype: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _firsts(x: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    return np.append(True, x[1:] != x[:-1])[:len(x)]


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct expressions in order, their last words, where each one's surroundings start, and the distinct surroundings.

    Empties ``columns``, which are expressions, last words and surroundings.
    """
    around, last, keys = columns.pop(), columns.pop(), columns.pop()
    order = np.lexsort((around, keys))
    keys = keys[order]
    new = _firsts(keys)
    keys, last = keys[new], last[order[new]]
    around = around[order]
    kept = new | _firsts(around)
    return keys, last, np.flatnonzero(new[kept]), around[kept]


def count_surroundings(learned: DataFrame) -> DataFrame:
    """``key, last, t, o``: in how many surroundings toxic and ordinary documents hold each expression.

    ``last`` tells the second word of a pair and is 0 for a word.  A document adds
    only one of the surroundings in which it holds an expression, that with the
    smallest hash, so one that repeats it often doesn't outweigh the others.
    """
    size = learned.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    bits = (size // COUNTED_TEXT).bit_length() + 3

    def send(parts):
        columns = [np.concatenate(c) for c in zip(*parts)]
        # Memory is given back as soon as it has served.
        parts.clear()
        keys, last, starts, around = _distinct(columns)
        ends = np.append(starts[1:], len(around))
        cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        rows = [(part, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(last[a:b]), _packed((ends - starts)[a:b]),
                 around[starts[a]:ends[b - 1]].tobytes()) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "keys", "last", "sizes", "around"])

    def spread(batches):
        parts, gathered = [], 0
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                keys, around, last = expressions(text.as_py())
                order = np.argsort(around)
                at = order[np.unique(keys[order], return_index=True)[1]]
                # The lowest bit tells the class.
                parts.append((keys[at], last[at], (around[at].astype(np.uint32) & np.uint32(0xFFFFFFFE)) | np.uint32(toxic.as_py() == 1)))
                gathered += len(at)
                if gathered >= GATHERED:
                    yield send(parts)
                    gathered = 0
        if gathered:
            yield send(parts)

    def count(rows: pa.Table) -> pa.Table:
        parts = []
        for keys, last, sizes, around in zip(*(rows.column(c) for c in ("keys", "last", "sizes", "around"))):
            sizes = _unpacked(sizes, np.int64)
            parts.append((np.repeat(np.cumsum(_unpacked(keys, np.uint64)), sizes), np.repeat(_unpacked(last, np.uint64), sizes),
                          np.frombuffer(around.as_buffer(), np.uint32)))
        keys, last, starts, around = _distinct([np.concatenate(c) for c in zip(*parts)])
        toxic = np.add.reduceat((around & np.uint32(1)).astype(np.float64), starts)
        return pa.table({"key": keys.view(np.int64), "last": last.view(np.int64), "t": toxic, "o": np.diff(starts, append=len(around)) - toxic})

    sent = learned.select("text", "toxic").mapInArrow(spread, "part bigint, keys binary, last binary, sizes binary, around binary")
    return sent.groupBy("part").applyInArrow(count, "key bigint, last bigint, t double, o double")


#: The counts that give each column of a model's ratios, toxic and ordinary.
COUNTS = (("t", "o"), ("t", "greatest(o - 1, 0)"), ("greatest(t - 1, 0)", "o"))


def _preferences(totals: dict, backoff: list[tuple[Column, Column]]) -> list[tuple[Column, Column]]:
    """How much likelier each class makes an expression than the shared counts do, for each pair of counts.

    ``backoff`` has the same of what the expression backs off to.
    """
    found = []
    for (t, o), lower in zip(COUNTS, backoff):
        t, o = F.expr(t), F.expr(o)
        shared = F.greatest((t / totals["t"] + o / totals["o"]) / 2, F.lit(1e-300))
        found.append(tuple(F.greatest(n - DISCOUNT, F.lit(0.0)) / totals[c] / shared + b * (totals[f"{c}_freed"] / totals[c])
                           for n, c, b in ((t, "t", lower[0]), (o, "o", lower[1]))))
    return found


def learn_model(counts: DataFrame, raising: bool = False) -> Model:
    """The models of both classes as one table of differences.

    ``raising`` leaves out what can't raise a score above 0: words that speak
    for the ordinary class, and such pairs unless their second word alone
    speaks for the toxic one.  Every text scores the same without them.
    """
    # What both classes hold too rarely backs off in both; only the rest is known, and the sums stand for the others.
    known = F.greatest("t", "o") > DISCOUNT
    freed = [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_freed") for c in "to"]
    summed = stored(counts.groupBy((F.col("last") != 0).alias("pair"), F.when(known, F.col("key")).alias("key"), F.when(known, F.col("last")).alias("last"))
                    .agg(F.sum("t").alias("t"), F.sum("o").alias("o"), *freed), f"{run_folder(counts.sparkSession, 'toxicity')}/counts")
    levels = summed.groupBy("pair").agg(*(F.sum(c).alias(c) for c in ("t", "o", "t_freed", "o_freed")))
    totals = {r["pair"]: r.asDict() for r in levels.collect()}
    if not totals or not totals[False]["t"] or not totals[False]["o"]:
        return Model(np.zeros(0, np.int64), np.zeros((0, 3)))
    known = summed.filter("key is not null")
    names = [(f"t{i}", f"o{i}") for i in range(len(COUNTS))]

    def unknown(level: dict) -> float:
        return float(np.log(level["t_freed"] / level["t"]) - np.log(level["o_freed"] / level["o"]))

    def preferred(df: DataFrame, level: dict, backoff: list[tuple[Column, Column]], *more: str) -> DataFrame:
        return df.select("key", *more, *(c.alias(n) for pair, both in zip(names, _preferences(level, backoff)) for n, c in zip(pair, both)))

    def differences(base: float) -> list[Column]:
        return [(F.log(F.col(t) / F.col(o)) - F.lit(base)).alias(str(i)) for i, (t, o) in enumerate(names)]

    words = preferred(known.filter("last = 0"), totals[False], [(F.lit(1.0), F.lit(1.0))] * len(COUNTS))
    words = words.select("*", F.greatest(*differences(unknown(totals[False]))).alias("most"))
    parts = [words.filter("most > 0" if raising else "true").select("key", *differences(unknown(totals[False])))]
    if True in totals and totals[True]["t"] and totals[True]["o"]:
        # Both words of a known pair are known, too.
        lower = words.select(F.shiftrightunsigned("key", int(LAST_CUT)).alias("last"), "most", *(F.col(n).alias(f"{n}_word") for pair in names for n in pair))
        pairs = preferred(known.filter("last <> 0").join(lower, "last"), totals[True], [(F.col(f"{t}_word"), F.col(f"{o}_word")) for t, o in names], "most")
        own = differences(unknown(totals[False]) + unknown(totals[True]))
        parts.append(pairs.filter(F.greatest("most", *own) > 0 if raising else F.lit(True)).select("key", *own))
    table = pd.concat([p.toPandas() for p in parts]).sort_values("key")
    return Model(table["key"].to_numpy(np.int64), table[[*"012"]].to_numpy(np.float64))


def _scored(docs: DataFrame, model: Model, kept: list[str], column: str | None = None) -> DataFrame:
    """The ``kept`` columns and ``excess``, the score of the text; ``column`` tells which ratios judge it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            columns = batch.column("_ratios").to_pylist()
            excess = [shared.value.score(t.as_py(), c) for t, c in zip(batch.column("text"), columns)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(excess, pa.float64())], [*kept, "excess"])

    given = docs.select(*kept, "text", (F.expr(column) if column else F.lit(0)).cast("int").alias("_ratios"))
    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return given.mapInArrow(score, f"{schema}, excess double")


def best_threshold(judged: DataFrame) -> float | None:
    """The excess that best separates the classes by the toxic one's F-measure, midway between two documents; None if nothing does.

    Every document of ``excess, toxic`` counts.  Those within a thousandth
    are taken together, which bounds what is compared at the end.
    """
    steps = judged.groupBy(F.floor(F.col("excess") * 1000).alias("step")).agg(
        F.min("excess").alias("least"), F.max("excess").alias("most"), F.count(F.lit(1)).alias("taken"), F.count_if(F.col("toxic") == 1).alias("hits"))
    table = steps.toPandas().sort_values("step", ascending=False)
    least, most, taken, hits = (table[c].to_numpy(np.float64) for c in ("least", "most", "taken", "hits"))
    if not hits.sum() or not (least > 0).any():
        return None
    measure = np.where(least > 0, hits.cumsum() / (taken.cumsum() + MISSED * hits.sum()), -1)
    best = int(measure.argmax())
    return float(least[best] + (most[best + 1] if best + 1 < len(most) else 0)) / 2


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Learns from all labels outside the held-out fold: their documents give the
    counts and, each judged by the others, the threshold, which becomes score
    0.5.  A score depends on the text alone, so equal texts and repeated rows
    score alike; a document that stands there several times is learned from as
    often.  Null texts and texts without a letter score 0, as does everything
    when a class has no labelled document or nothing tells the classes apart.
    """
    docs, labels = docs.select("doc_id", "text"), labels.select("doc_id", "toxic")
    learned = labelled_documents(docs, labels)
    model = learn_model(count_surroundings(learned), raising=True)
    even = best_threshold(_scored(learned, model, ["toxic"], "if(toxic = 1, 2, 1)"))
    squared = F.pow("excess", F.lit(2.0))
    score = squared / (squared + F.lit(even * even)) if even else F.lit(0.0)
    return _scored(docs, model, ["doc_id"]).select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score"),
                                                   (score >= 0.5).cast("int").alias("predicted"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    # Written first, the ids show the planner their true size, so that texts needn't be shuffled for a few.
    toxic = stored(score_documents(docs, labels).filter("predicted = 1").select(F.col("doc_id").alias("_toxic_id")),
                   f"{run_folder(docs.sparkSession, 'toxicity')}/toxic")
    return docs.join(toxic, docs["doc_id"] == F.col("_toxic_id"), "left_anti")
