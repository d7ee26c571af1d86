"""Mixing sources to target weights by repeating or thinning whole documents.

A source's repetition rate is its target over its size.  Each document is
emitted floor(rate) times, plus once more when a draw hashed from its id and
a seed falls below the rate's fraction.  Sources' totals are one small row
each; they are ranked and levelled as a distributed table, so neither many
sources nor one that holds most rows reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pista.llm.text import run_folder, stored, word_count

#: Weights that the sources take in turn, by the code point order of their names, null last.
WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MOST_REPEATS = 3
#: Seeds tried for each source; the one whose mix comes nearest to the target is kept.
SEEDS = 32


def _ranked(sources: DataFrame, folder: str) -> DataFrame:
    """Number the sources from 0 in name order: within range partitions, then by the partitions' offsets."""
    first = F.col("source").isNull()
    rows = stored(sources.repartitionByRange(first.cast("int"), "source").sortWithinPartitions(first, "source")
                  .withColumn("_at", F.monotonically_increasing_id()), f"{folder}/sources")
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (rows.withColumn("_part", part).join(offsets, "_part")
            .withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_before", "_at"))


def source_targets(sizes: DataFrame, folder: str, weights=WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Targets share the whole size by weight.  A target above ``most`` times its
    source's size stops there and its excess is shared out again by weight,
    until none is above: the common level rises in rounds of one small aggregate each.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights) + 1).cast("int"))
    rows = stored(_ranked(totals, folder).withColumn("weight", weight), f"{folder}/weights")
    cap = F.col("source_size") * float(most)
    whole, all_weight = rows.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (whole or 0) / (all_weight or 1)
    while True:
        above = cap <= F.lit(level) * F.col("weight")
        capped, free = rows.agg(F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight")))).first()
        raised = (whole - (capped or 0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return rows.select("source", "source_size", F.least(cap, F.lit(level) * F.col("weight")).alias("target"))


def _draw(key: Column, seed) -> Column:
    """A number from 0 to 1 that depends on the key and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed) if isinstance(seed, int) else seed), 11)
    return bits / F.lit(float(1 << 53))


def mixing_plan(sizes: DataFrame, folder: str) -> DataFrame:
    """``source, source_size, target, rate, seed`` for rows of ``doc_id, source, size``.

    Each source keeps the seed, of ``SEEDS`` candidates, whose extra copies bring its total nearest to the target.
    """
    rates = stored(source_targets(sizes, folder).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), f"{folder}/rates")
    same = sizes["source"].eqNullSafe(rates["source"])
    extra = F.col("rate") - F.floor("rate")
    tried = (sizes.join(rates, same).groupBy(rates["source"])
             .agg(*(F.sum(F.when(_draw(F.col("doc_id"), s) < extra, F.col("size")).otherwise(0)).alias(f"s{s}")
                    for s in range(SEEDS))))
    chosen = tried.select(F.col("source").alias("_source"), F.array(*(f"s{s}" for s in range(SEEDS))).alias("_sums"))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.transform("_sums", lambda x, i: F.struct(F.abs(x - wanted).alias("off"), i.alias("seed"))))
    return stored(rates.join(chosen, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .withColumn("seed", F.coalesce(best["seed"], F.lit(0))).drop("_source", "_sums"), f"{folder}/plan")


def copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    """How often a document is emitted."""
    return (F.floor(rate) + F.when(_draw(doc_id, seed) < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def _sizes(docs: DataFrame, folder: str) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), f"{folder}/sizes")


def mixture_report(docs: DataFrame) -> DataFrame:
    """For every document, the words that the mix takes from it.

    Returns ``doc_id, size, source_size, target, taken``.  A null text has size
    0; a null source is a source of its own, last in order.  Rows that share a
    ``doc_id`` share its draw.  An empty table gives no rows.
    """
    folder = run_folder(docs.sparkSession, "mixture")
    sizes = _sizes(docs, folder)
    plan = mixing_plan(sizes, folder)
    return (sizes.join(plan, sizes["source"].eqNullSafe(plan["source"]))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * copies(F.col("doc_id"), F.col("rate"), F.col("seed"))).alias("taken")))


def mix(docs: DataFrame, numbered: bool = False) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as its source's rate asks, all columns kept.

    If ``numbered``, a column ``copy`` counts a row's repeats from 0.
    """
    folder = run_folder(docs.sparkSession, "mixture")
    plan = (mixing_plan(_sizes(docs, folder), folder)
            .select(F.struct("source", "rate", "seed").alias("_mix")))
    times = copies(docs["doc_id"], F.col("_mix.rate"), F.col("_mix.seed"))
    return (docs.join(plan, docs["source"].eqNullSafe(F.col("_mix.source")))
            .withColumn("_copy", F.explode(F.transform(F.array_repeat(F.lit(0), times), lambda _, i: i)))
            .select(*(docs[c] for c in docs.columns if not numbered or c != "copy"), *([F.col("_copy").alias("copy")] if numbered else [])))
