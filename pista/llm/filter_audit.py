"""What each of several document filters removes, in every order in which they may run.

The sets of filters that have run form a lattice: an edge adds one filter to a
set.  What a filter removes depends only on its edge, not on the order that
led there.  So documents are counted once for each combination of filters
that they fail, and each edge's removals follow from those few counts.  The
number of orders through an edge is the number of paths that reach it times
the number that lead on from it; weighted by it, a filter's edges add up to
its Shapley value.  Each order reads its steps from the same edges.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pista.llm.text import WORD, word_count

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = r"[#$%&*|]"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text, never null, fails each filter that looks at the text alone."""
    words = word_count(text)
    distinct = F.size(F.array_distinct(F.regexp_extract_all(text, F.lit(f"({WORD})"))))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {"A": words < LEAST_WORDS,
            "B": 100 * distinct < LEAST_DISTINCT_PERCENT * words,
            "C": 100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
            "D": text.rlike(MARKUP)}


def failures(docs: DataFrame) -> tuple[DataFrame, str]:
    """``doc_id, part, failed``, and the letters of the filters: bit ``i`` of ``failed`` is set where letter ``i`` fails.

    Filter E fails for texts that a document with a smaller id has too.  A
    text's first document is found by the text's digest and met again by its
    own id, so a frequent text never gathers in one task.
    """
    text = F.coalesce("text", F.lit(""))
    tests = text_filters(text)
    letters = "".join(tests) + "E"
    bits = sum((F.when(failed, F.lit(1 << i)).otherwise(0) for i, failed in enumerate(tests.values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), bits.alias("failed"))
    firsts = (docs.select("doc_id", F.sha2(text, 256).alias("digest")).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("first", F.lit(0)))
    again = F.coalesce("first", F.when(F.col("doc_id").isNull(), 0), F.lit(1 << len(tests)))
    return (rows.join(firsts, ["doc_id", "digest"], "left")
            .select("doc_id", "part", (F.col("failed") + again).cast("int").alias("failed"))), letters


def path_counts(filters: int) -> list[tuple[int, int, int]]:
    """``(state, filter, orders)`` for every edge of the lattice: how many orders add the filter to the state.

    A state is a set of filters as bits.  Paths are counted forward from the
    empty set and backward from the full one.
    """
    full = (1 << filters) - 1
    added = {state: [i for i in range(filters) if not state >> i & 1] for state in range(full + 1)}
    reach, leave = {0: 1}, {full: 1}
    for state in range(full + 1):
        for i in added[state]:
            reach[state | 1 << i] = reach.get(state | 1 << i, 0) + reach[state]
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | 1 << i] for i in added[state])
    return [(state, i, reach[state] * leave[state | 1 << i]) for state in added for i in added[state]]


def order_steps(letters: str) -> list[tuple[str, int, int, int]]:
    """``(order, step, state, filter)``: the edges that each order of the filters runs along."""
    out = []
    for order in itertools.permutations(range(len(letters))):
        state = 0
        for step, i in enumerate(order, 1):
            out.append(("".join(letters[k] for k in order), step, state, i))
            state |= 1 << i
    return out


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: what the step keeps, removes and repeats.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality,
    toxic``.  A part holds the documents of one ``lang``; null is the empty
    part, a null text is empty.  A document counts as good or toxic if any of
    its labels says so.  Rows that repeat an id count each, and aren't copies
    of each other.  Documents without an id are never copies.  An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    failed, letters = failures(docs)
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (failed.join(marks, "doc_id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")))
    # From here on there is one row per part and combination of filters.  Edges and steps depend on the number of filters only.
    edges = F.explode(F.array(*(F.struct(F.lit(state).alias("state"), F.lit(i).alias("filter"), F.lit(1 << i).alias("bit"),
                                         F.lit(orders).cast("bigint").alias("orders")) for state, i, orders in path_counts(len(letters)))))
    steps = F.broadcast(spark.createDataFrame(order_steps(letters), "filter_order string, step int, state int, filter int"))

    def total(which: Column, column: str = "n") -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0))

    fails = F.col("failed").bitwiseAND(F.col("bit")) > 0
    passed = F.col("failed").bitwiseAND(F.col("state")) == 0
    removed = (counts.withColumn("edge", edges).select("*", "edge.*").groupBy("part", "state", "filter", "orders")
               .agg(total(passed & ~fails).alias("kept"), total(passed & fails).alias("removed"), total(~passed & fails).alias("redundant"),
                    total(F.col("failed") == F.col("bit")).alias("unique_fails"), total(passed & fails, "good").alias("good_lost"),
                    total(passed & fails, "toxic").alias("toxic_lost")))
    shapley = removed.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return (removed.join(shapley, ["part", "filter"]).join(steps, ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
