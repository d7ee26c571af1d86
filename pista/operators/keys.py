"""First row per key, existence checks and largest ids.

First-row-per-key uses an aggregation, so partial aggregation collapses a hot
key on the map side; the winners are then matched back on the row's own
identity (file and row number), which is unique and spreads evenly.

Existence checks look a feed's keys up in a parent table.  The planner and
adaptive execution choose how the two sides meet from their measured sizes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pista.functions import ci_key, simple_key


def text_keys(*texts: DataFrame, persist=None) -> Callable[[DataFrame, str, str], DataFrame]:
    """A function (frame, column, name) that adds ``name``, a plain text that is equal exactly where ``ci_key`` is.

    ``texts`` are frames of one column each, which together hold every text
    that will be keyed.  Plain texts are hashed and sorted much faster than
    collated ones.  Only texts without a ``simple_key`` are looked up by the
    collation, once; ``persist`` (frame) -> frame may write what is found.
    """
    every = reduce(DataFrame.union, texts).toDF("_text").filter(F.col("_text").isNotNull()).withColumn("_simple", simple_key("_text"))
    others = every.filter(F.col("_simple").isNull())
    if others.isEmpty():
        return lambda df, column, name: df.withColumn(name, simple_key(column))
    # Such a text takes the simple key of an equal text or, if there is none, the first text that equals it.
    others = others.select("_text").distinct().withColumn("_class", ci_key("_text"))
    classes = others.groupBy("_class").agg(F.min("_text").alias("_least"))
    simple = (every.filter(F.col("_simple").isNotNull()).select(ci_key("_text").alias("_class"), "_simple")
              .join(classes.select("_class"), "_class", "left_semi").groupBy("_class").agg(F.min("_simple").alias("_simple")))
    found = (others.join(classes, "_class").join(simple, "_class", "left")
             .select("_text", F.coalesce("_simple", "_least").alias("_found")))
    found = found if persist is None else persist(found)

    def add(df: DataFrame, column: str, name: str) -> DataFrame:
        return (df.join(found, F.col(column) == F.col("_text"), "left")
                .withColumn(name, F.coalesce("_found", simple_key(column))).drop("_text", "_found"))
    return add


def first_marks(df: DataFrame, key: Column, order_cols, where: Column | None = None,
                name: str = "_first") -> DataFrame:
    """Add boolean ``name``: true for the first row in order among rows with the same non-null key.

    Rows with a null key, or outside ``where``, get false.
    """
    order_cols = list(order_cols)
    cand = df.filter(key.isNotNull() if where is None else (key.isNotNull() & where))
    firsts = (cand.groupBy(key.alias("_key"))
              .agg(F.min(F.struct(*order_cols)).alias("_m"))
              .select(*[F.col(f"_m.{c}").alias(c) for c in order_cols])
              .withColumn(name, F.lit(True)))
    return (df.join(firsts, order_cols, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def exists_in(df: DataFrame, col: str, keys: DataFrame, key_col: str = "id", name: str | None = None,
              key: Column | None = None, values: DataFrame | None = None) -> DataFrame:
    """Add boolean ``name`` (default ``_has_<col>``): whether the value occurs among the parent keys.

    ``key`` overrides the parent's key expression (for example a collated code);
    ``values`` is a cheaper frame holding the same ``col`` values (such as the
    written, parsed feed), so that ``df`` is not computed twice.
    """
    name = name or f"_has_{col}"
    key = F.col(key_col) if key is None else key
    wanted = (df if values is None else values).select(F.col(col).alias("_kv")).filter(F.col("_kv").isNotNull()).distinct()
    found = keys.select(key.alias("_kv")).join(wanted, "_kv", "left_semi").distinct().withColumn(name, F.lit(True))
    return (df.join(found, F.col(col) == F.col("_kv"), "left").drop("_kv")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def max_value(df: DataFrame, col: str, default: int = 0) -> int:
    """The largest value of a column as a number on the driver (one aggregate row)."""
    v = df.agg(F.max(col)).first()[0]
    return default if v is None else int(v)
