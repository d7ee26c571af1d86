"""Consecutive numbers and running counters in a global order, without one task.

An unpartitioned window would send every row to a single task.  Instead the
order is cut into buckets (ranges of the last order column within the other
order columns), flagged rows are counted per bucket, a running offset is
taken over the small table of bucket counts, and rows are numbered within
their bucket.  A bucket holds at most ``bucket_size`` rows because the last
order column is unique within the other order columns, so no task ever holds
more than one bucket's rows, however skewed the data.  The offsets table has
one row per bucket; the planner broadcasts it when its measured size allows
and joins it by sort-merge otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 18


def running_count(df: DataFrame, flag: Column, order_cols, name: str,
                  bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``name``: how many flagged rows come at or before each row in the order.

    ``order_cols`` is a list of column names; the last one must be integral and
    unique within the others (``ord``, or ``fila`` within ``archivo``).
    """
    order_cols = list(order_cols)
    prefix, last = order_cols[:-1], order_cols[-1]
    b = (df.withColumn("_bk", F.call_function("div", F.col(last), F.lit(bucket_size)))
         .withColumn("_fl", F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("bigint")))
    counts = b.groupBy(*prefix, "_bk").agg(F.sum("_fl").alias("_bn"))
    before = Window.orderBy(*prefix, "_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*prefix, "_bk", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    within = (Window.partitionBy(*prefix, "_bk").orderBy(last)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (b.join(offsets, [*prefix, "_bk"], "left")
            .withColumn(name, (F.col("_off") + F.sum("_fl").over(within)).cast("bigint"))
            .drop("_bk", "_fl", "_off"))


def consecutive_ids(df: DataFrame, flag: Column, order_cols, start, name: str,
                    bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``name``: start + 1, start + 2, ... over the flagged rows in order; null elsewhere."""
    out = running_count(df.withColumn("_take", flag), F.col("_take"), order_cols, "_pos", bucket_size)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (out.withColumn(name, F.when(F.col("_take"), start_col.cast("bigint") + F.col("_pos")))
            .drop("_take", "_pos"))
