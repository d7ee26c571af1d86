"""What changed between two versions of a table, whatever the order of their rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one version holds more often than the other, with ``veces``: how many more (after) or fewer."""
    columns = before.columns
    both = before.withColumn("veces", F.lit(-1)).unionByName(after.select(*columns).withColumn("veces", F.lit(1)))
    return both.groupBy(*columns).agg(F.sum("veces").alias("veces")).filter("veces <> 0")


def changes(before: dict[str, DataFrame], after: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """``tabla, agregadas, modificadas, eliminadas`` of every table that changed; rows are matched by ``key``."""
    frames = []
    for name, old in before.items():
        gained, lost = (F.sum(F.greatest(sign * F.col("veces"), F.lit(0))) for sign in (1, -1))
        ids = changed_rows(old, after[name]).groupBy(key).agg(gained.alias("g"), lost.alias("l"))
        both = F.least("g", "l")
        frames.append(ids.agg(F.sum(F.col("g") - both).alias("agregadas"), F.sum(both).alias("modificadas"), F.sum(F.col("l") - both).alias("eliminadas"))
                      .select(F.lit(name).alias("tabla"), "agregadas", "modificadas", "eliminadas").filter("agregadas is not null"))
    return reduce(DataFrame.unionByName, frames)
