"""Splitting the stored tables into rows with sound references and rows without.

Stored references aren't enforced, so a row may name a parent that doesn't
exist.  Such a row is refused, and so is every row that refers to a refused
one, down to the last child.  What stays could be moved into a database that
enforces its references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pista.specs import STORED, TABLES


def mark_refused(rows: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``directa`` (a reference names no stored row) and ``rechazada`` to every row.

    ``parents`` maps a table to its marked rows.  An id that several parent
    rows share is sound when one of them stays.  Null references are no fault.
    """
    missing, refused = [F.lit(False)], [F.lit(False)]
    for i, fk in enumerate(TABLES[name].foreign_keys):
        known = (parents[fk.parent].groupBy(F.col(fk.parent_column).alias(f"_id{i}"))
                 .agg(F.min("rechazada").alias(f"_refused{i}")))
        rows = rows.join(known, F.col(fk.column) == F.col(f"_id{i}"), "left")
        missing.append(F.col(fk.column).isNotNull() & F.col(f"_id{i}").isNull())
        refused.append(F.coalesce(F.col(f"_refused{i}"), F.lit(False)))
    directa = reduce(lambda a, b: a | b, missing)
    return rows.select(*TABLES[name].names, directa.alias("directa"),
                       reduce(lambda a, b: a | b, refused, directa).alias("rechazada"))


def quarantine(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write every table split in two and return ``tabla, id, directa`` of the refused rows.

    ``<out>/<table>/rechazada=false`` holds the rows that stay and
    ``rechazada=true`` the refused ones, with all their values.  Each table is
    written once, and its children are checked against what was written.
    """
    marked: dict[str, DataFrame] = {}
    for name in STORED:  # parents come before their children
        rows = mark_refused(tables[name], name, marked)
        rows.write.partitionBy("rechazada").parquet(f"{out}/{name}")
        marked[name] = rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/{name}")
    return reduce(DataFrame.unionByName, [
        df.filter("rechazada").select(F.lit(name).alias("tabla"), "id", "directa") for name, df in marked.items()])


def _quarantine_sql() -> str:
    steps = []
    for name in STORED:
        keys = TABLES[name].foreign_keys
        lost = " OR ".join(f"(c.{k.column} IS NOT NULL AND c.{k.column} NOT IN (SELECT id FROM {k.parent}))" for k in keys)
        passed = " OR ".join(f"COALESCE(c.{k.column} IN (SELECT id FROM bad_{k.parent}), FALSE)" for k in keys)
        steps.append(f"bad_{name} AS (SELECT id, {lost or 'FALSE'} AS directa FROM {name} c "
                     f"WHERE {lost or 'FALSE'} OR {passed or 'FALSE'})")
    return ("WITH " + ",\n".join(steps) + "\n"
            + "\nUNION ALL ".join(f"SELECT '{name}' AS tabla, id, directa FROM bad_{name}" for name in STORED))


QUARANTINE_BROKEN_REFERENCES_SQL = _quarantine_sql()
