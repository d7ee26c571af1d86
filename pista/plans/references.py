"""References between tables found in the data alone: columns whose values occur in another table's key.

Every whole-number and text column is reduced to its distinct values with
their counts, in one scan per table.  A column without nulls and without
repeated values is a key.  Columns meet keys value by value, so each value
costs as many rows as there are columns that hold it, however often it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from pista.functions import ci_key
from pista.plans.sqltext import key_sql
from pista.specs import STORED, TABLES


def column_values(tables: dict[str, DataFrame], kind: type, value) -> DataFrame | None:
    """``tabla, columna, valor, n`` for every distinct value, null included, of the columns of one kind of type."""
    frames = []
    for name, df in tables.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, kind)]
        if columns:
            cells = F.explode(F.array(*(F.struct(F.lit(c).alias("columna"), value(c).alias("valor")) for c in columns)))
            frames.append(df.select(cells.alias("c")).groupBy("c.columna", "c.valor").agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit(name).alias("tabla"), "columna", "valor", "n"))
    return reduce(DataFrame.unionByName, frames) if frames else None


def _found(values: DataFrame) -> DataFrame:
    column = ["tabla", "columna"]
    sizes = values.groupBy(*column).agg(F.sum(F.when(F.col("valor").isNotNull(), F.col("n"))).alias("filas"), F.max("n").alias("_most"),
                                        F.count_if(F.col("valor").isNull()).alias("_nulls"))
    # One row per column of the tables.
    keys = sizes.filter("_most = 1 and _nulls = 0").select(*column)
    keyed = values.join(F.broadcast(keys), column).select(F.col("tabla").alias("tabla_referenciada"), F.col("columna").alias("columna_referenciada"), "valor")
    pair = [*column, "tabla_referenciada", "columna_referenciada"]
    met = (values.join(keyed, "valor").filter("tabla <> tabla_referenciada").groupBy(*pair)
           .agg(F.sum("n").alias("_met"), F.count(F.lit(1)).alias("usadas")))
    return met.join(F.broadcast(sizes), column).select(*pair, "filas", (F.col("filas") - F.col("_met")).alias("huerfanas"), "usadas")


def find_references(tables: dict[str, DataFrame], persist) -> DataFrame:
    """One row per column and key of another table, both numbers or both texts, that share a value.

    ``filas`` counts the column's rows with a value, ``huerfanas`` those whose
    value the key lacks, ``usadas`` the key's values that occur in the column.
    Texts are equal when they differ only in case, accents or trailing spaces.
    ``persist`` (frame, label) -> frame writes the values once.
    """
    numbers = column_values(tables, IntegralType, lambda c: F.col(c).cast("bigint"))
    texts = column_values(tables, StringType, ci_key)
    return reduce(DataFrame.unionByName, [_found(persist(v, label)) for v, label in ((numbers, "numeros"), (texts, "textos")) if v is not None])


def _find_references_sql() -> str:
    columns = [(t, c.name, c.dtype == "string") for t in STORED for c in TABLES[t].columns if c.dtype in ("bigint", "int", "string")]
    values = {text: " UNION ALL ".join(
        f"SELECT '{t}' AS t, '{c}' AS c, {key_sql(c) if text else f'CAST({c} AS BIGINT)'} AS v FROM {t}" for t, c, kind in columns if kind == text)
        for text in (False, True)}
    parts = [f"""
(WITH a AS ({values[text]}),
k AS (SELECT t, c FROM a GROUP BY t, c HAVING COUNT(*) = COUNT(DISTINCT v)),
kv AS (SELECT a.* FROM a JOIN k USING (t, c)), n AS (SELECT t, c, COUNT(v) AS n FROM a GROUP BY t, c)
SELECT a.t, a.c, kv.t, kv.c, n.n, n.n - COUNT(*), COUNT(DISTINCT a.v)
FROM a JOIN kv ON a.v = kv.v AND a.t <> kv.t JOIN n ON n.t = a.t AND n.c = a.c GROUP BY a.t, a.c, kv.t, kv.c, n.n)""" for text in (False, True)]
    return " UNION ALL ".join(parts)


FIND_REFERENCES_SQL = _find_references_sql()
