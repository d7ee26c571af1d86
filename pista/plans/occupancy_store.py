"""Stored occupancy of all flights, kept by month and refreshed only where tickets moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pista.functions import ci_key, percent_round
from pista.plans.sqltext import pct_sql
from pista.plans.tickets import LOAD_TICKETS_SQL
from pista.plans.views import tickets_per_flight


def occupancy_by_month(vuelo: DataFrame, ticket_aereo: DataFrame) -> DataFrame:
    """``vuelo_id, tickets, porcentaje_ocupacion, mes`` of the given flights."""
    flights = vuelo.select(F.col("id").alias("vuelo_id"), "capacidad_pasajeros", F.trunc("fecha", "month").alias("mes"))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return (flights.join(tickets_per_flight(ticket_aereo), "vuelo_id", "left")
            .select("vuelo_id", n.alias("tickets"), percent_round(n, "capacidad_pasajeros").alias("porcentaje_ocupacion"), "mes"))


def write_months(occupancy: DataFrame, path: str) -> None:
    """Replace the months that ``occupancy`` holds; all others stay as they are."""
    (occupancy.repartition("mes").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mes").parquet(path))


def moved_tickets(before: DataFrame, after: DataFrame, pnrs: DataFrame) -> DataFrame:
    """``vuelo_id, ganados, perdidos`` of every flight that a ticket joined or left; only tickets with these ``pnr`` can have moved."""
    touched = pnrs.select(ci_key("pnr").alias("_k")).distinct()
    old, new = (df.select("id", F.col("vuelo_id").alias(name), ci_key("pnr").alias("_k")).join(touched, "_k", "left_semi").drop("_k")
                for df, name in ((before, "antes"), (after, "ahora")))
    moved = new.join(old, "id", "left").filter(~F.col("antes").eqNullSafe(F.col("ahora")))
    ends = F.explode(F.array(F.struct(F.col("ahora").alias("vuelo_id"), F.lit(1).alias("g"), F.lit(0).alias("p")),
                             F.struct(F.col("antes").alias("vuelo_id"), F.lit(0).alias("g"), F.lit(1).alias("p"))))
    return (moved.select(ends.alias("e")).filter(F.col("e.vuelo_id").isNotNull()).groupBy("e.vuelo_id")
            .agg(F.sum("e.g").alias("ganados"), F.sum("e.p").alias("perdidos")))


def occupancy_changes(vuelo: DataFrame, before: DataFrame, moved: DataFrame) -> DataFrame:
    """Every flight that gained or lost tickets, with its tickets before and after."""
    flights = vuelo.select(F.col("id").alias("vuelo_id"), "capacidad_pasajeros", F.trunc("fecha", "month").alias("mes")).join(moved, "vuelo_id")
    old = tickets_per_flight(before.join(moved.select("vuelo_id"), "vuelo_id", "left_semi"))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    now = n + F.col("ganados") - F.col("perdidos")
    return flights.join(old, "vuelo_id", "left").select(
        "vuelo_id", "mes", n.alias("tickets_antes"), now.alias("tickets_despues"), "ganados", "perdidos",
        percent_round(now, "capacidad_pasajeros").alias("porcentaje_ocupacion"))


OCCUPANCY_CHANGES_SQL = f"""
WITH m(id, pnr, p, vuelo_id, a, e, f, c) AS ({LOAD_TICKETS_SQL}),
x AS (SELECT m.id, m.vuelo_id AS ahora, t.vuelo_id AS antes FROM m LEFT JOIN ticket_aereo t ON t.id = m.id),
g AS (SELECT ahora AS v, COUNT(*) AS n FROM x WHERE ahora IS DISTINCT FROM antes GROUP BY 1),
l AS (SELECT antes AS v, COUNT(*) AS n FROM x WHERE ahora IS DISTINCT FROM antes GROUP BY 1),
b AS (SELECT antes AS v, COUNT(*) AS n FROM x GROUP BY 1), d AS (SELECT ahora AS v, COUNT(*) AS n FROM x GROUP BY 1)
SELECT v.id, CAST(date_trunc('month', v.fecha) AS DATE), COALESCE(b.n, 0), COALESCE(d.n, 0), COALESCE(g.n, 0), COALESCE(l.n, 0),
       {pct_sql('COALESCE(d.n, 0)', 'v.capacidad_pasajeros')}
FROM vuelo v LEFT JOIN g ON g.v = v.id LEFT JOIN l ON l.v = v.id LEFT JOIN b ON b.v = v.id LEFT JOIN d ON d.v = v.id
WHERE g.n > 0 OR l.n > 0
"""
