"""Bulk boarding of gate scans, with the running boarding counter and audit trail.

A scan boards when its ticket exists, belongs to the scanned flight and the
gate exists.  Ticket status and earlier boardings are not tested, so a repeat
scan boards again.  The counter counts accepted scans in ``ord`` order; it is
computed in ``ord`` buckets (see ``pista.operators.numbering``), so no single
task sees all scans.  Tickets join by sort-merge or broadcast as their
measured size decides; gates are a small dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pista.functions import ci_key
from pista.operators.numbering import DEFAULT_BUCKET, running_count
from pista.plans.sqltext import key_sql

BOARDED = "OK"
AUDIT_WHO = "SISTEMA"
AUDIT_ACTION = "INSERT"
AUDIT_TEXT = "Embarque procesado. Total: "


def scan_checks(escaneo: DataFrame, ticket_aereo: DataFrame, puerta: DataFrame) -> DataFrame:
    """Every scan with motivo (null when accepted), tested in order: ticket, flight, gate."""
    tickets = ticket_aereo.select(F.col("id").alias("_tid"), F.col("vuelo_id").alias("_tvuelo"))
    gates = puerta.select(F.col("id").alias("_gid"))
    s = (escaneo.join(tickets, F.col("ticket_id") == F.col("_tid"), "left")
         .join(gates, F.col("puerta_id") == F.col("_gid"), "left"))
    motivo = (F.when(F.col("ticket_id").isNull() | F.col("_tid").isNull(), F.lit("ticket_desconocido"))
              .when(~F.col("_tvuelo").eqNullSafe(F.col("vuelo_id")), F.lit("vuelo_distinto"))
              .when(F.col("_gid").isNull(), F.lit("puerta_desconocida")))
    return s.withColumn("motivo", motivo).drop("_tid", "_tvuelo", "_gid")


def _counted(escaneo: DataFrame, ticket_aereo: DataFrame, puerta: DataFrame, bucket_size: int, persist) -> DataFrame:
    """Checked scans with ``_n``, the accepted ones so far.

    Counting reads the checked scans twice; ``persist`` (frame, label) -> frame
    may write them first, so that scans and tickets meet once.
    """
    s = scan_checks(escaneo, ticket_aereo, puerta)
    if persist is not None:
        s = persist(s, "escaneos_revisados")
    return running_count(s, F.col("motivo").isNull(), ["ord"], "_n", bucket_size)


def scan_outcomes(escaneo: DataFrame, ticket_aereo: DataFrame, puerta: DataFrame, start: int = 0,
                  bucket_size: int = DEFAULT_BUCKET, persist=None) -> DataFrame:
    """ord, aceptado, motivo and the counter after each scan (starting from ``start``)."""
    s = _counted(escaneo, ticket_aereo, puerta, bucket_size, persist)
    return s.select("ord", F.col("motivo").isNull().alias("aceptado"), "motivo",
                    (F.col("_n") + F.lit(start)).cast("bigint").alias("contador"))


def boardings_from_outcomes(escaneo: DataFrame, ticket_aereo: DataFrame, puerta: DataFrame, first_id: int,
                            start: int = 0, bucket_size: int = DEFAULT_BUCKET, persist=None) -> DataFrame:
    """One new boarding per accepted scan: ids follow ``first_id`` in ord order, with the counter."""
    s = _counted(escaneo, ticket_aereo, puerta, bucket_size, persist).filter(F.col("motivo").isNull())
    return s.select(
        (F.lit(first_id) + F.col("_n")).cast("bigint").alias("id"), "vuelo_id",
        F.col("ticket_id").alias("ticket_aereo_id"), "puerta_id", F.col("ts").alias("hora_embarque"),
        F.lit(BOARDED).alias("estado"), (F.col("_n") + F.lit(start)).cast("bigint").alias("contador"))


def boarding_audit(boardings: DataFrame) -> DataFrame:
    """One audit row per new boarding; the entity is the ticket, the text carries the counter."""
    return boardings.select(
        F.lit(AUDIT_WHO).alias("quien"), F.lit("embarque").alias("que"),
        F.col("ticket_aereo_id").alias("entidad_id"), F.lit(AUDIT_ACTION).alias("accion"),
        F.concat(F.lit(AUDIT_TEXT), F.col("contador").cast("string")).alias("detalles"),
        F.col("hora_embarque").alias("ts"))


def as_boarding_rows(boardings: DataFrame, creado_en) -> DataFrame:
    """New boardings in the boarding table's columns."""
    return boardings.select("id", "vuelo_id", "ticket_aereo_id", "puerta_id", "hora_embarque", "estado",
                            F.lit(creado_en).cast("timestamp_ntz").alias("creado_en"))


def closeout(vuelo: DataFrame, ticket_aereo: DataFrame, embarque: DataFrame, new: DataFrame) -> DataFrame:
    """Tickets of every flight, how many have boarded and how many are missing, and the flight's new boardings.

    A ticket has boarded when a new boarding, or a stored one in state OK,
    names both the ticket and its flight.  Boardings shrink to distinct tickets
    before they meet the tickets.
    """
    pair = ["vuelo_id", "ticket_aereo_id"]
    stored = embarque.filter(ci_key("estado") == ci_key(F.lit(BOARDED))).select(*pair)
    boarded = stored.unionByName(new.select(*pair)).distinct().select(
        F.col("vuelo_id").alias("_vuelo"), F.col("ticket_aereo_id").alias("_ticket"))
    tickets = (ticket_aereo.select("id", "vuelo_id")
               .join(boarded, (F.col("id") == F.col("_ticket")) & (F.col("vuelo_id") == F.col("_vuelo")), "left")
               .groupBy("vuelo_id").agg(F.count(F.lit(1)).alias("tickets"), F.count("_ticket").alias("embarcados")))
    added = new.groupBy("vuelo_id").agg(F.count(F.lit(1)).alias("embarques_nuevos"))
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("tickets", "embarcados", "embarques_nuevos")}
    return (vuelo.select(F.col("id").alias("vuelo_id")).join(tickets, "vuelo_id", "left").join(added, "vuelo_id", "left")
            .select("vuelo_id", n["tickets"].alias("tickets"), n["embarcados"].alias("embarcados"),
                    (n["tickets"] - n["embarcados"]).alias("sin_embarcar"), n["embarques_nuevos"].alias("embarques_nuevos")))


_CHECKS_SQL = """
WITH c AS (
  SELECT e.ord, e.ticket_id, e.vuelo_id, e.puerta_id, e.ts,
         CASE WHEN e.ticket_id IS NULL OR t.id IS NULL THEN 'ticket_desconocido'
              WHEN t.vuelo_id IS DISTINCT FROM e.vuelo_id THEN 'vuelo_distinto'
              WHEN g.id IS NULL THEN 'puerta_desconocida' END AS motivo
  FROM escaneo e LEFT JOIN ticket_aereo t ON e.ticket_id = t.id LEFT JOIN puerta g ON e.puerta_id = g.id),
o AS (SELECT c.*, CAST(SUM(CASE WHEN motivo IS NULL THEN 1 ELSE 0 END) OVER (
        ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS contador FROM c)
"""

SCAN_OUTCOMES_SQL = _CHECKS_SQL + "SELECT ord, motivo IS NULL AS aceptado, motivo, contador FROM o"

PROCESS_BOARDINGS_SQL = _CHECKS_SQL + """
SELECT (SELECT COALESCE(MAX(id), 0) FROM embarque) + contador AS id, vuelo_id, ticket_id AS ticket_aereo_id,
       puerta_id, ts AS hora_embarque, 'OK' AS estado, contador
FROM o WHERE motivo IS NULL
"""

BOARDING_AUDIT_ENTRIES_SQL = _CHECKS_SQL + """
SELECT 'SISTEMA' AS quien, 'embarque' AS que, ticket_id AS entidad_id, 'INSERT' AS accion,
       'Embarque procesado. Total: ' || CAST(contador AS VARCHAR) AS detalles, ts
FROM o WHERE motivo IS NULL
"""

BOARDING_CLOSEOUT_SQL = _CHECKS_SQL + f"""
, nuevos AS (SELECT vuelo_id, ticket_id FROM o WHERE motivo IS NULL),
b AS (SELECT vuelo_id, ticket_id FROM nuevos
      UNION SELECT vuelo_id, ticket_aereo_id FROM embarque WHERE {key_sql('estado')} = 'ok'),
t AS (SELECT t.vuelo_id, COUNT(*) AS n, COUNT(b.ticket_id) AS a
      FROM ticket_aereo t LEFT JOIN b ON b.ticket_id = t.id AND b.vuelo_id = t.vuelo_id GROUP BY t.vuelo_id),
s AS (SELECT vuelo_id, COUNT(*) AS n FROM nuevos GROUP BY vuelo_id)
SELECT v.id AS vuelo_id, COALESCE(t.n, 0) AS tickets, COALESCE(t.a, 0) AS embarcados,
       COALESCE(t.n - t.a, 0) AS sin_embarcar, COALESCE(s.n, 0) AS embarques_nuevos
FROM vuelo v LEFT JOIN t ON t.vuelo_id = v.id LEFT JOIN s ON s.vuelo_id = v.id
"""
