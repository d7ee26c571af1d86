"""Feed inspection jobs: cells, lenient parses and header drift.

These work on the long form of the feeds (one row per cell), so one job
covers every sheet and every file whatever its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pista.functions import ci_key, lenient_bool, lenient_int
from pista.operators.keys import first_marks
from pista.plans.sqltext import TICKET_ROWS_SQL, key_sql, lenient_bool_sql, lenient_int_sql
from pista.sources import feeds
from pista.specs import accepted_header_names

BOOL_COLUMNS = ("check_in", "validado")


def feed_int_parse(hoja_carga: DataFrame) -> DataFrame:
    """Every id-like cell (header ``id`` or ending in ``_id``) with its lenient integer value."""
    cells = feeds.feed_cells(hoja_carga)
    ids = cells.filter((F.col("columna") == "id") | F.col("columna").endswith("_id"))
    return ids.select("archivo", "fila", "columna", "texto", lenient_int("texto").alias("valor"))


def feed_bool_parse(hoja_carga: DataFrame) -> DataFrame:
    """Every boolean cell (check-in and validation flags) with its lenient yes/no value."""
    cells = feeds.feed_cells(hoja_carga)
    flags = cells.filter(F.col("columna").isin(*BOOL_COLUMNS))
    return flags.select("archivo", "fila", "columna", "texto", lenient_bool("texto").alias("valor"))


def accepted_names_frame(spark) -> DataFrame:
    """(hoja, columna) for every header name a sheet's load accepts."""
    rows = []
    for sheet in ("aerolinea", "aeropuerto", "terminal", "puerta", "aeronave", "vuelo", "pasajero",
                  "ticket_aereo", "pase_abordar", "equipaje", "embarque", "log_cambios", "registro_vuelo"):
        for name in sorted(accepted_header_names(sheet)):
            rows.append((sheet, name))
    return spark.createDataFrame(rows, "hoja string, columna string")


def feed_unknown_columns(hoja_carga: DataFrame) -> DataFrame:
    """Header positions whose name the file's sheet does not accept (exact comparison).

    ``capacidad`` is accepted on the aircraft sheet only when the header lacks ``capacidad_pasajeros``.
    """
    spark = hoja_carga.sparkSession
    head = feeds.headers(feeds.distinct_rows(hoja_carga))
    names = head.select("hoja", "archivo", "cabecera",
                        F.posexplode("cabecera").alias("pos", "columna"))
    known = accepted_names_frame(spark).withColumn("_ok", F.lit(True))
    j = names.join(known, ["hoja", "columna"], "left")
    alias_taken = ((F.col("hoja") == "aeronave") & (F.col("columna") == "capacidad")
                   & F.array_contains("cabecera", "capacidad_pasajeros"))
    bad = j.filter(F.col("_ok").isNull() | alias_taken)
    return bad.select("hoja", "archivo", (F.col("pos") + 1).cast("int").alias("posicion"), "columna")


def dedup_ticket_feed(hoja_carga: DataFrame) -> DataFrame:
    """The first ticket feed row per PNR in file order, cells unchanged; empty PNRs left out."""
    rows = feeds.read_ticket_feed(hoja_carga)
    marked = first_marks(rows, ci_key("pnr"), feeds.FILE_ORDER)
    return marked.filter("_first").drop("_first")


_HEAD_SQL = """
WITH h AS (SELECT DISTINCT * FROM hoja_carga), hd AS (SELECT archivo, celdas AS cab FROM h WHERE fila = 0),
cells AS (SELECT h.hoja, h.archivo, h.fila, CAST(u.i AS INTEGER) AS posicion, hd.cab[u.i] AS columna,
                 h.celdas[u.i] AS texto
          FROM h JOIN hd USING (archivo), unnest(range(1, len(hd.cab) + 1)) AS u(i) WHERE h.fila > 0)
"""

FEED_CELLS_SQL = _HEAD_SQL + "SELECT hoja, archivo, fila, posicion, columna, texto FROM cells"


FEED_INT_PARSE_SQL = _HEAD_SQL + f"""
SELECT archivo, fila, columna, texto, {lenient_int_sql('texto')} AS valor
FROM cells WHERE columna = 'id' OR columna LIKE '%\\_id' ESCAPE '\\'
"""

FEED_BOOL_PARSE_SQL = _HEAD_SQL + f"""
SELECT archivo, fila, columna, texto, {lenient_bool_sql('texto')} AS valor
FROM cells WHERE columna IN ('check_in', 'validado')
"""

READ_TICKET_FEED_SQL = TICKET_ROWS_SQL + """
SELECT archivo, fila, pnr, pasajero_id, vuelo_id, asiento, estado_ticket, fecha_emision FROM t
"""

DEDUP_TICKET_FEED_SQL = TICKET_ROWS_SQL + f"""
SELECT archivo, fila, pnr, pasajero_id, vuelo_id, asiento, estado_ticket, fecha_emision FROM (
  SELECT *, row_number() OVER (PARTITION BY {key_sql('pnr')} ORDER BY archivo, fila) AS rn
  FROM t WHERE pnr IS NOT NULL) WHERE rn = 1
"""
