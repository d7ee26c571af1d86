"""The operational views: itineraries, boardings, occupancy, baggage, flight detail.

Each view is a function from DataFrames to a DataFrame.  Where a view counts
child rows per flight, the children are aggregated first and the small
per-flight result is joined, instead of joining every ticket or bag and
grouping afterwards.  Dimension joins are written on the flight side before
the fact side meets them, so the wide fact rows pass through few joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pista.functions import band, ci_key, full_name, percent_round, ratio_at_least
from pista.plans.sqltext import key_sql, pct_sql

OCCUPANCY_BANDS = (("LLENO", 9, 10), ("ALTA", 7, 10), ("MEDIA", 5, 10))
BAG_STATUSES = (("equipaje_registrado", "REGISTRADO"), ("equipaje_transito", "EN_TRANSITO"),
                ("equipaje_entregado", "ENTREGADO"), ("equipaje_perdido", "PERDIDO"))


def tickets_per_flight(ticket_aereo: DataFrame) -> DataFrame:
    """vuelo_id, n: tickets of any status per flight (partial aggregation before any join)."""
    return ticket_aereo.groupBy("vuelo_id").agg(F.count(F.lit(1)).alias("n"))


def flight_occupancy(vuelo: DataFrame, aerolinea: DataFrame, ticket_aereo: DataFrame) -> DataFrame:
    """One row per flight with a known airline: tickets sold, seats left, percentage, band."""
    airlines = aerolinea.select(F.col("id").alias("_aid"), F.col("nombre").alias("aerolinea"))
    counts = tickets_per_flight(ticket_aereo).withColumnRenamed("vuelo_id", "_vid")
    f = (vuelo.select("id", "numero_vuelo", "fecha", "aerolinea_id", "capacidad_pasajeros")
         .join(airlines, F.col("aerolinea_id") == F.col("_aid"), "inner")
         .join(counts, F.col("id") == F.col("_vid"), "left")
         .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")))
    cap = F.col("capacidad_pasajeros")
    category = band([(label, ratio_at_least("n", cap, num, den)) for label, num, den in OCCUPANCY_BANDS],
                    "BAJA")
    return f.select(
        F.col("id").alias("vuelo_id"), "numero_vuelo", "fecha", "aerolinea", "capacidad_pasajeros",
        F.col("n").alias("pasajeros_registrados"),
        (cap.cast("bigint") - F.col("n")).alias("asientos_disponibles"),
        percent_round("n", cap).alias("porcentaje_ocupacion"),
        category.alias("categoria_ocupacion"))


def top_occupancy(vuelo: DataFrame, aerolinea: DataFrame, ticket_aereo: DataFrame, k: int = 10) -> DataFrame:
    """The k fullest flights by percentage, nulls last, ties by smaller flight id."""
    occ = flight_occupancy(vuelo, aerolinea, ticket_aereo)
    return occ.orderBy(F.col("porcentaje_ocupacion").desc_nulls_last(), F.col("vuelo_id")).limit(k)


def _flight_places(vuelo: DataFrame, aerolinea: DataFrame, aeropuerto: DataFrame) -> DataFrame:
    airlines = aerolinea.select(F.col("id").alias("_aid"), F.col("nombre").alias("aerolinea"))
    orig = aeropuerto.select(F.col("id").alias("_oid"), F.col("codigo_iata").alias("origen"))
    dest = aeropuerto.select(F.col("id").alias("_did"), F.col("codigo_iata").alias("destino"))
    return (vuelo.select(F.col("id").alias("_vid"), "numero_vuelo", F.col("fecha").alias("fecha_vuelo"),
                         "hora_salida_programada", "aerolinea_id", "aeropuerto_origen_id",
                         "aeropuerto_destino_id")
            .join(airlines, F.col("aerolinea_id") == F.col("_aid"), "inner")
            .join(orig, F.col("aeropuerto_origen_id") == F.col("_oid"), "inner")
            .join(dest, F.col("aeropuerto_destino_id") == F.col("_did"), "inner"))


def ticket_itinerary(ticket_aereo: DataFrame, pasajero: DataFrame, vuelo: DataFrame,
                     aerolinea: DataFrame, aeropuerto: DataFrame) -> DataFrame:
    """One row per ticket whose passenger, flight, airline and both airports exist."""
    flights = _flight_places(vuelo, aerolinea, aeropuerto)
    people = pasajero.select(F.col("id").alias("_pid"),
                             full_name("nombre", "apellido").alias("nombre_pasajero"),
                             "documento", "email", "telefono", "check_in")
    t = (ticket_aereo.select(F.col("id").alias("ticket_id"), "pnr", "asiento", "estado_ticket",
                             "fecha_emision", "pasajero_id", "vuelo_id")
         .join(flights, F.col("vuelo_id") == F.col("_vid"), "inner")
         .join(people, F.col("pasajero_id") == F.col("_pid"), "inner"))
    return t.select("ticket_id", "pnr", "asiento", "estado_ticket", "fecha_emision", "nombre_pasajero",
                    "documento", "email", "telefono", "check_in", "numero_vuelo", "fecha_vuelo",
                    "hora_salida_programada", "aerolinea", "origen", "destino")


def boarding_detail(embarque: DataFrame, vuelo: DataFrame, ticket_aereo: DataFrame, pasajero: DataFrame,
                    puerta: DataFrame, terminal: DataFrame, aerolinea: DataFrame) -> DataFrame:
    """One row per boarding; flight and gate are the boarding's own."""
    airlines = aerolinea.select(F.col("id").alias("_aid"), F.col("nombre").alias("aerolinea"))
    flights = (vuelo.select(F.col("id").alias("_vid"), "numero_vuelo", F.col("fecha").alias("fecha_vuelo"),
                            "aerolinea_id")
               .join(airlines, F.col("aerolinea_id") == F.col("_aid"), "inner"))
    gates = (puerta.select(F.col("id").alias("_gid"), F.col("identificador").alias("puerta"), "terminal_id")
             .join(terminal.select(F.col("id").alias("_tid"), F.col("nombre").alias("terminal")),
                   F.col("terminal_id") == F.col("_tid"), "inner"))
    tickets = ticket_aereo.select(F.col("id").alias("_kid"), "asiento", "pasajero_id")
    people = pasajero.select(F.col("id").alias("_pid"), full_name("nombre", "apellido").alias("pasajero"),
                             "documento")
    b = (embarque.select(F.col("id").alias("embarque_id"), "hora_embarque",
                         F.col("estado").alias("estado_embarque"), "vuelo_id", "ticket_aereo_id", "puerta_id")
         .join(flights, F.col("vuelo_id") == F.col("_vid"), "inner")
         .join(gates, F.col("puerta_id") == F.col("_gid"), "inner")
         .join(tickets, F.col("ticket_aereo_id") == F.col("_kid"), "inner")
         .join(people, F.col("pasajero_id") == F.col("_pid"), "inner"))
    return b.select("embarque_id", "hora_embarque", "estado_embarque", "numero_vuelo", "fecha_vuelo",
                    "pasajero", "documento", "asiento", "puerta", "terminal", "aerolinea")


def bags_per_flight(equipaje: DataFrame) -> DataFrame:
    """vuelo_id, total and per-status counts; statuses compare ignoring case, accents, trailing spaces."""
    status = ci_key("estado")
    aggs = [F.count(F.lit(1)).alias("total_equipaje")]
    aggs += [F.count_if(status == F.lit(value)).alias(name) for name, value in BAG_STATUSES]
    return equipaje.groupBy("vuelo_id").agg(*aggs)


def baggage_by_flight(vuelo: DataFrame, equipaje: DataFrame) -> DataFrame:
    """One row per flight, flights without bags included with zero counts."""
    counts = bags_per_flight(equipaje).withColumnRenamed("vuelo_id", "_vid")
    cols = ["total_equipaje"] + [name for name, _ in BAG_STATUSES]
    f = vuelo.select("id", "numero_vuelo", "fecha").join(counts, F.col("id") == F.col("_vid"), "left")
    return f.select("numero_vuelo", "fecha",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def baggage_preview(vuelo: DataFrame, equipaje: DataFrame, k: int = 10) -> DataFrame:
    """Up to k flights that carry bags, with their counts (smallest flight ids first)."""
    counts = bags_per_flight(equipaje).withColumnRenamed("vuelo_id", "_vid")
    cols = ["total_equipaje"] + [name for name, _ in BAG_STATUSES]
    f = vuelo.select("id", "numero_vuelo", "fecha").join(counts, F.col("id") == F.col("_vid"), "inner")
    return (f.filter(F.col("total_equipaje") > 0).orderBy("id").limit(k)
            .select("numero_vuelo", "fecha", *[F.col(c).cast("bigint").alias(c) for c in cols]))


def flight_detail(vuelo: DataFrame, aerolinea: DataFrame, aeronave: DataFrame, aeropuerto: DataFrame,
                  puerta: DataFrame, terminal: DataFrame) -> DataFrame:
    """One row per flight with airline, aircraft and airports; gate and terminal optional."""
    airlines = aerolinea.select(F.col("id").alias("_aid"), F.col("nombre").alias("aerolinea"))
    craft = aeronave.select(F.col("id").alias("_nid"), F.col("ridaficial").alias("aeronave"), "modelo")
    orig = aeropuerto.select(F.col("id").alias("_oid"), F.col("codigo_iata").alias("origen"))
    dest = aeropuerto.select(F.col("id").alias("_did"), F.col("codigo_iata").alias("destino"))
    gates = (puerta.select(F.col("id").alias("_gid"), F.col("identificador").alias("puerta"), "terminal_id")
             .join(terminal.select(F.col("id").alias("_tid"), F.col("nombre").alias("terminal")),
                   F.col("terminal_id") == F.col("_tid"), "left"))
    f = (vuelo.join(airlines, F.col("aerolinea_id") == F.col("_aid"), "inner")
         .join(craft, F.col("aeronave_id") == F.col("_nid"), "inner")
         .join(orig, F.col("aeropuerto_origen_id") == F.col("_oid"), "inner")
         .join(dest, F.col("aeropuerto_destino_id") == F.col("_did"), "inner")
         .join(gates, F.col("puerta_id") == F.col("_gid"), "left"))
    return f.select(F.col("id").alias("vuelo_id"), "numero_vuelo", "fecha", "hora_salida_programada",
                    "llegada_programada", "aerolinea", "aeronave", "modelo", "capacidad_pasajeros",
                    "origen", "destino", "puerta", "terminal", "resultado")


# Reference SQL of the views, over the tables registered under their names.

FLIGHT_OCCUPANCY_SQL = f"""
WITH n AS (SELECT vuelo_id, COUNT(*) AS n FROM ticket_aereo GROUP BY vuelo_id)
SELECT v.id AS vuelo_id, v.numero_vuelo, v.fecha, a.nombre AS aerolinea, v.capacidad_pasajeros,
       CAST(COALESCE(n.n, 0) AS BIGINT) AS pasajeros_registrados,
       CAST(v.capacidad_pasajeros - COALESCE(n.n, 0) AS BIGINT) AS asientos_disponibles,
       {pct_sql('COALESCE(n.n, 0)', 'v.capacidad_pasajeros')} AS porcentaje_ocupacion,
       CASE WHEN v.capacidad_pasajeros > 0 AND 10 * COALESCE(n.n, 0) >= 9 * v.capacidad_pasajeros THEN 'LLENO'
            WHEN v.capacidad_pasajeros > 0 AND 10 * COALESCE(n.n, 0) >= 7 * v.capacidad_pasajeros THEN 'ALTA'
            WHEN v.capacidad_pasajeros > 0 AND 10 * COALESCE(n.n, 0) >= 5 * v.capacidad_pasajeros THEN 'MEDIA'
            ELSE 'BAJA' END AS categoria_ocupacion
FROM vuelo v JOIN aerolinea a ON v.aerolinea_id = a.id LEFT JOIN n ON n.vuelo_id = v.id
"""

TOP_OCCUPANCY_SQL = f"""
SELECT * FROM ({FLIGHT_OCCUPANCY_SQL}) o
ORDER BY porcentaje_ocupacion DESC NULLS LAST, vuelo_id LIMIT 10
"""

_BAG_COUNTS_SQL = f"""
SELECT vuelo_id, COUNT(*) AS total_equipaje,
       COUNT(*) FILTER (WHERE {key_sql('estado')} = 'registrado') AS equipaje_registrado,
       COUNT(*) FILTER (WHERE {key_sql('estado')} = 'en_transito') AS equipaje_transito,
       COUNT(*) FILTER (WHERE {key_sql('estado')} = 'entregado') AS equipaje_entregado,
       COUNT(*) FILTER (WHERE {key_sql('estado')} = 'perdido') AS equipaje_perdido
FROM equipaje GROUP BY vuelo_id
"""

BAGGAGE_BY_FLIGHT_SQL = f"""
WITH b AS ({_BAG_COUNTS_SQL})
SELECT v.numero_vuelo, v.fecha,
       CAST(COALESCE(b.total_equipaje, 0) AS BIGINT) AS total_equipaje,
       CAST(COALESCE(b.equipaje_registrado, 0) AS BIGINT) AS equipaje_registrado,
       CAST(COALESCE(b.equipaje_transito, 0) AS BIGINT) AS equipaje_transito,
       CAST(COALESCE(b.equipaje_entregado, 0) AS BIGINT) AS equipaje_entregado,
       CAST(COALESCE(b.equipaje_perdido, 0) AS BIGINT) AS equipaje_perdido
FROM vuelo v LEFT JOIN b ON b.vuelo_id = v.id
"""

FLIGHT_DETAIL_SQL = """
SELECT v.id AS vuelo_id, v.numero_vuelo, v.fecha, v.hora_salida_programada, v.llegada_programada,
       a.nombre AS aerolinea, n.ridaficial AS aeronave, n.modelo, v.capacidad_pasajeros,
       ao.codigo_iata AS origen, ad.codigo_iata AS destino, g.identificador AS puerta,
       tm.nombre AS terminal, v.resultado
FROM vuelo v JOIN aerolinea a ON v.aerolinea_id = a.id JOIN aeronave n ON v.aeronave_id = n.id
JOIN aeropuerto ao ON v.aeropuerto_origen_id = ao.id JOIN aeropuerto ad ON v.aeropuerto_destino_id = ad.id
LEFT JOIN puerta g ON v.puerta_id = g.id LEFT JOIN terminal tm ON g.terminal_id = tm.id
"""
