"""The read-only procedures, each run for every key at once.

A procedure that answers for one flight, passenger or route becomes a job
that answers for all of them: one aggregation per child table, then joins on
the per-key results.  A single call is the same job filtered to one key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pista.functions import band, ci_key, full_name, percent_hundredths, percent_round
from pista.plans.sqltext import key_sql, pct_sql
from pista.plans.views import tickets_per_flight

DEMAND_CLASSES = (  # class, minimum hundredths of a percent, message start
    ("COMPLETO", 9500, "Vuelo lleno"),
    ("ALTA_DEMANDA", 8000, "Alta demanda"),
    ("MEDIA_DEMANDA", 5000, "Demanda media"),
    ("BAJA_DEMANDA", 1, "Baja demanda"),
)
NO_BOOKINGS = ("SIN_RESERVAS", "No hay reservas para este vuelo")
LOYALTY_TIERS = (("PLATINUM", 20), ("GOLD", 10), ("SILVER", 5))
ROUTE_BANDS = (("ALTA", 8000), ("MEDIA", 6000), ("BAJA", 4000))


def search_flights(vuelo: DataFrame, aeropuerto: DataFrame, aerolinea_id: int = 1,
                   desde: dt.date = dt.date(2024, 1, 1), hasta: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """One airline's flights in an inclusive date range with origin and destination cities."""
    orig = aeropuerto.select(F.col("id").alias("_oid"), F.col("ciudad").alias("origen"))
    dest = aeropuerto.select(F.col("id").alias("_did"), F.col("ciudad").alias("destino"))
    f = (vuelo.filter((F.col("aerolinea_id") == F.lit(aerolinea_id))
                      & F.col("fecha").between(F.lit(desde), F.lit(hasta)))
         .join(orig, F.col("aeropuerto_origen_id") == F.col("_oid"), "inner")
         .join(dest, F.col("aeropuerto_destino_id") == F.col("_did"), "inner"))
    return (f.select("id", "numero_vuelo", "fecha", "hora_salida_programada", "origen", "destino",
                     "resultado", "capacidad_pasajeros")
            .orderBy("fecha", "hora_salida_programada"))


def flight_stats(vuelo: DataFrame, ticket_aereo: DataFrame, equipaje: DataFrame,
                 pasajero: DataFrame) -> DataFrame:
    """Per flight: tickets, bags, checked-in passengers and occupancy (0.00 without capacity)."""
    checked = pasajero.filter(F.col("check_in")).select(F.col("id").alias("_pid"), F.lit(1).alias("_ok"))
    tickets = (ticket_aereo.select("vuelo_id", "pasajero_id")
               .join(checked, F.col("pasajero_id") == F.col("_pid"), "left")
               .groupBy("vuelo_id")
               .agg(F.count(F.lit(1)).alias("total_pasajeros"), F.count("_ok").alias("check_in_completados"))
               .withColumnRenamed("vuelo_id", "_tv"))
    bags = equipaje.groupBy("vuelo_id").agg(F.count(F.lit(1)).alias("total_equipaje")) \
        .withColumnRenamed("vuelo_id", "_bv")
    f = (vuelo.select("id", "capacidad_pasajeros")
         .join(tickets, F.col("id") == F.col("_tv"), "left")
         .join(bags, F.col("id") == F.col("_bv"), "left"))
    n = F.coalesce(F.col("total_pasajeros"), F.lit(0)).cast("bigint")
    return f.select(
        F.col("id").alias("vuelo_id"), n.alias("total_pasajeros"),
        F.coalesce(F.col("total_equipaje"), F.lit(0)).cast("bigint").alias("total_equipaje"),
        F.coalesce(F.col("check_in_completados"), F.lit(0)).cast("bigint").alias("check_in_completados"),
        percent_round(n, "capacidad_pasajeros", zero_when_undefined=True).alias("porcentaje_ocupacion"))


def classify_flights(vuelo: DataFrame, ticket_aereo: DataFrame) -> DataFrame:
    """Demand class of every flight from its rounded percentage, with the message text."""
    counts = tickets_per_flight(ticket_aereo).withColumnRenamed("vuelo_id", "_vid")
    f = vuelo.select("id", "capacidad_pasajeros").join(counts, F.col("id") == F.col("_vid"), "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    h = F.coalesce(percent_hundredths(n, "capacidad_pasajeros"), F.lit(0))
    p = percent_round(n, "capacidad_pasajeros", zero_when_undefined=True)
    cls = band([(c, h >= lo) for c, lo, _ in DEMAND_CLASSES], NO_BOOKINGS[0])
    msg = band([(m, h >= lo) for _, lo, m in DEMAND_CLASSES], None)
    mensaje = F.when(h >= 1, F.concat(msg, F.lit(". Ocupación: "), p.cast("string"), F.lit("%"))) \
        .otherwise(F.lit(NO_BOOKINGS[1]))
    return f.select(F.col("id").alias("vuelo_id"), cls.alias("clasificacion"), mensaje.alias("mensaje"))


def frequent_passengers(pasajero: DataFrame, ticket_aereo: DataFrame, minimo: int = 3) -> DataFrame:
    """Passengers with at least ``minimo`` tickets, most first, with a loyalty tier."""
    counts = (ticket_aereo.groupBy("pasajero_id").agg(F.count(F.lit(1)).alias("total_vuelos"))
              .filter(F.col("total_vuelos") >= minimo))
    f = counts.join(pasajero.select(F.col("id").alias("_pid"), "nombre", "apellido"),
                    F.col("pasajero_id") == F.col("_pid"), "inner")
    tier = band([(t, F.col("total_vuelos") >= lo) for t, lo in LOYALTY_TIERS], "BRONZE")
    return (f.select("pasajero_id", full_name("nombre", "apellido").alias("nombre_completo"),
                     F.col("total_vuelos").cast("bigint").alias("total_vuelos"), tier.alias("categoria"))
            .orderBy(F.col("total_vuelos").desc()))


ROUTE = ("aeropuerto_origen_id", "aeropuerto_destino_id")


def _route_flights(vuelo: DataFrame, ticket_aereo: DataFrame, as_of: dt.date, dias: int) -> DataFrame:
    since = F.date_sub(F.lit(as_of), dias)
    recent = vuelo.filter(F.col("fecha") >= since).select(
        "id", "aeropuerto_origen_id", "aeropuerto_destino_id", "aerolinea_id", "capacidad_pasajeros")
    # Only tickets of recent flights are counted.
    counts = tickets_per_flight(ticket_aereo.join(recent.select(F.col("id").alias("vuelo_id")), "vuelo_id", "left_semi")).withColumnRenamed("vuelo_id", "_vid")
    return (recent.join(counts, F.col("id") == F.col("_vid"), "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")))


def _route_figures() -> list:
    """The report's columns from ``total_vuelos``, ``total_pasajeros`` and the capacity ``_cap``."""
    h = F.coalesce(percent_hundredths("total_pasajeros", "_cap"), F.lit(0))
    return [F.col("total_vuelos").cast("bigint").alias("total_vuelos"),
            percent_round("total_pasajeros", "_cap", zero_when_undefined=True).alias("promedio_ocupacion"),
            F.col("total_pasajeros").cast("bigint").alias("total_pasajeros"),
            band([(b, h >= lo) for b, lo in ROUTE_BANDS], "NO_RENTABLE").alias("rentabilidad")]


def _route_result(f: DataFrame, capacity, by=ROUTE) -> DataFrame:
    g = f.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_vuelos"), F.sum("n").alias("total_pasajeros"),
        F.sum(capacity).alias("_cap"))
    return g.select(*by, *_route_figures())


def route_load_trend(vuelo: DataFrame, ticket_aereo: DataFrame, dias: int = 30) -> DataFrame:
    """The route report as it stood on each day a directed route was flown, over that day and the ``dias`` before.

    Flights shrink to one row per route and day first, so a route's window
    never holds more than its days.
    """
    counts = tickets_per_flight(ticket_aereo).withColumnRenamed("vuelo_id", "_vid")
    daily = (vuelo.select("id", *ROUTE, "fecha", "capacidad_pasajeros").join(counts, F.col("id") == F.col("_vid"), "left")
             .groupBy(*ROUTE, "fecha").agg(F.count(F.lit(1)).alias("_f"), F.sum(F.coalesce("n", F.lit(0))).alias("_t"),
                                           F.sum(F.col("capacidad_pasajeros").cast("bigint")).alias("_c")))
    span = Window.partitionBy(*ROUTE).orderBy(F.unix_date("fecha")).rangeBetween(-dias, 0)
    sums = daily.select(*ROUTE, "fecha", F.sum("_f").over(span).alias("total_vuelos"), F.sum("_t").over(span).alias("total_pasajeros"),
                        F.sum("_c").over(span).alias("_cap"))
    return sums.select(*ROUTE, "fecha", *_route_figures())


NOT_FLYING = ("CANCELADO", "REEMBOLSADO")


def overlapping_tickets(ticket_aereo: DataFrame, vuelo: DataFrame) -> DataFrame:
    """Passengers with tickets on two flights that are in the air at the same time, once per pair of flights.

    Cancelled and refunded tickets don't count.  Flights meet by passenger and
    day, in the first day that both touch, so even a passenger with very many
    flights never has them all compared with each other.
    """
    out = F.coalesce(ci_key("estado_ticket").isin(*(ci_key(F.lit(s)) for s in NOT_FLYING)), F.lit(False))
    held = ticket_aereo.filter(~out).groupBy("pasajero_id", "vuelo_id").agg(F.count(F.lit(1)).alias("tickets"))
    start, end = F.col("hora_salida_programada"), F.col("llegada_programada")
    times = vuelo.select(F.col("id").alias("vuelo_id"), start.alias("sale"), end.alias("llega"),
                         F.to_date(F.least(start, end)).alias("desde"), F.to_date(F.greatest(start, end)).alias("hasta"))
    days = held.join(times, "vuelo_id").withColumn("dia", F.explode(F.sequence("desde", "hasta")))
    a, b = (days.select("pasajero_id", "dia", *(F.col(c).alias(f"{c}_{x}") for c in ("vuelo_id", "tickets", "sale", "llega", "desde"))) for x in "ab")
    pairs = a.join(b, ["pasajero_id", "dia"]).filter(
        (F.col("vuelo_id_a") < F.col("vuelo_id_b")) & (F.col("sale_a") < F.col("llega_b")) & (F.col("sale_b") < F.col("llega_a"))
        & (F.col("dia") == F.greatest("desde_a", "desde_b")))
    return pairs.select("pasajero_id", F.col("vuelo_id_a").alias("vuelo_a"), F.col("vuelo_id_b").alias("vuelo_b"),
                        F.col("tickets_a").cast("bigint"), F.col("tickets_b").cast("bigint"))


def route_profitability(vuelo: DataFrame, ticket_aereo: DataFrame, as_of: dt.date = dt.date(2024, 12, 31),
                        dias: int = 30) -> DataFrame:
    """Per directed route since the cut-off, with capacity counted once per ticket."""
    f = _route_flights(vuelo, ticket_aereo, as_of, dias)
    return _route_result(f, F.col("capacidad_pasajeros").cast("bigint") * F.greatest(F.col("n"), F.lit(1)))


def route_load_factor(vuelo: DataFrame, ticket_aereo: DataFrame, as_of: dt.date = dt.date(2024, 12, 31),
                      dias: int = 30) -> DataFrame:
    """Per directed route since the cut-off, with each flight's capacity counted once."""
    f = _route_flights(vuelo, ticket_aereo, as_of, dias)
    return _route_result(f, F.col("capacidad_pasajeros").cast("bigint"))


def route_profitability_by_airline(vuelo: DataFrame, ticket_aereo: DataFrame, as_of: dt.date = dt.date(2024, 12, 31),
                                   dias: int = 30) -> DataFrame:
    """The load factor of each directed route, split by the airline that operates it."""
    f = _route_flights(vuelo, ticket_aereo, as_of, dias)
    return _route_result(f, F.col("capacidad_pasajeros").cast("bigint"), (*ROUTE, "aerolinea_id"))


def duplicate_flight_numbers(vuelo: DataFrame) -> DataFrame:
    """Groups of stored flights sharing a date and a flight number (ignoring case, accents, trailing spaces).

    Groups are counted first; ids are gathered only for the groups that repeat.
    """
    keyed = vuelo.select("id", "numero_vuelo", "fecha", ci_key("numero_vuelo").alias("_k"))
    repeated = (keyed.groupBy("_k", "fecha").agg(F.count(F.lit(1)).alias("vuelos"))
                .filter(F.col("vuelos") >= 2))
    rows = keyed.join(repeated.select("_k", "fecha"), ["_k", "fecha"], "left_semi")
    g = rows.groupBy("_k", "fecha").agg(
        F.min_by("numero_vuelo", "id").alias("numero_vuelo"), F.count(F.lit(1)).alias("vuelos"),
        F.array_sort(F.collect_list("id")).alias("ids"))
    return g.select("numero_vuelo", "fecha", F.col("vuelos").cast("bigint").alias("vuelos"), "ids")


def orphan_tickets(ticket_aereo: DataFrame, pasajero: DataFrame, vuelo: DataFrame) -> DataFrame:
    """Tickets whose passenger or flight does not exist, with a flag for each missing link."""
    people = pasajero.select(F.col("id").alias("_pid"), F.lit(True).alias("_hp"))
    flights = vuelo.select(F.col("id").alias("_vid"), F.lit(True).alias("_hv"))
    t = (ticket_aereo.select(F.col("id").alias("ticket_id"), "pnr", "pasajero_id", "vuelo_id")
         .join(people, F.col("pasajero_id") == F.col("_pid"), "left")
         .join(flights, F.col("vuelo_id") == F.col("_vid"), "left"))
    return (t.select("ticket_id", "pnr", "pasajero_id", "vuelo_id",
                     F.col("_hp").isNull().alias("sin_pasajero"), F.col("_hv").isNull().alias("sin_vuelo"))
            .filter(F.col("sin_pasajero") | F.col("sin_vuelo")))


# Reference SQL of the procedures.

FLIGHT_STATS_SQL = f"""
WITH t AS (SELECT t.vuelo_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE p.check_in) AS c
           FROM ticket_aereo t LEFT JOIN pasajero p ON t.pasajero_id = p.id GROUP BY t.vuelo_id),
     b AS (SELECT vuelo_id, COUNT(*) AS n FROM equipaje GROUP BY vuelo_id)
SELECT v.id AS vuelo_id, CAST(COALESCE(t.n, 0) AS BIGINT) AS total_pasajeros,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS total_equipaje, CAST(COALESCE(t.c, 0) AS BIGINT) AS check_in_completados,
       {pct_sql('COALESCE(t.n, 0)', 'v.capacidad_pasajeros', True)} AS porcentaje_ocupacion
FROM vuelo v LEFT JOIN t ON t.vuelo_id = v.id LEFT JOIN b ON b.vuelo_id = v.id
"""

CLASSIFY_FLIGHTS_SQL = f"""
WITH n AS (SELECT vuelo_id, COUNT(*) AS n FROM ticket_aereo GROUP BY vuelo_id),
     p AS (SELECT v.id, {pct_sql('COALESCE(n.n, 0)', 'v.capacidad_pasajeros', True)} AS p
           FROM vuelo v LEFT JOIN n ON n.vuelo_id = v.id)
SELECT id AS vuelo_id,
       CASE WHEN p >= 95 THEN 'COMPLETO' WHEN p >= 80 THEN 'ALTA_DEMANDA' WHEN p >= 50 THEN 'MEDIA_DEMANDA'
            WHEN p > 0 THEN 'BAJA_DEMANDA' ELSE 'SIN_RESERVAS' END AS clasificacion,
       CASE WHEN p >= 95 THEN 'Vuelo lleno. Ocupación: ' || CAST(p AS VARCHAR) || '%'
            WHEN p >= 80 THEN 'Alta demanda. Ocupación: ' || CAST(p AS VARCHAR) || '%'
            WHEN p >= 50 THEN 'Demanda media. Ocupación: ' || CAST(p AS VARCHAR) || '%'
            WHEN p > 0 THEN 'Baja demanda. Ocupación: ' || CAST(p AS VARCHAR) || '%'
            ELSE 'No hay reservas para este vuelo' END AS mensaje
FROM p
"""

FREQUENT_PASSENGERS_SQL = """
WITH c AS (SELECT pasajero_id, COUNT(*) AS n FROM ticket_aereo GROUP BY pasajero_id HAVING COUNT(*) >= 3)
SELECT c.pasajero_id, p.nombre || ' ' || p.apellido AS nombre_completo, CAST(c.n AS BIGINT) AS total_vuelos,
       CASE WHEN c.n >= 20 THEN 'PLATINUM' WHEN c.n >= 10 THEN 'GOLD' WHEN c.n >= 5 THEN 'SILVER'
            ELSE 'BRONZE' END AS categoria
FROM c JOIN pasajero p ON c.pasajero_id = p.id
ORDER BY total_vuelos DESC
"""


def _route_sql(capacity: str, more: str = "") -> str:
    return f"""
WITH n AS (SELECT vuelo_id, COUNT(*) AS n FROM ticket_aereo GROUP BY vuelo_id),
     f AS (SELECT v.aeropuerto_origen_id, v.aeropuerto_destino_id, v.aerolinea_id, v.capacidad_pasajeros AS cap,
                  COALESCE(n.n, 0) AS n
           FROM vuelo v LEFT JOIN n ON n.vuelo_id = v.id WHERE v.fecha >= DATE '2024-12-01'),
     g AS (SELECT aeropuerto_origen_id, aeropuerto_destino_id{more}, COUNT(*) AS total_vuelos,
                  SUM(n) AS total_pasajeros, SUM({capacity}) AS c
           FROM f GROUP BY aeropuerto_origen_id, aeropuerto_destino_id{more}),
     p AS (SELECT *, {pct_sql('total_pasajeros', 'c', True)} AS pct FROM g)
SELECT aeropuerto_origen_id, aeropuerto_destino_id{more}, CAST(total_vuelos AS BIGINT) AS total_vuelos,
       pct AS promedio_ocupacion, CAST(total_pasajeros AS BIGINT) AS total_pasajeros,
       CASE WHEN pct >= 80 THEN 'ALTA' WHEN pct >= 60 THEN 'MEDIA' WHEN pct >= 40 THEN 'BAJA'
            ELSE 'NO_RENTABLE' END AS rentabilidad
FROM p
"""


ROUTE_PROFITABILITY_SQL = _route_sql("cap * GREATEST(n, 1)")
ROUTE_LOAD_FACTOR_SQL = _route_sql("cap")
ROUTE_PROFITABILITY_BY_AIRLINE_SQL = _route_sql("cap", ", aerolinea_id")

DUPLICATE_FLIGHT_NUMBERS_SQL = f"""
SELECT arg_min(numero_vuelo, id) AS numero_vuelo, fecha, CAST(COUNT(*) AS BIGINT) AS vuelos,
       list_sort(list(id)) AS ids
FROM vuelo GROUP BY {key_sql('numero_vuelo')}, fecha HAVING COUNT(*) >= 2
"""

ORPHAN_TICKETS_SQL = """
SELECT t.id AS ticket_id, t.pnr, t.pasajero_id, t.vuelo_id, p.id IS NULL AS sin_pasajero,
       v.id IS NULL AS sin_vuelo
FROM ticket_aereo t LEFT JOIN pasajero p ON t.pasajero_id = p.id LEFT JOIN vuelo v ON t.vuelo_id = v.id
WHERE p.id IS NULL OR v.id IS NULL
"""

ROUTE_LOAD_TREND_SQL = f"""
WITH t AS (SELECT vuelo_id, COUNT(*) AS n FROM ticket_aereo GROUP BY 1),
f AS (SELECT v.*, COALESCE(t.n, 0) AS n FROM vuelo v LEFT JOIN t ON t.vuelo_id = v.id),
d AS (SELECT DISTINCT aeropuerto_origen_id, aeropuerto_destino_id, fecha FROM vuelo),
s AS (SELECT d.aeropuerto_origen_id, d.aeropuerto_destino_id, d.fecha, COUNT(*) AS v, SUM(f.n) AS p, SUM(f.capacidad_pasajeros) AS c
      FROM d JOIN f ON f.aeropuerto_origen_id = d.aeropuerto_origen_id AND f.aeropuerto_destino_id = d.aeropuerto_destino_id
                   AND f.fecha BETWEEN d.fecha - INTERVAL 30 DAY AND d.fecha GROUP BY 1, 2, 3),
r AS (SELECT *, {pct_sql('p', 'c', True)} AS o FROM s)
SELECT aeropuerto_origen_id, aeropuerto_destino_id, fecha, v, o, CAST(p AS BIGINT),
       CASE WHEN o >= 80 THEN 'ALTA' WHEN o >= 60 THEN 'MEDIA' WHEN o >= 40 THEN 'BAJA' ELSE 'NO_RENTABLE' END
FROM r
"""

OVERLAPPING_TICKETS_SQL = f"""
WITH h AS (SELECT t.pasajero_id, t.vuelo_id, COUNT(*) AS n, v.hora_salida_programada AS sale, v.llegada_programada AS llega
           FROM ticket_aereo t JOIN vuelo v ON v.id = t.vuelo_id
           WHERE COALESCE({key_sql('t.estado_ticket')}, '') NOT IN ('cancelado', 'reembolsado') GROUP BY ALL)
SELECT a.pasajero_id, a.vuelo_id, b.vuelo_id, a.n, b.n
FROM h a JOIN h b ON a.pasajero_id = b.pasajero_id AND a.vuelo_id < b.vuelo_id AND a.sale < b.llega AND b.sale < a.llega
"""
