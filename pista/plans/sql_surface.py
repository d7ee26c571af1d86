"""The views and read-only procedures, exposed to SQL users by name.

Views become temporary views.  Procedures become temporary SQL table
functions with named parameters; each reads a view that holds the answer
for every key, so a call such as ``SELECT * FROM sp_estadisticas_vuelo(7)``
is a filter that Catalyst pushes into the plan of that view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pista.plans import analytics, views
from pista.plans.views import tickets_per_flight
from pista.sources.tables import Tables

VIEW_NAMES = ("vista_tickets_pasajeros", "vista_embarques_detalle", "vista_ocupacion_vuelos",
              "vista_equipaje_vuelo", "vista_vuelos_completos")

FUNCTIONS = {
    "sp_buscar_vuelos_aerolinea": """
CREATE OR REPLACE TEMPORARY FUNCTION sp_buscar_vuelos_aerolinea(
    p_aerolinea_id BIGINT, p_fecha_inicio DATE, p_fecha_fin DATE)
RETURNS TABLE (id BIGINT, numero_vuelo STRING, fecha DATE, hora_salida_programada TIMESTAMP_NTZ,
               origen STRING, destino STRING, resultado STRING, capacidad_pasajeros INT)
RETURN SELECT id, numero_vuelo, fecha, hora_salida_programada, origen, destino, resultado, capacidad_pasajeros
       FROM pista_vuelos_ciudades
       WHERE aerolinea_id = p_aerolinea_id AND fecha BETWEEN p_fecha_inicio AND p_fecha_fin
       ORDER BY fecha, hora_salida_programada""",
    "sp_estadisticas_vuelo": """
CREATE OR REPLACE TEMPORARY FUNCTION sp_estadisticas_vuelo(p_vuelo_id BIGINT)
RETURNS TABLE (total_pasajeros BIGINT, total_equipaje BIGINT, check_in_completados BIGINT,
               porcentaje_ocupacion DECIMAL(12,2))
RETURN SELECT COALESCE(MAX(total_pasajeros), 0), COALESCE(MAX(total_equipaje), 0),
              COALESCE(MAX(check_in_completados), 0), COALESCE(MAX(porcentaje_ocupacion), 0.00)
       FROM pista_estadisticas_vuelos WHERE vuelo_id = p_vuelo_id""",
    "sp_clasificar_vuelo": """
CREATE OR REPLACE TEMPORARY FUNCTION sp_clasificar_vuelo(p_vuelo_id BIGINT)
RETURNS TABLE (clasificacion STRING, mensaje STRING)
RETURN SELECT COALESCE(MAX(clasificacion), 'SIN_RESERVAS'),
              COALESCE(MAX(mensaje), 'No hay reservas para este vuelo')
       FROM pista_clasificacion_vuelos WHERE vuelo_id = p_vuelo_id""",
    "sp_pasajeros_frecuentes": """
CREATE OR REPLACE TEMPORARY FUNCTION sp_pasajeros_frecuentes(p_minimo_vuelos BIGINT DEFAULT 1)
RETURNS TABLE (pasajero_id BIGINT, nombre_completo STRING, total_vuelos BIGINT, categoria STRING)
RETURN SELECT pasajero_id, nombre_completo, total_vuelos, categoria FROM pista_pasajeros_todos
       WHERE total_vuelos >= p_minimo_vuelos ORDER BY total_vuelos DESC""",
    "sp_analizar_rentabilidad_ruta": """
CREATE OR REPLACE TEMPORARY FUNCTION sp_analizar_rentabilidad_ruta(
    p_origen_id BIGINT, p_destino_id BIGINT, p_dias_atras INT, p_hoy DATE DEFAULT current_date())
RETURNS TABLE (total_vuelos BIGINT, promedio_ocupacion DECIMAL(12,2), total_pasajeros BIGINT,
               rentabilidad STRING)
RETURN WITH g AS (
         SELECT COUNT(*) AS v, COALESCE(SUM(n), 0) AS p,
                COALESCE(SUM(CAST(capacidad_pasajeros AS BIGINT) * GREATEST(n, 1)), 0) AS c
         FROM pista_vuelos_pasajeros
         WHERE aeropuerto_origen_id = p_origen_id AND aeropuerto_destino_id = p_destino_id
           AND fecha >= date_sub(p_hoy, p_dias_atras)),
       h AS (SELECT v, p, CASE WHEN c > 0 THEN (p * 20000 + c) DIV (c * 2) ELSE 0 END AS hund FROM g)
       SELECT v, CAST(CAST(hund AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)), p,
              CASE WHEN hund >= 8000 THEN 'ALTA' WHEN hund >= 6000 THEN 'MEDIA' WHEN hund >= 4000 THEN 'BAJA'
                   ELSE 'NO_RENTABLE' END
       FROM h""",
}


def register_sql_surface(spark: SparkSession, t: Tables) -> list[tuple[str, str]]:
    """Register the five views, the per-key views behind the procedures, and the procedures."""
    views.ticket_itinerary(t.ticket_aereo, t.pasajero, t.vuelo, t.aerolinea, t.aeropuerto) \
        .createOrReplaceTempView("vista_tickets_pasajeros")
    views.boarding_detail(t.embarque, t.vuelo, t.ticket_aereo, t.pasajero, t.puerta, t.terminal, t.aerolinea) \
        .createOrReplaceTempView("vista_embarques_detalle")
    views.flight_occupancy(t.vuelo, t.aerolinea, t.ticket_aereo).createOrReplaceTempView("vista_ocupacion_vuelos")
    views.baggage_by_flight(t.vuelo, t.equipaje).createOrReplaceTempView("vista_equipaje_vuelo")
    views.flight_detail(t.vuelo, t.aerolinea, t.aeronave, t.aeropuerto, t.puerta, t.terminal) \
        .createOrReplaceTempView("vista_vuelos_completos")

    orig = t.aeropuerto.select(F.col("id").alias("_oid"), F.col("ciudad").alias("origen"))
    dest = t.aeropuerto.select(F.col("id").alias("_did"), F.col("ciudad").alias("destino"))
    (t.vuelo.join(orig, F.col("aeropuerto_origen_id") == F.col("_oid"), "inner")
     .join(dest, F.col("aeropuerto_destino_id") == F.col("_did"), "inner")
     .createOrReplaceTempView("pista_vuelos_ciudades"))
    analytics.flight_stats(t.vuelo, t.ticket_aereo, t.equipaje, t.pasajero) \
        .createOrReplaceTempView("pista_estadisticas_vuelos")
    analytics.classify_flights(t.vuelo, t.ticket_aereo).createOrReplaceTempView("pista_clasificacion_vuelos")
    analytics.frequent_passengers(t.pasajero, t.ticket_aereo, minimo=1) \
        .createOrReplaceTempView("pista_pasajeros_todos")
    counts = tickets_per_flight(t.ticket_aereo).withColumnRenamed("vuelo_id", "_vid")
    (t.vuelo.join(counts, F.col("id") == F.col("_vid"), "left")
     .withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
     .createOrReplaceTempView("pista_vuelos_pasajeros"))
    for ddl in FUNCTIONS.values():
        spark.sql(ddl)
    return [(v, "vista") for v in VIEW_NAMES] + [(f, "procedimiento") for f in FUNCTIONS]


# Example calls, one per name, with parameters bound by name.
EXAMPLE_CALLS = {
    "vista_tickets_pasajeros": ("SELECT COUNT(*) FROM vista_tickets_pasajeros", {}),
    "vista_embarques_detalle": ("SELECT COUNT(*) FROM vista_embarques_detalle", {}),
    "vista_ocupacion_vuelos": ("SELECT COUNT(*) FROM vista_ocupacion_vuelos", {}),
    "vista_equipaje_vuelo": ("SELECT COUNT(*) FROM vista_equipaje_vuelo WHERE total_equipaje > 0", {}),
    "vista_vuelos_completos": ("SELECT COUNT(*) FROM vista_vuelos_completos", {}),
    "sp_buscar_vuelos_aerolinea": (
        "SELECT COUNT(*) FROM sp_buscar_vuelos_aerolinea(:a, DATE'2024-01-01', DATE'2024-12-31')", {"a": 1}),
    "sp_estadisticas_vuelo": ("SELECT COUNT(*) FROM sp_estadisticas_vuelo(:v)", {"v": 1}),
    "sp_clasificar_vuelo": ("SELECT COUNT(*) FROM sp_clasificar_vuelo(:v)", {"v": 1}),
    "sp_pasajeros_frecuentes": ("SELECT COUNT(*) FROM sp_pasajeros_frecuentes(:m)", {"m": 3}),
    "sp_analizar_rentabilidad_ruta": (
        "SELECT COUNT(*) FROM sp_analizar_rentabilidad_ruta(:o, :d, 30, DATE'2024-12-31')", {"o": 1, "d": 2}),
}


def sql_surface(spark: SparkSession, t: Tables) -> DataFrame:
    """Register everything, then run one call per name: nombre, tipo and the rows it returned."""
    names = register_sql_surface(spark, t)
    frames = []
    for name, kind in names:
        q, args = EXAMPLE_CALLS[name]
        result = spark.sql(q, args=args)
        frames.append(result.select(F.lit(name).alias("nombre"), F.lit(kind).alias("tipo"),
                                    F.col(result.columns[0]).cast("bigint").alias("filas")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
