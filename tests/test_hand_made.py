"""Jobs over a few rows made up for the tests, with the results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pista import jobs
from pista.functions.parse import lenient_int, parse_timestamp
from pista.plans import quarantine
from pista.sources import sinks
from pista.sources.tables import empty_table
from pista.specs import TABLES


def _write(spark, folder, name, ddl, rows):
    spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")


def _tables(spark, folder):
    noon = dt.datetime(2024, 5, 1, 12)
    _write(spark, folder, "aerolinea", "id long, nombre string", [(1, "Uno"), (2, "Dos")])
    _write(spark, folder, "aeropuerto", "id long, codigo_iata string, ciudad string", [(1, "AAA", "Alba"), (2, "BBB", "Brea")])
    _write(spark, folder, "vuelo", "id long, numero_vuelo string, fecha date, hora_salida_programada timestamp_ntz, aerolinea_id long, "
           "aeropuerto_origen_id long, aeropuerto_destino_id long, resultado string, capacidad_pasajeros int",
           [(10, "U1", noon.date(), noon, 1, 1, 2, None, 5), (11, "D1", noon.date(), noon, 2, 2, 1, None, 5),
            (12, "U2", dt.date(2023, 5, 1), noon, 1, 1, 2, None, 5)])
    _write(spark, folder, "pasajero", "id long, nombre string, apellido string, documento string, email string, telefono string, check_in boolean",
           [(7, "Ana", "Paz", "123", None, None, True)])
    _write(spark, folder, "ticket_aereo", "id long, pnr string, pasajero_id long, vuelo_id long, asiento string, estado_ticket string, fecha_emision timestamp_ntz",
           [(20, "ABCDEF", 7, 10, "1A", "USADO", noon), (21, "XXXXXX", 99, 10, "1B", "USADO", noon)])
    _write(spark, folder, "terminal", "id long, nombre string", [(3, "T3")])
    _write(spark, folder, "puerta", "id long, identificador string, terminal_id long", [(4, "G4", 3)])
    _write(spark, folder, "embarque", "id long, vuelo_id long, ticket_aereo_id long, puerta_id long, hora_embarque timestamp_ntz, estado string",
           [(30, 10, 20, 4, noon, "OK"), (31, 10, 20, 5, noon, "OK")])


def test_views_join_only_what_exists(spark, tmp_path):
    folder = str(tmp_path)
    _tables(spark, folder)
    trips = jobs.ticket_itinerary(spark, folder).collect()
    assert [(r.ticket_id, r.nombre_pasajero, r.aerolinea, r.origen, r.destino) for r in trips] == [(20, "Ana Paz", "Uno", "AAA", "BBB")]
    boarded = jobs.boarding_detail(spark, folder).collect()
    assert [(r.embarque_id, r.puerta, r.terminal, r.asiento) for r in boarded] == [(30, "G4", "T3", "1A")]
    found = jobs.search_flights(spark, folder).collect()
    assert [(r.id, r.origen, r.destino) for r in found] == [(10, "Alba", "Brea")]


def test_integers_truncate_exactly_and_times_are_strict(spark):
    texts = {"0.99999999999e0": 0, "-1.9e1": -19, "0.0000001e9": 100, "1e3": 1000, "1e99": None, "0e99": 0, "5e-99": 0, "12.0": 12, "7\n8": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_int("t").alias("v")).collect()
    assert {r.t: r.v for r in got} == texts
    times = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02 03:04:05\n",)], "t string")
    assert [r.v for r in times.select(parse_timestamp("t").alias("v")).collect()] == [dt.datetime(2024, 1, 2, 3, 4, 5), None]


def test_rejects_keep_their_texts(spark, tmp_path):
    texts = [" 12.0 ", 'say "no"', "two\nlines", "a,b"]
    rejects = spark.createDataFrame([(t, ["x", "y"]) for t in texts], "id string, motivos array<string>")
    assert sinks.write_rejects(rejects, f"{tmp_path}/r")
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{tmp_path}/r"))
    assert sorted(r.id for r in back.collect()) == sorted(texts)
    assert not sinks.write_rejects(rejects.filter(F.lit(False)), f"{tmp_path}/none")


def test_all_or_nothing_load_reports_what_the_plain_load_rejects(spark, small_dir):
    plain = {r.tabla: r.filas for r in jobs.load_masters(spark, small_dir).filter("accion = 'rechazado'").collect()}
    got = jobs.load_masters_abort(spark, small_dir).groupBy("tabla").count().collect()
    assert {r.tabla: r["count"] for r in got} == plain


def test_refusals_pass_from_parents_to_children(spark, tmp_path):
    sound = {"aerolinea": [(1,)], "aeropuerto": [(1,)], "terminal": [(1,)], "pasajero": [(1,)],
             "puerta": [(1, {"terminal_id": 1}), (2, {"terminal_id": 9})], "aeronave": [(1, {"aerolinea_id": 1})],
             "vuelo": [(1, {"puerta_id": None}), (2, {"puerta_id": 2}), (3, {"puerta_id": 8})],
             "ticket_aereo": [(1, {"vuelo_id": 1}), (2, {"vuelo_id": 2}), (3, {"vuelo_id": 2, "pasajero_id": 7})],
             "equipaje": [(1, {"ticket_aereo_id": 2, "vuelo_id": 1})], "embarque": []}
    tables = {}
    for name, rows in sound.items():
        spec = TABLES[name]
        tables[name] = spark.createDataFrame(
            [tuple(({k.column: 1 for k in spec.foreign_keys} | {"id": r[0]} | (r[1] if len(r) > 1 else {})).get(c) for c in spec.names)
             for r in rows], spec.ddl)
    refused = {tuple(r) for r in quarantine.quarantine(tables, str(tmp_path / "out")).collect()}
    assert refused == {("puerta", 2, True), ("vuelo", 2, False), ("vuelo", 3, True), ("ticket_aereo", 2, False),
                       ("ticket_aereo", 3, True), ("equipaje", 1, False)}
    assert [r.id for r in spark.read.parquet(str(tmp_path / "out" / "vuelo" / "rechazada=false")).collect()] == [1]
