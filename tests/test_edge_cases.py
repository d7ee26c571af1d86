"""Hand-made rows for the thresholds and decisions of the views, procedures and loads.

Names, documents and codes below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from pista.plans import analytics, boarding, masters, views
from pista.sources.tables import empty_table
from pista.specs import TABLES

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)
D0 = dt.date(2024, 5, 1)


def _flights(spark, caps):
    rows = [(i, f"XX{i:04d}", D0, T0, T0, 1, 1, None, 1, 2, cap, None, None, None, T0)
            for i, cap in enumerate(caps, start=1)]
    return spark.createDataFrame(rows, TABLES["vuelo"].ddl)


def _tickets(spark, per_flight, passenger=lambda i: 1):
    rows, k = [], 0
    for flight, n in per_flight.items():
        for _ in range(n):
            k += 1
            rows.append((k, f"P{k:05d}", passenger(k), flight, None, "EMITIDO", T0, T0))
    return spark.createDataFrame(rows, TABLES["ticket_aereo"].ddl) if rows else empty_table(spark, "ticket_aereo")


def test_occupancy_bands_and_demand_classes(spark):
    cases = [(0, 100, "0.00", "BAJA", "SIN_RESERVAS"), (23, 160, "14.38", "BAJA", "BAJA_DEMANDA"),
             (50, 100, "50.00", "MEDIA", "MEDIA_DEMANDA"), (70, 100, "70.00", "ALTA", "MEDIA_DEMANDA"),
             (80, 100, "80.00", "ALTA", "ALTA_DEMANDA"), (90, 100, "90.00", "LLENO", "ALTA_DEMANDA"),
             (95, 100, "95.00", "LLENO", "COMPLETO"), (110, 100, "110.00", "LLENO", "COMPLETO"),
             (3, 0, None, "BAJA", "SIN_RESERVAS")]
    vuelo = _flights(spark, [c[1] for c in cases])
    ticket = _tickets(spark, {i: c[0] for i, c in enumerate(cases, start=1)})
    airline = spark.createDataFrame([(1, "Aerolínea de prueba", "ZZ", T0)], TABLES["aerolinea"].ddl)
    occ = {r.vuelo_id: r for r in views.flight_occupancy(vuelo, airline, ticket).collect()}
    cls = {r.vuelo_id: r for r in analytics.classify_flights(vuelo, ticket).collect()}
    for i, (n, cap, pct, band, klass) in enumerate(cases, start=1):
        assert (None if occ[i].porcentaje_ocupacion is None else str(occ[i].porcentaje_ocupacion)) == pct
        assert occ[i].categoria_ocupacion == band
        assert cls[i].clasificacion == klass
    assert occ[8].asientos_disponibles == -10
    assert cls[2].mensaje == "Baja demanda. Ocupación: 14.38%"
    assert cls[1].mensaje == "No hay reservas para este vuelo"
    assert cls[8].mensaje == "Vuelo lleno. Ocupación: 110.00%"


def test_flight_stats_unknown_and_zero_capacity(spark):
    vuelo = _flights(spark, [0, 160])
    ticket = _tickets(spark, {1: 3, 2: 23})
    stats = {r.vuelo_id: r for r in analytics.flight_stats(vuelo, ticket, empty_table(spark, "equipaje"),
                                                          empty_table(spark, "pasajero")).collect()}
    assert str(stats[1].porcentaje_ocupacion) == "0.00" and stats[1].total_pasajeros == 3
    assert str(stats[2].porcentaje_ocupacion) == "14.38" and stats[2].check_in_completados == 0


def test_loyalty_tiers(spark):
    counts = {1: 4, 2: 5, 3: 9, 4: 10, 5: 19, 6: 20, 7: 2}
    rows, k = [], 0
    for p, n in counts.items():
        for _ in range(n):
            k += 1
            rows.append((k, f"P{k:05d}", p, 1, None, "USADO", T0, T0))
    ticket = spark.createDataFrame(rows, TABLES["ticket_aereo"].ddl)
    people = spark.createDataFrame([(p, "Ana", "Prueba", f"D{p}", None, None, False, T0) for p in counts],
                                   TABLES["pasajero"].ddl)
    got = {r.pasajero_id: r.categoria for r in analytics.frequent_passengers(people, ticket).collect()}
    assert got == {1: "BRONZE", 2: "SILVER", 3: "SILVER", 4: "GOLD", 5: "GOLD", 6: "PLATINUM"}


def test_route_capacity_counted_once_or_per_ticket(spark):
    vuelo = _flights(spark, [100, 100]).withColumn("fecha", F.lit(dt.date(2024, 12, 20)))
    ticket = _tickets(spark, {1: 90, 2: 80})
    r7 = analytics.route_profitability(vuelo, ticket).collect()[0]
    r8 = analytics.route_load_factor(vuelo, ticket).collect()[0]
    assert (str(r7.promedio_ocupacion), r7.rentabilidad) == ("1.00", "NO_RENTABLE")
    assert (str(r8.promedio_ocupacion), r8.rentabilidad, r8.total_pasajeros) == ("85.00", "ALTA", 170)


def _feed(spark, sheet, header, rows, archivo=None):
    archivo = archivo or f"{sheet}_20240101_000000.csv"
    data = [(archivo, sheet, 0, header)] + [(archivo, sheet, i, r) for i, r in enumerate(rows, start=1)]
    return spark.createDataFrame(data, TABLES["hoja_carga"].ddl)


def test_insert_if_missing_keeps_first_of_a_new_id(spark):
    target = spark.createDataFrame([(1, "Terminal A", T0)], TABLES["terminal"].ddl)
    feed = _feed(spark, "terminal", ["id", "nombre"], [["7", "Primera"], ["7", "Segunda"], ["1", "Otra"],
                                                        [None, None], [None, "Sin id"]])
    res = masters.load_master(feed, "terminal", target, {})
    got = {r.id: r.nombre for r in res.table.collect()}
    assert got == {1: "Terminal A", 7: "Primera", 8: "Sin id"}
    acts = [r.accion for r in res.actions.orderBy("fila").collect()]
    assert acts == ["insertado", "ignorado", "ignorado", "ignorado", "insertado"]


def test_unique_code_against_target_and_earlier_rows(spark):
    target = spark.createDataFrame([(1, "Una", "AA", T0)], TABLES["aerolinea"].ddl)
    feed = _feed(spark, "aerolinea", ["id", "nombre", "codigo_iata"],
                 [["2", "Dos", "aa "], ["3", None, "BB"], ["4", "Cuatro", "bb"], ["5", "Cinco", "BB"]])
    res = masters.load_master(feed, "aerolinea", target, {})
    rej = {r.fila: list(r.motivos) for r in res.rejects.collect()}
    assert rej == {1: ["codigo_iata_repetido"], 2: ["valor_faltante"], 4: ["codigo_iata_repetido"]}
    assert sorted(r.id for r in res.table.collect()) == [1, 4]


def test_boarding_counter_from_five(spark):
    tickets_t = _tickets(spark, {1: 2})
    gates = spark.createDataFrame([(3, 1, "C4", "LIBRE", T0)], TABLES["puerta"].ddl)
    scans = spark.createDataFrame([(1, 1, 1, 3, T0), (2, 2, 2, 3, T0), (3, 1, 1, 3, T0), (4, None, 1, 3, T0),
                                   (5, 2, 1, 9, T0)], TABLES["escaneo"].ddl)
    out = boarding.boardings_from_outcomes(scans, tickets_t, gates, first_id=100, start=5).orderBy("id").collect()
    assert [(r.id, r.ticket_aereo_id, r.contador) for r in out] == [(101, 1, 6), (102, 1, 7)]
    audit = [r.detalles for r in boarding.boarding_audit(spark.createDataFrame(out)).collect()]
    assert audit == ["Embarque procesado. Total: 6", "Embarque procesado. Total: 7"]
    outcomes = {r.ord: r.motivo for r in boarding.scan_outcomes(scans, tickets_t, gates).collect()}
    assert outcomes == {1: None, 2: "vuelo_distinto", 3: None, 4: "ticket_desconocido", 5: "puerta_desconocida"}


def test_all_or_nothing_master_load(spark):
    import pytest

    from pista.specs import MASTER_ORDER

    stored = {name: empty_table(spark, name) for name in MASTER_ORDER}
    written = []

    def write(name, res):
        written.append(name)
        return res.table

    good = _feed(spark, "aerolinea", ["id", "nombre", "codigo_iata"], [["1", "Una", "AA"], ["2", "Dos", "BB"]])
    res = masters.load_masters(good, stored, write=write, on_error="abort")
    assert written == list(MASTER_ORDER)
    assert sorted(r.id for r in res["aerolinea"].table.collect()) == [1, 2]

    written.clear()
    bad = _feed(spark, "aerolinea", ["id", "nombre", "codigo_iata"], [["1", "Una", "AA"], ["2", None, "BB"]])
    with pytest.raises(masters.LoadAborted) as err:
        masters.load_masters(bad, stored, write=write, on_error="abort")
    assert err.value.table == "aerolinea" and err.value.rejects == 1
    assert written == []
    res = masters.load_masters(bad, stored, write=write)
    assert sorted(r.id for r in res["aerolinea"].table.collect()) == [1]
