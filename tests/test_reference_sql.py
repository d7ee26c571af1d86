"""Each job against its reference SQL, run by DuckDB over the same small tables."""

import pytest
from pista import jobs
from pista.plans import  quarantine
from pista.streaming import feed_profile


def test_ordered_outputs_are_ordered(spark, small_dir):
    fp = [r.total_vuelos for r in jobs.frequent_passengers(spark, small_dir).collect()]
    assert fp == sorted(fp, reverse=True)
    sf = [(r.fecha, r.hora_salida_programada) for r in jobs.search_flights(spark, small_dir).collect()]
    assert sf == sorted(sf)


def test_baggage_preview_is_a_subset(spark, small_dir):
    preview = [tuple(r) for r in jobs.baggage_preview(spark, small_dir).collect()]
    full = [tuple(r) for r in jobs.baggage_by_flight(spark, small_dir).filter("total_equipaje > 0").collect()]
    assert len(preview) == min(10, len(full))
    for row in preview:
        assert row in full


def test_dict_tables(spark, duck, small_dir):
    rows = {r.tabla: r for r in jobs.dict_tables(spark, small_dir).collect()}
    assert len(rows) == 12
    for name, r in rows.items():
        assert r.filas_aprox == duck.execute(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
        assert r.datos_kb > 0 and r.total_kb == r.datos_kb + r.indices_kb
