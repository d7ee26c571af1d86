"""Properties of the jobs: plan shape, partition-count independence, one action per feed row, reloads."""

from __future__ import annotations

import duckdb
import pytest

from airline_tables import data_dir, normalized
from pista import jobs
from pista.plans import masters
from pista.sources.tables import Tables

# Jobs that only read; their plans are built without running anything.
READ_ONLY = ["ticket_itinerary", "boarding_detail", "flight_occupancy", "top_occupancy", "baggage_by_flight",
             "flight_detail", "search_flights", "flight_stats", "classify_flights", "frequent_passengers",
             "route_profitability", "route_load_factor", "orphan_tickets", "duplicate_flight_numbers",
             "feed_cells", "read_ticket_feed", "feed_int_parse", "feed_bool_parse", "dedup_ticket_feed",
             "validate_ticket_feed", "ticket_feed_actions", "scan_outcomes", "dict_columns", "dict_keys",
             "dict_foreign_keys"]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_product_and_no_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir())
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


@pytest.mark.parametrize("name", ["flight_occupancy", "frequent_passengers", "scan_outcomes",
                                  "validate_ticket_feed", "dict_keys"])
def test_results_do_not_depend_on_partition_count(spark, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalized([tuple(r) for r in getattr(jobs, name)(spark, data_dir()).collect()]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_whole_load_gives_each_feed_row_one_action(spark):
    summary = {(r.tabla, r.accion): r.filas for r in jobs.load_summary(spark, data_dir()).collect()}
    per_sheet: dict[str, int] = {}
    for (tabla, _accion), n in summary.items():
        per_sheet[tabla] = per_sheet.get(tabla, 0) + n
    con = duckdb.connect()
    rows = dict(con.execute(f"SELECT hoja, count(DISTINCT (archivo, fila)) FROM '{data_dir()}/hoja_carga.parquet' "
                            "WHERE fila > 0 GROUP BY hoja").fetchall())
    assert per_sheet == rows


@pytest.mark.parametrize("table", ["aerolinea", "aeropuerto", "terminal"])
def test_reloading_a_keyed_master_feed_changes_nothing(spark, table):
    t = Tables(spark, data_dir())
    first = masters.load_master(t.hoja_carga, table, t[table], {})
    once = normalized([tuple(r) for r in first.table.collect()])
    second = masters.load_master(t.hoja_carga, table, spark.createDataFrame(once, first.table.schema), {})
    unkeyed = _unkeyed_rows(t.hoja_carga, table)
    inserted = [r for r in second.actions.collect() if r.accion == "insertado"]
    assert len(inserted) <= unkeyed
    if unkeyed == 0:
        assert normalized([tuple(r) for r in second.table.collect()]) == once


def _unkeyed_rows(hoja_carga, table) -> int:
    """Feed rows without a usable id: each load gives them new ids, so they are not idempotent."""
    from pista.functions.parse import lenient_int
    from pista.sources.feeds import table_feed
    return table_feed(hoja_carga, table).filter(lenient_int("id").isNull()).count()
