"""Entry points of every job, each taking (spark, folder).

``folder`` holds the stored tables as ``<name>.parquet``.  Jobs that write
(loads, rejects, boardings, exports) put their output under the session's
work folder, ``spark.checkpoint.dir``, in a fresh subfolder per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pista.plans import analytics, views
from pista.plans import feeds as feed_jobs
from pista.plans import (boarding, dependents, dictionary, full_load, masters, occupancy_store, quarantine, references, registration, tickets,
                         versions)
from pista.plans import sql_surface as sql_surface_plan
from pista.operators.keys import max_value
from pista.sources import files, sinks
from pista.sources.tables import empty_table, table_path
from pista.streaming import boardings as stream
from pista.streaming import feed_profile, ticket_loads
from pista.specs import DESCRIBED, MASTER_ORDER, STORED, TABLES

# Tables a whole load produces, described by the dictionary after it.
LOADED_TABLES = STORED + ("pase_abordar", "log_cambios")
from pista.sources import feeds
from pista.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Views

def flight_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets sold, seats left, exact percentage and occupancy band of every flight."""
    t = _t(spark, folder)
    return views.flight_occupancy(t.vuelo, t.aerolinea, t.ticket_aereo)


def top_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fullest flights by occupancy percentage."""
    t = _t(spark, folder)
    return views.top_occupancy(t.vuelo, t.aerolinea, t.ticket_aereo)


def ticket_itinerary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ticket with passenger, flight, airline and both airport codes."""
    t = _t(spark, folder)
    return views.ticket_itinerary(t.ticket_aereo, t.pasajero, t.vuelo, t.aerolinea, t.aeropuerto)


def boarding_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One row per boarding with flight, passenger, seat, gate, terminal and airline."""
    t = _t(spark, folder)
    return views.boarding_detail(t.embarque, t.vuelo, t.ticket_aereo, t.pasajero, t.puerta, t.terminal,
                                 t.aerolinea)


def baggage_by_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Bags per flight: total and counts per status."""
    t = _t(spark, folder)
    return views.baggage_by_flight(t.vuelo, t.equipaje)


def baggage_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten flights that carry bags, with their bag counts."""
    t = _t(spark, folder)
    return views.baggage_preview(t.vuelo, t.equipaje)


def flight_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flight with airline, aircraft, airports and optional gate and terminal."""
    t = _t(spark, folder)
    return views.flight_detail(t.vuelo, t.aerolinea, t.aeronave, t.aeropuerto, t.puerta, t.terminal)


# Procedures

def search_flights(spark: SparkSession, folder: str) -> DataFrame:
    """One airline's flights in an inclusive date range with origin and destination cities, by date and departure."""
    t = _t(spark, folder)
    return analytics.search_flights(t.vuelo, t.aeropuerto)


def flight_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, bags, checked-in passengers and occupancy percentage of every flight."""
    t = _t(spark, folder)
    return analytics.flight_stats(t.vuelo, t.ticket_aereo, t.equipaje, t.pasajero)


def classify_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Demand class and message of every flight from its occupancy rounded to two places."""
    t = _t(spark, folder)
    return analytics.classify_flights(t.vuelo, t.ticket_aereo)


def frequent_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers holding at least three tickets, most first, with a loyalty tier."""
    t = _t(spark, folder)
    return analytics.frequent_passengers(t.pasajero, t.ticket_aereo)


def route_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Profitability band per directed route over recent flights, capacity counted once per ticket."""
    t = _t(spark, folder)
    return analytics.route_profitability(t.vuelo, t.ticket_aereo)


def route_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Load factor and profitability band per directed route over recent flights, capacity counted once per flight."""
    t = _t(spark, folder)
    return analytics.route_load_factor(t.vuelo, t.ticket_aereo)


def route_profitability_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Load factor of every directed route over recent flights, split by operating airline."""
    t = _t(spark, folder)
    return analytics.route_profitability_by_airline(t.vuelo, t.ticket_aereo)


def route_load_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The route report as it stood on each day a directed route was flown."""
    t = _t(spark, folder)
    return analytics.route_load_trend(t.vuelo, t.ticket_aereo)


def overlapping_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers booked on two flights at the same time, once per pair of flights."""
    t = _t(spark, folder)
    return analytics.overlapping_tickets(t.ticket_aereo, t.vuelo)


def duplicate_flight_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored flights that share a flight number and date."""
    return analytics.duplicate_flight_numbers(_t(spark, folder).vuelo)


def orphan_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tickets whose passenger or flight does not exist."""
    t = _t(spark, folder)
    return analytics.orphan_tickets(t.ticket_aereo, t.pasajero, t.vuelo)


# Feeds

def feed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """All feed sheets as one long table of named text cells."""
    return feeds.feed_cells(_t(spark, folder).hoja_carga)


def read_ticket_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket feed row as text under the ticket table's column names, in file order."""
    return feeds.read_ticket_feed(_t(spark, folder).hoja_carga)


def feed_int_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every id-like feed cell parsed leniently into a 64-bit integer."""
    return feed_jobs.feed_int_parse(_t(spark, folder).hoja_carga)


def feed_bool_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every boolean feed cell parsed with the lenient yes/no tokens."""
    return feed_jobs.feed_bool_parse(_t(spark, folder).hoja_carga)


def feed_unknown_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Feed header columns that no load accepts."""
    return feed_jobs.feed_unknown_columns(_t(spark, folder).hoja_carga)


def dedup_ticket_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The first ticket feed row per PNR in file order."""
    return feed_jobs.dedup_ticket_feed(_t(spark, folder).hoja_carga)


# Ticket load

def _ticket_merge(spark: SparkSession, folder: str) -> tickets.TicketMerge:
    t = _t(spark, folder)
    out = sinks.new_run_folder(spark, "ticket_merge")
    return tickets.merge_tickets(t.hoja_carga, t.ticket_aereo, t.pasajero, t.vuelo, persist=_persist(out))


def validate_ticket_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket feed rows the ticket load rejects, with raw values and every reason."""
    t = _t(spark, folder)
    out = sinks.new_run_folder(spark, "validate_tickets")
    rejects = sinks.write_table(tickets.validate_ticket_feed(t.hoja_carga, t.ticket_aereo, t.pasajero, t.vuelo), f"{out}/rechazados")
    sinks.write_rejects(rejects, f"{out}/rechazos/ticket_aereo")
    return rejects


def ticket_feed_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The one action of the ticket merge for every ticket feed row."""
    t = _t(spark, folder)
    return tickets.ticket_feed_actions(t.hoja_carga, t.ticket_aereo, t.pasajero, t.vuelo)


def ticket_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket id each merged ticket feed row updated or was given."""
    return _ticket_merge(spark, folder).id_map


def load_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ticket feed; write the merged table and the reject file; return the table."""
    out = sinks.new_run_folder(spark, "load_tickets")
    t = _t(spark, folder)
    m = tickets.merge_tickets(t.hoja_carga, t.ticket_aereo, t.pasajero, t.vuelo, persist=_persist(out))
    table = sinks.write_table(m.table, f"{out}/tablas/ticket_aereo")
    sinks.write_rejects(m.rejects, f"{out}/rechazos/ticket_aereo")
    sinks.write_table(m.actions.groupBy("accion").count(), f"{out}/resumen/ticket_aereo")
    return table


def stream_ticket_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ticket files of the feed as a stream, each file one load; return the ticket table after the last."""
    out = sinks.new_run_folder(spark, "stream_ticket_loads")
    t = _t(spark, folder)
    ticket_loads.run_ticket_loads(spark, table_path(folder, "hoja_carga"), t.ticket_aereo, t.pasajero, t.vuelo,
                                  f"{out}/salida", f"{out}/checkpoint")
    return ticket_loads.current_tickets(t.ticket_aereo, f"{out}/salida")


# Master loads

def _persist(out: str):
    return sinks.persister(out)


def _summary(actions: DataFrame, table: str) -> DataFrame:
    return actions.groupBy("accion").count().select(F.lit(table).alias("tabla"), "accion",
                                                    F.col("count").alias("filas"))


def _master(spark: SparkSession, folder: str, table: str) -> tuple[str, masters.LoadResult]:
    out = sinks.new_run_folder(spark, f"load_{table}")
    t = _t(spark, folder)
    parents = {fk.parent: t[fk.parent] for fk in TABLES[table].foreign_keys}
    res = masters.load_master(t.hoja_carga, table, t[table], parents, persist=_persist(out))
    return out, res


def _write_load(out: str, table: str, res) -> DataFrame:
    written = sinks.write_table(res.table, f"{out}/tablas/{table}")
    sinks.write_rejects(res.rejects, f"{out}/rechazos/{table}")
    sinks.write_table(_summary(res.actions, table), f"{out}/resumen/{table}")
    return written


def _load_master_job(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        out, res = _master(spark, folder, table)
        return _write_load(out, table, res)
    job.__name__ = f"load_{table}"
    job.__doc__ = f"Insert-if-missing load of the {table} sheet; writes table, rejects and counts."
    return job


load_airlines = _load_master_job("aerolinea")
load_airports = _load_master_job("aeropuerto")
load_terminals = _load_master_job("terminal")
load_gates = _load_master_job("puerta")
load_aircraft = _load_master_job("aeronave")
load_flights = _load_master_job("vuelo")
load_passengers = _load_master_job("pasajero")


def _validate_master(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        out, res = _master(spark, folder, table)
        sinks.write_rejects(res.rejects, f"{out}/rechazos/{table}")
        return res.rejects.select("archivo", "fila", "motivos")
    job.__name__ = f"validate_{table}_feed"
    job.__doc__ = f"Rejected rows of the {table} sheet with their reasons; writes the reject file."
    return job


validate_flight_feed = _validate_master("vuelo")
validate_passenger_feed = _validate_master("pasajero")


def load_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Phase one over all master sheets; writes every merged table and returns the counts per action."""
    out = sinks.new_run_folder(spark, "load_masters")
    t = _t(spark, folder)
    stored = {name: t[name] for name in MASTER_ORDER}

    def write(name, res):
        return _write_load(out, name, res)

    results = masters.load_masters(t.hoja_carga, stored, write=write, persist=_persist(out))
    return spark.read.parquet(*[f"{out}/resumen/{name}" for name in results])


def load_masters_abort(spark: SparkSession, folder: str) -> DataFrame:
    """The master load, all or nothing; returns the rejected rows of all sheets.

    One rejected row keeps all seven tables from being written; the reject
    files then say why.
    """
    out = sinks.new_run_folder(spark, "load_masters_abort")
    t = _t(spark, folder)
    results = masters.load_masters(t.hoja_carga, {name: t[name] for name in MASTER_ORDER}, persist=_persist(out))
    rejected = [res.rejects.select(F.lit(name).alias("tabla"), "archivo", "fila") for name, res in results.items()]
    reported = [sinks.write_rejects(res.rejects, f"{out}/rechazos/{name}") for name, res in results.items()]
    if not any(reported):
        for name, res in results.items():
            sinks.write_table(res.table, f"{out}/tablas/{name}")
    return reduce(DataFrame.unionByName, rejected)


def load_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit-log sheet into an empty log table; writes the table and rejects with reasons."""
    out = sinks.new_run_folder(spark, "load_audit_log")
    t = _t(spark, folder)
    res = masters.load_audit_log(t.hoja_carga, empty_table(spark, "log_cambios"), persist=_persist(out))
    return _write_load(out, "log_cambios", res)


# Dependent loads

def _dependent(spark: SparkSession, folder: str, table: str, out: str) -> masters.LoadResult:
    t = _t(spark, folder)
    target = empty_table(spark, table) if not TABLES[table].stored else t[table]
    parents = {fk.parent: t[fk.parent] for fk in TABLES[table].foreign_keys}
    return dependents.load_dependent(t.hoja_carga, table, target, parents, persist=_persist(out))


def _load_dependent_job(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        out = sinks.new_run_folder(spark, f"load_{table}")
        return _write_load(out, table, _dependent(spark, folder, table, out))
    job.__name__ = f"load_{table}"
    job.__doc__ = f"Patch-upsert load of the {table} sheet; writes table, rejects and counts."
    return job


load_boarding_passes = _load_dependent_job("pase_abordar")
load_bags = _load_dependent_job("equipaje")
load_boardings = _load_dependent_job("embarque")


def _validate_dependent(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        out = sinks.new_run_folder(spark, f"validate_{table}")
        res = _dependent(spark, folder, table, out)
        sinks.write_rejects(res.rejects, f"{out}/rechazos/{table}")
        return res.rejects.select("archivo", "fila", "motivos")
    job.__name__ = f"validate_{table}_feed"
    job.__doc__ = f"Rejected rows of the {table} sheet with their reasons; writes the reject file."
    return job


validate_pass_feed = _validate_dependent("pase_abordar")
validate_bag_feed = _validate_dependent("equipaje")
validate_boarding_feed = _validate_dependent("embarque")


def bag_feed_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The one action of the bag load for every bag feed row."""
    out = sinks.new_run_folder(spark, "bag_feed_actions")
    return _dependent(spark, folder, "equipaje", out).actions


# Gate scans

def scan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every gate scan with its outcome and the running boarding counter after it."""
    t = _t(spark, folder)
    out = sinks.new_run_folder(spark, "scan_outcomes")
    return boarding.scan_outcomes(t.escaneo, t.ticket_aereo, t.puerta, persist=_persist(out))


def _new_boardings(spark: SparkSession, folder: str, out: str) -> DataFrame:
    t = _t(spark, folder)
    first = max_value(t.embarque, "id")
    return boarding.boardings_from_outcomes(t.escaneo, t.ticket_aereo, t.puerta, first, persist=_persist(out))


def process_boardings(spark: SparkSession, folder: str) -> DataFrame:
    """Board all scans; write boardings and audit rows, record the final counter; return the boardings.

    ``tablas/embarque`` of the run holds the new rows alone, as a part to add to the boarding table.
    """
    out = sinks.new_run_folder(spark, "process_boardings")
    new = sinks.write_table(_new_boardings(spark, folder, out), f"{out}/nuevos_embarques")
    sinks.append_table(boarding.as_boarding_rows(new, boarding_load_time()), f"{out}/tablas/embarque")
    sinks.append_table(boarding.boarding_audit(new), f"{out}/tablas/log_cambios")
    sinks.write_table(new.agg(F.coalesce(F.max("contador"), F.lit(0)).alias("contador")), f"{out}/contador")
    return new


def boarding_closeout(spark: SparkSession, folder: str) -> DataFrame:
    """Board all scans, then count boarded and missing tickets of every flight."""
    t = _t(spark, folder)
    return boarding.closeout(t.vuelo, t.ticket_aereo, t.embarque, process_boardings(spark, folder))


def boarding_audit_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of bulk boarding, appended to the audit log of the run."""
    out = sinks.new_run_folder(spark, "boarding_audit")
    audit = boarding.boarding_audit(_new_boardings(spark, folder, out))
    sinks.append_table(audit, f"{out}/tablas/log_cambios")
    return spark.read.parquet(f"{out}/tablas/log_cambios")


def boarding_load_time():
    return registration.LOAD_TIME


# Flight registration

def _registration(spark: SparkSession, folder: str, out: str) -> registration.Registration:
    t = _t(spark, folder)
    return registration.register_flights(t.hoja_carga, t.vuelo, t.aeronave, t.aerolinea, t.aeropuerto,
                                         persist=_persist(out))


def register_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Register the requested flights; write accepted flights and their audit rows; return outcomes.

    ``tablas/vuelo`` of the run holds the new rows alone, as a part to add to the flight table.
    """
    out = sinks.new_run_folder(spark, "register_flights")
    reg = _registration(spark, folder, out)
    outcomes = sinks.write_table(reg.outcomes, f"{out}/resultados")
    sinks.append_table(reg.flights, f"{out}/tablas/vuelo")
    sinks.append_table(reg.audit, f"{out}/tablas/log_cambios")
    return outcomes


def registration_audit_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of bulk flight registration, one per accepted request."""
    out = sinks.new_run_folder(spark, "registration_audit")
    sinks.append_table(_registration(spark, folder, out).audit, f"{out}/tablas/log_cambios")
    return spark.read.parquet(f"{out}/tablas/log_cambios")


# Data dictionary

def _described(spark: SparkSession, folder: str, names=DESCRIBED) -> dict[str, DataFrame]:
    t = _t(spark, folder)
    return {name: t[name] for name in names}


def dict_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and stored size of every table."""
    return dictionary.dict_tables(_described(spark, folder))


def dict_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every table with position, type, null count and longest text."""
    return dictionary.dict_columns(_described(spark, folder))


def dict_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every reference between stored tables with the count of rows that point nowhere."""
    return dictionary.dict_foreign_keys(_described(spark, folder, STORED))


def find_references(spark: SparkSession, folder: str) -> DataFrame:
    """References between the stored tables found in their values, with the rows that point nowhere."""
    return references.find_references(_stored(spark, folder), _persist(sinks.new_run_folder(spark, "find_references")))


def stream_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the feed's columns as its rows arrive; return the dictionary after the last."""
    out = sinks.new_run_folder(spark, "stream_feed_profile")
    feed_profile.run_feed_profile(spark, table_path(folder, "hoja_carga"), f"{out}/salida", f"{out}/checkpoint")
    return feed_profile.feed_profile(spark, f"{out}/salida")


def dict_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared primary and unique key with the count of rows that break it."""
    return dictionary.dict_keys(_described(spark, folder, STORED))


def dict_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of tables, columns, foreign keys and keys the dictionary describes."""
    return dictionary.dict_totals(spark, _described(spark, folder))


def dictionary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the column dictionary as one CSV file per table and return the files read back."""
    out = sinks.new_run_folder(spark, "dictionary_export")
    columns = sinks.write_table(dictionary.dict_columns(_described(spark, folder)), f"{out}/columnas")
    dictionary.export_dictionary(columns, f"{out}/diccionario")
    return dictionary.read_exported_dictionary(spark, f"{out}/diccionario")


def stream_boardings(spark: SparkSession, folder: str) -> DataFrame:
    """Board the scans of ``folder`` as a stream to completion; write the audit rows; return the boardings."""
    out = sinks.new_run_folder(spark, "stream_boardings")
    t = _t(spark, folder)
    stream.run_stream_boardings(spark, table_path(folder, "escaneo"), t.ticket_aereo, t.puerta, f"{out}/salida", f"{out}/checkpoint")
    sinks.append_table(stream.streamed_audit(spark, f"{out}/salida"), f"{out}/tablas/log_cambios")
    return stream.streamed_boardings(spark, f"{out}/salida", max_value(t.embarque, "id"))


# Whole load and the jobs built on it

def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _described(spark, folder, STORED)


def load_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole three-phase load; return the summary of actions per table."""
    out = sinks.new_run_folder(spark, "load_all_feeds")
    t = _t(spark, folder)
    return full_load.load_all_feeds(t.hoja_carga, _stored(spark, folder), out).summary


def load_feed_files(spark: SparkSession, folder: str, feed_paths: str | list[str]) -> DataFrame:
    """The whole load from raw feed files (headed CSV and workbooks) instead of the stored cell table.

    The files are read into cell rows and written once, so the three phases
    start from files; returns the summary of actions per table.
    """
    out = sinks.new_run_folder(spark, "load_feed_files")
    cells = sinks.write_table(files.feed_cells_from_files(spark, feed_paths), f"{out}/celdas")
    return full_load.load_all_feeds(cells, _stored(spark, folder), f"{out}/carga").summary


def feed_files_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Put the deliveries of ``archivo_carga`` into a folder, read them all into cell rows, and report unreadable files."""
    out = sinks.new_run_folder(spark, "feed_files_cells")
    landed = files.unpack_files(_t(spark, folder).archivo_carga, f"{out}/archivos")
    books, broken = files.read_workbooks(spark, landed)
    sinks.write_table(files.unreadable_files(spark, landed, broken), f"{out}/ilegibles")
    return sinks.write_table(files.csv_feed_cells(spark, landed).unionByName(books), f"{out}/celdas")


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per table and action of the whole load (inserted, updated, ignored, rejected, repeat)."""
    return load_all_feeds(spark, folder)


def load_then_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The main run: the whole load, then the dictionary of the loaded tables, written as files."""
    out = sinks.new_run_folder(spark, "load_then_dictionary")
    t = _t(spark, folder)
    res = full_load.load_all_feeds(t.hoja_carga, _stored(spark, folder), f"{out}/carga")
    loaded = {name: res.tables[name] for name in LOADED_TABLES}
    columns = sinks.write_table(dictionary.dict_columns(loaded), f"{out}/columnas")
    sinks.write_table(dictionary.dict_tables(loaded), f"{out}/tablas")
    # Passes and the audit log are loaded too, so their references and keys are described as well.
    sinks.write_table(dictionary.dict_foreign_keys(loaded), f"{out}/claves_foraneas")
    sinks.write_table(dictionary.dict_keys(loaded), f"{out}/claves")
    dictionary.export_dictionary(columns, f"{out}/diccionario")
    return dictionary.read_exported_dictionary(spark, f"{out}/diccionario")


def load_then_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The whole load, then every column of the loaded tables with its nullability, default, key, reference and nulls."""
    out = sinks.new_run_folder(spark, "load_then_columns")
    res = full_load.load_all_feeds(_t(spark, folder).hoja_carga, _stored(spark, folder), f"{out}/carga")
    columns = dictionary.dict_columns({name: res.tables[name] for name in LOADED_TABLES})
    written = sinks.write_table(dictionary.describe_structure(columns), f"{out}/columnas")
    dictionary.export_dictionary(written, f"{out}/diccionario")
    return written


def load_then_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job: merge the ticket feed, then every flight's occupancy over the merged tickets."""
    out = sinks.new_run_folder(spark, "load_then_occupancy")
    t = _t(spark, folder)
    m = tickets.merge_tickets(t.hoja_carga, t.ticket_aereo, t.pasajero, t.vuelo, persist=_persist(out))
    merged = sinks.write_table(m.table, f"{out}/tablas/ticket_aereo")
    sinks.write_rejects(m.rejects, f"{out}/rechazos/ticket_aereo")
    return views.flight_occupancy(t.vuelo, t.aerolinea, merged)


def load_rerun_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole load, then once more over its own output; return the tables that the second run changed.

    Rows with an id or a known key change nothing.  Rows without either are added again.
    """
    out = sinks.new_run_folder(spark, "load_rerun")
    feed = _t(spark, folder).hoja_carga
    first = full_load.load_all_feeds(feed, _stored(spark, folder), f"{out}/primera").tables
    second = full_load.load_all_feeds(feed, first, f"{out}/segunda").tables
    return sinks.write_table(versions.changes(first, second), f"{out}/cambios")


def occupancy_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ticket feed, refresh the stored occupancy of the months concerned, and return the flights that changed."""
    out = sinks.new_run_folder(spark, "occupancy_changes")
    t = _t(spark, folder)
    occupancy_store.write_months(occupancy_store.occupancy_by_month(t.vuelo, t.ticket_aereo), f"{out}/ocupacion")
    m = tickets.merge_tickets(t.hoja_carga, t.ticket_aereo, t.pasajero, t.vuelo, persist=_persist(out))
    merged = sinks.write_table(m.table, f"{out}/tablas/ticket_aereo")
    moved = sinks.write_table(occupancy_store.moved_tickets(t.ticket_aereo, merged, m.id_map), f"{out}/movidos")
    changed = sinks.write_table(occupancy_store.occupancy_changes(t.vuelo, t.ticket_aereo, moved), f"{out}/cambios")
    months = changed.select("mes").distinct()
    flights = t.vuelo.join(months, F.trunc("fecha", "month") == F.col("mes"), "left_semi")
    occupancy_store.write_months(occupancy_store.occupancy_by_month(flights, merged), f"{out}/ocupacion")
    return changed


def quarantine_broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Split the stored tables by whether their references hold; return the refused rows."""
    return quarantine.quarantine(_stored(spark, folder), sinks.new_run_folder(spark, "quarantine"))


def sql_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Register the views and procedures for SQL and run one example call of each."""
    return sql_surface_plan.sql_surface(spark, _t(spark, folder))
