"""Insert-if-missing loads of the master tables and the audit log.

A feed row is read by its table's spec.  All-empty rows, rows whose id is
already stored and later rows repeating a feed id are ignored.  Every other
row is validated: required values, text lengths, known foreign keys, boolean
tokens, date layouts, and unique natural keys against the stored table and
the rows accepted before it.  Accepted rows keep their id; rows without one
get ids above every stored and feed id, consecutive in file order.

Phase one loads the masters parents first, each child checked against the
already merged parents.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pista.functions import lenient_bool, lenient_int, parse_date, parse_timestamp, too_long
from pista.operators.keys import exists_in, first_marks, max_value, text_keys
from pista.operators.numbering import DEFAULT_BUCKET, consecutive_ids
from pista.sources import feeds
from pista.sources.sinks import side_by_side
from pista.specs import MASTER_ORDER, NOW_DEFAULT, TABLES, TableSpec

LOAD_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


@dataclass
class LoadResult:
    table: DataFrame     # stored rows plus accepted rows
    actions: DataFrame   # archivo, fila, accion for every feed row
    rejects: DataFrame   # archivo, fila, the row's text values, motivos


def parsed(c: str, dtype: str) -> Column:
    """A text column parsed to the spec type."""
    if dtype == "bigint":
        return lenient_int(c)
    if dtype == "int":
        return lenient_int(c).try_cast("int")
    if dtype == "boolean":
        return lenient_bool(c)
    if dtype == "date":
        return parse_date(F.col(c))
    if dtype == "timestamp_ntz":
        return parse_timestamp(F.col(c))
    return F.col(c)


def default_value(col, load_time: dt.datetime) -> Column:
    if col.default == NOW_DEFAULT:
        return F.lit(load_time).cast("timestamp_ntz")
    return F.lit(col.default).cast(col.dtype)


def _r(cond: Column, label: str) -> Column:
    return F.when(cond, F.lit(label))


def row_reasons(spec: TableSpec, fk_ok: dict[str, str]) -> Column:
    """Sorted reasons a row breaks the table's rules, unique keys aside."""
    rs = []
    missing, bad_len, unknown_key, bad_date = [], [], [], []
    for c in spec.columns:
        if c.name in ("id", "creado_en"):
            continue
        v, text = F.col(f"_v_{c.name}"), F.col(c.name)
        if c.name in fk_ok:
            ok = F.col(fk_ok[c.name])
            if c.required:
                missing.append(v.isNull())
                unknown_key.append(v.isNotNull() & ~ok)
            else:
                unknown_key.append(v.isNotNull() & ~ok)
            continue
        if not c.checked:
            continue
        if c.required:
            missing.append(v.isNull())
        elif c.dtype == "boolean":
            rs.append(_r(text.isNotNull() & v.isNull(), f"{c.name}_invalido"))
        elif c.dtype in ("date", "timestamp_ntz"):
            bad_date.append(text.isNotNull() & v.isNull())
        if c.max_len is not None:
            bad_len.append(too_long(c.name, c.max_len))

    def any_of(conds):
        out = F.lit(False)
        for cond in conds:
            out = out | F.coalesce(cond, F.lit(False))
        return out

    rs += [_r(any_of(missing), "valor_faltante"), _r(any_of(bad_len), "largo_excedido"),
           _r(any_of(unknown_key), "clave_desconocida"), _r(any_of(bad_date), "fecha_invalida")]
    return F.array_sort(F.array_compact(F.array(*rs)))


def insert_if_missing(feed: DataFrame, target: DataFrame, spec: TableSpec, parents: dict[str, DataFrame],
                      load_time: dt.datetime = LOAD_TIME, bucket_size: int = DEFAULT_BUCKET,
                      persist=None) -> LoadResult:
    """Insert feed rows whose id is not stored; see the module docstring for the rules.

    ``feed`` is the sheet as text (archivo, fila and the table's columns);
    ``parents`` maps each foreign-key column to the parent table it must name.
    ``persist`` (frame, label) -> frame may write the evaluated feed once, so the
    table, actions and rejects are all derived from the written rows.
    """
    cols = spec.names
    r = feed
    for c in spec.columns:
        r = r.withColumn(f"_v_{c.name}", parsed(c.name, c.dtype))
    if persist is not None:
        r = persist(r, f"{spec.name}_leido")
    base = r
    others = [F.col(c).isNull() for c in cols if c != "id"]
    all_null = F.col("_v_id").isNull()
    for cond in others:
        all_null = all_null & cond
    r = r.withColumn("_empty", all_null)
    r = exists_in(r, "_v_id", target, name="_stored", values=base)
    r = first_marks(r, F.col("_v_id"), feeds.FILE_ORDER, where=~F.col("_empty"), name="_first_id")
    counted = ~F.col("_empty") & ~F.col("_stored") & (F.col("_v_id").isNull() | F.col("_first_id"))
    fk_ok = {}
    for fk in spec.foreign_keys:
        flag = f"_ok_{fk.column}"
        r = exists_in(r, f"_v_{fk.column}", parents[fk.parent], fk.parent_column, name=flag, values=base)
        fk_ok[fk.column] = flag
    r = r.withColumn("_counted", counted).withColumn("_reasons", row_reasons(spec, fk_ok))
    for u in spec.unique:
        clean = F.col("_counted") & (F.size("_reasons") == 0)
        add_key = text_keys(base.select(u), target.select(u), persist=persist and partial(persist, label=f"{spec.name}_{u}_claves"))
        r = exists_in(add_key(r, u, "_uk"), "_uk", add_key(target.select(u), u, "_uk"), "_uk", name="_u_stored",
                      values=add_key(base.select(u), u, "_uk"))
        if persist is not None:
            # Marking and numbering read the rows several times; the stored keys are compared once.
            r = persist(r, f"{spec.name}_{u}")
        r = first_marks(r, F.col("_uk"), feeds.FILE_ORDER, where=clean & ~F.col("_u_stored"), name="_u_first")
        dup = clean & F.col("_uk").isNotNull() & (F.col("_u_stored") | ~F.col("_u_first"))
        r = (r.withColumn("_reasons", F.when(dup, F.array_sort(F.array_append("_reasons", F.lit(f"{u}_repetido"))))
                          .otherwise(F.col("_reasons")))
             .drop("_uk", "_u_stored", "_u_first"))
    accion = (F.when(~F.col("_counted"), F.lit("ignorado"))
              .when(F.size("_reasons") > 0, F.lit("rechazado"))
              .otherwise(F.lit("insertado")))
    r = r.withColumn("accion", accion)
    start = max(max_value(target, "id"), max_value(base, "_v_id"))
    r = consecutive_ids(r, (F.col("accion") == "insertado") & F.col("_v_id").isNull(), feeds.FILE_ORDER,
                        start, "_new_id", bucket_size)
    if persist is not None:
        r = persist(r, spec.name)

    new_cols = []
    for c in spec.columns:
        if c.name == "id":
            v = F.coalesce(F.col("_v_id"), F.col("_new_id"))
        elif c.name == "creado_en":
            v = default_value(c, load_time)
        elif c.default is not None:
            v = F.coalesce(F.col(f"_v_{c.name}"), default_value(c, load_time))
        else:
            v = F.col(f"_v_{c.name}")
        new_cols.append(v.cast(c.dtype).alias(c.name))
    accepted = r.filter(F.col("accion") == "insertado").select(*new_cols)
    table = target.select(*[F.col(c.name).cast(c.dtype) for c in spec.columns]).unionByName(accepted)
    actions = r.select("archivo", "fila", "accion")
    rejects = r.filter(F.col("accion") == "rechazado").select("archivo", "fila", *cols,
                                                             F.col("_reasons").alias("motivos"))
    return LoadResult(table, actions, rejects)


def load_master(hoja_carga: DataFrame, table: str, target: DataFrame, parents: dict[str, DataFrame],
                load_time: dt.datetime = LOAD_TIME, bucket_size: int = DEFAULT_BUCKET,
                persist=None) -> LoadResult:
    """One master sheet into its table.  The flight sheet takes no capacity alias."""
    spec = TABLES[table]
    feed = feeds.table_feed(hoja_carga, table)
    return insert_if_missing(feed, target, spec, parents, load_time, bucket_size, persist)


class LoadAborted(Exception):
    """Raised by an all-or-nothing master load when a table has rejected rows."""

    def __init__(self, table: str, rejects: int):
        super().__init__(f"{rejects} rejected rows in {table}; nothing was written")
        self.table = table
        self.rejects = rejects


ON_ERROR = ("reject", "abort")


def load_masters(hoja_carga: DataFrame, stored: dict[str, DataFrame], write=None, persist=None,
                 load_time: dt.datetime = LOAD_TIME, bucket_size: int = DEFAULT_BUCKET,
                 on_error: str = "reject") -> dict[str, LoadResult]:
    """Phase one: every master table in parent-first order.

    ``stored`` maps table names to their stored frames.  ``write`` (name, result)
    persists a merged table and returns the frame children should read; it lets
    each parent be written once and read back before its children are checked.
    Tables whose parents are all merged load side by side.

    With ``on_error="reject"`` bad rows are left out and reported.  With
    ``"abort"`` the phase is all or nothing: every table is evaluated against
    its unwritten merged parents, and ``LoadAborted`` is raised before any
    ``write`` when one of them has a rejected row.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    results: dict[str, LoadResult] = {}

    def load(name: str) -> LoadResult:
        parents = {fk.parent: results[fk.parent].table if fk.parent in results else stored[fk.parent] for fk in TABLES[name].foreign_keys}
        res = load_master(hoja_carga, name, stored[name], parents, load_time, bucket_size, persist)
        if on_error == "abort":
            if not res.rejects.isEmpty():
                raise LoadAborted(name, res.rejects.count())
        elif write is not None:
            res = LoadResult(write(name, res), res.actions, res.rejects)
        return res

    waiting = list(MASTER_ORDER)
    while waiting:
        ready = [name for name in waiting if not any(fk.parent in waiting for fk in TABLES[name].foreign_keys)]
        results |= side_by_side({name: partial(load, name) for name in ready})
        waiting = [name for name in waiting if name not in ready]
    results = {name: results[name] for name in MASTER_ORDER}
    if on_error == "abort" and write is not None:
        results = {name: LoadResult(write(name, res), res.actions, res.rejects) for name, res in results.items()}
    return results


def load_audit_log(hoja_carga: DataFrame, target: DataFrame, load_time: dt.datetime = LOAD_TIME,
                   bucket_size: int = DEFAULT_BUCKET, persist=None) -> LoadResult:
    """The audit-log sheet into an (initially empty) log table; no foreign key is checked."""
    feed = feeds.table_feed(hoja_carga, "log_cambios")
    return insert_if_missing(feed, target, TABLES["log_cambios"], {}, load_time, bucket_size, persist)


# Reference SQL (DuckDB) of the insert-if-missing loads, written from the same specs.

def _duck_type(dtype: str) -> str:
    return {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "boolean": "BOOLEAN", "date": "DATE",
            "timestamp_ntz": "TIMESTAMP"}[dtype]


def insert_if_missing_sql(table: str, parents: dict[str, str], target: str | None = None) -> str:
    """CTEs ending in ``e`` (every feed row with accion and motivos) and ``n`` (accepted rows with ids)."""
    from pista.plans.sqltext import key_sql, parsed_sql, sheet_rows_sql
    spec = TABLES[table]
    target = target or table
    fallbacks = {wanted: sent for sent, wanted in spec.aliases.items()} if table != "ticket_aereo" else {}
    cols = spec.names
    head = sheet_rows_sql(table, cols, fallbacks)
    parsed_cols = ", ".join(f"{parsed_sql(c.name, c.dtype)} AS v_{c.name}" for c in spec.columns)
    empty = " AND ".join(["v_id IS NULL"] + [f"{c} IS NULL" for c in cols if c != "id"])
    missing, bad_len, unknown, bad_date, extra = [], [], [], [], []
    fk_parent = {fk.column: parents[fk.parent] for fk in spec.foreign_keys}
    for c in spec.columns:
        if c.name in ("id", "creado_en"):
            continue
        v = f"v_{c.name}"
        if c.name in fk_parent:
            ok = f"COALESCE({v} IN (SELECT id FROM {fk_parent[c.name]}), FALSE)"
            if c.required:
                missing.append(f"{v} IS NULL")
                unknown.append(f"({v} IS NOT NULL AND NOT {ok})")
            else:
                unknown.append(f"({v} IS NOT NULL AND NOT {ok})")
            continue
        if not c.checked:
            continue
        if c.required:
            missing.append(f"{v} IS NULL")
        elif c.dtype == "boolean":
            extra.append(f"CASE WHEN {c.name} IS NOT NULL AND {v} IS NULL THEN '{c.name}_invalido' END")
        elif c.dtype in ("date", "timestamp_ntz"):
            bad_date.append(f"({c.name} IS NOT NULL AND {v} IS NULL)")
        if c.max_len is not None:
            bad_len.append(f"COALESCE(length({c.name}) > {c.max_len}, FALSE)")

    def case(conds, label):
        return f"CASE WHEN {' OR '.join(conds) if conds else 'FALSE'} THEN '{label}' END"

    reasons = extra + [case(missing, "valor_faltante"), case(bad_len, "largo_excedido"),
                       case(unknown, "clave_desconocida"), case(bad_date, "fecha_invalida")]
    sql = head + f""",
p AS (SELECT t.*, {parsed_cols} FROM t),
e0 AS (SELECT p.*, ({empty}) AS empty, COALESCE(v_id IN (SELECT id FROM {target}), FALSE) AS stored FROM p),
e1 AS (SELECT e0.*, CASE WHEN NOT empty AND v_id IS NOT NULL THEN row_number() OVER (
          PARTITION BY (NOT empty AND v_id IS NOT NULL), v_id ORDER BY archivo, fila) END AS rn_id FROM e0),
e2 AS (SELECT e1.*, (NOT empty AND NOT stored AND (v_id IS NULL OR rn_id = 1)) AS counted,
          list_sort(list_filter([{', '.join(reasons)}], lambda x: x IS NOT NULL)) AS m0 FROM e1)"""
    prev = "e2"
    for i, u in enumerate(spec.unique):
        sql += f""",
u{i}a AS (SELECT {prev}.*, (counted AND len(m0) = 0) AS clean, {key_sql(u)} AS uk,
          COALESCE({key_sql(u)} IN (SELECT {key_sql(u)} FROM {target}), FALSE) AS ustored FROM {prev}),
u{i}b AS (SELECT * EXCLUDE (clean, uk, ustored, rnu, m0), CASE WHEN clean AND uk IS NOT NULL AND (ustored OR rnu > 1)
          THEN list_sort(list_append(m0, '{u}_repetido')) ELSE m0 END AS m0
          FROM (SELECT *, row_number() OVER (PARTITION BY (clean AND NOT ustored), uk ORDER BY archivo, fila) AS rnu
                FROM u{i}a))"""
        prev = f"u{i}b"
    values = []
    for c in spec.columns:
        if c.name == "id":
            values.append("COALESCE(v_id, new_id) AS id")
        elif c.name == "creado_en":
            values.append("TIMESTAMP '2025-01-01 00:00:00' AS creado_en")
        elif c.default is not None:
            d = "TIMESTAMP '2025-01-01 00:00:00'" if c.default == NOW_DEFAULT else (
                f"'{c.default}'" if isinstance(c.default, str) else str(c.default).upper())
            values.append(f"CAST(COALESCE(v_{c.name}, {d}) AS {_duck_type(c.dtype)}) AS {c.name}")
        else:
            values.append(f"CAST(v_{c.name} AS {_duck_type(c.dtype)}) AS {c.name}")
    sql += f""",
e AS (SELECT *, CASE WHEN NOT counted THEN 'ignorado' WHEN len(m0) > 0 THEN 'rechazado' ELSE 'insertado' END
        AS accion, m0 AS motivos FROM {prev}),
n AS (SELECT e.*, CASE WHEN v_id IS NULL THEN GREATEST(COALESCE((SELECT MAX(id) FROM {target}), 0),
          COALESCE((SELECT MAX(v_id) FROM p), 0)) + row_number() OVER (PARTITION BY v_id IS NULL ORDER BY archivo, fila)
        END AS new_id FROM e WHERE accion = 'insertado'),
acc AS (SELECT {', '.join(values)} FROM n)
"""
    return sql


def _table_sql(table: str, parents: dict[str, str]) -> str:
    cols = ", ".join(TABLES[table].names)
    return insert_if_missing_sql(table, parents) + f"SELECT {cols} FROM {table} UNION ALL SELECT {cols} FROM acc"


LOAD_AIRLINES_SQL = _table_sql("aerolinea", {})
LOAD_AIRPORTS_SQL = _table_sql("aeropuerto", {})
LOAD_TERMINALS_SQL = _table_sql("terminal", {})
LOAD_GATES_SQL = _table_sql("puerta", {"terminal": "terminal"})
LOAD_AIRCRAFT_SQL = _table_sql("aeronave", {"aerolinea": "aerolinea"})
LOAD_FLIGHTS_SQL = _table_sql("vuelo", {"aerolinea": "aerolinea", "aeronave": "aeronave", "aeropuerto": "aeropuerto",
                                        "puerta": "puerta"})
LOAD_PASSENGERS_SQL = _table_sql("pasajero", {})

VALIDATE_FLIGHT_FEED_SQL = insert_if_missing_sql(
    "vuelo", {"aerolinea": "aerolinea", "aeronave": "aeronave", "aeropuerto": "aeropuerto", "puerta": "puerta"}) + \
    "SELECT archivo, fila, motivos FROM e WHERE accion = 'rechazado'"
VALIDATE_PASSENGER_FEED_SQL = insert_if_missing_sql("pasajero", {}) + \
    "SELECT archivo, fila, motivos FROM e WHERE accion = 'rechazado'"
