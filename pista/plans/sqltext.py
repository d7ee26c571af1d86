"""Snippets shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states what a job returns over the same tables, for tests.
DuckDB divides decimals into doubles, so percentages are computed there in
whole hundredths on integers and scaled exactly.
"""


def pct_sql(n: str, d: str, zero_when_undefined: bool = False) -> str:
    h = f"CASE WHEN ({d}) > 0 THEN (20000 * ({n}) + ({d})) // (2 * ({d})) END"
    if zero_when_undefined:
        h = f"COALESCE({h}, 0)"
    return f"CAST(CAST(({h}) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2))"


def key_sql(x: str) -> str:
    """The comparison key ignoring case, accents and trailing spaces."""
    return f"lower(strip_accents(rtrim({x})))"


def lenient_int_sql(x: str) -> str:
    s = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DECIMAL(38,10))) AS BIGINT) END")


def lenient_bool_sql(x: str) -> str:
    s = f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"
    return (f"CASE WHEN {s} IN ('1','true','t','yes','y','si','sí') THEN TRUE "
            f"WHEN {s} IN ('0','false','f','no','n') THEN FALSE END")


def ts_ok_sql(x: str) -> str:
    """True when the text is a valid yyyy-MM-dd HH:mm:ss time."""
    return (f"(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"AND try_strptime({x}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def date_ok_sql(x: str) -> str:
    """True when the text is a valid yyyy-MM-dd date."""
    return (f"(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL)")


TICKET_ROWS_SQL = """
WITH h AS (SELECT DISTINCT * FROM hoja_carga WHERE hoja = 'ticket_aereo'),
hd AS (SELECT archivo, list_transform(celdas, lambda x: CASE x WHEN 'PNR' THEN 'pnr' WHEN 'PasajeroID' THEN 'pasajero_id'
        WHEN 'VueloID' THEN 'vuelo_id' WHEN 'Asiento' THEN 'asiento' WHEN 'Estado' THEN 'estado_ticket'
        WHEN 'FechaEmision' THEN 'fecha_emision' ELSE x END) AS cab FROM h WHERE fila = 0),
r AS (SELECT h.archivo, h.fila, h.celdas, hd.cab FROM h JOIN hd USING (archivo) WHERE h.fila > 0),
t AS (SELECT archivo, fila,
        nullif(celdas[list_position(cab, 'pnr')], '') AS pnr,
        nullif(celdas[list_position(cab, 'pasajero_id')], '') AS pasajero_id,
        nullif(celdas[list_position(cab, 'vuelo_id')], '') AS vuelo_id,
        nullif(celdas[list_position(cab, 'asiento')], '') AS asiento,
        nullif(celdas[list_position(cab, 'estado_ticket')], '') AS estado_ticket,
        nullif(celdas[list_position(cab, 'fecha_emision')], '') AS fecha_emision,
        nullif(celdas[list_position(cab, 'id')], '') AS id
      FROM r)
"""


def sheet_rows_sql(sheet: str, columns, fallbacks: dict | None = None) -> str:
    """CTEs h, hd, r, t: a sheet's data rows as one text column per wanted header name."""
    fallbacks = fallbacks or {}
    cells = []
    for c in columns:
        if c in fallbacks:
            alt = fallbacks[c]
            cells.append(f"nullif(CASE WHEN list_contains(cab, '{c}') THEN celdas[list_position(cab, '{c}')] "
                         f"ELSE celdas[list_position(cab, '{alt}')] END, '') AS {c}")
        else:
            cells.append(f"nullif(celdas[list_position(cab, '{c}')], '') AS {c}")
    return f"""
WITH h AS (SELECT DISTINCT * FROM hoja_carga WHERE hoja = '{sheet}'),
hd AS (SELECT archivo, celdas AS cab FROM h WHERE fila = 0),
r AS (SELECT h.archivo, h.fila, h.celdas, hd.cab FROM h JOIN hd USING (archivo) WHERE h.fila > 0),
t AS (SELECT archivo, fila, {', '.join(cells)} FROM r)"""


def parsed_sql(c: str, dtype: str) -> str:
    if dtype == "bigint":
        return lenient_int_sql(c)
    if dtype == "int":
        return f"TRY_CAST({lenient_int_sql(c)} AS INTEGER)"
    if dtype == "boolean":
        return lenient_bool_sql(c)
    if dtype == "date":
        return f"CASE WHEN {date_ok_sql(c)} THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    if dtype == "timestamp_ntz":
        return f"CASE WHEN {ts_ok_sql(c)} THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    return c
