"""Raw feed files as received, and their conversion to text tables.

Every incoming file, CSV or workbook sheet, is held as rows of ``hoja_carga``:
``archivo`` (file name), ``hoja`` (target sheet), ``fila`` (0 is the header,
then 1, 2, ... in file order) and ``celdas`` (cell texts, a null element being
an empty cell).  File order is ``archivo`` ascending, then ``fila``.

The header is joined to its data rows by file name.  There is one header per
file, so that side stays small; adaptive execution turns the join into a
broadcast when it is small enough and splits a skewed file otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pista.functions.text import blank_to_null
from pista.specs import TABLES

FILE_ORDER = ("archivo", "fila")


def distinct_rows(hoja_carga: DataFrame) -> DataFrame:
    """Collapse exact copies of a received row (same file and row number)."""
    return hoja_carga.dropDuplicates(["archivo", "fila"])


def headers(hoja_carga: DataFrame) -> DataFrame:
    """One row per file: archivo, hoja and its header names."""
    return (hoja_carga.filter(F.col("fila") == 0)
            .select("archivo", "hoja", F.col("celdas").alias("cabecera")))


def prepare_feed(hoja_carga: DataFrame) -> DataFrame:
    """Data rows (fila > 0), each copy once, with its file's header attached as ``cabecera``.

    A prepared feed can be written once (partitioned by ``hoja``) and passed
    to every sheet reader, which then only prunes to its sheet.
    """
    rows = distinct_rows(hoja_carga)
    head = headers(rows).drop("hoja")
    return rows.filter(F.col("fila") > 0).join(head, "archivo", "inner")


def data_rows(hoja_carga: DataFrame, sheet: str | None = None) -> DataFrame:
    """Data rows (fila > 0) with their file's header attached; accepts raw or prepared feeds."""
    if "cabecera" in hoja_carga.columns:
        rows = hoja_carga
        return rows if sheet is None else rows.filter(F.col("hoja") == sheet)
    rows = hoja_carga if sheet is None else hoja_carga.filter(F.col("hoja") == sheet)
    return prepare_feed(rows)


def feed_cells(hoja_carga: DataFrame) -> DataFrame:
    """One row per data cell: hoja, archivo, fila, posicion (1-based), columna, texto.

    Texts are unchanged; a row shorter than its header gives null cells.
    """
    rows = data_rows(hoja_carga)
    cells = rows.select(
        "hoja", "archivo", "fila",
        F.posexplode(F.arrays_zip(F.col("cabecera").alias("columna"),
                                  F.col("celdas").alias("texto"))).alias("pos", "celda"))
    return cells.select(
        "hoja", "archivo", "fila",
        (F.col("pos") + 1).cast("int").alias("posicion"),
        F.col("celda.columna").alias("columna"),
        F.col("celda.texto").alias("texto"))


def _cell(header: Column, cells: Column, name: str, fallback: str | None = None) -> Column:
    pos = F.array_position(header, F.lit(name))
    if fallback is not None:
        pos = F.when(pos > 0, pos).otherwise(F.array_position(header, F.lit(fallback)))
    return F.when(pos > 0, blank_to_null(F.element_at(cells, pos.cast("int"))))


def sheet_frame(hoja_carga: DataFrame, sheet: str, columns, renames: dict | None = None,
                fallbacks: dict | None = None) -> DataFrame:
    """A sheet's data rows as one text column per wanted name, plus archivo and fila.

    Header names match exactly.  ``renames`` maps a sent name to a wanted name
    (applied to the header before matching); ``fallbacks`` names a column to
    use when the wanted one is absent from a file's header.  Columns a header
    lacks are null; unknown header columns are dropped.
    """
    renames = renames or {}
    fallbacks = fallbacks or {}
    rows = data_rows(hoja_carga, sheet)
    header = F.col("cabecera")
    if renames:
        header = F.transform(header, lambda h: F.coalesce(_rename(h, renames), h))
    exprs = [F.col("archivo"), F.col("fila")]
    for name in columns:
        exprs.append(_cell(header, F.col("celdas"), name, fallbacks.get(name)).alias(name))
    return rows.select(*exprs)


def _rename(h: Column, renames: dict) -> Column:
    expr = None
    for sent, wanted in renames.items():
        cond = h == F.lit(sent)
        expr = F.when(cond, F.lit(wanted)) if expr is None else expr.when(cond, F.lit(wanted))
    return expr


def table_feed(hoja_carga: DataFrame, table: str) -> DataFrame:
    """A stored table's sheet under the table's own column names, all text.

    The ticket sheet's alternative header names are renamed; the aircraft
    sheet's ``capacidad`` stands in for ``capacidad_pasajeros`` when that is absent.
    """
    spec = TABLES[table]
    if table == "ticket_aereo":
        return sheet_frame(hoja_carga, table, spec.names, renames=spec.aliases)
    fallbacks = {wanted: sent for sent, wanted in spec.aliases.items()}
    return sheet_frame(hoja_carga, table, spec.names, fallbacks=fallbacks)


def read_ticket_feed(hoja_carga: DataFrame) -> DataFrame:
    """Ticket feed rows in the ticket table's text columns, without the feed id."""
    names = [c for c in TABLES["ticket_aereo"].names if c not in ("id", "creado_en")]
    return sheet_frame(hoja_carga, "ticket_aereo", names, renames=TABLES["ticket_aereo"].aliases)
