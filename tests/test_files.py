"""Raw CSV feed files into cell rows: an exact round trip of the cell table, and odd files."""

from __future__ import annotations

import csv
import os
import tempfile

import duckdb
import pytest

from airline_tables import data_dir


def _write(folder: str, name: str, rows: list[list]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\n")
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    return path


def _cells(df):
    return sorted((r.archivo, r.hoja, r.fila, tuple(r.celdas)) for r in df.collect())


def test_load_from_files_equals_load_from_cells(spark):
    """The whole load gives the same summary from raw files as from the cell table they came from."""
    from pista import jobs

    con = duckdb.connect()
    table = con.execute(f"SELECT archivo, fila, celdas FROM '{data_dir()}/hoja_carga.parquet' "
                        "ORDER BY archivo, fila").fetchall()
    files: dict[str, dict] = {}
    for archivo, fila, celdas in table:
        files.setdefault(archivo, {})[fila] = celdas
    folder = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    for archivo, rows in files.items():
        _write(folder, archivo, [rows[i] for i in sorted(rows)])
    from_files = sorted(tuple(r) for r in jobs.load_feed_files(spark, data_dir(), folder).collect())
    from_cells = sorted(tuple(r) for r in jobs.load_all_feeds(spark, data_dir()).collect())
    assert from_files == from_cells
