"""Workbook feed files into cell rows: the cell table through .xlsx and back, and an odd workbook.

The workbooks are written here from their XML parts; every name and value in them is made up for the tests
or copied from the small test tables.
"""

from __future__ import annotations

import csv
import io
import os
import tempfile
import zipfile
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import duckdb
import pytest

from airline_tables import data_dir
from pista import jobs

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_workbook(path: str, sheets: dict[str, list[list]], shared: list[str] | None = None,
                   styles: str | None = None) -> None:
    """Write an .xlsx whose sheets hold the given rows; a cell is text, None, or a raw (xml, kind, style) tuple."""
    strings = list(shared or [])
    index = {s: i for i, s in enumerate(strings)}

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, tuple):
            body, kind, style = v
            attrs = (f' t="{kind}"' if kind else "") + (f' s="{style}"' if style is not None else "")
            return f'<c r="{ref}"{attrs}>{body}</c>'
        if v not in index:
            index[v] = len(strings)
            strings.append(v)
        return f'<c r="{ref}" t="s"><v>{index[v]}</v></c>'

    parts = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = "".join(f'<row r="{r + 1}">' + "".join(cell(f"{_col(c)}{r + 1}", v) for c, v in enumerate(row))
                           + "</row>" for r, row in enumerate(rows))
        parts[f"xl/worksheets/sheet{n}.xml"] = f'<worksheet xmlns="{NS}"><sheetData>{xml_rows}</sheetData></worksheet>'
    sheet_list = "".join(f'<sheet name="{escape(name)}" sheetId="{n}" r:id="rId{n}"/>'
                         for n, name in enumerate(sheets, start=1))
    parts["xl/workbook.xml"] = f'<workbook xmlns="{NS}" xmlns:r="{RNS}"><sheets>{sheet_list}</sheets></workbook>'
    rels = "".join(f'<Relationship Id="rId{n}" Type="{RNS}/worksheet" Target="worksheets/sheet{n}.xml"/>'
                   for n in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f"{rels}</Relationships>")
    sst = "".join(s if s.startswith("<si>") else f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>"
                  for s in strings)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{NS}">{sst}</sst>'
    if styles:
        parts["xl/styles.xml"] = styles
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)


def _cells(df):
    return sorted((r.archivo, r.hoja, r.fila, tuple(r.celdas)) for r in df.collect())


STYLES = (f'<styleSheet xmlns="{NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
          '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs></styleSheet>')


def _plain_rows(name: str, content: bytes):
    """Rows of a delivery by the csv module and a plain walk over the sheet's XML."""
    if name.endswith(".csv"):
        rows = [r for r in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")) if r]
        for i, row in enumerate(rows):
            yield name, name.rsplit("_", 2)[0], i, tuple((row[k] or None) if k < len(row) else None for k in range(len(rows[0])))
        return
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    main = f"{{{NS}}}"
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = ["".join(t.text or "" for t in s.iter(f"{main}t")) for s in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
        names = [s.get("name") for s in ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{main}sheet")]
        for n, sheet in enumerate(names, 1):
            lines = {}
            for row in ElementTree.fromstring(book.read(f"xl/worksheets/sheet{n}.xml")).iter(f"{main}row"):
                for c in row:
                    text = "".join(t.text or "" for t in c.iter() if t.tag in (f"{main}t", f"{main}v"))
                    text = strings[int(text)] if c.get("t") == "s" else text
                    if text:
                        lines.setdefault(int(row.get("r")), {})["".join(filter(str.isalpha, c.get("r")))] = text
            if lines:
                width = len(lines[min(lines)])
                for line in range(min(lines), max(lines) + 1):
                    yield name, sheet, line - min(lines), tuple(lines.get(line, {}).get(_col(k)) for k in range(width))


def test_deliveries_against_plain_readers(spark):
    rows = duckdb.sql(f"SELECT archivo, contenido FROM '{data_dir('sf0.001')}/archivo_carga.parquet'").fetchall()
    expected = sorted((r for name, content in rows for r in _plain_rows(name, content)), key=repr)
    assert sorted(_cells(jobs.feed_files_cells(spark, data_dir("sf0.001"))), key=repr) == expected
