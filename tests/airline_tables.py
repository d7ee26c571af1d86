"""Where the test tables lie, and how rows are compared."""

from __future__ import annotations

import os

TABLE_NAMES = ("aerolinea", "aeropuerto", "terminal", "puerta", "aeronave", "vuelo", "pasajero",
               "ticket_aereo", "equipaje", "embarque", "escaneo", "hoja_carga")


def data_dir(sf: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def normalized(rows):
    """Rows as sorted tuples, lists turned into tuples, for multiset comparison."""
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


def same_rows(df, con, sql) -> tuple[list, list]:
    got = normalized([tuple(r) for r in df.collect()])
    exp = normalized(con.execute(sql).fetchall())
    return got, exp
