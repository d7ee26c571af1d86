"""Ticket files merged as a stream, against a plain model that loads one file and one row after another."""

from __future__ import annotations

import datetime as dt
import random

from pista.specs import TABLES
from pista.streaming import ticket_loads

HEADER = ["PNR", "PasajeroID", "VueloID", "Asiento", "Estado", "FechaEmision"]
NOON = dt.datetime(2024, 5, 1, 12)
NOW = dt.datetime(2025, 1, 1)


def _files(seed: int) -> dict[str, list[list]]:
    """Made-up ticket files that repeat a few PNRs, with bad references, empty cells and unknown PNRs."""
    draw = random.Random(seed)
    pick = draw.choice
    return {f"ticket_aereo_2024010{n}_000000.csv": [
        [pick(["AAA", "aaa ", "BBB", "CCC", "DDD", "ddd", None, "E" * 21]), pick(["1", " 2.0 ", "9", "x"]), pick(["1", "2", "2"]),
         pick(["1A", "2B", None]), pick(["USADO", "CONFIRMADO", None, None]), pick([None, "2024-02-03 04:05:06", "2024-02-30 00:00:00"])]
        for _ in range(12)] for n in range(1, 7)}


def _loaded_one_by_one(tickets: list[tuple], files: dict[str, list[list]]) -> list[tuple]:
    table = [list(t) for t in tickets]
    for name in sorted(files):
        seen = set()
        for pnr, passenger, flight, seat, state, issued in files[name]:
            key = pnr and pnr.rstrip().lower()
            if key is None or key in seen:
                continue
            seen.add(key)
            ids = [{"1": 1, " 2.0 ": 2, "2": 2}.get(v) for v in (passenger, flight)]
            same = [t for t in table if t[1].rstrip().lower() == key]
            if None in ids or len(pnr) > 20 or issued == "2024-02-30 00:00:00" or (same and state is None):
                continue
            for t in same:
                t[2:6] = *ids, seat, state
            if not same:
                when = dt.datetime.fromisoformat(issued) if issued else NOW
                table.append([max((t[0] for t in table), default=0) + 1, pnr, *ids, seat, state or "EMITIDO", when, NOW])
    return sorted(map(tuple, table))


def test_batches_restarts_and_repeats_equal_one_load_per_file(spark, tmp_path):
    stored = [(5, "BBB", 1, 1, "9Z", "USADO", NOON, NOON), (7, "bbb ", 2, 1, None, "USADO", NOON, NOON)]
    table = spark.createDataFrame(stored, TABLES["ticket_aereo"].ddl)
    ids = spark.createDataFrame([(1,), (2,)], "id long")
    files = _files(3)
    names = sorted(files)
    feed, out, checkpoint = (str(tmp_path / n) for n in ("feed", "out", "checkpoint"))

    def arrive(some):
        rows = [(n, "ticket_aereo", i, cells) for n in some for i, cells in enumerate([HEADER, *files[n]])]
        spark.createDataFrame(rows, TABLES["hoja_carga"].ddl).coalesce(1).write.mode("append").parquet(feed)

    # Several files in one batch, then a stop, a file sent again, and the rest.
    for some in (names[:3], [names[1], *names[3:5]], names[5:]):
        arrive(some)
        ticket_loads.run_ticket_loads(spark, feed, table, ids, ids, out, checkpoint)
    got = sorted(map(tuple, ticket_loads.current_tickets(table, out).collect()))
    assert got == _loaded_one_by_one(stored, files)
    actions = spark.read.parquet(f"{out}/acciones")
    assert actions.count() == sum(map(len, files.values()))

    # A batch that is replayed finds nothing changed.
    rows = spark.createDataFrame([(names[5], "ticket_aereo", i, c) for i, c in enumerate([HEADER, *files[names[5]]])], TABLES["hoja_carga"].ddl)
    ticket_loads.load_batch(rows, 2, table, ids, ids, out)
    assert sorted(map(tuple, ticket_loads.current_tickets(table, out).collect())) == got
