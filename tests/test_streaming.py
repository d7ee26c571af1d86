"""Boarding as a stream: restarted and with late scans, it gives the same boardings as one bulk run."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from airline_tables import data_dir, normalized
from pista.operators.keys import max_value
from pista.plans import boarding
from pista.sources.tables import Tables
from pista.streaming import boardings as stream


def test_stream_restart_equals_bulk(spark):
    t = Tables(spark, data_dir())
    first = max_value(t.embarque, "id")
    scans = t.escaneo
    lo = scans.agg(F.min("ord")).first()[0] - 1
    hi = max_value(scans, "ord")
    cuts = [lo, lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi]
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    incoming = f"{work}/escaneo"
    out, checkpoint = f"{work}/salida", f"{work}/checkpoint"

    def arrive(part):
        lo, up = cuts[part], cuts[part + 1]
        (scans.filter((F.col("ord") > lo) & (F.col("ord") <= up)).coalesce(1)
         .write.mode("append").parquet(incoming))

    # The last third arrives before the middle.
    arrive(0)
    arrive(2)
    stream.run_stream_boardings(spark, incoming, t.ticket_aereo, t.puerta, out, checkpoint, max_files_per_trigger=1)
    arrive(1)
    stream.run_stream_boardings(spark, incoming, t.ticket_aereo, t.puerta, out, checkpoint, max_files_per_trigger=1)
    got = normalized([tuple(r) for r in stream.streamed_boardings(spark, out, first).collect()])
    bulk = boarding.boardings_from_outcomes(scans, t.ticket_aereo, t.puerta, first)
    cols = ["id", "vuelo_id", "ticket_aereo_id", "puerta_id", "hora_embarque", "estado", "contador"]
    exp = normalized([tuple(r) for r in bulk.select(*cols).collect()])
    assert spark.read.parquet(f"{out}/conteos").select("batch_id").distinct().count() == 3
    assert got == exp
    assert stream.final_counter(spark, out) == len(exp) == stream.streamed_audit(spark, out).count()
