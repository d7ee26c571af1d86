"""Merging ticket files as they arrive: each file is one load into the table that earlier files left.

Loads one after another need not run one after another.  Whether a row is
taken depends only on its own values and on whether its PNR is known by then,
and a PNR is known from its first valid row on.  So one plan merges all files
of a micro-batch, however many there are, with the same result as a load per
file.

The stored tickets are never rewritten.  A micro-batch writes the tickets it
changed or created, in full, to a folder of its own; the current table is the
stored one with the latest change of each ticket in place.  Every folder is
named by its ``batch_id`` and overwritten when the batch is replayed, and a
batch reads only what earlier batches wrote, so a replay changes nothing.
The names of loaded files are kept too: a file that is sent again is ignored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pista.functions import ci_key
from pista.operators.keys import max_value
from pista.operators.numbering import DEFAULT_BUCKET, consecutive_ids
from pista.plans import tickets
from pista.sources import feeds, sinks
from pista.specs import TABLES
from pista.streaming.boardings import exact_glob

FEED_SCHEMA = TABLES["hoja_carga"].ddl
UPDATED = ("pasajero_id", "vuelo_id", "asiento", "estado_ticket")


@dataclass
class FileLoads:
    changes: DataFrame   # every ticket that a file changed or created, as the last file left it
    actions: DataFrame   # archivo, fila, accion for every feed row
    rejects: DataFrame   # archivo, fila, raw values, motivos


def load_files(hoja_carga: DataFrame, current: DataFrame, pasajero: DataFrame, vuelo: DataFrame, persist,
               load_time: dt.datetime = tickets.LOAD_TIME, bucket_size: int = DEFAULT_BUCKET) -> FileLoads:
    """Merge the ticket files of ``hoja_carga`` into ``current``, each file a load of its own, in name order."""
    rows = persist(tickets.parsed_rows(tickets.ticket_feed_rows(hoja_carga)), "leido")
    keys = rows.select("_k").filter(F.col("_k").isNotNull()).distinct()
    known = persist(current.withColumn("_k", ci_key("pnr")).join(keys, "_k", "left_semi"), "conocidos")

    keyed = tickets.checked_rows(rows.filter(F.col("_k").isNotNull()), rows, pasajero, vuelo)
    in_file = (rows.filter(F.col("_k").isNotNull()).groupBy("archivo", "_k").agg(F.min("fila").alias("fila"))
               .select("archivo", "fila", F.lit(True).alias("_first")))
    r = (keyed.join(in_file, ["archivo", "fila"], "left").withColumn("_first", F.coalesce("_first", F.lit(False)))
         .join(known.select("_k").distinct().withColumn("_stored", F.lit(True)), "_k", "left"))
    r = persist(r, "revisado")
    # The first valid row of an unknown PNR creates its ticket; from then on the PNR is known.
    here = F.struct("archivo", "fila")
    starts = (r.filter(F.col("_first") & F.col("_stored").isNull() & (F.size("_reasons") == 0))
              .groupBy("_k").agg(F.min(here).alias("_start")))
    r = r.join(starts, "_k", "left")
    is_known = F.coalesce(F.col("_stored") | (here > F.col("_start")), F.lit(False))
    blank = F.when(is_known & F.col("estado_ticket").isNull(), F.lit("estado_vacio"))
    r = r.withColumn("motivos", F.when(F.col("_first"), F.array_sort(F.array_compact(F.array_append("_reasons", blank)))))
    r = tickets.with_unkeyed(r.withColumn("accion", F.when(~F.col("_first"), "repetido").when(F.size("motivos") > 0, "rechazado")
                                          .when(is_known, "actualizado").otherwise("insertado")), rows)
    r = persist(consecutive_ids(r, F.col("accion") == "insertado", feeds.FILE_ORDER, max_value(current, "id"), "_new_id", bucket_size), "validado")

    last = (r.filter(F.col("accion") == "actualizado").groupBy("_k")
            .agg(F.max(F.struct("archivo", "fila", F.col("_pid").alias("pasajero_id"), F.col("_vid").alias("vuelo_id"), "asiento", "estado_ticket"))
                 .alias("_last")))
    created = tickets.created_tickets(r.filter(F.col("accion") == "insertado"), load_time, "_k")
    touched = known.join(last, "_k").unionByName(created.join(last, "_k", "left"))
    updated = F.col("_last").isNotNull()
    changes = touched.select(*(F.when(updated, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) if c in UPDATED else F.col(c)
                               for c in tickets.TICKET_COLUMNS))
    return FileLoads(changes, r.select("archivo", "fila", "accion"), tickets.rejected_rows(r))


def _written(spark: SparkSession, path: str, ddl: str, before: int | None) -> DataFrame:
    """Rows of earlier micro-batches (all, if ``before`` is None) with their ``batch_id``; none if nothing is written yet."""
    schema = f"{ddl}, batch_id bigint"
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows if before is None else rows.filter(F.col("batch_id") < before)


def current_tickets(ticket_aereo: DataFrame, out: str, before: int | None = None) -> DataFrame:
    """The ticket table after the files loaded under ``out`` (up to batch ``before``)."""
    ddl = TABLES["ticket_aereo"].ddl
    changes = _written(ticket_aereo.sparkSession, f"{out}/cambios", ddl, before)
    latest = (changes.groupBy("id").agg(F.max_by(F.struct(*tickets.TICKET_COLUMNS), "batch_id").alias("_t")).select("_t.*"))
    return ticket_aereo.select(*tickets.TICKET_COLUMNS).join(changes.select("id").distinct(), "id", "left_anti").unionByName(latest)


def load_batch(batch: DataFrame, batch_id: int, ticket_aereo: DataFrame, pasajero: DataFrame, vuelo: DataFrame, out: str) -> None:
    """Merge one micro-batch of ticket files; see the module docstring."""
    spark = batch.sparkSession
    here = f"batch_id={batch_id}"
    rows = batch.filter(F.col("hoja") == "ticket_aereo")
    loaded = _written(spark, f"{out}/archivos", "archivo string", batch_id).select("archivo").distinct()
    fresh = sinks.write_table(rows.join(loaded, "archivo", "left_anti"), f"{out}/filas/{here}")

    def persist(df: DataFrame, label: str) -> DataFrame:
        return sinks.write_table(df, f"{out}/{label}/{here}")

    res = load_files(fresh, current_tickets(ticket_aereo, out, batch_id), pasajero, vuelo, persist)
    persist(res.changes, "cambios")
    persist(res.actions, "acciones")
    sinks.write_rejects(res.rejects, f"{out}/rechazos/{here}")
    persist(fresh.select("archivo").distinct(), "archivos")


def run_ticket_loads(spark: SparkSession, feed_path: str, ticket_aereo: DataFrame, pasajero: DataFrame, vuelo: DataFrame,
                     out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Merge every ticket file that has arrived, then stop; run again to go on after the last finished batch.

    A ticket file's rows must arrive together, in one Parquet file of the feed.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(exact_glob(feed_path)).writeStream
             .foreachBatch(lambda df, n: load_batch(df, n, ticket_aereo, pasajero, vuelo, out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
