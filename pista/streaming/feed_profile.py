"""A dictionary of all feed columns, kept up to date while files arrive.

A column's figures add up: rows, cells with a text and the longest of them.
Each micro-batch writes its sums per file and position, and the headers it
met, to folders named by its ``batch_id``; a replayed batch overwrites them.
So a batch costs its own rows alone, and a file may be spread over batches,
its header last.  Whoever reads the dictionary adds up these few figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pista.sources import sinks
from pista.specs import TABLES
from pista.streaming.boardings import exact_glob


def profile_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write the figures of one micro-batch."""
    here = f"batch_id={batch_id}"
    data = batch.filter("fila > 0")
    # Position -1 counts the file's rows, whatever their length.
    cells = F.concat(F.array(F.struct(F.lit(-1).alias("pos"), F.lit(None).cast("string").alias("texto"))),
                     F.transform(F.coalesce("celdas", F.array().cast("array<string>")), lambda t, i: F.struct(i.alias("pos"), t.alias("texto"))))
    length = F.nullif(F.char_length("c.texto"), F.lit(0))
    sinks.write_table(data.select("hoja", "archivo", F.explode(cells).alias("c")).groupBy("hoja", "archivo", "c.pos")
                      .agg(F.count(F.lit(1)).alias("filas"), F.count(length).alias("llenas"), F.max(length).alias("largo")), f"{out}/cifras/{here}")
    sinks.write_table(batch.filter("fila = 0").select("hoja", "archivo", F.posexplode("celdas").alias("pos", "columna"))
                      .groupBy("hoja", "archivo", "columna").agg(F.min("pos").alias("pos")), f"{out}/cabeceras/{here}")


def run_feed_profile(spark: SparkSession, feed_path: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Take in every feed row that has arrived, then stop; run again to go on after the last finished batch."""
    reader = spark.readStream.schema(TABLES["hoja_carga"].ddl)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(exact_glob(feed_path)).writeStream.foreachBatch(lambda df, n: profile_batch(df, n, out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def feed_profile(spark: SparkSession, out: str) -> DataFrame:
    """One row per sheet and column name as sent: files, first and last of them, rows, empty cells and longest text."""
    file = ["hoja", "archivo"]
    sums = (spark.read.parquet(f"{out}/cifras").groupBy(*file, "pos")
            .agg(F.sum("filas").alias("filas"), F.sum("llenas").alias("llenas"), F.max("largo").alias("largo")))
    rows = sums.filter("pos = -1").select(*file, "filas")
    names = spark.read.parquet(f"{out}/cabeceras").filter("columna <> ''").select(*file, "pos", "columna").distinct()
    columns = names.join(rows, file, "left").join(sums.drop("filas"), [*file, "pos"], "left")
    n, full = (F.sum(F.coalesce(c, F.lit(0))) for c in ("filas", "llenas"))
    return columns.groupBy("hoja", "columna").agg(
        F.count_distinct("archivo").alias("archivos"), F.min("archivo").alias("primer_archivo"), F.max("archivo").alias("ultimo_archivo"),
        n.alias("filas"), (n - full).alias("vacias"), F.max("largo").cast("bigint").alias("largo_max"))


STREAM_FEED_PROFILE_SQL = """
WITH h AS (SELECT hoja, archivo, c AS columna, list_position(celdas, c) AS pos FROM
             (SELECT hoja, archivo, celdas, unnest(list_distinct(celdas)) AS c FROM hoja_carga WHERE fila = 0) WHERE c <> ''),
d AS (SELECT h.*, r.fila, nullif(r.celdas[h.pos], '') AS texto
      FROM h LEFT JOIN hoja_carga r ON r.hoja = h.hoja AND r.archivo = h.archivo AND r.fila > 0)
SELECT hoja, columna, COUNT(DISTINCT archivo), MIN(archivo), MAX(archivo), COUNT(fila), COUNT(fila) - COUNT(texto), MAX(length(texto))
FROM d GROUP BY hoja, columna
"""
