"""Boarding gate scans as they arrive, as a Structured Streaming job.

Scans are read as a file stream; tickets and gates are static.  The boarding
counter goes by ``ord``, and scans may arrive in any order, so a batch can't
number its own: a late scan would move the numbers of scans boarded before.
Instead every batch writes its accepted scans and how many of them fall into
each range of ``ord``.  Whoever reads the boardings gets them numbered: a
range starts where the counts of the ranges before it end.

Each batch writes into folders named by its ``batch_id``, overwriting them, so
a replayed batch rewrites the same rows instead of adding new ones.  A scan's
own ``ts`` stands in for the clock.  No watermark is set, so late scans are
boarded when they come and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pista.operators.numbering import DEFAULT_BUCKET
from pista.plans import boarding
from pista.sources import sinks
from pista.specs import TABLES

SCAN_SCHEMA = TABLES["escaneo"].ddl


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, file or folder: streaming sources take globs, not bare files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def board_batch(batch: DataFrame, batch_id: int, ticket_aereo: DataFrame, puerta: DataFrame, out: str,
                bucket_size: int = DEFAULT_BUCKET) -> None:
    """Write one micro-batch's accepted scans and their count in each range of ``ord``."""
    accepted = (boarding.scan_checks(batch, ticket_aereo, puerta).filter(F.col("motivo").isNull()).drop("motivo")
                .withColumn("tramo", F.call_function("div", "ord", F.lit(bucket_size))))
    written = sinks.write_table(accepted, f"{out}/aceptados/batch_id={batch_id}")
    sinks.write_table(written.groupBy("tramo").agg(F.count(F.lit(1)).alias("n")), f"{out}/conteos/batch_id={batch_id}")


def run_stream_boardings(spark: SparkSession, scans_path: str, ticket_aereo: DataFrame, puerta: DataFrame,
                         out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every scan file available now, then stop; rerun to resume from the checkpoint."""
    reader = spark.readStream.schema(SCAN_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scans = reader.parquet(exact_glob(scans_path))
    query = (scans.writeStream
             .foreachBatch(lambda df, bid: board_batch(df, bid, ticket_aereo, puerta, out))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def streamed_boardings(spark: SparkSession, out: str, first_id: int) -> DataFrame:
    """All boardings so far, in the bulk result's columns: ids follow ``first_id``, and both id and counter go by ``ord``."""
    before = Window.orderBy("tramo").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    ranges = (spark.read.parquet(f"{out}/conteos").groupBy("tramo").agg(F.sum("n").alias("n"))
              .select("tramo", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("antes")))
    counter = F.col("antes") + F.row_number().over(Window.partitionBy("tramo").orderBy("ord"))
    return (spark.read.parquet(f"{out}/aceptados").join(ranges, "tramo").withColumn("contador", counter.cast("bigint"))
            .select((F.lit(first_id) + F.col("contador")).cast("bigint").alias("id"), "vuelo_id", F.col("ticket_id").alias("ticket_aereo_id"),
                    "puerta_id", F.col("ts").alias("hora_embarque"), F.lit(boarding.BOARDED).alias("estado"), "contador"))


def streamed_audit(spark: SparkSession, out: str) -> DataFrame:
    """One audit row for each boarding so far."""
    return boarding.boarding_audit(streamed_boardings(spark, out, 0))


def final_counter(spark: SparkSession, out: str) -> int:
    """How many scans have been accepted."""
    return int(spark.read.parquet(f"{out}/conteos").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
