"""Sinks: written tables, reject files and the work folder of a run.

Every run writes under a fresh subfolder of the session's work folder
(``spark.checkpoint.dir``, a folder shared by the cluster), so reruns never
collide and a written table can be read back to cut long lineage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_SETTING = "spark.checkpoint.dir"


def work_folder(spark: SparkSession) -> str:
    """The shared work folder named by the session.

    On a cluster the session must name one.  A local session that names none
    gets a fresh temporary folder, set as its checkpoint folder for the rest
    of the session.
    """
    base = spark.conf.get(WORK_SETTING, None)
    if not base:
        sc = spark.sparkContext
        base = sc.getCheckpointDir()
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"set {WORK_SETTING} to a folder shared by the cluster")
            base = tempfile.mkdtemp(prefix="pista-work-")
            sc.setCheckpointDir(base)
            base = sc.getCheckpointDir()
    return base.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh subfolder of the work folder for one run of a job."""
    return f"{work_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and return it read back, so later steps start from the files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def persister(out: str):
    """A ``persist(frame, label) -> frame`` that writes under ``out/evaluado/<label>``.

    Each label may be written once per run: writing a second frame under a
    used label would overwrite files that the first one's readers still use.
    """
    used: set[str] = set()

    def persist(df: DataFrame, label: str) -> DataFrame:
        if label in used:
            raise ValueError(f"label {label!r} was already written in this run")
        used.add(label)
        return write_table(df, f"{out}/evaluado/{label}")
    return persist


def side_by_side(jobs: dict[str, Callable]) -> dict:
    """Run independent jobs at the same time, so that small ones don't leave the cluster waiting; results by name."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {name: pool.submit(inheritable_thread_target(SparkSession.active())(job)) for name, job in jobs.items()}
        return {name: job.result() for name, job in running.items()}


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table."""
    df.write.mode("append").parquet(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString().startswith("array"):
            cols.append(F.array_join(F.col(f.name), ";").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_rejects(rejects: DataFrame, path: str) -> bool:
    """Write headed reject files only when there are rejects; returns whether it wrote any.

    Texts keep their white space, quotes and line breaks.
    Reason lists are joined with ';' so each reject stays one CSV line.
    """
    if rejects.isEmpty():
        return False
    (_csv_ready(rejects).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return True


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files as text: only an empty field is null; 'NA' and 'null' stay text."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("inferSchema", False).option("nullValue", None).option("emptyValue", None)
            .csv(path))
