"""Column expressions shared by the text operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pista.sources.sinks import work_folder

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Documents whose checksum of the id leaves 0 when divided by this are kept out of all learning.
FOLDS = 5


def fold(doc_id: Column) -> Column:
    """The fold of a document, 0 to 4; fold 0 is held out.  A null id is in fold 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(1)).cast("int")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work folder; each run of an operator writes to its own."""
    return f"{work_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a frame and read it back: lineage is cut and a lost executor rereads files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(path: str | None, name: str) -> str:
    """The tokenizer file itself, or ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
