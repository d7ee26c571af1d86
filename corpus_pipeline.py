"""From raw documents to token ids: filter, deduplicate, mask, mix and encode a corpus.

Each stage takes ``(spark, docs, folder)`` and returns the documents for the
next; the last returns their token ids.  ``run`` writes what each stage
returns and reads it again for the next, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pista.llm import mixing, ngram_join, personal_data, pieces, toxicity
from pista.llm.text import run_folder, stored
from pista.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, doesn't reject."""
    return toxicity.keep_civil(docs, read_table(spark, folder, "labels"))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its word 5-grams."""
    return ngram_join.keep_first(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned until the sources have their target weights."""
    return mixing.mix(docs, numbered=True)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents."""
    return pieces.encode_documents(docs, copy="copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_join", drop_similar),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    out = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{out}/{name}")
    return docs
