"""The operators applied to the stored tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pista.llm import centroids, filter_audit, language, main_text, mixing, neighbours, ngram_join, personal_data, pieces, toxicity, vector_copies
from pista.sources.tables import read_table


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return pieces.encode_documents(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels."""
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    return neighbours.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix of sources takes from every document."""
    return mixing.mixture_report(read_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(read_table(spark, folder, "pages"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(read_table(spark, folder, "documents"))


def join_similar(spark: SparkSession, folder: str) -> DataFrame:
    """The component of similar documents that each document belongs to."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.span_report(read_table(spark, folder, "documents"))


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"))


def find_vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies every vector has, and the group it belongs to."""
    return vector_copies.near_copies(read_table(spark, folder, "embeddings"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each of their orders, by language."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
