"""From raw documents to packed training sequences.

Five stages, each working on all documents that the one before has kept:
toxic documents go, repeated texts go, near duplicates go, the sources are
mixed to their target weights, and the mix is packed into sequences. Every
stage's result is stored as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from sessionkit.llm.queries import fold, table
from sessionkit.llm.storage import stored
from sessionkit.llm.text import word_count


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the toxicity classifier rejects."""
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    return toxicity.drop_toxic(docs, labels)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes from each source what its weight asks for."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lays the documents out in training sequences."""
    return packing.pack(docs, word_count("text") + 1)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
