"""The operators applied to a folder of corpus tables.

Each function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``pages.parquet``, and returns its result over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm import (
    exact_dedup, language_model, licenses, line_frequency, mixing, near_dedup, packing, quality, resampling, toxicity, warc,
)
from sessionkit.llm.text import word_count


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, the same in every run and table."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 1024, 2048 or 4096 words with all documents, each
    closed by an end mark."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack(docs, word_count("text") + 1)


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays for its text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.resolve_copies(docs).select("doc.doc_id", *exact_dedup.DECISION)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    groups = near_dedup.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of 1.5 times the corpus takes of every document."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of the labels is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    score = toxicity.toxicity(F.col("text"), toxicity.learn_toxic_words(docs, labels))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; one fold of the labels is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    score = quality.quality(F.col("text"), quality.learn_quality(docs, labels))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and returns what they hold."""
    records = warc.read_archives(warc.archive_pages(table(spark, tables_dir, "pages")))
    stored_digest = F.coalesce(F.sha2("payload", 256), "payload_digest")
    return records.select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", stored_digest.alias("payload_digest"), "record_type",
        F.expr("try_cast(refers_to as bigint)").alias("refers_to"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs, licenses.learn_licenses(docs))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a language model of four folds in five."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (fold("doc_id", 5) == 1).alias("held_out"))
    # An id of NULL has no fold and takes part in the training.
    model = language_model.train(docs.where(~F.coalesce("held_out", F.lit(False))))
    return language_model.score(docs, model, ("doc_id", "held_out")).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents that most resembles the benchmark texts, by
    importance resampling, with the weights of all documents."""
    docs, target = (table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    drawn = resampling.resample(docs, target, longest_run=1, seed=2024)
    return drawn.select("doc.doc_id", "n_features", "weight", "score", "rank")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of every document, and whether it stays once the lines are
    gone that many documents of its source share."""
    judged = line_frequency.quality_rules(table(spark, tables_dir, "documents"))
    return judged.select("doc.doc_id", "rules.*", "removed_words", "base_failed", "kept")
