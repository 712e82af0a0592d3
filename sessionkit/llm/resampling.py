"""Choosing documents that resemble a target, by importance resampling.

A text is described by the hashed word runs (n-grams) it holds. Comparing how
often each hash bucket occurs in the target texts and in the corpus gives every
bucket a gain, and a document's weight is the mean gain of its runs. Gumbel
noise added to the weights turns "take the highest" into a draw without
replacement in proportion to the weights (Xie et al., 2023).

Texts are scanned once, as UTF-8 bytes: separators collapse to single spaces,
then an overlapped regular expression that looks back for a word's border
yields the span of every run, whose CRC is its bucket. The buckets are stored,
so that counting and weighing read numbers instead of texts.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.llm.storage import stored
from sessionkit.llm.text import whole_text

# Bytes that separate words: all of ASCII but digits and letters. Capitals
# become small letters in the same step.
_WORD_BYTES = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256)).lower()


def run_pattern(words: int) -> regex.Pattern:
    """Matches ``words`` whole words with single spaces between them: the match
    begins at a word's border, and greed takes its last word whole."""
    return regex.compile(rb"(?<![^ ])" + b" ".join([rb"[^ ]+"] * words))


def run_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of words that a pattern
    finds, overlaps included."""
    words = text.translate(_WORD_BYTES).split()
    spaced = b" ".join(words)
    found = [crc32(run[0]) % buckets for pattern in patterns for run in pattern.finditer(spaced, overlapped=True)]
    return len(words), np.array(found, np.int32)


def with_buckets(docs: DataFrame, text: str, longest_run: int, buckets: int) -> DataFrame:
    """``docs`` with the struct ``runs``: ``n_words``, and ``found``, the bucket
    of every run of one to ``longest_run`` words. NULL text has none."""
    patterns = [run_pattern(n) for n in range(1, longest_run + 1)]

    @F.pandas_udf("n_words long, found array<int>")
    def runs(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([run_buckets(t, patterns, buckets) for t in texts], columns=["n_words", "found"])

    return docs.withColumn("runs", runs(F.encode(whole_text(text), "UTF-8")))


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; one row per bucket reaches the driver."""
    counts = np.zeros(buckets)
    for bucket, n in found.select(F.explode("runs.found").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that
    in the corpus, each count raised by one, rounded down."""
    size, target_size = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * target_size))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def mean_gain(found: Column, gains: np.ndarray) -> Column:
    """The mean gain of a document's runs, rounded down; 0 without runs."""

    @F.pandas_udf("long")
    def weight(runs: pd.Series) -> pd.Series:
        return runs.map(lambda buckets: int(gains[buckets].sum()) // len(buckets) if len(buckets) else 0).astype("int64")

    return weight(found)


def draw_noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of seed and id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", longest_run: int = 2,
    buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 0,
) -> DataFrame:
    """One row per input row: ``doc`` (all input columns but the text, as a struct) and

    * ``n_features``: runs of one to ``longest_run`` words, repeats counted
    * ``weight``: their mean gain in thousandths; 0 without runs
    * ``score``: weight plus noise that depends on ``seed`` and id alone
    * ``rank``: place among the drawn documents, NULL for all others

    Drawn are the highest scores, ``percent`` of the documents that have at
    least ``least_words`` words. Equal scores go to the smaller id; a NULL id
    comes last and counts as empty text in the noise. NULL texts have no words,
    in ``target`` (a table with the same text column) as well. Rows that are
    repeated are drawn one by one. An empty corpus gives an empty result.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(kept.alias("doc"), F.col(doc_id).alias("id"), F.col(text).alias("body"))
    scanned = stored(with_buckets(rows, "body", longest_run, buckets).drop("body"), "word-runs")
    wanted = with_buckets(target.select(F.col(text).alias("body")), "body", longest_run, buckets)
    gains = bucket_gains(bucket_counts(scanned, buckets), bucket_counts(wanted, buckets))
    weighed = scanned.select(
        "doc", "id", F.size("runs.found").cast("long").alias("n_features"), mean_gain(F.col("runs.found"), gains).alias("weight"),
        (F.col("runs.n_words") >= least_words).alias("eligible"),
    )
    scored = stored(weighed.withColumn("score", F.col("weight") + draw_noise("id", seed)), "resampling-scores")
    return ranked(scored, percent).select("doc", "n_features", "weight", "score", "rank")


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``rank`` by ``score`` among the highest ``percent`` of the ``eligible`` rows.

    Scores are whole thousandths of a logarithm, so there are fewer than
    100,000 different ones however many documents there are: counts per score
    say where each score's ranks begin, and only documents with equal scores
    are ordered among themselves.
    """
    counts = scored.where("eligible").groupBy("score").count()
    before = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    drawn = F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100)
    starts = counts.select(F.col("score").alias("place"), before.alias("before"), drawn.alias("drawn")).where("before < drawn")
    placed = scored.join(F.broadcast(starts), F.col("eligible") & (F.col("score") == F.col("place")), "left")
    rank = F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last())) + F.col("before")
    drawn_rows = placed.where("place is not null").withColumn("rank", rank)
    others = placed.where("place is null").withColumn("rank", F.lit(None).cast("long"))
    return drawn_rows.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank"))).unionByName(others)
