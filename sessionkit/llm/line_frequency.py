"""Quality rules: boilerplate lines by how many documents of a host share them.

A line that many documents of one host have in common is navigation, a notice
or a footer, not content. Lines are compared by a hash of their normalised form
(small letters, digits as 0, single spaces). Of every host, lines in more
documents than allowed are removed, and documents that lose most of their words
are rejected. Copies of a text count as one document, so that a text is not
rejected for being copied; copies are the business of de-duplication.

Frequent lines are hot keys by nature. Wherever rows meet them in a join, the
few keys that hold more than a ten-thousandth of all rows are broadcast, which
can be ten thousand at most, and only the others are shuffled.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.llm.storage import stored
from sessionkit.llm.text import split_words, whole_text, word_codes

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
_DIGITS = re.compile(rb"[0-9]+")
# A key with more than this part of all rows is broadcast instead of shuffled.
HOT_SHARE = 10_000


def repeated_words(codes: np.ndarray, window: int = 5) -> int:
    """Words that lie in any window of words which the text holds twice or more."""
    size = len(codes) - window + 1
    if size < 2:
        return 0
    distinct = int(codes.max()) + 1
    windows, names = codes[:size], distinct
    for i in range(1, window):
        if names * distinct >= 2**62:
            windows = np.unique(windows, return_inverse=True)[1]
            names = int(windows.max()) + 1
        windows, names = windows * distinct + codes[i : i + size], names * distinct
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    again = np.zeros(size, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(codes) + 1, np.int64)
    change[:size] += again
    change[window:] -= again
    return int(np.count_nonzero(np.cumsum(change)))


def text_measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    words = split_words(text)
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (
        len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(word_codes(words)),
    )


def line_key(words: list[bytes]) -> int:
    """Hash of a line's normalised words as a signed long."""
    return xxhash.xxh3_64_intdigest(_DIGITS.sub(b"0", b" ".join(words))) - 2**63


def line_words(text: str) -> list[tuple[int, int]]:
    """Key of every different line with words, and the words on all lines like it."""
    found: dict[int, int] = {}
    for line in text.lower().encode().split(b"\n"):
        words = line.split()
        if words:
            key = line_key(words)
            found[key] = found.get(key, 0) + len(words)
    return list(found.items())


def drop_lines(text: str, removed: np.ndarray) -> str:
    """The text without the lines whose keys are ``removed``."""
    gone = set(map(int, removed))
    return "\n".join(line for line in text.split("\n") if not (words := line.lower().encode().split()) or line_key(words) not in gone)


def measured(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the struct ``rules`` of :func:`text_measures`."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    def rules(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_measures(t) for t in texts], columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])

    return docs.withColumn("rules", rules(text))


def join_hot(rows: DataFrame, found: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Joins ``rows`` with ``found``, which has one row per key. Keys that hold
    more than a :data:`HOT_SHARE` part of ``rows`` do not meet in one task."""
    counts = rows.groupBy(*keys).agg(F.count("*").alias("rows"))
    hot = stored(counts.where(F.col("rows") > rows.count() // HOT_SHARE).select(*keys, F.lit(True).alias("hot")), "hot-keys")
    split = rows.join(F.broadcast(hot), keys, "left")
    few = found.join(F.broadcast(hot), keys, "left_semi")
    return (
        split.where("hot").drop("hot").join(F.broadcast(few), keys, how)
        .unionByName(split.where("hot is null").drop("hot").join(found, keys, how))
    )


def frequent_lines(lines: DataFrame, most_documents: int, most_share: float) -> DataFrame:
    """``host`` and ``line`` of all lines that too many texts of a host hold."""
    texts = lines.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > most_documents)
    return counts.join(texts, "host").where(F.col("n") > F.col("texts") * most_share).select("host", "line")


def removed_lines(keyed: DataFrame, most_documents: int, most_share: float) -> DataFrame:
    """For every ``host`` and ``text_key`` with frequent lines their hashes, ``removed``, and words, ``removed_words``."""

    @F.pandas_udf("array<struct<line:long,words:int>>")
    def of_lines(texts: pd.Series) -> pd.Series:
        return texts.map(line_words)

    exploded = keyed.select("host", "text_key", F.inline(of_lines("body")))
    lines = stored(exploded.groupBy("host", "text_key", "line").agg(F.max("words").alias("words")), "host-lines")
    frequent = stored(frequent_lines(lines, most_documents, most_share), "frequent-lines")
    of_texts = join_hot(lines, frequent, ["host", "line"], "inner").groupBy("host", "text_key")
    return stored(of_texts.agg(F.collect_list("line").alias("removed"), F.sum("words").alias("removed_words")), "removed-lines")


def keyed_texts(docs: DataFrame, text: str, host: str, kept: list[str]) -> DataFrame:
    """The columns ``kept`` as the struct ``doc``, the text as ``body``, and the keys of host and text."""
    doc = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.struct(F.lit(None).alias("nothing"))
    return docs.select(doc.alias("doc"), F.struct(F.col(host).alias("name")).alias("host"), F.md5(whole_text(text)).alias("text_key"), whole_text(text).alias("body"))


def with_verdict(rows: DataFrame, least_words: int, least_share: float, most_repeated: float) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to rows with ``rules`` and ``removed_words``."""
    n_words, repeated = F.col("rules.n_words"), F.col("rules.n_repeat_words")
    left = n_words - F.col("removed_words")
    return rows.withColumn("base_failed", (n_words < least_words) | (100 * repeated > F.round(100 * F.lit(most_repeated)) * n_words)).withColumn(
        "kept", ~F.col("base_failed") & (left >= least_words) & (left >= least_share * n_words)
    )


LIMITS = {"least_words": 10, "least_share": 0.3, "most_repeated": 0.2}


def quality_rules(docs: DataFrame, text: str = "text", host: str = "source", most_documents: int = 10, most_share: float = 0.01, **limits: float) -> DataFrame:
    """One row per input row: ``doc`` (all input columns but the text, as a struct) and

    * ``rules``: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
      that equal an earlier one) and ``n_repeat_words`` (words in five-word
      windows that occur again)
    * ``removed_words``: words on lines that more than ``most_documents``
      different texts of the host hold, and more than ``most_share`` of its texts
    * ``base_failed``: fewer than ``least_words`` words, or more than
      ``most_repeated`` of them repeated
    * ``kept``: whether the base rules hold, and at least ``least_words`` words
      and ``least_share`` of all words are left after the removal

    ``limits`` are those of :data:`LIMITS`. NULL text counts as empty and fails;
    NULL is a host of its own. Rows that are repeated get equal results. An empty
    table gives an empty result.
    """
    rows = keyed_texts(docs, text, host, [c for c in docs.columns if c != text])
    removed = removed_lines(rows, most_documents, most_share).drop("removed")
    judged = join_hot(stored(measured(rows, "body").drop("body"), "text-rules"), removed, ["host", "text_key"], "left")
    judged = judged.withColumn("removed_words", F.coalesce("removed_words", F.lit(0)).cast("long"))
    return with_verdict(judged, **LIMITS | limits).select("doc", "rules", "removed_words", "base_failed", "kept")


def clean_documents(docs: DataFrame, text: str = "text", host: str = "source", most_documents: int = 10, most_share: float = 0.01, **limits: float) -> DataFrame:
    """The documents that :func:`quality_rules` keeps, without their frequent lines."""

    @F.pandas_udf("string")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([drop_lines(*row) for row in zip(texts, removed)], dtype=object)

    rows = keyed_texts(docs, text, host, docs.columns)
    joined = join_hot(rows, removed_lines(rows, most_documents, most_share), ["host", "text_key"], "left")
    judged = measured(joined.withColumn("removed_words", F.coalesce("removed_words", F.lit(0))), "body")
    cleaned = F.when(F.col("removed").isNull(), F.col("body")).otherwise(without("body", F.coalesce("removed", F.array().cast("array<long>"))))
    kept = with_verdict(judged, **LIMITS | limits).where("kept")
    return kept.select(*[(cleaned if c == text else F.col("doc").getField(c)).alias(c) for c in docs.columns])
