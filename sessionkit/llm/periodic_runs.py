"""Passages that repeat with a period, such as looped lines or lists.

A run is a stretch of words in which words ``period`` apart are equal, as long
as it can be. Runs are found octave by octave of their period (1, 2-3, 4-7,
...). For an octave that starts at ``low``, a document is cut at every
``2 * low`` words; a run is long enough to hold at least one of these borders
and more than ``low`` words after it, as it repeats at least four times. Around every such
border lies a tile of a few octaves' width, which overlaps its neighbours. The
Z-functions of the tile, forwards and backwards from its border, say for every
period of the octave how far words keep repeating on both sides.

Tiles are independent, so they are spread over the cluster, also those of one
long document. What they find are pieces of runs; pieces of one document and
period that touch are joined to the whole run. Borders at which the next words do
not come again at any distance of the octave are left out at once: fingerprints
of all stretches of ``low`` words, each made from two of the octave before, show
that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from sessionkit.llm.storage import stored
from sessionkit.llm.text import split_words, whole_text, word_codes

# Words up to which neighbouring tiles of one octave travel in one row.
STRIP_WORDS = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)


def reach(low: int) -> int:
    """Words past the first border in a run that repeat there at the least."""
    return max(3, low + 1)


def _joined(prints: np.ndarray, following: np.ndarray) -> np.ndarray:
    return (prints ^ (prints >> np.uint64(29))) * _MIX + following


def repeating_borders(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For every octave of periods the borders at which a run may lie."""
    n, low = len(codes), 1
    prints = single = (codes.astype(np.uint64) + np.uint64(1)) * _MIX
    while 4 * low <= n:
        step, wide = 2 * low, prints
        for place in range(low, reach(low)):
            wide = _joined(wide[: n - place], single[place:])
        # One row per border, with the prints of the words that follow it.
        rows = np.zeros(-(-len(wide) // step) * step, np.uint64)
        rows[: len(wide)] = wide
        rows = rows.reshape(-1, step)
        # Distances low to 2 * low - 1 lie within the row.
        borders = np.flatnonzero((rows[:, low:] == rows[:, :1]).any(axis=1)) * step
        if len(borders):
            yield low, borders
        prints = _joined(prints[:-low], prints[low:])
        low = step


def strips(codes: np.ndarray) -> Iterator[tuple[int, int, list[int], np.ndarray]]:
    """Octave, first word, borders and words of every strip of tiles. Tiles
    that overlap share a strip until it reaches its length."""
    for low, borders in repeating_borders(codes):
        before, after = 2 * low, 4 * low + reach(low)
        while len(borders):
            joined = np.flatnonzero((np.diff(borders) > before + after) | (borders[1:] - borders[0] > STRIP_WORDS))
            size = joined[0] + 1 if len(joined) else len(borders)
            start = max(0, int(borders[0]) - before)
            yield low, start, (borders[:size] - start).tolist(), codes[start : borders[size - 1] + after].astype(np.int32)
            borders = borders[size:]


def z_function(values: list[int], limit: int) -> list[int]:
    """For each of the first ``limit`` places the number of values from there
    on that equal those from the beginning on."""
    n = len(values)
    z = [n] + [0] * (min(limit, n) - 1)
    left = right = 0
    for i in range(1, len(z)):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def tile_repeats(words: list[int], border: int, low: int) -> Iterator[tuple[int, int, int]]:
    """Period and stretch (first place, place after the last) around the border
    in which words equal those one period later. Stretches that do not reach
    far enough past the border belong to the tile before, and periods that
    are multiples of a shorter one to an earlier octave."""
    step = 2 * low
    ahead = z_function(words[border : border + 4 * low + reach(low)], step)
    behind, shorter = None, []
    for q in range(1, len(ahead)):
        if ahead[q] < (q if q < low else reach(low)) or any(q % p == 0 and ahead[p] + p >= ahead[q] + q for p in shorter):
            continue
        if q < low:
            shorter.append(q)
            continue
        if behind is None:
            head = words[max(0, border - step) : border][::-1]
            tail = words[border : border + step][::-1]
            # The words before the border, then all up to one octave past it, both backwards.
            behind = z_function([*head, -1, *tail, *head], len(head) + 1 + len(tail))
        yield q, border - behind[len(head) + 1 + len(tail) - q], border + ahead[q]


def strip_repeats(low: int, start: int, borders: list[int], codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The stretches of all tiles of a strip as places of the document; those
    of one period that touch are joined."""
    words, found = codes.tolist(), {}
    for border in borders:
        for period, first, last in tile_repeats(words, border, low):
            known = found.get(period)
            if known and first <= known[1]:
                known[1] = max(known[1], last)
                continue
            if known:
                yield period, start + known[0], start + known[1]
            found[period] = [first, last]
    for period, (first, last) in found.items():
        yield period, start + first, start + last


@F.pandas_udf(BooleanType())
def may_repeat(texts: pd.Series) -> pd.Series:
    """Whether a text can hold a run at all."""
    return texts.map(lambda t: any(True for _ in repeating_borders(word_codes(split_words(t))))).astype(bool)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(key, *strip) for key, text in zip(batch["key"], batch["body"]) for strip in strips(word_codes(split_words(text)))]
        yield pd.DataFrame(rows, columns=["key", "low", "start", "borders", "words"])


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(row[0], *piece) for row in batch.itertuples(index=False, name=None) for piece in strip_repeats(*row[1:])]
        yield pd.DataFrame(rows, columns=["key", "period", "first", "last"])


def _runs(texts: DataFrame, least_words: int, least_repeats: int) -> DataFrame:
    """``runs`` of every ``key`` that has any, from the texts in ``body``."""
    tiles = texts.select("key", "body").mapInPandas(_cut, "key binary, low int, start int, borders array<int>, words array<int>")
    spread = tiles.repartition("key", "low", "start")
    pieces = spread.mapInPandas(_solve, "key binary, period int, first int, last int")
    order = Window.partitionBy("key", "period").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = pieces.withColumn("begins", (reached.isNull() | (F.col("first") > reached)).cast("int"))
    joined = begins.withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("key", "period", "run").agg(
        F.min("first").cast("long").alias("start"), (F.max("last") - F.min("first") + F.col("period")).cast("long").alias("length")
    )
    whole = joined.where((F.col("length") >= least_words) & (F.col("length") >= least_repeats * F.col("period")))
    run = F.struct("start", F.col("period").cast("long").alias("period"), "length")
    return whole.groupBy("key").agg(F.sort_array(F.collect_list(run)).alias("runs"))


@F.pandas_udf(StringType())
def _without_repeats(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    def shortened(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
        words = split_words(text)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, ends, -1)
        return b" ".join([w for w, runs in zip(words, np.cumsum(change)) if not runs]).decode()

    return pd.Series([shortened(*row) for row in zip(texts, starts, ends)], dtype=object)


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """One row per input row: ``doc`` (the whole input row as a struct) and

    * ``runs``: array of (``start``, ``period``, ``length``) in words, sorted.
      A run is a stretch of at least ``least_words`` words and ``least_repeats``
      periods (4 or more) in which words one period apart are equal and that no
      neighbouring word prolongs; ``period`` is the smallest such distance.
    * ``collapsed``: the text with only the first period of every run, its
      words joined by single spaces

    NULL and empty texts have no runs and collapse to empty text. Rows that are
    repeated each get their result. An empty table gives an empty result.
    """
    if least_repeats < 4 or least_words < 5:
        raise ValueError("runs must have at least four periods and five words")
    rows = docs.select(F.struct("*").alias("doc"), whole_text(text).alias("body"))
    plain = rows.where(~may_repeat("body"))
    # Stored without the second copy of the text, as it is read twice from here on.
    kept = stored(rows.where(may_repeat("body")).select("doc"), "repeating-texts")
    body = F.coalesce(F.col("doc").getField(text), F.lit(""))
    key = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc").getField(doc_id).cast("string"), F.lit("")), F.lit(" "), body)))
    repeating = kept.select("doc", key.alias("key"), body.alias("body"))
    found = repeating.join(_runs(repeating, least_words, least_repeats), "key", "left")
    runs = F.coalesce("runs", F.array().cast("array<struct<start:bigint,period:bigint,length:bigint>>"))
    starts, ends = F.transform("runs", lambda r: r.start + r.period), F.transform("runs", lambda r: r.start + r.length)
    one_space = F.trim(F.regexp_replace("body", r"[\x20\x09-\x0D]+", " "))
    return (
        found.withColumn("runs", runs).select("doc", "runs", _without_repeats("body", starts, ends).alias("collapsed"))
        .unionByName(plain.withColumn("runs", F.lit(None)).select("doc", runs.alias("runs"), one_space.alias("collapsed")))
    )
