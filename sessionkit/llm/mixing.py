"""Mixing the sources of a corpus to target weights.

Every document gets a pseudo-random key. Within a source the documents are
ordered by that key: the key space is cut into equal ranges, the ranges'
token totals give each range its start, and a running sum inside the range
gives each document its position. No range depends on the size of a source,
so a source with a third of all rows is spread like any other. A source's
budget then cuts its order at one exact position; a budget above the source's
size repeats it in whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.llm.text import first_words, whole_text, word_count

RANGES = 1024


def cycled_weights(totals: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``totals`` (a row per source) with ``weight``: the given weights dealt in
    turn to the sources in code-point order of ``source.name``, NULL last."""
    position = F.row_number().over(Window.orderBy(F.col("source.name").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(w) for w in weights]), (position % len(weights) + 1).cast("int"))
    return totals.withColumn("weight", dealt)


def source_targets(weighted: DataFrame, share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """Token ``target`` of each source, from ``source_size`` and ``weight``.

    The targets share ``share`` times all tokens by weight. None exceeds
    ``most_epochs`` times its source's size; what is cut off is shared out
    again by weight among the others. The table has one row per source.

    Sources reach their limit in the order of limit / weight, so the level of
    the others follows from running sums in that order.
    """
    limit = F.col("source_size") * F.lit(most_epochs)
    order = Window.orderBy("fill", "source")
    everything = Window.partitionBy()
    levels = (
        weighted.withColumn("limit", limit)
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("all_tokens", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("limits_before", F.sum("limit").over(order) - F.col("limit"))
        .withColumn("weights_left", F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight"))
        .withColumn("level", (F.col("all_tokens") - F.col("limits_before")) / F.col("weights_left"))
    )
    level = F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(everything)
    return levels.withColumn("open_level", level).select(
        "source", "source_size", "weight",
        F.least("limit", F.coalesce(F.col("open_level") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def mix(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weigh=cycled_weights, share: float = 1.5, most_epochs: float = 2.0, seed: int = 7,
) -> DataFrame:
    """One row per input row: ``doc`` (the input row as a struct) and

    * ``size``: words of the text
    * ``source_size``, ``target``: words of its source, and words wanted of it
    * ``taken``: words the mix takes of the document, repeats counted

    ``weigh`` adds the column ``weight`` to a table of ``source`` (a struct of
    ``name``, so that NULL is a key like any other) and ``source_size``. Each source gives its target, rounded to a word: its last
    document is cut where the budget ends. NULL text has no words, and NULL is
    a source of its own. The order depends on ids, texts and ``seed`` alone,
    so reruns agree. An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(doc_id).alias("id"), F.struct(F.col(source).alias("name")).alias("source"), word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("key"),
    ).withColumn("range", F.shiftrightunsigned("key", 64 - (RANGES.bit_length() - 1)))

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(weigh(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))), share, most_epochs)
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    starts = (
        ranges.withColumn("range_start", before)
        .join(targets, "source")
        .select("source", "range", "range_start", "source_size", "target")
    )
    running = Window.partitionBy("source", "range").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("earlier", F.coalesce(F.sum("size").over(running), F.lit(0))).join(starts, ["source", "range"])
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("earlier")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document appears once
    per epoch, and the one at which its source's budget ends is cut there
    after its last wanted word. Documents without words stay as they are."""
    mixed = mix(docs, text=text, **options)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size")))
    repeated = mixed.where((F.col("taken") > 0) | (F.col("size") == 0)).select(
        "*", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("epoch")
    )
    wanted = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size"))

    def column(name: str) -> Column:
        value = F.col("doc").getField(name)
        return (F.when(wanted < F.col("size"), first_words(value, wanted)).otherwise(value) if name == text else value).alias(name)

    return repeated.select(*[column(c) for c in docs.columns])
