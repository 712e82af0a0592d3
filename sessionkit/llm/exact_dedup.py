"""Exact de-duplication that keeps frequent texts out of the shuffle.

Texts are compared by their SHA-256 digest. A Misra-Gries summary of the
digests (Spark's frequent-items sketch, merged from one small summary per
partition) names the candidates for very large groups of copies. Their exact
group size and surviving id are counted with map-side aggregation and
broadcast: a handful of rows, whatever the input. Every row that loses against
a broadcast winner is decided where it was read; only the rest is shuffled by
digest, and no group left there holds more than about a ``1 / frequent`` share
of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.llm.text import whole_text

DECISION = ["text_sha256", "keep_id", "group_size", "kept"]


def resolve_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_largest: bool = True, frequent: int = 64
) -> DataFrame:
    """One row per input row: ``doc`` (the whole input row as a struct) and

    * ``text_sha256``: digest of the UTF-8 text, lower-case hex
    * ``keep_id``: the id that stays for this text, the largest (or smallest)
    * ``group_size``: number of rows with this text
    * ``kept``: true for exactly one row of the group

    NULL text counts as empty text. NULL ids lose against any other id. Of
    rows that repeat both id and text one, whichever, is kept. An empty table
    gives an empty result. Input columns may have any names, since they stay
    inside ``doc``. ``frequent`` is the number of groups handled by broadcast.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(doc_id).alias("id"), F.sha2(whole_text(text), 256).alias("text_sha256")
    )
    best = F.max("id") if keep_largest else F.min("id")
    summary = rows.select(F.expr(f"approx_top_k(text_sha256, {frequent}, {frequent * 8})").alias("top"))
    candidates = summary.select(F.explode("top").alias("top")).where("top.count > 1").select("top.item")
    winners = (
        rows.join(F.broadcast(candidates), F.col("text_sha256") == F.col("item"), "left_semi")
        .groupBy(F.col("text_sha256").alias("frequent_sha256"))
        .agg(best.alias("best_id"), F.count("*").alias("copies"))
    )
    matched = rows.join(F.broadcast(winners), F.col("text_sha256") == F.col("frequent_sha256"), "left")
    loses = F.col("frequent_sha256").isNotNull() & ~F.col("id").eqNullSafe(F.col("best_id"))

    decided = matched.where(loses).select(
        "doc", "text_sha256", F.col("best_id").alias("keep_id"), F.col("copies").alias("group_size"), F.lit(False).alias("kept")
    )
    order = F.col("id").desc_nulls_last() if keep_largest else F.col("id").asc_nulls_last()
    group = Window.partitionBy("text_sha256").orderBy(order)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = matched.where(~loses).select(
        "doc",
        "text_sha256",
        F.first("id").over(whole).alias("keep_id"),
        F.coalesce(F.col("copies"), F.count("*").over(whole)).alias("group_size"),
        (F.row_number().over(group) == 1).alias("kept"),
    )
    return decided.unionByName(compared)


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input without repeated texts; of equal texts the largest id stays."""
    return resolve_copies(docs, doc_id, text).where("kept").select("doc.*")
