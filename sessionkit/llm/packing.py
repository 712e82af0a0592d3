"""Best-fit packing of documents into training sequences of several lengths.

Documents go into sequences longest first, each into the fullest open
sequence that still holds it (best-fit decreasing). If none does, a new
sequence is opened, of the length that costs least for each token of the pieces
that are left to go into it. Which lengths may be opened at all is decided by
packing with every choice of them and keeping the cheapest result: three pieces
of 1,100, 900 and 900 tokens take 4,096 if only that length is opened, but 3,072
as one sequence of 2,048 and one of 1,024. At the end each sequence shrinks to
the shortest permitted length that holds its contents.

The packing depends only on how many pieces of each length exist. These counts
are the one thing the driver sees: at most as many numbers as the longest
sequence has tokens. Sequences with the same contents are planned as one run,
so the plan does not grow with the corpus either. Spark then numbers the pieces
of each length and looks up the place that the plan has for each number.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.llm.storage import stored

SALTS = 4096
_RANKS = 1 << 44


class Run(NamedTuple):
    """``count`` sequences from number ``first`` on, each filled up to ``used``."""

    first: int
    count: int
    used: int


class Plan(NamedTuple):
    """``steps``: length, first rank, first sequence, pieces per sequence and
    offset of each run of equal pieces; ``runs``: first sequence and final
    length of each run of sequences; ``cost`` of all sequences."""

    steps: np.ndarray
    runs: np.ndarray
    cost: float


def plan_sequences(counts: dict[int, int], lengths: list[int], opened: list[int], costs: dict[int, float]) -> Plan:
    """Packs ``counts[n]`` pieces of each length n. New sequences have one of
    the lengths ``opened``, which include the longest; final ones any of ``lengths``."""
    open_runs: dict[int, list[Run]] = {}
    gaps: list[int] = []
    steps, n_sequences = [], 0

    def put(gap: int, run: Run) -> None:
        if run.count:
            if gap not in open_runs:
                open_runs[gap] = []
                insort(gaps, gap)
            open_runs[gap].append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                # A sequence is worth what the pieces at hand will fill of it.
                size = min((n for n in opened if n >= length), key=lambda n: (costs[n] / min(n // length, left), -n))
                count = max(1, left // (size // length))
                put(size, Run(n_sequences, count, 0))
                n_sequences += count
                continue
            gap = gaps[at]
            run = open_runs[gap].pop()
            if not open_runs[gap]:
                del open_runs[gap], gaps[at]
            each = min(gap // length, left)
            filled = min(run.count, left // each)
            steps.append((length, rank, run.first, each, run.used))
            put(gap - each * length, Run(run.first, filled, run.used + each * length))
            put(gap, Run(run.first + filled, run.count - filled, run.used))
            rank, left = rank + filled * each, left - filled * each
    runs = sorted((run.first, lengths[bisect_left(lengths, run.used)], run.count) for group in open_runs.values() for run in group)
    cost = sum(costs[length] * count for _, length, count in runs)
    return Plan(np.array(steps, np.int64).reshape(-1, 5), np.array([r[:2] for r in runs], np.int64).reshape(-1, 2), cost)


def best_plan(counts: dict[int, int], lengths: list[int], costs: dict[int, float]) -> Plan:
    """The cheapest plan over all choices of lengths to open."""
    *shorter, longest = lengths
    choices = (list(c) for n in range(len(shorter) + 1) for c in combinations(shorter, n))
    return min((plan_sequences(counts, lengths, [*c, longest], costs) for c in choices), key=lambda plan: plan.cost)


def pack(
    docs: DataFrame, length: Column, doc_id: str = "doc_id",
    lengths: tuple[int, ...] = (1024, 2048, 4096), costs: dict[int, float] | None = None,
) -> DataFrame:
    """Where each document goes, one row per piece: ``doc_id``, ``start`` (of
    the piece in its document), ``length``, ``sequence_id``,
    ``sequence_length`` and ``offset`` (of the piece in its sequence).

    ``length`` is a document's number of tokens. A document longer than the
    longest sequence is cut into pieces of that length and a rest. ``costs``
    gives the cost of a sequence of each length, by default its length, so
    that padding is what counts; a steeper cost favours short sequences.
    A document of NULL or no length has one row without a sequence. Repeated
    rows are packed as often as they appear. An empty table gives no rows.
    """
    lengths = sorted(set(lengths))
    costs = costs or {n: float(n) for n in lengths}
    longest = lengths[-1]
    total = F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0))
    cut = docs.select(F.col(doc_id).alias("doc_id"), total.alias("total")).select(
        "doc_id", "total", F.explode(F.sequence(F.lit(0), F.greatest("total", F.lit(1)) - 1, F.lit(longest))).alias("start")
    )
    pieces = stored(
        cut.select("doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).alias("length"))
        .withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS))),
        "pieces",
    )
    counts = {r[0]: r[1] for r in pieces.where("length > 0").groupBy("length").count().collect()}
    steps, runs, _ = best_plan(counts, lengths, costs)

    @F.pandas_udf("sequence_id long, sequence_length long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, number = length.to_numpy(), rank.to_numpy()
        step = steps[np.searchsorted(keys, size * _RANKS + number, "right") - 1]
        nth = number - step[:, 1]
        sequence = step[:, 2] + nth // step[:, 3]
        final = runs[np.searchsorted(runs[:, 0], sequence, "right") - 1, 1]
        return pd.DataFrame({"sequence_id": sequence, "sequence_length": final, "offset": step[:, 4] + nth % step[:, 3] * size})

    steps = steps[np.lexsort((steps[:, 1], steps[:, 0]))]
    keys = steps[:, 0] * _RANKS + steps[:, 1]

    # Pieces of one length are numbered within salted groups, as a third of all
    # documents may have the same length.
    groups = pieces.where("length > 0").groupBy("length", "salt").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")
    firsts = groups.select("length", "salt", before.alias("first"))
    in_group = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "start")) - 1
    ranked = pieces.where("length > 0").withColumn("nth", in_group).join(firsts, ["length", "salt"])
    placed = ranked.withColumn("place", place("length", F.col("first") + F.col("nth"))).select("doc_id", "start", "length", "place.*")
    nowhere = [F.lit(None).cast("long").alias(c) for c in ("sequence_id", "sequence_length", "offset")]
    return placed.unionByName(pieces.where("length = 0").select("doc_id", "start", "length", *nowhere))
