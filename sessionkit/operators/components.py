"""Connected components of a graph given as a table of links.

Every round points each node at the smallest node among its neighbours, in two
half-steps: first the larger neighbours of a node move to its smallest one,
then a node and its smaller neighbours do. Paths shorten by a constant factor
each round, so a chain of n nodes settles in about log n rounds, and the links
never grow in number. Rounds are stored, which ends their lineage; the driver
sees two numbers per round. The smallest neighbours are stored as well before
links are joined with them: adaptive execution can split the links of a node
with very many of them only in a join of plain tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.config import work_dir


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("smallest"))


def _larger_to_smallest(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    centre = store(_smallest(both).select("node", F.least("node", "smallest").alias("smallest")))
    moved = both.where("other > node").join(centre, "node")
    return moved.select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()


def _self_to_smallest(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    centre = store(_smallest(links))
    moved = links.join(centre, "node").where("other <> smallest")
    return moved.select(F.col("other").alias("node"), F.col("smallest").alias("other")).union(centre).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``links`` has two columns of one orderable type; direction, repeats, links
    of a node to itself and links with a NULL end do not matter. The component
    is its smallest node, which is listed as well.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components", uuid.uuid4().hex)
    a, b = (F.col(c) for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    seen, tables = None, count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(tables)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    while True:
        stars = store(stars)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        stars = _self_to_smallest(store(_larger_to_smallest(stars, store)), store)
    members = stars.select("node", F.col("other").alias("component"))
    return members.union(members.select("component", "component").distinct())
