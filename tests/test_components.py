"""Connected components against union-find, and the spread of a large group's links."""

import random

from pyspark.sql import functions as F

from sessionkit.operators.components import _larger_to_smallest, connected_components


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(200)] + [(5, 5), (None, 7)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((x, root(x)) for x in parent)


def test_links_of_one_node_are_split(spark, tmp_path):
    """Half of all links meet at node 0; their join is dealt to several tasks."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    paths = iter(range(100))

    def store(df):
        path = str(tmp_path / str(next(paths)))
        df.write.parquet(path)
        return spark.read.parquet(path)

    other = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") - 1)
    links = store(spark.range(1, 200_000, numPartitions=16).select(F.col("id").alias("node"), other.alias("other")))
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        moved = _larger_to_smallest(links, store)
        moved.collect()
        assert "skew=true" in moved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
