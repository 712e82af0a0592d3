"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sessionkit.config import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared work folder and reads it
    back, so that a lost executor or a second use does not compute it again."""
    spark = df.sparkSession
    path = work_dir(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
