"""Folders in which resumable jobs keep what they have done with their input.

A job may only go on from earlier results while the input they came from is
still there as it was. Each folder therefore records the versions of its input,
and a job whose input was replaced starts over in a new folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.sources.files import list_dirs, list_files, read_text, run_stamp, write_text


def _file_version():
    file = F.col("_metadata")
    return F.xxhash64(file.file_path, file.file_size, file.file_modification_time).alias("version")


def file_versions(spark: SparkSession, path: str) -> list[int]:
    """One number per data file of a table, from its name, length and
    modification time. Only the listing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return sorted(r[0] for r in files.select(_file_version()).collect())


def delivery_versions(batches: DataFrame) -> list[list[int]]:
    """Number and version of every delivery, in order. The version stands for
    the files that hold the delivery's rows."""
    files = batches.where("batch_no > 0").select("batch_no", _file_version()).distinct()
    found = files.groupBy("batch_no").agg(F.sort_array(F.collect_list("version")).alias("versions"))
    return sorted([r[0], r[1]] for r in found.select("batch_no", F.xxhash64("versions")).collect())


def resumable_dir(spark: SparkSession, base: str, inputs: list, in_order: bool) -> str:
    """The newest folder under ``base`` if everything it was made from is still
    among ``inputs``, else a new one. With ``in_order``, what has been added
    must also come after all that was there before."""
    runs = list_dirs(spark, base)
    if runs:
        latest = f"{base}/{runs[-1]}"
        records = list_files(spark, f"{latest}/_inputs")
        known = json.loads(read_text(spark, f"{latest}/_inputs/{records[-1]}") or "null") if records else None
        if known == inputs:
            return latest
        if known is not None and (inputs[: len(known)] == known if in_order else set(known) <= set(inputs)):
            write_text(spark, f"{latest}/_inputs/{run_stamp()}.json", json.dumps(inputs))
            return latest
    path = f"{base}/{run_stamp()}"
    write_text(spark, f"{path}/_inputs/{run_stamp()}.json", json.dumps(inputs))
    return path
