"""File sources and sinks: CSV, JSON Lines, Parquet, versioned tables.

Every writer writes a folder of part files from the executors; nothing is
collected to the driver. Writers keep text exactly as it is (no trimming of
padding, newlines, commas and quotes survive a round trip), write NULLs, and
keep microsecond timestamps.

Writers never delete: by default a write fails if its target exists, and the
tables the jobs keep current (published tables, model tables) are written as
new versions next to the old ones, with readers taking the newest complete
version. Replacing a table therefore never removes data a reader may be
using, and a failed write leaves the previous version in place.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionkit.sources.schemas import RAW_TEXT_SCHEMA

_TS_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_DATE = "yyyy-MM-dd"

# CSV options that make a write/read round trip lossless. NULL is written as
# the conventional \N marker so that it stays distinct from empty text, which
# is written as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TS_NTZ,
    "dateFormat": _DATE,
    "nullValue": "\\N",
}


def read_activity_csv(spark: SparkSession, path: str, schema: StructType = RAW_TEXT_SCHEMA) -> DataFrame:
    """Read a folder of headed activity CSV files with every field as text.
    Quoted fields may span lines (addresses do). An empty field is NULL, quoted
    or not; all other text stays, such as ``NA`` or a space. ``source_file`` and
    ``record_no``, which grows within a file, give the input order."""
    rows = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    fields = [F.nullif(F.col(c), F.lit("")).alias(c) for c in schema.fieldNames()]
    return rows.select(F.col("_metadata.file_path").alias("source_file"), (F.monotonically_increasing_id() + 1).alias("record_no"), *fields)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV folder with header; text is written unchanged."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a folder written by :func:`write_csv`."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines folder, one object per row, NULL fields kept, ISO times."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", _TS_NTZ)
        .option("dateFormat", _DATE)
        .json(path)
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a folder written by :func:`write_json`."""
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", _TS_NTZ)
        .option("dateFormat", _DATE)
        .json(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet folder."""
    df.write.mode(mode).parquet(path)


def publish(df: DataFrame, base_uri: str, name: str = "enriched_activity") -> dict[str, str]:
    """Put a table in an object store (any Hadoop URI: ``s3a://``, ``gs://``,
    ``abfs://``, ``file://``) as JSON Lines and Parquet. Each call writes a
    new version that supersedes the earlier ones (see
    :func:`read_published`). Returns the two locations."""
    spark = df.sparkSession
    base = f"{base_uri.rstrip('/')}/{name}"
    version = f"{base}/version={_next_version(spark, base):06d}"
    locations = {"json": f"{version}/json", "parquet": f"{version}/parquet"}
    write_json(df, locations["json"])
    write_parquet(df, locations["parquet"])
    write_text(spark, f"{version}/_SUCCESS", "")
    return locations


def read_published(spark: SparkSession, base_uri: str, name: str = "enriched_activity") -> DataFrame | None:
    """The newest complete published version, read from its Parquet copy."""
    base = f"{base_uri.rstrip('/')}/{name}"
    versions = _versions(spark, base)
    if not versions:
        return None
    return spark.read.parquet(f"{base}/version={versions[-1]:06d}/parquet")


def write_partitioned(
    df: DataFrame,
    path: str,
    day_col: str = "login_day",
    time_col: str = "login_time",
    cluster_by: tuple[str, ...] = ("user_id", "product_name"),
    partitions: int | None = None,
) -> None:
    """Store a table partitioned by the calendar day of ``time_col``, one
    folder per day (a NULL day goes to the default NULL partition), rows
    within a day ordered by ``cluster_by`` so Parquet min/max statistics skip
    row groups on those columns.

    Rows are range-partitioned on (day, cluster columns): a busy day is split
    across several tasks by user ranges, quiet days share a task, and every
    file is sorted. Hash-partitioning by day alone would put a whole day in
    one task."""
    out = df.withColumn(day_col, F.to_date(F.col(time_col)))
    keys = [day_col, *cluster_by]
    ranged = out.repartitionByRange(partitions, *keys) if partitions else out.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.mode("errorifexists").partitionBy(day_col).parquet(path)


# ---------------------------------------------------------------------------
# Hadoop file-system helpers (work for local paths and object stores alike).


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files in ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file (metadata, progress markers); fails if
    the file exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text`; None if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# ---------------------------------------------------------------------------
# Versioned tables: each write goes to a new ``version=N`` folder and readers
# take the newest complete one, so a table is never overwritten while it is
# being read and a failed write leaves the previous version in place.


def _versions(spark: SparkSession, base: str) -> list[int]:
    out = []
    for name in list_dirs(spark, base):
        if name.startswith("version=") and exists(spark, f"{base}/{name}/_SUCCESS"):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def _next_version(spark: SparkSession, base: str) -> int:
    """One past the highest version folder present, complete or not, so a
    new version never lands on the leftovers of a failed write."""
    numbers = []
    for name in list_dirs(spark, base):
        if name.startswith("version="):
            try:
                numbers.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return (max(numbers) + 1) if numbers else 1


def materialize(df: DataFrame, base: str, spark: SparkSession | None = None) -> str:
    """Store ``df`` as the next version of the table at ``base``; returns the
    path written."""
    spark = spark or df.sparkSession
    path = f"{base}/version={_next_version(spark, base):06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_materialized(spark: SparkSession, base: str) -> DataFrame | None:
    """Newest complete version of a table stored by :func:`materialize`."""
    versions = _versions(spark, base)
    if not versions:
        return None
    return spark.read.parquet(f"{base}/version={versions[-1]:06d}")


def write_once(df: DataFrame, path: str) -> None:
    """Store ``df`` as the Parquet folder ``path`` in one step: readers see all
    of it or nothing. If the folder is there already, it stays as it is."""
    spark = df.sparkSession
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return
    attempt = f"{path.rsplit('/', 1)[0]}/_attempts/{run_stamp()}"
    df.write.parquet(attempt)
    # Another job may have been faster.
    if not fs.exists(target) and not fs.rename(_fs(spark, attempt)[1], target):
        raise OSError(f"cannot move {attempt} to {path}")


def run_stamp() -> str:
    """A sortable run time stamp, ``yyyyMMdd_HHmmss_ffffff`` (UTC)."""
    t = time.time()
    return time.strftime("%Y%m%d_%H%M%S", time.gmtime(t)) + f"_{int((t % 1) * 1e6):06d}"
