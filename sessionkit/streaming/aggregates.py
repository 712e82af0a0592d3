"""Streaming aggregates over the ingested session table.

No result is ever final while the feed runs: a session may arrive long after
its login, or be taken back in favour of an earlier copy, and then corrects
what has been published.

* Hourly engagement publishes a new version of every hour that changes.
* Running per-product and per-user totals and daily active users are
  aggregations in update mode. Each micro-batch appends the rows it changed
  to a change log (one folder per batch id, so a replayed batch overwrites its
  own folder); the current result is the latest row per key.

Every query keeps a checkpoint and resumes from it after a restart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.functions.clock import hour_start
from sessionkit.functions.measures import pct_2dp, total, total_2dp, total_mean_2dp, total_of
from sessionkit.sources.files import list_dirs
from sessionkit.streaming.ingest import IngestPaths, read_changes


def read_sessions_stream(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The ingested session table as a stream: new batch folders as they
    appear. Rows with ``change`` -1 take a session back."""
    schema = read_changes(spark, paths).schema
    return spark.readStream.schema(schema).parquet(paths.sessions_glob)


def _completed() -> Column:
    return F.col("purchase_status") == "completed"


def _revenue() -> Column:
    return F.when(_completed(), F.coalesce("price", F.lit(0.0))).otherwise(F.lit(0.0))


def _signed(amount: Column) -> Column:
    """The amount of a session, negative if the session was taken back."""
    return F.when(F.col("change") < 0, -amount).otherwise(amount)


def _number(condition: Column) -> Column:
    """Sessions that meet a condition, less those taken back."""
    return F.sum(_signed(F.coalesce(condition, F.lit(False)).cast("long")))


# ---------------------------------------------------------------------------
# Hourly engagement (a new version of every hour that changes)


def hourly_parts(sessions: DataFrame) -> DataFrame:
    """Measures per login hour and user, which add up over micro-batches."""
    return sessions.groupBy(hour_start("login_time").alias("window_start"), "user_id").agg(
        _number(F.lit(True)).alias("sessions"),
        total(_signed(F.col("session_duration_minutes"))).alias("minutes"),
        _number(F.col("session_duration_minutes").isNotNull()).alias("n_minutes"),
        _number(_completed()).alias("purchases"),
        total(_signed(_revenue())).alias("revenue"),
    )


def hourly_engagement(parts: DataFrame) -> DataFrame:
    """Per login hour [h, h+1): sessions, distinct users, mean minutes,
    purchases and revenue. Users are counted in two steps, so that no hour
    gathers a set of them."""
    users = parts.groupBy("window_start", "user_id").agg(
        F.sum("sessions").alias("sessions"), total_of("minutes").alias("minutes"), F.sum("n_minutes").alias("n_minutes"),
        F.sum("purchases").alias("purchases"), total_of("revenue").alias("revenue"),
    )
    hours = users.groupBy("window_start").agg(
        F.sum("sessions").alias("sessions"), F.count_if(F.col("user_id").isNotNull() & (F.col("sessions") > 0)).alias("users"),
        total_of("minutes").alias("minutes"), F.sum("n_minutes").alias("n_minutes"),
        F.sum("purchases").alias("purchases"), total_of("revenue").alias("revenue"),
    )
    return hours.select(
        "window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "sessions", "users",
        total_mean_2dp("minutes", "n_minutes").alias("avg_minutes"), "purchases", total_2dp("revenue").alias("revenue"),
    )


class HourWriter:
    """``foreachBatch`` function that publishes a new version of every hour that
    a micro-batch touches, however late its sessions come.

    A batch adds its own measures per hour and user to ``parts``, by login day,
    and adds up the touched hours over all batches so far. So a correction
    reads the days it concerns, not all sessions. No hour is ever final."""

    def __init__(self, path: str):
        self.parts, self.versions = f"{path}/parts", f"{path}/versions"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = hourly_parts(batch).withColumns({"login_day": F.to_date("window_start"), "batch_id": F.lit(batch_id)})
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("login_day", "batch_id").parquet(self.parts)
        if any(d.startswith("login_day=") for d in list_dirs(spark, self.parts)):
            stored = spark.read.schema(new.schema).parquet(self.parts).where(F.col("batch_id") <= batch_id)
            touched = stored.where(F.col("batch_id") == batch_id).select("window_start", "login_day").distinct()
            days = [r[0] for r in touched.select("login_day").distinct().collect()]
            stored = stored.where(F.col("login_day").isin(days)).join(touched.select("window_start"), "window_start", "left_semi")
        else:
            stored = new
        hourly_engagement(stored).withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{self.versions}/batch_id={batch_id}")


def write_hours(sessions: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start the query that publishes hourly engagement under ``path``."""
    return _start(sessions.writeStream.foreachBatch(HourWriter(path)), checkpoint, available_now)


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of every hour that still has sessions."""
    return read_changelog(spark, f"{path}/versions", ["window_start"]).where("sessions > 0")


# ---------------------------------------------------------------------------
# Running totals (update mode, change log)


def product_revenue_stream(sessions: DataFrame) -> DataFrame:
    """Running per-product views, purchases, revenue and conversion."""
    agg = sessions.groupBy("product_name").agg(
        _number(F.lit(True)).alias("total_views"),
        _number(_completed()).alias("completed_purchases"),
        total(_signed(_revenue())).alias("_rev"),
    )
    return agg.select(
        "product_name",
        "total_views",
        "completed_purchases",
        total_2dp("_rev").alias("total_revenue"),
        pct_2dp("completed_purchases", "total_views").alias("conversion_rate"),
    )


def user_sessions_stream(sessions: DataFrame) -> DataFrame:
    """Running per-user funnel counts, revenue and last login."""
    agg = sessions.groupBy("user_id").agg(
        _number(F.lit(True)).alias("visits"),
        _number(F.col("session_duration_minutes") > 5).alias("engaged"),
        _number(F.col("purchase_status") == "pending").alias("cart_additions"),
        _number(_completed()).alias("purchases"),
        total(_signed(_revenue())).alias("_rev"),
        F.max("login_time").alias("last_login"),
    )
    return agg.select(
        "user_id",
        "visits",
        "engaged",
        "cart_additions",
        "purchases",
        total_2dp("_rev").alias("revenue"),
        "last_login",
    )


def daily_active_users_stream(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per login day: exact sessions and HyperLogLog++ distinct users. Every
    session counts, however late it comes: the state is one sketch per day, so
    no day has to be dropped."""
    return sessions.groupBy(F.to_date("login_time").alias("login_day")).agg(
        _number(F.lit(True)).alias("sessions"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


# Keeps the state of running totals on local disk, so that all users ever seen need not fit in memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def write_changelog(result: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start an update-mode query that appends changed rows per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    # A query keeps the state store that is set when it starts.
    conf, (key, provider) = result.sparkSession.conf, STATE_STORE
    before = conf.get(key, None)
    conf.set(key, provider)
    try:
        return _start(result.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, available_now)
    finally:
        conf.unset(key) if before is None else conf.set(key, before)


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current result of a change log: the latest row per key."""
    log = spark.read.parquet(path).drop("batch_id")
    cols = [c for c in log.columns if c not in (*keys, "_batch")]
    best = F.max(F.struct(F.col("_batch"), *[F.col(c) for c in cols])).alias("_v")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])

