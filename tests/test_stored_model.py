"""The session model is stored once for each version of the export."""

import os

from pyspark.sql import functions as F

from rows import raw_rows
from sessionkit.config import work_dir
from sessionkit.operators import features
from sessionkit.plans import jobs
from sessionkit.sources.files import list_dirs


def files_under(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path.removeprefix("file:")) for f in names}


def test_reports_share_one_stored_model(spark, tmp_path):
    tables = str(tmp_path)
    raw_rows(spark, [{"user_id": f"u{i % 7}", "record_no": i} for i in range(60)]).write.parquet(f"{tables}/activity_raw.parquet")
    assert jobs.purchase_report(spark, tables).first().total_views == 7
    stored = files_under(work_dir(spark))
    jobs.lifecycle_report(spark, tables).collect()
    jobs.data_tests(spark, tables).collect()
    assert files_under(work_dir(spark)) == stored
    # Another version of the export gets a model of its own.
    raw_rows(spark, [{"user_id": "u8", "record_no": 61}]).write.mode("append").parquet(f"{tables}/activity_raw.parquet")
    assert jobs.purchase_report(spark, tables).first().total_views == 8
    assert "_attempts" in list_dirs(spark, f"{work_dir(spark, 'activity_model')}/{list_dirs(spark, work_dir(spark, 'activity_model'))[-1]}")


def test_a_very_active_user_is_split_in_the_lifetime_value(spark, tmp_path):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in conf}

    def store(df):
        df.write.parquet(str(tmp_path / "totals"))
        return spark.read.parquet(str(tmp_path / "totals"))

    user = F.when(F.col("id") % 2 == 0, "busy").otherwise(F.concat(F.lit("u"), F.col("id") % 500))
    sessions = spark.range(200_000, numPartitions=16).select(user.alias("user_id"), F.lit(1.5).alias("price"), F.uuid().alias("filler"))
    sessions.write.parquet(str(tmp_path / "sessions"))
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        valued = features.add_lifetime_value(spark.read.parquet(str(tmp_path / "sessions")), store=store)
        busy = valued.where("user_id = 'busy'").select("customer_lifetime_value").distinct().collect()
        assert [r[0] for r in busy] == [150_000.0]
        valued.write.format("noop").mode("overwrite").save()
        tasks = valued.groupBy(F.spark_partition_id().alias("task")).agg(F.count_if(F.col("user_id") == "busy").alias("n")).where("n > 0")
        assert tasks.count() > 1
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
