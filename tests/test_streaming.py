"""The feed streams: equal to their batch forms, restartable."""


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write_feed(spark, folder, files):
    """Feed files of made-up messages (offset, day received, fields that differ from
    the defaults), to be read in the given order."""
    import json
    import os
    import shutil

    os.makedirs(folder, exist_ok=True)
    for i, messages in enumerate(files, len(os.listdir(folder))):
        rows = []
        for offset, day, fields in messages:
            body = {"user_id": "u", "login_time": "2024-12-01 10:00:00", "price": "5.00", "purchase_status": "completed",
                    "product_name": "p", "is_active": 1, "session_duration_minutes": 30, **fields}
            rows.append((offset, 0, f"2024-12-{day:02d} 12:00:00", json.dumps({"logout_time": body["login_time"], **body})))
        df = spark.createDataFrame(rows, "feed_offset long, stream_partition int, received_at string, payload string")
        part = f"{folder}-part{i}"
        df.withColumn("received_at", df.received_at.cast("timestamp")).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        shutil.copy(f"{part}/{name}", f"{folder}/{i}.parquet")
        os.utime(f"{folder}/{i}.parquet", (1_700_000_000 + i * 60,) * 2)


def test_a_replayed_batch_keeps_its_files(spark, tmp_path):
    import os

    from sessionkit.sources.files import write_once

    path = str(tmp_path / "batch_id=0")
    for rows in (3, 5):
        write_once(spark.range(rows), path)
        names = sorted(os.listdir(path))
    assert spark.read.parquet(path).count() == 3 and names == sorted(os.listdir(path))
