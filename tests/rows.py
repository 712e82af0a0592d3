"""Builders for small raw activity tables used by the tests.

All names, emails, addresses and user agents here are made up for the tests.
"""

from __future__ import annotations

from sessionkit.sources.schemas import RAW_EXPORT_SCHEMA

CHROME_WINDOWS = (
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Safari/537.36"
)

DEFAULTS = {
    "source_file": "exports/activity_2024-01_p000.csv",
    "user_id": "u1",
    "first_name": "Ann",
    "last_name": "Young",
    "email": "ann_young@example.com",
    "date_of_birth": "1990-01-01",
    "phone_number": "555-0100",
    "address": "1 Test Way\nTestville, TS 00001",
    "city": "Testville",
    "state": "TS",
    "postal_code": "00001",
    "country": "United States",
    "company": "Test Co, Inc.",
    "job_title": "Tester",
    "ip_address": "10.0.0.1",
    "is_active": 1,
    "login_time": "2024-01-02 10:00:00",
    "logout_time": "2024-01-02 11:00:00",
    "account_created": "2023-01-01T00:00:00",
    "account_updated": "2023-06-01T00:00:00",
    "account_deleted": None,
    "session_duration_minutes": 60.0,
    "product_id": "p-1",
    "product_name": "Nimbus",
    "price": "100.00",
    "purchase_status": "completed",
    "user_agent": CHROME_WINDOWS,
}


def raw_rows(spark, rows: list[dict]):
    """A raw export table: each dict overrides the defaults; record_no is
    the position in the list unless given."""
    data = []
    for i, r in enumerate(rows, start=1):
        row = {**DEFAULTS, "record_no": i, **r}
        data.append(tuple(row[f.name] for f in RAW_EXPORT_SCHEMA.fields))
    return spark.createDataFrame(data, RAW_EXPORT_SCHEMA)


def batch_rows(spark, rows: list[dict]):
    """A delivery table: like raw_rows plus batch_no and loaded_at."""
    import datetime as dt

    from pyspark.sql import functions as F

    base = raw_rows(spark, [{k: v for k, v in r.items() if k not in ("batch_no",)} for r in rows])
    nums = spark.createDataFrame([(i, r["batch_no"]) for i, r in enumerate(rows, start=1)], "record_no long, batch_no int")
    out = base.join(nums, "record_no").withColumn(
        "loaded_at", F.lit(dt.datetime(2024, 11, 1)).cast("timestamp_ntz") + F.make_interval(days=F.col("batch_no"))
    )
    return out.drop("source_file", "record_no")
