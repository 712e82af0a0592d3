"""Sinks and sources: lossless round trips and the report store."""

import datetime as dt

from pyspark.sql import functions as F

from rows import raw_rows
from sessionkit.operators import cleaning
from sessionkit.sources import files
from sessionkit.sources.schemas import RAW_TEXT_SCHEMA


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def tricky(spark):
    # Made-up values with newlines, commas, quotes, padding, empty text and NULLs.
    return spark.createDataFrame(
        [
            ("a\nb, \"quoted\"", " padded\t", "", None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456), 1.005, dt.date(1990, 1, 1)),
            ("NA", "x", None, "y", None, None, None),
        ],
        "t1 string, t2 string, t3 string, t4 string, ts timestamp_ntz, d double, dob date",
    )


def test_csv_round_trip(spark, tmp_path):
    df = tricky(spark)
    files.write_csv(df, str(tmp_path / "csv"))
    assert rows_of(files.read_csv(spark, str(tmp_path / "csv"), df.schema)) == rows_of(df)


def test_json_round_trip_keeps_nulls(spark, tmp_path):
    df = tricky(spark)
    files.write_json(df, str(tmp_path / "json"))
    text = "".join(p.read_text() for p in (tmp_path / "json").glob("part-*"))
    assert '"t4":null' in text
    assert rows_of(files.read_json(spark, str(tmp_path / "json"), df.schema)) == rows_of(df)


def test_activity_csv_reader_keeps_multiline_fields(spark, tmp_path):
    raw = raw_rows(spark, [{"address": "1 Way\nTown, ST 00001", "company": "A, B and C"}, {}])
    text_cols = raw.select([F.col(f.name).cast("string") for f in RAW_TEXT_SCHEMA.fields])
    # An export as another system writes it: header, quoted fields, empty for missing.
    text_cols.write.option("header", "true").option("escape", '"').csv(str(tmp_path / "export"))
    back = files.read_activity_csv(spark, str(tmp_path / "export"))
    assert back.count() == 2
    assert rows_of(back.select(*text_cols.columns)) == rows_of(text_cols)


def test_materialize_versions(spark, tmp_path):
    base = str(tmp_path / "tbl")
    files.materialize(spark.range(3), base)
    files.materialize(spark.range(5), base)
    assert files.read_materialized(spark, base).count() == 5
    assert files.read_materialized(spark, str(tmp_path / "none")) is None


def test_partitioned_export_places_rows_by_day(spark, tmp_path):
    raw = raw_rows(spark, [{"user_id": f"u{i}", "email": f"{i}@x", "login_time": f"2024-01-0{i} 10:00:00",
                            "logout_time": f"2024-01-0{i} 11:00:00"} for i in range(1, 4)])
    v = cleaning.validate_sessions(raw)
    files.write_partitioned(v, str(tmp_path / "by_day"))
    days = sorted(p.name for p in (tmp_path / "by_day").iterdir() if p.name.startswith("login_day="))
    assert days == ["login_day=2024-01-01", "login_day=2024-01-02", "login_day=2024-01-03"]
    back = spark.read.parquet(str(tmp_path / "by_day"))
    assert back.filter(F.to_date("login_time") != F.col("login_day")).count() == 0
