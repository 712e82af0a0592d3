"""Stored outputs of pipeline runs read back equal to what was computed."""

from sessionkit.operators import cleaning
from sessionkit.plans import pipeline
from sessionkit.sources import files
from sessionkit.sources.tables import read_activity_raw


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cleaned_exports_read_back_equal(spark, odd, tmp_path):
    layout = pipeline.RunLayout(str(tmp_path / "run"))
    cleaned = pipeline.prepare_activity(spark, read_activity_raw(spark, odd), layout)
    want = rows_of(cleaned)
    assert rows_of(files.read_csv(spark, layout["cleaned_csv"], cleaned.schema)) == want
    assert rows_of(files.read_json(spark, layout["cleaned_json"], cleaned.schema)) == want
    # Metrics were taken: cleaning metrics on raw rows, profiles on cleaned rows.
    metrics = spark.read.option("header", "true").csv(layout["cleaning_metrics"]).collect()[0]
    assert int(metrics.initial_records) == read_activity_raw(spark, odd).count()


def test_published_table_reads_back_and_versions(spark, odd, tmp_path):
    cleaned = cleaning.clean_activity(read_activity_raw(spark, odd))
    target = str(tmp_path / "store")
    first = pipeline.enrich_and_publish(spark, cleaned, target)
    second = pipeline.enrich_and_publish(spark, cleaned, target)
    assert rows_of(first) == rows_of(second)
    latest = files.read_published(spark, target)
    assert rows_of(latest) == rows_of(second)
    json_copy = files.read_json(spark, str(tmp_path / "store" / "enriched_activity" / "version=000002" / "json"), latest.schema)
    assert rows_of(json_copy) == rows_of(latest)


def test_second_materialization_is_identical(spark, odd, tmp_path):
    validated = cleaning.validate_sessions(read_activity_raw(spark, odd))
    model_dir = str(tmp_path / "model")
    first = {r.table_name: r.row_count for r in pipeline.materialize_dimensions(spark, validated, model_dir).collect()}
    snap = {n: rows_of(files.read_materialized(spark, f"{model_dir}/{n}")) for n in pipeline.MODEL_TABLES}
    second = {r.table_name: r.row_count for r in pipeline.materialize_dimensions(spark, validated, model_dir).collect()}
    assert first == second
    for n in pipeline.MODEL_TABLES:
        assert rows_of(files.read_materialized(spark, f"{model_dir}/{n}")) == snap[n]
