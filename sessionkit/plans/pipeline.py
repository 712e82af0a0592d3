"""Pipeline runs that store their outputs.

Each stage writes its result once and later stages read the written table,
which cuts the lineage (a lost executor recomputes from the stored table, not
from the raw export) and keeps the costly steps (the de-duplication shuffle,
the model joins) from running again for every export, metric and report.
All locations are arguments; nothing here names a fixed folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.operators import cleaning, features, incremental, model, quality, reports
from sessionkit.sources.files import (
    list_dirs,
    materialize,
    publish,
    read_activity_csv,
    read_materialized,
    run_stamp,
    write_csv,
    write_json,
    write_once,
    write_parquet,
    write_partitioned,
)
from sessionkit.sources.report_store import read_latest_report, write_reports
from sessionkit.sources.schemas import ORDER_COLUMNS, WIDE_COLUMNS


@dataclass
class RunLayout:
    """Where one pipeline run keeps its outputs.

    Exports and metrics lie in a folder of their own for each run; published
    tables, model tables and reports are versioned, and readers take the
    newest. So a root can be used again, after a failure as well."""

    root: str
    paths: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        r = self.root.rstrip("/")
        run = f"{r}/run={run_stamp()}"
        self.paths = {
            "cleaned_parquet": f"{run}/cleaned/parquet",
            "cleaned_csv": f"{run}/cleaned/csv",
            "cleaned_json": f"{run}/cleaned/json",
            "cleaning_metrics": f"{run}/metrics/cleaning",
            "null_profile": f"{run}/metrics/null_profile",
            "numeric_profile": f"{run}/metrics/numeric_profile",
            "device_type_counts": f"{run}/metrics/device_type_counts",
            "published": f"{r}/published",
            "model": f"{r}/model",
            "data_tests": f"{run}/model/data_tests",
            "reports": f"{r}/reports",
            "wide_by_day": f"{run}/wide_by_day",
        }

    def __getitem__(self, key: str) -> str:
        return self.paths[key]


def _write_metric(df: DataFrame, path: str) -> None:
    write_csv(df.coalesce(1), path)


def prepare_activity(spark: SparkSession, raw: DataFrame, layout: RunLayout, order_by=ORDER_COLUMNS) -> DataFrame:
    """The cleaning job: cleaning metrics on the raw rows, first record per
    email, validation, the cleaned table exported as Parquet, CSV and JSON
    Lines, and quality metrics on the cleaned rows. Returns the stored rows."""
    _write_metric(quality.cleaning_metrics(raw), layout["cleaning_metrics"])
    write_parquet(cleaning.clean_activity(raw, order_by=order_by), layout["cleaned_parquet"])
    cleaned = spark.read.parquet(layout["cleaned_parquet"])
    write_csv(cleaned, layout["cleaned_csv"])
    write_json(cleaned, layout["cleaned_json"])
    _write_metric(quality.null_profile(cleaned), layout["null_profile"])
    _write_metric(quality.numeric_profile(cleaned), layout["numeric_profile"])
    _write_metric(quality.value_counts(cleaned, "device_type"), layout["device_type_counts"])
    return cleaned


def clean_csv_export(spark: SparkSession, csv_dir: str, root: str) -> DataFrame:
    """The cleaning job over a folder of CSV export files. Files are taken in
    the order of their paths, whatever the order in which they are read."""
    return prepare_activity(spark, read_activity_csv(spark, csv_dir), RunLayout(root))


# Column order of the enriched table: the identifying and feature columns
# first, then the other cleaned columns.
ENRICHED_LEAD = [
    "user_id",
    "transact_id",
    "email",
    "login_time",
    "account_created",
    "price",
    "session_duration_minutes",
    "cohort_date",
    "user_age_days",
    "engagement_level",
    "price_tier",
    "customer_lifetime_value",
]


def enrich_and_publish(spark: SparkSession, cleaned: DataFrame, base_uri: str) -> DataFrame:
    """Add the five features and publish the table as JSON Lines and Parquet
    under ``base_uri``, replacing earlier objects. Returns the published rows."""
    enriched = features.enrich_activity(cleaned)
    enriched = enriched.select(*ENRICHED_LEAD, *[c for c in enriched.columns if c not in ENRICHED_LEAD])
    locations = publish(enriched, base_uri)
    return spark.read.parquet(locations["parquet"])


MODEL_TABLES = ("stage_activity", "dim_user", "dim_product", "dim_platform")


def materialize_dimensions(spark: SparkSession, validated: DataFrame, model_dir: str) -> DataFrame:
    """Store staged sessions and the three dimensions, each as a new version
    of its table (never overwriting the version being read). Returns one row
    per table with its stored row count."""
    staged_path = materialize(model.stage_activity(validated), f"{model_dir}/stage_activity", spark)
    staged = spark.read.parquet(staged_path)
    built = {
        "stage_activity": staged,
        "dim_user": spark.read.parquet(materialize(model.dim_user(validated), f"{model_dir}/dim_user", spark)),
        "dim_product": spark.read.parquet(materialize(model.dim_product(staged), f"{model_dir}/dim_product", spark)),
        "dim_platform": spark.read.parquet(materialize(model.dim_platform(staged), f"{model_dir}/dim_platform", spark)),
    }
    counts = None
    for name in MODEL_TABLES:
        row = built[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        counts = row if counts is None else counts.unionByName(row)
    return counts


def build_activity_model(spark: SparkSession, validated: DataFrame, model_dir: str) -> DataFrame:
    """Store the validated sessions once, then staging and the dimensions
    from that stored copy (so the raw export is parsed once, not once per
    dimension), build and store the wide table, run the five data tests and
    store their failing counts (a failing test does not stop the build).
    Returns the stored wide table."""
    stored = spark.read.parquet(materialize(validated, f"{model_dir}/validated_sessions", spark))
    materialize_dimensions(spark, stored, model_dir)
    t = {name: read_materialized(spark, f"{model_dir}/{name}") for name in MODEL_TABLES}
    wide = model.wide_activity(t["stage_activity"], t["dim_user"], t["dim_product"], t["dim_platform"])
    wide_path = materialize(wide, f"{model_dir}/wide_activity", spark)
    stored_wide = spark.read.parquet(wide_path)
    write_csv(quality.data_tests(t["dim_user"], stored_wide).coalesce(1), f"{model_dir}/data_tests/run_ts={run_stamp()}")
    return stored_wide


def live_reports(wide: DataFrame, users: DataFrame, as_of: dt.datetime | str) -> dict[str, DataFrame]:
    """The ten live reports over one wide table and user dimension."""
    stages = reports.user_funnel_stages(wide)
    return {
        "lifecycle_report": reports.lifecycle_report(wide, as_of=as_of),
        "purchase_report": reports.purchase_report(wide),
        "demographics_report": reports.demographics_report(wide),
        "business_report": reports.business_report(wide, users),
        "engagement_report": reports.engagement_report(wide),
        "churn_by_cohort": reports.churn_by_cohort(wide),
        "churn_by_price_band": reports.churn_by_price_band(wide),
        "session_report": reports.session_report(wide, users),
        "funnel_overall": reports.funnel_overall(stages),
        "funnel_by_product": reports.funnel_by_product(wide),
    }


def run_report_set(
    spark: SparkSession,
    wide: DataFrame,
    users: DataFrame,
    reports_dir: str,
    as_of: dt.datetime | str,
    run_ts: str | None = None,
    extra: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """Write the live reports (plus ``extra`` ones) under one run stamp.
    Returns one row per written report with its run stamp and location."""
    results = live_reports(wide, users, as_of)
    for name, build in (extra or {}).items():
        results[name] = build(wide)
    run_ts = write_reports(results, reports_dir, run_ts)
    rows = [
        F.struct(
            F.lit(name).alias("report"),
            F.lit(run_ts).alias("run_ts"),
            F.lit(f"{reports_dir.rstrip('/')}/{name}/run_ts={run_ts}").alias("path"),
        )
        for name in results
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


# Columns of the merged session table, in front of its other wide columns.
CURRENT_LEAD = [
    "session_id", "transact_id", "login_time", "logout_time", "price", "purchase_status", "source", "user_id", "first_name", "last_name",
    "email", "product_name", "price_tier",
]


def refresh_all_sources(
    spark: SparkSession, sources: dict[str, DataFrame], root: str, as_of: dt.datetime | str, stored_already: tuple[str, ...] = ()
) -> DataFrame:
    """One current wide session table from several sources of validated
    sessions, with the dimensions, data tests and live reports that go with it.

    ``sources`` are in order of precedence, the last one first; each has the
    column ``delivery``, its number within the source. Of the rows of one session
    the latest source and delivery wins. Dimensions cover all rows. ``root`` stands
    for one state of the sources: what is stored there already is not made
    again, so a second run changes nothing, and a stopped one goes on. Sources
    named in ``stored_already`` are read where they lie; the others are stored first."""

    def stored(name: str, df: DataFrame) -> DataFrame:
        write_once(df, f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    parts = {name: rows if name in stored_already else stored(f"validated/{name}", rows) for name, rows in sources.items()}
    every = reduce(DataFrame.unionByName, parts.values())
    staged = model.stage_activity(every)
    users, products = stored("dim_user", model.dim_user(every)), stored("dim_product", model.dim_product(staged))
    platforms = stored("dim_platform", model.dim_platform(staged))
    merged = incremental.merge_sources({name: model.stage_activity(rows, keep=("delivery",)) for name, rows in parts.items()})
    current = stored("current_sessions", merged)
    wide = stored("wide_activity", model.wide_activity(current, users, products, platforms, keep=("source",)))
    stored("data_tests", quality.data_tests(users, wide))
    if not list_dirs(spark, f"{root}/reports"):
        run_report_set(spark, wide, users, f"{root}/reports", as_of)
    return wide.select(*CURRENT_LEAD, *[c for c in WIDE_COLUMNS if c not in CURRENT_LEAD])


def partitioned_wide_export(spark: SparkSession, wide: DataFrame, path: str) -> DataFrame:
    """Store the wide table by login day (rows of a day ordered by user and
    product) and read it back with ``login_day``."""
    write_partitioned(wide, path)
    schema = wide.withColumn("login_day", F.to_date("login_time")).schema
    stored = spark.read.schema(schema).parquet(path)
    lead = ["session_id", "login_time", "login_day", "user_id", "product_name", "price", "purchase_status"]
    return stored.select(*lead, *[c for c in WIDE_COLUMNS if c not in lead])


def dashboard_refresh(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Load the newest run of each report the dashboard shows and build its
    long-form series and the platform roll-up, as one long table
    ``(panel, x, metric, value)``."""
    latest = {
        name: read_latest_report(spark, reports_dir, name).drop("run_ts")
        for name in ("lifecycle_report", "purchase_report", "engagement_report", "churn_by_cohort", "churn_by_platform")
    }
    series = reports.dashboard_series(
        latest["lifecycle_report"], latest["purchase_report"], latest["engagement_report"], latest["churn_by_cohort"]
    )
    rollup = reports.platform_rollup(latest["churn_by_platform"])
    path = F.concat_ws(" / ", F.col("level"), *[F.coalesce(F.col(c), F.lit("-")) for c in ("device_type", "os", "browser")])
    rollup_long = rollup.select(
        F.lit("platform_rollup").alias("panel"),
        path.alias("x"),
        F.explode(
            F.array(
                F.struct(F.lit("total_users").alias("metric"), F.col("total_users").cast("double").alias("value")),
                F.struct(F.lit("churn_rate").alias("metric"), F.col("churn_rate").cast("double").alias("value")),
            )
        ).alias("_m"),
    ).select("panel", "x", "_m.metric", "_m.value")
    return series.unionByName(rollup_long)


def run_pipeline(
    spark: SparkSession, raw: DataFrame, out_root: str, publish_uri: str, as_of: dt.datetime | str
) -> DataFrame:
    """The whole batch run over one raw export: clean, measure, export,
    enrich, publish, model, test and report. Returns the stored wide table."""
    layout = RunLayout(out_root)
    cleaned = prepare_activity(spark, raw, layout)
    enrich_and_publish(spark, cleaned, publish_uri)
    validated = cleaning.validate_sessions(raw)
    wide = build_activity_model(spark, validated, layout["model"])
    users = read_materialized(spark, f"{layout['model']}/dim_user")
    run_report_set(spark, wide, users, layout["reports"], as_of)
    return wide
