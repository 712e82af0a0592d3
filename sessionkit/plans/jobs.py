"""Named jobs over a folder of activity tables.

Each job takes ``(spark, tables_dir)``, reads ``activity_raw``,
``activity_batches`` or ``api_feed`` from that folder, and returns its result
as a DataFrame without running it (except jobs whose purpose is to store
tables or run a stream: those do their writes and return what they stored).
Stored outputs go under the shared work folder (``sessionkit.config``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.config import work_dir
from sessionkit.operators import churn, cleaning, deliveries, features, forecast, identity, incremental, model, quality, reports, sequences, survival, usage
from sessionkit.plans import pipeline
from sessionkit.sources import state
from sessionkit.sources.files import read_materialized, run_stamp, write_once
from sessionkit.sources.report_store import read_latest_report as read_stored_report
from sessionkit.sources.schemas import ORDER_COLUMNS
from sessionkit.sources.tables import read_activity_batches, read_activity_raw, read_api_feed, table_path
from sessionkit.streaming import aggregates, feed, ingest

# The instant open accounts are measured against in lifecycle and freshness.
AS_OF = "2025-01-01 00:00:00"
# The instant from which on revenue is forecast.
FORECAST_FROM = "2024-08-01 00:00:00"
# To be raised whenever incremental loads or streams compute something
# differently, so that they start over instead of going on from old results.
STATE_VERSION = 5


def validated_sessions(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return cleaning.validate_sessions(read_activity_raw(spark, tables_dir), keep=keep)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table into a fresh run folder and reads it back."""
    path = work_dir(df.sparkSession, name, run_stamp())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _model_table(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A table derived from the initial export, stored once for each version of
    the export: any later job reads what the first one has written."""
    versions = state.file_versions(spark, table_path(tables_dir, "activity_raw"))
    key = hashlib.sha256(f"{STATE_VERSION} {versions}".encode()).hexdigest()[:16]
    path, df = work_dir(spark, "activity_model", key, name), build()
    write_once(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _stored_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated sessions with their place in the export."""
    return _model_table(spark, tables_dir, "sessions", lambda: validated_sessions(spark, tables_dir, keep=tuple(ORDER_COLUMNS)))


def stored_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    """Staged sessions and the user, product and platform dimensions.

    The raw export is parsed once. Sessions and dimensions are stored before
    they are joined: only a join of plain tables lets adaptive execution split
    the partition of an account with a large share of all sessions."""
    sessions = _stored_sessions(spark, tables_dir)
    staged = model.stage_activity(sessions)
    builders = {"dim_user": (model.dim_user, sessions), "dim_product": (model.dim_product, staged), "dim_platform": (model.dim_platform, staged)}
    return staged, *(_model_table(spark, tables_dir, name, partial(*builder)) for name, builder in builders.items())


def stored_model(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The user dimension and the wide table."""
    tables = stored_tables(spark, tables_dir)
    return tables[1], _model_table(spark, tables_dir, "wide_activity", partial(model.wide_activity, *tables))


def wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_model(spark, tables_dir)[1]


def user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.dim_user(validated_sessions(spark, tables_dir))


# ---------------------------------------------------------------------------
# Cleaning


def add_transaction_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_activity_raw(spark, tables_dir)
    return cleaning.add_transaction_id(raw).select(*ORDER_COLUMNS, "transact_id")


# Column order of trimmed records: order keys and the commonly padded fields
# first, then the remaining raw columns.
TRIM_LEAD = [
    "source_file",
    "record_no",
    "user_id",
    "first_name",
    "last_name",
    "email",
    "state",
    "job_title",
    "price",
    "purchase_status",
    "product_name",
    "login_time",
    "is_active",
]


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    trimmed = cleaning.trim_strings(read_activity_raw(spark, tables_dir))
    return trimmed.select(*TRIM_LEAD, *[c for c in trimmed.columns if c not in TRIM_LEAD])


def dedup_first_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    trimmed = cleaning.trim_strings(read_activity_raw(spark, tables_dir))
    first = cleaning.dedup_first(trimmed, keys=["email"], order_by=ORDER_COLUMNS)
    lead = [*ORDER_COLUMNS, "email", "user_id"]
    return first.select(*lead, *[c for c in first.columns if c not in lead])


def parse_user_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_activity_raw(spark, tables_dir)
    return cleaning.enrich_user_agent(raw).select(*ORDER_COLUMNS, "device_type", "os", "browser")


def filter_valid_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_activity_raw(spark, tables_dir)
    return cleaning.filter_valid_sessions(raw).select(*ORDER_COLUMNS, "login_time", "logout_time")


def filter_valid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_activity_raw(spark, tables_dir)
    return cleaning.filter_valid_prices(raw).select(*ORDER_COLUMNS, "price")


def filter_valid_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_activity_raw(spark, tables_dir)
    return cleaning.filter_valid_statuses(raw).select(*ORDER_COLUMNS, "purchase_status")


def filter_consistent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_activity_raw(spark, tables_dir)
    return cleaning.filter_consistent_records(raw).select(*ORDER_COLUMNS)


def coerce_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_activity_raw(spark, tables_dir)
    return cleaning.coerce_timestamps(raw).select(
        *ORDER_COLUMNS, "login_time", "logout_time", "account_created", "account_updated", "account_deleted"
    )


def validate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated_sessions(spark, tables_dir)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the rejected rows with all their raw columns and lists them."""
    rejected = _stored(cleaning.rejected_rows(read_activity_raw(spark, tables_dir)), "rejected_rows")
    return rejected.select(*ORDER_COLUMNS, "reason")


# ---------------------------------------------------------------------------
# Features


def _with_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated_sessions(spark, tables_dir, keep=tuple(ORDER_COLUMNS))


def add_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.add_cohort(_with_order(spark, tables_dir)).select(*ORDER_COLUMNS, "cohort_date")


def add_user_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.add_user_age(_with_order(spark, tables_dir)).select(*ORDER_COLUMNS, "user_age_days")


def add_engagement_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.add_engagement_level(_with_order(spark, tables_dir)).select(*ORDER_COLUMNS, "engagement_level")


def add_price_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.add_price_quartile(_with_order(spark, tables_dir)).select(*ORDER_COLUMNS, "price_tier")


def add_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    def store(totals: DataFrame) -> DataFrame:
        return _model_table(spark, tables_dir, "lifetime_totals", lambda: totals)

    valued = features.add_lifetime_value(_stored_sessions(spark, tables_dir), store=store)
    return valued.select(*ORDER_COLUMNS, "user_id", "customer_lifetime_value")


# ---------------------------------------------------------------------------
# Model


def stage_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.stage_activity(validated_sessions(spark, tables_dir))


def dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_dimension(spark, tables_dir)


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.dim_product(validated_sessions(spark, tables_dir))


def dim_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.dim_platform(validated_sessions(spark, tables_dir))


def wide_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_table(spark, tables_dir)


def fact_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.fact_activity(model.stage_activity(validated_sessions(spark, tables_dir)))


def join_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.join_diagnostics(*stored_tables(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reports


def lifecycle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lifecycle_report(wide_table(spark, tables_dir), as_of=AS_OF)


def purchase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchase_report(wide_table(spark, tables_dir))


def demographics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demographics_report(wide_table(spark, tables_dir))


def business_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, wide = stored_model(spark, tables_dir)
    return reports.business_report(wide, users)


def engagement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engagement_report(wide_table(spark, tables_dir))


def churn_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_cohort(wide_table(spark, tables_dir))


def churn_by_price_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_price_band(wide_table(spark, tables_dir))


def session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, wide = stored_model(spark, tables_dir)
    return reports.session_report(wide, users)


def user_funnel_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_funnel_stages(wide_table(spark, tables_dir))


def funnel_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.funnel_overall(reports.user_funnel_stages(wide_table(spark, tables_dir)))


def funnel_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.funnel_by_product(wide_table(spark, tables_dir))


def churn_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_platform(wide_table(spark, tables_dir))


def churn_by_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_engagement(wide_table(spark, tables_dir))


def churn_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_status(wide_table(spark, tables_dir))


def platform_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.platform_rollup(reports.churn_by_platform(wide_table(spark, tables_dir)))


def dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = wide_table(spark, tables_dir)
    return reports.dashboard_series(
        reports.lifecycle_report(wide, as_of=AS_OF),
        reports.purchase_report(wide),
        reports.engagement_report(wide),
        reports.churn_by_cohort(wide),
    )


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_activity(wide_table(spark, tables_dir))


def product_tier_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_tier_revenue(validated_sessions(spark, tables_dir))


def clv_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clv_by_cohort(validated_sessions(spark, tables_dir))


def approx_unique_users_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_unique_users_by_hour(wide_table(spark, tables_dir))


def approx_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_price_quartiles(validated_sessions(spark, tables_dir))


# ---------------------------------------------------------------------------
# Quality


def cleaning_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_metrics(read_activity_raw(spark, tables_dir))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_activity(read_activity_raw(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(_cleaned(spark, tables_dir))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.numeric_profile(_cleaned(spark, tables_dir))


def device_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.value_counts(_cleaned(spark, tables_dir), "device_type")


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.batch_summary(read_activity_batches(spark, tables_dir))


def data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, wide = stored_model(spark, tables_dir)
    return quality.data_tests(users, wide)


def duplicate_session_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_values(wide_table(spark, tables_dir), "session_id")


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.source_freshness(read_activity_raw(spark, tables_dir), as_of=AS_OF)


def user_profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.user_profile_conflicts(validated_sessions(spark, tables_dir))


def top_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.top_user_agents(validated_sessions(spark, tables_dir))


def raw_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_type_violations(read_activity_raw(spark, tables_dir))


# ---------------------------------------------------------------------------
# Incremental loads


def _keyed_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    initial = incremental.keyed_sessions(read_activity_raw(spark, tables_dir))
    batches = incremental.keyed_sessions(read_activity_batches(spark, tables_dir), keep=("batch_no",))
    return initial, batches


def _state_base(spark: SparkSession, name: str, tables_dir: str) -> str:
    key = f"{STATE_VERSION} {tables_dir.rstrip('/')}"
    return work_dir(spark, name, hashlib.sha256(key.encode()).hexdigest()[:16])


def _state_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder in which an incremental load keeps what it has done with these
    tables, so that the next call goes on from there. It starts over if the
    initial export or a delivery was replaced."""
    export = state.file_versions(spark, table_path(tables_dir, "activity_raw"))
    deliveries = state.delivery_versions(read_activity_batches(spark, tables_dir))
    return state.resumable_dir(spark, _state_base(spark, name, tables_dir), [export, *deliveries], in_order=True)


def _feed_dir(spark: SparkSession, tables_dir: str) -> str:
    """The same for the feed's streams, which start over if a feed file that
    they may have read was replaced or removed."""
    files = state.file_versions(spark, table_path(tables_dir, "api_feed"))
    return state.resumable_dir(spark, _state_base(spark, "feed", tables_dir), files, in_order=False)


def incremental_session_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _state_dir(spark, "incremental_session_load", tables_dir)
    initial, batches = _keyed_inputs(spark, tables_dir)
    return incremental.load_incrementally(spark, path, initial, batches, watermark=True).current()


def upsert_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _state_dir(spark, "upsert_sessions", tables_dir)
    initial, batches = _keyed_inputs(spark, tables_dir)
    return incremental.load_incrementally(spark, path, initial, batches, watermark=False).current()


def new_since_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.new_since_watermark(*_keyed_inputs(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.late_arrivals(*_keyed_inputs(spark, tables_dir))


def batch_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.status_changes(*_keyed_inputs(spark, tables_dir))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.revenue_restatements(*_keyed_inputs(spark, tables_dir))


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    baseline, batches = read_activity_raw(spark, tables_dir), read_activity_batches(spark, tables_dir)
    return deliveries.delivery_drift(baseline, batches, store=lambda counts: _stored(counts, "delivery_drift"))


def refresh_dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _state_dir(spark, "refresh_dim_user", tables_dir)
    initial = cleaning.validate_sessions(read_activity_raw(spark, tables_dir))
    batches = cleaning.validate_sessions(read_activity_batches(spark, tables_dir), keep=("batch_no",))
    return incremental.refresh_user_dimension(spark, path, initial, batches).current()


# ---------------------------------------------------------------------------
# The activity feed

# Column order of ingested sessions: the key fields first, then the rest of
# the validated columns.
INGEST_LEAD = [
    "feed_offset",
    "user_id",
    "transact_id",
    "email",
    "login_time",
    "logout_time",
    "session_duration_minutes",
    "product_name",
    "price",
    "purchase_status",
    "is_active",
    "device_type",
    "os",
    "browser",
]


def _ingested(spark: SparkSession, tables_dir: str) -> ingest.IngestPaths:
    return ingest.run_ingest(spark, table_path(tables_dir, "api_feed"), _feed_dir(spark, tables_dir))


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = ingest.read_sessions(spark, _ingested(spark, tables_dir))
    return sessions.select(*INGEST_LEAD, *[c for c in sessions.columns if c not in INGEST_LEAD])


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = feed.feed_records(read_api_feed(spark, tables_dir))
    return _stored(feed.quarantine(records), "feed_quarantine").select("feed_offset", "reason")


def feed_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_lag_stats(read_api_feed(spark, tables_dir))


def stream_hourly_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _ingested(spark, tables_dir)
    out = f"{paths.sessions.rsplit('/', 1)[0]}/hourly_engagement"
    aggregates.write_hours(aggregates.read_sessions_stream(spark, paths), out, f"{paths.checkpoints}/hourly_engagement").awaitTermination()
    return aggregates.read_hours(spark, out)


def _run_changelog(spark: SparkSession, paths: ingest.IngestPaths, name: str, build, keys: list[str]) -> DataFrame:
    result = build(aggregates.read_sessions_stream(spark, paths))
    base = paths.sessions.rsplit("/", 1)[0]
    out = f"{base}/{name}"
    aggregates.write_changelog(result, out, f"{paths.checkpoints}/{name}").awaitTermination()
    return aggregates.read_changelog(spark, out, keys)


def stream_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _ingested(spark, tables_dir)
    return _run_changelog(spark, paths, "product_revenue", aggregates.product_revenue_stream, ["product_name"]).where("total_views > 0")


def stream_user_sessions_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _ingested(spark, tables_dir)
    return _run_changelog(spark, paths, "user_sessions", aggregates.user_sessions_stream, ["user_id"])


def approx_daily_active_users_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _ingested(spark, tables_dir)
    return _run_changelog(spark, paths, "daily_active_users", aggregates.daily_active_users_stream, ["login_day"])


# ---------------------------------------------------------------------------
# Pipeline runs with stored outputs


def _layout(spark: SparkSession, name: str) -> pipeline.RunLayout:
    """A fresh folder for one run of a job, so no run touches another's files."""
    return pipeline.RunLayout(work_dir(spark, name, run_stamp()))


def prepare_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_activity_raw(spark, tables_dir)
    return pipeline.prepare_activity(spark, raw, _layout(spark, "prepare_activity"))


def enrich_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "enrich_and_publish")
    cleaned = pipeline.prepare_activity(spark, read_activity_raw(spark, tables_dir), layout)
    return pipeline.enrich_and_publish(spark, cleaned, layout["published"])


def materialize_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "materialize_dimensions")
    return pipeline.materialize_dimensions(spark, validated_sessions(spark, tables_dir), layout["model"])


def build_activity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "build_activity_model")
    return pipeline.build_activity_model(spark, validated_sessions(spark, tables_dir), layout["model"])


def partitioned_wide_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "partitioned_wide_export")
    return pipeline.partitioned_wide_export(spark, wide_table(spark, tables_dir), layout["wide_by_day"])


def _stored_model(spark: SparkSession, tables_dir: str, layout: pipeline.RunLayout) -> tuple[DataFrame, DataFrame]:
    wide = pipeline.build_activity_model(spark, validated_sessions(spark, tables_dir), layout["model"])
    users = read_materialized(spark, f"{layout['model']}/dim_user")
    return wide, users


def run_report_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "run_report_set")
    wide, users = _stored_model(spark, tables_dir, layout)
    return pipeline.run_report_set(spark, wide, users, layout["reports"], AS_OF)


def read_latest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two report runs into one folder, then the newest purchase report."""
    layout = _layout(spark, "read_latest_report")
    wide, users = _stored_model(spark, tables_dir, layout)
    for _ in range(2):
        pipeline.run_report_set(spark, wide, users, layout["reports"], AS_OF)
    return read_stored_report(spark, layout["reports"], "purchase_report")


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "dashboard_refresh")
    wide, users = _stored_model(spark, tables_dir, layout)
    pipeline.run_report_set(
        spark, wide, users, layout["reports"], AS_OF, extra={"churn_by_platform": reports.churn_by_platform}
    )
    return pipeline.dashboard_refresh(spark, layout["reports"])


def activity_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "activity_end_to_end")
    raw = read_activity_raw(spark, tables_dir)
    return pipeline.run_pipeline(spark, raw, layout.root, layout["published"], AS_OF)


# ---------------------------------------------------------------------------
# Identities and churn risk


def stitch_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.stitch_identities(validated_sessions(spark, tables_dir))


def churn_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, _ = churn.churn_risk(validated_sessions(spark, tables_dir), model_path=work_dir(spark, "churn_risk_model", run_stamp()))
    return scored


def predict_user_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_dir(spark, "predict_user_revenue", run_stamp())
    return forecast.revenue_forecast(validated_sessions(spark, tables_dir), FORECAST_FROM, path)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_retention(validated_sessions(spark, tables_dir))


def account_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival.account_survival(validated_sessions(spark, tables_dir), AS_OF)


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, wide = stored_model(spark, tables_dir)
    return reports.revenue_by_state(wide, users)


# ---------------------------------------------------------------------------
# Users over time, load and segments


def user_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles over time from the initial export and all deliveries."""
    columns = ["user_id", "login_time", *sequences.PROFILE_FIELDS]
    deliveries = cleaning.validate_sessions(read_activity_batches(spark, tables_dir)).select(*columns)
    return sequences.profile_history(_stored_sessions(spark, tables_dir).select(*columns).unionByName(deliveries))


def session_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.session_cadence(_stored_sessions(spark, tables_dir))


def cart_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.cart_recovery(stored_tables(spark, tables_dir)[0])


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.peak_concurrency(_stored_sessions(spark, tables_dir))


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.user_segments(stored_tables(spark, tables_dir)[0])


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.products_bought_together(_stored_sessions(spark, tables_dir))


def refresh_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current session table from the initial export, all deliveries and the feed."""
    inputs = [state.file_versions(spark, table_path(tables_dir, name)) for name in ("activity_raw", "activity_batches", "api_feed")]
    root = work_dir(spark, "refresh_all_sources", hashlib.sha256(f"{STATE_VERSION} {inputs}".encode()).hexdigest()[:16])
    deliveries = cleaning.validate_sessions(read_activity_batches(spark, tables_dir), keep=("batch_no",))
    received = ingest.read_sessions(spark, _ingested(spark, tables_dir)).drop("feed_offset")
    sources = {
        "export": _stored_sessions(spark, tables_dir).drop(*ORDER_COLUMNS).withColumn("delivery", F.lit(0)),
        "delivery": deliveries.withColumnRenamed("batch_no", "delivery"),
        "feed": received.withColumn("delivery", F.lit(0)),
    }
    return pipeline.refresh_all_sources(spark, sources, root, AS_OF, stored_already=("export",))
