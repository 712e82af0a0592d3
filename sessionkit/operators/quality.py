"""Data-quality measures and model tests.

Each measure is one aggregation over the table (``count_if`` per rule, exact
distinct counts, exact percentiles), returned as a tidy DataFrame; nothing is
collected. Model tests return the failing row count per test instead of
raising, so a build records its test results and carries on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.functions.clock import micros_between
from sessionkit.functions.measures import pct_2dp, total, total_value
from sessionkit.functions.parsing import normalize_status, parse_date, parse_price, parse_timestamp
from sessionkit.functions.text import strip_ws
from sessionkit.functions.user_agent import browser_family, device_family, os_family
from sessionkit.operators.cleaning import session_is_valid, status_is_valid
from sessionkit.operators.order_statistics import quantiles


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _stack(agg: DataFrame, names: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """One row per name from a one-row aggregate whose columns are named
    ``<field>__<name>``: the long form of a wide measurement row."""
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    *[F.col(f"`{f}__{n}`").alias(f) for f in fields],
                )
                for n in names
            ]
        )
    ).alias("_r")
    return agg.select(rows).select(
        F.col("_r.column_name").alias("column_name"),
        *[F.col(f"_r.{f}").cast(t).alias(f) for f, t in fields.items()],
    )


def cleaning_metrics(raw: DataFrame) -> DataFrame:
    """One row of what cleaning would remove, each rule counted on its own
    over the raw rows (text trimmed): duplicate emails (NULL one value),
    invalid sessions, parseable prices <= 0, and invalid statuses."""
    email = strip_ws("email")
    price = parse_price("price")
    status = normalize_status("purchase_status")
    valid_session = session_is_valid(parse_timestamp("login_time"), parse_timestamp("logout_time"))
    agg = raw.agg(
        F.count(F.lit(1)).alias("initial_records"),
        F.count_distinct(email).alias("_emails"),
        F.max(email.isNull().cast("int")).alias("_null_email"),
        _count_if(~valid_session).alias("invalid_sessions_removed"),
        _count_if(price.isNotNull() & ~F.isnan(price) & (price <= 0)).alias("invalid_prices_removed"),
        _count_if(~status_is_valid(status)).alias("invalid_status_removed"),
    )
    return agg.select(
        "initial_records",
        (F.col("initial_records") - F.col("_emails") - F.coalesce("_null_email", F.lit(0))).cast("long").alias(
            "duplicate_emails_removed"
        ),
        "invalid_sessions_removed",
        "invalid_prices_removed",
        "invalid_status_removed",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and percentage (half-up, two decimals) for every column."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_count__{c}") for c in cols],
    )
    with_pct = agg.select(
        "*", *[pct_2dp(f"`null_count__{c}`", "_rows").alias(f"null_percentage__{c}") for c in cols]
    )
    return _stack(with_pct, cols, {"null_count": "long", "null_percentage": "double"})


def numeric_profile(df: DataFrame, columns: Sequence[str] = ("price", "session_duration_minutes")) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of
    each column over its non-NULL values. No task receives all distinct values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    values = df.select(F.explode(pairs).alias("_p")).select("_p.*")
    moments = values.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max")
    )
    quartiles = quantiles(values, ["column_name"], "v", [0.25, 0.5, 0.75]).select("column_name", "quantiles")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return moments.join(quartiles, "column_name", "left").orderBy(order).select(
        "column_name", "count", "mean", "std", "min", *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))], "max"
    )


def value_counts(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Rows per non-NULL value, most frequent first (ties by value)."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc(col))
    )


def batch_summary(batches: DataFrame) -> DataFrame:
    """Per delivery: latest arrival time, rows, active-account rows and the
    mean of valid prices (exact, not rounded)."""
    price = parse_price("price")
    valid = price.isNotNull() & ~F.isnan(price) & (price > 0)
    agg = batches.groupBy("batch_no").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("is_active").try_cast("int") == 1).alias("active_rows"),
        total(F.when(valid, price)).alias("_s"),
        _count_if(valid).alias("_n"),
    )
    return agg.select(
        "batch_no",
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        "rows",
        "active_rows",
        F.when(F.col("_n") > 0, total_value("_s") / F.col("_n")).alias("avg_price"),
    ).orderBy("batch_no")


def duplicate_values(df: DataFrame, col: str, name: str = "occurrences") -> DataFrame:
    """Non-NULL values that occur on more than one row, with their count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
        .filter(F.col(name) > 1)
    )


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Uniqueness test: non-NULL values that occur more than once."""
    return duplicate_values(df, col)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Not-NULL test: the rows where the column is NULL."""
    return df.filter(F.col(col).isNull())


def _unique_failures(df: DataFrame, col: str) -> DataFrame:
    return duplicate_values(df, col, "_n").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failures"))


def _not_null_failures(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("failures"))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_col).alias("_k")).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_k"), "left_anti")


def data_tests(users: DataFrame, wide: DataFrame) -> DataFrame:
    """The model's five tests with their failing row counts."""
    tests = [
        ("dim_user_user_id_unique", _unique_failures(users, "user_id")),
        ("dim_user_user_id_not_null", _not_null_failures(users, "user_id")),
        ("wide_session_id_unique", _unique_failures(wide, "session_id")),
        ("wide_session_id_not_null", _not_null_failures(wide, "session_id")),
        (
            "wide_user_id_in_dim_user",
            check_relationship(wide, "user_id", users, "user_id").agg(F.count(F.lit(1)).alias("failures")),
        ),
    ]
    out = None
    for name, frame in tests:
        row = frame.select(F.lit(name).alias("test_name"), F.col("failures").cast("long").alias("failures"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("failures") == 0)


def source_freshness(raw: DataFrame, as_of: dt.datetime | str, col: str = "account_updated") -> DataFrame:
    """Newest parsed ``account_updated`` and its age in hours at ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    newest = raw.agg(F.max(parse_timestamp(col)).alias("max_loaded_at"))
    micros = micros_between(F.col("max_loaded_at"), F.lit(as_of).cast("timestamp_ntz"))
    return newest.select("max_loaded_at", (micros.cast("double") / F.lit(3.6e9)).alias("age_hours"))


PROFILE_FIELDS = ("first_name", "last_name", "email", "state", "job_title")


def user_profile_conflicts(validated: DataFrame, fields: Sequence[str] = PROFILE_FIELDS) -> DataFrame:
    """Users with more than one distinct non-NULL value in a profile field,
    with the distinct count of each field and the user's row count."""
    names = {"first_name": "first_names", "last_name": "last_names", "email": "emails", "state": "states", "job_title": "job_titles"}
    agg = (
        validated.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("sessions"), *[F.count_distinct(f).alias(names.get(f, f + "s")) for f in fields])
    )
    conflict = None
    for f in fields:
        term = F.col(names.get(f, f + "s")) > 1
        conflict = term if conflict is None else (conflict | term)
    return agg.filter(conflict)


def top_user_agents(validated: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent user-agent strings with their families."""
    top = (
        validated.filter(F.col("user_agent").isNotNull())
        .groupBy("user_agent")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.desc("sessions"), F.asc("user_agent"))
        .limit(k)
    )
    return top.select(
        "user_agent",
        "sessions",
        device_family("user_agent").alias("device_type"),
        os_family("user_agent").alias("os"),
        browser_family("user_agent").alias("browser"),
    )


# Declared types of the raw text columns and the parser that checks each.
DECLARED_TYPES = {
    "date_of_birth": parse_date,
    "login_time": parse_timestamp,
    "logout_time": parse_timestamp,
    "account_created": parse_timestamp,
    "account_updated": parse_timestamp,
    "account_deleted": parse_timestamp,
    "price": parse_price,
}


def raw_type_violations(raw: DataFrame) -> DataFrame:
    """Per raw column with a declared type: non-NULL values, values that fail
    to convert (empty strings fail) and the failure fraction."""
    aggs = []
    for c, parser in DECLARED_TYPES.items():
        present = F.col(c).isNotNull()
        aggs += [
            F.count_if(present).alias(f"non_null__{c}"),
            F.count_if(present & parser(c).isNull()).alias(f"failures__{c}"),
        ]
    agg = raw.agg(*aggs)
    stacked = _stack(agg, list(DECLARED_TYPES), {"non_null": "long", "failures": "long"})
    return stacked.withColumn(
        "fail_rate",
        F.when(F.col("non_null") > 0, F.col("failures").cast("double") / F.col("non_null").cast("double")),
    )
