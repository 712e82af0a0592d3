"""Reports over the wide session table.

Each report is one aggregation (two for the funnel) of partial-aggregatable
measures, so a skewed group never gathers its rows in one task. Counts are
exact; money and minutes are summed as exact decimals and every measure is rounded
once, half-up (``sessionkit.functions.measures``).
Reports that need user attributes pre-aggregate the sessions per user before
joining the user dimension, so the join is one-to-one and carries one row per
user instead of one per session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.functions.bands import engagement_band, price_band
from sessionkit.functions.clock import hour_start, micros_between
from sessionkit.functions.measures import (
    half_up_div,
    mean_2dp,
    pct_2dp,
    total,
    total_2dp,
    total_mean_2dp,
    total_of,
)
from sessionkit.operators.features import add_price_quartile


def _completed() -> Column:
    return F.col("purchase_status") == "completed"


def _revenue() -> Column:
    """Revenue of a row: its price when completed, else 0."""
    return F.when(_completed(), F.coalesce("price", F.lit(0.0))).otherwise(F.lit(0.0))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _ts_literal(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def hour_of(col: str = "login_time") -> Column:
    """Timestamp truncated to the clock hour, kept zone-less."""
    return hour_start(col)


# ---------------------------------------------------------------------------
# Live reports


def lifecycle_report(wide: DataFrame, as_of: dt.datetime | str = "2025-01-01 00:00:00") -> DataFrame:
    """One row: rows, active rows and rate, rows with a deletion time and
    rate, and the mean calendar days from creation to deletion (or ``as_of``
    for open accounts) over rows with a creation time."""
    end = F.coalesce(F.col("account_deleted"), _ts_literal(as_of))
    days = F.datediff(end, F.col("account_created"))
    has_created = F.col("account_created").isNotNull()
    agg = wide.agg(
        F.count(F.lit(1)).alias("total_accounts"),
        _count_if(F.col("is_active") == "yes").alias("active_accounts"),
        _count_if(F.col("account_deleted").isNotNull()).alias("churned_accounts"),
        F.sum(F.when(has_created, days.cast("long"))).alias("_days"),
        _count_if(has_created).alias("_n_days"),
    )
    return agg.select(
        "total_accounts",
        "active_accounts",
        pct_2dp("active_accounts", "total_accounts").alias("active_percentage"),
        "churned_accounts",
        pct_2dp("churned_accounts", "total_accounts").alias("churn_rate"),
        mean_2dp("_days", "_n_days", scale=1).alias("avg_account_lifetime_days"),
    )


def purchase_report(wide: DataFrame) -> DataFrame:
    """Per product: views, completed purchases, mean revenue per row, revenue
    and conversion rate, by revenue descending."""
    agg = wide.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("total_views"),
        _count_if(_completed()).alias("completed_purchases"),
        total(_revenue()).alias("_rev"),
    )
    return agg.select(
        "product_name",
        "total_views",
        "completed_purchases",
        total_mean_2dp("_rev", "total_views").alias("avg_purchase_value"),
        total_2dp("_rev").alias("total_revenue"),
        pct_2dp("completed_purchases", "total_views").alias("conversion_rate"),
    ).orderBy(F.desc("total_revenue"), F.asc_nulls_last("product_name"))


PLATFORM = ["device_type", "os", "browser"]


def demographics_report(wide: DataFrame, min_sessions: int = 10) -> DataFrame:
    """Per device, OS and browser with more than ``min_sessions`` rows: mean
    minutes, distinct (active) users, sessions, conversion rate and mean
    revenue per row, by users descending."""
    agg = wide.groupBy(*PLATFORM).agg(
        total("session_duration_minutes").alias("_min"),
        F.count("session_duration_minutes").alias("_n_min"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count(F.lit(1)).alias("total_sessions"),
        _count_if(_completed()).alias("_done"),
        total(_revenue()).alias("_rev"),
    )
    return (
        agg.filter(F.col("total_sessions") > min_sessions)
        .select(
            *PLATFORM,
            total_mean_2dp("_min", "_n_min").alias("avg_session_duration"),
            "unique_users",
            "total_sessions",
            pct_2dp("_done", "total_sessions").alias("conversion_rate"),
            total_mean_2dp("_rev", "total_sessions").alias("avg_purchase_value"),
        )
        .orderBy(F.desc("unique_users"), *[F.asc_nulls_last(c) for c in PLATFORM])
    )


def _per_user(wide: DataFrame) -> DataFrame:
    """Sessions pre-aggregated per non-NULL user."""
    return (
        wide.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            total("price").alias("_price"),
            F.count("price").alias("_n_price"),
            _count_if(_completed()).alias("_done"),
            total(_revenue()).alias("_rev"),
        )
    )


def business_report(wide: DataFrame, users: DataFrame, min_users: int = 5, k: int = 10) -> DataFrame:
    """Top ``k`` job titles by revenue among titles with more than
    ``min_users`` users: distinct users, mean price of all rows, completed
    rows, revenue and conversion rate."""
    per_user = _per_user(wide).join(users.select("user_id", "job_title"), on="user_id", how="inner")
    agg = per_user.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("unique_users"),
        F.sum("_rows").alias("_rows"),
        total_of("_price").alias("_price"),
        F.sum("_n_price").alias("_n_price"),
        F.sum("_done").alias("completed_purchases"),
        total_of("_rev").alias("_rev"),
    )
    return (
        agg.filter(F.col("unique_users") > min_users)
        .select(
            "job_title",
            "unique_users",
            total_mean_2dp("_price", "_n_price").alias("avg_cart_value"),
            "completed_purchases",
            total_2dp("_rev").alias("total_revenue"),
            pct_2dp("completed_purchases", "_rows").alias("conversion_rate"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("job_title"))
        .limit(k)
    )


def engagement_report(wide: DataFrame, k: int = 24) -> DataFrame:
    """The ``k`` login clock hours with most sessions: sessions, distinct
    users, mean minutes, completed purchases and revenue."""
    agg = wide.groupBy(hour_of("login_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("user_id").alias("unique_users"),
        total("session_duration_minutes").alias("_min"),
        F.count("session_duration_minutes").alias("_n_min"),
        _count_if(_completed()).alias("completed_purchases"),
        total(_revenue()).alias("_rev"),
    )
    return (
        agg.select(
            "hour_of_day",
            "total_sessions",
            "unique_users",
            total_mean_2dp("_min", "_n_min").alias("avg_session_duration"),
            "completed_purchases",
            total_2dp("_rev").alias("revenue"),
        )
        .orderBy(F.desc("total_sessions"), F.asc_nulls_last("hour_of_day"))
        .limit(k)
    )


def _churn_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_users"),
        _count_if(F.col("is_active") == "no").alias("churned_users"),
    ]


def churn_by_cohort(wide: DataFrame) -> DataFrame:
    """Per account-creation month: rows, inactive rows, churn rate and mean
    calendar days from creation to deletion among inactive rows."""
    churned_with_times = (
        (F.col("is_active") == "no") & F.col("account_created").isNotNull() & F.col("account_deleted").isNotNull()
    )
    days = F.datediff(F.col("account_deleted"), F.col("account_created")).cast("long")
    agg = wide.groupBy(F.trunc(F.col("account_created").cast("date"), "month").alias("cohort_month")).agg(
        *_churn_measures(),
        F.sum(F.when(churned_with_times, days)).alias("_days"),
        _count_if(churned_with_times).alias("_n_days"),
    )
    return agg.select(
        "cohort_month",
        "total_users",
        "churned_users",
        pct_2dp("churned_users", "total_users").alias("churn_rate"),
        mean_2dp("_days", "_n_days", scale=1).alias("avg_days_to_churn"),
    ).orderBy(F.asc_nulls_last("cohort_month"))


def churn_by_price_band(wide: DataFrame) -> DataFrame:
    """Churn per fixed price band, by mean price."""
    agg = wide.groupBy(price_band("price").alias("price_tier")).agg(
        *_churn_measures(),
        total("price").alias("_price"),
        F.count("price").alias("_n_price"),
    )
    return agg.select(
        "price_tier",
        "total_users",
        "churned_users",
        pct_2dp("churned_users", "total_users").alias("churn_rate"),
        total_mean_2dp("_price", "_n_price").alias("avg_price"),
    ).orderBy(F.asc_nulls_last("avg_price"))


def session_report(wide: DataFrame, users: DataFrame, k: int = 50, with_minutes: bool = False) -> DataFrame:
    """The first ``k`` sessions of active users by state (then session id,
    logout, transaction id): full name, email, state, times, duration in
    seconds and in hours to one decimal; ``with_minutes`` adds the recorded,
    unrounded session minutes."""
    u = users.select(
        "user_id",
        F.col("first_name").alias("_first"),
        F.col("last_name").alias("_last"),
        F.col("email").alias("_email"),
        F.col("state").alias("_state"),
    )
    rows = wide.filter(F.col("login_time") <= F.col("logout_time")).select(
        "session_id", "transact_id", "user_id", "login_time", "logout_time", "session_duration_minutes"
    )
    micros = micros_between(F.col("login_time"), F.col("logout_time"))
    joined = rows.join(u, on="user_id", how="inner")
    return (
        joined.select(
            "session_id",
            F.concat(F.coalesce("_first", F.lit("")), F.lit(" "), F.coalesce("_last", F.lit(""))).alias("full_name"),
            F.col("_email").alias("email"),
            F.col("_state").alias("state"),
            "login_time",
            "logout_time",
            (micros.cast("double") / F.lit(1e6)).alias("session_duration_seconds"),
            (half_up_div(micros, F.lit(360_000_000)).cast("double") / F.lit(10)).alias("session_duration_hours"),
            "transact_id",
            "session_duration_minutes",
        )
        .orderBy(
            F.asc_nulls_last("state"),
            F.asc_nulls_last("session_id"),
            F.asc_nulls_last("logout_time"),
            F.asc_nulls_last("transact_id"),
        )
        .limit(k)
        .drop("transact_id", *([] if with_minutes else ["session_duration_minutes"]))
    )


def user_funnel_stages(wide: DataFrame) -> DataFrame:
    """Per user (NULL user one group): visits, engaged sessions (over five
    minutes), cart additions (pending), purchases (completed) and revenue."""
    agg = wide.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"),
        _count_if(F.col("session_duration_minutes") > 5).alias("engaged"),
        _count_if(F.col("purchase_status") == "pending").alias("cart_additions"),
        _count_if(_completed()).alias("purchases"),
        total(_revenue()).alias("_rev"),
    )
    return agg.select(
        "user_id",
        "visits",
        "engaged",
        "cart_additions",
        "purchases",
        total_2dp("_rev").alias("revenue"),
    )


def funnel_overall(stages: DataFrame) -> DataFrame:
    """One row from the per-user stages: totals, four stage rates and
    per-user means (the NULL-user group counts as a user in the means)."""
    ratio = F.when(F.col("purchases") > 0, F.col("revenue") / F.col("purchases")).otherwise(F.lit(0.0))
    agg = stages.agg(
        F.count("user_id").alias("total_users"),
        F.count(F.lit(1)).alias("_groups"),
        F.sum("visits").alias("total_visits"),
        F.sum("engaged").alias("engaged_sessions"),
        F.sum("cart_additions").alias("cart_additions"),
        F.sum("purchases").alias("completed_purchases"),
        total("revenue").alias("_rev"),
        total(ratio).alias("_ratio"),
    )

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    out = agg.select(
        "total_users",
        "_groups",
        count("total_visits").alias("total_visits"),
        count("engaged_sessions").alias("engaged_sessions"),
        count("cart_additions").alias("cart_additions"),
        count("completed_purchases").alias("completed_purchases"),
        "_rev",
        "_ratio",
    )
    return out.select(
        "total_users",
        "total_visits",
        "engaged_sessions",
        "cart_additions",
        "completed_purchases",
        F.coalesce(total_2dp("_rev"), F.lit(0.0)).alias("total_revenue"),
        pct_2dp("engaged_sessions", "total_visits").alias("visit_to_engagement_rate"),
        pct_2dp("cart_additions", "engaged_sessions").alias("engagement_to_cart_rate"),
        pct_2dp("completed_purchases", "cart_additions").alias("cart_to_purchase_rate"),
        pct_2dp("completed_purchases", "total_visits").alias("overall_conversion_rate"),
        mean_2dp("total_visits", "_groups", scale=1).alias("avg_visits_per_user"),
        mean_2dp("engaged_sessions", "_groups", scale=1).alias("avg_engaged_sessions_per_user"),
        mean_2dp("cart_additions", "_groups", scale=1).alias("avg_cart_adds_per_user"),
        mean_2dp("completed_purchases", "_groups", scale=1).alias("avg_purchases_per_user"),
        total_mean_2dp("_ratio", "_groups").alias("avg_order_value"),
    )


def funnel_by_product(wide: DataFrame) -> DataFrame:
    """Per product: views, engaged views, cart adds, purchases, engagement
    and conversion rates, by conversion rate descending."""
    agg = wide.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("total_views"),
        _count_if(F.col("session_duration_minutes") > 5).alias("engaged_views"),
        _count_if(F.col("purchase_status") == "pending").alias("cart_adds"),
        _count_if(_completed()).alias("purchases"),
    )
    return agg.select(
        "product_name",
        "total_views",
        "engaged_views",
        "cart_adds",
        "purchases",
        pct_2dp("engaged_views", "total_views").alias("engagement_rate"),
        pct_2dp("purchases", "total_views").alias("conversion_rate"),
    ).orderBy(F.desc("conversion_rate"), F.asc_nulls_last("product_name"))


# ---------------------------------------------------------------------------
# Churn breakdowns kept by the dashboard


def _minutes_mean() -> list[Column]:
    return [
        total("session_duration_minutes").alias("_min"),
        F.count("session_duration_minutes").alias("_n_min"),
    ]


def churn_by_platform(wide: DataFrame, min_rows: int = 5) -> DataFrame:
    """Churn per device, OS and browser for groups over ``min_rows`` rows,
    by churn rate descending."""
    agg = wide.groupBy(*PLATFORM).agg(*_churn_measures(), *_minutes_mean())
    return (
        agg.filter(F.col("total_users") > min_rows)
        .select(
            *PLATFORM,
            "total_users",
            "churned_users",
            pct_2dp("churned_users", "total_users").alias("churn_rate"),
            total_mean_2dp("_min", "_n_min").alias("avg_session_duration"),
        )
        .orderBy(F.desc("churn_rate"), *[F.asc_nulls_last(c) for c in PLATFORM])
    )


def churn_by_engagement(wide: DataFrame) -> DataFrame:
    """Churn per session-length band, by mean minutes."""
    agg = wide.groupBy(engagement_band("session_duration_minutes").alias("engagement_level")).agg(
        *_churn_measures(), *_minutes_mean()
    )
    return agg.select(
        "engagement_level",
        "total_users",
        "churned_users",
        pct_2dp("churned_users", "total_users").alias("churn_rate"),
        total_mean_2dp("_min", "_n_min").alias("avg_session_duration"),
    ).orderBy(F.asc_nulls_last("avg_session_duration"))


def churn_by_status(wide: DataFrame) -> DataFrame:
    """Churn per purchase status with mean price and minutes."""
    agg = wide.groupBy("purchase_status").agg(
        *_churn_measures(),
        total("price").alias("_price"),
        F.count("price").alias("_n_price"),
        *_minutes_mean(),
    )
    return agg.select(
        "purchase_status",
        "total_users",
        "churned_users",
        pct_2dp("churned_users", "total_users").alias("churn_rate"),
        total_mean_2dp("_price", "_n_price").alias("avg_price"),
        total_mean_2dp("_min", "_n_min").alias("avg_session_duration"),
    ).orderBy(F.desc("churn_rate"), F.asc_nulls_last("purchase_status"))


def platform_rollup(platform_churn: DataFrame) -> DataFrame:
    """Roll platform churn up the device / OS / browser hierarchy: level
    'all', 'device', 'device_os' and 'leaf' with summed rows and churned rows
    and the row-weighted churn rate."""
    gid = F.grouping_id("device_type", "os", "browser")
    agg = platform_churn.rollup("device_type", "os", "browser").agg(
        gid.alias("_gid"),
        F.sum("total_users").alias("total_users"),
        F.sum("churned_users").alias("churned_users"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("leaf"))
        .when(F.col("_gid") == 1, F.lit("device_os"))
        .when(F.col("_gid") == 3, F.lit("device"))
        .otherwise(F.lit("all"))
    )
    return agg.select(
        level.alias("level"),
        "device_type",
        "os",
        "browser",
        F.col("total_users").cast("long").alias("total_users"),
        F.col("churned_users").cast("long").alias("churned_users"),
        pct_2dp("churned_users", "total_users").alias("churn_rate"),
    )


def dashboard_series(lifecycle: DataFrame, purchases: DataFrame, engagement: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Long-form ``(panel, x, metric, value)`` rows of the dashboard."""

    def long(df: DataFrame, panel: str, x: Column, metrics: list[str]) -> DataFrame:
        stacked = df.select(
            x.alias("x"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                        for m in metrics
                    ]
                )
            ).alias("_m"),
        )
        return stacked.select(F.lit(panel).alias("panel"), "x", "_m.metric", "_m.value")

    return (
        long(
            lifecycle,
            "headline",
            F.lit(None).cast("string"),
            ["total_accounts", "active_accounts", "churn_rate", "avg_account_lifetime_days"],
        )
        .unionByName(long(purchases, "product", F.col("product_name"), ["total_views", "completed_purchases"]))
        .unionByName(
            long(
                engagement,
                "hourly",
                F.col("hour_of_day").cast("string"),
                ["total_sessions", "unique_users"],
            )
        )
        .unionByName(
            long(cohorts, "cohort", F.date_format("cohort_month", "yyyy-MM-dd"), ["total_users", "churn_rate"])
        )
    )


# ---------------------------------------------------------------------------
# Further views of the same data


def daily_activity(wide: DataFrame) -> DataFrame:
    """Per login day: sessions, distinct users, completed purchases, revenue."""
    agg = wide.groupBy(F.to_date("login_time").alias("login_day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        _count_if(_completed()).alias("purchases"),
        total(_revenue()).alias("_rev"),
    )
    return agg.select(
        "login_day", "sessions", "users", "purchases", total_2dp("_rev").alias("revenue")
    ).orderBy(F.asc_nulls_last("login_day"))


def product_tier_revenue(validated: DataFrame) -> DataFrame:
    """Revenue and conversion per product and quartile price tier."""
    tiered = add_price_quartile(validated)
    agg = tiered.groupBy("product_name", "price_tier").agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_if(_completed()).alias("completed"),
        total(_revenue()).alias("_rev"),
    )
    return agg.select(
        "product_name",
        "price_tier",
        "sessions",
        "completed",
        total_2dp("_rev").alias("revenue"),
        pct_2dp("completed", "sessions").alias("conversion_rate"),
    )


def clv_by_cohort(validated: DataFrame) -> DataFrame:
    """Per cohort (``yyyy-MM`` of each user's earliest creation time): users,
    their sessions, and mean and maximum lifetime value per user."""
    per_user = (
        validated.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("account_created").alias("_created"),
            F.count(F.lit(1)).alias("_rows"),
            total("price").alias("_value"),
        )
        .filter(F.col("_created").isNotNull())
    )
    agg = per_user.groupBy(F.date_format("_created", "yyyy-MM").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_rows").alias("sessions"),
        total_of("_value").alias("_total"),
        F.max(total_2dp("_value")).alias("max_clv"),
    )
    return agg.select(
        "cohort_date",
        "users",
        F.col("sessions").cast("long").alias("sessions"),
        total_mean_2dp("_total", "users").alias("mean_clv"),
        "max_clv",
    ).orderBy("cohort_date")


def approx_unique_users_by_hour(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per login clock hour: exact sessions and HyperLogLog++ distinct users
    (relative standard deviation ``rsd``); no top-k cut."""
    return wide.groupBy(hour_of("login_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


def approx_price_quartiles(validated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles (Greenwald-Khanna sketch, rank error at
    most n / ``accuracy``); each value is a price that occurs."""
    p = F.col("price")
    qs = [0.25, 0.5, 0.75]
    one = validated.filter(p.isNotNull() & ~F.isnan(p)).agg(F.percentile_approx(p, qs, accuracy).alias("_q"))
    return one.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_q").alias("value"))).alias("_z")
    ).select(F.col("_z.quantile").alias("quantile"), F.col("_z.value").alias("value"))


def cohort_retention(validated: DataFrame) -> DataFrame:
    """Per account-creation cohort (``yyyy-MM`` of each user's earliest
    creation time) and month offset since the cohort month: users with a
    session in that month, the cohort's size and the retention rate.

    Users are first reduced to one row per (user, login month), a partial
    aggregation, so an account with many sessions costs one row per month."""
    users = validated.filter(F.col("user_id").isNotNull())
    months = users.groupBy("user_id", F.trunc(F.col("login_time").cast("date"), "month").alias("_m")).agg(
        F.min("account_created").alias("_created")
    )
    cohorts = months.groupBy("user_id").agg(F.min("_created").alias("_created")).filter(F.col("_created").isNotNull())
    cohorts = cohorts.select("user_id", F.trunc(F.col("_created").cast("date"), "month").alias("_c"))
    sizes = cohorts.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        months.select("user_id", "_m")
        .join(cohorts, on="user_id", how="inner")
        .groupBy("_c", F.months_between("_m", "_c").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, on="_c", how="inner").select(
        F.date_format("_c", "yyyy-MM").alias("cohort_date"),
        "months_since",
        "active_users",
        "cohort_users",
        pct_2dp("active_users", "cohort_users").alias("retention_rate"),
    )


def revenue_by_state(wide: DataFrame, users: DataFrame) -> DataFrame:
    """Per state of active users and login month: sessions, completed
    purchases, revenue, conversion rate and distinct users. Sessions are
    pre-aggregated per (user, month) so the join to the user dimension is
    one-to-one and carries no hot key."""
    month = F.date_format("login_time", "yyyy-MM")
    per_user = (
        wide.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", month.alias("login_month"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            _count_if(_completed()).alias("_done"),
            total(_revenue()).alias("_rev"),
        )
    )
    joined = per_user.join(users.select("user_id", "state"), on="user_id", how="inner")
    agg = joined.groupBy("state", "login_month").agg(
        F.sum("_rows").alias("sessions"),
        F.sum("_done").alias("completed_purchases"),
        total_of("_rev").alias("_rev"),
        F.count(F.lit(1)).alias("active_users"),
    )
    return agg.select(
        "state",
        "login_month",
        F.col("sessions").cast("long").alias("sessions"),
        F.col("completed_purchases").cast("long").alias("completed_purchases"),
        total_2dp("_rev").alias("revenue"),
        pct_2dp("completed_purchases", "sessions").alias("conversion_rate"),
        "active_users",
    )
