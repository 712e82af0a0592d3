"""Dimensional model: staged sessions, user/product/platform dimensions, the
narrow fact and the wide session table.

Dimensions are aggregates with partial (map-side) aggregation, so a skewed
key costs no more than others. The wide table left-joins the staged rows to
the three dimensions; each dimension has one row per key, so the joins never
fan out. Adaptive execution turns the joins with small dimensions into
broadcast joins once their real size is known. The user dimension grows with the
data and is joined by shuffle, with the sessions of each account dealt to
several partitions, since one account may own many of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.functions.bands import fixed_price_tier
from sessionkit.functions.keys import surrogate_key
from sessionkit.sources.schemas import FACT_COLUMNS, STAGE_COLUMNS, USER_ATTRIBUTES, WIDE_COLUMNS


# Parts into which the sessions of each user are dealt by login time when the
# wide table is joined, so that a very active account is not one task's work.
USER_SHARES = 8


def session_keys(user: str, login: str, product: str) -> dict[str, Column]:
    """The hashed keys of a session: ``session_id`` of (user, login) and
    ``transact_id`` of (user, login, product)."""
    return {"session_id": surrogate_key(user, login), "transact_id": surrogate_key(user, login, product)}


def stage_activity(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project validated sessions to the staging shape and add the hashed
    keys: ``session_id`` of (user, login), ``transact_id`` of (user, login,
    product). Repeated rows stay. ``keep`` carries extra columns in front."""
    keys = session_keys("user_id", "login_time", "product_name")
    return validated.withColumns(keys).select(*keep, *STAGE_COLUMNS)


def dim_user(validated: DataFrame, active_only: bool = True, with_updated: bool = False) -> DataFrame:
    """One row per user with a non-NULL id (and, by default, only rows of
    active accounts): each attribute independently the greatest non-NULL
    value seen. ``with_updated`` adds the greatest ``account_updated``."""
    rows = validated.filter(F.col("user_id").isNotNull())
    if active_only:
        rows = rows.filter(F.col("is_active") == "yes")
    aggs = [F.max(c).alias(c) for c in USER_ATTRIBUTES]
    if with_updated:
        aggs.append(F.max("account_updated").alias("account_updated"))
    return rows.groupBy("user_id").agg(*aggs)


def dim_product(staged: DataFrame) -> DataFrame:
    """One row per product: highest price and the alphabetically greatest
    fixed tier label among its rows."""
    return (
        staged.filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.max("price").alias("price"), F.max(fixed_price_tier("price")).alias("price_tier"))
    )


def dim_platform(staged: DataFrame) -> DataFrame:
    """One row per user-agent string: device, OS and browser of its latest
    session; ties on the time go to the greatest (device, os, browser)."""
    latest = F.max(F.struct("login_time", "device_type", "os", "browser")).alias("_latest")
    return (
        staged.filter(F.col("user_agent").isNotNull())
        .groupBy("user_agent")
        .agg(latest)
        .select(
            "user_agent",
            F.col("_latest.device_type").alias("device_type"),
            F.col("_latest.os").alias("os"),
            F.col("_latest.browser").alias("browser"),
        )
    )


def fact_activity(staged: DataFrame) -> DataFrame:
    """The narrow fact: staged columns without OS and browser."""
    return staged.select(*FACT_COLUMNS)


def wide_activity(
    staged: DataFrame, users: DataFrame, products: DataFrame, platforms: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Staged rows left-joined to the dimensions; user columns come from the
    user dimension (NULL for accounts never active), product columns from the
    product dimension and platform families from the platform dimension.
    Rows equal in all 21 columns appear once. ``keep`` carries extra columns of
    the staged rows behind them.

    Repeated rows are dropped where the sessions lie by user for the join, so they
    move once for both. The long hashed keys follow from other columns and are
    made at the end, so they do not move at all."""
    s = staged.select(
        *keep,
        "login_time",
        "logout_time",
        "session_duration_minutes",
        "purchase_status",
        "price",
        "is_active",
        "account_created",
        "account_updated",
        "account_deleted",
        "ip_address",
        F.col("user_id").alias("_user_key"),
        F.col("product_name").alias("_product_key"),
        F.col("user_agent").alias("_agent_key"),
    )
    share = F.pmod(F.hash("login_time"), F.lit(USER_SHARES))
    shares = F.explode(F.sequence(F.lit(0), F.lit(USER_SHARES - 1)))
    u = users.select(F.col("user_id").alias("_user_key"), shares.alias("_share"), "user_id", "first_name", "last_name", "email")
    p = products.select(F.col("product_name").alias("_product_key"), "product_name", "price_tier")
    a = platforms.select(F.col("user_agent").alias("_agent_key"), "device_type", "os", "browser")
    once = s.join(a, on="_agent_key", how="left").drop("_agent_key").withColumn("_share", share).repartition("_user_key", "_share").distinct()
    joined = once.join(u, on=["_user_key", "_share"], how="left").join(p, on="_product_key", how="left")
    return joined.withColumns(session_keys("_user_key", "login_time", "_product_key")).select(*WIDE_COLUMNS, *keep)


def build_wide(validated: DataFrame) -> DataFrame:
    """The wide table straight from validated sessions."""
    staged = stage_activity(validated)
    return wide_activity(staged, dim_user(validated), dim_product(staged), dim_platform(staged))


def join_diagnostics(staged: DataFrame, users: DataFrame, products: DataFrame, platforms: DataFrame) -> DataFrame:
    """One row: source rows beside rows after joining the fact to the three
    dimensions, distinct fact users and distinct sessions. Give the dimensions
    as stored tables: from a table that is still being grouped the optimizer
    concludes that its keys are unique, and leaves the join out."""
    fact = fact_activity(staged)
    joined = (
        fact.join(users.select(F.col("user_id").alias("_u")), F.col("user_id") == F.col("_u"), "left")
        .join(products.select(F.col("product_name").alias("_p")), F.col("product_name") == F.col("_p"), "left")
        .join(platforms.select(F.col("user_agent").alias("_a")), F.col("user_agent") == F.col("_a"), "left")
    )
    source_rows = staged.agg(F.count(F.lit(1))).scalar()
    return joined.agg(
        source_rows.cast("long").alias("source_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("session_id").alias("distinct_sessions"),
    )
