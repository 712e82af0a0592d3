"""Analysis features of validated sessions.

Cohort, age and engagement are row-local. The price tier needs the quartiles
of all prices: they are computed once by a global aggregation and attached as
a scalar subquery (one row, so no join and no broadcast of anything that
grows). Lifetime value is a per-user aggregate joined back on ``user_id``;
the aggregate is partial, and the join-back relies on adaptive skew handling
for an account that owns a large share of the rows, so no task ever holds all
rows of one user (a window over ``user_id`` would).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.functions.bands import engagement_level
from sessionkit.functions.clock import micros_between
from sessionkit.functions.measures import total, total_value
from sessionkit.operators.cleaning import coerce_timestamps

_DAY_MICROS = 86_400_000_000


def add_cohort(df: DataFrame, created: str = "account_created") -> DataFrame:
    """``cohort_date``: the ``yyyy-MM`` of account creation (NULL if unknown)."""
    return df.withColumn("cohort_date", F.date_format(F.col(created), "yyyy-MM"))


def elapsed_whole_days(start: Column, end: Column) -> Column:
    """floor((end - start) / 24h) in elapsed time, exactly (23:00 to 01:00
    the next day is 0, the reverse -1)."""
    micros = micros_between(start, end)
    return ((micros - F.pmod(micros, F.lit(_DAY_MICROS))) / F.lit(_DAY_MICROS)).cast("long")


def add_user_age(df: DataFrame, created: str = "account_created", login: str = "login_time") -> DataFrame:
    """``user_age_days``: whole elapsed days from creation to login; negative
    values stay; an unknown creation time gives 0."""
    return df.withColumn(
        "user_age_days", F.coalesce(elapsed_whole_days(F.col(created), F.col(login)), F.lit(0).cast("long"))
    )


def add_engagement_level(df: DataFrame, minutes: str = "session_duration_minutes") -> DataFrame:
    """``engagement_level`` from the session length (see ``engagement_level``)."""
    return df.withColumn("engagement_level", engagement_level(minutes))


def price_quartile_edges(
    df: DataFrame, price: str = "price", approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """One row: min, interpolated 25th/50th/75th percentiles and max of all
    non-NULL prices. The exact percentile is taken over one row per distinct
    price with its count, so each price reaches the last task once; with
    ``approximate=True`` a fixed-size quantile sketch is used instead (edges
    are then prices that occur, within rank error n / ``accuracy``)."""
    p = F.col(price)
    prices = df.filter(p.isNotNull() & ~F.isnan(p))
    if approximate:
        q = F.percentile_approx(p, [0.25, 0.5, 0.75], accuracy)
    else:
        prices = prices.groupBy(price).agg(F.count(F.lit(1)).alias("_n"))
        q = F.percentile(p, [0.25, 0.5, 0.75], F.col("_n"))
    return prices.agg(
        F.min(p).alias("p_min"),
        q.alias("p_q"),
        F.max(p).alias("p_max"),
    )


def tier_from_edges(p: Column, e_min: Column, q25: Column, q50: Column, q75: Column, e_max: Column) -> Column:
    """Quartile tier: Budget up to q25, Standard up to q50, Premium up to q75,
    Luxury above; every row Standard when two edges coincide; NULL price NULL."""
    tied = (e_min == q25) | (q25 == q50) | (q50 == q75) | (q75 == e_max)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(tied, F.lit("Standard"))
        .when(p <= q25, F.lit("Budget"))
        .when(p <= q50, F.lit("Standard"))
        .when(p <= q75, F.lit("Premium"))
        .otherwise(F.lit("Luxury"))
    )


def add_price_quartile(df: DataFrame, price: str = "price", approximate: bool = False) -> DataFrame:
    """``price_tier`` by the interpolated quartiles of all prices (or by
    sketched quartiles with ``approximate=True``)."""
    edges = price_quartile_edges(df, price, approximate)
    packed = edges.select(
        F.struct(
            F.col("p_min").alias("mn"),
            F.col("p_q")[0].alias("q25"),
            F.col("p_q")[1].alias("q50"),
            F.col("p_q")[2].alias("q75"),
            F.col("p_max").alias("mx"),
        )
    ).scalar()
    return df.withColumn(
        "price_tier",
        tier_from_edges(
            F.col(price), packed["mn"], packed["q25"], packed["q50"], packed["q75"], packed["mx"]
        ),
    )


def add_lifetime_value(
    df: DataFrame, user: str = "user_id", price: str = "price", store: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``customer_lifetime_value``: the user's total price over all their rows
    and statuses (summed exactly); 0 for a NULL user. ``store`` writes the
    totals and returns them as a stored table: only a join of plain tables lets
    adaptive execution split a user with a large share of all rows."""
    totals = (
        df.filter(F.col(user).isNotNull())
        .groupBy(user)
        .agg(total(price).alias("_clv"))
        .select(user, total_value("_clv").alias("_clv"))
    )
    if store:
        totals = store(totals)
    out = df.join(totals, on=user, how="left")
    return out.select(*df.columns, F.coalesce("_clv", F.lit(0.0)).alias("customer_lifetime_value"))


def enrich_activity(df: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """All five features: cohort, age, engagement, price tier, lifetime value
    (for ``store`` see :func:`add_lifetime_value`)."""
    return (
        coerce_timestamps(df)
        .transform(add_cohort)
        .transform(add_user_age)
        .transform(add_engagement_level)
        .transform(add_price_quartile)
        .transform(add_lifetime_value, store=store)
    )
