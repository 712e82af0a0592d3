"""What a user does one after another: profiles over time, gaps, recovered carts.

One account may own a large share of all sessions, so no step gathers all rows
of a user. Windows run over one user and day; what they need from other days
comes from a table with one row per user and day, over which a second window
runs. The number of days is bounded, whatever the number of sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.functions.clock import micros_between
from sessionkit.functions.measures import total, total_value
from sessionkit.operators.order_statistics import quantiles

PROFILE_FIELDS = ("first_name", "last_name", "email", "state", "job_title")
_DAY = 86_400_000_000


def _last_known(values: Sequence[str], by: Window) -> list[Column]:
    return [F.last(v, ignorenulls=True).over(by).alias(v) for v in values]


def profile_history(sessions: DataFrame, fields: Sequence[str] = PROFILE_FIELDS) -> DataFrame:
    """One row per user and version of the profile: ``version`` from 1 on, the
    fields, and when it held, from ``valid_from`` until ``valid_to`` (NULL for
    the newest).

    Sessions of one user and login time count as one observation with the
    greatest value of each field. A field that is not known keeps its last known
    value. A version begins where a field changes; going back to an earlier
    profile is a new version. Sessions without user are left out."""
    fields, day, user_day = list(fields), F.to_date("login_time"), ["user_id", "day"]
    seen = sessions.where("user_id is not null").groupBy("user_id", day.alias("day"), "login_time").agg(*[F.max(f).alias(f) for f in fields])

    # The state at the end of all days before.
    last = [F.max(F.when(F.col(f).isNotNull(), F.struct("login_time", f)))[f].alias(f) for f in fields]
    days_before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = seen.groupBy(*user_day).agg(*last).select(
        *user_day, F.struct(*_last_known(fields, days_before)).alias("carried"), F.count("*").over(days_before).alias("days_before")
    )
    within = Window.partitionBy(*user_day).orderBy("login_time")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    known = seen.select(*user_day, "login_time", *_last_known(fields, upto)).join(carried, user_day)
    profile = F.struct(*[F.coalesce(f, f"carried.{f}").alias(f) for f in fields])
    states = known.select(*user_day, "login_time", profile.alias("profile"), "carried", "days_before")
    before = F.when(F.row_number().over(within) > 1, F.lag("profile").over(within)).otherwise(F.when(F.col("days_before") > 0, F.col("carried")))
    starts = states.withColumn("before", before).where("before is null or not profile <=> before").select(*user_day, "login_time", "profile")

    # Numbers and ends of versions, again by day.
    by_user = Window.partitionBy("user_id").orderBy("day")
    days = starts.groupBy(*user_day).agg(F.count("*").alias("n"), F.min("login_time").alias("first")).select(
        *user_day, (F.sum("n").over(by_user) - F.col("n")).alias("earlier"), F.lead("first").over(by_user).alias("next_first")
    )
    return starts.join(days, user_day).select(
        "user_id", (F.col("earlier") + F.row_number().over(within)).cast("long").alias("version"), "profile.*",
        F.col("login_time").alias("valid_from"), F.coalesce(F.lead("login_time").over(within), "next_first").alias("valid_to"),
    )


def session_cadence(sessions: DataFrame) -> DataFrame:
    """Per user: ``logins`` (different login times), the median of the gaps
    between them in days, and ``trend``, the median of the later half of the gaps
    over that of the earlier half: above 1 the user comes ever less often.

    The middle gap of an odd number is in neither half. With one login there is
    no gap, with one gap no trend."""
    times = sessions.select("user_id", F.to_date("login_time").alias("day"), "login_time").distinct()
    by_user = Window.partitionBy("user_id").orderBy("day")
    days = times.groupBy("user_id", "day").agg(F.count("*").alias("n"), F.max("login_time").alias("last")).select(
        F.struct("user_id", "day").alias("of"), F.lag("last").over(by_user).alias("last_before"),
        (F.sum("n").over(by_user) - F.col("n")).alias("earlier"), F.sum("n").over(Window.partitionBy("user_id")).alias("logins"),
    )
    within = Window.partitionBy("of").orderBy("login_time")
    places = times.select(F.struct("user_id", "day").alias("of"), "login_time").join(days, "of").select(
        F.col("of.user_id").alias("user_id"), "logins", (F.col("earlier") + F.row_number().over(within) - 1).alias("gap_no"),
        micros_between(F.coalesce(F.lag("login_time").over(within), "last_before"), F.col("login_time")).alias("gap"),
    )
    # Gap 1 lies between the first two logins.
    gaps, half = F.col("logins") - 1, F.floor((F.col("logins") - 1) / 2)
    part = F.array(F.lit("all"), F.when(F.col("gap_no") <= half, "early").when(F.col("gap_no") > gaps - half, "late"))
    parts = places.where("gap_no > 0").select("user_id", "gap", F.explode(part).alias("part")).where("part is not null")
    median = quantiles(parts, ["user_id", "part"], "gap", [0.5]).withColumn("median", F.col("quantiles")[0])
    of = lambda name: F.max(F.when(F.col("part") == name, F.col("median")))
    users = times.groupBy("user_id").agg(F.count("*").alias("logins"), F.lit(None).cast("double").alias("median_gap_days"), F.lit(None).cast("double").alias("trend"))
    measured = median.groupBy("user_id").agg(
        F.lit(None).cast("long").alias("logins"), (of("all") / _DAY).alias("median_gap_days"), (of("late") / of("early")).alias("trend")
    )
    return users.unionByName(measured).groupBy("user_id").agg(*[F.max(c).alias(c) for c in ("logins", "median_gap_days", "trend")])


def cart_recovery(staged: DataFrame) -> DataFrame:
    """Per product with carts (pending purchases): ``carts``, those that the same
    user has ``recovered`` by completing a purchase of the product at the same
    time or later, their share in percent, the median hours this took, and the
    value of the carts still open. Sessions equal in all columns count once."""
    product_day = ["product_name", "user_id", "day"]
    rows = staged.where("product_name is not null").distinct().withColumn("day", F.to_date("login_time"))
    rows = rows.withColumn("done", F.when(F.col("purchase_status") == "completed", F.col("login_time")))
    later_days = Window.partitionBy("product_name", "user_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = rows.where("user_id is not null").groupBy(*product_day).agg(F.min("done").alias("first")).select(*product_day, F.min("first").over(later_days).alias("next_day"))
    from_now = Window.partitionBy(*product_day).orderBy("login_time").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    carts = rows.withColumn("same_day", F.when(F.col("user_id").isNotNull(), F.min("done").over(from_now))).where("purchase_status = 'pending'")
    closed = carts.join(days, product_day, "left").select(
        "product_name", "price", micros_between(F.col("login_time"), F.coalesce("same_day", "next_day")).alias("wait")
    )
    hours = quantiles(closed, ["product_name"], "wait", [0.5]).select("product_name", (F.col("quantiles")[0] / 3.6e9).alias("median_hours"))
    counts = closed.groupBy("product_name").agg(
        F.count("*").alias("carts"), F.count("wait").alias("recovered"), total(F.when(F.col("wait").isNull(), F.col("price"))).alias("open")
    )
    return counts.join(hours, "product_name", "left").select(
        "product_name", "carts", "recovered", (100 * F.col("recovered") / F.col("carts")).alias("recovery_rate"), "median_hours",
        F.coalesce(total_value("open"), F.lit(0.0)).alias("open_value"),
    )
