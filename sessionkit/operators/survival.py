"""How long accounts stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def account_survival(validated: DataFrame, as_of: str) -> DataFrame:
    """Per month of account creation and number of days, the share of accounts
    still open after that many days (the Kaplan-Meier estimate).

    An account that is open at ``as_of`` tells only that it lasted until then: it
    counts among those ``at_risk`` up to its age, and never as closed. There is a
    row for day 0 and for every day on which accounts ``closed``. Accounts whose
    state, start or end is unknown, or that end before they start, are left out."""
    now = F.lit(as_of).cast("timestamp_ntz")
    inactive = F.col("is_active") == "no"
    accounts = validated.where("user_id is not null").groupBy("user_id").agg(
        F.min("account_created").alias("start"), F.max(inactive).alias("closed"), F.max(F.when(inactive, F.col("account_deleted"))).alias("deleted")
    )
    ended = accounts.where("closed is not null").withColumn("closed", F.col("closed") & ~F.coalesce(F.col("deleted") > now, F.lit(False)))
    lasted = ended.select(
        F.trunc("start", "month").alias("cohort_month"), "closed",
        F.date_diff(F.when(F.col("closed"), F.col("deleted")).otherwise(now), "start").alias("days"),
    ).where("days >= 0")
    per_day = lasted.groupBy("cohort_month", "days").agg(F.count("*").alias("accounts"), F.count_if("closed").alias("closed"))
    first_day = per_day.select("cohort_month", F.lit(0).alias("days"), F.lit(0).cast("long").alias("accounts"), F.lit(0).cast("long").alias("closed")).distinct()
    days = per_day.unionByName(first_day).groupBy("cohort_month", "days").agg(F.sum("accounts").alias("accounts"), F.sum("closed").alias("closed"))

    # A cohort has at most one row per calendar day here.
    cohort = Window.partitionBy("cohort_month").orderBy("days")
    at_risk = F.sum("accounts").over(cohort.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(cohort.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("at_risk", at_risk).withColumn("survival", survival).where("closed > 0 or days = 0").select(
        "cohort_month", "days", "at_risk", "closed", "survival"
    )
