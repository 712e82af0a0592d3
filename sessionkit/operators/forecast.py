"""What each user will spend in the months after a cutoff.

A user is expected to go on logging in, buying and spending as before. Few
sessions say little, so each of these habits is drawn towards that of all users.
Users who have stayed away for longer than their habit suggests may have left. By
how much their spending falls is learned from the months before the cutoff: the
same expectation is made for them, and compared with what was spent.

Sessions are added up once per user and period. Everything else reads these sums,
so an account with a large share of all sessions is one row like any other.
"""

from __future__ import annotations

import json

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionkit.functions.clock import micros_between
from sessionkit.functions.measures import total, total_of, total_value
from sessionkit.sources.files import write_text

# Absence is measured in logins missed: bands of half a login, the last one open.
BANDS = 6
# How many sessions, purchases and days the habits of all users count for.
_USUAL_SESSIONS, _USUAL_DAYS = 5, 30
_DAY = 86_400_000_000


def _expected(periods: DataFrame, number: int, edge: Column, end: Column) -> DataFrame:
    """Per user with a login before period ``number``, which lasts from ``edge`` to
    ``end``: ``expected`` and ``actual`` revenue in it, and the ``band`` of absence."""
    past = F.col("period") < number
    sums = periods.withColumns({
        "earlier": F.when(past, F.col("revenue")), "now": F.when(F.col("period") == number, F.col("revenue")),
    }).groupBy("user_id").agg(
        *[F.sum(F.when(past, F.col(c))).alias(c) for c in ("sessions", "purchases")], F.min(F.when(past, F.col("since"))).alias("since"),
        F.max(F.when(past, F.col("last"))).alias("last"), total_of("earlier").alias("earlier"), total_of("now").alias("now"),
    ).where("sessions > 0").withColumns({"spent": F.coalesce(total_value("earlier"), F.lit(0.0)), "actual": F.coalesce(total_value("now"), F.lit(0.0))})
    everyone = sums.agg(F.sum("sessions").alias("sessions"), F.sum("purchases").alias("purchases"), total("spent").alias("spent")).select(
        "sessions", "purchases", F.coalesce(total_value("spent"), F.lit(0.0)).alias("spent")
    ).first()
    share = (everyone.purchases or 0) / (everyone.sessions or 1)
    price = everyone.spent / (everyone.purchases or 1)
    days = lambda a, b: micros_between(a, b) / _DAY
    logins_a_day = F.col("sessions") / (days(F.col("since"), edge) + _USUAL_DAYS)
    purchase_share = (F.col("purchases") + _USUAL_SESSIONS * share) / (F.col("sessions") + _USUAL_SESSIONS)
    usual_price = (F.col("spent") + _USUAL_SESSIONS * price) / (F.col("purchases") + _USUAL_SESSIONS)
    missed = days(F.col("last"), edge) * logins_a_day
    return sums.select(
        "user_id", (logins_a_day * days(edge, end) * purchase_share * usual_price).alias("expected"), "actual",
        F.least(F.floor(missed * 2), F.lit(BANDS - 1)).cast("int").alias("band"),
    )


def revenue_forecast(validated: DataFrame, cutoff: str, path: str, months: int = 3) -> DataFrame:
    """``(user_id, predicted_revenue, actual_revenue)`` for the ``months`` from
    ``cutoff`` on, for every user with a login before it.

    Forecasts depend only on sessions before the cutoff, and not on whether or
    when an account was updated or closed. Sessions equal in all columns count
    once; those without user are left out. ``path`` is a new folder for the sums,
    the learned factors (``model.json``), the forecasts and ``quality.json``: the
    AUC of telling buyers from others (None if there is only one kind) and both
    revenue totals."""
    spark = validated.sparkSession
    at = [F.lit(cutoff).cast("timestamp_ntz") + F.make_interval(months=F.lit(months * n)) for n in (-1, 0, 1)]
    login, bought = F.col("login_time"), F.col("purchase_status") == "completed"
    period = F.when(login < at[0], 0).when(login < at[1], 1).when(login < at[2], 2)
    validated.where("user_id is not null").distinct().withColumn("period", period).where("period is not null").groupBy("user_id", "period").agg(
        F.count("*").alias("sessions"), F.count_if(bought).alias("purchases"), total(F.when(bought, F.col("price"))).alias("revenue"),
        F.min(F.least("account_created", "login_time")).alias("since"), F.max("login_time").alias("last"),
    ).write.parquet(f"{path}/periods")
    periods = spark.read.parquet(f"{path}/periods")

    known = _expected(periods, 1, at[0], at[1]).groupBy("band").agg(total("expected").alias("expected"), total("actual").alias("actual"))
    sums = {r.band: (r.expected, r.actual) for r in known.select("band", total_value("expected").alias("expected"), total_value("actual").alias("actual")).collect()}
    # A band with little expected revenue keeps close to what was expected.
    usual = sum(expected for expected, _ in sums.values()) / 50
    factors = [(actual + usual) / (expected + usual) if expected + usual > 0 else 1.0 for expected, actual in (sums.get(b, (0.0, 0.0)) for b in range(BANDS))]
    write_text(spark, f"{path}/model.json", json.dumps({"factors": factors}))

    factor = F.array(*[F.lit(f) for f in factors])[F.col("band")]
    forecast = _expected(periods, 2, at[1], at[2]).select(
        "user_id", (F.col("expected") * factor).alias("predicted_revenue"), F.col("actual").alias("actual_revenue")
    )
    forecast.write.parquet(f"{path}/forecast")
    forecast = spark.read.schema(forecast.schema).parquet(f"{path}/forecast")
    found = forecast.agg(F.count_if(F.col("actual_revenue") > 0).alias("buyers"), F.count("*").alias("users"), F.sum("predicted_revenue").alias("predicted"), F.sum("actual_revenue").alias("actual")).first()
    auc = None
    if 0 < found.buyers < found.users:
        kinds = forecast.select("predicted_revenue", (F.col("actual_revenue") > 0).cast("double").alias("buys"))
        auc = BinaryClassificationEvaluator(labelCol="buys", rawPredictionCol="predicted_revenue").evaluate(kinds)
    write_text(spark, f"{path}/quality.json", json.dumps({"auc": auc, "predicted_revenue": found.predicted, "actual_revenue": found.actual}))
    return forecast
