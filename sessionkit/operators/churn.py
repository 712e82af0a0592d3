"""Churn risk: learn from session behaviour which accounts close.

Features are per-user aggregates of their sessions only (counts, lengths,
prices, status mix, product and platform variety, login times relative to the
account's creation and to the newest login in the data); the account flag and
deletion time are never used as inputs. The label is 1 when any of the
user's sessions says the account is inactive. Users form four groups by a hash
of their id, so the groups are stable across runs and data growth. For each
group a logistic regression (Spark ML) is fitted on the users of the other
three, so that every user is scored by a model that has not seen them; the
fitted pipelines and the AUC over all users are stored.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.functions.clock import micros_between
from sessionkit.sources.files import write_text

# Device families that count as mobile.
MOBILE_DEVICES = ("iPhone", "iPod", "iPad", "Generic Smartphone", "Generic Tablet")
# Groups of users by the first digit of the lower-case hex MD5 of their id.
GROUPS = ("0123", "4567", "89ab", "cdef")

FEATURES = [
    "sessions",
    "mean_minutes",
    "max_minutes",
    "mean_price",
    "total_price",
    "completed_share",
    "pending_share",
    "failed_share",
    "products",
    "agents",
    "mobile_share",
    "active_span_days",
    "days_since_last_login",
    "age_at_last_login_days",
    "update_lag_days",
    "mean_login_hour",
    "last_login_position",
    "mean_login_position",
    "normalized_gap",
    "closure_evidence",
]

_DAY = 86_400_000_000.0
_DERIVED = (
    "active_span_days",
    "days_since_last_login",
    "age_at_last_login_days",
    "update_lag_days",
    "mean_login_hour",
    "last_login_position",
    "mean_login_position",
    "normalized_gap",
    "closure_evidence",
)


def _days(a, b):
    return micros_between(a, b).cast("double") / F.lit(_DAY)


def user_features(validated: DataFrame) -> DataFrame:
    """One row per non-NULL user: label (NULL when the flag is never known)
    and the behaviour features."""
    rows = validated.filter(F.col("user_id").isNotNull())
    newest = rows.agg(F.max("login_time")).scalar()
    status = F.col("purchase_status")
    per_user = rows.groupBy("user_id").agg(
        F.max(F.when(F.col("is_active") == "no", 1).when(F.col("is_active") == "yes", 0)).alias("label"),
        F.count(F.lit(1)).cast("double").alias("sessions"),
        F.avg("session_duration_minutes").alias("mean_minutes"),
        F.max("session_duration_minutes").alias("max_minutes"),
        F.avg("price").alias("mean_price"),
        F.sum("price").alias("total_price"),
        F.avg((status == "completed").cast("double")).alias("completed_share"),
        F.avg((status == "pending").cast("double")).alias("pending_share"),
        F.avg((status == "failed").cast("double")).alias("failed_share"),
        F.count_distinct("product_name").cast("double").alias("products"),
        F.count_distinct("user_agent").cast("double").alias("agents"),
        F.avg(F.col("device_type").isin(*MOBILE_DEVICES).cast("double")).alias("mobile_share"),
        F.min("login_time").alias("_first"),
        F.max("login_time").alias("_last"),
        F.min("account_created").alias("_created"),
        F.max("account_updated").alias("_updated"),
        F.avg(F.hour("login_time").cast("double")).alias("mean_login_hour"),
        F.avg(_days(F.col("account_created"), F.col("login_time"))).alias("_mean_age"),
    )
    return per_user.select(
        "user_id",
        F.col("label").cast("int").alias("label"),
        *[c for c in FEATURES if c not in _DERIVED],
        _days(F.col("_first"), F.col("_last")).alias("active_span_days"),
        _days(F.col("_last"), newest).alias("days_since_last_login"),
        _days(F.col("_created"), F.col("_last")).alias("age_at_last_login_days"),
        _days(F.col("_created"), F.col("_updated")).alias("update_lag_days"),
        "mean_login_hour",
        (_days(F.col("_created"), F.col("_last")) / _days(F.col("_created"), newest)).alias("last_login_position"),
        (F.col("_mean_age") / _days(F.col("_created"), newest)).alias("mean_login_position"),
        # Time since the last login in units of the mean gap between the
        # user's logins over the account's life: about 1 for an open account.
        (_days(F.col("_last"), newest) * F.col("sessions") / _days(F.col("_created"), newest)).alias("normalized_gap"),
        closure_evidence(
            F.col("sessions"), F.col("_created"), F.greatest(F.col("_last"), F.col("_updated")), F.col("_updated"), newest
        ).alias("closure_evidence"),
    ).fillna(0.0, subset=FEATURES)


def closure_evidence(n, created, last_seen, updated, newest, floor: float = -50.0) -> F.Column:
    """Log Bayes factor of "closed" against "open" from the login times.

    An open account's n logins fall uniformly between creation and the end of
    the data (``newest``); a closed account's fall uniformly between creation
    and its closing time, itself uniform between the last update and the end.
    With the span T = newest - created, x = (last_seen - created) / T and
    u = (updated - created) / T, the factor is
    (x^(1-n) - 1) / ((n - 1)(1 - u)) for n > 1 and -ln(x) / (1 - u) for
    n = 1; it is evaluated in log space so large n cannot overflow."""
    span = _days(created, newest)
    x = F.least(F.greatest(_days(created, last_seen) / span, F.lit(1e-9)), F.lit(1.0))
    u = F.least(F.greatest(_days(created, updated) / span, F.lit(0.0)), F.lit(1.0 - 1e-9))
    a = (F.lit(1.0) - n) * F.log(x)
    many = a + F.log1p(-F.exp(-a)) - F.log(n - F.lit(1.0))
    one = F.log(-F.log(x))
    log_factor = F.when(n > 1, many).otherwise(one) - F.log(F.lit(1.0) - u)
    return F.when(x >= 1.0, F.lit(floor)).otherwise(F.greatest(log_factor, F.lit(floor)))


def user_group(user_id) -> F.Column:
    """Position of a user's group in :data:`GROUPS`."""
    digit = F.conv(F.substring(F.md5(user_id), 1, 1), 16, 10).cast("int")
    return F.floor(digit / 4).cast("int")


# Features the model uses: the closure evidence carries most of the signal;
# the mean login position adds a little. Larger sets and tree ensembles fitted
# no better on held-out users and varied more between samples.
MODEL_FEATURES = ["closure_evidence", "mean_login_position"]


def churn_pipeline(features: list[str] = MODEL_FEATURES, reg: float = 0.01) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg)
    return Pipeline(stages=[assembler, scaler, model])


def churn_risk(validated: DataFrame, model_path: str) -> tuple[DataFrame, float | None]:
    """``(user_id, label, churn_score)`` of every user whose label is known, and
    the AUC of the scores (None unless there are both labels).

    ``model_path`` is a new folder for the features, the four fitted pipelines
    (``group=0`` to ``group=3``) and the AUC. If the users that a group's model
    learns from all have the same label, that label is the score."""
    spark = validated.sparkSession
    feats = user_features(validated).where("label is not null").withColumn("user_group", user_group(F.col("user_id")))
    feats.select("user_id", "label", "user_group", *MODEL_FEATURES).write.parquet(f"{model_path}/features")
    users = spark.read.parquet(f"{model_path}/features")
    scored = None
    for group in range(len(GROUPS)):
        others, own = users.where(F.col("user_group") != group), users.where(F.col("user_group") == group)
        labels = [r.label for r in others.select("label").distinct().collect()]
        if len(labels) == 2:
            fitted: PipelineModel = churn_pipeline().fit(others)
            fitted.write().save(f"{model_path}/group={group}")
            scores = fitted.transform(own).select("user_id", "label", vector_to_array("probability")[1].alias("churn_score"))
        else:
            scores = own.select("user_id", "label", F.lit(float(labels[0] if labels else 0)).alias("churn_score"))
        scored = scores if scored is None else scored.unionByName(scores)
    auc = None
    if users.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="churn_score").evaluate(scored)
    write_text(spark, f"{model_path}/holdout_metrics.json", json.dumps({"holdout_auc": auc}))
    return scored, auc
