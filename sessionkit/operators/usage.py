"""How the product is used as a whole: load, groups of users, products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.functions.clock import hour_start, micros_between
from sessionkit.functions.measures import total, total_value
from sessionkit.operators.order_statistics import values_at


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Per day with logins: ``sessions`` that log in, ``peak``, the greatest number
    open at the time of any of these logins, and ``peak_at``, when that was first so.

    A session is open from its login until just before its logout, also over
    midnight. Rows equal in user, login and logout are one session. Logins and
    logouts are added up per instant, then within each hour, and every hour
    starts from the total of the hours before it."""
    rows = sessions.select("user_id", "login_time", "logout_time").distinct()
    change = lambda at, opened, logins: F.struct(F.col(at).alias("at"), F.lit(opened).alias("open"), F.lit(logins).alias("logins"))
    events = F.array(change("login_time", 1, 1), change("logout_time", -1, 0))
    instants = rows.select(F.inline(events)).groupBy("at").agg(F.sum("open").alias("change"), F.sum("logins").alias("logins"))
    instants = instants.withColumn("hour", hour_start("at"))
    hours = instants.groupBy("hour").agg(F.sum("change").alias("change"))
    carried = hours.select("hour", (F.sum("change").over(Window.orderBy("hour")) - F.col("change")).alias("carried"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    load = instants.withColumn("running", running).join(carried, "hour").where("logins > 0")
    first_peak = F.min(F.struct((-F.col("carried") - F.col("running")).alias("negative"), "at"))
    days = load.groupBy(F.to_date("at").alias("login_day")).agg(F.sum("logins").alias("sessions"), first_peak.alias("top"))
    return days.select("login_day", "sessions", (-F.col("top.negative")).alias("peak"), F.col("top.at").alias("peak_at"))


def _fifth(users: DataFrame, value: str) -> Column:
    """1 to 5 by the share of users with a strictly lower value. A user is past a
    fifth if their value is above the last one within it: four values decide."""
    ends = values_at(users, [], value, lambda n: [F.ceil(n * k / 5) for k in range(1, 5)]).select("found").scalar()
    return sum(((F.col(value) > ends[i]).cast("int") for i in range(4)), F.lit(1))


def user_segments(staged: DataFrame) -> DataFrame:
    """Per user: last login, different sessions, revenue of completed purchases,
    and a score from 1 to 5 for each; users with equal values share a score.
    Sessions equal in all columns count once. Give a stored table, as it is read
    again for every score."""
    completed = F.when(F.col("purchase_status") == "completed", F.col("price"))
    ids = staged.distinct().groupBy("user_id", "session_id").agg(F.max("login_time").alias("last_login"), total(completed).alias("revenue"))
    users = ids.groupBy("user_id").agg(
        F.max("last_login").alias("last_login"), F.count("session_id").alias("sessions"),
        F.struct(F.sum("revenue.exact").alias("exact"), F.sum("revenue.large").alias("large")).alias("revenue"),
    )
    newest = staged.agg(F.max("login_time")).scalar()
    users = users.select("user_id", "last_login", "sessions", F.coalesce(total_value("revenue"), F.lit(0.0)).alias("revenue"), micros_between(newest, F.col("last_login")).alias("recency"))
    return users.select(
        "user_id", "last_login", "sessions", "revenue", _fifth(users, "recency").alias("recency_score"),
        _fifth(users, "sessions").alias("frequency_score"), _fifth(users, "revenue").alias("revenue_score"),
    )


def products_bought_together(sessions: DataFrame) -> DataFrame:
    """Per pair of products that some user has bought both of: the buyers of
    each, those of both, and ``lift``, how much more often that is than by chance.

    Pairs are made from each user's set of products, so that repeated purchases
    of one user do not multiply them."""
    bought = sessions.where("purchase_status = 'completed' and product_name is not null and user_id is not null").select("user_id", "product_name").distinct()
    buyers = bought.groupBy("product_name").agg(F.count("*").alias("buyers"))
    baskets = bought.groupBy("user_id").agg(F.collect_set("product_name").alias("basket"))
    firsts = baskets.select("basket", F.explode("basket").alias("product_a"))
    pairs = firsts.select("product_a", F.explode(F.filter("basket", lambda p: p > F.col("product_a"))).alias("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("buyers_both"))
    everyone = baskets.agg(F.count("*")).scalar()
    a, b = (buyers.select(F.col("product_name").alias(f"product_{x}"), F.col("buyers").alias(f"buyers_{x}")) for x in "ab")
    lift = F.col("buyers_both").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return counts.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))
