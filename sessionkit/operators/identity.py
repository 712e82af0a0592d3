"""Identity stitching: user ids that share an email, transitively.

The graph is bipartite: user ids on one side, lower-cased emails on the other,
one link per distinct (user, email) pair. Its connected components are found in
about as many rounds as the logarithm of the longest chain, and the raw
sessions are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.operators.components import connected_components


def identity_edges(validated: DataFrame) -> DataFrame:
    """Distinct (user_id, email) links; emails lower-cased, empty ones out."""
    email = F.lower(F.col("email"))
    return (
        validated.filter(F.col("user_id").isNotNull() & F.col("email").isNotNull() & (F.col("email") != ""))
        .select("user_id", email.alias("email"))
        .distinct()
    )


def stitch_identities(validated: DataFrame) -> DataFrame:
    """One row per user id: ``identity_id`` (smallest user id of its
    component) and ``identity_users`` (user ids in the component)."""
    user, email = F.concat(F.lit("u"), "user_id"), F.concat(F.lit("e"), "email")
    members = connected_components(identity_edges(validated).select(user.alias("user"), email.alias("email")))
    linked = members.where(F.col("node").startswith("u")).select(F.expr("substring(node, 2)").alias("user_id"), "component")
    sizes = linked.groupBy("component").agg(F.min("user_id").alias("identity_id"), F.count(F.lit(1)).alias("identity_users"))
    users = validated.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    found = users.join(linked.join(sizes, on="component").drop("component"), on="user_id", how="left")
    return found.select("user_id", F.coalesce("identity_id", "user_id").alias("identity_id"), F.coalesce("identity_users", F.lit(1)).cast("long").alias("identity_users"))
