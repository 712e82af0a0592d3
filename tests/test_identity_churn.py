"""Identity stitching against union-find, and churn-model quality."""

import os

from pyspark.sql import functions as F

from rows import raw_rows
from sessionkit.operators import churn, cleaning, identity
from sessionkit.plans import jobs


def union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    users = set()
    for u, e in rows:
        if u is None:
            continue
        users.add(u)
        find(("u", u))
        if e:
            a, b = find(("u", u)), find(("e", e.lower()))
            if a != b:
                parent[a] = b
    comps = {}
    for u in users:
        comps.setdefault(find(("u", u)), []).append(u)
    out = {}
    for members in comps.values():
        for u in members:
            out[u] = (min(members), len(members))
    return out


def test_identities_follow_shared_emails_transitively(spark):
    # u1-u2 share an email, u2-u3 another (case differs), u4 has none, u5 alone.
    raw = raw_rows(
        spark,
        [
            {"user_id": "u2", "email": "x@a"},
            {"user_id": "u1", "email": "x@a"},
            {"user_id": "u3", "email": "Y@b"},
            {"user_id": "u2", "email": "y@B"},
            {"user_id": "u4", "email": None},
            {"user_id": "u5", "email": "z@c"},
            {"user_id": "u6", "email": ""},
        ],
    )
    got = {r.user_id: (r.identity_id, r.identity_users) for r in identity.stitch_identities(cleaning.validate_sessions(raw)).collect()}
    assert got == {
        "u1": ("u1", 3), "u2": ("u1", 3), "u3": ("u1", 3), "u4": ("u4", 1), "u5": ("u5", 1), "u6": ("u6", 1)
    }


def test_identities_match_union_find_on_odd_tables(spark, odd):
    v = jobs.validated_sessions(spark, odd)
    got = {r.user_id: (r.identity_id, r.identity_users) for r in identity.stitch_identities(v).collect()}
    want = union_find([(r.user_id, r.email) for r in v.select("user_id", "email").collect()])
    assert got == want


def test_every_user_is_scored_by_a_model_that_has_not_seen_them(spark, sf001, tmp_path):
    v = jobs.validated_sessions(spark, sf001)
    scored, auc = churn.churn_risk(v, model_path=str(tmp_path / "model"))
    rows = scored.collect()
    assert auc >= 0.60
    assert all(0.0 <= r.churn_score <= 1.0 for r in rows)
    known = v.where("user_id is not null and is_active in ('yes', 'no')").select("user_id").distinct().collect()
    assert sorted(r.user_id for r in rows) == sorted(r.user_id for r in known)
    # Group 2 again, by a model of all other users.
    group = F.substring(F.md5("user_id"), 1, 1).isin("8", "9", "a", "b")
    users = churn.user_features(v).where("label is not null")
    fitted = churn.churn_pipeline().fit(users.where(~group))
    again = {r.user_id: r.probability[1] for r in fitted.transform(users.where(group)).collect()}
    scores = {r.user_id: r.churn_score for r in rows}
    assert again and all(abs(scores[user] - score) < 1e-6 for user, score in again.items())
    assert sorted(d for d in os.listdir(tmp_path / "model") if d.startswith("group=")) == [f"group={i}" for i in range(4)]


def test_churn_scores_without_closed_accounts(spark, tmp_path):
    v = cleaning.validate_sessions(raw_rows(spark, [{"user_id": f"u{i}"} for i in range(5)]))
    for name, rows in (("open", v), ("none", v.limit(0))):
        scored, auc = churn.churn_risk(rows, model_path=str(tmp_path / name))
        assert auc is None and all(r.churn_score == 0.0 for r in scored.collect())


def test_churn_features_never_read_the_flag_or_deletion(spark):
    base = [{"user_id": "u1", "email": "a@x"}]
    a = raw_rows(spark, [{**base[0], "is_active": 1, "account_deleted": None}])
    b = raw_rows(spark, [{**base[0], "is_active": 0, "account_deleted": "2024-05-01T00:00:00"}])
    fa = churn.user_features(cleaning.validate_sessions(a)).drop("label").collect()
    fb = churn.user_features(cleaning.validate_sessions(b)).drop("label").collect()
    assert fa == fb
