"""Session analyses against plain Python, over made-up sessions with missing
values, repeated rows, equal times and one very active user."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import median

import pytest

from sessionkit.operators import sequences, usage

FIELDS = sequences.PROFILE_FIELDS
SCHEMA = (
    "user_id string, login_time timestamp_ntz, logout_time timestamp_ntz, first_name string, last_name string, email string, state string, "
    "job_title string, product_name string, purchase_status string, price double, session_id string"
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = []
    for i in range(700):
        user = "busy" if i % 3 == 0 else None if i % 50 == 1 else f"u{rng.randint(0, 40)}"
        login = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 12) // 30 * 30)
        profile = [rng.choice(["a", "b", None]) if rng.random() < 0.2 else "a" for _ in FIELDS]
        product = rng.choice(["Kite", "kite", "Loom", "Moss", None])
        made.append((user, login, login + dt.timedelta(minutes=rng.choice([0, 5, 45, 2000])), *profile, product,
                     rng.choice(["completed", "pending", "failed"]), rng.choice([0.1, 0.2, 5.0, 1e20]), f"{user}/{login}"))
    return made + made[:60]


@pytest.fixture(scope="module")
def sessions(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def as_dicts(rows):
    return [dict(zip([c.split()[0] for c in SCHEMA.split(", ")], r)) for r in rows]


def same(got, want):
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def by_user(rows):
    users = defaultdict(list)
    for r in as_dicts(rows):
        users[r["user_id"]].append(r)
    return users


def test_profile_history(rows, sessions):
    want = []
    for user, own in by_user(rows).items():
        if user is None:
            continue
        seen, state, versions = defaultdict(list), None, []
        for r in own:
            seen[r["login_time"]].append(r)
        for at in sorted(seen):
            new = [max((r[f] for r in seen[at] if r[f] is not None), default=state[i] if state else None) for i, f in enumerate(FIELDS)]
            if new != state:
                versions.append([at, *new])
                state = new
        ends = [v[0] for v in versions[1:]] + [None]
        want += [(user, n, *v[1:], v[0], end) for n, (v, end) in enumerate(zip(versions, ends), 1)]
    same(sequences.profile_history(sessions).collect(), want)


def test_session_cadence(rows, sessions):
    want = {}
    for user, own in by_user(rows).items():
        times = sorted({r["login_time"] for r in own})
        gaps = [(b - a) / dt.timedelta(days=1) for a, b in zip(times, times[1:])]
        half = len(gaps) // 2
        want[user] = (len(times), median(gaps) if gaps else None, median(gaps[-half:]) / median(gaps[:half]) if half else None)
    got = {r[0]: tuple(r[1:]) for r in sequences.session_cadence(sessions).collect()}
    assert got.keys() == want.keys()
    assert all(got[u] == pytest.approx(want[u]) for u in want)


def test_cart_recovery(rows, sessions):
    found = defaultdict(list)
    distinct = as_dicts(set(rows))
    for cart in distinct:
        if cart["purchase_status"] == "pending" and cart["product_name"]:
            later = [r["login_time"] - cart["login_time"] for r in distinct if r["user_id"] is not None and r["purchase_status"] == "completed"
                     and (r["user_id"], r["product_name"]) == (cart["user_id"], cart["product_name"]) and r["login_time"] >= cart["login_time"]]
            found[cart["product_name"]].append((min(later) / dt.timedelta(hours=1) if later else None, cart["price"]))
    got = {r[0]: tuple(r[1:]) for r in sequences.cart_recovery(sessions).collect()}
    assert got.keys() == found.keys()
    for product, carts in found.items():
        waits = [w for w, _ in carts if w is not None]
        assert got[product] == pytest.approx((len(carts), len(waits), 100 * len(waits) / len(carts), median(waits), sum(p for w, p in carts if w is None)))


def test_peak_concurrency(rows, sessions):
    distinct = {r[:3] for r in rows}
    want = {}
    for at in {r[1] for r in distinct}:
        load = sum(login <= at < logout for _, login, logout in distinct)
        day = want.setdefault(at.date(), [0, None])
        if day[1] is None or (-load, at) < day[1]:
            day[1] = (-load, at)
    for r in distinct:
        want[r[1].date()][0] += 1
    same(usage.peak_concurrency(sessions).collect(), [(day, n, -top[0], top[1]) for day, (n, top) in want.items()])


def test_user_segments(rows, sessions):
    users = {}
    for user, own in by_user(set(rows)).items():
        revenue = sum((Fraction(str(r["price"])) for r in own if r["purchase_status"] == "completed"), Fraction(0))
        users[user] = (max(r["login_time"] for r in own), len({r["session_id"] for r in own}), float(revenue))
    score = lambda i, v: 1 + 5 * sum(u[i] < v for u in users.values()) // len(users)
    same(usage.user_segments(sessions).collect(), [(u, *v, *(score(i, v[i]) for i in range(3))) for u, v in users.items()])


def test_products_bought_together(rows, sessions):
    baskets = defaultdict(set)
    for r in as_dicts(rows):
        if r["purchase_status"] == "completed" and r["product_name"] and r["user_id"]:
            baskets[r["user_id"]].add(r["product_name"])
    buyers = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    want = [(a, b, buyers[a], buyers[b], n, n * len(baskets) / (buyers[a] * buyers[b])) for (a, b), n in both.items()]
    same(usage.products_bought_together(sessions).collect(), want)


def test_no_sessions(sessions):
    none = sessions.limit(0)
    for analysis in (sequences.profile_history, sequences.session_cadence, sequences.cart_recovery, usage.peak_concurrency,
                     usage.user_segments, usage.products_bought_together):
        assert analysis(none).count() == 0
