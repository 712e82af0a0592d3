"""Drift, restated revenue and account survival against plain Python, over
made-up rows with missing values, repeats and one very active user."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from sessionkit.operators import  survival

AS_OF = "2025-01-01 00:00:00"


def made_rows(rng, n):
    for _ in range(n):
        user = "busy" if rng.random() < 0.4 else f"u{rng.randint(0, 30)}"
        login = dt.datetime(2024, rng.randint(1, 3), rng.randint(1, 3), 10)
        yield {
            "user_id": user, "login_time": str(login), "logout_time": str(login + dt.timedelta(hours=1)),
            "price": rng.choice(["0.1", "0.2", "12.345", "7", "1" + "0" * 30, "no price", None, "NaN"]),
            "purchase_status": rng.choice(["completed", "Completed ", "pending"]), "state": rng.choice(["TS", " TS", "ts", None, "XX"]),
            "session_duration_minutes": rng.choice([1.0, 2.0, 2.5, None]), "is_active": rng.choice([0, 1, None]),
            "account_updated": f"2024-0{rng.randint(1, 6)}-01T00:00:00",
        }


@pytest.fixture(scope="module")
def inputs():
    rng = random.Random(8)
    initial = list(made_rows(rng, 150))
    batches = [{**r, "batch_no": 1 + i % 3} for i, r in enumerate(made_rows(rng, 150))]
    return initial + initial[:10], batches + batches[:10]


def distance(a, b):
    """Half the sum of the differences between two lists' shares of each value."""
    return sum(abs(Fraction(a.count(v), len(a)) - Fraction(b.count(v), len(b))) for v in {*a, *b}) / 2


def widest(a, b):
    """The greatest difference between two lists' shares of values up to a number."""
    return max(abs(Fraction(sum(x <= v for x in a), len(a)) - Fraction(sum(x <= v for x in b), len(b))) for v in a + b)


def test_account_survival(spark):
    rng, rows = random.Random(5), []
    at = lambda days: dt.datetime(2024, 1, 1, 23, 30) + dt.timedelta(days=days)
    for i in range(120):
        start, end = at(rng.randint(-3, 70)), at(rng.randint(-5, 500))
        flags = rng.choice([["yes"], ["yes", "no"], ["no", None], [None], ["no", "no"]])
        for flag in flags * (40 if i == 0 else 1):
            rows.append((f"u{i}", rng.choice([start, None]) if i % 9 == 0 else start, flag, None if i % 10 == 1 else end))
    df = spark.createDataFrame(rows + rows[:50], "user_id string, account_created timestamp_ntz, is_active string, account_deleted timestamp_ntz")

    users, cohorts, as_of = defaultdict(list), defaultdict(list), dt.datetime(2025, 1, 1)
    for r in rows:
        users[r[0]].append(r)
    for own in users.values():
        flags, starts = {r[2] for r in own} - {None}, [r[1] for r in own if r[1]]
        end = max((r[3] for r in own if r[2] == "no" and r[3]), default=None) if "no" in flags else as_of
        if flags and starts and end:
            start, closed = min(starts), "no" in flags and end <= as_of
            days = ((end if closed else as_of).date() - start.date()).days
            if days >= 0:
                cohorts[start.date().replace(day=1)].append((days, closed))
    want = {}
    for month, lasted in cohorts.items():
        left = Fraction(1)
        for day in sorted({0} | {d for d, closed in lasted if closed}):
            at_risk, closed = sum(d >= day for d, _ in lasted), lasted.count((day, True))
            left *= 1 - Fraction(closed, at_risk)
            want[month, day] = at_risk, closed, float(left)
    got = {(r[0], r[1]): r[2:] for r in survival.account_survival(df, AS_OF).collect()}
    assert got.keys() == want.keys()
    for key, numbers in want.items():
        assert got[key] == pytest.approx(numbers)
