"""The revenue forecast: its quality, and what it may not depend on."""

import json

import pytest
from pyspark.sql import functions as F

from rows import raw_rows
from sessionkit.operators.cleaning import validate_sessions
from sessionkit.operators.forecast import revenue_forecast
from sessionkit.plans import jobs
from sessionkit.sources.files import read_text

CUTOFF = "2024-08-01 00:00:00"


def test_forecast_tells_buyers_from_others(spark, sf001, tmp_path):
    sessions = jobs.validated_sessions(spark, sf001)
    rows = revenue_forecast(sessions, CUTOFF, str(tmp_path / "all")).collect()
    quality = json.loads(read_text(spark, str(tmp_path / "all" / "quality.json")))
    assert quality["auc"] >= 0.70
    assert 0.5 < quality["predicted_revenue"] / quality["actual_revenue"] < 2
    assert all(r.predicted_revenue >= 0 for r in rows)
    before = sessions.where(F.col("login_time") < F.lit(CUTOFF).cast("timestamp_ntz"))
    assert {r.user_id for r in rows} == {r.user_id for r in before.select("user_id").distinct().collect()} and len({r.user_id for r in rows}) == len(rows)

    # Nothing recorded from the cutoff on, or about closed accounts, matters.
    blind = before.withColumns({"is_active": F.lit("yes"), "account_deleted": F.lit(None).cast("timestamp_ntz")})
    again = {r.user_id: r.predicted_revenue for r in revenue_forecast(blind, CUTOFF, str(tmp_path / "blind")).collect()}
    assert again == pytest.approx({r.user_id: r.predicted_revenue for r in rows}, rel=1e-12)


def test_actual_revenue_and_small_inputs(spark, tmp_path):
    def session(user, day, price="10.10", status="completed"):
        return {"user_id": user, "login_time": f"{day} 00:00:00", "logout_time": f"{day} 01:00:00", "price": price, "purchase_status": status}

    rows = [
        session("a", "2024-07-31"), session("a", "2024-08-01", "0.1"), session("a", "2024-10-31", "0.2"), session("a", "2024-11-01"),
        session("b", "2024-01-01", status="failed"), session("b", "2024-09-01", status="pending"), session("new", "2024-08-01"),
    ]
    sessions = validate_sessions(raw_rows(spark, rows + rows[1:2]))
    got = {r.user_id: (r.predicted_revenue, r.actual_revenue) for r in revenue_forecast(sessions, CUTOFF, str(tmp_path / "few")).collect()}
    assert {user: actual for user, (_, actual) in got.items()} == {"a": 0.3, "b": 0.0}
    assert got["a"][0] > got["b"][0] >= 0
    assert revenue_forecast(sessions.limit(0), CUTOFF, str(tmp_path / "none")).collect() == []
