"""Cleaning, feature, model and report operators on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import raw_rows
from sessionkit.operators import cleaning, features, model, quality, reports


def collect_sorted(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy(*cols).collect()]


def test_dedup_first_email_groups_nulls_and_keeps_case(spark):
    raw = raw_rows(
        spark,
        [
            {"email": None, "user_id": "a"},
            {"email": None, "user_id": "b"},
            {"email": "A@x", "user_id": "c"},
            {"email": " a@x\t", "user_id": "d"},
            {"email": "dup@x", "user_id": "e", "price": "junk"},
            {"email": "dup@x", "user_id": "f"},
        ],
    )
    first = cleaning.dedup_first(cleaning.trim_strings(raw), ["email"])
    assert collect_sorted(first, "record_no", "email") == [(1, None), (3, "A@x"), (4, "a@x"), (5, "dup@x")]
    cleaned = cleaning.clean_activity(raw)
    # The first dup@x row has a bad price, so that email disappears.
    assert sorted(r.user_id for r in cleaned.collect()) == ["a", "c", "d"]
    rejected = cleaning.rejected_rows(raw)
    assert collect_sorted(rejected, "record_no", "reason") == [
        (2, "duplicate_email"),
        (5, "invalid_price"),
        (6, "duplicate_email"),
    ]


def test_session_filters_at_equal_times(spark):
    raw = raw_rows(
        spark,
        [
            {"login_time": "2024-01-01 10:00:00", "logout_time": "2024-01-01 10:00:00"},
            {"login_time": "2024-01-01 11:00:00", "logout_time": "2024-01-01 10:00:00"},
            {"login_time": None},
        ],
    )
    assert [r.record_no for r in cleaning.filter_valid_sessions(raw).collect()] == [1]
    assert cleaning.filter_consistent_records(raw).count() == 0


def test_validate_sessions_recodes_and_keeps_repeats(spark):
    raw = raw_rows(
        spark,
        [
            {"is_active": 0, "purchase_status": " COMPLETED\t", "country": "Canada"},
            {"is_active": None, "purchase_status": "Pending"},
            {"is_active": 1, "purchase_status": "refunded"},
            {"is_active": 0, "purchase_status": " COMPLETED\t", "country": "Canada"},
        ],
    )
    rows = cleaning.validate_sessions(raw, keep=["record_no"]).orderBy("record_no").collect()
    assert [(r.record_no, r.is_active, r.purchase_status, r.country) for r in rows] == [
        (1, "no", "completed", "United States"),
        (2, None, "pending", "United States"),
        (4, "no", "completed", "United States"),
    ]


def test_user_age_counts_elapsed_days(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),
            (dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 1, 23)),
            (None, dt.datetime(2024, 1, 1)),
        ],
        "account_created timestamp_ntz, login_time timestamp_ntz",
    )
    assert [r.user_age_days for r in features.add_user_age(df).collect()] == [0, -1, 0]
    # The reports count midnights crossed instead.
    days = [r[0] for r in df.select(F.datediff("login_time", "account_created")).collect()]
    assert days[:2] == [1, -1]


@pytest.mark.parametrize(
    "prices, tiers",
    [
        ([1.0, 2.0, 3.0, 4.0, 5.0], ["Budget", "Budget", "Standard", "Premium", "Luxury"]),
        ([1.0, 1.0, 1.0, 1.0, 5.0], ["Standard"] * 5),
    ],
)
def test_price_quartile_tiers(spark, prices, tiers):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "i int, price double")
    got = [r.price_tier for r in features.add_price_quartile(df).orderBy("i").collect()]
    assert got == tiers


def test_lifetime_value_counts_every_status(spark):
    rows = [("u1", "completed", 1.0)] * 10 + [("u1", "failed", 1.0)] * 20 + [(None, "completed", 5.0)]
    df = spark.createDataFrame(rows, "user_id string, purchase_status string, price double")
    got = {(r.user_id, r.customer_lifetime_value) for r in features.add_lifetime_value(df).collect()}
    assert got == {("u1", 30.0), (None, 0.0)}


def test_dimensions_take_independent_maxima(spark):
    raw = raw_rows(
        spark,
        [
            {"first_name": "Ann", "last_name": "Young", "price": "600", "email": "a@x"},
            {"first_name": "Zoe", "last_name": "Adams", "price": "4000", "email": "b@x"},
        ],
    )
    v = cleaning.validate_sessions(raw)
    u = model.dim_user(v).collect()
    assert [(r.first_name, r.last_name) for r in u] == [("Zoe", "Young")]
    p = model.dim_product(v).collect()
    assert [(r.price, r.price_tier) for r in p] == [(4000.0, "Standard")]


def test_wide_and_funnel_with_inactive_users(spark):
    raw = raw_rows(
        spark,
        [
            {"user_id": "a", "is_active": 1, "email": "a@x"},
            {"user_id": "b", "is_active": 0, "email": "b@x", "session_duration_minutes": 5.0},
            {"user_id": "c", "is_active": 0, "email": "c@x", "purchase_status": "failed"},
        ],
    )
    wide = model.build_wide(cleaning.validate_sessions(raw))
    assert wide.count() == 3
    assert wide.filter(F.col("user_id").isNull()).count() == 2
    overall = reports.funnel_overall(reports.user_funnel_stages(wide)).collect()[0]
    assert overall.total_users == 1
    assert overall.avg_visits_per_user == 1.5
    assert overall.engaged_sessions == 2  # exactly five minutes is not engaged
    assert overall.cart_to_purchase_rate is None


def test_lifecycle_on_empty_input(spark):
    raw = raw_rows(spark, [{"price": "junk"}])
    wide = model.build_wide(cleaning.validate_sessions(raw))
    row = reports.lifecycle_report(wide).collect()[0]
    assert (row.total_accounts, row.active_accounts, row.churned_accounts) == (0, 0, 0)
    assert row.active_percentage is None and row.churn_rate is None


def test_purchase_report_means_over_all_rows(spark):
    raw = raw_rows(
        spark,
        [
            {"user_id": "a", "price": "100", "purchase_status": "completed", "login_time": "2024-01-02 10:00:00"},
            {"user_id": "a", "price": "50", "purchase_status": "failed", "login_time": "2024-01-03 10:00:00",
             "logout_time": "2024-01-03 11:00:00"},
        ],
    )
    wide = model.build_wide(cleaning.validate_sessions(raw))
    row = reports.purchase_report(wide).collect()[0]
    assert (row.avg_purchase_value, row.conversion_rate, row.total_revenue) == (50.0, 50.0, 100.0)


def test_thresholds_of_demographics_and_business(spark):
    def user(i, title):
        return {"user_id": f"u{i}", "email": f"u{i}@x", "job_title": title,
                "login_time": f"2024-01-{i % 28 + 1:02d} 10:00:00", "logout_time": f"2024-01-{i % 28 + 1:02d} 11:00:00"}

    rows = [user(i, "five") for i in range(5)] + [user(i, "six") for i in range(5, 11)]
    wide_v = cleaning.validate_sessions(raw_rows(spark, rows))
    wide = model.build_wide(wide_v)
    titles = [r.job_title for r in reports.business_report(wide, model.dim_user(wide_v)).collect()]
    assert titles == ["six"]
    # 11 rows in one platform group: kept at min_sessions=10, dropped at 11.
    assert reports.demographics_report(wide, min_sessions=10).count() == 1
    assert reports.demographics_report(wide, min_sessions=11).count() == 0


def test_session_report_name_with_null_part(spark):
    raw = raw_rows(spark, [{"first_name": "Ann", "last_name": None}])
    v = cleaning.validate_sessions(raw)
    row = reports.session_report(model.build_wide(v), model.dim_user(v)).collect()[0]
    assert row.full_name == "Ann "
    assert row.session_duration_hours == 1.0


def test_numeric_profile_quartiles_and_deviation(spark):
    df = spark.createDataFrame([(float(x), float(x)) for x in (1, 2, 3, 10)], "price double, session_duration_minutes double")
    row = quality.numeric_profile(df).filter("column_name = 'price'").collect()[0]
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 4.75)
    assert row.std == pytest.approx(4.0825, abs=1e-4)
    assert row["count"] == 4 and row["mean"] == 4.0


def test_data_tests_catch_planted_faults(spark):
    users = spark.createDataFrame([("u1",), ("u1",), (None,)], "user_id string")
    wide = spark.createDataFrame([("s1", "u1"), ("s1", "u9"), (None, None)], "session_id string, user_id string")
    got = {r.test_name: r.failures for r in quality.data_tests(users, wide).collect()}
    assert got == {
        "dim_user_user_id_unique": 2,
        "dim_user_user_id_not_null": 1,
        "wide_session_id_unique": 2,
        "wide_session_id_not_null": 1,
        "wide_user_id_in_dim_user": 1,
    }


def test_session_report_can_carry_minutes(spark):
    raw = raw_rows(spark, [{"session_duration_minutes": 61.25}])
    v = cleaning.validate_sessions(raw)
    row = reports.session_report(model.build_wide(v), model.dim_user(v), with_minutes=True).collect()[0]
    assert row.session_duration_minutes == 61.25


def test_sketched_quartile_tiers_use_occurring_prices(spark):
    df = spark.createDataFrame([(float(p),) for p in range(1, 101)], "price double")
    edges = features.price_quartile_edges(df, approximate=True).collect()[0]
    assert all(float(int(v)) == v for v in edges.p_q)
    tiers = {r.price_tier for r in features.add_price_quartile(df, approximate=True).collect()}
    assert tiers == {"Budget", "Standard", "Premium", "Luxury"}
