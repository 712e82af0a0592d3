"""Approximate queries within their error bounds; reports agree with each other."""

from pyspark.sql import functions as F

from sessionkit.operators import reports
from sessionkit.plans import jobs


def within(approx, exact):
    return abs(approx - exact) <= max(2, 0.05 * exact)


def test_approx_users_by_hour_within_bound(spark, sf001):
    wide = jobs.wide_table(spark, sf001)
    exact = {
        r.h: (r.n, r.u)
        for r in wide.groupBy(reports.hour_of("login_time").alias("h"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"))
        .collect()
    }
    got = jobs.approx_unique_users_by_hour(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, u = exact[r.hour_of_day]
        assert r.sessions == n and within(r.approx_users, u)


def test_approx_quartiles_rank_error(spark, sf001):
    prices = sorted(r.price for r in jobs.validated_sessions(spark, sf001).select("price").collect())
    n = len(prices)
    got = sorted((r.quantile, r.value) for r in jobs.approx_price_quartiles(spark, sf001).collect())
    assert [q for q, _ in got] == [0.25, 0.5, 0.75]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for q, v in got:
        assert v in prices
        lo, hi = prices.index(v), n - 1 - prices[::-1].index(v)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_platform_rollup_levels_add_up(spark, odd):
    leaf = reports.churn_by_platform(jobs.wide_table(spark, odd))
    roll = reports.platform_rollup(leaf).collect()
    by_level = {}
    for r in roll:
        by_level.setdefault(r.level, []).append(r)
    total = sum(r.total_users for r in leaf.collect())
    assert [r.total_users for r in by_level["all"]] == [total]
    assert sum(r.total_users for r in by_level["device"]) == total
    assert sum(r.total_users for r in by_level["device_os"]) == total
    assert sorted((r.device_type or "", r.os or "", r.browser or "", r.churn_rate) for r in by_level["leaf"]) == sorted(
        (r.device_type or "", r.os or "", r.browser or "", r.churn_rate) for r in leaf.collect()
    )


def test_reports_agree_with_each_other(spark, odd):
    wide = jobs.wide_table(spark, odd)
    products = reports.purchase_report(wide).collect()
    overall = reports.funnel_overall(reports.user_funnel_stages(wide)).collect()[0]
    life = reports.lifecycle_report(wide).collect()[0]
    assert sum(r.total_views for r in products) == overall.total_visits == life.total_accounts
    assert sum(r.completed_purchases for r in products) == overall.completed_purchases
    assert round(sum(r.total_revenue for r in products), 2) == overall.total_revenue
    cohorts = reports.churn_by_cohort(wide).collect()
    assert sum(r.total_users for r in cohorts) == life.total_accounts


def test_results_do_not_depend_on_partitioning(spark, odd):
    wide = jobs.wide_table(spark, odd)
    a = sorted((tuple(r) for r in reports.demographics_report(wide).collect()), key=repr)
    b = sorted((tuple(r) for r in reports.demographics_report(wide.repartition(13, "session_id")).collect()), key=repr)
    assert a == b


def test_dashboard_series_carries_report_values(spark, odd):
    series = {(r.panel, r.x, r.metric): r.value for r in jobs.dashboard_series(spark, odd).collect()}
    life = reports.lifecycle_report(jobs.wide_table(spark, odd), as_of=jobs.AS_OF).collect()[0]
    assert series[("headline", None, "total_accounts")] == float(life.total_accounts)
    assert series[("headline", None, "churn_rate")] == life.churn_rate


def test_report_plans_have_no_python_udfs(spark, odd):
    for name in ("purchase_report", "funnel_overall", "session_report", "validate_sessions", "wide_activity"):
        plan = getattr(jobs, name)(spark, odd)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
