"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a complete query over the tables registered as views under
their own names (``activity_raw``, ``activity_batches``, ``api_feed``). The
test suite runs them in DuckDB and compares with the Spark jobs, so the two
implementations check each other. The SQL repeats the cleaning rules in plain
SQL rather than sharing code with the Spark side.
"""

from __future__ import annotations

from sessionkit.functions.keys import NULL_KEY_PART
from sessionkit.functions.text import WHITESPACE
from sessionkit.sources.schemas import RAW_FIELDS, RAW_TYPED

# The whitespace set as a DuckDB expression of chr() codes.
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


_TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUM_RE = r"[+-]?[0-9]+(\.[0-9]+)?"


def _ts(x: str) -> str:
    t = _trim(f"CAST({x} AS VARCHAR)")
    return f"(CASE WHEN regexp_full_match({t}, '{_TS_RE}') THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END)"


def _date(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_DATE_RE}') THEN TRY_CAST({t} AS DATE) END)"


def _price(x: str) -> str:
    t = _trim(f"CAST({x} AS VARCHAR)")
    return (
        f"(CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '{_NUM_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _hu(a: str, b: str) -> str:
    """Half-up (away from zero) integer quotient; NULL when b is 0."""
    a = f"CAST({a} AS HUGEINT)"
    b = f"CAST({b} AS HUGEINT)"
    return (
        f"(CASE WHEN {b} = 0 THEN NULL WHEN {a} < 0 THEN -((2 * -{a} + {b}) // (2 * {b})) "
        f"ELSE (2 * {a} + {b}) // (2 * {b}) END)"
    )


def _pct(a: str, b: str) -> str:
    return f"(CAST({_hu(f'10000 * CAST({a} AS HUGEINT)', b)} AS DOUBLE) / 100)"


def _mean_h(h: str, n: str) -> str:
    return f"(CAST({_hu(h, n)} AS DOUBLE) / 100)"


def _mean_i(s: str, n: str) -> str:
    return f"(CAST({_hu(f'100 * CAST({s} AS HUGEINT)', n)} AS DOUBLE) / 100)"


def _r2(h: str) -> str:
    return f"(CAST({h} AS DOUBLE) / 100)"


def _cents(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(20,2)) * 100 AS BIGINT)"


def _families(ua: str) -> str:
    u = _trim(ua)
    device = (
        f"CASE WHEN contains({u}, 'iPod') THEN 'iPod' WHEN contains({u}, 'iPad') THEN 'iPad' "
        f"WHEN contains({u}, 'iPhone') THEN 'iPhone' WHEN contains({u}, 'Macintosh') THEN 'Mac' "
        f"WHEN contains({u}, 'Android') AND contains({u}, 'Tablet') THEN 'Generic Tablet' "
        f"WHEN contains({u}, 'Android') AND contains({u}, 'Mobile') THEN 'Generic Smartphone' ELSE 'Desktop' END"
    )
    os_ = (
        f"CASE WHEN contains({u}, 'iPhone OS') OR contains({u}, 'CPU OS') THEN 'iOS' "
        f"WHEN contains({u}, 'Android') THEN 'Android' WHEN contains({u}, 'Windows') THEN 'Windows' "
        f"WHEN contains({u}, 'Mac OS X') THEN 'Mac OS X' WHEN contains({u}, 'Linux') THEN 'Linux' ELSE 'Other' END"
    )
    browser = (
        f"CASE WHEN contains({u}, 'Opera') THEN 'Opera' WHEN contains({u}, 'CriOS') THEN 'Chrome Mobile iOS' "
        f"WHEN contains({u}, 'FxiOS') THEN 'Firefox iOS' "
        f"WHEN contains({u}, 'MSIE') OR contains({u}, 'Trident') THEN 'IE' "
        f"WHEN contains({u}, 'Firefox') AND (contains({u}, 'Mobile') OR contains({u}, 'Tablet')) THEN 'Firefox Mobile' "
        f"WHEN contains({u}, 'Firefox') THEN 'Firefox' "
        f"WHEN contains({u}, 'Chrome') AND contains({u}, 'Mobile') THEN 'Chrome Mobile' "
        f"WHEN contains({u}, 'Chrome') THEN 'Chrome' "
        f"WHEN contains({u}, 'Mobile') AND contains({u}, 'Safari') THEN 'Mobile Safari' "
        f"WHEN contains({u}, 'Safari') THEN 'Safari' ELSE 'Other' END"
    )
    return f"{device} AS device_type, {os_} AS os, {browser} AS browser"


def _key(*parts: str) -> str:
    inner = ", ".join(f"coalesce(CAST({p} AS VARCHAR), '{NULL_KEY_PART}')" for p in parts)
    return f"md5(concat_ws('-', {inner}))"


def _parsed_rows(source: str, extra: str = "") -> str:
    """Trimmed and parsed records of a raw table (no filtering)."""
    t = _trim
    return f"""
    SELECT {extra}
      {t('user_id')} AS user_id,
      CASE WHEN {_ts('login_time')} IS NULL THEN NULL
           ELSE 'txn_' || user_id || '_' || strftime({_ts('login_time')}, '%Y%m%d%H%M%S') END AS transact_id,
      {t('first_name')} AS first_name, {t('last_name')} AS last_name,
      {t('email')} AS email, {_date('date_of_birth')} AS date_of_birth, {t('address')} AS address,
      {t('state')} AS state, 'United States' AS country, {t('company')} AS company,
      {t('job_title')} AS job_title, {t('ip_address')} AS ip_address,
      CASE WHEN is_active = 0 THEN 'no' WHEN is_active = 1 THEN 'yes' ELSE CAST(is_active AS VARCHAR) END AS is_active,
      {_ts('login_time')} AS login_time, {_ts('logout_time')} AS logout_time,
      {_ts('account_created')} AS account_created, {_ts('account_updated')} AS account_updated,
      {_ts('account_deleted')} AS account_deleted,
      CAST(session_duration_minutes AS DOUBLE) AS session_duration_minutes,
      {t('product_name')} AS product_name, {_price('price')} AS price,
      lower({t('purchase_status')}) AS purchase_status, {t('user_agent')} AS user_agent,
      {_families('user_agent')}
    FROM {source}"""


_VALID = (
    "login_time IS NOT NULL AND logout_time IS NOT NULL AND login_time <= logout_time "
    "AND price IS NOT NULL AND NOT isnan(price) AND price > 0 "
    "AND purchase_status IN ('pending', 'completed', 'failed')"
)

# Shared CTEs: validated sessions, staged rows, the three dimensions, the wide table.
_MODEL_CTES = f"""
validated AS (SELECT * FROM ({_parsed_rows('activity_raw', 'source_file, record_no,')}) WHERE {_VALID}),
staged AS (
  SELECT user_id, product_name, login_time, logout_time, session_duration_minutes, price, purchase_status,
         device_type, user_agent, is_active, account_created, account_updated, account_deleted, ip_address,
         os, browser, {_key('user_id', 'login_time')} AS session_id,
         {_key('user_id', 'login_time', 'product_name')} AS transact_id
  FROM validated),
dim_user AS (
  SELECT user_id, max(first_name) AS first_name, max(last_name) AS last_name, max(email) AS email,
         max(date_of_birth) AS date_of_birth, max(address) AS address, max(state) AS state,
         max(country) AS country, max(company) AS company, max(job_title) AS job_title,
         max(is_active) AS is_active
  FROM validated WHERE user_id IS NOT NULL AND is_active = 'yes' GROUP BY user_id),
dim_product AS (
  SELECT product_name, max(price) AS price,
         max(CASE WHEN price < 500 THEN 'Budget' WHEN price < 1000 THEN 'Standard'
                  WHEN price < 2500 THEN 'Premium' ELSE 'Luxury' END) AS price_tier
  FROM validated WHERE product_name IS NOT NULL GROUP BY product_name),
dim_platform AS (
  SELECT user_agent, arg_max(device_type, x) AS device_type, arg_max(os, x) AS os, arg_max(browser, x) AS browser
  FROM (SELECT user_agent, device_type, os, browser,
               (login_time, device_type, os, browser) AS x FROM validated WHERE user_agent IS NOT NULL)
  GROUP BY user_agent),
wide AS (
  SELECT DISTINCT s.session_id, s.transact_id, s.login_time, s.logout_time, s.session_duration_minutes,
         s.purchase_status, s.price, s.is_active, s.account_created, s.account_updated, s.account_deleted,
         s.ip_address, u.user_id, u.first_name, u.last_name, u.email, p.product_name, p.price_tier,
         a.device_type, a.os, a.browser
  FROM staged s
  LEFT JOIN dim_user u ON s.user_id = u.user_id
  LEFT JOIN dim_product p ON s.product_name = p.product_name
  LEFT JOIN dim_platform a ON s.user_agent = a.user_agent)
"""


def _with(body: str) -> str:
    return f"WITH {_MODEL_CTES} {body}"


_REV = f"CASE WHEN purchase_status = 'completed' THEN {_cents('price')} ELSE 0 END"

VALIDATE_SESSIONS_SQL = _with(
    "SELECT * EXCLUDE (source_file, record_no) FROM validated"
)

STAGE_ACTIVITY_SQL = _with("SELECT * FROM staged")

DIM_USER_SQL = _with("SELECT * FROM dim_user")

DIM_PRODUCT_SQL = _with("SELECT * FROM dim_product")

DIM_PLATFORM_SQL = _with("SELECT * FROM dim_platform")

WIDE_ACTIVITY_SQL = _with("SELECT * FROM wide")

FACT_ACTIVITY_SQL = _with("SELECT * EXCLUDE (os, browser) FROM staged")

LIFECYCLE_REPORT_SQL = _with(
    f"""SELECT total_accounts, active_accounts, {_pct('active_accounts', 'total_accounts')} AS active_percentage,
       churned_accounts, {_pct('churned_accounts', 'total_accounts')} AS churn_rate,
       {_mean_i('d', 'nd')} AS avg_account_lifetime_days
FROM (SELECT count(*) AS total_accounts, count(*) FILTER (WHERE is_active = 'yes') AS active_accounts,
             count(*) FILTER (WHERE account_deleted IS NOT NULL) AS churned_accounts,
             sum(CASE WHEN account_created IS NOT NULL THEN date_diff('day', CAST(account_created AS DATE),
                 CAST(coalesce(account_deleted, TIMESTAMP '2025-01-01 00:00:00') AS DATE)) END) AS d,
             count(*) FILTER (WHERE account_created IS NOT NULL) AS nd
      FROM wide)"""
)

PURCHASE_REPORT_SQL = _with(
    f"""SELECT product_name, total_views, completed_purchases, {_mean_h('rev', 'total_views')} AS avg_purchase_value,
       {_r2('rev')} AS total_revenue, {_pct('completed_purchases', 'total_views')} AS conversion_rate
FROM (SELECT product_name, count(*) AS total_views,
             count(*) FILTER (WHERE purchase_status = 'completed') AS completed_purchases,
             sum({_REV}) AS rev
      FROM wide GROUP BY product_name)
ORDER BY total_revenue DESC, product_name"""
)

DEMOGRAPHICS_REPORT_SQL = _with(
    f"""SELECT device_type, os, browser, {_mean_h('m', 'nm')} AS avg_session_duration, unique_users, total_sessions,
       {_pct('done', 'total_sessions')} AS conversion_rate, {_mean_h('rev', 'total_sessions')} AS avg_purchase_value
FROM (SELECT device_type, os, browser, sum({_cents('session_duration_minutes')}) AS m,
             count(session_duration_minutes) AS nm, count(DISTINCT user_id) AS unique_users,
             count(*) AS total_sessions, count(*) FILTER (WHERE purchase_status = 'completed') AS done,
             sum({_REV}) AS rev
      FROM wide GROUP BY device_type, os, browser)
WHERE total_sessions > 10
ORDER BY unique_users DESC"""
)

BUSINESS_REPORT_SQL = _with(
    f"""SELECT job_title, unique_users, {_mean_h('p', 'np')} AS avg_cart_value, completed_purchases,
       {_r2('rev')} AS total_revenue, {_pct('completed_purchases', 'n')} AS conversion_rate
FROM (SELECT u.job_title, count(DISTINCT w.user_id) AS unique_users, sum({_cents('w.price')}) AS p,
             count(w.price) AS np, count(*) FILTER (WHERE w.purchase_status = 'completed') AS completed_purchases,
             sum(CASE WHEN w.purchase_status = 'completed' THEN {_cents('w.price')} ELSE 0 END) AS rev,
             count(*) AS n
      FROM wide w JOIN dim_user u ON w.user_id = u.user_id GROUP BY u.job_title)
WHERE unique_users > 5
ORDER BY total_revenue DESC, job_title ASC NULLS LAST
LIMIT 10"""
)

ENGAGEMENT_REPORT_SQL = _with(
    f"""SELECT hour_of_day, total_sessions, unique_users, {_mean_h('m', 'nm')} AS avg_session_duration,
       completed_purchases, {_r2('rev')} AS revenue
FROM (SELECT date_trunc('hour', login_time) AS hour_of_day, count(*) AS total_sessions,
             count(DISTINCT user_id) AS unique_users, sum({_cents('session_duration_minutes')}) AS m,
             count(session_duration_minutes) AS nm,
             count(*) FILTER (WHERE purchase_status = 'completed') AS completed_purchases, sum({_REV}) AS rev
      FROM wide GROUP BY 1)
ORDER BY total_sessions DESC, hour_of_day ASC NULLS LAST
LIMIT 24"""
)

CHURN_BY_COHORT_SQL = _with(
    f"""SELECT cohort_month, total_users, churned_users, {_pct('churned_users', 'total_users')} AS churn_rate,
       {_mean_i('d', 'nd')} AS avg_days_to_churn
FROM (SELECT CAST(date_trunc('month', account_created) AS DATE) AS cohort_month, count(*) AS total_users,
             count(*) FILTER (WHERE is_active = 'no') AS churned_users,
             sum(CASE WHEN is_active = 'no' AND account_created IS NOT NULL AND account_deleted IS NOT NULL
                      THEN date_diff('day', CAST(account_created AS DATE), CAST(account_deleted AS DATE)) END) AS d,
             count(*) FILTER (WHERE is_active = 'no' AND account_created IS NOT NULL
                              AND account_deleted IS NOT NULL) AS nd
      FROM wide GROUP BY 1)
ORDER BY cohort_month"""
)

CHURN_BY_PRICE_BAND_SQL = _with(
    f"""SELECT price_tier, total_users, churned_users, {_pct('churned_users', 'total_users')} AS churn_rate,
       {_mean_h('p', 'np')} AS avg_price
FROM (SELECT CASE WHEN price < 500 THEN 'Low (<$500)' WHEN price >= 500 AND price <= 1000 THEN 'Medium ($500-$1000)'
                  WHEN price >= 1001 AND price <= 2500 THEN 'High ($1001-$2500)' ELSE 'Premium (>$2500)' END
               AS price_tier,
             count(*) AS total_users, count(*) FILTER (WHERE is_active = 'no') AS churned_users,
             sum({_cents('price')}) AS p, count(price) AS np
      FROM wide GROUP BY 1)
ORDER BY avg_price"""
)

SESSION_REPORT_SQL = _with(
    f"""SELECT w.session_id, coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS full_name,
       u.email, u.state, w.login_time, w.logout_time,
       CAST(date_diff('microsecond', w.login_time, w.logout_time) AS DOUBLE) / 1e6 AS session_duration_seconds,
       CAST({_hu("date_diff('microsecond', w.login_time, w.logout_time)", '360000000')} AS DOUBLE) / 10
         AS session_duration_hours
FROM wide w JOIN dim_user u ON w.user_id = u.user_id
WHERE w.login_time <= w.logout_time
ORDER BY u.state ASC NULLS LAST, w.session_id, w.logout_time, w.transact_id
LIMIT 50"""
)

_STAGES = f"""stages AS (
  SELECT user_id, count(*) AS visits, count(*) FILTER (WHERE session_duration_minutes > 5) AS engaged,
         count(*) FILTER (WHERE purchase_status = 'pending') AS cart_additions,
         count(*) FILTER (WHERE purchase_status = 'completed') AS purchases,
         coalesce(sum({_REV}), 0) AS rev_h
  FROM wide GROUP BY user_id)"""

USER_FUNNEL_STAGES_SQL = _with(
    f""", {_STAGES}
SELECT user_id, visits, engaged, cart_additions, purchases, {_r2('rev_h')} AS revenue FROM stages"""
)

FUNNEL_OVERALL_SQL = _with(
    f""", {_STAGES}
SELECT total_users, total_visits, engaged_sessions, cart_additions, completed_purchases, {_r2('rev')} AS total_revenue,
       {_pct('engaged_sessions', 'total_visits')} AS visit_to_engagement_rate,
       {_pct('cart_additions', 'engaged_sessions')} AS engagement_to_cart_rate,
       {_pct('completed_purchases', 'cart_additions')} AS cart_to_purchase_rate,
       {_pct('completed_purchases', 'total_visits')} AS overall_conversion_rate,
       {_mean_i('total_visits', 'g')} AS avg_visits_per_user,
       {_mean_i('engaged_sessions', 'g')} AS avg_engaged_sessions_per_user,
       {_mean_i('cart_additions', 'g')} AS avg_cart_adds_per_user,
       {_mean_i('completed_purchases', 'g')} AS avg_purchases_per_user,
       {_r2(_hu('ratio', '10000 * CAST(g AS HUGEINT)'))} AS avg_order_value
FROM (SELECT count(user_id) AS total_users, count(*) AS g,
             CAST(coalesce(sum(visits), 0) AS BIGINT) AS total_visits,
             CAST(coalesce(sum(engaged), 0) AS BIGINT) AS engaged_sessions,
             CAST(coalesce(sum(cart_additions), 0) AS BIGINT) AS cart_additions,
             CAST(coalesce(sum(purchases), 0) AS BIGINT) AS completed_purchases,
             coalesce(sum(rev_h), 0) AS rev,
             sum(CASE WHEN purchases > 0 THEN {_hu('10000 * CAST(rev_h AS HUGEINT)', 'purchases')} ELSE 0 END) AS ratio
      FROM stages)"""
)

FUNNEL_BY_PRODUCT_SQL = _with(
    f"""SELECT product_name, total_views, engaged_views, cart_adds, purchases,
       {_pct('engaged_views', 'total_views')} AS engagement_rate, {_pct('purchases', 'total_views')} AS conversion_rate
FROM (SELECT product_name, count(*) AS total_views,
             count(*) FILTER (WHERE session_duration_minutes > 5) AS engaged_views,
             count(*) FILTER (WHERE purchase_status = 'pending') AS cart_adds,
             count(*) FILTER (WHERE purchase_status = 'completed') AS purchases
      FROM wide GROUP BY product_name)
ORDER BY conversion_rate DESC"""
)

_CHURN = "count(*) AS total_users, count(*) FILTER (WHERE is_active = 'no') AS churned_users"
_MIN = f"sum({_cents('session_duration_minutes')}) AS m, count(session_duration_minutes) AS nm"

CHURN_BY_PLATFORM_SQL = _with(
    f"""SELECT device_type, os, browser, total_users, churned_users,
       {_pct('churned_users', 'total_users')} AS churn_rate, {_mean_h('m', 'nm')} AS avg_session_duration
FROM (SELECT device_type, os, browser, {_CHURN}, {_MIN} FROM wide GROUP BY device_type, os, browser)
WHERE total_users > 5
ORDER BY churn_rate DESC"""
)

CHURN_BY_ENGAGEMENT_SQL = _with(
    f"""SELECT engagement_level, total_users, churned_users,
       {_pct('churned_users', 'total_users')} AS churn_rate, {_mean_h('m', 'nm')} AS avg_session_duration
FROM (SELECT CASE WHEN session_duration_minutes <= 0 THEN NULL
                  WHEN session_duration_minutes <= 30 THEN 'Very Low (<30 mins)'
                  WHEN session_duration_minutes <= 60 THEN 'Low (30-60 mins)'
                  WHEN session_duration_minutes <= 120 THEN 'Medium (1-2 hours)'
                  WHEN session_duration_minutes > 120 THEN 'High (>2 hours)' END AS engagement_level,
             {_CHURN}, {_MIN} FROM wide GROUP BY 1)
ORDER BY avg_session_duration"""
)

CHURN_BY_STATUS_SQL = _with(
    f"""SELECT purchase_status, total_users, churned_users, {_pct('churned_users', 'total_users')} AS churn_rate,
       {_mean_h('p', 'np')} AS avg_price, {_mean_h('m', 'nm')} AS avg_session_duration
FROM (SELECT purchase_status, {_CHURN}, sum({_cents('price')}) AS p, count(price) AS np, {_MIN}
      FROM wide GROUP BY purchase_status)
ORDER BY churn_rate DESC"""
)

DAILY_ACTIVITY_SQL = _with(
    f"""SELECT CAST(login_time AS DATE) AS login_day, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE purchase_status = 'completed') AS purchases,
       {_r2(f'coalesce(sum({_REV}), 0)')} AS revenue
FROM wide GROUP BY 1 ORDER BY 1"""
)

JOIN_DIAGNOSTICS_SQL = _with(
    """SELECT (SELECT count(*) FROM validated) AS source_rows, count(*) AS total_rows,
       count(DISTINCT f.user_id) AS distinct_users, count(DISTINCT f.session_id) AS distinct_sessions
FROM staged f
LEFT JOIN dim_user u ON f.user_id = u.user_id
LEFT JOIN dim_product p ON f.product_name = p.product_name
LEFT JOIN dim_platform a ON f.user_agent = a.user_agent"""
)

DUPLICATE_SESSION_IDS_SQL = _with(
    """SELECT session_id, count(*) AS occurrences FROM wide WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(*) > 1"""
)

DATA_TESTS_SQL = _with(
    """, t AS (
  SELECT 'dim_user_user_id_unique' AS test_name,
         CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_user WHERE user_id IS NOT NULL
                        GROUP BY user_id HAVING count(*) > 1)), 0) AS BIGINT) AS failures
  UNION ALL SELECT 'dim_user_user_id_not_null', (SELECT count(*) FROM dim_user WHERE user_id IS NULL)
  UNION ALL SELECT 'wide_session_id_unique',
         CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM wide WHERE session_id IS NOT NULL
                        GROUP BY session_id HAVING count(*) > 1)), 0) AS BIGINT)
  UNION ALL SELECT 'wide_session_id_not_null', (SELECT count(*) FROM wide WHERE session_id IS NULL)
  UNION ALL SELECT 'wide_user_id_in_dim_user',
         (SELECT count(*) FROM wide w WHERE w.user_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM dim_user u WHERE u.user_id = w.user_id)))
SELECT test_name, failures, failures = 0 AS passed FROM t"""
)

PRODUCT_TIER_REVENUE_SQL = _with(
    f""", e AS (SELECT min(price) AS mn, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
                 quantile_cont(price, 0.75) AS q75, max(price) AS mx FROM validated WHERE NOT isnan(price)),
tiered AS (
  SELECT v.*, CASE WHEN v.price IS NULL THEN NULL
                   WHEN e.mn = e.q25 OR e.q25 = e.q50 OR e.q50 = e.q75 OR e.q75 = e.mx THEN 'Standard'
                   WHEN v.price <= e.q25 THEN 'Budget' WHEN v.price <= e.q50 THEN 'Standard'
                   WHEN v.price <= e.q75 THEN 'Premium' ELSE 'Luxury' END AS price_tier
  FROM validated v, e)
SELECT product_name, price_tier, count(*) AS sessions,
       count(*) FILTER (WHERE purchase_status = 'completed') AS completed,
       {_r2(f'coalesce(sum({_REV}), 0)')} AS revenue,
       {_pct("count(*) FILTER (WHERE purchase_status = 'completed')", 'count(*)')} AS conversion_rate
FROM tiered GROUP BY product_name, price_tier"""
)

CLV_BY_COHORT_SQL = _with(
    f""", per_user AS (
  SELECT user_id, min(account_created) AS created, count(*) AS n, sum({_cents('price')}) AS v
  FROM validated WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT strftime(created, '%Y-%m') AS cohort_date, count(*) AS users, CAST(sum(n) AS BIGINT) AS sessions,
       {_mean_h('sum(v)', 'count(*)')} AS mean_clv, {_r2('max(v)')} AS max_clv
FROM per_user WHERE created IS NOT NULL GROUP BY 1 ORDER BY 1"""
)

_RAW_PARSED = f"raw_parsed AS ({_parsed_rows('activity_raw', 'source_file, record_no,')})"

ADD_TRANSACTION_ID_SQL = f"""WITH {_RAW_PARSED}
SELECT source_file, record_no, transact_id FROM raw_parsed"""

PARSE_USER_AGENT_SQL = f"""SELECT source_file, record_no, {_families('user_agent')} FROM activity_raw"""

FILTER_VALID_SESSIONS_SQL = f"""WITH {_RAW_PARSED}
SELECT source_file, record_no, login_time, logout_time FROM raw_parsed
WHERE login_time IS NOT NULL AND logout_time IS NOT NULL AND login_time <= logout_time"""

FILTER_VALID_PRICES_SQL = f"""WITH {_RAW_PARSED}
SELECT source_file, record_no, price FROM raw_parsed WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0"""

FILTER_VALID_STATUSES_SQL = f"""WITH {_RAW_PARSED}
SELECT source_file, record_no, purchase_status FROM raw_parsed
WHERE purchase_status IN ('pending', 'completed', 'failed')"""

FILTER_CONSISTENT_RECORDS_SQL = f"""WITH {_RAW_PARSED}
SELECT source_file, record_no FROM raw_parsed
WHERE login_time < logout_time AND account_created <= account_updated
  AND price IS NOT NULL AND NOT isnan(price) AND price > 0"""

COERCE_TIMESTAMPS_SQL = f"""WITH {_RAW_PARSED}
SELECT source_file, record_no, login_time, logout_time, account_created, account_updated, account_deleted
FROM raw_parsed"""

_FIRST = f"""first_rows AS (
  SELECT *, row_number() OVER (PARTITION BY {_trim('email')} ORDER BY source_file, record_no) = 1 AS is_first
  FROM activity_raw)"""

_TRIMMED_REST = ", ".join(
    f"{_trim(c)} AS {c}" if c not in RAW_TYPED else c for c in RAW_FIELDS if c not in ("email", "user_id")
)

DEDUP_FIRST_EMAIL_SQL = f"""WITH {_FIRST}
SELECT source_file, record_no, {_trim('email')} AS email, {_trim('user_id')} AS user_id, {_TRIMMED_REST}
FROM first_rows WHERE is_first"""

CLEANED_SQL = f"""WITH {_FIRST},
parsed AS ({_parsed_rows("(SELECT * FROM first_rows WHERE is_first)")})
SELECT * FROM parsed WHERE {_VALID}"""

REJECTED_ROWS_SQL = f"""WITH {_FIRST},
parsed AS ({_parsed_rows('first_rows', 'source_file, record_no, is_first,')})
SELECT source_file, record_no,
       CASE WHEN NOT is_first THEN 'duplicate_email'
            WHEN NOT coalesce(login_time IS NOT NULL AND logout_time IS NOT NULL AND login_time <= logout_time, false)
              THEN 'invalid_session'
            WHEN NOT coalesce(price IS NOT NULL AND NOT isnan(price) AND price > 0, false) THEN 'invalid_price'
            WHEN NOT coalesce(purchase_status IN ('pending', 'completed', 'failed'), false) THEN 'invalid_status'
       END AS reason
FROM parsed
WHERE NOT is_first OR NOT coalesce({_VALID}, false)"""

CLEANING_METRICS_SQL = f"""WITH {_RAW_PARSED}
SELECT count(*) AS initial_records,
       count(*) - count(DISTINCT email) - max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS duplicate_emails_removed,
       count(*) FILTER (WHERE NOT coalesce(login_time IS NOT NULL AND logout_time IS NOT NULL
                                           AND login_time <= logout_time, false)) AS invalid_sessions_removed,
       count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND price <= 0) AS invalid_prices_removed,
       count(*) FILTER (WHERE NOT coalesce(purchase_status IN ('pending', 'completed', 'failed'), false))
         AS invalid_status_removed
FROM raw_parsed"""

DEVICE_TYPE_COUNTS_SQL = f"""WITH cleaned AS ({CLEANED_SQL})
SELECT device_type, count(*) AS rows FROM cleaned WHERE device_type IS NOT NULL
GROUP BY device_type ORDER BY rows DESC, device_type"""

BATCH_SUMMARY_SQL = f"""SELECT batch_no, max(loaded_at) AS loaded_at, count(*) AS rows,
       count(*) FILTER (WHERE TRY_CAST(is_active AS INTEGER) = 1) AS active_rows,
       CASE WHEN count(*) FILTER (WHERE p IS NOT NULL AND NOT isnan(p) AND p > 0) > 0 THEN
         CAST(sum(CASE WHEN p IS NOT NULL AND NOT isnan(p) AND p > 0 THEN {_cents('p')} END) AS DOUBLE)
         / CAST(count(*) FILTER (WHERE p IS NOT NULL AND NOT isnan(p) AND p > 0) * 100 AS DOUBLE) END AS avg_price
FROM (SELECT *, {_price('price')} AS p FROM activity_batches) GROUP BY batch_no ORDER BY batch_no"""

SOURCE_FRESHNESS_SQL = f"""SELECT max_loaded_at,
       CAST(date_diff('microsecond', max_loaded_at, TIMESTAMP '2025-01-01 00:00:00') AS DOUBLE) / 3.6e9 AS age_hours
FROM (SELECT max({_ts('account_updated')}) AS max_loaded_at FROM activity_raw)"""

USER_PROFILE_CONFLICTS_SQL = _with(
    """SELECT user_id, count(*) AS sessions, count(DISTINCT first_name) AS first_names,
       count(DISTINCT last_name) AS last_names, count(DISTINCT email) AS emails, count(DISTINCT state) AS states,
       count(DISTINCT job_title) AS job_titles
FROM validated WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(DISTINCT first_name) > 1 OR count(DISTINCT last_name) > 1 OR count(DISTINCT email) > 1
    OR count(DISTINCT state) > 1 OR count(DISTINCT job_title) > 1"""
)

TOP_USER_AGENTS_SQL = _with(
    f"""SELECT user_agent, sessions, {_families('user_agent')}
FROM (SELECT user_agent, count(*) AS sessions FROM validated WHERE user_agent IS NOT NULL
      GROUP BY user_agent ORDER BY sessions DESC, user_agent LIMIT 20)"""
)

_DECLARED = [
    ("date_of_birth", _date),
    ("login_time", _ts),
    ("logout_time", _ts),
    ("account_created", _ts),
    ("account_updated", _ts),
    ("account_deleted", _ts),
    ("price", _price),
]

RAW_TYPE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS non_null,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {parser(c)} IS NULL) AS failures,
       CASE WHEN count({c}) > 0 THEN CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {parser(c)} IS NULL) AS DOUBLE)
            / CAST(count({c}) AS DOUBLE) END AS fail_rate
FROM activity_raw"""
    for c, parser in _DECLARED
)

FEED_LAG_STATS_SQL = f"""SELECT stream_partition, count(*) AS messages, count(DISTINCT payload) AS distinct_payloads,
       count(*) FILTER (WHERE date_diff('microsecond', lo, received_at) > 3600000000) AS late_over_1h,
       max(CAST(date_diff('microsecond', lo, received_at) AS DOUBLE)) / 3.6e9 AS max_lag_hours
FROM (SELECT stream_partition, payload, received_at,
             {_ts("json_extract_string(CASE WHEN json_valid(payload) THEN payload END, '$.logout_time')")} AS lo
      FROM api_feed)
GROUP BY stream_partition"""


# ---------------------------------------------------------------------------
# Incremental loads, stated without iteration: a batch's watermark is the
# greatest login among the initial rows and all earlier batches.

_KEYED = f"""
k0 AS (SELECT 0 AS batch_no, * FROM ({_parsed_rows('activity_raw')}) WHERE {_VALID}),
kb AS (SELECT * FROM ({_parsed_rows('activity_batches', 'batch_no,')}) WHERE {_VALID}),
keyed AS (
  SELECT batch_no, user_id, product_name, login_time, logout_time, price, purchase_status, is_active,
         account_updated, {_key('user_id', 'login_time')} AS session_id,
         {_key('user_id', 'login_time', 'product_name')} AS transact_id
  FROM (SELECT * FROM k0 UNION ALL SELECT * FROM kb)),
marks AS (
  SELECT b.batch_no, (SELECT max(login_time) FROM keyed k WHERE k.batch_no < b.batch_no) AS watermark
  FROM (SELECT DISTINCT batch_no FROM keyed WHERE batch_no > 0) b)"""

_WINNER = (
    "account_updated DESC NULLS LAST, transact_id DESC NULLS LAST, price DESC NULLS LAST, "
    "logout_time DESC NULLS LAST, purchase_status DESC NULLS LAST, is_active DESC NULLS LAST"
)


def _final_target(applied_filter: str) -> str:
    return f"""WITH {_KEYED},
applied AS (
  SELECT k.* FROM keyed k LEFT JOIN marks m ON k.batch_no = m.batch_no
  WHERE k.batch_no = 0 OR ({applied_filter})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY batch_no DESC, {_WINNER}) AS rn FROM applied)
SELECT session_id, user_id, login_time, logout_time, product_name, price, purchase_status, account_updated,
       is_active, CAST(batch_no AS INTEGER) AS loaded_batch
FROM ranked WHERE rn = 1"""


INCREMENTAL_SESSION_LOAD_SQL = _final_target("m.watermark IS NULL OR k.login_time > m.watermark")

UPSERT_SESSIONS_SQL = _final_target("true")

NEW_SINCE_WATERMARK_SQL = f"""WITH {_KEYED}
SELECT CAST(k.batch_no AS INTEGER) AS batch_no, k.session_id, k.login_time, k.purchase_status, m.watermark
FROM keyed k JOIN marks m ON k.batch_no = m.batch_no
WHERE m.watermark IS NULL OR k.login_time > m.watermark"""

LATE_ARRIVALS_SQL = f"""WITH {_KEYED},
first_seen AS (SELECT session_id, min(batch_no) AS first_b FROM keyed GROUP BY session_id),
rows AS (
  SELECT k.batch_no, k.login_time, m.watermark, f.first_b,
         m.watermark IS NOT NULL AND k.login_time <= m.watermark AS rejected
  FROM keyed k JOIN marks m ON k.batch_no = m.batch_no JOIN first_seen f ON k.session_id = f.session_id)
SELECT CAST(batch_no AS INTEGER) AS batch_no, count(*) AS valid_rows, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE rejected AND login_time = watermark) AS at_watermark,
       count(*) FILTER (WHERE rejected AND first_b < batch_no) AS resent,
       max(CASE WHEN rejected THEN CAST(date_diff('microsecond', login_time, watermark) AS DOUBLE) / 3.6e9 END)
         AS max_lateness_hours
FROM rows GROUP BY batch_no ORDER BY batch_no"""

BATCH_STATUS_CHANGES_SQL = f"""WITH {_KEYED},
versions AS (
  SELECT session_id, batch_no, purchase_status FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, batch_no ORDER BY {_WINNER}) AS rn FROM keyed)
  WHERE rn = 1),
chained AS (
  SELECT session_id, batch_no, purchase_status AS new_status,
         lag(purchase_status) OVER (PARTITION BY session_id ORDER BY batch_no) AS old_status,
         lag(batch_no) OVER (PARTITION BY session_id ORDER BY batch_no) AS prev_b
  FROM versions)
SELECT session_id, CAST(batch_no AS INTEGER) AS batch_no, old_status, new_status FROM chained
WHERE prev_b IS NOT NULL AND old_status IS DISTINCT FROM new_status"""


# ---------------------------------------------------------------------------
# The activity feed: payload fields by exact key, first arrival per session.


def _json_field(f: str) -> str:
    return f"json_extract_string(CASE WHEN is_object THEN payload END, '$.{f}')"


_FEED_FIELDS = ", ".join(
    (
        f"TRY_CAST({_json_field(f)} AS INTEGER) AS {f}"
        if f == "is_active"
        else f"TRY_CAST({_json_field(f)} AS DOUBLE) AS {f}"
        if f == "session_duration_minutes"
        else f"{_json_field(f)} AS {f}"
    )
    for f in RAW_FIELDS
)

_FEED = f"""
feed_obj AS (
  SELECT *, coalesce(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT',
                     false) AS is_object
  FROM api_feed),
feed_fields AS (SELECT feed_offset, stream_partition, received_at, payload, is_object, {_FEED_FIELDS} FROM feed_obj),
feed_parsed AS ({_parsed_rows('feed_fields', 'feed_offset, stream_partition, received_at, payload, is_object,')}),
feed_checked AS (
  SELECT *, CASE WHEN NOT is_object THEN 'malformed'
                 WHEN NOT coalesce(login_time IS NOT NULL AND logout_time IS NOT NULL AND login_time <= logout_time,
                                   false) THEN 'invalid_session'
                 WHEN NOT coalesce(price IS NOT NULL AND NOT isnan(price) AND price > 0, false) THEN 'invalid_price'
                 WHEN NOT coalesce(purchase_status IN ('pending', 'completed', 'failed'), false)
                   THEN 'invalid_status' END AS reason
  FROM feed_parsed),
feed_sessions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, login_time ORDER BY received_at, feed_offset) AS rn
    FROM feed_checked WHERE reason IS NULL)
  WHERE rn = 1)"""

FEED_QUARANTINE_SQL = f"""WITH {_FEED}
SELECT feed_offset, reason FROM feed_checked WHERE reason IS NOT NULL"""

_INGEST_LEAD = (
    "feed_offset, user_id, transact_id, email, login_time, logout_time, session_duration_minutes, product_name, "
    "price, purchase_status, is_active, device_type, os, browser"
)

STREAM_FEED_INGEST_SQL = f"""WITH {_FEED}
SELECT {_INGEST_LEAD}, first_name, last_name, date_of_birth, address, state, country, company, job_title,
       ip_address, account_created, account_updated, account_deleted, user_agent
FROM feed_sessions"""

STREAM_HOURLY_ENGAGEMENT_SQL = f"""WITH {_FEED}
SELECT date_trunc('hour', login_time) AS window_start, date_trunc('hour', login_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS sessions, count(DISTINCT user_id) AS users,
       {_mean_h(f"sum({_cents('session_duration_minutes')})", 'count(session_duration_minutes)')} AS avg_minutes,
       count(*) FILTER (WHERE purchase_status = 'completed') AS purchases,
       {_r2(f'coalesce(sum({_REV}), 0)')} AS revenue
FROM feed_sessions GROUP BY 1, 2"""

STREAM_PRODUCT_REVENUE_SQL = f"""WITH {_FEED}
SELECT product_name, count(*) AS total_views, count(*) FILTER (WHERE purchase_status = 'completed')
         AS completed_purchases,
       {_r2(f'coalesce(sum({_REV}), 0)')} AS total_revenue,
       {_pct("count(*) FILTER (WHERE purchase_status = 'completed')", 'count(*)')} AS conversion_rate
FROM feed_sessions GROUP BY product_name"""

STREAM_USER_SESSIONS_RUNNING_SQL = f"""WITH {_FEED}
SELECT user_id, count(*) AS visits, count(*) FILTER (WHERE session_duration_minutes > 5) AS engaged,
       count(*) FILTER (WHERE purchase_status = 'pending') AS cart_additions,
       count(*) FILTER (WHERE purchase_status = 'completed') AS purchases,
       {_r2(f'coalesce(sum({_REV}), 0)')} AS revenue, max(login_time) AS last_login
FROM feed_sessions GROUP BY user_id"""


# ---------------------------------------------------------------------------
# Pipeline runs: the rows they store and return.

ENRICHED_SQL = f"""WITH cleaned AS ({CLEANED_SQL}),
e AS (SELECT min(price) AS mn, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
             quantile_cont(price, 0.75) AS q75, max(price) AS mx FROM cleaned WHERE NOT isnan(price)),
clv AS (SELECT user_id, sum(CAST(price AS DECIMAL(38,9))) AS v FROM cleaned WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT c.user_id, c.transact_id, c.email, c.login_time, c.account_created, c.price, c.session_duration_minutes,
       strftime(c.account_created, '%Y-%m') AS cohort_date,
       coalesce(CAST(floor(date_diff('microsecond', c.account_created, c.login_time) / 86400000000.0) AS BIGINT), 0)
         AS user_age_days,
       CASE WHEN c.session_duration_minutes <= 0 THEN NULL WHEN c.session_duration_minutes <= 30 THEN 'Very Low'
            WHEN c.session_duration_minutes <= 60 THEN 'Low' WHEN c.session_duration_minutes <= 120 THEN 'Medium'
            WHEN c.session_duration_minutes > 120 THEN 'High' END AS engagement_level,
       CASE WHEN c.price IS NULL THEN NULL
            WHEN e.mn = e.q25 OR e.q25 = e.q50 OR e.q50 = e.q75 OR e.q75 = e.mx THEN 'Standard'
            WHEN c.price <= e.q25 THEN 'Budget' WHEN c.price <= e.q50 THEN 'Standard'
            WHEN c.price <= e.q75 THEN 'Premium' ELSE 'Luxury' END AS price_tier,
       CASE WHEN c.user_id IS NULL THEN 0.0 ELSE coalesce(CAST(clv.v AS DOUBLE), 0.0) END AS customer_lifetime_value,
       c.first_name, c.last_name, c.date_of_birth, c.address, c.state, c.country, c.company, c.job_title,
       c.ip_address, c.is_active, c.logout_time, c.account_updated, c.account_deleted, c.product_name,
       c.purchase_status, c.user_agent, c.device_type, c.os, c.browser
FROM cleaned c CROSS JOIN e LEFT JOIN clv ON c.user_id = clv.user_id"""

MATERIALIZE_DIMENSIONS_SQL = _with(
    """SELECT 'stage_activity' AS table_name, count(*) AS row_count FROM staged
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_platform', count(*) FROM dim_platform"""
)

PARTITIONED_WIDE_EXPORT_SQL = _with(
    """SELECT session_id, login_time, CAST(login_time AS DATE) AS login_day, user_id, product_name, price,
       purchase_status, transact_id, logout_time, session_duration_minutes, is_active, account_created,
       account_updated, account_deleted, ip_address, first_name, last_name, email, price_tier, device_type, os, browser
FROM wide"""
)


# ---------------------------------------------------------------------------
# Row-level features and profiles.

_TRIM_LEAD = [
    "source_file", "record_no", "user_id", "first_name", "last_name", "email", "state", "job_title", "price",
    "purchase_status", "product_name", "login_time", "is_active",
]

TRIM_STRINGS_SQL = "SELECT " + ", ".join(
    c if c in ("source_file", "record_no") or c in RAW_TYPED else f"{_trim(c)} AS {c}"
    for c in _TRIM_LEAD + [f for f in RAW_FIELDS if f not in _TRIM_LEAD]
) + " FROM activity_raw"

ADD_COHORT_SQL = _with("SELECT source_file, record_no, strftime(account_created, '%Y-%m') AS cohort_date FROM validated")

ADD_USER_AGE_SQL = _with(
    """SELECT source_file, record_no,
       coalesce(CAST(floor(date_diff('microsecond', account_created, login_time) / 86400000000.0) AS BIGINT), 0)
         AS user_age_days
FROM validated"""
)

ADD_ENGAGEMENT_LEVEL_SQL = _with(
    """SELECT source_file, record_no,
       CASE WHEN session_duration_minutes <= 0 THEN NULL WHEN session_duration_minutes <= 30 THEN 'Very Low'
            WHEN session_duration_minutes <= 60 THEN 'Low' WHEN session_duration_minutes <= 120 THEN 'Medium'
            WHEN session_duration_minutes > 120 THEN 'High' END AS engagement_level
FROM validated"""
)

ADD_PRICE_QUARTILE_SQL = _with(
    """, e AS (SELECT min(price) AS mn, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
                 quantile_cont(price, 0.75) AS q75, max(price) AS mx FROM validated WHERE NOT isnan(price))
SELECT v.source_file, v.record_no,
       CASE WHEN v.price IS NULL THEN NULL
            WHEN e.mn = e.q25 OR e.q25 = e.q50 OR e.q50 = e.q75 OR e.q75 = e.mx THEN 'Standard'
            WHEN v.price <= e.q25 THEN 'Budget' WHEN v.price <= e.q50 THEN 'Standard'
            WHEN v.price <= e.q75 THEN 'Premium' ELSE 'Luxury' END AS price_tier
FROM validated v CROSS JOIN e"""
)

ADD_LIFETIME_VALUE_SQL = _with(
    """, clv AS (SELECT user_id, sum(CAST(price AS DECIMAL(38,9))) AS v FROM validated WHERE user_id IS NOT NULL
             GROUP BY user_id)
SELECT v.source_file, v.record_no, v.user_id,
       CASE WHEN v.user_id IS NULL THEN 0.0 ELSE coalesce(CAST(clv.v AS DOUBLE), 0.0) END AS customer_lifetime_value
FROM validated v LEFT JOIN clv ON v.user_id = clv.user_id"""
)

_CLEAN_COLS = [
    "user_id", "transact_id", "first_name", "last_name", "email", "date_of_birth", "address", "state", "country",
    "company", "job_title", "ip_address", "is_active", "login_time", "logout_time", "account_created",
    "account_updated", "account_deleted", "session_duration_minutes", "product_name", "price", "purchase_status",
    "user_agent", "device_type", "os", "browser",
]

NULL_PROFILE_SQL = f"""WITH cleaned AS ({CLEANED_SQL}), n AS (SELECT count(*) AS rows FROM cleaned)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM cleaned WHERE {c} IS NULL) AS null_count, "
    f"{_pct(f'(SELECT count(*) FROM cleaned WHERE {c} IS NULL)', '(SELECT rows FROM n)')} AS null_percentage"
    for c in _CLEAN_COLS
)


def _numeric(c: str) -> str:
    h = _cents(c)
    return f"""SELECT '{c}' AS column_name, count({c}) AS count,
       CAST(sum({h}) AS DOUBLE) / CAST(count({c}) * 100 AS DOUBLE) AS mean,
       CASE WHEN count({c}) > 1 THEN sqrt(CAST(CAST(count({c}) AS HUGEINT) * sum(CAST({h} AS HUGEINT) * {h})
            - CAST(sum({h}) AS HUGEINT) * sum({h}) AS DOUBLE)
            / CAST(count({c}) * (count({c}) - 1) * 10000 AS DOUBLE)) END AS std,
       min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, max({c}) AS max
FROM cleaned"""


NUMERIC_PROFILE_SQL = (
    f"WITH cleaned AS ({CLEANED_SQL}) "
    + _numeric("price")
    + " UNION ALL "
    + _numeric("session_duration_minutes")
)

_PLATFORM_CHURN = f"""platform AS (
  SELECT device_type, os, browser, total_users, churned_users FROM (
    SELECT device_type, os, browser, count(*) AS total_users, count(*) FILTER (WHERE is_active = 'no') AS churned_users
    FROM wide GROUP BY device_type, os, browser) WHERE total_users > 5)"""

PLATFORM_ROLLUP_SQL = _with(
    f""", {_PLATFORM_CHURN}
SELECT CASE grouping(device_type, os, browser) WHEN 0 THEN 'leaf' WHEN 1 THEN 'device_os' WHEN 3 THEN 'device'
            ELSE 'all' END AS level,
       device_type, os, browser, CAST(sum(total_users) AS BIGINT) AS total_users,
       CAST(sum(churned_users) AS BIGINT) AS churned_users,
       {_pct('sum(churned_users)', 'sum(total_users)')} AS churn_rate
FROM platform GROUP BY ROLLUP (device_type, os, browser)"""
)


COHORT_RETENTION_SQL = _with(
    """, months AS (
  SELECT user_id, date_trunc('month', CAST(login_time AS DATE)) AS m, min(account_created) AS created
  FROM validated WHERE user_id IS NOT NULL GROUP BY user_id, 2),
cohorts AS (
  SELECT user_id, date_trunc('month', CAST(min(created) AS DATE)) AS c FROM months GROUP BY user_id
  HAVING min(created) IS NOT NULL),
sizes AS (SELECT c, count(*) AS cohort_users FROM cohorts GROUP BY c),
active AS (
  SELECT co.c, CAST(date_diff('month', co.c, mo.m) AS INTEGER) AS months_since, count(*) AS active_users
  FROM months mo JOIN cohorts co ON mo.user_id = co.user_id GROUP BY 1, 2)
SELECT strftime(a.c, '%Y-%m') AS cohort_date, a.months_since, a.active_users, s.cohort_users,
       """ + _pct("a.active_users", "s.cohort_users") + """ AS retention_rate
FROM active a JOIN sizes s ON a.c = s.c"""
)


REVENUE_BY_STATE_SQL = _with(
    f"""SELECT u.state, strftime(w.login_time, '%Y-%m') AS login_month, count(*) AS sessions,
       count(*) FILTER (WHERE w.purchase_status = 'completed') AS completed_purchases,
       {_r2(f"coalesce(sum(CASE WHEN w.purchase_status = 'completed' THEN {_cents('w.price')} ELSE 0 END), 0)")} AS revenue,
       {_pct("count(*) FILTER (WHERE w.purchase_status = 'completed')", 'count(*)')} AS conversion_rate,
       count(DISTINCT w.user_id) AS active_users
FROM wide w JOIN dim_user u ON w.user_id = u.user_id
GROUP BY 1, 2"""
)


ACCOUNT_SURVIVAL_SQL = _with(
    """, accounts AS (
  SELECT min(account_created) AS start, bool_or(is_active = 'no') AS closed, max(account_deleted) FILTER (WHERE is_active = 'no') AS deleted
  FROM validated GROUP BY user_id HAVING count(is_active) > 0),
ends AS (
  SELECT start, closed AND NOT coalesce(deleted > TIMESTAMP '2025-01-01', false) AS closed, deleted FROM accounts),
lasted AS (
  SELECT CAST(date_trunc('month', start) AS DATE) AS cohort_month, closed,
         date_diff('day', CAST(start AS DATE), CAST(CASE WHEN closed THEN deleted ELSE TIMESTAMP '2025-01-01' END AS DATE)) AS days
  FROM ends),
known AS (SELECT * FROM lasted WHERE days >= 0),
points AS (SELECT DISTINCT cohort_month, days FROM known WHERE closed UNION SELECT DISTINCT cohort_month, 0 FROM known),
counted AS (
  SELECT p.cohort_month, p.days, count(*) FILTER (WHERE k.days >= p.days) AS at_risk,
         count(*) FILTER (WHERE k.closed AND k.days = p.days) AS closed
  FROM points p JOIN known k ON k.cohort_month = p.cohort_month GROUP BY 1, 2)
SELECT cohort_month, CAST(days AS INTEGER) AS days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY cohort_month ORDER BY days) AS survival
FROM counted"""
)

# The state of every month after every delivery is computed afresh.
REVENUE_RESTATEMENTS_SQL = f"""WITH {_KEYED},
numbers AS (SELECT DISTINCT batch_no FROM keyed WHERE batch_no > 0),
targets AS (
  SELECT n.batch_no, n.side, k.session_id, CAST(date_trunc('month', k.login_time) AS DATE) AS login_month,
         CASE WHEN purchase_status = 'completed' THEN CAST(price AS DECIMAL(30, 6)) ELSE 0 END AS revenue
  FROM (SELECT batch_no, 'after' AS side, batch_no AS upto FROM numbers
        UNION ALL SELECT batch_no, 'before', batch_no - 1 FROM numbers) n
  JOIN keyed k ON k.batch_no <= n.upto
  QUALIFY row_number() OVER (PARTITION BY n.batch_no, n.side, session_id ORDER BY k.batch_no DESC, {_WINNER}) = 1),
compared AS (
  SELECT batch_no, login_month, session_id, max(revenue) FILTER (WHERE side = 'before') AS old, max(revenue) FILTER (WHERE side = 'after') AS new
  FROM targets GROUP BY ALL)
SELECT login_month, CAST(batch_no AS INTEGER) AS batch_no, CAST(round(coalesce(sum(old), 0), 2) AS DOUBLE) AS revenue_before,
       count(*) FILTER (WHERE old IS NULL) AS new_sessions,
       CAST(round(coalesce(sum(new) FILTER (WHERE old IS NULL), 0), 2) AS DOUBLE) AS new_revenue,
       count(*) FILTER (WHERE old <> new) AS changed_sessions,
       CAST(round(coalesce(sum(new - old) FILTER (WHERE old <> new), 0), 2) AS DOUBLE) AS correction,
       CAST(round(sum(new), 2) AS DOUBLE) AS revenue_after
FROM compared GROUP BY 1, 2 HAVING count(*) FILTER (WHERE old IS NULL OR old <> new) > 0"""


def _text_drift(field: str) -> str:
    value = _trim(f"CAST({field} AS VARCHAR)")
    return f"""SELECT b.batch_no, '{field}' AS field,
  (SELECT sum(abs(coalesce(d.share, 0) - coalesce(i.share, 0))) / 2
   FROM (SELECT {value} AS v, count(*) / sum(count(*)) OVER () AS share FROM activity_batches x WHERE x.batch_no = b.batch_no GROUP BY 1) d
   FULL JOIN (SELECT {value} AS v, count(*) / sum(count(*)) OVER () AS share FROM activity_raw GROUP BY 1) i
   ON d.v IS NOT DISTINCT FROM i.v) AS drift,
  (SELECT avg(CASE WHEN {value} IS NULL THEN 1 ELSE 0 END) FROM activity_batches x WHERE x.batch_no = b.batch_no) AS missing_share,
  (SELECT avg(CASE WHEN {value} IS NULL THEN 1 ELSE 0 END) FROM activity_raw) AS baseline_missing_share
FROM (SELECT DISTINCT batch_no FROM activity_batches) b"""


def _number_drift(field: str) -> str:
    number = _price(field) if field == "price" else field
    return f"""SELECT * FROM (
WITH seen AS (
  SELECT batch_no, {number} AS x FROM activity_batches UNION ALL SELECT NULL, {number} FROM activity_raw),
clean AS (SELECT batch_no, CASE WHEN NOT isnan(x) THEN x END AS x FROM seen),
steps AS (
  SELECT b.batch_no, c.x, sum(CASE WHEN c.batch_no IS NOT NULL THEN 1 ELSE 0 END) AS d, sum(CASE WHEN c.batch_no IS NULL THEN 1 ELSE 0 END) AS i
  FROM (SELECT DISTINCT batch_no FROM activity_batches) b JOIN clean c ON c.batch_no IS NULL OR c.batch_no = b.batch_no
  WHERE c.x IS NOT NULL GROUP BY 1, 2),
shares AS (
  SELECT batch_no, sum(d) OVER w / nullif(sum(d) OVER (PARTITION BY batch_no), 0) - sum(i) OVER w / nullif(sum(i) OVER (PARTITION BY batch_no), 0) AS gap
  FROM steps WINDOW w AS (PARTITION BY batch_no ORDER BY x)),
drifts AS (SELECT batch_no, max(abs(gap)) AS drift FROM shares GROUP BY 1),
gone AS (SELECT batch_no, avg(CASE WHEN x IS NULL THEN 1 ELSE 0 END) AS share FROM clean GROUP BY 1)
SELECT g.batch_no, '{field}' AS field, drift, g.share AS missing_share, (SELECT share FROM gone WHERE batch_no IS NULL) AS baseline_missing_share
FROM gone g LEFT JOIN drifts USING (batch_no) WHERE g.batch_no IS NOT NULL)"""


DELIVERY_DRIFT_SQL = " UNION ALL ".join(
    [_text_drift(f) for f in ("state", "country", "job_title", "product_name", "purchase_status", "is_active")]
    + [_number_drift(f) for f in ("price", "session_duration_minutes")]
)


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every job SQL can state."""
    return {
        "add_transaction_id": ADD_TRANSACTION_ID_SQL,
        "dedup_first_email": DEDUP_FIRST_EMAIL_SQL,
        "parse_user_agent": PARSE_USER_AGENT_SQL,
        "filter_valid_sessions": FILTER_VALID_SESSIONS_SQL,
        "filter_valid_prices": FILTER_VALID_PRICES_SQL,
        "filter_valid_statuses": FILTER_VALID_STATUSES_SQL,
        "filter_consistent_records": FILTER_CONSISTENT_RECORDS_SQL,
        "coerce_timestamps": COERCE_TIMESTAMPS_SQL,
        "rejected_rows": REJECTED_ROWS_SQL,
        "validate_sessions": VALIDATE_SESSIONS_SQL,
        "stage_activity": STAGE_ACTIVITY_SQL,
        "dim_user": DIM_USER_SQL,
        "dim_product": DIM_PRODUCT_SQL,
        "dim_platform": DIM_PLATFORM_SQL,
        "wide_activity": WIDE_ACTIVITY_SQL,
        "fact_activity": FACT_ACTIVITY_SQL,
        "join_diagnostics": JOIN_DIAGNOSTICS_SQL,
        "lifecycle_report": LIFECYCLE_REPORT_SQL,
        "purchase_report": PURCHASE_REPORT_SQL,
        "demographics_report": DEMOGRAPHICS_REPORT_SQL,
        "business_report": BUSINESS_REPORT_SQL,
        "engagement_report": ENGAGEMENT_REPORT_SQL,
        "churn_by_cohort": CHURN_BY_COHORT_SQL,
        "churn_by_price_band": CHURN_BY_PRICE_BAND_SQL,
        "session_report": SESSION_REPORT_SQL,
        "user_funnel_stages": USER_FUNNEL_STAGES_SQL,
        "funnel_overall": FUNNEL_OVERALL_SQL,
        "funnel_by_product": FUNNEL_BY_PRODUCT_SQL,
        "churn_by_platform": CHURN_BY_PLATFORM_SQL,
        "churn_by_engagement": CHURN_BY_ENGAGEMENT_SQL,
        "churn_by_status": CHURN_BY_STATUS_SQL,
        "daily_activity": DAILY_ACTIVITY_SQL,
        "duplicate_session_ids": DUPLICATE_SESSION_IDS_SQL,
        "data_tests": DATA_TESTS_SQL,
        "product_tier_revenue": PRODUCT_TIER_REVENUE_SQL,
        "clv_by_cohort": CLV_BY_COHORT_SQL,
        "cleaning_metrics": CLEANING_METRICS_SQL,
        "device_type_counts": DEVICE_TYPE_COUNTS_SQL,
        "batch_summary": BATCH_SUMMARY_SQL,
        "source_freshness": SOURCE_FRESHNESS_SQL,
        "user_profile_conflicts": USER_PROFILE_CONFLICTS_SQL,
        "top_user_agents": TOP_USER_AGENTS_SQL,
        "raw_type_violations": RAW_TYPE_VIOLATIONS_SQL,
        "incremental_session_load": INCREMENTAL_SESSION_LOAD_SQL,
        "upsert_sessions": UPSERT_SESSIONS_SQL,
        "new_since_watermark": NEW_SINCE_WATERMARK_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "batch_status_changes": BATCH_STATUS_CHANGES_SQL,
        "feed_quarantine": FEED_QUARANTINE_SQL,
        "feed_lag_stats": FEED_LAG_STATS_SQL,
        "stream_feed_ingest": STREAM_FEED_INGEST_SQL,
        "stream_hourly_engagement": STREAM_HOURLY_ENGAGEMENT_SQL,
        "stream_product_revenue": STREAM_PRODUCT_REVENUE_SQL,
        "stream_user_sessions_running": STREAM_USER_SESSIONS_RUNNING_SQL,
        "prepare_activity": CLEANED_SQL,
        "enrich_and_publish": ENRICHED_SQL,
        "materialize_dimensions": MATERIALIZE_DIMENSIONS_SQL,
        "build_activity_model": WIDE_ACTIVITY_SQL,
        "activity_end_to_end": WIDE_ACTIVITY_SQL,
        "partitioned_wide_export": PARTITIONED_WIDE_EXPORT_SQL,
        "trim_strings": TRIM_STRINGS_SQL,
        "add_cohort": ADD_COHORT_SQL,
        "add_user_age": ADD_USER_AGE_SQL,
        "add_engagement_level": ADD_ENGAGEMENT_LEVEL_SQL,
        "add_price_quartile": ADD_PRICE_QUARTILE_SQL,
        "add_lifetime_value": ADD_LIFETIME_VALUE_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "numeric_profile": NUMERIC_PROFILE_SQL,
        "platform_rollup": PLATFORM_ROLLUP_SQL,
        "cohort_retention": COHORT_RETENTION_SQL,
        "revenue_by_state": REVENUE_BY_STATE_SQL,
        "account_survival": ACCOUNT_SURVIVAL_SQL,
        "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
        "delivery_drift": DELIVERY_DRIFT_SQL,
    }
