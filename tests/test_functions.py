"""Column expressions on hand-made edge values."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from sessionkit.functions import bands, clock, keys, measures, parsing, text, user_agent


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strip_ws_removes_unicode_whitespace(spark):
    df = one_col(spark, ["\t a b \n", " x　", "   ", None, "a\nb"])
    got = [r[0] for r in df.select(text.strip_ws("v")).collect()]
    assert got == ["a b", "x", "", None, "a\nb"]


def test_parse_timestamp_forms(spark):
    values = [
        "2024-01-02 03:04:05",
        "2024-01-02T03:04:05.123456",
        " 2024-01-02T03:04:05 ",
        "2023-02-30 00:00:00",
        "0000-00-00 00:00:00",
        "31/12/2023 25:61",
        "N/A",
        "",
        "2024-01-02",
        "2024-01-02 03:04:05.1234567",
        None,
    ]
    got = [r[0] for r in one_col(spark, values).select(parsing.parse_timestamp("v")).collect()]
    assert got[0] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[1] == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert got[2] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[3:] == [None] * 8


def test_parse_price_forms(spark):
    values = ["0", "-1", "junk", "NaN", " 12.5 ", "1,234.00", "$99.00", "", "499.99", None, "+3", "12.", ".5", "1e3"]
    got = [r[0] for r in one_col(spark, values).select(parsing.parse_price("v")).collect()]
    assert got[10:] == [3.0, None, None, None]
    assert got[0] == 0.0 and got[1] == -1.0 and got[2] is None
    assert got[3] != got[3]  # NaN
    assert got[4] == 12.5 and got[5] is None and got[6] is None and got[7] is None
    assert got[8] == 499.99 and got[9] is None


def test_transaction_id(spark):
    df = spark.createDataFrame([(" u1", "2024-01-02 03:04:05.5"), ("u2", None), ("u3", "bad")], "u string, t string")
    got = [r[0] for r in df.select(keys.transaction_id("u", "t")).collect()]
    assert got == ["txn_ u1_20240102030405", None, None]


def test_surrogate_key_matches_md5_of_joined_text(spark):
    df = spark.createDataFrame(
        [("u1", dt.datetime(2024, 1, 1, 10, 0, 0, 120000)), (None, dt.datetime(2024, 1, 1, 10, 0))],
        "u string, t timestamp_ntz",
    )
    got = [r[0] for r in df.select(keys.surrogate_key("u", "t")).collect()]
    want = [
        hashlib.md5(b"u1-2024-01-01 10:00:00.12").hexdigest(),
        hashlib.md5(f"{keys.NULL_KEY_PART}-2024-01-01 10:00:00".encode()).hexdigest(),
    ]
    assert got == want


def test_half_up_rounding_is_exact(spark):
    # 1.005 as a double is below the tie; in hundredths it is exact.
    df = spark.createDataFrame([(201, 2), (-201, 2), (1, 3), (2, 3), (5, 0)], "s long, n long")
    got = [r[0] for r in df.select(measures.mean_2dp(F.col("s"), F.col("n"))).collect()]
    assert got == [1.01, -1.01, 0.0, 0.01, None]
    pct = [r[0] for r in df.select(measures.pct_2dp(F.lit(1), F.lit(3))).collect()]
    assert pct[0] == 33.33


def test_engagement_edges(spark):
    df = one_col(spark, [None, 0.0, 30.0, 30.01, 60.0, 120.0, 121.0, -5.0], "double")
    got = [r[0] for r in df.select(bands.engagement_level("v")).collect()]
    assert got == [None, None, "Very Low", "Low", "Low", "Medium", "High", None]


def test_price_bands_and_fixed_tier(spark):
    df = one_col(spark, [499.99, 500.0, 1000.0, 1000.5, 1001.0, 2500.0, None], "double")
    got = [r[0] for r in df.select(bands.price_band("v")).collect()]
    assert got == [
        "Low (<$500)",
        "Medium ($500-$1000)",
        "Medium ($500-$1000)",
        "Premium (>$2500)",
        "High ($1001-$2500)",
        "High ($1001-$2500)",
        "Premium (>$2500)",
    ]
    tiers = [r[0] for r in df.select(bands.fixed_price_tier("v")).collect()]
    assert tiers == ["Budget", "Standard", "Premium", "Premium", "Premium", "Luxury", "Luxury"]


def test_user_agent_families(spark):
    agents = [
        "Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) CriOS/120.0 Mobile/15E148 Safari/604.1",
        "Mozilla/5.0 (iPad; CPU OS 16_0 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) FxiOS/118.0 Mobile/15E148 Safari/605.1.15",
        "Mozilla/5.0 (Linux; Android 14; Tablet) Gecko/120.0 Firefox/120.0",
        "Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Mobile Safari/537.36",
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.0 Safari/605.1.15",
        "Mozilla/5.0 (Windows NT 10.0; Trident/7.0; rv:11.0) like Gecko",
        "Opera/9.80 (X11; Linux x86_64) Presto/2.12.388 Version/12.16",
        "",
        None,
    ]
    df = one_col(spark, agents)
    got = [
        tuple(r)
        for r in df.select(
            user_agent.device_family("v"), user_agent.os_family("v"), user_agent.browser_family("v")
        ).collect()
    ]
    assert got == [
        ("iPhone", "iOS", "Chrome Mobile iOS"),
        ("iPad", "iOS", "Firefox iOS"),
        ("Generic Tablet", "Android", "Firefox Mobile"),
        ("Generic Smartphone", "Android", "Chrome Mobile"),
        ("Mac", "Mac OS X", "Safari"),
        ("Desktop", "Windows", "IE"),
        ("Desktop", "Linux", "Opera"),
        ("Desktop", "Other", "Other"),
        ("Desktop", "Other", "Other"),
    ]


def test_times_that_clocks_skip_stay_as_they_are(spark):
    """On this day New York has no 02:30; values without a zone have."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        login = parsing.parse_timestamp("v")
        got = one_col(spark, ["2024-03-10T02:30:15.25", "1969-12-31 23:59:59.5", None]).select(
            keys.transaction_id(F.lit("u"), "v"),
            clock.as_wall_clock(clock.as_instant(login)).cast("string"),
            clock.hour_start(login).cast("string"),
            clock.micros_between(F.lit("2024-03-10 01:30:15").cast("timestamp_ntz"), login),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got[0]) == ("txn_u_20240310023015", "2024-03-10 02:30:15.25", "2024-03-10 02:00:00", 3_600_250_000)
    assert tuple(got[1])[:3] == ("txn_u_19691231235959", "1969-12-31 23:59:59.5", "1969-12-31 23:00:00")
    assert tuple(got[2]) == (None,) * 4
