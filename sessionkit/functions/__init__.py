"""Column expressions shared by every operator. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from sessionkit.functions.text import WHITESPACE, strip_ws
from sessionkit.functions.parsing import (
    parse_date,
    parse_price,
    parse_timestamp,
    normalize_status,
    VALID_STATUSES,
)
from sessionkit.functions.keys import NULL_KEY_PART, surrogate_key, transaction_id
from sessionkit.functions.measures import (
    half_up_div,
    mean_2dp,
    pct_2dp,
    round_2dp,
    total,
    total_2dp,
    total_mean_2dp,
)
from sessionkit.functions.user_agent import browser_family, device_family, os_family
from sessionkit.functions.bands import (
    engagement_level,
    engagement_band,
    fixed_price_tier,
    price_band,
)

__all__ = [
    "WHITESPACE",
    "strip_ws",
    "parse_date",
    "parse_price",
    "parse_timestamp",
    "normalize_status",
    "VALID_STATUSES",
    "NULL_KEY_PART",
    "surrogate_key",
    "transaction_id",
    "half_up_div",
    "mean_2dp",
    "pct_2dp",
    "round_2dp",
    "total",
    "total_2dp",
    "total_mean_2dp",
    "browser_family",
    "device_family",
    "os_family",
    "engagement_level",
    "engagement_band",
    "fixed_price_tier",
    "price_band",
]
