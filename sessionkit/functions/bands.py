"""Banding rules: engagement by session length and the fixed price bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Session-length band edges in minutes, closed on the right:
# (0, 30] Very Low, (30, 60] Low, (60, 120] Medium, above 120 High.
ENGAGEMENT_EDGES = (30, 60, 120)
ENGAGEMENT_LABELS = ("Very Low", "Low", "Medium", "High")
# The same bands as labelled in the churn report.
ENGAGEMENT_REPORT_LABELS = (
    "Very Low (<30 mins)",
    "Low (30-60 mins)",
    "Medium (1-2 hours)",
    "High (>2 hours)",
)


def _engagement(minutes: Column, labels: tuple[str, str, str, str]) -> Column:
    a, b, c = ENGAGEMENT_EDGES
    return (
        F.when(minutes <= 0, F.lit(None).cast("string"))
        .when(minutes <= a, F.lit(labels[0]))
        .when(minutes <= b, F.lit(labels[1]))
        .when(minutes <= c, F.lit(labels[2]))
        .when(minutes > c, F.lit(labels[3]))
    )


def engagement_level(minutes: Column | str) -> Column:
    """Very Low / Low / Medium / High; NULL, zero or negative minutes give NULL."""
    return _engagement(_c(minutes), ENGAGEMENT_LABELS)


def engagement_band(minutes: Column | str) -> Column:
    """The churn report's labels for the same bands."""
    return _engagement(_c(minutes), ENGAGEMENT_REPORT_LABELS)


def fixed_price_tier(price: Column | str) -> Column:
    """Fixed tier of one price: below 500 Budget, below 1000 Standard, below
    2500 Premium, otherwise (NULL included) Luxury."""
    p = _c(price)
    return (
        F.when(p < 500, F.lit("Budget"))
        .when(p < 1000, F.lit("Standard"))
        .when(p < 2500, F.lit("Premium"))
        .otherwise(F.lit("Luxury"))
    )


def price_band(price: Column | str) -> Column:
    """Churn price bands: below 500 Low; 500 to 1000 Medium; 1001 to 2500
    High; everything else (the 1000-1001 gap and NULL included) Premium."""
    p = _c(price)
    return (
        F.when(p < 500, F.lit("Low (<$500)"))
        .when((p >= 500) & (p <= 1000), F.lit("Medium ($500-$1000)"))
        .when((p >= 1001) & (p <= 2500), F.lit("High ($1001-$2500)"))
        .otherwise(F.lit("Premium (>$2500)"))
    )
