"""Safe parsing of the text columns of the activity export.

Every parser trims the value first, checks its shape with a pattern and only
then casts with ``try_cast``, so malformed text becomes NULL instead of an
error under ANSI mode, and forms Spark would otherwise accept (a bare date, a
zone suffix, a one-digit month) are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionkit.functions.text import quote_name, strip_ws, strip_ws_sql

# ISO date-time: yyyy-MM-dd, 'T' or space, HH:mm:ss, optional fraction of up to six digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# ISO calendar date.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Plain decimal number: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The purchase statuses a session may carry, lower case.
VALID_STATUSES = ("pending", "completed", "failed")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _text(col: Column | str, trim: bool) -> Column:
    c = _c(col).cast("string")
    return strip_ws(c) if trim else c


def _text_sql(name: str, trim: bool) -> str:
    t = f"CAST({quote_name(name)} AS STRING)"
    return strip_ws_sql(t) if trim else t


def _sql_pattern(p: str) -> str:
    return "'" + p.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_timestamp(col: Column | str, trim: bool = True) -> Column:
    """Trimmed ISO date-time text to ``timestamp_ntz``; anything that does not
    have the ISO shape or is not a real calendar instant becomes NULL.
    Already-typed timestamps pass through. ``trim=False`` skips trimming for
    values that are already trimmed."""
    if isinstance(col, str):
        t = _text_sql(col, trim)
        return F.expr(f"CASE WHEN {t} RLIKE {_sql_pattern(TIMESTAMP_PATTERN)} THEN try_cast({t} AS TIMESTAMP_NTZ) END")
    s = _text(col, trim)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def parse_date(col: Column | str, trim: bool = True) -> Column:
    """Trimmed ``yyyy-MM-dd`` text to ``date``; other text becomes NULL."""
    if isinstance(col, str):
        t = _text_sql(col, trim)
        return F.expr(f"CASE WHEN {t} RLIKE {_sql_pattern(DATE_PATTERN)} THEN try_cast({t} AS DATE) END")
    s = _text(col, trim)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def parse_price(col: Column | str, trim: bool = True) -> Column:
    """Trimmed price text to double. ``NaN`` gives NaN; thousands separators,
    currency signs and other text give NULL."""
    if isinstance(col, str):
        t = _text_sql(col, trim)
        return F.expr(
            f"CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN {t} RLIKE {_sql_pattern(DECIMAL_PATTERN)} THEN try_cast({t} AS DOUBLE) END"
        )
    s = _text(col, trim)
    return (
        F.when(s == F.lit("NaN"), F.lit(float("nan")))
        .when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    )


def normalize_status(col: Column | str) -> Column:
    """Trimmed, lower-cased purchase status."""
    return F.lower(strip_ws(_c(col)))


def is_positive_price(price: Column) -> Column:
    """True for a parsed price that is not NULL, not NaN and above zero."""
    return price.isNotNull() & ~F.isnan(price) & (price > 0)
