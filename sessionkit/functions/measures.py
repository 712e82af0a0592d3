"""Exact report arithmetic.

Report measures are rounded half-up to two decimals. Rounding a floating mean
or a decimal quotient can land on the wrong side of a tie (the double 1.005 is
below 1.005), so money and minutes are summed as exact decimals, and only the final measure is rounded, with exact
arithmetic: ``round_half_up(a / b) = floor((2|a| + b) / 2b)`` with the sign of
``a``. Only the final value is turned into a double, which is the double
nearest to the exact two-decimal result in every engine.

Decimals end somewhere, and price text may have any number of digits. So a
total is a struct of two sums: ``exact`` adds up all amounts below 10^15 to
twelve decimals, ``large`` the others as doubles, which have no fraction to lose.

Arguments are columns or SQL expressions (usually column names). Each helper
builds a single SQL expression, so a report's measures cost one call into the
JVM each rather than one per arithmetic node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = "DECIMAL(38,4)"
_WHOLE = "DECIMAL(38,0)"
_LARGE = 1e15


def _half_up_sql(num: str, den: str) -> str:
    n = f"CAST({num} AS {_D})"
    d = f"CAST({den} AS {_D})"
    doubled, whole = f"(2 * abs({n}) + {d})", f"(2 * {d})"
    quotient = f"CAST(({doubled} - {doubled} % {whole}) / {whole} AS {_WHOLE})"
    return f"(CASE WHEN {d} > 0 THEN CASE WHEN {n} < 0 THEN -{quotient} ELSE {quotient} END END)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def total(amount: Column | str) -> Column:
    """Aggregate: the total of an amount as (``exact``, ``large``). NULL and NaN do not count."""
    c = _c(amount).cast("double")
    exact = F.when(F.abs(c) < _LARGE, c).cast("decimal(28,12)")
    return F.struct(F.sum(exact).alias("exact"), F.sum(F.when((F.abs(c) >= _LARGE) & ~F.isnan(c), c)).alias("large"))


def total_of(totals: str) -> Column:
    """Aggregate: the total of a column of totals."""
    return F.struct(F.sum(f"{totals}.exact").alias("exact"), F.sum(f"{totals}.large").alias("large"))


def _with_large(exact: str, large: str) -> str:
    return f"CASE WHEN {exact} IS NOT NULL OR {large} IS NOT NULL THEN coalesce(CAST({exact} AS DOUBLE), 0D) + coalesce({large}, 0D) END"


def total_value(name: str) -> Column:
    """A total as a double, not rounded; NULL if it has no amounts."""
    return F.expr(_with_large(f"{name}.exact", f"{name}.large"))


def total_2dp(name: str) -> Column:
    """A total rounded half-up to two decimals, as double; NULL if it has no amounts."""
    return F.expr(_with_large(f"round({name}.exact, 2)", f"{name}.large"))


def total_mean_2dp(name: str, count: str) -> Column:
    """A total over a count, rounded half-up to two decimals; NULL when the
    count is 0. Digits of the total that cannot decide the rounding are cut."""
    hundredths = f"(CASE WHEN {name}.exact < 0 THEN -1 ELSE 1 END * CAST(floor(abs({name}.exact), 6) * 100 AS {_D}))"
    mean = f"(CAST({_half_up_sql(hundredths, f'({count})')} AS {_D}) / 100)"
    return F.expr(_with_large(mean, f"({name}.large / nullif({count}, 0))"))


def half_up_div(num: Column | str, den: Column | str) -> Column:
    """num / den rounded half-up (ties away from zero) to an integer, exactly.
    NULL when den is 0 or NULL."""
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(_half_up_sql(f"({num})", f"({den})"))
    n = _c(num).cast(_D.lower())
    d = _c(den).cast(_D.lower())
    q = ((F.abs(n) * 2 + d) - F.pmod(F.abs(n) * 2 + d, d * 2)) / (d * 2)
    q = q.cast(_WHOLE.lower())
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def round_2dp(hundredths_col: Column | str) -> Column:
    """Exact hundredths to a double, rounded half-up to two decimals."""
    if isinstance(hundredths_col, str):
        return F.expr(f"CAST({_half_up_sql(f'({hundredths_col})', '1')} / 100 AS DOUBLE)")
    return (half_up_div(_c(hundredths_col), F.lit(1)) / F.lit(100)).cast("double")


def mean_2dp(total: Column | str, count: Column | str, scale: int = 100) -> Column:
    """Mean rounded half-up to two decimals, as double.

    ``total`` is a sum of values in units of 1/``scale``: hundredths
    (scale 100, the default), or plain integers (scale 1) for counts and day
    differences. NULL when count is 0."""
    if scale > 100 or 100 % scale:
        raise ValueError("scale must be a divisor of 100")
    factor = 100 // scale
    if isinstance(total, str) and isinstance(count, str):
        q = _half_up_sql(f"(CAST(({total}) AS {_D}) * {factor})", f"({count})")
        return F.expr(f"CAST(CAST({q} AS {_D}) / 100 AS DOUBLE)")
    return round_2dp(half_up_div(_c(total).cast(_D.lower()) * F.lit(factor), count))


def pct_2dp(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half-up to two decimals; NULL when whole is 0."""
    if isinstance(part, str) and isinstance(whole, str):
        q = _half_up_sql(f"(CAST(({part}) AS {_D}) * 10000)", f"({whole})")
        return F.expr(f"CAST(CAST({q} AS {_D}) / 100 AS DOUBLE)")
    return round_2dp(half_up_div(_c(part).cast(_D.lower()) * F.lit(10000), whole))
