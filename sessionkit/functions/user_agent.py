"""Device, OS and browser families from user-agent text.

Each family is an ordered list of case-sensitive substring rules; the first
rule whose substrings all occur wins. The rules compile to one CASE expression
per family, so parsing stays on the JVM and costs a few ``contains`` checks per
row. Callers may pass their own rule lists. Pass ``trim=False`` for text
that is already trimmed: the check is repeated in every rule, so trimming
inside it would copy the (long) text once per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionkit.functions.text import quote_name, strip_ws, strip_ws_sql

# A rule is (label, alternatives); an alternative is a tuple of substrings
# that must all occur. Device families, first match wins, else Desktop.
DEVICE_RULES: list[tuple[str, list[tuple[str, ...]]]] = [
    ("iPod", [("iPod",)]),
    ("iPad", [("iPad",)]),
    ("iPhone", [("iPhone",)]),
    ("Mac", [("Macintosh",)]),
    ("Generic Tablet", [("Android", "Tablet")]),
    ("Generic Smartphone", [("Android", "Mobile")]),
]
DEVICE_DEFAULT = "Desktop"

# Operating-system families, first match wins, else Other.
OS_RULES: list[tuple[str, list[tuple[str, ...]]]] = [
    ("iOS", [("iPhone OS",), ("CPU OS",)]),
    ("Android", [("Android",)]),
    ("Windows", [("Windows",)]),
    ("Mac OS X", [("Mac OS X",)]),
    ("Linux", [("Linux",)]),
]
OS_DEFAULT = "Other"

# Browser families, first match wins, else Other.
BROWSER_RULES: list[tuple[str, list[tuple[str, ...]]]] = [
    ("Opera", [("Opera",)]),
    ("Chrome Mobile iOS", [("CriOS",)]),
    ("Firefox iOS", [("FxiOS",)]),
    ("IE", [("MSIE",), ("Trident",)]),
    ("Firefox Mobile", [("Firefox", "Mobile"), ("Firefox", "Tablet")]),
    ("Firefox", [("Firefox",)]),
    ("Chrome Mobile", [("Chrome", "Mobile")]),
    ("Chrome", [("Chrome",)]),
    ("Mobile Safari", [("Mobile", "Safari")]),
    ("Safari", [("Safari",)]),
]
BROWSER_DEFAULT = "Other"

Rules = Sequence[tuple[str, Sequence[Sequence[str]]]]


def classify(text: Column, rules: Rules, default: str) -> Column:
    """First matching rule's label, else ``default`` (also for NULL text)."""
    expr = None
    for label, alternatives in rules:
        cond = None
        for parts in alternatives:
            conj = None
            for p in parts:
                term = text.contains(p)
                conj = term if conj is None else (conj & term)
            cond = conj if cond is None else (cond | conj)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def classify_sql(text: str, rules: Rules, default: str) -> str:
    """SQL text of :func:`classify` over a SQL expression."""
    def lit(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

    branches = []
    for label, alternatives in rules:
        alts = " OR ".join(
            "(" + " AND ".join(f"contains({text}, {lit(p)})" for p in parts) + ")" for parts in alternatives
        )
        branches.append(f"WHEN coalesce({alts}, false) THEN {lit(label)}")
    return f"CASE {' '.join(branches)} ELSE {lit(default)} END"


def _ua(col: Column | str, trim: bool) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(c) if trim else c


def _family(col: Column | str, rules: Rules, default: str, trim: bool) -> Column:
    if isinstance(col, str):
        text = quote_name(col)
        return F.expr(classify_sql(strip_ws_sql(text) if trim else text, rules, default))
    return classify(_ua(col, trim), rules, default)


def device_family(
    col: Column | str, rules: Rules = DEVICE_RULES, default: str = DEVICE_DEFAULT, trim: bool = True
) -> Column:
    return _family(col, rules, default, trim)


def os_family(col: Column | str, rules: Rules = OS_RULES, default: str = OS_DEFAULT, trim: bool = True) -> Column:
    return _family(col, rules, default, trim)


def browser_family(
    col: Column | str, rules: Rules = BROWSER_RULES, default: str = BROWSER_DEFAULT, trim: bool = True
) -> Column:
    return _family(col, rules, default, trim)
