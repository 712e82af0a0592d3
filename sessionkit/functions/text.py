"""Whitespace handling.

Spark's ``trim`` removes only the space character; exported text also carries
tabs, newlines and no-break spaces around values. ``strip_ws`` removes every
character Python's ``str.isspace`` treats as whitespace from both ends, using
``btrim`` with an explicit character set (no regular expression per value).
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that str.isspace() reports as whitespace (tabs, newlines,
# form feeds, file separators, no-break and typographic spaces, ...).
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


# The same set as a Spark SQL string literal of \u escapes.
WHITESPACE_SQL = "'" + "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE) + "'"


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def strip_ws_sql(expr: str) -> str:
    """SQL text of :func:`strip_ws` applied to a SQL expression."""
    return f"btrim({expr}, {WHITESPACE_SQL})"


def strip_ws(col: Column | str) -> Column:
    """Remove all leading and trailing whitespace; NULL stays NULL and an
    all-whitespace value becomes the empty string."""
    if isinstance(col, str):
        return F.expr(strip_ws_sql(quote_name(col)))
    return F.btrim(col, F.lit(WHITESPACE))
