"""Zone-free time arithmetic on ``timestamp_ntz`` values.

Session times are wall-clock values without a zone. Truncation and event-time
windows are done on microseconds since 1970-01-01 of the wall clock, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
HOUR_MICROS = 3_600_000_000
_MINUTE_MICROS = 60_000_000


def _epoch() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``.

    Put together from date and time of day: ``timestamp_diff`` would first take
    the value for one of the session time zone, and move it where clocks do."""
    hours = F.unix_date(col.cast("date")).cast("long") * 24 + F.hour(col)
    seconds = F.extract(F.lit("SECOND"), col)
    return hours * HOUR_MICROS + F.minute(col) * F.lit(_MINUTE_MICROS).cast("long") + (seconds * 1_000_000).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one ``timestamp_ntz`` to another."""
    return epoch_micros(end) - epoch_micros(start)


def hour_start(col: Column | str) -> Column:
    """The wall-clock hour a time falls in, as ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", -F.pmod(epoch_micros(c), F.lit(HOUR_MICROS)), c)


def as_instant(col: Column) -> Column:
    """A ``timestamp_ntz`` as the instant with the same UTC wall clock, for
    event-time watermarks and windows, which need instants."""
    return F.timestamp_micros(epoch_micros(col))


def as_wall_clock(col: Column) -> Column:
    """Inverse of :func:`as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch())
