"""Arithmetic on TIMESTAMP_NTZ values (UTC wall time) that does not depend on
the session time zone.

Casting TIMESTAMP_NTZ to TIMESTAMP reads the wall time in the session zone,
which shifts differences across daylight-saving changes and moves hour
boundaries in zones with half-hour offsets; these helpers never do that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ntz() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds of a UTC wall time since 1970-01-01 00:00:00."""
    return micros_between(epoch_ntz(), ts)


def to_instant(ts: Column | str) -> Column:
    """The TIMESTAMP instant of a UTC wall time (for watermarks and windows)."""
    return F.timestamp_micros(micros_since_epoch(ts))


def from_instant(ts: Column | str) -> Column:
    """The UTC wall time (TIMESTAMP_NTZ) of a TIMESTAMP instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), epoch_ntz())
