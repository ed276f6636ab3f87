"""Time-zone aware formatting and UTC bucketing as column expressions.

Spark timestamps are instants.  Formatting and truncation normally happen in
the session time zone, so these helpers name their zone explicitly and work
the same under any session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_ZONE = "Asia/Seoul"
OBJECT_TIME_PATTERN = "yyyy-MM-dd-HH:mm"
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

_MICROS_PER_DAY = 86_400_000_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def wall_clock(ts: Column | str, zone: str) -> Column:
    """The local date-time (timestamp_ntz) of an instant in ``zone``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _c(ts).cast("timestamp_ntz"))


def local_time_text(ts: Column | str, zone: str = DISPLAY_ZONE,
                    pattern: str = OBJECT_TIME_PATTERN) -> Column:
    """Format an instant as wall-clock text in ``zone``."""
    return F.date_format(wall_clock(ts, zone), pattern)


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC-aligned window of ``seconds`` holding the instant."""
    micros = F.unix_micros(_c(ts))
    step = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in seconds, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))).cast("double") / 1e6


def instant(value) -> Column:
    """A timestamp literal for an instant, independent of the session time zone.

    Accepts a Column (returned as is), an aware ``datetime``, a naive
    ``datetime`` or an ISO text, both read as UTC.
    """
    import datetime as dt

    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        raise TypeError(f"not an instant: {value!r}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
