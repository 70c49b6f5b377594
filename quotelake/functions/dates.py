"""Column expressions for dates and instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 date, or date-time with optional seconds, fraction and zone.
ISO_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)
_MS_PER_DAY = 86_400_000


def iso_instant(text: Column) -> Column:
    """Parse an ISO date or date-time into a UTC instant; null when invalid.

    A value with an offset or ``Z`` is converted to UTC; a value without a zone,
    and a date alone (at 00:00), are read as UTC whatever the session zone is.
    """
    s = F.trim(text)
    s = F.regexp_replace(s, r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    dated_only = F.regexp_like(s, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    zoned = F.regexp_like(s, F.lit(r"(Z|[+-][0-9]{2}:[0-9]{2})$"))
    full = (
        F.when(dated_only, F.concat(s, F.lit("T00:00:00Z")))
        .when(zoned, s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    valid = F.coalesce(F.regexp_like(F.trim(text), F.lit(ISO_RE)), F.lit(False))
    return F.when(valid, F.try_to_timestamp(full)).otherwise(F.lit(None).cast("timestamp"))


def ymd_date(y: Column, m: Column, d: Column) -> Column:
    """A real calendar date from parts; null for impossible dates such as 2024-02-30."""
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    ok = y.isNotNull() & m.isNotNull() & d.isNotNull() & y.between(1, 9999)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def ms_instant(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(ms)


def ms_utc_day(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds (half-open days)."""
    return F.date_from_unix_date(F.floor(ms / F.lit(_MS_PER_DAY)).cast("int"))


def ms_floor(ms: Column, unit_ms: int) -> Column:
    """Epoch milliseconds floored to a unit (minute, hour, ...) as a timestamp."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(unit_ms)))


def ts_utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MS_PER_DAY * 1000)).cast("int")
    )


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
