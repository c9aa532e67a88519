"""Date string parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_from_unix_date,
    datediff,
    lit,
    pmod,
    substring,
    unix_date,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_end_date(text: Column | str) -> Column:
    """Parse a date from characters 1-4, 6-7 and the last two, returning null if it is invalid.

    Separators are ignored, so '2024/01/31' is parsed the same as '2024-01-31'.
    """
    parts = substring(text, 1, 4), substring(text, 6, 2), substring(text, -2, 2)
    iso = concat_ws("-", *parts)
    return when(iso.rlike(_ISO_DATE), iso.try_cast("date"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def time_bucket(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of periods between the epoch and ``timestamp``, rounded down."""
    epoch_micros = unix_micros(timestamp)
    period = lit(period_micros)
    return call_function("div", epoch_micros - pmod(epoch_micros, period), period)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def days_until(target_date: Column | str, timestamp: Column | str) -> Column:
    """Count days from the UTC date of ``timestamp`` to ``target_date``; negative for past dates."""
    return datediff(target_date, utc_day(timestamp))


def is_due_within(due_date: Column | str, timestamp: Column | str, days: int) -> Column:
    """Check whether ``due_date`` at midnight UTC is before ``timestamp`` plus ``days``.

    Past dates count as due.
    """
    window_start_micros = (unix_date(due_date) - days).cast("long") * MICROS_PER_DAY
    return window_start_micros < unix_micros(timestamp)
