"""Column expressions shared by the jobs. All are built-in Spark expressions, so they run
inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Date, `T` or a space, time, and an optional fraction of up to six digits.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# The same, where the time part may be left out entirely (a date alone means midnight).
DATE_OR_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
)


def col(c: Column | str) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str, allow_date_only: bool = False) -> Column:
    """Text to a zone-less timestamp.

    Accepts ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS`` and an optional fraction of up to
    six digits (and, if allowed, a date alone). Anything else, including an impossible date
    such as February 30th, gives NULL rather than an error.
    """
    text = col(text)
    pattern = DATE_OR_DATETIME_PATTERN if allow_date_only else DATETIME_PATTERN
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def hour_of_day(ts: Column | str) -> Column:
    """Hour of the day, 0 to 23."""
    return F.hour(col(ts))


def day_of_week(ts: Column | str) -> Column:
    """Monday is 0 and Sunday 6."""
    return F.weekday(col(ts))


def month_of_year(ts: Column | str) -> Column:
    """Month, 1 to 12."""
    return F.month(col(ts))


def quarter_of_year(ts: Column | str) -> Column:
    """Quarter, 1 to 4."""
    return F.quarter(col(ts))


def event_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col(ts))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Days of 24 hours from one timestamp to another, fractions kept."""
    span, days = col(end) - col(start), F.lit(0.0)
    for unit, per_day in {"DAY": 1.0, "HOUR": 24.0, "MINUTE": 1440.0, "SECOND": 86400.0}.items():
        days = days + F.extract(F.lit(unit), span).cast("double") / F.lit(per_day)
    return days


def promotion_impact(active: Column | str, price: Column | str) -> Column:
    """The price while a promotion runs, else 0; NULL when either input is NULL."""
    return col(active).cast("int") * col(price).cast("double")


def round_half_away(value: Column | str, places: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` uses HALF_UP on the decimal value)."""
    return F.round(col(value), places)


def to_stored_decimal(value: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Round a double half away from zero and store it as DECIMAL(precision, scale)."""
    return round_half_away(value, scale).cast(DecimalType(precision, scale))


def message_id(partition: Column | str, offset: Column | str) -> Column:
    """A serial id that is stable when a message is replayed: partition * 2^48 + offset."""
    return F.shiftleft(col(partition).cast("long"), 48) + col(offset)


def newest_first(ts: str = "timestamp", tiebreak: str = "id") -> list[Column]:
    """Sort order that puts the newest row first; a NULL timestamp is older than any time."""
    return [F.col(ts).desc_nulls_last(), F.col(tiebreak).desc()]


def oldest_first(ts: str = "timestamp", tiebreak: str = "id") -> list[Column]:
    """Chronological order; a NULL timestamp comes before any time."""
    return [F.col(ts).asc_nulls_first(), F.col(tiebreak).asc()]
