"""Date and time helpers. All timestamps are naive UTC, so results don't depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName, column

# Jobs take an as-of time as an argument so that runs are reproducible. The CLI passes the current time.
DEFAULT_AS_OF = datetime(2024, 1, 31)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a TIMESTAMP_NTZ literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'")


def add_days(timestamp: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a number of 24-hour days to ``timestamp``, returning null on overflow."""
    return F.try_add(timestamp, F.try_multiply(F.expr("INTERVAL 24 HOURS"), days))


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a number of seconds to ``timestamp``."""
    return column(timestamp) + F.expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (column(end) - column(start)).cast("decimal(20,6)")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return (
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp) * 1_000_000
    ).cast("bigint")


def to_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_date(timestamp), "month")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, omitting fractional seconds when they are zero."""
    return F.translate(column(timestamp).cast("string"), " ", "T")


def format_local_date(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a Turkish date (DD.MM.YYYY)."""
    return F.date_format(to_date(timestamp), "dd.MM.yyyy")
