"""Calendar arithmetic on timestamps without a time zone.

``date_trunc``, ``timestampdiff`` and numeric casts all convert through the session time zone and
shift times that fall into a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinloom.functions import ColumnOrName, as_column


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = F.to_date(timestamp).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(timestamp), midnight)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month as a date."""
    return F.trunc(F.to_date(timestamp), "month")


def quarter_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter as a date."""
    return F.trunc(F.to_date(timestamp), "quarter")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def epoch_microseconds(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch, exact for any representable timestamp."""
    seconds = (as_column(timestamp) - timestamp_ntz_literal(date(1970, 1, 1))).cast(
        "decimal(19,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def timestamp_id_sort_key(timestamp: ColumnOrName, id_col: ColumnOrName) -> Column:
    """Build an exact numeric sort key that orders by timestamp and breaks ties by a 64-bit id.

    A numeric key lets Spark use hash aggregation, whereas a struct forces sort-based aggregation.
    """
    seconds = (as_column(timestamp) - timestamp_ntz_literal(date.min)).cast(
        "decimal(18,6)"
    )
    microseconds = (seconds * 1_000_000).cast("decimal(18,0)")
    return microseconds * F.lit(Decimal(2**64)) + as_column(id_col)


def time_bucket(timestamp: ColumnOrName, width_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    seconds = (as_column(timestamp) - timestamp_ntz_literal(date.min)).cast("bigint")
    return F.floor(seconds / (60 * width_minutes))


def is_in_year(timestamp: ColumnOrName, year: int) -> Column:
    """Return whether the timestamp falls in the calendar year; false for null."""
    return F.year(timestamp).eqNullSafe(year)
