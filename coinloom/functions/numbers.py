"""Predicates and masks for numeric columns that may be null, NaN or infinite.

Spark orders NaN above infinity, so two comparisons exclude all three, and comparisons can be
pushed down to the Parquet reader.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinloom.functions import ColumnOrName, as_column

_BINS_PER_LOG_UNIT = 256
_LOG_LOWER_BOUND = -746.0


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return true for finite values greater than zero."""
    value = as_column(value)
    return (value > 0.0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), as_column(value))


def safe_log(value: ColumnOrName) -> Column:
    """Return the natural logarithm if the value is finite and positive, otherwise null."""
    return F.log(positive_or_null(value))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(as_column(value), F.lit(0))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [``low``, ``high``]. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def histogram_bin(value: ColumnOrName) -> Column:
    """Return the log-scale histogram bin index, which is non-decreasing in the value.

    Each bin is 0.4% wide, and all finite doubles of both signs fall into fewer than 750,000 bins.
    """
    value = as_column(value)
    magnitude = F.floor((F.log(F.abs(value)) - _LOG_LOWER_BOUND) * _BINS_PER_LOG_UNIT)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def count_integer_digits(value: ColumnOrName) -> Column:
    """Count the digits before the decimal point of a positive value; 0 for values below one."""
    value = as_column(value)
    # log10 can round up for values just below a power of ten, so compare against the power itself.
    exponent = F.rint(F.log10(value)).cast("int")
    power = F.when(exponent <= 22, F.pow(10.0, exponent)).otherwise(
        F.concat(F.lit("1e"), exponent).cast("double")
    )
    return F.when(value < 1, 0).otherwise(exponent + (value >= power).cast("int"))
