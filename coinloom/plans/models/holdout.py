"""Time-based train/test split."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinloom.functions.times import timestamp_ntz_literal

TEST_FROM = date(2025, 10, 1)


def is_before(cutoff: date) -> Column:
    """Return whether ``timestamp`` is strictly before ``cutoff``, or null for a null timestamp."""
    return F.col("timestamp") < timestamp_ntz_literal(cutoff)
