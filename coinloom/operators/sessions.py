"""Gap-based sessionization without sorting individual events.

Events are grouped into time buckets as wide as the session gap, so all events in a bucket belong
to the same session. The window processes only one summary row per bucket, so the time range bounds
the number of rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinloom.functions.times import minutes, time_bucket


def with_time_bucket(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Add the ``bucket`` that each event's ``timestamp`` falls into."""
    return events.withColumn("bucket", time_bucket("timestamp", gap_minutes))


def sessionize_buckets(
    events: DataFrame, keys: Sequence[str], gap_minutes: int, *aggregates: Column
) -> DataFrame:
    """Return one row per key and ``bucket`` with the given aggregates and a ``session`` number.

    ``first_at`` and ``last_at`` are the bucket's first and last event times. ``silent_since`` is
    the previous session's last event time if the bucket starts a new session, and null otherwise.
    """
    buckets = (
        with_time_bucket(events, gap_minutes)
        .groupBy(*keys, "bucket")
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            *aggregates
        )
    )
    window = Window.partitionBy(*keys).orderBy("bucket")
    previous_end = F.lag("last_at").over(window)
    is_new_session = F.col("first_at") - previous_end > minutes(gap_minutes)
    return buckets.withColumn(
        "silent_since", F.when(is_new_session, previous_end)
    ).withColumn("session", F.count("silent_since").over(window))
