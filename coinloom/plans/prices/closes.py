"""Daily closes and returns, the inputs to the price time series.

A single aggregation reduces the observations to one row per coin and day. The per-coin input to
downstream windows and UDFs is therefore bounded by the number of days, not of observations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coinloom.functions import ColumnOrName
from coinloom.functions.numbers import is_positive
from coinloom.functions.times import timestamp_id_sort_key
from coinloom.operators.rows import drop_nulls, drop_flagged

DAYS_PER_YEAR = 365


def filter_valid_prices(records: DataFrame) -> DataFrame:
    """Keep unflagged rows with a non-null coin and timestamp and a positive price."""
    non_null_records = drop_nulls(records, "crypto_type", "timestamp")
    return drop_flagged(non_null_records).filter(is_positive("price_usd"))


def tick() -> Column:
    """Return a row's price in a struct that sorts by timestamp, then by record ID."""
    return F.struct("timestamp", "record_id", "price_usd")


def get_latest_prices(
    prices: DataFrame, keys: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Return the latest price in each group. Duplicate rows do not affect the result."""
    with_sort_key = prices.withColumn(
        "_order", timestamp_id_sort_key("timestamp", "record_id")
    )
    return with_sort_key.groupBy(*keys).agg(
        F.max_by("price_usd", "_order").alias(output_col)
    )


def coin_history_window() -> WindowSpec:
    """Return a window partitioned by coin and ordered by day; range frames count calendar days."""
    return Window.partitionBy("crypto_type").orderBy(F.unix_date("day"))


def get_daily_closes(records: DataFrame) -> DataFrame:
    """Return ``close_usd`` for each coin and ``day`` with a valid price."""
    coin_day_keys = ["crypto_type", F.to_date("timestamp").alias("day")]
    return get_latest_prices(filter_valid_prices(records), coin_day_keys, "close_usd")


def compute_daily_returns(closes: DataFrame, *extra_cols: Column) -> DataFrame:
    """Compute ``log_return`` for each day whose previous calendar day also has a close."""
    is_consecutive = F.lag("day").over(coin_history_window()) == F.date_sub("day", 1)
    log_return = F.log(
        F.col("close_usd") / F.lag("close_usd").over(coin_history_window())
    )
    returns = closes.select(
        "crypto_type",
        "day",
        F.when(is_consecutive, log_return).alias("log_return"),
        *extra_cols
    )
    return drop_nulls(returns, "log_return")


def collect_series(daily_values: DataFrame, value_col: str) -> DataFrame:
    """Collect one row per coin, with ``days`` and ``values`` arrays sorted by day.

    The rows are small but expensive to process, so they are repartitioned across all cores instead
    of being coalesced into partitions by size.
    """
    repartitioned = daily_values.repartition(
        daily_values.sparkSession.sparkContext.defaultParallelism, "crypto_type"
    )
    points = F.sort_array(F.collect_list(F.struct("day", value_col)))
    return repartitioned.groupBy("crypto_type").agg(
        points["day"].alias("days"), points[value_col].alias("values")
    )
