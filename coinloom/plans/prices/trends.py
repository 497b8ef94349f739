"""Moving averages, volatility and drawdowns of each coin's daily closes."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import zero_if_null
from coinloom.plans.prices.closes import (
    DAYS_PER_YEAR,
    coin_history_window,
    get_daily_closes,
    compute_daily_returns,
)
from coinloom.registry import job
from coinloom.sources.tables import read_records

# Factor by which exponential moving average weights decay over one block.
_BLOCK_DECAY = 1e-150


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill gaps between each coin's first and last close, flagging them as ``carried``."""
    fill_until = F.coalesce(
        F.date_sub(F.lead("day").over(coin_history_window()), 1), "day"
    )
    return (
        closes.withColumns({"until": fill_until, "close_day": F.col("day")})
        .withColumn(
            "day", F.explode(F.sequence(F.unix_date("day"), F.unix_date("until")))
        )
        .withColumn("day", F.date_from_unix_date("day"))
        .select(*closes.columns, (F.col("day") != F.col("close_day")).alias("carried"))
    )


def simple_moving_average(window_days: int) -> Column:
    """Return the trailing mean close of a gap-free series, or null until the window is full."""
    rolling_window = coin_history_window().rowsBetween(1 - window_days, 0)
    return F.when(
        F.count("*").over(rolling_window) == window_days,
        F.avg("close_usd").over(rolling_window),
    )


def with_exponential_average(
    series: DataFrame, span: int, output_col: str
) -> DataFrame:
    """Add the exponential moving average (EMA) of a gap-free series, seeded with its first close.

    The recurrence unrolls into a cumulative sum with growing weights. To avoid overflow, the sum
    restarts every few thousand days and carries over the previous block's result. Earlier blocks
    are ignored because their weight is below 1e-150.
    """
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_days = int(math.log(_BLOCK_DECAY, decay))

    row_idx = F.row_number().over(coin_history_window()) - 1
    blocks = series.withColumns(
        {"block": F.floor(row_idx / block_days), "step": row_idx % block_days}
    )
    step, block = F.col("step"), F.col("block")
    weighted_close = F.when((block == 0) & (step == 0), 1.0).otherwise(alpha) * F.col(
        "close_usd"
    )
    block_window = Window.partitionBy("crypto_type", "block").orderBy("step")
    partial_ema = F.sum(weighted_close * F.pow(decay, -step)).over(
        block_window
    ) * F.pow(decay, step)

    block_result = F.when(step == block_days - 1, F.col("own"))
    preceding_window = coin_history_window().rowsBetween(Window.unboundedPreceding, -1)
    prev_block_result = F.last(block_result, ignorenulls=True).over(preceding_window)
    ema = F.col("own") + zero_if_null(prev_block_result) * F.pow(decay, step + 1)
    return blocks.withColumn("own", partial_ema).select(
        *series.columns, ema.alias(output_col)
    )


def compute_price_trends(closes: DataFrame) -> DataFrame:
    """Forward-fill the closes and add 7-day and 30-day simple moving averages and a 20-day EMA."""
    series = forward_fill_closes(closes).withColumns(
        {f"sma_{n}": simple_moving_average(n) for n in (7, 30)}
    )
    return with_exponential_average(series, 20, "ema_20")


def with_volatility(returns: DataFrame, window_days: int = 30) -> DataFrame:
    """Add the count and annualised standard deviation of returns over the last ``window_days``."""
    rolling_window = coin_history_window().rangeBetween(1 - window_days, 0)
    return returns.withColumns(
        {
            "return_count": F.count("*").over(rolling_window).cast("int"),
            "volatility": F.stddev_samp("log_return").over(rolling_window)
            * math.sqrt(DAYS_PER_YEAR),
        }
    )


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown and recovery day, breaking ties by earliest day."""
    close, day = F.col("close_usd"), F.col("day")
    running_peak = F.max(
        F.struct(close, (-F.unix_date(day)).alias("seniority"), day)
    ).over(coin_history_window())
    drawdown = F.struct(
        (close / F.col("high.close_usd")).alias("ratio"),
        day.alias("trough_day"),
        close.alias("trough_usd"),
        F.col("high.day").alias("peak_day"),
        F.col("high.close_usd").alias("peak_usd"),
    )
    has_recovered = (day > F.col("trough_day")) & (close >= F.col("peak_usd"))
    return (
        closes.withColumn("high", running_peak)
        .withColumn("deepest", F.min(drawdown).over(Window.partitionBy("crypto_type")))
        .select(*closes.columns, "deepest.*")
        .withColumn("drawdown", 1 - F.col("ratio"))
        .groupBy(
            "crypto_type",
            "peak_day",
            "peak_usd",
            "trough_day",
            "trough_usd",
            "drawdown",
        )
        .agg(F.min(F.when(has_recovered, day)).alias("recovery_day"))
    )


@job
def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forward-filled daily prices per coin with simple and exponential moving averages."""
    return compute_price_trends(get_daily_closes(read_records(spark, data_dir)))


@job
def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily returns and their annualised 30-day volatility."""
    return with_volatility(
        compute_daily_returns(get_daily_closes(read_records(spark, data_dir)))
    )


@job
def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's maximum peak-to-trough drawdown and its recovery day."""
    return compute_max_drawdowns(get_daily_closes(read_records(spark, data_dir)))
