"""Open, high, low, close (OHLC) candles. Partial candles can be merged into a full period's."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import clamp, zero_if_null, positive_or_null
from coinloom.operators.rows import deduplicate_for_analysis
from coinloom.plans.prices.closes import tick, filter_valid_prices
from coinloom.registry import job
from coinloom.sources.tables import read_records


def select_candle_inputs(records: DataFrame) -> DataFrame:
    """Select the rows and columns needed to build candles, without deduplicating."""
    columns = ("record_id", "crypto_type", "timestamp", "price_usd", "volume_usd")
    return filter_valid_prices(records).select(*columns)


def build_record_candles(records: DataFrame, period: Column) -> DataFrame:
    """Convert each record into a single-record candle."""
    volume = zero_if_null(positive_or_null("volume_usd"))
    return records.select(
        "crypto_type",
        period.alias("period"),
        tick().alias("opening"),
        tick().alias("closing"),
        F.col("price_usd").alias("high_usd"),
        F.col("price_usd").alias("low_usd"),
        F.lit(1).cast("bigint").alias("records"),
        volume.alias("volume_usd"),
        (volume / F.col("price_usd")).alias("coins"),
    )


def merge_candles(candles: DataFrame) -> DataFrame:
    """Aggregate partial candles into one per coin and ``period``."""
    return candles.groupBy("crypto_type", "period").agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max("high_usd").alias("high_usd"),
        F.min("low_usd").alias("low_usd"),
        *(F.sum(name).alias(name) for name in ("records", "volume_usd", "coins")),
    )


def finalise_candles(candles: DataFrame, period_name: str) -> DataFrame:
    """Select the output columns and add the volume-weighted average price (null if no volume)."""
    vwap = F.try_divide("volume_usd", "coins")
    # Floating-point rounding can push the VWAP just outside the low-high range.
    clamped_vwap = clamp(vwap, F.col("low_usd"), F.col("high_usd"))
    return candles.select(
        "crypto_type",
        F.col("period").alias(period_name),
        F.col("opening.price_usd").alias("open_usd"),
        "high_usd",
        "low_usd",
        F.col("closing.price_usd").alias("close_usd"),
        "records",
        "volume_usd",
        F.when(vwap.isNotNull(), clamped_vwap).alias("vwap_usd"),
    )


def build_daily_candles(records: DataFrame) -> DataFrame:
    """Build one candle per coin and calendar day."""
    record_candles = build_record_candles(
        deduplicate_for_analysis(select_candle_inputs(records)), F.to_date("timestamp")
    )
    return finalise_candles(merge_candles(record_candles), "day")


@job
def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily OHLC candles per coin, with the volume-weighted average price (VWAP)."""
    return build_daily_candles(read_records(spark, data_dir))
