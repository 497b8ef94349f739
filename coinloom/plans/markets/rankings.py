"""Monthly rankings of coins and exchanges.

Observations are aggregated first, so each window contains one row per coin, exchange or month.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_positive
from coinloom.functions.times import month_start
from coinloom.operators.rows import descending, drop_nulls
from coinloom.registry import job
from coinloom.sources.tables import read_records


def _filter_positive_with_month(records: DataFrame, measure: str) -> DataFrame:
    """Keep rows with a non-null coin and timestamp and a positive measure, and add ``month``."""
    valid_records = drop_nulls(records, "crypto_type", "timestamp").filter(
        is_positive(measure)
    )
    return valid_records.withColumn("month", month_start("timestamp"))


def rank_monthly_prices(records: DataFrame) -> DataFrame:
    """Rank coins by monthly mean price and compute the ratio to the previous calendar month."""
    # Averaging a constant price can introduce floating-point error, which would break a tie.
    is_constant = F.min("price_usd") == F.max("price_usd")
    avg_price = F.when(is_constant, F.min("price_usd")).otherwise(F.avg("price_usd"))
    monthly_prices = (
        _filter_positive_with_month(records, "price_usd")
        .groupBy("month", "crypto_type")
        .agg(F.count("*").alias("record_count"), avg_price.alias("avg_price_usd"))
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("avg_price_usd"))
    coin_window = Window.partitionBy("crypto_type").orderBy("month")
    is_consecutive = F.lag("month").over(coin_window) == F.add_months("month", -1)
    change = F.col("avg_price_usd") / F.lag("avg_price_usd").over(coin_window)
    return monthly_prices.withColumns(
        {
            "price_rank": F.rank().over(rank_window),
            "change_ratio": F.when(is_consecutive, change),
        }
    )


def compute_market_shares(records: DataFrame) -> DataFrame:
    """Compute each exchange's share of a coin's monthly volume and that market's Herfindahl index."""
    volumes = (
        _filter_positive_with_month(drop_nulls(records, "exchange"), "volume_usd")
        .groupBy("month", "crypto_type", "exchange")
        .agg(F.sum("volume_usd").alias("volume_usd"))
    )
    market_window = Window.partitionBy("month", "crypto_type")
    shares = volumes.withColumn(
        "share", F.col("volume_usd") / F.sum("volume_usd").over(market_window)
    )
    return shares.withColumn(
        "concentration", F.sum(F.col("share") ** 2).over(market_window)
    )


def get_top_coins_by_volume(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` coins by volume for each region and month."""
    volumes = (
        _filter_positive_with_month(records, "volume_usd")
        .groupBy("region", "month", "crypto_type")
        .agg(
            F.sum("volume_usd").alias("volume_usd"), F.count("*").alias("record_count")
        )
    )
    sort_order = descending("volume_usd", "crypto_type")
    rank_window = Window.partitionBy("region", "month").orderBy(*sort_order)
    return (
        volumes.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "region", "month", "position", "crypto_type", "volume_usd", "record_count"
        )
    )


@job
def monthly_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by monthly mean price and report the month-over-month change."""
    return rank_monthly_prices(read_records(spark, data_dir))


@job
def exchange_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exchange market share by volume and market concentration for each coin and month."""
    return compute_market_shares(read_records(spark, data_dir))


@job
def top_coins_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most traded coins for each region and month."""
    return get_top_coins_by_volume(read_records(spark, data_dir))
