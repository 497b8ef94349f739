"""Point-in-time price comparisons: cross-exchange spreads and conversion to a reference coin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_positive
from coinloom.functions.times import hour_start, minutes
from coinloom.operators.analyses import count_by
from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import accumulate, max_before
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls
from coinloom.plans.prices.closes import get_latest_prices, tick, filter_valid_prices
from coinloom.registry import job
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize


def compute_hourly_spreads(records: DataFrame) -> DataFrame:
    """Return the lowest and highest of the exchanges' latest prices per coin and clock hour."""
    group_keys = [
        "crypto_type",
        hour_start("timestamp").alias("hour_start"),
        "exchange",
    ]
    quotes = get_latest_prices(
        drop_nulls(filter_valid_prices(records), "exchange"), group_keys, "quote"
    )
    quote = F.col("quote")
    return (
        quotes.groupBy("crypto_type", "hour_start")
        .agg(
            F.count("*").cast("int").alias("exchange_count"),
            F.min(F.struct(quote, "exchange"))["exchange"].alias("low_exchange"),
            F.min(quote).alias("low_usd"),
            F.min(F.struct(-quote, "exchange"))["exchange"].alias("high_exchange"),
            F.max(quote).alias("high_usd"),
        )
        .filter(F.col("exchange_count") >= 2)
        .withColumn("spread_ratio", F.col("high_usd") / F.col("low_usd"))
    )


def convert_to_reference_coin(records: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Convert other coins' prices into units of the reference coin, the one with the most records.

    The as-of match is computed once per distinct timestamp by forward-filling the reference coin's
    latest tick. Records are then matched to it with an equi-join on the timestamp.
    """
    prices = drop_nulls(records, "crypto_type", "timestamp").filter(
        is_positive("price_usd")
    )
    prices = materialize(
        deduplicate_for_analysis(prices, "crypto_type", "timestamp", "price_usd")
    )
    top_coin_row = count_by(prices, "crypto_type").first()
    reference_coin = F.lit(top_coin_row and top_coin_row["crypto_type"]).cast("string")
    is_reference = F.col("crypto_type") == reference_coin

    ticks_by_timestamp = prices.groupBy("timestamp").agg(
        F.max(F.when(is_reference, tick())).alias("own")
    )
    reference_ticks = materialize(
        accumulate(ticks_by_timestamp, [], ["timestamp"], earlier=max_before("own"))
        .select("timestamp", F.coalesce("own", "earlier").alias("lead"))
        .filter(
            F.col("timestamp") - F.col("lead.timestamp") <= minutes(60 * max_age_hours)
        )
    )
    return lookup_join(
        prices.filter(~is_reference), reference_ticks, "timestamp"
    ).select(
        "record_id",
        "crypto_type",
        reference_coin.alias("lead_coin"),
        F.col("lead.record_id").alias("lead_record_id"),
        (F.col("price_usd") / F.col("lead.price_usd")).alias("price_in_lead"),
    )


@job
def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exchanges with the lowest and highest price for each coin and hour."""
    return compute_hourly_spreads(read_records(spark, data_dir))


@job
def price_in_lead_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express prices in units of the coin with the most records, using its as-of price."""
    return convert_to_reference_coin(read_records(spark, data_dir))
