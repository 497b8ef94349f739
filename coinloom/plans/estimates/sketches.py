"""Single-pass estimates that shuffle only small, mergeable summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_finite
from coinloom.functions.times import month_start, time_bucket
from coinloom.operators.rows import drop_nulls
from coinloom.registry import job
from coinloom.sources.tables import read_records

# Gives a relative rank error of 1/2,000.
QUANTILE_ACCURACY = 2_000
# 2**15 registers, for a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def estimate_volume_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate volume percentiles, one row per exchange, month and percentile."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        drop_nulls(records, "timestamp")
        .filter(is_finite("volume_usd"))
        .groupBy("exchange", month_start("timestamp").alias("month"))
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("volume_usd", fractions, QUANTILE_ACCURACY).alias(
                "volumes"
            ),
        )
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "volumes"))
    return quantiles.select("*", estimates.alias("percentile", "volume_usd")).select(
        "exchange", "month", "percentile", "value_count", "volume_usd"
    )


def estimate_coin_minutes(records: DataFrame) -> DataFrame:
    """Estimate distinct coin-minutes per exchange and month; a null in either marks a total.

    Totals are unions of the finest-grained HyperLogLog sketches, so a coin-minute observed on
    several exchanges counts once.
    """
    coin_minute = F.xxhash64("crypto_type", time_bucket("timestamp", 1))
    sketches = (
        drop_nulls(records, "exchange", "crypto_type", "timestamp")
        .groupBy("exchange", month_start("timestamp").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(coin_minute, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    totals = sketches.cube("exchange", "month").agg(
        F.sum("rows").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("coin_minutes"),
    )
    return totals.withColumn("coin_minutes", F.least("coin_minutes", "record_count"))


def find_heavy_hitter_markets(
    records: DataFrame, denominator: int = 1_000
) -> DataFrame:
    """Return the (coin, exchange, region) groups with at least ``1 / denominator`` of the rows.

    Map-side aggregation reduces each task's output to one row per group, which makes exact
    counting as cheap as a frequency sketch.
    """
    market_keys = ("crypto_type", "exchange", "region")
    valid_records = drop_nulls(records, *market_keys)
    counts = valid_records.groupBy(*market_keys).agg(
        F.count("*").alias("estimated_rows")
    )
    total = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.filter(F.col("estimated_rows") * denominator >= total)


@job
def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of traded volume per exchange and month."""
    return estimate_volume_quantiles(read_records(spark, data_dir))


@job
def approx_active_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct coin-minutes per exchange, by month and in total."""
    return estimate_coin_minutes(read_records(spark, data_dir))


@job
def heavy_hitter_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the markets that account for at least 0.1% of all observations."""
    return find_heavy_hitter_markets(read_records(spark, data_dir))
