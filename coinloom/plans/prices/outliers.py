"""Price outlier detection and sigma-clipped mean prices."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_finite
from coinloom.functions.times import month_start
from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import get_window_limit
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls, largest
from coinloom.operators.selection import with_median
from coinloom.registry import job
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745

_COIN_DAY_KEYS = ["crypto_type", "day"]
_COIN_MONTH_KEYS = ["crypto_type", "month"]


def _filter_finite_prices(records: DataFrame) -> DataFrame:
    return drop_nulls(records, "crypto_type", "timestamp").where(is_finite("price_usd"))


def find_outliers(
    records: DataFrame, threshold: float = 3.5, min_records: int = 5
) -> DataFrame:
    """Find price outliers by modified z-score, using exact medians per coin and day."""
    day = F.to_date("timestamp").alias("day")
    prices = materialize(
        deduplicate_for_analysis(
            _filter_finite_prices(records),
            "crypto_type",
            day,
            "price_usd",
            "is_anomaly",
        )
    )
    eligible_days = materialize(
        prices.groupBy(*_COIN_DAY_KEYS).count().where(F.col("count") >= min_records)
    )
    max_group_size = largest(eligible_days, "count")
    eligible_prices = lookup_join(prices, eligible_days, _COIN_DAY_KEYS, "semi")

    offset = F.col("price_usd") - F.col("median_usd")
    centred = with_median(
        eligible_prices, _COIN_DAY_KEYS, "price_usd", "median_usd", max_group_size
    )
    centred = centred.withColumn("deviation", F.abs(offset))
    return (
        with_median(centred, _COIN_DAY_KEYS, "deviation", "spread", max_group_size)
        .withColumn("score", F.try_divide(NORMAL_MAD * offset, "spread"))
        .where(F.abs("score") > threshold)
        .select(
            "record_id", "crypto_type", "price_usd", "median_usd", "score", "is_anomaly"
        )
    )


def compute_sigma_clipped_means(
    records: DataFrame, num_sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each coin's monthly mean price with iterative sigma clipping.

    The observations are scanned once to count each distinct price. A coin-month with few distinct
    prices runs all iterations in one task; a larger one runs a distributed aggregation per iteration.
    """
    price_counts = materialize(
        _filter_finite_prices(records)
        .groupBy("crypto_type", month_start("timestamp").alias("month"), "price_usd")
        .count()
    )
    group_stats = price_counts.groupBy(*_COIN_MONTH_KEYS).agg(
        F.count("*").alias("different"),
        F.sum("count").alias("total"),
        F.percentile_approx("price_usd", 0.5, 100).alias("anchor"),
    )
    is_large = F.col("different") > get_window_limit(records.sparkSession)
    large_groups = materialize(group_stats.where(is_large).drop("different"))

    clipped = _clip_in_tasks(
        lookup_join(price_counts, large_groups, _COIN_MONTH_KEYS, "anti"),
        num_sigmas,
        max_iterations,
    )
    if not large_groups.isEmpty():
        large_group_prices = lookup_join(
            price_counts, large_groups, _COIN_MONTH_KEYS, "inner"
        )
        clipped = clipped.unionByName(
            _clip_distributed(large_group_prices, num_sigmas, max_iterations)
        )
    return clipped.selectExpr(
        *_COIN_MONTH_KEYS, "rounds", "kept", "total - kept AS dropped", "avg_price_usd"
    )


def _clip_in_tasks(
    price_counts: DataFrame, num_sigmas: float, max_iterations: int
) -> DataFrame:
    def sigma_clip(values: np.ndarray, counts: np.ndarray) -> tuple[int, int, float]:
        for iteration in range(max_iterations + 1):
            retained_count = counts.sum()
            mean = np.average(values, weights=counts)
            max_deviation = num_sigmas * np.sqrt(
                counts @ (values - mean) ** 2 / max(retained_count - 1, 1)
            )
            is_outlier = np.abs(values - mean) > max_deviation
            if iteration == max_iterations or len(values) == 1 or not is_outlier.any():
                break
            values = values[~is_outlier]
            counts = counts[~is_outlier]
        return iteration, retained_count, mean

    @F.pandas_udf("rounds int, kept bigint, avg_price_usd double")
    def sigma_clip_batch(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(sigma_clip, values, counts), columns=["rounds", "kept", "avg_price_usd"]
        )

    value_counts = F.sort_array(F.collect_list(F.struct("price_usd", "count"))).alias(
        "counted"
    )
    groups = price_counts.groupBy(*_COIN_MONTH_KEYS).agg(
        F.sum("count").alias("total"), value_counts
    )
    clipped = groups.withColumn(
        "clipped", sigma_clip_batch("counted.price_usd", "counted.count")
    )
    return clipped.select(*_COIN_MONTH_KEYS, "total", "clipped.*")


def _clip_distributed(
    price_counts: DataFrame, num_sigmas: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip large groups, passing only inliers of unconverged groups to the next iteration."""
    agg_exprs = _clipping_aggregates(num_sigmas)
    converged = []
    for iteration in range(max_iterations + 1):
        group_stats = materialize(
            price_counts.groupBy(*_COIN_MONTH_KEYS, "total", "anchor").agg(*agg_exprs)
        )
        group_stats = group_stats.withColumn("rounds", F.lit(iteration))
        unconverged = group_stats.where("has_outliers").select(
            *_COIN_MONTH_KEYS, "low", "high"
        )
        if iteration == max_iterations or unconverged.isEmpty():
            break
        converged.append(group_stats.where("NOT has_outliers"))
        is_inlier = F.expr("price_usd BETWEEN low AND high")
        price_counts = materialize(
            lookup_join(
                price_counts, unconverged, _COIN_MONTH_KEYS, "semi", where=is_inlier
            )
        )
    results = reduce(DataFrame.union, converged, group_stats)
    return results.select(*_COIN_MONTH_KEYS, "total", "rounds", "kept", "avg_price_usd")


def _clipping_aggregates(num_sigmas: float) -> list[Column]:
    """Return aggregates over price counts for the mean and the next iteration's clipping bounds."""
    price = F.col("price_usd")
    count = F.col("count")
    retained_count = F.sum("count")
    # Shift by the approximate median to avoid catastrophic cancellation in the variance.
    offset = price - F.col("anchor")
    sum_of_squares = (
        F.sum(count * offset * offset) - F.sum(count * offset) ** 2 / retained_count
    )
    max_deviation = num_sigmas * F.sqrt(
        F.greatest(F.try_divide(sum_of_squares, retained_count - 1), F.lit(0.0))
    )
    mean = F.col("anchor") + F.sum(count * offset) / retained_count
    exceeds_bounds = (F.min(price) < mean - max_deviation) | (
        F.max(price) > mean + max_deviation
    )
    return [
        retained_count.alias("kept"),
        mean.alias("avg_price_usd"),
        (mean - max_deviation).alias("low"),
        (mean + max_deviation).alias("high"),
        (
            (F.min(price) < F.max(price)) & is_finite(max_deviation) & exceeds_bounds
        ).alias("has_outliers"),
    ]


@job
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to each coin's daily median, with the source's anomaly flag."""
    return find_outliers(read_records(spark, data_dir))


@job
def clipped_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly mean price per coin, using sigma clipping to exclude outliers."""
    return compute_sigma_clipped_means(read_records(spark, data_dir))
