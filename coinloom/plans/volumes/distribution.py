"""Volume distribution statistics: quantiles per coin and histograms per exchange."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_positive, zero_if_null, count_integer_digits
from coinloom.operators.joins import lookup_join
from coinloom.operators.selection import (
    GROUP_SIZE,
    exact_quantiles,
    group_size_ceil_div,
)
from coinloom.registry import job
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def describe_volumes(records: DataFrame) -> DataFrame:
    """Compute each coin's exact volume quantiles and the volume share of its top 1% of records."""
    volumes = records.filter(is_positive("volume_usd")).select(
        "crypto_type", "volume_usd"
    )
    top_count = group_size_ceil_div(100)
    cutoff_rank = {"cut": F.col(GROUP_SIZE) - top_count + 1}
    coin_quantiles = materialize(
        exact_quantiles(volumes, ["crypto_type"], "volume_usd", QUANTILES, cutoff_rank)
    )

    above_cutoff = F.when(F.col("volume_usd") > F.col("cut"), F.col("volume_usd"))
    # Include only as many ties at the cutoff as are needed to complete the top 1%.
    top_volume = zero_if_null(F.sum(above_cutoff)) + (
        top_count - F.count(above_cutoff)
    ) * F.max("cut")
    return (
        lookup_join(volumes, coin_quantiles, "crypto_type", "inner", nulls_match=True)
        .groupBy("crypto_type", GROUP_SIZE)
        .agg(
            *(F.max(name).alias(name) for name in QUANTILES),
            (top_volume / F.sum("volume_usd")).alias("top_share"),
        )
        .withColumnRenamed(GROUP_SIZE, "record_count")
    )


def compute_volume_histogram(records: DataFrame) -> DataFrame:
    """Aggregate count and volume by exchange and volume digit count, with cumulative shares."""
    histogram = (
        records.filter(is_positive("volume_usd"))
        .groupBy("exchange", count_integer_digits("volume_usd").alias("size_class"))
        .agg(
            F.count("*").alias("record_count"), F.sum("volume_usd").alias("volume_usd")
        )
    )
    window = Window.partitionBy("exchange")
    share_columns = {
        "cumulative_record_share": "record_count",
        "cumulative_volume_share": "volume_usd",
    }
    return histogram.withColumns(
        {
            name: F.sum(metric).over(window.orderBy("size_class"))
            / F.sum(metric).over(window)
            for name, metric in share_columns.items()
        }
    )


@job
def volume_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's exact volume quantiles and the volume share of its top 1% of records."""
    return describe_volumes(read_records(spark, data_dir))


@job
def volume_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each exchange's observations by the order of magnitude of their volume."""
    return compute_volume_histogram(read_records(spark, data_dir))
