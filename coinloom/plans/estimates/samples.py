"""Deterministic sampling with a seeded hash, independent of partitioning and task retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.draws import DEFAULT_SEED, uniform_hash
from coinloom.functions.numbers import is_finite
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_for_analysis
from coinloom.operators.selection import (
    GROUP_SIZE,
    group_size_ceil_div,
    values_at_ranks,
)
from coinloom.registry import job
from coinloom.session import get_shuffle_partitions
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

_COPIES_PER_RANGE = 100_000


def sample_stratified(
    records: DataFrame,
    strata: Sequence[str],
    denominator: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``ceil(size / denominator)`` records per stratum, each with its ``weight``.

    Each record gets a uniform hash and is selected if that is at or below its stratum's cutoff.
    The cutoff is an order statistic, so no stratum has to be sorted.
    """
    population = materialize(deduplicate_for_analysis(records, *strata))
    population = population.withColumn("ticket", uniform_hash(seed, "record_id"))
    sample_size = group_size_ceil_div(denominator)
    cutoffs = values_at_ranks(
        population, strata, "ticket", {"last_winner": sample_size}, "record_id"
    )
    return (
        lookup_join(population, materialize(cutoffs), strata, "inner", nulls_match=True)
        .filter(F.struct("ticket", "record_id") <= F.col("last_winner"))
        .select("record_id", *strata, (F.col(GROUP_SIZE) / sample_size).alias("weight"))
    )


def sample_rows(
    records: DataFrame, chance: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability ``chance``, regardless of row order and file layout.

    Duplicates of a record are counted and then sampled by copy index. To handle skew, the indices
    of heavily duplicated records are split into ranges that are distributed across tasks.
    """
    copies = F.col("copies")
    range_start = F.col("first")
    counts = records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
    unskewed = counts.filter(copies <= _COPIES_PER_RANGE).withColumn("first", F.lit(1))
    skewed = counts.filter(copies > _COPIES_PER_RANGE).withColumn(
        "first", F.explode(F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_RANGE)))
    )
    repartitioned = skewed.repartition(
        get_shuffle_partitions(records.sparkSession), "record_id", "first"
    )
    copy_indices = F.sequence(
        range_start, F.least(copies, range_start + _COPIES_PER_RANGE - 1)
    )
    indexed = unskewed.union(repartitioned).withColumn("copy", F.explode(copy_indices))
    sample = indexed.filter(uniform_hash(seed, "record_id", "copy") < chance)
    return sample.select(records.columns)


def estimate_mean_prices(
    records: DataFrame, chance: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each coin's mean price and its standard error from a sample."""
    priced = records.filter(is_finite("price_usd")).select(
        "record_id", "crypto_type", "price_usd"
    )
    sample = sample_rows(priced, chance, seed)
    return sample.groupBy("crypto_type").agg(
        F.count("*").alias("sampled_rows"),
        F.avg("price_usd").alias("avg_price_usd"),
        (F.stddev_samp("price_usd") / F.sqrt(F.count("*"))).alias("standard_error"),
    )


@job
def stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a 1% audit sample stratified by coin and anomaly flag, with sampling weights."""
    return sample_stratified(
        read_records(spark, data_dir), ["crypto_type", "is_anomaly"], seed=seed
    )


@job
def sampled_price_report(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the mean price per coin from a 10% sample, with standard errors."""
    return estimate_mean_prices(read_records(spark, data_dir), seed=seed)
