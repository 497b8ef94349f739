"""Correlations and efficiency ratios between each coin's measures."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_finite, is_positive
from coinloom.functions.times import quarter_start
from coinloom.operators.rows import drop_nulls
from coinloom.registry import job
from coinloom.schema import MEASURES
from coinloom.sources.tables import read_records

MIN_CORRELATED_ROWS = 3
BASIS_POINTS = 10_000


def correlate_measures(records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per coin and measure pair, using rows where both are finite."""
    pairs = list(combinations(sorted(MEASURES), 2))
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    both_finite = is_finite("a") & is_finite("b")
    stacked = records.selectExpr(
        "crypto_type", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    )
    stacked = stacked.withColumns(
        {name: F.when(both_finite, F.col(name)) for name in ("a", "b")}
    )

    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # ``corr`` raises on a constant measure in ANSI mode, even where its result is not used.
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlations = stacked.groupBy("crypto_type", "pair").agg(
        F.count("a").alias("pair_count"),
        F.when(has_variance & (F.count("a") >= MIN_CORRELATED_ROWS), pearson).alias(
            "correlation"
        ),
    )
    measure_a, measure_b = (
        F.get(F.lit(list(names)), "pair") for names in zip(*pairs, strict=True)
    )
    return correlations.select(
        "crypto_type",
        measure_a.alias("measure_a"),
        measure_b.alias("measure_b"),
        "pair_count",
        "correlation",
    )


def quarterly_efficiency(records: DataFrame) -> DataFrame:
    """Compute power per unit of hash rate and fees in basis points of volume, by coin and quarter."""

    def count_and_ratio(numerator: str, denominator: str) -> tuple[Column, Column]:
        both_positive = is_positive(numerator) & is_positive(denominator)
        sums = (
            F.sum(F.when(both_positive, F.col(name)))
            for name in (numerator, denominator)
        )
        return F.count_if(both_positive), F.try_divide(*sums)

    energy_rows, energy_ratio = count_and_ratio(
        "energy_consumption_kw", "hash_rate_ths"
    )
    fee_rows, fee_ratio = count_and_ratio("blockchain_fees_usd", "volume_usd")
    return (
        drop_nulls(records, "timestamp")
        .groupBy("crypto_type", quarter_start("timestamp").alias("quarter"))
        .agg(
            energy_rows.alias("energy_rows"),
            energy_ratio.alias("kw_per_ths"),
            fee_rows.alias("fee_rows"),
            (BASIS_POINTS * fee_ratio).alias("fee_bps"),
        )
    )


@job
def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-coin correlations between price, volume, hash rate, fees and energy."""
    return correlate_measures(read_records(spark, data_dir))


@job
def energy_fee_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coins by quarterly power per unit of hash rate and fees per traded dollar."""
    return quarterly_efficiency(read_records(spark, data_dir))
