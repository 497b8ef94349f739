"""Generate synthetic data that mimics the stored observations without containing any of them.

The model consists of label frequencies, timestamp quantiles, and per-coin quantiles of the five
measures, linked by a Gaussian copula. It is fitted on all records, and its size depends only on
the number of labels. Each generated row is a deterministic function of the model, seed and id.
"""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.draws import (
    DEFAULT_SEED,
    HashRandomGenerator,
    draw_fraction,
    draw_normal,
)
from coinloom.functions.numbers import clamp, is_positive, zero_if_null
from coinloom.functions.times import seconds_between, timestamp_ntz_literal
from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import accumulate, fits_window, sum_before
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls, largest
from coinloom.plans.exchanges.attributes import enrich
from coinloom.plans.synthetic.generator import generate_record_ids
from coinloom.registry import job
from coinloom.schema import MEASURES, RECORD_COLUMNS, RECORD_TYPES
from coinloom.sources.csv import export_dataset
from coinloom.sources.tables import read_records, read_table
from coinloom.sources.workspace import materialize, make_unique_path, store

LABELS = ("crypto_type", "exchange", "region", "is_anomaly")
QUANTILES = 256
# Label frequencies are rounded to multiples of 1 / LABEL_SLOTS.
LABEL_SLOTS = 2**15

_RANK_STEPS = 16
# Quantiles are widened for coins with roughly this few records, to mask the source values.
_SMALL_SAMPLE_SIZE = 5
_EPOCH = date(2000, 1, 1)
_MAX_PARTITIONS = 2**31 - 1


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return deduplicated records that have a timestamp, all labels and five positive measures."""
    valid_df = drop_nulls(records, "timestamp", *LABELS)
    for measure in MEASURES:
        valid_df = valid_df.where(is_positive(measure))
    return deduplicate_for_analysis(valid_df, "timestamp", *LABELS, *MEASURES).drop(
        "record_id"
    )


def fit_generative_model(valid_df: DataFrame, path: str) -> None:
    """Fit the model and write its ``labels``, ``times`` and ``coins`` tables under ``path``."""
    labels = valid_df.select(*(F.col(name).cast("string") for name in LABELS))
    label_counts = (
        labels.unpivot([], None, "column", "value").groupBy("column", "value").count()
    )
    store(label_counts, f"{path}/labels")

    seconds = seconds_between(timestamp_ntz_literal(_EPOCH), "timestamp").alias("value")
    times = valid_df.select(F.lit("timestamp").alias("column"), seconds)
    store(_quantiles(times, ["column"], F.col("value")), f"{path}/times")

    values = valid_df.unpivot("crypto_type", list(MEASURES), "measure", "value")
    marginals = materialize(
        _quantiles(values, ["crypto_type", "measure"], F.log("value"))
        .groupBy("crypto_type")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("measure", _widen_quantiles()))
            ).alias("quantiles")
        )
    )
    mixing = F.pandas_udf(_mixing_matrices, "array<double>")("correlations").alias(
        "mixing"
    )
    copulas = _compute_rank_correlations(valid_df, marginals)
    store(
        marginals.join(copulas.select("crypto_type", mixing), "crypto_type"),
        f"{path}/coins",
    )


def sample_from_model(
    ids: DataFrame, path: str, exchanges: DataFrame, rng: HashRandomGenerator
) -> DataFrame:
    """Sample a complete observation for each ``record_id`` from the model saved at ``path``."""
    labels, times, coins = (
        ids.sparkSession.read.parquet(f"{path}/{name}")
        for name in ("labels", "times", "coins")
    )
    if times.isEmpty() and not ids.isEmpty():
        raise ValueError("The model was learned from no records.")
    slots = materialize(_compute_even_quantiles(labels, ["column"], LABEL_SLOTS))
    df = ids
    for name in LABELS:
        label = F.col("value").try_cast(RECORD_TYPES[name]).alias(name)
        label_lookup = slots.where(F.col("column") == name).select("point", label)
        df = lookup_join(
            df.withColumn("point", rng.bits(name) % LABEL_SLOTS), label_lookup, "point"
        )

    noise = F.array(*(draw_normal(rng, name) for name in MEASURES))
    df = _add_codegen_barrier(df.withColumn("noise", noise))
    df = lookup_join(df, coins.select("crypto_type", "mixing"), "crypto_type")
    df = df.withColumns(
        {name: _correlated_normal(i) for i, name in enumerate(MEASURES)}
    )
    df = df.withColumns({name: _normal_cdf(F.col(name)) for name in MEASURES})

    marginals = (
        F.col("quantiles")[name].alias(f"{name}_quantiles") for name in MEASURES
    )
    df = lookup_join(
        _add_codegen_barrier(df), coins.select("crypto_type", *marginals), "crypto_type"
    )
    measures = {
        name: _interpolate_quantile(F.col(f"{name}_quantiles"), F.col(name))
        for name in MEASURES
    }
    time_fraction = draw_fraction(rng.bits("timestamp"))
    elapsed_us = F.rint(
        1e6 * _interpolate_quantile(times.select("quantiles").scalar(), time_fraction)
    )
    timestamp = F.timestamp_add(
        "MICROSECOND", elapsed_us.cast("bigint"), timestamp_ntz_literal(_EPOCH)
    )
    df = _add_codegen_barrier(df.withColumns(measures)).withColumn(
        "timestamp", timestamp
    )
    return enrich(df, exchanges, "exchange").select(*RECORD_COLUMNS)


def _add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Break whole-stage code generation at this point without shuffling or repartitioning.

    Fused operators compile to one Java method, and the JVM won't JIT methods over 8,000 bytes.
    """
    return rows.coalesce(_MAX_PARTITIONS)


def _quantiles(df: DataFrame, keys: list[str], scale: Column) -> DataFrame:
    points = _compute_even_quantiles(
        materialize(_compress_value_counts(df, keys, scale)), keys, QUANTILES
    )
    sorted_values = F.sort_array(F.collect_list("value"))
    return points.groupBy(*keys, "total").agg(sorted_values.alias("quantiles"))


def _compress_value_counts(df: DataFrame, keys: list[str], scale: Column) -> DataFrame:
    """Compress the input to far fewer (``value``, ``count``) rows with identical quantiles.

    A histogram over ``scale``, which must be non-decreasing in the value, finds the bins that
    contain a quantile. Those keep their distinct values; every other bin collapses to its minimum.
    """
    size = F.count("*").alias("size")
    stddev = F.stddev_pop(scale).alias("spread")
    group_stats = materialize(df.groupBy(*keys).agg(size, stddev))
    if fits_window(df.sparkSession, largest(group_stats, "size")):
        return df.groupBy(*keys, "value").count()

    # Both the bin count and the values per bin grow with the square root of the group size.
    resolution = zero_if_null(F.try_divide(F.sqrt("size"), F.col("spread"))).alias(
        "fineness"
    )
    binned_df = lookup_join(df, group_stats.select(*keys, resolution), keys).select(
        *keys, "value", F.rint(scale * F.col("fineness")).alias("cell")
    )
    bin_aggs = F.min("value").alias("value"), F.count("*").alias("count")
    bins = materialize(binned_df.groupBy(*keys, "cell").agg(*bin_aggs))
    histogram = bins.select(*keys, F.col("cell").alias("value"), "count")
    quantile_bins = _compute_even_quantiles(histogram, keys, QUANTILES)
    target_bins = materialize(
        quantile_bins.groupBy(*keys).agg(F.collect_set("value").alias("wanted"))
    )

    is_target_bin = F.array_contains("wanted", F.col("cell"))
    target_values = lookup_join(
        binned_df, target_bins, keys, "semi", where=is_target_bin
    )
    other_bins = lookup_join(bins, target_bins, keys, "anti", where=is_target_bin)
    return (
        target_values.groupBy(*keys, "value")
        .count()
        .unionByName(other_bins.drop("cell"))
    )


def _compute_even_quantiles(
    counts: DataFrame, keys: list[str], num_points: int
) -> DataFrame:
    """Split each group into equal-count buckets (``point``) and return each midpoint ``value``."""
    totals = materialize(
        counts.groupBy(*keys).agg(
            F.sum("count").alias("total"), F.count("*").alias("different")
        )
    )
    max_distinct = largest(totals, "different")
    ranked_df = accumulate(
        counts, keys, ["value"], largest_group=max_distinct, before=sum_before("count")
    )
    start, stop = (
        F.ceil(rank / F.col("total") * num_points - 0.5)
        for rank in (F.col("before"), F.col("before") + F.col("count"))
    )
    quantile_values = lookup_join(ranked_df, totals, keys, "inner").where(start < stop)
    point = F.explode(F.sequence(start, stop - 1)).alias("point")
    return quantile_values.select(*keys, "total", "value", point)


def _widen_quantiles() -> Column:
    width = F.exp(-F.col("total") / _SMALL_SAMPLE_SIZE)
    return F.transform(
        "quantiles",
        lambda value, i: value * F.exp(width * ((i + 0.5) / QUANTILES - 0.5)),
    )


def _compute_rank_correlations(records: DataFrame, marginals: DataFrame) -> DataFrame:
    """Compute Spearman correlations per measure pair, approximating ranks from a few quantiles."""
    stride = QUANTILES // _RANK_STEPS

    def select_cutoffs(name: str) -> Column:
        cutoffs = F.filter(
            F.col("quantiles")[name], lambda _, i: i % stride == stride // 2
        )
        return cutoffs.alias(f"{name}_steps")

    def approx_rank(name: str) -> Column:
        return sum(
            F.signum(F.col(name) - F.get(f"{name}_steps", i))
            for i in range(_RANK_STEPS)
        )

    def correlation(a: str, b: str) -> Column:
        pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        # Round away floating-point differences caused by the order in which task results merge.
        return F.round(zero_if_null(pearson), 3)

    correlations = F.array(*(correlation(*pair) for pair in combinations(MEASURES, 2)))
    # Select the cutoffs before the join to avoid copying all of a coin's quantiles to each record.
    ranks = lookup_join(
        records,
        marginals.select("crypto_type", *map(select_cutoffs, MEASURES)),
        "crypto_type",
    )
    for name in MEASURES:
        ranks = _add_codegen_barrier(ranks.withColumn(name, approx_rank(name)))
    return ranks.groupBy("crypto_type").agg(correlations.alias("correlations"))


def _mixing_matrices(correlations: pd.Series) -> pd.Series:
    return correlations.map(_mixing_matrix)


def _mixing_matrix(rank_correlations: np.ndarray) -> np.ndarray:
    """Return the flattened matrix that induces these rank correlations in independent normals."""
    matrix = np.eye(len(MEASURES))
    matrix[np.triu_indices(len(MEASURES), 1)] = 2 * np.sin(
        math.pi * rank_correlations / 6
    )
    eigenvalues, eigenvectors = np.linalg.eigh(matrix, UPLO="U")
    matrix_sqrt = eigenvectors * np.sqrt(eigenvalues.clip(0)) @ eigenvectors.T
    return (matrix_sqrt / np.linalg.norm(matrix_sqrt, axis=1, keepdims=True)).ravel()


def _correlated_normal(row_index: int) -> Column:
    size = len(MEASURES)
    return sum(
        F.col("mixing")[row_index * size + i] * F.col("noise")[i] for i in range(size)
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 (Bowling et al., 2009)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z**3))


def _interpolate_quantile(quantiles: Column, share: Column) -> Column:
    position = clamp(share * QUANTILES - 0.5, 0.0, QUANTILES - 1.0)
    low, high = (
        quantiles[round_fn(position).cast("int")] for round_fn in (F.floor, F.ceil)
    )
    return low + position % 1 * (high - low)


@job
def lookalike_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a model to the observations and export synthetic data with the same distributions."""
    output = output or make_unique_path(spark, "lookalike")
    valid_df = materialize(filter_valid_records(read_records(spark, data_dir)))
    fit_generative_model(valid_df, f"{output}/model")
    ids = generate_record_ids(spark, valid_df.count() if rows is None else rows)
    exchanges = read_table(spark, data_dir, "exchanges")
    synthetic_df = materialize(
        sample_from_model(ids, f"{output}/model", exchanges, HashRandomGenerator(seed))
    )
    export_dataset(synthetic_df, f"{output}/dataset")
    return synthetic_df
