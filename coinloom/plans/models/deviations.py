"""Robust z-scores of each record's measures against per-coin baselines.

Baselines use the median and interquartile range, which are robust to outliers. Both are computed
from histograms, which have a bounded size for any number of records and, unlike quantile sketches,
do not depend on task completion order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinloom.functions.labels import normalize_label_fast
from coinloom.functions.numbers import safe_log, zero_if_null
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls
from coinloom.sources.workspace import materialize

SIGNALS = ("price", "price_jump", "coins_traded", "hash_rate", "fee", "energy_per_hash")
BASELINE_SCHEMA = "coin string, " + ", ".join(
    f"usual_{signal} struct<centre: double, spread: double>" for signal in SIGNALS
)

# Signals are logarithms, so this is a resolution of half a percent.
_HISTOGRAM_BIN_WIDTH = 0.005
_IQR_OF_NORMAL = 1.349
_MIN_RECORDS_PER_WEEK = 3
# A coin's own spread outweighs the pooled spread once it has more than this many records.
_PRIOR_RECORDS = 30


def extract_signals(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Deduplicate records and select the ``coin`` key, the row-level signals and ``extra_cols``."""
    signals = {
        "price": safe_log("price_usd"),
        "coins_traded": safe_log("volume_usd") - safe_log("price_usd"),
        "hash_rate": safe_log("hash_rate_ths"),
        "fee": safe_log("blockchain_fees_usd"),
        "energy_per_hash": safe_log("energy_consumption_kw")
        - safe_log("hash_rate_ths"),
    }
    # Single precision is sufficient for the signals and halves their shuffle and storage size.
    signal_cols = (value.cast("float").alias(name) for name, value in signals.items())
    coin = normalize_label_fast("crypto_type").alias("coin")
    return deduplicate_for_analysis(
        records, "timestamp", coin, *signal_cols, *extra_cols
    )


def with_price_jump(signals_df: DataFrame) -> DataFrame:
    """Add the ``price_jump`` signal: the log price minus the coin's weekly median log price."""
    with_week = signals_df.withColumn("week", F.trunc(F.to_date("timestamp"), "week"))
    weekly_stats = _compute_robust_stats(with_week, ["coin", "week"], "price")
    medians = weekly_stats.filter(F.col("count") >= _MIN_RECORDS_PER_WEEK).select(
        "coin", "week", "centre"
    )
    joined = lookup_join(with_week, materialize(medians), ["coin", "week"])
    return joined.withColumn("price_jump", F.expr("price - centre")).drop(
        "week", "centre"
    )


def coin_baselines(signals_df: DataFrame) -> DataFrame:
    """Return one row per coin with each signal's median (``centre``) and IQR-based ``spread``."""
    unpivoted = signals_df.unpivot("coin", list(SIGNALS), "signal", "value")
    count, spread = F.col("count"), F.col("spread")
    signal_window = Window.partitionBy("signal")
    pooled_spread = F.sum(count * spread).over(signal_window) / F.sum(count).over(
        signal_window
    )
    smoothed_spread = (count * spread + _PRIOR_RECORDS * pooled_spread) / (
        count + _PRIOR_RECORDS
    )
    baseline = F.struct(
        "centre",
        F.greatest(smoothed_spread, F.lit(_HISTOGRAM_BIN_WIDTH)).alias("spread"),
    )
    return (
        _compute_robust_stats(unpivoted, ["coin", "signal"], "value")
        .withColumn("usual", baseline)
        .groupBy("coin")
        .agg(
            *(
                F.max(F.when(F.col("signal") == signal, F.col("usual"))).alias(
                    f"usual_{signal}"
                )
                for signal in SIGNALS
            )
        )
    )


def standardise(signals_df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Convert each signal to a per-coin robust z-score, or 0 if the signal or baseline is null."""

    def z_score(signal: str) -> Column:
        baseline = F.col(f"usual_{signal}")
        return zero_if_null((F.col(signal) - baseline["centre"]) / baseline["spread"])

    joined = lookup_join(signals_df, baselines, "coin")
    z_scores = {signal: z_score(signal) for signal in SIGNALS}
    return joined.withColumns(z_scores).select(*signals_df.columns)


def _compute_robust_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    bin_index = (
        F.rint(F.col(value_col) / _HISTOGRAM_BIN_WIDTH).cast("int").alias("steps")
    )
    histogram = drop_nulls(df, value_col).groupBy(*keys, bin_index).count()
    quartiles = F.percentile("steps", [0.25, 0.5, 0.75], F.col("count"))
    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        (quartiles[1] * _HISTOGRAM_BIN_WIDTH).alias("centre"),
        ((quartiles[2] - quartiles[0]) * _HISTOGRAM_BIN_WIDTH / _IQR_OF_NORMAL).alias(
            "spread"
        ),
    )
