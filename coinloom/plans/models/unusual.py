"""Unsupervised anomaly scoring that ignores the source-provided anomaly flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_positive, zero_if_null
from coinloom.operators.selection import group_size_ceil_div, values_at_ranks
from coinloom.plans.models.deviations import (
    SIGNALS,
    coin_baselines,
    extract_signals,
    standardise,
    with_price_jump,
)
from coinloom.registry import job
from coinloom.schema import MEASURES
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

# The z-score assigned to a measure that is zero, negative, NaN or infinite.
INVALID_VALUE_DEVIATION = 6.0


def score_records(records: DataFrame) -> DataFrame:
    """Compute each record's ``score`` as the Euclidean norm of its per-coin robust z-scores."""
    invalid_count = sum(
        zero_if_null((~is_positive(name)).cast("int")) for name in MEASURES
    )
    base_signals_df = materialize(
        extract_signals(records, invalid_count.alias("impossible"))
    )
    signals_df = with_price_jump(base_signals_df)
    z_scores = standardise(signals_df, materialize(coin_baselines(signals_df)))
    sum_of_squares = sum(F.col(signal) ** 2 for signal in SIGNALS)
    distance = F.sqrt(sum_of_squares + F.col("impossible") * INVALID_VALUE_DEVIATION**2)
    return z_scores.select("record_id", distance.alias("score"))


def flag_top_scores(scores: DataFrame, divisor: int = 100) -> DataFrame:
    """Flag exactly the top ``ceil(count / divisor)`` records by score, breaking ties by lowest id."""
    with_sort_key = materialize(scores).withColumn("place", -F.col("score"))
    cutoff = values_at_ranks(
        with_sort_key, [], "place", {"last": group_size_ceil_div(divisor)}, "record_id"
    ).select("last")
    is_suspect = F.struct("place", "record_id") <= cutoff.scalar()
    return with_sort_key.select(*scores.columns, is_suspect.alias("suspect"))


@job
def anomaly_scores_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every observation using only its measures and flag the top 1% for review."""
    return flag_top_scores(score_records(read_records(spark, data_dir)))
