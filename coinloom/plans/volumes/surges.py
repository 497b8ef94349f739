"""Detect observations whose volume is far above the coin's trailing 24-hour mean.

A sliding window would put each coin in a single task and recompute the frame for every row.
Instead, the 24-hour lookback is split at midnight: yesterday from the same time of day onward,
and today up to that time. Both parts are running sums that can be distributed over any number of
tasks, and neither needs a subtraction that could lose precision after a very large volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_positive
from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import accumulate, sum_after, sum_before
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls
from coinloom.registry import job
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

_COIN_TIMESTAMP_KEYS = ["crypto_type", "timestamp"]
_COIN_DAY_KEYS = ["crypto_type", "day"]


def find_surges(
    records: DataFrame, factor: float = 5.0, min_history: int = 5
) -> DataFrame:
    """Find volumes above ``factor`` times a trailing mean of at least ``min_history`` records."""
    trades = (
        drop_nulls(records, *_COIN_TIMESTAMP_KEYS)
        .filter(is_positive("volume_usd"))
        .select("record_id", *_COIN_TIMESTAMP_KEYS, "volume_usd")
    )
    threshold = factor * F.col("history_mean_usd")
    surge_stats = materialize(
        _compute_trailing_stats(deduplicate_for_analysis(trades))
        .filter(
            (F.col("history_count") >= min_history) & (F.col("largest") > threshold)
        )
        .drop("largest")
    )
    # Prefilter on the minimum threshold per coin and day, so few records reach the final join.
    daily_min_means = surge_stats.groupBy(*_COIN_DAY_KEYS).agg(
        F.min("history_mean_usd").alias("history_mean_usd")
    )
    exceeds_threshold = F.col("volume_usd") > threshold
    dated_trades = trades.withColumn("day", F.to_date("timestamp"))
    candidates = deduplicate_for_analysis(
        lookup_join(
            dated_trades,
            daily_min_means,
            _COIN_DAY_KEYS,
            "semi",
            where=exceeds_threshold,
        )
    )
    return lookup_join(
        candidates.drop("day"),
        surge_stats.drop("day"),
        _COIN_TIMESTAMP_KEYS,
        "inner",
        where=exceeds_threshold,
    )


def _compute_trailing_stats(trades: DataFrame) -> DataFrame:
    """Compute the ``largest`` volume and trailing 24-hour count and mean per coin and timestamp."""
    timestamp_stats = trades.groupBy(*_COIN_TIMESTAMP_KEYS).agg(
        F.count("*").alias("records"),
        F.sum("volume_usd").alias("volume"),
        F.max("volume_usd").alias("largest"),
    )
    # Copy each row 24 hours ahead; the copy sorts just after the last row whose lookback covers it.
    stacked_df = timestamp_stats.selectExpr(
        "crypto_type",
        "records",
        "volume",
        "largest",
        "stack(2, timestamp, false, timestamp + INTERVAL 24 HOURS, true) AS (timestamp, is_echo)",
    ).withColumn("day", F.to_date("timestamp"))
    is_shifted = F.col("is_echo")
    running_totals = accumulate(
        stacked_df,
        _COIN_DAY_KEYS,
        ["timestamp", "is_echo"],
        records_today=sum_before(F.when(~is_shifted, F.col("records"))),
        volume_today=sum_before(F.when(~is_shifted, F.col("volume"))),
        records_yesterday=sum_after(F.when(is_shifted, F.col("records"))),
        volume_yesterday=sum_after(F.when(is_shifted, F.col("volume"))),
    )
    count = F.col("records_yesterday") + F.col("records_today")
    mean = F.try_divide(F.col("volume_yesterday") + F.col("volume_today"), count)
    return running_totals.filter(~is_shifted).select(
        *_COIN_TIMESTAMP_KEYS,
        "day",
        "largest",
        count.alias("history_count"),
        mean.alias("history_mean_usd")
    )


@job
def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volumes greater than five times the coin's trailing 24-hour mean."""
    return find_surges(read_records(spark, data_dir))
