"""Segment each coin's history into periods of stable price level using change point detection.

The segmentation minimises the sum of squared deviations of the log closes from their segment mean,
plus a penalty per segment. It is solved exactly with PELT, a pruned dynamic programming algorithm
(Killick, Fearnhead and Eckley, 2012).
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from coinloom.plans.prices.closes import collect_series, get_daily_closes
from coinloom.registry import job
from coinloom.sources.tables import read_records

CHANGE_POINT_PENALTY = 0.25


def find_stable_periods(
    closes: DataFrame, penalty: float = CHANGE_POINT_PENALTY
) -> DataFrame:
    """Return one row per coin and segment, with the geometric mean close as ``level_usd``."""

    def segment_batch(series: pd.Series) -> pd.Series:
        return series.map(lambda values: find_optimal_segmentation(values, penalty))

    series = collect_series(
        closes.withColumn("log_close", F.log("close_usd")), "log_close"
    )
    segment_starts = F.pandas_udf(segment_batch, ArrayType(IntegerType()))("values")
    return (
        series.withColumn("period", segment_starts)
        .select("crypto_type", F.inline(F.arrays_zip("days", "values", "period")))
        .groupBy("crypto_type", "period")
        .agg(
            F.min("days").alias("first_day"),
            F.max("days").alias("last_day"),
            F.count("*").cast("int").alias("closes"),
            F.exp(F.avg("values")).alias("level_usd"),
        )
        .drop("period")
    )


def find_optimal_segmentation(values: np.ndarray, penalty: float) -> np.ndarray:
    """Return the start index of the segment that contains each value."""
    centred = values - values.mean()
    cum_sums, cum_squares = (
        np.concatenate([[0.0], np.cumsum(centred**power)]) for power in (1, 2)
    )
    min_cost = np.zeros(len(values) + 1)
    last_start = np.zeros(len(values) + 1, dtype=np.int32)
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        segment_costs = (
            cum_squares[end]
            - cum_squares[starts]
            - (cum_sums[end] - cum_sums[starts]) ** 2 / (end - starts)
        )
        costs = min_cost[starts] + segment_costs
        min_cost[end], last_start[end] = costs.min() + penalty, starts[costs.argmin()]
        # Prune starts that exceed the minimum cost by more than the penalty; they cannot be optimal.
        starts = np.append(starts[costs <= min_cost[end]], end)

    segment_starts = np.empty(len(values), dtype=np.int32)
    end = len(values)
    while end:
        segment_starts[last_start[end] : end] = last_start[end]
        end = last_start[end]
    return segment_starts


@job
def price_level_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each coin's price history into periods of stable price level."""
    return find_stable_periods(get_daily_closes(read_records(spark, data_dir)))
