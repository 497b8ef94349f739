"""Pairwise correlation of the coins' daily returns.

The correlation matrix is computed without emitting a row per pair of returns. Coins are hashed
into blocks, and each task computes one tile of the matrix from the daily series of two blocks.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.plans.prices.closes import (
    collect_series,
    get_daily_closes,
    compute_daily_returns,
)
from coinloom.registry import job
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

MIN_SHARED_DAYS = 3
COINS_PER_BLOCK = 256

_COLUMNS = ["coin_a", "coin_b", "shared_days", "correlation"]
_SCHEMA = "coin_a string, coin_b string, shared_days int, correlation double"


def correlate_returns(
    returns: DataFrame, coins_per_block: int = COINS_PER_BLOCK
) -> DataFrame:
    """Compute the Pearson correlation of each coin pair over the days both have a return."""
    series = materialize(collect_series(returns, "log_return"))
    num_blocks = max(1, math.ceil(series.count() / coins_per_block))
    return (
        series.withColumn("days", F.transform("days", F.unix_date))
        .withColumn("block", F.pmod(F.hash("crypto_type"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("low", "high")
        .applyInPandas(_correlate_tile, _SCHEMA)
    )


def _correlate_tile(blocks: tuple, tile: pd.DataFrame) -> pd.DataFrame:
    days = np.unique(np.concatenate(tile["days"].tolist()))
    returns = np.full((len(tile), len(days)), np.nan)
    for row_idx, (coin_days, values) in enumerate(
        zip(tile["days"], tile["values"], strict=True)
    ):
        returns[row_idx, np.searchsorted(days, coin_days)] = values

    coins = tile["crypto_type"].to_numpy()
    block_ids = tile["block"].to_numpy()
    is_diagonal = blocks[0] == blocks[1]
    rows = []
    for coin, block_id, coin_returns in zip(coins, block_ids, returns, strict=True):
        has_overlap = (~np.isnan(returns + coin_returns)).any(axis=1)
        pair_mask = (
            has_overlap & (coins > coin) & (is_diagonal | (block_ids != block_id))
        )
        results = zip(
            coins[pair_mask], *_pearson(coin_returns, returns[pair_mask]), strict=True
        )
        rows.extend((coin, *result) for result in results)
    return pd.DataFrame(rows, columns=_COLUMNS)


def _pearson(
    coin_returns: np.ndarray, other_returns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared day count and correlation with each other series; NaN marks missing days."""
    is_shared = ~np.isnan(other_returns + coin_returns)
    shared_days = is_shared.sum(axis=1)
    paired_returns = np.where(
        is_shared, np.stack(np.broadcast_arrays(coin_returns, other_returns)), np.nan
    )
    has_variance = (
        np.nanmin(paired_returns, axis=2) < np.nanmax(paired_returns, axis=2)
    ).all(axis=0)
    centred = paired_returns - np.nanmean(paired_returns, axis=2, keepdims=True)
    denominator = np.sqrt(np.nansum(centred**2, axis=2)).prod(axis=0)
    denominator[~has_variance | (shared_days < MIN_SHARED_DAYS)] = np.nan
    return shared_days, np.clip(
        np.nansum(centred.prod(axis=0), axis=1) / denominator, -1, 1
    )


@job
def coin_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of coins."""
    return correlate_returns(
        compute_daily_returns(get_daily_closes(read_records(spark, data_dir)))
    )
