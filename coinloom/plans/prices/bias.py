"""Estimate each exchange's price premium or discount relative to the market.

Log prices are modelled as a coin-day fixed effect plus an exchange bias, and fitted by least
squares with a unit ridge (L2) penalty on the biases. Eliminating the fixed effects leaves a
linear system in the biases alone, with one entry per pair of exchanges that quote a coin on the
same day. The system is aggregated in one pass. Its size is independent of the number of records,
coins or days, so a single task solves it with the conjugate gradient method.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls
from coinloom.plans.prices.closes import filter_valid_prices
from coinloom.registry import job
from coinloom.sources.tables import read_records

# All eigenvalues of the system are at least 1, so the residual norm bounds each bias's error.
TOLERANCE = 1e-10
MAX_ITERATIONS = 10_000

_COIN_DAY_KEYS = ("crypto_type", "day")


def estimate_price_factors(records: DataFrame) -> DataFrame:
    """Return each exchange's ``records`` count and ``price_factor``; the factors multiply to 1."""
    quotes = deduplicate_for_analysis(
        drop_nulls(filter_valid_prices(records), "exchange"),
        "crypto_type",
        F.to_date("timestamp").alias("day"),
        "exchange",
        "price_usd",
    )
    daily_stats = quotes.groupBy(*_COIN_DAY_KEYS, "exchange").agg(
        F.count("*").alias("records"), F.avg(F.log("price_usd")).alias("log_price")
    )
    return fit_price_factors(daily_stats)


def fit_price_factors(daily_stats: DataFrame) -> DataFrame:
    """Fit price factors from ``records`` and mean ``log_price`` per coin, day and exchange."""
    schema = "exchange string, records bigint, price_factor double"
    return (
        _build_linear_system(daily_stats)
        .groupBy()
        .applyInPandas(_solve_price_factors, schema)
    )


def _build_linear_system(daily_stats: DataFrame) -> DataFrame:
    """Sum the ``weight`` and weighted log price difference (``gap``) per exchange pair ``a < b``.

    Diagonal rows (``a == b``) hold the exchange's record count in ``records``.
    """
    quotes = F.sort_array(F.collect_list(F.struct("exchange", "records", "log_price")))
    coin_days = daily_stats.groupBy(*_COIN_DAY_KEYS).agg(
        quotes.alias("quotes"), F.sum("records").alias("total")
    )
    pairs = coin_days.select("*", F.posexplode("quotes").alias("position", "b")).select(
        "total", "b", F.explode(F.slice("quotes", 1, F.col("position") + 1)).alias("a")
    )
    weight = F.col("a.records") / F.col("total") * F.col("b.records")
    return pairs.groupBy(
        F.col("a.exchange").alias("a"), F.col("b.exchange").alias("b")
    ).agg(
        F.sum(weight).alias("weight"),
        F.sum(weight * (F.col("a.log_price") - F.col("b.log_price"))).alias("gap"),
        F.sum("a.records").alias("records"),
    )


def _solve_price_factors(system: pd.DataFrame) -> pd.DataFrame:
    system = system.sort_values(["a", "b"])
    exchanges = system[system.a == system.b]
    pairs = system[system.a != system.b]
    a_idx, b_idx = (
        pd.Index(exchanges.a).get_indexer(names) for names in (pairs.a, pairs.b)
    )
    biases = _solve_conjugate_gradient(
        len(exchanges), a_idx, b_idx, pairs.weight.to_numpy(), pairs.gap.to_numpy()
    )
    return pd.DataFrame(
        {
            "exchange": exchanges.a,
            "records": exchanges.records,
            "price_factor": np.exp(biases),
        }
    )


def _solve_conjugate_gradient(
    size: int,
    a_idx: np.ndarray,
    b_idx: np.ndarray,
    weights: np.ndarray,
    weighted_diffs: np.ndarray,
) -> np.ndarray:
    """Solve for the biases using conjugate gradients with a Jacobi (diagonal) preconditioner.

    The biases sum to zero, so every search direction is mean-centred. Rounding error leaves the
    residual with a nonzero sum that no step can remove. That sum is subtracted across the exchanges
    in proportion to their diagonal weights.
    """

    def net_by_exchange(pair_values: np.ndarray) -> np.ndarray:
        return np.bincount(a_idx, pair_values, size) - np.bincount(
            b_idx, pair_values, size
        )

    diagonal = (
        1.0 + np.bincount(a_idx, weights, size) + np.bincount(b_idx, weights, size)
    )
    biases = np.zeros(size)
    direction = np.zeros(size)
    residual = net_by_exchange(weighted_diffs)
    prev_rho = np.inf
    for _ in range(MAX_ITERATIONS):
        residual = residual - diagonal * residual.sum() / diagonal.sum()
        if np.linalg.norm(residual) <= TOLERANCE:
            return biases
        preconditioned = residual / diagonal
        rho = residual @ preconditioned
        direction = preconditioned - preconditioned.mean() + rho / prev_rho * direction
        matvec = direction + net_by_exchange(
            weights * (direction[a_idx] - direction[b_idx])
        )
        step_size = rho / (direction @ matvec)
        prev_rho = rho
        biases = biases + step_size * direction
        residual = residual - step_size * matvec
    raise RuntimeError(
        f"The exchange biases did not converge in {MAX_ITERATIONS} steps."
    )


@job
def exchange_price_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each exchange's price factor, controlling for which coins it trades and when."""
    return estimate_price_factors(read_records(spark, data_dir))
