"""Forecast next-day value at risk (VaR) with a GARCH(1,1) model of each coin's daily returns.

The next day's variance is ``omega + alpha * return**2 + beta * variance`` (Bollerslev, 1986).
``omega`` is set by variance targeting, and ``alpha`` and ``beta`` maximise the Gaussian
likelihood. Each coin's parameters are then shrunk towards the pooled estimates, more strongly for
shorter histories, so that one model covers all coins. Days without a return are skipped.
"""

from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import zero_if_null
from coinloom.plans.models.holdout import TEST_FROM
from coinloom.plans.prices.closes import (
    DAYS_PER_YEAR,
    collect_series,
    get_daily_closes,
    compute_daily_returns,
)
from coinloom.registry import job
from coinloom.schema import to_ddl
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

MAX_PERSISTENCE = 0.995
CONFIDENCE = 0.99

# Number of returns at which the per-coin and pooled estimates have equal weight.
_PRIOR_RETURNS = {"log_variance": 3, "alpha": 30, "beta": 30}
_MIN_VARIANCE = 1e-12
_GRID_POINTS = 11
_GRID_REFINEMENTS = 3


def fit_garch_models(series: DataFrame, training_returns: Column) -> DataFrame:
    """Fit each coin's ``training_returns`` and add ``omega``, ``alpha`` and ``beta`` columns.

    Coins without training returns get the pooled parameters, which are null if no coin has any.
    """
    fit_udf = F.pandas_udf(
        _fit_garch_batch, to_ddl(dict.fromkeys(_PRIOR_RETURNS, "double"))
    )
    coin_fits = materialize(
        series.withColumns(
            {
                "train_returns": F.size(training_returns),
                "own": fit_udf(training_returns),
            }
        )
    )
    train_count = F.col("train_returns")

    def shrink_estimate(name: str) -> Column:
        weighted_estimate = train_count * F.col("own")[name]
        prior_weight = _PRIOR_RETURNS[name]
        pooled_estimate = coin_fits.agg(
            F.try_divide(F.sum(weighted_estimate), F.sum(train_count))
        ).scalar()
        return (weighted_estimate + prior_weight * pooled_estimate) / (
            train_count + prior_weight
        )

    models = coin_fits.withColumns(
        {name: shrink_estimate(name) for name in _PRIOR_RETURNS}
    ).drop("own")
    return models.withColumn("omega", F.expr("exp(log_variance) * (1 - alpha - beta)"))


def forecast_risk(returns: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Return each coin's fitted parameters and forecast for the day after its last return.

    ``value_at_risk`` is the one-day VaR at the given confidence level, expressed as a fraction of
    the position's value.
    """
    models = fit_garch_models(collect_series(returns, "log_return"), F.col("values"))
    variance = F.aggregate("values", F.exp("log_variance"), _next_variance)
    volatility = F.col("daily_volatility")
    return models.withColumn("daily_volatility", F.sqrt(variance)).select(
        "crypto_type",
        F.date_add(F.element_at("days", -1), 1).alias("forecast_day"),
        F.size("values").alias("return_count"),
        "omega",
        "alpha",
        "beta",
        volatility,
        (volatility * DAYS_PER_YEAR**0.5).alias("annual_volatility"),
        (1 - F.exp(-NormalDist().inv_cdf(confidence) * volatility)).alias(
            "value_at_risk"
        ),
    )


def backtest_risk(
    returns: DataFrame, test_from: date = TEST_FROM, confidence: float = CONFIDENCE
) -> DataFrame:
    """Fit on returns before ``test_from`` and count each coin's VaR breaches in the test period.

    ``kupiec_statistic`` is the likelihood ratio statistic for that count (Kupiec, 1995). A value
    above 3.84 rejects the VaR confidence level at 5% significance. Every coin with a forecast gets
    a row, with null metrics if it has no test returns or no model could be fitted.
    """
    train_count = F.size(F.filter("days", lambda day: day < test_from))
    models = fit_garch_models(
        collect_series(returns, "log_return"), F.slice("values", 1, train_count)
    )

    def build_state(variance: Column, breaches: Column) -> Column:
        return F.struct(variance.alias("variance"), breaches.alias("breaches"))

    def update_state(acc: Column, point: Column) -> Column:
        breach_threshold = -NormalDist().inv_cdf(confidence) * F.sqrt(acc["variance"])
        breach = (
            (point["days"] >= test_from) & (point["values"] < breach_threshold)
        ).cast("bigint")
        variance = _next_variance(acc["variance"], point["values"])
        return build_state(variance, acc["breaches"] + breach)

    initial_state = build_state(F.exp("log_variance"), F.lit(0).cast("bigint"))
    breach_count = F.aggregate(
        F.arrays_zip("days", "values"), initial_state, update_state
    )["breaches"]
    test_count = (F.size("values") - F.col("train_returns")).cast("bigint")
    results = models.select(
        "crypto_type",
        "train_returns",
        test_count.alias("test_returns"),
        F.when(test_count > 0, breach_count).alias("breaches"),
    )
    breaches = F.col("breaches")
    test_days = F.when(breaches.isNotNull(), F.col("test_returns"))
    expected = test_days * (1 - confidence)
    statistic = 2 * (
        _log_likelihood_ratio_term(breaches, expected)
        + _log_likelihood_ratio_term(test_days - breaches, test_days - expected)
    )
    return results.withColumns(
        {
            "expected_breaches": expected,
            "kupiec_statistic": F.when(test_days > 0, statistic),
        }
    )


def _next_variance(variance: Column, log_return: Column) -> Column:
    return F.col("omega") + F.col("alpha") * log_return**2 + F.col("beta") * variance


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    return zero_if_null(observed * F.log(observed / expected))


def _fit_garch_batch(series: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(fit_garch, series), columns=list(_PRIOR_RETURNS))


def fit_garch(returns: np.ndarray) -> tuple[float, float, float]:
    """Return the log long-run variance, plus ``alpha`` and ``beta`` from a coarse-to-fine grid search."""
    squared_returns = returns**2
    long_run_variance = max(
        squared_returns.sum() / max(len(squared_returns), 1), _MIN_VARIANCE
    )

    # Search over persistence (alpha + beta) and alpha's share of it, so every model is stationary.
    centre, radius = np.array([0.5, 0.5]), 0.5
    for _ in range(_GRID_REFINEMENTS):
        axes = np.clip(
            centre[:, None] + np.linspace(-radius, radius, _GRID_POINTS), 0, 1
        )
        grid = np.reshape(np.meshgrid(*axes), (2, -1))
        alpha, beta = MAX_PERSISTENCE * grid[0] * [grid[1], 1 - grid[1]]
        omega = long_run_variance * (1 - alpha - beta)
        variances = np.vstack(
            [
                np.full_like(omega, long_run_variance),
                omega + np.outer(squared_returns, alpha),
            ]
        )
        for day in range(len(returns)):
            variances[day + 1] += beta * variances[day]
        loss = (np.log(variances[:-1]) + squared_returns[:, None] / variances[:-1]).sum(
            axis=0
        )
        best_idx = loss.argmin()
        centre = grid[:, best_idx]
        radius = 2 * radius / (_GRID_POINTS - 1)
    return np.log(long_run_variance), alpha[best_idx], beta[best_idx]


@job
def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each coin's volatility and 99% value at risk for the day after its last return."""
    return forecast_risk(
        compute_daily_returns(get_daily_closes(read_records(spark, data_dir)))
    )


@job
def value_at_risk_backtest(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Backtest each coin's value at risk forecast on out-of-sample returns."""
    return backtest_risk(
        compute_daily_returns(get_daily_closes(read_records(spark, data_dir))),
        test_from,
    )
