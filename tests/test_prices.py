"""Tests that price models and long time series match naive reference implementations."""

from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coinloom.plans.prices.bias import (
    estimate_price_factors,
    exchange_price_bias,
    fit_price_factors,
)
from coinloom.plans.prices.candles import daily_candles
from coinloom.plans.prices.closes import get_daily_closes, compute_daily_returns
from coinloom.plans.prices.correlation import coin_return_correlation, correlate_returns
from coinloom.plans.prices.levels import find_optimal_segmentation, price_level_breaks
from coinloom.plans.prices.outliers import clipped_mean_price
from coinloom.plans.prices.trends import compute_price_trends
from coinloom.registry import get_reference_sql
from coinloom.sources.tables import literal_table, read_records
from tests.building import make_dataframe, make_record, write_tables
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
    to_pandas,
)

QUOTES_SQL = """SELECT DISTINCT * FROM market_records
    WHERE crypto_type IS NOT NULL AND exchange IS NOT NULL AND timestamp IS NOT NULL
        AND isfinite(price_usd) AND price_usd > 0 AND is_anomaly IS NOT TRUE"""


def solve_ridge_factors(quotes: pd.DataFrame) -> list[tuple]:
    """Compute price factors by closed-form ridge regression on one-hot encoded exchanges."""
    group_keys = [quotes.crypto_type, quotes.timestamp.dt.date]
    dummies = pd.get_dummies(quotes.exchange, dtype=float)
    log_prices = np.log(quotes.price_usd)
    design = (dummies - dummies.groupby(group_keys).transform("mean")).to_numpy()
    biases = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ log_prices
    )
    counts = dummies.sum().astype(int).tolist()
    return list(zip(dummies.columns, counts, np.exp(biases).tolist(), strict=True))


def test_price_factors_match_ridge_solution(market):
    expected = solve_ridge_factors(to_pandas(run_sql(QUOTES_SQL, market[1])))
    assert_same_rows(collect_rows(exchange_price_bias(*market)), expected)


def test_price_factors_handle_sparsely_connected_and_disconnected_exchanges(spark):
    pairs = [*pairwise("ABCDE"), ("X", "Y"), ("Z", "Z")]
    records = [
        make_record(
            100 * pair_id + n,
            crypto_type=str(pair_id),
            exchange=pair[n % 2],
            price_usd=1.0 + n % 2,
        )
        for pair_id, pair in enumerate(pairs)
        for n in range(5 + 10 * pair_id)
    ]
    factors = collect_rows(estimate_price_factors(make_dataframe(spark, records)))
    assert_same_rows(factors, solve_ridge_factors(pd.DataFrame(records)))


def test_price_factors_converge_for_a_trillion_records(spark):
    biases = [0.02, -0.03, 0.01, 0.0]
    counts = [10**11, 10**10, 10**9, 1]
    aggregates = [
        ("Aurel", date(2025, 1, day), exchange, count, day + bias)
        for day in range(1, 11)
        for exchange, bias, count in zip("ABCD", biases, counts, strict=True)
    ]
    schema = "crypto_type string, day date, exchange string, records bigint, log_price double"
    factors = sorted(
        collect_rows(fit_price_factors(literal_table(spark, aggregates, schema)))
    )
    assert [factor for _, _, factor in factors] == pytest.approx(
        np.exp(biases), rel=1e-9
    )


def cost(segments) -> float:
    return sum(len(segment) * segment.var() + 0.25 for segment in segments)


@given(st.lists(st.floats(-2, 2), min_size=1, max_size=8))
def test_optimal_segmentation_matches_brute_force_cost(values):
    values = np.array(values)
    positions = range(1, len(values))
    splits = (
        split for size in range(len(values)) for split in combinations(positions, size)
    )
    segments = np.split(values, np.unique(find_optimal_segmentation(values, 0.25))[1:])
    assert cost(segments) == pytest.approx(
        min(cost(np.split(values, split)) for split in splits), abs=1e-9
    )


def test_price_level_periods_cover_each_series_at_minimum_cost(market):
    closes = to_pandas(
        run_sql(get_reference_sql(daily_candles), market[1])
    ).sort_values("day")
    periods = to_pandas(price_level_breaks(*market)).sort_values("first_day")
    assert periods.closes.sum() == len(closes)
    for coin, history in closes.groupby("crypto_type"):
        coin_periods = periods[periods.crypto_type == coin]
        log_prices = np.log(history.close_usd.to_numpy())
        ends = coin_periods.closes.cumsum().to_numpy()
        segments = np.split(log_prices, ends[:-1])
        assert list(coin_periods.first_day) == list(
            history.day.iloc[ends - coin_periods.closes]
        )
        assert list(coin_periods.last_day) == list(history.day.iloc[ends - 1])
        assert list(coin_periods.level_usd) == pytest.approx(
            [np.exp(segment.mean()) for segment in segments]
        )

        min_costs = [0.0]
        for end in range(len(log_prices)):
            reversed_deltas = log_prices[end::-1] - log_prices[end]
            sse = np.cumsum(reversed_deltas**2) - np.cumsum(
                reversed_deltas
            ) ** 2 / np.arange(1, end + 2)
            min_costs.append((min_costs[::-1] + sse).min() + 0.25)
        assert cost(segments) == pytest.approx(min_costs[-1], abs=1e-9)


def test_correlations_are_independent_of_block_size(spark, sample_dir):
    returns_df = compute_daily_returns(
        get_daily_closes(read_records(spark, sample_dir))
    )
    expected = run_sql(get_reference_sql(coin_return_correlation), sample_dir)
    assert_same_table(correlate_returns(returns_df, coins_per_block=25), expected)


def test_ema_is_numerically_stable_on_long_series(spark):
    closes = [
        ("Aurel", date(1990, 1, 1) + timedelta(7 * n), 1.0 + n % 13)
        for n in range(1_500)
    ]
    closes_df = literal_table(
        spark, closes, "crypto_type string, day date, close_usd double"
    )
    trend = to_pandas(compute_price_trends(closes_df)).sort_values("day")
    expected = trend.close_usd.ewm(span=20, adjust=False).mean()
    assert trend.ema_20.to_numpy() == pytest.approx(expected.to_numpy(), rel=1e-9)


@pytest.mark.parametrize(
    "prices",
    [
        pytest.param(
            [1.0] * 30 + [10.0**n for n in range(1, 14)], id="more than ten passes"
        ),
        pytest.param(
            1e6 + np.random.default_rng(3).standard_cauchy(3_000), id="dense at the cut"
        ),
        pytest.param([0.1] * 50, id="constant"),
    ],
)
def test_clipped_mean_matches_reference_sql(any_scale, tmp_path, prices):
    records = [make_record(n, price_usd=price) for n, price in enumerate(prices)]
    data_dir = write_tables(tmp_path, {"market_records": records})
    expected = run_sql(get_reference_sql(clipped_mean_price), data_dir)
    assert_same_table(clipped_mean_price(any_scale, data_dir), expected)


@pytest.mark.parametrize("year", [1700, 2025, 9999])
def test_daily_close_uses_latest_price_and_breaks_ties_by_id(spark, year):
    timestamp = datetime(year, 3, 9, 2, 30)
    microsecond = timedelta(microseconds=1)
    ticks = [
        ("later", 2**63 - 1, timestamp, 1.0),
        ("later", -(2**63), timestamp + microsecond, 2.0),
        ("tied", 2**63 - 2, timestamp, 3.0),
        ("tied", 2**63 - 3, timestamp, 4.0),
        ("tied", -1, timestamp, 5.0),
    ]
    records = [
        make_record(n, crypto_type=coin, timestamp=ts, price_usd=price)
        for coin, n, ts, price in ticks
    ]
    closes_df = get_daily_closes(make_dataframe(spark, records)).select(
        "crypto_type", "close_usd"
    )
    assert dict(collect_rows(closes_df)) == {"later": 2.0, "tied": 3.0}
