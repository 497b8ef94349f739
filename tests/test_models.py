"""The models are accurate on held-out records, repeatable, and blind to what they predict."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import numpy as np
import pytest

from coinloom.plans.models.activity import region_activity_forecast
from coinloom.plans.models.classifier import anomaly_classifier
from coinloom.plans.models.fees import fee_imputation
from coinloom.plans.models.segments import record_segments
from coinloom.plans.models.unusual import anomaly_scores_unlabelled
from coinloom.plans.models.volatility import (
    backtest_risk,
    fit_garch,
    forecast_risk,
    value_at_risk_backtest,
    volatility_forecast,
)
from coinloom.plans.prices.trends import rolling_volatility
from coinloom.registry import get_reference_sql
from coinloom.schema import MEASURES
from coinloom.sources.tables import literal_table
from tests.building import make_record, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql, to_pandas

TEST_PERIOD_FILTER = "timestamp >= '2025-10-01'"
# For each model of single records, an alteration of the data that it has to be blind to.
LEAKAGE_PERTURBATIONS = {
    anomaly_classifier: f"if({TEST_PERIOD_FILTER}, NOT is_anomaly, is_anomaly) AS is_anomaly",
    anomaly_scores_unlabelled: "NOT is_anomaly AS is_anomaly",
    fee_imputation: f"blockchain_fees_usd * if({TEST_PERIOD_FILTER}, 3, 1) AS blockchain_fees_usd",
    record_segments: "NULL AS hq",
}


def load_distinct_records(data_dir, condition="true"):
    rows = run_sql(f"SELECT DISTINCT * FROM market_records WHERE {condition}", data_dir)
    return index_by_record_id(rows)


def index_by_record_id(result):
    return to_pandas(result).set_index("record_id").sort_index()


def altered(data_dir, folder, replacement):
    """A copy of the data with one column replaced, in reverse order and with each row doubled."""
    records = run_sql(f"SELECT * REPLACE ({replacement}) FROM market_records", data_dir)
    regions = run_sql("FROM market_regions", data_dir).to_pylist()
    tables = {
        "market_records": records.to_pylist()[::-1] * 2,
        "market_regions": regions,
    }
    return write_tables(folder, tables, files=3)


def area_under_roc(scores, flags):
    judged = flags.dropna().astype(bool)
    ranks = scores[judged.index].rank()
    hits = judged.sum()
    return (ranks[judged].sum() - hits * (hits + 1) / 2) / (hits * (len(judged) - hits))


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def data_dirs(sample_dir, awkward_dir):
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def result_of(spark, large_scale, data_dirs, outputs):
    """The result of a model on the sample, the altered sample or the awkward data, run at once."""

    def run(model, data):
        output = outputs / data / model.__name__
        data_dir = data_dirs.get(data) or altered(
            data_dirs["sample"], output, LEAKAGE_PERTURBATIONS[model]
        )
        options = {} if model is anomaly_scores_unlabelled else {"output": str(output)}
        return index_by_record_id(
            model(large_scale if data == "awkward" else spark, data_dir, **options)
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        cases = [
            (model, data)
            for model in LEAKAGE_PERTURBATIONS
            for data in (*data_dirs, "altered")
        ]
        runs = {case: pool.submit(run, *case) for case in cases}
        yield lambda *case: runs[case].result()


def test_classifier_ranks_later_flags_without_seeing_them(spark, result_of, outputs):
    scores = result_of(anomaly_classifier, "sample")
    area = area_under_roc(scores.score, scores.is_anomaly)
    assert area >= 0.8
    reported = spark.read.parquet(
        f"{outputs}/sample/anomaly_classifier/quality"
    ).first()
    assert reported.area_under_roc == pytest.approx(area)
    assert result_of(anomaly_classifier, "altered").score.equals(scores.score)


def test_classifier_scores_every_later_record(result_of, awkward_dir):
    scores = result_of(anomaly_classifier, "awkward")
    assert scores.is_anomaly.equals(
        load_distinct_records(awkward_dir, TEST_PERIOD_FILTER).is_anomaly
    )
    assert scores.score.between(0, 1).all()


def test_unlabelled_scores_find_the_flags_without_seeing_them(result_of, sample_dir):
    scores = result_of(anomaly_scores_unlabelled, "sample")
    assert (
        area_under_roc(scores.score, load_distinct_records(sample_dir).is_anomaly)
        >= 0.75
    )
    assert result_of(anomaly_scores_unlabelled, "altered").equals(scores)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_suspects_are_exactly_the_top_hundredth(result_of, data_dirs, data):
    scores = result_of(anomaly_scores_unlabelled, data)
    assert scores.index.equals(load_distinct_records(data_dirs[data]).index)
    assert np.isfinite(scores.score).all()
    top = scores.score.nlargest(math.ceil(len(scores) / 100), keep="first")
    assert set(scores.index[scores.suspect]) == set(top.index)


def test_equal_scores_make_suspects_of_the_lowest_ids(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"market_records": [make_record(n) for n in range(250, 0, -1)]}
    )
    scores = index_by_record_id(anomaly_scores_unlabelled(spark, data_dir))
    assert list(scores.index[scores.suspect]) == [1, 2, 3]


def test_fee_estimates_beat_the_median_without_seeing_the_fees(
    spark, result_of, sample_dir, outputs
):
    fees = result_of(fee_imputation, "sample")
    median = load_distinct_records(
        sample_dir, f"NOT {TEST_PERIOD_FILTER}"
    ).blockchain_fees_usd.median()
    model_error = (fees.estimated_fee_usd - fees.known_fee_usd).abs().mean()
    median_error = (median - fees.known_fee_usd).abs().mean()
    assert model_error <= 0.85 * median_error

    known = load_distinct_records(sample_dir).blockchain_fees_usd.sum()
    filled_in = fees.estimated_fee_usd[fees.known_fee_usd.isna()].sum()
    summary = spark.read.parquet(f"{outputs}/sample/fee_imputation/summary").first()
    assert summary == pytest.approx(
        (model_error, median_error, known, known + filled_in), rel=1e-3
    )

    again = result_of(fee_imputation, "altered")
    assert again.estimated_fee_usd.to_dict() == pytest.approx(
        fees.estimated_fee_usd.to_dict()
    )


def test_every_missing_or_later_fee_gets_an_estimate(result_of, awkward_dir):
    fees = result_of(fee_imputation, "awkward")
    wanted = load_distinct_records(
        awkward_dir,
        f"{TEST_PERIOD_FILTER} OR isfinite(blockchain_fees_usd) IS NOT TRUE",
    )
    assert fees.index.equals(wanted.index)
    assert fees.estimated_fee_usd.between(0, math.inf, inclusive="left").all()


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_segments_are_settled_and_numbered_by_size(
    spark, result_of, data_dirs, outputs, data
):
    members = result_of(record_segments, data)
    usable = " AND ".join(f"isfinite({name}) AND {name} > 0" for name in MEASURES)
    logs = np.log(load_distinct_records(data_dirs[data], usable)[list(MEASURES)])
    points = (logs - logs.mean()) / logs.std(ddof=0)
    assert members.index.equals(points.index)

    segments = points.groupby(members.segment)
    assert list(segments.groups) == [1, 2, 3, 4, 5, 6]
    assert segments.size().is_monotonic_decreasing
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - segments.mean().to_numpy(), axis=2
    )
    own = members.segment.to_numpy() - 1
    assert members.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(own)), own]
    )
    assert (distances.argmin(axis=1) == own).mean() >= 0.95

    stored = spark.read.parquet(f"{outputs}/{data}/record_segments/segments")
    means = segments.mean().itertuples()
    assert_same_rows(
        collect_rows(stored),
        [(n, int(segments.size()[n]), *mean) for n, *mean in means],
    )


def test_segments_are_tight_and_repeatable(result_of):
    members = result_of(record_segments, "sample")
    assert (members.distance**2).mean() <= 2.3
    assert result_of(record_segments, "altered").segment.equals(members.segment)


@pytest.mark.parametrize("points", [1, 3, 6])
def test_rare_points_get_segments_of_their_own(spark, tmp_path, points):
    rare = [make_record(n, price_usd=float(n)) for n in range(1, points)]
    records = rare + [make_record(n) for n in range(10, 60_000)]
    members = index_by_record_id(
        record_segments(spark, write_tables(tmp_path, {"market_records": records}))
    )
    assert list(members.segment[:points]) == [*range(2, points + 1), 1]
    assert members.distance.max() == pytest.approx(0, abs=1e-9)


def test_activity_forecast_beats_the_daily_mean_without_seeing_ahead(
    spark, sample_dir, tmp_path
):
    forecast = to_pandas(region_activity_forecast(spark, sample_dir)).set_index(
        ["region", "day"]
    )
    earlier = load_distinct_records(
        sample_dir, "timestamp < '2025-12-03'"
    ).region.value_counts()
    daily_mean = earlier[forecast.index.get_level_values("region")].to_numpy() / 336
    error = (forecast.forecast_records - forecast.actual_records).abs().sum()
    assert error < (daily_mean - forecast.actual_records).abs().sum()

    hidden = altered(
        sample_dir, tmp_path, "if(timestamp < '2025-12-03', region, '') AS region"
    )
    blind = to_pandas(region_activity_forecast(spark, hidden)).set_index(
        ["region", "day"]
    )
    assert blind.forecast_records.to_dict() == pytest.approx(
        forecast.forecast_records.to_dict()
    )


def test_activity_forecast_covers_every_listed_region_and_day(market):
    records = load_distinct_records(market[1])
    actual = records.groupby(["region", records.timestamp.dt.date]).size()
    days = [date(2025, 12, 3) + timedelta(n) for n in range(28)]
    regions = run_sql("FROM market_regions", market[1])["region"].to_pylist()
    expected = [
        (name, day, int(actual.get((name, day), 0))) for name in regions for day in days
    ]
    forecast = collect_rows(region_activity_forecast(*market))
    assert_same_rows([row[:3] for row in forecast], expected)
    assert all(0 <= row[3] < math.inf for row in forecast)


def simulated_returns():
    """6,000 returns of a known GARCH process, and the variance of the next one."""
    variance, returns = 1e-3, []
    for shock in np.random.default_rng(1).normal(size=6_000):
        returns.append(shock * math.sqrt(variance))
        variance = 5e-5 + 0.15 * returns[-1] ** 2 + 0.8 * variance
    return np.array(returns), variance


def create_returns_df(spark, first_day, **coins):
    rows = [
        (coin, first_day + timedelta(n), value)
        for coin, values in coins.items()
        for n, value in enumerate(values)
    ]
    return literal_table(spark, rows, "crypto_type string, day date, log_return double")


def compute_conditional_variances(model, returns):
    """The variance before each return, and after the last one."""
    omega, alpha, beta = model
    variances = [omega / (1 - alpha - beta)]
    for value in returns:
        variances.append(omega + alpha * value**2 + beta * variances[-1])
    return np.array(variances)


def test_garch_fit_recovers_a_simulated_process_and_lends_it_to_a_thin_coin(spark):
    returns, variance = simulated_returns()
    table = create_returns_df(spark, date(2000, 1, 1), Long=returns, Thin=[0.03])
    long, thin = sorted(forecast_risk(table).collect())
    assert (long.alpha, long.beta) == pytest.approx((0.15, 0.8), abs=0.04)
    assert long.daily_volatility**2 == pytest.approx(variance, rel=0.15)
    assert (thin.alpha, thin.beta) == pytest.approx((long.alpha, long.beta), abs=0.04)


def test_volatility_forecast_follows_from_its_parameters(market):
    returns = to_pandas(
        run_sql(get_reference_sql(rolling_volatility), market[1])
    ).sort_values("day")
    forecasts = to_pandas(volatility_forecast(*market))
    assert sorted(forecasts.crypto_type) == sorted(set(returns.crypto_type))
    for coin in forecasts.itertuples():
        own = returns[returns.crypto_type == coin.crypto_type]
        variance = compute_conditional_variances(
            (coin.omega, coin.alpha, coin.beta), own.log_return
        )[-1]
        assert coin.daily_volatility == pytest.approx(math.sqrt(variance))
        assert coin.forecast_day == own.day.max() + timedelta(1)
        assert coin.alpha + coin.beta < 1 and 0 <= coin.value_at_risk <= 1


def test_a_variance_forecast_never_sees_its_own_day(spark):
    calm = list(simulated_returns()[0][:30])
    table = create_returns_df(
        spark, date(2025, 9, 1), Crashing=[*calm, -0.3, -9.0], Ended=calm
    )
    crashing, ended = sorted(collect_rows(backtest_risk(table)))
    assert crashing[:4] == ("Crashing", 30, 2, 2) and ended == (
        "Ended",
        30,
        0,
        None,
        None,
        None,
    )


def test_without_earlier_returns_there_is_nothing_to_test(spark):
    table = create_returns_df(spark, date(2025, 11, 1), Late=[0.1, -0.1])
    assert collect_rows(backtest_risk(table)) == [("Late", 0, 2, None, None, None)]


def test_value_at_risk_holds_on_unseen_days_unless_the_market_changes(spark):
    returns, _ = simulated_returns()
    crashing = np.where(
        (np.arange(6_000) >= 3_000) & (np.arange(6_000) % 20 == 0), -0.9, returns
    )
    first_day = date(2025, 10, 1) - timedelta(3_000)
    table = create_returns_df(spark, first_day, Crashing=crashing, Steady=returns)
    changed, steady = sorted(backtest_risk(table).collect())
    assert steady.breaches == pytest.approx(steady.expected_breaches, rel=0.5)
    assert steady.kupiec_statistic < 3.84 < changed.kupiec_statistic


def test_the_backtest_counts_the_breaches_of_every_coin(market):
    returns = to_pandas(
        run_sql(get_reference_sql(rolling_volatility), market[1])
    ).sort_values("day")
    coins = [
        (coin, own.log_return.to_numpy(), int((own.day < date(2025, 10, 1)).sum()))
        for coin, own in returns.groupby("crypto_type")
    ]
    fits = np.array([fit_garch(values[:train]) for _, values, train in coins])
    pooled = np.average(fits, axis=0, weights=[train for *_, train in coins])
    priors, expected = np.array([3, 30, 30]), []
    for (coin, values, train), own in zip(coins, fits, strict=True):
        log_variance, alpha, beta = (train * own + priors * pooled) / (train + priors)
        model = np.exp(log_variance) * (1 - alpha - beta), alpha, beta
        losses = -2.3263478740408408 * np.sqrt(
            compute_conditional_variances(model, values)[:-1]
        )
        breaches = int((values < losses)[train:].sum()) if train < len(values) else None
        expected.append((coin, train, len(values) - train, breaches))
    assert_same_rows(
        [row[:4] for row in collect_rows(value_at_risk_backtest(*market))], expected
    )
