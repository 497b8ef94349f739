"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest

from coinloom.plans.estimates.samples import (
    sample_stratified,
    sample_rows,
    sampled_price_report,
    stratified_sample,
)
from coinloom.plans.estimates.sketches import (
    approx_active_minutes,
    approx_volume_quantiles,
)
from coinloom.sources.tables import read_records
from tests.building import make_record, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql


def test_approx_volume_quantiles_are_within_rank_error(market):
    groups = run_sql(
        """SELECT exchange, date_trunc('month', timestamp)::DATE, list_sort(list(volume_usd))
        FROM market_records WHERE isfinite(volume_usd) AND timestamp IS NOT NULL GROUP BY ALL""",
        market[1],
    )
    volumes = {
        (exchange, month): values for exchange, month, values in collect_rows(groups)
    }
    estimates = collect_rows(approx_volume_quantiles(*market))
    assert len(estimates) == 3 * len(volumes)
    for exchange, month, percentile, count, volume in estimates:
        values = volumes[exchange, month]
        assert count == len(values) and volume in values
        assert bisect_left(values, volume) <= (percentile / 100 + 0.005) * count
        assert bisect_right(values, volume) >= (percentile / 100 - 0.005) * count


def test_approx_active_minutes_are_close_to_exact_counts(market):
    counts = run_sql(
        """SELECT exchange, date_trunc('month', timestamp)::DATE AS month, count(*),
            count(DISTINCT (crypto_type, date_trunc('minute', timestamp)))
        FROM market_records
        WHERE exchange IS NOT NULL AND crypto_type IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY CUBE (exchange, month)""",
        market[1],
    )
    exact_counts = {row[:2]: row[2:] for row in collect_rows(counts)}
    estimates = collect_rows(approx_active_minutes(*market))
    assert len(estimates) == len(exact_counts)
    for exchange, month, row_count, coin_minutes in estimates:
        assert row_count == exact_counts[exchange, month][0]
        assert coin_minutes == pytest.approx(
            exact_counts[exchange, month][1], rel=0.05, abs=2
        )


def test_sample_means_are_close_to_population_means(market):
    population_stats = run_sql(
        """SELECT crypto_type, count(*) AS n, avg(price_usd), stddev_samp(price_usd)
        FROM market_records WHERE isfinite(price_usd) GROUP BY 1 HAVING n >= 200""",
        market[1],
    )
    sample_stats = {
        coin: stats for coin, *stats in collect_rows(sampled_price_report(*market))
    }
    assert len(population_stats) > 0
    for coin, count, mean, stddev in collect_rows(population_stats):
        sample_size, sample_mean, _ = sample_stats[coin]
        assert abs(sample_size - count / 10) <= 1.5 * math.sqrt(count)
        assert sample_mean == pytest.approx(
            mean, abs=6 * stddev / math.sqrt(sample_size) + 1e-12
        )


def test_duplicate_records_are_sampled_independently(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"market_records": [make_record(1)] * 10_000}, files=2
    )
    [(_, sample_size, mean, error)] = collect_rows(
        sampled_price_report(spark, data_dir)
    )
    assert (sample_size, mean, error) == (pytest.approx(1_000, abs=150), 100.0, 0.0)


def test_duplicates_spanning_multiple_ranges_are_each_sampled_once(spark):
    duplicates_df = spark.range(250_001).selectExpr("1 AS record_id")
    assert sample_rows(duplicates_df, chance=1.0).count() == 250_001


def test_sampled_report_is_independent_of_file_layout(spark, sample_dir, tmp_path):
    records = run_sql("FROM market_records", sample_dir).to_pylist()[::-1]
    repartitioned_dir = write_tables(tmp_path, {"market_records": records}, files=3)
    assert_same_rows(
        *(
            collect_rows(sampled_price_report(spark, d))
            for d in (sample_dir, repartitioned_dir)
        )
    )


def test_sampled_report_is_deterministic_per_seed(spark, sample_dir):
    baseline, same_seed, different_seed = (
        collect_rows(sampled_price_report(spark, sample_dir, seed))
        for seed in (1, 1, 2)
    )
    assert_same_rows(baseline, same_seed)
    assert {row[:2] for row in baseline} != {row[:2] for row in different_seed}


def test_stratified_sample_takes_unbiased_one_percent_per_stratum(market):
    groups = run_sql(
        """SELECT crypto_type, is_anomaly, list_sort(list(DISTINCT record_id))
        FROM market_records GROUP BY ALL""",
        market[1],
    )
    strata = {(coin, is_anomaly): ids for coin, is_anomaly, ids in collect_rows(groups)}
    sample = collect_rows(stratified_sample(*market))
    sample_sizes = Counter(row[1:3] for row in sample)
    assert sample_sizes == {
        stratum: math.ceil(len(ids) / 100) for stratum, ids in strata.items()
    }
    assert len({row[0] for row in sample}) == len(sample)

    relative_ranks = []
    for record_id, coin, is_anomaly, weight in sample:
        ids = strata[coin, is_anomaly]
        assert weight == pytest.approx(len(ids) / sample_sizes[coin, is_anomaly])
        relative_ranks.append((ids.index(record_id) + 0.5) / len(ids))
    assert abs(fmean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    def collect_sample(df, seed):
        return set(collect_rows(sample_stratified(df, ["region"], seed=seed)))

    records_df = read_records(spark, sample_dir)
    assert (
        collect_sample(records_df, 1)
        == collect_sample(records_df.repartition(5), 1)
        != collect_sample(records_df, 2)
    )
