"""Tests that synthetic records match the data specification and depend only on the seed."""

import math
from datetime import datetime

import pytest

from coinloom.functions.draws import HashRandomGenerator
from coinloom.plans.reports.sections import build_price_section
from coinloom.plans.synthetic.chain import generate_and_report
from coinloom.plans.synthetic.generator import (
    generate_dataset,
    generate_market_dataset,
    generate_market_records,
    generate_record_ids,
)
from coinloom.plans.synthetic.universe import Universe
from coinloom.schema import DECIMALS, NETWORK_RANGES, RECORD_COLUMNS, RECORD_SCHEMA
from coinloom.sources.csv import read_csv
from tests.comparing import read_csv_files, collect_rows, run_sql, to_pandas


def assert_uniform(values, low, high):
    normalized = (values - low) / (high - low)
    assert normalized.between(-1e-5, 1 + 1e-5).all()
    assert abs(normalized.mean() - 0.5) <= 5 / math.sqrt(12 * len(values))


def assert_uniform_choices(values, choices):
    counts = values.value_counts()
    probability = 1 / len(choices)
    assert set(counts.index) == set(choices)
    standard_error = math.sqrt(len(values) * probability * (1 - probability))
    assert ((counts - len(values) * probability).abs() <= 5 * standard_error).all()


def test_generated_dataset_matches_specification(spark, sample_dir):
    generated_pdf = to_pandas(generate_market_dataset(spark, sample_dir))
    records_pdf, bands_pdf, exchanges_pdf, regions_pdf = (
        to_pandas(run_sql(f"FROM {name}", sample_dir))
        for name in ("market_records", "price_bands", "exchanges", "market_regions")
    )
    assert tuple(generated_pdf.columns) == RECORD_COLUMNS and generated_pdf.notna().all(
        axis=None
    )
    assert sorted(generated_pdf.record_id) == list(range(1, len(records_pdf) + 1))
    assert len(generated_pdf.merge(exchanges_pdf)) == len(generated_pdf)
    assert generated_pdf.timestamp.dt.floor("min").equals(generated_pdf.timestamp)
    assert generated_pdf.round(DECIMALS).equals(generated_pdf)

    assert_uniform_choices(generated_pdf.crypto_type, bands_pdf.crypto_type)
    assert_uniform_choices(generated_pdf.exchange, exchanges_pdf.exchange)
    assert_uniform_choices(generated_pdf.region, regions_pdf.region)
    for _, group_pdf in generated_pdf.groupby("region"):
        assert_uniform_choices(group_pdf.is_anomaly, [True, False])

    with_bands_pdf = generated_pdf.merge(bands_pdf)
    offsets = with_bands_pdf.price_usd - with_bands_pdf.base_price_usd
    assert_uniform(
        offsets, with_bands_pdf.offset_low_usd, with_bands_pdf.offset_high_usd
    )
    assert_uniform(generated_pdf.volume_usd / generated_pdf.price_usd, 10, 10_000)
    assert_uniform(
        generated_pdf.timestamp, datetime(2025, 1, 1), datetime(2025, 12, 31)
    )
    for name, (low, high) in NETWORK_RANGES.items():
        assert_uniform(generated_pdf[name], low, high)


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    def generate_rows(ids_df, seed):
        return set(
            collect_rows(
                generate_market_records(
                    ids_df, Universe.default(spark), HashRandomGenerator(seed)
                )
            )
        )

    ids_df = generate_record_ids(spark, 500)
    assert generate_rows(ids_df, 42) == generate_rows(ids_df.repartition(3), 42)
    assert generate_rows(ids_df, 42).isdisjoint(generate_rows(ids_df, 43))


def test_portable_rng_produces_expected_mean_prices(spark):
    records_df = generate_market_records(
        generate_record_ids(spark, 10_000),
        Universe.default(spark),
        HashRandomGenerator(portable=True),
    )
    assert collect_rows(build_price_section(records_df)) == [
        ("Bitcoin", 50_687.28),
        ("Ethereum", 3_021.45),
        ("Solana", 66.11),
        ("Polkadot", 9.02),
        ("Cardano", 0.51),
    ]


def test_rerun_overwrites_dataset(spark, tmp_path):
    generate_dataset(spark, 100, str(tmp_path))
    files = read_csv_files(generate_dataset(spark, 3, str(tmp_path)))
    assert all(rows[0] == sorted(RECORD_COLUMNS) for rows in files)
    assert sum(len(rows) - 1 for rows in files) == 3


def test_rejects_negative_row_count(spark):
    with pytest.raises(ValueError, match="-1 rows"):
        generate_record_ids(spark, -1)


def test_reported_metrics_match_output_files_and_expected_values(market, tmp_path):
    metrics = collect_rows(generate_and_report(*market, str(tmp_path)))
    records_pdf = to_pandas(
        read_csv(market[0], str(tmp_path / "dataset"), RECORD_SCHEMA)
    )
    for metric, group_key, value, expected in metrics:
        # Every metric can be expressed as the mean of a per-row term.
        terms = {
            "row_count": len(records_pdf) * records_pdf.record_id.notna(),
            "anomalies": len(records_pdf) * records_pdf.is_anomaly,
            "normal": len(records_pdf) * ~records_pdf.is_anomaly,
            "record_count": len(records_pdf) * (records_pdf.region == group_key),
            "avg_price_usd": records_pdf.price_usd[
                records_pdf.crypto_type == group_key
            ],
            "avg_energy_kw": records_pdf.energy_consumption_kw,
            "avg_fees_usd": records_pdf.blockchain_fees_usd,
            "total_fees_usd": len(records_pdf) * records_pdf.blockchain_fees_usd,
            "avg_volume": records_pdf.volume_usd,
        }[metric]
        assert value == pytest.approx(terms.mean(), abs=0.00501)
        assert value == pytest.approx(expected, abs=5 * terms.sem() + 0.01)
    [ranking] = read_csv_files(tmp_path / "avg_price_by_crypto")
    assert len(ranking) == 1 + records_pdf.crypto_type.nunique()
