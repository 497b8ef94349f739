"""Tests that synthetic lookalike data matches the source distributions without copying rows."""

import math
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coinloom.functions.draws import HashRandomGenerator
from coinloom.operators.ordering import accumulate
from coinloom.plans.synthetic import lookalike
from coinloom.plans.synthetic.generator import generate_record_ids
from coinloom.plans.synthetic.lookalike import (
    LABELS,
    lookalike_dataset,
    sample_from_model,
)
from coinloom.schema import EXCHANGE_ATTRIBUTES, MEASURES, RECORD_COLUMNS
from coinloom.sources.tables import read_records, read_table
from tests.comparing import assert_same_table, collect_rows, run_sql, to_pandas

VALID_RECORD_FILTER = " AND ".join(
    [
        *(f"{name} IS NOT NULL" for name in ("timestamp", *LABELS)),
        *(f"isfinite({name}) AND {name} > 0" for name in MEASURES),
    ]
)


def compute_tolerance(records) -> float:
    return 0.02 + 3 / math.sqrt(len(records))


def distance(sample_a: pd.Series, sample_b: pd.Series) -> float:
    """Return the Kolmogorov-Smirnov distance between two samples."""
    points = np.concatenate([sample_a, sample_b])
    cdf_a, cdf_b = (
        np.searchsorted(np.sort(v), points, "right") / len(v)
        for v in (sample_a, sample_b)
    )
    return np.abs(cdf_a - cdf_b).max()


def test_frequencies_distributions_and_correlations_match_source(market):
    synthetic_pdf = to_pandas(lookalike_dataset(*market))
    measures = list(MEASURES)
    source_pdf = to_pandas(
        run_sql(
            f"SELECT DISTINCT * FROM market_records WHERE {VALID_RECORD_FILTER}",
            market[1],
        )
    )
    assert tuple(synthetic_pdf.columns) == RECORD_COLUMNS
    assert sorted(synthetic_pdf.record_id) == list(range(1, len(source_pdf) + 1))
    assert (synthetic_pdf[measures] > 0).all(axis=None) and np.isfinite(
        synthetic_pdf[measures]
    ).all(axis=None)

    assert distance(synthetic_pdf.timestamp, source_pdf.timestamp) <= compute_tolerance(
        source_pdf
    )
    for label in LABELS:
        assert set(synthetic_pdf[label]) <= set(source_pdf[label])
        frequencies = (
            pdf[label].value_counts(normalize=True)
            for pdf in (synthetic_pdf, source_pdf)
        )
        assert pd.Series.sub(
            *frequencies, fill_value=0
        ).abs().max() <= compute_tolerance(source_pdf)
    for coin, source_group in source_pdf.groupby("crypto_type"):
        if len(source_group) >= 500:
            synthetic_group = synthetic_pdf[synthetic_pdf.crypto_type == coin]
            assert max(
                distance(synthetic_group[name], source_group[name]) for name in measures
            ) <= compute_tolerance(source_group)
            corr_diff = (
                synthetic_group[measures].rank().corr()
                - source_group[measures].rank().corr()
            )
            assert (
                corr_diff.fillna(0).abs().max(axis=None)
                <= compute_tolerance(source_group) + 0.1
            )

    expected_pdf = synthetic_pdf[["exchange"]].merge(
        to_pandas(run_sql("FROM exchanges", market[1])), how="left"
    )
    assert all(
        synthetic_pdf[name].equals(expected_pdf[name]) for name in EXCHANGE_ATTRIBUTES
    )


def test_rows_are_reproducible_from_saved_model_and_seed(spark, sample_dir, tmp_path):
    baseline = lookalike_dataset(
        spark, sample_dir, str(tmp_path), rows=5_000, seed=1
    ).toArrow()
    rerun_df = lookalike_dataset(spark, sample_dir, str(tmp_path), rows=5_000, seed=1)
    assert_same_table(rerun_df, baseline)

    def generate_rows(seed):
        ids_df = generate_record_ids(spark, 5_000)
        exchanges_df = read_table(spark, sample_dir, "exchanges")
        synthetic_df = sample_from_model(
            ids_df.repartition(3),
            f"{tmp_path}/model",
            exchanges_df,
            HashRandomGenerator(seed),
        )
        return set(collect_rows(synthetic_df))

    assert generate_rows(1) == set(collect_rows(baseline)) and generate_rows(
        2
    ).isdisjoint(collect_rows(baseline))
    source_measures = set(
        collect_rows(run_sql("FROM market_records", sample_dir).select(MEASURES))
    )
    assert len(
        set(collect_rows(baseline.select(MEASURES))) - source_measures
    ) > 0.99 * len(baseline)


def test_model_fit_is_exact_without_full_sort(spark, tmp_path, monkeypatch):
    row_count, rng = 200_000, np.random.default_rng(7)
    price = rng.lognormal(0, 1, row_count)
    seconds = rng.integers(-(10**8), 10**8, row_count)
    source_pdf = pd.DataFrame(
        {
            "seconds": seconds,
            "crypto_type": np.where(np.arange(row_count) < 300, "Rare", "Aurel"),
            "exchange": "Harbour",
            "region": "North",
            "is_anomaly": False,
            "price_usd": price,
            "volume_usd": price * rng.lognormal(5, 2, row_count),
            "hash_rate_ths": rng.uniform(50, 300, row_count).round(1),
            "blockchain_fees_usd": np.where(price < 1, 0.25, price),
            "energy_consumption_kw": 0.5,
        }
    )
    source_pdf.to_parquet(tmp_path / "real.parquet")
    timestamp = F.expr("timestampadd(SECOND, seconds, timestamp_ntz '2000-01-01')")
    valid_df = spark.read.parquet(f"{tmp_path}/real.parquet").withColumn(
        "timestamp", timestamp
    )
    sorted_row_counts = []

    def accumulate_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return accumulate(df, *args, **kwargs)

    monkeypatch.setattr(lookalike, "accumulate", accumulate_spy)
    lookalike.fit_generative_model(valid_df, f"{tmp_path}/model")
    assert (
        sum(sorted_row_counts) < source_pdf[["seconds", *MEASURES]].nunique().sum() / 3
    )

    def compute_quantiles(values):
        probabilities = (np.arange(lookalike.QUANTILES) + 0.5) / lookalike.QUANTILES
        return np.sort(values)[(probabilities * len(values)).astype(int)].tolist()

    assert spark.read.parquet(
        f"{tmp_path}/model/times"
    ).first().quantiles == compute_quantiles(seconds)
    model_rows = spark.read.parquet(f"{tmp_path}/model/coins").collect()
    models_by_coin = {row.crypto_type: row for row in model_rows}
    for coin, source_group in source_pdf.groupby("crypto_type"):
        marginals = {name: compute_quantiles(source_group[name]) for name in MEASURES}
        assert models_by_coin[coin].quantiles == marginals
        ranks = pd.DataFrame(
            {
                name: np.sign(source_group[[name]].values - marginals[name][8::16]).sum(
                    1
                )
                for name in MEASURES
            }
        )
        spearman = ranks.corr().fillna(0).round(3)
        pairwise_corr = np.array(
            [spearman.loc[pair] for pair in combinations(MEASURES, 2)]
        )
        assert models_by_coin[coin].mixing == pytest.approx(
            lookalike._mixing_matrix(pairwise_corr), abs=1e-6
        )


def test_codegen_methods_stay_below_jit_size_limit(
    spark, awkward_dir, tmp_path, capsys
):
    lookalike.fit_generative_model(
        lookalike.filter_valid_records(read_records(spark, awkward_dir)), str(tmp_path)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    exchanges_df = read_table(session, awkward_dir, "exchanges")
    sample_from_model(
        generate_record_ids(session, 10),
        str(tmp_path),
        exchanges_df,
        HashRandomGenerator(),
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_generation_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no records"):
        lookalike_dataset(spark, empty_dir, rows=1)
