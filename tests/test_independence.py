"""Tests that chi-square results match full contingency tables and tabulated p-values."""

import math

import numpy as np
import pandas as pd
import pytest

from coinloom.plans.markets.independence import (
    category_independence,
    run_chi_square_tests,
    chi_square_survival,
)
from coinloom.sources.tables import read_lists
from tests.building import make_dataframe, make_record
from tests.comparing import collect_rows, run_sql, to_pandas

CATEGORY_RECORDS_SQL = """SELECT coins.crypto_type, exchanges.exchange, is_anomaly, regions.region
    FROM (SELECT DISTINCT * FROM market_records) AS records
    LEFT JOIN price_bands AS coins ON coins.crypto_type = records.crypto_type
    LEFT JOIN exchanges ON exchanges.exchange = records.exchange
    LEFT JOIN market_regions AS regions ON regions.region = records.region"""


@pytest.mark.parametrize(
    ("statistic", "degrees", "chance"),
    [
        (3.84146, 1, 0.05),
        (9.21034, 2, 0.01),
        (1.14548, 5, 0.95),
        (1074.679, 1000, 0.05),
        (0, 3, 1),
    ],
)
def test_chi_square_survival_matches_tabulated_p_values(statistic, degrees, chance):
    assert chi_square_survival(statistic, degrees) == pytest.approx(chance, rel=1e-4)


def test_statistics_match_full_contingency_tables(market):
    records_pdf = to_pandas(run_sql(CATEGORY_RECORDS_SQL, market[1]))
    results = collect_rows(category_independence(*market))
    assert len({row[:2] for row in results}) == len(results) == 10
    for a, b, *actual_stats in results:
        table = (
            pd.crosstab(records_pdf[a], records_pdf[b])
            if b
            else records_pdf[a].value_counts()
        )
        observed = table.to_numpy()
        total = observed.sum()
        expected = (
            np.outer(observed.sum(1), observed.sum(0)) / total if b else observed.mean()
        )
        statistic = ((observed - expected) ** 2 / expected).sum()
        dof = math.prod(size - 1 for size in observed.shape)
        p_value = max(chi_square_survival(statistic, dof), 1e-12)
        cramers_v = math.sqrt(statistic / total / (min(observed.shape) - 1))
        expected_stats = [total, statistic, dof, p_value, cramers_v]
        assert actual_stats == pytest.approx(expected_stats, rel=1e-6, abs=0)


def test_statistics_are_null_for_fewer_than_two_distinct_values(spark, awkward_dir):
    records = [make_record(n, is_anomaly=n < 2, region="Unlisted") for n in range(4)]
    results_df = run_chi_square_tests(
        make_dataframe(spark, records * 2), read_lists(spark, awkward_dir)
    )
    stats_by_columns = {(a, b): stats for a, b, *stats in collect_rows(results_df)}
    assert stats_by_columns["is_anomaly", None] == [4, 0.0, 1, 1.0, 0.0]
    assert stats_by_columns["crypto_type", "is_anomaly"] == [4, None, None, None, None]
    assert stats_by_columns["region", None] == [0, None, None, None, None]
