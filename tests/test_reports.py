"""Tests for the five report sections on a hand-checkable dataset and both reports' output files."""

import math
from uuid import uuid4

import pytest

from coinloom.operators.layout import cached, repartition_evenly
from coinloom.plans.reports import sections
from coinloom.plans.reports.market import (
    compute_raw_metrics,
    run_cached_report,
    run_report,
)
from coinloom.schema import RECORD_COLUMNS
from coinloom.sources.csv import export_dataset
from tests.building import make_dataframe, make_record
from tests.comparing import assert_same_rows, read_csv_files, plan_of, collect_rows

COLUMNS = (
    "crypto_type",
    "region",
    "price_usd",
    "is_anomaly",
    "energy_consumption_kw",
    "blockchain_fees_usd",
    "volume_usd",
)
ROWS = [
    ("A", "East", 0.25, True, 100.0, 1.0, 10.0),
    ("A", "East", 0.0, False, 200.0, 2.0, 20.0),
    ("B", "West", 5.0, True, None, 2.0, None),
    ("B", "West", None, None, 400.0, None, 40.0),
    ("C", None, None, False, None, None, None),
    (None, "North", 5.0, True, None, None, None),
]


@pytest.fixture
def records(spark):
    row_dicts = (dict(zip(COLUMNS, row, strict=True)) for row in ROWS)
    return make_dataframe(
        spark, [make_record(n, **row) for n, row in enumerate(row_dicts)]
    )


@pytest.fixture
def dataset(records, tmp_path):
    export_dataset(records, str(tmp_path / "dataset"))
    return str(tmp_path / "dataset")


def test_price_ranking_rounds_half_up_breaks_ties_and_omits_unpriced_coins(records):
    assert collect_rows(sections.build_price_section(records)) == [
        ("B", 5.0),
        (None, 5.0),
        ("A", 0.13),
    ]


def test_raw_means_keep_unpriced_coins(records):
    means = dict(collect_rows(sections.build_price_section(records, raw=True)))
    assert means == {"A": 0.125, "B": 5.0, "C": None, None: 5.0}


def test_anomaly_counts_exclude_null_flags(records):
    assert collect_rows(sections.build_anomaly_section(records)) == [(3, 2)]


def test_region_counts_include_null_group(records):
    counts = collect_rows(sections.build_region_section(records))
    assert counts == [("East", 2), ("West", 2), ("North", 1), (None, 1)]


def test_aggregates_ignore_nulls_per_column(records):
    assert collect_rows(sections.build_cost_section(records)) == [(233.33, 1.67, 5.0)]
    assert collect_rows(sections.build_volume_section(records)) == [(23.33, 10.0, 40.0)]


def test_nan_propagates_to_mean_and_max(spark):
    records = make_dataframe(
        spark, [make_record(1, volume_usd=math.nan), make_record(2, volume_usd=3.0)]
    )
    assert_same_rows(
        collect_rows(sections.build_volume_section(records)),
        [(math.nan, 3.0, math.nan)],
    )


def test_report_overwrites_stale_output_with_single_sorted_file(
    spark, dataset, tmp_path
):
    (tmp_path / "avg_price_by_crypto/_temporary").mkdir(parents=True)
    (tmp_path / f"avg_price_by_crypto/part-00001-{uuid4()}-c000.csv").write_text(
        "Z,1.0\n"
    )
    report = run_report(spark, dataset, str(tmp_path))
    assert (report.row_count, report.schema.names) == (6, sorted(RECORD_COLUMNS))
    assert read_csv_files(tmp_path / "avg_price_by_crypto") == [
        [["crypto_type", "avg_price_usd"], ["B", "5.0"], ["", "5.0"], ["A", "0.13"]]
    ]
    assert not (tmp_path / "avg_price_by_crypto/_temporary").exists()


def test_explicit_and_inferred_schemas_produce_same_report(spark, tmp_path):
    lines = [",".join(COLUMNS), "007,East,1.5,True,,1,2", "007,East,oops,False,,2,3"]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    inferred, explicit = (
        run_report(
            spark,
            f"{tmp_path}/in.csv",
            str(tmp_path),
            infer_types=infer,
            multiline=infer,
        )
        for infer in (True, False)
    )
    assert_same_rows(collect_rows(inferred.figures), collect_rows(explicit.figures))
    assert collect_rows(inferred.section("price").select("item", "value")) == [
        ("007", 1.5)
    ]


def test_cached_report_is_independent_of_partition_count(spark, dataset, tmp_path):
    single_partition, multi_partition = (
        run_cached_report(spark, dataset, str(tmp_path), count) for count in (1, 5)
    )
    assert_same_rows(
        collect_rows(single_partition.figures), collect_rows(multi_partition.figures)
    )
    output_rows = sorted(
        row for rows in read_csv_files(tmp_path / "avg_price_by_crypto") for row in rows
    )
    assert output_rows == [["", "5.0"], ["A", "0.125"], ["B", "5.0"], ["C", ""]]


def test_global_aggregates_share_single_cache_scan(records):
    with cached(repartition_evenly(records)) as cached_df:
        metrics_df = compute_raw_metrics(cached_df)
        metrics_df.collect()
        assert plan_of(metrics_df).count(") TableCacheQueryStage") == 3


@pytest.mark.parametrize("copies", [0, 2])
def test_cached_report_includes_all_metrics_for_empty_or_all_null_input(
    spark, tmp_path, copies
):
    (tmp_path / "in.csv").write_text(
        "\n".join([",".join(COLUMNS), *copies * [",,,,,,"]])
    )
    metrics_df = run_cached_report(spark, f"{tmp_path}/in.csv", str(tmp_path)).figures
    null_metrics = "avg_energy_kw avg_fees_usd total_fees_usd avg_volume min_volume max_volume".split()
    expected = {"row_count": copies, "anomalies": 0, "normal": 0} | dict.fromkeys(
        null_metrics
    )
    if copies:
        expected |= {"avg_price_usd": None, "count": copies}
    assert sorted(collect_rows(metrics_df.select("metric", "value"))) == sorted(
        expected.items()
    )


def test_cached_unpersists_on_error(records):
    with pytest.raises(KeyError), cached(records) as cached_df:
        assert cached_df.storageLevel.useMemory
        raise KeyError
    assert not records.storageLevel.useMemory


def test_cached_reuse_reads_from_cache_for_both_analyses(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sections, "materialize", plan_of)
    assert sections.cached_reuse(spark, awkward_dir).count(") InMemoryTableScan") == 2
