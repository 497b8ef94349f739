"""Tests that physical plans avoid unnecessary scans, shuffles and computation."""

import re

import pytest

from coinloom.plans.exchanges.attributes import enrich_exchange
from coinloom.plans.exports.by_volume import preview_top
from coinloom.plans.exports.extracts import filter_flag
from coinloom.plans.exports.layout import write_archive
from coinloom.plans.markets.breakdowns import build_cube, report_by_day
from coinloom.plans.prices.closes import get_daily_closes
from coinloom.plans.quality.profile import check_acceptance, profile_columns
from coinloom.plans.reports.market import ranked_figures
from coinloom.plans.reports.sections import avg_price_ranked
from coinloom.plans.synthetic.columns import gen_market_table
from coinloom.plans.uploads.ingest import validate_lines
from coinloom.sources.tables import read_records, read_table
from tests.comparing import plan_of


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_of(df), re.MULTILINE))


def test_price_ranking_uses_column_pruning_and_partial_aggregation(spark, sample_dir):
    plan = plan_of(avg_price_ranked(spark, sample_dir))
    assert "ReadSchema: struct<crypto_type:string,price_usd:double>" in plan
    assert "PushedFilters: [IsNotNull(price_usd)]" in plan
    assert "partial_avg" in plan


def test_boolean_and_numeric_filters_are_pushed_down(spark, sample_dir):
    assert "EqualTo(is_anomaly,true)" in plan_of(filter_flag(spark, sample_dir))
    closes_plan = plan_of(get_daily_closes(read_records(spark, sample_dir)))
    assert "GreaterThan(price_usd,0.0), LessThan(price_usd,Infinity)" in closes_plan


@pytest.mark.parametrize(
    "analysis",
    [ranked_figures, build_cube, report_by_day, check_acceptance, profile_columns],
)
def test_multiple_metrics_share_single_scan(spark, sample_dir, analysis):
    assert (
        count_plan_nodes(analysis(read_records(spark, sample_dir)), "Scan parquet") == 1
    )


@pytest.mark.parametrize("job", [enrich_exchange, gen_market_table])
def test_lookup_tables_are_broadcast_without_shuffle(spark, sample_dir, job):
    df = job(spark, sample_dir)
    assert (
        count_plan_nodes(df, "BroadcastHashJoin")
        > 0
        == count_plan_nodes(df, "Exchange")
    )


def test_lookup_table_over_broadcast_limit_uses_sort_merge_join(
    large_scale, sample_dir
):
    assert (
        count_plan_nodes(enrich_exchange(large_scale, sample_dir), "SortMergeJoin") == 1
    )


def test_daily_closes_avoid_sort(spark, sample_dir):
    assert (
        count_plan_nodes(get_daily_closes(read_records(spark, sample_dir)), "Sort") == 0
    )


def test_preview_avoids_global_sort(spark, sample_dir):
    df = preview_top(spark, sample_dir)
    assert (
        count_plan_nodes(df, "TakeOrderedAndProject"),
        count_plan_nodes(df, "Sort"),
    ) == (1, 0)


def test_archive_month_filter_uses_partition_pruning(spark, awkward_dir, tmp_path):
    archive_df = write_archive(read_records(spark, awkward_dir), str(tmp_path))
    march_df = archive_df.filter("month = '2025-03-01'")
    assert re.search(r"PartitionFilters: .*2025-03-01", plan_of(march_df))


def test_filter_does_not_reparse_uploaded_lines(spark, sample_dir):
    validated_df = validate_lines(read_table(spark, sample_dir, "landing_lines"))
    assert (
        plan_of(validated_df.filter("reason IS NULL")).count("regexp_extract_all") == 1
    )
