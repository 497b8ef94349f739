"""Tests for the outputs that batch jobs persist, including after a rerun."""

import re
from collections import Counter
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from coinloom.operators.layout import (
    SHUFFLE_CHUNK_LIMIT_SETTING,
    cached,
    repartition_evenly,
)
from coinloom.plans.corrections import consolidation
from coinloom.plans.corrections.editions import publish_editions
from coinloom.plans.corrections.merge import merge_changes, merged_table
from coinloom.plans.corrections.restatement import restate_daily_totals, totals_table
from coinloom.plans.exports.by_volume import volume_sorted_export
from coinloom.plans.exports.extracts import split_by_flag
from coinloom.plans.exports.layout import monthly_archive, rebalance, rebalance_files
from coinloom.plans.quality.labels import repair_labels
from coinloom.plans.quality.rules import domain_rule_check
from coinloom.plans.uploads.ingest import ingest_uploads
from coinloom.schema import RECORD_COLUMNS
from coinloom.sources.tables import read_lists, read_records, read_table
from coinloom.sources.workspace import materialize
from tests.building import make_dataframe, make_record, write_tables
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    read_csv_files,
    plan_of,
    collect_rows,
    run_sql,
)

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM market_records"


def change(change_id, month, op, record_id, **overrides):
    metadata = {
        "change_id": change_id,
        "changed_at": datetime(2025, month, 15),
        "op": op,
    }
    return metadata | make_record(record_id, **overrides)


def test_rebalanced_files_are_evenly_sized_and_complete(market, tmp_path):
    file_assignments = collect_rows(rebalance_files(*market, str(tmp_path)))
    records = run_sql("FROM market_records", market[1])
    assert_same_table(market[0].read.parquet(f"{tmp_path}/records"), records)

    rows_per_file = Counter(file_no for _, file_no in file_assignments)
    assert rows_per_file == pytest.approx(
        dict.fromkeys([1, 2, 3, 4], len(records) / 4), abs=20
    )
    reported_df = (
        market[0].read.parquet(f"{tmp_path}/rows_per_file").select("file_no", "count")
    )
    assert dict(collect_rows(reported_df)) == rows_per_file
    assert collect_rows(rebalance(*market)) == [(4, len(records))]


@pytest.fixture(scope="module")
def large_shares(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CHUNK_LIMIT_SETTING, "-1")
    return session


@pytest.mark.parametrize("files", [1, 3, 4])
def test_large_partitions_are_balanced_without_shuffle(
    large_shares, awkward_dir, tmp_path, files
):
    records = run_sql("FROM market_records", awkward_dir)
    expected_counts = pytest.approx(
        dict.fromkeys(range(1, files + 1), len(records) / files), abs=3
    )

    repartitioned_df = repartition_evenly(
        read_records(large_shares, awkward_dir), files
    )
    assert "Exchange" not in plan_of(repartitioned_df)
    with cached(repartitioned_df) as cached_df:
        assert (
            dict(collect_rows(cached_df.groupBy(F.spark_partition_id() + 1).count()))
            == expected_counts
        )

    file_assignments = collect_rows(
        rebalance_files(large_shares, awkward_dir, str(tmp_path), files)
    )
    assert Counter(file_no for _, file_no in file_assignments) == expected_counts
    assert_same_table(large_shares.read.parquet(f"{tmp_path}/records"), records)
    assert collect_rows(rebalance(large_shares, awkward_dir, files)) == [
        (files, len(records))
    ]


def test_rebalance_without_shuffle_handles_empty_input(large_shares, empty_dir):
    assert rebalance_files(large_shares, empty_dir).count() == 0
    assert collect_rows(rebalance(large_shares, empty_dir)) == [(0, 0)]


def test_sorted_export_is_ordered_when_read_by_file_name(
    large_scale, awkward_dir, tmp_path
):
    row_count = volume_sorted_export(large_scale, awkward_dir, str(tmp_path)).count()
    files = read_csv_files(tmp_path / "by_volume")
    assert len(files) > 1 and files[0][0] == ["position", *RECORD_COLUMNS]
    assert [int(row[0]) for file in files for row in file[1:]] == list(
        range(1, row_count + 1)
    )


def test_split_rerun_overwrites_both_extracts(spark, tmp_path):
    split_by_flag(
        make_dataframe(spark, [make_record(1, is_anomaly=True), make_record(2)]),
        str(tmp_path),
    )
    extracts = split_by_flag(
        make_dataframe(spark, [make_record(3), make_record(4, is_anomaly=None)]),
        str(tmp_path),
    )
    assert collect_rows(extracts["anomalies"]) == []
    assert collect_rows(extracts["normal"]) == [tuple(make_record(3).values())]


def test_monthly_archive_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        month_count = monthly_archive(spark, awkward_dir, str(tmp_path)).count()
    assert len(list(tmp_path.glob("archive/month=*"))) == month_count
    archive_df = spark.read.parquet(f"{tmp_path}/archive").select(*RECORD_COLUMNS)
    assert_same_table(archive_df, run_sql(DISTINCT_RECORDS_SQL, awkward_dir))


def test_each_record_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    violations_df = domain_rule_check(spark, awkward_dir, str(tmp_path))
    clean_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/checked_records/verdict={verdict}")
        for verdict in ("clean", "quarantine")
    )
    assert collect_rows(clean_df.select("broken_rules").distinct()) == [("",)]
    combined_df = clean_df.union(quarantined_df).drop("broken_rules")
    assert_same_table(combined_df, run_sql(DISTINCT_RECORDS_SQL, awkward_dir))
    assert set(collect_rows(quarantined_df.select("record_id"))) == set(
        collect_rows(violations_df.select("record_id"))
    )


def test_repair_labels_is_idempotent(spark, awkward_dir):
    reference_lists = read_lists(spark, awkward_dir)
    repaired_df = materialize(
        repair_labels(read_records(spark, awkward_dir), reference_lists)
    )
    assert not repaired_df.filter("repaired > 0").isEmpty()
    assert (
        repair_labels(repaired_df.select(*RECORD_COLUMNS), reference_lists)
        .filter("repaired > 0")
        .isEmpty()
    )


def test_rejected_lines_are_quarantined_with_their_reason(spark, tmp_path):
    # Synthetic lines, deliberately malformed for this test.
    rejection_reasons = {
        '2,"1.5': "open quote",
        "3,1.5,x": "field count",
        ",1.5": "missing record_id",
        "4,NaN": "unreadable price_usd",
    }
    numbered_lines = [
        *enumerate(["record_id,price_usd", "1,1.5", "", *rejection_reasons])
    ]
    lines = [
        {"file_id": 9, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    for _ in range(2):
        records_df = ingest_uploads(
            make_dataframe(spark, lines, "landing_lines"), str(tmp_path)
        )
    assert collect_rows(records_df.select("record_id", "price_usd", "line_no")) == [
        (1, 1.5, 1)
    ]
    expected = [
        (9, line_no, text, rejection_reasons[text])
        for line_no, text in numbered_lines
        if text in rejection_reasons
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/quarantine")), expected
    )


def test_merge_changes_is_idempotent(spark, awkward_dir, tmp_path):
    changes_df = read_table(spark, awkward_dir, "record_changes")
    merged_df = merge_changes(
        read_records(spark, awkward_dir), changes_df, str(tmp_path)
    )
    merge_changes(merged_df, changes_df, str(tmp_path))
    assert_same_table(merged_table(spark, str(tmp_path)).read(), merged_df.toArrow())

    unknown_ops_sql = "SELECT DISTINCT * FROM record_changes WHERE op IN ('upsert', 'delete') IS NOT TRUE"
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/set_aside"),
        run_sql(unknown_ops_sql, awkward_dir),
    )


def test_restatement_moves_records_and_removes_empty_days(spark, tmp_path):
    records = [
        make_record(n, timestamp=datetime(2025, 1, n), volume_usd=1.0)
        for n in (1, 2, 3)
    ]
    date_change = change(
        2, 2, "upsert", 2, timestamp=datetime(2025, 1, 9), volume_usd=7.0
    )
    tables = {
        "market_records": records,
        "record_changes": [change(1, 2, "delete", 1), date_change],
    }
    for _ in range(2):
        restate_daily_totals(spark, write_tables(tmp_path, tables), str(tmp_path))
        daily_totals = sorted(
            collect_rows(totals_table(spark, f"{tmp_path}/daily_totals").read())
        )
        assert daily_totals == [(date(2025, 1, 3), 1, 1.0), (date(2025, 1, 9), 1, 7.0)]


def test_new_batch_preserves_earlier_editions(spark, tmp_path):
    def publish(changes, first_batch):
        records_df = make_dataframe(
            spark, [make_record(1, price_usd=1e18), make_record(2, price_usd=2.0)]
        )
        changes = make_dataframe(spark, changes, "record_changes")
        return sorted(
            collect_rows(
                publish_editions(records_df, changes, str(tmp_path), first_batch)
            )
        )

    may, june = date(2025, 5, 1), date(2025, 6, 1)
    changes = [change(1, 5, "upsert", 1, price_usd=4.0), change(2, 6, "delete", 2)]
    publish(changes[:1], may)
    may_files = set(tmp_path.glob("*/*.parquet"))
    for _ in range(2):
        assert publish(changes, june) == [
            (may, "Aurel", 2, 3.0),
            (june, "Aurel", 1, 4.0),
        ]
    assert may_files and may_files < set(tmp_path.glob("*/*.parquet"))


def test_edition_is_removed_when_it_becomes_empty(spark, tmp_path):
    changes = [change(1, 5, "upsert", 1), change(2, 5, "delete", 1)]
    for known_changes, expected_count in ((changes[:1], 1), (changes, 0)):
        input_dfs = make_dataframe(spark, [make_record(1)]), make_dataframe(
            spark, known_changes, "record_changes"
        )
        assert (
            publish_editions(*input_dfs, str(tmp_path), date(2025, 5, 1)).count()
            == expected_count
        )


def test_incremental_batch_requires_only_affected_records(spark, tmp_path):
    records = [make_record(n, price_usd=10.0 * n) for n in (1, 2, 3, 4)]
    changes = [change(n, 4 + n, "delete", n) for n in (1, 2, 3)]
    may_changes_df = make_dataframe(spark, changes[:1], "record_changes")
    publish_editions(make_dataframe(spark, records), may_changes_df, str(tmp_path))
    input_dfs = make_dataframe(spark, records[1:3]), make_dataframe(
        spark, changes, "record_changes"
    )
    editions = sorted(
        collect_rows(publish_editions(*input_dfs, str(tmp_path), date(2025, 7, 1)))
    )
    assert editions == [
        (date(2025, 5, 1), "Aurel", 3, 30.0),
        (date(2025, 7, 1), "Aurel", 1, 40.0),
    ]


def test_consolidated_edition_is_published_atomically(spark, tmp_path, monkeypatch):
    feed_metadata = {"received_at": datetime(2025, 6, 1)}
    feed = [
        make_record(n // 2, delivery_id=n, price_usd=float(n), **feed_metadata)
        for n in range(2, 8)
    ]
    # The last line is synthetic and deliberately malformed for this test.
    numbered_lines = enumerate(
        ["record_id,price_usd", "3,0.1", "4,0.2", "4,0.3", "5,oops"]
    )
    tables = {
        "market_records": [
            make_record(0),
            make_record(1),
            make_record(2),
            make_record(2),
        ],
        "market_feed": feed,
        "landing_lines": [
            {"file_id": 1, "line_no": n, "line_text": text}
            for n, text in numbered_lines
        ],
        "record_changes": [
            change(1, 5, "delete", 0),
            change(2, 5, "upsert", 1, price_usd=None),
            change(3, 6, "DELETE", 1),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    output_dir = f"{tmp_path}/out"
    records_df = consolidation.consolidate_sources(spark, data_dir, output_dir)
    assert sorted(
        collect_rows(
            records_df.select("record_id", "price_usd", "source", "source_count")
        )
    ) == [
        (1, None, "change", 3),
        (2, 100.0, "table", 2),
        (3, 6.0, "feed", 2),
        (4, 0.3, "upload", 1),
    ]
    assert ("change", 1, 1) in collect_rows(
        consolidation.summary_table(spark, output_dir).read()
    )

    edition_path = consolidation.get_current_edition_path(spark, output_dir)
    monkeypatch.setattr(
        consolidation, "export_dataset", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        consolidation.consolidate_sources(spark, data_dir, output_dir)
    assert consolidation.get_current_edition_path(spark, output_dir) == edition_path
    assert sum(len(rows) - 1 for rows in read_csv_files(f"{edition_path}/dataset")) == 4
    for kind, reason in {
        "lines": "unreadable price_usd",
        "changes": "unknown op",
    }.items():
        rejected_df = spark.read.parquet(f"{edition_path}/rejected_{kind}")
        assert collect_rows(rejected_df.select("reason")) == [(reason,)]


def test_consolidated_records_are_read_back_only_for_export(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(plan_of(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    consolidation.consolidate_sources(spark, awkward_dir, str(tmp_path))
    assert not re.findall(r"ReadSchema: .*\bsource:", "".join(plans))
    [consolidation_plan] = (plan for plan in plans if "source_count" in plan)
    assert consolidation_plan.index("CollectMetrics") < consolidation_plan.index(
        "Exchange"
    )


def test_summary_counts_each_consolidated_record_once(market, tmp_path):
    records_df = consolidation.consolidate_sources(*market, str(tmp_path))
    deleted_ids_sql = """
        SELECT record_id FROM record_changes WHERE op IN ('upsert', 'delete')
        GROUP BY record_id HAVING last(op ORDER BY changed_at, change_id) = 'delete'
    """
    deleted_counts = Counter(change=len(run_sql(deleted_ids_sql, market[1])))
    counts_by_source = collect_rows(records_df.groupBy("source").count())
    assert_same_rows(
        collect_rows(consolidation.summary_table(market[0], str(tmp_path)).read()),
        [(source, count, deleted_counts[source]) for source, count in counts_by_source],
    )


@pytest.mark.parametrize(
    ("records", "changes", "summary"),
    [
        ([], [], []),
        (
            [{"record_id": None}, {"record_id": 1}] * 2,
            [change(1, 5, None, 1)],
            [("table", 2, 0)],
        ),
        ([make_record(1)], [change(1, 5, "delete", 1)] * 2, [("change", 0, 1)]),
    ],
    ids=["no rows", "nulls and repeats", "all deleted"],
)
def test_summary_lists_only_sources_that_contribute_or_delete_records(
    any_scale, tmp_path, records, changes, summary
):
    tables = dict(
        market_records=records, market_feed=[], landing_lines=[], record_changes=changes
    )
    input_dfs = (make_dataframe(any_scale, rows, name) for name, rows in tables.items())
    consolidated_df = consolidation.consolidate(*input_dfs, str(tmp_path))
    assert consolidated_df.count() == sum(
        record_count for _, record_count, _ in summary
    )
    assert (
        collect_rows(consolidation.summary_table(any_scale, str(tmp_path)).read())
        == summary
    )
    assert consolidation.get_current_edition_path(any_scale, str(tmp_path)) is not None
