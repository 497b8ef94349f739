"""Tests that column profiling is exact while keeping per-task memory usage low."""

import math
import re
from datetime import datetime
from uuid import uuid4

import pytest

from coinloom.operators.layout import SMALL_TASK_LIMIT_SETTING, small_tasks
from coinloom.plans.quality.profile import column_profile, profile_columns
from coinloom.schema import RECORD_COLUMNS
from coinloom.sources.tables import read_records
from tests.building import make_record, write_tables
from tests.comparing import plan_of, collect_rows


def run_profile(spark, data_dir, records) -> dict[str, tuple]:
    profile_df = column_profile(
        spark, write_tables(data_dir, {"market_records": records}, files=2)
    )
    return {row[0]: row[1:] for row in collect_rows(profile_df)}


def test_value_counts_group_by_column_and_three_typed_fields(spark, awkward_dir):
    plan = plan_of(profile_columns(read_records(spark, awkward_dir)))
    assert max(map(int, re.findall(r"^Keys \[(\d+)\]", plan, re.MULTILINE))) == 4


def test_values_sharing_a_typed_field_do_not_collide(spark, tmp_path):
    # The first timestamp falls in a DST gap in the session time zone.
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 30)]
    boundary_values = [-(2**63), 1 - 2**63, -1, 0, 1, 2**63 - 2, 2**63 - 1]
    columns = {
        "record_id": boundary_values,
        "timestamp": timestamps + boundary_values,
        "founded_year": [-(2**31), 2**31 - 2, 2**31 - 1],
        "price_usd": [0.0, -0.0, 1.5, math.nan, math.inf, -math.inf],
        "is_anomaly": [True, False],
        "hq": ["", "1", "\U0001d538b"],
    }
    records = 2 * [
        {name: value} for name, values in columns.items() for value in values
    ]
    profile = run_profile(spark, tmp_path, records)
    assert {name: profile[name] for name in columns} == {
        "record_id": (46, 0, 7, None, None, None),
        "timestamp": (42, 0, 9, None, None, None),
        "founded_year": (54, 0, 3, -(2**31), 2**31 - 1, None),
        "price_usd": (48, 6, 5, 0.0, 1.5, None),
        "is_anomaly": (56, 0, 2, None, None, None),
        "hq": (54, 0, 3, None, None, 2),
    }


@pytest.mark.parametrize("rows", [0, 3])
def test_profile_includes_empty_and_all_null_columns(spark, tmp_path, rows):
    expected = dict.fromkeys(RECORD_COLUMNS, (rows, 0, 0, None, None, None))
    assert run_profile(spark, tmp_path, rows * [{}]) == expected


def test_scan_and_shuffle_partitions_scale_with_table_size(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(SMALL_TASK_LIMIT_SETTING, "10000")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def get_partition_counts(df) -> tuple[int, int]:
        shuffle_match = re.search(
            r"hashpartitioning\(.*as_string.*, (\d+)\)", plan_of(df)
        )
        return session.read.parquet(*df.inputFiles()).rdd.getNumPartitions(), int(
            shuffle_match[1]
        )

    def count_tasks(num_files: int) -> tuple[int, int]:
        tables = {
            "market_records": [
                make_record(n, hq=uuid4().hex) for n in range(500 * num_files)
            ]
        }
        return column_profile(
            session, write_tables(tmp_path / str(num_files), tables, num_files)
        )

    monkeypatch.setattr(
        "coinloom.plans.quality.profile.materialize", get_partition_counts
    )
    (small_scan, small_shuffle), (large_scan, large_shuffle) = count_tasks(
        2
    ), count_tasks(8)
    assert large_scan >= 3 * small_scan and large_shuffle >= 3 * small_shuffle


def test_small_tasks_only_lowers_size_limits_and_restores_config(spark):
    session = spark.newSession()
    session.conf.set(SMALL_TASK_LIMIT_SETTING, "2048")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), small_tasks(session.range(100_000)):
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1k"
        assert (
            session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
            == "2048"
        )
        raise KeyError
    assert session.conf.getAll == original_conf
