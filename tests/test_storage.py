"""Tests for published tables and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from coinloom.plans.corrections.consolidation import consolidate_sources
from coinloom.sources.csv import write_csv
from coinloom.sources.published import BatchTable, SnapshotTable
from coinloom.sources.workspace import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
    shuffles_released,
    store,
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def simulate_uncommitted_write(table_dir: Path) -> None:
    """Delete the latest _SUCCESS marker to simulate a write interrupted just before commit."""
    max(table_dir.glob("*/_SUCCESS")).unlink()


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_uncommitted_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert ids(table.read()) == []
    table.publish(spark.range(1))
    table.publish(spark.range(5))
    simulate_uncommitted_write(tmp_path)
    assert ids(table.read()) == [0]
    table.publish(spark.range(2))
    assert (ids(table.read()), ids(table.read(before=1))) == ([0, 1], [0])


def test_batch_writes_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", fan_in=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert ids(table.read()) == list(range(batch_id + 1))
        assert ids(table.entries(before=batch_id)) == list(range(batch_id))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    simulate_uncommitted_write(tmp_path)
    assert ids(table.read()) == [0, 1, 2, 3]


@pytest.mark.parametrize("write", [store, write_csv])
@pytest.mark.parametrize("name", ["notes.txt", ".env", "_notes.txt", "part-list.xlsx"])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write, name):
    (tmp_path / name).write_text("to be kept")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError, match=name):
            write(spark.range(1), str(target))
    assert (tmp_path / name).read_text() == "to be kept"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_dir = get_table_dir(materialize(session.range(3)))
    with scratch_scope():
        scoped_dir = get_table_dir(materialize(session.range(3)))
        assert scoped_dir.is_relative_to(tmp_path) and scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize("chosen", [None, "true", "false"])
def test_shuffle_cleanup_restores_session_config_on_error(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(SHUFFLE_CLEANUP_SETTING, chosen)
    with pytest.raises(KeyError), shuffles_released(session):
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == (chosen or "true")
        raise KeyError
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING, None) == chosen


def test_consolidation_enables_shuffle_cleanup_when_writing_records(
    spark, awkward_dir, tmp_path, monkeypatch
):
    captured_settings = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        if any("market_records" in file for file in df.inputFiles()):
            captured_settings.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    consolidate_sources(spark, awkward_dir, str(tmp_path))
    assert captured_settings == ["true"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
