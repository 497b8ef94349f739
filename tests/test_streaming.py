"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from contextlib import nullcontext
from datetime import datetime
from pathlib import Path

import pytest

from coinloom.registry import get_all_jobs, get_reference_sql
from coinloom.sources.tables import stream_table
from coinloom.streaming import feed, uploads
from coinloom.streaming.alerts import stream_anomaly_alerts
from coinloom.streaming.base import ID_RANGE_BITS
from coinloom.streaming.corrections import RecordVersions
from coinloom.streaming.feed import FeedIngest, FeedLateness
from coinloom.streaming.prices import PriceBoard, stream_hourly_candles
from coinloom.streaming.uploads import write_upload_files, stream_csv_landing
from tests.awkward import awkward_tables
from tests.building import make_dataframe, make_record, write_part
from tests.comparing import assert_same_table, read_csv_files, collect_rows, run_sql

STREAMING_JOBS = {
    name: job for name, job in get_all_jobs().items() if name.startswith("stream_")
}
NUM_INPUT_BATCHES = 3


def append_input_batch(data_dir: Path, batch_index: int) -> None:
    """Append one batch of the unordered edge-case rows to each streaming source table."""
    tables = awkward_tables()
    for name in ("market_records", "market_feed", "record_changes"):
        write_part(
            data_dir, name, tables[name][batch_index::NUM_INPUT_BATCHES], batch_index
        )
    batch_lines = [
        line
        for line in tables["landing_lines"]
        if line["file_id"] % NUM_INPUT_BATCHES == batch_index
    ]
    write_part(data_dir, "landing_lines", batch_lines, batch_index)


def remove_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last batch writes its output but before its checkpoint commit."""
    commit_dirs = list(output_dir.glob("progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_late_non_anomalous_rows_retract_alert(spark, tmp_path):
    def run_and_count_alerts():
        stream_anomaly_alerts(spark, str(tmp_path), str(tmp_path / "out"))
        return spark.read.parquet(str(max(tmp_path.glob("out/alerts/*")))).count()

    write_part(
        tmp_path,
        "market_records",
        [make_record(n, is_anomaly=n < 3) for n in range(30)],
        0,
    )
    assert run_and_count_alerts() == 4
    write_part(tmp_path, "market_records", [make_record(30)], 1)
    assert run_and_count_alerts() == 0


def test_late_deliveries_are_written_exactly_once(spark, awkward_dir, tmp_path):
    lateness = FeedLateness(spark, str(tmp_path))
    lateness.catch_up(stream_table(spark, awkward_dir, "market_feed"))
    remove_last_commit(tmp_path)
    lateness.catch_up(stream_table(spark, awkward_dir, "market_feed"))
    expected = run_sql(
        "FROM market_feed WHERE received_at > timestamp + INTERVAL 1 HOUR", awkward_dir
    )
    assert_same_table(lateness.late_deliveries().drop("delay_seconds"), expected)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    write_part(tmp_path, "market_records", [make_record(1, price_usd=1.0)], 0)
    board = PriceBoard(spark, str(tmp_path / "out"))
    [query] = board.start(
        stream_table(spark, str(tmp_path), "market_records"), every="1 second"
    )
    try:
        query.processAllAvailable()
        new_records_df = make_dataframe(spark, [make_record(2, price_usd=2.0)])
        new_records_df.write.parquet(
            str(tmp_path / "market_records.parquet"), mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(board.result().select("price_usd", "previous_price_usd")) == [
        (2.0, 1.0)
    ]


def test_interrupted_landing_does_not_duplicate_uploads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_publish = uploads.publish_as_one_file

    def fail_on_odd_file_id(session, parts, target):
        if int(target.removesuffix(".csv")[-1]) % 2:
            raise InterruptedError
        original_publish(session, parts, target)

    # A killed application also leaves its staged files behind.
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(uploads, "publish_as_one_file", fail_on_odd_file_id)
        patch.setattr(
            uploads, "staging_folder", lambda _, beside: nullcontext(f"{beside}-left")
        )
        stream_csv_landing(spark, awkward_dir, str(tmp_path))
    avg_prices_df = stream_csv_landing(spark, awkward_dir, str(tmp_path))
    file_ids = {line["file_id"] for line in awkward_tables()["landing_lines"]}
    assert len(list(tmp_path.glob("landing/*/*.csv"))) == len(file_ids)
    assert_same_table(
        avg_prices_df, run_sql(get_reference_sql(stream_csv_landing), awkward_dir)
    )

    [[header, *ranking]] = read_csv_files(tmp_path / "avg_price_by_crypto")
    assert header == ["crypto_type", "avg_price_usd"]
    expected = sorted(
        (avg_price for _, _, avg_price in collect_rows(avg_prices_df)), reverse=True
    )
    assert [float(avg_price) for _, avg_price in ranking] == expected


def test_large_upload_is_written_as_single_ordered_file(large_scale, tmp_path):
    columns = "7L AS file_id", "-id AS line_no", "string(id) AS line_text"
    lines_df = large_scale.range(250_001).selectExpr(*columns)
    write_upload_files(lines_df, str(tmp_path / "landing"))
    [output_file] = (path for path in tmp_path.rglob("[!.]*") if path.is_file())
    assert output_file.read_text().split() == [str(n) for n in range(250_000, -1, -1)]


def corrupt_files(base_dir: Path, pattern: str) -> None:
    """Corrupt the matching files so that a batch succeeds only if it skips reading them."""
    files = list(base_dir.glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"spoilt")


def test_merge_prunes_history_partitions_by_id_range(spark, tmp_path):
    def make_changes(*id_pairs):
        metadata = {"changed_at": datetime(2025, 6, 1), "op": "upsert"}
        rows = [
            make_record(record_id, change_id=change_id, **metadata)
            for change_id, record_id in id_pairs
        ]
        return make_dataframe(spark, rows, "record_changes")

    versions = RecordVersions(spark, str(tmp_path))
    versions.merge(make_changes((1, 5), (2, 2**ID_RANGE_BITS)), 0)
    corrupt_files(tmp_path, "history/*/id_range=1/*.parquet")
    versions.merge(make_changes((3, 5)), 1)
    assert versions.history.entries(before=2).filter("id_range = 0").count() == 3


def test_late_record_deduplication_prunes_partitions_by_day(spark, tmp_path):
    first, second = (
        make_record(day, timestamp=datetime(2025, 6, day)) for day in (1, 2)
    )
    write_part(tmp_path, "market_records", [first, second], 0)
    stream_hourly_candles(spark, str(tmp_path), str(tmp_path / "out"))
    corrupt_files(tmp_path, "out/counted/*/day=2025-06-02/*.parquet")
    write_part(tmp_path, "market_records", [first, first | {"record_id": 3}], 1)
    candles_df = stream_hourly_candles(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(collect_rows(candles_df.select("records"))) == [(1,), (2,)]


def test_feed_upsert_stores_each_record_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    def make_deliveries(day_by_record_id):
        rows = [
            make_record(record_id, delivery_id=day, received_at=datetime(2025, 6, day))
            for record_id, day in day_by_record_id.items()
        ]
        return make_dataframe(spark, rows, "market_feed")

    def fail_mid_write(*_):
        corrupt_files(tmp_path, "records/*/*/*.parquet")
        raise InterruptedError

    ingest = FeedIngest(spark, str(tmp_path))
    second_batch_df = make_deliveries({1: 9, 2: 20, 4: 21})
    ingest.upsert(make_deliveries({1: 10, 2: 11, 3: 12}), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feed, "replace_partitions", fail_mid_write)
        ingest.upsert(second_batch_df, 1)
    for _ in range(2):
        ingest.upsert(second_batch_df, 1)
        stored_df = spark.read.parquet(f"{tmp_path}/records").select(
            "record_id", "delivery_id"
        )
        assert sorted(collect_rows(stored_df)) == [(1, 9), (2, 11), (3, 12), (4, 21)]
