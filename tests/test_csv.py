"""Tests for CSV reading, writing and strict line-level parsing."""

import csv
import io
import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from coinloom.functions.csv_text import has_unclosed_quote, parse_as, split_fields
from coinloom.schema import RECORD_SCHEMA
from coinloom.sources.csv import export_dataset, read_csv, write_csv
from coinloom.sources.tables import literal_table
from tests.building import make_dataframe, make_record
from tests.comparing import read_csv_files, collect_rows


def generate_fuzz_texts(alphabet: str, count: int) -> list[str]:
    """Generate reproducible random strings to simulate malformed input."""
    rng = random.Random(5)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


def write_csv_file(tmp_path, text: str, filename: str = "upload.csv") -> str:
    (tmp_path / filename).write_text(text)
    return str(tmp_path)


def test_export_round_trip_is_lossless(spark, tmp_path):
    texts = [
        *generate_fuzz_texts("a ,\"\\\n\r\t#'\xa0é", 600),
        "null",
        "NaN",
        "x\n" * 100_000,
    ]
    numbers = [
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        2e23,
    ]
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1582, 10, 10),
        datetime.max,
        None,
    ]
    records = [
        *(make_record(n, hq=text, region=text) for n, text in enumerate(texts)),
        *(make_record(2**63 - 1, price_usd=number) for number in numbers),
        *(make_record(-(2**63), timestamp=ts) for ts in timestamps),
        {"record_id": 0},
    ]
    export_dataset(make_dataframe(spark, records), str(tmp_path))
    actual = collect_rows(read_csv(spark, str(tmp_path), RECORD_SCHEMA))
    assert sorted(map(repr, actual)) == sorted(
        map(repr, collect_rows(make_dataframe(spark, records)))
    )


def test_explicit_schema_matches_columns_by_name(spark, tmp_path):
    path = write_csv_file(tmp_path, "b,extra,a\n1.5,x,2.5\noops,y,\n")
    df = read_csv(spark, path, "a double, b double, absent int")
    assert collect_rows(df) == [(2.5, 1.5, None), (None, None, None)]


def test_schema_inference_preserves_text_columns_and_naive_timestamps(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "at,flag,label,n,x\n2025-03-09 02:30:00,True,007,1,1.5\n"
    )
    df = read_csv(spark, path, text_columns=["label"])
    assert collect_rows(df) == [(datetime(2025, 3, 9, 2, 30), True, "007", 1, 1.5)]


@pytest.mark.parametrize("seat", ["Port, Town", "Port\nTown"])
def test_large_file_is_split_into_partitions_unless_multiline(spark, tmp_path, seat):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    path = write_csv_file(tmp_path, "n,hq\n" + "1,plain\n" * 5_000 + f'2,"{seat}"\n')
    df = read_csv(session, path)
    assert collect_rows(df.filter("n = 2")) == [(2, seat)] and df.count() == 5_001
    assert (len(set(collect_rows(df.select(F.spark_partition_id())))) > 1) == (
        "\n" not in seat
    )


def test_write_respects_rows_per_file_limit(spark, tmp_path):
    write_csv(
        spark.range(25, numPartitions=1), str(tmp_path), header=False, rows_per_file=10
    )
    assert list(map(len, read_csv_files(tmp_path))) == [10, 10, 5]


def test_read_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "first.csv")
    path = write_csv_file(tmp_path, "b,a\n2,1\n", "second.csv")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, path, "a int, b int").collect()


def test_write_overwrites_only_target_directory(spark, tmp_path):
    write_csv(
        spark.range(2, numPartitions=2), str(tmp_path / "neighbour"), header=False
    )
    write_csv(spark.range(100), str(tmp_path / "target"))
    write_csv(
        spark.range(3).orderBy(F.desc("id")), str(tmp_path / "target"), single_file=True
    )
    assert read_csv_files(tmp_path / "target") == [[["id"], ["2"], ["1"], ["0"]]]
    assert read_csv_files(tmp_path / "neighbour") == [[["0"]], [["1"]]]


def test_split_fields_round_trips_csv_writer_output(spark):
    texts = [*generate_fuzz_texts('a ,"\\', 900), "", "", "x," * 50_000]
    expected = [texts[start : start + 3] for start in range(0, len(texts), 3)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(expected)
    lines_df = literal_table(spark, zip(buffer.getvalue().splitlines()), "line string")
    parsed_df = lines_df.select(split_fields("line"), has_unclosed_quote("line"))
    assert collect_rows(parsed_df) == [(fields, False) for fields in expected]


def test_unclosed_quote_extends_field_to_end_of_line(spark):
    line = F.lit('a,"b,""c')
    parsed_df = spark.range(1).select(split_fields(line), has_unclosed_quote(line))
    assert collect_rows(parsed_df) == [(["a", 'b,"c'], True)]


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "int",
            {"+7": 7, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", " 1", "1.0", "٣"],
        ),
        ("bigint", {str(-(2**63)): -(2**63)}, [str(2**63), "1L", "-", "1\t"]),
        (
            "double",
            {"1.": 1.0, "+.5": 0.5, "1E3": 1e3},
            ["NaN", "Infinity", "1d", "0x1p3", "."],
        ),
        ("boolean", {"tRUE": True, "False": False}, ["yes", "1", "t", " true"]),
        (
            "timestamp_ntz",
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2025-02-29 00:00:00",
                "2025-01-01 24:00:00",
                "2025-01-01",
                "2025-01-01T00:00:00",
            ],
        ),
    ],
)
def test_parse_as_enforces_strict_formats(spark, kind, accepted, refused):
    expected = accepted | dict.fromkeys(refused)
    texts_df = literal_table(spark, zip(expected), "text string")
    assert (
        dict(collect_rows(texts_df.select("text", parse_as("text", kind)))) == expected
    )
