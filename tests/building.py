"""Build small tables for tests."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coinloom.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_record(record_id: int, **overrides) -> dict:
    """Build a market record from default values and the given overrides."""
    return {
        "record_id": record_id,
        "timestamp": datetime(2025, 6, 1, 12),
        "crypto_type": "Aurel",
        "exchange": "Harbour",
        "region": "North",
        "price_usd": 100.0,
        "volume_usd": 5_000.0,
        "hash_rate_ths": 100.0,
        "blockchain_fees_usd": 5.0,
        "is_anomaly": False,
        "energy_consumption_kw": 500.0,
        "founded_year": 2012,
        "hq": "Port Town, Free Zone",
        "regulated": True,
    } | overrides


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing values become null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], table_name: str = "market_records"
) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_part(
    data_dir: Path, table_name: str, rows: Sequence[Mapping], part_index: int
) -> None:
    """Write one Parquet part file to a table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"part-{part_index}.parquet"
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write each table to ``data_dir``, splitting rows round-robin across ``files`` part files."""
    for table_name, rows in tables.items():
        for part_index in range(files):
            write_part(data_dir, table_name, rows[part_index::files], part_index)
    return str(data_dir)
