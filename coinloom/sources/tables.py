"""Readers for the input tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinloom.schema import TABLE_SCHEMAS

BATCH_BYTES_PER_CORE = 128 * 2**20


class MarketLists(NamedTuple):
    """Reference tables of listed coins, exchanges and regions."""

    price_bands: DataFrame
    exchanges: DataFrame
    market_regions: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table of market observations."""
    return read_table(spark, data_dir, "market_records")


def read_lists(spark: SparkSession, data_dir: str) -> MarketLists:
    """Read the three reference tables that labels are validated against and sampled from."""
    return MarketLists(
        *(read_table(spark, data_dir, name) for name in MarketLists._fields)
    )


def row_position_hash() -> Column:
    """Hash a row's file name and index. Distinguishes duplicates and is stable across retries."""
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes: about one input split per cluster core."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark)).parquet(
        pattern
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small constant DataFrame that can be scanned without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
