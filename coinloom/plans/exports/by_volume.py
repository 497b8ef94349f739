"""Sort observations by traded volume in descending order, breaking ties by id."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_finite
from coinloom.operators import rows
from coinloom.operators.ordering import sort_balanced, with_row_number
from coinloom.registry import job
from coinloom.sources.csv import read_export, write_csv
from coinloom.sources.tables import read_records, row_position_hash
from coinloom.sources.workspace import output_path

_SORT_COLUMNS = ("volume_usd", "record_id")
_PREVIEW_COLUMNS = (
    "timestamp",
    "crypto_type",
    "exchange",
    "price_usd",
    "volume_usd",
    "is_anomaly",
)
_ID_GROUPS_PER_ROW = 200


def get_top_records_by_volume(
    records: DataFrame, limit: int = rows.PREVIEW_ROWS
) -> DataFrame:
    """Return the top ``limit`` distinct records by finite volume, numbered from 1.

    Deduplicating the whole table would require a full shuffle, so ids are hashed into buckets to
    prune it first. The top ``limit`` bucket maxima belong to distinct records, so the smallest is
    a lower bound on the volumes in the result. With fewer buckets, no rows are pruned.
    """
    valid_records = records.filter(is_finite("volume_usd"))
    id_bucket = F.pmod(F.xxhash64("record_id"), limit * _ID_GROUPS_PER_ROW)
    maxima = valid_records.groupBy(id_bucket).agg(F.max("volume_usd").alias("largest"))
    lower_bound = F.when(F.count("*") == limit, F.min("largest")).otherwise(-math.inf)
    min_volume = (
        rows.preview(rows.sort_desc(maxima, "largest"), limit).agg(lower_bound).scalar()
    )

    candidates = rows.deduplicate_for_analysis(
        valid_records.filter(F.col("volume_usd") >= min_volume)
    )
    top_records = rows.preview(rows.sort_desc(candidates, *_SORT_COLUMNS), limit)
    position = F.row_number().over(Window.orderBy(*rows.descending(*_SORT_COLUMNS)))
    return top_records.select(position.alias("position"), "*")


def export_by_volume(
    records: DataFrame, path: str, origin: Column | None = None
) -> None:
    """Write all rows with their ``position`` as CSV, globally sorted when read in filename order."""
    write_csv(
        with_row_number(
            sort_balanced(records, rows.descending(*_SORT_COLUMNS), origin)
        ),
        path,
    )


@job
def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all observations by volume in descending order, with nulls last."""
    volumes = read_records(spark, data_dir).select(
        "record_id", "crypto_type", "volume_usd"
    )
    return sort_balanced(volumes, rows.descending(*_SORT_COLUMNS), row_position_hash())


@job
def preview_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rows by volume, including duplicates."""
    volumes = read_records(spark, data_dir).select(
        "record_id", "crypto_type", "volume_usd"
    )
    return rows.preview(rows.sort_desc(volumes, *_SORT_COLUMNS))


@job
def top_volume_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 distinct observations by traded volume."""
    return get_top_records_by_volume(
        read_records(spark, data_dir).select("record_id", *_PREVIEW_COLUMNS)
    )


@job
def volume_sorted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the whole table as CSV sorted by volume, with each row's position."""
    path = output_path(spark, output, "by_volume")
    export_by_volume(read_records(spark, data_dir), path, row_position_hash())
    return read_export(
        spark, path, "position bigint, record_id bigint, volume_usd double"
    )
