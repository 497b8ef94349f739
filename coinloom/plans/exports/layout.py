"""Rewrite the fact table for faster downstream reads, as balanced files or monthly partitions."""

import logging
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import finite_or_null
from coinloom.functions.times import month_start
from coinloom.operators.joins import lookup_join
from coinloom.operators.layout import (
    DEFAULT_PARTITIONS,
    summarise_partitions,
    repartition_evenly,
)
from coinloom.operators.rows import deduplicate_by_id
from coinloom.registry import job
from coinloom.sources.tables import literal_table, read_records
from coinloom.sources.workspace import make_unique_path, output_path, store

log = logging.getLogger(__name__)


def write_balanced_files(
    records: DataFrame, output: str, files: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Write ``records`` as Parquet files with balanced row counts, plus a ``rows_per_file`` report.

    Return the stored rows, each with ``file_no``, the 1-based index of its file in filename order.
    """
    stored = store(repartition_evenly(records, files), f"{output}/records")
    indexed_names = enumerate(sorted(map(basename, stored.inputFiles())), start=1)
    file_lookup = literal_table(
        records.sparkSession, indexed_names, "file_no int, file_name string"
    )
    with_file_no = lookup_join(
        stored.select("*", "_metadata.file_name"), file_lookup, "file_name"
    )
    row_counts = store(
        with_file_no.groupBy("file_no", "file_name").count(), f"{output}/rows_per_file"
    )
    file_stats = row_counts.agg(F.count("*"), F.min("count"), F.max("count")).first()
    log.info("Wrote %s files of %s to %s rows", *file_stats)
    return with_file_no.drop("file_name")


def write_archive(records: DataFrame, path: str) -> DataFrame:
    """Write deduplicated records with their ``copies`` count, partitioned by ``month``.

    The archive is committed as a whole, so rerunning an interrupted job cannot create duplicates.
    """
    deduplicated = deduplicate_by_id(records, F.count("*").alias("copies"))
    return store(
        deduplicated.withColumn("month", month_start("timestamp")),
        path,
        partition_by="month",
    )


def summarise_archive(archive: DataFrame) -> DataFrame:
    """Summarise the archive by month; records without a timestamp fall under a null month."""
    return archive.groupBy("month").agg(
        F.count("*").alias("records"),
        F.sum(F.col("copies") - 1).alias("repeats_dropped"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.sum(finite_or_null("volume_usd")).alias("volume_usd"),
    )


@job
def rebalance(
    spark: SparkSession, data_dir: str, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Repartition the observations evenly and report the partition and row counts."""
    # Select no columns: counting needs none, and Spark cannot prune them through a scratch table.
    return summarise_partitions(
        repartition_evenly(read_records(spark, data_dir).select(), partitions)
    )


@job
def rebalance_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Rewrite the fact table as balanced files and return each row's file number."""
    output = output or make_unique_path(spark, "even_files")
    stored = write_balanced_files(read_records(spark, data_dir), output, files)
    return stored.select("record_id", "file_no")


@job
def monthly_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the deduplicated observations by month and summarise the result."""
    path = output_path(spark, output, "archive")
    return summarise_archive(write_archive(read_records(spark, data_dir), path))
