"""Helpers for partitioning, task sizing and caching a DataFrame across actions."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinloom.session import overridden, get_shuffle_partitions
from coinloom.sources.tables import estimate_size_bytes
from coinloom.sources.workspace import materialize

DEFAULT_PARTITIONS = 4
SHUFFLE_CHUNK_LIMIT_SETTING = "spark.coinloom.shuffledShareLimitBytes"
DEFAULT_SHUFFLE_CHUNK_LIMIT = 64 * 2**20
SMALL_TASK_LIMIT_SETTING = "spark.coinloom.smallTaskLimitBytes"
DEFAULT_SMALL_TASK_LIMIT = 16 * 2**20

_CHUNK_COLUMN = "_share"
# Each task writing to the scratch table creates one file per chunk.
_MAX_STORED_CHUNKS = 64
_MIN_STORED_BYTES_PER_PARTITION = 2**20
# Spark pads the partition numbers in file names to five digits, so more would not sort by name.
_MAX_PARTITIONS = 100_000
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def choose_partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced to one per core for small inputs."""
    spark = rows.sparkSession
    partitions_by_size = estimate_size_bytes(rows) // _MIN_STORED_BYTES_PER_PARTITION
    target_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    return min(target_partitions, get_shuffle_partitions(spark), _MAX_PARTITIONS)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap scan and shuffle tasks at roughly the configured limit, in on-disk bytes.

    Use this for operations that need many times their input size in memory. Write or materialize
    results inside the block. Smaller session limits are preserved, and Parquet row groups are
    never split.
    """
    spark = rows.sparkSession
    limit = int(spark.conf.get(SMALL_TASK_LIMIT_SETTING, str(DEFAULT_SMALL_TASK_LIMIT)))
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: limit
        for key in _TASK_SIZE_SETTINGS
        if parse_bytes(spark.conf.get(key)) > limit
    }
    num_partitions = min(estimate_size_bytes(rows) // limit + 1, _MAX_PARTITIONS)
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or get_shuffle_partitions(spark)
    ):
        settings[_INITIAL_PARTITIONS_SETTING] = num_partitions
    with overridden(spark, settings):
        yield


def repartition_evenly(
    rows: DataFrame, num_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Repartition round-robin, so skewed values cannot affect partition sizes.

    Shuffled rows take several times their on-disk size. If there are few partitions and each would
    exceed the limit, the rows are instead written directly to a compressed columnar scratch table
    partitioned by chunk. Each output partition then streams one chunk's directory.
    """
    limit = int(
        rows.sparkSession.conf.get(
            SHUFFLE_CHUNK_LIMIT_SETTING, str(DEFAULT_SHUFFLE_CHUNK_LIMIT)
        )
    )
    can_stage = rows.columns and 1 <= num_partitions <= _MAX_STORED_CHUNKS
    if not can_stage or estimate_size_bytes(rows) <= limit * num_partitions:
        return rows.repartition(num_partitions)

    round_robin_index = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    with_chunk_id = rows.withColumn(
        _CHUNK_COLUMN, F.pmod(round_robin_index, num_partitions)
    )
    staged = materialize(with_chunk_id, partition_by=_CHUNK_COLUMN, compression="zstd")
    chunks = (
        staged.filter(F.col(_CHUNK_COLUMN) == chunk_id).coalesce(1)
        for chunk_id in range(num_partitions)
    )
    # Spark collapses a union of only single-partition inputs into one partition. Adding an empty
    # input with different partitioning prevents this.
    empty_df = staged.filter(F.col(_CHUNK_COLUMN) == num_partitions)
    return reduce(DataFrame.union, chunks, empty_df).drop(_CHUNK_COLUMN)


def summarise_partitions(rows: DataFrame) -> DataFrame:
    """Return one row with the number of non-empty ``partitions`` and the total ``row_count``."""
    return rows.select(F.spark_partition_id().alias("partition")).agg(
        F.count_distinct("partition").alias("partitions"),
        F.count("*").alias("row_count"),
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it when the block exits.

    Write or materialize results inside the block, or they will rescan the source when evaluated.
    If an executor is lost, only its cached partitions are recomputed.
    """
    cached_df = rows.persist(level)
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()
