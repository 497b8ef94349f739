"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever a job reads more than once, or must not see change between two reads, is written there.
Unlike data held by executors, it survives their loss.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from coinloom.session import overridden
from coinloom.sources.filesystem import require_replaceable, resolve_hadoop_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_scratch_in_scope: ContextVar[list | None] = ContextVar(
    "scratch_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coinloom-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this Spark application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/coinloom-{app_id}/{prefix}-{uuid4().hex}"


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path of ``name`` under a job's output folder, which is never itself replaced."""
    return f"{output or make_unique_path(spark, 'output')}/{name}"


def store(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    require_replaceable(rows.sparkSession, path)
    writer = rows.write.options(partitionOverwriteMode="static", **options)
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions of a Parquet table that appear in ``rows``."""
    writer = rows.hint("rebalance", *partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Compute ``rows`` once into a scratch table and read it back, truncating the lineage.

    The table gets its own folder, which is deleted when the enclosing ``scratch_scope`` exits or,
    if there is none, when the application exits.
    """
    folder = make_unique_path(rows.sparkSession, "scratch")
    stored_df = store(rows, folder, partition_by, **options)
    filesystem, path = resolve_hadoop_path(rows.sparkSession, folder)
    scratch_paths = _scratch_in_scope.get()
    if scratch_paths is None:
        filesystem.deleteOnExit(path)
    else:
        scratch_paths.append((filesystem, path))
    return stored_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch tables that ``materialize`` created inside the block.

    Long-running applications need this. Results must be consumed or written within the block.
    """
    scratch_paths = []
    token = _scratch_in_scope.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for filesystem, path in scratch_paths:
            filesystem.delete(path, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within the block, enable shuffle file cleanup at the end of each query.

    Otherwise shuffle files stay on disk until garbage collection. An explicit session setting
    takes precedence.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    with overridden(spark, {SHUFFLE_CLEANUP_SETTING: "true"} if is_unset else {}):
        yield


@contextmanager
def staging_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a temporary sibling folder from which files can be renamed into ``beside``."""
    folder = f"{beside.rstrip('/')}-staging-{uuid4().hex}"
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like ``materialize``, preserving partitions and row order within them."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()
