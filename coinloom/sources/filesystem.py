"""Hadoop FileSystem helpers that work with any URI Spark can read."""

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMMIT_MARKER = "_SUCCESS"
_UUID = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_SPARK_FILE_PATTERN = (
    rf"part-\d{{5,}}-{_UUID}[-.\w]*|_SUCCESS|_metadata|_common_metadata"
)
# Matches data and marker files, their checksums, staging directories and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    rf"{_SPARK_FILE_PATTERN}|\.({_SPARK_FILE_PATTERN})\.crc|_temporary|\.spark-staging-{_UUID}|\w+=[^/]*"
)
_COPY_BUFFER_BYTES = 2**20


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Check for the ``_SUCCESS`` marker of a completed Spark write to the directory."""
    filesystem, marker = resolve_hadoop_path(spark, f"{directory}/{_COMMIT_MARKER}")
    return filesystem.exists(marker)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    filesystem, path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def require_replaceable(spark: SparkSession, directory: str) -> None:
    """Raise ``FileExistsError`` if the directory to overwrite holds anything but Spark output."""
    for name in list_folder(spark, directory):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"Not replacing {directory}: {name} is not the output of a job."
            )


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = resolve_hadoop_path(spark, directory)
    filesystem.mkdirs(path)


def publish_as_one_file(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate staged files in order and publish the result to ``target`` with a single rename.

    HDFS concatenates natively by relinking blocks. Other file systems fall back to copying bytes.
    """
    filesystem, destination = resolve_hadoop_path(spark, target)
    merged_path, *remaining_parts = map(spark._jvm.org.apache.hadoop.fs.Path, parts)
    if remaining_parts and filesystem.hasPathCapability(
        merged_path, "fs.capability.paths.concat"
    ):
        sources = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(remaining_parts)
        )
        sources[:] = remaining_parts
        filesystem.concat(merged_path, sources)
    elif remaining_parts:
        first_part = merged_path
        merged_path = merged_path.suffix(".joined")
        copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(filesystem.create(merged_path)) as output_stream:
            for part in (first_part, *remaining_parts):
                with closing(filesystem.open(part)) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)
    filesystem.mkdirs(destination.getParent())
    if not filesystem.rename(merged_path, destination):
        raise OSError(f"Could not publish {target}.")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
