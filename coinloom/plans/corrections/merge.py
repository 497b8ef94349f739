"""Merge corrections into the fact table.

An ``upsert`` contains a full record and a ``delete`` only its id. The latest change to each record
is applied, even if changes arrive out of order or are duplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.operators.rows import deduplicate_by_id, latest_per_key
from coinloom.registry import job
from coinloom.schema import RECORD_SCHEMA
from coinloom.sources.published import SnapshotTable
from coinloom.sources.tables import read_records, read_table
from coinloom.sources.workspace import make_unique_path, store

UPSERT, DELETE = "upsert", "delete"
CHANGE_ORDER = ("changed_at", "change_id")


def has_known_op() -> Column:
    """Return true if ``op`` is exactly ``upsert`` or ``delete``; otherwise false, even for null."""
    return F.col("op").isNotNull() & F.col("op").isin(UPSERT, DELETE)


def is_upsert() -> Column:
    """Return true if the change is an upsert."""
    return F.col("op") == UPSERT


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change with a known ``op`` for each record."""
    return latest_per_key(changes.filter(has_known_op()), ["record_id"], CHANGE_ORDER)


def apply_changes(records: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Deduplicate the records and apply the latest upserts and deletes.

    Both sides of the join have one row per id, and the join reuses the shuffle from
    deduplication.
    """
    unchanged = deduplicate_by_id(records).join(latest_changes, "record_id", "anti")
    return unchanged.unionByName(
        latest_changes.filter(is_upsert()).select(*records.columns)
    )


def merged_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table that ``merge_changes`` publishes under ``output``."""
    return SnapshotTable(spark, f"{output}/records", RECORD_SCHEMA)


def merge_changes(records: DataFrame, changes: DataFrame, output: str) -> DataFrame:
    """Publish the merged table and quarantine changes with an unknown ``op`` in ``set_aside``.

    ``records`` may be the current snapshot of the merged table itself.
    """
    store(
        changes.filter(~has_known_op()).dropDuplicates(["change_id"]),
        f"{output}/set_aside",
    )
    merged = apply_changes(records, get_latest_changes(changes))
    return merged_table(records.sparkSession, output).publish(merged)


@job
def merge_record_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply upserts and deletes to the fact table and publish the result."""
    changes = read_table(spark, data_dir, "record_changes")
    output = output or make_unique_path(spark, "merge")
    return merge_changes(read_records(spark, data_dir), changes, output)
