"""Consolidate corrections, the fact table, the feed and uploads, in that order of precedence.

A single aggregation by record ID handles deduplication, version selection and source precedence
for all four sources, and reduces heavily duplicated records before the shuffle.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coinloom.plans.corrections.merge import CHANGE_ORDER, has_known_op, is_upsert
from coinloom.plans.uploads.ingest import quarantine_lines
from coinloom.registry import job
from coinloom.schema import RECORD_COLUMNS
from coinloom.sources.csv import export_dataset
from coinloom.sources.published import SnapshotTable
from coinloom.sources.tables import literal_table, read_table
from coinloom.sources.workspace import make_unique_path, shuffles_released, store

# Ordered from lowest to highest precedence.
SOURCES = ("upload", "feed", "table", "change")

log = logging.getLogger(__name__)


def resolve_records(
    records: DataFrame, feed: DataFrame, uploads: DataFrame, changes: DataFrame
) -> DataFrame:
    """Take each record from its top-precedence ``source``, adding ``source_count`` and ``deleted``.

    Within a source, keep the latest change, the earliest feed delivery or the last uploaded line.
    """
    # Invert both fields so the earliest delivery has the highest priority.
    delivery_priority = F.expr(
        "struct(TIMESTAMP_NTZ '2000-01-01' - received_at, ~delivery_id)"
    )
    candidates = [
        _build_source_candidates(uploads, "upload", F.struct("file_id", "line_no")),
        _build_source_candidates(feed, "feed", delivery_priority),
        _build_source_candidates(records, "table", F.lit(0)),
        _build_source_candidates(
            changes.filter(has_known_op()),
            "change",
            F.struct(*CHANGE_ORDER),
            ~is_upsert(),
        ),
    ]
    all_candidates = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), candidates
    )
    resolved = all_candidates.groupBy("record_id").agg(
        F.max_by("offer", F.struct("source_bit", *SOURCES)).alias("offer"),
        F.bit_count(F.bit_or("source_bit")).alias("source_count"),
    )
    return resolved.select("record_id", "offer.*", "source_count")


def _build_source_candidates(
    rows: DataFrame, source: str, sort_key: Column, is_deleted: Column | bool = False
) -> DataFrame:
    metadata_cols = F.lit(source).alias("source"), F.lit(is_deleted).alias("deleted")
    return rows.select(
        "record_id",
        F.struct(*RECORD_COLUMNS[1:], *metadata_cols).alias("offer"),
        F.lit(2 ** SOURCES.index(source)).alias("source_bit"),
        sort_key.alias(source),
    )


def consolidate(
    records: DataFrame,
    feed: DataFrame,
    lines: DataFrame,
    changes: DataFrame,
    output: str,
) -> DataFrame:
    """Publish a new edition under ``output`` and return its records.

    The edition directory contains the ``records`` table, its CSV export ``dataset``, and
    ``rejected_lines`` and ``rejected_changes`` with rejection reasons. Publishing the summary
    commits the edition, so after an interrupted run ``get_current_edition_path`` still returns
    the previous one.
    """
    spark = records.sparkSession
    summaries = summary_table(spark, output)
    version = summaries.next_version()
    edition_dir = _edition_path(output, version)

    valid_uploads = quarantine_lines(lines, f"{edition_dir}/rejected_lines")
    reason = F.when(F.isnull("op"), "missing op").otherwise("unknown op")
    rejected_changes = changes.filter(~has_known_op()).dropDuplicates(["change_id"])
    store(
        rejected_changes.withColumn("reason", reason), f"{edition_dir}/rejected_changes"
    )

    resolved = resolve_records(records, feed, valid_uploads, changes)
    # The shuffle files hold every candidate record, so free that disk space before the export.
    with shuffles_released(spark):
        stored_records, summary = _write_and_count(resolved, f"{edition_dir}/records")
    export_dataset(stored_records.select(*RECORD_COLUMNS), f"{edition_dir}/dataset")

    summaries.publish(
        literal_table(spark, summary, summaries.schema).coalesce(1), version
    )
    for row in summary:
        log.info("Source %s: %d records taken, %d deleted", *row)
    return stored_records


def _write_and_count(
    resolved: DataFrame, path: str
) -> tuple[DataFrame, list[tuple[str, int, int]]]:
    """Write non-deleted records and count the written and deleted records per contributing source.

    The counts must be collected in the write tasks: Spark only records task metrics exactly once,
    regardless of retries, in a job's final stage.
    """

    def count_by_status(source: str) -> Column:
        is_from_source = F.col("source") == source
        is_deleted = F.col("deleted")
        return F.struct(
            F.count_if(is_from_source & ~is_deleted),
            F.count_if(is_from_source & is_deleted),
        ).alias(source)

    observation = Observation()
    observed_df = resolved.observe(observation, *map(count_by_status, SOURCES))
    stored_records = store(observed_df.filter("NOT deleted").drop("deleted"), path)
    return stored_records, [
        (source, *counts) for source, counts in observation.get.items() if any(counts)
    ]


def summary_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table of the current edition's ``taken`` and ``deleted`` counts per ``source``."""
    return SnapshotTable(
        spark, f"{output}/summary", "source string, taken bigint, deleted bigint"
    )


def get_current_edition_path(spark: SparkSession, output: str) -> str | None:
    """Return the path of the latest committed edition, or ``None`` if there is none."""
    version = summary_table(spark, output).latest_version()
    return None if version is None else _edition_path(output, version)


def _edition_path(output: str, version: int) -> str:
    return f"{output}/edition-{version:010d}"


@job
def consolidate_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a consolidated dataset from the fact table, feed, uploads and corrections."""
    table_names = ("market_records", "market_feed", "landing_lines", "record_changes")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return consolidate(*tables, output or make_unique_path(spark, "consolidated"))
