"""Backfill the daily totals table, recomputing only the days affected by corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import finite_or_null, zero_if_null
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls
from coinloom.plans.corrections.merge import (
    CHANGE_ORDER,
    apply_changes,
    get_latest_changes,
    is_upsert,
)
from coinloom.registry import job
from coinloom.sources.published import SnapshotTable
from coinloom.sources.tables import read_records, read_table
from coinloom.sources.workspace import materialize, output_path


def totals_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table of daily totals."""
    return SnapshotTable(spark, path, "day date, records bigint, volume_usd double")


def daily_totals(records: DataFrame) -> DataFrame:
    """Count distinct records and sum their finite volumes per day."""
    return _compute_daily_totals(deduplicate_for_analysis(_select_with_day(records)))


def restate_days(
    table: SnapshotTable, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Update the stored totals to match the corrected records and return the affected days.

    A day is affected if a record falls on it before or after being corrected. Its totals are
    recomputed rather than adjusted, so the operation is idempotent.
    """
    dated = _select_with_day(records)
    latest_changes = materialize(
        get_latest_changes(_select_with_day(changes, "op", *CHANGE_ORDER))
    )
    days_before = lookup_join(
        dated, latest_changes.select("record_id"), "record_id", "semi"
    ).select("day")
    days_after = latest_changes.filter(is_upsert()).select("day")
    affected_days = materialize(
        drop_nulls(days_before.union(days_after), "day").distinct()
    )

    restated = _compute_daily_totals(
        apply_changes(lookup_join(dated, affected_days, "day", "semi"), latest_changes)
    )
    table.publish(table.read().join(affected_days, "day", "anti").unionByName(restated))
    return affected_days


def _select_with_day(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "record_id", F.to_date("timestamp").alias("day"), "volume_usd", *extra_columns
    )


def _compute_daily_totals(records: DataFrame) -> DataFrame:
    volume = zero_if_null(F.sum(finite_or_null("volume_usd"))).alias("volume_usd")
    return (
        drop_nulls(records, "day")
        .groupBy("day")
        .agg(F.count("*").alias("records"), volume)
    )


@job
def restate_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the daily totals, restate the corrected days, and report them before and after."""
    records = read_records(spark, data_dir)
    table = totals_table(spark, output_path(spark, output, "daily_totals"))
    # Never overwrite an existing table with the uncorrected totals.
    save_baseline = table.publish if table.latest_version() is None else materialize
    before = save_baseline(daily_totals(records)).toDF(
        "day", "records_before", "volume_before"
    )
    affected_days = restate_days(
        table, records, read_table(spark, data_dir, "record_changes")
    )
    after = table.read().toDF("day", "records_after", "volume_after")
    metric_columns = (
        "records_before",
        "records_after",
        "volume_before",
        "volume_after",
    )
    comparison = affected_days.join(before, "day", "left").join(after, "day", "left")
    return comparison.select(
        "day", *(zero_if_null(name).alias(name) for name in metric_columns)
    )
