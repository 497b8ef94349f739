"""Exchange history as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_for_analysis, latest_per_key
from coinloom.registry import job
from coinloom.sources.tables import read_records, read_table
from coinloom.sources.workspace import output_path, store

_TRACKED_COLUMNS = ("hq", "regulated")


def _revision_window() -> WindowSpec:
    return Window.partitionBy("exchange").orderBy("valid_from")


def build_revision_periods(revisions: DataFrame) -> DataFrame:
    """Return the effective revisions, each with an exclusive ``valid_to``.

    If revisions share an exchange and ``valid_from``, the highest ``revision_id`` is kept.
    """
    effective = latest_per_key(revisions, ["exchange", "valid_from"], ["revision_id"])
    return effective.withColumn(
        "valid_to", F.lead("valid_from").over(_revision_window())
    )


def build_exchange_versions(revisions: DataFrame) -> DataFrame:
    """Build a numbered version for each period of unchanged headquarters and regulation status."""
    state = F.struct(*_TRACKED_COLUMNS)
    has_changed = ~state.eqNullSafe(F.lag(state).over(_revision_window()))
    version_starts = (
        build_revision_periods(revisions)
        .withColumn("changed", has_changed)
        .filter("changed")
    )
    return version_starts.select(
        "exchange",
        F.row_number().over(_revision_window()).alias("version"),
        *_TRACKED_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(_revision_window()).alias("valid_to"),
    )


def join_revisions_as_of(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Deduplicate the records and join each to the exchange revision in effect at its timestamp."""
    observations = deduplicate_for_analysis(records, "exchange", "timestamp")
    is_effective = F.expr(
        "valid_from <= timestamp AND (valid_to IS NULL OR timestamp < valid_to)"
    )
    joined = lookup_join(
        observations, build_revision_periods(revisions), "exchange", where=is_effective
    )
    return joined.select(*observations.columns, "revision_id", *_TRACKED_COLUMNS)


@job
def exchange_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store the exchange dimension with validity periods from the revision log."""
    versions = build_exchange_versions(
        read_table(spark, data_dir, "exchange_revisions")
    )
    return store(versions, output_path(spark, output, "exchange_history"))


@job
def enrich_exchange_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich observations with the exchange's point-in-time headquarters and regulation status."""
    revisions = read_table(spark, data_dir, "exchange_revisions")
    return join_revisions_as_of(read_records(spark, data_dir), revisions)
