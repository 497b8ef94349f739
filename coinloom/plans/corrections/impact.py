"""Measure the impact of corrections by exchange and column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_by_id
from coinloom.plans.corrections.merge import get_latest_changes, is_upsert
from coinloom.registry import job
from coinloom.schema import RECORD_COLUMNS
from coinloom.sources.tables import read_records, read_table
from coinloom.sources.workspace import materialize


def count_correction_effects(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Count corrected records per exchange by the ``effect`` of their latest change.

    The effect is ``deleted``, ``confirmed`` for a no-op upsert, or the name of a changed column;
    a record counts once per effect. Records are attributed to their original exchange, and
    changes with no matching record are ignored.
    """
    latest_changes = get_latest_changes(changes)
    corrections = materialize(
        latest_changes.select(
            "record_id", "op", F.struct(*RECORD_COLUMNS).alias("corrected")
        )
    )
    # Semi-join on the id first to keep uncorrected records out of the shuffle.
    originals = deduplicate_by_id(
        lookup_join(records, corrections.select("record_id"), "record_id", "semi")
    )
    changed_columns = (
        F.when(~F.col(name).eqNullSafe(F.col("corrected")[name]), name)
        for name in RECORD_COLUMNS
    )
    effects = F.when(is_upsert(), F.array_compact(F.array(*changed_columns))).otherwise(
        F.lit(["deleted"])
    )
    return (
        originals.join(corrections, "record_id")
        .select("exchange", F.explode_outer(effects).alias("effect"))
        .fillna({"effect": "confirmed"})
        .groupBy("exchange", "effect")
        .agg(F.count("*").alias("records"))
    )


@job
def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each column was corrected for each exchange."""
    changes = read_table(spark, data_dir, "record_changes")
    return count_correction_effects(read_records(spark, data_dir), changes)
