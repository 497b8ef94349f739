"""Detect data loss: gaps in the record id sequence and in each exchange's reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.times import seconds_between
from coinloom.operators.ordering import accumulate, max_before
from coinloom.operators.rows import drop_nulls
from coinloom.operators.sessions import sessionize_buckets
from coinloom.registry import job
from coinloom.sources.tables import read_records


def find_missing_ids(records: DataFrame) -> DataFrame:
    """Return the missing id ranges between the min and max id, with the surrounding timestamps.

    Each record emits a marker at its own id and at id + 1. An id with both markers is inside a
    contiguous range and is filtered out, so only the range boundaries need to be sorted.
    """
    id_markers = records.selectExpr(
        "stack(2, record_id, true, try_add(record_id, 1), false) AS (id, in_use)",
        "timestamp",
    )
    boundaries = (
        drop_nulls(id_markers, "id")
        .groupBy("id")
        .agg(
            F.bool_or("in_use").alias("in_use"),
            F.bool_or(~F.col("in_use")).alias("follows_one_in_use"),
            F.max("timestamp").alias("timestamp"),
        )
        .filter("in_use != follows_one_in_use")
    )
    boundary_pairs = accumulate(
        boundaries, [], ["id"], start=max_before(F.struct("id", "timestamp"))
    )
    return boundary_pairs.filter("in_use AND start IS NOT NULL").select(
        F.col("start.id").alias("first_missing"),
        (F.col("id") - 1).alias("last_missing"),
        F.col("start.timestamp").alias("before_at"),
        F.col("timestamp").alias("after_at"),
    )


def find_inactivity_gaps(records: DataFrame, threshold_hours: int = 6) -> DataFrame:
    """Return the gaps between an exchange's consecutive records that exceed ``threshold_hours``."""
    valid_records = drop_nulls(records, "exchange", "timestamp")
    buckets = sessionize_buckets(valid_records, ["exchange"], threshold_hours * 60)
    return drop_nulls(buckets, "silent_since").select(
        "exchange",
        F.col("silent_since").alias("silent_from"),
        F.col("first_at").alias("silent_until"),
        (seconds_between("silent_since", "first_at") / 3600).alias("silent_hours"),
    )


@job
def missing_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the id ranges that are missing from the record id sequence."""
    return find_missing_ids(read_records(spark, data_dir))


@job
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods of more than six hours in which an exchange sent no records."""
    return find_inactivity_gaps(read_records(spark, data_dir))
