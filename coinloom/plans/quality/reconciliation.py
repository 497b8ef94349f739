"""Reconcile the live feed with the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.operators.rows import deduplicate_by_id, latest_per_key
from coinloom.registry import job
from coinloom.schema import RECORD_COLUMNS
from coinloom.sources.tables import read_records, read_table

DELIVERY_ORDER = ("received_at", "delivery_id")


def reconcile(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each record with its latest delivery, using null-safe equality (NaN equals NaN)."""
    value_columns = sorted(set(RECORD_COLUMNS) - {"record_id"})
    values = F.struct(*value_columns)
    stored = deduplicate_by_id(records).select("record_id", values.alias("stored"))
    delivered = latest_per_key(feed, ["record_id"], DELIVERY_ORDER).select(
        "record_id", "delivery_id", values.alias("delivered")
    )
    table_row = F.col("stored")
    feed_row = F.col("delivered")
    mismatches = (
        F.when(~table_row[name].eqNullSafe(feed_row[name]), name)
        for name in value_columns
    )
    status = (
        F.when(feed_row.isNull(), "table_only")
        .when(table_row.isNull(), "feed_only")
        .when(F.col("differing") == "", "same")
        .otherwise("different")
    )
    return (
        stored.join(delivered, "record_id", "full")
        .withColumn("differing", F.concat_ws(",", *mismatches))
        .withColumn("status", status)
        .withColumn(
            "differing", F.when(F.col("status") == "different", F.col("differing"))
        )
        .select("record_id", "status", "differing", "delivery_id")
    )


@job
def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which records are only in the feed, only in the fact table, or differ between them."""
    return reconcile(
        read_records(spark, data_dir), read_table(spark, data_dir, "market_feed")
    )
