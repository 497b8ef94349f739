"""Market report metrics for every combination of dimensions and for each day.

Unlike the report itself, these use only the finite values of each measure.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import zero_if_null
from coinloom.operators.rows import drop_nulls
from coinloom.operators.tallies import (
    nullify_non_finite_measures,
    merge_aggregate_exprs,
    finalize_aggregates,
    compute_partial_aggregates,
)
from coinloom.registry import job
from coinloom.sources.tables import read_records

DIMENSIONS = ("crypto_type", "exchange", "region")


def build_cube(records: DataFrame) -> DataFrame:
    """Compute all subtotals over coin, exchange and region.

    ``level`` is the grouping id, which distinguishes a subtotal from a null dimension value: it
    adds 4, 2 and 1 when the respective dimension is rolled up. The cube is built from partial
    aggregates to avoid expanding the raw observations eightfold.
    """
    partial_aggregates = compute_partial_aggregates(
        nullify_non_finite_measures(records), *DIMENSIONS
    )
    cube = partial_aggregates.cube(*DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"), *merge_aggregate_exprs()
    )
    return finalize_aggregates(cube, "level", *DIMENSIONS)


def report_by_day(records: DataFrame) -> DataFrame:
    """Compute daily anomaly, cost and volume metrics, with a running total of fees."""
    dated = nullify_non_finite_measures(drop_nulls(records, "timestamp"))
    daily_metrics = finalize_aggregates(
        compute_partial_aggregates(dated, F.to_date("timestamp").alias("day")), "day"
    ).drop("avg_price_usd")
    # The unpartitioned window only processes one row per calendar day.
    fees_to_date = F.sum("total_fees_usd").over(Window.orderBy("day"))
    return daily_metrics.withColumn("fees_to_date_usd", zero_if_null(fees_to_date))


@job
def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five analyses for every coin, exchange and region, with all subtotals."""
    return build_cube(read_records(spark, data_dir))


@job
def daily_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily anomaly, cost and volume metrics, with a running total of fees."""
    return report_by_day(read_records(spark, data_dir))
