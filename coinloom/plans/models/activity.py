"""Forecast each region's daily number of observations.

Activity has strong weekly seasonality and grows over the year, so a separate linear trend is
fitted for each region and weekday.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.operators.rows import deduplicate_for_analysis
from coinloom.plans.models.holdout import is_before
from coinloom.registry import job
from coinloom.schema import OBSERVED_YEAR
from coinloom.sources.tables import read_records, read_table

HISTORY_FROM = date(OBSERVED_YEAR, 1, 1)
FORECAST_FROM = date(OBSERVED_YEAR, 12, 3)


def forecast_activity(
    records: DataFrame,
    regions: DataFrame,
    history_from: date = HISTORY_FROM,
    forecast_from: date = FORECAST_FROM,
    horizon_days: int = 28,
) -> DataFrame:
    """Return actual and forecast daily counts for each of ``regions``, fitting on history only."""
    end_date = forecast_from + timedelta(horizon_days)
    period_records = records.filter(~is_before(history_from) & is_before(end_date))
    counts = (
        deduplicate_for_analysis(
            period_records, "region", F.to_date("timestamp").alias("day")
        )
        .groupBy("region", "day")
        .agg(F.count("*").alias("actual_records"))
    )
    day_offset = F.explode(
        F.sequence(F.lit(0), F.lit((end_date - history_from).days - 1))
    )
    daily_series = (
        regions.select("region", day_offset.alias("age"))
        .withColumn("day", F.date_add(F.lit(history_from), F.col("age")))
        .join(counts, ["region", "day"], "left")
        .fillna({"actual_records": 0})
    )
    is_history = F.col("day") < forecast_from
    history_count = F.when(is_history, F.col("actual_records"))
    weekday_window = Window.partitionBy("region", F.weekday("day"))
    slope, intercept = (
        fit(history_count, "age").over(weekday_window)
        for fit in (F.regr_slope, F.regr_intercept)
    )
    forecast = F.coalesce(
        intercept + slope * F.col("age"), F.avg(history_count).over(weekday_window)
    )
    return (
        daily_series.withColumn("forecast_records", F.greatest(forecast, F.lit(0.0)))
        .filter(~is_history)
        .select("region", "day", "actual_records", "forecast_records")
    )


@job
def region_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's daily observation count four weeks ahead, alongside the actuals."""
    regions = read_table(spark, data_dir, "market_regions")
    return forecast_activity(read_records(spark, data_dir), regions)
