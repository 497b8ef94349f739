"""Regional activity by weekday and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.registry import job
from coinloom.sources.tables import read_records, read_table


def build_activity_grid(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each listed region's row count and share per weekday (1 is Monday) and hour.

    Hours with no activity are included with a count of zero.
    """
    weekday = F.weekday(F.to_date("timestamp")) + 1
    hour = F.hour("timestamp")
    counts = records.groupBy(
        "region", weekday.alias("weekday"), hour.alias("hour")
    ).agg(F.count("*").alias("record_count"))
    grid = (
        regions.select("region")
        .withColumn("weekday", F.expr("explode(sequence(1, 7))"))
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
        .join(counts, ["region", "weekday", "hour"], "left")
        .fillna({"record_count": 0})
    )
    region_total = F.sum("record_count").over(Window.partitionBy("region"))
    return grid.withColumn("share", F.try_divide("record_count", region_total))


@job
def region_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each region's observations by weekday and hour."""
    regions = read_table(spark, data_dir, "market_regions")
    return build_activity_grid(read_records(spark, data_dir), regions)
