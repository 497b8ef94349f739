"""Mining energy consumption, computed from irregularly sampled power readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_positive
from coinloom.functions.times import minutes, seconds_between
from coinloom.operators.ordering import accumulate, min_after
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls, drop_flagged
from coinloom.registry import job
from coinloom.sources.tables import read_records

SECONDS_PER_HOUR = 3_600


def daily_energy_use(records: DataFrame, stale_after_hours: int = 24) -> DataFrame:
    """Compute ``covered_hours``, ``energy_kwh`` and ``avg_power_kw`` per coin and day.

    A reading is the mean power for one coin and timestamp. It is carried forward until the next
    reading or until it goes stale, and that interval is split at midnight. A coin's last reading
    has no duration.
    """
    valid_records = drop_flagged(drop_nulls(records, "crypto_type", "timestamp"))
    power_col = "energy_consumption_kw"
    readings = (
        deduplicate_for_analysis(
            valid_records.filter(is_positive(power_col)),
            "crypto_type",
            "timestamp",
            power_col,
        )
        .groupBy("crypto_type", "timestamp")
        .agg(F.avg(power_col).alias("power_kw"))
    )
    intervals = accumulate(
        readings, ["crypto_type"], ["timestamp"], next_at=min_after("timestamp")
    )

    valid_until = F.least(
        "next_at", F.col("timestamp") + minutes(60 * stale_after_hours)
    )
    days = F.sequence(F.to_date("timestamp"), F.to_date(valid_until))
    day_start, day_end = (
        F.date_add("day", offset).cast("timestamp_ntz") for offset in (0, 1)
    )
    seconds = seconds_between(
        F.greatest("timestamp", day_start), F.least(valid_until, day_end)
    )
    return (
        drop_nulls(intervals, "next_at")
        .withColumn("day", F.explode(days))
        .withColumn("hours", seconds / SECONDS_PER_HOUR)
        .filter("hours > 0")
        .groupBy("crypto_type", "day")
        .agg(
            F.expr("sum(hours) AS covered_hours"),
            F.expr("sum(hours * power_kw) AS energy_kwh"),
        )
        .withColumn("avg_power_kw", F.expr("energy_kwh / covered_hours"))
    )


@job
def mining_energy_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mining power readings into each coin's daily energy use in kilowatt-hours."""
    return daily_energy_use(read_records(spark, data_dir))
