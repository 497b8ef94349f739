"""Rates and bursts of observations flagged as anomalous by their senders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import finite_or_null
from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import accumulate, sum_after
from coinloom.operators.rows import deduplicate_for_analysis, filter_by_flag, drop_nulls
from coinloom.operators.sessions import sessionize_buckets, with_time_bucket
from coinloom.registry import job
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize


def wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval, or exactly 0 with no successes."""
    rate = successes / trials
    margin = z * F.sqrt((rate * (1 - rate) + z**2 / (4.0 * trials)) / trials)
    bound = (rate + z**2 / (2.0 * trials) - margin) / (1 + z**2 / trials)
    return F.when(successes == 0, 0.0).otherwise(bound)


def rank_anomaly_rates(records: DataFrame, z: float = 1.96) -> DataFrame:
    """Rank markets by the Wilson lower bound of their anomaly rate; ties share a rank."""
    labelled_count = F.col("judged")
    anomaly_count = F.col("anomalies")
    markets = materialize(
        drop_nulls(records, "is_anomaly")
        .groupBy("exchange", "crypto_type")
        .agg(F.count("*").alias("judged"), F.count_if("is_anomaly").alias("anomalies"))
        .withColumn("anomaly_rate", anomaly_count / labelled_count)
        .withColumn("lower_bound", wilson_lower_bound(anomaly_count, labelled_count, z))
    )
    tie_counts = markets.groupBy("lower_bound").count()
    ranks = accumulate(
        tie_counts,
        [],
        ["lower_bound"],
        largest_group=tie_counts.count(),
        higher=sum_after("count"),
    )
    ranks = ranks.select("lower_bound", (F.col("higher") + 1).alias("risk_rank"))
    return lookup_join(markets, ranks, "lower_bound")


def find_bursts(
    records: DataFrame, max_gap_minutes: int = 30, min_records: int = 3
) -> DataFrame:
    """Sessionize flagged records per exchange into bursts with no gap over ``max_gap_minutes``."""
    flagged = drop_nulls(
        filter_by_flag(records, "is_anomaly", True), "exchange", "timestamp"
    )
    sessions = sessionize_buckets(flagged, ["exchange"], max_gap_minutes)
    sessions = materialize(sessions.select("exchange", "bucket", "session"))
    events = deduplicate_for_analysis(
        flagged, "exchange", "timestamp", "crypto_type", "volume_usd"
    )
    return (
        lookup_join(
            with_time_bucket(events, max_gap_minutes),
            sessions,
            ["exchange", "bucket"],
            "inner",
        )
        .groupBy("exchange", "session")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("records"),
            F.count_distinct("crypto_type").alias("coins"),
            F.sum(finite_or_null("volume_usd")).alias("volume_usd"),
        )
        .filter(F.col("records") >= min_records)
        .drop("session")
    )


@job
def anomaly_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by anomaly rate, discounting those with few observations."""
    return rank_anomaly_rates(read_records(spark, data_dir))


@job
def anomaly_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group closely spaced anomalies on each exchange into incidents."""
    return find_bursts(read_records(spark, data_dir))
