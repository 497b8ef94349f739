"""Exchange dimension attributes, which are more reliable than the senders' denormalized copies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import zero_if_null
from coinloom.operators.joins import lookup_join
from coinloom.operators.tallies import (
    nullify_non_finite_measures,
    compute_partial_aggregates,
)
from coinloom.registry import job
from coinloom.schema import EXCHANGE_ATTRIBUTES
from coinloom.sources.tables import read_records, read_table


def enrich(facts: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Left-join a dimension to the facts, replacing any denormalized copies of its attributes."""
    attribute_columns = (name for name in dimension.columns if name != join_key)
    return lookup_join(facts.drop(*attribute_columns), dimension, join_key)


def audit_attributes(records: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Count rows per exchange where each attribute is missing or differs from the dimension."""
    variants = records.groupBy("exchange", *EXCHANGE_ATTRIBUTES).count()
    # Add placeholder rows with a null count so that exchanges with no records stay in the result.
    variants = variants.unionByName(
        exchanges.select("exchange"), allowMissingColumns=True
    )
    reference = exchanges.select(
        "exchange", F.struct(*EXCHANGE_ATTRIBUTES).alias("entry")
    )
    joined = lookup_join(variants, reference, "exchange").withColumn(
        "listed", F.isnotnull("entry")
    )

    def count_mismatches(name: str) -> Column:
        is_mismatch = ~F.col(name).eqNullSafe(F.col("entry")[name])
        mismatch_count = zero_if_null(F.sum(F.when(is_mismatch, F.col("count"))))
        return F.when(F.col("listed"), mismatch_count).alias(f"wrong_{name}")

    return joined.groupBy("exchange", "listed").agg(
        zero_if_null(F.sum("count")).alias("record_count"),
        *map(count_mismatches, EXCHANGE_ATTRIBUTES),
        F.count("count").alias("variants"),
    )


def compare_by_regulation(records: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Aggregate anomalies, fees and volume by the dimension's regulation status and headquarters.

    Exchanges missing from the dimension form one group.
    """
    by_exchange = enrich(
        compute_partial_aggregates(nullify_non_finite_measures(records), "exchange"),
        exchanges,
        "exchange",
    )
    return by_exchange.groupBy("regulated", "hq").agg(
        F.count("exchange").alias("exchange_count"),
        F.sum("record_count").alias("record_count"),
        F.expr("try_divide(sum(anomalies), sum(anomalies + normal))").alias(
            "anomaly_rate"
        ),
        F.try_divide(F.sum("fee_sum"), F.sum("fee_count")).alias("avg_fees_usd"),
        F.sum("volume_sum").alias("volume_usd"),
    )


@job
def enrich_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich observations with the exchange's founding year, headquarters and regulation status."""
    observations = read_records(spark, data_dir).select("record_id", "exchange")
    return enrich(observations, read_table(spark, data_dir, "exchanges"), "exchange")


@job
def exchange_attribute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the observations' denormalized attributes against the exchange dimension."""
    return audit_attributes(
        read_records(spark, data_dir), read_table(spark, data_dir, "exchanges")
    )


@job
def regulation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regulated and unregulated exchanges by headquarters location."""
    exchanges = read_table(spark, data_dir, "exchanges")
    return compare_by_regulation(read_records(spark, data_dir), exchanges)
