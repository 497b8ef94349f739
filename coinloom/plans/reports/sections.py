"""The sections of the market report, each available as a standalone job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.operators.analyses import (
    summarise_costs,
    count_by,
    count_rows,
    count_flags,
    mean_by,
    compute_range_stats,
)
from coinloom.operators.joins import join_on
from coinloom.operators.layout import cached
from coinloom.registry import job
from coinloom.schema import RECORD_TYPES
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

REPORT_LABELS = ("crypto_type", "region")
REPORT_VALUES = (
    "price_usd",
    "volume_usd",
    "blockchain_fees_usd",
    "energy_consumption_kw",
    "is_anomaly",
)


def select_report_columns(records: DataFrame) -> DataFrame:
    """Select the seven report columns, normalized so that a CSV round trip does not change them.

    CSV cannot distinguish an empty label from null, and schema inference reads a column as string
    when it is empty or has a malformed value. Empty labels and malformed values become null here.
    """
    return records.select(
        *(F.nullif(name, F.lit("")).alias(name) for name in REPORT_LABELS),
        *(
            F.col(name).try_cast(RECORD_TYPES[name]).alias(name)
            for name in REPORT_VALUES
        ),
    )


def build_price_section(records: DataFrame, *, raw: bool = False) -> DataFrame:
    """Compute the mean price of each coin."""
    return mean_by(records, "crypto_type", "price_usd", "avg_price_usd", raw=raw)


def build_anomaly_section(records: DataFrame) -> DataFrame:
    """Count the anomalous and normal records."""
    return count_flags(records, "is_anomaly")


def build_region_section(records: DataFrame, *, raw: bool = False) -> DataFrame:
    """Count the records per region."""
    return count_by(records, "region", raw=raw)


def build_cost_section(records: DataFrame, *, raw: bool = False) -> DataFrame:
    """Aggregate energy consumption and network fees."""
    return summarise_costs(
        records, "energy_consumption_kw", "blockchain_fees_usd", raw=raw
    )


def build_volume_section(records: DataFrame, *, raw: bool = False) -> DataFrame:
    """Compute the mean, minimum and maximum traded volume."""
    return compute_range_stats(records, "volume_usd", raw=raw)


@job
def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the fact table, including duplicates."""
    return count_rows(read_records(spark, data_dir))


@job
def avg_price_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the coins by mean price, rounded to cents."""
    return build_price_section(read_records(spark, data_dir))


@job
def avg_price_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's unrounded mean price, or null for a coin with no prices."""
    return build_price_section(read_records(spark, data_dir), raw=True)


@job
def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records flagged as anomalous and as normal."""
    return build_anomaly_section(read_records(spark, data_dir))


@job
def region_counts_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the regions by record count."""
    return build_region_section(read_records(spark, data_dir))


@job
def region_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per region, unordered."""
    return build_region_section(read_records(spark, data_dir), raw=True)


@job
def energy_fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean energy consumption, mean fee and total fees, rounded to two decimals."""
    return build_cost_section(read_records(spark, data_dir))


@job
def energy_fee_summary_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean energy consumption, mean fee and total fees, unrounded."""
    return build_cost_section(read_records(spark, data_dir), raw=True)


@job
def volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum traded volume, rounded to cents."""
    return build_volume_section(read_records(spark, data_dir))


@job
def volume_stats_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum traded volume, unrounded."""
    return build_volume_section(read_records(spark, data_dir), raw=True)


@job
def cached_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each coin's row count and mean price, both aggregated from one cached DataFrame."""
    with cached(
        read_records(spark, data_dir).select("crypto_type", "price_usd")
    ) as prices:
        counts = count_by(prices, "crypto_type")
        means = build_price_section(prices, raw=True)
        return materialize(
            join_on(counts, means, ["crypto_type"], "inner", nulls_match=True)
        )
