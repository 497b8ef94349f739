"""Validate each record against the reference tables and documented ranges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_finite, is_positive
from coinloom.functions.times import is_in_year
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_by_id
from coinloom.registry import job
from coinloom.schema import COINS_TRADED_RANGE, DECIMALS, NETWORK_RANGES, OBSERVED_YEAR
from coinloom.sources.tables import MarketLists, read_lists, read_records
from coinloom.sources.workspace import output_path, store

# Volumes are rounded to cents, so they may fall outside their range by up to half a cent.
VOLUME_TOLERANCE = 0.005


def compute_price_bounds(price_bands: DataFrame) -> DataFrame:
    """Return the minimum and maximum expected price of each coin, rounded to cents."""
    base_price = F.col("base_price_usd")
    decimals = DECIMALS["price_usd"]
    return price_bands.select(
        "crypto_type",
        F.round(base_price + F.col("offset_low_usd"), decimals).alias("band_low"),
        F.round(base_price + F.col("offset_high_usd"), decimals).alias("band_high"),
    )


def with_broken_rules(records: DataFrame, reference_tables: MarketLists) -> DataFrame:
    """Add ``broken_rules``, the comma-separated names of violated rules. Null measures pass."""
    exchanges = reference_tables.exchanges.select(
        "exchange", F.lit(True).alias("exchange_listed")
    )
    regions = reference_tables.market_regions.select(
        "region", F.lit(True).alias("region_listed")
    )
    enriched = lookup_join(
        records, compute_price_bounds(reference_tables.price_bands), "crypto_type"
    )
    enriched = lookup_join(
        lookup_join(enriched, exchanges, "exchange"), regions, "region"
    )

    price = F.col("price_usd")
    has_band = F.col("band_low").isNotNull()
    min_volume = price * COINS_TRADED_RANGE.low - VOLUME_TOLERANCE
    max_volume = price * COINS_TRADED_RANGE.high + VOLUME_TOLERANCE
    rules = {
        "coin": ~has_band,
        "exchange": F.isnull("exchange_listed"),
        "region": F.isnull("region_listed"),
        "period": ~is_in_year("timestamp", OBSERVED_YEAR),
        "price": has_band
        & _is_out_of_range("price_usd", F.col("band_low"), F.col("band_high")),
        "volume": is_positive(price)
        & _is_out_of_range("volume_usd", min_volume, max_volume),
        "hash_rate": _is_out_of_network_range("hash_rate_ths"),
        "fee": _is_out_of_network_range("blockchain_fees_usd"),
        "energy": _is_out_of_network_range("energy_consumption_kw"),
    }
    violations = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return enriched.select(*records.columns, violations.alias("broken_rules"))


def _is_out_of_range(measure: str, low: Column | float, high: Column | float) -> Column:
    return ~(is_finite(measure) & F.col(measure).between(low, high))


def _is_out_of_network_range(measure: str) -> Column:
    return _is_out_of_range(measure, *NETWORK_RANGES[measure])


def quarantine_records(
    records: DataFrame, reference_tables: MarketLists, path: str
) -> DataFrame:
    """Write the deduplicated records partitioned by ``verdict`` and return the quarantined ones.

    The ``clean`` and ``quarantine`` partitions are written in one pass and committed together.
    """
    status = F.when(F.col("broken_rules") == "", "clean").otherwise("quarantine")
    validated = with_broken_rules(
        deduplicate_by_id(records), reference_tables
    ).withColumn("verdict", status)
    stored = store(validated, path, partition_by="verdict")
    return stored.filter(F.col("verdict") == "quarantine").drop("verdict")


@job
def domain_rule_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the records that fail reference or range checks, and list their violations."""
    records = read_records(spark, data_dir)
    reference_tables = read_lists(spark, data_dir)
    quarantined = quarantine_records(
        records, reference_tables, output_path(spark, output, "checked_records")
    )
    return quarantined.select(
        "record_id", F.explode(F.split("broken_rules", ",")).alias("rule")
    )
