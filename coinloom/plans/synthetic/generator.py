"""Generate synthetic records: every value is a deterministic function of the seed and record id.

There is no shuffle and no shared random state, so the job scales with the number of tasks and
produces the same rows regardless of partitioning.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.draws import (
    DEFAULT_SEED,
    HashRandomGenerator,
    draw_choice,
    draw_minute,
    draw_scaled,
    draw_uniform,
)
from coinloom.operators.joins import lookup_join
from coinloom.plans.exchanges.attributes import enrich
from coinloom.plans.synthetic.universe import Universe
from coinloom.registry import job
from coinloom.schema import (
    COINS_TRADED_RANGE,
    DECIMALS,
    NETWORK_RANGES,
    OBSERVED_YEAR,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from coinloom.sources.csv import ROWS_PER_FILE, export_dataset, read_export
from coinloom.sources.tables import read_lists, read_records
from coinloom.sources.workspace import make_unique_path

FIRST_MINUTE = datetime(OBSERVED_YEAR, 1, 1)
LAST_MINUTE = datetime(OBSERVED_YEAR, 12, 31)


def generate_record_ids(spark: SparkSession, rows: int) -> DataFrame:
    """Generate the ids from 1 to ``rows``, with each partition fitting in one output file."""
    if rows < 0:
        raise ValueError(f"Cannot generate {rows} rows.")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_FILE)
    )
    return spark.range(1, rows + 1, numPartitions=num_partitions).toDF("record_id")


def with_timestamps(df: DataFrame, rng: HashRandomGenerator) -> DataFrame:
    """Add a random ``timestamp`` in the observed year, at minute granularity."""
    timestamp = draw_minute(rng.bits("timestamp"), FIRST_MINUTE, LAST_MINUTE)
    return df.withColumn("timestamp", timestamp)


def with_categories(
    ids: DataFrame, universe: Universe, rng: HashRandomGenerator
) -> DataFrame:
    """Add a coin, an exchange, a region and an anomaly flag, sampled independently."""
    df = universe.coins.draw_for(ids, rng.bits("crypto_type"))
    df = universe.exchanges.draw_for(df, rng.bits("exchange"))
    df = universe.regions.draw_for(df, rng.bits("region"))
    return df.withColumn(
        "is_anomaly", draw_choice(rng.bits("is_anomaly"), (True, False))
    )


def with_banded_value(
    df: DataFrame,
    bands: DataFrame,
    join_key: str,
    bits: Column,
    output_column: str,
    decimals: int,
) -> DataFrame:
    """Add a value sampled uniformly between the ``low`` and ``high`` of the row's band."""
    joined = lookup_join(df, bands.select(join_key, "low", "high"), join_key)
    value = draw_uniform(bits, F.col("low"), F.col("high"), decimals)
    return joined.select(*df.columns, value.alias(output_column))


def with_prices(
    df: DataFrame, universe: Universe, rng: HashRandomGenerator
) -> DataFrame:
    """Add a ``price_usd`` within the price band of the row's coin."""
    bands = universe.lists.price_bands.selectExpr(
        "crypto_type",
        "base_price_usd + offset_low_usd AS low",
        "base_price_usd + offset_high_usd AS high",
    )
    bits = rng.bits("price_usd")
    return with_banded_value(
        df, bands, "crypto_type", bits, "price_usd", DECIMALS["price_usd"]
    )


def with_volumes(df: DataFrame, rng: HashRandomGenerator) -> DataFrame:
    """Add a ``volume_usd``: the rounded price times a uniformly sampled number of coins."""
    bits = rng.bits("volume_usd")
    decimals = DECIMALS["volume_usd"]
    return df.withColumn(
        "volume_usd", draw_scaled(bits, "price_usd", *COINS_TRADED_RANGE, decimals)
    )


def with_network_measures(df: DataFrame, rng: HashRandomGenerator) -> DataFrame:
    """Add hash rate, fee and energy consumption, sampled uniformly from their documented ranges."""
    return df.withColumns(
        {
            name: draw_uniform(rng.bits(name), low, high, DECIMALS[name])
            for name, (low, high) in NETWORK_RANGES.items()
        }
    )


def generate_market_records(
    ids: DataFrame, universe: Universe, rng: HashRandomGenerator
) -> DataFrame:
    """Generate a complete 14-column record for each ``record_id``."""
    df = with_categories(with_timestamps(ids, rng), universe, rng)
    df = with_network_measures(with_volumes(with_prices(df, universe, rng), rng), rng)
    return enrich(df, universe.lists.exchanges, "exchange").select(*RECORD_COLUMNS)


def generate_dataset(
    spark: SparkSession,
    rows: int,
    output: str,
    seed: int = DEFAULT_SEED,
    universe: Universe | None = None,
) -> str:
    """Write ``rows`` records as CSV to ``<output>/dataset``, overwriting it; return that path."""
    universe = universe or Universe.default(spark)
    path = f"{output}/dataset"
    export_dataset(
        generate_market_records(
            generate_record_ids(spark, rows), universe, HashRandomGenerator(seed)
        ),
        path,
    )
    return path


@job
def generate_market_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic CSV dataset the size of the fact table, sampling the reference tables."""
    output = output or make_unique_path(spark, "synthetic")
    rows = read_records(spark, data_dir).count() if rows is None else rows
    universe = Universe.of(read_lists(spark, data_dir))
    return read_export(
        spark, generate_dataset(spark, rows, output, seed, universe), RECORD_SCHEMA
    )
