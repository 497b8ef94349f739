"""Generate individual groups of synthetic columns, with the same row count as the fact table.

These jobs use the portable random generator, so that another SQL engine can produce identical rows.
"""

from pyspark.sql import DataFrame, SparkSession

from coinloom.functions.draws import HashRandomGenerator
from coinloom.plans.synthetic import generator
from coinloom.plans.synthetic.universe import Universe
from coinloom.registry import job
from coinloom.sources.tables import read_lists, read_records

_RNG = HashRandomGenerator(portable=True)


@job
def gen_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate consecutive record ids starting at 1."""
    return generator.generate_record_ids(spark, read_records(spark, data_dir).count())


@job
def gen_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate timestamps uniformly distributed over the minutes of the year."""
    return generator.with_timestamps(gen_record_ids(spark, data_dir), _RNG)


@job
def gen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a coin, exchange, region and anomaly flag for each id."""
    universe = Universe.of(read_lists(spark, data_dir))
    return generator.with_categories(gen_record_ids(spark, data_dir), universe, _RNG)


@job
def gen_banded_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a coin and a price inside that coin's band for each id."""
    universe = Universe.of(read_lists(spark, data_dir))
    coins = generator.with_categories(gen_record_ids(spark, data_dir), universe, _RNG)
    return generator.with_prices(
        coins.select("record_id", "crypto_type"), universe, _RNG
    )


@job
def gen_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate traded volumes derived from the generated prices."""
    return generator.with_volumes(gen_banded_price(spark, data_dir), _RNG)


@job
def gen_uniform_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate hash rates, fees and energy consumption in their documented ranges."""
    return generator.with_network_measures(gen_record_ids(spark, data_dir), _RNG)


@job
def gen_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate complete 14-column records without writing them to storage."""
    universe = Universe.of(read_lists(spark, data_dir))
    return generator.generate_market_records(
        gen_record_ids(spark, data_dir), universe, _RNG
    )
