"""End-to-end pipeline: generate data, write CSV, run the report and compare with expected values.

The generator's distributions are known, so a metric far from its expected value indicates a bug
in the write, read or aggregation step.
"""

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.draws import DEFAULT_SEED
from coinloom.operators.joins import join_on
from coinloom.plans.reports.market import run_report
from coinloom.plans.synthetic.generator import generate_dataset
from coinloom.plans.synthetic.universe import Universe
from coinloom.registry import job
from coinloom.schema import COINS_TRADED_RANGE, NETWORK_RANGES
from coinloom.sources.filesystem import is_committed
from coinloom.sources.tables import literal_table, read_lists, read_records
from coinloom.sources.workspace import make_unique_path


def compute_expected_metrics(
    spark: SparkSession, rows: int, universe: Universe
) -> DataFrame:
    """Return the ``expected`` value of each ``metric`` and ``item`` for a generated dataset."""
    mean_fee = fmean(NETWORK_RANGES["blockchain_fees_usd"])
    global_metrics = [
        ("row_count", None, float(rows)),
        ("anomalies", None, rows / 2),
        ("normal", None, rows / 2),
        ("avg_energy_kw", None, fmean(NETWORK_RANGES["energy_consumption_kw"])),
        ("avg_fees_usd", None, mean_fee),
        ("total_fees_usd", None, mean_fee * rows),
    ]
    bands = universe.lists.price_bands
    regions = universe.lists.market_regions
    rows_per_region = F.lit(rows / universe.regions.count)
    midpoint = F.expr("base_price_usd + (offset_low_usd + offset_high_usd) / 2")
    mean_volume = F.avg(midpoint) * fmean(COINS_TRADED_RANGE)
    return (
        literal_table(
            spark, global_metrics, "metric string, item string, expected double"
        )
        .union(regions.select(F.lit("record_count"), "region", rows_per_region))
        .union(bands.select(F.lit("avg_price_usd"), "crypto_type", midpoint))
        .union(bands.select(F.lit("avg_volume"), F.lit(None), mean_volume))
    )


def run_synthetic_pipeline(
    spark: SparkSession,
    rows: int,
    output: str,
    seed: int = DEFAULT_SEED,
    universe: Universe | None = None,
) -> DataFrame:
    """Generate and report on a dataset under ``output``; return observed and expected metrics."""
    universe = universe or Universe.default(spark)
    dataset_path = generate_dataset(spark, rows, output, seed, universe)
    if not is_committed(spark, dataset_path):
        raise RuntimeError(
            f"The dataset at {dataset_path} is incomplete; not reporting on it."
        )
    observed = run_report(
        spark, dataset_path, output, infer_types=False, multiline=True
    ).figures

    # The report treats an empty name as null, and has no row for a region that was never sampled.
    expected = compute_expected_metrics(spark, rows, universe).selectExpr(
        "*", "nullif(item, '') AS label"
    )
    observed = observed.select("metric", F.col("item").alias("label"), "value")
    joined = join_on(expected, observed, ["metric", "label"], "left", nulls_match=True)
    value = F.coalesce("value", F.when(F.col("metric") == "record_count", 0.0))
    return joined.select("metric", "item", value.alias("value"), "expected")


@job
def generate_and_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the synthetic pipeline at the fact table's size, and compare with expected values."""
    output = output or make_unique_path(spark, "synthetic_report")
    rows = read_records(spark, data_dir).count() if rows is None else rows
    return run_synthetic_pipeline(
        spark, rows, output, seed, Universe.of(read_lists(spark, data_dir))
    )
