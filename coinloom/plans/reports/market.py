"""The two end-to-end reports, from a CSV dataset to a published file of mean prices.

The main report is rounded and ranked, excludes coins without a price, and publishes one file
with a header. The cached report is unrounded and unordered, keeps those coins, and publishes
files without a header.
"""

import logging
import time
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinloom.operators.analyses import count_rows
from coinloom.operators.layout import DEFAULT_PARTITIONS, cached, repartition_evenly
from coinloom.operators.rows import descending
from coinloom.operators.tallies import build_report_metrics, compute_partial_aggregates
from coinloom.plans.reports import sections
from coinloom.registry import job
from coinloom.schema import RECORD_SCHEMA, TEXT_COLUMNS
from coinloom.sources.csv import ROWS_PER_FILE, export_dataset, read_csv, write_csv
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import checkpoint, make_unique_path

PRICE_FOLDER = "avg_price_by_crypto"
RANKED_ANALYSES = ("price", "region")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """The result of a report run: its input schema, computed metrics and duration."""

    schema: StructType
    figures: DataFrame
    seconds: float

    def section(self, analysis: str) -> DataFrame:
        """Return metrics for ``rows``, ``price``, ``flags``, ``region``, ``cost`` or ``volume``."""
        return self.figures.filter(F.col("analysis") == analysis)

    @cached_property
    def row_count(self) -> int:
        """The number of rows read."""
        return int(self.section("rows").first()["value"])


def ranked_figures(records: DataFrame) -> DataFrame:
    """Compute the rounded metrics in one scan, with a ``position`` rank per coin and region."""
    metrics = build_report_metrics(
        compute_partial_aggregates(
            sections.select_report_columns(records), *sections.REPORT_LABELS
        )
    )
    rank_window = Window.partitionBy("analysis").orderBy(*descending("value", "item"))
    is_ranked = F.col("analysis").isin(*RANKED_ANALYSES)
    return metrics.withColumn(
        "position", F.when(is_ranked, F.row_number().over(rank_window))
    )


def compute_raw_metrics(records: DataFrame) -> DataFrame:
    """Compute the unrounded metrics in three scans: by coin, by region and global aggregates."""
    section_metrics = [
        _unpivot_metrics("rows", _as_scalar_subquery(count_rows(records))),
        _unpivot_metrics(
            "price", sections.build_price_section(records, raw=True), "crypto_type"
        ),
        _unpivot_metrics(
            "flags", _as_scalar_subquery(sections.build_anomaly_section(records))
        ),
        _unpivot_metrics(
            "region", sections.build_region_section(records, raw=True), "region"
        ),
        _unpivot_metrics(
            "cost", _as_scalar_subquery(sections.build_cost_section(records, raw=True))
        ),
        _unpivot_metrics(
            "volume",
            _as_scalar_subquery(sections.build_volume_section(records, raw=True)),
        ),
    ]
    return reduce(DataFrame.union, section_metrics)


def _as_scalar_subquery(totals: DataFrame) -> DataFrame:
    """Wrap a single-row DataFrame in a scalar subquery.

    Spark merges such subqueries over one table into a single aggregate, whereas each branch of a
    union scans the table separately.
    """
    row = totals.select(F.struct("*")).scalar().alias("row")
    return totals.sparkSession.range(1, numPartitions=1).select(row).select("row.*")


def _unpivot_metrics(
    analysis: str, section: DataFrame, item_column: str | None = None
) -> DataFrame:
    id_columns = [
        F.lit(analysis).alias("analysis"),
        (F.col(item_column) if item_column else F.lit(None).cast("string")).alias(
            "item"
        ),
    ]
    metrics = [
        F.col(name).cast("double") for name in section.columns if name != item_column
    ]
    return section.select(*id_columns, *metrics).unpivot(
        ["analysis", "item"], None, "metric", "value"
    )


def publish_price_ranking(mean_prices: DataFrame, path: str) -> None:
    """Write a row per coin as one CSV file with a header, highest ``avg_price_usd`` first."""
    ranking = mean_prices.repartition(1).sortWithinPartitions(
        *descending("avg_price_usd", "crypto_type")
    )
    write_csv(ranking.select("crypto_type", "avg_price_usd"), path, single_file=True)


def read_dataset(
    spark: SparkSession,
    source: str,
    *,
    infer_types: bool = True,
    multiline: bool | None = None,
) -> DataFrame:
    """Read records from CSV with a header. Skipping schema inference saves a scan of the files."""
    schema = None if infer_types else RECORD_SCHEMA
    records = read_csv(
        spark, source, schema, multiline=multiline, text_columns=TEXT_COLUMNS
    )
    log.info("Schema of %s:\n%s", source, records.schema.treeString())
    return records


def run_report(
    spark: SparkSession, source: str, output: str, **read_options: bool
) -> Report:
    """Run the main report on the CSV at ``source``; pass ``read_options`` to ``read_dataset``."""
    start = time.monotonic()
    records = read_dataset(spark, source, **read_options)
    metrics = checkpoint(ranked_figures(records))
    publish_price_ranking(_select_mean_prices(metrics), f"{output}/{PRICE_FOLDER}")
    report = Report(records.schema, metrics, time.monotonic() - start)
    log.info(
        "Read %d rows and reported on them in %.2f s", report.row_count, report.seconds
    )
    return report


def run_cached_report(
    spark: SparkSession,
    source: str,
    output: str,
    partitions: int = DEFAULT_PARTITIONS,
    **read_options: bool,
) -> Report:
    """Run the cached report: repartition the CSV evenly, cache it and compute the metrics."""
    start = time.monotonic()
    records = read_dataset(spark, source, **read_options)
    with cached(
        repartition_evenly(sections.select_report_columns(records), partitions)
    ) as cached_records:
        metrics = checkpoint(compute_raw_metrics(cached_records))
    write_csv(_select_mean_prices(metrics), f"{output}/{PRICE_FOLDER}", header=False)
    report = Report(records.schema, metrics, time.monotonic() - start)
    log.info(
        "Read %d rows into %d partitions and reported on them in %.2f s",
        report.row_count,
        partitions,
        report.seconds,
    )
    return report


def _select_mean_prices(metrics: DataFrame) -> DataFrame:
    prices = metrics.filter(F.col("analysis") == "price")
    return prices.selectExpr("item AS crypto_type", "value AS avg_price_usd")


@job
def market_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Export the fact table to CSV, report on those files and publish the price ranking."""
    output = output or make_unique_path(spark, "market_report")
    export_dataset(read_records(spark, data_dir), f"{output}/dataset", rows_per_file)
    return run_report(spark, f"{output}/dataset", output, multiline=True).figures


@job
def market_report_cached(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Export the fact table to CSV, run the cached report and write the unrounded mean prices."""
    output = output or make_unique_path(spark, "market_report_cached")
    export_dataset(read_records(spark, data_dir), f"{output}/dataset", rows_per_file)
    return run_cached_report(
        spark, f"{output}/dataset", output, partitions, multiline=True
    ).figures
