"""Publish the mean price files and read them back as downstream consumers would."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.operators.analyses import mean_by
from coinloom.operators.joins import join_on
from coinloom.plans.reports.market import PRICE_FOLDER, publish_price_ranking
from coinloom.plans.reports.sections import build_price_section, select_report_columns
from coinloom.registry import job
from coinloom.sources.csv import read_export, write_csv
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize, make_unique_path, output_path

PRICE_SCHEMA = "crypto_type string, avg_price_usd double"


def export_ranked_prices(records: DataFrame, path: str) -> DataFrame:
    """Publish the rounded ranking as one file with a header, and read it back."""
    publish_price_ranking(build_price_section(select_report_columns(records)), path)
    return read_export(records.sparkSession, path, PRICE_SCHEMA)


def export_raw_prices(records: DataFrame, path: str) -> DataFrame:
    """Publish the unrounded means as part files without a header, and read them back."""
    write_csv(
        build_price_section(select_report_columns(records), raw=True),
        path,
        header=False,
    )
    return read_export(records.sparkSession, path, PRICE_SCHEMA, header=False)


def compare_price_files(ranked: DataFrame, raw: DataFrame) -> DataFrame:
    """Join the ranked and raw mean prices by coin. The raw files contain every ranked coin."""
    ranked = ranked.toDF("crypto_type", "ranked_avg_usd").withColumn(
        "status", F.lit("both")
    )
    raw = raw.toDF("crypto_type", "raw_avg_usd")
    joined = join_on(raw, ranked, ["crypto_type"], "left", nulls_match=True)
    return joined.fillna({"status": "raw_only"}).select(
        "crypto_type", "ranked_avg_usd", "raw_avg_usd", "status"
    )


@job
def csv_sink_single(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the price ranking as one ordered CSV file with a header."""
    path = output_path(spark, output, PRICE_FOLDER)
    return export_ranked_prices(read_records(spark, data_dir), path)


@job
def csv_sink_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the unrounded mean prices as CSV part files without a header."""
    path = output_path(spark, output, PRICE_FOLDER)
    return export_raw_prices(read_records(spark, data_dir), path)


@job
def report_variant_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the price files that the two report variants publish to downstream consumers."""
    output = output or make_unique_path(spark, "report_variants")
    mean_prices = materialize(
        build_price_section(
            select_report_columns(read_records(spark, data_dir)), raw=True
        )
    )
    ranking = mean_by(mean_prices, "crypto_type", "avg_price_usd", "avg_price_usd")
    publish_price_ranking(ranking, f"{output}/ranked")
    write_csv(mean_prices, f"{output}/raw", header=False)
    return compare_price_files(
        read_export(spark, f"{output}/ranked", PRICE_SCHEMA),
        read_export(spark, f"{output}/raw", PRICE_SCHEMA, header=False),
    )
