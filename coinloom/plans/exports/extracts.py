"""Row-level extracts of the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.operators.rows import filter_by_flag, drop_nulls, round_columns
from coinloom.registry import job
from coinloom.schema import DECIMALS, RECORD_SCHEMA
from coinloom.sources.csv import export_dataset, read_export
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import make_unique_path, output_path

FLAG_EXTRACTS = {"anomalies": True, "normal": False}


def round_to_standard_precision(records: DataFrame) -> DataFrame:
    """Return each row's id and its measures, rounded to the precision in the data description."""
    rounded = round_columns(
        records, {name: (name, digits) for name, digits in DECIMALS.items()}
    )
    return rounded.select("record_id", *DECIMALS)


def split_by_flag(records: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write anomalous and normal rows to separate CSV directories and read both back."""
    extracts = {}
    for name, flag in FLAG_EXTRACTS.items():
        export_dataset(filter_by_flag(records, "is_anomaly", flag), f"{output}/{name}")
        extracts[name] = read_export(
            records.sparkSession, f"{output}/{name}", RECORD_SCHEMA
        )
    return extracts


@job
def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with a non-null price."""
    priced = drop_nulls(read_records(spark, data_dir), "price_usd")
    return priced.select("record_id", "crypto_type", "price_usd")


@job
def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations flagged as anomalous by their sender."""
    flagged = filter_by_flag(read_records(spark, data_dir), "is_anomaly", True)
    return flagged.select("record_id", "is_anomaly")


@job
def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the measures of all observations to the standard precision."""
    return round_to_standard_precision(read_records(spark, data_dir))


@job
def round_priced_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the measures of observations with a non-null price to the standard precision."""
    return round_to_standard_precision(
        drop_nulls(read_records(spark, data_dir), "price_usd")
    )


@job
def csv_dataset_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the fact table as CSV and read it back; only empty strings change, becoming null."""
    path = output_path(spark, output, "dataset")
    export_dataset(read_records(spark, data_dir), path)
    return read_export(spark, path, RECORD_SCHEMA)


@job
def anomaly_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export anomalous and normal observations separately, excluding rows with a null flag."""
    extracts = split_by_flag(
        read_records(spark, data_dir), output or make_unique_path(spark, "extracts")
    )
    output_columns = ("record_id", "timestamp", "price_usd", "volume_usd")
    anomalies, normal = (
        df.select(F.lit(name).alias("extract_name"), *output_columns)
        for name, df in extracts.items()
    )
    return anomalies.union(normal)
