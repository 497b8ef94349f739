"""Infer each uploaded file's schema independently to detect schema drift and invalid values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.csv_text import matches_type_format, parse_as
from coinloom.plans.uploads.lines import extract_file_headers, is_header, with_fields
from coinloom.registry import job
from coinloom.sources.tables import read_table

# Ordered from narrowest to widest; each numeric type accepts all values of the preceding ones.
_NUMERIC_TYPES = ("int", "bigint", "double")
_TYPES = (*_NUMERIC_TYPES, "timestamp_ntz", "boolean", "string")


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the non-empty value count and narrowest common type for each file and column."""
    headers = extract_file_headers(lines).filter(
        ~F.col("header_open") & (F.col("header_text") != "")
    )
    fields = (
        with_fields(lines, headers)
        .filter(F.col("shape_fault").isNull())
        .select("*", F.posexplode("fields").alias("index", "text"))
    )
    has_value = ~is_header() & (F.col("text") != "")
    column_stats = (
        fields.withColumn("kind", F.when(has_value, _narrowest_type(F.col("text"))))
        .groupBy("file_id", "index")
        .agg(
            F.count("kind").alias("filled"),
            F.min("kind").alias("low"),
            F.max("kind").alias("high"),
        )
    )
    has_common_type = (F.col("low") == F.col("high")) | (
        F.col("high") < len(_NUMERIC_TYPES)
    )
    type_names = F.lit([name.removesuffix("_ntz") for name in _TYPES])
    inferred_type = F.when(has_common_type, F.get(type_names, "high")).otherwise(
        "string"
    )
    columns = headers.select(
        "file_id", F.posexplode("names").alias("index", "column_name")
    )
    return columns.join(column_stats, ["file_id", "index"]).select(
        "file_id",
        (F.col("index") + 1).alias("position"),
        "column_name",
        "filled",
        inferred_type.alias("inferred_type"),
    )


def _narrowest_type(text: Column) -> Column:
    """Return the index in ``_TYPES`` of the first type that accepts a non-empty string."""
    type_index = _TYPES.index
    integer_type = (
        F.when(text.try_cast("int").isNotNull(), type_index("int"))
        .when(text.try_cast("bigint").isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )
    numeric_or_timestamp_type = (
        F.when(matches_type_format(text, "bigint"), integer_type)
        .when(matches_type_format(text, "double"), type_index("double"))
        .when(parse_as(text, "timestamp_ntz").isNotNull(), type_index("timestamp_ntz"))
        .otherwise(type_index("string"))
    )
    # Digits, signs and the decimal point all sort before letters.
    return (
        F.when(text < "A", numeric_or_timestamp_type)
        .when(matches_type_format(text, "boolean"), type_index("boolean"))
        .otherwise(type_index("string"))
    )


@job
def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and non-empty value count for each column of each uploaded file."""
    return infer_file_schemas(read_table(spark, data_dir, "landing_lines"))
