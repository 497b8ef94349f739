"""Join each uploaded line to its file's header.

Lines are never repartitioned by file. Headers are joined onto the lines instead, so a single
large upload is processed in parallel across all the partitions it spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.functions import evaluate_once
from coinloom.functions.csv_text import has_unclosed_quote, split_fields
from coinloom.operators.joins import lookup_join
from coinloom.sources.workspace import materialize


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the header line, column ``names``, line range and line count for each ``file_id``."""
    files = lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header_text"),
        F.max("line_no").alias("last_no"),
        F.count("*").alias("line_count"),
    )
    header_exprs = {
        "names": split_fields("header_text"),
        "header_open": has_unclosed_quote("header_text"),
    }
    return materialize(files.withColumns(header_exprs))


def is_header() -> Column:
    """Return true for a file's first line. Requires the header columns added by ``with_fields``."""
    return F.col("line_no") == F.col("header_no")


def with_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its file's header, split it into ``fields`` and flag format errors."""
    format_error = (
        F.when(F.col("line_text") == "", "empty")
        .when(has_unclosed_quote("line_text"), "open quote")
        .when(F.size("fields") != F.size("names"), "field count")
    )
    return (
        lookup_join(lines, headers, "file_id", "inner")
        .withColumn("fields", evaluate_once(split_fields("line_text")))
        .withColumn("shape_fault", format_error)
    )


def with_named_fields(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply ``with_fields`` and add a string column for each name, null if missing or empty."""
    field_indices = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in columns)
    )
    split_df = with_fields(lines, headers.withColumn("places", field_indices))
    field_values = F.transform(
        "places", lambda index: F.nullif(F.get("fields", index), F.lit(""))
    )
    named_fields = {name: F.get("texts", index) for index, name in enumerate(columns)}
    return split_df.withColumn("texts", field_values).withColumns(named_fields)
