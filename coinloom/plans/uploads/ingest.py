"""Ingest uploads into a typed table and quarantine lines that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.csv_text import parse_as
from coinloom.operators.rows import latest_per_key
from coinloom.plans.uploads.lines import (
    extract_file_headers,
    is_header,
    with_named_fields,
)
from coinloom.registry import job
from coinloom.schema import RECORD_COLUMNS, RECORD_TYPES
from coinloom.sources.tables import read_table
from coinloom.sources.workspace import materialize, make_unique_path, store

_LINEAGE_COLUMNS = ("file_id", "line_no")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty data lines into typed columns, with a rejection ``reason`` if invalid."""
    raw_df = with_named_fields(lines, extract_file_headers(lines), RECORD_COLUMNS)
    target_types = {
        name: dtype for name, dtype in RECORD_TYPES.items() if dtype != "string"
    }
    parsed_df = raw_df.filter(~is_header() & (F.col("line_text") != "")).withColumns(
        {name: parse_as(name, dtype) for name, dtype in target_types.items()}
        | {f"{name}_given": F.isnotnull(name) for name in target_types}
    )
    reason = (
        F.when(F.col("header_open"), "open quote in header")
        .when(F.isnotnull("shape_fault"), F.col("shape_fault"))
        .when(~F.col("record_id_given"), "missing record_id")
    )
    for name in target_types:
        reason = reason.when(
            F.col(f"{name}_given") & F.isnull(name), f"unreadable {name}"
        )
    return parsed_df.select(
        *RECORD_COLUMNS, *_LINEAGE_COLUMNS, "line_text", reason.alias("reason")
    )


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write rejected lines and their reasons to ``path``, and return the valid parsed records."""
    is_rejected = F.col("reason").isNotNull()
    # Parsing is expensive, so materialize it once, keeping the raw text only for rejected lines.
    validated_df = materialize(
        validate_lines(lines).withColumn(
            "line_text", F.when(is_rejected, F.col("line_text"))
        )
    )
    store(
        validated_df.filter(is_rejected).select(
            *_LINEAGE_COLUMNS, "line_text", "reason"
        ),
        path,
    )
    return validated_df.filter(~is_rejected).select(*RECORD_COLUMNS, *_LINEAGE_COLUMNS)


def ingest_uploads(lines: DataFrame, output: str) -> DataFrame:
    """Write the ``records`` and ``quarantine`` tables under ``output``, and return ``records``.

    Records are deduplicated by ``record_id``, keeping the latest by file and line number.
    """
    valid_df = quarantine_lines(lines, f"{output}/quarantine")
    return store(
        latest_per_key(valid_df, ["record_id"], _LINEAGE_COLUMNS), f"{output}/records"
    )


@job
def csv_ingest_validated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest uploads as typed, deduplicated records and quarantine invalid lines with a reason."""
    lines = read_table(spark, data_dir, "landing_lines")
    return ingest_uploads(lines, output or make_unique_path(spark, "ingest"))
