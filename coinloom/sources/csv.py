"""CSV readers and writers that support lossless round trips."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from coinloom.functions.csv_text import has_unclosed_quote
from coinloom.sources.filesystem import require_replaceable

# Multiline CSV files are not splittable, so each file must be small enough for a single task.
ROWS_PER_FILE = 100_000

_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    header: bool = True,
    multiline: bool | None = None,
    text_columns: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or directory, treating empty fields as null.

    With a ``schema``, columns are matched by header name regardless of order; missing columns and
    unparseable values are null. Without one, an extra pass infers the types, except for
    ``text_columns``, which stay strings to preserve values like ``007``. Files with mismatched
    headers raise an error instead of misaligning columns.

    Large files are split across tasks unless a value contains a line break. A parallel scan for
    unclosed quotes detects this; pass ``multiline`` explicitly to skip the scan.
    """
    if multiline is None:
        multiline = (
            spark.read.text(path).filter(has_unclosed_quote("value")).count() > 0
        )

    def load(read_schema: StructType | str | None = None, **options) -> DataFrame:
        reader = spark.read.options(
            **_DIALECT, header=header, multiLine=multiline, **options
        )
        return reader.csv(path, schema=read_schema, enforceSchema=False)

    if schema is None:
        inferred_schema = load(inferSchema=True).schema
        return load(
            StructType(
                [
                    _correct_inferred_type(field, text_columns)
                    for field in inferred_schema
                ]
            )
        )
    if not header:
        return load(schema)

    schema_fields = {field.name: field for field in StructType.fromDDL(schema)}
    header_names = load().columns
    df = load(
        StructType(
            [
                schema_fields.get(name, StructField(name, StringType()))
                for name in header_names
            ]
        )
    )
    return df.select(
        *(
            (
                name
                if name in header_names
                else F.lit(None).cast(field.dataType).alias(name)
            )
            for name, field in schema_fields.items()
        )
    )


def read_export(
    spark: SparkSession, path: str, schema: str, *, header: bool = True
) -> DataFrame:
    """Read the output of ``write_csv``, whose files are small enough not to need splitting."""
    return read_csv(spark, path, schema, header=header, multiline=True)


def _correct_inferred_type(
    field: StructField, text_columns: Collection[str]
) -> StructField:
    """Override inferred types that would alter the original values."""
    if field.name in text_columns:
        return StructField(field.name, StringType())
    if field.dataType == TimestampType():
        return StructField(field.name, TimestampNTZType())
    return field


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    header: bool = True,
    mode: str = "overwrite",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write a directory of CSV files, by default overwriting only that directory.

    ``single_file`` preserves row order but writes through a single task, so it is intended
    for aggregated results.
    """
    if mode == "overwrite":
        require_replaceable(rows.sparkSession, path)
    if single_file:
        rows, rows_per_file = rows.coalesce(1), 0
    writer = rows.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(path, mode=mode, header=header)


def export_dataset(
    rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Export a table of any size as CSV files with a header and alphabetically sorted columns."""
    write_csv(rows.select(*sorted(rows.columns)), path, rows_per_file=rows_per_file)
