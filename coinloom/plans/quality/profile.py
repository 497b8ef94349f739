"""Profile a dataset and run acceptance checks before analysis."""

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from coinloom.functions.numbers import finite_or_null, is_finite, zero_if_null
from coinloom.functions.times import epoch_microseconds, is_in_year
from coinloom.operators.layout import small_tasks
from coinloom.registry import job
from coinloom.schema import OBSERVED_YEAR
from coinloom.sources.tables import literal_table, read_records, table_path
from coinloom.sources.workspace import materialize

# The comparison operator and threshold that each observed metric must satisfy.
ACCEPTANCE_CRITERIA = {
    "rows": (operator.ge, 100_000),
    "columns": (operator.ge, 6),
    "types": (operator.ge, 3),
    "categorical": (operator.ge, 1),
    "unique_ids": (operator.eq, 0),
    "period": (operator.eq, 0),
    "complete": (operator.eq, 0),
}

_TYPE_FAMILIES = (
    IntegralType,
    FractionalType,
    BooleanType,
    StringType,
    (TimestampType, TimestampNTZType),
)


def check_acceptance(records: DataFrame) -> DataFrame:
    """Return one row per acceptance criterion, from a single scan. Failed checks do not raise."""
    types = [field.dataType for field in records.schema]
    has_null = F.greatest(*(F.col(name).isNull() for name in records.columns))
    # Count distinct ids with 64-bit bitmaps, so that adjacent ids are shuffled as a single row.
    bucket_counts = records.groupBy(F.shiftright("record_id", 6)).agg(
        F.expr("bit_count(bit_or(shiftleft(1L, int(record_id & 63))))").alias("ids"),
        F.count("*").alias("rows"),
        F.count_if(~is_in_year("timestamp", OBSERVED_YEAR)).alias("outside"),
        F.count_if(has_null).alias("incomplete"),
    )
    totals = {
        name: zero_if_null(F.sum(name))
        for name in ("ids", "rows", "outside", "incomplete")
    }
    metric_exprs = {
        "rows": totals["rows"],
        "columns": F.lit(len(types)),
        "types": F.lit(
            sum(any(isinstance(t, family) for t in types) for family in _TYPE_FAMILIES)
        ),
        "categorical": F.lit(sum(isinstance(t, StringType) for t in types)),
        "unique_ids": totals["rows"] - totals["ids"],
        "period": totals["outside"],
        "complete": totals["incomplete"],
    }
    metrics = bucket_counts.agg(
        *(expr.cast("bigint").alias(name) for name, expr in metric_exprs.items())
    )
    check_results = (
        F.struct(
            F.lit(name).alias("criterion"),
            F.col(name).alias("observed"),
            compare(F.col(name), threshold).alias("passed"),
        )
        for name, (compare, threshold) in ACCEPTANCE_CRITERIA.items()
    )
    return metrics.select(F.inline(F.array(*check_results)))


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts, ranges and string lengths for every column.

    A single scan computes the value counts of each column, and all metrics derive from those.
    Each unpivoted value has one field per data type, so columns are first upcast to fewer types.
    """
    widened = records.select(
        *(_upcast_column(name, dtype).alias(name) for name, dtype in records.dtypes)
    )
    field_types = sorted({dtype for _, dtype in widened.dtypes})

    def build_struct(index: int, name: str, dtype: str) -> Column:
        values = (
            F.col(name) if t == dtype else F.lit(None).cast(t) for t in field_types
        )
        fields = (
            value.alias(f"as_{t}") for value, t in zip(values, field_types, strict=True)
        )
        return F.struct(F.lit(index).alias("index"), *fields)

    structs = [
        build_struct(index, name, dtype)
        for index, (name, dtype) in enumerate(widened.dtypes)
    ]
    unpivoted = widened.select(F.inline(F.array(*structs)))
    is_null = F.least(*(F.isnull(f"as_{t}") for t in field_types))
    finite_value = finite_or_null("as_double")
    profiles = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("index")
        .agg(
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.sum(F.when(~is_finite("as_double"), F.col("count"))).alias("non_finite"),
            F.count_if(~is_null).alias("distinct_values"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.max(F.length("as_string")).alias("max_length"),
        )
    )
    column_names = literal_table(
        records.sparkSession,
        enumerate(records.columns),
        "index int, column_name string",
    )
    counts = (
        zero_if_null(name).alias(name)
        for name in ("null_count", "non_finite", "distinct_values")
    )
    return column_names.join(profiles, "index", "left").select(
        "column_name", *counts, "min_value", "max_value", "max_length"
    )


def _upcast_column(name: str, dtype: str) -> Column:
    """Cast the column to a type shared with other columns, keeping distinct values distinct."""
    if dtype == "int":
        return F.col(name).cast("double")
    if dtype == "boolean":
        return F.col(name).cast("bigint")
    if dtype == "timestamp_ntz":
        return epoch_microseconds(name)
    return F.col(name)


@job
def dataset_acceptance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table's size, columns, ids, period and completeness."""
    # The schema is itself being checked, so read it from the files instead of declaring it.
    return check_acceptance(spark.read.parquet(table_path(data_dir, "market_records")))


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the fact table."""
    records = read_records(spark, data_dir)
    # Each task holds every distinct value it reads in memory, at over ten times the on-disk size.
    with small_tasks(records):
        return materialize(profile_columns(records))
