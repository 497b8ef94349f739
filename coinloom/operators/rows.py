"""Row filtering, rounding, sorting and deduplication."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREVIEW_ROWS = 20


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. NaN values are kept."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_by_flag(df: DataFrame, flag_col: str, value: bool) -> DataFrame:
    """Keep rows where ``flag_col`` equals ``value``. Null flags never match."""
    return df.filter(F.col(flag_col) == value)


def drop_flagged(records: DataFrame) -> DataFrame:
    """Drop records flagged as anomalies by their sender. Records with a null flag are kept."""
    is_anomaly = F.col("is_anomaly")
    return records.filter(is_anomaly.isNull() | ~is_anomaly)


def round_columns(df: DataFrame, specs: Mapping[str, tuple[str, int]]) -> DataFrame:
    """Add or replace columns per ``{output: (source, decimals)}``, rounding half away from zero."""
    return df.withColumns(
        {
            output: F.round(source, decimals)
            for output, (source, decimals) in specs.items()
        }
    )


def descending(by: str, *tiebreakers: str) -> list[Column]:
    """Return the standard ranking order: ``by`` descending, tiebreakers ascending, nulls last."""
    return [F.desc_nulls_last(by), *map(F.asc_nulls_last, tiebreakers)]


def sort_desc(df: DataFrame, by: str, *tiebreakers: str) -> DataFrame:
    """Sort descending on ``by``, then ascending on ``tiebreakers``, with nulls last."""
    return df.orderBy(*descending(by, *tiebreakers))


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows. After a sort, Spark runs a per-task top-N instead of a full sort."""
    return df.limit(num_rows)


def largest(df: DataFrame, count_col: str) -> int:
    """Return the maximum of a count column, or 0 if the DataFrame is empty."""
    top_row = sort_desc(df.select(count_col), count_col).first()
    return top_row[count_col] if top_row else 0


def deduplicate_for_analysis(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct records with ``record_id`` and the given columns (all by default).

    Rows sharing an ID are assumed to be exact duplicates. Each task deduplicates before the
    shuffle, so even a record with billions of duplicates is cheap.
    """
    return (records.select("record_id", *columns) if columns else records).distinct()


def deduplicate_by_id(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate by ID for writes or joins, with optional aggregates over the duplicates.

    Unlike ``deduplicate_for_analysis``, this preserves signed zeros and leaves the result
    partitioned by ``record_id``.
    """
    values = F.struct(*(name for name in records.columns if name != "record_id"))
    deduplicated = records.groupBy("record_id").agg(
        F.first(values).alias("_row"), *aggregates
    )
    return deduplicated.select("record_id", "_row.*", *deduplicated.columns[2:])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Unlike a window, this reduces hot keys before the shuffle."""
    return _select_one_per_key(df, keys, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key."""
    return _select_one_per_key(df, keys, order_by, F.min_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
