"""Row numbers and running aggregates over groups of any size.

A window function processes a whole group in one task. These operators instead range-partition the
data into evenly sized slices, regardless of group boundaries. Each slice is aggregated on its own
and then combined with the carry-over from other slices. A slice boundary splits at most one group,
so the carry-over is at most two rows per slice and can always be broadcast.

Slices are materialized to shared storage to keep their boundaries stable across task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.functions import ColumnOrName
from coinloom.functions.numbers import zero_if_null
from coinloom.operators.joins import join_on
from coinloom.operators.layout import choose_partition_count
from coinloom.operators.rows import largest
from coinloom.sources.workspace import checkpoint, materialize

WINDOW_LIMIT_SETTING = "spark.coinloom.windowLimitRows"
DEFAULT_WINDOW_LIMIT = 50_000

_SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate over the rows strictly before, or strictly after, each row of a group."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order_by))
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, F.asc)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum of the following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, F.desc)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum of the preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, F.greatest, F.asc)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Build a running minimum of the following rows, or null if there are none."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def _add(left: Column, right: Column) -> Column:
    return zero_if_null(left) + zero_if_null(right)


def get_window_limit(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that a single task may process."""
    return int(spark.conf.get(WINDOW_LIMIT_SETTING, str(DEFAULT_WINDOW_LIMIT)))


def fits_window(spark: SparkSession, largest_group: int) -> bool:
    """Check whether the largest group is small enough to process in a single task."""
    return largest_group <= get_window_limit(spark)


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    largest_group: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates grouped by ``keys``. ``order_by`` must be unique within each group.

    Slicing is skipped when all groups are small. If an upper bound on the group size is known,
    pass it as ``largest_group`` to avoid counting the rows.
    """
    if largest_group is None:
        rows = materialize(rows)
        largest_group = largest(rows.groupBy(*keys).count(), "count")
    if fits_window(rows.sparkSession, largest_group):
        windowed = _with_running_aggregates(rows, keys, order_by, aggregates)
        return windowed.withColumns(
            {
                name: agg.combine(F.col(name), F.lit(None))
                for name, agg in aggregates.items()
            }
        )

    sliced = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    slice_keys = [*keys, _SLICE_COLUMN]
    carry_over = F.broadcast(_aggregate_other_slices(sliced, keys, aggregates))
    partials = _with_running_aggregates(sliced, slice_keys, order_by, aggregates)
    return join_on(partials, carry_over, slice_keys, "left", nulls_match=True).select(
        *rows.columns,
        *(
            agg.combine(F.col(name), F.col("_carried")[name]).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {name: agg.over(keys, order_by) for name, agg in aggregates.items()}
    )


def _aggregate_other_slices(
    sliced: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For groups spanning multiple slices, compute each slice's carry-over from the others."""
    slice_totals = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_aggregates = {
        name: agg._replace(value=name) for name, agg in aggregates.items()
    }
    return (
        _with_running_aggregates(slice_totals, keys, [_SLICE_COLUMN], carry_aggregates)
        .withColumn("_pieces", F.count("*").over(Window.partitionBy(*keys)))
        .filter("_pieces > 1")
        .select(*keys, _SLICE_COLUMN, F.struct(*aggregates).alias("_carried"))
    )


def sort_balanced(
    rows: DataFrame, order_by: Sequence[Column], tiebreaker: Column | None = None
) -> DataFrame:
    """Sort a large DataFrame. Unlike ``orderBy``, this can split equal keys across partitions.

    ``tiebreaker`` distinguishes rows with equal sort keys and must be stable across task retries.
    It defaults to the input partition ID.
    """
    with_tiebreaker = rows.withColumn(
        "_origin", F.spark_partition_id() if tiebreaker is None else tiebreaker
    )
    # Pin the partition count: equal rows compress so well that AQE would coalesce their slices.
    sliced = with_tiebreaker.repartitionByRange(
        choose_partition_count(rows), *order_by, "_origin"
    )
    return sliced.drop("_origin").sortWithinPartitions(*order_by)


def with_row_number(sorted_df: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a 1-based row number to a sorted DataFrame without reshuffling it."""
    sliced = checkpoint(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        )
    )
    slice_sizes = sliced.groupBy(_SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.max("_index").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.orderBy(_SLICE_COLUMN))
    offsets = slice_sizes.select(
        _SLICE_COLUMN, (cumulative_count - F.col("last")).alias("_shift")
    )
    row_number = (F.col("_index") + F.col("_shift")).alias(output_col)
    return sliced.join(F.broadcast(offsets), _SLICE_COLUMN).select(
        row_number, *sorted_df.columns
    )
