"""Month-over-month distribution drift for each measure.

Drift is the exact two-sample Kolmogorov-Smirnov (KS) statistic: the maximum distance between the
two months' empirical CDFs. Histograms give the distance at each bin's upper edge and an upper bound
within the bin. Only the few bins whose bound exceeds the largest edge distance are sorted by value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import histogram_bin, is_finite
from coinloom.functions.times import month_start
from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import accumulate, sum_before
from coinloom.operators.rows import drop_nulls, largest
from coinloom.registry import job
from coinloom.schema import MEASURES
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

_PAIR_KEYS = ["measure", "month"]
_BIN_KEYS = [*_PAIR_KEYS, "cell"]
_SAMPLE_SIZE_COLUMNS = ["value_count", "previous_count"]


def measure_drift(records: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return the KS distance per measure and month, where it and the previous month have values."""
    values = (
        drop_nulls(records, "timestamp")
        .withColumn("month", month_start("timestamp"))
        .unpivot("month", list(measures), "measure", "value")
        .filter(is_finite("value"))
        .withColumn("cell", histogram_bin("value"))
    )
    bins = materialize(_compute_bin_bounds(values))
    candidate_bins = bins.filter("bound > distance").withColumn(
        "size", F.expr("new + old")
    )
    bin_offsets = candidate_bins.select(
        *_BIN_KEYS, *_SAMPLE_SIZE_COLUMNS, "new_below", "old_below"
    )

    both_months = F.explode(F.array("month", F.add_months("month", -1)))
    candidate_values = lookup_join(
        values, bin_offsets.withColumn("month", both_months), _BIN_KEYS, "semi"
    )
    value_counts = _expand_to_month_pairs(
        candidate_values.groupBy(*_BIN_KEYS, "value").count()
    )
    counts_with_offsets = lookup_join(value_counts, bin_offsets, _BIN_KEYS, "inner")
    cumulative_counts = accumulate(
        counts_with_offsets.groupBy(*bin_offsets.columns, "value").agg(
            *_count_aggregates()
        ),
        _BIN_KEYS,
        ["value"],
        largest_group=largest(candidate_bins, "size"),
        new_inside=sum_before("new"),
        old_inside=sum_before("old"),
    )
    distance = _cdf_distance(
        F.expr("new_below + new_inside + new"), F.expr("old_below + old_inside + old")
    )
    distances = bins.select(*_PAIR_KEYS, *_SAMPLE_SIZE_COLUMNS, "distance").union(
        cumulative_counts.select(*_PAIR_KEYS, *_SAMPLE_SIZE_COLUMNS, distance)
    )
    return distances.groupBy(*_PAIR_KEYS, *_SAMPLE_SIZE_COLUMNS).agg(
        F.max("distance").alias("distance")
    )


def _compute_bin_bounds(values: DataFrame) -> DataFrame:
    """Compute the counts below each bin and an upper ``bound`` on the CDF distance within it.

    ``distance`` is the month pair's maximum CDF distance at any bin edge.
    """
    pair_window = Window.partitionBy(*_PAIR_KEYS)
    new_count, old_count = F.col("new"), F.col("old")
    histogram = (
        _expand_to_month_pairs(values.groupBy(*_BIN_KEYS).count())
        .groupBy(*_BIN_KEYS)
        .agg(*_count_aggregates())
    )
    bins = histogram.withColumns(
        {
            "value_count": F.sum(new_count).over(pair_window),
            "previous_count": F.sum(old_count).over(pair_window),
            "new_below": F.sum(new_count).over(pair_window.orderBy("cell")) - new_count,
            "old_below": F.sum(old_count).over(pair_window.orderBy("cell")) - old_count,
        }
    ).filter("value_count > 0 AND previous_count > 0")
    new_below = F.col("new_below")
    old_below = F.col("old_below")
    return bins.withColumns(
        {
            "distance": F.max(
                _cdf_distance(new_below + new_count, old_below + old_count)
            ).over(pair_window),
            "bound": F.greatest(
                _cdf_distance(new_below + new_count, old_below),
                _cdf_distance(new_below, old_below + old_count),
            ),
        }
    )


def _expand_to_month_pairs(counts: DataFrame) -> DataFrame:
    """Emit each count twice: as ``new`` for its own month and as ``old`` for the next month."""
    passthrough_cols = (
        name for name in counts.columns if name not in ("month", "count")
    )
    return counts.selectExpr(
        *passthrough_cols,
        "stack(2, month, bigint(count), 0L, add_months(month, 1), 0L, bigint(count))"
        " AS (month, new, old)",
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("new", "old")]


def _cdf_distance(new_cum_count: Column, old_cum_count: Column) -> Column:
    return F.abs(
        new_cum_count / F.col("value_count") - old_cum_count / F.col("previous_count")
    )


@job
def monthly_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month distribution drift of each measure."""
    return measure_drift(read_records(spark, data_dir))
