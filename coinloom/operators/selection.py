"""Exact order statistics without sorting the table or holding a group in memory.

Spark's exact ``percentile`` collects all values of a group in one task. These operators use two
passes instead: the first builds a histogram to locate the bin containing each requested rank, and
the second sorts only the rows in those bins.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import histogram_bin
from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import accumulate, fits_window, sum_before
from coinloom.operators.rows import largest
from coinloom.sources.workspace import materialize

GROUP_SIZE = "group_size"


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    tiebreaker: str | None = None,
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the value at each named rank.

    Ranks are 1-based, ascending, and may reference ``group_size``. Values must be finite, and null
    is a valid grouping key. If ``tiebreaker`` is set, each result is a struct of the value and
    that column, for comparison against other rows. ``df`` is scanned twice.
    """
    order_by = [value_col] if tiebreaker is None else [value_col, tiebreaker]
    bin_keys = [*keys, "_cell"]
    binned = df.select(*keys, *order_by, histogram_bin(value_col).alias("_cell"))

    def contains_rank(rank: Column) -> Column:
        return rank.between(F.col("_below") + 1, F.col("_below") + F.col("count"))

    group_window = Window.partitionBy(*keys)
    histogram = (
        binned.groupBy(*bin_keys)
        .count()
        .withColumns(
            {
                GROUP_SIZE: F.sum("count").over(group_window),
                "_below": F.sum("count").over(group_window.orderBy("_cell"))
                - F.col("count"),
            }
        )
    )
    target_bins = materialize(
        histogram.filter(reduce(or_, map(contains_rank, ranks.values())))
    )

    candidates = lookup_join(
        binned, target_bins.drop("count"), bin_keys, "inner", nulls_match=True
    )
    ranked = accumulate(
        candidates.groupBy(*bin_keys, GROUP_SIZE, "_below", *order_by).count(),
        bin_keys,
        order_by,
        largest_group=largest(target_bins, "count"),
        _below_in_cell=sum_before("count"),
    ).withColumn("_below", F.col("_below") + F.col("_below_in_cell"))
    value_expr = F.col(value_col) if tiebreaker is None else F.struct(*order_by)
    return ranked.groupBy(*keys, GROUP_SIZE).agg(
        *(
            F.max(F.when(contains_rank(rank), value_expr)).alias(name)
            for name, rank in ranks.items()
        )
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    ranks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, plus the values at any extra ``ranks``."""
    extra_ranks = dict(ranks or {})
    bounding_ranks, quantile_exprs = {}, []
    for name, quantile in quantiles.items():
        position = (F.col(GROUP_SIZE) - 1) * quantile
        bounding_ranks |= {
            f"_{name}_low": F.floor(position) + 1,
            f"_{name}_high": F.ceil(position) + 1,
        }
        low = F.col(f"_{name}_low")
        high = F.col(f"_{name}_high")
        weight = position - F.floor(position)
        interpolated = F.when(low == high, low).otherwise(
            low * (1 - weight) + high * weight
        )
        quantile_exprs.append(interpolated.alias(name))
    rank_values = values_at_ranks(df, keys, value_col, bounding_ranks | extra_ranks)
    return rank_values.select(*keys, GROUP_SIZE, *quantile_exprs, *extra_ranks)


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    largest_group: int,
) -> DataFrame:
    """Add the exact group median to each row, using a window if ``largest_group`` is small."""
    if fits_window(df.sparkSession, largest_group):
        return df.withColumn(
            output_col, F.median(value_col).over(Window.partitionBy(*keys))
        )
    medians = materialize(
        exact_quantiles(df, keys, value_col, {output_col: 0.5}).drop(GROUP_SIZE)
    )
    return lookup_join(df, medians, keys, "inner", nulls_match=True)


def group_size_ceil_div(divisor: int) -> Column:
    """Return ``group_size`` divided by ``divisor``, rounded up."""
    return F.expr(f"({GROUP_SIZE} + {divisor - 1:d}) div {divisor:d}")
