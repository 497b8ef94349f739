"""Pearson's chi-square tests of uniformity and independence for categorical columns.

A single scan counts every combination of the labels in the reference tables. All tests then run on
those counts, so their input size is bounded by the reference tables.
"""

import math
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls
from coinloom.registry import job
from coinloom.sources.tables import MarketLists, literal_table, read_lists, read_records
from coinloom.sources.workspace import materialize

CATEGORIES = ("crypto_type", "exchange", "is_anomaly", "region")
MIN_P_VALUE = 1e-12

_TESTS = (*((name, None) for name in CATEGORIES), *combinations(CATEGORIES, 2))


def run_chi_square_tests(
    records: DataFrame, reference_tables: MarketLists
) -> DataFrame:
    """Test each categorical column for uniformity and each pair for independence, one row per test.

    Labels absent from the reference tables are treated as null. The statistics are null if a column
    has fewer than two distinct values. ``strength`` is Cramér's V, which unlike ``p_value`` does
    not depend on the sample size.
    """
    cells = _build_contingency_cells(
        _count_listed_categories(records, reference_tables)
    )
    test_window = Window.partitionBy("test")
    observed = F.col("observed")
    marginals = cells.withColumns(
        {
            "records": F.sum(observed).over(test_window),
            **{
                f"total_{s}": F.sum(observed).over(Window.partitionBy("test", s))
                for s in "ab"
            },
            **{
                f"values_{s}": F.size(F.collect_set(s).over(test_window)).cast("bigint")
                for s in "ab"
            },
        }
    )

    is_pair = F.col("test") >= len(CATEGORIES)
    total = F.col("records")
    levels_a = F.col("values_a")
    levels_b = F.col("values_b")
    product = F.col("total_a").cast("decimal(18,0)") * F.col("total_b").cast(
        "decimal(18,0)"
    )
    expected = F.when(is_pair, product.cast("double") / total).otherwise(
        total / levels_a
    )
    # Each empty cell contributes its expected count. Together these equal the total minus the
    # expected counts of the observed cells.
    empty_cell_term = (total.cast("decimal(18,0)") * total - F.sum(product)).cast(
        "double"
    ) / total
    statistic = F.sum((observed - expected) ** 2 / expected) + empty_cell_term
    min_levels = F.when(is_pair, F.least(levels_a, levels_b)).otherwise(levels_a)
    degrees = (levels_a - 1) * F.when(is_pair, levels_b - 1).otherwise(1)
    results = marginals.groupBy("test", "records", "values_a", "values_b").agg(
        F.when(min_levels > 1, statistic).alias("chi_square"),
        F.when(min_levels > 1, degrees).alias("degrees"),
        F.when(min_levels > 1, F.sqrt(statistic / total / (min_levels - 1))).alias(
            "strength"
        ),
    )

    test_rows = ((test_id, *columns) for test_id, columns in enumerate(_TESTS))
    schema = "test int, column_a string, column_b string"
    tests = literal_table(records.sparkSession, test_rows, schema)
    p_value = F.pandas_udf(_p_values, "double")("chi_square", "degrees").alias(
        "p_value"
    )
    return (
        tests.join(results, "test", "left")
        .fillna({"records": 0})
        .select(
            "column_a",
            "column_b",
            "records",
            "chi_square",
            "degrees",
            p_value,
            "strength",
        )
    )


def _count_listed_categories(
    records: DataFrame, reference_tables: MarketLists
) -> DataFrame:
    counts = materialize(
        deduplicate_for_analysis(records, *CATEGORIES).groupBy(*CATEGORIES).count()
    )
    for column, table in zip(
        ("crypto_type", "exchange", "region"), reference_tables, strict=True
    ):
        lookup = table.select(column, F.col(column).alias("listed"))
        counts = (
            lookup_join(counts, lookup, column)
            .drop(column)
            .withColumnRenamed("listed", column)
        )
    return counts


def _build_contingency_cells(counts: DataFrame) -> DataFrame:
    """Return the ``observed`` count per test, ``a`` and ``b``; uniformity tests hold ``b`` constant."""
    cell_keys = (
        F.struct(
            F.lit(test_id).alias("test"),
            F.col(a).cast("string").alias("a"),
            (F.col(b).cast("string") if b else F.lit("")).alias("b"),
        )
        for test_id, (a, b) in enumerate(_TESTS)
    )
    exploded = drop_nulls(
        counts.select(F.inline(F.array(*cell_keys)), "count"), "a", "b"
    )
    return exploded.groupBy("test", "a", "b").agg(F.sum("count").alias("observed"))


def chi_square_survival(statistic: float, degrees: int) -> float:
    """Return the chi-square upper-tail probability, a finite sum for integer degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    powers = (degrees / 2 - step for step in range(1, degrees // 2 + 1))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, math.fsum(terms) + degrees % 2 * math.erfc(math.sqrt(half)))


def _p_values(statistics: pd.Series, degrees: pd.Series) -> pd.Series:
    p_values = [
        (
            None
            if pd.isna(statistic)
            else max(chi_square_survival(statistic, int(dof)), MIN_P_VALUE)
        )
        for statistic, dof in zip(statistics, degrees, strict=True)
    ]
    return pd.Series(p_values, dtype=float)


@job
def category_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test coins, exchanges, regions and anomaly flags for uniformity and pairwise independence."""
    return run_chi_square_tests(
        read_records(spark, data_dir), read_lists(spark, data_dir)
    )
