"""The five market analyses, parameterised by DataFrame and column names.

Results are sorted and rounded to two decimals for reporting, unless ``raw`` is set for downstream
use. All are plain aggregations, so each task pre-aggregates to one row per group before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.operators.rows import drop_nulls, sort_desc

REPORT_DECIMALS = 2


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame containing ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def mean_by(
    df: DataFrame, key: str, measure: str, output_col: str, *, raw: bool = False
) -> DataFrame:
    """Average a measure per key. Keys with only null values are omitted unless ``raw`` is set."""
    if raw:
        return df.groupBy(key).agg(F.avg(measure).alias(output_col))
    means = (
        drop_nulls(df, measure)
        .groupBy(key)
        .agg(*_format_metrics({output_col: F.avg(measure)}, raw))
    )
    return sort_desc(means, output_col, key)


def count_flags(df: DataFrame, flag_col: str) -> DataFrame:
    """Count ``anomalies`` and ``normal`` rows. Rows with a null flag are excluded from both."""
    is_flagged = F.col(flag_col)
    return df.agg(
        F.count_if(is_flagged).alias("anomalies"),
        F.count_if(~is_flagged).alias("normal"),
    )


def count_by(df: DataFrame, key: str, *, raw: bool = False) -> DataFrame:
    """Count rows per key as ``record_count``, or as ``count`` if ``raw`` is set."""
    counts = df.groupBy(key).count()
    if raw:
        return counts
    return sort_desc(
        counts.withColumnRenamed("count", "record_count"), "record_count", key
    )


def summarise_costs(
    df: DataFrame, energy_col: str, fee_col: str, *, raw: bool = False
) -> DataFrame:
    """Compute mean energy, mean fee and total fees."""
    metrics = {
        "avg_energy_kw": F.avg(energy_col),
        "avg_fees_usd": F.avg(fee_col),
        "total_fees_usd": F.sum(fee_col),
    }
    return df.agg(*_format_metrics(metrics, raw))


def compute_range_stats(
    df: DataFrame, measure: str, suffix: str = "volume", *, raw: bool = False
) -> DataFrame:
    """Compute ``avg_<suffix>``, ``min_<suffix>`` and ``max_<suffix>`` for a measure."""
    metrics = {
        f"avg_{suffix}": F.avg(measure),
        f"min_{suffix}": F.min(measure),
        f"max_{suffix}": F.max(measure),
    }
    return df.agg(*_format_metrics(metrics, raw))


def _format_metrics(metrics: dict[str, Column], raw: bool) -> list[Column]:
    return [
        (value if raw else F.round(value, REPORT_DECIMALS)).alias(name)
        for name, value in metrics.items()
    ]
