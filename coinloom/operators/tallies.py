"""Compute all five analyses in a single scan using partial aggregates.

A partial aggregate holds the counts, sums, minimum and maximum for a group of records. Partials
roll up to coarser groupings, so subtotals, reports and streams never rescan the source rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.functions import ColumnOrName
from coinloom.functions.numbers import finite_or_null
from coinloom.operators.analyses import REPORT_DECIMALS

MEASURE_COLUMNS = {
    "price": "price_usd",
    "energy": "energy_consumption_kw",
    "fee": "blockchain_fees_usd",
    "volume": "volume_usd",
}
# Maps each analysis to its grouping scope, followed by its metrics.
REPORT_LAYOUT = {
    "rows": ("all", "row_count"),
    "price": ("coin", "avg_price_usd"),
    "flags": ("all", "anomalies", "normal"),
    "region": ("region", "record_count"),
    "cost": ("all", "avg_energy_kw", "avg_fees_usd", "total_fees_usd"),
    "volume": ("all", "avg_volume", "min_volume", "max_volume"),
}
METRIC_SCHEMA = "analysis string, item string, metric string, value double"


def nullify_non_finite_measures(records: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null so they don't propagate into sums and means."""
    return records.withColumns(
        {column: finite_or_null(column) for column in MEASURE_COLUMNS.values()}
    )


def compute_partial_aggregates(records: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute one row of mergeable partial aggregates per group."""
    aggregates = [
        "count(*) AS record_count",
        "count_if(is_anomaly) AS anomalies",
        "count_if(NOT is_anomaly) AS normal",
        *(
            f"count({column}) AS {name}_count"
            for name, column in MEASURE_COLUMNS.items()
        ),
        *(f"sum({column}) AS {name}_sum" for name, column in MEASURE_COLUMNS.items()),
        "min(volume_usd) AS min_volume",
        "max(volume_usd) AS max_volume",
    ]
    return records.groupBy(*keys).agg(*map(F.expr, aggregates))


def merge_aggregate_exprs() -> list[Column]:
    """Return the expressions that merge partial aggregates."""
    count_cols = [
        "record_count",
        "anomalies",
        "normal",
        *(f"{name}_count" for name in MEASURE_COLUMNS),
    ]
    aggregates = [
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols),
        *(f"sum({name}_sum) AS {name}_sum" for name in MEASURE_COLUMNS),
        "min(min_volume) AS min_volume",
        "max(max_volume) AS max_volume",
    ]
    return list(map(F.expr, aggregates))


def finalize_aggregates(partials: DataFrame, *keys: str) -> DataFrame:
    """Compute the final, unrounded metrics from partial aggregates."""
    return partials.selectExpr(
        *keys,
        "record_count",
        "anomalies",
        "normal",
        "try_divide(price_sum, price_count) AS avg_price_usd",
        "try_divide(energy_sum, energy_count) AS avg_energy_kw",
        "try_divide(fee_sum, fee_count) AS avg_fees_usd",
        "fee_sum AS total_fees_usd",
        "try_divide(volume_sum, volume_count) AS avg_volume",
        "min_volume",
        "max_volume",
    )


def build_report_metrics(partials: DataFrame) -> DataFrame:
    """Build the rounded, long-format report from partials by ``crypto_type`` and ``region``."""
    scope_expr = (
        "stack(3, 'coin', crypto_type, 'region', region, 'all', NULL) AS (scope, item)"
    )
    # A placeholder row keeps the overall metrics in the report when the input is empty.
    placeholder = partials.sparkSession.sql("SELECT 'all' AS scope")
    scoped = partials.selectExpr("*", scope_expr).unionByName(
        placeholder, allowMissingColumns=True
    )
    totals = finalize_aggregates(
        scoped.groupBy("scope", "item").agg(*merge_aggregate_exprs()), "scope", "item"
    )

    metric_rows = [
        f"'{scope}', '{analysis}', '{metric}', double({metric})"
        for analysis, (scope, *metrics) in REPORT_LAYOUT.items()
        for metric in metrics
    ]
    unpivot_expr = f"stack({len(metric_rows)}, {', '.join(metric_rows)}) AS (shown_for, analysis, metric, value)"
    return (
        totals.withColumn("row_count", F.col("record_count"))
        .selectExpr("scope", "item", unpivot_expr)
        .filter("scope = shown_for AND (scope != 'coin' OR value IS NOT NULL)")
        .selectExpr(
            "analysis", "item", "metric", f"round(value, {REPORT_DECIMALS}) AS value"
        )
    )
