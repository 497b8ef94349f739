"""Streaming market report, updated as observations arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from coinloom.operators.tallies import (
    METRIC_SCHEMA,
    build_report_metrics,
    compute_partial_aggregates,
)
from coinloom.plans.reports.sections import REPORT_LABELS, select_report_columns
from coinloom.registry import job
from coinloom.sources.published import SnapshotTable
from coinloom.sources.tables import stream_table
from coinloom.streaming.base import StreamJob


class LiveReport(StreamJob):
    """Maintains aggregates per coin and region, and publishes the full report after each batch."""

    @property
    def report(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/report", METRIC_SCHEMA)

    def writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        aggregates = compute_partial_aggregates(
            select_report_columns(records), *REPORT_LABELS
        )
        return {
            "report": aggregates.writeStream.outputMode("complete").foreachBatch(
                self.publish
            )
        }

    def publish(self, aggregates: DataFrame, batch_id: int) -> None:
        """Build the report from the running aggregates and publish it."""
        self.report.publish(build_report_metrics(aggregates), batch_id)

    def result(self) -> DataFrame:
        return self.report.read()


@job
def stream_market_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the rounded metrics of the report's five analyses as observations arrive."""
    return LiveReport(spark, output).catch_up(
        stream_table(spark, data_dir, "market_records")
    )
