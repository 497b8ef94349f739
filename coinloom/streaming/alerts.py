"""Alerts for high anomaly rates per exchange over one-hour sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coinloom.operators.rows import drop_nulls
from coinloom.registry import job
from coinloom.sources.published import SnapshotTable
from coinloom.sources.tables import stream_table
from coinloom.sources.workspace import materialize, scratch_scope
from coinloom.streaming.base import StreamJob

WINDOW_LENGTH = "60 minutes"
WINDOW_STEP = "15 minutes"
MIN_ANOMALIES = 3
MAX_LABELLED_PER_ANOMALY = 10

_WINDOW_KEYS = ["exchange", "window_start"]


class AnomalyAlerts(StreamJob):
    """Maintains active alerts; late normal rows can lower a window's rate and retract its alert.

    A window's anomaly count never decreases, so only windows that have reached ``MIN_ANOMALIES``
    can change the table. Its size is bounded by the number of exchanges and time windows.
    """

    @property
    def alerts(self) -> SnapshotTable:
        schema = "exchange string, window_start timestamp_ntz, judged bigint, anomalies bigint"
        return SnapshotTable(self.spark, f"{self.folder}/alerts", schema)

    def writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        window_counts = (
            drop_nulls(records, "exchange", "timestamp", "is_anomaly")
            .groupBy("exchange", F.window("timestamp", WINDOW_LENGTH, WINDOW_STEP))
            .agg(
                F.count("*").alias("judged"),
                F.count_if("is_anomaly").alias("anomalies"),
            )
            .filter(F.col("anomalies") >= MIN_ANOMALIES)
            .selectExpr(
                "exchange", "window.start AS window_start", "judged", "anomalies"
            )
        )
        writer = window_counts.writeStream.outputMode("update")
        return {"alerts": writer.foreachBatch(self.update)}

    @scratch_scope()
    def update(self, window_counts: DataFrame, batch_id: int) -> None:
        """Raise, update or retract alerts for the windows whose counts changed in this batch."""
        window_counts = materialize(window_counts)
        unchanged_df = self.alerts.read(before=batch_id).join(
            window_counts, _WINDOW_KEYS, "anti"
        )
        should_alert = F.col("judged") <= MAX_LABELLED_PER_ANOMALY * F.col("anomalies")
        self.alerts.publish(
            unchanged_df.unionByName(window_counts.filter(should_alert)), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


@job
def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when an exchange has a high anomaly count and rate in a one-hour sliding window."""
    return AnomalyAlerts(spark, output).catch_up(
        stream_table(spark, data_dir, "market_records")
    )
