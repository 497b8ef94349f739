"""Base class and helpers for streaming jobs: output folder, checkpoints and query lifecycle."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coinloom.sources.workspace import make_unique_path

ID_RANGE_BITS = 24
ID_RANGES = 1_024


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoints when restarted with the same folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or make_unique_path(spark, type(self).__name__)

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start background queries that trigger at interval ``every``, or run until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, writer in self.writers(*streams).items()
        ]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process the input that has arrived since the last run, and return the result."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def id_range() -> Column:
    """Map ``record_id`` to one of ``ID_RANGES`` partitions, keeping nearby IDs together."""
    return F.pmod(F.shiftright("record_id", ID_RANGE_BITS), ID_RANGES).cast("int")


def collect_distinct_values(batch_df: DataFrame, column: str) -> list:
    """Collect sorted distinct non-null values (days or ID ranges) for pruning history reads."""
    return sorted(
        value for (value,) in batch_df.select(column).dropna().distinct().collect()
    )
