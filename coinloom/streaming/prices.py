"""Streaming price jobs: hourly candles and the latest price per market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coinloom.functions.numbers import is_positive
from coinloom.functions.times import hour_start
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls, latest_per_key
from coinloom.plans.prices.candles import (
    select_candle_inputs,
    finalise_candles,
    merge_candles,
    build_record_candles,
)
from coinloom.plans.prices.closes import tick
from coinloom.registry import job
from coinloom.sources.published import BatchTable, SnapshotTable
from coinloom.sources.tables import stream_table
from coinloom.sources.workspace import materialize, scratch_scope
from coinloom.streaming.base import StreamJob, collect_distinct_values

_TICK_TYPE = "struct<timestamp: timestamp_ntz, record_id: bigint, price_usd: double>"
_CANDLE_KEYS = ["crypto_type", "period"]
_MARKET_KEYS = ["crypto_type", "exchange"]


class HourlyCandles(StreamJob):
    """Updates hourly candles with each batch's new records, no matter how late they arrive.

    Duplicates share a timestamp, so records are deduplicated against the IDs already counted in the
    same candle. Those are partitioned by day, and only IDs for the batch's candles are shuffled.
    """

    @property
    def counted(self) -> BatchTable:
        schema = "record_id bigint, crypto_type string, period timestamp_ntz, day date"
        return BatchTable(
            self.spark, f"{self.folder}/counted", schema, partition_by="day"
        )

    @property
    def candles(self) -> BatchTable:
        schema = (
            f"crypto_type string, period timestamp_ntz, opening {_TICK_TYPE}, closing {_TICK_TYPE}, "
            "high_usd double, low_usd double, records bigint, volume_usd double, coins double, "
            "day date"
        )
        return BatchTable(
            self.spark, f"{self.folder}/candles", schema, _get_latest_candles
        )

    def writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        # Predicate pushdown and column pruning cannot reach the scan from inside foreachBatch.
        candle_inputs = select_candle_inputs(records).withColumn(
            "day", F.to_date("timestamp")
        )
        return {"candles": candle_inputs.writeStream.foreachBatch(self.revise)}

    @scratch_scope()
    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch, store its new record IDs and upsert the affected candles."""
        incoming_df = materialize(
            deduplicate_for_analysis(batch_df).withColumn(
                "period", hour_start("timestamp")
            )
        )
        affected_keys = materialize(incoming_df.select(*_CANDLE_KEYS, "day").distinct())
        day_filter = F.col("day").isin(collect_distinct_values(affected_keys, "day"))

        def read_affected_rows(table: BatchTable) -> DataFrame:
            stored_df = table.entries(before=batch_id).filter(day_filter).drop("day")
            return lookup_join(stored_df, affected_keys, _CANDLE_KEYS, "semi")

        new_records = materialize(
            incoming_df.join(read_affected_rows(self.counted), "record_id", "anti")
        )
        self.counted.write(new_records, batch_id)
        batch_candles = merge_candles(
            build_record_candles(new_records, F.col("period"))
        )
        stored_candles = _get_latest_candles(read_affected_rows(self.candles))
        merged_candles = merge_candles(stored_candles.unionByName(batch_candles))
        candles_with_day = merged_candles.withColumn("day", F.to_date("period"))
        self.candles.write(candles_with_day.sortWithinPartitions("day"), batch_id)

    def result(self) -> DataFrame:
        return finalise_candles(self.candles.read(), "hour_start").drop("vwap_usd")


def _get_latest_candles(candles: DataFrame) -> DataFrame:
    """Return the latest revision of each candle, by record count since it only increases."""
    return latest_per_key(candles, _CANDLE_KEYS, ["records"])


class PriceBoard(StreamJob):
    """Maintains the latest two ticks per coin and exchange.

    These are the only state that later batches need. Both are computed with aggregations, which
    avoids shuffling all rows of a skewed market to one task. Duplicate rows have no effect.
    """

    @property
    def board(self) -> SnapshotTable:
        schema = f"crypto_type string, exchange string, latest {_TICK_TYPE}, previous {_TICK_TYPE}"
        return SnapshotTable(self.spark, f"{self.folder}/board", schema)

    def writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = drop_nulls(records, *_MARKET_KEYS, "timestamp").filter(
            is_positive("price_usd")
        )
        ticks = valid_df.select(*_MARKET_KEYS, tick().alias("tick"))
        return {"board": ticks.writeStream.foreachBatch(self.upsert)}

    @scratch_scope()
    def upsert(self, ticks: DataFrame, batch_id: int) -> None:
        """Merge a batch of ticks into the price board."""
        stored_df = self.board.read(before=batch_id)
        ticks = ticks.union(
            stored_df.select(*_MARKET_KEYS, F.explode(F.array("latest", "previous")))
        )
        latest_ticks = materialize(
            ticks.groupBy(*_MARKET_KEYS).agg(F.max("tick").alias("latest"))
        )
        previous_tick = F.max(
            F.when(F.col("tick") < F.col("latest"), F.col("tick"))
        ).alias("previous")
        board = (
            lookup_join(ticks, latest_ticks, _MARKET_KEYS, "inner")
            .groupBy(*_MARKET_KEYS, "latest")
            .agg(previous_tick)
        )
        self.board.publish(board, batch_id)

    def result(self) -> DataFrame:
        return self.board.read().select(
            *_MARKET_KEYS,
            "latest.record_id",
            "latest.timestamp",
            "latest.price_usd",
            F.col("previous.price_usd").alias("previous_price_usd"),
        )


@job
def stream_hourly_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly price candles per coin, updating them when late observations arrive."""
    return HourlyCandles(spark, output).catch_up(
        stream_table(spark, data_dir, "market_records")
    )


@job
def stream_latest_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the latest and previous price per coin and exchange."""
    return PriceBoard(spark, output).catch_up(
        stream_table(spark, data_dir, "market_records")
    )
