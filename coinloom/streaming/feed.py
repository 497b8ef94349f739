"""Live feed jobs: ingestion, lateness monitoring and price band alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coinloom.functions.numbers import is_finite
from coinloom.functions.times import hour_start, seconds_between
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import earliest_per_key, latest_per_key
from coinloom.plans.exchanges.attributes import enrich
from coinloom.plans.quality.reconciliation import DELIVERY_ORDER
from coinloom.plans.quality.rules import compute_price_bounds
from coinloom.registry import job
from coinloom.schema import RECORD_SCHEMA, TABLE_SCHEMAS
from coinloom.sources.filesystem import is_committed, make_folder
from coinloom.sources.published import BatchTable
from coinloom.sources.tables import literal_table, read_table, stream_table
from coinloom.sources.workspace import (
    materialize,
    replace_partitions,
    scratch_scope,
    store,
)
from coinloom.streaming.base import StreamJob, id_range, collect_distinct_values

LATE_AFTER_SECONDS = 3_600

_PARTITION_COLUMNS = ["id_range", "batch"]


def _file_sink(rows: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer for Spark's Parquet sink, whose metadata log ensures exactly-once output."""
    return rows.writeStream.format("parquet").option("path", path)


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery of each record."""
    return earliest_per_key(deliveries, ["record_id"], DELIVERY_ORDER)


class FeedIngest(StreamJob):
    """Stores the earliest delivery of each record, even if deliveries are read out of order.

    ``records`` is a plain Parquet table with one row per record, partitioned by ID range and the
    batch that first saw it. A batch reads the IDs in its own ranges and adds partitions for new
    records. It rewrites an existing partition only to replace a delivery with an earlier one.
    """

    SCHEMA = (
        f"{RECORD_SCHEMA}, delivery_id bigint, received_at timestamp_ntz, "
        "id_range int, batch bigint"
    )

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        return {"records": feed.writeStream.foreachBatch(self.upsert)}

    @scratch_scope()
    def upsert(self, deliveries: DataFrame, batch_id: int) -> None:
        """Upsert a batch of deliveries idempotently."""
        self._finish_rewrite()
        incoming_df = materialize(
            get_first_deliveries(deliveries).withColumn("id_range", id_range())
        )
        range_filter = F.col("id_range").isin(
            collect_distinct_values(incoming_df, "id_range")
        )
        stored_df = self._read("records").filter(
            range_filter & (F.col("batch") < batch_id)
        )
        stored_keys = stored_df.select(
            "record_id", "batch", F.struct(*DELIVERY_ORDER).alias("stored_order")
        )
        stored_keys = materialize(
            lookup_join(
                stored_keys, incoming_df.select("record_id"), "record_id", "semi"
            )
        )
        joined_df = incoming_df.join(stored_keys, "record_id", "left")

        updates = joined_df.filter(F.struct(*DELIVERY_ORDER) < F.col("stored_order"))
        if not updates.isEmpty():
            affected_df = lookup_join(
                stored_df,
                updates.select(*_PARTITION_COLUMNS).distinct(),
                _PARTITION_COLUMNS,
                "semi",
            )
            merged_df = get_first_deliveries(
                affected_df.unionByName(updates.drop("stored_order"))
            )
            store(
                merged_df.repartition(*_PARTITION_COLUMNS), f"{self.folder}/rewriting"
            )
            self._finish_rewrite()
        inserts = joined_df.filter(F.col("batch").isNull()).withColumn(
            "batch", F.lit(batch_id)
        )
        replace_partitions(
            inserts.select(stored_df.columns),
            f"{self.folder}/records",
            _PARTITION_COLUMNS,
        )

    def result(self) -> DataFrame:
        return self._read("records").drop(*_PARTITION_COLUMNS)

    def _finish_rewrite(self) -> None:
        """Apply any pending rewrite from a committed staging copy, so a crash loses no data."""
        if is_committed(self.spark, f"{self.folder}/rewriting"):
            rows = self._read("rewriting")
            if not rows.isEmpty():
                replace_partitions(rows, f"{self.folder}/records", _PARTITION_COLUMNS)
                store(
                    literal_table(self.spark, [], self.SCHEMA),
                    f"{self.folder}/rewriting",
                )

    def _read(self, table: str) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/{table}")
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/{table}")


class FeedLateness(StreamJob):
    """Counts late, early and undated deliveries per exchange and hour, and stores the late ones."""

    @property
    def hours(self) -> BatchTable:
        schema = (
            "exchange string, hour_start timestamp_ntz, deliveries bigint, late bigint, "
            "early bigint, undated bigint, max_delay_seconds double"
        )
        return BatchTable(
            self.spark, f"{self.folder}/hours", schema, _get_latest_hourly_counts
        )

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        delays = feed.withColumn(
            "delay_seconds", seconds_between("timestamp", "received_at")
        )
        delay = F.col("delay_seconds")
        is_late = delay > LATE_AFTER_SECONDS
        hourly_counts = delays.groupBy(
            "exchange", hour_start("received_at").alias("hour_start")
        ).agg(
            F.count("*").alias("deliveries"),
            F.count_if(is_late).alias("late"),
            F.count_if(delay < 0).alias("early"),
            F.count_if(delay.isNull()).alias("undated"),
            F.max(delay).alias("max_delay_seconds"),
        )
        return {
            "hours": hourly_counts.writeStream.outputMode("update").foreachBatch(
                self.hours.write
            ),
            "late": _file_sink(delays.filter(is_late), f"{self.folder}/late"),
        }

    def late_deliveries(self) -> DataFrame:
        """Read the side table of late deliveries, including their ``delay_seconds``."""
        schema = f"{TABLE_SCHEMAS['market_feed']}, delay_seconds double"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/late")

    def result(self) -> DataFrame:
        return self.hours.read()


def _get_latest_hourly_counts(hours: DataFrame) -> DataFrame:
    """Return the latest row per exchange and hour, by delivery count since it only increases."""
    return latest_per_key(hours, ["exchange", "hour_start"], ["deliveries"])


def find_band_breaches(
    feed: DataFrame, price_bands: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Return deliveries priced outside their listed coin's band, from batch or streaming input."""
    price = F.col("price_usd")
    low = F.col("band_low")
    high = F.col("band_high")
    joined_df = lookup_join(
        feed.filter(is_finite(price)),
        compute_price_bounds(price_bands),
        "crypto_type",
        "inner",
    )
    return enrich(
        joined_df.filter(~price.between(low, high)), exchanges, "exchange"
    ).select(
        "delivery_id",
        "record_id",
        "crypto_type",
        price,
        F.when(price < low, "below").otherwise("above").alias("side"),
        F.when(price < low, low).otherwise(high).alias("bound_usd"),
        "regulated",
    )


class BandBreaches(StreamJob):
    """Appends each price band breach to an alert table exactly once."""

    SCHEMA = (
        "delivery_id bigint, record_id bigint, crypto_type string, price_usd double, "
        "side string, bound_usd double, regulated boolean"
    )

    def writers(
        self, feed: DataFrame, price_bands: DataFrame, exchanges: DataFrame
    ) -> dict[str, DataStreamWriter]:
        breaches = find_band_breaches(feed, price_bands, exchanges)
        return {"breaches": _file_sink(breaches, f"{self.folder}/breaches")}

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/breaches")


@job
def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the live feed, deduplicating records that are delivered more than once."""
    return FeedIngest(spark, output).catch_up(
        stream_table(spark, data_dir, "market_feed")
    )


@job
def stream_feed_lateness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor delivery delays per exchange and hour, and write late deliveries to a side table."""
    return FeedLateness(spark, output).catch_up(
        stream_table(spark, data_dir, "market_feed")
    )


@job
def stream_band_breaches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report every delivered price outside its coin's expected band."""
    return BandBreaches(spark, output).catch_up(
        stream_table(spark, data_dir, "market_feed"),
        read_table(spark, data_dir, "price_bands"),
        read_table(spark, data_dir, "exchanges"),
    )
