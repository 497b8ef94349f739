"""Change stream jobs: record version history, and corrections made shortly after a delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coinloom.operators.joins import lookup_join, skew_join
from coinloom.operators.ordering import accumulate, min_after
from coinloom.operators.rows import drop_nulls
from coinloom.plans.corrections.merge import CHANGE_ORDER, has_known_op, is_upsert
from coinloom.registry import job
from coinloom.schema import RECORD_COLUMNS, RECORD_SCHEMA
from coinloom.sources.published import BatchTable
from coinloom.sources.tables import stream_table
from coinloom.sources.workspace import materialize, scratch_scope
from coinloom.streaming.base import StreamJob, id_range, collect_distinct_values

_CHANGE_KEYS = ["record_id", *CHANGE_ORDER]


class RecordVersions(StreamJob):
    """Maintains an SCD Type 2 history in which each change is valid until the record's next one.

    A batch reads only IDs and timestamps from the history, pruned to its own ID ranges. It writes
    its changes, plus a row with no payload for each stored change whose ``valid_to`` moves earlier.
    """

    @property
    def history(self) -> BatchTable:
        schema = (
            "record_id bigint, changed_at timestamp_ntz, change_id bigint, "
            f"valid_to timestamp_ntz, content struct<op string, {RECORD_SCHEMA}>, id_range int"
        )
        path = f"{self.folder}/history"
        return BatchTable(
            self.spark, path, schema, _merge_versions, partition_by="id_range"
        )

    def writers(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "history": changes.filter(has_known_op()).writeStream.foreachBatch(
                self.merge
            )
        }

    @scratch_scope()
    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch of changes into the history and update the validity intervals."""
        incoming_df = changes.select(
            *_CHANGE_KEYS, F.struct("op", *RECORD_COLUMNS).alias("content")
        )
        ids = materialize(changes.select("record_id").distinct())
        id_ranges = collect_distinct_values(
            ids.withColumn("id_range", id_range()), "id_range"
        )
        stored_df = self.history.entries(before=batch_id).filter(
            F.col("id_range").isin(id_ranges)
        )
        matched_df = lookup_join(stored_df.drop("content"), ids, "record_id", "semi")
        merged_df = _merge_versions(
            matched_df.unionByName(incoming_df, allowMissingColumns=True)
        )
        versions = accumulate(
            merged_df, ["record_id"], CHANGE_ORDER, ends_at=min_after("changed_at")
        )
        updates = versions.filter("content IS NOT NULL OR NOT ends_at <=> valid_to")
        self.history.write(updates.withColumn("valid_to", F.col("ends_at")), batch_id)

    def result(self) -> DataFrame:
        versions = self.history.read().selectExpr(
            "change_id", "content.*", "changed_at AS valid_from", "valid_to"
        )
        return versions.filter(is_upsert()).drop("op")


def _merge_versions(entries: DataFrame) -> DataFrame:
    """Merge to one row per change with the earliest ``valid_to``; late data can only lower it."""
    return entries.groupBy(*_CHANGE_KEYS, id_range().alias("id_range")).agg(
        F.min("valid_to").alias("valid_to"),
        F.first("content", ignorenulls=True).alias("content"),
    )


class QuickCorrections(StreamJob):
    """Joins each delivery to the changes made to its record within the next 24 hours.

    Either side can arrive arbitrarily late, so no watermark could safely evict stream-stream join
    state. Both sides are stored in tables instead, and a batch reads only its own and adjacent
    days. A pair is written by the first batch in which both of its rows are available.
    """

    @property
    def deliveries(self) -> BatchTable:
        schema = (
            "record_id bigint, day date, delivery_id bigint, received_at timestamp_ntz, "
            "delivered_price_usd double"
        )
        return BatchTable(self.spark, f"{self.folder}/deliveries", schema)

    @property
    def changes(self) -> BatchTable:
        schema = (
            "record_id bigint, day date, change_id bigint, changed_at timestamp_ntz, op string, "
            "corrected_price_usd double"
        )
        return BatchTable(self.spark, f"{self.folder}/changes", schema)

    @property
    def pairs(self) -> BatchTable:
        schema = (
            "delivery_id bigint, change_id bigint, record_id bigint, op string, "
            "delivered_price_usd double, corrected_price_usd double"
        )
        return BatchTable(self.spark, f"{self.folder}/pairs", schema)

    def writers(
        self, feed: DataFrame, changes: DataFrame
    ) -> dict[str, DataStreamWriter]:
        delivery_events = feed.withColumns(
            {"day": F.to_date("received_at"), "delivered_price_usd": F.col("price_usd")}
        )
        change_events = changes.filter(has_known_op()).withColumns(
            {
                "day": F.to_date("changed_at"),
                "corrected_price_usd": F.when(is_upsert(), F.col("price_usd")),
            }
        )
        events = delivery_events.select(*self.deliveries.columns).unionByName(
            change_events.select(*self.changes.columns), allowMissingColumns=True
        )
        return {"pairs": events.writeStream.foreachBatch(self.pair_up)}

    @scratch_scope()
    def pair_up(self, events: DataFrame, batch_id: int) -> None:
        """Write a batch of deliveries and changes, along with any newly matched pairs."""
        days = {
            day + timedelta(offset)
            for day in collect_distinct_values(events, "day")
            for offset in (-1, 0, 1)
        }
        day_filter = F.col("day").isin(sorted(days))
        old_deliveries = self.deliveries.entries(before=batch_id).filter(day_filter)
        old_changes = self.changes.entries(before=batch_id).filter(day_filter)

        new_deliveries = self.deliveries.write(
            drop_nulls(events, "delivery_id"), batch_id
        )
        incoming_df = drop_nulls(events, "change_id").dropDuplicates(["change_id"])
        new_changes = self.changes.write(
            incoming_df.join(old_changes, "change_id", "anti"), batch_id
        )

        pairs = _join_within_one_day(new_deliveries, old_changes.union(new_changes))
        self.pairs.write(
            pairs.union(_join_within_one_day(old_deliveries, new_changes)), batch_id
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def _join_within_one_day(deliveries: DataFrame, changes: DataFrame) -> DataFrame:
    """Join deliveries to changes within 24 hours; keying on day limits comparisons for hot IDs."""
    exploded_changes = changes.withColumn(
        "day", F.explode(F.array("day", F.date_sub("day", 1)))
    )
    within_24_hours = F.expr(
        "changed_at BETWEEN received_at AND received_at + INTERVAL 24 HOURS"
    )
    return skew_join(
        deliveries, exploded_changes, ["record_id", "day"], within_24_hours
    )


@job
def stream_record_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the stream of corrections to an SCD Type 2 history of each record."""
    return RecordVersions(spark, output).catch_up(
        stream_table(spark, data_dir, "record_changes")
    )


@job
def stream_quick_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report observations that were corrected or deleted within 24 hours of delivery."""
    return QuickCorrections(spark, output).catch_up(
        stream_table(spark, data_dir, "market_feed"),
        stream_table(spark, data_dir, "record_changes"),
    )
