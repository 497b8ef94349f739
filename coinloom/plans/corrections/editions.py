"""Monthly editions of the mean price per coin, each reflecting the corrections up to that month.

A ledger stores the totals of the original records and the deltas from each monthly batch, so a new
batch only looks up the records that it affects. Totals are stored exactly, as integers per binary
exponent: subtracting an extreme price from a floating-point sum would leave its rounding error in
every later edition.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_finite
from coinloom.functions.times import month_start
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_for_analysis, latest_per_key
from coinloom.plans.corrections.merge import CHANGE_ORDER, has_known_op, is_upsert
from coinloom.registry import job
from coinloom.sources.filesystem import make_folder, list_folder
from coinloom.sources.published import SnapshotTable
from coinloom.sources.tables import read_records, read_table
from coinloom.sources.workspace import (
    materialize,
    output_path,
    replace_partitions,
    store,
)

# Entries for the original records have a null month.
_LEDGER_SCHEMA = (
    "month date, crypto_type string, exponent int, prices bigint, units decimal(38,0)"
)
_MANTISSA_BITS = 54
_MIN_EXPONENT = -1074


def publish_editions(
    records: DataFrame, changes: DataFrame, path: str, first_batch: date | None = None
) -> DataFrame:
    """Write each edition to its own partition and return all stored editions.

    Editions before the month of ``first_batch`` are left unchanged, and later ones are computed
    incrementally. Omit it for a full rebuild, which is required after ``records`` has changed.
    """
    spark = records.sparkSession
    start = (first_batch or date.min).replace(day=1)
    changes = changes.filter(has_known_op()).withColumn(
        "month", month_start("changed_at")
    )
    table = SnapshotTable(spark, f"{path}/_ledger", _LEDGER_SCHEMA)
    if first_batch is None or table.latest_version() is None:
        baseline = _build_opening_entries(records)
        resume_from = date.min
    else:
        baseline = table.read().filter(
            F.col("month").isNull() | ~_is_on_or_after("month", start)
        )
        last_month = baseline.agg(F.max("month")).first()[0]
        resume_from = last_month + timedelta(days=1) if last_month else date.min
    ledger = table.publish(
        baseline.unionByName(_build_batch_entries(records, changes, resume_from))
    )

    editions = materialize(
        _build_editions(ledger).filter(_is_on_or_after("batch_month", start))
    )
    make_folder(spark, path)
    replace_partitions(editions, path, ["batch_month"])
    _clear_stale_editions(editions, path, start)
    return spark.read.schema(editions.schema).parquet(path).select(*editions.columns)


def _is_on_or_after(month_col: str, start: date) -> Column:
    return F.col(month_col) >= F.lit(start.isoformat()).cast("date")


def _build_opening_entries(records: DataFrame) -> DataFrame:
    priced = deduplicate_for_analysis(
        records.filter(is_finite("price_usd")), "crypto_type", "price_usd"
    )
    return _build_ledger_entries(
        priced.withColumn("month", F.lit(None).cast("date")), F.lit(1)
    )


def _build_batch_entries(
    records: DataFrame, changes: DataFrame, resume_from: date
) -> DataFrame:
    """Build deltas that add each record version in its month and retract it when superseded."""
    is_pending = _is_on_or_after("month", resume_from)
    affected_ids = materialize(
        changes.filter(is_pending).select("record_id").distinct()
    )
    price = F.when(is_upsert(), F.col("price_usd")).alias("price_usd")
    price_changes = changes.select(
        "record_id", "month", *CHANGE_ORDER, "crypto_type", price
    )
    # Keep at most one row per record and month, however often the record changed.
    monthly_changes = latest_per_key(
        lookup_join(price_changes, affected_ids, "record_id", "semi"),
        ["record_id", "month"],
        CHANGE_ORDER,
    )
    originals = records.select("record_id", "crypto_type", "price_usd")
    originals = deduplicate_for_analysis(
        lookup_join(originals, affected_ids, "record_id", "semi")
    )

    next_month = F.lead("month").over(Window.partitionBy("record_id").orderBy("month"))
    versions = monthly_changes.unionByName(originals, allowMissingColumns=True)
    deltas = versions.withColumn("until", next_month).selectExpr(
        "crypto_type", "price_usd", "stack(2, month, 1, until, -1) AS (month, sign)"
    )
    return _build_ledger_entries(deltas.filter(is_pending), F.col("sign"))


def _build_ledger_entries(deltas: DataFrame, sign: Column) -> DataFrame:
    """Sum signed prices as integer ``units`` of ``2**exponent``, counting only finite values."""
    is_valid = is_finite("price_usd")
    price = F.when(is_valid, F.col("price_usd")).otherwise(0.0)
    exponent = F.greatest(
        F.floor(F.log2(F.abs(price))) - _MANTISSA_BITS, F.lit(_MIN_EXPONENT)
    )
    units = (sign * price / F.pow(2.0, exponent)).cast("bigint").cast("decimal(38,0)")
    return deltas.groupBy(
        "month", "crypto_type", exponent.cast("int").alias("exponent")
    ).agg(
        F.sum(F.when(is_valid, sign).otherwise(0)).alias("prices"),
        F.sum(units).alias("units"),
    )


def _build_editions(ledger: DataFrame) -> DataFrame:
    price_sum = F.sum(F.col("units").cast("double") * F.pow(2.0, "exponent"))
    return (
        ledger.withColumn("batches", ledger.agg(F.collect_set("month")).scalar())
        .withColumn("batch_month", F.explode("batches"))
        .filter("month IS NULL OR month <= batch_month")
        .groupBy("batch_month", "crypto_type", "exponent")
        .agg(F.sum("prices").alias("prices"), F.sum("units").alias("units"))
        .filter("prices > 0")
        .groupBy("batch_month", "crypto_type")
        .agg(
            F.sum("prices").alias("priced_records"),
            (price_sum / F.sum("prices")).alias("avg_price_usd"),
        )
    )


def _clear_stale_editions(editions: DataFrame, path: str, start: date) -> None:
    """Empty the partitions from ``start`` onward that no longer have rows in ``editions``."""
    populated_months = {
        month for (month,) in editions.select("batch_month").distinct().collect()
    }
    for name in list_folder(editions.sparkSession, path):
        if name.startswith("batch_month="):
            month = date.fromisoformat(name.removeprefix("batch_month="))
            if month >= start and month not in populated_months:
                store(editions.drop("batch_month").limit(0), f"{path}/{name}")


@job
def incremental_price_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_batch: date | None = None,
) -> DataFrame:
    """Publish the mean price per coin as of each monthly batch of corrections."""
    changes = read_table(spark, data_dir, "record_changes")
    path = output_path(spark, output, "price_editions")
    return publish_editions(read_records(spark, data_dir), changes, path, first_batch)
