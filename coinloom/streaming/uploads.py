"""Stream uploaded CSV files from a landing folder and maintain the mean price per coin."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coinloom.functions.csv_text import parse_as
from coinloom.operators.analyses import REPORT_DECIMALS
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import drop_nulls
from coinloom.plans.reports.market import PRICE_FOLDER, publish_price_ranking
from coinloom.plans.uploads.lines import extract_file_headers, with_named_fields
from coinloom.registry import job
from coinloom.sources.filesystem import make_folder, list_folder, publish_as_one_file
from coinloom.sources.published import SnapshotTable
from coinloom.sources.tables import get_max_batch_bytes, read_table
from coinloom.sources.workspace import scratch_scope, staging_folder
from coinloom.streaming.base import StreamJob

# Spark runs one listing task per top-level folder, so uploads are grouped into a fixed number.
NUM_UPLOAD_SUBFOLDERS = 32

_PUBLISHING_THREADS = 16


def write_upload_files(lines: DataFrame, folder: str) -> None:
    """Write each upload that is not yet in the folder as one CSV file, in line order.

    Lines are range-partitioned and written to a staging folder, so a large upload is spread across
    tasks. Its part files are then concatenated and renamed to a path derived from its ``file_id``.
    Each upload therefore appears atomically and exactly once, even if runs are interrupted.
    """
    spark = lines.sparkSession
    make_folder(spark, folder)
    # This lists the files without reading them.
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    existing_id = F.regexp_extract("path", r"/upload_(-?\d+)\.csv$", 1).try_cast(
        "bigint"
    )
    new_lines = lookup_join(
        lines, files.select(existing_id.alias("file_id")), "file_id", "anti"
    )
    sorted_lines = new_lines.repartitionByRange(
        "file_id", "line_no"
    ).sortWithinPartitions("file_id", "line_no")

    with staging_folder(spark, beside=folder) as staging:
        writer = sorted_lines.select("file_id", "line_text").write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("file_id").mode("append").text(staging)

        def publish_upload(partition: str) -> None:
            file_id = int(partition.removeprefix("file_id="))
            part_files = [
                name
                for name in list_folder(spark, f"{staging}/{partition}")
                if name[0] not in "._"
            ]
            part_files.sort(key=lambda name: int(name.split("-")[1]))
            target = (
                f"{folder}/shelf_{file_id % NUM_UPLOAD_SUBFOLDERS}/upload_{file_id}.csv"
            )
            publish_as_one_file(
                spark, [f"{staging}/{partition}/{name}" for name in part_files], target
            )

        partitions = [
            name for name in list_folder(spark, staging) if name.startswith("file_id=")
        ]
        with ThreadPoolExecutor(_PUBLISHING_THREADS) as pool:
            list(pool.map(publish_upload, partitions))


def read_upload_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files arriving in a folder or any of its subfolders."""
    reader = spark.readStream.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    return reader.text(folder, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start",
        "value AS line_text",
    )


class UploadPrices(StreamJob):
    """Maintains a running price count and sum per coin, and publishes the ranking as CSV."""

    @property
    def totals(self) -> SnapshotTable:
        schema = "crypto_type string, priced_lines bigint, total_usd double"
        return SnapshotTable(self.spark, f"{self.folder}/totals", schema)

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {"prices": lines.writeStream.foreachBatch(self.add_files)}

    @scratch_scope()
    def add_files(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of complete files to the totals, parsing each with its own header."""
        line_no = F.struct(
            "file_block_start", F.monotonically_increasing_id().alias("index")
        )
        headers = extract_file_headers(lines.withColumn("line_no", line_no))
        valid_df = with_named_fields(
            lines, headers, ["crypto_type", "price_usd"]
        ).filter("shape_fault IS NULL AND NOT header_open AND line_text != header_text")
        prices = valid_df.select(
            "crypto_type",
            F.lit(1).alias("priced_lines"),
            parse_as("price_usd", "double").alias("total_usd"),
        )
        totals = (
            self.totals.read(before=batch_id)
            .unionByName(drop_nulls(prices, "total_usd"))
            .groupBy("crypto_type")
            .agg(*(F.sum(name).alias(name) for name in ("priced_lines", "total_usd")))
        )
        stored_df = self.totals.publish(totals, batch_id)
        publish_price_ranking(
            _compute_mean_prices(stored_df), f"{self.folder}/{PRICE_FOLDER}"
        )

    def result(self) -> DataFrame:
        return _compute_mean_prices(self.totals.read())


def _compute_mean_prices(totals: DataFrame) -> DataFrame:
    mean = F.round(F.col("total_usd") / F.col("priced_lines"), REPORT_DECIMALS)
    return totals.select("crypto_type", "priced_lines", mean.alias("avg_price_usd"))


@job
def stream_csv_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write new uploads to the landing folder as CSV files, and update the mean price per coin."""
    price_job = UploadPrices(spark, output)
    landing_folder = f"{price_job.folder}/landing"
    write_upload_files(read_table(spark, data_dir, "landing_lines"), landing_folder)
    return price_job.catch_up(read_upload_stream(spark, landing_folder))
