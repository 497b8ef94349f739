"""Canonicalize coin, exchange and region labels so that variants do not split report groups."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.labels import normalize_label
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_by_id, drop_nulls
from coinloom.registry import job
from coinloom.sources.tables import MarketLists, read_lists, read_records
from coinloom.sources.workspace import materialize, output_path, store

LABEL_COLUMNS = ("crypto_type", "exchange", "region")


def build_label_mapping(records: DataFrame, reference_tables: MarketLists) -> DataFrame:
    """Map each ``column`` and ``label`` pair to its canonical ``listed_name``, if it has one.

    A label in the reference tables maps to itself. Any other maps to the first reference name, in
    sort order, that differs from it only in case, surrounding whitespace or Unicode form. Only
    distinct labels are processed.
    """
    observed_labels = (
        records.select(*LABEL_COLUMNS).distinct().unpivot([], None, "column", "label")
    )
    observed_labels = observed_labels.withColumn("listed", F.lit(False))
    reference_labels = (
        table.select(F.lit(column), column, F.lit(True))
        for column, table in zip(LABEL_COLUMNS, reference_tables, strict=True)
    )
    labels = materialize(
        drop_nulls(reduce(DataFrame.union, reference_labels, observed_labels), "label")
        .groupBy("column", "label")
        .agg(F.bool_or("listed").alias("listed"))
        .withColumn("key", normalize_label("label"))
    )
    canonical_by_key = (
        labels.filter("listed")
        .groupBy("column", "key")
        .agg(F.min("label").alias("first"))
    )
    canonical_name = F.when(F.col("listed"), F.col("label")).otherwise(F.col("first"))
    return lookup_join(labels, canonical_by_key, ["column", "key"], "inner").select(
        "column", "label", canonical_name.alias("listed_name")
    )


def repair_labels(records: DataFrame, reference_tables: MarketLists) -> DataFrame:
    """Deduplicate, canonicalize labels and add per-record ``repaired`` and ``unmatched`` counts."""
    label_mapping = materialize(build_label_mapping(records, reference_tables))
    df = deduplicate_by_id(records).selectExpr("*", "0 AS repaired", "0 AS unmatched")
    canonical_name = F.col("listed_name")
    for column in LABEL_COLUMNS:
        column_mapping = label_mapping.filter(F.col("column") == column).drop("column")
        column_mapping = column_mapping.withColumnRenamed("label", column)
        needs_repair = canonical_name.isNotNull() & (canonical_name != F.col(column))
        updates = {
            column: F.coalesce(canonical_name, column),
            "repaired": F.col("repaired") + needs_repair.cast("int"),
            "unmatched": F.col("unmatched") + canonical_name.isNull().cast("int"),
        }
        df = (
            lookup_join(df, column_mapping, column)
            .withColumns(updates)
            .drop("listed_name")
        )
    return df


@job
def canonical_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the records with canonical labels and report what was repaired."""
    repaired = repair_labels(read_records(spark, data_dir), read_lists(spark, data_dir))
    stored = store(repaired, output_path(spark, output, "repaired_records"))
    return stored.select("record_id", *LABEL_COLUMNS, "repaired", "unmatched")
