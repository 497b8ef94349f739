"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
materialized as Parquet in the shared directory, so executor loss never recomputes a completed
stage. All stages but the last return the five ``documents`` columns and drop any others. Empty
input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.llm.duplicates import drop_near_duplicates
from coinloom.llm.expressions import word_count
from coinloom.llm.mixing import mix_sources, repeat_documents
from coinloom.llm.recipe import (
    DOCUMENT_COLUMNS,
    build_packing_manifest,
    read_corpus_table,
    stepped_weights,
    with_languages,
)
from coinloom.llm.secret_scan import mask_spans, scan_secrets
from coinloom.session import build_session
from coinloom.sources.workspace import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose language cannot be identified, including any with no letters.

    The classifier is trained on the input's ``lang`` labels. Documents with a null ``lang`` are
    excluded from training but still classified. The ``lang`` column is not modified.
    """
    return with_languages(docs).filter("NOT rejected").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID per group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. Rows without secrets pass through unchanged."""
    masked_df = scan_secrets(docs).withColumn(
        "text", mask_spans(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights cycling through 1, 2, 3, ordering the null source last.

    Each document appears zero to three times, and repeated rows share the same ID. Documents with
    no words are dropped.
    """
    mixture = mix_sources(
        docs,
        stepped_weights,
        size=word_count("text"),
        sources=F.array("source"),
        identity=F.xxhash64("doc_id", "text"),
    )
    return repeat_documents(mixture.documents).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including repeated rows, into 4,096-token sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified),
    ("ngram_jaccard_join", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
