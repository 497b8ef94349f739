"""Table readers, folds, weights and checksums shared by the corpus jobs and the pipeline."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.llm.language import identify_languages, train_dictionaries
from coinloom.llm.packing import chunk_documents, pack_chunks
from coinloom.llm.quotas import Source
from coinloom.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` is in the test fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def with_languages(documents: DataFrame) -> DataFrame:
    """Predict the language of all documents, training on the three quarters not ``held_out``."""
    split_df = documents.withColumn("held_out", held_out(folds=4, fold=2))
    return identify_languages(
        split_df, train_dictionaries(split_df.filter("NOT held_out"))
    )


def stepped_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign weights to the sources in order, cycling through 1, 2, 3."""
    return dict(zip(sources, cycle((1, 2, 3))))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the placement of each document chunk, with its token ids replaced by a checksum."""
    chunks = chunk_documents(documents)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
