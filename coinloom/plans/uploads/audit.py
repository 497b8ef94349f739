"""Audit uploaded files for column mismatches, malformed lines and duplicate uploads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import accumulate, sum_before
from coinloom.plans.uploads.lines import extract_file_headers, is_header, with_fields
from coinloom.registry import job
from coinloom.schema import RECORD_COLUMNS
from coinloom.sources.tables import read_table
from coinloom.sources.workspace import materialize

_HEX_DIGITS_PER_WORD = 15
_FINGERPRINT_WORDS = 4


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one audit row per file. ``copy_of`` is the first earlier file with identical lines."""
    headers = extract_file_headers(lines)
    expected_columns = F.lit(list(RECORD_COLUMNS))
    unknown_columns = F.filter(
        "names", lambda name: ~F.array_contains(expected_columns, name)
    )
    header_stats = headers.select(
        "file_id",
        F.size(F.array_except(expected_columns, "names")).alias("missing_columns"),
        F.size(unknown_columns).alias("unknown_columns"),
    )
    is_data = ~is_header()
    format_error = F.col("shape_fault")
    line_counts = (
        with_fields(lines, headers)
        .groupBy("file_id")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & (format_error == "empty")).alias("empty_lines"),
            F.count_if(is_data & (format_error != "empty")).alias("misshapen_lines"),
        )
    )
    return line_counts.join(header_stats, "file_id").join(
        _find_duplicate_files(lines, headers), "file_id"
    )


def _find_duplicate_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find duplicates by a 240-bit fingerprint, so no task has to process an entire file.

    Each line is hashed with its position, and the hashes are XORed, which is order-independent.
    """
    digest = F.sha2(F.concat_ws(":", "place", "line_text"), 256)
    fingerprints = materialize(
        _with_line_positions(lines, headers)
        .select("file_id", digest.alias("digest"))
        .groupBy("file_id")
        .agg(
            F.array(*map(_xor_hash_word, range(_FINGERPRINT_WORDS))).alias(
                "fingerprint"
            )
        )
    )
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("file_id").alias("original")
    )
    return lookup_join(fingerprints, originals, "fingerprint", "inner").select(
        "file_id", F.nullif("original", "file_id").alias("copy_of")
    )


def _xor_hash_word(index: int) -> Column:
    hex_digits = F.substring(
        "digest", index * _HEX_DIGITS_PER_WORD + 1, _HEX_DIGITS_PER_WORD
    )
    return F.bit_xor(F.conv(hex_digits, 16, 10).cast("bigint"))


def _with_line_positions(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the zero-based line position ``place``, sorting only files with gaps in ``line_no``."""
    is_contiguous = F.try_subtract("last_no", "header_no").eqNullSafe(
        F.col("line_count") - 1
    )
    contiguous_files = headers.filter(is_contiguous).select("file_id", "header_no")
    contiguous_lines = lookup_join(lines, contiguous_files, "file_id", "inner")
    indexed_df = contiguous_lines.select(
        *lines.columns, (F.col("line_no") - F.col("header_no")).alias("place")
    )
    gapped_files = headers.filter(~is_contiguous).select("file_id")
    if gapped_files.isEmpty():
        return indexed_df
    gapped_lines = lookup_join(lines, gapped_files, "file_id", "semi")
    return indexed_df.union(
        accumulate(gapped_lines, ["file_id"], ["line_no"], place=sum_before(F.lit(1)))
    )


@job
def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit uploads for missing or unknown columns, malformed lines and duplicate files."""
    return audit_files(read_table(spark, data_dir, "landing_lines"))
