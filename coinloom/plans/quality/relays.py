"""Find duplicate records that were relayed under new ids and inflate counts and volumes.

Two records of a coin are linked if they are close in time and match on one of the signatures
below. Pairwise links are never enumerated: records with the same signature are sessionized, each
record gets an edge to its session's minimum id, and connected components merge the sessions that
share a record.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_positive
from coinloom.functions.times import minutes
from coinloom.operators.components import connected_components
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import drop_nulls
from coinloom.operators.sessions import sessionize_buckets, with_time_bucket
from coinloom.registry import job
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

SIGNATURES = (
    ("price_usd", "volume_usd"),
    ("hash_rate_ths", "blockchain_fees_usd", "energy_consumption_kw"),
)

_VALUE_COLUMNS = [f"value_{index}" for index in range(max(map(len, SIGNATURES)))]
_SIGNATURE_KEYS = ["crypto_type", "kind", *_VALUE_COLUMNS]


def find_relayed_groups(records: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Return each linked record with the minimum id and the size of its duplicate group."""
    members = materialize(
        connected_components(_build_chain_edges(records, within_minutes))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    joined = lookup_join(members, groups, "component", "inner")
    return joined.select(F.col("node").alias("record_id"), "group_id", "group_size")


def _build_chain_edges(records: DataFrame, within_minutes: int) -> DataFrame:
    """Build an edge from each record ``a`` in a session to the session's minimum id ``b``."""
    candidates = materialize(
        _filter_link_candidates(_explode_signatures(records), within_minutes)
    )
    min_id = F.min("lowest").over(Window.partitionBy(*_SIGNATURE_KEYS, "session"))
    sessions = sessionize_buckets(
        candidates, _SIGNATURE_KEYS, within_minutes, F.min("record_id").alias("lowest")
    )
    sessions = materialize(
        sessions.select(*_SIGNATURE_KEYS, "bucket", min_id.alias("b"))
    )
    joined = lookup_join(
        with_time_bucket(candidates, within_minutes),
        sessions,
        [*_SIGNATURE_KEYS, "bucket"],
        "inner",
    )
    return materialize(
        joined.select(F.col("record_id").alias("a"), "b").filter("a != b")
    )


def _explode_signatures(records: DataFrame) -> DataFrame:
    """Explode each record into one row per usable signature."""
    signatures = F.array(
        *(
            _build_signature(index, measures)
            for index, measures in enumerate(SIGNATURES)
        )
    )
    return (
        drop_nulls(records, "crypto_type", "timestamp")
        .select("record_id", "crypto_type", "timestamp", F.inline(signatures))
        .filter("usable")
        .drop("usable")
    )


def _filter_link_candidates(signatures: DataFrame, within_minutes: int) -> DataFrame:
    """Prune the many signatures that cannot be linked, shuffling only a hash of each.

    Linked records either fall on the same date or are both close to midnight.
    """
    timestamp = F.col("timestamp")
    tolerance = minutes(within_minutes)
    hashed = signatures.withColumn(
        "hash", F.xxhash64(*_SIGNATURE_KEYS, F.to_date(timestamp))
    )
    is_shared = (F.min("record_id") < F.max("record_id")).alias("is_shared")
    shared_hashes = materialize(
        hashed.groupBy("hash").agg(is_shared).filter("is_shared")
    )
    is_near_midnight = F.to_date(timestamp - tolerance) != F.to_date(
        timestamp + tolerance
    )
    candidates = lookup_join(hashed, shared_hashes, "hash").filter(
        F.col("is_shared") | is_near_midnight
    )
    return candidates.select(*signatures.columns).distinct()


def _build_signature(signature_index: int, measures: tuple[str, ...]) -> Column:
    padded = [
        *map(F.col, measures),
        *[F.lit(0.0)] * (len(_VALUE_COLUMNS) - len(measures)),
    ]
    return F.struct(
        F.lit(signature_index).alias("kind"),
        reduce(and_, map(is_positive, measures)).alias("usable"),
        *(
            value.alias(name)
            for value, name in zip(padded, _VALUE_COLUMNS, strict=True)
        ),
    )


@job
def relayed_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the records that are duplicates of one another under different ids."""
    return find_relayed_groups(read_records(spark, data_dir))
