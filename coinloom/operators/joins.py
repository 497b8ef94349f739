"""Skew-resistant joins.

The smaller side is broadcast if its estimated size is within the limit. Otherwise both sides are
shuffled, and hot keys are salted to spread them across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from coinloom.functions.numbers import zero_if_null
from coinloom.session import get_shuffle_partitions
from coinloom.sources.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.coinloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_NESTED = (ArrayType, MapType, StructType, VariantType)
_ROW_OVERHEAD_BYTES = 32
_SLOT_BYTES = 8
_HOT_KEY_SAMPLE_FRACTION = 0.01


def fits_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` fits the broadcast limit by sizing its values; file sizes are unreliable."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    if limit < 0:
        return False
    row_bytes = _ROW_OVERHEAD_BYTES + _value_bytes(F.struct("*"), df.schema)
    return df.agg(zero_if_null(F.sum(row_bytes))).first()[0] <= limit


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes. Only variable-width values need to be read."""
    if isinstance(data_type, StructType):
        return sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return _SLOT_BYTES * (2 + zero_if_null(F.array_size(value)).cast("bigint"))
    if isinstance(data_type, _NESTED):
        return _value_bytes(value.cast("string"), StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return _SLOT_BYTES + zero_if_null(F.octet_length(value)).cast("bigint")
    return F.lit(_SLOT_BYTES)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per join key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``, and ``where`` is an additional join
    condition. The size check may scan ``lookup_df`` an extra time, so materialize it first if it
    is expensive to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return join_on(
            fact_df,
            F.broadcast(lookup_df),
            keys,
            how,
            where=where,
            nulls_match=nulls_match,
        )
    if fact_df.isStreaming:
        return join_on(
            fact_df, lookup_df, keys, how, where=where, nulls_match=nulls_match
        )
    return salted_lookup_join(
        fact_df, lookup_df, keys, how, where=where, nulls_match=nulls_match
    )


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Like ``lookup_join``, but always shuffle. Use when the lookup grows with the fact table."""
    fact_df, lookup_df = _salt_hot_keys(fact_df, lookup_df, keys, "_salt")
    joined = join_on(
        fact_df, lookup_df, [*keys, "_salt"], how, where=where, nulls_match=nulls_match
    )
    return joined.drop("_salt")


def skew_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], where: Column
) -> DataFrame:
    """Inner join two DataFrames that may both have hot keys."""
    if fits_broadcast(small_df):
        return join_on(large_df, F.broadcast(small_df), keys, "inner", where=where)
    large_df, small_df = _salt_hot_keys(large_df, small_df, keys, "_large_salt")
    small_df, large_df = _salt_hot_keys(small_df, large_df, keys, "_small_salt")
    salt_cols = ["_large_salt", "_small_salt"]
    return join_on(large_df, small_df, [*keys, *salt_cols], "inner", where=where).drop(
        *salt_cols
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, optionally null-safe, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _salt_hot_keys(
    skewed_df: DataFrame, replicated_df: DataFrame, keys: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in ``skewed_df`` and replicate matching ``replicated_df`` rows for each salt.

    A key is hot if it would fill more than half of an average shuffle partition. The number of hot
    keys is therefore under twice the partition count, so they can always be broadcast. Sampling
    only affects partitioning; every row is still joined.
    """
    num_partitions = get_shuffle_partitions(skewed_df.sparkSession)
    key_counts = (
        skewed_df.select(*keys)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .count()
    )
    key_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        *keys, F.ceil(2 * num_partitions * key_fraction).cast("int").alias("_pieces")
    )
    hot_keys = F.broadcast(materialize(salt_counts.filter(F.col("_pieces") > 1)))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return join_on(df, hot_keys, keys, "left", nulls_match=True).fillna(
            {"_pieces": 1}
        )

    skewed_df = with_salt_count(skewed_df).withColumn(
        salt_col, F.pmod(_deterministic_salt(skewed_df), F.col("_pieces"))
    )
    replicated_df = with_salt_count(replicated_df).withColumn(
        salt_col, F.expr("explode(sequence(0, _pieces - 1))")
    )
    return skewed_df.drop("_pieces"), replicated_df.drop("_pieces")


def _deterministic_salt(df: DataFrame) -> Column:
    """Build a per-row salt that, unlike a random one, is stable across task retries.

    Hashing the non-nested columns spreads rows within a partition, and adding the partition ID
    spreads identical rows from different partitions.
    """
    scalar_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, _NESTED)
    ]
    quoted_cols = ("`" + name.replace("`", "``") + "`" for name in scalar_cols)
    return F.hash(F.lit(0), *quoted_cols).cast("bigint") + F.spark_partition_id()
