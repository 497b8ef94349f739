"""Seeded random draws derived deterministically from each row's id.

``rand(seed)`` depends on the partitioning. Hashing the id gives the same value regardless of which
task computes a row or how often that task is retried.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinloom.functions import ColumnOrName, as_column
from coinloom.functions.times import timestamp_ntz_literal

DEFAULT_SEED = 42


@dataclass(frozen=True)
class HashRandomGenerator:
    """Generator of independent named streams with 60 random bits per ``record_id``.

    With ``portable`` the bits come from MD5, which is slower than xxHash but lets any SQL engine
    reproduce the rows.
    """

    seed: int = DEFAULT_SEED
    portable: bool = False

    def bits(self, stream: str) -> Column:
        """Return a non-negative random integer for each row."""
        record_id = F.col("record_id").cast("bigint")
        if self.portable:
            digest = F.md5(F.concat(F.lit(f"{self.seed}:{stream}:"), record_id))
            return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed}:{stream}"), record_id), 4
        )


def uniform_hash(seed: int, *key_cols: ColumnOrName) -> Column:
    """Hash the key columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)


def draw_choice(bits: Column, values: Sequence) -> Column:
    """Draw one of the values with equal probability."""
    return F.get(F.lit(list(values)), (bits % len(values)).cast("int"))


def draw_fraction(bits: Column) -> Column:
    """Draw a uniform value from the open interval (0, 1)."""
    return (bits % 2**52 + 0.5) / 2.0**52


def draw_normal(rng: HashRandomGenerator, stream: str) -> Column:
    """Draw a standard normal value using the Box-Muller transform (1958)."""
    radius, angle = (
        draw_fraction(rng.bits(f"{stream}:{part}")) for part in ("radius", "angle")
    )
    return F.sqrt(-2 * F.log(radius)) * F.cos(math.tau * angle)


def draw_minute(bits: Column, start: datetime, end: datetime) -> Column:
    """Draw a timestamp from ``start`` to ``end`` inclusive, at minute granularity."""
    span_minutes = (end - start) // timedelta(minutes=1)
    return F.timestamp_add(
        "MINUTE", bits % (span_minutes + 1), timestamp_ntz_literal(start)
    )


def draw_uniform(
    bits: Column, low: Column | float, high: Column | float, decimals: int
) -> Column:
    """Draw a uniform value from ``low`` to ``high``, rounded to ``decimals`` places."""
    return (
        _draw_integer(
            bits, _to_fixed_point(low, decimals), _to_fixed_point(high, decimals)
        )
        / 10**decimals
    )


def draw_scaled(
    bits: Column, base: ColumnOrName, low: float, high: float, decimals: int
) -> Column:
    """Multiply ``base``, which has ``decimals`` places, by a uniform factor and round to match."""
    factor_decimals = 4
    factor = _draw_integer(
        bits,
        _to_fixed_point(low, factor_decimals),
        _to_fixed_point(high, factor_decimals),
    )
    product = F.rint(as_column(base) * 10**decimals) * factor / 10**factor_decimals
    return F.floor(product + 0.5) / 10**decimals


def _to_fixed_point(value: Column | float, decimals: int) -> Column:
    return F.rint(F.lit(value) * 10.0**decimals).cast("bigint")


def _draw_integer(bits: Column, low: Column, high: Column) -> Column:
    """Draw an integer in [``low``, ``high``]; endpoints get half weight, as in a rounded draw."""
    half_steps = bits % F.greatest(2 * (high - low), F.lit(1))
    return low + F.shiftright(half_steps + 1, 1)
