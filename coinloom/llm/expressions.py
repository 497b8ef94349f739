"""Text and array column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinloom.functions import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words, or 0 for null."""
    return F.size(words(text)).cast("bigint")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(values: ColumnOrName, data_type: str = "bigint") -> Column:
    """Sum an array's elements as the given SQL type."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark re-evaluates expressions inside a higher-order function's lambda for every element, and
    may inline named columns there too. Binding the value keeps the cost linear in the text length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    Doubling strides (Hillis and Steele, 1986) takes O(n log n) steps, whereas appending to an
    immutable array would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        strides = F.transform(
            F.sequence(F.lit(0), last_step), lambda step: F.pow(2, step).cast("int")
        )
        return F.aggregate(strides, array, scan_step)

    return let(values, scan)
