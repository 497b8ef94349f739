"""Detect and mask credentials using known regex patterns and high-entropy string detection.

All logic is a single column expression over the text, so a scan needs no shuffle or Python UDF.
"""

import codecs
import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.llm.expressions import let, empty_if_null, prefix_scan


class SecretPattern(NamedTuple):
    """A match of ``pattern`` is a secret if its ``group`` has ``min_length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """A run of ``alphabet`` characters is a secret if any ``window`` has entropy >= ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.4),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.7
    ),
)

_IDENTIFIER_PATTERN = r"(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)?+[0-9]*+"
# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    rf"^{_IDENTIFIER_PATTERN}(?:[-_/+]{_IDENTIFIER_PATTERN})*+$",  # words, numbers, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # documentation placeholders
)

MASK = "[REDACTED]"

# Fixed-point unit for sums of count * log2(count), which avoids floating-point drift.
_BIT_UNIT = 2.0**-32


def scan_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start`` and ``end`` (0-based code point offsets).

    Each pattern yields its full, non-overlapping matches from left to right. Each character class
    yields every maximal run containing a high-entropy window, unless an ``allow_list`` regex is
    found in the run. The allow list never suppresses ``patterns``. Spans of different kinds may
    overlap. They are sorted by start offset, then by rule order. Null or empty text has no spans.
    """
    text = empty_if_null("text")
    spans_by_kind = [
        *(_find_pattern_spans(text, rule) for rule in patterns),
        *(
            _find_high_entropy_spans(text, char_class, allow_list)
            for char_class in char_classes
        ),
    ]
    sorted_spans = F.sort_array(
        F.concat(*map(_tag_spans_with_rank, spans_by_kind, range(len(spans_by_kind))))
    )
    kinds = F.lit([rule.kind for rule in (*patterns, *char_classes)])

    def label_span(span: Column) -> Column:
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return F.struct(kinds[span["rank"]].alias("kind"), start, end)

    return documents.withColumn("secrets", F.transform(sorted_spans, label_span))


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each group of overlapping or adjacent spans with one mask. Null text stays null."""

    def apply_mask(secret_spans: Column, utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 has a fixed four bytes per code point, so slicing needs no scan from the start.
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        def extract_gap(start: Column, end: Column) -> Column:
            return (
                F.when(start.isNull(), slice_text(F.lit(0), end))
                .when(
                    end.isNull(),
                    slice_text(start, (F.length(utf32_bytes) / 4).cast("int")),
                )
                .when(start < end, slice_text(start, end))
            )

        gap_starts = F.array_prepend(
            prefix_scan(secret_spans["end"], F.greatest), F.lit(None).cast("int")
        )
        return F.array_join(
            F.zip_with(gap_starts, secret_spans["start"], extract_gap), mask
        )

    def mask_if_needed(secret_spans: Column) -> Column:
        masked_text = let(
            F.encode(text, "UTF-32"),
            lambda utf32_bytes: apply_mask(secret_spans, utf32_bytes),
        )
        return F.when(F.size(secret_spans) > 0, masked_text).otherwise(text)

    return let(spans, mask_if_needed)


def max_window_entropy(
    run: Column, alphabet: str, window_size: int, enough: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits, over full windows of a run of ``alphabet``.

    A window's entropy is ``log2(window_size) - mass / window_size``, where ``mass`` is the sum of
    ``count * log2(count)`` over its characters. Sliding the window changes only the counts of the
    entering and leaving characters, so ``mass`` is updated incrementally. The scan short-circuits
    once the entropy reaches ``enough``.
    """
    mass_by_count = [
        round(count * math.log2(count or 1) / _BIT_UNIT)
        for count in range(window_size + 1)
    ]
    mass_deltas = F.lit(list(map(operator.sub, mass_by_count[1:], mass_by_count))).cast(
        "array<bigint>"
    )

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def to_entropy(mass: Column) -> Column:
        return math.log2(window_size) - mass * _BIT_UNIT / window_size

    def find_min_mass(codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            entering = codes[index]
            leaving = F.get(codes, index - window_size)
            counts = acc["counts"]
            removed_mass = F.coalesce(mass_deltas[counts[leaving] - 1], F.lit(0))
            delta = F.when(entering == leaving, 0).otherwise(
                mass_deltas[counts[entering]] - removed_mass
            )
            mass = acc["mass"] + delta

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == entering).cast("int")
                    - code.eqNullSafe(leaving).cast("int")
                )

            min_mass = F.least(acc["least"], F.when(index >= window_size - 1, mass))
            next_state = make_state(F.transform(counts, update_count), mass, min_mass)
            return F.when(to_entropy(acc["least"]) >= enough, acc).otherwise(next_state)

        zero = F.lit(0).cast("bigint")
        null_mass = F.lit(None).cast("bigint")
        initial_state = make_state(
            F.array_repeat(F.lit(0), len(alphabet)), zero, null_mass
        )
        return F.aggregate(
            F.transform(codes, lambda _, index: index), initial_state, slide_window
        )["least"]

    characters = F.regexp_extract_all(run, F.lit("."), 0)
    codes = F.transform(
        characters, lambda character: F.position(character, F.lit(alphabet)) - 1
    )
    return to_entropy(let(codes, find_min_mass))


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_length
        )

    return _find_spans(text, rule.pattern, meets_min_length)


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    _, alphabet, window_size, min_bits = char_class

    def is_secret(run: Column) -> Column:
        condition = (
            max_window_entropy(run, alphabet, window_size, enough=min_bits) >= min_bits
        )
        for pattern in allow_list:
            condition = ~run.rlike(pattern) & condition
        return condition

    return _find_spans(text, f"[{re.escape(alphabet)}]{{{window_size},}}", is_secret)


def _find_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans of matches that satisfy ``predicate``, using cumulative gap and match lengths."""

    def to_span(match: Column, end: Column) -> Column:
        span = F.struct((end - F.length(match)).alias("start"), end.alias("end"))
        return F.when(predicate(match), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_scan(segment_lengths, operator.add), to_span)
        accepted_spans = F.filter(spans, lambda span: span.isNotNull())
        return F.when(F.size(matches) > 0, accepted_spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _tag_spans_with_rank(spans: Column, rank: int) -> Column:
    def add_rank(span: Column) -> Column:
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return F.struct(start, F.lit(rank).alias("rank"), end)

    return F.transform(spans, add_rank)
