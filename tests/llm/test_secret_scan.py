"""Test secret detection and masking. All credentials in this module are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F

from coinloom.llm.secret_scan import (
    ALLOW_LIST,
    MASK,
    mask_spans,
    max_window_entropy,
    scan_secrets,
)
from tests.comparing import plan_of, collect_rows
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_TEXTS, documents

RANDOM_KEY = "q7Zp2LxV9mKc4TfB8nRw1YhD"
FRAGMENTS = (
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "secret",
        "=",
        " = ",
        ":",
        '"',
        "'",
    ),
    *(
        "AKIA",
        "AKIAQRST",
        "MNOP5678WX",
        "deadbeef",
        "0123456",
        "😀",
        " ",
        "\n",
        ".",
        RANDOM_KEY,
    ),
)


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(count)]


def find_secret_spans(spark, texts, **options) -> list[list[tuple]]:
    scanned_df = scan_secrets(
        documents(spark, enumerate(texts), clashing=True), **options
    )
    return [
        list(map(tuple, row.secrets)) for row in scanned_df.select("secrets").collect()
    ]


def test_pattern_spans_match_reference_regexes(spark):
    overlap_text = "token=secret = abcdefghijklmnop"
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(500),
        overlap_text,
        "é 0123456789abcdef" * 20_000,
    ]
    expected = list(map(brute_force.shaped_secrets, texts))
    assert {kind for spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = find_secret_spans(spark, texts)
    assert [
        [span for span in spans if "entropy" not in span[0]] for spans in actual
    ] == expected


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=n))
        for n in range(1, 120)
    ]
    entropy_df = documents(spark, enumerate(texts)).select(
        max_window_entropy(F.col("text"), "abcdefgh", 10)
    )
    expected = [brute_force.peak_entropy(text, 10) for text in texts]
    assert [entropy for (entropy,) in collect_rows(entropy_df)] == pytest.approx(
        expected, abs=1e-8
    )


@pytest.mark.parametrize(
    ("kind", "alphabet"),
    [
        ("entropy_hex", "0123456789ABCDEF"),
        ("entropy_base32", string.ascii_uppercase + "234567"),
        ("entropy_base64", string.ascii_letters + string.digits + "+/"),
    ],
)
def test_detects_high_entropy_keys_without_keywords(spark, kind, alphabet):
    rng = random.Random(3)
    texts = [f"é {''.join(rng.choices(alphabet, k=40))}." for _ in range(200)]
    assert (
        sum((kind, 2, 42) in spans for spans in find_secret_spans(spark, texts)) >= 198
    )


def test_sliding_window_detects_key_inside_low_entropy_padding(spark):
    padded = "A" * 300 + RANDOM_KEY + "A" * 300
    assert find_secret_spans(spark, [padded, "A1" * 300]) == [
        [("entropy_base64", 0, 624)],
        [],
    ]


def test_very_long_match_is_reported_as_single_span(spark):
    assert find_secret_spans(spark, [RANDOM_KEY * 50_000]) == [
        [("entropy_base64", 0, 1_200_000)]
    ]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    false_positives = [
        "thequickbrownfoxjumpsoverlazydogs",
        "org/docs/2024/quick_JumpingWizardBoxes",
        "3f2b8c1e-9a7d-4e65-b0c4-d81f5a29e763",
        f"sha256-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    assert not any(find_secret_spans(spark, false_positives))
    assert all(find_secret_spans(spark, false_positives, allow_list=[]))
    allow_list = [*ALLOW_LIST, RANDOM_KEY]
    assert find_secret_spans(spark, [f"token={RANDOM_KEY}"], allow_list=allow_list) == [
        [("assign", 0, 30)]
    ]


def test_masking_replaces_exactly_the_detected_spans(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(300),
        f"\ufeff{RANDOM_KEY}\ufeff",
        RANDOM_KEY,
    ]
    scanned_df = scan_secrets(documents(spark, enumerate(texts)))
    masked_df = scanned_df.select(
        "text", "secrets", mask_spans(F.col("text"), F.col("secrets"))
    )
    for text, spans, masked_text in collect_rows(masked_df):
        secret_positions = {
            pos for span in spans for pos in range(span["start"], span["end"])
        }
        expected_parts = (
            (
                MASK * (pos - 1 not in secret_positions)
                if pos in secret_positions
                else char
            )
            for pos, char in enumerate(text or "")
        )
        assert masked_text == (text and "".join(expected_parts))


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = plan_of(scan_secrets(spark.read.parquet(f"{sample_dir}/documents.parquet")))
    assert "Exchange" not in plan and "Python" not in plan
