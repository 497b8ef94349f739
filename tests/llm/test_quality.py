"""Test text quality signals and per-host boilerplate line removal."""

import random
import re

from coinloom.llm.line_frequency import LineLimits, remove_frequent_lines
from coinloom.llm.text_signals import with_text_signals
from tests.comparing import assert_same_rows, plan_of, collect_rows
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_TEXTS, documents, generate_text


def run_cleaning(spark, rows, *columns, **limits):
    cleaned_df = remove_frequent_lines(
        documents(spark, rows), limits=LineLimits(**limits)
    )
    return collect_rows(cleaned_df.select("doc_id", *columns))


def test_text_signals_match_brute_force(spark):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices("ab#  \n\t", k=rng.randint(1, 300))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        generate_text(20_000, 1) + " " + generate_text(15_000, 1),
    ]
    signals_df = with_text_signals(documents(spark, enumerate(texts), clashing=True))
    expected = [
        (n, *brute_force.text_signals(text).values()) for n, text in enumerate(texts)
    ]
    assert (
        collect_rows(signals_df.select("doc_id", *brute_force.text_signals("")))
        == expected
    )
    assert "Exchange" not in plan_of(signals_df)


def test_word_count_and_repetition_thresholds_are_inclusive(spark):
    phrase = generate_text(13, "phrase")
    texts = [
        generate_text(49, 0),
        generate_text(50, 0),
        *(f"{phrase} {generate_text(n, 0)} {phrase}" for n in (26, 25)),
    ]
    flags_df = with_text_signals(documents(spark, enumerate(texts))).select(
        "base_failed"
    )
    assert collect_rows(flags_df) == [(True,), (False,), (False,), (True,)]


def test_line_is_removed_only_from_hosts_where_it_is_frequent(any_scale):
    footers = ["Page 1 of 9", "PAGE  22 of 3 ", "\tpage 4\tof 5\r", "page 0 of 0"]
    frequent = [
        (n, f"{generate_text(30, n)}\n\n{footer}", None, "busy")
        for n, footer in enumerate(footers)
    ]
    infrequent = [(n + 10, text, None, "calm") for n, text, *_ in frequent[:3]]
    expected = [(n, generate_text(30, n) + "\n", 1, False) for n in range(4)]
    expected += [(n, text, 0, False) for n, text, *_ in infrequent]
    actual = run_cleaning(
        any_scale, frequent + infrequent, "clean_text", "removed_lines", "depleted"
    )
    assert_same_rows(actual, expected)


def test_frequency_threshold_is_capped_fraction_of_host_documents(spark):
    rows = [
        (n, generate_text(9, n) + "\nmenu" * (n < 10) + "\nhome" * (n < 11))
        for n in range(100)
    ]
    assert (
        sum(n for _, n in run_cleaning(spark, rows, "removed_lines", max_share=0.1))
        == 11
    )
    capped = run_cleaning(spark, rows, "removed_lines", max_share=0.1, max_documents=9)
    assert sum(n for _, n in capped) == 21


def test_duplicate_lines_and_rows_count_as_one_document(spark):
    rows = [(1, "again\n" * 9)] * 9
    assert run_cleaning(spark, rows, "removed_lines") == [(1, 0)] * 9


def test_depleted_flag_depends_on_removed_fraction_and_remaining_length(any_scale):
    banner = "b" * 120
    bodies = {1: "x" * 119, 2: "y" * 118, 3: "z" * 500}
    rows = [(n, f"{banner}\n{text}") for n, text in bodies.items()]
    rows += [(3, banner), (None, f"{banner}\n{'n' * 200}"), (5, "s" * 99), (6, None)]
    expected = [(1, 120, False), (2, 120, True), (3, 120, False), (3, 120, True)]
    expected += [(None, 120, False), (5, 0, True), (6, 0, True)]
    assert_same_rows(
        run_cleaning(any_scale, rows, "removed_chars", "depleted"), expected
    )


def test_preserves_edge_case_texts_and_extra_columns(large_scale):
    cleaned_df = remove_frequent_lines(
        documents(large_scale, enumerate(EDGE_CASE_TEXTS), clashing=True)
    )
    expected = [
        (n, text or "", "mine", "mine", "mine")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    actual_df = cleaned_df.select("doc_id", "clean_text", "_salt", "row", "`odd.name`")
    assert sorted(collect_rows(actual_df)) == expected


def test_depleted_flag_is_computed_without_shuffling_text(large_scale, sample_dir):
    cleaned_df = remove_frequent_lines(
        large_scale.read.parquet(f"{sample_dir}/documents.parquet")
    )
    exchanges = re.findall(
        r"\) Exchange\n(.*)", plan_of(cleaned_df.select("doc_id", "depleted"))
    )
    assert exchanges and not any("text" in columns for columns in exchanges)
