"""Test tokenization and the token length histogram."""

import math
import os
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coinloom.llm import batches
from coinloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from coinloom.llm.tokenizing import DEFAULT_TOKENIZER, Encoder, token_ids
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)))
    )


def as_list(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    ids_col = token_ids(spark, "text", str(Path(os.environ["TOKENIZER_DIR"], name)))
    actual = collect_rows(documents(spark, enumerate(EDGE_CASE_TEXTS)).select(ids_col))
    assert [as_list(ids) for (ids,) in actual] == [
        brute_force.encode(t, name) for t in EDGE_CASE_TEXTS
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.sampled_from(" \n\x01'sA.\u0301") | st.characters(codec="utf-8"))
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(as_list, actual)) == list(map(brute_force.encode, texts))


def test_encoding_matches_reference_with_mixed_case_and_punctuation(encoder):
    fragments = [
        "",
        "It",
        "'S",
        "É",
        "İ",
        ".",
        "?!",
        "7",
        "<|ENDOFTEXT|>",
        "<|endoftext|>",
    ]
    words = list(map("".join, product(fragments, repeat=4)))
    words += [
        f"a{chr(first)}{chr(second)}" for first in range(256) for second in range(128)
    ]
    actual = encoder.encode(pa.array(words)).to_pylist()
    assert list(map(as_list, actual)) == list(map(brute_force.encode, words))


def test_chunk_size_is_bounded_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 100)
    texts = [*(generate_text(n % 9, n) for n in range(50)), *EDGE_CASE_TEXTS]
    actual = []
    for chunk in batches.chunks([pa.array(texts)]):
        assert sum(map(len, chunk[1:].to_pylist())) < 100
        words = batches.split_words(chunk)
        actual += np.split(
            words.distinct.take(words.codes).to_numpy(False), words.bounds[1:-1]
        )
    assert list(map(list, actual)) == list(map(brute_force.words, texts))


def test_histogram_statistics_match_per_document_lengths(any_scale):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n % 40, n % 90) for n in range(200))]
    lengths = np.sort([len(brute_force.encode(text)) for text in texts])
    df = documents(any_scale, [(None, text) for text in texts], clashing=True)
    histogram_df = length_histogram(df)

    def compute_truncation(limit):
        return (
            int(limit),
            int((lengths > limit).sum()),
            int(lengths.clip(max=limit).sum()),
        )

    totals = len(texts), int(lengths.sum())
    expected = [
        (*compute_truncation(n), float((lengths <= n).mean()), *totals)
        for n in set(lengths)
    ]
    columns = ["longer_documents", "truncated_tokens", "quantile"]
    columns += ["total_documents", "total_tokens"]
    assert_same_rows(collect_rows(histogram_df.select("length", *columns)), expected)

    limits = [0, 1, 17, 4_096, 10**9]
    assert collect_rows(truncated_totals(histogram_df, limits)) == list(
        map(compute_truncation, limits)
    )
    probabilities = [0.0, 0.07, 0.5, 0.99, 1.0]
    quantiles = [
        (p, lengths[max(math.ceil(p * len(texts)), 1) - 1]) for p in probabilities
    ]
    assert collect_rows(length_quantiles(histogram_df, probabilities)) == quantiles


def test_empty_corpus_has_zero_tokens_and_null_quantiles(spark):
    histogram_df = length_histogram(documents(spark, []))
    assert collect_rows(truncated_totals(histogram_df, [8])) == [(8, 0, 0)]
    assert collect_rows(length_quantiles(histogram_df, [0.5])) == [(0.5, None)]
