"""Test toxicity and language models trained on bounded samples. Texts and insults are synthetic."""

import random
from collections import Counter

import pytest

from coinloom.llm.language import identify_languages, train_dictionaries
from coinloom.llm.sampling import MAX_LABELS, SampleLimits, sample_per_label
from coinloom.llm.toxicity import (
    sample_labelled_examples,
    train_toxicity_model,
    score_toxicity,
)
from coinloom.sources.tables import literal_table
from tests.comparing import plan_of, collect_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_language_text,
    with_clashing_columns,
)

INSULTS = ("blockheaded", "cabbagebrain", "fiddleface")
LANGUAGES = ("aa", "bb", "cc")


def make_comment(seed: int, *insults: str) -> str:
    words = [*generate_language_text("aa", 80, seed).split(), *insults]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def make_examples_df(spark, rows):
    return with_clashing_columns(literal_table(spark, rows, "text string, toxic int"))


@pytest.fixture(scope="module")
def toxicity_of(spark):
    rows = [(make_comment(n), 0) for n in range(300)]
    rows += [
        (make_comment(n, *[INSULTS[n % 3]] * (1 + n % 2)), 1) for n in range(300, 360)
    ]
    rows += [(None, 1), ("", 0), ("unlabelled", None), ("mislabelled", 7)]
    model = train_toxicity_model(make_examples_df(spark, rows))

    def score_texts(texts):
        scored_df = score_toxicity(
            documents(spark, enumerate(texts), clashing=True), model
        )
        return collect_rows(scored_df.select("score", "predicted"))

    return score_texts


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_language_text(lang, 400, n), lang)
        for n in range(10)
        for lang in LANGUAGES
    ]
    rows += [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, generate_language_text("dd", 400, 0), None),
    ]
    return train_dictionaries(documents(spark, rows, clashing=True))


def collect_language_predictions(spark, texts, dictionaries):
    predictions_df = identify_languages(
        documents(spark, enumerate(texts), clashing=True), dictionaries
    )
    assert "Exchange" not in plan_of(predictions_df)
    return collect_rows(predictions_df.select("lang_pred", "rejected", "margin"))


def test_toxicity_model_classifies_unseen_texts(toxicity_of):
    texts = [
        make_comment(n, *[INSULTS[n % 3].upper() + "!"] * (n % 2))
        for n in range(1_000, 1_100)
    ]
    assert [predicted for _, predicted in toxicity_of(texts)] == [0, 1] * 50


def test_toxicity_model_generalizes_to_unseen_misspellings(toxicity_of):
    misspellings = ("bl0ckheaded", "cabbagebrian", "f.i.d.d.l.e.f.a.c.e", "fiddlefaced")
    assert all(
        predicted
        for _, predicted in toxicity_of(
            [make_comment(7, w, w, w) for w in misspellings]
        )
    )


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(toxicity_of):
    text_with_toxic_suffix = (
        generate_language_text("aa", 100_000, 1) + " blockheaded" * 3_000
    )
    *edge_results, (_, predicted) = toxicity_of(
        [*EDGE_CASE_TEXTS, text_with_toxic_suffix]
    )
    assert (
        all(0 <= score < 0.7 for score, _ in edge_results)
        and edge_results[0] == edge_results[1] == edge_results[2]
    )
    assert predicted == 1


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 1 / 2), ([("a", 0), ("b", 0), ("b", 0)], 1 / 4), ([("", 0), ("", 1)], 1 / 2)],
)
def test_degenerate_training_data_yields_constant_score(spark, rows, score):
    model = train_toxicity_model(make_examples_df(spark, rows))
    scored_df = score_toxicity(documents(spark, [(1, "any")]), model)
    assert scored_df.first().score == pytest.approx(score)


def test_labelled_sample_size_is_bounded(spark):
    texts_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "'mine' AS label"
    )
    labels_df = spark.range(9_000).selectExpr(
        "nullif(id, 0) AS doc_id", "int(id < 10) AS toxic"
    )
    examples_df = sample_labelled_examples(
        texts_df, labels_df.union(labels_df), SampleLimits(50, 1_000)
    )
    assert Counter(collect_rows(examples_df.select("toxic"))) == {
        (1,): 9,
        (0,): pytest.approx(200, abs=60),
    }


def test_identifies_language_regardless_of_case_and_length(spark, dictionaries):
    assert tuple(dictionaries) == LANGUAGES
    cases = [
        (lang, generate_language_text(lang, num_words, "new"))
        for lang in LANGUAGES
        for num_words in (8, 90, 50_000)
    ]
    cases += [(lang, text.upper().replace(" ", "!! 7 | ")) for lang, text in cases]
    predictions = collect_language_predictions(
        spark, [text for _, text in cases], dictionaries
    )
    assert [row[:2] for row in predictions] == [(lang, False) for lang, _ in cases]


def test_unknown_languages_and_ties_are_rejected(spark, dictionaries):
    [(language, rejected, _)] = collect_language_predictions(
        spark, [generate_text(300, 0, "абвгдежзик")], dictionaries
    )
    assert language in LANGUAGES and rejected
    identical_dictionaries = {"second": dictionaries["aa"], "first": dictionaries["aa"]}
    assert collect_language_predictions(
        spark, [generate_language_text("aa", 90, 0)], identical_dictionaries
    ) == [("first", True, 0.0)]


def test_single_word_is_rejected_but_keeps_top_prediction(spark):
    language_dictionaries = {
        "aa": b"nothing of the kind " * 9,
        "bb": b"a harbour in the fog " * 9,
    }
    assert collect_language_predictions(spark, ["Harbour"], language_dictionaries) == [
        ("bb", True, 0.0)
    ]


def test_mixed_language_text_has_low_margin(spark, dictionaries):
    texts = [
        generate_language_text("aa", 2_000, "x")
        + " "
        + generate_language_text(lang, 2_000, "y")
        for lang in ("aa", "bb")
    ]
    monolingual_margin, mixed_margin = (
        margin
        for *_, margin in collect_language_predictions(spark, texts, dictionaries)
    )
    assert mixed_margin < monolingual_margin / 10


def test_language_is_undetermined_without_letters_or_dictionaries(spark, dictionaries):
    texts = [None, "", " \n", "12 + 3 😀", "\u0301"]
    assert (
        collect_language_predictions(spark, texts, dictionaries)
        == [("und", True, 0.0)] * 5
    )
    assert set(collect_language_predictions(spark, EDGE_CASE_TEXTS, {})) == {
        ("und", True, 0.0)
    }
    assert all(
        row[0] in LANGUAGES
        for row in collect_language_predictions(
            spark, EDGE_CASE_TEXTS[3:], dictionaries
        )
    )


def test_trains_dictionary_from_single_letter(spark):
    minimal_dictionaries = train_dictionaries(documents(spark, [(1, "a", "aa")]))
    assert (
        collect_language_predictions(spark, ["a"], minimal_dictionaries)[0][0] == "aa"
    )


def test_sample_respects_limits_regardless_of_partitioning(spark):
    rows = [("short", f"{n:05}") for n in range(3_000)] + [
        ("long", f"{n:099}") for n in range(99)
    ]
    rows += [("copied", "again")] * 2_000 + [
        ("huge", "x" * 1_001),
        (None, "a"),
        ("short", None),
    ]
    df = literal_table(spark, rows, "label string, text string")
    limits = SampleLimits(50, 1_000)
    sample = sample_per_label(df, limits, seed=1)
    assert Counter(sample["label"].to_pylist()) == {
        "short": 50,
        "long": 10,
        "copied": 1,
    }
    assert sample.equals(sample_per_label(df.repartition(5), limits, seed=1))
    assert not sample.equals(sample_per_label(df, limits, seed=2))


def test_sampling_raises_on_too_many_labels(spark):
    df = spark.range(MAX_LABELS + 1).selectExpr("id AS label", "'a' AS text")
    with pytest.raises(ValueError, match="labels"):
        sample_per_label(df, SampleLimits(1, 1), seed=0)
