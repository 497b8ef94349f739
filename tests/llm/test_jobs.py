"""Test the corpus jobs and pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coinloom.llm import jobs
from coinloom.llm.__main__ import JOBS, main
from coinloom.llm.recipe import DOCUMENT_COLUMNS
from coinloom.registry import get_reference_sql
from coinloom.sources.workspace import materialize
from tests.comparing import assert_same_rows, assert_same_table, collect_rows, to_pandas
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_TEXTS, documents, generate_language_text
from tests.llm.test_packing import assert_contiguous

TABLES = ("documents", "labels", "pages", "embeddings")
JOBS_WITH_SQL = (
    "quality_verdicts",
    "url_verdicts",
    "nearest_vectors",
    "near_duplicates",
)
JOBS_WITHOUT_SQL = (
    "secret_findings",
    "token_lengths",
    "packed_pieces",
    "toxicity_scores",
    "document_languages",
    "source_mix",
)
STAGES = dict(corpus_pipeline.STAGES)


def index_by_doc_id(table) -> pd.DataFrame:
    return to_pandas(table).set_index("doc_id").sort_index()


def assign_folds(doc_ids, num_folds: int) -> np.ndarray:
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in doc_ids]
    )


@pytest.fixture(scope="module")
def corpus(sample_dir) -> pd.DataFrame:
    return index_by_doc_id(pq.read_table(f"{sample_dir}/documents.parquet"))


@pytest.fixture(scope="module")
def empty_corpus_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, spark, sample_dir, concurrently):
    actual = concurrently(lambda name: getattr(jobs, name)(spark, sample_dir).toArrow())
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            get_reference_sql(getattr(jobs, name))
        ).to_arrow_table()
    assert len(expected) > 0
    assert_same_table(actual, expected)


@pytest.mark.parametrize("name", [*JOBS_WITH_SQL, *JOBS_WITHOUT_SQL, "pipeline"])
def test_empty_input_returns_empty_result(name, spark, empty_corpus_dir, concurrently):
    def run_job(name):
        job = corpus_pipeline.run if name == "pipeline" else getattr(jobs, name)
        return collect_rows(job(spark, empty_corpus_dir))

    assert concurrently(run_job) == []


@pytest.fixture(scope="module")
def broken_corpus_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus in which every text deliberately contains invalid UTF-8."""
    data_dir = str(tmp_path_factory.mktemp("broken_corpus"))
    text_expr = (
        "concat('token=0123456789abcdef ', string(X'C328FF'), ' word', id) AS text"
    )
    df = spark.range(6).selectExpr(
        "id AS doc_id", text_expr, "'aa' AS lang", "'one' AS source"
    )
    df.write.parquet(f"{data_dir}/documents.parquet")
    df.selectExpr("doc_id", "doc_id % 2 AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "near_duplicates", *JOBS_WITHOUT_SQL]
)
def test_job_handles_invalid_utf8(name, spark, broken_corpus_dir, concurrently):
    result = concurrently(
        lambda name: getattr(jobs, name)(spark, broken_corpus_dir).toArrow()
    )
    assert len(result) == (1 if name == "token_lengths" else 6)


def test_cli_exposes_all_jobs_and_saves_output(spark, sample_dir, tmp_path):
    assert JOBS.keys() == {*JOBS_WITH_SQL, *JOBS_WITHOUT_SQL}
    main(["url_verdicts", "--data", sample_dir, "--save", f"{tmp_path}/saved"])
    assert set(pq.read_table(tmp_path / "saved")["verdict"].to_pylist()) == {
        "allow",
        "block",
    }


def test_secret_findings_report_pattern_match_counts_and_digest(
    spark, sample_dir, corpus
):
    findings = index_by_doc_id(jobs.secret_findings(spark, sample_dir))
    assert findings.n_assign.any() and findings.spans.str.contains("entropy").any()
    for row, text in zip(findings.itertuples(index=False), corpus.text, strict=True):
        spans = brute_force.shaped_secrets(text)
        span_strs = [":".join(map(str, span)) for span in spans]
        counts = Counter(s[0] for s in spans)
        digest = hashlib.sha256(",".join(span_strs).encode()).hexdigest()
        assert row[:4] == (counts["assign"], counts["access"], counts["hex"], digest)
        assert set(span_strs) <= set(row.spans.split(","))


def test_packed_pieces_have_valid_checksums_and_high_utilization(
    spark, sample_dir, corpus
):
    chunks = to_pandas(jobs.packed_pieces(spark, sample_dir))
    ids = corpus.text.map(lambda text: np.array([*brute_force.encode(text), 1], "<u4"))
    assert chunks.groupby("doc_id").length.sum().equals(ids.map(len))
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][:4_096].tobytes()
        )
    assert_contiguous(chunks, 4_096)
    assert chunks.sequence_id.nunique() < chunks.length.sum() / 4_096 + 2


def test_toxicity_is_accurate_on_holdout_without_leakage(
    spark, sample_dir, corpus, tmp_path
):
    scores = index_by_doc_id(jobs.toxicity_scores(spark, sample_dir))
    assert list(scores.held_out) == list(assign_folds(corpus.index, 3) == 1)
    labels = index_by_doc_id(pq.read_table(f"{sample_dir}/labels.parquet"))
    positive_rates = (
        scores[scores.held_out].join(labels).groupby("toxic").predicted.mean()
    )
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02

    labels["toxic"] ^= scores.held_out[labels.index]
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    corpus[["text"]][::-1].reset_index().to_parquet(tmp_path / "documents.parquet")
    assert index_by_doc_id(jobs.toxicity_scores(spark, str(tmp_path))).equals(scores)


def test_language_id_is_accurate_on_holdout_without_leakage(
    spark, sample_dir, corpus, tmp_path
):
    predictions = index_by_doc_id(jobs.document_languages(spark, sample_dir))
    assert list(predictions.held_out) == list(assign_folds(corpus.index, 4) == 2)
    assert (predictions.lang_pred == corpus.lang)[predictions.held_out].mean() >= 0.98
    assert predictions.rejected.mean() <= 0.02 and predictions.score.between(0, 1).all()

    masked_corpus = corpus.assign(
        lang=corpus.lang.mask(predictions.held_out, "xx"), source="same"
    )
    masked_corpus[::-1].reset_index().to_parquet(tmp_path / "documents.parquet")
    assert index_by_doc_id(jobs.document_languages(spark, str(tmp_path))).equals(
        predictions
    )


def test_source_mix_follows_stepped_weights(spark, sample_dir, corpus):
    mix = index_by_doc_id(jobs.source_mix(spark, sample_dir))
    assert mix["size"].equals(corpus.text.map(brute_force.words).map(len))
    assert (mix.taken <= 3 * mix["size"]).all()
    by_source = mix.groupby("source")
    weights = np.arange(len(by_source)) % 3 + 1
    targets = mix["size"].sum() * weights / weights.sum()
    assert by_source.source_size.max().equals(by_source["size"].sum())
    assert by_source.target.max().to_numpy() == pytest.approx(targets)
    assert by_source.taken.sum().to_numpy() == pytest.approx(targets, rel=0.03)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    name, spark, concurrently
):
    rows = [(n, text, "aa", "one") for n, text in enumerate(EDGE_CASE_TEXTS[:4])]
    rows += [(None, generate_language_text("aa", 30_000, 0), "aa", "one")]
    rows += [(7, generate_language_text("aa", 99, 1), None, "one")] * 2
    df = documents(spark, [*rows, (None, None, None, None)], clashing=True)
    result = concurrently(lambda name: STAGES[name](spark, df, "unused").toArrow())
    all_doc_ids = [0, 1, 2, 3, None, 7, 7, None]
    expected = {
        "language_id": [None, 7, 7],
        "ngram_jaccard_join": [0, 1, 2, 3, None, 7, None],
        "secret_scan": all_doc_ids,
        "source_mixing": [3, None, 7, 7],
    }
    if name in expected:
        assert result.schema == df.select(*DOCUMENT_COLUMNS).toArrow().schema
        assert Counter(result["doc_id"].to_pylist()) == Counter(expected[name])
    else:
        assert Counter(
            row[0] for row in collect_rows(result) if row[1] == 0
        ) == Counter(all_doc_ids)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, corpus):
    df, stage_outputs = spark.read.parquet(f"{sample_dir}/documents.parquet"), []
    for stage in STAGES.values():
        df = materialize(stage(spark, df, sample_dir))
        stage_outputs.append(index_by_doc_id(df))
    lang_filtered, deduped, masked, mixed, chunks = stage_outputs

    assert 0.98 * len(corpus) <= len(lang_filtered) < len(corpus)
    clusters = brute_force.near_duplicates(lang_filtered.text.to_dict())
    assert deduped.equals(corpus.loc[sorted({component for *_, component in clusters})])

    had_secrets = deduped.text.map(brute_force.shaped_secrets).map(bool)
    assert (
        had_secrets.any()
        and not masked.text.map(brute_force.shaped_secrets).map(bool).any()
    )
    assert masked[~had_secrets].equals(deduped[~had_secrets])
    assert masked.n_chars.equals(masked.text.str.len())

    assert (
        mixed.equals(masked.loc[mixed.index])
        and 1 < mixed.index.value_counts().max() <= 3
    )
    lengths = mixed.text.map(brute_force.encode).map(len) + 1
    assert chunks.groupby("doc_id").length.sum().equals(lengths.groupby("doc_id").sum())

    pipeline_df = corpus_pipeline.run(spark, sample_dir)
    assert_same_rows(
        *(collect_rows(t.drop("sequence_id", "offset")) for t in (pipeline_df, df))
    )
