"""Job entry points that run each corpus operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.llm.duplicates import group_near_duplicates
from coinloom.llm.expressions import word_count
from coinloom.llm.line_frequency import remove_frequent_lines
from coinloom.llm.mixing import mix_sources
from coinloom.llm.recipe import (
    held_out,
    build_packing_manifest,
    read_corpus_table,
    stepped_weights,
    with_languages,
)
from coinloom.llm.search import quantise, search_top_k
from coinloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from coinloom.llm.text_signals import with_text_signals
from coinloom.llm.token_counts import length_histogram
from coinloom.llm.toxicity import (
    sample_labelled_examples,
    train_toxicity_model,
    score_toxicity,
)
from coinloom.llm.url_rules import (
    ALLOW,
    BLOCK,
    PATTERN,
    RULE_SCHEMA,
    SITE,
    BLOCKED_PATTERNS,
    apply_url_rules,
)
from coinloom.operators.joins import lookup_join
from coinloom.sources.tables import literal_table
from coinloom.sources.workspace import materialize

URL_RULES = (
    (SITE, "net/", BLOCK),
    (SITE, "example.net/en/", ALLOW),
    (SITE, "example.com/de/", BLOCK),
    (SITE, "org/fr/", ALLOW),
    *((PATTERN, pattern, BLOCK) for pattern in BLOCKED_PATTERNS),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass the quality filters.

    A document is ``kept`` unless it is short, repetitive, or has too little text left after its
    source's boilerplate is removed. The output includes the counts used by the filters.
    """
    signals_df = remove_frequent_lines(
        with_text_signals(read_corpus_table(spark, data_dir))
    )
    return signals_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        "removed_lines",
        "removed_chars",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. Findings that match a known pattern are also
    counted by kind and hashed into ``base_sha256``, so that two scans can be compared.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of document token lengths, with how much each context length retains."""
    return length_histogram(read_corpus_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, heuristically minimising their number."""
    return build_packing_manifest(read_corpus_table(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, and report the site ``rule`` or ``pattern`` applied."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, literal_table(spark, URL_RULES, RULE_SCHEMA)).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("rule_kind") == SITE, F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("rule_kind") == PATTERN, F.col("rule")).alias("pattern"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model trained on those not ``held_out``."""
    is_held_out = held_out(folds=3, fold=1)
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = score_toxicity(
        documents, train_toxicity_model(sample_labelled_examples(documents, labels))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise("embedding", scale=64).alias("weights")
    )
    return search_top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with the prediction margin as its ``score``."""
    return with_languages(read_corpus_table(spark, data_dir)).select(
        "doc_id", "held_out", "lang_pred", F.col("margin").alias("score"), "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cycling weights 1, 2, 3 and count the words ``taken`` per document."""
    document_sizes = materialize(
        read_corpus_table(spark, data_dir).select(
            "doc_id",
            "source",
            word_count("text").alias("size"),
            F.xxhash64("doc_id", "text").alias("identity"),
        )
    )
    mixture = mix_sources(
        document_sizes,
        stepped_weights,
        size=F.col("size"),
        sources=F.array("source"),
        identity=F.col("identity"),
    )
    return lookup_join(
        mixture.documents, mixture.sources, "source", nulls_match=True
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its group of exact and near duplicates."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")
