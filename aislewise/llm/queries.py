"""Queries that run each corpus operator with default settings on a data directory's full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.decontamination import flag_contamination
from aislewise.llm.jaccard import jaccard_classes
from aislewise.llm.language import LanguageModel, identify_languages
from aislewise.llm.line_dedup import dedup_lines
from aislewise.llm.mixing import mix_sources, tempered_weights
from aislewise.llm.quality_model import CompressionClassifier, score_quality
from aislewise.llm.quality_rules import apply_quality_rules
from aislewise.llm.secret_scan import (
    INFERRED,
    RULES,
    CredentialGrammar,
    extract_credentials_by_rule,
    scan_secrets,
)
from aislewise.llm.tables import load_corpus_table
from aislewise.llm.token_counts import TokenCounter, count_tokens
from aislewise.llm.token_formats import generate_synthetic_credentials
from aislewise.llm.warc import read_warc, write_warc
from aislewise.workspace import generate_unique_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
GOOD_FROM_SCORE = 0.3


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the credentials in each document using fixed rules and learned formats."""
    documents = load_corpus_table(spark, data_dir, "documents")
    labelled = extract_credentials_by_rule(documents).union(
        generate_synthetic_credentials(spark)
    )
    grammar = CredentialGrammar.fit(labelled, documents)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(*kinds: str) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(filter_spans(*kinds), format_span), ",")

    return scan_secrets(documents, grammar).select(
        "doc_id",
        *map(count_spans, RULES),
        F.sha2(format_spans(*RULES), 256).alias("base_sha256"),
        format_spans(*RULES, INFERRED).alias("spans"),
        count_spans(INFERRED),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return dedup_lines(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the records back."""
    warc_dir = generate_unique_path(spark, "warc")
    write_warc(load_corpus_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(
        load_corpus_table(spark, data_dir, "documents"), tempered_weights()
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or re-parameterised."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(documents, benchmark).drop("text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = load_corpus_table(spark, data_dir, "documents")
    documents = documents.withColumn("held_out", _fold_index(4) == 2)
    model = LanguageModel.fit(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = apply_quality_rules(documents).drop("text", "clean_text")
    detail_cols = (
        "n_boilerplate_lines",
        "n_navigation_lines",
        "n_punctuation_lines",
        "lost_share",
    )
    return metrics.select(*metrics.drop(*detail_cols).columns, *detail_cols)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, using the byte-level tokenizer in ``TOKENIZER_DIR``."""
    documents = load_corpus_table(spark, data_dir, "documents")
    counter = TokenCounter.load(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    with_counts = count_tokens(documents, counter.tuned_to(documents))
    return with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_classes(documents).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a fifth of the labels."""
    held_out = _fold_index(5) == 0
    documents = load_corpus_table(spark, data_dir, "documents")
    labels = load_corpus_table(spark, data_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    model = CompressionClassifier.fit(documents, labels.filter(~held_out))
    predicted = (F.col("score") >= GOOD_FROM_SCORE).cast("int").alias("predicted")
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _fold_index(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
