"""Tests for invariants shared by all corpus operators and queries."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aislewise.llm import queries
from aislewise.llm.decontamination import drop_contaminated, flag_contamination
from aislewise.llm.jaccard import drop_near_duplicates, jaccard_classes
from aislewise.llm.language import LanguageModel, identify_languages
from aislewise.llm.line_dedup import dedup_lines
from aislewise.llm.mixing import mix_sources, tempered_weights
from aislewise.llm.quality_model import CompressionClassifier, score_quality
from aislewise.llm.quality_rules import apply_quality_rules
from aislewise.llm.secret_scan import (
    CredentialGrammar,
    extract_credentials_by_rule,
    scan_secrets,
)
from aislewise.llm.tables import CORPUS_SCHEMAS
from aislewise.llm.token_counts import TokenCounter, count_tokens
from aislewise.operators.frames import literal_frame
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support.parallel import run_selected_in_parallel
from tests.support.settings import LARGE_DATA_SETTINGS, session_settings

QUERY_COLUMNS = {
    "secret_scan": "doc_id n_assign n_access n_hex base_sha256 spans n_inferred",
    "line_dedup": "doc_id text n_exact_removed n_near_removed",
    "warc_round_trip": "page_id payload_bytes payload_digest record_type refers_to",
    "source_mix": "doc_id text lang source n_chars repetition_rate copy_no shuffle_key",
    "benchmark_contamination": "doc_id contaminated n_items item_id matched_words reparameterised",
    "language_id": "doc_id held_out lang_pred score",
    "quality_rules": (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept "
        "n_boilerplate_lines n_navigation_lines n_punctuation_lines lost_share"
    ),
    "token_counts": "doc_id n_bytes n_tokens over_limit",
    "jaccard_join": "doc_id class_id n_links",
    "quality_scores": "doc_id held_out score predicted",
    "pipeline": "doc_id text lang source n_chars repetition_rate copy_no shuffle_key",
}


def items(df):
    return df.filter("doc_id = 0").withColumn("item_id", F.col("doc_id"))


def load_token_counter():
    return TokenCounter.load(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def classifier(df):
    return CompressionClassifier.fit(df, df.withColumn("label", F.col("doc_id") % 2))


def fit_credential_grammar(df):
    return CredentialGrammar.fit(extract_credentials_by_rule(df), df)


# Each operator is keyed by a column it adds, or by its own name if it adds none.
OPERATORS = {
    "secrets": lambda df: scan_secrets(df, fit_credential_grammar(df)),
    "n_near_removed": dedup_lines,
    "copy_no": lambda df: mix_sources(df, tempered_weights(), epochs=5),
    "contaminated": lambda df: flag_contamination(df, items(df)),
    "lang_pred": lambda df: identify_languages(df, LanguageModel.fit(df)),
    "kept": apply_quality_rules,
    "n_tokens": lambda df: count_tokens(df, load_token_counter().tuned_to(df)),
    "class_id": jaccard_classes,
    "score": lambda df: score_quality(df, classifier(df)),
    "drop_contaminated": lambda df: drop_contaminated(df, items(df)),
    "drop_near_duplicates": drop_near_duplicates,
}


@pytest.fixture(scope="module")
def runs_on_empty_tables(request, spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table, schema in CORPUS_SCHEMAS.items():
        literal_frame(spark, [], schema).write.parquet(f"{data_dir}/{table}.parquet")
    query_fns = vars(queries) | {"pipeline": corpus_pipeline.run}
    return run_selected_in_parallel(
        request, lambda name: query_fns[name](spark, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def runs_with_extra_columns(request, spark):
    docs_df = make_documents_df(
        spark,
        [generate_prose(0, 30), generate_prose(0, 30), generate_prose(1, 30), None],
    )
    labelled_df = docs_df.withColumns({"lang": F.lit("en"), "source": F.lit("web")})

    def run_operator(name):
        input_df = with_clashing_columns(labelled_df).withColumn(name, F.lit("extra"))
        return input_df.columns, OPERATORS[name](input_df).toArrow()

    with session_settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_in_parallel(request, run_operator)


@pytest.mark.parametrize("name", QUERY_COLUMNS)
def test_empty_input_returns_expected_columns_and_no_rows(runs_on_empty_tables, name):
    result = runs_on_empty_tables[name].result()

    assert result.column_names == QUERY_COLUMNS[name].split()
    assert result.num_rows == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_unless_overwritten_by_output(
    runs_with_extra_columns, name
):
    input_cols, result = runs_with_extra_columns[name].result()

    assert result.column_names[: len(input_cols)] == input_cols
    assert len(set(result.column_names)) == result.num_columns
    assert all(
        set(result[column].to_pylist()) == {"extra"} for column in CLASHING_COLUMNS
    )
    assert ("extra" in result[name].to_pylist()) == name.startswith("drop_")
