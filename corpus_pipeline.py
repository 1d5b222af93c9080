"""Build a shuffled training mix from raw documents.

Each stage consumes the previous stage's output. Results are written to the shared directory as
Parquet and read back, so losing an executor recomputes at most the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.decontamination import drop_contaminated
from aislewise.llm.jaccard import drop_near_duplicates
from aislewise.llm.language import LanguageModel, identify_languages
from aislewise.llm.line_dedup import dedup_lines
from aislewise.llm.mixing import mix_sources, tempered_weights
from aislewise.llm.tables import load_corpus_table
from aislewise.workspace import generate_unique_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are also dropped. A null ``lang`` is filled with the
    prediction. If no documents are labelled, no language is known and the result is empty.
    """
    predictions_df = identify_languages(docs, LanguageModel.fit(docs))
    accepted_df = predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, then drop blank or null documents."""
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS)).filter(
        F.col("text").rlike(r"\S")
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    benchmark_df = load_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark_df)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by sqrt(size)."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS), tempered_weights())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Every stage drops extra input columns and returns an empty DataFrame for empty input.
    """
    staging_dir = generate_unique_path(spark, "corpus")
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
