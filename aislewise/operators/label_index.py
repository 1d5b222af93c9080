"""Encode the labels of categorical columns as numeric indices.

Indexing follows MLlib's ``StringIndexer``: the most frequent label is 0. However, the mappings stay
in a DataFrame, so a column that turns out to hold free text cannot exhaust a single machine's
memory, and ties are broken by code point order like any other sort in Spark SQL.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.joins import Lookup
from aislewise.operators.ranking import with_rank
from aislewise.workspace import materialize

LABEL_INDEX_SCHEMA = (
    "question string, label string, responses bigint, label_index double"
)


@dataclass(frozen=True)
class LabelIndex:
    """Label-to-index mappings with one row per question and label; see ``LABEL_INDEX_SCHEMA``."""

    entries: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, questions: Sequence[str], weight_col: str
    ) -> "LabelIndex":
        """Index the labels of all columns in one pass, by frequency weighted by ``weight_col``."""
        label_counts = Lookup.of(_count_labels(df, questions, weight_col))
        return cls._of_counts(label_counts.table, label_counts.is_small)

    @classmethod
    def fit_small(
        cls, df: DataFrame, questions: Sequence[str], weight_col: str
    ) -> "LabelIndex":
        """Fit the index in a single job, for input already known to fit in memory."""
        return cls._of_counts(
            _count_labels(df, questions, weight_col, in_one_task=True), True
        )

    @classmethod
    def _of_counts(cls, counts_df: DataFrame, is_small: bool) -> "LabelIndex":
        order_by = [F.desc("responses"), "label"]
        if is_small:
            rank = F.row_number().over(
                Window.partitionBy("question").orderBy(*order_by)
            )
            ranked_df = counts_df.withColumn("rank", rank)
        else:
            ranked_df = with_rank(counts_df, ["question"], order_by, "rank")
        entries_df = ranked_df.withColumn("label_index", F.col("rank") - 1.0).drop(
            "rank"
        )
        return cls(Lookup(materialize(entries_df), is_small))

    @property
    def table(self) -> DataFrame:
        """The label-to-index mappings as a DataFrame."""
        return self.entries.table

    def encode(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add an index column per question, named by ``output_cols``. Unseen labels get null."""
        encoded_df = df
        lookup_key = F.struct("question", "label").alias("_entry")
        for question, output_col in output_cols.items():
            # Including the question in the join key lets all joins reuse a single broadcast.
            index = F.col("label_index").alias(output_col)
            lookup = self.entries.narrowed(F.lit(True), lookup_key, index)
            join_key = F.struct(
                F.lit(question).alias("question"), F.col(question).alias("label")
            )
            encoded_df = lookup.join_to(
                encoded_df.withColumn("_entry", join_key), ["_entry"]
            )
        return encoded_df.select(*df.columns, *output_cols.values())


def _count_labels(
    df: DataFrame, questions: Sequence[str], weight_col: str, in_one_task: bool = False
) -> DataFrame:
    labels_df = df.unpivot(weight_col, list(questions), "question", "label").dropna(
        subset="label"
    )
    partitioned_df = labels_df.coalesce(1) if in_one_task else labels_df
    return partitioned_df.groupBy("question", "label").agg(
        F.sum(weight_col).alias("responses")
    )
