"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import functions as F

from aislewise.operators.frames import literal_frame

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "Found",
    "salt",
    "record",
    "node",
    "n_rows",
    "draw",
    "saving",
    "a.b",
)


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) tuples, or from texts with their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return literal_frame(spark, pairs, "doc_id bigint, text string").repartition(
        partitions
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def records(df):
    return df.toArrow().to_pylist()


def collect_sorted_by_id(df, *columns):
    sorted_rows = sorted(
        records(df), key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )
    return [
        tuple(map(row.get, columns)) if columns[1:] else row[columns[0]]
        for row in sorted_rows
    ]


def words(seed, n_words, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def generate_prose(seed, n_words, alphabet="abcdefghijklmnop"):
    return " ".join(words(seed, n_words, alphabet)) + "."
