import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from aislewise.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
    tempered_weights,
)
from aislewise.operators.frames import literal_frame
from tests.llm.corpus import records
from tests.support.tables import assert_same_rows, evaluate_column_function

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def documents(spark):
    sources = ["web"] * 8000 + ["books"] * 1000 + [None] * 500 + ["spam"] * 500
    return literal_frame(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


@pytest.mark.parametrize("mean", [0.01, 1.0, 7.5, 2000.0])
def test_poisson_quantile_matches_reference_cdf(spark, mean):
    def reference_quantile(probability):
        pmf = (
            math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in count()
        )
        return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    probabilities = [0.001, 0.3, 0.5, 0.9, 0.999999]
    actual = evaluate_column_function(
        spark, lambda p: poisson_quantile(p, F.lit(mean)), probabilities, "double"
    )

    assert actual == list(map(reference_quantile, probabilities))


def test_poisson_sampling_matches_source_weights(documents, like_large_data):
    weights = fixed_weights({"web": 2, "books": 1, None: 1, "absent": 5})

    mixed_rows = records(mix_sources(documents, weights, epochs=0.8))

    expected = {"web": 4000, "books": 2000, None: 2000}
    assert Counter(row["source"] for row in mixed_rows) == pytest.approx(
        expected, rel=0.07
    )
    book_counts = Counter(
        row["doc_id"] for row in mixed_rows if row["source"] == "books"
    )
    assert len(book_counts) == pytest.approx(1000 * (1 - math.exp(-2)), rel=0.05)
    assert len({(row["doc_id"], row["copy_no"]) for row in mixed_rows}) == len(
        mixed_rows
    )


def test_shuffle_order_is_global_and_depends_only_on_seed(documents):
    def collect_order(df, seed):
        mixed_rows = records(mix_sources(df, tempered_weights(), seed=seed))
        return [(row["shuffle_key"], row["doc_id"]) for row in mixed_rows]

    baseline = collect_order(documents, 0)

    assert baseline == sorted(baseline) == collect_order(documents.repartition(5), 0)
    assert baseline != collect_order(documents, 1)
    assert len({doc_id // 1000 for _, doc_id in baseline[:200]}) == 10


def test_repetition_rates_for_edge_case_rows(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x" * 999_998, "a")]
    documents_df = literal_frame(spark, rows, SCHEMA)

    assert_same_rows(
        compute_repetition_rates(documents_df, tempered_weights()),
        [
            (None, 1, 1, 1 / 1001, 1_000_001 / 1001),
            ("a", 3, 1_000_000, 1000 / 1001, 1_000_001 / 1_001_000),
        ],
    )
    copy_counts = Counter(
        row["doc_id"] for row in records(mix_sources(documents_df, tempered_weights()))
    )
    assert copy_counts[None] == pytest.approx(999, rel=0.15)
    assert copy_counts[1] % 2 == 0
    assert mix_sources(documents_df, fixed_weights({})).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        fixed_weights({"web": -1})
