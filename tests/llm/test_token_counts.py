import os
import random
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislewise.llm.queries import TOKENIZER_FILE, token_counts
from aislewise.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    words,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import read_parquet_records

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85  'sa1²é́漢😀!-]",
    "'ll",
    "'S",
    "  ",
    "<|endoftext|>",
    "<|",
]


def both(filename):
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    tokenizer = Tokenizer.from_file(path)

    def reference_count(text):
        return len(tokenizer.encode(text, add_special_tokens=False))

    return TokenCounter.load(path), reference_count


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def counters(request):
    return both(request.param)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join)
)
def test_counts_match_reference_tokenizer(counters, text):
    counter, reference_count = counters

    assert counter.count(text) == reference_count(text)


def test_counts_match_reference_tokenizer_across_unicode_ranges():
    counter, reference_count = both(TOKENIZER_FILE)
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in random.Random(0).sample(code_points, 40_000)
    )

    assert counter.count(text) == reference_count(text)


def test_counts_edge_case_rows_when_most_words_miss_lookup_table(spark):
    counter, reference_count = both(TOKENIZER_FILE)
    texts = [None, "", "a the the the", "a the the the", "x" * 5000, "é<|endoftext|> "]
    texts.append(generate_prose(0, 170_000))
    documents_df = make_documents_df(spark, texts)

    tuned_counter = counter.tuned_to(documents_df.filter("doc_id < 4"), table_size=1)
    counts_df = count_tokens(documents_df, tuned_counter)

    assert tuned_counter.frequent == {" the": 1}
    expected = [
        (len(text.encode()), reference_count(text)) for text in ["", *texts[1:]]
    ]
    assert collect_sorted_by_id(counts_df, "n_bytes", "n_tokens") == expected


def test_lookup_table_aggregates_word_counts_across_partitions(spark):
    counter, _ = both(TOKENIZER_FILE)
    texts = [f"{f'{word} ' * 5}everywhere everywhere" for word in words(0, 40)]
    documents_df = make_documents_df(spark, [*texts, " ".join(["concentrated"] * 60)])

    tuned_counter = counter.tuned_to(
        documents_df.repartitionById(41, documents_df.doc_id.cast("int")), 2
    )

    assert list(tuned_counter.frequent) == [" everywhere", " concentrated"]


def test_query_matches_reference_tokenizer_without_shuffle(spark, small_tables):
    _, reference_count = both(TOKENIZER_FILE)
    counts = [
        reference_count(row["text"])
        for row in read_parquet_records(small_tables, "documents")
    ]

    result_df = token_counts(spark, small_tables)

    assert collect_sorted_by_id(result_df, "n_tokens", "over_limit") == [
        (count, count > 1024) for count in counts
    ]
    assert "Exchange" not in get_physical_plan(result_df)
