import random
from itertools import combinations

import numpy as np
import pytest

from aislewise.llm import tiles
from aislewise.llm.components import connected_components
from aislewise.llm.jaccard import drop_near_duplicates, jaccard_classes
from aislewise.llm.minhash import VALUE_TYPE, MinHasher
from aislewise.llm.queries import jaccard_join
from aislewise.operators.frames import literal_frame
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    words,
)
from tests.support.tables import collect_rows, read_parquet_records


def brute_force_jaccard_clusters(texts):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    cluster_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = len(shingles[left] & shingles[right])
        if 5 * intersection_size >= 4 * (
            len(shingles[left]) + len(shingles[right]) - intersection_size
        ):
            n_links[left] += 1
            n_links[right] += 1
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(cluster_ids, n_links))


def test_jaccard_join_matches_brute_force(spark, small_tables):
    texts = [row["text"] for row in read_parquet_records(small_tables, "documents")]

    assert collect_sorted_by_id(
        jaccard_join(spark, small_tables), "class_id", "n_links"
    ) == brute_force_jaccard_clusters(texts)


def test_tiling_large_cluster_preserves_all_links(spark, like_large_data):
    rng = random.Random(0)
    base_words = words(0, 90)
    chain_words = words(1, 600)

    def make_near_duplicate():
        edited_words = list(base_words)
        for i in rng.sample(range(len(edited_words)), rng.randint(1, 3)):
            edited_words[i] = f"edit{rng.randrange(3)}"
        return " ".join(edited_words)

    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)
    ]
    texts = [
        *(make_near_duplicate() for _ in range(200)),
        *[" ".join(base_words)] * 150,
        *chain_texts,
    ]
    rng.shuffle(texts)

    clusters_df = jaccard_classes(make_documents_df(spark, texts), texts_per_block=16)
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, texts), texts_per_block=16
    )

    expected = brute_force_jaccard_clusters(texts)
    assert collect_sorted_by_id(clusters_df, "class_id", "n_links") == expected
    assert collect_sorted_by_id(deduped_df, "doc_id") == sorted(
        {cluster_id for cluster_id, _ in expected}
    )


def test_drop_near_duplicates_tile_count_is_linear_in_block_count(spark, monkeypatch):
    base_words = words(0, 100)
    n_blocks = 40
    tile_counts = []
    texts = [" ".join([*base_words, f"edit{i}"]) for i in range(16 * n_blocks)]
    # The first text meets the threshold with exactly one near duplicate; the second matches none.
    texts += [
        " ".join([*base_words, "edit7", *words(1, 24)]),
        " ".join(base_words + words(2, 30)),
    ]
    original_with_signatures = tiles.with_signatures

    def with_signatures_spy(tiles_df, blocks_df):
        tile_counts.append(tiles_df.count())
        return original_with_signatures(tiles_df, blocks_df)

    monkeypatch.setattr(tiles, "with_signatures", with_signatures_spy)

    deduped_df = drop_near_duplicates(
        make_documents_df(spark, texts), texts_per_block=16
    )

    assert collect_sorted_by_id(deduped_df, "doc_id") == [0, len(texts) - 1]
    assert sum(tile_counts) < 4 * n_blocks


EDGE_CASE_ROWS = [
    (0, None),
    (1, ""),
    (2, "Too short"),
    (3, "too  SHORT"),
    (4, " ".join(words(4, 14))),
    (5, " ".join(words(4, 12))),
    (6, " ".join(words(4, 10))),
    (7, "sent twice"),
    (7, "sent twice"),
    (8, generate_prose(8, 200_000)),
    (9, generate_prose(8, 190_000)),
    (None, "too short"),
]


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    clusters_df = jaccard_classes(make_documents_df(spark, EDGE_CASE_ROWS))

    cluster_ids, n_links = zip(
        *collect_sorted_by_id(clusters_df, "class_id", "n_links")
    )
    assert cluster_ids == (0, 0, 2, 2, 4, 4, 6, 7, 7, 8, 8, 2)
    assert n_links == (1, 1, 2, 2, 1, 1, 0, 1, 1, 1, 1, 2)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    deduped_df = drop_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))

    assert collect_sorted_by_id(deduped_df, "doc_id") == [0, 2, 4, 6, 7, 8]


def test_posterior_matches_beta_tail_probability():
    # A single hash value gives Beta(1, 2) on a mismatch and Beta(2, 1) on a match.
    assert MinHasher().posterior(1) == pytest.approx([0.2**2, 1 - 0.8**2])
    assert MinHasher().posterior(32)[32] == pytest.approx(1 - 0.8**33)


def test_prune_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    hasher = MinHasher()
    texts = [
        " ".join(words(seed, n_words))
        for seed in range(300)
        for n_words in (104, 84, 44)
    ]
    signatures = np.array(
        [np.frombuffer(hasher.signature(text), VALUE_TYPE) for text in texts]
    )
    similar_pairs, dissimilar_pairs = (
        np.array([[i, i + offset] for i in range(0, 900, 3)]) for offset in (1, 2)
    )

    match_rates = (signatures[0::3] == signatures[1::3]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(
        (0.16 / signatures.shape[1]) ** 0.5, rel=0.15
    )
    assert hasher.share_a_band(signatures[0::3], signatures[1::3]).trace() == 300
    assert len(hasher.prune(signatures, similar_pairs)) == 300
    assert len(hasher.prune(signatures, dissimilar_pairs)) == 0


def test_connected_components_handles_graph_too_large_for_one_task(spark):
    path_nodes = range(100)
    star_nodes = range(1000, 1150)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1000, leaf) for leaf in star_nodes),
        (5000, 5000),
        (None, 1),
    ]

    components_df = connected_components(
        literal_frame(spark, edges, "node int, neighbour int"), 40
    )

    labels = dict(collect_rows(components_df))
    assert components_df.count() == len(labels) == 250
    assert {node for node in labels if labels[node] == labels[0]} == set(path_nodes)
    assert {node for node in labels if labels[node] == labels[1000]} == set(star_nodes)
