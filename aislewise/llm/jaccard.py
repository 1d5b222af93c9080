"""Self-join a corpus on the Jaccard similarity of word shingles.

Exact duplicates are collapsed first. Texts that share a MinHash band become candidate pairs. Their
signatures are compared incrementally to prune pairs by posterior probability, and the remaining
pairs are verified against their actual shingles.

No stage materialises a row per pair of texts. Each pair belongs to exactly one bounded-size *tile*,
which emits only a link count and a spanning edge per text. This spreads a large family of near
duplicates over many tasks. Counting all its links is quadratic in the family size; finding only its
class is not, because texts already known to be connected need not be compared.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm import tiles
from aislewise.llm.columns import fingerprint, unique_column_name, text_or_empty
from aislewise.llm.components import connected_components, find_component_roots
from aislewise.llm.minhash import VALUE_TYPE, MinHasher
from aislewise.llm.shuffles import enrich_rows, join_group_table, checkpoint_and_release
from aislewise.llm.tasks import decode, map_groups, text_bytes, map_texts
from aislewise.llm.tiles import TILE


def jaccard_classes(
    documents: DataFrame, hasher: MinHasher = MinHasher(), texts_per_block: int = 256
) -> DataFrame:
    """Add each document's near-duplicate ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the hasher's
    threshold. A class is a connected component, identified by its lowest ``doc_id``. ``n_links``
    counts the other rows a document is linked to, including exact duplicates. There are no false
    positives, and the false negative rate is on the order of the hasher's tolerance.

    Texts are never truncated. A text shorter than a shingle links only to texts with the same
    words, so null, empty and blank texts form one class. Repeated rows count as duplicates. Rows
    with null ids are linked as usual, and a class containing only null ids has a null ``class_id``.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "class_id": F.coalesce(match["class_id"], "doc_id"),
            "n_links": F.coalesce(match["n_links"], F.lit(0)),
        }

    search = _LinkSearch.of(documents, hasher, texts_per_block)
    linked_texts = _classify_texts(search.texts, search.all_links()).filter(
        F.col("n_links") > 0
    )
    class_lookup = linked_texts.select(
        F.col("node").alias("key"), "n_rows", "class_id", "n_links"
    )
    return enrich_rows(
        documents,
        _text_fingerprint(),
        checkpoint_and_release(class_lookup),
        build_output_columns,
    )


def drop_near_duplicates(
    documents: DataFrame, hasher: MinHasher = MinHasher(), texts_per_block: int = 256
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each class found by ``jaccard_classes``.

    Null ids sort last. Ties are broken by lowest text fingerprint, then arbitrarily among rows with
    the same id and text.
    """
    join_key = unique_column_name(documents, "key")
    search = _LinkSearch.of(documents, hasher, texts_per_block)
    representatives = _classify_texts(search.texts, search.spanning_links()).filter(
        "leads_class"
    )
    keys_to_keep = checkpoint_and_release(
        representatives.select(_row_key(F.col("node")).alias(join_key))
    )
    distinct_documents = documents.withColumn(
        join_key, _row_key(_text_fingerprint())
    ).dropDuplicates([join_key])
    return distinct_documents.join(
        keys_to_keep.hint("merge"), join_key, "left_semi"
    ).drop(join_key)


@dataclass(frozen=True)
class _LinkSearch:
    """Similarity search over a corpus's distinct texts, shared LSH buckets and derived families."""

    documents: DataFrame
    hasher: MinHasher
    texts_per_block: int
    texts: DataFrame
    buckets: DataFrame
    families: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, hasher: MinHasher, texts_per_block: int
    ) -> "_LinkSearch":
        texts = _compute_distinct_signatures(documents, hasher)
        buckets = tiles.find_shared_buckets(texts, hasher)
        families = tiles.assign_families(texts, buckets)
        return cls(documents, hasher, texts_per_block, texts, buckets, families)

    def all_links(self) -> DataFrame:
        """Compare every candidate pair once and return the verified links."""
        blocks = tiles.assign_blocks(self.families, self.texts_per_block)
        return self._links_in(tiles.build_all_tiles(blocks, self.buckets), blocks)

    def spanning_links(self) -> DataFrame:
        """Return enough links to produce the same classes as ``all_links``.

        First, each block of a large family is compared only with the next, which connects most of
        its near duplicates into a *core*. Then all candidate pairs not in one core are compared.
        """
        blocks = tiles.assign_blocks(self.families, self.texts_per_block)
        adjacent_tiles = checkpoint_and_release(tiles.build_adjacent_tiles(blocks))
        if adjacent_tiles.isEmpty():
            return self._links_in(tiles.build_all_tiles(blocks, self.buckets), blocks)
        adjacent_links = self._links_in(adjacent_tiles, blocks)
        components = connected_components(adjacent_links.select("node", "neighbour"))
        families = tiles.split_oversized_components(
            self.families, components, self.texts_per_block
        )
        blocks = tiles.assign_blocks(families, self.texts_per_block)
        remaining_tiles = tiles.build_tiles_outside_cores(blocks, self.buckets)
        return adjacent_links.union(self._links_in(remaining_tiles, blocks))

    def _links_in(self, selected_tiles: DataFrame, blocks: DataFrame) -> DataFrame:
        """Prune the pairs in the given tiles by signature, then verify the rest on their texts."""
        candidates = map_groups(
            tiles.with_signatures(selected_tiles, blocks),
            TILE,
            tiles.tile_number(),
            partial(_prune_tile, self.hasher),
            "block_a bigint, block_b bigint, node binary, slot int, partners binary",
        )
        verified_links = map_groups(
            _join_candidate_texts(
                checkpoint_and_release(candidates), self.texts, self.documents
            ),
            TILE,
            tiles.tile_number(),
            partial(_verify_tile, self.hasher),
            "node binary, neighbour binary, n_linked bigint",
        )
        return checkpoint_and_release(verified_links)


def _text_fingerprint() -> Column:
    return fingerprint(text_or_empty())


def _row_key(node: Column) -> Column:
    """Build a join key for one copy of a text, avoiding skew from heavily duplicated texts."""
    return F.concat(
        node, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    )


def _classify_texts(texts: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return one row per distinct text with its lowest ``doc_id``, class and link count."""
    text_counts = texts.select("node", "doc_id", "n_rows").hint("merge")
    link_counts = verified_links.groupBy("node").agg(
        F.sum("n_linked").alias("n_linked")
    )
    components = connected_components(verified_links.select("node", "neighbour")).hint(
        "merge"
    )
    members = checkpoint_and_release(
        link_counts.join(components, "node").join(text_counts.drop("n_rows"), "node")
    )
    first_member = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias(
        "first"
    )
    classes = checkpoint_and_release(
        members.groupBy("component").agg(first_member, F.count("*").alias("n_rows"))
    )
    classified = join_group_table(members, classes, "component").select(
        "node", "first", "n_linked"
    )
    return text_counts.join(classified, "node", "left").select(
        *text_counts.columns,
        F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        (F.coalesce("n_linked", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"),
        (F.coalesce("first.node", "node") == F.col("node")).alias("leads_class"),
    )


def _compute_distinct_signatures(documents: DataFrame, hasher: MinHasher) -> DataFrame:
    """Compute signatures map-side, then collapse exact duplicates without shuffling any text."""
    signatures = map_texts(
        documents.select("doc_id", "text", _text_fingerprint().alias("node")),
        lambda texts: ((hasher.signature(text), len(text)) for text in texts),
        "signature binary, n_chars bigint",
    )
    return checkpoint_and_release(
        signatures.groupBy("node", "signature", "n_chars").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
        )
    )


def _join_candidate_texts(
    candidates: DataFrame, texts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Join each text to the tiles in which it still belongs to a candidate pair."""
    text_counts = texts.select("node", "doc_id", "n_rows").hint("merge")
    keyed_candidates = candidates.join(text_counts, "node").withColumn(
        "key", _row_key(F.col("node"))
    )
    keyed_texts = documents.select(
        _row_key(_text_fingerprint()).alias("key"), text_bytes().alias("text")
    )
    candidate_texts = keyed_candidates.join(
        keyed_texts.dropDuplicates(["key"]).hint("merge"), "key"
    )
    return candidate_texts.select(*TILE, "slot", "partners", "node", "n_rows", "text")


def _prune_tile(
    hasher: MinHasher, tile: tuple, members: list[tuple]
) -> Iterator[tuple]:
    """Prune a tile's pairs; yield each remaining text's index and a bitmap of later candidates."""
    blocks, nodes, packed_signatures = zip(*sorted(members))
    signatures = np.frombuffer(b"".join(packed_signatures), VALUE_TYPE).reshape(
        len(nodes), -1
    )
    slice_a = slice(blocks.count(tile[0]))
    slice_b = slice(blocks.index(tile[1]), None)
    candidate_mask = np.zeros((len(nodes), len(nodes)), bool)
    candidate_mask[slice_a, slice_b] = hasher.share_a_band(
        signatures[slice_a], signatures[slice_b]
    )
    pairs = hasher.prune(signatures, np.argwhere(np.triu(candidate_mask, 1)))
    pair_mask = np.zeros_like(candidate_mask)
    pair_mask[pairs[:, 0], pairs[:, 1]] = True
    for slot in np.unique(pairs).tolist():
        yield *tile, nodes[slot], slot, np.packbits(pair_mask[slot]).tobytes()


def _verify_tile(
    hasher: MinHasher, tile: tuple, members: list[tuple]
) -> Iterator[tuple]:
    """Verify a tile's pairs; yield each linked text, its component root and linked row count."""
    slots, bitmaps, nodes, n_rows, texts = zip(*sorted(members))
    slots, n_rows = np.array(slots), np.array(n_rows)
    sizes, incidence = _build_shingle_sets(hasher, texts)
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for index, bitmap in enumerate(bitmaps):
        candidates = slots.searchsorted(
            np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        )
        n_shared = np.bitwise_count(incidence[candidates] & incidence[index]).sum(
            axis=1, dtype=np.int64
        )
        adjacency[index, candidates] = (
            n_shared / (sizes[index] + sizes[candidates] - n_shared) >= hasher.threshold
        )
    n_linked = (adjacency | adjacency.T) @ n_rows
    for index, root in find_component_roots(np.argwhere(adjacency).tolist()).items():
        yield nodes[index], nodes[root], int(n_linked[index])


def _build_shingle_sets(
    hasher: MinHasher, texts: tuple[bytes, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a bitset of those shared with other texts."""
    shingle_ids = defaultdict(count().__next__)
    shingle_sets = [
        np.fromiter(
            {shingle_ids[shingle] for shingle in hasher.shingles(decode(text))},
            np.int64,
        )
        for text in texts
    ]
    is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
    column_indices = is_shared.cumsum()
    incidence = []
    for shingle_set in shingle_sets:
        bits = np.zeros(column_indices[-1] + 1, bool)
        bits[column_indices[shingle_set[is_shared[shingle_set]]]] = True
        incidence.append(np.packbits(bits))
    return np.array(list(map(len, shingle_sets))), np.array(incidence)
