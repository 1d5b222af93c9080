"""Detect documents that contain a benchmark item, verbatim or with other numbers, names and units.

Documents and items are split into hashed token windows, both plain and templated, and joined on
the hash. A bounded-size Bloom filter drops nearly all corpus windows before the join, so the
benchmark itself can be any size. A run of template windows matches only if its slots are
substituted consistently: a name repeated in the item must map to a single name in the document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.columns import document_key, unique_column_name
from aislewise.llm.hashing import hash_windows
from aislewise.llm.shuffles import enrich_rows, join_group_table, checkpoint_and_release
from aislewise.llm.tasks import decode, map_rows, text_bytes
from aislewise.llm.templates import NUMBER, build_canonical_views
from aislewise.operators.joins import Lookup

_WINDOW_SCHEMA = (
    "is_template boolean, window bigint, position int, "
    "slots array<struct<position int, kind int, value string>>"
)
_MAX_FILTER_CELLS = 2**23


@dataclass(frozen=True)
class OverlapRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window_tokens`` tokens must cover at least ``min_words`` of the item's
    words, or a ``min_share`` fraction of them. An item shorter than a window is treated as a single
    window. Items with fewer than ``min_item_tokens`` tokens are skipped, as they are
    indistinguishable from ordinary text. In a run of template windows, at least ``min_consistency``
    of the slots that repeat a value on either side must repeat it on both.
    """

    window_tokens: int = 8
    min_item_tokens: int = 5
    min_words: int = 13
    min_share: float = 0.6
    min_consistency: float = 0.6


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return one row per ``document`` key and matching benchmark item (``item_id``, ``text``).

    ``matched_words`` is the number of words matched out of the item's ``item_words``. ``verbatim``
    is true if plain-text matches alone meet the threshold, i.e. the item was not re-parameterised.
    """
    item_lookup = Lookup.of(_item_windows(benchmark, rules))
    document_windows = checkpoint_and_release(
        _document_windows(documents, item_lookup.table)
    )
    matches = item_lookup.join_to(document_windows, ["is_template", "window"], "inner")
    group_keys = ["document", "item", "item_words"]
    runs = matches.groupBy(
        *group_keys, "is_template", F.col("position") - F.col("item_position")
    ).agg(
        _array_union_agg(F.sequence("first_word", "last_word")).alias("words"),
        _array_union_agg(F.arrays_zip("item_slots", "slots")).alias("filled"),
    )
    consistent_runs = runs.filter(
        _slot_consistency(F.col("filled")) >= rules.min_consistency
    )
    coverage = (
        consistent_runs.withColumn("word", F.explode("words"))
        .groupBy(*group_keys)
        .agg(
            F.size(F.collect_set("word")).alias("matched_words"),
            F.size(F.collect_set(F.expr("if(is_template, null, word)"))).alias(
                "plain_words"
            ),
        )
    )
    required_words = F.least(
        F.lit(rules.min_words), F.col("item_words") * rules.min_share
    )
    is_verbatim = (F.col("plain_words") >= required_words).alias("verbatim")
    return coverage.filter(F.col("matched_words") >= required_words).select(
        "document", "item.item_id", "item_words", "matched_words", is_verbatim
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Add a ``contaminated`` flag, the matching item count ``n_items``, and the best match.

    The best match is the item with the most ``matched_words``, with ties broken by lowest
    ``item_id``. It is ``reparameterised`` if template matching was needed to detect it.

    All rows are returned and texts are never truncated. Null or empty texts and items never match.
    Rows with null or duplicate ids on either side are distinguished by text; rows with the same id
    and text count once and get the same result.
    """
    sort_key = F.struct(-F.col("matched_words"), "item_id", "matched_words", "verbatim")
    overlaps = find_overlaps(documents, benchmark, rules)
    per_document = overlaps.groupBy(F.col("document").alias("key"))
    overlap_stats = per_document.agg(
        F.count("*").alias("n_items"),
        F.min(sort_key).alias("best"),
        F.lit(1).alias("n_rows"),
    )

    def build_output_columns(overlap: Column) -> dict[str, Column]:
        return {
            "contaminated": overlap.isNotNull(),
            "n_items": F.coalesce(overlap["n_items"], F.lit(0)),
            "item_id": overlap["best"]["item_id"],
            "matched_words": F.coalesce(overlap["best"]["matched_words"], F.lit(0)),
            "reparameterised": F.coalesce(~overlap["best"]["verbatim"], F.lit(False)),
        }

    return enrich_rows(
        documents,
        document_key(),
        checkpoint_and_release(overlap_stats),
        build_output_columns,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the columns unchanged."""
    join_key = unique_column_name(documents, "key")
    matched_keys = find_overlaps(documents, benchmark, rules).select(
        F.col("document").alias(join_key)
    )
    contaminated_keys = checkpoint_and_release(
        matched_keys.distinct().withColumn("n_rows", F.lit(1))
    )
    keyed_documents = documents.withColumn(join_key, document_key())
    return join_group_table(
        keyed_documents, contaminated_keys, join_key, "left_anti"
    ).drop(join_key)


@dataclass(frozen=True)
class _WindowFilter:
    """A Bloom filter of at most 64 MB, in which each window sets two bits of one 64-bit cell."""

    cells: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, n_windows: int) -> "_WindowFilter":
        cells = np.zeros(
            min(2 ** (8 * n_windows).bit_length(), _MAX_FILTER_CELLS), np.int64
        )
        cell_index = F.shiftright("window", 20).bitwiseAND(len(cells) - 1).alias("cell")
        bitmask = F.expr(
            "shiftleft(1L, int((window >> 52) & 63)) | shiftleft(1L, int(window >>> 58))"
        )
        cell_masks = (
            windows.groupBy(cell_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def positions_in(self, window_hashes: np.ndarray) -> list[int]:
        """Return the indices of the window hashes that may be in the filter."""
        cells = self.cells[(window_hashes >> 20) & (len(self.cells) - 1)]
        both_bits = (cells >> ((window_hashes >> 52) & 63)) & (
            cells >> ((window_hashes >> 58) & 63)
        )
        return np.flatnonzero(both_bits & 1).tolist()


def _item_windows(benchmark: DataFrame, rules: OverlapRules) -> DataFrame:
    def generate_windows(items: Iterator[tuple]) -> Iterator[tuple]:
        for item_key, text in items:
            for is_template, view in zip(
                (False, True), build_canonical_views(decode(text))
            ):
                width = min(rules.window_tokens, len(view.hashes))
                word_offsets = view.starts.tolist()
                if len(view.hashes) < max(rules.min_item_tokens, 1):
                    continue
                for position, window_hash in enumerate(
                    hash_windows(view.hashes, width).view(np.int64)
                ):
                    slots = view.slots(position, width)
                    # A window that is mostly placeholders would match any table or list of names.
                    if 2 * len(slots) <= width:
                        word_fields = (
                            word_offsets[position],
                            word_offsets[position + width] - 1,
                            word_offsets[-1],
                        )
                        yield is_template, int(
                            window_hash
                        ), position, slots, item_key, width, *word_fields

    item_id = F.col("item_id").cast("bigint").alias("item_id")
    item_key = F.struct(item_id, F.xxhash64("text").alias("hash"))
    windows = map_rows(
        benchmark.select(item_key.alias("item"), text_bytes().alias("text")).distinct(),
        generate_windows,
        f"{_WINDOW_SCHEMA}, item struct<item_id bigint, hash bigint>, width int, "
        "first_word int, last_word int, item_words int",
    )
    return windows.withColumnsRenamed(
        {"position": "item_position", "slots": "item_slots"}
    )


def _document_windows(documents: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the corpus windows that pass the Bloom filter, for every item window width."""
    width_counts = item_windows.groupBy("is_template", "width").count().collect()
    widths = [(is_template, width) for is_template, width, _ in width_counts]
    bloom_filter = _WindowFilter.of(
        item_windows, sum(count for *_, count in width_counts)
    )
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def generate_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for document, text in rows:
            views = build_canonical_views(decode(text))
            for is_template, width in widths:
                view = views[is_template]
                hashes = hash_windows(view.hashes, width).view(np.int64)
                for position in broadcast_filter.value.positions_in(hashes):
                    yield is_template, int(hashes[position]), position, view.slots(
                        position, width
                    ), document

    return map_rows(
        documents.select(document_key().alias("document"), text_bytes().alias("text")),
        generate_windows,
        f"{_WINDOW_SCHEMA}, document struct<rank bigint, text_hash bigint>",
    )


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate arrays into their distinct union. Its size per run is bounded by the item's."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _slot_consistency(slot_pairs: Column) -> Column:
    """Return the fraction of slots repeating a value in item or document that repeat it in both."""

    def count_distinct(*key_funcs: Callable[[Column], Column]) -> Column:
        values = F.transform(
            slot_pairs,
            lambda pair: F.array(*(key_func(pair) for key_func in key_funcs)),
        )
        return F.size(F.array_distinct(values))

    def get_item_value(pair: Column) -> Column:
        return pair["item_slots"]["value"]

    def get_document_value(pair: Column) -> Column:
        return pair["slots"]["value"]

    def get_item_number(pair: Column) -> Column:
        """Return the item's value if numeric: unlike names, two numbers may share a replacement."""
        return F.when(pair["item_slots"]["kind"] == NUMBER, get_item_value(pair))

    n_bindings = count_distinct(get_item_value, get_document_value)
    n_consistent = F.size(slot_pairs) - n_bindings
    n_conflicts = (
        2 * n_bindings
        - count_distinct(get_item_value)
        - count_distinct(get_document_value, get_item_number)
    )
    return F.coalesce(
        F.try_divide(n_consistent, n_consistent + n_conflicts), F.lit(1.0)
    )
