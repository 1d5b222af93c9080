"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines within edit distance k can be made equal by deleting at most k characters from each. Each
line therefore emits its deletion variants as hashed join keys. Matches are verified by edit
distance and the later line is dropped. Only Spark SQL functions are used; no Python runs in tasks.

Emitting a variant per character would produce many times the corpus size, and almost none would
match. For a single edit, variants are pruned without losing matches: a line can have a near
duplicate only if another line shares its first or second half, and the edit can only be in a block
whose removal makes the two lines equal.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.columns import document_key, fingerprint, let
from aislewise.llm.shuffles import enrich_rows, join_group_table, checkpoint_and_release

_INITIAL_BLOCK_COUNT = 4
# Block boundaries use the line length rounded down to a multiple of this value, so lines whose
# lengths differ by one edit usually get the same boundaries.
_LENGTH_STEP = 16
_MAX_BYTES_PER_CHAR = 4


def dedup_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` edits of an earlier line.

    An edit inserts, deletes or replaces one character. Lines are split on ``\\n`` and ordered by
    ``doc_id``, then position; an earlier line counts even if it is itself removed. Adds
    ``n_exact_removed`` and ``n_near_removed``. With ``max_edits`` above 1, a line of n characters
    has about ``n ** max_edits`` variants, which is practical only for corpora of short lines.

    All rows are returned. Blank lines are kept, null texts stay null, and a text with all its lines
    removed becomes empty. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text count as one document and get the same result. Lines are
    never truncated.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    hash_columns = [
        fingerprint(F.col("line")).alias("variant"),
        _prefix_suffix_hashes(F.col("line")).alias("halves"),
    ]
    line_hashes = checkpoint_and_release(
        _lines(documents).select("place", *hash_columns)
    )
    duplicates = _find_exact_duplicates(line_hashes).withColumn("is_exact", F.lit(True))
    if max_edits:
        lines = (
            _find_candidate_lines(documents, line_hashes)
            if max_edits == 1
            else _lines(documents)
        )
        near_duplicates = _find_near_duplicates(lines, max_edits).withColumn(
            "is_exact", F.lit(False)
        )
        duplicates = duplicates.unionByName(near_duplicates)
    removals_per_document = duplicates.groupBy(
        F.col("place.document").alias("key")
    ).agg(
        F.collect_list("place.line_no").alias("line_numbers"),
        F.count_if("is_exact").alias("n_exact"),
        F.count_if(~F.col("is_exact")).alias("n_near"),
        F.lit(1).alias("n_rows"),
    )

    def build_output_columns(removals: Column) -> dict[str, Column]:
        text = F.col("text")
        line_numbers = removals["line_numbers"]
        return {
            "text": F.when(line_numbers.isNull(), text).otherwise(
                _remove_lines(text, line_numbers)
            ),
            "n_exact_removed": F.coalesce(removals["n_exact"], F.lit(0)),
            "n_near_removed": F.coalesce(removals["n_near"], F.lit(0)),
        }

    return enrich_rows(
        documents,
        document_key(),
        checkpoint_and_release(removals_per_document),
        build_output_columns,
    )


def _lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its sortable corpus position in ``place``."""
    # Wrap the key in its own generator, or Spark would rehash the whole text for every line.
    return (
        documents.select(F.explode(F.array(document_key())).alias("document"), "text")
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(F.col("line").rlike(r"\S"))
        .select(F.struct("document", "line_no").alias("place"), "line")
    )


def _find_exact_duplicates(line_hashes: DataFrame) -> DataFrame:
    """Return the positions of all but the first occurrence of each line (zero-deletion variant)."""
    duplicate_groups = (
        line_hashes.groupBy("variant")
        .agg(F.min("place").alias("earliest"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    matches = join_group_table(
        line_hashes, checkpoint_and_release(duplicate_groups), "variant"
    )
    return matches.filter(F.col("place") > F.col("earliest")).select("place").distinct()


def _prefix_suffix_hashes(line: Column) -> Column:
    """Hash a line's prefix and suffix bytes. A single edit leaves at least one hash unchanged."""
    line_bytes = line.cast("binary")
    n_bytes = F.octet_length(line)
    hashes = []
    for length_bucket in _length_buckets(n_bytes, _MAX_BYTES_PER_CHAR):
        half_length = F.greatest(
            (length_bucket - _MAX_BYTES_PER_CHAR) / 2, F.lit(0)
        ).cast("int")
        for side, start in enumerate((F.lit(1), n_bytes - half_length + 1)):
            hashes.append(
                F.xxhash64(
                    length_bucket, F.lit(side), line_bytes.substr(start, half_length)
                )
            )
    return F.array_distinct(F.array(*hashes))


def _length_buckets(length: Column, edit_length: int) -> list[Column]:
    """Return the length buckets of a text and of its shortest possible near duplicate.

    Two near duplicates always share the bucket of the shorter one.
    """
    return [
        n - n % _LENGTH_STEP
        for n in (length, F.greatest(length - edit_length, F.lit(0)))
    ]


def _find_candidate_lines(documents: DataFrame, line_hashes: DataFrame) -> DataFrame:
    """Return the first occurrence of each line sharing a prefix or suffix with a different line."""
    half_hashes = line_hashes.select(
        F.explode("halves").alias("half"), "variant", "place"
    )
    candidates = join_group_table(
        half_hashes,
        _find_colliding_keys(half_hashes, "half", "variant"),
        "half",
        "left_semi",
    )
    first_positions = candidates.groupBy("variant").agg(F.min("place").alias("place"))
    positions_per_document = first_positions.groupBy("place.document").agg(
        F.collect_list("place").alias("places")
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "places", lambda position: F.struct(position, lines[position["line_no"]])
        )

    texts = documents.select(document_key().alias("document"), "text")
    candidate_texts = texts.join(
        checkpoint_and_release(positions_per_document).hint("merge"), "document"
    )
    return checkpoint_and_release(
        candidate_texts.select(
            F.inline(let(F.split("text", "\n"), select_lines)).alias("place", "line")
        )
    )


def _find_colliding_keys(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the keys that have more than one distinct value, with their ``n_rows``."""
    has_multiple_values = F.min(F.xxhash64(value_col)) != F.max(F.xxhash64(value_col))
    key_stats = df.groupBy(key_col).agg(
        F.count("*").alias("n_rows"), has_multiple_values.alias("differ")
    )
    return checkpoint_and_release(key_stats.filter("differ").drop("differ"))


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of first occurrences that are within ``max_edits`` of an earlier line.

    A line is represented as a segment that may contain the edits (``stretch``) and a hash of the
    surrounding ``context``. Lines with equal context have the same edit distance as their segments.
    """
    segments = lines.select(
        F.lit(0).alias("context"), F.col("line").alias("stretch"), "place"
    )
    if max_edits == 1:
        segments = _narrow_to_candidate_blocks(
            segments, lambda length: F.lit(_INITIAL_BLOCK_COUNT)
        )
        # A second pass keeps the cost for very long lines well below quadratic in their length.
        segments = _narrow_to_candidate_blocks(
            segments, lambda length: F.floor(F.sqrt(length) / 2)
        )
    else:
        segments = _keep_first_occurrences(segments)
    variants = _generate_deletion_variants(segments, max_edits)
    # Lines with the same variant and deletion positions differ only there, so they are equally close
    # to any other line with that variant. Join only to the earliest to avoid an all-pairs join.
    representatives = variants.groupBy("variant", "cuts").agg(
        F.min(F.struct("place", "context", "stretch")).alias("earlier")
    )
    return (
        variants.join(representatives.drop("cuts").hint("merge"), "variant")
        .filter(F.col("earlier.place") < F.col("place"))
        .filter(F.col("earlier.context") == F.col("context"))
        .filter(F.levenshtein("earlier.stretch", "stretch") <= max_edits)
        .select("place")
        .distinct()
    )


def _narrow_to_candidate_blocks(
    segments: DataFrame, get_block_count: Callable[[Column], Column]
) -> DataFrame:
    """Split segments into blocks and keep those that share their context with a different block."""
    segment = F.col("stretch")
    length = F.col("length")
    length_bucket = F.col("layout")
    length_buckets = F.array(*_length_buckets(length, 1))
    n_blocks = F.when(length_bucket == 0, 1).otherwise(get_block_count(length_bucket))
    prefix_length = F.floor(F.col("block") * length_bucket / n_blocks).cast("int")
    suffix_length = (
        length_bucket - F.floor((F.col("block") + 1) * length_bucket / n_blocks)
    ).cast("int")
    prefix = segment.substr(F.lit(1), prefix_length)
    suffix = segment.substr(length - suffix_length + 1, suffix_length)
    blocks = (
        segments.withColumn("length", F.length(segment))
        .withColumn(
            "layout", F.explode(F.array_distinct(length_buckets).cast("array<bigint>"))
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            F.xxhash64("context", length_bucket, "block", prefix, suffix).alias(
                "context"
            ),
            segment.substr(
                prefix_length + 1, length - prefix_length - suffix_length
            ).alias("stretch"),
            "place",
        )
    )
    shared_contexts = _find_colliding_keys(blocks, "context", "stretch")
    return _keep_first_occurrences(
        join_group_table(blocks, shared_contexts, "context", "left_semi")
    )


def _keep_first_occurrences(segments: DataFrame) -> DataFrame:
    return checkpoint_and_release(
        segments.groupBy("context", "stretch").agg(F.min("place").alias("place"))
    )


def _generate_deletion_variants(segments: DataFrame, max_edits: int) -> DataFrame:
    """Return a row for each way to delete up to ``max_edits`` characters; position 0 is a no-op."""
    remaining_text = F.col("rest")
    delete_position = F.col("cut")
    variants = segments.withColumns(
        {"rest": F.col("stretch"), "cut": F.lit(0), "cuts": F.lit(0)}
    )
    for _ in range(max_edits):
        next_positions = F.when(
            delete_position <= F.length(remaining_text),
            F.sequence(delete_position, F.length(remaining_text)),
        )
        shortened_text = F.when(delete_position == 0, remaining_text).otherwise(
            F.overlay(remaining_text, F.lit(""), delete_position, 1)
        )
        variants = variants.withColumn("cut", F.explode(next_positions))
        variants = variants.withColumns(
            {"rest": shortened_text, "cuts": F.xxhash64("cuts", delete_position)}
        )
    return variants.withColumn("variant", F.xxhash64("context", remaining_text)).drop(
        "rest", "cut"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices_to_keep = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(indices_to_keep, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
