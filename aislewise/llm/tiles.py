"""Partition the candidate pairs of a similarity join into bounded units of work.

Texts that share a MinHash band fall into the same LSH *bucket*. Texts with the same minimum member
across their buckets form a *family*, which is split into size-bounded *blocks*. A *tile* is a pair
of blocks whose texts are compared within one task, so no stage produces a row per pair of texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.minhash import VALUE_TYPE, MinHasher
from aislewise.llm.shuffles import join_group_table, checkpoint_and_release

TILE = ["block_a", "block_b"]

_CHARS_PER_BLOCK = 1_000_000
# A block id is the family's anchor with this many low bits replaced by the index within the family.
_NUMBER_BITS = 20
_NO_CORE = b""


def find_shared_buckets(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return members of each non-singleton ``bucket``, with its minimum node hash as ``anchor``."""
    band_bytes = hasher.band_size * VALUE_TYPE.itemsize
    band = F.col("band")
    bucket = F.xxhash64(
        band, F.substring("signature", band * band_bytes + 1, band_bytes)
    ).alias("bucket")
    band_indices = F.sequence(F.lit(0), F.lit(hasher.n_bands - 1))
    bands = texts.withColumn("band", F.explode(band_indices)).select(bucket, "node")
    buckets = bands.groupBy("bucket").agg(
        F.count("*").alias("n_rows"), F.min(F.xxhash64("node")).alias("anchor")
    )
    shared_buckets = checkpoint_and_release(buckets.filter(F.col("n_rows") > 1))
    return checkpoint_and_release(
        join_group_table(bands, shared_buckets, "bucket").drop("n_rows")
    )


def assign_families(texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the texts in shared buckets, each with the minimum ``anchor`` across its buckets."""
    anchors = buckets.groupBy("node").agg(F.min("anchor").alias("anchor"))
    return checkpoint_and_release(
        texts.drop("doc_id", "n_rows").join(anchors.hint("merge"), "node")
    )


def split_oversized_components(
    families: DataFrame, components: DataFrame, texts_per_block: int
) -> DataFrame:
    """Move each component larger than a block into its own family, storing its id in ``core``."""
    members = checkpoint_and_release(
        families.select("node", "n_chars").join(components.hint("merge"), "node")
    )
    oversized = _find_oversized_groups(members, "component", texts_per_block)
    core_members = join_group_table(members, oversized, "component", "left_semi")
    cores = core_members.select("node", F.col("component").alias("core"))
    anchor = F.when(F.col("core").isNull(), F.col("anchor")).otherwise(
        F.xxhash64("core")
    )
    joined = families.join(cores.hint("merge"), "node", "left")
    return checkpoint_and_release(joined.withColumn("anchor", anchor))


def assign_blocks(families: DataFrame, texts_per_block: int) -> DataFrame:
    """Assign each text to a ``block`` within its family."""
    oversized = _find_oversized_groups(families, "anchor", texts_per_block)
    block_index = F.pmod(F.xxhash64("node"), F.coalesce("n_blocks", F.lit(1)))
    family_prefix = F.shiftleft(F.shiftright("anchor", _NUMBER_BITS), _NUMBER_BITS)
    block = family_prefix.bitwiseXOR(block_index).alias("block")
    other_columns = families.drop("anchor", "n_chars").columns
    return checkpoint_and_release(
        join_group_table(families, oversized, "anchor", "left").select(
            block, *other_columns
        )
    )


def build_all_tiles(blocks: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return all pairs of blocks that share a bucket, including self-pairs."""
    membership = _get_bucket_membership(blocks, buckets)
    left, right = (membership.withColumnRenamed("block", name) for name in TILE)
    return (
        left.join(right, "bucket").filter("block_a <= block_b").select(*TILE).distinct()
    )


def build_adjacent_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each block with the next in its family. Single-block families produce no tiles."""
    block_ids = blocks.select(F.col("block").alias("block_b")).distinct()
    adjacent_pairs = block_ids.selectExpr(
        "block_b AS block_a", "try_add(block_b, 1) AS block_b"
    )
    return adjacent_pairs.join(block_ids.hint("merge"), "block_b", "left_semi").select(
        *TILE
    )


def build_tiles_outside_cores(blocks: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return all tiles except those within a single ``core``, which are never generated."""
    membership = _get_bucket_membership(
        blocks, buckets, F.coalesce("core", F.lit(_NO_CORE)).alias("core")
    )
    cores = membership.select("bucket", "core").distinct()
    left = membership.withColumnsRenamed({"block": "own_block", "core": "own_core"})
    is_outside_core = (F.col("own_core") < F.col("core")) | (
        F.col("own_core") == F.lit(_NO_CORE)
    )
    pairs = (
        left.join(cores, "bucket")
        .filter(is_outside_core)
        .join(membership, ["bucket", "core"])
    )
    ordered_blocks = (func("own_block", "block") for func in (F.least, F.greatest))
    return pairs.select(*ordered_blocks).toDF(*TILE).distinct()


def with_signatures(tiles: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each tile to the signatures in both of its blocks, giving one row per tile and text."""
    tile_blocks = tiles.withColumn("block", F.explode(F.array_distinct(F.array(*TILE))))
    return tile_blocks.join(blocks.hint("merge"), "block").select(
        *TILE, "block", "node", "signature"
    )


def tile_number() -> Column:
    """Number a family's tiles consecutively, since hashing full tiles would skew partitions."""
    index_a, index_b = (F.col(name).bitwiseAND(2**_NUMBER_BITS - 1) for name in TILE)
    family_hash = F.hash(*(F.shiftright(name, _NUMBER_BITS) for name in TILE))
    return family_hash + F.shiftright(index_b * (index_b + 1), 1) + index_a


def _find_oversized_groups(
    texts: DataFrame, key: str, texts_per_block: int
) -> DataFrame:
    """Return the groups that need more than one block, with their ``n_rows`` and ``n_blocks``."""
    n_blocks = F.ceil(
        F.greatest(F.count("*") / texts_per_block, F.sum("n_chars") / _CHARS_PER_BLOCK)
    )
    groups = texts.groupBy(key).agg(
        F.count("*").alias("n_rows"), n_blocks.alias("n_blocks")
    )
    return checkpoint_and_release(groups.filter(F.col("n_blocks") > 1))


def _get_bucket_membership(
    blocks: DataFrame, buckets: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return the distinct (bucket, block) pairs where the block has a text in the bucket."""
    members = buckets.join(blocks.hint("merge"), "node")
    return members.select("bucket", "block", *extra_columns).distinct().hint("merge")
