"""Mix sources to target weights by repeating each document a Poisson-distributed number of times.

A source's repetition rate is its target character count divided by its actual character count.
Each document's copy count is the inverse Poisson CDF for that rate, evaluated at a hash of the
document. This avoids ranking within a source and is deterministic across task retries.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.columns import document_key, let, unique_column_name, text_or_empty
from aislewise.llm.shuffles import join_group_table_adaptive, checkpoint_and_release
from aislewise.session import get_shuffle_partitions

Weights = Callable[[Column, Column], Column]
"""Maps a source's name and character count to its target weight. Only the ratios matter."""

_FRACTION_BITS = 53


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Weight sources by name. ``None`` matches the null source, and unlisted sources get 0."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")

    def get_weight(source: Column, n_chars: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))

    return get_weight


def tempered_weights(temperature: float = 2.0) -> Weights:
    """Weight sources by temperature-scaled size: 1 is proportional, and infinity is uniform."""
    if not temperature > 0:
        raise ValueError("The temperature must be positive")
    return lambda source, n_chars: F.pow(n_chars, 1 / temperature)


def compute_repetition_rates(
    documents: DataFrame, weights: Weights, epochs: float = 1.0
) -> DataFrame:
    """Return ``n_rows``, ``n_chars``, ``target_share`` and mean ``repetition_rate`` per source."""
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative")
    text_length = F.greatest(F.length(text_or_empty()), F.lit(1))
    sizes = documents.groupBy("source").agg(
        F.count("*").alias("n_rows"), F.sum(text_length).alias("n_chars")
    )
    sources = checkpoint_and_release(
        sizes.withColumn("weight", weights(F.col("source"), F.col("n_chars")))
    )
    total_weight, total_chars = (
        sources.select(F.sum(name)).scalar() for name in ("weight", "n_chars")
    )
    share = F.coalesce(F.try_divide("weight", total_weight), F.lit(0.0))
    rate = F.col("target_share") * epochs * total_chars / F.col("n_chars")
    shares = sources.withColumn("target_share", share).drop("weight")
    return shares.withColumn("repetition_rate", rate)


def mix_sources(
    documents: DataFrame, weights: Weights, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` gets its target share of the text.

    The result is expected to have ``epochs`` times the characters of the input. A document may be
    sampled several times or not at all. Its copies are numbered from 0 in ``copy_no``, and include
    their source's ``repetition_rate``. Rows are globally sorted by ``shuffle_key``, which depends
    on the seed and not on the input partitioning.

    Null is treated as a regular source, and weights for absent sources are ignored. A null or
    empty text counts as one character. Sampling hashes both id and text, so null and duplicate ids
    are sampled independently, and rows with the same id and text get the same copy count.
    """
    rates = compute_repetition_rates(documents, weights, epochs)
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct(F.col("source").alias("source"))
    key_col, rate_col, hash_col = (
        unique_column_name(documents, name) for name in ("key", "rate", "draw")
    )
    source_stats = F.struct("n_rows", "repetition_rate").alias(rate_col)
    rate_lookup = checkpoint_and_release(
        rates.select(join_key.alias(key_col), source_stats)
    )
    keyed = documents.withColumns(
        {key_col: join_key, hash_col: F.xxhash64(F.lit(seed), document_key())}
    )
    with_rates = join_group_table_adaptive(
        keyed, rate_lookup, key_col, size=f"{rate_col}.n_rows"
    )
    n_copies = poisson_quantile(
        _hash_to_uniform(F.col(hash_col)), F.col("repetition_rate")
    )
    copy_numbers = let(n_copies, lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)))
    copies = (
        with_rates.withColumn("repetition_rate", F.col(rate_col)["repetition_rate"])
        .withColumn("copy_no", F.explode(copy_numbers))
        .withColumn("shuffle_key", _hash_to_uniform(F.xxhash64(hash_col, "copy_no")))
        .drop(key_col, rate_col, hash_col)
    )
    # The keys are uniform, so equal-width range partitions avoid a global sort's sampling pass.
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    partitioned = copies.repartitionById(
        n_partitions, F.floor(F.col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Terms are computed in log space, because the first ones underflow for a mean above 745.
    """

    def make_state(log_term: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), cdf.alias("total"), count.alias("count")
        )

    def add_term(acc: Column, next_count: Column) -> Column:
        cdf = acc["total"] + F.exp(acc["log_term"])
        count = F.when(cdf <= probability, next_count).otherwise(acc["count"])
        return make_state(acc["log_term"] + F.log(mean / next_count), cdf, count)

    # The tail probability beyond this count is smaller than the precision of a double.
    max_count = F.ceil(mean + 10 * F.sqrt(mean) + 10).cast("int")
    initial_state = make_state(-mean, F.lit(0.0), F.lit(0))
    return F.aggregate(F.sequence(F.lit(1), max_count), initial_state, add_term)[
        "count"
    ]


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) / float(
        2**_FRACTION_BITS
    )
