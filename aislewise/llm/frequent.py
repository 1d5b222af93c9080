"""Find the most frequent strings in a corpus in bounded memory, without shuffling by string.

Each task builds an approximate top-k summary and emits it as a single JSON value. The summaries
are merged by tree aggregation, so each task processes only a few of them.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame

from aislewise.llm.shuffles import checkpoint_and_release
from aislewise.llm.tasks import decode, map_rows, text_bytes

_SUMMARY_SCHEMA = "counts string"
_SUMMARIES_PER_MERGE = 32
_CAPACITY_FACTOR = 3


def find_frequent_strings(
    documents: DataFrame, tokenize: Callable[[str], Iterable[str]], k: int
) -> list[str]:
    """Return up to ``k`` of the most frequent strings that ``tokenize`` yields from corpus words.

    ``tokenize`` receives each distinct word once per task, with a leading space. Rare strings are
    evicted during aggregation, so results near the cutoff depend on the input partitioning.
    """

    def summarise_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        string_counts = Counter()
        for word, count in _approximate_top_k(
            (text.split(b" ") for (text,) in rows), k
        ):
            for string in tokenize(f" {decode(word)}"):
                string_counts[string] += count
        yield (
            json.dumps(
                {string: n for string, n in string_counts.most_common(k) if n > 1}
            ),
        )

    def merge_summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
        yield (
            json.dumps(
                dict(_approximate_top_k((json.loads(counts) for (counts,) in rows), k))
            ),
        )

    summaries = checkpoint_and_release(
        map_rows(documents.select(text_bytes()), summarise_partition, _SUMMARY_SCHEMA)
    )
    n_summaries = summaries.count()
    while n_summaries > 1:
        n_summaries = math.ceil(n_summaries / _SUMMARIES_PER_MERGE)
        summaries = map_rows(
            summaries.repartition(n_summaries), merge_summaries, _SUMMARY_SCHEMA
        )
    return [
        string for (counts,) in summaries.collect() for string in json.loads(counts)
    ]


def _approximate_top_k(batches: Iterable[Iterable | Mapping], k: int) -> list[tuple]:
    """Return the top ``k`` over batches of values or counts, evicting rare ones to bound memory."""
    counts = Counter()
    for batch in batches:
        counts.update(batch)
        if len(counts) > _CAPACITY_FACTOR * k:
            counts = Counter(dict(counts.most_common(k)))
    return counts.most_common(k)
