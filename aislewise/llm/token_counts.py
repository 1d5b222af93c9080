"""Compute exact token counts without re-encoding every word occurrence or shuffling words.

A tokenizer splits text into pre-tokens and encodes each independently, so a text's token count is
the sum of its pre-tokens' encoded lengths. Tasks look these up in a two-tier cache: a broadcast
table of frequent pre-tokens, backed by a per-worker LRU cache that encodes on a miss.
"""

import json
import re
import sys
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache, cached_property, lru_cache
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from aislewise.llm.frequent import find_frequent_strings
from aislewise.llm.tasks import text_bytes, map_texts

_MAX_CACHED_LENGTH = 48
_WORKER_CACHE_SIZE = 300_000
_CHARS_PER_BATCH = 1_000_000
_ADDED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer definition, its pre-tokenization regex, and frequent pre-token lengths."""

    definition: str
    pattern: str | None
    frequent: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> "TokenCounter":
        """Load a ``tokenizers`` JSON file. Executors receive its content and need no local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if any(
            token[flag]
            for token in config["added_tokens"]
            for flag in _ADDED_TOKEN_FLAGS
        ):
            raise ValueError(
                f"{path} has special tokens that depend on the text around them"
            )
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        return cls(definition, _byte_level_pattern() if is_byte_level else None)

    def tuned_to(
        self, documents: DataFrame, table_size: int = 200_000
    ) -> "TokenCounter":
        """Return a copy with a lookup table of the corpus's top ``table_size`` pre-tokens at most.

        The table is only an optimization. Counts are exact regardless of its contents.
        """
        broadcast_counter = documents.sparkSession.sparkContext.broadcast(
            replace(self, frequent={})
        )

        def get_cacheable_pre_tokens(word: str) -> Iterable[str]:
            pre_tokens = broadcast_counter.value.pre_tokens(word)
            return (
                pre_token
                for pre_token in pre_tokens
                if len(pre_token) <= _MAX_CACHED_LENGTH
            )

        most_frequent = find_frequent_strings(
            documents, get_cacheable_pre_tokens, table_size
        )
        return replace(
            self,
            frequent={
                pre_token: self.encoded_length(pre_token) for pre_token in most_frequent
            },
        )

    def count(self, text: str) -> int:
        """Count the tokens in a text, excluding special tokens the tokenizer would add."""
        segments = self._special_strings.split(text)
        pre_tokens = chain.from_iterable(map(self.pre_tokens, segments))
        return sum(map(self._lengths.__getitem__, pre_tokens)) + len(segments) - 1

    def pre_tokens(self, text: str) -> Iterable[str]:
        """Split a text into pre-tokens, as the tokenizer does before applying merges."""
        if self.pattern is None:
            normalizer = self._tokenizer.normalizer
            pre_tokenizer = self._tokenizer.pre_tokenizer
            normalized = normalizer.normalize_str(text) if normalizer else text
            return (
                [
                    pre_token
                    for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
                if pre_tokenizer
                else [normalized]
            )
        if len(text) > _CHARS_PER_BATCH:
            return map(re.Match.group, self._cutter.finditer(text))
        return self._cutter.findall(text)

    def encoded_length(self, pre_token: str) -> int:
        """Encode a pre-token and return its token count."""
        if self.pattern is not None:
            pre_token = (
                pre_token.encode().decode("latin-1").translate(_byte_level_char_map())
            )
        return len(self._model.tokenize(pre_token))

    def __getstate__(self) -> dict:
        """Exclude process-local caches from pickling."""
        return {
            "definition": self.definition,
            "pattern": self.pattern,
            "frequent": self.frequent,
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> models.Model:
        return self._tokenizer.model

    @cached_property
    def _cutter(self) -> re.Pattern:
        return re.compile(self.pattern)

    @cached_property
    def _special_strings(self) -> re.Pattern:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return re.compile(
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )

    @cached_property
    def _lengths(self) -> "_TwoTiers":
        return _TwoTiers(self.frequent, self.encoded_length)


def count_tokens(documents: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add each text's UTF-8 size as ``n_bytes`` and its exact token count as ``n_tokens``.

    No truncation or padding is applied and no tokens are added. A special token appearing in the
    text counts as one token. Each row is counted independently and in full, and null text is
    treated as empty.
    """
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(counter)
    with_byte_counts = documents.withColumn(
        "n_bytes", F.length(text_bytes()).cast("bigint")
    )
    return map_texts(
        with_byte_counts,
        lambda texts: ((broadcast_counter.value.count(text),) for text in texts),
        "n_tokens bigint",
    )


class _TwoTiers(dict):
    """Encoded lengths of frequent pre-tokens, falling back to an LRU cache on a miss."""

    def __init__(
        self, frequent: Mapping[str, int], encode: Callable[[str], int]
    ) -> None:
        super().__init__(frequent)
        self._encode = encode
        self._recent = lru_cache(_WORKER_CACHE_SIZE)(encode)

    def __missing__(self, pre_token: str) -> int:
        return (
            self._recent(pre_token)
            if len(pre_token) <= _MAX_CACHED_LENGTH
            else self._encode(pre_token)
        )


@cache
def _byte_level_char_map() -> dict[int, int]:
    """Map bytes to the byte-level alphabet, in which non-printable bytes start at U+0100."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    non_printable = [byte for byte in range(256) if chr(byte) not in alphabet]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + n for n, byte in enumerate(non_printable)
    }


@cache
def _byte_level_pattern() -> str:
    """Build a Python regex equivalent to the byte-level pre-tokenizer but several times faster.

    The letter, number and whitespace classes are derived from the tokenizer library, since Python
    may use a different Unicode version. Pre-tokenizing all code points in order yields the
    contiguous ranges of each class.
    """
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    ranges = {"a": "A-Za-z", "0": "0-9", "\t": r"\t-\r "}
    planes = (
        range(first, first + 0x10000)
        for first in range(0x10000, sys.maxunicode, 0x10000)
    )
    for code_points in (range(0x80, 0xD800), range(0xE000, 0x10000), *planes):
        chars = "".join(map(chr, code_points))
        for _, (start, end) in pre_tokenize(chars):
            for sample_char in ranges:
                if len(pre_tokenize(sample_char + chars[start])) == 1:
                    ranges[sample_char] += f"{chars[start]}-{chars[end - 1]}"
    letters, numbers, spaces = ranges.values()
    return (
        f" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )
