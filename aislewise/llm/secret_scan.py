"""Detect credentials using fixed rules and grammars inferred from labelled credentials.

The rules match assigned values, access keys and long hexadecimal strings. The grammar learns the
formats of known credentials and detects them where no rule applies, such as a bare token in a
sentence. It compares a format's likelihood with a background model of the corpus's long strings,
so a word-like format does not produce false positives on ordinary words.
"""

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.automata import Automaton
from aislewise.llm.columns import text_or_empty
from aislewise.llm.tasks import decode, map_rows, text_bytes, map_texts
from aislewise.operators.ranking import top_per_group


@dataclass(frozen=True)
class SecretRule:
    """A regex, valid in both Python and Java, whose capture ``group`` is the secret.

    Every match must contain one of the lowercase ``keywords`` (case-insensitive) before a colon or
    equals sign, with only quotes and spaces between them. A rule without keywords must match only
    inside candidates, which are strings of 12 or more credential characters.
    """

    pattern: str
    group: int
    min_length: int
    keywords: tuple[bytes, ...] = ()

    def matches(self, text: str, candidates: list[re.Match]) -> Iterator[re.Match]:
        """Yield the matches in ``text``, prefiltering by keyword or candidate span."""
        if self.keywords:
            if self._assigns_to_keyword(text):
                yield from self._compiled.finditer(text)
        else:
            for candidate in candidates:
                if len(candidate[0]) >= self.min_length:
                    yield from self._compiled.finditer(text, *candidate.span())

    def _assigns_to_keyword(self, text: str) -> bool:
        if ":" not in text and "=" not in text:
            return False
        normalised = _encode_latin1(text).translate(
            _LOWER_WITH_COLON_AS_EQUALS, delete=b" \"'"
        )
        return self._sign_after_keyword.search(normalised) is not None

    @cached_property
    def _sign_after_keyword(self) -> re.Pattern:
        """A regex that uses lookbehinds at each equals sign to check all keywords in one pass."""
        return re.compile(
            b"=(?:%s)" % b"|".join(b"(?<=%s=)" % word for word in self.keywords)
        )

    @cached_property
    def _compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


RULES = {
    "assign": SecretRule(
        # The two-letter lookahead avoids trying every keyword at most positions.
        r"""(?i)(?=[apst][aeop])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        keywords=(b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"),
    ),
    "access": SecretRule(r"AKIA[A-Z0-9]+", group=0, min_length=20),
    # Java uses a single lookup table for listed characters, but tests ranges sequentially.
    "hex": SecretRule(r"[0123456789abcdef]{24,}", group=0, min_length=24),
}
INFERRED = "inferred"

_CANDIDATE = re.compile(r"""[\w+/-][\w+/.-]{10,}[\w+/-](?:==?(?![\w"'=]))?""", re.ASCII)
# Map credential characters to x and all others to a space, so long runs can be found by substring
# search, which skips ahead where a regex would examine every character.
_X_OR_SPACE = re.sub(rb"[^x]", b" ", re.sub(rb"[\w+/.-]", b"x", bytes(range(256))))
_LONG_RUN = b"x" * 12
_LOWER_WITH_COLON_AS_EQUALS = bytes(range(256)).lower().replace(b":", b"=")
_MIN_EXAMPLES = 10
_MAX_EXAMPLE_LENGTH = 256
_MAX_KINDS = 1000
_BATCH_CHARACTERS = 2**14
_ASCII = 128


@dataclass(frozen=True)
class CredentialGrammar:
    """One automaton per credential kind, plus a background model of log2 bigram probabilities."""

    formats: Mapping[str, Automaton]
    background: np.ndarray

    @classmethod
    def fit(
        cls,
        credentials: DataFrame,
        corpus: DataFrame,
        max_examples_per_kind: int = 1000,
    ) -> "CredentialGrammar":
        """Fit formats on ``kind`` and ``secret`` rows, and the background on all corpus ``text``.

        Each kind is trained on at most ``max_examples_per_kind`` distinct secrets, sampled by
        hash, and is skipped if it has fewer than 10. Nulls and secrets longer than 256 characters
        are ignored.
        """
        valid = credentials.select("kind", "secret").dropna()
        valid = valid.filter(
            F.length("secret").between(1, _MAX_EXAMPLE_LENGTH)
        ).distinct()
        sort_keys = [F.xxhash64("secret"), F.col("secret")]
        sample = top_per_group(
            valid, ["kind"], sort_keys, max_examples_per_kind, "rank"
        )
        examples = defaultdict(list)
        for kind, secret, _ in sorted(
            sample.take(_MAX_KINDS * max_examples_per_kind + 1)
        ):
            examples[kind].append(secret)
        if len(examples) > _MAX_KINDS:
            raise ValueError(f"The credentials have more than {_MAX_KINDS} kinds")
        formats = {
            kind: Automaton.infer(secrets)
            for kind, secrets in examples.items()
            if len(secrets) >= _MIN_EXAMPLES
        }
        return cls(formats, _fit_background_model(corpus))

    def score(self, candidate: str) -> tuple[str | None, float | None]:
        """Return the most likely format and its log2 odds against the background, if any fits."""
        best_kind, best_log_likelihood = None, -math.inf
        for kind, automaton in self._formats_by_initial.get(candidate[:1], ()):
            if (
                log_likelihood := automaton.log_likelihood(candidate)
            ) > best_log_likelihood:
                best_kind = kind
                best_log_likelihood = log_likelihood
        if best_kind is None:
            return None, None
        return best_kind, best_log_likelihood - float(
            self.background[_bigrams([candidate])].sum()
        )

    @cached_property
    def _formats_by_initial(self) -> dict[str, list[tuple[str, Automaton]]]:
        by_initial = defaultdict(list)
        for kind, automaton in self.formats.items():
            for initial in automaton.moves[0]:
                by_initial[initial].append((kind, automaton))
        return by_initial


def extract_credentials_by_rule(documents: DataFrame) -> DataFrame:
    """Extract rule matches as ``kind`` and ``secret`` rows, for training without labelled data."""

    def extract_matches(kind: str, rule: SecretRule) -> Column:
        matches = F.regexp_extract_all(text_or_empty(), F.lit(rule.pattern), rule.group)
        return F.transform(
            F.filter(matches, lambda secret: F.length(secret) >= rule.min_length),
            lambda secret: F.struct(F.lit(kind).alias("kind"), secret.alias("secret")),
        )

    return documents.select(
        F.inline(F.concat(*(extract_matches(*entry) for entry in RULES.items())))
    )


def scan_secrets(
    documents: DataFrame, grammar: CredentialGrammar, min_log_odds: float = 10.0
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end``, ``format`` and ``log_odds`` of each span.

    Offsets are zero-based code points, and the end is exclusive. Spans are sorted by start, then
    by rule order. Rule spans are always kept, and may overlap those of another rule. Any other
    string of 12 or more credential characters is added, with the kind ``inferred``, if its log2
    odds under some format against the background model are at least ``min_log_odds``.

    A rule's span covers its full match, so an assignment's span begins at the keyword. The secret
    itself runs from ``secret_start`` to the end of the span, and only that part is scored.

    Each row is scanned independently and in full. A null or empty text has no spans.
    """
    broadcast_grammar = documents.sparkSession.sparkContext.broadcast(grammar)
    return map_texts(
        documents,
        lambda texts: (
            (_find_secret_spans(text, broadcast_grammar.value, min_log_odds),)
            for text in texts
        ),
        "secrets array<struct<kind string, start int, end int, format string, log_odds double, "
        "secret_start int>>",
    )


def _find_secret_spans(
    text: str, grammar: CredentialGrammar, min_log_odds: float
) -> list[tuple]:
    candidates = list(_find_candidates(text))
    spans = [
        (
            kind,
            *match.span(),
            *grammar.score(match[rule.group]),
            match.start(rule.group),
        )
        for kind, rule in RULES.items()
        for match in rule.matches(text, candidates)
        if len(match[rule.group]) >= rule.min_length
    ]
    spans.sort(key=lambda span: span[1])
    starts = [span[1] for span in spans]
    running_max_end = list(accumulate((span[2] for span in spans), max, initial=0))
    for match in candidates:
        kind, log_odds = grammar.score(match[0])
        if kind is None or log_odds < min_log_odds:
            continue
        if running_max_end[bisect_right(starts, match.start())] < match.end():
            spans.append((INFERRED, *match.span(), kind, log_odds, match.start()))
    return sorted(spans, key=lambda span: span[1])


def _find_candidates(text: str) -> Iterator[re.Match]:
    """Yield all ``_CANDIDATE`` matches. Each long run of credential characters has at most one."""
    for start, end in _find_long_runs(text):
        # The regex reads past the run: up to two padding characters plus one of lookahead.
        if match := _CANDIDATE.search(text, start, end + 3):
            yield match


def _find_long_runs(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each run of 12 or more credential characters."""
    mask = _encode_latin1(text).translate(_X_OR_SPACE) + b" "
    end = 0
    while (start := mask.find(_LONG_RUN, end)) >= 0:
        end = mask.find(b" ", start)
        yield start, end


def _encode_latin1(text: str) -> bytes:
    """Encode as Latin-1, replacing unsupported code points with ``?`` to preserve offsets."""
    return text.encode("latin-1", "replace")


def _fit_background_model(corpus: DataFrame) -> np.ndarray:
    """Estimate log2 bigram probabilities from all corpus candidates, with add-one smoothing."""

    def count_bigrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(_ASCII**2, np.int64)
        candidates = (
            match[0] for (text,) in rows for match in _find_candidates(decode(text))
        )
        for batch in _batch_candidates(candidates):
            counts += np.bincount(_bigrams(batch), minlength=len(counts))
        return zip(np.flatnonzero(counts).tolist(), counts[counts > 0].tolist())

    partial_counts = map_rows(
        corpus.select(text_bytes()), count_bigrams, "bigram int, count bigint"
    )
    counts = np.ones((_ASCII, _ASCII))
    for bigram, count in partial_counts.groupBy("bigram").sum("count").collect():
        counts.flat[bigram] += count
    return np.log2(counts / counts.sum(axis=1, keepdims=True)).ravel()


def _batch_candidates(candidates: Iterator[str]) -> Iterator[list[str]]:
    """Yield batches large enough to amortise NumPy call overhead while keeping memory use low."""
    batch, n_chars = [], 0
    for candidate in candidates:
        batch.append(candidate)
        n_chars += len(candidate)
        if n_chars >= _BATCH_CHARACTERS:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _bigrams(candidates: list[str]) -> np.ndarray:
    """Return the index of every character bigram, using a space as the string boundary marker."""
    codes = np.frombuffer(f" {' '.join(candidates)} ".encode("ascii"), np.uint8).astype(
        np.intp
    )
    return codes[:-1] * _ASCII + codes[1:]
