"""Filter out low-quality lines, then reject documents that lose too much text or are repetitive.

All rules are row-level Spark SQL expressions, so there is no shuffle and no Python on executors.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.columns import let, text_or_empty, with_struct_fields

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>{}!?]"
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(?:\s|\z)|[。！？؟।]"""
_MENU_SEPARATOR = r"\s[|»›>·•/](?=\s|\z)"
_REPEAT_WINDOW = 5

# Site navigation links and buttons, and phrases from legal and technical notices.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "public license",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line is *boilerplate* if it has a listed phrase and at most ``max_notice_chars`` characters;
    longer lines are treated as prose. It is *navigation* if it is just a listed label, or has two
    or more separators and at most ``max_menu_item_chars`` characters per item. It fails on
    *punctuation* if it has no sentence terminator, or if it has three or more symbols such as
    ``#``, ``{`` and ``!`` and they exceed ``max_noise_share`` of its characters.
    """

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_notice_chars: int = 200
    max_menu_item_chars: int = 25
    max_noise_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20

    def line_fault(self, line: Column) -> Column:
        """Return the name of the first rule a line fails, or null. Blank lines always pass."""
        length = F.length(line)
        notice_pattern = f"(?iu){_alternation_pattern(self.boilerplate_phrases)}"
        label_pattern = rf"(?iu)\A[\s\p{{P}}]*+{_alternation_pattern(self.navigation_labels)}[\s\p{{P}}]*+\z"
        is_menu = let(
            F.regexp_count(line, F.lit(_MENU_SEPARATOR)),
            lambda count: (count >= 2)
            & (length <= (count + 1) * self.max_menu_item_chars),
        )
        max_noise_chars = F.greatest(length * self.max_noise_share, F.lit(2))
        is_noisy = F.regexp_count(line, F.lit(_NOISE)) > max_noise_chars
        return (
            F.when(~line.rlike(_WORD), None)
            .when(
                (length <= self.max_notice_chars) & line.rlike(notice_pattern),
                "boilerplate",
            )
            .when(is_menu | line.rlike(label_pattern), "navigation")
            .when(is_noisy | ~line.rlike(_SENTENCE_END), "punctuation")
        )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each document's cleaned text, quality metrics and ``kept`` flag.

    ``clean_text`` omits the lines that fail a rule. They are counted in ``n_boilerplate_lines``,
    ``n_navigation_lines`` and ``n_punctuation_lines``, and ``lost_share`` is the fraction of
    characters removed.

    Metrics on the original text are ``n_words`` (split on ASCII whitespace), ``word_chars``,
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (non-blank duplicates of an earlier line) and
    ``n_repeat_words`` (words inside a repeated 5-gram). ``base_failed`` flags too few words or too
    many repeated ones. A document is kept if it passes those checks and loses no more than the
    allowed share. Removing a single boilerplate line, such as a licence notice under a short text,
    is exempt from that limit as long as some text remains.

    Each row is evaluated independently and in full, regardless of id or length. A null text is
    treated as empty: all its metrics are 0 and it is not kept.
    """
    text = text_or_empty()
    with_metrics = with_struct_fields(documents, _compute_base_metrics(text, rules))
    cleaned = with_struct_fields(with_metrics, _clean_lines(text, rules))
    lost_share = F.col("lost_share")
    n_other_removed = F.col("n_navigation_lines") + F.col("n_punctuation_lines")
    lost_only_notice = (
        (F.col("n_boilerplate_lines") == 1) & (n_other_removed == 0) & (lost_share < 1)
    )
    is_kept = ~F.col("base_failed") & (
        (lost_share <= rules.max_lost_share) | lost_only_notice
    )
    return cleaned.withColumn("kept", is_kept)


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return F.struct(line.alias("line"), rules.line_fault(line).alias("fault"))

    def summarise_lines(lines: Column) -> Column:
        def count_failures(rule_name: str) -> Column:
            failing = F.filter(lines, lambda line: line["fault"] == rule_name)
            return F.size(failing).cast("bigint").alias(f"n_{rule_name}_lines")

        def build_result(clean_text: Column) -> Column:
            lost_share = (F.length(text) - F.length(clean_text)) / F.greatest(
                F.length(text), F.lit(1)
            )
            counts = map(count_failures, ("boilerplate", "navigation", "punctuation"))
            return F.struct(
                clean_text.alias("clean_text"), *counts, lost_share.alias("lost_share")
            )

        passing = F.filter(lines, lambda line: line["fault"].isNull())
        return let(F.array_join(passing["line"], "\n"), build_result)

    return let(F.transform(F.split(text, "\n"), classify_line), summarise_lines)


def _compute_base_metrics(text: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def build_metrics(words: Column, n_repeated: Column) -> Column:
        n_words = F.size(words).cast("bigint")
        is_repetitive = 100 * n_repeated > rules.max_repeat_percent * n_words
        return F.struct(
            n_words.alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
            let(non_blank_lines, _count_duplicates).cast("bigint").alias("n_dup_lines"),
            n_repeated.alias("n_repeat_words"),
            ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        )

    return let(
        F.regexp_extract_all(text, F.lit(_WORD), 0),
        lambda words: let(
            _count_repeated_words(words),
            lambda n_repeated: build_metrics(words, n_repeated),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                *(F.get(sorted_ngrams, index + step)["text"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(repeated_starts, index - 1), F.lit(_REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(repeated_starts, count_new_words),
            F.lit(0),
            lambda total, n: total + n,
        )

    # Fast path: most texts have no repeats, and unique hashes prove it without building and
    # sorting the n-gram strings.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    exact_count = let(
        let(
            F.sort_array(F.transform(starts, build_ngram_struct)), find_repeated_starts
        ),
        count_covered_words,
    )
    fast_path = F.when(F.size(words) <= _REPEAT_WINDOW, 0).when(
        let(hashes, _count_duplicates) == 0, 0
    )
    return fast_path.otherwise(exact_count).cast("bigint")


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier one."""
    return F.size(values) - F.size(F.array_distinct(values))


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
