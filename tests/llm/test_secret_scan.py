"""All credentials in these tests are synthetic and come from a seeded random generator."""

import hashlib
import math
import random
import re
import string
from unittest.mock import Mock

import numpy as np
import pytest

from aislewise.llm import secret_scan as scanner
from aislewise.llm.automata import Automaton
from aislewise.llm.queries import secret_scan
from aislewise.llm.secret_scan import (
    RULES,
    CredentialGrammar,
    extract_credentials_by_rule,
    scan_secrets,
)
from aislewise.operators.frames import literal_frame
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, generate_prose
from tests.support.tables import assert_same_rows

HEX = "0123456789abcdef"
BASE62 = string.digits + string.ascii_letters
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def generate_fake_credentials(prefix, alphabet, length, count, seed=0):
    rng = random.Random(f"{prefix} {seed}")
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def find_regex_spans(text):
    matches = sorted(
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def generate_fuzz_texts(count):
    """Generate random texts from credential fragments, padding, dots and non-ASCII characters."""
    fragments = [
        "password",
        "PassWd",
        "SECRET",
        "token",
        "apiKey",
        "API_key",
        "paſſword",
        "AKIA",
    ]
    fragments += [
        "0f" * 6,
        "Z" * 8,
        "a" * 11,
        "." * 12,
        "==",
        *"=:'\" .-_+/x?\n\0é😀İ\u212a٣",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(count)]


def test_formats_with_same_body_share_states_and_enforce_length():
    examples = generate_fake_credentials(
        "live_", BASE62, 20, 200
    ) + generate_fake_credentials("demo_", BASE62, 20, 200)
    automaton = Automaton.infer(examples)
    [held_out] = generate_fake_credentials("demo_", BASE62, 20, 1, seed=1)

    assert len(automaton.moves) == 1 + 2 * 3 + 1 + 21
    assert automaton.log_likelihood(held_out) == pytest.approx(
        -1 - 20 * math.log2(62), abs=3
    )
    for invalid in (held_out[:-1], f"{held_out}a", held_out.replace("demo", "dive")):
        assert automaton.log_likelihood(invalid) == -math.inf


def test_variable_length_format_is_inferred_as_self_loop():
    rng = random.Random(0)
    lengths = (int(rng.expovariate(0.1)) for _ in range(500))

    automaton = Automaton.infer(
        [f"n{''.join(rng.choices(string.digits, k=n))}" for n in lengths]
    )

    assert len(automaton.moves) == 2
    total_probability = sum(
        10**n * 2 ** automaton.log_likelihood(f"n{'7' * n}") for n in range(250)
    )
    assert total_probability == pytest.approx(1)


def test_detects_held_out_credentials_without_false_positives(spark):
    formats = {"shop": ("shop_", BASE62, 24), "depot": ("DP-", HEX, 16)}
    train_rows = [
        (kind, secret)
        for kind, spec in formats.items()
        for secret in generate_fake_credentials(*spec, 100)
    ]
    train_rows += [
        (None, "no kind"),
        ("shop", None),
        ("rare", "only_one_example_of_it"),
    ]
    held_out = [
        (kind, secret)
        for kind, spec in formats.items()
        for secret in generate_fake_credentials(*spec, 30, 1)
    ]
    negatives = ["internationalization", "shop_opening_hours_on_sundays"]
    negatives += generate_fake_credentials("", BASE62, 29, 30)
    texts = [
        f"😀 use {word}." for word in (*(secret for _, secret in held_out), *negatives)
    ]
    documents_df = make_documents_df(
        spark, [*texts, " ".join(generate_fake_credentials("", BASE62, 40, 2000))]
    )

    credentials_df = literal_frame(spark, train_rows, "kind string, secret string")
    grammar = CredentialGrammar.fit(credentials_df, documents_df)
    detections = collect_sorted_by_id(scan_secrets(documents_df, grammar), "secrets")

    spans = [
        [(span["format"], span["start"], span["end"]) for span in doc_spans]
        for doc_spans in detections
    ]
    assert (
        spans == [[(kind, 6, 6 + len(secret))] for kind, secret in held_out] + [[]] * 33
    )


def test_query_matches_rules_and_detects_standalone_credentials(spark, tmp_path):
    *passwords, standalone_secret = generate_fake_credentials("", HEX, 18, 40)
    [access_key] = generate_fake_credentials("AKIA", string.ascii_uppercase, 16, 1)
    [token] = generate_fake_credentials("npm_", BASE62, 36, 1)
    texts = [
        f"it is {standalone_secret} or {token}.",
        None,
        "",
        f"😀 API_KEY' : '{'ab' * 12}' {access_key} {access_key[:-1]} {'a' * 23}",
        "token=token: abcdefg paſſword=abcdefg secret=12345",
        f"{generate_prose(0, 100_000)} Token={access_key}",
        *(f"password={password}" for password in passwords),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = secret_scan(spark, str(tmp_path))
    actual = collect_sorted_by_id(
        result_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )

    for text, (*counts, digest, spans) in zip(texts[1:], actual[1:], strict=True):
        assert spans == ",".join(find_regex_spans(text or ""))
        assert digest == hashlib.sha256(spans.encode()).hexdigest()
        assert counts == [spans.count(kind) for kind, *_ in PATTERNS]
    assert actual[0] == (
        0,
        0,
        0,
        hashlib.sha256().hexdigest(),
        "inferred:6:24,inferred:28:68",
    )
    assert actual[3][-1] == "assign:2:38,hex:14:38,access:40:60"


def test_assignment_span_covers_keyword_and_value(spark, tmp_path):
    expected = {
        "password=abcdef": (1, 0, 0, "assign:0:15"),
        "password=abcde": (0, 0, 0, ""),
        f'😀 my_TOKEN = "{"0f" * 12}"': (1, 0, 1, "assign:5:38,hex:14:38"),
        f"apikey:AKIA{'Z' * 16}": (1, 1, 0, "assign:0:27,access:7:27"),
        f"{'0' * 23}api_key=uvwxyz": (1, 0, 1, "hex:0:24,assign:23:37"),
    }
    make_documents_df(spark, list(expected)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result_df = secret_scan(spark, str(tmp_path))
    actual = collect_sorted_by_id(
        result_df, "n_assign", "n_access", "n_hex", "spans", "base_sha256"
    )

    assert actual == [
        (*counts, spans, hashlib.sha256(spans.encode()).hexdigest())
        for *counts, spans in expected.values()
    ]


def test_assignment_value_is_located_and_scored_without_keyword(spark):
    *train_secrets, held_out = generate_fake_credentials("shop_", BASE62, 24, 101)
    train_rows = [("shop", secret) for secret in train_secrets]
    credentials_df = literal_frame(spark, train_rows, "kind string, secret string")
    documents_df = make_documents_df(spark, [f"😀 secret: '{held_out}'", held_out])

    grammar = CredentialGrammar.fit(
        credentials_df, make_documents_df(spark, [generate_prose(0, 30)])
    )
    [assignment], [standalone] = collect_sorted_by_id(
        scan_secrets(documents_df, grammar), "secrets"
    )

    assert (assignment["start"], assignment["secret_start"], assignment["end"]) == (
        2,
        11,
        40,
    )
    assert (standalone["start"], standalone["secret_start"], standalone["end"]) == (
        0,
        0,
        29,
    )
    assert (assignment["format"], assignment["log_odds"]) == (
        "shop",
        standalone["log_odds"],
    )


def test_rule_span_sorts_before_inferred_span_with_same_start(spark):
    *train_secrets, held_out = generate_fake_credentials(
        f"{'0f' * 12}-", BASE62, 12, 101
    )
    train_rows = [("depot", secret) for secret in train_secrets]
    credentials_df = literal_frame(spark, train_rows, "kind string, secret string")

    grammar = CredentialGrammar.fit(
        credentials_df, make_documents_df(spark, [generate_prose(0, 30)])
    )
    [detections] = collect_sorted_by_id(
        scan_secrets(make_documents_df(spark, [held_out]), grammar), "secrets"
    )

    spans = [(span["kind"], span["start"], span["end"]) for span in detections]
    assert spans == [("hex", 0, 24), ("inferred", 0, 37)]


def test_prefiltered_search_matches_full_text_scan():
    for text in generate_fuzz_texts(20_000):
        candidates = [match.span() for match in scanner._find_candidates(text)]
        spans = scanner._find_secret_spans(text, CredentialGrammar({}, None), 10.0)

        assert candidates == [
            match.span() for match in scanner._CANDIDATE.finditer(text)
        ]
        assert [
            f"{kind}:{start}:{end}" for kind, start, end, *_ in spans
        ] == find_regex_spans(text)


def test_long_runs_end_at_delimiter_or_end_of_text():
    delimited_texts = [
        f"{'a' * 12}{chr(code_point)}{'b' * n}"
        for code_point in range(512)
        for n in (11, 12)
    ]

    for text in ("", *delimited_texts, *generate_fuzz_texts(2000)):
        expected = [match.span() for match in re.finditer(r"(?a)[\w+/.-]{12,}", text)]

        assert list(scanner._find_long_runs(text)) == expected


def test_skips_regex_matching_for_plain_prose(monkeypatch):
    mock_pattern = Mock()
    monkeypatch.setattr(scanner, "_CANDIDATE", mock_pattern)
    for rule in RULES.values():
        monkeypatch.setitem(vars(rule), "_compiled", mock_pattern)

    assert (
        scanner._find_secret_spans(
            f"Café: {generate_prose(0, 1000)}", CredentialGrammar({}, None), 10.0
        )
        == []
    )
    assert mock_pattern.mock_calls == []


@pytest.mark.parametrize("text", ["a secret password", "Note: tokens = split(token)"])
def test_skips_assignment_regex_for_keywords_without_assignment(monkeypatch, text):
    mock_pattern = Mock(**{"finditer.return_value": []})
    monkeypatch.setitem(vars(RULES["assign"]), "_compiled", mock_pattern)

    assert list(RULES["assign"].matches(text, [])) == []
    assert mock_pattern.mock_calls == []


@pytest.mark.parametrize(
    "name", ["Password", "passwd", "SECRET", "token", "apiKey", "API_KEY"]
)
def test_assignment_rule_matches_every_keyword_and_separator(name):
    for separator in ("=", ":", "':", '" =', f"{' ' * 100}: "):
        text = f"é😀 a=b {name}{separator}uvwxyz"

        assert [match.span() for match in RULES["assign"].matches(text, [])] == [
            (7, len(text))
        ]


def test_background_model_counts_all_bigrams_with_null_duplicate_and_long_texts(spark):
    texts = [
        None,
        "",
        *generate_fuzz_texts(3000) * 2,
        "ab" * 20_000,
        "the_last_candidate",
    ]

    background_model = scanner._fit_background_model(
        make_documents_df(spark, texts).coalesce(2)
    )

    counts = np.ones((128, 128))
    for text in filter(None, texts):
        for candidate in scanner._CANDIDATE.findall(text):
            for first, second in zip(f" {candidate}", f"{candidate} "):
                counts[ord(first), ord(second)] += 1
    assert np.array_equal(
        background_model, np.log2(counts / counts.sum(axis=1, keepdims=True)).ravel()
    )


def test_bigrams_are_counted_in_small_batches_across_texts(spark, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(scanner, "map_rows", map_rows_spy := Mock(wraps=scanner.map_rows))
        scanner._fit_background_model(make_documents_df(spark, [None]))
    count_partition = map_rows_spy.call_args.args[1]
    monkeypatch.setattr(
        scanner, "_bigrams", bigrams_spy := Mock(wraps=scanner._bigrams)
    )

    counts = dict(count_partition(iter([(b"internationalization",)] * 5000)))

    assert sum(counts.values()) == 21 * 5000
    assert 1 < bigrams_spy.call_count < 50


def test_preserves_rows_for_null_empty_and_duplicate_documents(spark, tmp_path):
    rows = [
        (1, "token=abcdef"),
        (1, "token=abcdef"),
        (1, None),
        (2, ""),
        (None, f"é {'0f' * 12}"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result_df = secret_scan(spark, str(tmp_path)).select("doc_id", "spans")

    assert_same_rows(
        result_df, [(1, "assign:0:12")] * 2 + [(1, ""), (2, ""), (None, "hex:2:26")]
    )


def test_jvm_rule_extraction_matches_python_reference_patterns(spark):
    texts = [None, "", *generate_fuzz_texts(5000)]

    credentials_df = extract_credentials_by_rule(make_documents_df(spark, texts))

    expected = [
        (kind, match[group])
        for text in texts
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    assert {kind for kind, _ in expected} == set(RULES)
    assert_same_rows(credentials_df, expected)


def test_assignment_rule_starts_with_lookahead_matching_all_keywords():
    rule = RULES["assign"]
    [lookahead] = re.findall(r"^\(\?i\)\(\?=(.*?)\)", rule.pattern)

    assert all(re.match(lookahead, keyword.decode()) for keyword in rule.keywords)
    assert not re.search(lookahead, "the quick brown fox")
