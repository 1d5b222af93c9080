import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislewise.functions.messages import decode_body, encode_body
from aislewise.operators.frames import literal_frame
from aislewise.operators.json_objects import with_json_object
from tests.support.tables import evaluate_column_function


def parse_with_spark(spark, bodies):
    messages_df = literal_frame(spark, list(enumerate(bodies)), "id int, body binary")
    parsed_df = with_json_object(
        messages_df, decode_body(F.col("body")), ["a", "b"], "fields"
    )
    return [row.fields for row in parsed_df.orderBy("id").collect()]


@pytest.mark.usefixtures("either_ansi_mode")
def test_values_are_parsed_as_strings(spark):
    expected = {
        b'{"a": " x ", "b": 3}': (" x ", "3"),
        b'{"a": "", "b": null}': ("", None),
        b'{"a": "null", "b": "3"}': ("null", "3"),
        b' {"b":4.0,"a":true}\n': ("true", "4.0"),
        b'{"a": NaN, "b": -Infinity}': ("NaN", "-Infinity"),
        b'{"a": "\\"NaN\\"", "b": "\\": NaN,"}': ('"NaN"', '": NaN,'),
        b'{"\\u0061": "\\u00e9\\ud83d\\ude00"}': ("é😀", None),
        b'{"a": {"k": [1, 2]}, "c": {"b": 1}}': ('{"k":[1,2]}', None),
        b'{"a": "first", "a": "last", "b": 1, "b": null}': ("last", None),
        b'{"a": "caf\xe9", "B": "wrong case"}': ("caf\ufffd", None),
        b'{"a": 4.50, "b":1e2}': ("4.50", "1e2"),
        b'{"a": 0.0001 , "b": 1e999\n}': ("0.0001", "1e999"),
        b'{"a": 12345678.5, "b": -0}': ("12345678.5", "-0"),
        b'{"a": {"b": 1.5, "c": ["}"]}, "b": -2.50E+1}': (
            '{"b":1.5,"c":["}"]}',
            "-2.50E+1",
        ),
        b'{"a": "\\": 1.50,", "b": 1.50}': ('": 1.50,', "1.50"),
        b"{}": (None, None),
        b" { } ": (None, None),
    }

    assert parse_with_spark(spark, list(expected)) == list(expected.values())


@pytest.mark.usefixtures("either_ansi_mode")
def test_returns_null_unless_body_is_single_valid_object(spark):
    # Synthetic bodies, deliberately malformed for this test.
    bodies = [
        None,
        b"",
        b"null",
        b"42",
        b"NaN",
        b'"a"',
        b'[{"a": "x"}]',
        b'{"a": "x", "b": "cut o',
        b'{"a": "x", "b": 1',
        b'{"a": "x", "b": 01}',
        b'{"a": "x", "b": 1} and more',
        b'{"a": "x"}{"a": "y"}',
        b'{"a": "x"},{"a": "y"}',
        b'{"a": "x"}]',
        b'{"a": "x"},null]',
        b'{"a": "x",}',
        b'{"a": 01.5}',
        b'{"a": 1.}',
        b'{"a": "x", "__end": "1"} junk}',
        b'{"a": "x", "__end": ""} junk}',
        b'{"a": {"b": "x"}',
        b'{"a": "x}',
        b'{"a": "\\q}',
        b"{'a': 'x'}",
        b"{NaN: 1}",
        b"\x1f\x8b\x08\xfe",
    ]

    assert parse_with_spark(spark, bodies) == [None] * len(bodies)


def parse_with_json_module(body):
    try:
        parsed = json.loads(body.decode(errors="replace"), parse_constant=str)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    values = (parsed.get("a"), parsed.get("b"))
    return tuple(
        v if v is None or isinstance(v, str) else json.dumps(v) for v in values
    )


def test_parsing_matches_json_module_on_mutated_bodies(spark):
    # Mutate a synthetic body by truncating, deleting and inserting bytes at every position.
    valid_body = '{"a": "é\\"N", "c": {"b": [1, NaN]}, "b": NaN}'.encode()
    insertions = [b"", *(bytes([byte]) for byte in b'{}[]",:\\ \n0N\xff')]
    bodies = [
        valid_body[:i] + insertion + suffix
        for i in range(len(valid_body) + 1)
        for insertion in insertions
        for suffix in (b"", b"}", valid_body[i:], valid_body[i + 1 :])
    ]

    assert dict(zip(bodies, parse_with_spark(spark, bodies))) == {
        b: parse_with_json_module(b) for b in bodies
    }


def test_large_bodies_are_parsed_without_truncation(spark):
    text = 'say "NaN" \\ ' * 100_000
    body = json.dumps({"a": text, "b": float("nan")}).encode()

    assert parse_with_spark(spark, [body]) == [(text, "NaN")]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(), min_size=40))
def test_arbitrary_text_round_trips_through_encoding_and_parsing(spark, texts):
    bodies = evaluate_column_function(
        spark, lambda text: encode_body({"a": text, "b": text}), texts
    )

    assert parse_with_spark(spark, bodies) == [(text, text) for text in texts]
