import csv
from itertools import product

from aislewise.functions import csv_lines
from tests.support.tables import evaluate_column_function

ALL_SHORT_LINES = [
    "".join(chars) for length in range(1, 7) for chars in product('a," ', repeat=length)
]


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    expected = [next(csv.reader([line])) for line in ALL_SHORT_LINES]

    assert (
        evaluate_column_function(spark, csv_lines.split_fields, ALL_SHORT_LINES)
        == expected
    )


def test_has_open_quote_matches_csv_module_line_continuation(spark):
    expected = [len(list(csv.reader([line, "next"]))) == 1 for line in ALL_SHORT_LINES]

    assert (
        evaluate_column_function(spark, csv_lines.has_open_quote, ALL_SHORT_LINES)
        == expected
    )


def test_long_fields_are_not_truncated(spark):
    text = 'a "b", ' * 100_000
    line = '"' + text.replace('"', '""') + '"' + ",x" * 50_000

    assert evaluate_column_function(spark, csv_lines.split_fields, [line]) == [
        [text] + ["x"] * 50_000
    ]
    assert evaluate_column_function(spark, csv_lines.has_open_quote, [line]) == [False]


def test_header_detection_skips_bom_and_blank_lines(spark):
    files = ["a,b\r\n1,2", "\ufeff\n  \r\n a\n", "\t\nx", "", "\ufeff", "\n  "]

    assert evaluate_column_function(spark, csv_lines.header_line, files) == [
        "a,b",
        " a",
        "\t",
        None,
        None,
        None,
    ]
    assert evaluate_column_function(spark, csv_lines.header_line_number, files[:3]) == [
        1,
        3,
        1,
    ]


def test_splits_lines_only_on_lf_and_crlf(spark):
    lines = evaluate_column_function(
        spark, csv_lines.split_lines, ["\ufeffa\r\nb\rc\u2028d\n"]
    )

    assert lines == [["a", "b\rc\u2028d", ""]]
