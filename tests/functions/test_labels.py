from datetime import date

from pyspark.sql import functions as F

from aislewise.functions.arithmetic import most_frequent_label, exact_product
from aislewise.functions.dates import utc_date
from aislewise.functions.scores import ordinal_score
from aislewise.functions.text import normalize_code, spelling_key, trim_label
from aislewise.operators.frames import literal_frame
from tests.support.settings import session_settings
from tests.support.tables import evaluate_column_function, utc


def test_trim_label_strips_only_spaces(spark):
    assert evaluate_column_function(
        spark, trim_label, [" \ta ", "a\u00a0 ", "  ", None]
    ) == [
        "\ta",
        "a\u00a0",
        "",
        None,
    ]


def test_normalize_code_uses_unicode_uppercasing(spark):
    assert evaluate_column_function(
        spark, normalize_code, [" côte ", "Straße", None]
    ) == ["CÔTE", "STRASSE", None]


def test_spelling_variants_normalize_to_same_key(spark):
    spellings = ["Café shut", "\tCAFE\u0301\u00a0\u2003 Shut ", None]

    assert evaluate_column_function(spark, spelling_key, spellings) == [
        "café shut",
        "café shut",
        None,
    ]


def test_ordinal_score_requires_exact_match(spark):
    answers = ["No", "Sometimes", "Yes", "yes", "Yes ", "Maybe", None]

    scores = evaluate_column_function(
        spark, lambda answer: ordinal_score(answer, answers[:3]), answers
    )

    assert scores == [0, 1, 2, None, None, None, None]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        utc(2024, 3, 1),
        utc(2024, 2, 29, 23, 59, 59, 999_999),
        utc(1969, 12, 31, 23, 59),
    ]

    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        dates = evaluate_column_function(spark, utc_date, timestamps, "timestamp")

    assert dates == [date(2024, 3, 1), date(2024, 2, 29), date(1969, 12, 31)]


def test_most_frequent_label_skips_nulls_and_breaks_ties_by_code_point(spark):
    counts = [(None, 9), ("😀", 2), ("\uff21", 2), ("a", 1)]
    labels_df = literal_frame(spark, counts, "label string, count bigint")

    assert labels_df.select(
        most_frequent_label(F.col("label"), F.col("count"))
    ).first()[0] == ("\uff21", 2)


def test_exact_product_preserves_precision_for_large_counts(spark):
    count = 10**15 + 1

    assert evaluate_column_function(
        spark, lambda n: exact_product(n, n), [count], "bigint"
    ) == [count * count]
