import os

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from aislewise.operators.frames import literal_frame
from aislewise.sources.csv_files import CsvSource, as_csv_feed, select_by_header
from aislewise.sources.feeds import SURVEY
from aislewise.sources.landing import get_latest_deliveries, read_landing_folder
from aislewise.sources.streams import normalize_messages, replay, split_by_time
from aislewise.sources.survey import EXPORT_HEADERS, read_survey
from aislewise.sources.tables import table_path
from aislewise.streaming.runner import for_each_batch
from tests.support.records import message
from tests.support.tables import assert_same_rows, make_raw_table, collect_rows, utc


def make_csv_source(directory, **files):
    for name, content in files.items():
        (directory / f"{name}.csv").write_text(content, encoding="utf-8")
    return CsvSource(str(directory))


def test_csv_columns_are_strings_named_by_header(spark, tmp_path):
    df = make_csv_source(tmp_path, one='a,b \n1,\n"x, ""y""", 2 \nshort\n"",3\n').read(
        spark
    )

    assert df.dtypes == [("a", "string"), ("b ", "string")]
    assert collect_rows(df) == [
        ("1", None),
        ('x, "y"', " 2 "),
        ("short", None),
        (None, "3"),
    ]


def test_csv_schema_is_inferred_when_enabled(spark, tmp_path):
    df = make_csv_source(tmp_path, one="a,b,c\n1,2.5,x\n,3,4\n").read(
        spark, infer_types=True
    )

    assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]


def test_mismatched_csv_headers_raise_error(spark, tmp_path):
    source = make_csv_source(tmp_path, one="a,b\n1,2\n", two="b,a\n2,1\n")

    with pytest.raises(Py4JJavaError, match="header does not conform"):
        source.read(spark).collect()


def test_select_by_header_reports_missing_columns(spark):
    df = literal_frame(spark, [(1, 2)], "`A.x ` int, other int")

    assert collect_rows(select_by_header(df, ["a.x"])) == [(1,)]
    with pytest.raises(ValueError, match=r"lacks the columns \['b'\]"):
        select_by_header(df, ["a.x", "b"])


def test_read_survey_generates_missing_response_ids(spark, tmp_path):
    csv_text = (
        ",".join(["Age", *EXPORT_HEADERS.values()]) + "\n30,a,b,c,d,1,No,Yes,2,3" * 2
    )

    survey_df = read_survey(
        spark, make_csv_source(tmp_path, one=csv_text, two=csv_text)
    )

    assert survey_df.columns == ["response_id", *SURVEY.columns]
    assert (
        survey_df.filter("rating_accuracy = '3'")
        .select("response_id")
        .distinct()
        .count()
        == 4
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(',"\\#\r\n\t a'), min_size=60))
@example(
    [
        None,
        "",
        " ",
        '""',
        "null",
        "a\r\nb",
        "\r",
        "\\",
        "\ufeff",
        "\0",
        "😀",
        "x" * 3_000_000,
    ]
)
def test_csv_feed_round_trip_preserves_rows(spark, texts):
    rows = [(text, text, str(index), text) for index, text in enumerate(texts)]
    df = literal_frame(
        spark, [*rows, (None,) * 4], "a string, b string, c string, d string"
    )

    with as_csv_feed(df) as feed:
        assert_same_rows(feed.read(spark), df)


def test_read_landing_folder_returns_one_row_per_delivery(spark, tmp_path):
    for hour, delivery in enumerate(["monday", "tuesday"]):
        file = tmp_path / "orders" / delivery / "week 1.csv"
        file.parent.mkdir(parents=True)
        file.write_text(delivery)
        os.utime(file, (0, utc(2025, 1, 1, hour).timestamp()))

    files_df = read_landing_folder(spark, str(tmp_path))

    assert_same_rows(files_df.select("content"), [("monday",), ("tuesday",)])
    latest_df = files_df.join(get_latest_deliveries(files_df), "file_id", "left_semi")
    assert collect_rows(latest_df.drop("file_id", "arrived_at")) == [
        ("orders", "week 1.csv", "tuesday")
    ]


def test_normalize_messages_maps_kafka_columns(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = literal_frame(spark, [(b"shop", b"{}", 3, 17, utc(2024, 1, 1))], schema)

    sent_at = utc(2024, 1, 1).replace(tzinfo=None)
    assert collect_rows(normalize_messages(kafka_df)) == [
        (17, 3, sent_at, "shop", b"{}")
    ]
    assert collect_rows(normalize_messages(kafka_df.select("value"))) == [
        (None, None, None, None, b"{}")
    ]
    with pytest.raises(ValueError, match="message body"):
        normalize_messages(kafka_df.drop("value"))


@pytest.mark.parametrize("files", [1, 3, 4, 16])
def test_replay_emits_each_row_once_across_micro_batches(spark, lake, tmp_path, files):
    events_df = make_raw_table(
        spark, "cart_events", [message(n, "price") for n in range(100)]
    )
    events_df.repartition(files).write.parquet(table_path(str(tmp_path), "cart_events"))
    batches = []

    def collect_batch(batch_df, _batch_id):
        batches.append(collect_rows(batch_df))

    with replay(spark, str(tmp_path), "cart_events") as stream:
        for_each_batch(
            stream, "append", collect_batch, lake.checkpoint("replay"), None
        ).awaitTermination()

    assert len(batches) > 1
    assert_same_rows([row for batch in batches for row in batch], events_df)


def test_split_by_time_covers_all_rows_in_chronological_order(spark):
    rows = [(utc(2024, 1, day, 0, 0, 0, 500),) for day in range(1, 10)]
    df = literal_frame(spark, rows, "at timestamp")

    periods = [collect_rows(period_df) for period_df in split_by_time(df, "at", 3)]

    assert periods == [collect_rows(df)[start : start + 3] for start in (0, 3, 6)]
