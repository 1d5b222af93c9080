from aislewise.plans.landing.checks import check_headers, find_malformed_records
from aislewise.plans.landing.column_types import infer_column_types
from aislewise.plans.landing.ingest import ingest_files
from aislewise.plans.landing.resends import compare_resent_files
from aislewise.sources.feeds import ORDERS
from aislewise.sources.landing import parse_feed_records
from tests.support.tables import assert_same_rows, make_raw_table, collect_rows, utc

HEADER = ",".join(ORDERS.columns)


def order_files(spark, *contents):
    """Build deliveries with the same file name and arrival time, so the last counts as the latest."""
    delivery = {
        "feed": "orders",
        "file_name": "orders.csv",
        "arrived_at": utc(2025, 1, 1),
    }
    records = [
        {**delivery, "file_id": file_id, "content": text}
        for file_id, text in enumerate(contents)
    ]
    return make_raw_table(spark, "landing_files", records)


def test_parses_records_using_per_file_header(spark):
    files = order_files(
        spark,
        'order_id,status\r\n"A,1", open \r\n\r\nB\r\nC,"",surplus',
        '\ufeff\n" STATUS ",note,Order_ID,status\nlate,x,D,ignored\n',
    )

    records = parse_feed_records(files, ORDERS).select("order_id", "status", "region")

    expected = [
        ("A,1", " open ", None),
        ("B", None, None),
        ("C", None, None),
        ("D", "late", None),
    ]
    assert_same_rows(records, expected)


def test_ingest_overwrites_previous_output(spark, lake):
    ingest_files(order_files(spark, "order_id\nold"), lake)

    loaded = ingest_files(
        order_files(spark, "order_id\nold", "order_id\nnew\nnew"), lake
    )

    assert collect_rows(loaded) == [(1, "orders", "orders.csv", 2, 16)]
    stored = spark.read.parquet(lake.processed("orders")).select(
        "file_id", "file_name", "order_id"
    )
    assert collect_rows(stored) == [(1, "orders.csv", "new")] * 2
    assert spark.read.parquet(lake.processed("survey")).count() == 0


def test_header_check_classifies_schema_drift(spark):
    files = order_files(
        spark,
        f"{HEADER.upper()},,status",
        ",".join(reversed(ORDERS.columns)),
        f"{HEADER},z,a",
        HEADER.replace("region", "area"),
        " \n",
    )

    assert_same_rows(
        check_headers(files).drop("feed"),
        [
            (0, "", "", "ok"),
            (1, "", "", "reordered"),
            (2, "", "a,z", "extra"),
            (3, "region", "area", "missing"),
            (4, ",".join(sorted(ORDERS.columns)), "", "empty"),
        ],
    )


def test_reports_malformed_records_with_line_numbers(spark):
    # Synthetic CSV that is deliberately malformed.
    files = order_files(spark, '\na,b\r\n"1,2",3\n\n1\n1,2,\n1,"cut ""off')

    assert_same_rows(
        find_malformed_records(files).drop("file_id"),
        [
            (5, "too_few_fields", 2, 1, "1"),
            (6, "too_many_fields", 2, 3, "1,2,"),
            (7, "open_quote", 2, 2, '1,"cut ""off'),
        ],
    )


def test_infers_narrowest_type_that_fits_all_values(spark):
    expected_types = {
        (" -2147483648 ", '"+007"'): "int",
        ("1", "2147483648"): "bigint",
        ("9223372036854775808",): "double",
        ("4", "4.", "4.5e2", "NaN"): "double",
        ("2024-02-29",): "date",
        ("2024-02-29", "2024-03-01T23:59:59.5"): "timestamp",
        ("2023-02-29",): "string",
        ("2024-3-6",): "string",
        ("2024-03-06 24:00:00",): "string",
        ("2024", "2024-03-06"): "string",
        ("1", '" "'): "string",
        (): "string",
    }
    files = order_files(
        spark, *("\n".join(["Name ", *values, '""']) for values in expected_types)
    )

    expected = [
        (n, 1, "Name ", len(values), expected_types[values])
        for n, values in enumerate(expected_types)
    ]
    assert_same_rows(infer_column_types(files), expected)


def test_compares_resent_file_with_previous_delivery(spark):
    files = order_files(spark, "id\na\na\nb", 'id\r\n"b"\r\na\r\na', "id\na\nc", "")

    changes = compare_resent_files(files).drop("feed", "file_name")

    assert_same_rows(changes, [(1, 0, 3, 0, 0), (2, 1, 1, 1, 2), (3, 2, 0, 0, 2)])


def test_compares_resent_files_by_column_name(spark):
    files = order_files(spark, "id,qty\na,1", " QTY,note,id\n1,,a", "id,note,qty\n1,,a")

    changes = compare_resent_files(files).drop("feed", "file_name")

    assert_same_rows(changes, [(1, 0, 1, 0, 0), (2, 1, 0, 1, 1)])
