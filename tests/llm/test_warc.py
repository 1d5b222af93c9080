import base64
import gzip
import hashlib

import duckdb
import pytest

from aislewise.llm.queries import warc_round_trip
from aislewise.llm.sql import WARC_ROUND_TRIP_SQL
from aislewise.llm.tables import CORPUS_SCHEMAS
from aislewise.llm.warc import DamagedArchiveError, read_warc, write_warc
from aislewise.operators.frames import literal_frame
from tests.llm.corpus import generate_prose, records, with_clashing_columns
from tests.support.tables import assert_same_rows


def make_pages_df(spark, rows):
    return literal_frame(spark, rows, CORPUS_SCHEMAS["pages"]).repartition(2)


def resource(block):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d" % len(block)
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, block)


def test_query_matches_reference_sql(spark, small_tables, tmp_path, like_large_data):
    pages_df = spark.read.parquet(f"{small_tables}/pages.parquet")
    duplicate_pages = [(1000 + n, None, [None, "", "é"][n % 3]) for n in range(600)]
    pages_df.union(make_pages_df(spark, duplicate_pages)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = connection.sql(WARC_ROUND_TRIP_SQL).to_arrow_table()

    assert_same_rows(warc_round_trip(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("compressed", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compressed):
    nested_warc = (resource(b"inner") * 300).decode()
    long_text = generate_prose(0, 20_000)
    rows = [
        (1, "http://a.example/\r\nContent-Length: 0", nested_warc),
        (2, None, None),
        (3, "", ""),
        (4, "http://b.example/", long_text),
        (4, "http://b.example/", long_text),
        (5, "http://c.example/", long_text),
        (None, "http://d.example/", long_text),
    ]
    output_dir = f"{tmp_path}/new archive"

    write_warc(
        with_clashing_columns(make_pages_df(spark, rows)), output_dir, 1, compressed
    )
    actual = sorted(
        records(read_warc(spark, output_dir, 9000)), key=lambda row: row["page_id"] or 9
    )

    columns = ("page_id", "record_type", "refers_to", "payload")
    assert [tuple(map(row.get, columns)) for row in actual] == [
        (1, "response", None, nested_warc.encode()),
        (2, "response", None, b""),
        (3, "response", None, b""),
        (4, "response", None, long_text.encode()),
        (4, "response", None, long_text.encode()),
        (5, "revisit", 4, None),
        (None, "revisit", 4, None),
    ]
    digest = base64.b32encode(hashlib.sha1(long_text.encode()).digest()).decode()
    for row in actual[3:]:
        assert (row["payload_bytes"], row["payload_digest"]) == (len(long_text), digest)
    assert dict(actual[5]["fields"])["warc-refers-to"] == actual[3]["record_id"]
    assert actual[0]["url"] == "http://a.example/%0D%0AContent-Length:%200"
    assert actual[1]["url"] == actual[2]["url"] == "about:invalid"


@pytest.mark.parametrize("split_bytes", [5, 64, 10_000])
def test_ignores_records_nested_in_payloads_for_any_split_size(
    spark, tmp_path, split_bytes
):
    # The second block's nested record ends where its enclosing record does, so their chains merge.
    nested_record = resource(b"false")
    blocks = [
        nested_record * 3,
        nested_record[:-4],
        b"WARC/1.1\r\nno header",
        gzip.compress(nested_record),
        b"",
        b"\xff\0",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(resource, blocks)))
    gzip_members = (gzip.compress(resource(block), compresslevel=0) for block in blocks)
    (tmp_path / "members.warc.gz").write_bytes(b"".join(gzip_members))

    result_df = read_warc(spark, str(tmp_path), split_bytes).select(
        "path", "offset", "payload"
    )

    assert [payload for *_, payload in sorted(result_df.collect())] == blocks * 2


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    valid_record = resource(b"whole")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + resource(resource(b"false") * 2)[:-20]
    )

    with pytest.raises(DamagedArchiveError, match=f"offset {len(valid_record)}"):
        read_warc(spark, str(tmp_path))
    partial_df = read_warc(spark, str(tmp_path), strict=False)
    assert [row.payload for row in partial_df.collect()] == [b"whole"]


def test_write_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), str(tmp_path))
