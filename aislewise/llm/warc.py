"""Write pages to WARC archives, and read archives of any size in parallel splits.

A split can start at any offset, and a record's magic bytes can also appear inside a payload, which
may even be a nested archive. Tasks therefore only emit candidate records, each with the offset of
its successor. Pointer jumping from the start of the file then resolves the actual record chain:
first within each split, then across splits in a logarithmic number of joins. Reads never shuffle
payloads. Tasks access files through Arrow file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.columns import fingerprint
from aislewise.llm.shuffles import join_group_table_adaptive, checkpoint_and_release
from aislewise.llm.tasks import map_rows, text_bytes
from aislewise.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Record,
    encode_record,
    payload_digest,
    read_record_at,
)
from aislewise.workspace import get_qualified_uri, path_exists, write_file

RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, url string, "
    "page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "payload binary, fields map<string, string>"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_NO_URL = "about:invalid"
_NUMBER = re.compile(r"-?[0-9]{1,19}")
_BYTES_PER_TASK = 64 * 2**20
_BUFFER_BYTES = 2**20
_FILE_START = -1


class DamagedArchiveError(ValueError):
    """Raised when an archive's record chain does not reach the end of the file."""


def write_warc(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, compressed: bool = True
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is
    stored as a response record and the rest as revisit records referring to it. Each partition
    becomes one archive, renamed to its final path only when complete, so tasks are safe to retry.
    Returns the ``path`` and ``n_records`` of each archive.

    Null html is written as an empty payload, and a null or empty url as ``about:invalid``. Null ids
    sort last. Duplicate rows each get a record, all of the same type. Other columns are ignored,
    and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    folder = get_qualified_uri(spark, folder)
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        text_bytes("url").alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("content", fingerprint(F.col("payload")))
    duplicates = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    refers_to = F.when(
        ~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")
    )
    joined = join_group_table_adaptive(
        payloads, checkpoint_and_release(duplicates), "content", "left"
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = map_rows(
        joined.select("page_id", "url", "payload", "content", refers_to),
        partial(_write_archive, folder, date, compressed),
        "path string, n_records bigint",
    )
    manifest = checkpoint_and_release(archives)
    write_file(spark, f"{folder}/_SUCCESS", b"")
    return manifest


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 4 * 2**20, strict: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at a path as one ``RECORD_SCHEMA`` row per record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. They are computed from the
    payload, or taken from the headers for revisit records, which have none. ``page_id`` and
    ``refers_to`` are null for archives written by other tools. A corrupt or truncated archive
    raises ``DamagedArchiveError``. If ``strict`` is false, the records before the corruption are
    returned instead.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = checkpoint_and_release(
        reader.load(path).select("path", F.col("length").alias("size"))
    )
    total_size, max_size = (
        n or 0 for n in files.select(F.sum("size"), F.max("size")).first()
    )
    n_partitions = max(
        math.ceil(total_size / _BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    splits = files.withColumn("start", F.explode(starts)).repartition(
        n_partitions, "path", "start"
    )
    candidates = map_rows(
        splits,
        partial(_find_candidate_offsets, split_bytes),
        "path string, offset bigint, target bigint",
    )
    reachable = _find_reachable_offsets(
        files, checkpoint_and_release(candidates), math.ceil(max_size / split_bytes)
    )
    entries = checkpoint_and_release(files.join(reachable.hint("merge"), "path"))
    if strict:
        chain_ends = entries.groupBy("path", "size").agg(F.max("offset").alias("end"))
        if corrupt := chain_ends.filter(F.col("end") != F.col("size")).first():
            raise DamagedArchiveError(
                f"{corrupt.path} has no whole record at offset {corrupt.end}"
            )
    return map_rows(
        entries.filter(F.col("offset") < F.col("size")).repartition(
            n_partitions, "path", "offset"
        ),
        partial(_read_split_records, split_bytes),
        RECORD_SCHEMA,
        rows_per_batch=128,
    )


def _find_reachable_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return each ``offset`` at which a file's record chain enters a split or ends.

    Each join doubles the number of splits a pointer spans. Pointers from the start of a file are
    retained across iterations, so they end up covering every reachable offset.
    """
    roots = files.select(
        "path", F.lit(_FILE_START).alias("offset"), F.lit(0).alias("target")
    )
    targets = (
        roots.union(candidates)
        .select("path", F.col("target").alias("offset"))
        .distinct()
    )
    pointers = checkpoint_and_release(
        roots.union(candidates.join(targets.hint("merge"), ["path", "offset"]))
    )
    is_root = F.col("offset") == _FILE_START
    for _ in range(max_splits.bit_length()):
        first_hop = pointers.withColumnRenamed("target", "via")
        second_hop = pointers.withColumnRenamed("offset", "via").hint("merge")
        doubled = first_hop.join(second_hop, ["path", "via"]).drop("via")
        pointers = checkpoint_and_release(pointers.filter(is_root).unionByName(doubled))
    return pointers.filter(is_root).select("path", F.col("target").alias("offset"))


def _find_candidate_offsets(
    split_bytes: int, splits: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each candidate record offset and the offset at which its chain exits the split."""
    for path, size, start in splits:
        compressed = path.endswith(".gz")
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        with _open(path) as file:
            file.seek(start)
            matches = re.finditer(
                re.escape(magic), file.read(split_bytes + len(magic) - 1)
            )
            successors = {
                offset: record.end
                for offset in (start + match.start() for match in matches)
                if (record := read_record_at(file, offset, size, compressed))
            }
        for offset, target in zip(successors, _resolve_chain_ends(successors)):
            yield path, offset, target


def _resolve_chain_ends(successors: dict[int, int]) -> list[int]:
    """Pointer-jump until no target is a candidate in this split. Input must be sorted by offset."""
    offsets = np.array(list(successors))
    targets = np.array(list(successors.values()))
    while (is_candidate := np.isin(targets, offsets)).any():
        targets[is_candidate] = targets[offsets.searchsorted(targets[is_candidate])]
    return targets.tolist()


def _read_split_records(split_bytes: int, entries: Iterator[tuple]) -> Iterator[tuple]:
    """Read records sequentially from each split's entry offset to the end of the split."""
    for path, size, offset in entries:
        split_end = min((offset // split_bytes + 1) * split_bytes, size)
        with _open(path) as file:
            while offset < split_end and (
                record := read_record_at(file, offset, size, path.endswith(".gz"))
            ):
                yield path, offset, *_record_to_row(record)
                offset = record.end


def _record_to_row(record: Record) -> tuple:
    get_field = record.fields.get
    http_fields, payload = record.http_parts()
    if get_field("warc-type") == "revisit":
        header_digest = get_field("warc-payload-digest", "").rpartition(":")[2]
        payload = None
        length = _parse_bigint(http_fields.get("content-length"))
        digest = header_digest or None
    else:
        length = len(payload)
        digest = payload_digest(payload)
    metadata = (
        get_field("warc-type"),
        get_field("warc-record-id"),
        get_field("warc-target-uri"),
    )
    page_ids = _parse_bigint(get_field("page-id")), _parse_bigint(
        get_field("refers-to-page-id")
    )
    return *metadata, *page_ids, length, digest, payload, record.fields


def _parse_bigint(text: str | None) -> int | None:
    number = int(text) if text and _NUMBER.fullmatch(text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _write_archive(
    folder: str, date: str, compressed: bool, pages: Iterator[tuple]
) -> Iterator[tuple]:
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    name = f"part-{task.partitionId():05d}.warc{'.gz' if compressed else ''}"
    file_system, directory = _resolve_filesystem(folder)
    file_system.create_dir(directory)
    # Readers skip dot-prefixed files, so a failed task attempt leaves no visible output.
    temp_path = f"{directory}/.{name}.{task.taskAttemptId()}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        for n_records, page in enumerate(chain([first_page], pages), 1):
            file.write(encode_record(*_build_page_record(date, *page), compressed))
    file_system.move(temp_path, f"{directory}/{name}")
    yield f"{folder}/{name}", n_records


def _build_page_record(
    date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    content_hash: bytes,
    refers_to: int | None,
) -> tuple[dict, bytes]:
    """Build a page's header fields and content block, as a revisit if ``refers_to`` is set."""

    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {record_page_id} {content_hash.hex()}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION) or _NO_URL,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if refers_to is None:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(refers_to),
        "Refers-To-Page-ID": refers_to,
    }
    return fields | revisit_fields, http_header


def _open(uri: str) -> BinaryIO:
    file_system, path = _resolve_filesystem(uri)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which is not percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(path)}")
