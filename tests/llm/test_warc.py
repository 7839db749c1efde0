"""Tests for writing and reading WARC files and assembling captures. All records are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import coalesce, col, size

from tests.helpers import assert_same_rows, concurrent, create_df, collect_rows
from tests.llm.corpus import SCHEMAS, make_edge_case_pages
from tillroll.llm.warc import assemble_captures, read_records, write_warc_files
from tillroll.llm.warc_format import (
    Record,
    decode_records,
    encode_record,
    split_http_message,
)


def make_warc_record(
    record_type: str, record_id: str, *concurrent_to: str, block: bytes = b""
) -> bytes:
    concurrent_headers = "".join(
        f"warc-concurrent-to: {other_id}\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\n{concurrent_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_payloads_round_trip_byte_for_byte(spark, tmp_path, as_if_large):
    output_dir = tmp_path / "crawl"
    pages = make_edge_case_pages()
    write_warc_files(
        create_df(spark, pages, SCHEMAS["pages"]), str(output_dir), pages_per_archive=2
    )
    captures = assemble_captures(read_records(spark, str(output_dir))).select(
        col("metadata")[0]["fields"]["page-id"].cast("long"),
        coalesce("original", "response")["payload"],
        size("requests"),
        "response.http_status",
    )
    assert_same_rows(
        captures, [(i, (html or "").encode(), 1, 200) for i, _, html in pages]
    )

    archives = [
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    ]
    assert len(archives) >= len(pages) / 2
    assert all(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: request")
        for archive in archives
        if archive
    )
    assert b"".join(archives).count(pages[0][2].encode()) == 1
    with pytest.raises(FileExistsError):
        write_warc_files(create_df(spark, pages, SCHEMAS["pages"]), str(output_dir))


@concurrent
def test_concurrent_records_are_linked_across_files_in_either_direction(
    spark, tmp_path
):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("response", "r2", "q2"),
        make_warc_record("metadata", "m3", "q2"),
        make_warc_record("response", "alone"),
        make_warc_record("request", "unanswered", "lost"),
    ]
    gzip_records = [
        make_warc_record("metadata", "m1", "r1", "q1"),
        make_warc_record("metadata", "m2", "r1"),
        make_warc_record("response", "r1", "q1"),
        make_warc_record("request", "q2"),
        make_warc_record("response", "alone"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    id_cols = [
        col(f"{part}.record_id").alias(part)
        for part in ("response", "requests", "metadata")
    ]
    expected = [("r1", ["q1"], ["m1", "m2"]), ("r2", ["q2"], ["m3"]), ("alone", [], [])]
    assert_same_rows(
        collect_rows(captures.select(id_cols)), [*expected, (None, ["unanswered"], [])]
    )


def test_decodes_chunked_payload():
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    assert (
        split_http_message(Record({"content-type": ["application/http"]}, block))[1]
        == b"abc"
    )


@pytest.mark.parametrize(
    "damaged",
    [
        b"no archive",
        make_warc_record("response", "r", block=b"payload")[:-8],
        encode_record({}, b"x")[:-5],
    ],
)
def test_rejects_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        list(decode_records(damaged))
