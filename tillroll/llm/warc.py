"""Read and write WARC archives, and assemble their records into captures.

A crawler stores each fetch as several records: the request, the response (or a revisit of an
earlier one) and metadata. These can appear in any order and in different files, linked only by
their `WARC-Concurrent-To` fields. `assemble_captures` joins them back into a single row.

All data goes through Spark's built-in reader and writer, so archives can use any storage that Spark
supports, and failed tasks leave no partial files.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    struct,
    when,
)

from tillroll import folders
from tillroll.llm.batches import Columns, ddl_to_arrow_schema, flat_map_texts
from tillroll.llm.documents import restore_null_id, fill_null_id, text_bytes
from tillroll.llm.sieve import bloom_filter_join
from tillroll.llm.warc_format import (
    Record,
    decode_records,
    encode_record,
    split_http_message,
)
from tillroll.operators.skew import lookup_join
from tillroll.workspace import materialize

MIN_REVISIT_BYTES = 100
PAGES_PER_ARCHIVE = 5000

RECORDS = (
    "file string, position long, record_id string, record_type string, target_uri string, "
    "date string, concurrent_to array<string>, refers_to string, http_status int, "
    "http_head string, fields map<string,string>, payload_bytes long, payload_sha256 string, "
    "payload binary"
)

_SUFFIX = ".warc.gz"
_BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CAPTURE_TYPES = ("response", "revisit", "resource")


def write_warc_files(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    pages_per_archive: int = PAGES_PER_ARCHIVE,
    captured_at: datetime | None = None,
) -> None:
    """Write each row of `pages` (`page_id`, `url`, `html`) as a capture to a new `output_dir`.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the one with the lowest `page_id` is stored and the rest
    become revisit records. Each capture also has a request record and a metadata record with its
    `page-id`. Duplicate rows are written as separate captures. Null ID and URL fields are omitted.
    """
    spark = pages.sparkSession
    folders.require_absent(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        fill_null_id("page_id").alias("page"), "url", text_bytes("html")
    )
    rows = rows.withColumn("digest", sha2("text", 256))
    row_key = struct("page", "url")

    counts = materialize(
        rows.groupBy("digest", row_key.alias("row")).agg(count("*").alias("copies"))
    )
    payload_stats = counts.groupBy("digest").agg(
        F.min("row").alias("first"), F.sum("copies").alias("copies")
    )
    duplicate_payloads = materialize(
        payload_stats.filter(col("copies") > 1).drop("copies")
    )
    rows = rows.withColumn("row", row_key)
    captures = rows.withColumn("copy", lit(1).cast("long"))
    duplicate_keys = counts.filter(col("copies") > 1)
    if not duplicate_keys.isEmpty():
        numbered_duplicates = (
            bloom_filter_join(rows, duplicate_keys, ["digest", "row"])
            .distinct()
            .withColumn("copy", explode(sequence(lit(1), "copies")))
        )
        unique_rows = bloom_filter_join(
            captures, duplicate_keys, ["digest", "row"], "anti"
        )
        captures = unique_rows.unionByName(numbered_duplicates.drop("copies"))

    is_duplicate = (col("first") != col("row")) | (col("copy") > 1)
    original = when(is_duplicate & (length("text") >= min_revisit_bytes), col("first"))
    captures = bloom_filter_join(captures, duplicate_payloads, "digest", "left").select(
        "page",
        "url",
        "copy",
        "digest",
        "text",
        original.alias("original"),
        *_extract_host_and_path(),
    )

    def encode_captures(batch: pa.RecordBatch) -> Columns:
        # A capture's last byte is the high byte of its final record's length, which is always zero
        # as that record is small. Drop it: the text writer's NUL line separator replaces it.
        return {"bytes": [_encode_capture(row, date)[:-1] for row in batch.to_pylist()]}

    captures = captures.withColumn("page_id", restore_null_id("page"))
    encoded = flat_map_texts(captures, encode_captures, "bytes binary")
    writer = encoded.select(col("bytes").cast("string")).write
    writer.option("maxRecordsPerFile", pages_per_archive).text(
        output_dir, "none", lineSep="\0"
    )
    _rename_part_files(spark, output_dir)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives at `path` into one row per record, with the `RECORDS` schema.

    `position` is the record's index within its file, and `fields` holds a parsed `warc-fields`
    block. Size and digest are computed from the payload as read. Each task holds one raw archive in
    memory at a time and decodes it record by record. A corrupt archive fails the job with an error
    that names the file.
    """
    schema = ddl_to_arrow_schema(RECORDS)

    def decode_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in _parse_archive(file, content.as_py()):
                    rows.append(row)
                    buffered_bytes += row["payload_bytes"] + 1000
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(decode_archives, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture with `response`, `original`, `requests` and `metadata`.

    `response` is the response, revisit or resource record. For a revisit, `original` is the
    referenced record, if present. `requests` and `metadata` list the records linked to the response
    by `WARC-Concurrent-To` in either direction; metadata may also reference the request instead.
    Each struct contains all columns of `records`, so drop `payload` first if it is not needed.

    An orphaned request or metadata record gets its own row with a null `response`. Records are
    deduplicated by ID, keeping the first by file and position. A missing ID defaults to the
    record's file and position. Other record types are ignored.
    """
    fallback_id = concat_ws("#", "file", "position")
    records = records.filter(
        col("record_type").isin(*_CAPTURE_TYPES, "request", "metadata")
    )
    records = records.withColumn("record_id", coalesce("record_id", fallback_id))
    records = _deduplicate_records(materialize(records))
    record_struct = struct(
        "file", "position", *records.drop("file", "position").columns
    )
    is_response = col("record_type").isin(*_CAPTURE_TYPES)
    responses = records.filter(is_response)
    non_responses = records.filter(~is_response)

    def collect_records(record_type: str) -> Column:
        return array_sort(
            collect_list(when(col("record_type") == record_type, record_struct)),
            _compare_by_position,
        )

    related_records = (
        non_responses.join(
            _map_records_to_captures(records, is_response), "record_id", "left"
        )
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    original_id = when(col("record_type") == "revisit", col("refers_to"))
    captures = responses.select(
        col("record_id").alias("capture_id"),
        record_struct.alias("response"),
        original_id.alias("wanted"),
    )
    originals = responses.select(
        col("record_id").alias("wanted"), record_struct.alias("original")
    )
    originals = materialize(
        originals.join(captures.select("wanted").distinct(), "wanted", "semi")
    )
    revisits = lookup_join(
        captures.filter(col("wanted").isNotNull()), originals, "wanted", "left"
    )
    captures = captures.filter(col("wanted").isNull()).unionByName(revisits, True)
    return captures.join(related_records, "capture_id", "full").select(
        "capture_id",
        "response",
        "original",
        *[coalesce(name, array()).alias(name) for name in ("requests", "metadata")],
    )


def _compare_by_position(a: Column, b: Column) -> Column:
    left_key, right_key = (
        struct(record["file"], record["position"]) for record in (a, b)
    )
    return when(left_key < right_key, -1).otherwise(1)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    first_location = F.min(struct("file", "position")).alias("first")
    id_counts = records.groupBy("record_id").agg(
        first_location, count("*").alias("times")
    )
    duplicate_ids = materialize(id_counts.filter(col("times") > 1).drop("times"))
    if duplicate_ids.isEmpty():
        return records
    is_first = col("first").isNull() | (col("first") == struct("file", "position"))
    joined = lookup_join(records, duplicate_ids, "record_id", "left")
    return materialize(joined.filter(is_first).select(records.columns))


def _map_records_to_captures(records: DataFrame, is_response: Column) -> DataFrame:
    """Return `(record_id, capture_id)` for request and metadata records linked to a response."""
    links = records.select(
        "record_id", "record_type", explode("concurrent_to").alias("named")
    )
    response_ids = records.filter(is_response).select(col("record_id").alias("named"))
    response_lookup = response_ids.withColumn("found", lit(True))
    outgoing_links = links.filter(~is_response).join(response_lookup, "named", "left")
    direct = outgoing_links.filter(col("found").isNotNull()).select(
        "record_id", "named"
    )
    direct = direct.union(links.filter(is_response).select("named", "record_id"))
    indirect = outgoing_links.filter(
        col("found").isNull() & (col("record_type") == "metadata")
    )
    indirect = indirect.join(direct.toDF("named", "capture_id"), "named")
    return indirect.select("record_id", "capture_id").union(direct).distinct()


def _extract_host_and_path() -> list[Column]:
    """Extract the HTTP request's `host` and `path` from the `url` column."""
    pattern = r"^(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*))?/?([^#]*)"
    url = regexp_replace(coalesce("url", lit("")), r"[\x00-\x20]", "%20")
    path = concat(lit("/"), regexp_extract(url, pattern, 2))
    return [regexp_extract(url, pattern, 1).alias("host"), path.alias("path")]


def _make_record_id(*key_parts: object) -> str:
    """Build a deterministic, content-based ID so that a revisit can derive its original's ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_capture(row: dict, date: str) -> bytes:
    capture_key = row["page"], row["url"], row["digest"], row["copy"]
    response_id = _make_record_id(date, *capture_key)
    original = row["original"]

    def build_record(
        record_type: str, content_type: str, fields: dict, block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Date": date,
            "WARC-Target-URI": row["url"],
        }
        return encode_record(
            {**common_fields, **fields, "Content-Type": content_type}, block
        )

    def build_concurrent_record(
        record_type: str, content_type: str, text: str
    ) -> bytes:
        record_id = _make_record_id(date, *capture_key, record_type)
        fields = {"WARC-Record-ID": record_id, "WARC-Concurrent-To": response_id}
        return build_record(record_type, content_type, fields, text.encode())

    fields = {
        "WARC-Record-ID": response_id,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
    }
    record_type, block = "response", _RESPONSE_HEAD % len(row["text"])
    if original:
        record_type = "revisit"
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                date, original["page"], original["url"], row["digest"], 1
            ),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
    else:
        block += row["text"]
    request = f"GET {row['path']} HTTP/1.1\r\nHost: {row['host']}\r\n\r\n"
    metadata = "" if row["page_id"] is None else f"page-id: {row['page_id']}\r\n"
    return (
        build_concurrent_record("request", "application/http; msgtype=request", request)
        + build_record(record_type, "application/http; msgtype=response", fields, block)
        + build_concurrent_record("metadata", "application/warc-fields", metadata)
    )


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    for name in folders.list_names(spark, output_dir):
        if name.startswith("part-"):
            file_system, source_path = folders.resolve_hadoop_path(
                spark, f"{output_dir}/{name}"
            )
            _, target_path = folders.resolve_hadoop_path(
                spark, f"{output_dir}/{name.removesuffix('.txt')}{_SUFFIX}"
            )
            if not file_system.rename(source_path, target_path):
                raise OSError(f"Could not rename {output_dir}/{name}")


def _parse_archive(file: str, archive: bytes) -> Iterator[dict]:
    try:
        for position, record in enumerate(decode_records(archive)):
            yield {"file": file, "position": position, **_record_to_row(record)}
    except ValueError as error:
        raise ValueError(f"{file}: {error}") from error


def _record_to_row(record: Record) -> dict:
    head, payload = split_http_message(record)
    status = (head or b"").split(None, 2)[1:2]
    has_status = bool(status) and head.startswith(b"HTTP/") and status[0][:3].isdigit()
    warc_fields = None
    if (
        (record.field("content-type") or "")
        .lower()
        .startswith("application/warc-fields")
    ):
        lines = (
            line.partition(":") for line in payload.decode(errors="replace").split("\n")
        )
        warc_fields = {
            name.lower(): value.strip() for name, colon, value in lines if colon
        }
    return {
        "record_id": record.field("warc-record-id"),
        "record_type": (record.field("warc-type") or "").lower(),
        "target_uri": record.field("warc-target-uri"),
        "date": record.field("warc-date"),
        "concurrent_to": record.fields.get("warc-concurrent-to", []),
        "refers_to": record.field("warc-refers-to"),
        "http_status": int(status[0][:3]) if has_status else None,
        "http_head": None if head is None else head.decode(errors="replace"),
        "fields": warc_fields,
        "payload_bytes": len(payload),
        "payload_sha256": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }
