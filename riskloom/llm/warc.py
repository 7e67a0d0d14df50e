"""Read and write WARC 1.1 archives on the executors, with one gzip member per record.

Each task attempt writes uniquely named files. A manifest lists only the files from successful
attempts, so orphaned files from a lost executor are never read.
"""

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.blocks import text_blocks, sanitize_text
from riskloom.operators.joins import join_lookup, join_summary
from riskloom.sources import paths
from riskloom.sources.tables import write_table

RESPONSE, REVISIT = "response", "revisit"

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_UNKNOWN_TIME = "1970-01-01T00:00:00Z"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14
_BATCH_BYTES = 2**22

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**28,
    file_records: int = 50_000,
) -> DataFrame:
    """Write one WARC record per row of (``page_id``, ``url``, ``html``, ``fetched_at``).

    Returns the manifest (``file``, ``records``), which is also saved to ``<output_dir>/manifest``.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page ID is
    written as a response and the rest as revisits. Duplicates of that row are also responses, as
    are copies whose IDs are all null. Null HTML becomes an empty payload, a missing URL becomes
    ``about:blank`` and a null timestamp becomes the epoch. Timestamps are timezone-naive UTC.
    """
    fetched_at = F.col("fetched_at").cast("timestamp_ntz").cast("string")
    date = F.concat(F.translate(F.substring(fetched_at, 1, 19), " ", "T"), F.lit("Z"))
    records_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.coalesce(
            F.nullif(sanitize_text("url"), F.lit("")), F.lit(_UNKNOWN_URL)
        ).alias("url"),
        F.coalesce(date, F.lit(_UNKNOWN_TIME)).alias("date"),
        sanitize_text("html").alias("text"),
    ).withColumn("content", F.sha2("text", 256))
    originals_df = (
        records_df.where(F.octet_length("text") >= min_revisit_bytes)
        .select(
            "content", F.struct("page_id", "url", "date", "content").alias("original")
        )
        .groupBy("content")
        .agg(F.max("original").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    archive_dir = f"{paths.qualify_path(pages_df.sparkSession, output_dir)}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for block in text_blocks(batches) for row in block.to_pylist())
        members = (zlib.compress(_format_record(row), wbits=_GZIP) for row in rows)
        for first in members:
            file = f"{archive_dir}/{uuid.uuid4().hex}.warc.gz"
            count = _write_archive_file(
                file, chain([first], members), file_bytes, file_records
            )
            yield pa.record_batch({"file": [file], "records": [count]})

    joined_df = join_summary(records_df, originals_df, ["content"])
    return write_table(
        joined_df.mapInArrow(write, "file string, records long"),
        f"{output_dir}/manifest",
    )


def read_archives(manifest_df: DataFrame) -> DataFrame:
    """Read all records in the manifest's files, as ``CAPTURE_SCHEMA`` columns plus ``payload``.

    Revisit records get the payload of the response they refer to. A corrupt file raises an error.
    """
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch["file"].to_pylist())
        records, batch_bytes = [], 0
        for record in chain.from_iterable(map(scan_archive, files)):
            records.append(record)
            batch_bytes += record["length"] + len(record["payload"])
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    records_df = repartition_by_file(manifest_df).mapInArrow(
        read, from_arrow_schema(schema)
    )
    is_response = F.col("record_type") == RESPONSE
    responses_df = records_df.where(is_response)
    keys = ["refers_to", "payload_digest"]
    lookup_df = responses_df.select(
        F.col("page_id").alias("refers_to"), "payload_digest", "payload"
    )
    revisits_df = records_df.where(~is_response).drop("payload")
    return responses_df.unionByName(
        join_lookup(revisits_df, lookup_df.dropDuplicates(keys), keys)
    )


def repartition_by_file(manifest_df: DataFrame) -> DataFrame:
    """Repartition by file, since Spark would otherwise process the small manifest in one task."""
    return manifest_df.select("file").repartitionByRange(
        max(manifest_df.count(), 1), "file"
    )


def scan_archive(file: str, offset: int = 0) -> Iterator[dict]:
    """Yield a file's records starting at ``offset``, keeping one in memory at a time."""
    file_system, path = _resolve_filesystem(file)
    with file_system.open_input_file(path) as stream:
        stream.seek(offset)
        buffer = b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor, parts, length = zlib.decompressobj(_GZIP), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or stream.read(_READ_BYTES)):
                    raise ValueError(
                        f"{file} ends within the record at offset {offset}"
                    )
                parts.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            if record := _parse_record(b"".join(parts)):
                yield record | {"file": file, "offset": offset, "length": length}
            offset += length


def _resolve_filesystem(file: str) -> tuple[FileSystem, str]:
    scheme, colon, rest = quote(file, safe="/:@").partition(":")
    return FileSystem.from_uri(_ARROW_SCHEMES.get(scheme, scheme) + colon + rest)


def _write_archive_file(
    file: str, members: Iterable[bytes], max_bytes: int, max_records: int
) -> int:
    file_system, path = _resolve_filesystem(file)
    file_system.create_dir(os.path.dirname(path))
    with file_system.open_output_stream(
        path, compression=None, buffer_size=2**20
    ) as stream:
        for count, member in enumerate(members, start=1):
            stream.write(member)
            if count >= max_records or stream.tell() >= max_bytes:
                break
    return count


def _record_id(page: dict) -> str:
    name = "{page_id} {date} {content} {url}".format(**page)
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _format_record(page: dict) -> bytes:
    payload = page["text"].encode()
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": page["date"],
        "WARC-Target-URI": quote(page["url"], _URL_PUNCTUATION),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _labelled_digest(payload),
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _format_head("WARC/1.1", fields) + block + _BLANK_LINE


def _format_head(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_head(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record. Return None for other types, such as requests."""
    fields, body = _parse_head(record)
    if fields["warc-type"] not in (RESPONSE, REVISIT):
        return None
    http_headers, payload = _parse_head(body[: int(fields["content-length"])])
    if fields["warc-type"] == RESPONSE:
        size = len(payload)
        digest = _labelled_digest(payload)
        if fields.get("warc-payload-digest", digest) != digest:
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest"
            )
    else:
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = fields["warc-payload-digest"]
    return {
        "page_id": _parse_optional_int(fields.get("warc-page-id")),
        "payload_bytes": size,
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("warc-refers-to-page-id")),
        "url": fields["warc-target-uri"],
        "captured_at": fields["warc-date"],
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
