"""Write pages to WARC archives and read them back.

Tasks write ``.warc.gz`` files directly to a shared folder, using file names unique to each task attempt.
An archive consists of the files listed in its manifest. Spark commits the manifest, so orphaned files from a
lost executor are never read. The folder must be on a filesystem PyArrow supports: local, HDFS, S3 or GCS.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    date_format,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from itemlens.llm import warc_records
from itemlens.llm.rows import join_lookup, column, text_or_empty
from itemlens.sources.tables import Table
from itemlens.staging import MAX_TASK_BYTES, stage

_MANIFEST_SCHEMA = "file string, bytes bigint"
_BATCH_BYTES = 8 << 20
_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one WARC record per row and return the manifest (see ``list_archive_files``).

    A rerun replaces the previous archive. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the row with the smallest id becomes a response record, and the rest become revisit records with no payload.
    Null ids sort last, and ties are broken by earliest time, then lowest URL. Exact duplicates get identical records.

    A null ``html`` defaults to an empty payload, a null URL to ``about:blank`` and a missing time to the Unix epoch.
    Large pages are never split across records. Empty input produces no files, and other columns are ignored
    regardless of their names.
    """
    epoch_seconds = (
        coalesce(unix_seconds(column(time_col).cast("timestamp")), lit(0))
        if time_col
        else lit(0)
    )
    utc_timestamp = timestamp_add(
        "second", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    capture = struct(
        column(id_col).isNull().alias("is_unnamed"),
        column(id_col).cast("bigint").alias("page_id"),
        date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        make_valid_utf8(text_or_empty(url_col)).alias("url"),
    )
    payload = text_or_empty(html_col).cast("binary")
    captures = pages.select(capture, payload, sha2(payload, 256)).toDF(
        "capture", "payload", "digest"
    )
    digests = captures.selectExpr(
        "digest",
        f"if(length(payload) >= {min_revisit_bytes}, capture, NULL) AS capture",
    )
    digest_counts = digests.groupBy("digest").agg(
        expr("min(capture) AS original"), expr("count(1) AS count")
    )
    with_originals = join_lookup(
        captures, stage(digest_counts.where("count > 1")), ["digest"]
    )
    output_uri = _qualify_path(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, batch.num_rows, 64)
        )
        records = (
            _build_capture_record(**row)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        for first in records:
            file = f"{output_uri}/{uuid.uuid4().hex}.warc.gz"
            yield pa.record_batch(
                {
                    "file": [file],
                    "bytes": [_write_file(file, chain([first], records), file_bytes)],
                }
            )

    return (
        _manifest(pages.sparkSession, folder)
        .replace(with_originals.mapInArrow(write_partition, _MANIFEST_SCHEMA))
        .read()
    )


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file, bytes`` for each file in the latest committed archive in ``folder``."""
    return _manifest(spark, folder).read()


def read_captures(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read one row per response or revisit record from a ``file, bytes`` listing, skipping other record types.

    ``file, offset, length`` locate the record, and ``timestamp`` is its 14-digit date. For a response,
    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the stored payload. For a revisit,
    they come from the headers, ``payload`` is null and ``refers_to`` is the page id of the original response.
    A corrupt file fails the job, so captures are never silently dropped.
    """
    schema = (
        _CAPTURE_SCHEMA
        if with_payload
        else _CAPTURE_SCHEMA.remove(_CAPTURE_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for capture in (
            row
            for batch in batches
            for file in batch["file"].to_pylist()
            for row in _iter_captures(file)
        ):
            rows.append(capture)
            buffered_bytes += capture["length"] + len(capture["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    num_files, total_bytes = files.selectExpr(
        "count(1)", "coalesce(sum(bytes), 0)"
    ).first()
    num_partitions = min(
        max(
            2 * files.sparkSession.sparkContext.defaultParallelism,
            total_bytes // MAX_TASK_BYTES,
        ),
        num_files or 1,
    )
    return files.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _manifest(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, as Spark would resolve it."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def _resolve_filesystem(file: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))


def _write_file(file: str, records: Iterable[bytes], file_bytes: int) -> int:
    """Write compressed records until the file reaches ``file_bytes``, and return the number of bytes written."""
    (filesystem, path), bytes_written = _resolve_filesystem(file), 0
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            bytes_written += stream.write(record)
            if bytes_written >= file_bytes:
                break
    return bytes_written


def _build_capture_record(
    digest: str, capture: dict, payload: bytes, original: dict | None
) -> bytes:
    def build_record_id(page: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['date'], page['url'], digest))).urn}>"

    is_revisit = original is not None and original != capture
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": warc_records.escape_header_url(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": warc_records.REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": warc_records.escape_header_url(
                original["url"]
            ),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return warc_records.build_record(
        headers,
        warc_records.build_http_headers(len(payload))
        + (b"" if is_revisit else payload),
    )


def _iter_captures(file: str) -> Iterator[dict]:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        for offset, length, warc_headers, block in warc_records.records(stream):
            if (record_type := warc_headers.get("warc-type")) not in (
                "response",
                "revisit",
            ):
                continue
            http_headers, payload = warc_records.parse_headers(block)
            if record_type == "response":
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            else:
                size, digest, payload = (
                    parse_int(http_headers.get("content-length")),
                    warc_headers.get("warc-payload-digest"),
                    None,
                )
            url = warc_headers.get("warc-target-uri", "")
            yield {
                "url_key": warc_records.url_key(url),
                "timestamp": "".join(
                    filter(str.isdigit, warc_headers.get("warc-date", ""))
                )[:14],
                "file": file,
                "offset": offset,
                "length": length,
                "url": url,
                "page_id": parse_int(warc_headers.get("page-id")),
                "record_type": record_type,
                "refers_to": parse_int(warc_headers.get("refers-to-page-id")),
                "payload_bytes": size,
                "payload_digest": digest and digest.removeprefix("sha256:"),
                "payload": payload,
            }
