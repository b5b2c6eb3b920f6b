"""Write pages to WARC archives, and read archives as a table of payload chunks.

Tasks stream archives through PyArrow filesystems, so paths must use a supported scheme, such as
``file:``, ``hdfs:`` or ``s3:``, and be shared by all executors.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from changefold.frames import aggregate, project, union
from changefold.llm.columns import anti_join_keys
from changefold.llm.warc_format import labelled_digest, read_chunks, write_record
from changefold.sources.filesystem import FileSystem
from changefold.sources.workspace import Workspace, keep

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**27
MIN_REVISIT_BYTES = 1000

_BATCH_BYTES = 2**22
_BATCH_ROWS = 4096
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_FILE_SCHEMA = "path STRING, records LONG, bytes LONG"
_CHUNK_TYPE = pa.struct(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
        "intact": pa.bool_(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to ``.warc.gz`` files and return (path, records, bytes) per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest page_id
    is written as a response and the rest as revisit records. Each task attempt uses new file names,
    and only files from successful attempts are returned. Read the returned paths rather than
    listing the folder.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and null ids sort first.
    Record ids are derived from the page, so duplicate rows are written as identical records. Ties
    on page_id are broken by the larger record id. Empty input writes no files.
    """
    spark = pages.sparkSession
    write_partition = partial(
        _write_files,
        folder=FileSystem(spark, folder).uri(folder),
        date=f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
    )
    records = _build_records(pages)
    with Workspace(spark) as workspace:
        large_records = records.where(f"payload_bytes >= {min_revisit_bytes}")
        metadata = workspace.keep(large_records.drop("payload"))
        groups = aggregate(
            metadata,
            ["sha1"],
            copies="count(*)",
            original="max(struct(page_id, record_id, url))",
        )
        duplicates = metadata.join(
            workspace.keep(groups.where("copies > 1").drop("copies")), "sha1"
        )
        revisits = workspace.keep(duplicates.where("record_id != original.record_id"))
        responses = anti_join_keys(records, revisits, "record_id")
        return keep(
            union(responses, revisits).mapInArrow(write_partition, _FILE_SCHEMA)
        )


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the plain or ``.gz`` archives at the URIs in ``path``, returning one row per chunk.

    Rows are keyed by (record_id, chunk_no). Each holds the record's headers with lowercase names,
    up to ``chunk_bytes`` of ``data``, and the cumulative payload_bytes and payload_sha1. On the
    is_last row these cover the full payload, and ``intact`` reports whether it matches the declared
    digest. Chunking supports records far larger than task memory. Malformed archives fail the job.
    """
    paths = files.select("path").dropna()
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    schema = from_arrow_schema(pa.schema(_CHUNK_TYPE))
    return partitioned_paths.mapInArrow(
        partial(_read_files, chunk_bytes=chunk_bytes), schema
    )


def index_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with size and digest computed from the payload read.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to (a page_id), url
    and intact. Size and digest are null for a revisit whose response is missing from ``chunks``.
    """
    records = keep(
        project(
            chunks.where("is_last AND headers['warc-type'] IN ('response', 'revisit')"),
            *("payload_bytes", "payload_sha1", "intact"),
            page_id="try_cast(headers['x-page-id'] AS BIGINT)",
            url="headers['warc-target-uri']",
            record_type="headers['warc-type']",
            response_id="coalesce(headers['warc-refers-to'], record_id)",
        )
    )
    payload_cols = ("payload_bytes", "payload_sha1", "intact")
    responses = records.where("record_type = 'response'")
    payloads = project(
        responses, "response_id", *payload_cols, refers_to="page_id"
    ).distinct()
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    return union(responses, revisits.join(payloads, "response_id", "left")).selectExpr(
        *("page_id", "payload_bytes", "payload_sha1 AS payload_digest"),
        *("record_type", "refers_to", "url", "intact"),
    )


def _build_records(pages: DataFrame) -> DataFrame:
    payloads = project(
        pages,
        "page_id",
        url="coalesce(url, 'about:blank')",
        payload="CAST(coalesce(html, '') AS BINARY)",
    )
    with_digests = project(
        payloads, "*", payload_bytes="length(payload)", sha1="sha1(payload)"
    )
    return project(
        with_digests, "*", record_id="md5(to_json(struct(page_id, url, sha1)))"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, folder_path = fs.FileSystem.from_uri(folder)
    rows = chain.from_iterable(
        zip(batch.drop_columns("payload").to_pylist(), batch["payload"])
        for batch in batches
    )
    for first_row in rows:
        filesystem.create_dir(folder_path)
        name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
        with filesystem.open_output_stream(
            f"{folder_path}/{name}", None, _BATCH_BYTES
        ) as stream:
            for page, payload in chain([first_row], rows):
                block = [
                    memoryview(_HTTP_HEADERS.format(page["payload_bytes"]).encode())
                ]
                block += [memoryview(payload.as_buffer())] if payload.is_valid else []
                write_record(stream, _build_headers(page, date), block, CHUNK_BYTES)
                n_records += 1
                if (size := stream.tell()) >= archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [f"{folder}/{name}"], "records": [n_records], "bytes": [size]}
        )


def _build_headers(page: dict, date: str) -> dict[str, str]:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": labelled_digest(bytes.fromhex(page["sha1"])),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["X-Page-ID"] = str(page["page_id"])
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _urn(original["record_id"])
        headers["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        headers["WARC-Refers-To-Date"] = date
    return headers


def _urn(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"


def _escape_url(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = fs.FileSystem.from_uri(uri)
        with io.BufferedReader(
            filesystem.open_input_stream(path), CHUNK_BYTES
        ) as stream:
            for chunk in read_chunks(stream, chunk_bytes):
                buffer.append(chunk)
                buffered_bytes += len(chunk.data)
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(buffer, _CHUNK_TYPE)
                    )
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, _CHUNK_TYPE))
