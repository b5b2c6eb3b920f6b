import gzip
import io
import tracemalloc
from hashlib import sha1

import pytest

from changefold.llm.warc import index_pages, read_archives, write_archives
from changefold.llm.warc_format import (
    WarcError,
    labelled_digest,
    read_chunks,
    write_record,
)
from tests.llm.corpus import generate_text, create_df_with_conflicting_columns
from tests.support import bag

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def build_archive(payload):
    stream = io.BytesIO()
    digest = labelled_digest(sha1(payload).digest())
    headers = {"WARC-Record-ID": "<urn:x>", "WARC-Payload-Digest": digest}
    write_record(stream, headers, [memoryview(payload)], 4096)
    return stream.getvalue()


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    nested_warc = "\r\n\r\nWARC/1.1\r\n" * 99
    pages = [
        (1, "http://a.example/", large_html, "revisit", 3),
        (3, "http://a.example/\r\nWARC-Type: revisit", large_html, "response", None),
        (None, None, large_html, "revisit", 3),
        (4, "u", small_html, "response", None),
        (5, "u", small_html, "response", None),
        (6, "", None, "response", None),
        (7, None, "", "response", None),
        *[(8, "u", nested_warc, "revisit", 9), (9, "u", nested_warc, "response", None)]
        * 2,
    ]
    pages_df = create_df_with_conflicting_columns(
        spark, [page[:3] for page in pages], PAGES_SCHEMA
    )
    files_df = write_archives(pages_df, str(tmp_path / "crawl é"), archive_bytes=500)
    index_df = index_pages(read_archives(files_df, chunk_bytes=300))
    payloads = [(html or "").encode() for _, _, html, _, _ in pages]
    assert bag(index_df.drop("url")) == bag(
        (page[0], len(payload), sha1(payload).hexdigest(), *page[3:], True)
        for page, payload in zip(pages, payloads)
    )
    contents = [
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("crawl é/*.warc.gz")
    ]
    assert len(contents) == files_df.count() > 3
    assert b"".join(contents).count(large_html.encode()) == 1


def test_reads_large_payload_in_chunks_with_cumulative_digests(spark, tmp_path):
    html = generate_text(0, 200_000)
    files_df = write_archives(
        create_df_with_conflicting_columns(spark, [(1, "u", html)], PAGES_SCHEMA),
        str(tmp_path),
    )
    (tmp_path / "left-by-a-lost-executor.warc.gz").write_bytes(b"\x1f\x8b")
    chunks = read_archives(files_df).orderBy("chunk_no").collect()
    buffer = b""
    for i, chunk in enumerate(chunks):
        buffer += chunk.data
        assert (chunk.chunk_no, chunk.is_last) == (i, i == len(chunks) - 1)
        assert (chunk.payload_bytes, chunk.payload_sha1) == (
            len(buffer),
            sha1(buffer).hexdigest(),
        )
    assert len(chunks) > 10 and buffer.decode() == html


def test_reader_does_not_load_whole_record_into_memory():
    stream = gzip.GzipFile(fileobj=io.BytesIO(build_archive(b"a" * 50_000_000)))
    tracemalloc.start()
    payload_size = max(chunk.payload_bytes for chunk in read_chunks(stream, 2**16))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert payload_size == 50_000_000 and peak_memory < 2_000_000


def test_detects_corrupt_records():
    # The archive is corrupted on purpose.
    record = gzip.decompress(build_archive(b"some payload"))
    (chunk,) = read_chunks(io.BytesIO(record.replace(b"some", b"same")), 100)
    assert chunk.intact is False
    for corrupt_record in (record[:-8], record[:-2], record[:30], b"junk" + record):
        with pytest.raises(WarcError):
            list(read_chunks(io.BytesIO(corrupt_record), 100))
