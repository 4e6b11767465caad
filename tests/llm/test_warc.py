"""Tests for WARC archives. All pages and archives are synthetic, and the malformed ones are corrupted intentionally."""

import gzip
import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from starloom.llm import queries
from starloom.llm.warc import archive_pages, deduplicate_archives, read_captures
from starloom.llm.warc_files import InvalidArchiveError, labelled_sha1, read_records
from tests.llm.prose import create_dataframe, with_conflicting_columns
from tests.tables import assert_same_rows

PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
LARGE, SMALL = "é" * 500, "x" * 999


def read_warc_folder(folder):
    return [
        record
        for path in folder.glob("*.warc.gz")
        for record in read_records(f"file:{path}")
    ]


def make_warc_record(record_type, record_id, block, *extra_headers):
    header = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        *extra_headers,
    ]
    header += ["Content-Type:\r\n  application/http", f"Content-Length: {len(block)}"]
    return "\r\n".join([*header, "", block, "", ""])


def test_deduplicates_large_payloads_keeping_highest_page_id(spark, tmp_path):
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 50_000
    bodies = [
        LARGE,
        LARGE,
        SMALL,
        SMALL,
        None,
        "",
        warc_like_body,
        LARGE,
        warc_like_body,
        LARGE + "!",
    ]
    urls = ["http://example.org/a b\r\nWARC-Type: revisit", None] * 5
    pq.write_table(
        pa.table([range(10), urls, bodies], PAGES_SCHEMA), tmp_path / "pages.parquet"
    )
    original_ids = {0: 7, 1: 7, 6: 8}
    record_types = ["revisit" if n in original_ids else "response" for n in range(10)]
    expected = [
        (
            n,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_types[n],
            original_ids.get(n),
        )
        for n, payload in enumerate((body or "").encode() for body in bodies)
    ]
    target = tmp_path / "archives [100% new]"
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path), str(target)), expected
    )
    pages = duckdb.read_parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(pages.query("pages", queries.ARCHIVED_PAGES).fetchall(), expected)

    records_by_page = {
        int(page_id): record
        for record in read_warc_folder(target)
        if (page_id := record.get("WARC-Page-ID"))
    }
    for n, record in records_by_page.items():
        assert record.split_block()[1].decode() == (
            "" if n in original_ids else bodies[n] or ""
        )
        assert record.get("WARC-Block-Digest") == labelled_sha1(record.block)
        assert record.get("WARC-Refers-To") == (
            records_by_page[original_ids[n]].get("WARC-Record-ID")
            if n in original_ids
            else None
        )
    assert (
        records_by_page[0].get("WARC-Target-URI")
        == "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"
    )
    first_member = zlib.decompressobj(31).decompress(
        next(target.glob("*.warc.gz")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and first_member.count(b"WARC-Type") == 1
    )


def test_handles_edge_case_rows_small_archives_task_retries_and_repeated_deduplication(
    spark, tmp_path
):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    pages_df = create_dataframe(
        spark, PAGES_SCHEMA, [(n, None, LARGE) for n in (None, 9, *range(10))]
    )
    flaky_df = with_conflicting_columns(
        pages_df.mapInArrow(fail_at_end_of_first_attempt, pages_df.schema)
    )
    crawl_dir, first_pass_dir, second_pass_dir = (
        str(tmp_path / name) for name in ("crawl", "once", "twice")
    )
    archive_pages(flaky_df, crawl_dir, archive_bytes=1)
    assert len(list((tmp_path / "crawl").glob("*.warc.gz"))) >= 12
    (tmp_path / "crawl" / "left by a lost task.warc.gz").write_text("cut off")
    deduplicate_archives(spark, crawl_dir, first_pass_dir)
    deduplicate_archives(spark, first_pass_dir, second_pass_dir)
    captures_df = read_captures(spark, second_pass_dir).select(
        "page_id", "record_type", "payload_bytes", "original.page_id"
    )
    expected = [
        (9, "response", 1000, None),
        *((n, "revisit", 1000, 9) for n in (None, *range(10))),
    ]
    assert_same_rows(captures_df.collect(), expected)


def test_reads_and_deduplicates_third_party_archives(spark, tmp_path):
    http_header = "HTTP/1.1 200 OK\r\n\r\n"
    source = tmp_path / "source"
    records = [
        make_warc_record("response", 1, f"{http_header}hello"),
        make_warc_record(
            "request", 2, "GET /\r\n\r\n", "WARC-Concurrent-To: <urn:test:1>"
        ),
        make_warc_record("revisit", 3, http_header, "WARC-Refers-To: <urn:test:1>"),
        make_warc_record(
            "revisit", 4, http_header, f"WARC-Payload-Digest: {labelled_sha1(b'hello')}"
        ),
        make_warc_record(
            "revisit", 5, http_header, "WARC-Refers-To: <urn:test:elsewhere>"
        ),
    ]
    source.mkdir()
    (source / "a 1+.warc").write_bytes("".join(records[:2]).encode())
    (source / "b.warc.gz").write_bytes(gzip.compress("".join(records[2:]).encode()))
    resolved_df = read_captures(spark, str(source)).select("record_id", "payload_bytes")
    assert_same_rows(
        resolved_df,
        [(f"<urn:test:{n}>", size) for n, size in {1: 5, 3: 5, 4: 5, 5: None}.items()],
    )

    deduplicate_archives(spark, str(source), str(tmp_path / "target"))
    output_records = read_warc_folder(tmp_path / "target")
    [new_id] = [
        record.get("WARC-Record-ID")
        for record in output_records
        if record.get("WARC-Type") == "response"
    ]
    references = (
        record.get("WARC-Refers-To") or record.get("WARC-Concurrent-To")
        for record in output_records
    )
    assert sorted(filter(None, references)) == [
        "<urn:test:elsewhere>",
        new_id,
        new_id,
        new_id,
    ]


@pytest.mark.parametrize(
    "content",
    ["<html>", make_warc_record("response", 1, "whole block")[:-9], "WARC/1.1\r\n"],
)
def test_malformed_archive_raises_error(tmp_path, content):
    (tmp_path / "a.warc").write_text(content)
    with pytest.raises(InvalidArchiveError):
        list(read_records(f"file:{tmp_path}/a.warc"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(PAGES_SCHEMA.empty_table(), tmp_path / "pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
