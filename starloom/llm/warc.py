"""Write pages to WARC archives, resolve revisit records, and deduplicate archived payloads.

Only headers are shuffled. Each task receives the deduplication decisions for its file and streams payloads directly
from input to output. A folder's archives are listed in a manifest that Spark commits only after all tasks succeed,
so orphaned files from failed tasks are never read.
"""

import hashlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.warc_files import (
    WarcRecord,
    hex_sha1,
    labelled_sha1,
    read_records,
    format_timestamp,
    write_records,
)
from starloom.operators.joins import lookup
from starloom.schema import BIGINT, STRING, columns
from starloom.sources.folders import Folder, escape_glob
from starloom.sources.scratch import ScratchSpace, materialize

RESPONSE, REVISIT = "response", "revisit"
ARCHIVE_BYTES = 2**28
HEADER_SCHEMA = columns(
    archive=STRING,
    position=BIGINT,
    record_id=STRING,
    record_type=STRING,
    page_id=BIGINT,
    url=STRING,
    captured_at=STRING,
    refers_to_id=STRING,
    payload_digest=STRING,
    payload_bytes=BIGINT,
)

_MANIFEST = "manifest.parquet"
_PAGE_ID_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
_ROWS_PER_BATCH = 256

Rows = Iterator[dict[str, Any]]


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one response record per (`page_id`, `url`, `html`) row to a new folder. `captured_at` defaults to now.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. A null or empty URL becomes `about:blank`, and
    unsafe URL characters are percent-encoded. A null ID stays null. Duplicate rows each get a record, and empty input
    produces no archives. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    encoded_pages = pages.select(
        "page_id", F.col("url").cast("binary").alias("url"), payload.alias("payload")
    )
    _write_archives(
        encoded_pages,
        partial(
            _build_response_records, format_timestamp(captured_at or datetime.now(UTC))
        ),
        folder,
        archive_bytes,
    )


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one `HEADER_SCHEMA` row per record in a folder's archives.

    For responses, the digest and size are computed from the payload.
    """
    arrow_schema = to_arrow_schema(HEADER_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for headers in batched(_extract_headers(_rows(batches)), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(headers), arrow_schema)

    archives = _list_archives(spark, folder)
    return archives.repartition(max(archives.count(), 1)).mapInArrow(
        read_partition, HEADER_SCHEMA
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Join each revisit to its `original` response and copy that response's payload digest and size.

    Revisits are matched by referenced record ID, falling back to payload digest. `original` is null for unmatched
    revisits and all other record types. `headers` is scanned several times, so materialize it first.
    """
    responses = headers.where(F.col("record_type") == RESPONSE)
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    by_id = responses.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        _select_canonical_response().alias("named")
    )
    by_digest = responses.groupBy("payload_digest").agg(
        _select_canonical_response().alias("alike")
    )
    revisits = lookup(
        lookup(headers.where(is_revisit), by_id, "refers_to_id"),
        by_digest,
        "payload_digest",
    )
    revisits = revisits.withColumn("original", F.coalesce("named", "alike")).drop(
        "named", "alike"
    )
    payload_cols = {
        name: F.coalesce(f"original.{name}", name)
        for name in ("payload_digest", "payload_bytes")
    }
    return revisits.withColumns(payload_cols).unionByName(
        headers.where(~is_revisit), allowMissingColumns=True
    )


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the headers of a folder's response and revisit records, and resolve the revisits."""
    headers = materialize(
        read_headers(spark, folder).where(F.col("record_type").isin(RESPONSE, REVISIT))
    )
    return resolve_revisits(headers)


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = 1000,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Rewrite the archives in `source` to the new folder `target`, deduplicating payloads.

    Among responses with identical payloads, the one with the highest page ID (then the latest capture time) is kept
    as canonical, and the rest become revisits of it. Payloads under `min_payload_bytes` are not deduplicated because
    the savings are too small. Existing revisits are repointed to the canonical response, or keep their reference if
    the original is not in `source`. Each record's ID, length and block digest are regenerated, as is each file's
    `warcinfo`. A corrupt file fails the job.
    """
    with ScratchSpace(spark) as scratch:
        headers = scratch.keep(read_headers(spark, source))
        responses = headers.where(F.col("record_type") == RESPONSE)
        canonical_responses = responses.groupBy("payload_digest").agg(
            _select_canonical_response().alias("survivor")
        )
        is_eligible = (F.col("record_type") == REVISIT) | (
            F.col("payload_bytes") >= min_payload_bytes
        )
        revisits_by_archive = (
            lookup(
                resolve_revisits(headers).where(is_eligible),
                canonical_responses,
                "payload_digest",
                "inner",
            )
            .where("archive != survivor.archive OR position != survivor.position")
            .groupBy("archive")
            .agg(F.collect_list(F.struct("position", "survivor")).alias("revisits"))
        )
        archives = _list_archives(spark, source)
        rewrite_plan = archives.join(
            revisits_by_archive, "archive", "left"
        ).repartition(max(archives.count(), 1))
        _write_archives(
            rewrite_plan, partial(_rewrite_records, target), target, archive_bytes
        )


def _select_canonical_response() -> Column:
    sort_keys = ("page_id", "captured_at", "archive", "position")
    return F.max(
        F.struct(*sort_keys, "record_id", "url", "payload_digest", "payload_bytes")
    )


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives in the manifest, or all WARC files if there is none (e.g. another tool wrote the folder)."""
    archive_dir = Folder(spark, folder)
    if archive_dir.holds(_MANIFEST):
        manifest = spark.read.parquet(escape_glob(archive_dir / _MANIFEST))
        return manifest.select(
            F.concat(F.lit(archive_dir / ""), "name").alias("archive")
        )
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    ).format("binaryFile")
    location = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return reader.load(escape_glob(archive_dir.location)).select(
        location.alias("archive")
    )


def _write_archives(
    df: DataFrame,
    to_records: Callable[[Rows], Iterator[WarcRecord]],
    folder: str,
    archive_bytes: int,
) -> None:
    location = Folder(df.sparkSession, folder).location

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in write_records(
            location, to_records(_rows(batches)), archive_bytes
        ):
            yield pa.record_batch({"name": [archive.rpartition("/")[2]]})

    df.mapInArrow(write_partition, "name string").write.parquet(
        f"{location}/{_MANIFEST}"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _build_response_records(captured_at: str, pages: Rows) -> Iterator[WarcRecord]:
    for page in pages:
        payload = page["payload"]
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        fields = {
            "WARC-Type": RESPONSE,
            "WARC-Record-ID": f"<{uuid4().urn}>",
            "WARC-Date": captured_at,
            "WARC-Target-URI": quote(
                page["url"] or b"about:blank", safe=_URL_SAFE_CHARACTERS
            ),
            _PAGE_ID_HEADER: None if page["page_id"] is None else str(page["page_id"]),
            "WARC-Payload-Digest": labelled_sha1(payload),
            "Content-Type": "application/http; msgtype=response",
        }
        yield WarcRecord([], http_header.encode() + payload).updated(fields)


def _extract_headers(archives: Rows) -> Rows:
    for archive in (row["archive"] for row in archives):
        for position, record in enumerate(read_records(archive)):
            page_id = record.get(_PAGE_ID_HEADER)
            record_type = record.get("WARC-Type")
            header = {
                "archive": archive,
                "position": position,
                "record_id": record.get("WARC-Record-ID"),
                "record_type": record_type,
                "page_id": int(page_id) if page_id else None,
                "url": record.get("WARC-Target-URI"),
                "captured_at": record.get("WARC-Date"),
                "refers_to_id": record.get("WARC-Refers-To"),
            }
            if record_type == RESPONSE:
                _, payload = record.split_block()
                header |= {
                    "payload_digest": hashlib.sha1(payload).hexdigest(),
                    "payload_bytes": len(payload),
                }
            elif record_type == REVISIT:
                header["payload_digest"] = hex_sha1(record.get("WARC-Payload-Digest"))
            yield header


def _rewrite_records(target: str, archives: Rows) -> Iterator[WarcRecord]:
    """Yield records with new IDs, converting duplicates to revisits and dropping `warcinfo` records.

    New IDs are derived deterministically from `target` and the old ID, so references are remapped without a join.
    """

    def remap_id(record_id: str | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{target}#{record_id}').urn}>"

    for archive in archives:
        canonical_by_position = {
            revisit["position"]: revisit["survivor"]
            for revisit in archive["revisits"] or ()
        }
        for position, record in enumerate(read_records(archive["archive"])):
            record_type = record.get("WARC-Type")
            id_fields = {"warc-record-id", "warc-concurrent-to"} | (
                set() if record_type == REVISIT else {"warc-refers-to"}
            )
            fields = [
                (name, remap_id(value) if name.lower() in id_fields else value)
                for name, value in record.fields
            ]
            remapped = WarcRecord(fields, record.block).updated(
                {"WARC-Warcinfo-ID": None}
            )
            if canonical := canonical_by_position.get(position):
                yield _build_revisit_record(
                    remapped, canonical, remap_id(canonical["record_id"])
                )
            elif record_type != "warcinfo":
                yield remapped


def _build_revisit_record(
    record: WarcRecord, original: dict[str, Any], original_id: str
) -> WarcRecord:
    http_header, payload = record.split_block()
    fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["captured_at"],
        "WARC-Payload-Digest": (
            labelled_sha1(payload) if payload else f"sha1:{original['payload_digest']}"
        ),
        "WARC-Truncated": "length" if http_header else None,
    }
    return record.updated(fields, http_header)
