"""Write indexed WARC 1.1 archives and read their records by byte range.

Each record is a separate gzip member, so it can be read independently. An archive directory holds ``records/*.warc.gz``
and the Parquet table ``index``. Executors access it through PyArrow filesystems (local, HDFS, S3, GCS, Azure).
"""

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from queuelens.llm.frames import get_shuffle_partitions
from queuelens.llm.texts import slices
from queuelens.scaling.joins import join_lookup
from queuelens.sources.scratch import materialise, release

_IDENTITY_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [*_IDENTITY_FIELDS, ("payload_bytes", pa.int64()), *_LOCATION_FIELDS]
)
_RECORD_SCHEMA = pa.schema([*_IDENTITY_FIELDS, ("payload", pa.binary())])

_MEBIBYTE = 1024 * 1024
_GZIP_WBITS = 31
_DOUBLE_CRLF = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1024 * _MEBIBYTE,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new ``archive_dir`` and return the stored index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a ``response``
    record and the others get ``revisit`` records that refer to it. A null html becomes an empty payload, and a null url
    is archived as ``about:blank``. Rows with a null id are responses; duplicate rows produce duplicate records. Other
    columns are ignored, and empty input produces an empty index. A file gets its final name only when complete, and
    the index references only files written by successful tasks.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = payloads.dropna(subset="page_id").where(
        F.octet_length("payload") >= min_revisit_bytes
    )
    content_groups = eligible.groupBy("content").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals = materialise(
        content_groups.where(F.col("original") < F.col("last")).drop("last")
    )
    refers_to = F.when(F.col("original") != F.col("page_id"), F.col("original")).alias(
        "refers_to"
    )
    records = join_lookup(payloads, originals, ["content"], "page_id").select(
        "page_id", "url", "payload", refers_to
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in batches
            for span in slices(batch["payload"])
            for page in batch[span].to_pylist()
        )
        for first_page in page_iter:
            yield _write_file(
                itertools.chain([first_page], page_iter),
                archive_dir,
                file_bytes,
                captured_at,
            )

    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{archive_dir}/index"
    )
    release(originals)
    return read_index(pages.sparkSession, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's page id, url, type, payload digest and size, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_records(
    index_rows: DataFrame,
    archive_dir: str,
    max_gap: int = 64 * 1024,
    max_read: int = 4 * _MEBIBYTE,
) -> DataFrame:
    """Read the headers and ``payload`` of the records in ``index_rows``. Revisit records have a null payload.

    Ranges at most ``max_gap`` bytes apart are coalesced into one read of up to ``max_read`` bytes. Duplicate index rows
    produce duplicate records, rows with a null location are skipped, and a corrupt record raises an error.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(archive_dir)
        locations = (
            loc for batch in batches for loc in zip(*batch.to_pydict().values())
        )
        for file_name, file_locations in itertools.groupby(
            locations, key=lambda loc: loc[0]
        ):
            with fs.open_input_file(f"{path}/{file_name}") as archive:
                for start, end, ranges in coalesce_ranges(
                    (loc[1:] for loc in file_locations), max_gap, max_read
                ):
                    data = archive.read_at(end - start, start)
                    members = (
                        data[offset - start : offset - start + length]
                        for offset, length in ranges
                    )
                    yield pa.RecordBatch.from_pylist(
                        [_parse_record(member) for member in members], _RECORD_SCHEMA
                    )

    valid_locations = index_rows.select("file", "offset", "length").dropna()
    partitioned = valid_locations.repartition(
        get_shuffle_partitions(valid_locations),
        "file",
        F.floor(F.col("offset") / max_read),
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Merge sorted ``(offset, length)`` ranges into ``(start, end, ranges)`` reads.

    A range longer than ``max_read`` gets its own read.
    """
    start, end, merged = 0, 0, []
    for offset, length in ranges:
        if merged and not (
            0 <= offset - end <= max_gap and offset + length - start <= max_read
        ):
            yield start, end, merged
            merged = []
        start = start if merged else offset
        end = offset + length
        merged.append((offset, length))
    if merged:
        yield start, end, merged


def _resolve_filesystem(archive_dir: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the filesystem and records path, converting Hadoop-style local and S3 URIs to PyArrow's format."""
    local_path = re.sub("^file:(//)?", "", archive_dir)
    if "://" not in local_path:
        return pyarrow.fs.LocalFileSystem(), f"{local_path}/records"
    return pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", archive_dir) + "/records"
    )


def _write_file(
    pages: Iterator[dict], archive_dir: str, file_bytes: int, captured_at: str
) -> pa.RecordBatch:
    """Write pages until the file reaches ``file_bytes``. Naming it by content hash makes task retries idempotent."""
    fs, path = _resolve_filesystem(archive_dir)
    fs.create_dir(path)
    temp_path = f"{path}/{uuid.uuid4().hex}.open"
    content_hash = hashlib.sha256()
    entries = []
    offset = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_MEBIBYTE
    ) as archive:
        for page in pages:
            payload = page.pop("payload")
            page["record_type"] = "response" if page["refers_to"] is None else "revisit"
            page["payload_digest"] = _payload_digest(payload)
            member = zlib.compress(
                _format_record(page, payload, captured_at), level=3, wbits=_GZIP_WBITS
            )
            archive.write(member)
            content_hash.update(member)
            entries.append(
                page
                | {
                    "payload_bytes": len(payload),
                    "offset": offset,
                    "length": len(member),
                }
            )
            offset += len(member)
            if offset >= file_bytes:
                break
    file_name = f"{content_hash.hexdigest()[:32]}.warc.gz"
    fs.move(temp_path, f"{path}/{file_name}")
    return pa.RecordBatch.from_pylist(
        [entry | {"file": file_name} for entry in entries], _INDEX_SCHEMA
    )


def _format_record(page: dict, payload: bytes, captured_at: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"{page['url'] if page_id is None else page_id} {page['payload_digest']} {captured_at}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Page-ID": page["page_id"],
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _DOUBLE_CRLF
    )
    if page["refers_to"] is None:
        block += payload
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(page["refers_to"])
        fields["Refers-To-Page-ID"] = page["refers_to"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def _parse_record(member: bytes) -> dict:
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_DOUBLE_CRLF)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[
            body.index(_DOUBLE_CRLF) + len(_DOUBLE_CRLF) : int(fields["Content-Length"])
        ]
        if _payload_digest(payload) != digest:
            raise ValueError(
                f"The payload of record {fields['WARC-Record-ID']} does not match its digest."
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    values = (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        digest,
        payload,
    )
    return dict(zip(_RECORD_SCHEMA.names, values))


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
