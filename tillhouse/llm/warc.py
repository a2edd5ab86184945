"""Read and write WARC 1.1 web archives as DataFrames of response and revisit records.

Tasks stream whole archives through PyArrow file systems (shared disks, HDFS, S3 and GCS), so only
one batch of records is held in memory regardless of archive size.
"""

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.frames import limit_arrow_batch_size
from tillhouse.operators.columns import conform_to_schema
from tillhouse.runtime.filesystem import Folder, escape_glob
from tillhouse.runtime.scratch import materialize

RECORDS_SCHEMA = (
    "record_type string, record_id string, captured_at string, url string, payload_digest string, "
    "refers_to_id string, refers_to_url string, refers_to_date string, page_id bigint, "
    "payload_bytes bigint, http_headers binary, payload binary"
)
# Maps record columns to WARC header fields. Page-ID is an extension field, which the spec allows.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SHA1_PREFIX = "sha1:"
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_LEVEL = 3
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 1000


def write_archives(
    records: DataFrame,
    folder: str,
    archive_bytes: int = 1 << 30,
    now: datetime | None = None,
) -> DataFrame:
    """Write records as WARC files and return each ``archive`` path with its ``n_records``.

    ``folder`` must not already contain archives. Each archive starts with a ``warcinfo`` record
    dated ``now`` and rolls over once it reaches ``archive_bytes``. Each record is a gzip member
    with recomputed length and block digest fields. Spaces and control characters in field values
    are percent-encoded. An archive is renamed into place only when complete, and a retried task
    writes the same files, so executor loss doesn't create duplicates.
    """
    target = Folder(records.sparkSession, folder)
    if target.has("*.warc*"):
        raise FileExistsError(f"{folder} already holds archives")
    target.make()
    location = target.qualified_path
    date = f"{now or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for index, first_row in enumerate(rows):
            archive = f"{location}/part-{TaskContext.get().partitionId():06d}-{index:04d}.warc.gz"
            n_records = _write_archive(
                archive, date, chain([first_row], rows), archive_bytes
            )
            yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    conformed = limit_arrow_batch_size(conform_to_schema(records, RECORDS_SCHEMA))
    ordered = conformed.sortWithinPartitions("page_id", "record_id")
    return materialize(
        ordered.mapInArrow(write_partition, "archive string, n_records bigint")
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in a folder.

    A response's digest and size are computed from its payload, which is returned only if
    ``payloads`` is true. A truncated record or block digest mismatch raises an error that includes
    the archive path.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (path for batch in batches for path in batch["path"].to_pylist())
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(_read_archive, archives)):
            rows.append(row if payloads else row | {"payload": None})
            buffered_bytes += row["payload_bytes"] or 0
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        escape_glob(folder), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select(F.col("path")).mapInArrow(read_partition, RECORDS_SCHEMA)


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _resolve_filesystem(archive: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(archive, safe="/:@"))


def _write_archive(
    archive: str, date: str, rows: Iterator[dict], archive_bytes: int
) -> int:
    """Write rows until the archive reaches ``archive_bytes``, and return the number written."""
    fs, path = _resolve_filesystem(archive)
    folder, _, filename = path.rpartition("/")
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    n_records = 0
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{date}').urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    with fs.open_output_stream(temp_path, compression=None) as stream:
        size = stream.write(
            _build_gzip_member(warcinfo, b"software: tillhouse\r\nformat: WARC 1.1\r\n")
        )
        for row in rows:
            block = (row["http_headers"] or b"") + (row["payload"] or b"")
            size += stream.write(
                _build_gzip_member(
                    _build_warc_headers(row, warcinfo["WARC-Record-ID"]), block
                )
            )
            n_records += 1
            if size >= archive_bytes:
                break
    fs.move(temp_path, path)
    return n_records


def _build_warc_headers(row: dict, warcinfo_id: str) -> dict:
    return {field: row[column] for column, field in _HEADER_FIELDS.items()} | {
        "WARC-Payload-Digest": row["payload_digest"]
        and _SHA1_PREFIX + row["payload_digest"],
        "WARC-Profile": _REVISIT_PROFILE if row["record_type"] == "revisit" else None,
        "WARC-Warcinfo-ID": warcinfo_id,
        "Content-Type": (
            "application/http;msgtype=response" if row["http_headers"] else None
        ),
    }


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": _SHA1_PREFIX + sha1_base32(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {quote(str(value), safe=string.punctuation)}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _DOUBLE_CRLF + block + _DOUBLE_CRLF, _GZIP_LEVEL, mtime=0
    )


def _read_archive(archive: str) -> Iterator[dict]:
    fs, path = _resolve_filesystem(archive)
    try:
        with io.BufferedReader(fs.open_input_stream(path), _BATCH_BYTES) as stream:
            for fields, block in _parse_records(stream):
                if fields.get("warc-type") in ("response", "revisit"):
                    yield _record_to_row(fields, block)
    except (OSError, ValueError) as error:
        raise OSError(f"Can't read {archive}: {error}") from error


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError("a record doesn't begin with the format's version")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", 0))
        block = stream.read(length)
        digest = fields.get("warc-block-digest", "")
        if (
            len(block) < length
            or digest.startswith(_SHA1_PREFIX)
            and digest != _SHA1_PREFIX + sha1_base32(block)
        ):
            raise ValueError(f"the record {fields.get('warc-record-id')} is damaged")
        yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    row = {
        column: fields.get(field.lower()) for column, field in _HEADER_FIELDS.items()
    }
    row["page_id"] = int(row["page_id"]) if row["page_id"] else None
    if row["record_type"] == "revisit":
        digest = row["payload_digest"] and row["payload_digest"].removeprefix(
            _SHA1_PREFIX
        )
        return row | {
            "payload_digest": digest,
            "payload_bytes": None,
            "http_headers": block,
        }
    payload = block.partition(_DOUBLE_CRLF)[2] if block.startswith(b"HTTP/") else block
    return row | {
        "payload_digest": sha1_base32(payload),
        "payload_bytes": len(payload),
        "http_headers": block[: len(block) - len(payload)],
        "payload": payload,
    }
