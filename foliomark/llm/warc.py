"""Read, write and deduplicate web archives (WARC 1.1), replacing duplicate payloads with revisit records.

Records are rows that follow ``RECORD_SCHEMA``. The original record for each payload is selected from headers only,
grouped by payload digest with map-side aggregation, so heavily duplicated payloads do not cause skew.
Archive I/O uses Spark's built-in file sources, so it works on any file system, and failed or retried tasks
leave no partial output.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foliomark.operators.keyed import first_per_key, skew_join
from foliomark.sources.filesystem import FileSystem
from foliomark.workspace import materialize_as_parquet

# Maps a record's string columns to their WARC header fields.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "concurrent_to": "WARC-Concurrent-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
_CAPTURE_FIELD = "Capture-ID"
# Header fields that become invalid once the block or archive is rewritten.
_STALE_FIELDS = ("warc-block-digest", "warc-warcinfo-id")
_CAPTURE_RECORD_TYPES = ("response", "revisit")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*_HEADER_FIELDS, "other_fields", "payload_digest"], pa.string())
    | dict.fromkeys(["capture_id", "payload_bytes"], pa.int64())
    | dict.fromkeys(["http_headers", "payload"], pa.binary())
)

_MEMBER_BYTES = 2**24 - 1
_BATCH_BYTES = 8 * 2**20
# Rename concurrently: each rename takes seconds on an object store, and a large crawl has many files.
_MAX_CONCURRENT_RENAMES = 32
# Every record starts with this prefix, so splitting an archive on it never yields a chunk longer than a record.
_RECORD_DELIMITER = b"WARC/1."


def _record_id(*parts: Column | str) -> Column:
    """Build a name-based UUID, so record IDs are stable across task retries and reruns."""
    digest = F.md5(F.to_json(F.struct(*parts)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def responses(
    captures: DataFrame,
    captured_at: datetime,
    media_type: str = "text/html; charset=utf-8",
) -> DataFrame:
    """Build a response record for each row of ``captures`` (``capture_id``, ``url`` and a binary ``payload``).

    Null payloads become empty and null URLs become ``about:blank``. Line breaks and spaces in URLs are percent-encoded.
    IDs may be null or duplicated. Identical rows produce identical records. Other columns are ignored.
    """
    payload = F.coalesce("payload", F.lit(b""))
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    header_prefix = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nContent-Length: "
    records = captures.select(
        F.col("capture_id").cast("bigint"),
        F.lit("response").alias("record_type"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        uri.alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.sha1(payload).alias("payload_digest"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        F.concat(F.lit(header_prefix), F.length(payload), F.lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )
    record_id = _record_id("capture_id", "target_uri", "date", "payload_digest")
    null_columns = {
        name: F.lit(None).cast("string")
        for name in RECORD_SCHEMA.names
        if name not in records.columns
    }
    return records.withColumns(null_columns | {"record_id": record_id}).select(
        RECORD_SCHEMA.names
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers of each response and revisit, joined to the ``original`` response for its payload.

    The original is the response with the same digest and the highest capture ID (nulls lowest), then the latest date.
    ``original`` is a struct of its ``capture_id``, ``date``, ``record_id``, ``target_uri`` and ``payload_bytes``.
    It is null for a revisit with no matching response in ``records``.
    """
    captures = records.select(RECORD_SCHEMA.names).where(
        F.col("record_type").isin(*_CAPTURE_RECORD_TYPES)
    )
    headers = materialize_as_parquet(
        captures.drop("other_fields", "http_headers", "payload")
    )
    original = F.max(
        F.struct("capture_id", "date", "record_id", "target_uri", "payload_bytes")
    ).alias("original")
    originals = (
        headers.where(F.col("record_type") == "response")
        .groupBy("payload_digest")
        .agg(original)
    )
    return skew_join(headers, originals, "payload_digest")


def deduplicate(records: DataFrame, min_payload_bytes: int = 1000) -> DataFrame:
    """Convert responses with a duplicate payload of at least ``min_payload_bytes`` into revisits of the original.

    Existing revisits are also updated to reference the original, or left unchanged if there is none.
    Each new revisit gets a new ID, and request or metadata records that reference the old ID are updated to match.
    No records are dropped, so an exact duplicate of an original remains a response.
    Payloads are shuffled only if there are too many revisits for Spark to broadcast their headers.
    """
    is_eligible = (F.col("record_type") == "revisit") | (
        F.col("payload_bytes") >= min_payload_bytes
    )
    revisits = resolve_revisits(records).where(
        is_eligible & (F.col("record_id") != F.col("original.record_id"))
    )
    revisits = first_per_key(revisits, ["record_id"], ["payload_digest"]).select(
        F.col("record_id").alias("old_id"),
        _record_id("record_id", "original").alias("fresh_id"),
        F.col("payload_digest").alias("repeated_digest"),
        "original",
    )
    is_capture = F.col("record_type").isin(*_CAPTURE_RECORD_TYPES)
    join_key = F.coalesce(
        F.when(~is_capture, F.coalesce("concurrent_to", "refers_to")), "record_id"
    )
    joined = records.select(*RECORD_SCHEMA.names, join_key.alias("old_id")).join(
        materialize_as_parquet(revisits), "old_id", "left"
    )
    revisit_values = {
        "record_type": F.lit("revisit"),
        "record_id": F.col("fresh_id"),
        "profile": F.coalesce("profile", F.lit(_REVISIT_PROFILE)),
        "refers_to": F.col("original.record_id"),
        "refers_to_uri": F.col("original.target_uri"),
        "refers_to_date": F.col("original.date"),
        "payload_bytes": F.lit(None),
        "payload": F.lit(None),
    }
    is_duplicate = is_capture & (F.col("payload_digest") == F.col("repeated_digest"))
    updates = {
        name: F.when(is_duplicate, value).otherwise(F.col(name))
        for name, value in revisit_values.items()
    }
    remapped_references = {
        name: F.coalesce(
            F.when(F.col(name) == F.col("old_id"), F.col("fresh_id")), name
        )
        for name in ("concurrent_to", "refers_to")
    }
    return (
        joined.withColumns(remapped_references)
        .withColumns(updates)
        .select(RECORD_SCHEMA.names)
    )


def _serialise_record(record: dict) -> bytes:
    block = (record.get("http_headers") or b"") + (record["payload"] or b"")
    payload_digest = bytes.fromhex(record.get("payload_digest") or "")
    fields = {field: record.get(name) for name, field in _HEADER_FIELDS.items()} | {
        "WARC-Payload-Digest": (
            f"sha1:{base64.b32encode(payload_digest).decode()}"
            if payload_digest
            else None
        ),
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        _CAPTURE_FIELD: record.get("capture_id"),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{field}: {value}\r\n" for field, value in fields.items() if value is not None
    )
    header += record.get("other_fields") or ""
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _build_warcinfo(first_record: dict) -> dict:
    return {
        "record_type": "warcinfo",
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, str(first_record['record_id'])).urn}>",
        "date": first_record["date"],
        "content_type": "application/warc-fields",
        "payload": b"software: foliomark\r\nformat: WARC File Format 1.1\r\n",
    }


def write_archives(
    records: DataFrame, output_dir: str, compression_level: int = 1
) -> None:
    """Write one ``.warc.gz`` per partition to a new ``output_dir``, compressing each record separately.

    Content lengths and block digests are recomputed, and every archive starts with a ``warcinfo`` record.
    """

    def compress_record(record: dict) -> Iterator[bytes]:
        serialised = _serialise_record(record)
        for start in range(0, len(serialised), _MEMBER_BYTES):
            yield gzip.compress(
                serialised[start : start + _MEMBER_BYTES], compression_level, mtime=0
            )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(filter(len, batches)):
            rows = batch.to_pylist()
            rows = rows if batch_index else [_build_warcinfo(rows[0]), *rows]
            # The text writer appends a separator to each row. A gzip member ends with its uncompressed size, whose
            # last byte is zero below 16 MiB, so strip that byte here and let the NUL separator restore it.
            yield pa.record_batch(
                {
                    "value": [
                        member[:-1] for row in rows for member in compress_record(row)
                    ]
                }
            )

    compressed = records.select(RECORD_SCHEMA.names).mapInArrow(
        compress_partition, "value binary"
    )
    compressed.select(F.col("value").cast("string")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    fs = FileSystem(records.sparkSession, output_dir)
    stems = [
        f"{output_dir}/{name.removesuffix('.txt')}"
        for name in fs.names(output_dir)
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(lambda stem: fs.rename(f"{stem}.txt", f"{stem}.warc.gz"), stems))


def _parse_digest(value: str) -> str | None:
    """Convert a base32 or hex ``sha1:`` digest to unprefixed lowercase hex. Return None for other algorithms."""
    algorithm, _, encoded = value.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(encoded, casefold=True).hex()
        if len(encoded) == 32
        else encoded.lower()
    )


class _ChunkReader(io.RawIOBase):
    """File-like reader over an archive that was split on ``_RECORD_DELIMITER``. Buffers one chunk at a time."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(
            None,
            (
                _RECORD_DELIMITER + chunk if index else chunk
                for index, chunk in enumerate(chunks)
            ),
        )
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(unread))
        buffer[:size], self._unread = unread[:size], unread[size:]
        return size


def _read_header(stream: io.BufferedIOBase) -> dict[str, list[str]]:
    """Read a record's header lines, grouped by lowercase field name. Continuation lines are unfolded."""
    fields, lines = {}, [""]
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            lines[-1] += f" {line.lstrip()}"
        else:
            lines = fields.setdefault(line.partition(":")[0].lower(), [])
            lines.append(line)
    return fields


def _read_record(stream: io.BufferedIOBase, version: bytes, path: str) -> dict:
    fields = _read_header(stream)

    def pop_field(field: str) -> str | None:
        lines = fields.get(field.lower())
        return lines.pop(0).partition(":")[2].strip(" \t") if lines else None

    length = pop_field("Content-Length") or ""
    if not (version.startswith(b"WARC/") and length.isdecimal()):
        raise ValueError(f"{path} holds something that is no WARC record")
    if len(block := stream.read(int(length))) < int(length):
        raise ValueError(f"{path} ends within a record")
    record = {name: pop_field(field) for name, field in _HEADER_FIELDS.items()}
    capture_id = pop_field(_CAPTURE_FIELD)
    header_end = (
        block.find(b"\r\n\r\n")
        if (record["content_type"] or "").startswith("application/http")
        else -4
    )
    payload_start = len(block) if header_end == -1 else header_end + 4
    record |= {
        "capture_id": int(capture_id) if capture_id else None,
        "http_headers": block[:payload_start],
    }
    if record["record_type"] != "revisit" or payload_start < len(block):
        record |= {
            "payload": block[payload_start:],
            "payload_bytes": len(block) - payload_start,
        }
    if record["record_type"] == "response" and "warc-segment-number" not in fields:
        record["payload_digest"] = hashlib.sha1(record["payload"]).hexdigest()
    elif record["record_type"] == "revisit" and (
        digest_lines := fields.get("warc-payload-digest")
    ):
        record["payload_digest"] = _parse_digest(
            digest_lines[0].partition(":")[2].strip()
        )
    if record.get("payload_digest"):
        pop_field("WARC-Payload-Digest")
    remaining_lines = (
        line
        for name, lines in fields.items()
        if name not in _STALE_FIELDS
        for line in lines
    )
    return record | {
        "other_fields": "".join(f"{line}\r\n" for line in remaining_lines) or None
    }


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Parse records from (``path``, ``piece``) rows. Each archive's chunks must be contiguous and in order."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["piece"], strict=True)
    )
    for path, chunks in groupby(rows, itemgetter(0)):
        stream = io.BufferedReader(_ChunkReader(chunk.as_py() for _, chunk in chunks))
        stream = (
            gzip.GzipFile(fileobj=stream)
            if stream.peek().startswith(b"\x1f\x8b")
            else stream
        )
        records = (
            _read_record(stream, version, path)
            for version in filter(bytes.strip, stream)
        )
        yield from (record for record in records if record["record_type"] != "warcinfo")


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True
) -> DataFrame:
    """Read records from the ``.warc`` and ``.warc.gz`` files at ``path``, skipping ``warcinfo`` records.

    A response's digest and size are computed from its payload; segmented responses have no digest. A revisit keeps
    its declared SHA-1 digest. Header lines without a dedicated column are stored in ``other_fields``.
    If ``payloads`` is false, the payload column is null. A corrupt archive raises an error that includes its path.
    Archives are streamed, so they can be any size. Plain ``.warc`` files need a shuffle; ``.warc.gz`` files do not.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in _parse_records(batches):
            rows.append(record if payloads else record | {"payload": None})
            buffered_bytes += 1000 + record.get("payload_bytes", 0)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    def read_chunks(pattern: str, *extra_columns: Column) -> DataFrame:
        rows = spark.read.text(
            path, lineSep=_RECORD_DELIMITER.decode(), pathGlobFilter=pattern
        )
        chunk = F.col("value").cast("binary").alias("piece")
        return rows.select(
            F.col("_metadata.file_path").alias("path"), chunk, *extra_columns
        )

    # Gzip files are not splittable. Plain files can be split across tasks mid-payload, so regroup their chunks.
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    plain = (
        read_chunks("*.warc", position)
        .repartition("path")
        .sortWithinPartitions("path", "place")
        .drop("place")
    )
    return (
        read_chunks("*.warc.gz")
        .union(plain)
        .mapInArrow(parse_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 1000
) -> None:
    """Deduplicate the archives at ``source`` and write them to ``target``, each with a new ``warcinfo`` record."""
    write_archives(deduplicate(read_archives(spark, source), min_payload_bytes), target)
