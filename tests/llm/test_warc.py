"""Tests for WARC deduplication of large payloads, format compliance and round trips. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest

from foliomark.llm import queries, warc
from foliomark.settings import DEFAULTS
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

LARGE_PAYLOAD = "é".encode() * 500
# Invalid UTF-8 bytes that also mimic a WARC record boundary.
EMBEDDED_HEADER_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40


def records(spark, rows):
    captures_df = spark.createDataFrame(
        rows, "capture_id bigint, url string, payload binary"
    ).coalesce(2)
    return warc.responses(with_conflicting_columns(captures_df), DEFAULTS.as_of)


def iter_gzip_members(content: bytes):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_pages_with_duplicates_match_reference_sql(spark, tmp_path):
    html = [LARGE_PAYLOAD.decode()] * 40 + ["x" * 999] * 2 + [None, "", "y" * 5000]
    pages = [
        (7 * index % 45 - 3, f"http://example.com/{index}", text)
        for index, text in enumerate(html)
    ]
    spark.createDataFrame(
        pages, "page_id bigint, url string, html string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)),
        queries.ARCHIVED_PAGES_SQL,
        str(tmp_path),
    )


def test_sample_pages_match_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.archived_pages(spark, small_data),
        queries.ARCHIVED_PAGES_SQL,
        small_data,
    )


def test_round_trip_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "http://a/ b\r\nX: y", EMBEDDED_HEADER_PAYLOAD),
        (2, None, None),
        (2, None, None),
        (None, "u", b"z" * 2**24),
    ]
    records_df = records(spark, rows)
    warc.write_archives(records_df, f"{tmp_path}/out")
    assert collect_sorted_rows(
        warc.read_archives(spark, f"{tmp_path}/out")
    ) == collect_sorted_rows(records_df)
    assert ("http://a/%20b%0D%0AX:%20y",) in collect_sorted_rows(
        records_df, "target_uri"
    )


def test_revisits_reference_original_and_each_record_is_a_gzip_member(spark, tmp_path):
    rows = [
        (None, "null", LARGE_PAYLOAD),
        (1, "one", LARGE_PAYLOAD),
        (1, "one", LARGE_PAYLOAD),
        (5, "five", LARGE_PAYLOAD),
        (3, "other", EMBEDDED_HEADER_PAYLOAD),
    ]
    warc.write_archives(
        warc.deduplicate(records(spark, rows)).coalesce(1), f"{tmp_path}/out"
    )
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    headers = []
    for record in iter_gzip_members(archive.read_bytes()):
        header, _, body = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and len(body) == int(fields["Content-Length"]) + 4
        )
        assert (
            fields["WARC-Block-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(body[:-4]).digest()).decode()
        )
        headers.append(fields)
    (original,) = (
        fields for fields in headers if fields.get("WARC-Target-URI") == "five"
    )
    revisits = [fields for fields in headers if fields["WARC-Type"] == "revisit"]
    assert headers[0]["WARC-Type"] == "warcinfo" and len(headers) == 6
    assert sorted(fields["WARC-Target-URI"] for fields in revisits) == [
        "null",
        "one",
        "one",
    ]
    assert {
        (f["WARC-Refers-To"], f["WARC-Refers-To-Target-URI"], f["WARC-Payload-Digest"])
        for f in revisits
    } == {(original["WARC-Record-ID"], "five", original["WARC-Payload-Digest"])}
    assert gzip.decompress(archive.read_bytes()).count(LARGE_PAYLOAD) == 1


def test_existing_revisits_resolve_to_new_original_or_remain_unresolved(
    spark, tmp_path
):
    existing_df = warc.deduplicate(
        records(
            spark,
            [
                (1, "a", LARGE_PAYLOAD),
                (2, "b", LARGE_PAYLOAD),
                (3, "c", EMBEDDED_HEADER_PAYLOAD),
                (4, "d", EMBEDDED_HEADER_PAYLOAD),
            ],
        )
    )
    warc.write_archives(
        existing_df.filter("capture_id < 4").union(
            records(spark, [(9, "z", LARGE_PAYLOAD)])
        ),
        f"{tmp_path}/in",
    )
    warc.deduplicate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/out"))
    assert collect_sorted_rows(
        resolved_df, "target_uri", "record_type", "refers_to_uri", "original.capture_id"
    ) == [
        ("a", "revisit", "z", 9),
        ("b", "revisit", "z", 9),
        ("c", "revisit", "d", None),
        ("z", "response", None, 9),
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    warc.write_archives(warc.deduplicate(records(spark, [])), f"{tmp_path}/out")
    assert warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/out")).isEmpty()


def test_truncated_archive_error_includes_filename(spark, tmp_path):
    # Intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"
    )
    with pytest.raises(Exception, match="cut.warc ends within a record"):
        warc.read_archives(spark, str(tmp_path)).collect()


def make_external_warc_record(
    record_type: str, name: str, block: bytes, *fields: str
) -> bytes:
    """Build a WARC record as a third-party tool might write it."""
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {name}",
        *fields,
    ]
    return (
        "\r\n".join([*lines, f"content-length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize(
    ("name", "pack"), [("crawl.warc", bytes), ("crawl.warc.gz", gzip.compress)]
)
def test_deduplication_preserves_other_records_fields_and_references(
    spark, tmp_path, name, pack
):
    raw_records = [
        make_external_warc_record("warcinfo", "info", b"software: other"),
        make_external_warc_record(
            "request",
            "ask-a",
            b"GET /a",
            "WARC-Concurrent-To: <a>",
            "WARC-Concurrent-To: <note>",
        ),
        make_external_warc_record(
            "response",
            "a",
            EMBEDDED_HEADER_PAYLOAD,
            "WARC-IP-Address: 192.0.2.1",
            "WARC-Warcinfo-ID: <info>",
        ),
        make_external_warc_record(
            "metadata",
            "note",
            b"took: 3",
            "WARC-Refers-To: <a>",
            "Remark: folded",
            "\tin two",
        ),
        make_external_warc_record(
            "request", "ask-b", b"GET /b", "WARC-Concurrent-To: <b>"
        ),
        make_external_warc_record("response", "b", EMBEDDED_HEADER_PAYLOAD),
        make_external_warc_record("resource", "file", EMBEDDED_HEADER_PAYLOAD),
        make_external_warc_record(
            "response", "part", EMBEDDED_HEADER_PAYLOAD, "WARC-Segment-Number: 1"
        ),
        make_external_warc_record(
            "revisit",
            "same",
            b"",
            "WARC-Profile: not-modified",
            "WARC-Payload-Digest: sha256:00",
        ),
    ]
    (tmp_path / name).write_bytes(b"".join(map(pack, raw_records)))
    warc.deduplicate_archives(spark, str(tmp_path / name), f"{tmp_path}/out")
    rows_by_uri = {
        row.target_uri: row
        for row in warc.read_archives(spark, f"{tmp_path}/out").collect()
    }
    assert {
        uri: (row.record_type, row.payload, row.other_fields)
        for uri, row in rows_by_uri.items()
    } == {
        "ask-a": ("request", b"GET /a", "WARC-Concurrent-To: <note>\r\n"),
        "a": ("revisit", None, "WARC-IP-Address: 192.0.2.1\r\n"),
        "note": ("metadata", b"took: 3", "Remark: folded in two\r\n"),
        "ask-b": ("request", b"GET /b", None),
        "b": ("response", EMBEDDED_HEADER_PAYLOAD, None),
        "file": ("resource", EMBEDDED_HEADER_PAYLOAD, None),
        "part": ("response", EMBEDDED_HEADER_PAYLOAD, "WARC-Segment-Number: 1\r\n"),
        "same": ("revisit", None, "WARC-Payload-Digest: sha256:00\r\n"),
    }
    assert (
        rows_by_uri["ask-a"].concurrent_to
        == rows_by_uri["note"].refers_to
        == rows_by_uri["a"].record_id
        != "<a>"
    )
    assert rows_by_uri["ask-b"].concurrent_to == rows_by_uri["a"].refers_to == "<b>"
    assert (
        rows_by_uri["a"].profile.endswith("identical-payload-digest")
        and rows_by_uri["same"].profile == "not-modified"
    )


@pytest.mark.parametrize(
    ("name", "pack"), [("crawl.warc", bytes), ("crawl.warc.gz", gzip.compress)]
)
def test_reads_archives_incrementally_with_payloads_intact(
    spark, tmp_path, configure, name, pack
):
    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": "1000",
            "spark.sql.files.maxPartitionBytes": "1000",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    payloads = [
        b"WWARC/1WARC/1." * index + EMBEDDED_HEADER_PAYLOAD + b"WARC/"[: index % 6]
        for index in range(120)
    ]
    raw_records = [
        make_external_warc_record("response", f"{index:03}", payload)
        for index, payload in enumerate(payloads)
    ]
    for part in range(3):
        (tmp_path / f"{part}-{name}").write_bytes(
            b"".join(map(pack, raw_records[part::3]))
        )
    actual = collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path)), "target_uri", "payload"
    )
    assert [payload for _, payload in actual] == payloads


def test_truncated_gzip_archive_error_includes_filename(spark, tmp_path):
    # Intentionally truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(
            make_external_warc_record("response", "a", EMBEDDED_HEADER_PAYLOAD)
        )[:-20]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()
