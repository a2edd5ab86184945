"""Test that pages round-trip byte for byte through deduplicated WARC archives."""

import gzip
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import index_by_id, read_sample_rows
from tests.support.rows import table, values
from tillhouse.llm import revisits
from tillhouse.llm.warc import read_archives, sha1_base32, write_archives

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 1, 1, 12)
# Synthetic test data: a WARC header injection attempt, used in a URL and a page body.
INJECTED_WARC_RECORD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
ROWS = [
    (7, "http://a.example/7", "é" * 20),
    (3, f"http://a.example/{INJECTED_WARC_RECORD}", "é" * 20),
    (4, None, None),
    (5, "http://a.example/5", ""),
    (6, "http://a.example/6", INJECTED_WARC_RECORD),
    (8, "http://a.example/8", "\0long " * 2_000_000),
]


def test_sample_pages_round_trip_with_matching_digests(spark, corpus_dir):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_sample_rows(corpus_dir, "pages")
    }
    assert values(revisits.archived_pages(spark, corpus_dir)) == [
        (page_id, len(payload), sha1_base32(payload), "response", None)
        for page_id, payload in sorted(payloads.items())
    ]


@pytest.mark.parametrize(("min_bytes", "originals"), [(0, {7: 3, 5: 4}), (40, {7: 3})])
def test_deduplicated_archives_restore_every_payload(
    spread_spark, root, min_bytes, originals
):
    records = revisits.build_response_records(
        table(spread_spark, f"{PAGES_SCHEMA}, payload int", ROWS), NOON
    )
    assert write_archives(records, f"{root}/raw [1]", archive_bytes=1).count() == len(
        ROWS
    )
    revisits.deduplicate_archives(
        spread_spark, f"{root}/raw [1]", f"{root}/slim", min_bytes
    )
    deduplicated_df = read_archives(spread_spark, f"{root}/slim")
    records_by_id = index_by_id(revisits.resolve_revisits(deduplicated_df), "page_id")
    for page_id, _, html in ROWS:
        row = records_by_id[page_id]
        payload = (html or "").encode()
        assert (row.payload, row.payload_digest) == (payload, sha1_base32(payload))
        assert row.refers_to == originals.get(page_id)
        assert row.record_type == ("revisit" if page_id in originals else "response")


def test_revisit_record_has_standard_headers_and_no_payload(spark, root):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(1, "http://a.example/", "abc"), (2, "http://b.example/", "abc")],
    )
    records = revisits.deduplicate_records(
        revisits.build_response_records(pages, NOON)
    ).coalesce(1)
    write_archives(records, root)
    (archive,) = Path(root).iterdir()
    content = gzip.decompress(archive.read_bytes()).decode()
    _, warcinfo, response, revisit = content.split("WARC/1.1\r\n")
    assert f"WARC-Filename: {archive.name}" in warcinfo
    assert response.endswith("Content-Length: 3\r\n\r\nabc\r\n\r\n")
    assert revisit.endswith("Content-Length: 3\r\n\r\n\r\n\r\n")
    assert {
        "WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To: " + re.search("WARC-Record-ID: (.*)\r", response)[1],
        "WARC-Refers-To-Target-URI: http://a.example/",
        "WARC-Refers-To-Date: 2025-01-01T12:00:00Z",
    } <= set(revisit.split("\r\n"))
    with pytest.raises(FileExistsError):
        write_archives(records, root)


def test_existing_revisits_refer_to_new_original_after_merge(spark):
    def make_records(*rows: tuple):
        return revisits.build_response_records(
            table(spark, PAGES_SCHEMA, list(rows)), NOON
        )

    first_crawl = revisits.deduplicate_records(
        make_records((2, "u", "x"), (3, "u", "x"))
    )
    second_crawl = make_records((1, "u", "x"), (1, "u", "x"), (None, "u", "y"))
    merged_df = revisits.deduplicate_records(first_crawl.union(second_crawl))
    resolved = values(revisits.resolve_revisits(merged_df), "page_id", "refers_to")
    assert resolved == [(1, None), (1, None), (2, 1), (3, 1), (None, None)]


def test_empty_input_writes_no_records_and_corrupt_archive_error_names_file(
    spark, root
):
    records = revisits.build_response_records(table(spark, PAGES_SCHEMA, []), NOON)
    write_archives(revisits.deduplicate_records(records), root)
    assert read_archives(spark, root).count() == 0
    # Synthetic test data: a truncated record, shorter than its Content-Length.
    Path(root, "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")
    with pytest.raises(PythonException, match="cut.warc"):
        read_archives(spark, root).count()
