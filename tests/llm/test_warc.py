import gzip
import hashlib
import re
import zlib

import pytest

from apexwatch.llm import queries, warc
from tests.llm.corpus import prose, with_conflicting_columns, write_corpus
from tests.support import at, make_df, tuples

CAPTURES_SCHEMA = "page_id BIGINT, url STRING, payload BINARY"


def members(archive: bytes) -> list[bytes]:
    records = []
    while archive:
        decompressor = zlib.decompressobj(wbits=31)
        records.append(decompressor.decompress(archive))
        assert decompressor.eof
        archive = decompressor.unused_data
    return records


def field(record: bytes, name: str) -> bytes:
    return re.search(rb"\r\n" + name.encode() + rb": (.*?)\r\n", record)[1]


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_lowest_id(
    spark, tmp_path
):
    html_by_id = {
        9: "é" * 50,
        4: "é" * 50,
        7: "é" * 50,
        1: "x" * 99,
        2: "x" * 99,
        3: None,
        5: "",
        6: prose(1),
    }
    data_dir = write_corpus(
        tmp_path, pages=[(page_id, None, html) for page_id, html in html_by_id.items()]
    )
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(html_by_id.items())
    }
    expected_by_id = dict.fromkeys(payloads, ("response", None)) | {
        7: ("revisit", 4),
        9: ("revisit", 4),
    }
    assert tuples(queries.warc_revisits(spark, data_dir).drop("url", "record_id")) == [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *expected_by_id[page_id],
        )
        for page_id, payload in payloads.items()
    ]


def test_round_trip_preserves_edge_case_rows(spark, tmp_path):
    # Synthetic payload that mimics WARC record framing.
    framing = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + bytes(range(256))
    rows = [
        (None, "http://n/", framing),
        *[(1, "http://é/ a", framing)] * 2,
        *[(2, None, framing)] * 2,
    ]
    rows += [(3, "", b"long" * (1 << 22)), (4, "http://a/\r\nWARC-Type: x", None)]
    warc.write_archives(
        with_conflicting_columns(make_df(CAPTURES_SCHEMA, rows), "digest", "page"),
        str(tmp_path / "out"),
        at(29),
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "out"))
    ).toArrow()
    assert tuples(records, "page_id", "url", "payload") == [
        *rows[:-1],
        (4, "http://a/%0D%0AWARC-Type: x", b""),
    ]
    assert [refers_to for _, refers_to in tuples(records, "page_id", "refers_to")] == [
        1,
        None,
        None,
        1,
        1,
        None,
        None,
    ]


def test_merge_deduplicates_payloads_across_crawls_and_rewrites_headers(
    spark, tmp_path
):
    payload = prose(2).encode()
    crawl_dirs = [str(tmp_path / "one"), str(tmp_path / "two")]
    for page_id, crawl_dir in enumerate(crawl_dirs):
        warc.write_archives(
            make_df(CAPTURES_SCHEMA, [(page_id, f"http://site/{page_id}", payload)]),
            crawl_dir,
            at(1),
        )
    warc.merge_archives(spark, crawl_dirs, str(tmp_path / "merged"), at(29))

    records = [
        record
        for path in (tmp_path / "merged").glob("*.warc.gz")
        for record in members(path.read_bytes())
    ]
    response, revisit = sorted(records, key=lambda record: field(record, "WARC-Type"))
    assert payload in response and payload not in revisit
    assert (
        field(revisit, "WARC-Refers-To")
        == field(response, "WARC-Record-ID")
        != field(revisit, "WARC-Record-ID")
    )
    assert field(revisit, "WARC-Refers-To-Target-URI") == b"http://site/0"
    for record in records:
        assert field(record, "WARC-Date") == b"2026-05-29T12:00:00Z"
        assert (
            len(record.partition(b"\r\n\r\n")[2])
            == int(field(record, "Content-Length")) + 4
        )


@pytest.mark.parametrize(
    ("length", "complaint"), [(3, "does not match its digest"), (99, "is cut short")]
)
def test_rejects_corrupt_archive(spark, tmp_path, length, complaint):
    # Deliberately corrupted for this test.
    header = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:{'0' * 64}\r\nContent-Length: {length}"
    (tmp_path / "bad.warc.gz").write_bytes(
        gzip.compress(f"{header}\r\n\r\nabc\r\n\r\n".encode())
    )
    with pytest.raises(Exception, match=complaint):
        warc.read_archives(spark, str(tmp_path)).collect()
