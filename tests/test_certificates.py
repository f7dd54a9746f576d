"""Tests for certificate log processing. All leaves and certificates are synthetic and have no valid signature."""

import base64
import random
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from apexwatch import schemas
from apexwatch.functions.x509 import read_dns_names
from apexwatch.operators import certificates, leaves
from apexwatch.plans import live_feeds
from apexwatch.queries.certificates import ct_leaf_names
from apexwatch.queries.streams import ct_leaf_stream_ingest
from tests.odd_feeds import certificate
from tests.support import at, make_df, may, tuples


def der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def build_tbs_certificate(names: list[str]) -> bytes:
    email_address = der(0x81, b"admin@shop.xa")
    alt_names = der(0x30, email_address, *(der(0x82, name.encode()) for name in names))
    issuer_names = der(
        0x30, der(0x06, b"\x55\x1d\x12"), der(0x04, der(0x30, der(0x82, b"issuer.xa")))
    )
    subject_names = der(0x30, der(0x06, b"\x55\x1d\x11"), der(0x04, alt_names))
    return der(
        0x30,
        der(0x02, b"\x01"),
        der(0x30),
        der(0xA3, der(0x30, issuer_names, subject_names)),
    )


def signed(names: list[str]) -> bytes:
    return der(0x30, build_tbs_certificate(names), der(0x30), der(0x03, bytes(65)))


def leaf(entry_header: bytes, body: bytes) -> bytes:
    timestamp_ms = int(at(29).timestamp()) * 1000
    return (
        bytes(2)
        + timestamp_ms.to_bytes(8)
        + entry_header
        + len(body).to_bytes(3)
        + body
        + bytes(2)
    )


@given(st.lists(st.text("ab.*-", max_size=200), max_size=20))
def test_dns_names_round_trip_through_certificates_and_precertificates(names):
    assert read_dns_names(signed(names), signed=True) == names
    assert read_dns_names(build_tbs_certificate(names), signed=False) == names


@given(st.integers(0, 150), st.binary(max_size=4), st.integers(0, 150))
def test_corrupted_certificates_do_not_raise(start, patch, end):
    valid_cert = signed(["shop.xa", "*.shop.xa"])
    assert isinstance(
        read_dns_names(valid_cert[:start] + patch + valid_cert[end:], signed=True),
        list | None,
    )


def test_decodes_leaves_and_preserves_index_of_malformed_entries():
    valid_leaf = leaf(b"\0\0", signed(["a.xa", "*.b.xa"]))
    raw_leaves = [
        valid_leaf,
        leaf(b"\0\1" + bytes(32), build_tbs_certificate(["c.xa"])),
        leaf(b"\0\0", signed([])),
        *(
            valid_leaf[:40],
            b"\1" + valid_leaf[1:],
            leaf(b"\0\7", signed(["d.xa"])),
            leaf(b"\0\0", b"garbage"),
            b"",
        ),
        *(valid_leaf[:-1], valid_leaf + b"\0"),
    ]
    leaf_inputs = [
        *(base64.b64encode(content).decode() for content in raw_leaves),
        "not Base64!",
        None,
    ]
    result_df = leaves.explode_leaf_names(
        make_df("cert_index INT, leaf_input STRING", 2 * list(enumerate(leaf_inputs)))
    )
    assert tuples(result_df) == [
        (0, at(29), "certificate", 1, "a.xa"),
        (0, at(29), "certificate", 2, "*.b.xa"),
        (1, at(29), "precertificate", 1, "c.xa"),
        (2, at(29), "certificate", None, None),
        *((index, None, "malformed", None, None) for index in range(3, 12)),
    ]


def test_raw_leaves_stream_into_observations(platform):
    payloads = [leaf(b"\0\0", signed(["*.Shop.xa", "b.co.qm"])), b"garbage"]
    landing_rows = [
        (index, "oak", base64.b64encode(payload).decode())
        for index, payload in enumerate(payloads)
    ]
    make_df(schemas.CT_LEAVES_SCHEMA, landing_rows * 2).write.parquet(
        platform.landing.leaves.folder.path
    )
    assert (
        live_feeds.ingest_certificates(
            platform, may(29), raw_leaves=True, followers=[]
        ).output_rows
        == 2
    )
    assert tuples(
        platform.lake.certificates.read(),
        "apex",
        "observed_date",
        "has_wildcard",
        "asn",
    ) == [
        ("b.co.qm", may(29), 0, 0),
        ("shop.xa", may(29), 1, 0),
    ]
    assert (
        tuples(platform.lake.rejects["leaves"].read(), "position", "source", "content")
        == [landing_rows[1]] * 2
    )


def test_leaf_stream_counts_match_batch_decoder(spark, sample_dir):
    decoded_pdf = ct_leaf_names(spark, sample_dir).toPandas()
    expected = []
    for log, log_pdf in decoded_pdf.groupby("ct_log_source"):
        named_pdf = log_pdf[log_pdf.dns_name.fillna("").str.rstrip(".") != ""]
        expected.append(
            (
                log,
                named_pdf.cert_index.nunique(),
                len(named_pdf),
                (log_pdf.entry_type == "malformed").sum(),
            )
        )
    assert all(
        0 < malformed_count < entry_count / 5
        for _, entry_count, _, malformed_count in expected
    )
    assert tuples(ct_leaf_stream_ingest(spark, sample_dir)) == expected


def test_entries_are_deduplicated_within_but_not_across_logs(suffixes):
    entries = [
        certificate(1, at(29), "*.Shop.xa.", "shop.xa", None, ".", log=log)
        for log in ("oak", "oak", "elm")
    ]
    result_df = certificates.extract_observations(
        make_df(schemas.CT_CERTIFICATES_SCHEMA, entries), suffixes
    )
    assert tuples(result_df, "ct_log_source", "fqdn", "has_wildcard") == [
        (log, "shop.xa", wildcard) for log in ("elm", "oak") for wildcard in (0, 1)
    ]


def test_merging_daily_rollups_does_not_sum_distinct_counts_or_average_averages(
    suffixes,
):
    entries = [
        certificate(1, at(1), "a.shop.xa", "a.shop.xa", dnssec_ad=True),
        *(certificate(day + 1, at(day), "b.shop.xa") for day in (1, 2, 30)),
    ]
    states_df = certificates.rollup_states(
        certificates.extract_observations(
            make_df(schemas.CT_CERTIFICATES_SCHEMA, entries), suffixes
        )
    )
    trend_df = certificates.apex_trends(states_df, may(1), may(29))
    assert tuples(
        trend_df, "fqdn_count", "country_count", "dnssec_ratio", "last_seen"
    ) == [(2, 1, 0.5, may(2))]


def test_finds_index_gaps_within_and_across_blocks():
    indexes = sorted(
        {-3, 2**62, *random.Random(8).sample(range(400), 150), *range(1000, 1100)}
    )
    entries_df = make_df(
        "ct_log_source STRING, cert_index BIGINT",
        [*(("oak", index) for index in indexes * 2), ("elm", 7)],
    )
    expected = [
        ("oak", low + 1, high - 1, high - low - 1)
        for low, high in pairwise(indexes)
        if high > low + 1
    ]
    assert (
        tuples(certificates.find_index_gaps(entries_df, block_bits=(2, 5, 63)))
        == expected
    )
    assert tuples(certificates.find_index_gaps(entries_df)) == expected
