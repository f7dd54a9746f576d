"""Tests for reading and parsing zone files, using synthetic data that includes malformed lines."""

import random
from collections.abc import Iterator

import pytest

from apexwatch import schemas
from apexwatch.operators import zones
from apexwatch.sources import replay
from tests.support import make_df, land_text, may, settings, tuples


def zone_lines(*files: list[str]):
    rows = [
        (file_id, line_no, "xa", may(29), line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(schemas.ZONE_LINES_SCHEMA, random.Random(0).sample(rows, len(rows)))


def test_every_line_is_parsed_rejected_or_skipped(suffixes):
    valid = ["A.xa.\t60  in\tmx 10 Mail.xb.", 'a.xa. 60 IN TXT "x  y" ; z ']
    skipped = ["", " \t", "; comment"]
    invalid = [
        "a.xa 60 IN NS ns.",
        "a.xa. -1 IN NS ns.",
        "a.xa. 60 CH NS ns.",
        "a.xa. 60 IN NS",
        "$TTL 60",
    ]
    lines_df = zone_lines(valid + skipped + invalid)
    assert tuples(
        zones.parse_records(lines_df, suffixes),
        "line_no",
        "owner",
        "record_type",
        "response",
    ) == [
        (1, "a.xa", "MX", "mail.xb"),
        (2, "a.xa", "TXT", '"x y" ; z'),
    ]
    assert [
        line
        for _, line in tuples(zones.get_rejected_lines(lines_df), "line_no", "line")
    ] == invalid


def parse_zone_sequentially(lines: list[str]) -> Iterator[tuple]:
    origin, default_ttl, owner = "xa", 0, None

    def to_fqdn(name: str) -> str:
        fqdn = (
            origin
            if name == "@"
            else name if name.endswith(".") else f"{name}.{origin}"
        )
        return fqdn.lower().rstrip(".")

    for line_no, line in enumerate(lines, 1):
        fields = line.split()
        if line.startswith("$ORIGIN "):
            origin = fields[1]
        if line.startswith("$TTL ") and fields[1].isdigit():
            default_ttl = int(fields[1])
        if not fields or line[0] in ";$":
            continue
        if not line[0].isspace():
            owner = to_fqdn(fields.pop(0))
        ttl = int(fields.pop(0)) if fields[0].isdigit() else default_ttl
        record_type, *rdata = fields[1:] if fields[0].upper() == "IN" else fields
        if (
            owner is not None
            and rdata
            and (record_type := record_type.upper()) in ("A", "NS", "MX", "DS")
        ):
            yield line_no, owner, ttl, record_type, (
                to_fqdn(rdata[-1]) if record_type in ("NS", "MX") else " ".join(rdata)
            )


def make_random_zone(seed: int) -> list[str]:
    choose = random.Random(seed).choice
    non_record_lines = [
        "$ORIGIN one.xa.",
        "$ORIGIN Two.xa.",
        "$TTL 30",
        "$TTL 40",
        "$TTL x",
        "$INCLUDE x",
        "; note",
        "",
        " ",
    ]
    field_choices = [
        ["", "", "", "", "@", "www", "Full.xb."],
        [" ", "\t60 "],
        ["", "IN ", "in\t", "CH "],
        [
            "A 10.0.0.1",
            "ns ns1",
            "NS ns.xb.",
            "MX 10  @",
            "DS 1 2\t3",
            "TXT dropped",
            "NS",
        ],
    ]
    return [
        (
            choose(non_record_lines)
            if choose(range(4)) == 0
            else "".join(map(choose, field_choices))
        )
        for _ in range(150)
    ]


@pytest.mark.parametrize("chunk_lines", [1, 7, zones.CHUNK_LINES])
def test_chunked_short_form_parsing_matches_sequential_parsing(chunk_lines):
    files = [make_random_zone(seed) for seed in range(6)]
    expected = [
        (file_id, *record)
        for file_id, lines in enumerate(files)
        for record in parse_zone_sequentially(lines)
    ]
    assert (
        tuples(zones.parse_short_form_records(zone_lines(*files), chunk_lines))
        == expected
    )


def test_line_numbers_are_preserved_across_input_splits(platform):
    feed = platform.landing.zones
    lines = [f"line {line_no}" for line_no in range(1, 3001)]
    land_text(feed, "xa", 29, lines, "plain.zone")
    land_text(feed, "xa", 29, lines, "packed.zone.gz")
    with settings({"spark.sql.files.maxPartitionBytes": 4000}):
        result_df = platform.landing.read_zone_lines(feed.publications())
    assert tuples(result_df, "line_no", "line") == sorted(2 * list(enumerate(lines, 1)))
    assert result_df.select("file_id").distinct().count() == 2


def test_landing_shuffled_table_preserves_line_order_per_file(platform):
    def make_short_form_zone(file_id: int) -> list[str]:
        return [
            line
            for n in range(30)
            for line in (
                f"$ORIGIN d{file_id}x{n}.xa.",
                f"$TTL {n}",
                "@ NS ns",
                " NS ns2",
            )
        ]

    lines_df = zone_lines(*map(make_short_form_zone, range(3)))
    landing = platform.landing
    replay.land_zones(
        lines_df.repartition(5, "line").sortWithinPartitions("line"), landing
    )
    landed_df = landing.read_zone_lines(landing.zones.publications())
    columns = ("line_no", "owner", "ttl", "response")
    assert landed_df.select("file").distinct().count() == 3
    assert tuples(zones.parse_short_form_records(landed_df), *columns) == tuples(
        zones.parse_short_form_records(lines_df), *columns
    )
