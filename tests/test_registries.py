"""Tests comparing CIDR arithmetic and range joins with Python's ``ipaddress`` and brute-force loops."""

import random
from ipaddress import IPv4Address, summarize_address_range

from hypothesis import example, given, settings
from hypothesis import strategies as st

from apexwatch import schemas
from apexwatch.operators import registries
from tests.support import make_df, may, tuples

MAX_IPV4_ADDRESS = 2**32 - 1
BASE_ADDRESS = int(IPv4Address("240.0.0.0"))

address_ranges = st.lists(st.integers(0, MAX_IPV4_ADDRESS), min_size=2, max_size=2).map(
    sorted
)


@settings(max_examples=10, deadline=None)
@given(st.lists(address_ranges, min_size=1, max_size=60))
@example(
    [
        [0, MAX_IPV4_ADDRESS],
        [0, 0],
        [MAX_IPV4_ADDRESS, MAX_IPV4_ADDRESS],
        [1, MAX_IPV4_ADDRESS - 1],
        [256, 1023],
    ]
)
def test_ranges_split_into_minimal_exact_cidr_blocks(ranges):
    ranges_df = make_df(
        "id INT, range_start BIGINT, range_end BIGINT",
        [(i, *bounds) for i, bounds in enumerate(ranges)],
    )
    assert tuples(
        registries.ranges_to_cidrs(ranges_df),
        "id",
        "prefix_start",
        "prefix_end",
        "prefix_len",
    ) == [
        (range_id, int(block[0]), int(block[-1]), block.prefixlen)
        for range_id, bounds in enumerate(ranges)
        for block in summarize_address_range(*map(IPv4Address, bounds))
    ]


def make_random_blocks(seed: int) -> list[tuple[int, int, int]]:
    rng = random.Random(seed)
    blocks = set()
    for host_bits in rng.choices([0, 1, 3, 5, 7, 8, 9, 10], k=40):
        start = (BASE_ADDRESS + rng.randrange(2**14)) >> host_bits << host_bits
        blocks.add((start, start + 2**host_bits - 1, 32 - host_bits))
    return sorted(blocks)


DELEGATED_BLOCKS = make_random_blocks(1)
WHOIS_BLOCKS = sorted({*make_random_blocks(2), *DELEGATED_BLOCKS[::5]})


def make_address_blocks_df(blocks):
    columns = ("prefix_start", "prefix_end", "prefix_len")
    return make_df(
        schemas.ADDRESS_BLOCKS_SCHEMA,
        [dict(zip(columns, block, strict=True)) for block in blocks],
    )


def test_address_lookup_uses_longest_prefix_match_and_prefers_whois_on_ties():
    feed_blocks = [("delegated", block) for block in DELEGATED_BLOCKS] + [
        ("whois", block) for block in WHOIS_BLOCKS
    ]
    addresses = sorted(
        {
            bound + offset
            for _, block in feed_blocks
            for bound in block[:2]
            for offset in (-1, 0, 1)
        }
    )
    expected = []
    for ip4 in addresses:
        covering_blocks = [
            (length, feed, start)
            for feed, (start, end, length) in feed_blocks
            if start <= ip4 <= end
        ]
        expected.append(
            (
                ip4,
                len(covering_blocks),
                *max(covering_blocks, default=(None, None, None)),
            )
        )

    addresses_df = make_df("ip4 BIGINT", [(ip4,) for ip4 in addresses])
    result_df = registries.locate_addresses(
        addresses_df,
        make_address_blocks_df(DELEGATED_BLOCKS),
        make_address_blocks_df(WHOIS_BLOCKS),
    )
    assert (
        tuples(
            result_df, "ip4", "covering_blocks", "prefix_len", "feed", "prefix_start"
        )
        == expected
    )


def test_finds_each_block_overlap_exactly_once():
    expected = [
        (
            start,
            length,
            whois_start,
            whois_length,
            min(end, whois_end) - max(start, whois_start) + 1,
        )
        for start, end, length in DELEGATED_BLOCKS
        for whois_start, whois_end, whois_length in WHOIS_BLOCKS
        if start <= whois_end and whois_start <= end
    ]
    result_df = registries.find_block_overlaps(
        make_address_blocks_df(DELEGATED_BLOCKS), make_address_blocks_df(WHOIS_BLOCKS)
    )
    assert tuples(result_df.drop("relation", "country_differs")) == sorted(expected)


def test_latest_block_is_selected_by_modified_date_then_file_date():
    org_dates = [("superseded", 5, 10), ("refiled", 5, 11), ("stale", 4, 12)]
    versions = [
        (0, 255, 24, "", "QM", org, "north", may(modified_day), may(file_day))
        for org, modified_day, file_day in org_dates
    ]
    assert tuples(
        registries.newest_blocks(make_df(schemas.ADDRESS_BLOCKS_SCHEMA, versions)),
        "org",
    ) == [("refiled",)]
