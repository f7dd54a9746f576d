"""Parse IP address registry files into CIDR blocks and run range joins against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch import schemas
from apexwatch.functions.addresses import ip4_to_number, network_start
from apexwatch.functions.parsing import (
    UINT32_MAX,
    parse_compact_date,
    parse_iso_date,
    parse_strict_json,
    parse_unsigned,
)
from apexwatch.operators.common import evaluate_once, latest_by_key
from apexwatch.operators.joins import broadcast_if_small, skew_join
from apexwatch.scratch import materialize


def _date_or_epoch(date_col: Column) -> Column:
    return F.coalesce(date_col, F.expr("DATE '1970-01-01'")).alias("last_modified")


def parse_delegations(lines: DataFrame) -> DataFrame:
    """Parse allocated and assigned IPv4 ranges from ``registry|country|type|start|count|date|status|holder`` lines."""
    split_lines = evaluate_once(
        lines.filter("NOT startswith(line, '#')"), "fields", F.split("line", r"\|")
    )
    delegated = split_lines.filter(
        "get(fields, 2) = 'ipv4' AND get(fields, 6) IN ('allocated', 'assigned')"
    )
    with_start = evaluate_once(delegated, "range_start", ip4_to_number("fields[3]"))
    range_end = F.expr("range_start - 1") + parse_unsigned(
        F.get("fields", 4), UINT32_MAX + 1
    )
    return (
        evaluate_once(with_start, "range_end", range_end)
        .filter(f"range_end BETWEEN range_start AND {UINT32_MAX}")
        .select(
            F.expr("registry AS source"),
            "file_date",
            "range_start",
            "range_end",
            F.expr("fields[1] AS country"),
            F.expr("coalesce(get(fields, 7), '') AS org"),
            F.expr("fields[6] AS status"),
            _date_or_epoch(parse_compact_date(F.get("fields", 5))),
        )
    )


def parse_whois(lines: DataFrame) -> DataFrame:
    """Parse each WHOIS JSON ``line``, marking it ``valid`` if it is a single object with a well-formed IPv4 range."""
    parsed = evaluate_once(
        lines, "objects", parse_strict_json("line", schemas.WHOIS_JSON_SCHEMA)
    )
    entries = parsed.withColumn(
        "entry", F.expr("if(size(objects) = 1, get(objects, 0), NULL)")
    )
    with_start = evaluate_once(
        entries, "range_start", ip4_to_number("entry.start_address")
    )
    return evaluate_once(
        with_start, "range_end", ip4_to_number("entry.end_address")
    ).select(
        F.expr("registry AS source"),
        "file_date",
        "range_start",
        "range_end",
        *(
            F.expr(f"coalesce(entry.{name}, '') AS {name}")
            for name in ("netname", "country", "org")
        ),
        _date_or_epoch(parse_iso_date(F.col("entry.last_modified"))),
        "line",
        F.expr("(range_start <= range_end) IS TRUE AS valid"),
    )


def ranges_to_cidrs(ranges: DataFrame) -> DataFrame:
    """Split each range from ``range_start`` to ``range_end`` into the fewest CIDR blocks that cover it exactly.

    For each block size, the aligned blocks inside the range merge pairwise into blocks of twice the size,
    except for an odd-indexed first block and an even-indexed last block. Only these unpaired blocks are emitted.
    """
    passthrough_cols = [
        name for name in ranges.columns if name not in ("range_start", "range_end")
    ]
    return (
        ranges.selectExpr(
            "*",
            "explode(sequence(0, length(bin(range_end - range_start + 1)) - 1)) AS bits",
        )
        .selectExpr(
            "*",
            "shiftright(range_start - 1, bits) + 1 AS first_block",
            "shiftright(range_end + 1, bits) - 1 AS last_block",
        )
        .filter("first_block <= last_block")
        .selectExpr(
            "*", "stack(2, first_block, 1, last_block, 0) AS (block, unpaired_parity)"
        )
        .filter("(block & 1) = unpaired_parity")
        .selectExpr(
            "shiftleft(block, bits) AS prefix_start",
            "shiftleft(block + 1, bits) - 1 AS prefix_end",
            "32 - bits AS prefix_len",
            *passthrough_cols,
        )
    )


def delegated_blocks(lines: DataFrame) -> DataFrame:
    """Convert delegation lines to CIDR blocks, keeping all versions. ``netname`` is empty as the feed has none."""
    return ranges_to_cidrs(
        parse_delegations(lines).drop("status").withColumn("netname", F.lit(""))
    )


def whois_blocks(parsed: DataFrame) -> DataFrame:
    """Convert valid parsed WHOIS lines to CIDR blocks, keeping all versions."""
    return ranges_to_cidrs(parsed.filter("valid").drop("line", "valid"))


def newest_blocks(blocks: DataFrame) -> DataFrame:
    """Return the most recently modified version of each block, breaking ties by latest file date."""
    order_cols = ["last_modified", "file_date", "source", "netname", "country", "org"]
    return latest_by_key(
        blocks, ["prefix_start", "prefix_end", "prefix_len"], order_cols
    )


def both_feeds(delegated: DataFrame, whois: DataFrame) -> DataFrame:
    """Union the delegated and WHOIS blocks, tagging each with its source ``feed``."""
    return delegated.withColumn("feed", F.lit("delegated")).unionByName(
        whois.withColumn("feed", F.lit("whois"))
    )


def _explode_enclosing_networks(
    df: DataFrame, address_col: str, blocks: DataFrame
) -> DataFrame:
    """Explode each row into its address's enclosing networks, one per prefix length in ``blocks`` (at most 33).

    This turns a range join, which Spark would run as a nested loop join, into an equi-join.
    """
    prefix_lengths = blocks.agg(F.collect_set("prefix_len")).scalar()
    exploded = (
        df.withColumn("lengths", prefix_lengths)
        .withColumn("prefix_len", F.explode("lengths"))
        .drop("lengths")
    )
    return exploded.withColumn("prefix_start", network_start(address_col, "prefix_len"))


def locate_addresses(
    addresses: DataFrame, delegated: DataFrame, whois: DataFrame
) -> DataFrame:
    """Add the covering block count and longest prefix match to each distinct ``ip4``, preferring WHOIS on ties.

    Blocks are joined on /24 networks rather than on addresses. A /24 contains 256 addresses and overlaps at most
    535 blocks per feed, so the final join has no hot keys, however skewed the addresses are.
    """
    block_cols = (
        "prefix_len",
        "feed",
        "prefix_start",
        "prefix_end",
        "country",
        "org",
        "source",
    )
    blocks = materialize(both_feeds(delegated, whois).select(*block_cols))
    with_network = materialize(
        addresses.withColumn("network", network_start("ip4", 24))
    )

    large_blocks = blocks.filter("prefix_len < 24")
    probes = _explode_enclosing_networks(
        with_network.select("network").distinct(), "network", large_blocks
    )
    supernets = skew_join(
        probes, broadcast_if_small(large_blocks), ["prefix_start", "prefix_len"]
    )
    subnets = blocks.filter("prefix_len >= 24").withColumn(
        "network", network_start("prefix_start", 24)
    )
    candidates = (
        supernets.unionByName(subnets)
        .groupBy("network")
        .agg(F.collect_list(F.struct(*block_cols)).alias("near"))
    )

    covering_blocks = F.expr(
        "filter(near, block -> ip4 >= block.prefix_start AND ip4 <= block.prefix_end)"
    )
    return (
        with_network.join(candidates, "network", "left")
        .withColumn("covering", covering_blocks)
        .withColumn("best", F.array_max("covering"))
        .selectExpr(
            *addresses.columns,
            "bigint(coalesce(array_size(covering), 0)) AS covering_blocks",
            *(
                f"best.{name}"
                for name in (
                    "feed",
                    "prefix_start",
                    "prefix_len",
                    "country",
                    "org",
                    "source",
                )
            ),
        )
    )


def find_block_overlaps(delegated: DataFrame, whois: DataFrame) -> DataFrame:
    """Find all overlapping pairs of delegated and WHOIS blocks. CIDR blocks overlap only if one contains the other."""
    blocks = materialize(
        both_feeds(delegated, whois).select(
            "prefix_start", "prefix_len", "country", "feed"
        )
    )
    # Swap the feed in the join key so that each block matches its enclosing blocks in the other feed.
    inner_blocks = blocks.selectExpr(
        "prefix_start AS inner_start",
        "prefix_len AS inner_len",
        "country AS inner_country",
        "if(feed = 'whois', 'delegated', 'whois') AS feed",
    )
    # Identical blocks contain each other, so match them in one direction only to avoid duplicates.
    probes = _explode_enclosing_networks(inner_blocks, "inner_start", blocks).filter(
        "prefix_len < inner_len OR (prefix_len = inner_len AND feed = 'delegated')"
    )
    return skew_join(probes, blocks, ["prefix_start", "prefix_len", "feed"]).selectExpr(
        "if(feed = 'delegated', prefix_start, inner_start) AS delegated_start",
        "if(feed = 'delegated', prefix_len, inner_len) AS delegated_len",
        "if(feed = 'whois', prefix_start, inner_start) AS whois_start",
        "if(feed = 'whois', prefix_len, inner_len) AS whois_len",
        """CASE WHEN feed = 'whois' THEN 'whois_covers' WHEN prefix_len = inner_len THEN 'equal'
                ELSE 'whois_inside' END AS relation""",
        "shiftleft(1L, 32 - inner_len) AS shared_addresses",
        "country != '' AND inner_country != '' AND country != inner_country AS country_differs",
    )
