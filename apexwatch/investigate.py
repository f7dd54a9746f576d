"""Investigation queries on the data lake. Each uses the table whose sort order minimizes the data scanned.

Document lookups use each TLD's latest snapshot on or before ``as_of``. Date ranges are inclusive.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from ipaddress import IPv4Address, IPv4Network
from operator import or_
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.addresses import number_to_ip4
from apexwatch.functions.names import normalize_name
from apexwatch.operators import (
    certificates,
    lookups,
    pivots,
    records,
    registries,
    search,
    timelines,
)
from apexwatch.operators.common import filter_non_empty, filter_snapshot
from apexwatch.operators.joins import lookup_join, with_join_hint, skew_join
from apexwatch.operators.suffixes import SuffixList
from apexwatch.scratch import materialize
from apexwatch.storage.lake import DataLake
from apexwatch.storage.table import PartitionFilter

EVER = date(1970, 1, 1)


def domains_on_host(lake: DataLake, query_type: str, response: str) -> DataFrame:
    """Return all domains that have used the given IP address, nameserver or mail host."""
    return pivots.domains_on_hosts(
        lake.history.by_response.read(), [(query_type, response)]
    )


def document(lake: DataLake, domain: str, as_of: date = date.max) -> DataFrame:
    """Return a domain's corpus document, if one exists."""
    return filter_snapshot(
        lake.corpus.current([domain.rpartition(".")[2]], as_of), fqdn=domain
    )


def timeline(lake: DataLake, domain: str) -> DataFrame:
    """Return the contiguous periods in which each of a domain's DNS records was present."""
    return timelines.build_record_timeline(
        filter_snapshot(lake.history.by_apex.read(), apex=domain)
    )


def latest_records(
    lake: DataLake, names: str | DataFrame, suffixes: SuffixList
) -> DataFrame:
    """Return the latest records for the apex of a name, or of each ``fqdn`` in a DataFrame, flagging current ones."""
    apexes_df = _resolve_requested_apexes(lake, names, suffixes)
    records_df = materialize(
        records.with_current_flag(
            materialize(_filter_by_domains(lake.dns_current.read(), names, apexes_df))
        )
    )
    return lookup_join(records_df, apexes_df, ["apex"]).select(
        "asked_name", *records_df.columns
    )


def cohort(
    lake: DataLake,
    domain: str,
    by: Literal["nameservers", "ns_apex"] = "nameservers",
    as_of: date = date.max,
) -> DataFrame:
    """Return other domains with an identical nameserver set or the same nameserver operator."""
    cohort_key = (
        document(lake, domain, as_of)
        .filter("size(nameservers) > 0")
        .select(by)
        .scalar()
    )
    cohort_df = lake.corpus.current(as_of=as_of).filter(
        (F.col(by) == cohort_key) & (F.col("fqdn") != domain)
    )
    return cohort_df.select(
        "tld", "fqdn", "nameservers", "is_new", "risk_score", "risk_band"
    )


def certificate_trend(
    lake: DataLake, domain: str, first: date = EVER, last: date = date.max
) -> DataFrame:
    """Return a domain's certificate metrics over a date range, using the stored daily aggregates."""
    return certificates.apex_trends(
        filter_snapshot(
            lake.ct_rollup.read(_date_range_scope(first, last)), apex=domain
        ),
        first,
        last,
    )


def certified_names(
    lake: DataLake,
    names: str | DataFrame,
    suffixes: SuffixList,
    first: date = EVER,
    last: date = date.max,
) -> DataFrame:
    """Return the daily history of certificate names under the apex of a name, or of each ``fqdn`` in a DataFrame."""
    observations_df = _filter_by_domains(
        lake.certificates.read(),
        names,
        _resolve_requested_apexes(lake, names, suffixes),
    )
    return certificates.name_history(observations_df, first, last)


def search_documents(
    lake: DataLake,
    wanted: search.Filter,
    fields: Sequence[str] = (),
    size: int = 100,
    as_of: date = date.max,
) -> DataFrame:
    """Return selected fields of the first ``size`` documents matching a filter, with the total match count."""
    documents_df = lake.corpus.current(as_of=as_of)
    return search.filter_documents(documents_df, {"wanted": wanted}, fields, size).drop(
        "search_name"
    )


def similar_names(lake: DataLake, text: str, as_of: date = date.max) -> DataFrame:
    """Return domains whose label contains or fuzzy-matches ``text``."""
    return search.fuzzy_search(lake.corpus.current(as_of=as_of), [text])


def address_blocks(lake: DataLake, address: str) -> DataFrame:
    """Return the registry blocks containing an IPv4 address, longest prefix first."""
    cidr = F.concat_ws("/", number_to_ip4("prefix_start"), "prefix_len")
    return (
        registries.both_feeds(lake.delegated_blocks.read(), lake.whois_blocks.read())
        .filter(f"{int(IPv4Address(address))} BETWEEN prefix_start AND prefix_end")
        .orderBy(F.desc("prefix_len"), F.desc("feed"))
        .select(
            cidr.alias("block"),
            "feed",
            "netname",
            "country",
            "org",
            "source",
            "last_modified",
        )
    )


def reverse_names(
    lake: DataLake,
    blocks: str | Sequence[str],
    first: date = EVER,
    last: date = date.max,
) -> DataFrame:
    """Return reverse DNS history for IP addresses or CIDR blocks, with the matching input in ``lookup``."""
    predicates = {}
    for cidr in [blocks] if isinstance(blocks, str) else blocks:
        network = IPv4Network(cidr, strict=False)
        predicates[cidr] = F.col("ip4").between(
            int(network.network_address), int(network.broadcast_address)
        )
    ptr_df = lake.reverse_dns.read(_date_range_scope(first, last)).filter(
        reduce(or_, predicates.values(), F.lit(False))
    )
    matching_blocks = F.array_compact(
        F.array(*(F.when(predicate, cidr) for cidr, predicate in predicates.items()))
    )
    return lookups.reverse_name_periods(ptr_df).select(
        F.explode(matching_blocks).alias("lookup"), "*"
    )


def _date_range_scope(first: date, last: date) -> PartitionFilter:
    return lambda partition: first <= partition.observed_date <= last


def _resolve_requested_apexes(
    lake: DataLake, names: str | DataFrame, suffixes: SuffixList
) -> DataFrame:
    """Map each distinct ``asked_name`` to its ``apex``, dropping names that have no registered domain."""
    names_df = (
        lake.root.spark.range(1).select(F.lit(names).alias("fqdn"))
        if isinstance(names, str)
        else names
    )
    normalized_df = (
        names_df.select(normalize_name("fqdn").alias("asked_name")).dropna().distinct()
    )
    return materialize(
        filter_non_empty(suffixes.with_apex(normalized_df, "asked_name"), "apex")
    )


def _filter_by_domains(
    df: DataFrame, names: str | DataFrame, apexes_df: DataFrame
) -> DataFrame:
    """Filter rows to the requested apex domains. A single name uses predicate pushdown instead of a join."""
    if isinstance(names, str):
        return df.filter(F.col("apex").isin([row.apex for row in apexes_df.collect()]))
    return skew_join(
        df, with_join_hint(apexes_df.select("apex")), ["apex"], "left_semi"
    )
