"""Compare approximate queries with exact results. One domain has too high a cardinality for sketches to stay exact."""

import random
from bisect import bisect_left, bisect_right

import pyarrow as pa
import pytest

from apexwatch.queries import certificates, history, pivots, streams
from apexwatch.queries.certificates_sql import CT_DAILY_ROLLUP, CT_OBSERVATIONS
from apexwatch.queries.history_sql import DOMAIN_RECORDS, NORMALIZE_DNS_RECORDS
from tests import odd_feeds
from tests.odd_feeds import certificate, make_measurement
from tests.support import assert_same_rows, at, run_sql, tuples, write_tables

CERTIFICATE_COUNT_COLUMNS = ["fqdn_count", "asn_count", "country_count", "ip4_count"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    randrange = random.Random(9).randrange
    measurements = [
        make_measurement(
            f"w{randrange(3)}.d{randrange(9000)}.xa.",
            "A",
            "10.0.0.1",
            randrange(18, 30),
            response_ttl=randrange(10**5),
        )
        for _ in range(40_000)
    ]
    entries = [
        certificate(
            index,
            at(randrange(26, 31)),
            f"s{randrange(20_000)}.big.xa",
            log="ash",
            asn=randrange(500),
        )
        for index in range(30_000)
    ]
    high_cardinality_tables = {
        "dns_measurements": odd_feeds.DNS_MEASUREMENTS + measurements,
        "ct_certificates": odd_feeds.CT_CERTIFICATES + entries,
    }
    return write_tables(
        tmp_path_factory.mktemp("crowded"), odd_feeds.TABLES | high_cardinality_tables
    )


def assert_estimates_close(
    actual: pa.Table, exact: pa.Table, keys: list[str], approx_columns: list[str]
) -> None:
    assert_same_rows(
        actual.drop_columns(approx_columns), exact.drop_columns(approx_columns)
    )
    for column in approx_columns:
        for (*key, estimate), (*_, count) in zip(
            tuples(actual, *keys, column), tuples(exact, *keys, column), strict=True
        ):
            assert abs(estimate - count) <= 0.03 * count, (key, column)


def test_rolling_reach(spark, data_dir):
    exact_sql = f"""
        WITH seen AS (FROM ({DOMAIN_RECORDS}) WHERE query_type IN ('A', 'AAAA', 'NS', 'MX'))
        SELECT query_type, response, day AS observed_date, count(*) AS records, count(DISTINCT apex) AS domains,
               count(DISTINCT query_name) AS query_names
        FROM (SELECT DISTINCT query_type, response, observed_date AS day FROM seen)
        JOIN seen USING (query_type, response)
        WHERE day - seen.observed_date BETWEEN 0 AND 6 GROUP BY ALL"""
    actual = pivots.shared_host_reach_approx(spark, data_dir).toArrow()
    keys = ["query_type", "response", "observed_date"]
    assert_estimates_close(
        actual, run_sql(exact_sql, data_dir), keys, ["domains", "query_names"]
    )


def test_certificate_trends(spark, data_dir):
    exact_sql = f"""
        SELECT apex, min(observed_date) AS first_seen, max(observed_date) AS last_seen,
               max(has_wildcard) AS has_wildcard, count(*) AS observations, avg(dnssec_ad) AS dnssec_ratio,
               count(DISTINCT fqdn) AS fqdn_count, count(DISTINCT asn) AS asn_count,
               count(DISTINCT country) AS country_count, count(DISTINCT resolved_ip4) AS ip4_count
        FROM ({CT_OBSERVATIONS}) WHERE observed_date BETWEEN '2026-05-01' AND '2026-05-29' GROUP BY apex"""
    actual = certificates.ct_apex_trends(spark, data_dir).toArrow()
    assert_estimates_close(
        actual, run_sql(exact_sql, data_dir), ["apex"], CERTIFICATE_COUNT_COLUMNS
    )


def test_streaming_certificate_rollup(spark, data_dir):
    actual = streams.ct_rollup_stream(spark, data_dir).toArrow()
    assert_estimates_close(
        actual,
        run_sql(CT_DAILY_ROLLUP, data_dir),
        ["apex", "observed_date"],
        CERTIFICATE_COUNT_COLUMNS,
    )


def test_ttl_quantiles(spark, data_dir):
    sorted_ttls_sql = f"""
        SELECT source, query_type, list_sort(list(ttl)) FROM ({NORMALIZE_DNS_RECORDS}) WHERE ttl > 0 GROUP BY ALL"""
    groups = zip(
        tuples(history.ttl_quantiles_approx(spark, data_dir)),
        tuples(run_sql(sorted_ttls_sql, data_dir)),
        strict=True,
    )
    for actual, (source, query_type, ttls) in groups:
        assert actual[:5] == (source, query_type, len(ttls), ttls[0], ttls[-1])
        for quantile, value in zip((0.05, 0.5, 0.95), actual[5:], strict=True):
            assert value in ttls
            assert (
                bisect_left(ttls, value) / len(ttls) - 0.01
                <= quantile
                <= bisect_right(ttls, value) / len(ttls) + 0.01
            )
