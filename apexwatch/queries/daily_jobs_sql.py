"""DuckDB SQL equivalents of the ``daily_jobs`` queries."""

from apexwatch.queries.addresses_sql import REGISTRY_DAILY_INGEST
from apexwatch.queries.certificates_sql import CT_OBSERVATIONS
from apexwatch.queries.corpus_sql import CCTLD_CORPUS_WEEKLY_BUILD, ENRICH_DOMAINS
from apexwatch.queries.feeds_sql import DAY, profile_aggregates
from apexwatch.queries.history_sql import NORMALIZE_DNS_RECORDS, latest_state
from apexwatch.queries.lookups_sql import (
    FORWARD_DNS_DAILY_INGEST,
    RANKING_DAILY_INGEST,
    RDNS_TARGETS,
)
from apexwatch.queries.risk_sql import SCORE_DOMAINS
from apexwatch.queries.snapshots_sql import CURRENT_CORPUS
from apexwatch.queries.zones_sql import ZONE_CORPUS_DAILY_BUILD

_IS_PROFILED = "query_type IN ('A', 'AAAA', 'NS', 'MX', 'DS', 'DNSKEY')"


def _loaded_records_sql(basis: str, day: str = DAY) -> str:
    """Build SQL for the DNS records stored by a single ingest run."""
    return f"""
SELECT * REPLACE ({day} AS observed_date) FROM (
    FROM ({NORMALIZE_DNS_RECORDS})
    JOIN (SELECT basis, source, max(data_date) AS observed_date FROM dns_measurements
          WHERE basis = '{basis}' AND data_date BETWEEN {day} - 6 AND {day} GROUP BY ALL)
    USING (basis, source, observed_date))"""


ZONEFILE_DNS_DAILY_INGEST = f"""
WITH loaded AS ({_loaded_records_sql("zonefile")}),
applied AS (
    SELECT apex, {profile_aggregates("query_type")} FROM loaded
    WHERE {_IS_PROFILED} AND apex IN (SELECT fqdn FROM ({CURRENT_CORPUS}) WHERE tld = split_part(fqdn, '.', -1))
    GROUP BY apex)
SELECT apex, history_rows, current_rows, record_count IS NOT NULL AS updated,
       a_records, nameservers, ns_apex, has_dnssec, record_count
FROM (SELECT apex, count(*) AS history_rows, count(DISTINCT (query_type, response)) AS current_rows
      FROM loaded GROUP BY apex)
LEFT JOIN applied USING (apex)"""

TOPLIST_DNS_DAILY_INGEST = f"""
WITH loaded AS (({_loaded_records_sql("toplist", f"({DAY} - 4)")}) UNION ALL ({_loaded_records_sql("toplist")}))
SELECT * FROM ({latest_state("FROM loaded")})
JOIN (SELECT apex, query_type, response, count(*) AS history_rows FROM loaded GROUP BY ALL)
USING (apex, query_type, response)"""

INGEST_RESTART_LEDGER = f"""
WITH loaded AS ({_loaded_records_sql("zonefile")})
SELECT {DAY} AS partition_date, 1 AS attempt, 'failed' AS status, NULL::BIGINT AS output_rows,
       count(*) AS history_rows, 0::BIGINT AS current_rows, 'JobError: stopped on purpose after ' || source AS error
FROM loaded WHERE source = (SELECT min(source) FROM loaded) GROUP BY source
UNION ALL
SELECT {DAY}, unnest([2, 3]), 'ok', count(*), count(*), count(DISTINCT (apex, query_type, response)), NULL
FROM loaded"""

DNS_BACKFILL = f"""
WITH runs AS (
    SELECT basis, source, day, max(data_date) AS observed_date
    FROM dns_measurements JOIN (SELECT {DAY} - unnest([0, 1, 2]) AS day) ON data_date BETWEEN day - 6 AND day
    GROUP BY ALL),
loaded AS (SELECT *, apex AS fqdn FROM ({NORMALIZE_DNS_RECORDS}) JOIN runs USING (basis, source, observed_date)),
corpus AS ({CURRENT_CORPUS}),
versions AS (
    FROM corpus UNION ALL BY NAME
    SELECT tld, fqdn, day AS enriched_on, basis, {profile_aggregates("query_type")}
    FROM loaded JOIN (SELECT tld, fqdn FROM corpus WHERE tld = split_part(fqdn, '.', -1)) USING (fqdn)
    WHERE {_IS_PROFILED} GROUP BY tld, fqdn, day, basis),
sizes AS (SELECT fqdn, count(*) AS stored, count(DISTINCT (query_type, response)) AS keys FROM loaded GROUP BY fqdn)
SELECT tld, fqdn, enriched_on, basis, a_records, nameservers, mx_records, has_dnssec, record_count,
       coalesce(stored, 0) AS history_rows, coalesce(keys, 0) AS current_rows
FROM versions LEFT JOIN sizes USING (fqdn)
QUALIFY row_number() OVER (PARTITION BY tld, fqdn ORDER BY enriched_on DESC NULLS LAST, basis = 'toplist') = 1"""


def _finalized_documents_sql(day: str) -> str:
    """Build SQL for the final documents produced by a run with no prior state."""
    return f"""
SELECT {day} AS run_date, tld, fqdn, index_date, is_new, a_records, nameservers, snapshot_date, best_rank,
       coalesce(certified, 0) AS ct_names, dns_first_seen, dns_last_seen, risk_score, risk_band
FROM (SELECT *, fqdn AS apex FROM ({ENRICH_DOMAINS.replace(DAY, day)}))
JOIN ({SCORE_DOMAINS.replace(DAY, day)}) USING (tld, fqdn)
LEFT JOIN (SELECT apex, min(rank) AS best_rank FROM ({RANKING_DAILY_INGEST}) WHERE observed_date <= {day}
           GROUP BY apex, observed_date QUALIFY observed_date = max(observed_date) OVER ()) USING (apex)
LEFT JOIN (SELECT apex, count(DISTINCT fqdn) AS certified FROM ({CT_OBSERVATIONS})
           WHERE observed_date <= {day} GROUP BY apex) USING (apex)
LEFT JOIN (SELECT apex, min(observed_date) AS dns_first_seen, max(observed_date) AS dns_last_seen
           FROM ({NORMALIZE_DNS_RECORDS}) WHERE observed_date <= {day} GROUP BY apex) USING (apex)"""


CORPUS_DAILY_REFRESH = f"""
WITH one AS ({_finalized_documents_sql(f"({DAY} - 1)")}), two AS ({_finalized_documents_sql(DAY)})
FROM one UNION ALL
SELECT two.* REPLACE (coalesce(one.a_records, two.a_records) AS a_records,
                      coalesce(one.nameservers, two.nameservers) AS nameservers,
                      coalesce(one.snapshot_date, two.snapshot_date) AS snapshot_date)
FROM two LEFT JOIN one
  ON one.tld = two.tld AND one.fqdn = two.fqdn AND one.index_date = two.index_date AND two.snapshot_date < {DAY}"""

_COUNTED_JOBS = {
    "cctld_corpus_weekly_build": "FROM from_lists",
    "zone_corpus_daily_build": "FROM from_zones",
    "ranking_daily_ingest": RANKING_DAILY_INGEST,
    "forward_dns_daily_ingest": FORWARD_DNS_DAILY_INGEST,
    "reverse_dns_daily_ingest": RDNS_TARGETS,
    "ct_log_incremental_ingest": CT_OBSERVATIONS,
    "registry_daily_ingest": REGISTRY_DAILY_INGEST,
}
_JOB_REPORTS = (
    [
        f"""SELECT '{job}' AS job, {position} AS position, 'ok' AS status, count(*) AS output_rows,
               NULL::BIGINT AS documents_updated FROM ({output_sql})"""
        for position, (job, output_sql) in enumerate(_COUNTED_JOBS.items(), 1)
    ]
    + [
        f"""SELECT '{basis}_dns_daily_ingest', {position}, 'ok', count(*),
               count(DISTINCT apex) FILTER ({_IS_PROFILED} AND apex IN (FROM documented)) FROM ({_loaded_records_sql(basis)})"""
        for position, basis in enumerate(("toplist", "zonefile"), 8)
    ]
)

DAILY_RUN_ALL_FEEDS = f"""
WITH from_lists AS (SELECT tld, fqdn FROM ({CCTLD_CORPUS_WEEKLY_BUILD})),
from_zones AS (SELECT tld, fqdn FROM ({ZONE_CORPUS_DAILY_BUILD})),
documented AS (SELECT fqdn FROM (FROM from_lists UNION FROM from_zones) WHERE tld = split_part(fqdn, '.', -1))
{" UNION ALL ".join(_JOB_REPORTS)}"""
