"""DDL schemas for input feeds and output tables."""

# Input feeds

DNS_FEED_FILE = """
    query_name STRING, query_type STRING, response_type STRING, response_name STRING, response_ttl BIGINT,
    ip4_address STRING, ip6_address STRING, country STRING, `as` STRING, as_full STRING, ip_prefix STRING,
    cname_name STRING, dname_name STRING, mx_address STRING, mx_preference INT, ns_address STRING,
    txt_text STRING, soa_mname STRING, ds_key_tag INT, dnskey_algorithm INT"""
DNS_MEASUREMENTS = (
    DNS_FEED_FILE.replace("`as`", "as_number")
    + ", basis STRING, source STRING, data_date DATE"
)
APEX_LIST_LINES = "tld STRING, list_date DATE, line BINARY"
ZONE_LINES_SCHEMA = (
    "file_id BIGINT, line_no BIGINT, tld STRING, snapshot_date DATE, line STRING"
)
RANKING_LINES_SCHEMA = "observed_date DATE, line STRING"
REGISTRY_LINES_SCHEMA = "registry STRING, feed STRING, file_date DATE, line STRING"
CT_CERTIFICATES_SCHEMA = """
    cert_index BIGINT, ct_log_source STRING, observed_at TIMESTAMP,
    dns_names ARRAY<STRUCT<dns_name: STRING, resolved_ip4: BIGINT, resolved_ip6: STRING, asn: BIGINT,
                           country: STRING, dnssec_ad: BOOLEAN, ttl: BIGINT>>"""
CT_LEAVES_SCHEMA = "cert_index BIGINT, ct_log_source STRING, leaf_input STRING"
ZONE_MESSAGES_SCHEMA = "message_id BIGINT, received_at TIMESTAMP, payload STRING"
RESOLVER_ANSWERS_SCHEMA = (
    "fqdn STRING, record_type STRING, value STRING, ttl BIGINT, observed_at TIMESTAMP"
)
PTR_ANSWERS_SCHEMA = (
    "ip STRING, ptr STRING, asn BIGINT, country STRING, observed_at TIMESTAMP"
)
DOMAIN_VERDICTS_SCHEMA = "report_id BIGINT, fqdn STRING, verdict STRING, reporter STRING, reported_at TIMESTAMP"
PUBLIC_SUFFIXES_SCHEMA = "suffix_rule STRING"
BRAND_TERMS_SCHEMA = "brand STRING, term STRING, sector STRING, official_apex STRING"

# JSON payloads in feeds. VARIANT preserves the JSON type, so a number is not coerced into a name string.

ZONE_EVENT_JSON_SCHEMA = "topic STRING, name VARIANT, action STRING, event_time STRING"
WHOIS_JSON_SCHEMA = """
    start_address STRING, end_address STRING, netname STRING, country STRING, org STRING,
    last_modified STRING"""

# Output tables

DNS_RECORDS_SCHEMA = """
    apex STRING, query_name STRING, query_type STRING, response STRING, ttl BIGINT, country STRING,
    asn BIGINT, asn_name STRING, ip_prefix STRING, basis STRING, source STRING, observed_date DATE"""
DNS_CURRENT_SCHEMA = "apex STRING, query_type STRING, response STRING, ttl BIGINT, source STRING, last_seen DATE"
DNS_LIFETIMES_SCHEMA = "apex STRING, dns_first_seen DATE, dns_last_seen DATE"
APEX_LISTS_SCHEMA = "apex STRING, tld STRING, snapshot_date DATE"
ZONE_RECORDS_SCHEMA = """
    file_id BIGINT, line_no BIGINT, tld STRING, snapshot_date DATE, owner STRING, apex STRING, ttl INT,
    record_type STRING, response STRING"""
DOCUMENTS_SCHEMA = """
    tld STRING, fqdn STRING, feed STRING, index_date DATE, snapshot_date DATE, is_new BOOLEAN,
    fqdn_reversed STRING, sld STRING, label STRING, collapsed STRING, label_len INT, hyphen_count INT,
    digit_count INT, alpha_count INT, has_year_token BOOLEAN, vowel_ratio DOUBLE, digit_ratio DOUBLE,
    a_records ARRAY<STRING>, aaaa_records ARRAY<STRING>, nameservers ARRAY<STRING>, mx_records ARRAY<STRING>,
    ns_apex STRING, ns_ttl INT, has_dnssec BOOLEAN, record_count BIGINT, enriched_on DATE, basis STRING,
    risk_score DOUBLE, risk_band STRING, signals MAP<STRING, DOUBLE>, categories ARRAY<STRING>,
    brand_matches ARRAY<STRING>,
    ct_names BIGINT, ct_asns BIGINT, ct_countries BIGINT, ct_ip4s BIGINT, ct_first_seen DATE,
    ct_last_seen DATE, ct_wildcard BOOLEAN, ct_dnssec_ratio DOUBLE,
    best_rank BIGINT, dns_first_seen DATE, dns_last_seen DATE, registered_at TIMESTAMP"""
CORPUS_STATISTICS_SCHEMA = """
    tld STRING, index_date DATE, domains BIGINT, new_domains BIGINT, signed_domains BIGINT,
    resolving_domains BIGINT, mail_domains BIGINT, signed_share DOUBLE"""
ABUSE_SCORES_SCHEMA = "fqdn STRING, score DOUBLE"
RANKING_SCHEMA = "observed_date DATE, rank BIGINT, domain STRING, apex STRING"
NAME_TARGETS_SCHEMA = "fqdn STRING, rank BIGINT, observed_date DATE"
ADDRESS_TARGETS_SCHEMA = "ip STRING, ip4 BIGINT, observed_date DATE"
DNS_OBSERVATIONS_SCHEMA = """
    fqdn STRING, record_type STRING, value STRING, observed_date DATE, apex STRING, ttl BIGINT,
    observed_at TIMESTAMP"""
REVERSE_DNS_SCHEMA = """
    ip4 BIGINT, observed_date DATE, ptr STRING, ptr_apex STRING, asn BIGINT, country STRING,
    last_seen TIMESTAMP"""
ADDRESS_BLOCKS_SCHEMA = """
    prefix_start BIGINT, prefix_end BIGINT, prefix_len INT, netname STRING, country STRING, org STRING,
    source STRING, last_modified DATE, file_date DATE"""
INFRASTRUCTURE_HOSTS_SCHEMA = """
    host STRING, host_type STRING, host_apex STRING, domains BIGINT, a_records ARRAY<STRING>,
    aaaa_records ARRAY<STRING>, observed_date DATE"""
HOST_LINKS_SCHEMA = "host STRING, host_type STRING, apex STRING, observed_date DATE"
PREFIX_POPULARITY_SCHEMA = """
    week_start DATE, ip_prefix STRING, domains BIGINT, addresses BIGINT, rank BIGINT, previous_rank BIGINT"""
CT_OBSERVATIONS_SCHEMA = """
    fqdn STRING, apex STRING, observed_date DATE, ct_log_source STRING, cert_index BIGINT, has_wildcard INT,
    resolved_ip4 BIGINT, resolved_ip6 STRING, asn BIGINT, country STRING, dnssec_ad INT, ttl BIGINT,
    observed_at TIMESTAMP"""
CT_ROLLUP_STATES_SCHEMA = """
    apex STRING, observed_date DATE, fqdn_sketch BINARY, asn_sketch BINARY, country_sketch BINARY,
    ip4_sketch BINARY, has_wildcard INT, observations BIGINT, validated BIGINT"""
CT_ENTRY_KEYS_SCHEMA = "ct_log_source STRING, cert_index BIGINT"
CERTIFIED_VALUES_SCHEMA = """
    apex STRING, field STRING, value STRING, first_seen DATE, last_seen DATE, has_wildcard INT,
    observations BIGINT, validated BIGINT"""
BRAND_ALERTS_SCHEMA = (
    "fqdn STRING, brand STRING, apex STRING, first_seen_at TIMESTAMP, entries BIGINT"
)
ZONE_EVENTS_SCHEMA = """
    topic STRING, name STRING, action STRING, event_time TIMESTAMP, apex STRING, received_at TIMESTAMP,
    event_date DATE"""
HOURLY_EVENT_COUNTS_SCHEMA = """
    window_start TIMESTAMP, topic STRING, tld STRING, adds BIGINT, removes BIGINT, late_events BIGINT,
    month_start DATE"""
ZONE_STATE_SCHEMA = """
    name STRING, first_change TIMESTAMP, last_added TIMESTAMP, last_removed TIMESTAMP, adds BIGINT,
    removes BIGINT"""
REGISTRATION_BURSTS_SCHEMA = "collapsed STRING, burst_start TIMESTAMP, burst_end TIMESTAMP, domains BIGINT, tlds BIGINT"
FIRST_REGISTRATIONS_SCHEMA = "apex STRING, registered_at TIMESTAMP"
EARLY_CERTIFICATES_SCHEMA = """
    name STRING, registered_at TIMESTAMP, ct_log_source STRING, cert_index BIGINT, observed_at TIMESTAMP,
    matched_names BIGINT, observed_date DATE"""
REJECTED_LINES_SCHEMA = (
    "source STRING, day DATE, file STRING, position BIGINT, content STRING"
)
CASE_FILES_SCHEMA = """
    tld STRING, fqdn STRING, risk_score DOUBLE, risk_band STRING, brands ARRAY<STRING>,
    a_records ARRAY<STRING>, nameservers ARRAY<STRING>, mx_records ARRAY<STRING>, ct_names BIGINT,
    ct_first_seen DATE"""
