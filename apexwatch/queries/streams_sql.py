"""DuckDB SQL equivalents of the ``streams`` queries, computing their final results in a single batch."""

from apexwatch.queries.certificates_sql import CT_OBSERVATIONS, TIMESTAMPED_OBSERVATIONS
from apexwatch.queries.feeds_sql import clean, collapsed, json_string, with_apex

CT_LOG_INCREMENTAL_INGEST = CT_OBSERVATIONS

BRAND_ALERT_STREAM = f"""
SELECT fqdn, brand, apex, min(observed_at) AS first_seen_at, count(DISTINCT (ct_log_source, cert_index)) AS entries
FROM ({TIMESTAMPED_OBSERVATIONS}) JOIN brand_terms AS terms ON term <> '' AND contains(fqdn, lower(term))
WHERE NOT EXISTS (FROM brand_terms AS owned WHERE owned.brand = terms.brand AND lower(owned.official_apex) = apex)
GROUP BY ALL"""

_EVENTS = f"""
WITH parsed AS (
    SELECT {json_string("payload", "topic")} AS topic, {clean(json_string("payload", "name"))} AS name,
           {json_string("payload", "action")} AS action, {json_string("payload", "event_time")} AS written, received_at
    FROM zone_events)
SELECT topic, name, action, try_cast(written AS TIMESTAMPTZ) AS event_time, min(received_at) AS received_at
FROM parsed
WHERE topic IN ('newly_registered_domain', 'newly_registered_fqdn', 'zone_diff') AND action IN ('add', 'remove')
  AND name <> '' AND strftime(try_strptime(written, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = written
GROUP BY ALL"""

REGISTRATIONS = with_apex(
    f"FROM ({_EVENTS}) WHERE topic = 'newly_registered_domain' AND action = 'add'",
    "name",
)

ZONE_EVENTS_STREAM_INGEST = with_apex(
    f"SELECT * EXCLUDE (received_at) FROM ({_EVENTS})", "name"
)

ZONE_EVENT_COUNTS_STREAM = f"""
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, topic, split_part(name, '.', -1) AS tld,
       count(*) FILTER (action = 'add') AS adds, count(*) FILTER (action = 'remove') AS removes,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_events
FROM ({_EVENTS}) GROUP BY ALL"""

ZONE_STATE_STREAM = f"""
SELECT name, last(action ORDER BY event_time, action) = 'add' AS in_zone,
       min(event_time) AS first_change, max(event_time) AS last_change,
       count(*) FILTER (action = 'add') AS adds, count(*) FILTER (action = 'remove') AS removes
FROM ({_EVENTS}) WHERE topic = 'zone_diff' GROUP BY ALL"""

REGISTRATION_BURSTS_STREAM = f"""
WITH stems AS (SELECT *, {collapsed("split_part(name, '.', 1)")} AS collapsed FROM ({REGISTRATIONS})),
gaps AS (
    SELECT *, epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY collapsed ORDER BY event_time)) AS gap
    FROM stems),
bursts AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY collapsed ORDER BY event_time) AS burst FROM gaps)
SELECT collapsed, min(event_time) AS burst_start, max(event_time) AS burst_end, count(DISTINCT name) AS domains,
       count(DISTINCT split_part(name, '.', -1)) AS tlds
FROM bursts GROUP BY collapsed, burst HAVING domains >= 3"""

REGISTRATION_CERTIFICATE_STREAM = f"""
SELECT name, event_time AS registered_at, ct_log_source, cert_index, observed_at, count(DISTINCT fqdn) AS matched_names
FROM ({REGISTRATIONS}) JOIN ({TIMESTAMPED_OBSERVATIONS}) AS seen
  ON seen.apex = name AND observed_at BETWEEN event_time - INTERVAL 10 MINUTE AND event_time + INTERVAL 24 HOUR
GROUP BY ALL"""
