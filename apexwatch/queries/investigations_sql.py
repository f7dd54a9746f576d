"""DuckDB SQL equivalents of the ``investigations`` queries."""

from apexwatch.queries.certificates_sql import CT_OBSERVATIONS
from apexwatch.queries.feeds_sql import DAY, clean, ip4, with_apex
from apexwatch.queries.history_sql import DNS_CURRENT_UPSERT
from apexwatch.queries.lookups_sql import BULK_REVERSE_DNS_INGEST

_REQUESTED_NAMES = with_apex(
    f"""SELECT {clean("fqdn")} AS asked_name FROM domain_verdicts WHERE fqdn IS NOT NULL
        UNION SELECT 'www.pagequillo.example'""",
    "asked_name",
)

DOMAIN_LATEST_RECORDS = f"""
SELECT *, last_seen = domain_last_seen AS is_current
FROM ({_REQUESTED_NAMES})
JOIN (SELECT *, max(last_seen) OVER (PARTITION BY apex) AS domain_last_seen FROM ({DNS_CURRENT_UPSERT})) USING (apex)
WHERE apex <> ''"""

REVERSE_NAMES_BY_BLOCK = f"""
WITH blocks (lookup, low, high) AS (
    VALUES ('10.20.0.10', '10.20.0.10', '10.20.0.10'), ('10.20.0.0/14', '10.20.0.0', '10.23.255.255'),
           ('240.0.1.0/24', '240.0.1.0', '240.0.1.255'), ('240.0.0.0/4', '240.0.0.0', '255.255.255.255'))
SELECT lookup, ip4, ptr, concat_ws('.', ip4 >> 24, (ip4 >> 16) & 255, (ip4 >> 8) & 255, ip4 & 255) AS ip,
       arg_max(ptr_apex, observed_date) AS ptr_apex, arg_max(asn, observed_date) AS asn,
       arg_max(country, observed_date) AS country, min(observed_date) AS first_seen, max(observed_date) AS last_seen,
       count(*) AS days_seen, max(observed_date) = max(max(observed_date)) OVER (PARTITION BY ip4) AS is_latest
FROM ({BULK_REVERSE_DNS_INGEST}) JOIN blocks ON ip4 BETWEEN {ip4("low")} AND {ip4("high")}
WHERE observed_date BETWEEN DATE '2026-05-01' AND {DAY} GROUP BY lookup, ip4, ptr"""

DOMAIN_CERTIFICATE_HISTORY = f"""
WITH days AS (
    SELECT apex, observed_date, fqdn, count(DISTINCT (ct_log_source, cert_index)) AS entries,
           max(has_wildcard) AS has_wildcard, min(observed_date) OVER (PARTITION BY fqdn) AS first_seen
    FROM ({CT_OBSERVATIONS}) WHERE apex <> '' AND apex IN (SELECT apex FROM ({_REQUESTED_NAMES}))
    GROUP BY apex, observed_date, fqdn)
SELECT *, count(*) OVER that_day AS day_names,
       count(*) FILTER (first_seen = observed_date) OVER that_day AS day_new_names,
       count(DISTINCT fqdn) OVER (PARTITION BY apex ORDER BY observed_date) AS known_names
FROM days WINDOW that_day AS (PARTITION BY apex, observed_date)
QUALIFY observed_date BETWEEN {DAY} - 13 AND {DAY}"""
