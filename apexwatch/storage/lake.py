"""Catalog of the platform's tables, with their partitioning, sort order and merge logic."""

from pyspark.sql import DataFrame

from apexwatch import schemas
from apexwatch.operators import (
    brands,
    certificates,
    lookups,
    records,
    registries,
    zone_events,
)
from apexwatch.storage.certificate_log import CertificateLog
from apexwatch.storage.corpus import Corpus
from apexwatch.storage.export import Export
from apexwatch.storage.folder import Folder
from apexwatch.storage.history import DnsHistory
from apexwatch.storage.ledger import JobLedger
from apexwatch.storage.summary import IncrementalAggregate
from apexwatch.storage.table import Table

QUARANTINED_FEEDS = (
    "leaves",
    "ptr_answers",
    "ranking",
    "whois",
    "zone_messages",
    "zones",
)

_DAILY_PARTITION_COLUMNS = ("observed_date",)


class DataLake:
    """The tables under one root directory. The certificate archive can have its own root, such as on cold storage."""

    def __init__(self, root: Folder, archive_root: Folder | None = None):
        self.root = root
        self.ledger = JobLedger(root / "ledger")

        def define_table(name: str, *args, **kwargs) -> Table:
            return Table(root / name, *args, **kwargs)

        # Quarantine tables for unparseable records, one per feed
        self.rejects = {
            feed: define_table(
                f"rejected/{feed}", schemas.REJECTED_LINES_SCHEMA, ["source", "day"]
            )
            for feed in QUARANTINED_FEEDS
        }

        # Bulk DNS
        apex_layout = {"sort_by": ["apex"], "spread": "as_read"}
        self.history = DnsHistory(root / "dns_history")
        self.dns_current = IncrementalAggregate(
            define_table("dns_current", schemas.DNS_CURRENT_SCHEMA, **apex_layout),
            records.latest_state,
        )
        self.dns_lifetimes = IncrementalAggregate(
            define_table("dns_lifetimes", schemas.DNS_LIFETIMES_SCHEMA, **apex_layout),
            records.merge_lifetimes,
        )
        self.hosts = define_table(
            "hosts",
            schemas.INFRASTRUCTURE_HOSTS_SCHEMA,
            _DAILY_PARTITION_COLUMNS,
            ["host"],
        )
        self.links_by_host = define_table(
            "links_by_host",
            schemas.HOST_LINKS_SCHEMA,
            _DAILY_PARTITION_COLUMNS,
            ["host", "apex"],
            spread="ordered",
        )
        self.links_by_apex = define_table(
            "links_by_apex",
            schemas.HOST_LINKS_SCHEMA,
            _DAILY_PARTITION_COLUMNS,
            ["apex", "host"],
            spread="as_read",
        )
        self.prefix_popularity = define_table(
            "prefix_popularity",
            schemas.PREFIX_POPULARITY_SCHEMA,
            ["week_start"],
            ["rank"],
        )

        # Domains
        self.corpus = Corpus(root / "corpus")
        self.apex_lists = define_table(
            "apex_lists", schemas.APEX_LISTS_SCHEMA, ["tld"], ["apex"]
        )
        self.zone_records = define_table(
            "zone_records",
            schemas.ZONE_RECORDS_SCHEMA,
            ["tld", "snapshot_date"],
            spread="as_read",
        )
        self.corpus_statistics = define_table(
            "corpus_statistics", schemas.CORPUS_STATISTICS_SCHEMA, spread="as_read"
        )
        self.case_files = Export(
            root, "case_files", schemas.CASE_FILES_SCHEMA, "risk_band"
        )
        self.abuse_scores = define_table(
            "abuse_scores",
            schemas.ABUSE_SCORES_SCHEMA,
            sort_by=["fqdn"],
            spread="as_read",
        )
        self.ranking = define_table(
            "ranking",
            schemas.RANKING_SCHEMA,
            _DAILY_PARTITION_COLUMNS,
            ["rank"],
            spread="as_read",
        )

        # Active DNS lookups
        self.name_targets = define_table(
            "name_targets",
            schemas.NAME_TARGETS_SCHEMA,
            _DAILY_PARTITION_COLUMNS,
            ["rank"],
            spread="as_read",
        )
        self.address_targets = define_table(
            "address_targets",
            schemas.ADDRESS_TARGETS_SCHEMA,
            _DAILY_PARTITION_COLUMNS,
            ["ip4"],
            spread="as_read",
        )
        self.dns_observations = IncrementalAggregate(
            define_table(
                "dns_observations",
                schemas.DNS_OBSERVATIONS_SCHEMA,
                _DAILY_PARTITION_COLUMNS,
                ["fqdn"],
            ),
            lookups.newest_answers,
        )
        self.reverse_dns = IncrementalAggregate(
            define_table(
                "reverse_dns",
                schemas.REVERSE_DNS_SCHEMA,
                _DAILY_PARTITION_COLUMNS,
                ["ip4"],
                spread="ordered",
            ),
            lookups.newest_ptr_answers,
        )

        # Address registries
        block_table_options = {
            "columns": schemas.ADDRESS_BLOCKS_SCHEMA,
            "sort_by": ["prefix_start"],
            "spread": "as_read",
        }
        self.delegated_blocks = IncrementalAggregate(
            define_table("delegated_blocks", **block_table_options),
            registries.newest_blocks,
        )
        self.whois_blocks = IncrementalAggregate(
            define_table("whois_blocks", **block_table_options),
            registries.newest_blocks,
        )

        # Certificates
        self.certificates = CertificateLog(root, archive_root or root)
        self.ct_rollup = IncrementalAggregate(
            define_table(
                "ct_rollup",
                schemas.CT_ROLLUP_STATES_SCHEMA,
                _DAILY_PARTITION_COLUMNS,
                ["apex"],
            ),
            certificates.merge_states,
        )
        self.certified_values = IncrementalAggregate(
            define_table(
                "certified_values", schemas.CERTIFIED_VALUES_SCHEMA, **apex_layout
            ),
            certificates.merge_certified_values,
        )
        self.brand_alerts = IncrementalAggregate(
            define_table("brand_alerts", schemas.BRAND_ALERTS_SCHEMA, spread="as_read"),
            brands.merge_alerts,
        )
        self.early_certificates = define_table(
            "early_certificates",
            schemas.EARLY_CERTIFICATES_SCHEMA,
            _DAILY_PARTITION_COLUMNS,
            ["name"],
        )

        # Live zone feed
        self.zone_events = define_table(
            "zone_events", schemas.ZONE_EVENTS_SCHEMA, ["topic", "event_date"], ["name"]
        )
        self.excused_events = define_table(
            "excused_events", schemas.ZONE_EVENTS_SCHEMA, ["event_date"]
        )
        self.hourly_event_counts = IncrementalAggregate(
            define_table(
                "hourly_event_counts",
                schemas.HOURLY_EVENT_COUNTS_SCHEMA,
                ["month_start"],
            ),
            zone_events.merge_hourly_counts,
        )
        self.zone_state = IncrementalAggregate(
            define_table("zone_state", schemas.ZONE_STATE_SCHEMA, spread="as_read"),
            zone_events.merge_zone_states,
        )
        self.first_registrations = IncrementalAggregate(
            define_table(
                "first_registrations", schemas.FIRST_REGISTRATIONS_SCHEMA, **apex_layout
            ),
            zone_events.merge_first_registrations,
        )
        self.registration_sessions = IncrementalAggregate(
            define_table(
                "registration_sessions",
                schemas.REGISTRATION_BURSTS_SCHEMA,
                sort_by=["burst_end"],
                spread="as_read",
            ),
            zone_events.widest_sessions,
        )

    def summaries(self) -> list[IncrementalAggregate]:
        return [
            member
            for member in vars(self).values()
            if isinstance(member, IncrementalAggregate)
        ]

    def streamed_tables(self) -> list[Table]:
        """Return the non-aggregate tables that accumulate many small writes."""
        certificate_log = self.certificates
        event_tables = (self.zone_events, self.excused_events, self.early_certificates)
        return [
            certificate_log.hot,
            certificate_log.archive,
            certificate_log.keys,
            *event_tables,
            *self.rejects.values(),
        ]

    def tables(self) -> list[Table]:
        """Return all tables, for maintenance jobs."""
        owners = (self, self.history, self.corpus, self.certificates, *self.summaries())
        members = (member for owner in owners for member in vars(owner).values())
        return [
            *(member for member in members if isinstance(member, Table)),
            *self.rejects.values(),
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return (self.root / "checkpoints" / stream_name).path


def to_quarantine_records(
    rows: DataFrame,
    *,
    content: str,
    day: str,
    source: str = "'all'",
    file: str = "NULL",
    position: str = "NULL",
) -> DataFrame:
    """Project ``rows`` to the quarantine table schema. Each keyword argument is a SQL expression over ``rows``."""
    return rows.selectExpr(
        f"{source} AS source",
        f"{day} AS day",
        f"{file} AS file",
        f"{position} AS position",
        f"{content} AS content",
    )
