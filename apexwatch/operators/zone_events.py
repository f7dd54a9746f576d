"""Validate, transform and aggregate events from the live feed of registrations and zone changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apexwatch import schemas
from apexwatch.functions.names import (
    normalize_name,
    strip_outer_digits,
    first_label,
    last_label,
)
from apexwatch.functions.parsing import (
    parse_strict_json,
    to_sql_literals,
    parse_utc_timestamp,
)
from apexwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    time_bucket,
    utc_day,
    utc_hour,
)
from apexwatch.operators.common import evaluate_once
from apexwatch.operators.joins import salted_join, skew_join

REGISTRATION_TOPIC = "newly_registered_domain"
ZONE_CHANGE_TOPIC = "zone_diff"
TOPICS = (REGISTRATION_TOPIC, "newly_registered_fqdn", ZONE_CHANGE_TOPIC)
EVENT_KEY = ("topic", "name", "action", "event_time")
SLOT_KEY = ["collapsed", "slot"]

LATENESS_THRESHOLD = HOUR
BURST_GAP = 30 * MINUTE
CERTIFICATE_LEAD = 10 * MINUTE
CERTIFICATE_LAG = DAY


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each JSON payload into event columns, normalize the name and add a ``valid`` flag."""
    parsed = evaluate_once(
        messages,
        "objects",
        parse_strict_json("payload", schemas.ZONE_EVENT_JSON_SCHEMA),
    )
    flattened = parsed.selectExpr(
        "*", *(f"get(objects, 0).{field} AS {field}" for field in EVENT_KEY)
    )
    with_name = evaluate_once(
        flattened,
        "name",
        F.expr("if(schema_of_variant(name) = 'STRING', string(name), NULL)"),
    )
    with_event_time = evaluate_once(
        with_name, "event_time", parse_utc_timestamp(F.col("event_time"))
    )
    return with_event_time.withColumn("name", normalize_name("name")).selectExpr(
        *messages.columns,
        *EVENT_KEY,
        f"""(size(objects) = 1 AND topic IN ({to_sql_literals(TOPICS)}) AND action IN ('add', 'remove')
             AND name != '' AND event_time IS NOT NULL) IS TRUE AS valid""",
    )


def get_valid_events(parsed: DataFrame) -> DataFrame:
    """Return valid parsed messages as events with a UTC ``event_date``. Redeliveries are not deduplicated."""
    return parsed.filter("valid").select(
        *EVENT_KEY, "received_at", utc_day("event_time").alias("event_date")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by key, keeping the earliest ``received_at``."""
    return events.groupBy(*EVENT_KEY, "event_date").agg(
        F.expr("min(received_at) AS received_at")
    )


def filter_registrations(events: DataFrame) -> DataFrame:
    """Return only the events for newly registered domains."""
    return events.filter(f"topic = '{REGISTRATION_TOPIC}' AND action = 'add'")


def first_registrations(events: DataFrame) -> DataFrame:
    """Return the ``apex`` and timestamp of each registration, before aggregation."""
    return filter_registrations(events).selectExpr(
        "apex", "event_time AS registered_at"
    )


def merge_first_registrations(registered: DataFrame) -> DataFrame:
    return registered.groupBy("apex").agg(F.expr("min(registered_at) AS registered_at"))


def with_lateness(events: DataFrame) -> DataFrame:
    """Add a ``late`` flag for events received more than an hour after their event time."""
    return events.withColumn(
        "late", F.col("received_at") > add_seconds("event_time", LATENESS_THRESHOLD)
    )


def compute_hourly_deltas(events: DataFrame, reclassified: DataFrame) -> DataFrame:
    """Compute hourly count deltas for new events, with retractions for late events reclassified as on time."""
    increments = with_lateness(events).selectExpr(
        *EVENT_KEY,
        "int(action = 'add') AS adds",
        "int(action = 'remove') AS removes",
        "int(late) AS late_events",
    )
    retractions = reclassified.selectExpr(
        *EVENT_KEY, "0 AS adds", "0 AS removes", "-1 AS late_events"
    )
    return increments.unionByName(retractions).withColumns(
        {
            "window_start": utc_hour("event_time"),
            "tld": last_label("name"),
            "month_start": F.trunc(utc_day("event_time"), "month"),
        }
    )


def merge_hourly_counts(counts: DataFrame) -> DataFrame:
    """Sum counts and their deltas by hour, topic and TLD."""
    sums = [
        F.expr(f"sum({column}) AS {column}")
        for column in ("adds", "removes", "late_events")
    ]
    return counts.groupBy("window_start", "topic", "tld", "month_start").agg(*sums)


def to_zone_states(events: DataFrame) -> DataFrame:
    """Convert each zone change event to a partial state row for merging."""
    return events.filter(f"topic = '{ZONE_CHANGE_TOPIC}'").selectExpr(
        "name",
        "event_time AS first_change",
        "if(action = 'add', event_time, NULL) AS last_added",
        "if(action = 'remove', event_time, NULL) AS last_removed",
        "int(action = 'add') AS adds",
        "int(action = 'remove') AS removes",
    )


def merge_zone_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per name. Uses only min, max and sum, so the result is independent of arrival order."""
    return states.groupBy("name").agg(
        F.expr("min(first_change) AS first_change"),
        F.expr("max(last_added) AS last_added"),
        F.expr("max(last_removed) AS last_removed"),
        F.expr("sum(adds) AS adds"),
        F.expr("sum(removes) AS removes"),
    )


def compute_zone_membership(states: DataFrame) -> DataFrame:
    """Determine whether each name is currently in its zone. A removal overrides an addition in the same second."""
    return states.selectExpr(
        "name",
        "coalesce(last_added > last_removed, last_removed IS NULL) AS in_zone",
        "first_change",
        "greatest(last_added, last_removed) AS last_change",
        "adds",
        "removes",
    )


def with_session_slot(events: DataFrame) -> DataFrame:
    """Add the ``collapsed`` stem (first label without leading or trailing digits) and the ``slot`` time bucket.

    The slot width equals the burst gap, so events with the same stem and slot always belong to one session.
    """
    with_stem = evaluate_once(
        events, "collapsed", strip_outer_digits(first_label("name"))
    )
    return with_stem.withColumn("slot", time_bucket("event_time", BURST_GAP))


def find_affected_slots(new_registrations: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the (stem, slot) keys of new registrations and of sessions that overlap or are adjacent to those slots."""
    start_slot = time_bucket("burst_start", BURST_GAP)
    end_slot = time_bucket("burst_end", BURST_GAP)
    slots = new_registrations.select(*SLOT_KEY).distinct()
    padded_slots = sessions.drop("domains", "tlds").withColumn(
        "slot", F.explode(F.sequence(start_slot - 1, end_slot + 1))
    )
    affected = padded_slots.join(slots, SLOT_KEY, "left_semi").drop("slot").distinct()
    return (
        affected.select(
            "collapsed", F.explode(F.sequence(start_slot, end_slot)).alias("slot")
        )
        .union(slots)
        .distinct()
    )


def widest_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions contained in a later version. Late events can only extend or merge sessions."""
    widest_first = Window.partitionBy("collapsed").orderBy(
        "burst_start", F.desc("burst_end"), F.desc("domains")
    )
    max_previous_end = F.max("burst_end").over(
        widest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("held", F.col("burst_end") <= max_previous_end)
        .filter("held IS NOT TRUE")
        .drop("held")
    )


def registration_sessions(registrations: DataFrame) -> DataFrame:
    """Sessionize registrations by ``collapsed`` stem, starting a new session when inactivity exceeds the burst gap.

    The per-stem window sorts only one pre-aggregated row per slot, so a registration spike is never sorted in one task.
    """
    slot_window = Window.partitionBy("collapsed").orderBy("slot")
    continues_session = F.col("earliest") <= add_seconds(
        F.lag("latest").over(slot_window), BURST_GAP
    )
    slots = (
        registrations.groupBy("collapsed", "slot")
        .agg(F.expr("min(event_time) AS earliest"), F.expr("max(event_time) AS latest"))
        .withColumn(
            "opens_at", F.when(continues_session, None).otherwise(F.col("earliest"))
        )
        .select(
            "collapsed",
            "slot",
            F.max("opens_at").over(slot_window).alias("burst_start"),
        )
    )
    return (
        salted_join(registrations, slots, SLOT_KEY)
        .groupBy("collapsed", "burst_start")
        .agg(
            F.expr("max(event_time) AS burst_end"),
            F.expr("count(DISTINCT name) AS domains"),
            F.count_distinct(last_label("name")).alias("tlds"),
        )
    )


def early_certificates(registered: DataFrame, observations: DataFrame) -> DataFrame:
    """Find a domain's CT log entries observed from ten minutes before to one day after its registration.

    The join key includes the date as well as the name, so entries are only compared with registrations close in time.
    """
    windows = registered.select(
        F.expr("name AS apex"),
        F.expr("event_time AS registered_at"),
        add_seconds("event_time", -CERTIFICATE_LEAD).alias("opens"),
        add_seconds("event_time", CERTIFICATE_LAG).alias("closes"),
    ).withColumn(
        "observed_date", F.explode(F.sequence(utc_day("opens"), utc_day("closes")))
    )
    return (
        skew_join(observations, windows, ["apex", "observed_date"])
        .filter("observed_at BETWEEN opens AND closes")
        .groupBy(
            F.expr("apex AS name"),
            "registered_at",
            "ct_log_source",
            "cert_index",
            "observed_at",
            "observed_date",
        )
        .agg(F.expr("count(DISTINCT fqdn) AS matched_names"))
    )
