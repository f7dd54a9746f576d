"""Tests that streams match the batch SQL despite out-of-order and duplicate input, restarts and a mid-batch failure."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from apexwatch import schemas
from apexwatch.environment import Platform
from apexwatch.operators import certificates, zone_events
from apexwatch.queries import streams_sql
from apexwatch.queries.certificates_sql import CT_DAILY_ROLLUP
from apexwatch.sources import replay
from apexwatch.streaming import certificate_stream, zone_stream
from tests import odd_feeds
from tests.odd_feeds import certificate, payload
from tests.support import assert_same_rows, at, crash, make_df, may, run_sql, tuples


def land(platform: Platform, entries: list = (), messages: list = ()) -> None:
    if entries:
        replay.land_certificates(
            make_df(schemas.CT_CERTIFICATES_SCHEMA, entries).coalesce(1),
            platform.landing,
        )
    if messages:
        replay.land_zone_messages(
            make_df(schemas.ZONE_MESSAGES_SCHEMA, messages).coalesce(1),
            platform.landing,
        )


@pytest.fixture(scope="module")
def lake(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    platform = Platform(spark, str(root / "lake"), str(root / "landing"), odd_dir)
    rng = random.Random(11)
    entries, messages = (
        rng.sample(rows * 2, 2 * len(rows))
        for rows in (odd_feeds.CT_CERTIFICATES, odd_feeds.ZONE_EVENTS)
    )

    # The stream fails after the first batch is stored and one downstream handler has run. The next run replays it.
    land(platform, entries[0::3], messages[0::3])
    for stream in (certificate_stream, zone_stream):
        with pytest.raises(StreamingQueryException):
            stream.start(platform, [stream.FOLLOWERS[0], crash]).awaitTermination()

    for batch_index in (1, 2):
        land(platform, entries[batch_index::3], messages[batch_index::3])
        for query in [certificate_stream.start(platform), zone_stream.start(platform)]:
            query.awaitTermination()
        platform.lake.certificates.archive_before(may(29))
    return platform.lake


@pytest.fixture
def assert_equals_sql(odd_dir):
    def check(actual_df, sql: str) -> None:
        expected = run_sql(sql, odd_dir)
        assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)

    return check


def test_observations_match_batch_sql(lake, assert_equals_sql):
    assert_equals_sql(lake.certificates.read(), streams_sql.CT_LOG_INCREMENTAL_INGEST)


def test_daily_rollup_matches_batch_sql(lake, assert_equals_sql):
    assert_equals_sql(
        certificates.daily_estimates(lake.ct_rollup.read()), CT_DAILY_ROLLUP
    )


def test_brand_alerts_match_batch_sql(lake, assert_equals_sql):
    assert_equals_sql(lake.brand_alerts.read(), streams_sql.BRAND_ALERT_STREAM)


def test_zone_events_match_batch_sql_and_invalid_messages_are_quarantined(
    lake, assert_equals_sql
):
    assert_equals_sql(lake.zone_events.read(), streams_sql.ZONE_EVENTS_STREAM_INGEST)
    invalid_messages = [
        (offset, text)
        for offset, _, text in odd_feeds.ZONE_EVENTS
        if text in odd_feeds.BAD_PAYLOADS
    ]
    assert tuples(
        lake.rejects["zone_messages"].read(), "position", "content"
    ) == sorted(invalid_messages * 2)


def test_hourly_counts_match_batch_sql(lake, assert_equals_sql):
    assert_equals_sql(
        lake.hourly_event_counts.read(), streams_sql.ZONE_EVENT_COUNTS_STREAM
    )


def test_zone_state_matches_batch_sql(lake, assert_equals_sql):
    assert_equals_sql(
        zone_events.compute_zone_membership(lake.zone_state.read()),
        streams_sql.ZONE_STATE_STREAM,
    )


def test_registration_bursts_match_batch_sql(lake, assert_equals_sql):
    assert_equals_sql(
        lake.registration_sessions.read().filter("domains >= 3"),
        streams_sql.REGISTRATION_BURSTS_STREAM,
    )


def test_early_certificates_match_batch_sql(lake, assert_equals_sql):
    assert_equals_sql(
        lake.early_certificates.read(), streams_sql.REGISTRATION_CERTIFICATE_STREAM
    )


def test_alert_is_emitted_immediately_and_updated_by_late_entry(platform):
    for index, day in enumerate((29, 3), 1):
        land(platform, entries=[certificate(index, at(day), "my-zorvel.xb")])
        certificate_stream.start(
            platform, [certificate_stream.raise_brand_alerts]
        ).awaitTermination()
        assert tuples(
            platform.lake.brand_alerts.read(), "first_seen_at", "entries"
        ) == [(at(day), index)]


def test_on_time_duplicates_retract_late_event_count_once(platform):
    for offset, received_hour in enumerate((15, 13, 12)):
        land(
            platform,
            messages=[(offset, at(29, received_hour), payload("a.xa", at(29, 12)))],
        )
    zone_stream.start(
        platform, [zone_stream.update_hourly_counts], files_per_batch=1
    ).awaitTermination()
    assert tuples(platform.lake.hourly_event_counts.read(), "adds", "late_events") == [
        (1, 0)
    ]


def test_late_registration_merges_two_multi_day_sessions(platform):
    messages = [
        (i, at(29), payload(f"deal{i}.xa", at(20, 0, 30 * i))) for i in range(300)
    ]
    unrelated_message = (300, at(29), payload("other.xa", at(21)))
    late_message = messages.pop(250)
    for batch, expected_sizes in [
        ([*messages, unrelated_message], [(1,), (49,), (250,)]),
        ([late_message], [(1,), (300,)]),
    ]:
        land(platform, messages=batch)
        zone_stream.start(
            platform, [zone_stream.update_registration_sessions]
        ).awaitTermination()
        assert (
            tuples(platform.lake.registration_sessions.read(), "domains")
            == expected_sizes
        )


def test_batch_writes_only_sessions_affected_by_its_registrations(platform):
    sessions = platform.lake.registration_sessions.partials
    batches = [
        [payload(f"{stem}{day}.xa", at(day)) for stem in "ab" for day in range(1, 6)],
        [payload("a9.xa", at(1), "zone_diff")],
        [payload("a9.xa", at(2, 12, 30))],
    ]
    written_rows = []
    for batch in batches:
        pieces_before = sessions.pieces()
        land(
            platform,
            messages=[(offset, at(29), text) for offset, text in enumerate(batch)],
        )
        zone_stream.start(
            platform, [zone_stream.update_registration_sessions]
        ).awaitTermination()
        assert sessions.pieces()[: len(pieces_before)] == pieces_before
        written_rows.append(
            tuples(sessions.read_pieces(sessions.pieces()[len(pieces_before) :]))
        )
    assert (len(written_rows[0]), written_rows[1:]) == (
        10,
        [[], [("a", at(2), at(2, 12, 30), 2, 1)]],
    )
